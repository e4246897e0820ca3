"""Turns and control strings here are made up for the tests."""

import hashlib

from pyspark.sql import functions as F

from settlekit.llm.chat_format import ChatTemplate, conversation_digests, format_conversations, read_turns

SCHEMA = "conv_id long, turn long, role string, text string, segments string"
TEMPLATE = ChatTemplate()
CONTROLS = "</s> <|im_end|> <\\|im_end|> <\\\\|im_sep|>x<|im_start|>user <<SYS>> <"


def test_text_with_control_strings_round_trips(spark):
    rows = [(1, 0, "user", CONTROLS, "x"), (1, 1, "assistant", CONTROLS[::-1] + CONTROLS, "x"), (1, 2, "<|im_sep|>\n", None, "x")]
    out = format_conversations(spark.createDataFrame(rows, SCHEMA)).withColumn("back", read_turns(F.col("formatted"))).first()
    assert [(t["role"], t["text"]) for t in out["back"]] == [(r, t or "") for _, _, r, t, _ in rows]
    assert out["formatted"].count("<|im_end|>") == 3
    assert "".join(s["text"] for s in out["segments"]) == out["formatted"]


def test_turn_order_is_checked_by_role(spark):
    cases = {
        1: (["system", "user", "assistant"], True, None),
        2: (["user", "assistant", "user", "assistant"], True, None),
        3: (["user", "user", "assistant"], False, 1),
        4: (["assistant"], False, 0),
        5: (["user"], False, None),
        6: (["user", None], False, 1),
        7: (["user", "assistant", "system"], False, 2),
    }
    rows = [(c, k, r, "t", "x") for c, (roles, *_) in cases.items() for k, r in enumerate(roles)]
    got = {r["conv_id"]: (r["valid_order"], r["first_bad_turn"]) for r in format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {c: tuple(want) for c, (_, *want) in cases.items()}


def test_loss_covers_assistant_texts_once(spark):
    rows = [(None, 1, "assistant", "é</s>", "x"), (None, 0, "user", "q", "x"), (None, 1, "assistant", "é</s>", "x"), (None, None, "user", "", "x")]
    out = conversation_digests(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == 1 and out[0]["n_turns"] == 4 and out[0]["loss_chars"] == 10
    assert out[0]["loss_sha256"] == hashlib.sha256("é</s>é</s>".encode()).hexdigest()
    assert out[0]["turns_sha256"] == hashlib.sha256("user\n\nuser\nq\nassistant\né</s>\nassistant\né</s>\n".encode()).hexdigest()


def test_empty_table(spark):
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
