"""Fill-in-the-middle against a plain version, on made-up texts."""

import hashlib
import re

import pytest

from settlekit.llm.fill_in_middle import Arrangements, fill_in_middle, rearrangement_digests, restored_columns


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plainly(doc_id, text):
    """The expected row, by cutting a list of tokens."""
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    drawn = sha(f"1:{'' if doc_id is None else doc_id}")
    h = [int(drawn[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, len(tokens), "plain", None, None, text
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h[3] % 100 < 20:
        return doc_id, len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def rows_for(odd_texts):
    texts = [*odd_texts, "mark <P> inside", "<", "<S", "M>", "P><M", "a<", "one two, three. " * 40, "Line\nends\r\n" * 9]
    return [(7 * i + k, t) for i, t in enumerate(texts) for k in range(4)] + [(3, "again"), (3, "again"), (None, "no id")]


def test_outputs_equal_a_plain_version_and_restore(documents, odd_texts):
    rows = rows_for(odd_texts)
    made = fill_in_middle(documents(rows))
    text, _ = restored_columns()
    got = made.withColumn("back", text("output", "form")).collect()
    key = lambda r: repr(tuple(r))
    assert sorted((tuple(r)[:6] for r in got), key=key) == sorted((plainly(*r) for r in rows), key=key)
    assert all(r["output_sha256"] == sha(r["output"]) for r in got)
    assert sorted(r["back"] for r in got) == sorted(t or "" for _, t in rows)
    assert {r["form"] for r in got} == {"psm", "spm", "plain"}


def test_digests(documents, odd_texts):
    rows = [(i, t) for i, t in enumerate(odd_texts)]
    got = {r["doc_id"]: r for r in rearrangement_digests(documents(rows)).collect()}
    for i, t in rows:
        assert got[i]["restored_sha256"] == sha(t or "") and got[i]["output_sha256"] == sha(plainly(i, t)[5])
    assert rearrangement_digests(documents([])).count() == 0


def test_sentinels_that_texts_could_hide_are_refused():
    for sentinels in (("<P>", "<P>", "<S>"), ("<P>", "[M]", "<S>"), ("<P<", "<M>", "<S>"), ("", "a", "b")):
        with pytest.raises(ValueError):
            Arrangements(sentinels)
