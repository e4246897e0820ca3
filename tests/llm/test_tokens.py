"""Token operators against the tokenizer libraries themselves."""

import base64
import hashlib
import math
import zlib

import numpy as np
import pytest

from settlekit.llm.byte_bpe import ByteBpe, byte_bpe_columns, encoding_digests
from settlekit.llm.memo import WordMemo, built_once
from settlekit.llm.packing import WordTokenizer, pack_documents, pack_pieces, plan_sequences
from settlekit.llm.token_counts import count_tokens


def packed(ids):
    return np.array(ids, dtype="<u4").tobytes()


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_byte_bpe_equals_tiktoken(spark, documents, vocabulary, odd_texts, name):
    import tiktoken

    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    with open(vocabulary(name), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    want = {}
    for i, t in enumerate(odd_texts):
        ids = library.encode_ordinary(t or "")
        want[i] = (len(ids), hashlib.sha256(packed(ids)).hexdigest(), hashlib.sha256((t or "").encode()).hexdigest())
    got = encoding_digests(documents(list(enumerate(odd_texts))), vocabulary(name)).collect()
    assert {r["doc_id"]: (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) for r in got} == want


def test_byte_bpe_handles_every_byte(vocabulary):
    with open(vocabulary("byte_bpe_50k.tiktoken"), "rb") as f:
        bpe = ByteBpe(f.read())
    text = "".join(map(chr, [*range(0x250), 0x10FFFF]))
    assert bpe.decode(bpe.encode(text)) == text.encode()


def test_counts_equal_sentencepiece(documents, vocabulary, odd_texts):
    from sentencepiece import SentencePieceProcessor
    from sentencepiece import sentencepiece_model_pb2 as proto

    with open(vocabulary("piece_bpe_32k.model"), "rb") as f:
        model = proto.ModelProto.FromString(f.read())
    normal = [p for p in model.pieces if p.type == proto.ModelProto.SentencePiece.NORMAL]
    for rank, piece in enumerate(normal):
        piece.score = -round(16 * math.log(rank + 2)) / 16
    model.trainer_spec.model_type = proto.TrainerSpec.UNIGRAM
    library = SentencePieceProcessor(model_proto=model.SerializeToString())
    got = count_tokens(documents(list(enumerate(odd_texts))), vocabulary("piece_bpe_32k.model")).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in got} == {i: len(library.encode(t or "")) for i, t in enumerate(odd_texts)}


def test_packed_pieces_are_the_documents_tokens(documents, vocabulary, odd_texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    rows = [*enumerate(odd_texts), (3, "again"), (3, "again"), (None, "no id")]
    want = []
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        want += [(i, k, at, len(ids[at : at + 64]), zlib.crc32(packed(ids[at : at + 64]))) for k, at in enumerate(range(0, len(ids), 64))]
    got = pack_documents(documents(rows), vocabulary("word_bpe_49k.json"), capacity=64).collect()
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted((tuple(r[:5]) for r in got), key=key) == sorted(want, key=key)
    sequences = {}
    for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 64


def test_word_tokens_of_random_characters(vocabulary):
    """Characters from all over Unicode, unassigned and very new ones included."""
    from tokenizers import Tokenizer

    with open(vocabulary("word_bpe_49k.json"), "rb") as f:
        source = f.read()
    library, ours = Tokenizer.from_buffer(source), WordTokenizer(source)
    draw = np.random.default_rng(5)
    points = np.concatenate([draw.integers(low, high, 20_000) for low, high in ((1, 0x250), (0x250, 0xD800), (0xE000, 0x20000))])
    draw.shuffle(points)
    texts = ["".join(map(chr, part)) for part in np.split(points, 1000)] + ["\u0cdc\U00014765", '\U00019049"']
    for text in texts:
        assert ours.of_text(text) == packed(library.encode(text, add_special_tokens=False).ids), ascii(text)


def test_plain_words_are_only_merged(vocabulary, monkeypatch):
    """Normalising and cutting them again in the tokenizer would take most of the time."""
    from tokenizers import Tokenizer

    with open(vocabulary("word_bpe_49k.json"), "rb") as f:
        source = f.read()
    text = "It's Größe 42, ΟΔΟΣ or 北京... and it's (again) größe!"
    want = packed(Tokenizer.from_buffer(source).encode(text, add_special_tokens=False).ids)
    ours = WordTokenizer(source)
    monkeypatch.setattr(ours, "_encode", None)
    assert ours.of_text(text) == want


def test_values_keep_their_order_when_the_memory_starts_anew():
    memo = WordMemo(lambda words: [w.upper() for w in words], limit=0)
    assert [memo.each(list(t)) for t in ("abca", "cbd", "dda")] == [list("ABCA"), list("CBD"), list("DDA")]


def test_lengths_that_many_pieces_share_are_ranked_in_shards(spark, workdir):
    lengths = [64] * 70 + [40] * 30 + [24] * 25 + [3]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    spark.createDataFrame([(i % 90, i // 90, 0, n, i) for i, n in enumerate(lengths)], schema).write.parquet(f"{workdir}/pieces")
    got = pack_pieces(spark.read.parquet(f"{workdir}/pieces"), 64, ranked_together=8).collect()
    assert sorted(r["ids_crc32"] for r in got) == list(range(len(lengths)))
    ends = {}
    for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) == 64 and len(ends) == 100


def test_word_memory_stays_within_its_limit():
    calls = []
    memo = WordMemo(lambda words: calls.extend(words) or [w.upper() for w in words], limit=10_000)
    for k in range(2000):
        words = [f"w{k}", "again", f"w{k}"]
        assert [memo.of(words)[w] for w in words] == [w.upper() for w in words]
        assert len(memo.known) < 100
    assert calls.count("again") < 100 and len(calls) == len(set(calls)) + calls.count("again") - 1


def test_a_worker_keeps_only_what_it_built_last():
    one = built_once("test", b"1", lambda s: [s])
    assert built_once("test", b"1", lambda s: [s]) is one
    built_once("other", b"1", lambda s: [s])
    assert built_once("test", b"1", lambda s: [s]) is not one


def test_decoding_column_restores_texts(spark, documents, vocabulary, odd_texts):
    encode, decode = byte_bpe_columns(spark, vocabulary("byte_bpe_50k.tiktoken"))
    rows = documents(list(enumerate(odd_texts))).select("text", encode("text").alias("ids")).select("text", decode("ids").alias("back")).collect()
    assert all(bytes(r["back"]).decode() == (r["text"] or "") for r in rows)


def test_empty_tables(documents, vocabulary):
    none = documents([])
    assert pack_documents(none, vocabulary("word_bpe_49k.json")).count() == 0
    assert count_tokens(none, vocabulary("piece_bpe_32k.model")).count() == 0
    assert encoding_digests(none, vocabulary("byte_bpe_50k.tiktoken")).count() == 0


def fewest_sequences(counts, capacity):
    """A number of sequences that no plan can go below.

    Pieces of over half a sequence never meet. Beside those that leave less than ``least``,
    no piece of that length fits; the other ones' gaps are all that smaller pieces can share.
    """
    bounds = []
    for least in range(capacity // 2 + 1):
        long = {n: k for n, k in counts.items() if 2 * n > capacity}
        gaps = sum(k * (capacity - n) for n, k in long.items() if n <= capacity - least)
        small = sum(k * n for n, k in counts.items() if least <= n and 2 * n <= capacity)
        bounds.append(sum(long.values()) + max(0, -(-(small - gaps) // capacity)))
    return max(bounds)


def test_plans_use_every_piece_and_fill_gaps():
    draw = np.random.default_rng(3)
    for size in (1, 10, 400):
        lengths, times = np.unique(draw.integers(1, 101, size), return_counts=True)
        counts = dict(zip(lengths.tolist(), times.tolist()))
        used = {}
        for n, pattern in (plan := plan_sequences(dict(counts), 100)):
            assert sum(pattern) <= 100
            for x in pattern:
                used[x] = used.get(x, 0) + n
        assert used == counts
    assert sum(n for n, _ in plan) <= fewest_sequences(counts, 100) + 2
    # 60 needs 40, which only three pieces can fill exactly.
    assert plan_sequences({60: 5, 21: 5, 10: 5, 9: 5}, 100) == [(5, (60, 21, 10, 9))]
