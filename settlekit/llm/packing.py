"""Packing documents into fixed-length training sequences with as little waste as possible.

Tokenizing happens in the tasks; what leaves them is one row per piece with its length.
How the pieces combine depends only on how many there are of each length, at most
``capacity`` numbers however large the corpus is. The plan is made from these counts by
exact complements: the longest piece opens a sequence, and a single length, a pair or a
triple that fills the gap exactly is looked up and used as often as its counts allow;
only gaps that nothing fills exactly take the longest piece that fits. Pieces then find
their place by their rank among the pieces of their length, in a distributed join.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_path
from .byte_bpe import WHITE, byte_characters
from .memo import WordMemo, built_once

#: How the word-level BPE vocabulary cuts normalised text before merging.
PRETOKENS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{WHITE}\p{{L}}\p{{N}}]+")
#: The same for lowered ASCII text, which it cuts faster.
ASCII_PRETOKENS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\t-\r a-z0-9]+")
#: Words between the white space that the tokenizer drops. str.split() is faster, but drops
#: these controls too.
WORDS, CONTROLS = re.compile(rf"[^{WHITE}]+"), "\x1c\x1d\x1e\x1f"
PIECE_SCHEMA = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"


def _lowered(text: str) -> str:
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def _is_plain(low: str) -> bool:
    """Whether lowered text surely is what the tokenizer makes of it.

    Libraries disagree on which new characters are letters; Python calls those unprintable.
    """
    return low.isprintable() and unicodedata.is_normalized("NFC", low)


class WordTokenizer:
    """Token ids of whole texts, each distinct word being encoded once.

    For tokenizers that drop white space and treat the words between it separately.
    ``of_text`` returns the ids as little-endian unsigned 32-bit integers.
    """

    def __init__(self, source: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_buffer(source)
        self.tokenizer.encode_special_tokens = True
        # The same merges for pretokens, which need no normalising and cutting any more.
        self.merger = Tokenizer(self.tokenizer.model)
        self.merger.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.characters = dict(enumerate(byte_characters()))
        del self.characters[ord(" ")]
        size = self.tokenizer.get_vocab_size()
        self.ends_word = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])
        self.pretokens = WordMemo(self._encode_pretokens)
        # Encoding a new word costs far more than keeping it.
        self.words = WordMemo(self._encode_words, limit=100 << 20)

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _encode_pretokens(self, pretokens: list[str]) -> Iterator[bytes]:
        """Many at a time, joined by spaces and cut again after the word ends."""
        for i in range(0, len(pretokens), 64):
            some = pretokens[i : i + 64]
            joined = " ".join(some)
            if not joined.isascii():
                joined = joined.encode().decode("latin-1").translate(self.characters)
            ids = np.array(self.merger.encode_batch_fast([joined], add_special_tokens=False)[0].ids, dtype="<u4")
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            if len(ends) == len(some):
                packed = ids.tobytes()
                yield from [packed[a:b] for a, b in zip([0, *ends], ends)]
            else:
                yield from map(self._encode, some)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        # Upper and lower case share their pretokens where lowering is plain.
        lowered = _lowered("\n".join(words))
        lows = lowered.split("\n") if _is_plain(lowered.replace("\n", "")) else [
            low if _is_plain(low := _lowered(w)) else None for w in words
        ]
        pretokens = ASCII_PRETOKENS if lowered.isascii() else PRETOKENS
        # Letters alone are a single pretoken.
        cut = [None if low is None else low if low.isalpha() else pretokens.findall(low) for low in lows]
        known = self.pretokens.of([p for c in cut if c for p in ((c,) if isinstance(c, str) else c)])
        return [
            known[c] if isinstance(c, str) else self._encode(w) if c is None else b"".join([known[p] for p in c])
            for w, c in zip(words, cut)
        ]

    def of_text(self, text: str) -> bytes:
        words = WORDS.findall(text) if any(c in text for c in CONTROLS) else text.split()
        return b"".join(self.words.each(words))


def tokenized_pieces(spark: SparkSession, tokenizer_file: str, capacity: int, end_id: int):
    """A column function: text -> its pieces (piece, start, length, ids_crc32)."""
    with open(tokenizer_file, "rb") as f:
        source = spark.sparkContext.broadcast(f.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    @F.pandas_udf(PIECE_SCHEMA)
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = built_once("word tokenizer", source.value, WordTokenizer)
        step = 4 * capacity
        for texts in batches:
            found = []
            for text in texts:
                ids = tokenizer.of_text(text or "") + end
                found.append(
                    [
                        {"piece": i, "start": at // 4, "length": len(part := ids[at : at + step]) // 4, "ids_crc32": zlib.crc32(part)}
                        for i, at in enumerate(range(0, len(ids), step))
                    ]
                )
            yield pd.Series(found)

    return pieces


class Complements:
    """Which available lengths add up to a given sum: one, two or three of them.

    Availability is one bit per length, so looking up all pairs of a sum is a single
    intersection of the bits with their mirror image.
    """

    def __init__(self, counts: list[int]):
        self.counts, self.capacity = counts, len(counts) - 1
        self.there = sum(1 << n for n, c in enumerate(counts) if c)
        self.mirrored = sum(1 << (self.capacity - n) for n, c in enumerate(counts) if c)

    def take(self, length: int, times: int) -> None:
        self.counts[length] -= times
        if not self.counts[length]:
            self.there ^= 1 << length
            self.mirrored ^= 1 << (self.capacity - length)

    def longest(self, most: int) -> int:
        """The longest available length up to ``most``, or 0."""
        return max(0, (self.there & ((1 << (most + 1)) - 1)).bit_length() - 1)

    def pair(self, total: int) -> tuple[int, ...]:
        """Two available lengths adding up to ``total``, the longest possible first."""
        both = self.there & (self.mirrored >> (self.capacity - total))
        while both:
            a = both.bit_length() - 1
            if 2 * a < total:
                break
            if 2 * a != total or self.counts[a] > 1:
                return a, total - a
            both ^= 1 << a
        return ()

    def exact(self, total: int) -> tuple[int, ...]:
        """One, two or three available lengths adding up to ``total``, or nothing."""
        if self.counts[total]:
            return (total,)
        if found := self.pair(total):
            return found
        a = self.longest(total - 2)
        while 3 * a >= total:
            b = self.pair(total - a)
            if b and self.counts[a] > b.count(a):
                return a, *b
            a = self.longest(a - 1)
        return ()


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns (times, lengths) that use every piece once and never exceed ``capacity``.

    Each pattern is used until one of its lengths runs out, so the number of patterns
    depends on ``capacity``, not on the corpus.
    """
    left = Complements([counts.get(n, 0) for n in range(capacity + 1)])
    patterns = []
    while longest := left.longest(capacity):
        chosen, gap = [longest], capacity - longest
        left.take(longest, 1)
        while gap:
            if fill := left.exact(gap):
                more, gap = fill, 0
            elif best := left.longest(gap):
                more, gap = (best,), gap - best
            else:
                break
            for n in more:
                left.take(n, 1)
            chosen += more
        # The same combination again, as often as what is left allows.
        again = min(left.counts[n] // chosen.count(n) for n in set(chosen))
        if again:
            for n in set(chosen):
                left.take(n, again * chosen.count(n))
        patterns.append((1 + again, tuple(chosen)))
    return patterns


def pack_pieces(pieces: DataFrame, capacity: int, ranked_together: int = 1_000_000) -> DataFrame:
    """``pieces`` (doc_id, piece, length, ...) with their ``sequence_id`` and ``offset``.

    ``pieces`` must be stored data, since it is read repeatedly and must not change between.
    Pieces are ranked within their length by document and piece. A length that very many
    pieces share, such as that of full ones, is split into shards of about
    ``ranked_together`` pieces, so that no task ranks all of them.
    """
    spark = pieces.sparkSession
    # At most ``capacity`` rows, here and in the broadcast.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    split = spark.createDataFrame([(n, -(-c // ranked_together)) for n, c in counts.items()], "length long, shards long")
    shard = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.col("shards")).alias("shard")
    sharded = pieces.join(F.broadcast(split), "length").select(*pieces.columns, shard)
    # Besides one row for each length, there is one for every ``ranked_together`` pieces.
    counted = sharded.groupBy("length", "shard").agg(F.count("*").alias("n")).toPandas().sort_values(["length", "shard"])
    counted["before"] = counted.groupby("length")["n"].cumsum() - counted["n"]

    # Slot k of a pattern takes the next `times` pieces of its length: a range of ranks.
    used = dict.fromkeys(counts, 0)
    slots, sequence = [], 0
    for times, lengths in plan_sequences(counts, capacity):
        offset = 0
        for n in lengths:
            slots.append((n, used[n], used[n] + times, sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    # A shard's pieces meet the ranges that overlap its own range of ranks.
    ranges = pd.DataFrame(slots, columns=["length", "low", "high", "first_sequence", "offset"])
    table = {
        int(n): g.sort_values("low")[["low", "first_sequence", "offset"]].to_numpy(dtype="int64")
        for n, g in ranges.groupby("length")
    }
    starts = {(int(r.length), int(r.shard)): int(r.before) for r in counted.itertuples()}
    plan = spark.sparkContext.broadcast((table, starts))

    @F.pandas_udf("struct<sequence_id:long,offset:long>")
    def place(length: pd.Series, shard: pd.Series, rank: pd.Series) -> pd.DataFrame:
        table, starts = plan.value
        rank = rank.to_numpy() + np.array([starts[k] for k in zip(length, shard)], dtype="int64")
        out = np.zeros((len(rank), 2), dtype="int64")
        for n in set(length):
            rows = np.flatnonzero(length.to_numpy() == n)
            slot = table[n][np.searchsorted(table[n][:, 0], rank[rows], side="right") - 1]
            out[rows, 0] = slot[:, 1] + rank[rows] - slot[:, 0]
            out[rows, 1] = slot[:, 2]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    order = Window.partitionBy("length", "shard").orderBy("doc_id", "piece", "ids_crc32")
    ranked = sharded.withColumn("rank", F.row_number().over(order) - 1)
    placed = ranked.withColumn("place", place("length", "shard", "rank"))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 4096,
    end_id: int = 1,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Place all documents in sequences of at most ``capacity`` tokens.

    A document is its token ids and ``end_id``; a NULL or empty text is ``end_id`` alone.
    Only documents longer than ``capacity`` are cut, into full pieces and a rest. Returns
    doc_id, piece (from 0), start, length, ids_crc32 (of the piece's ids as little-endian
    unsigned 32-bit integers), sequence_id and offset. Repeated rows are packed as often
    as they occur, a NULL id is kept, other columns are ignored, and an empty table gives
    no rows.
    """
    spark = docs.sparkSession
    pieces = tokenized_pieces(spark, tokenizer_file, capacity, end_id)
    path = scratch_path(spark, "pieces")
    docs.select(F.col(doc_id).alias("doc_id"), F.explode(pieces(F.col(text))).alias("p")).select(
        "doc_id", "p.*"
    ).write.parquet(path)
    return pack_pieces(spark.read.parquet(path), capacity)
