"""Token counts under a Unigram vocabulary, without building the tokens.

An Aho-Corasick automaton enumerates the vocabulary pieces that end at each character;
dynamic programming carries the best score and its number of pieces. Ties go to the
longer last piece and an unknown character scores ten below the worst piece, counted as
its bytes: the rules of sentencepiece, so the counts equal the lengths of its encodings.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .memo import WordMemo, built_once

SPACE = "▁"


def unigram_vocabulary(source: bytes) -> dict[str, float]:
    """The pieces of a sentencepiece model file with Unigram scores.

    The file lists pieces from frequent to rare; by Zipf's law the log-probability falls
    with the logarithm of the rank. Scores are rounded to sixteenths: sums of such numbers
    carry no rounding error, so ties are true ties.
    """
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto.FromString(source)
    normal = [p.piece for p in model.pieces if p.type == proto.ModelProto.SentencePiece.NORMAL]
    return {piece: -round(16 * math.log(rank + 2)) / 16 for rank, piece in enumerate(normal)}


class TokenCounter:
    """Counts the pieces of the best segmentation of texts."""

    def __init__(self, vocabulary: dict[str, float]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(vocabulary.values()) - 10
        # Text may be cut before a run of spaces unless a piece continues across it.
        crosses = any(SPACE in p.lstrip(SPACE) or (len(p) > 1 and "\n" in p) for p in vocabulary)
        self.chunk = re.compile(r".+" if crosses else rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n", re.S)
        self.chunks = WordMemo(lambda chunks: map(self.count_chunk, chunks))

    def count_chunk(self, chunk: str) -> int:
        scores, counts = [0.0], [0]
        matches = self.automaton.iter(chunk)
        at, found = next(matches, (len(chunk), None))
        for end, character in enumerate(chunk):
            # Candidates ending here, the longest first: only a better score replaces it.
            best, pieces, longest, single = -math.inf, 0, 0, False
            while at == end:
                length, score = found
                single |= length == 1
                score += scores[end + 1 - length]
                if score > best or (score == best and length > longest):
                    best, pieces, longest = score, counts[end + 1 - length] + 1, length
                at, found = next(matches, (len(chunk), None))
            if not single and scores[end] + self.unknown > best:
                best, pieces = scores[end] + self.unknown, counts[end] + len(character.encode())
            scores.append(best)
            counts.append(pieces)
        return counts[-1]

    def count(self, text: str) -> int:
        if not text:
            return 0
        chunks = self.chunk.findall(SPACE + text.replace(" ", SPACE))
        return sum(map(self.chunks.of(chunks).__getitem__, chunks))


def token_count_column(spark: SparkSession, model_file: str):
    """A column function: text -> number of tokens; NULL and empty texts have none."""
    with open(model_file, "rb") as f:
        source = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = built_once("token counter", source.value, lambda s: TokenCounter(unigram_vocabulary(s)))
        for texts in batches:
            yield pd.Series([counter.count(t or "") for t in texts], dtype="int64")

    return count


def count_tokens(docs: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``n_chars`` of every whole text, one row per row."""
    count = token_count_column(docs.sparkSession, model_file)
    return docs.select(
        F.col(doc_id).alias("doc_id"),
        count(F.col(text)).alias("n_tokens"),
        F.coalesce(F.char_length(F.col(text)), F.lit(0)).cast("long").alias("n_chars"),
    )
