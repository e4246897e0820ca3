"""Byte-level BPE: texts to token ids and back, from a file of ranked byte strings.

The ranks are turned into a sentencepiece BPE model: each byte is written as one
printable character, each token becomes a piece whose score is its negative rank, and
text is left as it is. Merging the best-scored pair first is then the same as merging
the pair of lowest rank. Decoding looks up the bytes of each id.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .memo import WordMemo, built_once

#: Unicode white space, which is what the split pattern's \s stands for.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The usual split of text before merging; each match is encoded separately.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
)
#: Cuts text where SPLIT always cuts: a word with at most one space before it, or space.
_CHUNKS = re.compile(rf" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]")


def byte_characters() -> list[str]:
    """A printable character for each byte: itself if it is one, else from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def read_ranks(source: bytes) -> dict[bytes, int]:
    """Token bytes and ranks from lines of base64 and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, source.splitlines()) if token}


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """The ranks as a serialised sentencepiece BPE model; piece k has the k-th rank."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    to_text = dict(enumerate(byte_characters()))
    model = proto.ModelProto()
    for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
        model.pieces.add(piece=token.decode("latin-1").translate(to_text), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = proto.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class ByteDecoder:
    """The bytes of each id; all that decoding needs."""

    def __init__(self, ranks: dict[bytes, int]):
        self.bytes_of = {rank: token for token, rank in ranks.items()}

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, source: bytes):
        from sentencepiece import SentencePieceProcessor

        self.ranks = read_ranks(source)
        self.model = SentencePieceProcessor(model_proto=sentencepiece_model(self.ranks))
        self.rank_of_piece = np.array(sorted(self.ranks.values()), dtype="<u4")
        self.decoder = ByteDecoder(self.ranks)
        self.characters = dict(enumerate(byte_characters()))
        self.split = regex.compile(SPLIT)
        self.pretokens = WordMemo(self._encode_pretokens)
        self.chunks = WordMemo(self._encode_chunks)

    def _encode_pretokens(self, pretokens: list[str]) -> Iterator[bytes]:
        raw = [p.encode() for p in pretokens]
        mapped = [r.decode("latin-1").translate(self.characters) for r in raw]
        for r, pieces in zip(raw, self.model.encode(mapped, num_threads=1)):
            # A pretoken that is itself a token stays whole, whatever the merges say.
            whole = self.ranks.get(r)
            yield (np.array([whole], dtype="<u4") if whole is not None else self.rank_of_piece[pieces]).tobytes()

    def _encode_chunks(self, chunks: list[str]) -> Iterator[bytes]:
        cut = [self.split.findall(c) for c in chunks]
        known = self.pretokens.of([p for c in cut for p in c])
        return (b"".join([known[p] for p in c]) for c in cut)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        chunks = _CHUNKS.findall(text)
        return b"".join(map(self.chunks.of(chunks).__getitem__, chunks))

    def decode(self, ids: bytes) -> bytes:
        return self.decoder.decode(ids)


def byte_bpe_columns(spark: SparkSession, ranks_file: str):
    """Two column functions: text -> packed ids (binary), packed ids -> bytes (binary).

    Ids are little-endian unsigned 32-bit integers. NULL and empty texts give no ids, and
    no ids decode to no bytes. No special tokens are recognised.
    """
    with open(ranks_file, "rb") as f:
        source = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = built_once("byte bpe", source.value, ByteBpe)
        for texts in batches:
            yield pd.Series([bpe.encode(t or "") for t in texts], dtype=object)

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = built_once("byte decoder", source.value, lambda s: ByteDecoder(read_ranks(s)))
        for packed in batches:
            yield pd.Series([decoder.decode(p or b"") for p in packed], dtype=object)

    return encode, decode


def round_trip_column(spark: SparkSession, ranks_file: str):
    """A column function: text -> n_tokens, ids_sha256 and decoded_sha256.

    Encodes and decodes in one step, so neither ids nor decoded bytes leave the task.
    """
    with open(ranks_file, "rb") as f:
        source = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = built_once("byte bpe", source.value, ByteBpe)
        for texts in batches:
            rows = []
            for text in texts:
                ids = bpe.encode(text or "")
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests


def encoding_digests(docs: DataFrame, ranks_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text and decode the ids again; return digests of both.

    Columns: doc_id, n_tokens, ids_sha256 and decoded_sha256. The last equals the digest
    of the text's UTF-8 bytes if nothing was lost. A NULL text counts as empty, repeated rows
    and NULL ids give a row each, other columns are ignored and an empty table gives no rows.
    """
    digests = round_trip_column(docs.sparkSession, ranks_file)
    return docs.select(F.col(doc_id).alias("doc_id"), digests(F.col(text)).alias("d")).select("doc_id", "d.*")
