"""Fill-in-the-middle: documents rearranged so that a model learns to insert text.

A document is cut at two places, between tokens, into prefix, middle and suffix, and the
middle moves to the end. Texts are never cut up or copied for that: a document is a table of
pieces, each a range of an unchanging buffer (the text or the sentinels). Cutting splits a
piece, arranging reorders pieces, and restoring applies the inverse order to the output,
whose pieces lie between its sentinels. Digests read the pieces one after the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Code points that are encoded at a time for a digest.
BLOCK = 1 << 20
PREFIX, MIDDLE, SUFFIX = range(3)
RESULT = "n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"


class Piece(NamedTuple):
    """The characters from ``start`` to ``end`` of ``buffer``."""

    buffer: str
    start: int
    end: int

    def cut(self, *places: int) -> list["Piece"]:
        """The piece split at places of its buffer, in order."""
        bounds = [self.start, *places, self.end]
        return [Piece(self.buffer, a, b) for a, b in zip(bounds, bounds[1:])]


def joined(pieces: list[Piece]) -> str:
    return "".join([p.buffer[p.start : p.end] for p in pieces])


def digest(pieces: list[Piece]) -> str:
    """SHA-256 of the pieces' UTF-8 bytes, without joining them."""
    sha = hashlib.sha256()
    for buffer, start, end in pieces:
        for at in range(start, end, BLOCK):
            sha.update(buffer[at : min(at + BLOCK, end)].encode())
    return sha.hexdigest()


@dataclass(frozen=True)
class Arrangements:
    """Sentinels, the order of the parts in each form, and how often forms are used.

    ``sentinels`` stand before prefix, middle and suffix. Out of 100 documents, ``rearranged``
    on average change their form; of 100 of these, ``suffix_first`` take the form ``spm``.
    """

    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    rearranged: int = 90
    suffix_first: int = 20
    seed: int = 1
    orders = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

    def __post_init__(self):
        first = {s[:1] for s in self.sentinels}
        if len(set(self.sentinels)) < 3 or len(first) > 1 or any(s.count(s[:1]) != 1 for s in self.sentinels):
            raise ValueError("sentinels must differ and share a first character that they hold only there")

    def numbers(self, doc_id: str) -> list[int]:
        """Four numbers that depend on nothing but the seed and the id."""
        drawn = hashlib.sha256(f"{self.seed}:{doc_id}".encode()).digest()
        return [int.from_bytes(drawn[k : k + 4]) for k in range(0, 16, 4)]

    def form(self, text: str, numbers: list[int]) -> str:
        if not text or numbers[2] % 100 >= self.rearranged or any(s in text for s in self.sentinels):
            return "plain"
        return "spm" if numbers[3] % 100 < self.suffix_first else "psm"

    def arrange(self, parts: list[Piece], form: str) -> list[Piece]:
        """Prefix, middle and suffix in the order of ``form``, each behind its sentinel."""
        marks = [Piece(s, 0, len(s)) for s in self.sentinels]
        return [piece for k in self.orders[form] for piece in (marks[k], parts[k])]

    def restore(self, output: str, form: str) -> list[Piece]:
        """The original text's pieces, found in ``output`` by its sentinels."""
        whole = Piece(output, 0, len(output))
        if form == "plain":
            return [whole]
        order, places, at = self.orders[form], [], 0
        for k in order:
            start = output.index(self.sentinels[k], at)
            at = start + len(self.sentinels[k])
            places += [start, at]
        parts = whole.cut(*places)[2::2]
        return [parts[order.index(k)] for k in (PREFIX, MIDDLE, SUFFIX)]


def token_starts(text: str) -> np.ndarray:
    """Where the tokens of ``text`` begin: runs of A-Z and a-z, and all other characters."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    letter = ((codes | 32) - np.uint32(97)) < 26
    inside = letter.copy()
    inside[1:] &= letter[:-1]
    inside[:1] = False
    return np.flatnonzero(~inside)


def rearrange(doc_id: str, text: str, how: Arrangements) -> tuple[int, str, list[Piece], list[Piece]]:
    """Number of tokens, form, the parts (none if plain) and the output's pieces."""
    starts, numbers = token_starts(text), how.numbers(doc_id)
    n, form, whole = len(starts), how.form(text, numbers), Piece(text, 0, len(text))
    if form == "plain":
        return n, form, [], [whole]
    # A cut after k tokens lies where token k begins, or at the end.
    cuts = sorted(numbers[k] % (n + 1) for k in (0, 1))
    parts = whole.cut(*[int(starts[k]) if k < n else len(text) for k in cuts])
    return n, form, parts, how.arrange(parts, form)


def fill_in_middle(docs: DataFrame, how: Arrangements = Arrangements(), doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every whole text of ``docs``, rearranged to train insertion.

    Columns: doc_id, n (tokens), form (``psm``, ``spm`` or ``plain``), prefix_chars and
    middle_chars (code points; NULL if plain), output and output_sha256. The cuts and the form
    depend on the seed and the id alone, so reruns agree. A text that is empty or holds a
    sentinel stays plain. NULL texts count as empty, NULL ids as empty text; repeated rows give
    repeated results, other columns are ignored and an empty table gives no rows.
    """

    @F.pandas_udf(RESULT)
    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for ids, texts in batches:
            rows = []
            for i, t in zip(ids, texts):
                n, form, parts, output = rearrange(i, t, how)
                sizes = [p.end - p.start for p in parts[:2]] or [None, None]
                rows.append((n, form, *sizes, joined(output), digest(output)))
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT.split(", ")])
            yield out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    blank = F.lit("")
    made = run(F.coalesce(F.col(doc_id).cast("string"), blank), F.coalesce(F.col(text), blank))
    return docs.select(F.col(doc_id).alias("doc_id"), made.alias("made")).select("doc_id", "made.*")


def restored_columns(how: Arrangements = Arrangements()):
    """Column functions (output, form) -> the original text, and -> its SHA-256."""

    @F.pandas_udf("string")
    def text(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([joined(how.restore(o, f)) for o, f in zip(outputs, forms)], dtype=object)

    @F.pandas_udf("string")
    def sha256(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([digest(how.restore(o, f)) for o, f in zip(outputs, forms)], dtype=object)

    return text, sha256


def rearrangement_digests(docs: DataFrame, how: Arrangements = Arrangements()) -> DataFrame:
    """``fill_in_middle`` without its texts, and the digest of what the outputs restore to.

    ``restored_sha256`` equals the digest of the original text if nothing was lost.
    """
    _, sha256 = restored_columns(how)
    return fill_in_middle(docs, how).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", sha256("output", "form").alias("restored_sha256")
    )
