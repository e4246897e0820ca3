"""A quality classifier: a factorisation machine over words, structure and metadata.

Each feature has a weight and a short vector; the score adds the weights and the inner
products of all pairs of vectors. By the sum-of-squares identity, the pairs cost no more
than the features themselves: half of (sum of v x) squared minus the sum of (v x) squared.
The model is fitted on a bounded sample of labelled texts and has a fixed size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 15
FACTORS = 8
#: Share of the features' total length that words, and structure with metadata, each get.
WORD_SHARE = 0.5

_UPPER = bytes(range(0x41, 0x5B))
_DIGITS = b"0123456789"
_SYMBOLS = b"#*$%&|<>{}[]\\^~_="
_ENDS = b"!?.,;:"


def _level(share: float) -> int:
    """A share from 0 to 1 as one of nine levels, finer towards 0."""
    return int(np.searchsorted((0.002, 0.01, 0.03, 0.08, 0.15, 0.3, 0.5, 0.8), share))


def features(text: str | None, n_chars: float | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a whole text and their values; the values' squares add up to 1.

    ``n_chars`` is the length that the metadata give, which may be missing.
    """
    raw = (text or "").encode()
    words = raw.lower().split()
    lines = [x for x in raw.split(b"\n") if x.strip()]
    size, n = max(len(raw), 1), max(len(words), 1)
    distinct = set(words)
    share = lambda characters: (len(raw) - len(raw.translate(None, characters))) / size
    structure = {
        "upper": _level(share(_UPPER)),
        "digits": _level(share(_DIGITS)),
        "symbols": _level(share(_SYMBOLS)),
        "marks": _level(share(_ENDS)),
        "exclaimed": _level(share(b"!")),
        "distinct": _level(len(distinct) / n),
        "repeated lines": _level(1 - len(set(lines)) / max(len(lines), 1)),
        "word length": min(int(len(raw) / n), 15),
        "words": len(words).bit_length(),
        "listed length": "none" if n_chars is None or n_chars != n_chars else int(max(n_chars, 0)).bit_length(),
    }
    named = [zlib.crc32(f"{k}={v}".encode()) % BUCKETS for k, v in structure.items()]
    hashed = np.unique(np.fromiter(map(xxhash.xxh32_intdigest, distinct), dtype="int64", count=len(distinct)) % BUCKETS)
    values = np.concatenate(
        [
            np.full(len(named), np.sqrt((1 - WORD_SHARE) / len(named))),
            np.full(len(hashed), np.sqrt(WORD_SHARE / max(len(hashed), 1))),
        ]
    )
    return np.concatenate([np.array(named, dtype="int64"), hashed]), values.astype("float32")


@dataclass
class FactorisationMachine:
    """``bias``, a weight and a vector per feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @property
    def taught(self) -> bool:
        """Whether there were examples: each of them moves weights away from 0."""
        return bool(self.weights.any())

    def margin(self, ids: np.ndarray, values: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The score before the logistic function, with the products that training reuses."""
        products = self.factors[ids] * values[:, None]
        total = products.sum(axis=0)
        pairs = 0.5 * float((total * total).sum() - (products * products).sum())
        return self.bias + float(self.weights[ids] @ values) + pairs, products, total

    def probability(self, text: str | None, n_chars: float | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.margin(*features(text, n_chars))[0], -30, 30))))


def fit(examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 6, rate: float = 0.15, seed: int = 7) -> FactorisationMachine:
    """Fit by stochastic gradient descent with a step size per feature (AdaGrad)."""
    draw = np.random.default_rng(seed)
    good = sum(y for *_, y in examples)
    machine = FactorisationMachine(
        float(np.log((good + 1) / (len(examples) - good + 1))),
        np.zeros(BUCKETS, dtype="float32"),
        draw.normal(0, 0.05, (BUCKETS, FACTORS)).astype("float32"),
    )
    weight_steps = np.full(BUCKETS, 1e-3, dtype="float32")
    factor_steps = np.full((BUCKETS, FACTORS), 1e-3, dtype="float32")
    for _ in range(epochs):
        for i in draw.permutation(len(examples)):
            ids, values, label = examples[i]
            margin, products, total = machine.margin(ids, values)
            error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - label
            slope = error * values + 1e-5 * machine.weights[ids]
            weight_steps[ids] += slope**2
            machine.weights[ids] -= rate * slope / np.sqrt(weight_steps[ids])
            slopes = error * values[:, None] * (total - products) + 1e-5 * machine.factors[ids]
            factor_steps[ids] += slopes**2
            machine.factors[ids] -= 0.3 * rate * slopes / np.sqrt(factor_steps[ids])
            machine.bias -= 0.01 * error
    return machine


def train_quality_model(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", n_chars: str = "n_chars",
    label: str = "quality", max_examples: int = 8000,
) -> FactorisationMachine:
    """Fit the classifier on at most ``max_examples`` labelled documents.

    The sample is drawn by a hash of the id, so reruns agree. Documents labelled both
    ways, and NULL ids or labels, don't teach. Without examples every text scores 0.5.
    """
    judged = (
        labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
        .groupBy(F.col(doc_id).alias("id"))
        .agg(F.min(label).alias("label"), F.max(label).alias("other"))
        .where("label = other")
    )
    # At most max_examples pairs of id and label: small enough to send to every task.
    chosen = F.broadcast(judged.select("id", "label").orderBy(F.xxhash64("id"), "id").limit(max_examples))
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(n_chars).alias("n_chars")).join(chosen, "id")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [features(t, c) for t, c in zip(b["text"], b["n_chars"])]
            yield pd.DataFrame(
                {"id": b["id"], "ids": [i.astype("<i4").tobytes() for i, _ in found], "vals": [v.tobytes() for _, v in found], "label": b["label"]}
            )

    got = rows.select("id", "text", F.col("n_chars").cast("double"), F.col("label").cast("int")).mapInPandas(
        describe, "id long, ids binary, vals binary, label int"
    )
    # An id may occur in any number of rows; one of them teaches.
    one = got.groupBy("id").agg(F.min(F.struct("ids", "vals", "label")).alias("e")).select("id", "e.*")
    examples = sorted((r["id"], bytes(r["ids"]), bytes(r["vals"]), r["label"]) for r in one.toLocalIterator())
    return fit([(np.frombuffer(i, "<i4"), np.frombuffer(v, "<f4"), y) for _, i, v, y in examples])


def quality_column(spark: SparkSession, model: FactorisationMachine):
    """A column function: (text, n_chars) -> probability that the text is of good quality."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, sizes in batches:
            yield pd.Series([shared.value.probability(t, n) for t, n in zip(texts, sizes)], dtype="float64")

    return score


def training_fold(doc_id: str = "doc_id", folds: int = 4, held_out: int = 2):
    """Whether a document's label may teach: its id's checksum falls outside the held-out fold."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds != held_out


def score_quality(
    docs: DataFrame, model: FactorisationMachine, threshold: float = 0.7, doc_id: str = "doc_id", text: str = "text", n_chars: str = "n_chars"
) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``threshold`` on) per row.

    NULL texts are scored like empty ones; repeated rows and NULL ids give a row each, other
    columns are ignored and an empty table gives no rows.
    """
    score = quality_column(docs.sparkSession, model)
    return docs.select(
        F.col(doc_id).alias("doc_id"),
        (~training_fold(doc_id)).alias("held_out"),
        score(F.col(text), F.col(n_chars).cast("double")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, model: FactorisationMachine, threshold: float = 0.7, text: str = "text", n_chars: str = "n_chars") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``.

    A model without examples can't tell good from bad and keeps all rows.
    """
    if not model.taught:
        return docs
    return docs.where(quality_column(docs.sparkSession, model)(F.col(text), F.col(n_chars).cast("double")) >= threshold)
