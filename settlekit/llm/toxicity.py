"""Toxic passages: stretches of a text whose words are far likelier in toxic texts.

Every word has log-odds of being toxic, from the number of labelled texts of both kinds that
hold it. The Dirichlet prior of a word is what its beginning tells, and so on down to the
first letters: rare words and inflected forms borrow from their stem. One pass over a text
finds every passage whose log-odds, less a small price per word, add up to a local maximum.

Long clean texts have such passages too, by chance. How high they score follows an extreme
value distribution, fitted on the labelled clean texts; a text's passages together then have
a probability of arising by chance, from which its score comes.
"""

from __future__ import annotations

import math
import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .memo import WordMemo, built_once

WORDS = re.compile(r"[^\W\d_]+")
#: Lengths of the beginnings that a word borrows from.
STEMS = range(3, 9)
RESULT = "score double, passages array<struct<start:int,end:int,score:double>>"


def beginnings(word: str) -> list[str]:
    """What a word's evidence comes from, general to specific; the whole word ends in a mark."""
    return [*(word[:n] for n in STEMS if n <= len(word)), word + "$"]


def passages(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Every maximal scoring stretch: first word, end, and sum.

    No stretch can be extended or cut to gain, and none overlap. Each candidate remembers the
    last one before it that begins at a lower total, so the work is linear.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []  # start, end, totals there, candidate before
    for at in np.flatnonzero(scores > 0).tolist():
        start, low, high = at, total[at], total[at + 1]
        before = len(found) - 1
        while True:
            while before >= 0 and found[before][2] >= low:
                before = found[before][4]
            if before < 0 or found[before][3] >= high:
                break
            # The stretch between pays: what lies there becomes one candidate.
            start, low = found[before][0], found[before][2]
            del found[before:]
            before = len(found) - 1
        found.append((start, at + 1, low, high, before))
    return [(a, b, float(high - low)) for a, b, low, high, _ in found]


def word_values(words: list[str], log_odds: dict[str, float], price: float) -> np.ndarray:
    """What each word of a text adds to a passage. The k-th use of a telling word counts 1/k."""
    values = np.fromiter(map(log_odds.__getitem__, words), dtype="float64", count=len(words))
    times: dict[str, int] = {}
    for at in np.flatnonzero(values > 0).tolist():
        times[words[at]] = k = times.get(words[at], 0) + 1
        values[at] /= k
    return values - price


@dataclass(frozen=True)
class ToxicityModel:
    """Evidence per beginning, and how passages score by chance.

    ``seen`` gives the numbers of toxic and of clean texts with a word of that beginning.
    A passage scoring ``s`` in ``n`` words arises ``scale * n * exp(-decay * s)`` times by chance.
    """

    toxic: int = 0
    clean: int = 0
    seen: dict[str, tuple[int, int]] = field(default_factory=dict)
    decay: float = 1.0
    scale: float = 1.0
    #: A text scores 0.5 if its passages arise by chance as often as this.
    level: float = 1e-3
    #: Texts that a prior counts as, and the price of a word in a passage.
    prior: float = 10.0
    price: float = 0.8

    def log_odds(self, word: str, without: int | None = None) -> float:
        """How much likelier texts with ``word`` are toxic; ``without`` leaves out one text of that label."""
        toxic, clean = self.toxic - (without == 1), self.clean - (without == 0)
        base = share = (toxic + 0.5) / (toxic + clean + 1)
        for part in beginnings(word):
            t, c = self.seen.get(part, (0, 0))
            t, c = t - (without == 1), c - (without == 0)
            if t + c < 2:
                break  # one text tells about itself only
            share = (t + self.prior * share) / (t + c + self.prior)
        return math.log(share / (1 - share)) - math.log(base / (1 - base))

    def chance(self, found: list[tuple[int, int, float]], n: int) -> float:
        """Logarithm of the probability that ``n`` clean words hold passages like the best ones."""
        weights = sorted((self.decay * s - math.log(self.scale * n) for *_, s in found), reverse=True)
        least, total = 0.0, 0.0
        for r, weight in enumerate(weights, 1):
            total += weight
            if weight <= 0:
                break
            # The r best together (sum statistics of independent segments).
            tail = -total + (r - 1) * math.log(total) - math.lgamma(r + 1) - math.lgamma(r)
            least = min(least, tail)
        return least

    def score(self, chance: float) -> float:
        """From 0 to 1, with 0.5 at ``level``."""
        return 1 / (1 + math.exp(min(700.0, max(-700.0, chance - math.log(self.level)))))


def judge(text: str, model: ToxicityModel, memo: WordMemo) -> tuple[float, list[dict]]:
    """Score of a whole text, and its passages that hardly arise by chance."""
    lowered = text.lower()
    words = WORDS.findall(lowered)
    if not words:
        return model.score(0.0), []
    found = passages(word_values(words, memo.of(words), model.price))
    chance = model.chance(found, len(words))
    telling = [f for f in found if model.decay * f[2] - math.log(model.scale * len(words)) > 0]
    if not telling:
        return model.score(chance), []
    # Offsets count code points of the text; lowering can change lengths in rare scripts.
    where, most = [m.span() for m in WORDS.finditer(lowered)], len(text)
    return model.score(chance), [
        {"start": min(where[a][0], most), "end": min(where[b - 1][1], most), "score": s} for a, b, s in telling
    ]


def fit_chance(sizes: np.ndarray, best: np.ndarray) -> tuple[float, float]:
    """Decay and scale of the extreme value distribution that fits best (maximum likelihood)."""
    if len(best) < 2 or not best.any():
        return 1.0, 1.0
    decays = np.geomspace(0.05, 20, 400)
    scales = len(best) / (sizes * np.exp(-np.outer(decays, best))).sum(axis=1)
    at = int((np.log(scales * decays) * len(best) - decays * best.sum()).argmax())
    return float(decays[at]), float(scales[at])


def fit_level(chances: np.ndarray, toxic: np.ndarray, default: float) -> float:
    """The level that tells most labelled texts apart, amid the levels that do so equally well."""
    order = np.argsort(chances, kind="stable")
    ordered, labels = chances[order], toxic[order]
    if not labels.any() or labels.all():
        return default
    # Errors if the first k texts are called toxic: clean ones among them, toxic ones behind.
    errors = np.concatenate([[0], np.cumsum(1 - labels)]) + labels.sum() - np.concatenate([[0], np.cumsum(labels)])
    bounds = np.concatenate([[ordered[0] - 1], ordered, [0.0]])
    # No cut runs between equal values.
    errors = np.where(bounds[1:] > bounds[:-1], errors, len(labels) + 1)
    k = int(errors.argmin())
    return float(np.exp(max((bounds[k] + bounds[k + 1]) / 2, -600.0)))


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
    max_examples: int = 8000,
) -> ToxicityModel:
    """Fit the model on at most ``max_examples`` labelled texts, drawn by a hash of the id.

    Copies of a text teach once, and each text a word once. Documents labelled both ways, NULL
    or empty texts, NULL ids and NULL labels don't teach. The distribution of chance passages
    is fitted on the same texts, each judged as if it had not taught.
    """
    judged = (
        labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
        .groupBy(F.col(doc_id).alias("id"))
        .agg(F.min(label).cast("int").alias("label"), F.max(label).cast("int").alias("other"))
        .where("label = other")
    )
    # At most max_examples pairs of id and label: small enough to send to every task.
    chosen = F.broadcast(judged.select("id", "label").orderBy(F.xxhash64("id"), "id").limit(max_examples))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("text != ''").join(chosen, "id")
    sample = texts.groupBy(F.xxhash64("text").alias("h")).agg(F.min_by(F.struct("text", "label"), F.struct("id", "label")).alias("s")).select("s.*")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, list[int]] = {"": [0, 0]}
        for batch in batches:
            for t, y in zip(batch["text"], batch["label"]):
                for part in {b for w in set(WORDS.findall(t.lower())) for b in beginnings(w)} | {""}:
                    seen.setdefault(part, [0, 0])[1 - y] += 1
        yield pd.DataFrame([(k, *v) for k, v in seen.items()], columns=["part", "toxic", "clean"])

    counted = sample.mapInPandas(count, "part string, toxic long, clean long").groupBy("part").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    ).where("toxic + clean > 1 OR part = ''").toPandas()
    seen = dict(zip(counted["part"], zip(counted["toxic"].tolist(), counted["clean"].tolist())))
    toxic, clean = seen.pop("", (0, 0))
    if not toxic or not clean:
        return ToxicityModel()
    # Words of one subject or of copied passages occur together: more texts, more chance hits.
    model = ToxicityModel(toxic, clean, seen, prior=max(1.0, 0.3 * math.sqrt(toxic + clean)))
    shared = sample.sparkSession.sparkContext.broadcast(pickle.dumps(model))

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = pickle.loads(shared.value)
        memos = [WordMemo(lambda words, y=y: [own.log_odds(w, without=y) for w in words]) for y in (0, 1)]
        for batch in batches:
            rows = []
            for t, y in zip(batch["text"], batch["label"]):
                words = WORDS.findall(t.lower())
                rows.append((y, len(words), [s for *_, s in passages(word_values(words, memos[y].of(words), own.price))]))
            yield pd.DataFrame(rows, columns=["label", "n", "found"])

    # One row per example, with the scores of its passages.
    rows = [r for r in sample.mapInPandas(look, "label int, n long, found array<double>").collect() if r["n"]]
    ordinary = [(r["n"], max(r["found"], default=0.0)) for r in rows if not r["label"]]
    decay, scale = fit_chance(*np.array(ordinary, dtype="float64").reshape(-1, 2).T)
    model = replace(model, decay=decay, scale=scale)
    chances = np.array([model.chance([(0, 0, s) for s in r["found"]], r["n"]) for r in rows])
    return replace(model, level=fit_level(chances, np.array([r["label"] for r in rows]), model.level))


def toxicity_column(spark: SparkSession, model: ToxicityModel):
    """A column function: text -> struct of score (0 to 1) and passages (start, end, score)."""
    shared = spark.sparkContext.broadcast(pickle.dumps(model))

    def with_memo(source: bytes) -> tuple[ToxicityModel, WordMemo]:
        own = pickle.loads(source)
        return own, WordMemo(lambda words: map(own.log_odds, words))

    @F.pandas_udf(RESULT)
    def look(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own, memo = built_once("toxicity model", shared.value, with_memo)
        for texts in batches:
            yield pd.DataFrame([judge(t or "", own, memo) for t in texts], columns=["score", "passages"])

    return look


def training_fold(doc_id: str = "doc_id", folds: int = 5, held_out: int = 0):
    """Whether a document's label may teach: its id's checksum falls outside the held-out fold."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds != held_out


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``held_out``, ``score``, ``predicted`` (1 from ``threshold`` on) and ``passages``.

    Passages are those that hardly arise by chance, as code points of the whole text. NULL
    texts count as empty and have none; repeated rows and NULL ids give a row each, other
    columns are ignored, and an empty table gives no rows.
    """
    look = toxicity_column(docs.sparkSession, model)
    return docs.select(
        F.col(doc_id).alias("doc_id"), (~training_fold(doc_id)).alias("held_out"), look(F.col(text)).alias("t")
    ).select("doc_id", "held_out", "t.score", (F.col("t.score") >= threshold).cast("int").alias("predicted"), "t.passages")
