"""Language identification for texts that may mix languages.

Every word gets a score per language from its character n-grams, with only those
languages as candidates that are written in the word's script. A Viterbi pass over the
words, with a penalty for each switch, labels spans; the text's language is the one that
covers most letters. The model is a table of fixed size, counted by Spark over a bounded
sample of labelled texts.
"""

from __future__ import annotations

import pickle
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .memo import WordMemo, built_once

BUCKETS = 1 << 16
RESULT = "struct<lang:string,score:double,spans:array<struct<lang:string,start:int,end:int>>>"
WORDS = re.compile(r"[^\W\d_]+")

#: First code point of each range and the script its letters belong to.
SCRIPT_RANGES = (
    (0x0000, "latin"),
    (0x0370, "greek"),
    (0x0400, "cyrillic"),
    (0x0530, "armenian"),
    (0x0590, "hebrew"),
    (0x0600, "arabic"),
    (0x0900, "indic"),
    (0x0E00, "thai"),
    (0x0E80, "other"),
    (0x10A0, "georgian"),
    (0x1100, "hangul"),
    (0x1200, "ethiopic"),
    (0x1380, "other"),
    (0x1E00, "latin"),
    (0x1F00, "greek"),
    (0x2000, "other"),
    (0x3040, "kana"),
    (0x3100, "other"),
    (0x3130, "hangul"),
    (0x3190, "other"),
    (0x3400, "han"),
    (0xA000, "other"),
    (0xAC00, "hangul"),
    (0xD7B0, "other"),
    (0xF900, "han"),
    (0xFB00, "other"),
    (0x20000, "han"),
)
_STARTS = [start for start, _ in SCRIPT_RANGES]


def script_of(word: str) -> str:
    """The script of a word's first letter."""
    return SCRIPT_RANGES[bisect_right(_STARTS, ord(word[0])) - 1][1]


def ngram_buckets(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed n-grams of two, three and four characters, word ends included.

    For each length: the bucket of the n-gram that starts at each character of all words
    with their end marks, one word after the other, and whether it lies within its word.
    """
    codes = np.frombuffer("".join([f"^{w}$" for w in words]).encode("utf-32-le"), dtype="<u4").astype("uint64")
    sizes = np.fromiter(map(len, words), dtype="int64", count=len(words)) + 2
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(codes))
    hashes = codes
    for n in (2, 3, 4):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + np.append(codes[n - 1 :], np.zeros(n - 1, dtype="uint64"))
        yield (hashes * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(48)).astype("int64") % BUCKETS, left >= n


@dataclass(frozen=True)
class LanguageModel:
    """What the labelled texts teach.

    ``scores[b, k]`` is the log-probability of n-gram bucket ``b`` in language ``k``;
    ``scripts[k]`` holds the scripts that language ``k`` is written in.
    """

    languages: tuple[str, ...]
    scores: np.ndarray
    scripts: tuple[frozenset[str], ...]
    switch_penalty: float = 20.0

    def word_scores(self, words: list[str]) -> Iterator[bytes]:
        """Per word: the log-probability of each language, up to a common term.

        Packed as 32-bit floats; one more tells how many letters the word has.
        """
        starts = np.cumsum([0] + [len(w) + 2 for w in words[:-1]])
        total = sum(self.scores[b] * inside[:, None] for b, inside in ngram_buckets(words))
        total = np.add.reduceat(total, starts, axis=0)
        known = {s: [s in own for own in self.scripts] for s in {s for _, s in SCRIPT_RANGES}}
        written = np.array([known[script_of(w)] for w in words])
        letters = np.array([len(w) if any(map(str.isalpha, w)) else 0 for w in words])
        # Words in a script that no language uses, or without letters, favour none.
        total = np.where(written, total, -np.inf)
        total[~written.any(axis=1) | (letters == 0)] = 0
        total = np.maximum(total - total.max(axis=1, keepdims=True), -20)
        yield from map(np.ndarray.tobytes, np.column_stack([total, letters]).astype("float32"))


def switch_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each row if every change of language costs ``penalty``."""
    best = int(scores.sum(axis=0).argmax())
    # What other languages gain over the best one. A stretch at either end costs at least
    # half a switch and one between others a whole switch; if none gains that, none pays off.
    gains = np.zeros((len(scores) + 1, scores.shape[1]))
    np.cumsum(scores - scores[:, [best]], axis=0, out=gains[1:])
    at_ends = max(gains.max(), (gains[-1] - gains).max())
    if 2 * at_ends <= penalty and (gains - np.minimum.accumulate(gains, axis=0)).max() <= penalty:
        return np.full(len(scores), best)
    value, back = [0.0] * scores.shape[1], []
    for row in scores.tolist():
        top = max(value)
        leader = value.index(top)
        back.append([k if v >= top - penalty else leader for k, v in enumerate(value)])
        value = [max(v, top - penalty) + s for v, s in zip(value, row)]
    at, path = value.index(max(value)), []
    for came in reversed(back):
        path.append(at)
        at = came[at]
    return np.array(path[::-1])


def _identify(text: str | None, model: LanguageModel, memo: WordMemo) -> dict:
    unknown = {"lang": "und", "score": 0.0, "spans": []}
    lowered = (text or "").lower()
    words = WORDS.findall(lowered)
    if not words or not model.languages:
        return unknown
    packed = b"".join(map(memo.of(words).__getitem__, words))
    table = np.frombuffer(packed, dtype="float32").reshape(len(words), -1).astype("float64")
    letters = table[:, -1]
    if not letters.any():
        return unknown
    path = switch_path(table[:, :-1], model.switch_penalty)
    covered = np.bincount(path, weights=letters, minlength=len(model.languages))
    best = int(covered.argmax())
    # How sure the words of the winning language are, times the share they cover.
    totals = table[path == best, :-1].sum(axis=0, dtype="float64")
    sure = 1 / np.exp(np.maximum(totals - totals[best], -700)).clip(max=1e9).sum()
    # Offsets count code points of the text; lowering can change lengths in rare scripts.
    source = text if len(text) == len(lowered) else lowered
    turns = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), len(path)]
    if len(turns) == 2:
        first = WORDS.search(lowered).start()
        ends = [(first, lowered.rindex(words[-1]) + len(words[-1]))]
    else:
        where = [m.span() for m in WORDS.finditer(lowered)]
        ends = [(where[a][0], where[b - 1][1]) for a, b in zip(turns, turns[1:])]
    spans = [
        {"lang": model.languages[path[a]], "start": s, "end": min(e, len(source))} for a, (s, e) in zip(turns, ends)
    ]
    return {"lang": model.languages[best], "score": float(sure * covered[best] / letters.sum()), "spans": spans}


def language_column(spark: SparkSession, model: LanguageModel):
    """A column function: text -> struct of lang, score (0 to 1) and labelled spans.

    A NULL text, or one without letters, is ``und`` with score 0 and no spans.
    """
    shared = spark.sparkContext.broadcast(pickle.dumps(model))

    def with_memo(source: bytes) -> tuple[LanguageModel, WordMemo]:
        model = pickle.loads(source)
        return model, WordMemo(model.word_scores)

    @F.pandas_udf(RESULT)
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model, memo = built_once("language model", shared.value, with_memo)
        for texts in batches:
            yield pd.DataFrame([_identify(t, model, memo) for t in texts], columns=["lang", "score", "spans"])

    return identify


def train_language_model(
    labelled: DataFrame, text: str = "text", lang: str = "lang", texts_per_language: int = 2000
) -> LanguageModel:
    """Count character n-grams per language over a bounded sample of ``labelled``.

    About ``texts_per_language`` different texts of each language are used (all, if there
    are fewer), chosen by a hash of the text so that reruns agree. Copies of a text teach
    once. Rows with a NULL or empty text or NULL language are left out; without any, the
    model knows no language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text != '' AND lang IS NOT NULL")
    different = rows.select("lang", F.xxhash64("text")).distinct()
    sizes = {r["lang"]: r["n"] for r in different.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0), dtype="float32"), ())
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, texts_per_language / sizes[k]))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = rows.where(draw < F.element_at(share, F.col("lang"))).distinct()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams: dict[str, np.ndarray] = {}
        scripts: Counter = Counter()
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                words = Counter(w for t in texts for w in WORDS.findall(t.lower()))
                if not words:
                    continue
                for word, n in words.items():
                    scripts[lang, script_of(word)] += n
                counts = grams.setdefault(lang, np.zeros(BUCKETS))
                times = np.repeat(list(words.values()), [len(w) + 2 for w in words])
                for buckets, inside in ngram_buckets(list(words)):
                    counts += np.bincount(buckets, weights=times * inside, minlength=BUCKETS)
        for lang, counts in grams.items():
            used = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "feature": used.astype(str), "n": counts[used].astype("int64")})
        if scripts:
            yield pd.DataFrame([(k, s, n) for (k, s), n in scripts.items()], columns=["lang", "feature", "n"])

    # One row per language and bucket at most, however many texts there are.
    counted = (
        sample.select("lang", "text")
        .mapInPandas(count, "lang string, feature string, n long")
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    totals = np.full((BUCKETS, len(languages)), 0.5)
    written: list[set[str]] = [set() for _ in languages]
    is_bucket = counted["feature"].str.isdecimal()
    at = {k: i for i, k in enumerate(languages)}
    grams = counted[is_bucket]
    totals[grams["feature"].astype(int), grams["lang"].map(at)] += grams["n"]
    for k, found in counted[~is_bucket].groupby("lang"):
        # Stray words in other scripts (names, formulas) don't make a script a language's own.
        common = found["n"] >= 0.02 * found["n"].sum()
        written[at[k]] = set(found.loc[common, "feature"])
    scores = np.log(totals / totals.sum(axis=0)).astype("float32")
    return LanguageModel(languages, scores, tuple(map(frozenset, written)))


def training_fold(doc_id: str = "doc_id", folds: int = 5, held_out: int = 0):
    """Whether a document may teach: its id's checksum falls outside the held-out fold."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds != held_out


def identify_languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred``, ``score`` and ``spans`` of every whole text.

    A NULL text counts as one without letters; repeated rows and NULL ids give a row each, other
    columns are ignored and an empty table gives no rows.
    """
    identify = language_column(docs.sparkSession, model)
    return docs.select(
        F.col(doc_id).alias("doc_id"), (~training_fold(doc_id)).alias("held_out"), identify(F.col(text)).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")


def keep_identified(docs: DataFrame, model: LanguageModel, least_score: float = 0.5, text: str = "text") -> DataFrame:
    """The rows of ``docs`` in a known language that covers most of the text.

    A model that no text has taught can't tell any language and keeps all rows.
    """
    if not any(model.scripts):
        return docs
    return docs.where(language_column(docs.sparkSession, model)(F.col(text))["score"] >= least_score)
