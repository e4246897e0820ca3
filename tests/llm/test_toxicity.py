"""Toxicity: passages against brute force, planted made-up insults, held-out accuracy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from settlekit.llm import toxicity


def test_passages_are_all_maximal_scoring_stretches():
    def slowly(scores, low, high):
        """The best stretch, then those left and right of it."""
        total = np.concatenate([[0.0], np.cumsum(scores)])
        best = max(((total[b] - total[a], a - b, -a, b) for a in range(low, high) for b in range(a + 1, high + 1)), default=(0,))
        if best[0] <= 1e-12:
            return []
        a, b = -best[2], best[3]
        return [*slowly(scores, low, a), (a, b), *slowly(scores, b, high)]

    draw = np.random.default_rng(3)
    for size in (0, 1, 5, 12, 30):
        for _ in range(60):
            scores = draw.normal(-0.2, 1, size)
            found = toxicity.passages(scores)
            assert [(a, b) for a, b, _ in found] == slowly(scores, 0, size)
            assert all(s == pytest.approx(scores[a:b].sum()) for a, b, s in found)


def test_passages_take_linear_time():
    falling = np.tile([1.0, -2.0], 200_000)
    assert len(toxicity.passages(falling)) == 200_000
    assert len(toxicity.passages(-falling)) == 1


@pytest.fixture(scope="module")
def scored(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.train_toxicity_model(docs, labels.where(toxicity.training_fold()))
    return docs, labels, model


def test_held_out_documents(scored):
    docs, labels, model = scored
    found = toxicity.score_toxicity(docs, model).where("held_out").join(labels, "doc_id")
    right = {r["toxic"]: r["right"] for r in found.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")).alias("right")).collect()}
    assert right[0] > 0.99 and right[1] > 0.85


def test_odd_rows(scored, documents, odd_texts):
    _, _, model = scored
    rows = [*enumerate(odd_texts), (3, "again"), (3, "again"), (None, None)]
    got = toxicity.score_toxicity(documents(rows), model).collect()
    assert len(got) == len(rows) and all(0 <= r["score"] < 0.5 and not r["predicted"] for r in got)
    assert toxicity.score_toxicity(documents([]), model).count() == 0


def test_planted_insults_are_found_where_they_stand(spark, documents):
    draw = np.random.default_rng(6)
    words = ["".join(draw.choice(list("abcdefghij"), 5)) for _ in range(400)]
    insults = ["zwornik", "zworniks", "zworniken", "quaxel"]
    rows, labels = [], []
    for i in range(600):
        text = list(draw.choice(words, draw.integers(20, 200)))
        if i % 6 == 0:
            at = int(draw.integers(0, len(text) - 6))
            text[at : at + 6 : 2] = draw.choice(insults, 3)
        rows.append((i, " ".join(text)))
        labels.append((i, int(i % 6 == 0)))
    # Labels that contradict each other, and ones without a document, teach nothing.
    labels += [(1000, 1), (None, 1), (3, None)]
    model = toxicity.train_toxicity_model(documents(rows), spark.createDataFrame(labels, "doc_id long, toxic int"))
    clean, said = " ".join(words[:150]), "Zworniker quaxel zwornik"
    got = toxicity.score_toxicity(documents([(1, clean), (2, f"{clean} {said} {clean}"), (3, said)]), model).orderBy("doc_id").collect()
    assert [r["predicted"] for r in got] == [0, 1, 1]
    assert [(p["start"], p["end"]) for p in got[1]["passages"]] == [(len(clean) + 1, len(clean) + 1 + len(said))]


def test_without_labels_nothing_is_toxic(spark, documents):
    docs = documents([(1, "some text"), (2, None)])
    model = toxicity.train_toxicity_model(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r["predicted"] for r in toxicity.score_toxicity(docs, model).collect()] == [0, 0]
