"""Trained operators: held-out accuracy on the given tables, and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from settlekit.llm import language_id, quality_classifier


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return lambda name: spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet")


@pytest.fixture(scope="module")
def language_model(tables):
    return language_id.train_language_model(tables("documents").where(language_id.training_fold()))


def test_languages_of_held_out_documents(tables, language_model):
    docs = tables("documents")
    found = language_id.identify_languages(docs, language_model).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_mixed_text_is_cut_where_the_language_changes(tables, language_model, documents):
    parts = [r["text"][:600] for lang in ("en", "de") for r in tables("documents").where(f"lang = '{lang}' AND n_chars > 2000").orderBy("doc_id").limit(1).collect()]
    text = " ".join(parts)
    spans = language_id.identify_languages(documents([(1, text)]), language_model).first()["spans"]
    assert [s["lang"] for s in spans] == ["en", "de"]
    assert abs(spans[1]["start"] - len(parts[0])) < 60


def test_path_is_the_best_one():
    draw = np.random.default_rng(5)
    for _ in range(200):
        scores = draw.normal(0, 2, (6, 3))
        paths = np.stack(np.meshgrid(*[range(3)] * 6), -1).reshape(-1, 6)
        value = lambda p: scores[np.arange(6), p].sum() - 3 * (np.diff(p) != 0).sum()
        assert value(language_id.switch_path(scores, 3)) == pytest.approx(max(map(value, paths)))


def test_texts_without_letters_are_undetermined(documents, language_model, odd_texts):
    got = {r["doc_id"]: r for r in language_id.identify_languages(documents(list(enumerate(odd_texts))), language_model).collect()}
    for i, text in enumerate(odd_texts):
        assert (got[i]["lang_pred"] == "und") == (not any(map(str.isalpha, text or ""))), text
        assert 0 <= got[i]["score"] <= 1


def test_language_model_without_examples(documents):
    model = language_id.train_language_model(documents([(1, None, "en"), (2, "text", None)]))
    assert language_id.identify_languages(documents([(1, "text")]), model).first()["lang_pred"] == "und"
    assert language_id.identify_languages(documents([]), model).count() == 0


def test_copies_of_a_text_leave_the_others_in_the_sample(documents):
    texts = [(k, f"made up text {'abcdefghij'[k % 10] * 3} {'klmnopqrst'[k // 10] * 3}", "en") for k in range(40)]
    copies = [(100 + k, "one text that was copied very often", "en") for k in range(3000)]
    once, often = (language_id.train_language_model(documents(texts + copies[:n]), texts_per_language=50) for n in (1, 3000))
    assert often.scripts == (frozenset({"latin"}),)
    assert np.array_equal(once.scores, often.scores)


def test_models_without_examples_keep_all_rows(spark, documents, odd_texts):
    docs = documents(list(enumerate(odd_texts)))
    assert language_id.keep_identified(docs, language_id.train_language_model(docs)).count() == len(odd_texts)
    labels = spark.createDataFrame([(1000, 1), (1001, 0)], "doc_id long, quality int")
    assert quality_classifier.keep_good(docs, quality_classifier.train_quality_model(docs, labels)).count() == len(odd_texts)


def test_quality_of_held_out_documents(tables):
    labels = tables("labels")
    model = quality_classifier.train_quality_model(tables("documents"), labels.where(quality_classifier.training_fold()))
    scored = quality_classifier.score_quality(tables("documents"), model).where("held_out").join(labels, "doc_id")
    right = {r["quality"]: r["right"] for r in scored.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).collect()}
    assert right[1] > 0.97 and right[0] > 0.6


def test_pairs_by_the_sum_of_squares():
    draw = np.random.default_rng(1)
    machine = quality_classifier.fit([])
    machine.factors = draw.normal(size=machine.factors.shape)
    ids, values = np.array([3, 5, 8]), np.array([0.5, 2.0, 1.0])
    slow = sum(machine.factors[a] @ machine.factors[b] * x * y for (a, x), (b, y) in [((3, 0.5), (5, 2)), ((3, 0.5), (8, 1)), ((5, 2), (8, 1))])
    assert machine.margin(ids, values)[0] == pytest.approx(machine.bias + slow)


def test_quality_of_odd_rows(spark, documents, odd_texts):
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (2, None)], "doc_id long, quality int")
    model = quality_classifier.train_quality_model(documents(list(enumerate(odd_texts))), labels)
    rows = quality_classifier.score_quality(documents([*enumerate(odd_texts), (None, None)]), model).collect()
    assert len(rows) == len(odd_texts) + 1 and all(abs(r["score"] - 0.5) < 0.2 for r in rows)
    assert quality_classifier.score_quality(documents([]), model).count() == 0
