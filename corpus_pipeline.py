"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_folder) and returns a DataFrame, which is stored
before the next stage reads it, so a stage can be rerun on its own and lost executors cost
only the stage at hand. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from settlekit.llm import language_id, ngram_join, packing, quality_classifier, secret_scan
from settlekit.llm.queries import table, tokenizer_file
from settlekit.session import scratch_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the table ``labels``."""
    labels = table(spark, folder, "labels").where(quality_classifier.training_fold())
    return quality_classifier.keep_good(docs, quality_classifier.train_quality_model(docs, labels))


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the corpus's languages; the model learns from their ``lang``."""
    model = language_id.train_language_model(docs.where(language_id.training_fold()))
    return language_id.keep_identified(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word shingles."""
    return ngram_join.keep_one_of_each(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each secret in their texts."""
    model = secret_scan.train_randomness_model(secret_scan.labelled_strings(docs))
    return secret_scan.redact_secrets(docs, model)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("language ID", drop_unknown_languages),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("secret scans", redact_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; the result is the last stage's, read from storage."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
