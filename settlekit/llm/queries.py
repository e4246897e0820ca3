"""The corpus operators applied to a folder of tables, with production settings.

Each function takes a session and the folder that holds ``documents``, ``labels``,
``conversations`` and ``embeddings`` as Parquet, and returns the operator's full result.
Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    byte_bpe, clustering, fill_in_middle, language_id, ngram_join, packing, quality_classifier, quality_rules, secret_scan,
    token_counts, topk_search, toxicity,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rules_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    return quality_rules.judge_documents(table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the documents outside the held-out fold."""
    docs = table(spark, folder, "documents")
    model = language_id.train_language_model(docs.where(language_id.training_fold()))
    return language_id.identify_languages(docs, model)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learnt from the labels outside the held-out fold."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = quality_classifier.train_quality_model(docs, labels.where(quality_classifier.training_fold()))
    return quality_classifier.score_quality(docs, model)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all vectors."""
    return topk_search.top_k(table(spark, folder, "embeddings"), F.col("id") % 100 == 0)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with a randomness model fitted on the same corpus."""
    docs = table(spark, folder, "documents")
    model = secret_scan.train_randomness_model(secret_scan.labelled_strings(docs))
    return secret_scan.report_secrets(docs, model)


def token_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """The number of Unigram tokens of every document."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90 percent of their three-word shingles."""
    return ngram_join.similar_documents(table(spark, folder, "documents"))


def byte_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text decoded from them."""
    return byte_bpe.encoding_digests(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector, its distance to the centroid and the clusters' inertia."""
    return clustering.cluster_vectors(table(spark, folder, "embeddings"))


def insertion_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document rearranged for insertion, and of what that restores to."""
    return fill_in_middle.rearrangement_digests(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learnt from the labels outside the held-out fold."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.train_toxicity_model(docs, labels.where(toxicity.training_fold()))
    return toxicity.score_toxicity(docs, model)
