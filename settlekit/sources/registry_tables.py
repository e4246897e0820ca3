"""Persisted registry tables maintained by merging new snapshots.

Each table is a folder of versions: ``<table>/data/version=<n>`` holds the rows and
``<table>/commits`` one row per completed version, appended after its data is
written. Readers take the highest committed version, so a merge that stops midway
is never read, and rerunning it writes a new complete version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .registry import RECORD_FIELDS, flatten_registry, registry_history
from .stored import stored_table

CURRENT_SCHEMA = (
    "family string, location string, machine_code bigint, name string, deploy_date date, "
    "remove_date date, status string, fetched_at timestamp_ntz"
)
HISTORY_SCHEMA = (
    "family string, location string, machine_code bigint, name string, deploy_date date, "
    "remove_date date, status string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
)

ENTRY_SCHEMA = (
    "doc_id bigint, fetched_at timestamp_ntz, family string, location string, machine_code bigint, "
    "name string, deploy_date date, remove_date date, status string"
)


def latest_version(spark: SparkSession, table: str) -> int:
    """Highest committed version, 0 when the table has none."""
    v = stored_table(spark, f"{table}/commits", "version bigint").agg(F.max("version")).first()[0]
    return int(v or 0)


def read_latest(spark: SparkSession, table: str, schema: str) -> DataFrame:
    n = latest_version(spark, table)
    if n == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table}/data/version={n}")


def _write_next(spark: SparkSession, df: DataFrame, table: str) -> int:
    n = latest_version(spark, table) + 1
    df.write.mode("overwrite").parquet(f"{table}/data/version={n}")
    spark.createDataFrame([(n,)], "version bigint").write.mode("append").parquet(f"{table}/commits")
    return n


def merge_registry(spark: SparkSession, new_docs: DataFrame, table: str) -> int:
    """Upsert new snapshots into the current registry, keyed by family and location.

    A key takes the record of the latest snapshot holding it; keys absent from the
    new snapshots keep their stored record. Malformed dates fail the merge before
    anything is written.
    """
    current = read_latest(spark, table, CURRENT_SCHEMA)
    fresh = flatten_registry(new_docs).select(
        "family", "location", *RECORD_FIELDS, "fetched_at", F.col("doc_id").alias("_doc")
    )
    both = current.withColumn("_doc", F.lit(None).cast("bigint")).unionByName(fresh)
    merged = both.groupBy("family", "location").agg(
        F.max_by(F.struct(*RECORD_FIELDS, "fetched_at"), F.struct("fetched_at", "_doc")).alias("r")
    ).select("family", "location", *[F.col(f"r.{c}").alias(c) for c in RECORD_FIELDS], "r.fetched_at")
    return _write_next(spark, merged, table)


def merge_history(spark: SparkSession, new_docs: DataFrame, table: str) -> int:
    """Add new snapshots to the versioned history, closing versions that changed.

    The entries of all snapshots are kept in ``<table>/entries``, so a snapshot that
    arrives late, or twice, gives the same versions as replaying all of them in order.
    """
    entries = f"{table}/entries"
    known = read_latest(spark, entries, ENTRY_SCHEMA)
    _write_next(spark, known.unionByName(flatten_registry(new_docs)).distinct(), entries)
    history = registry_history(None, flat=read_latest(spark, entries, ENTRY_SCHEMA))
    return _write_next(spark, history, table)
