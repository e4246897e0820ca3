"""Loading export rows into the curated documents table, exactly once per export file.

Layout under a table folder:

    documents/batch=<id>/day=<date>/...   cleaned rows, personal columns removed
    quarantine/batch=<id>/...             rows with a NULL key and the reason, without
                                          personal columns
    sheet_quarantine/batch=<id>/...       undecodable sheet lines
    manifest/batch=<id>/...               export files of the batch; written last

A batch counts only once its manifest part exists. A run that stops midway leaves
an uncommitted batch folder that readers ignore, and the next run reloads those
files under a new batch id, so no file is ever loaded twice or in part.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning
from ..operators.panel import materialize
from ..policy import DEFAULT_POLICY, Policy
from ..schemas import CLEAN_PRINTS_COLUMNS
from ..sources.sheets import decode_export_sheets, sheets_as_prints
from ..sources.stored import stored_table

DOCUMENTS_SCHEMA = (
    "row_no bigint, location string, machine_code bigint, doc_type string, "
    "issued_at timestamp_ntz, print_status string, export_file string, batch string, day date"
)
MANIFEST_SCHEMA = "export_file string, rows bigint, batch string"


@dataclass(frozen=True)
class IngestResult:
    batch: str
    new_files: int


def _manifest(spark: SparkSession, folder: str) -> DataFrame:
    return stored_table(spark, f"{folder}/manifest", MANIFEST_SCHEMA)


def loaded_files(spark: SparkSession, folder: str) -> DataFrame:
    return _manifest(spark, folder).select("export_file", "batch")


def ingest_prints(
    spark: SparkSession, prints: DataFrame, folder: str, policy: Policy = DEFAULT_POLICY
) -> IngestResult:
    """Append the rows of export files not loaded yet; quarantine NULL-key rows.

    Cancelled and test-kiosk rows are dropped, not quarantined, whatever keys they lack.
    The anti-join against the manifest is keyed by file name, so only unseen files are
    read on; what they hold is narrowed to the stored columns before it is used twice.
    """
    batch = uuid.uuid4().hex
    fresh = prints.join(loaded_files(spark, folder).select("export_file"), "export_file", "left_anti")
    files = materialize(fresh.groupBy("export_file").agg(F.count("*").alias("rows")).withColumn("batch", F.lit(batch)))
    paid = cleaning.drop_test_machines(
        cleaning.drop_cancelled(fresh, policy.cancelled_statuses), policy.test_machines
    )
    staged = cleaning.strip_personal_data(paid).withColumn("reason", cleaning.null_key_reason())

    docs = cleaning.clean_prints(staged.filter(F.col("reason").isNull()), policy)
    (
        # A few files of even size for each day, however many tasks read the exports.
        docs.withColumn("batch", F.lit(batch))
        .hint("rebalance", "day")
        .write.mode("append")
        .partitionBy("batch", "day")
        .parquet(f"{folder}/documents")
    )
    (
        staged.filter(F.col("reason").isNotNull())
        .withColumn("batch", F.lit(batch))
        .write.mode("append")
        .partitionBy("batch")
        .parquet(f"{folder}/quarantine")
    )
    files.coalesce(1).write.mode("append").partitionBy("batch").parquet(f"{folder}/manifest")
    return IngestResult(batch=batch, new_files=files.count())


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The loaded documents of committed batches, in the clean_prints layout."""
    docs = stored_table(spark, f"{folder}/documents", DOCUMENTS_SCHEMA)
    committed = loaded_files(spark, folder).select("batch").distinct()
    return docs.join(committed, "batch", "left_semi").select(*CLEAN_PRINTS_COLUMNS)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    committed = loaded_files(spark, folder).select("batch").distinct()
    q = spark.read.parquet(f"{folder}/quarantine")
    return q.join(committed, "batch", "left_semi")


# Accepted sheet rows are stored in the prints layout, export_file naming the sheet.
SHEET_ROWS_SCHEMA = (
    "row_no bigint, location string, machine_code bigint, doc_type string, "
    "doc_number string, doc_owner string, issued_at timestamp_ntz, applicant string, "
    "kinship string, print_status string, export_file string, exported_at timestamp_ntz, batch string"
)


def ingest_export_sheets(spark: SparkSession, export_sheets: DataFrame, folder: str) -> IngestResult:
    """Decode sheets not loaded yet; append accepted rows in the prints layout and
    quarantine bad lines with file name, line number and reason."""
    batch = uuid.uuid4().hex
    done = loaded_files(spark, folder).select(F.col("export_file").alias("file_name"))
    fresh = export_sheets.join(done, "file_name", "left_anti")
    decoded = decode_export_sheets(fresh)
    sheets_as_prints(decoded.rows).withColumn("batch", F.lit(batch)).write.mode("append").partitionBy(
        "batch"
    ).parquet(f"{folder}/sheet_rows")
    decoded.quarantine.withColumn("batch", F.lit(batch)).write.mode("append").partitionBy(
        "batch"
    ).parquet(f"{folder}/sheet_quarantine")
    files = fresh.select(
        F.col("file_name").alias("export_file"), F.lit(None).cast("bigint").alias("rows"),
        F.lit(batch).alias("batch"),
    )
    files.coalesce(1).write.mode("append").partitionBy("batch").parquet(f"{folder}/manifest")
    return IngestResult(batch=batch, new_files=files.count())


def read_sheet_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    committed = loaded_files(spark, folder).select("batch").distinct()
    q = spark.read.parquet(f"{folder}/sheet_quarantine")
    return q.join(committed, "batch", "left_semi").drop("batch")


def read_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted sheet rows of committed batches, in the prints layout."""
    committed = loaded_files(spark, folder).select("batch").distinct()
    rows = stored_table(spark, f"{folder}/sheet_rows", SHEET_ROWS_SCHEMA)
    return rows.join(committed, "batch", "left_semi").drop("batch")

