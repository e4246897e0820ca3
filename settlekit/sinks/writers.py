"""Writers for settlement outputs.

Every writer overwrites what it owns, so a rerun after a stop replaces output rather
than appending a second copy. A whole ledger replaces the whole table, months that are no
longer in it included; only a backfill replaces single months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import format_day, month_start
from ..schemas import MONEY

MACHINE = ["machine_code", "location"]


def write_ledger(ledger: DataFrame, path: str, fmt: str = "parquet", backfill: bool = False) -> None:
    """Ledger as a table partitioned by month.

    The table is replaced as a whole; a ``backfill`` replaces only the months it holds.
    """
    (
        ledger.withColumn("month", month_start("day"))
        .repartition("month", "machine_code")
        .sortWithinPartitions("month", *MACHINE, "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if backfill else "static")
        .partitionBy("month")
        .format(fmt)
        .save(path)
    )


LEDGER_SCHEMA = (
    "machine_code bigint, location string, day date, earned decimal(18,2), day_name string, day_status string, "
    "machine_status string, payable decimal(18,2), month date"
)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The stored ledger; one without rows has no files to tell its columns."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=()) -> None:
    """Whole-table overwrite (report, totals, summaries, redacted copies)."""
    w = df.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.option("partitionOverwriteMode", "static").partitionBy(*partition_by)
    w.save(path)


def write_statements(statements: DataFrame, path: str) -> None:
    """One output folder per (machine_code, location): days in order, the total row last.

    Each kiosk's statement is bounded by the span, so it is written by one task; a code
    seen at two locations gets two folders.
    """
    (
        statements.repartition(*MACHINE)
        .sortWithinPartitions(*MACHINE, "is_total", "day")
        .write.mode("overwrite")
        .partitionBy(*MACHINE)
        .parquet(path)
    )


def ledger_csv_frame(ledger: DataFrame) -> DataFrame:
    """Ledger columns for finance: day-first day text, money as two-place decimals."""
    return ledger.select(
        *MACHINE,
        format_day("day").alias("day_text"),
        F.col("earned").cast(MONEY).alias("earned"),
        "day_name",
        "day_status",
        "machine_status",
        F.col("payable").cast(MONEY).alias("payable"),
    )


CSV_SCHEMA = (
    "machine_code bigint, location string, day_text string, earned decimal(18,2), "
    "day_name string, day_status string, machine_status string, payable decimal(18,2)"
)

#: How values are written, so that reading gives them back exactly.
_CSV_VALUES = {
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_ledger_csv(ledger: DataFrame, path: str) -> None:
    """CSV with a header row, UTF-8, fields quoted when they hold a comma, quote or line end.

    Surrounding spaces are kept, and empty text stays apart from a missing value (``\\N``):
    locations are compared exactly downstream.
    """
    (
        ledger_csv_frame(ledger)
        .write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .options(**_CSV_VALUES)
        .csv(path)
    )


def read_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(CSV_SCHEMA)
        .option("header", True)
        .option("encoding", "UTF-8")
        .options(**_CSV_VALUES, multiLine=True, mode="FAILFAST")
        .csv(path)
    )
