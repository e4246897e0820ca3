"""Row filters and projections that turn raw print rows into settlement documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import to_day
from ..policy import DEFAULT_POLICY, Policy
from ..schemas import CLEAN_PRINTS_COLUMNS, KEY_COLUMNS, PERSONAL_COLUMNS

#: With the personal columns, what makes two rows the same document.
COMPARED = ["location", "machine_code", "doc_type", "issued_at", "print_status"]


def not_cancelled(statuses) -> Column:
    """Keeps NULL status and any value not exactly in ``statuses``.

    Written as ``IS NULL OR NOT IN`` so the predicate reaches the Parquet reader.
    """
    s = F.col("print_status")
    return s.isNull() | ~s.isin(list(statuses))


def not_test_machine(codes) -> Column:
    return ~F.col("machine_code").isin(list(codes))


def has_keys(columns=KEY_COLUMNS) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def settlement_filter(policy: Policy = DEFAULT_POLICY) -> Column:
    """The single predicate of clean_prints: not cancelled, not a test kiosk, keys present."""
    return (
        not_cancelled(policy.cancelled_statuses)
        & has_keys()
        & not_test_machine(policy.test_machines)
    )


def clean_prints(prints: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Settlement-ready documents.

    Drops cancelled prints (exact match; NULL and variants stay), the test kiosk and
    rows missing location, code, type or issue time; repeated rows stay. Personal
    columns are not carried. Text is compared exactly, never normalized.
    """
    return prints.filter(settlement_filter(policy)).select(
        "row_no",
        "location",
        "machine_code",
        "doc_type",
        "issued_at",
        to_day("issued_at").alias("day"),
        "print_status",
        "export_file",
    )


def drop_cancelled(df: DataFrame, statuses=("cancelled",)) -> DataFrame:
    """Removes rows whose status is exactly one of ``statuses``; NULL status stays."""
    return df.filter(not_cancelled(statuses))


def drop_test_machines(df: DataFrame, codes=(9999,)) -> DataFrame:
    """Removes the test kiosks; a NULL code stays."""
    return df.filter(F.col("machine_code").isNull() | not_test_machine(codes))


def trim_locations(prints: DataFrame) -> DataFrame:
    """Trim surrounding spaces from print locations (the optional trim mode)."""
    return prints.withColumn("location", F.trim("location"))


def issued_after_export() -> Column:
    return F.col("issued_at") > F.col("exported_at")


def issued_long_before_export() -> Column:
    """More than 60 days early: usually a mistyped year."""
    return F.col("issued_at") < F.col("exported_at") - F.expr("INTERVAL 60 DAYS")


def plausible_time() -> Column:
    """Whether a row's issue time fits its export; rows missing either are not doubted."""
    return ~F.coalesce(issued_after_export() | issued_long_before_export(), F.lit(False))


def content_digest(*columns: str) -> list[Column]:
    """Two 64-bit hashes that together stand for the columns' values, NULL apart from all others.

    They travel through a shuffle instead of long texts such as names.
    """
    cells = [cell for c in columns for cell in (F.col(c).isNull(), F.col(c))]
    return [F.xxhash64(*cells).alias("digest_1"), F.xxhash64(F.lit(1), *cells).alias("digest_2")]


def dedupe_documents(prints: DataFrame) -> DataFrame:
    """Collapse rows that describe the same document, whatever file carried them.

    Two rows are the same document when equal in every content column (NULLs equal);
    row_no and export columns are ignored. Personal columns are compared by their digest and
    not carried on.
    """
    narrow = prints.select(*COMPARED, "row_no", "export_file", "exported_at", *content_digest(*PERSONAL_COLUMNS))
    return narrow.dropDuplicates([*COMPARED, "digest_1", "digest_2"]).drop("digest_1", "digest_2")


def strip_personal_data(prints: DataFrame) -> DataFrame:
    """Every print row, unfiltered, with the personal columns removed."""
    return prints.select(
        "row_no",
        "location",
        "machine_code",
        "doc_type",
        "issued_at",
        "print_status",
        "export_file",
        "exported_at",
    )


def null_key_reason() -> Column:
    """Name of the first NULL key column, in quarantine order; NULL when none is."""
    cond = F.lit(None).cast("string")
    for c in reversed(KEY_COLUMNS):
        cond = F.when(F.col(c).isNull(), F.lit(f"null_{c}")).otherwise(cond)
    return cond


__all__ = [
    "CLEAN_PRINTS_COLUMNS",
    "PERSONAL_COLUMNS",
    "clean_prints",
    "dedupe_documents",
    "drop_cancelled",
    "drop_test_machines",
    "has_keys",
    "not_cancelled",
    "not_test_machine",
    "null_key_reason",
    "settlement_filter",
    "strip_personal_data",
    "trim_locations",
]
