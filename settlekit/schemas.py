"""Declared schemas of the inputs and of the outputs other jobs read back."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

PRINTS = T.StructType(
    [
        T.StructField("row_no", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("machine_code", T.LongType()),
        T.StructField("doc_type", T.StringType()),
        T.StructField("doc_number", T.StringType()),
        T.StructField("doc_owner", T.StringType()),
        T.StructField("issued_at", T.TimestampNTZType()),
        T.StructField("applicant", T.StringType()),
        T.StructField("kinship", T.StringType()),
        T.StructField("print_status", T.StringType()),
        T.StructField("export_file", T.StringType()),
        T.StructField("exported_at", T.TimestampNTZType()),
    ]
)

# Columns that identify a person; they never leave the ingestion step.
PERSONAL_COLUMNS = ("doc_number", "doc_owner", "applicant", "kinship")

# Columns whose NULL makes a print row unusable, in the order quarantine reasons name them.
KEY_COLUMNS = ("location", "machine_code", "doc_type", "issued_at")

REGISTRY_DOCS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

EXPORT_SHEETS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("sheet_text", T.StringType()),
    ]
)

RATE_CARD = T.StructType(
    [T.StructField("doc_type", T.StringType()), T.StructField("rate", MONEY)]
)

HOLIDAYS = T.StructType(
    [T.StructField("day", T.DateType()), T.StructField("label", T.StringType())]
)

# One registry record as it appears in a snapshot body.
REGISTRY_RECORD = T.StructType(
    [
        T.StructField("code", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("DeployDate", T.StringType()),
        T.StructField("RemoveDate", T.StringType()),
        T.StructField("Status", T.StringType()),
    ]
)

# A snapshot body: family -> location -> record.
REGISTRY_BODY = T.MapType(T.StringType(), T.MapType(T.StringType(), REGISTRY_RECORD))

CLEAN_PRINTS_COLUMNS = (
    "row_no",
    "location",
    "machine_code",
    "doc_type",
    "issued_at",
    "day",
    "print_status",
    "export_file",
)

LEDGER_COLUMNS = (
    "machine_code",
    "location",
    "day",
    "earned",
    "day_name",
    "day_status",
    "machine_status",
    "payable",
)
