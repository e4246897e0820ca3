"""Scanning export files and registry files straight from storage.

Exports arrive as files with Arabic headers (CSV) or with English column names
(Parquet, JSON). Every file matching a glob is read in one scan; each CSV file's own
header maps its columns, and rows are typed with the same rules as pasted sheets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from .sheets import DecodedSheets, code_values, decode_export_sheets, sheets_as_prints

def scan_csv_exports(spark: SparkSession, path: str, glob: str | None = None) -> DecodedSheets:
    """Typed, coded rows of all CSV exports under ``path``, and the lines that can't be typed.

    Every file is read by its own header, so files may differ in the order of columns.
    """
    files = spark.read.text(path, wholetext=True, pathGlobFilter=glob).select(
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]*)$", 1).alias("file_name"), F.col("value").alias("sheet_text")
    )
    decoded = decode_export_sheets(files)
    return DecodedSheets(rows=code_values(decoded.rows), quarantine=decoded.quarantine)


def scan_exports(
    spark: SparkSession, path: str, fmt: str = "csv", glob: str | None = None, options: dict | None = None
) -> DataFrame:
    """All export files under ``path`` (optionally matching ``glob``) as print rows.

    CSV files go through ``scan_csv_exports``, which also gives the lines left out here.
    ``export_file`` is the source file name. ``options`` go to the reader of the other
    formats (for example a timestamp format for JSON exports).
    """
    if fmt == "csv":
        return sheets_as_prints(scan_csv_exports(spark, path, glob).rows)
    reader = spark.read.options(**(options or {}))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.schema(schemas.PRINTS).format(fmt).load(path)


def read_registry_files(
    spark: SparkSession, path: str, glob: str | None = None, date_in_name: str | None = None
) -> DataFrame:
    """Registry JSON files as snapshot rows (doc_id, fetched_at, body).

    Each file is one multi-line JSON document read whole; its id is its name. Its time is the
    date that the pattern ``date_in_name`` finds in the name (as ``yyyy-MM-dd``). Without a
    pattern the time of the last modification counts, which copying a file can change.
    """
    name = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]*)$", 1)
    time = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    if date_in_name:
        found = F.regexp_extract(name, date_in_name, 0)
        missing = F.raise_error(F.concat(F.lit("no date in the name of registry file "), name)).cast("timestamp_ntz")
        time = F.coalesce(F.try_to_date(found, "yyyy-MM-dd").cast("timestamp_ntz"), missing)
    return spark.read.text(path, wholetext=True, pathGlobFilter=glob).select(
        name.alias("doc_id"), time.alias("fetched_at"), F.regexp_replace("value", "^\ufeff", "").alias("body")
    )
