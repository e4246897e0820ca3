"""Readers for the settlement inputs, each with its declared schema.

Every reader takes a path; nothing here knows where a deployment keeps its data.
A ``Tables`` bundle reads all inputs from one folder laid out as ``<name>.parquet``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from .. import schemas


def read_prints(spark: SparkSession, path: str) -> DataFrame:
    """Raw print rows (one per document event) with the declared twelve-column schema."""
    return spark.read.schema(schemas.PRINTS).parquet(path)


def read_registry_docs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.REGISTRY_DOCS).parquet(path)


def read_export_sheets(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.EXPORT_SHEETS).parquet(path)


def read_rate_card(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.RATE_CARD).parquet(path)


def read_holidays(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.HOLIDAYS).parquet(path)


@dataclass(frozen=True)
class Tables:
    """Lazy handles on every input of a settlement run."""

    prints: DataFrame
    registry_docs: DataFrame
    export_sheets: DataFrame
    rate_card: DataFrame
    holidays: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Tables":
        base = folder.rstrip("/")
        return cls(
            prints=read_prints(spark, f"{base}/prints.parquet"),
            registry_docs=read_registry_docs(spark, f"{base}/registry_docs.parquet"),
            export_sheets=read_export_sheets(spark, f"{base}/export_sheets.parquet"),
            rate_card=read_rate_card(spark, f"{base}/rate_card.parquet"),
            holidays=read_holidays(spark, f"{base}/holidays.parquet"),
        )
