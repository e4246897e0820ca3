"""Reading tables that a job maintains and that may not exist yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def stored_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, empty before its first write; any other trouble is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
