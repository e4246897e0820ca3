"""Global 1-based positions without pulling a table into one partition.

An unpartitioned window would sort every row in a single task. Instead the rows are
range-partitioned on the sort key (partition i holds the i-th key range), frozen with
a checkpoint, counted per partition, and each partition's offset is the running sum
of the counts before it (one small row per partition). Rows are then numbered within
their partition and shifted by its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .panel import materialize


def global_position(df: DataFrame, order: list[Column | str], name: str = "position", partitions: int | None = None) -> DataFrame:
    """``df`` with a 1-based ``name`` column following ``order`` (ties broken arbitrarily)."""
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *cols).withColumn("_part", F.spark_partition_id())
    ranged = materialize(ranged)
    # One row per partition: small enough for a single-partition window and a broadcast.
    sizes = ranged.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = sizes.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    numbered = ranged.join(F.broadcast(offsets), "_part").withColumn(
        name,
        (F.col("_offset") + F.row_number().over(Window.partitionBy("_part").orderBy(*cols))).cast("bigint"),
    )
    return numbered.drop("_part", "_offset")
