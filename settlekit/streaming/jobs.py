"""Structured Streaming jobs over arriving export files.

Each job reads print rows as a stream and keeps an output table current through
``foreachBatch``. Micro-batches write their contribution as a delta partition keyed
by the batch id with dynamic partition overwrite, so a batch replayed after a
failure replaces its own delta instead of adding it twice; output tables are then
recomputed from the deltas for the partitions the batch touched. Deltas are
partitioned by day (or month), so that recomputation reads only those partitions. Progress lives in
the query checkpoint, so a restarted job resumes where it stopped and its final
tables equal a batch run over all rows, late rows included.

After every ``BATCHES_APART`` batches the deltas so far are summed up into one, in a new
``generation`` folder with which the next batches go on. A batch thus lists and reads a
bounded number of folders for each day, however long the job has run. Folders of earlier
generations are no longer read, and the table's owner may delete them.

Deltas hold aggregates (per kiosk, day and type, or per kiosk and hour), never raw
rows, so state grows with kiosks x days rather than with documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..functions.dates import month_start, to_day
from ..operators import cleaning, counts
from ..plans import settlement as S
from ..policy import DEFAULT_POLICY, Policy
from ..schemas import MONEY, PERSONAL_COLUMNS
from ..sources.stored import stored_table
from ..sources.tables import Tables

MACHINE = ["machine_code", "location"]

#: Batches whose deltas are kept apart. A table must be continued with the number it began with.
BATCHES_APART = 50


def export_stream(spark: SparkSession, landing: str, files_per_batch: int = 100) -> DataFrame:
    """Print rows from export files dropped into ``landing``, oldest file first.

    A batch takes up to ``files_per_batch`` files; the rest wait for the next one.
    """
    return (
        spark.readStream.schema(schemas.PRINTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .option("recursiveFileLookup", True)
        .parquet(landing)
    )


def _overwrite(df: DataFrame, path: str, *partition_by: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def _add_delta(delta: DataFrame, path: str, batch_id: int, schema: str, part: str, measures: list[str]) -> DataFrame:
    """Store a batch's delta and return all rows that count up to this batch.

    The first batch of a generation starts it with the sums of the one before, whose batches
    have all been committed by then. A replayed batch writes the same rows to the same places.
    """
    spark = delta.sparkSession
    generation, position = divmod(batch_id, BATCHES_APART)
    current = f"{path}/generation={generation}"

    def store(rows: DataFrame, as_batch: int) -> None:
        _overwrite(rows.withColumn("batch_id", F.lit(as_batch).cast("bigint")), current, part, "batch_id")

    if generation and position == 0:
        earlier = stored_table(spark, f"{path}/generation={generation - 1}", schema).drop("batch_id")
        keys = [c for c in earlier.columns if c not in measures]
        store(earlier.groupBy(*keys).agg(*[F.sum(m).cast(earlier.schema[m].dataType).alias(m) for m in measures]), batch_id - 1)
    store(delta, batch_id)
    return stored_table(spark, current, schema)


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


# Daily counts -------------------------------------------------------------------

COUNT_DELTAS = "location string, machine_code bigint, doc_type string, n bigint, day date, batch_id bigint"
COUNTS = "location string, machine_code bigint, doc_type string, n bigint, day date"


def run_daily_counts(
    stream: DataFrame, table: str, checkpoint: str, policy: Policy = DEFAULT_POLICY
) -> StreamingQuery:
    """Maintain printed-document counts per (day, location, kiosk, type).

    Processes everything available, then stops; call again after new files arrive.
    """
    spark = stream.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        delta = counts.daily_counts(cleaning.clean_prints(batch, policy)).cache()
        deltas = _add_delta(delta, f"{table}/deltas", batch_id, COUNT_DELTAS, "day", ["n"])
        days = [r["day"] for r in delta.select("day").distinct().collect()]
        delta.unpersist()
        if not days:
            return
        # Deltas are partitioned by day, so only the touched days' folders are read.
        restated = deltas.filter(F.col("day").isin(days)).groupBy("day", "location", "machine_code", "doc_type").agg(
            F.sum("n").cast("bigint").alias("n")
        )
        _overwrite(restated, f"{table}/counts", "day")

    q = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _run(q)


def read_daily_counts(spark: SparkSession, table: str) -> DataFrame:
    return stored_table(spark, f"{table}/counts", COUNTS).select(
        "day", "location", "machine_code", "doc_type", "n"
    )


# Ledger ---------------------------------------------------------------------------

DAILY_DELTAS = (
    "machine_code bigint, location string, day date, n_form_50 bigint, n_form_125 bigint, "
    "n_form_175 bigint, documents bigint, earned decimal(18,2), month date, batch_id bigint"
)
LEDGER = (
    "machine_code bigint, location string, day date, earned decimal(18,2), day_name string, "
    "day_status string, machine_status string, payable decimal(18,2), month date"
)


@dataclass(frozen=True)
class _Span:
    lo: object
    hi: object
    #: Whether the batch moved a bound or brought a kiosk that earlier ones lack.
    changed: bool


def _span(deltas: DataFrame, batch_id: int) -> _Span:
    """Bounds over all deltas, read once and summed up per kiosk."""
    earlier = F.when(F.col("batch_id") < batch_id, F.col("day"))
    r = deltas.groupBy(*MACHINE).agg(
        F.min("day").alias("lo"), F.max("day").alias("hi"), F.min(earlier).alias("old_lo"), F.max(earlier).alias("old_hi")
    ).agg(
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
        F.min("old_lo").alias("old_lo"),
        F.max("old_hi").alias("old_hi"),
        F.count_if(F.col("old_lo").isNull()).alias("new"),
    ).first()
    return _Span(r["lo"], r["hi"], r["new"] > 0 or (r["lo"], r["hi"]) != (r["old_lo"], r["old_hi"]))


DOCUMENTS = (
    "location string, machine_code bigint, doc_type string, day date, digest_1 bigint, digest_2 bigint, "
    "month date, batch_id bigint"
)


def _new_documents(batch: DataFrame, path: str, batch_id: int, policy: Policy) -> DataFrame:
    """The batch's settlement documents that neither it nor an earlier batch had before.

    Documents are remembered in the table at ``path`` by digest, partitioned by issue month.
    Copies of a document share its issue time, so only the months that the batch holds are
    compared, and nothing has to be forgotten to keep the comparison small. A replayed batch
    replaces what it remembered.
    """
    spark = batch.sparkSession
    docs = batch.filter(cleaning.settlement_filter(policy)).withColumn("month", month_start("issued_at"))
    months = [r["month"] for r in docs.select("month").distinct().collect()]
    earlier = stored_table(spark, path, DOCUMENTS).filter(F.col("month").isin(months) & (F.col("batch_id") < batch_id))
    digests = ["digest_1", "digest_2"]
    first = docs.select(
        "location",
        "machine_code",
        "doc_type",
        to_day("issued_at").alias("day"),
        *cleaning.content_digest(*cleaning.COMPARED, *PERSONAL_COLUMNS),
        "month",
        F.lit(batch_id).cast("bigint").alias("batch_id"),
    ).dropDuplicates(digests)
    _overwrite(first.join(earlier.select(*digests), digests, "left_anti"), path, "month", "batch_id")
    return stored_table(spark, path, DOCUMENTS).filter(F.col("month").isin(months) & (F.col("batch_id") == batch_id))


def run_ledger_upsert(
    stream: DataFrame,
    tables: Tables,
    table: str,
    checkpoint: str,
    policy: Policy = DEFAULT_POLICY,
    count_once: bool = False,
) -> StreamingQuery:
    """Keep the settlement ledger current as export files arrive.

    Each batch adds its kiosk-day aggregate as a delta. The ledger is rebuilt from
    the summed deltas and written back month by month: only the months of the
    batch's issue days, unless the batch widened the span or added a kiosk, in
    which case every month is restated (every kiosk gains days).

    With ``count_once``, a document that several files carry, in one batch or in many,
    counts once. A table must be kept with or without it from its first batch on.
    """
    spark = stream.sparkSession
    registry = S.registry_lookup(tables, policy)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if count_once:
            docs = _new_documents(batch, f"{table}/documents", batch_id, policy)
        else:
            docs = cleaning.clean_prints(batch, policy)
        delta = counts.daily_type_activity(docs, tables.rate_card, policy.priced_types)
        delta = delta.withColumn("month", month_start("day"))
        measures = ["n_form_50", "n_form_125", "n_form_175", "documents"]
        deltas = _add_delta(delta, f"{table}/deltas", batch_id, DAILY_DELTAS, "month", [*measures, "earned"])

        def daily(frame: DataFrame) -> DataFrame:
            return frame.groupBy(*MACHINE, "day").agg(
                *[F.sum(m).cast("bigint").alias(m) for m in measures],
                F.sum("earned").cast(MONEY).alias("earned"),
            )

        span = _span(deltas, batch_id)
        if not span.changed:
            # Same span and kiosks: only the months of this batch's issue days change.
            touched = deltas.filter(F.col("batch_id") == batch_id).agg(
                F.min(month_start("day")).alias("lo"), F.max(month_start("day")).alias("hi")
            ).first()
            if touched["lo"] is None:
                return
            lo = F.greatest(F.lit(span.lo), F.lit(touched["lo"]))
            hi = F.least(F.lit(span.hi), F.last_day(F.lit(touched["hi"])))
            # Deltas are partitioned by month: only the touched months are read.
            months = (F.col("month") >= F.lit(touched["lo"])) & (F.col("month") <= F.lit(touched["hi"]))
            part = daily(deltas.filter(months)).filter((F.col("day") >= lo) & (F.col("day") <= hi))
            machines = deltas.select(*MACHINE).distinct()
            p = S.panel(part, registry, tables.holidays, policy, lo=lo, hi=hi, machines=machines)
        else:
            p = S.panel(daily(deltas), registry, tables.holidays, policy)
        ledger = S.ledger_columns(p).withColumn("month", month_start("day"))
        _overwrite(ledger, f"{table}/ledger", "month")

    q = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _run(q)


def read_ledger(spark: SparkSession, table: str) -> DataFrame:
    return stored_table(spark, f"{table}/ledger", LEDGER).select(*schemas.LEDGER_COLUMNS)


# Cancellation alerts ------------------------------------------------------------------

ALERT_DELTAS = (
    "machine_code bigint, location string, window_start timestamp_ntz, cancelled bigint, "
    "rows bigint, window_day date, batch_id bigint"
)
ALERTS = (
    "machine_code bigint, location string, window_start timestamp_ntz, cancelled bigint, "
    "rows bigint, window_day date"
)


def run_cancellation_alerts(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    threshold: int = 5,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Alert on kiosk-hours with ``threshold`` or more cancelled prints.

    Windows are clock hours of the issue time. Late rows land in their own hour
    whenever they arrive: hourly counts are kept as per-batch deltas, and the
    alert days a batch touched are recomputed from them.
    """
    spark = stream.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(
            cleaning.has_keys(("location", "machine_code", "issued_at"))
            & cleaning.not_test_machine(policy.test_machines)
        )
        # Built from its parts, the hour stays free of the session's time zone.
        hour = F.make_timestamp_ntz(
            F.year("issued_at"), F.month("issued_at"), F.day("issued_at"), F.hour("issued_at"), F.lit(0), F.lit(0)
        )
        delta = rows.groupBy(*MACHINE, hour.alias("window_start")).agg(
            F.count_if(F.col("print_status").isin(list(policy.cancelled_statuses))).alias("cancelled"),
            F.count("*").alias("rows"),
        ).withColumn("window_day", F.to_date("window_start")).cache()
        deltas = _add_delta(delta, f"{table}/deltas", batch_id, ALERT_DELTAS, "window_day", ["cancelled", "rows"])
        days = [r["window_day"] for r in delta.select("window_day").distinct().collect()]
        delta.unpersist()
        if not days:
            return
        alerts = deltas.filter(F.col("window_day").isin(days)).groupBy(
            *MACHINE, "window_start", "window_day"
        ).agg(
            F.sum("cancelled").cast("bigint").alias("cancelled"),
            F.sum("rows").cast("bigint").alias("rows"),
        )
        # Counts only grow, so an hour once alerted stays alerted.
        keep = alerts.filter(F.col("cancelled") >= threshold)
        _overwrite(keep.select(*MACHINE, "window_start", "cancelled", "rows", "window_day"), f"{table}/alerts", "window_day")

    q = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _run(q)


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    return stored_table(spark, f"{table}/alerts", ALERTS).select(
        *MACHINE, "window_start", "cancelled", "rows"
    )
