"""Per-kiosk volume forecasts and anomaly flags, computed on the dense panel.

Both work from aggregates per kiosk and weekday, so the cost grows with kiosks x
span and the heaviest kiosk weighs no more than any other.

Forecast model (per kiosk k, weekday w):

    forecast(k, w) = level(k) * factor(k, w)

factor(k, w) is the kiosk's weekday ratio (mean on w over mean on all days), shrunk
towards the network's ratio with a prior of ``PRIOR_DAYS`` days, so a kiosk with few
observed weeks borrows the network's weekly shape. level(k) is an exponentially
weighted mean of the deseasonalised daily counts with a half-life of
``HALF_LIFE_DAYS``, so it follows recent volume instead of averaging in idle months
(for example the long empty stretch that mistyped issue years add to the span).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.panel import materialize


MACHINE = ["machine_code", "location"]
HALF_LIFE_DAYS = 14.0
PRIOR_DAYS = 4.0
HORIZON = 7


def _weekday(col: str = "day") -> F.Column:
    return F.dayofweek(col)


def forecast_documents(dense: DataFrame, as_of=None, horizon: int = HORIZON) -> DataFrame:
    """Forecast documents for each of the ``horizon`` days after ``as_of``.

    ``dense`` is the kiosk-day panel (machine_code, location, day, documents). By
    default ``as_of`` is the panel's last day; only rows up to ``as_of`` are used, and
    only kiosks active on ``as_of`` (their last document day) are forecast.
    """
    # The panel feeds several aggregates below; read it once from a checkpoint.
    dense = materialize(dense.select(*MACHINE, "day", "documents"))
    last = dense.agg(F.max("day")).scalar() if as_of is None else F.lit(as_of).cast("date")
    train = dense.filter(F.col("day") <= last).withColumn("wd", _weekday())
    docs = F.col("documents").cast("double")

    net = train.groupBy("wd").agg(F.avg(docs).alias("net_wd_mean"))
    net_all = train.agg(F.avg(docs)).scalar()
    # Grouped by weekday, so at most seven rows by construction.
    net = F.broadcast(
        net.select("wd", (F.col("net_wd_mean") / F.greatest(net_all, F.lit(1e-9))).alias("net_factor"))
    )

    kiosk_mean = train.groupBy(*MACHINE).agg(
        F.avg(docs).alias("k_mean"),
        F.max(F.when(F.col("documents") > 0, F.col("day"))).alias("k_last"),
    )
    per_wd = train.groupBy(*MACHINE, "wd").agg(F.sum(docs).alias("s"), F.count("*").alias("n"))
    factors = per_wd.join(kiosk_mean, MACHINE).join(net, "wd").select(
        *MACHINE,
        "wd",
        (
            (F.col("s") + F.lit(PRIOR_DAYS) * F.col("net_factor") * F.col("k_mean"))
            / F.greatest(
                (F.col("n") + F.lit(PRIOR_DAYS)) * F.col("k_mean"), F.lit(1e-9)
            )
        ).alias("factor"),
    )

    age = F.date_diff(last, F.col("day")).cast("double")
    weight = F.pow(F.lit(0.5), age / F.lit(HALF_LIFE_DAYS))
    level = train.join(factors, [*MACHINE, "wd"]).groupBy(*MACHINE).agg(
        (F.sum(weight * docs) / F.greatest(F.sum(weight * F.col("factor")), F.lit(1e-9))).alias(
            "level"
        )
    )

    active = kiosk_mean.filter(F.col("k_last") == last).select(*MACHINE)
    days = active.select(
        *MACHINE,
        F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon))).alias("day"),
    ).withColumn("wd", _weekday())
    out = days.join(level, MACHINE).join(factors, [*MACHINE, "wd"], "left")
    fc = F.col("level") * F.coalesce(F.col("factor"), F.lit(1.0))
    return out.select(
        *MACHINE,
        "day",
        F.when(F.isnan(fc) | fc.isNull(), F.lit(0.0)).otherwise(F.greatest(fc, F.lit(0.0))).alias(
            "forecast"
        ),
    )


def weekday_mean_baseline(dense: DataFrame, as_of, horizon: int = HORIZON) -> DataFrame:
    """Baseline forecast: each kiosk's mean documents on the same weekday."""
    last = F.lit(as_of).cast("date")
    train = dense.filter(F.col("day") <= last).withColumn("wd", _weekday())
    means = train.groupBy(*MACHINE, "wd").agg(F.avg(F.col("documents").cast("double")).alias("baseline"))
    kiosks = train.select(*MACHINE).distinct()
    days = kiosks.select(
        *MACHINE, F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon))).alias("day")
    ).withColumn("wd", _weekday())
    return days.join(means, [*MACHINE, "wd"], "left").select(
        *MACHINE, "day", F.coalesce("baseline", F.lit(0.0)).alias("baseline")
    )


def volume_anomalies(dense: DataFrame, threshold: float = 3.5, min_days: int = 4) -> DataFrame:
    """Kiosk-days whose count is far from the kiosk's usual count on that weekday.

    Only days inside the kiosk's own active range (first to last document day) are
    scored. The usual count is the median over those same-weekday days and the
    spread is the median absolute deviation (scaled to a standard deviation, plus
    one document so that quiet kiosks are not flagged for single prints). A day is
    flagged when |count - median| / spread exceeds ``threshold``. A weekday on which the
    kiosk has fewer than ``min_days`` scored days has no usual count yet and isn't judged.
    """
    # The range, the medians and the scores all read the panel, so it is built once.
    dense = materialize(dense.select(*MACHINE, "day", "documents"))
    rng = dense.filter(F.col("documents") > 0).groupBy(*MACHINE).agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    active = dense.join(rng, MACHINE).filter(
        (F.col("day") >= F.col("first_day")) & (F.col("day") <= F.col("last_day"))
    ).withColumn("weekday", F.date_format("day", "EEEE"))
    med = active.groupBy(*MACHINE, "weekday").agg(
        F.percentile_approx("documents", 0.5, 10000).cast("double").alias("expected"),
        F.count("*").alias("days"),
    )
    dev = active.join(med, [*MACHINE, "weekday"]).withColumn(
        "absdev", F.abs(F.col("documents") - F.col("expected"))
    )
    mad = dev.groupBy(*MACHINE, "weekday").agg(
        F.percentile_approx("absdev", 0.5, 10000).cast("double").alias("mad")
    )
    scored = dev.join(mad, [*MACHINE, "weekday"]).withColumn(
        "score",
        (F.col("documents") - F.col("expected")) / (F.lit(1.4826) * F.col("mad") + F.lit(1.0)),
    )
    return scored.filter((F.abs("score") > threshold) & (F.col("days") >= min_days)).select(
        *MACHINE,
        "day",
        "weekday",
        F.col("documents").cast("bigint").alias("documents"),
        "expected",
        "mad",
        F.round("score", 3).alias("score"),
        F.when(F.col("score") > 0, F.lit("high")).otherwise(F.lit("low")).alias("direction"),
    )
