"""Lasting changes in a kiosk's weekly volume, found by optimal segmentation.

Spark counts documents per kiosk and week; a kiosk's weeks, a short list, are then divided
where that explains them best: the squared differences within stretches, plus a price for
every break that grows with the kiosk's usual ups and downs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import to_day
from ..operators import cleaning
from ..operators.panel import materialize
from ..policy import DEFAULT_POLICY, Policy
from ..sources.tables import Tables

MACHINE = ["machine_code", "location"]
#: Fewest weeks between two breaks.
SHORTEST = 3


def best_breaks(weeks: np.ndarray) -> list[int]:
    """Where new stretches begin; fewer and then earlier breaks win a tie.

    Works backwards: the best division of all weeks from ``at`` on is its first stretch and
    the best division of the rest.
    """
    n = len(weeks)
    if n < 2 * SHORTEST:
        return []
    price = 1.5 * float((np.diff(weeks) ** 2).mean()) * np.log(n)
    total, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (weeks.astype("float64"), weeks.astype("float64") ** 2))
    tie = 1e-10 * (squares[-1] + 1)
    cost, breaks, then = np.full(n + 1, np.inf), np.zeros(n + 1, dtype="int64"), np.zeros(n + 1, dtype="int64")
    cost[n] = -price  # the last stretch ends without a break
    for at in range(n - SHORTEST, -1, -1):
        ends = np.arange(at + SHORTEST, n + 1)
        own = squares[ends] - squares[at] - (total[ends] - total[at]) ** 2 / (ends - at)
        whole = own + price + cost[ends]
        equal = np.flatnonzero(whole <= whole.min() + tie)
        used = breaks[ends[equal]] + (ends[equal] < n)
        best = equal[used.argmin()]
        cost[at], breaks[at], then[at] = whole[best], used.min(), ends[best]
    found, at = [], int(then[0])
    while at < n:
        found.append(at)
        at = int(then[at])
    return found


def shifts_of(series: pd.Series) -> pd.Series:
    """Per list of weekly counts its breaks, each with the means of the stretches around it."""
    out = []
    for weeks in series:
        weeks = np.asarray(weeks, dtype="int64")
        breaks = best_breaks(weeks)
        means = [float(s.mean()) for s in np.split(weeks, breaks)] if breaks else []
        out.append([{"at": at, "mean_before": a, "mean_after": b} for at, a, b in zip(breaks, means, means[1:])])
    return pd.Series(out, dtype=object)


def volume_shifts(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per kiosk and break: the Monday on which a new stretch begins, and both means.

    Rows with an implausible issue time don't count. Weeks run from Monday to Sunday; only
    those that lie wholly between the first and last day of all documents are looked at, with
    0 documents where a kiosk was idle.
    """
    docs = tables.prints.where(cleaning.settlement_filter(policy) & cleaning.plausible_time()).select(*MACHINE, to_day("issued_at").alias("day"))
    weekly = materialize(
        docs.groupBy(*MACHINE, F.trunc("day", "week").alias("week")).agg(F.count("*").alias("n"), F.min("day").alias("lo"), F.max("day").alias("hi"))
    )
    # The first Monday from the first day on, and the last one whose week is over by the last day.
    first, last = weekly.agg(F.next_day(F.date_sub(F.min("lo"), 1), "Mon"), F.next_day(F.date_sub(F.max("hi"), 13), "Mon")).first()
    if first is None or last < first:
        return weekly.where("false").select(*MACHINE, "week", F.lit(0.0).alias("mean_before"), F.lit(0.0).alias("mean_after"))
    weeks = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 7 DAYS"))
    per_kiosk = weekly.groupBy(*MACHINE).agg(F.map_from_entries(F.collect_list(F.struct("week", "n"))).alias("counts"))
    counts = F.transform(weeks, lambda w: F.coalesce(F.col("counts")[w], F.lit(0)))
    found = F.pandas_udf(shifts_of, "array<struct<at:int,mean_before:double,mean_after:double>>")
    return per_kiosk.select(*MACHINE, F.explode(found(counts)).alias("s")).select(
        *MACHINE, F.date_add(F.lit(first), F.col("s.at") * 7).alias("week"), "s.mean_before", "s.mean_after"
    )
