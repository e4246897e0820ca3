"""The payment rules as native Column expressions (no Python per row)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..policy import ACTIVE, HOLIDAY, INACTIVE, WEEKLY_OFF, WORKING
from ..schemas import MONEY


def money(value) -> Column:
    return F.lit(Decimal(str(value))).cast(MONEY)


def machine_status(
    registered: Column, deploy_date: Column, remove_date: Column, day: Column
) -> Column:
    """Deployment-window status of a kiosk on a day.

    NULL when the location has no registry record (such kiosks are paid as if active);
    inactive when the deploy date is unknown; active inside [deploy, remove], both
    ends inclusive, an unknown removal meaning still deployed.
    """
    return (
        F.when(~registered, F.lit(None).cast("string"))
        .when(deploy_date.isNull(), F.lit(INACTIVE))
        .when(
            (deploy_date <= day) & (remove_date.isNull() | (day <= remove_date)),
            F.lit(ACTIVE),
        )
        .otherwise(F.lit(INACTIVE))
    )


def payable(earned: Column, status: Column, day_status: Column, minimum) -> Column:
    """Nothing for an inactive kiosk; the minimum on working days earning no more than
    it; otherwise what was earned. A NULL status pays like active."""
    m = money(minimum)
    return (
        F.when(status.eqNullSafe(F.lit(INACTIVE)), money(0))
        .when((day_status == F.lit(WORKING)) & (earned <= m), m)
        .otherwise(earned)
        .cast(MONEY)
    )


def minimum_guarantee(earned: Column, day_status: Column, minimum) -> Column:
    """Earned raised to the minimum except on days off; kiosk status is not consulted."""
    m = money(minimum)
    return (
        F.when(day_status.isin(WEEKLY_OFF, HOLIDAY), earned)
        .otherwise(F.greatest(earned, m))
        .cast(MONEY)
    )
