"""Settlement policy: the business constants that decide who is paid what.

Rates and holidays are data (the ``rate_card`` and ``holidays`` tables); everything
else that the rules read lives here so that one frozen object travels through every
job instead of module-level globals.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from decimal import Decimal

# Labels of the day classification, in rule order.
WEEKLY_OFF = "weekly_off"
HOLIDAY = "holiday"
WORKING = "working"

# Labels of the kiosk classification; NULL means the location has no registry record.
ACTIVE = "active"
INACTIVE = "inactive"

# Spark's dayofweek() numbering: Sunday = 1 ... Saturday = 7.
FRIDAY = 6


@dataclass(frozen=True)
class Policy:
    """Parameters of a settlement run.

    minimum            daily minimum guarantee paid on working days
    weekly_off         dayofweek() numbers of the weekly days off (Friday by default)
    cancelled_statuses print_status values that are removed, compared exactly
    test_machines      kiosk codes that never settle (the vendor's test kiosk)
    priced_types       document types that get a count column in the wide report
    family             registry family whose kiosks print the rows being settled
    """

    minimum: Decimal = Decimal("400.00")
    weekly_off: tuple[int, ...] = (FRIDAY,)
    cancelled_statuses: tuple[str, ...] = ("cancelled",)
    test_machines: tuple[int, ...] = (9999,)
    priced_types: tuple[str, ...] = ("form_50", "form_125", "form_175")
    family: str = "forms"

    def with_minimum(self, minimum) -> "Policy":
        return replace(self, minimum=Decimal(str(minimum)))


DEFAULT_POLICY = Policy()
