"""Column expressions for days: parsing, formatting, weekday names and day status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..policy import HOLIDAY, WEEKLY_OFF, WORKING

# Arabic weekday names used on printed reports, Monday first.
ARABIC_WEEKDAYS = {
    "Monday": "الاثنين",
    "Tuesday": "الثلاثاء",
    "Wednesday": "الأربعاء",
    "Thursday": "الخميس",
    "Friday": "الجمعة",
    "Saturday": "السبت",
    "Sunday": "الأحد",
}


def to_day(ts: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def parse_day_first(text: Column | str) -> Column:
    """Parse registry dates written day first, padded or not (``5-1-2024``, ``05-01-2024``).

    Empty text means unknown and becomes NULL. Any other text that is not a valid date
    stops the job, whatever the session's ANSI setting, instead of silently reading as
    "never removed".
    """
    c = F.col(text) if isinstance(text, str) else text
    wrong = F.raise_error(F.concat(F.lit("not a day-first date: "), c)).cast("date")
    return F.when(c != "", F.coalesce(F.try_to_date(c, "d-M-yyyy"), wrong))


def is_day_first_date(text: Column | str) -> Column:
    """True when non-empty text is a valid day-first date (for validation reports)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.try_to_date(c, "d-M-yyyy").isNotNull() & c.rlike(r"^\d{1,2}-\d{1,2}-\d{4}$")


def format_day(day: Column | str) -> Column:
    """Day-first, zero-padded text such as ``05-01-2024``."""
    return F.date_format(F.col(day) if isinstance(day, str) else day, "dd-MM-yyyy")


def day_name(day: Column | str) -> Column:
    """Full English weekday name."""
    return F.date_format(F.col(day) if isinstance(day, str) else day, "EEEE")


def arabic_day_name(day: Column | str) -> Column:
    """Arabic weekday name, looked up from the English one."""
    lookup = F.create_map(*[F.lit(x) for kv in ARABIC_WEEKDAYS.items() for x in kv])
    return lookup[day_name(day)]


def day_status(day: Column | str, is_holiday: Column, weekly_off) -> Column:
    """Weekly day off first, then public holiday, else a working day."""
    d = F.col(day) if isinstance(day, str) else day
    return (
        F.when(F.dayofweek(d).isin(list(weekly_off)), F.lit(WEEKLY_OFF))
        .when(is_holiday, F.lit(HOLIDAY))
        .otherwise(F.lit(WORKING))
    )


def month_start(day: Column | str) -> Column:
    return F.trunc(F.col(day) if isinstance(day, str) else day, "month")


def month_label(day: Column | str) -> Column:
    """Three-letter month, comma, year, e.g. ``Jan, 2024``."""
    return F.date_format(F.col(day) if isinstance(day, str) else day, "MMM, yyyy")


def day_sequence(lo: Column, hi: Column) -> Column:
    """Every day from lo to hi inclusive; empty when lo is after hi or either is NULL."""
    return F.when(
        lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))
    ).otherwise(F.array().cast("array<date>"))
