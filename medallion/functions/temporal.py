"""Wall-clock time helpers for ``timestamp_ntz`` columns.

Every helper works on the wall-clock fields (date, hour, minute, second),
never through an instant, so results do not depend on the session time zone
and a night with a daylight-saving change keeps its wall-clock length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A period is a year and month written YYYY-MM.
PERIOD_IN_PATH = r"[0-9]{4}-[0-9]{2}"
# A requested period must be a real month of this century.
VALID_PERIOD = r"^20[0-9]{2}-(0[1-9]|1[0-2])$"


def period_from_path(path: Column) -> Column:
    """First YYYY-MM found in a file path, or NULL when there is none."""
    return F.regexp_substr(path, F.lit(PERIOD_IN_PATH))


def year_month(ts: Column) -> Column:
    """'YYYY-MM' of a wall-clock timestamp or a date."""
    return F.date_format(F.to_date(ts), "yyyy-MM")


def second_of_day(ts: Column) -> Column:
    """Whole seconds since midnight of a wall-clock timestamp."""
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from start to end, both truncated to the second first.

    Truncating first counts second boundaries crossed, so 0.9 s to 1.1 s is
    one second and a trip inside one second lasts zero.  Computed from days
    between the dates and seconds of the day, so no time zone is involved.
    """
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("long")
    return days * 86400 + second_of_day(end) - second_of_day(start)


def duration_minutes(start: Column, end: Column) -> Column:
    """Minutes between two timestamps, rounded half up to 2 places."""
    secs = seconds_between(start, end).cast("decimal(20,0)")
    return F.round(secs / F.lit(60), 2).cast("decimal(12,2)")


def date_key(ts: Column) -> Column:
    """yyyymmdd as an integer."""
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def time_key(ts: Column) -> Column:
    """hour * 100 + minute as an integer."""
    return (F.hour(ts) * 100 + F.minute(ts)).cast("int")
