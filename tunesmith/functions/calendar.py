"""Calendar parts of epoch-millisecond times, always in UTC.

The log stores event times as epoch milliseconds. These expressions derive
dates and clock parts with integer arithmetic on the UTC day, so the results
do not depend on the session time zone, and they stay inside whole-stage
code generation (no Python).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp; milliseconds are kept."""
    return F.timestamp_millis(_col(ms))


def timestamp_to_epoch_ms(ts: Column | str) -> Column:
    """A timestamp back to epoch milliseconds (sub-millisecond parts dropped)."""
    return F.unix_millis(_col(ts))


def utc_date(ms: Column | str) -> Column:
    """The UTC calendar date of an epoch-millisecond time."""
    return F.date_from_unix_date(F.floor(_col(ms) / MS_PER_DAY).cast("int"))


def utc_hour(ms: Column | str) -> Column:
    """Hour of the day, 0-23, in UTC."""
    return F.pmod(F.floor(_col(ms) / MS_PER_HOUR), F.lit(24)).cast("int")


def day_of_month(date: Column) -> Column:
    return F.dayofmonth(date).cast("int")


def iso_week(date: Column) -> Column:
    """ISO-8601 week number: weeks start on Monday, 2018-12-31 is week 1."""
    return F.weekofyear(date).cast("int")


def month(date: Column) -> Column:
    return F.month(date).cast("int")


def year(date: Column) -> Column:
    """Calendar year (2018-12-31 gives 2018, whatever its ISO week)."""
    return F.year(date).cast("int")


def weekday_number(date: Column) -> Column:
    """Day of the week, Sunday = 0 to Saturday = 6."""
    return (F.dayofweek(date) - 1).cast("int")


def weekday_name(date: Column) -> Column:
    """English three-letter day name, 'Mon' to 'Sun'."""
    return F.date_format(date, "E")


def week_start(date: Column) -> Column:
    """The Monday that starts the week holding ``date``."""
    return F.date_sub(date, F.pmod(F.dayofweek(date) + 5, F.lit(7)).cast("int"))


def period_start(date: Column, period: str) -> Column:
    """First day of the day, week (Monday) or month holding ``date``."""
    if period == "day":
        return date
    if period == "week":
        return week_start(date)
    if period == "month":
        return F.trunc(date, "month")
    raise ValueError(f"period must be 'day', 'week' or 'month', not {period!r}")


def calendar_columns(ms: Column | str, weekday: str = "number") -> dict[str, Column]:
    """hour, day, week, month, year and weekday of an epoch-millisecond time.

    ``weekday`` is ``"number"`` (Sunday = 0) for the warehouse or ``"name"``
    ('Mon') for the lake.
    """
    d = utc_date(ms)
    return {
        "hour": utc_hour(ms),
        "day": day_of_month(d),
        "week": iso_week(d),
        "month": month(d),
        "year": year(d),
        "weekday": weekday_number(d) if weekday == "number" else weekday_name(d),
    }
