"""Time conversions and calendar parts, all zone-free (TIMESTAMP_NTZ)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a Python datetime (or date), built from its
    text so that neither the process's nor the session's time zone shifts it."""
    text = value.isoformat(sep=" ") if hasattr(value, "hour") else f"{value.isoformat()} 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def epoch_ms_to_second(ts) -> Column:
    """Epoch milliseconds -> timestamp without zone, cut down to the whole second.

    Built from the zone-free epoch literal so that the session time zone never
    shifts the value.
    """
    ms = _col(ts)
    seconds = F.floor(ms / F.lit(1000)).cast("bigint")
    return F.timestamp_add("SECOND", seconds, F.expr(_EPOCH_NTZ))


def epoch_ms_to_timestamp(ts) -> Column:
    """Epoch milliseconds -> timestamp without zone, keeping the milliseconds."""
    return F.timestamp_add("MILLISECOND", _col(ts).cast("bigint"), F.expr(_EPOCH_NTZ))


def epoch_seconds(ts) -> Column:
    """Timestamp without zone -> whole epoch seconds (bigint)."""
    return F.timestamp_diff("SECOND", F.expr(_EPOCH_NTZ), _col(ts))


def iso_week_year(ts) -> Column:
    """The ISO-8601 week-numbering year (2017-01-01 belongs to 2016)."""
    return F.extract(F.lit("YEAROFWEEK"), _col(ts)).cast("int")


def week_monday_first(ts) -> Column:
    """Week of the year with weeks starting on Monday, days before the first
    Monday in week 0 (the C library's ``%W``)."""
    c = _col(ts)
    return ((F.dayofyear(c) + 6 - weekday_monday0(c)) / 7).cast("int")


def weekday_monday0(ts) -> Column:
    """Day of week with Monday = 0 up to Sunday = 6."""
    return F.weekday(_col(ts))


def week(ts, style: str = "iso") -> Column:
    """Week number: ``iso`` (ISO-8601, 1-53) or ``monday`` (``%W``, 0-53)."""
    if style == "iso":
        return iso_week(ts)
    if style == "monday":
        return week_monday_first(ts)
    raise ValueError(f"unknown week style {style!r}")


def weekday(ts, style: str = "sunday0") -> Column:
    """Weekday: ``sunday0`` (Sunday 0 .. Saturday 6), ``monday0`` (Monday 0 ..
    Sunday 6) or ``iso`` (Monday 1 .. Sunday 7)."""
    if style == "sunday0":
        return weekday_sunday0(ts)
    if style == "monday0":
        return weekday_monday0(ts)
    if style == "iso":
        return weekday_monday0(ts) + 1
    raise ValueError(f"unknown weekday style {style!r}")


def weekday_sunday0(ts) -> Column:
    """Day of week with Sunday = 0 up to Saturday = 6."""
    return F.dayofweek(_col(ts)) - 1


def iso_week(ts) -> Column:
    """ISO-8601 week number, 1-53."""
    return F.weekofyear(_col(ts))


def date_key(ts) -> Column:
    """Integer day key year*10000 + month*100 + day (2017-02-14 -> 20170214)."""
    c = _col(ts)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def is_weekend(ts) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(_col(ts)).isin(1, 7)


def calendar_parts(ts) -> list[Column]:
    """year, month, day, hour, ISO week and Sunday-0 weekday of a timestamp."""
    c = _col(ts)
    return [
        F.year(c).alias("year"),
        F.month(c).alias("month"),
        F.dayofmonth(c).alias("day"),
        F.hour(c).alias("hour"),
        iso_week(c).alias("week"),
        weekday_sunday0(c).alias("weekday"),
    ]
