"""Arithmetic on wall-clock timestamps (``timestamp_ntz``).

Spark's ``date_trunc``, ``date_format``, ``timestamp_diff`` and ``unix_micros`` first convert to
the session time zone, which shifts timestamps in a DST gap. These functions avoid that conversion.
"""

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    hour,
    make_dt_interval,
    make_ym_interval,
    month,
    struct,
    trunc,
    weekday,
    when,
    year,
)

# Durations in microseconds.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1)


def wall_clock(moment: date | datetime) -> Column:
    """Convert a Python date or naive datetime to a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat()}'")


def parse_time(text: Column, separators: str = "T") -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with up to six fractional digits; return null otherwise.

    ``separators`` lists the characters allowed between the date and the time.
    """
    pattern = (
        rf"\A(?!0000)\d{{4}}-\d\d-\d\d[{separators}]\d\d:\d\d:\d\d(\.\d{{1,6}})?\z"
    )
    return when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def interval_to_units(interval: Column | str, unit: int = 1) -> Column:
    """Convert a day-time interval to units of ``unit`` microseconds, truncating towards zero."""
    return call_function("div", interval, expr(f"INTERVAL {unit} MICROSECONDS"))


def elapsed(start: Column | str, end: Column | str, unit: int = 1) -> Column:
    """Return the units elapsed from ``start`` to ``end``, truncated towards zero."""
    return interval_to_units(_to_column(end) - _to_column(start), unit)


def epoch_micros(moment: Column | str) -> Column:
    """Return microseconds since 1970-01-01 00:00, without time zone conversion."""
    return elapsed(wall_clock(_EPOCH), moment)


def time_bucket(moment: Column | str, width: int) -> Column:
    """Return a timestamp's bucket index, for buckets of ``width`` microseconds.

    The origin is 0001-01-01 00:00, so timestamps before 1970 also round down.
    """
    return elapsed(wall_clock(datetime.min), moment, width)


def time_bucket_start(bucket: Column | str, width: int) -> Column:
    """Return the start timestamp of a :func:`time_bucket` of ``width`` microseconds."""
    return wall_clock(datetime.min) + _to_column(bucket) * expr(
        f"INTERVAL {width} MICROSECONDS"
    )


def date_of(moment: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return _to_column(moment).cast("date")


def month_start(moment: Column | str) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(date_of(moment), "month")


def hour_start(moment: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return date_of(moment).cast("timestamp_ntz") + make_dt_interval(hours=hour(moment))


def is_weekend(moment: Column | str) -> Column:
    """Check whether a date or timestamp falls on a Saturday or Sunday."""
    return weekday(moment) >= 5


def on_days(column: str, first_day: date, last_day: date) -> Column:
    """Build an inclusive date range filter on a timestamp column, allowing predicate pushdown."""
    upper_bound = datetime.combine(last_day, time.max)
    return col(column).between(wall_clock(first_day), wall_clock(upper_bound))


def in_time_of_day(moment: Column | str, start: time, end: time) -> Column:
    """Check whether ``start <= time of day < end`` on any date. The window may span midnight."""
    since_midnight = time_bucket(moment, 1) % DAY
    started = since_midnight >= _micros_of_day(start)
    not_ended = since_midnight < _micros_of_day(end)
    return started & not_ended if start <= end else started | not_ended


def calendar_span(start: Column | str, end: Column | str) -> Column:
    """Return the duration from ``start`` to a later ``end`` as a struct of calendar units.

    ``months`` counts whole months and ``days`` the remaining whole days. ``hours`` and
    ``minutes`` each express the entire remainder after those days, so they are not additive.
    """
    start, end = _to_column(start), _to_column(end)
    month_diff = (year(end) - year(start)) * 12 + month(end) - month(start)
    months = month_diff - (start + make_ym_interval(months=month_diff) > end).cast(
        "int"
    )
    minutes = elapsed(start + make_ym_interval(months=months), end, MINUTE)
    return struct(
        months.alias("months"),
        (minutes / 1440).cast("int").alias("days"),
        (minutes % 1440 / 60).cast("int").alias("hours"),
        (minutes % 1440).cast("int").alias("minutes"),
    )


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _micros_of_day(moment: time) -> int:
    return (
        moment.hour * HOUR
        + moment.minute * MINUTE
        + moment.second * SECOND
        + moment.microsecond
    )
