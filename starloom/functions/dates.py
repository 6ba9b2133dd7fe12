"""Column expressions for dates and ``timestamp_ntz`` values.

Spark's ``date_trunc``, ``timestamp_diff`` and ``unix_micros`` convert ``timestamp_ntz`` values through the session
time zone, which shifts times that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    datediff,
    dayofmonth,
    hour,
    lit,
    make_dt_interval,
    month,
    quarter,
    sequence,
    to_date,
    transform,
    trunc,
    year,
)


def timestamp_literal(value: date | str) -> Column:
    """Return a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return lit(str(value)).cast("timestamp_ntz")


def to_calendar_date(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return to_date(timestamp)


def date_key(date_col: Column | str) -> Column:
    """Return the date as a ``yyyyMMdd`` integer key, such as 20240229."""
    return year(date_col) * 10000 + month(date_col) * 100 + dayofmonth(date_col)


def date_parts(date_col: Column | str) -> dict[str, Column]:
    """Return the date dimension attributes, keyed by column name."""
    return {
        "quarter_name": quarter(date_col),
        **month_partition_columns(date_col),
        "day": dayofmonth(date_col),
    }


def month_partition_columns(date_col: Column | str) -> dict[str, Column]:
    """Return the partition columns of a month-partitioned table, keyed by column name."""
    return {"year": year(date_col), "month": month(date_col)}


def period_start(timestamp: Column | str, period: str) -> Column:
    """Truncate a timestamp to the start date of its ``day``, ``week``, ``month``, ``quarter`` or ``year``."""
    if period not in ("day", "week", "month", "quarter", "year"):
        raise ValueError(f"unknown period {period!r}")
    return (
        to_calendar_date(timestamp)
        if period == "day"
        else trunc(to_calendar_date(timestamp), period)
    )


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def date_sequence(start: Column | str, end: Column | str) -> Column:
    """Return an array of all dates from ``start`` to ``end``, inclusive."""
    return transform(
        sequence(lit(0), datediff(end, start)), lambda offset: date_add(start, offset)
    )


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    hour_offset = make_dt_interval(lit(0), hour(timestamp))
    return to_calendar_date(timestamp).cast("timestamp_ntz") + hour_offset


def seconds_between(start: Column, end: Column) -> Column:
    """Return wall-clock seconds from ``start`` to ``end``, as an exact decimal with microsecond precision."""
    return (end - start).cast("decimal(20, 6)")


def epoch_seconds(timestamp: Column) -> Column:
    """Return wall-clock seconds since 1970-01-01, as an exact decimal with microsecond precision."""
    return seconds_between(timestamp_literal("1970-01-01"), timestamp)
