"""Calendar attributes and time arithmetic, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.literals import timestamp_ntz_literal

_MICROSECOND = timedelta(microseconds=1)


def date_key(date_col: str | Column) -> Column:
    """Convert a date to a YYYYMMDD integer key."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def month_key_sql(date_expr: str) -> str:
    """Return SQL that converts a date or timestamp to a YYYYMM integer key."""
    return f"year({date_expr}) * 100 + month({date_expr})"


def calendar_attributes(date_col: Column) -> list[Column]:
    """Return the date dimension columns. Weekdays and weeks follow ISO 8601; the year is the calendar year."""
    weekday = F.weekday(date_col) + 1
    return [
        date_key(date_col).alias("date_key"),
        date_col.alias("full_date"),
        F.year(date_col).alias("year"),
        F.quarter(date_col).alias("quarter"),
        F.month(date_col).alias("month_num"),
        F.date_format(date_col, "MMMM").alias("month_name"),
        F.dayofmonth(date_col).alias("day_of_month"),
        weekday.alias("day_of_week"),
        F.date_format(date_col, "EEEE").alias("day_name"),
        (weekday >= 6).alias("is_weekend"),
        F.weekofyear(date_col).alias("week_of_year"),
    ]


def to_microseconds(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds, the default unit of `elapsed`."""
    return duration // _MICROSECOND


def elapsed(
    start: str | Column, end: str | Column, unit: timedelta = _MICROSECOND
) -> Column:
    """Return the number of whole units from ``start`` to ``end``; negative if ``end`` is earlier.

    Avoids ``timestamp_diff``, which shifts timestamps that fall in a DST gap of the session time zone.
    """
    start, end = (
        F.col(timestamp) if isinstance(timestamp, str) else timestamp
        for timestamp in (start, end)
    )
    return F.call_function("div", end - start, F.lit(unit))


def time_bucket(timestamp: str | Column, width: timedelta) -> Column:
    """Return the index of the time bucket of size ``width`` that contains ``timestamp``."""
    return elapsed(timestamp_ntz_literal(datetime.min), timestamp, width)
