"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_date,
    dayofmonth,
    floor,
    lit,
    month,
    when,
    year,
)


def timestamp_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def day(value: date) -> Column:
    """Return a date literal."""
    return lit(value.isoformat()).cast("date")


def run_date(as_of: date | None = None) -> Column:
    """Return the current date, or ``as_of`` if given, for reproducible runs."""
    return current_date() if as_of is None else day(as_of)


def interval_to_seconds(duration: Column) -> Column:
    """Convert a day-time interval to seconds, rounding down."""
    return floor(duration.cast("decimal(20,6)")).cast("bigint")


def calendar_months_between(start_date: Column, end_date: Column) -> Column:
    """Return the number of calendar months from ``start_date`` to ``end_date``."""
    return (
        (year(end_date) - year(start_date)) * 12 + month(end_date) - month(start_date)
    )


def age_in_years(birth_date: Column, as_of: Column) -> Column:
    """Return the age in whole years, or null if ``birth_date`` is after ``as_of``."""

    def to_yyyymmdd(value: Column) -> Column:
        return (
            year(value).cast("bigint") * 10_000 + month(value) * 100 + dayofmonth(value)
        )

    return when(
        birth_date <= as_of,
        floor((to_yyyymmdd(as_of) - to_yyyymmdd(birth_date)) / 10_000).cast("int"),
    )
