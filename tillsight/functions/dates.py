"""Calendar expressions on integer yyyymmdd sale dates.

Everything here is integer arithmetic on the column, so it stays inside
whole-stage code generation and never raises under ANSI mode: an impossible
date yields null instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ymd_parts(ymd: Column | str) -> tuple[Column, Column, Column]:
    """Year, month and day of an integer yyyymmdd value."""
    c = _col(ymd)
    year = (c / 10000).cast("int")
    month = ((c / 100).cast("int") % 100).cast("int")
    day = (c % 100).cast("int")
    return year, month, day


def is_leap_year(year: Column) -> Column:
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def days_in_month(year: Column, month: Column) -> Column:
    return (
        F.when(month == 2, F.when(is_leap_year(year), 29).otherwise(28))
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )


def is_valid_ymd(ymd: Column | str) -> Column:
    """True when ``ymd`` is an 8-digit yyyymmdd naming a real calendar date.

    Null, short, long and impossible values (Feb 29 outside leap years,
    April 31, month 13, day 0) are false, never null.
    """
    c = _col(ymd)
    year, month, day = ymd_parts(c)
    valid = (
        c.isNotNull()
        & c.between(10000101, 99991231)
        & month.between(1, 12)
        & (day >= 1)
        & (day <= days_in_month(year, month))
    )
    return F.coalesce(valid, F.lit(False))


def ymd_to_date(ymd: Column | str) -> Column:
    """The date an integer yyyymmdd names, or null when it names none."""
    year, month, day = ymd_parts(ymd)
    return F.when(is_valid_ymd(ymd), F.make_date(year, month, day))


def iso_week(date: Column | str) -> Column:
    """ISO-8601 week number: weeks start Monday, week 1 holds the first Thursday."""
    return F.weekofyear(_col(date)).cast("int")


def iso_week_year(date: Column | str) -> Column:
    """The ISO week-numbering year, so 2016-01-01 belongs to 2015."""
    return F.extract(F.lit("YEAROFWEEK"), _col(date)).cast("int")


def iso_week_label(iso_year: Column | str, week: Column | str) -> Column:
    """Week key as text, ``YYYY-Www``."""
    return F.format_string("%04d-W%02d", _col(iso_year), _col(week))
