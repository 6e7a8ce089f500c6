"""Calendar attributes of a click time, all in UTC.

Each attribute is derived from the UTC date and the second of the UTC day, so the
results do not depend on the session time zone. Names are English (the formatter's
fixed locale). Keys other than the year are cyclic: every Monday shares one value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(t: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(t)) / 86400).cast("int"))


def month_name(t: Column | str) -> Column:
    """Full English month name, such as ``January``."""
    return F.date_format(utc_date(t), "MMMM")


def day_name(t: Column | str) -> Column:
    """Full English weekday name, such as ``Monday``."""
    return F.date_format(utc_date(t), "EEEE")


def year(t: Column | str) -> Column:
    """Calendar year (not the ISO week-year)."""
    return F.year(utc_date(t))


def hour(t: Column | str) -> Column:
    """Hour of the UTC day, 0-23."""
    return (F.pmod(F.unix_seconds(_col(t)), F.lit(86400)) / 3600).cast("int")


def week_of_year(t: Column | str) -> Column:
    """ISO-8601 week number 1-53, without the year (2024-12-30 is week 1)."""
    return F.weekofyear(utc_date(t))


def day_of_year(t: Column | str) -> Column:
    """Ordinal day 1-366."""
    return F.dayofyear(utc_date(t))


def day_of_month(t: Column | str) -> Column:
    """Day of month 1-31."""
    return F.dayofmonth(utc_date(t))


def calendar_columns(t: Column | str = "click_time") -> list[Column]:
    """The seven calendar columns in their table order."""
    return [
        month_name(t).alias("month"),
        day_name(t).alias("day"),
        year(t).alias("year"),
        hour(t).alias("hour"),
        week_of_year(t).alias("week"),
        day_of_year(t).alias("day_of_year"),
        day_of_month(t).alias("day_of_month"),
    ]
