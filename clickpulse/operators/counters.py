"""The eight all-time click counters and single-key click counts.

A counter table maps a calendar or place key to the number of clicks ever seen
with it. Keys other than the year are cyclic (all Mondays share a row). All eight
are computed in one pass: each click is expanded into its eight (counter, key)
pairs inside the scan stage, partially aggregated per task, and shuffled once.
Hot keys (one place may hold a third of the clicks) are absorbed by the map-side
partial aggregate, so no task ever sees more than one row per key per input task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions import calendar

# Counter names in table order, with the columns that make up their key.
COUNTERS = [
    ("day", ["day"]),
    ("hour", ["hour"]),
    ("month", ["month"]),
    ("country_city", ["country", "city"]),
    ("week", ["week"]),
    ("day_of_year", ["day_of_year"]),
    ("day_of_month", ["day_of_month"]),
    ("year", ["year"]),
]

SINGLE_KEY_EXPRESSIONS = {
    "day": calendar.day_name,
    "hour": calendar.hour,
    "month": calendar.month_name,
    "week": calendar.week_of_year,
    "day_of_year": calendar.day_of_year,
    "day_of_month": calendar.day_of_month,
    "year": calendar.year,
}


def _key_struct(name: str, columns: list[str]) -> Column:
    key2 = F.col(columns[1]).cast("string") if len(columns) > 1 else F.lit(None).cast("string")
    return F.struct(
        F.lit(name).alias("counter"),
        F.col(columns[0]).cast("string").alias("key1"),
        key2.alias("key2"),
    )


def counter_keys(enriched: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per click and counter: ``[extra...,] counter, key1, key2``.

    ``key1`` is the key as text (integers in decimal), ``key2`` the city for the
    place counter and null otherwise.
    """
    pairs = F.array(*[_key_struct(name, cols) for name, cols in COUNTERS])
    return enriched.select(*(extra or []), F.inline(pairs))


def counter_increments(enriched: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Clicks per counter key (and per ``by`` columns, such as a batch id)."""
    by = by or []
    return (
        counter_keys(enriched, by)
        .groupBy(*by, "counter", "key1", "key2")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def count_by(clicks: DataFrame, key: str, time_col: str = "click_time") -> DataFrame:
    """Clicks per one calendar key (``day``, ``hour``, ``month``, ``week``, ``day_of_year``,
    ``day_of_month`` or ``year``), as ``[key, click_count]``."""
    expr = SINGLE_KEY_EXPRESSIONS[key](time_col).alias(key)
    return clicks.select(expr).groupBy(key).agg(F.count(F.lit(1)).alias("click_count"))


def count_by_place(clicks: DataFrame) -> DataFrame:
    """Clicks per (country, city), names compared byte for byte."""
    return clicks.groupBy("country", "city").agg(F.count(F.lit(1)).alias("click_count"))


def count_by_weekday_hour(clicks: DataFrame, time_col: str = "click_time") -> DataFrame:
    """Weekday-by-hour heat map: clicks per (day, hour)."""
    return (
        clicks.select(calendar.day_name(time_col).alias("day"), calendar.hour(time_col).alias("hour"))
        .groupBy("day", "hour")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def count_by_date(clicks: DataFrame, time_col: str = "click_time") -> DataFrame:
    """Clicks per UTC calendar date."""
    return (
        clicks.select(calendar.utc_date(time_col).alias("click_date"))
        .groupBy("click_date")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


TIME_LEVELS = [[], ["year"], ["year", "month"], ["year", "month", "day"]]
PLACE_LEVELS = [[], ["country"], ["country", "city"]]


def click_cube(clicks: DataFrame, time_col: str = "click_time") -> DataFrame:
    """Clicks of every time level (all time, year, month, date) at every place level (everywhere,
    country, city); columns finer than a row's level are null.

    Clicks are first counted by date and city. Only those counts are expanded into the twelve levels.
    """
    date = calendar.utc_date(time_col)
    finest = clicks.groupBy(F.year(date).alias("year"), F.month(date).alias("month"), F.dayofmonth(date).alias("day"), "country", "city")
    counted = finest.agg(F.count(F.lit(1)).alias("n"))
    keys = ["year", "month", "day", "country", "city"]
    levels = [[F.col(c) for c in t + p] for t in TIME_LEVELS for p in PLACE_LEVELS]
    cube = counted.groupingSets(levels, *[F.col(c) for c in keys]).agg(F.sum("n").alias("click_count"))
    return cube.filter(F.col("click_count").isNotNull()).select(*keys, "click_count")


def total_clicks(clicks: DataFrame) -> DataFrame:
    """One row: the number of clicks (0, not null, when there are none)."""
    return clicks.agg(F.count(F.lit(1)).alias("total"))
