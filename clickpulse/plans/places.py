"""Queries over live and historical clicks together: places matched whole, trends and the drill-down table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import clicks, counters, places
from clickpulse.session import ensure_utc
from clickpulse.sources.tables import read_table


def _live_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages = clicks.decoded_messages(read_table(spark, tables_dir, "click_messages"))
    return places.place_clicks(clicks.click_names(messages, clicks.MESSAGE_KEY), read_table(spark, tables_dir, "geo_places"))


def place_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live clicks per listed place with names matched whole, and how many the plain split files wrongly."""
    ensure_utc(spark)
    return _live_places(spark, tables_dir)


def trending_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed places with their share of live and of historical clicks and the score of the difference."""
    ensure_utc(spark)
    past = clicks.click_names(read_table(spark, tables_dir, "click_lines"), clicks.LINE_KEY, "value")
    return places.trending(_live_places(spark, tables_dir), places.place_clicks(past, read_table(spark, tables_dir, "geo_places")))


def click_cube_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Historical and live clicks in one table from all time to dates and from everywhere to cities."""
    ensure_utc(spark)
    live = clicks.message_clicks(read_table(spark, tables_dir, "click_messages"), "drop", columns=clicks.CLICK_COLUMNS)
    past = clicks.line_clicks(read_table(spark, tables_dir, "click_lines"), "drop")
    return counters.click_cube(live.select(*clicks.CLICK_COLUMNS).unionByName(past.select(*clicks.CLICK_COLUMNS)))
