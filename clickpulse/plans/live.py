"""Queries over the stored click topic (``click_messages``), the live day of clicks.

Each function takes a session and the folder holding the tables and returns a
DataFrame; nothing runs until the caller acts on it. Every distinct message
(topic, partition, offset) counts once; malformed messages are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions import wire
from clickpulse.operators import approx, clicks, counters, lateness, models, offsets, places, serving, windows
from clickpulse.session import ensure_utc
from clickpulse.sources.tables import read_table

RAW_AS_OF = "2026-03-02 12:00:00"


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "click_messages")


TIME = ("click_time",)
PLACE = ("country", "city")
ARRIVAL = ("timestamp", "click_time")


def _clicks(spark: SparkSession, tables_dir: str, columns=clicks.CLICK_COLUMNS, on_error: str = "drop") -> DataFrame:
    return clicks.message_clicks(_messages(spark, tables_dir), on_error, columns=columns)


def read_click_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic with its message schema, each value decoded to text, one row per message."""
    msgs = _messages(spark, tables_dir)
    return clicks.decoded_messages(msgs).withColumnRenamed("line", "value").distinct()


def split_click_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-null message split into its comma-separated fields, JVM style."""
    msgs = clicks.decoded_messages(_messages(spark, tables_dir)).filter(F.col("line").isNotNull())
    fields = wire.split_fields("line")
    return clicks.first_copies(msgs.drop("timestamp")).select(
        *clicks.MESSAGE_KEY, F.size(fields).cast("int").alias("n_fields"), fields.alias("fields")
    )


def parse_lenient_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The time field of each non-empty message read leniently, and whether a strict reader agrees."""
    msgs = clicks.decoded_messages(_messages(spark, tables_dir)).filter(F.col("line") != "")
    text = wire.time_text("line")
    return msgs.select(
        *clicks.MESSAGE_KEY,
        text.alias("time_text"),
        wire.lenient_timestamp(text).alias("click_time"),
        wire.strict_time_ok(text).alias("strict"),
    ).distinct()


def parse_click_messages(spark: SparkSession, tables_dir: str, on_error: str = "drop") -> DataFrame:
    """Every well-formed message as a typed click; ``on_error="fail"`` stops at the first bad one."""
    return _clicks(spark, tables_dir, on_error=on_error)


def quarantine_malformed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message that is not a click, with the reason."""
    return clicks.malformed_messages(_messages(spark, tables_dir))


def enrich_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click with month, weekday, year, hour, ISO week, day of year and day of month."""
    base = _clicks(spark, tables_dir)
    return clicks.enrich_calendar(base)


def second_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per event-time second, labelled by window end, with no late drops."""
    return windows.second_counts(_clicks(spark, tables_dir, TIME))


def minute_rate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute of event time: clicks, active seconds and the busiest second."""
    return windows.minute_summary(_clicks(spark, tables_dir, TIME))


def sliding_minute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks in one-minute windows sliding every ten seconds."""
    return windows.sliding_counts(_clicks(spark, tables_dir, TIME), 60, 10)


def click_spike_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds with at least 20 clicks and three times the median of the minute before."""
    return windows.spike_seconds(_clicks(spark, tables_dir, TIME))


def second_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of clicks per active second."""
    return windows.count_quantiles(windows.second_counts(_clicks(spark, tables_dir, TIME)))


def total_geo_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All clicks ever seen: the sum of the place counters, 0 when there are none."""
    return counters.total_clicks(_clicks(spark, tables_dir, ()))


def top_places(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten places with the most clicks."""
    return approx.top_places(counters.count_by_place(_clicks(spark, tables_dir, PLACE)), k)


def place_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per place per hour."""
    c = _clicks(spark, tables_dir)
    return c.groupBy("country", "city", approx.hour_start().alias("hour_start")).agg(
        F.count(F.lit(1)).alias("click_count")
    )


def heavy_hitter_places(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Places holding at least one percent of all clicks."""
    return approx.heavy_hitters(counters.count_by_place(_clicks(spark, tables_dir, PLACE)), share)


def unknown_place_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per place as read, for places missing from the place list."""
    counts = counters.count_by_place(_clicks(spark, tables_dir, PLACE))
    return places.unknown_place_counts(counts, read_table(spark, tables_dir, "geo_places"))


def distinct_places_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct places per hour. Copies name the same place, so no de-duplication."""
    return approx.distinct_places_per_hour(_clicks_any_copy(spark, tables_dir))


def approx_distinct_places_per_hour(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct places per hour (HyperLogLog++), in one aggregation."""
    return approx.approx_distinct_places_per_hour(_clicks_any_copy(spark, tables_dir), rsd)


def sampled_hourly_estimate(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Clicks per hour estimated from a seeded sample of messages.

    The sample is drawn from the message key before parsing and de-duplication,
    so only the sampled messages are parsed and shuffled.
    """
    msgs = approx.keep_sample(_messages(spark, tables_dir), fraction, seed, clicks.MESSAGE_KEY)
    return approx.sampled_hourly_estimate(clicks.message_clicks(msgs, "drop", columns=TIME), fraction)


def lateness_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of arrival delay of clicks."""
    return lateness.lateness_histogram(_clicks(spark, tables_dir, ARRIVAL))


def late_click_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per click: arrival delay and whether it falls behind a per-message ten-minute watermark."""
    return lateness.per_message_watermark_audit(_clicks(spark, tables_dir, ARRIVAL))


def late_drop_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per second: clicks the live count's watermark keeps and drops, with minute batches."""
    return lateness.kept_and_dropped(_clicks(spark, tables_dir, ARRIVAL))


def live_counts_final(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-second table the live count leaves after the whole topic, with minute batches."""
    return lateness.watermarked_second_counts(_clicks(spark, tables_dir, ARRIVAL))


def raw_click_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw click table without expiry: one row per distinct (click_time, country, city)."""
    return serving.raw_keys(_clicks(spark, tables_dir, ("timestamp", *clicks.CLICK_COLUMNS)))


def raw_click_table(spark: SparkSession, tables_dir: str, as_of: str = RAW_AS_OF) -> DataFrame:
    """The raw click table as visible at ``as_of`` (600-second expiry after last write).

    Upserts of one key are idempotent, so copies need no de-duplication, and the
    time predicate reaches the Parquet scan: only ten minutes of messages are read.
    """
    a = serving.as_timestamp(as_of)
    msgs = _messages(spark, tables_dir).filter(
        (F.col("timestamp") <= a) & (F.col("timestamp") > a - F.expr("INTERVAL 600 SECONDS"))
    )
    writes = serving.raw_writes(clicks.message_clicks(msgs, "drop", distinct=False))
    return serving.raw_table_at(writes, a)


def total_raw_rows(spark: SparkSession, tables_dir: str, as_of: str = RAW_AS_OF) -> DataFrame:
    """Rows of the raw click table visible at ``as_of``."""
    return raw_click_table(spark, tables_dir, as_of).agg(F.count(F.lit(1)).alias("row_count"))


def raw_table_size_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible raw-table rows at every whole minute of the live day."""
    writes = serving.raw_writes(_clicks_any_copy(spark, tables_dir))
    return serving.raw_table_size_by_minute(writes)


def partition_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: messages, share, offset range, missing offsets and repeated rows."""
    return offsets.partition_skew(_messages(spark, tables_dir).select("topic", "partition", "offset"))


def _clicks_any_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Clicks without removing copies, for results a copy cannot change.
    return clicks.message_clicks(_messages(spark, tables_dir), "drop", distinct=False)


def click_rate_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per second forecast for the minute after the newest click, from the last ten minutes."""
    return models.forecast_next_minute(_clicks(spark, tables_dir, TIME))
