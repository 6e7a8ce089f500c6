"""Queries over the streaming offset log (``consumer_offsets``) and the place list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import clicks, counters, offsets, places
from clickpulse.session import ensure_utc
from clickpulse.sources import generate
from clickpulse.sources.tables import read_table

COUNTER_QUERY = "click_counters"


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "consumer_offsets")


def offset_log_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps, overlaps and uncommitted batches of the offset log, per query and partition."""
    return offsets.offset_log_audit(_log(spark, tables_dir))


def resume_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each query resumes per partition after a stop, and how many messages remain."""
    points = offsets.resume_points(_log(spark, tables_dir))
    keys = read_table(spark, tables_dir, "click_messages").select("topic", "partition", "offset").distinct()
    return offsets.pending_messages(points, keys)


def _committed(spark: SparkSession, tables_dir: str, query_name: str) -> DataFrame:
    return _log(spark, tables_dir).filter((F.col("query_name") == query_name) & F.col("committed_at").isNotNull())


def last_committed_batch(spark: SparkSession, tables_dir: str, query_name: str = COUNTER_QUERY) -> int:
    """The newest batch that the query committed; -1 if there is none."""
    return _committed(spark, tables_dir, query_name).agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]


def committed_clicks(spark: SparkSession, tables_dir: str, query_name: str = COUNTER_QUERY) -> DataFrame:
    """The distinct clicks of each committed micro-batch; a message in several batches is in each."""
    ranges = _committed(spark, tables_dir, query_name).select("topic", "partition", "batch_id", "start_offset", "end_offset")
    batched = offsets.assign_batches(read_table(spark, tables_dir, "click_messages"), ranges)
    parsed = clicks.parse_messages(batched, "drop", keep=["batch_id", "bucket"]).filter(F.col("reason").isNull())
    # Copies lie in one bucket. With it among the columns they are found where the batches were assigned.
    return parsed.select("bucket", "batch_id", *clicks.MESSAGE_KEY, "timestamp", *clicks.CLICK_COLUMNS).distinct().drop("bucket")


def counter_increment_by_batch(
    spark: SparkSession, tables_dir: str, query_name: str = COUNTER_QUERY
) -> DataFrame:
    """What each committed micro-batch of the counter query adds to each counter key."""
    found = committed_clicks(spark, tables_dir, query_name)
    return counters.counter_increments(clicks.enrich_calendar(found), by=["batch_id"])


def comma_corrupted_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed places that the naive comma split misreads."""
    ensure_utc(spark)
    return places.comma_corrupted_places(read_table(spark, tables_dir, "geo_places"))


def generate_live_clicks(
    spark: SparkSession, tables_dir: str, run_minutes: int = generate.DEFAULT_RUN_MINUTES, seed: int = 42
) -> DataFrame:
    """Synthetic live bursts over five minutes, places drawn from the place list."""
    ensure_utc(spark)
    places_df = read_table(spark, tables_dir, "geo_places")
    return generate.generate_live_clicks(spark, places_df, run_minutes=run_minutes, seed=seed)


def generate_random_time_clicks(spark: SparkSession, tables_dir: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """Synthetic historical clicks, as many as the live topic holds messages unless ``n`` is given."""
    ensure_utc(spark)
    if n is None:
        n = read_table(spark, tables_dir, "click_messages").count()
    return generate.generate_random_time_clicks(spark, read_table(spark, tables_dir, "geo_places"), n, seed)
