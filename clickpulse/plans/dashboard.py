"""Queries over the per-second serving table's write log and the dashboard polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import polls as poll_ops
from clickpulse.operators import series, serving
from clickpulse.session import ensure_utc
from clickpulse.sources.tables import read_table

STORE_AS_OF = "2026-03-02 12:00:00"
SERIES_AS_OF = "2026-03-02 12:00:00.500"


def _writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "interval_count_writes")


def _polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "dashboard_polls")


def interval_serving_state(spark: SparkSession, tables_dir: str, as_of: str = STORE_AS_OF) -> DataFrame:
    """The per-second table as it stood at ``as_of``."""
    return serving.interval_store_at(_writes(spark, tables_dir), as_of)


def total_interval_clicks(spark: SparkSession, tables_dir: str, as_of: str = STORE_AS_OF) -> DataFrame:
    """Sum of the per-second counts visible at ``as_of`` (0 when none is visible)."""
    store = serving.interval_store_at(_writes(spark, tables_dir), as_of)
    return store.agg(F.coalesce(F.sum("click_count"), F.lit(0)).cast("long").alias("total"))


def live_trailing_series(spark: SparkSession, tables_dir: str, as_of: str = SERIES_AS_OF) -> DataFrame:
    """The dashboard's trailing series at ``as_of``, with positions, in time order."""
    return series.trailing_series(_writes(spark, tables_dir), as_of)


def dashboard_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every poll served its trailing series as the store stood at poll time."""
    served = series.poll_series(_polls(spark, tables_dir), _writes(spark, tables_dir))
    return series.poll_series_positions(served)


def dashboard_frame_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll: points, axis range, newest point and tick count of its series."""
    served = series.poll_series(_polls(spark, tables_dir), _writes(spark, tables_dir))
    return series.frame_stats(served)


def dashboard_query_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read load of the dashboards per second of poll time."""
    return poll_ops.query_load(_polls(spark, tables_dir))


def poll_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each browser's polls grouped into viewing sessions."""
    return poll_ops.poll_sessions(_polls(spark, tables_dir))


def interval_revision_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per second of the per-second table: rewrites, growth and lateness of its count."""
    return serving.revision_stats(_writes(spark, tables_dir))


def replay_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches written again after a restart, and whether the rewrite matched."""
    return serving.replay_consistency(_writes(spark, tables_dir))


def serving_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll: the newest visible second of the per-second table and its lag behind the poll."""
    return series.poll_freshness(_polls(spark, tables_dir), _writes(spark, tables_dir))


def dashboard_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll: how much of the final counts its trailing series already showed."""
    return series.poll_completeness(_polls(spark, tables_dir), _writes(spark, tables_dir))
