"""Physical-plan properties: native expressions only, few shuffles, pushed-down filters."""

from __future__ import annotations

import re

import pytest

from clickpulse.plans import dashboard, live, offsets


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

BATCH_QUERIES = [
    live.second_counts, live.top_places, live.late_drop_per_window, live.raw_table_size_over_time,
    live.click_spike_seconds, live.sliding_minute_counts,
    dashboard.dashboard_refresh_job, dashboard.interval_serving_state, offsets.counter_increment_by_batch,
    offsets.resume_offsets,
]


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_copy_removal_stays_hash_based(spark, sf001):
    plan = _plan(live.top_places(spark, sf001))
    assert "SortAggregate" not in plan


def _pushed_filters(df) -> str:
    jvm = df.sparkSession._jvm
    text = jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return " ".join(line for line in text.splitlines() if line.startswith("PushedFilters"))


def test_raw_table_reads_ten_minutes(spark, sf001):
    pushed = _pushed_filters(live.raw_click_table(spark, sf001))
    assert "LessThanOrEqual(timestamp" in pushed and "GreaterThan(timestamp" in pushed


def test_trailing_series_pushes_time_bounds(spark, sf001):
    pushed = _pushed_filters(dashboard.live_trailing_series(spark, sf001))
    assert "GreaterThan(click_time" in pushed and "LessThan(click_time" in pushed


def test_store_resolution_stays_hash_based(spark, sf001):
    assert "SortAggregate" not in _plan(dashboard.interval_serving_state(spark, sf001))
    assert "SortAggregate" not in _plan(dashboard.interval_revision_stats(spark, sf001))


def test_store_reads_only_writes_that_can_be_visible(spark, sf001):
    pushed = _pushed_filters(dashboard.interval_serving_state(spark, sf001))
    assert "LessThanOrEqual(written_at" in pushed and "GreaterThan(written_at" in pushed


def test_late_drops_read_the_topic_once(spark, sf001):
    df = live.late_drop_per_window(spark, sf001)
    df.collect()  # exchanges are shared while the query runs
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "isFinalPlan=true" in final
    assert final.count("FileScan parquet") == 1
