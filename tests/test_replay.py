"""Jobs that replay a stored topic minute by minute, over a topic stored as a folder of files."""

from __future__ import annotations

import shutil
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clickpulse.plans import dashboard_sql, jobs, live, live_sql
from clickpulse.schemas import STORED_MESSAGE
from clickpulse.sources.tables import read_table
from tests.compare import TABLES, assert_same


@pytest.fixture(scope="module")
def hour(spark, sf0001, tmp_path_factory):
    """The smallest tables with the first hour or so of the topic, in three files, and polls of that time."""
    folder = str(tmp_path_factory.mktemp("hour"))
    for table in set(TABLES) - {"click_messages", "dashboard_polls"}:
        shutil.copy(f"{sf0001}/{table}.parquet", folder)
    messages = read_table(spark, sf0001, "click_messages")
    end = messages.agg(F.min("timestamp") + F.expr("INTERVAL 70 MINUTES")).first()[0]
    messages.filter(F.col("timestamp") < end).repartition(3).write.parquet(f"{folder}/click_messages.parquet")
    # Made up for the test: polls every 97 seconds of that hour.
    times = F.sequence(F.lit(end) - F.expr("INTERVAL 69 MINUTES"), F.lit(end), F.expr("INTERVAL 97 SECONDS"))
    polls = spark.range(1).select(F.posexplode(times).alias("poll_id", "as_of")).select(F.col("poll_id").cast("long"), F.lit(1).cast("long").alias("browser_id"), "as_of")
    polls.write.parquet(f"{folder}/dashboard_polls.parquet")
    return folder


REPLAYED = {
    "live_count_job": (jobs.live_count_job, live_sql.LIVE_COUNTS_FINAL),
    "live_count_revisions_by_minute": (jobs.live_count_revisions_by_minute, live_sql.LIVE_COUNT_REVISIONS),
    "live_dashboard_job": (jobs.live_dashboard_job, dashboard_sql.LIVE_DASHBOARD),
    "serving_table_totals": (jobs.serving_table_totals, live_sql.SERVING_TABLE_TOTALS),
    "expired_row_purge_job": (jobs.expired_row_purge_job, live_sql.EXPIRED_ROW_PURGES),
    "click_counters_job": (jobs.click_counters_job, live_sql.CLICK_COUNTERS),
    "stream_enriched_clicks": (jobs.stream_enriched_clicks, live_sql.ENRICH_CALENDAR),
}


@pytest.mark.parametrize("name", sorted(REPLAYED))
def test_stream_over_a_folder_matches_sql(spark, hour, name):
    job, sql = REPLAYED[name]
    assert assert_same(job(spark, hour), sql, hour) > 0


def test_revisions_end_at_the_final_counts(spark, hour):
    log = jobs.update_revisions(spark, hour)
    last = log.groupBy("click_time").agg(F.max_by("click_count", "batch_id").alias("click_count"))
    assert_same(last, live_sql.LIVE_COUNTS_FINAL, hour)


def test_app_over_a_folder_counts_every_click(spark, hour):
    clicks = {r.table: r.clicks for r in jobs.click_app_job(spark, hour).collect()}
    expected = jobs.click_counters_job(spark, hour).filter("counter = 'year'").agg(F.sum("click_count")).first()[0]
    assert clicks["click_count_by_year"] == expected > 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_texts_are_compared_only_after_they_are_dealt_out(spark, hour):
    before, after = _plan(live.split_click_fields(spark, hour)).split("Exchange")
    assert "Aggregate" in before and "Aggregate" not in after


def test_serving_totals_read_the_topic_only_to_stage_it(spark, tmp_path, monkeypatch):
    # Made up for the test: a click and its copy, one that came without a time, one that is still stored at the end, and a last message that is no click.
    reads = spark.sparkContext.accumulator(0)
    click = b"2027-01-15 08:00:00,A,B"
    made = [(0, click, 1_800_000_005), (0, click, 1_800_000_005), (1, click, -1), (2, b"2027-01-15 08:01:00,A,B", 1_800_000_061), (3, None, 1_800_000_605)]

    def row(message):
        reads.add(1)
        offset, value, second = message
        return "t", 0, offset, None, value and bytearray(value), datetime.fromtimestamp(second), 0

    messages = spark.createDataFrame(spark.sparkContext.parallelize(made, 2).map(row), STORED_MESSAGE)
    monkeypatch.setattr(jobs, "read_table", lambda *_: messages)
    found = {r.table_name: (r.row_count, r.click_count) for r in jobs.serving_table_totals(spark, str(tmp_path)).collect()}
    # The tables are read at 08:11:00, so only what was written at 08:02:00 is left of the first.
    assert found["click_raw_data"] == (1, None) and found["click_count_by_year"] == (1, 3)
    assert reads.value == 2 * len(made)


def test_serving_totals_of_an_empty_topic(spark, tmp_path):
    spark.createDataFrame([], STORED_MESSAGE).write.parquet(f"{tmp_path}/click_messages.parquet")
    found = jobs.serving_table_totals(spark, str(tmp_path)).collect()
    assert len(found) == 10 and {(r.row_count, r.click_count or 0) for r in found} == {(0, 0)}


def test_replayed_state_stays_in_memory(spark, hour):
    tables = jobs._replayed_counts(spark, hour)
    state = Path(tables.removeprefix("file:")).parent / "checkpoint" / "state" / "0" / "0"
    assert list(state.glob("*.delta")) and not list(state.glob("*.changelog"))


def _batch(spark, offsets, partition=0):
    return spark.createDataFrame([("t", partition, o, f"{o}") for o in offsets], "topic string, partition int, offset long, value string")


def test_refused_lines_are_reported_and_the_others_sent(spark, tmp_path):
    # Made-up lines at the limit of ten bytes; the letters take two bytes each.
    values = ["short", "é" * 5, "é" * 5 + "x", "x" * 10, "x" * 11, ""]
    lines = [("f", i + 1, v) for i, v in enumerate(values)]
    spark.createDataFrame(lines + lines[:3], "source_file string, line_no long, value string").write.parquet(f"{tmp_path}/click_lines.parquet")
    refused = jobs.publish_failure_report(spark, str(tmp_path), max_bytes=10, destination={"format": "text", "path": f"{tmp_path}/topic"})
    assert sorted((r.line_no, r.value_bytes, bool(r.error)) for r in refused.collect()) == [(3, 11, True), (5, 11, True)]
    assert sorted(r.value for r in spark.read.text(f"{tmp_path}/topic").collect()) == sorted(["short", "é" * 5, "x" * 10])
