"""Serving-table semantics and the dashboard series, on rows built here."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from clickpulse.operators import series, serving

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def _writes(spark, rows):
    return spark.createDataFrame(
        rows, "write_id long, run_id string, batch_id long, click_time timestamp, click_count int, written_at timestamp"
    )


@pytest.mark.parametrize(
    "as_of,visible",
    [("2026-03-02 12:09:59", True), ("2026-03-02 12:10:00", False)],
)
def test_interval_expiry_after_write(spark, as_of, visible):
    w = _writes(spark, [(1, "r", 0, T0, 5, T0)])
    assert (serving.interval_store_at(w, as_of).count() == 1) is visible


@pytest.mark.parametrize(
    "as_of,count",
    [("2026-03-02 12:04:59", 5), ("2026-03-02 12:14:59", 7), ("2026-03-02 12:15:00", None)],
)
def test_interval_rewrite_renews_and_replaces(spark, as_of, count):
    w = _writes(spark, [(1, "r", 0, T0, 5, T0), (2, "r", 1, T0, 7, T0 + dt.timedelta(minutes=5))])
    rows = serving.interval_store_at(w, as_of).collect()
    assert (rows[0].click_count if rows else None) == count


def test_interval_ties_go_to_larger_write_id(spark):
    w = _writes(spark, [(1, "r", 0, T0, 5, T0), (9, "s", 0, T0, 6, T0)])
    assert serving.interval_store_at(w, "2026-03-02 12:01:00").first().click_count == 6


def test_raw_table_expiry_after_last_write(spark):
    clicks = spark.createDataFrame(
        [(T0, "US", "Austin", T0), (T0, "US", "Austin", T0 + dt.timedelta(minutes=5)), (T0, "US", "Dallas", T0)],
        "click_time timestamp, country string, city string, timestamp timestamp",
    )
    writes = serving.raw_writes(clicks)
    assert serving.raw_table_at(writes, "2026-03-02 12:09:59").count() == 2
    assert [r.city for r in serving.raw_table_at(writes, "2026-03-02 12:10:00").collect()] == ["Austin"]
    assert serving.raw_table_at(writes, "2026-03-02 12:15:00").count() == 0


def test_trailing_slice_bounds(spark):
    points = [dt.datetime(2026, 3, 2, 12, m, s) for m, s in ((0, 41), (0, 42), (4, 0), (4, 1))]
    w = _writes(spark, [(i, "r", 0, t, 10 + i, t) for i, t in enumerate(points)])
    got = series.trailing_series(w, "2026-03-02 12:05:00.900").collect()
    assert [(r.click_time, r.position) for r in got] == [(points[1], 0), (points[2], 1)]
    latest = series.latest_point(series.trailing_series(w, "2026-03-02 12:05:00.900")).first()
    assert latest.click_time == points[2]


def test_empty_slice_gives_placeholder(spark):
    w = _writes(spark, [(1, "r", 0, T0, 5, T0)])
    got = series.trailing_series(w, "2026-03-02 13:00:00").collect()
    assert [(r.click_time, r.click_count, r.position) for r in got] == [(dt.datetime(1970, 1, 1), 0, 0)]


def test_value_range_and_ticks(spark):
    s1 = spark.createDataFrame([(3,), (10,)], "click_count int")
    s2 = spark.createDataFrame([(3,), (120,)], "click_count int")
    assert tuple(series.series_value_range(s1).first()) == (0, 45)
    assert tuple(series.series_value_range(s2).first()) == (0, 120)
    counts = spark.createDataFrame([(c,) for c in (0, 65, 75, 85, 120)], "c int")
    assert [r.t for r in counts.select(series.scale_ticks(F.col("c")).alias("t")).collect()] == [6, 6, 8, 8, 12]


def test_poll_series_matches_one_poll_at_a_time(spark):
    base = dt.datetime(2026, 3, 2, 12)
    rows = []
    for i in range(300):
        t = base + dt.timedelta(seconds=i)
        rows.append((2 * i, "r", i, t, i % 40, t + dt.timedelta(seconds=2)))
        if i % 7 == 0:
            rows.append((2 * i + 1, "r", i + 1, t, i % 40 + 3, t + dt.timedelta(seconds=30)))
    w = _writes(spark, rows)
    as_ofs = [base + dt.timedelta(seconds=s, microseconds=250_000) for s in (10, 70, 200, 290, 400, 2000)]
    polls = spark.createDataFrame([(i, None, a) for i, a in enumerate(as_ofs)], "poll_id long, browser_id long, as_of timestamp")
    served = series.poll_series_positions(series.poll_series(polls, w)).collect()
    for i, a in enumerate(as_ofs):
        one = [(r.click_time, r.click_count, r.position) for r in series.trailing_series(w, a.isoformat(sep=" ")).collect()]
        many = sorted((r.click_time, r.click_count, r.position) for r in served if r.poll_id == i)
        assert many == one


def test_trailing_series_rows_come_in_time_order(spark, sf001):
    from clickpulse.plans import dashboard

    rows = dashboard.live_trailing_series(spark, sf001).collect()
    times = [r.click_time for r in rows]
    assert times == sorted(times) and [r.position for r in rows] == list(range(len(rows)))
    assert 1 <= len(rows) <= 199


def test_freshness_joins_few_rows_per_second(spark):
    # Made-up seconds, each rewritten four times and once more after it had expired.
    delays = [2.25, 100, 599.5, 1190, 3000]
    writes = spark.range(300).select("id", F.posexplode(F.array(*map(F.lit, delays))).alias("n", "delay")).select(
        F.timestamp_seconds(F.col("id") + 1_800_000_000).alias("click_time"), F.lit(1).alias("click_count"),
        F.timestamp_seconds(F.col("id") + 1_800_000_000 + F.col("delay")).alias("written_at"), (F.col("id") * 5 + F.col("n")).alias("write_id"),
    )
    per_second = series.newest_in_second(writes).groupBy("poll_second").count()
    assert per_second.agg(F.max("count")).first()[0] <= 1 + 2 * len(delays)
    polls = spark.range(450).select(F.col("id").alias("poll_id"), F.timestamp_seconds(F.col("id") * 9.1 + 1_800_000_000).alias("as_of"))
    hidden_after = F.col("written_at") + F.expr("INTERVAL 600 SECONDS")
    expected = polls.join(writes, (F.col("as_of") >= F.col("written_at")) & (F.col("as_of") < hidden_after), "left").groupBy("poll_id").agg(F.max("click_time"))
    fresh = series.poll_freshness(polls, writes)
    assert sorted(map(tuple, fresh.select("poll_id", "newest_visible").collect())) == sorted(map(tuple, expected.collect()))


def test_expanded_series_are_not_broadcast(spark):
    time = F.timestamp_seconds("id")
    writes = spark.range(10).select(time.alias("click_time"), F.lit(1).alias("click_count"), time.alias("written_at"), F.col("id").alias("write_id"))
    polls = spark.range(10).select(F.col("id").alias("poll_id"), time.alias("as_of"))
    assert "Broadcast" not in series.poll_series(polls, writes)._jdf.queryExecution().sparkPlan().toString()
