"""Streaming jobs over small message files built by the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clickpulse.operators import counters
from clickpulse.operators import clicks as click_ops
from clickpulse.schemas import STORED_MESSAGE
from clickpulse.streaming import live_counts

# Four deliveries of made-up clicks at one place; times of 2018-06-01.
STEPS = [
    ["12:00:00", "12:00:00", "12:00:01"],
    ["12:00:00", "12:20:00"],
    ["12:00:00", "12:09:59", "12:10:00", "12:15:00"],
    ["12:00:01", "12:10:00"],
]
EXPECTED_SERIES = {
    "2018-06-01 12:00:01": 3,
    "2018-06-01 12:00:02": 1,
    "2018-06-01 12:10:01": 2,
    "2018-06-01 12:15:01": 1,
    "2018-06-01 12:20:01": 1,
}


def _messages(spark, step, k, copies=False):
    rows = []
    for j, t in enumerate(step):
        row = ("web-clicks", 0, k * 100 + j, None, f"2018-06-01 {t},US,Austin".encode(), dt.datetime(2018, 6, 1, 12, 30, k), 0)
        rows.append(row)
        if copies:
            rows.append(row)
    return spark.createDataFrame(rows, STORED_MESSAGE)


def _batch_counters(spark, msgs):
    return sorted(map(tuple, counters.counter_increments(click_ops.enrich_calendar(click_ops.message_clicks(msgs, "drop"))).collect()))


def test_resume_offsets_as_kafka_option(spark, sf001):
    import json

    from clickpulse.operators import offsets as offset_ops
    from clickpulse.sources.tables import read_table

    points = offset_ops.resume_points(read_table(spark, sf001, "consumer_offsets"))
    option = json.loads(offset_ops.kafka_starting_offsets(points, "live_counts"))
    expected = {(r.topic, str(r.partition)): r.resume_offset for r in points.filter("query_name = 'live_counts'").collect()}
    assert {(t, p): o for t, parts in option.items() for p, o in parts.items()} == expected


def test_stream_read_equals_batch_read(spark, sf0001):
    from clickpulse.plans import jobs, live

    stream = jobs.stored_topic_stream(spark, sf0001).select("topic", "partition", "offset", "timestamp", F.col("value").cast("string").alias("value"))
    query = stream.writeStream.format("memory").queryName("topic_read_check").trigger(availableNow=True).start()
    query.awaitTermination()
    got = spark.sql("SELECT DISTINCT * FROM topic_read_check")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, live.read_click_stream(spark, sf0001).collect()))


def test_click_generator_stream_matches_batch(spark, sf001):
    import time

    from clickpulse.functions import wire
    from clickpulse.sinks import topic as topic_sink
    from clickpulse.sources import generate
    from clickpulse.sources.tables import read_table

    places = read_table(spark, sf001, "geo_places")
    stream = generate.stream_live_clicks(spark, places, bursts_per_trigger=5, seed=11)
    base = tempfile.mkdtemp(prefix="clickpulse-gen-")
    lines = stream.select(wire.encode_click_line("click_time", "country", "city").alias("value"))
    query = topic_sink.start_publishing(lines, f"{base}/ck", format="text", path=f"{base}/topic")
    try:
        deadline = time.time() + 120
        while sum(1 for p in query.recentProgress if p["numInputRows"] > 0) < 3 and time.time() < deadline:
            time.sleep(0.5)
    finally:
        query.stop()
    # Only committed triggers are visible to readers of the text folder.
    published = sorted(r.value for r in spark.read.option("lineSep", "\n").text(f"{base}/topic").collect())
    batch = generate.generate_live_clicks(spark, places, run_minutes=1, seed=11)
    encoded = batch.select("burst", wire.encode_click_line("click_time", "country", "city").alias("value")).collect()
    for triggers in range(3, 40):
        expected = sorted(r.value for r in encoded if r.burst < 5 * triggers)
        if len(expected) >= len(published):
            break
    assert published == expected
