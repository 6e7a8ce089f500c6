"""Messages assigned to the batches of an offset log."""

from __future__ import annotations

import re

import pytest

from clickpulse.plans import offsets
from clickpulse.schemas import TABLES

# Made up for the test: a copy, a place without a name, a message that is no click, and one beyond the first bucket.
MESSAGES = [
    (0, 0, "2026-03-02 12:00:00,FR,Paris"),
    (0, 1, "2026-03-02 12:00:01,FR,Paris"),
    (0, 1, "2026-03-02 12:00:01,FR,Paris"),
    (0, 2, "2026-03-02 12:00:02,,Lyon"),
    (0, 3, "no click"),
    (0, 4, None),
    (0, 9000, "2026-03-02 12:00:03,US,Austin"),
    (1, 1, "2026-03-02 12:00:01,FR,Paris"),
]
# Made up for the test: batch 1 reads offset 1 again, batch 2 is logged twice and batch 3 was never committed.
LOG = [(0, 0, 0, 2, True), (1, 0, 1, 3, True), (2, 0, 3, 9001, True), (2, 0, 3, 9001, True), (2, 1, 0, 5, True), (3, 0, 0, 9001, False)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("offsets"))
    messages = spark.createDataFrame(MESSAGES, "partition int, offset long, value string")
    log = spark.createDataFrame(LOG, "batch_id long, partition int, start_offset long, end_offset long, committed boolean")
    messages = messages.selectExpr("'t' AS topic", "partition", "offset", "CAST(NULL AS BINARY) AS key", "CAST(value AS BINARY) AS value", "timestamp_seconds(offset) AS timestamp", "0 AS timestamp_type")
    log = log.selectExpr("'click_counters' AS query_name", "batch_id", "'t' AS topic", "partition", "start_offset", "end_offset", "IF(committed, timestamp_seconds(batch_id), NULL) AS committed_at")
    messages.select(TABLES["click_messages"].names).write.parquet(f"{folder}/click_messages.parquet")
    log.select(TABLES["consumer_offsets"].names).write.parquet(f"{folder}/consumer_offsets.parquet")
    return folder


def test_each_batch_holds_its_distinct_clicks(spark, tables):
    found = sorted((r.batch_id, r.partition, r.offset, r.country, r.city) for r in offsets.committed_clicks(spark, tables).collect())
    assert found == [
        (0, 0, 0, "FR", "Paris"), (0, 0, 1, "FR", "Paris"), (1, 0, 1, "FR", "Paris"), (1, 0, 2, "", "Lyon"),
        (2, 0, 9000, "US", "Austin"), (2, 1, 1, "FR", "Paris"),
    ]


def test_copies_are_removed_without_a_shuffle_of_their_own(spark, tables):
    plan = offsets.committed_clicks(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and not re.search(r"Exchange hashpartitioning\([^)]*click_time", plan)
