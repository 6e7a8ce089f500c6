"""Batch jobs that write: the backfill into the counters, and republishing lines."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from clickpulse.operators import clicks, counters
from clickpulse.plans import jobs
from clickpulse.sinks import topic as topic_sink

# Landed lines made up for the test: a re-read line, a malformed one, an empty one.
LINES = [
    ("a.txt", 1, "2024-01-01 00:00:00,US,Austin"),
    ("a.txt", 1, "2024-01-01 00:00:00,US,Austin"),
    ("a.txt", 2, "2024-02-30 10:00:00,FR,PARIS\r"),
    ("a.txt", 3, "2024-01-01 00:00:00,US"),
    ("b.txt", 1, ""),
    ("b.txt", 2, "2025-06-01 23:59:59,,Lyon"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "source_file string, line_no long, value string")


def test_publish_lines_once_unchanged(spark):
    out = tempfile.mkdtemp(prefix="clickpulse-publish-")
    lines = _lines(spark).filter(F.col("value") != "").distinct()
    topic_sink.publish_lines(lines, format="text", path=f"{out}/topic")
    back = topic_sink.as_messages(spark.read.option("lineSep", "\n").text(f"{out}/topic"))
    got = sorted(bytes(r.value) for r in back.collect())
    assert got == sorted(v.encode() for _, _, v in set(LINES) if v)
    assert back.filter(F.col("key").isNotNull()).count() == 0
