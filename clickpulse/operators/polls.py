"""Dashboard polls: read load on the serving table and viewing sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP_SECONDS = 30


def query_load(polls: DataFrame) -> DataFrame:
    """Per second of poll time: polls, distinct known browsers and anonymous polls."""
    return polls.groupBy(F.timestamp_seconds(F.unix_seconds("as_of")).alias("second")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_distinct("browser_id").alias("browsers"),
        F.count_if(F.col("browser_id").isNull()).alias("anonymous"),
    )


def poll_sessions(polls: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each browser's polls grouped into sessions split by pauses longer than ``gap_seconds``.

    Polls without a browser are left out. A session starts at a poll whose gap to
    the browser's previous poll exceeds the limit; a running count of starts numbers
    the sessions. One browser can hold a large share of all polls (a wall screen);
    its group is still bounded by its poll rate times the time span (about one poll a
    second), the sort-based window spills rather than failing, and the aggregate
    after it is keyed by (browser, session).
    """
    known = polls.filter(F.col("browser_id").isNotNull()).select("browser_id", "as_of")
    order = Window.partitionBy("browser_id").orderBy("as_of")
    gap = F.unix_micros("as_of") - F.unix_micros(F.lag("as_of").over(order))
    starts = known.select(
        "browser_id", "as_of",
        F.when(gap.isNull() | (gap > gap_seconds * 1_000_000), 1).otherwise(0).alias("start"),
    )
    numbered = starts.select(
        "browser_id", "as_of", F.sum("start").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("session")
    )
    return numbered.groupBy("browser_id", "session").agg(
        F.min("as_of").alias("session_start"),
        F.max("as_of").alias("session_end"),
        F.count(F.lit(1)).alias("polls"),
    ).drop("session")
