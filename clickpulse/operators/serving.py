"""Resolving the serving tables from their write logs.

Both serving tables are keyed stores where a later write replaces an earlier one
and a row disappears 600 seconds after its last write:

- the per-second table: for each ``click_time``, the write with the latest
  ``written_at`` not after ``as_of`` holds (ties: larger ``write_id``); it is
  visible only while ``written_at + 600 s > as_of``;
- the raw click table: an upsert of key ``(click_time, country, city)`` at each
  click's message timestamp, visible while its latest write is within 600 s.

Expired rows are hidden on read even if still stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.schemas import SERVING_TTL_SECONDS

RAW_KEY = ["click_time", "country", "city"]


def as_timestamp(value: str | dt.datetime | Column) -> Column:
    """A literal UTC timestamp from text such as ``2026-03-02 12:00:00.500``."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.to_timestamp(F.lit(value))


def write_order(written_at: str = "written_at", write_id: str = "write_id") -> Column:
    """One fixed-width key ordering writes by ``written_at``, then ``write_id``.

    A 38-digit decimal ``micros * 10^20 + write_id`` keeps the aggregates that pick
    the latest write hash-based (a struct key would force a sort-based aggregate).
    """
    micros = F.unix_micros(written_at).cast("decimal(38,0)")
    shift = F.lit(str(10**20)).cast("decimal(38,0)")
    return micros * shift + F.col(write_id).cast("decimal(38,0)")


def interval_store_at(
    writes: DataFrame,
    as_of: str | Column,
    ttl_seconds: int = SERVING_TTL_SECONDS,
    time_filter: Column | None = None,
) -> DataFrame:
    """The per-second table as it stood at ``as_of``: ``click_time, click_count, written_at``.

    ``time_filter`` (a predicate on ``click_time``) restricts the keys before they
    are resolved, so it reaches the Parquet scan as a pushed filter. So do both bounds
    of the write time: a second is visible if any of its writes has not expired, and
    then its latest write is among those.
    """
    a = as_timestamp(as_of)
    w = writes.filter((F.col("written_at") <= a) & (F.col("written_at") > a - F.expr(f"INTERVAL {ttl_seconds} SECONDS")))
    if time_filter is not None:
        w = w.filter(time_filter)
    return w.groupBy("click_time").agg(
        F.max_by("click_count", write_order()).alias("click_count"),
        F.max("written_at").alias("written_at"),
    )


def interval_versions(writes: DataFrame, ttl_seconds: int = SERVING_TTL_SECONDS) -> DataFrame:
    """Each write of the per-second table with the span of store times it is visible in.

    A write holds from its ``written_at`` until the next write of the same second
    (ordered by ``written_at`` then ``write_id``), and is visible only before
    ``written_at + ttl``: ``[visible_from, visible_to)``. The window runs per
    ``click_time``, a group of a handful of revisions.
    """
    order = Window.partitionBy("click_time").orderBy("written_at", "write_id")
    ttl_end = F.col("written_at") + F.expr(f"INTERVAL {ttl_seconds} SECONDS")
    nxt = F.lead("written_at").over(order)
    return writes.select(
        "click_time", "click_count", "write_id",
        F.col("written_at").alias("visible_from"),
        F.when(nxt.isNull() | (nxt > ttl_end), ttl_end).otherwise(nxt).alias("visible_to"),
    ).filter(F.col("visible_to") > F.col("visible_from"))


def revision_stats(writes: DataFrame) -> DataFrame:
    """Per second of the per-second table: writes, first and final count, and last delay."""
    order = write_order()
    return writes.groupBy("click_time").agg(
        F.count(F.lit(1)).alias("writes"),
        F.min_by("click_count", order).alias("first_count"),
        F.max_by("click_count", order).alias("final_count"),
        F.max("written_at").alias("last_written"),
    ).select(
        "click_time", "writes", "first_count", "final_count",
        (F.unix_micros("last_written") - F.unix_micros("click_time")).cast("double").alias("d")
    ).select("click_time", "writes", "first_count", "final_count", (F.col("d") / 1e6).alias("last_delay_s"))


def replay_consistency(writes: DataFrame) -> DataFrame:
    """Per batch written under more than one run: runs, writes, and whether every run
    wrote the same multiset of ``(click_time, click_count)``.

    Multisets are compared exactly without collecting them: each distinct value of
    a batch must be written by every run of the batch, the same number of times.
    """
    per_run_value = writes.groupBy("batch_id", "run_id", "click_time", "click_count").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_value = per_run_value.groupBy("batch_id", "click_time", "click_count").agg(
        F.count(F.lit(1)).alias("runs_with"), F.min("n").alias("lo"), F.max("n").alias("hi")
    )
    per_batch = writes.groupBy("batch_id").agg(
        F.countDistinct("run_id").cast("int").alias("runs"), F.count(F.lit(1)).alias("writes")
    ).filter(F.col("runs") > 1)
    agree = per_value.join(per_batch.select("batch_id", "runs"), "batch_id").groupBy("batch_id").agg(
        F.bool_and((F.col("runs_with") == F.col("runs")) & (F.col("lo") == F.col("hi"))).alias("identical")
    )
    return per_batch.join(agree, "batch_id").select("batch_id", "runs", "writes", "identical")


def raw_writes(clicks: DataFrame) -> DataFrame:
    """Raw-table upserts: key ``(click_time, country, city)`` written at the message timestamp."""
    return clicks.select(*RAW_KEY, F.col("timestamp").alias("written_at"))


def raw_keys(clicks: DataFrame) -> DataFrame:
    """The raw table without expiry: one row per distinct key, with how many clicks wrote
    it and when it was last written. Identical clicks within one second collapse."""
    return clicks.groupBy(*RAW_KEY).agg(
        F.count(F.lit(1)).alias("messages"), F.max("timestamp").alias("last_written")
    )


def raw_table_at(writes: DataFrame, as_of: str | Column, ttl_seconds: int = SERVING_TTL_SECONDS) -> DataFrame:
    """Keys of the raw table visible at ``as_of``.

    A key is visible when its latest write not after ``as_of`` is within the TTL,
    which is the same as having any write in ``(as_of - ttl, as_of]``. That range
    predicate reaches the scan, so only the last ``ttl`` seconds of writes are read.
    """
    a = as_timestamp(as_of)
    recent = writes.filter(
        (F.col("written_at") <= a) & (F.col("written_at") > a - F.expr(f"INTERVAL {ttl_seconds} SECONDS"))
    )
    return recent.select(*RAW_KEY).distinct()


def raw_table_size_by_minute(writes: DataFrame, ttl_seconds: int = SERVING_TTL_SECONDS) -> DataFrame:
    """Visible raw-table rows at every whole minute from the first write's minute to the last's.

    A write at ``w`` is visible at minute marks ``m`` with ``w <= m < w + ttl``:
    the ``ttl/60`` marks starting at ``w`` rounded up to the minute. Per key, the
    marks of its writes are merged into disjoint runs, and each run adds +1 at its
    first mark and -1 after its last; a running sum over the (few) minute marks
    gives the size. Nothing is expanded per write, and the writes are shuffled once.
    """
    if ttl_seconds % 60:
        raise ValueError("the TTL must be a whole number of minutes")
    span = ttl_seconds // 60
    minute = F.ceil(F.unix_micros("written_at") / F.lit(60_000_000)).cast("long")
    # Per key, its distinct write minutes: a set no larger than the minutes the key was
    # written in, built partially in each task before the one shuffle by key.
    per_key = writes.groupBy(*RAW_KEY).agg(F.array_sort(F.collect_set(minute)).alias("c"))
    starts = F.filter(
        F.transform("c", lambda x, i: F.when((i == 0) | (x - F.get("c", i - 1) > span), x)), lambda x: x.isNotNull()
    )
    ends = F.filter(
        F.transform("c", lambda x, i: F.when((i == F.size("c") - 1) | (F.get("c", i + 1) - x > span), x + span)),
        lambda x: x.isNotNull(),
    )
    changes = F.concat(
        F.transform(starts, lambda x: F.struct(x.alias("m"), F.lit(1).alias("d"))),
        F.transform(ends, lambda x: F.struct(x.alias("m"), F.lit(-1).alias("d"))),
    )
    deltas = per_key.select(F.inline(changes)).groupBy("m").agg(F.sum("d").alias("d"))
    bounds = writes.agg(
        F.floor(F.unix_seconds(F.min("written_at")) / 60).cast("long").alias("lo"),
        F.floor(F.unix_seconds(F.max("written_at")) / 60).cast("long").alias("hi"),
    ).select(F.explode(F.sequence("lo", "hi")).alias("m"))
    # One row per minute mark (the time span in minutes): small enough for one ordered window.
    timeline = bounds.join(deltas, "m", "full").select("m", F.coalesce("d", F.lit(0)).alias("d"))
    running = timeline.select(
        "m", F.sum("d").over(Window.orderBy("m").rowsBetween(Window.unboundedPreceding, 0)).alias("visible")
    )
    return running.join(bounds, "m").select(
        F.timestamp_seconds(F.col("m") * 60).alias("as_of"), F.col("visible").cast("long").alias("visible")
    )
