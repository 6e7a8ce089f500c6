"""The live-count job: clicks per event-time second under a ten-minute watermark.

The stream parses messages, sets an event-time watermark on ``click_time``, drops
repeated deliveries keyed by the message and its one-second window (so the copy
state expires with the window), counts clicks per tumbling one-second window and
emits, in update mode, only the windows that changed in each trigger, with their
running totals. Each trigger's changes are upserted into the per-second serving
table, keyed by window end, stamped with the trigger's batch time (kept in the
offset log, so a replay writes the same values) and expiring 600 s after the last
write. State and offsets live in the checkpoint, so a restart resumes exactly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.operators import clicks
from clickpulse.session import settings
from clickpulse.sinks import serving as store
from clickpulse.sources.replay import minute_end

LATENESS = "10 minutes"
WINDOW = "1 second"
SINGLE_WATERMARK = "spark.sql.streaming.statefulOperator.allowMultiple"


def windowed_counts(
    messages: DataFrame, lateness: str = LATENESS, size: str = WINDOW, on_error: str = "fail", may_repeat: bool = True
) -> DataFrame:
    """Running counts per tumbling window, as a stream: ``[click_time (window end), click_count INT,
    last_arrival]``, the last being the arrival of the window's newest message.

    A click is dropped when its window ends at or before the watermark (greatest
    click time seen in earlier triggers minus ``lateness``).
    """
    timed = (
        clicks.message_clicks(messages, on_error, distinct=False, columns=["timestamp", "click_time"])
        .withWatermark("click_time", lateness)
        .select(*clicks.MESSAGE_KEY, "timestamp", F.window("click_time", size).alias("window"))
    )
    if may_repeat:
        timed = timed.dropDuplicates([*clicks.MESSAGE_KEY, "window"])
    counted = timed.groupBy("window").agg(F.count(F.lit(1)).cast("int").alias("click_count"), F.max("timestamp").alias("last_arrival"))
    return counted.select(F.col("window.end").alias("click_time"), "click_count", "last_arrival")


def start_live_count_job(
    messages: DataFrame,
    target: str,
    checkpoint: str,
    lateness: str = LATENESS,
    trigger: dict | None = None,
    query_name: str = "live_counts",
    on_error: str = "fail",
    may_repeat: bool = True,
    by_arrival: bool = False,
    purge: bool = False,
    clock: Callable[[int], int] | None = None,
) -> StreamingQuery:
    """Start the live count in update mode, writing each trigger's revisions.

    ``may_repeat``: the source can hold a message twice, as stored files can; a broker's
    stream needs no state for copies. ``by_arrival``: a revision is stamped with the end of
    the minute in which its newest click arrived instead of the clock, so that a replayed
    topic leaves the write times of the live run. ``purge``: batches that the query wrote are
    deleted once they have expired, so that the table stays small however long it runs; with a
    ``clock`` that gives the epoch second of each batch, every purge is also reported.

    The number of state-store partitions is the session's shuffle width when the
    query first starts; the checkpoint keeps it for the life of the query.
    """
    counted = windowed_counts(messages, lateness, on_error=on_error, may_repeat=may_repeat)
    written_at = minute_end("last_arrival") if by_arrival else F.current_timestamp()
    revisions = counted.select("click_time", "click_count", written_at.alias("written_at"))
    write = lambda df, batch_id: store.write_batch(df, target, store.INTERVAL_TABLE, batch_id, rebalance=False)
    if purge:
        write = store.ExpiringBatches(messages.sparkSession, target, store.INTERVAL_TABLE, clock=clock).write
    writer = (
        revisions.writeStream.queryName(query_name)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    # Late rows are judged against the watermark of the current trigger (the greatest
    # click time of all earlier triggers minus the lateness), for both the copy filter
    # and the count, which share one event-time column. This session setting selects
    # that single-watermark rule.
    with settings(messages.sparkSession, {SINGLE_WATERMARK: "false"}):
        return writer.start()


def revisions_log(spark: SparkSession, target: str) -> DataFrame:
    """The changelog the live count emitted: per trigger, each changed window and its running total."""
    return store.read_interval_writes(spark, target).select("batch_id", "click_time", "click_count", "written_at")
