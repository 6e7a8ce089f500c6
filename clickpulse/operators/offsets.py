"""The streaming offset log and the topic's partitions.

A streaming query records, per micro-batch and topic partition, the offset range
``[start_offset, end_offset)`` it read and when the batch was committed. A batch
planned but never committed is read again on restart.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP = ["query_name", "topic", "partition"]

# Width of the offset buckets used to join messages to batch ranges. A bucket holds
# at most this many messages of one partition, which bounds every join key.
OFFSET_BUCKET = 8192


def offset_log_audit(log: DataFrame) -> DataFrame:
    """Per query and partition: batches, uncommitted, gaps, overlaps, empty ranges and span."""
    order = Window.partitionBy(*GROUP).orderBy("batch_id")
    prev_end = F.lag("end_offset").over(order)
    marked = log.select(
        *GROUP, "start_offset", "end_offset", "committed_at",
        F.when(F.col("start_offset") > prev_end, 1).otherwise(0).alias("gap"),
        F.when(F.col("start_offset") < prev_end, 1).otherwise(0).alias("overlap"),
    )
    return marked.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if(F.col("committed_at").isNull()).alias("uncommitted"),
        F.sum("gap").cast("long").alias("gaps"),
        F.sum("overlap").cast("long").alias("overlaps"),
        F.count_if(F.col("end_offset") == F.col("start_offset")).alias("empty"),
        F.min("start_offset").alias("first_offset"),
        F.max("end_offset").alias("last_offset"),
    )


def resume_points(log: DataFrame) -> DataFrame:
    """Per query and partition: the last committed batch and the offset a restart reads from.

    The resume offset is the end of the last committed batch, or the first planned
    offset when nothing was committed; it is never "latest", so nothing is skipped.
    """
    committed = F.col("committed_at").isNotNull()
    return log.groupBy(*GROUP).agg(
        F.max(F.when(committed, F.col("batch_id"))).alias("last_batch"),
        F.max_by(F.when(committed, F.col("end_offset")), F.when(committed, F.col("batch_id"))).alias("end_of_last"),
        F.min("start_offset").alias("first_start"),
    ).select(
        *GROUP, "last_batch",
        F.when(F.col("last_batch").isNotNull(), F.col("end_of_last")).otherwise(F.col("first_start")).alias("resume_offset"),
    )


def kafka_starting_offsets(points: DataFrame, query_name: str) -> str:
    """The Kafka ``startingOffsets`` option that resumes ``query_name`` at each
    partition's resume offset, e.g. ``{"web-clicks": {"0": 4868036883}}``.

    The option is a small JSON document by nature: one entry per topic partition
    (the resume table has one row per query and partition), built on the driver.
    """
    rows = points.filter(F.col("query_name") == query_name).select("topic", "partition", "resume_offset").collect()
    offsets: dict[str, dict[str, int]] = {}
    for r in rows:
        offsets.setdefault(r.topic, {})[str(r.partition)] = int(r.resume_offset)
    return json.dumps(offsets, sort_keys=True)


def pending_messages(points: DataFrame, message_keys: DataFrame) -> DataFrame:
    """Add ``pending``: distinct offsets of each partition at or after its resume offset.

    ``points`` has one row per query and partition.
    """
    counted = (
        message_keys.join(points.select(*GROUP, "resume_offset"), ["topic", "partition"])
        .filter(F.col("offset") >= F.col("resume_offset"))
        .groupBy(*GROUP)
        .agg(F.count(F.lit(1)).alias("pending"))
    )
    return points.join(counted, GROUP, "left").select(
        *GROUP, "last_batch", "resume_offset", F.coalesce("pending", F.lit(0)).cast("long").alias("pending")
    )


def assign_batches(messages: DataFrame, ranges: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Attach ``batch_id`` to each message whose offset lies in a batch range of its partition.

    A range join done as an equi-join: each range is listed in the offset buckets it
    touches, and a message meets the list of its bucket once, as a single row, out of
    which it takes the batches that cover its offset (several where ranges overlap).
    Ranges are first clipped to the offsets their partition actually holds (one row per
    partition), so a range over missing offsets is listed nowhere.

    The result keeps the ``bucket``. Messages are dealt out by topic, partition and bucket,
    so an aggregate whose keys hold these three finds equal rows without another shuffle.
    """
    spans = messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("lo"), (F.max("offset") + 1).alias("hi")
    )
    clipped = ranges.join(spans, ["topic", "partition"]).select(
        "topic", "partition", "batch_id",
        F.greatest("start_offset", "lo").alias("start_offset"), F.least("end_offset", "hi").alias("end_offset"),
    )
    listed = clipped.filter(F.col("end_offset") > F.col("start_offset")).select(
        "topic", "partition", F.struct("start_offset", "end_offset", "batch_id").alias("range"),
        F.explode(
            F.sequence(F.floor(F.col("start_offset") / bucket), F.floor((F.col("end_offset") - 1) / bucket))
        ).alias("bucket"),
    ).groupBy("topic", "partition", "bucket").agg(F.collect_list("range").alias("ranges"))
    # A bucket has no more ranges than offsets unless they overlap, so a task can hash its lists instead of sorting its messages.
    listed = listed.hint("shuffle_hash")
    covering = F.filter("ranges", lambda r: (r.start_offset <= F.col("offset")) & (F.col("offset") < r.end_offset))
    joined = messages.withColumn("bucket", F.floor(F.col("offset") / bucket)).join(listed, ["topic", "partition", "bucket"])
    return joined.select(*messages.columns, "bucket", F.explode(covering.getField("batch_id")).alias("batch_id"))


def partition_skew(messages: DataFrame) -> DataFrame:
    """Per topic partition: distinct messages, share of the topic, offset span, missing
    offsets and repeated rows."""
    per_offset = messages.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("rows"))
    per_partition = per_offset.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.sum("rows").alias("rows"),
    )
    # One row per topic partition: the share is a window over each topic's partitions.
    share = F.col("messages") / F.sum("messages").over(Window.partitionBy("topic"))
    return per_partition.select(
        "topic", "partition", "messages", share.alias("share"), "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing"),
        (F.col("rows") - F.col("messages")).cast("long").alias("repeated_rows"),
    )
