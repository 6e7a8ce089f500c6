"""Late data: arrival delay, and what an event-time watermark keeps or drops.

The live count runs under a ten-minute watermark on ``click_time``. A click is
dropped when the end of its one-second window is at or before the watermark, and
the watermark a batch uses is the greatest click time seen in earlier batches
minus the delay. These operators reproduce that rule in batch, for audits and for
tuning the allowed lateness, over micro-batches that are epoch-aligned slices of
message (arrival) time.

The watermark is one value per batch: it is computed on the per-batch maxima (one
row per batch, the number of batches of the run), exactly the way the streaming
engine tracks it, and joined back to the clicks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_DELAY_SECONDS = 600
DEFAULT_BATCH_SECONDS = 60

# Delay buckets (lower bound inclusive, in seconds) for the lateness histogram.
DELAY_BUCKETS = [
    ("early", None, 0),
    ("0-1s", 0, 1),
    ("1-10s", 1, 10),
    ("10-60s", 10, 60),
    ("1-10min", 60, 600),
    ("10min+", 600, None),
]


def window_end_micros(t: Column | str = "click_time") -> Column:
    return (F.unix_seconds(F.col(t) if isinstance(t, str) else t) + 1) * F.lit(1_000_000)


def kept_and_dropped(
    clicks: DataFrame,
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
    batch_seconds: int = DEFAULT_BATCH_SECONDS,
) -> DataFrame:
    """Per one-second window end: clicks the watermark keeps and drops.

    A batch is ``batch_seconds`` of message timestamps, aligned to the epoch. A window's
    clicks are dropped when it ends at or before the batch's watermark: the greatest click
    time of all earlier batches minus the delay (none for the first batch).
    """
    # All clicks of a batch and second share their fate, so only their counts are joined.
    # Both sides of the join use both values, which lets Spark compute the counts once.
    counts = clicks.groupBy(
        F.floor(F.unix_micros("timestamp") / F.lit(batch_seconds * 1_000_000)).alias("batch"),
        F.unix_seconds("click_time").alias("second"),
    ).agg(F.count(F.lit(1)).alias("clicks"), F.max(F.unix_micros("click_time")).alias("max_us"))
    counts = counts.filter((F.col("clicks") > 0) & F.col("max_us").isNotNull())
    # One row per micro-batch of the run: the streaming engine keeps this one value too.
    earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    marks = counts.groupBy("batch").agg(F.max("max_us").alias("max_us")).select(
        "batch", (F.max("max_us").over(earlier) - F.lit(delay_seconds * 1_000_000)).alias("watermark_us")
    )
    late = F.coalesce((F.col("second") + 1) * F.lit(1_000_000) <= F.col("watermark_us"), F.lit(False))
    return counts.drop("max_us").join(marks, "batch", "left").groupBy(F.timestamp_seconds(F.col("second") + 1).alias("click_time")).agg(
        F.sum(F.when(~late, F.col("clicks")).otherwise(0)).alias("kept"),
        F.sum(F.when(late, F.col("clicks")).otherwise(0)).alias("dropped"),
    )


def watermarked_second_counts(
    clicks: DataFrame,
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
    batch_seconds: int = DEFAULT_BATCH_SECONDS,
) -> DataFrame:
    """The final per-second table of the live count: windows with a counted click."""
    return (
        kept_and_dropped(clicks, delay_seconds, batch_seconds)
        .filter(F.col("kept") > 0)
        .select("click_time", F.col("kept").cast("int").alias("click_count"))
    )


def strictly_earlier_max(df: DataFrame, order_us: str, value: str, out: str = "prev_max") -> DataFrame:
    """Add ``out``: the greatest ``value`` over rows with a strictly smaller ``order_us``
    (microseconds), null when there are none. Ties in ``order_us`` do not see each other.

    A distributed prefix maximum over a radix-1000 hierarchy. Rows are clustered by
    millisecond, and a range frame gives the maximum of earlier microseconds of the
    same millisecond (a partition holds one millisecond of rows). Maxima per
    millisecond, second and 1000-second block are then carried forward within their
    parent (at most 1000 rows per window partition, plus one row per 1000 seconds of
    span at the top) and joined back on the millisecond, second and block keys; the
    rows are already clustered by millisecond, so only the small level tables move.
    """
    ms, sec, blk = "_ms", "_sec", "_blk"
    keyed = df.select(
        "*",
        F.floor(F.col(order_us) / F.lit(1_000)).alias(ms),
        F.floor(F.col(order_us) / F.lit(1_000_000)).alias(sec),
        F.floor(F.col(order_us) / F.lit(1_000_000_000)).alias(blk),
    )
    within_ms = Window.partitionBy(ms).orderBy(order_us).rangeBetween(Window.unboundedPreceding, -1)
    rows = keyed.withColumn("_p0", F.max(value).over(within_ms))
    earlier = (Window.unboundedPreceding, -1)
    per_ms = keyed.groupBy(sec, ms).agg(F.max(value).alias("_m")).select(
        ms, F.max("_m").over(Window.partitionBy(sec).orderBy(ms).rowsBetween(*earlier)).alias("_p1")
    )
    per_sec = keyed.groupBy(blk, sec).agg(F.max(value).alias("_m")).select(
        sec, F.max("_m").over(Window.partitionBy(blk).orderBy(sec).rowsBetween(*earlier)).alias("_p2")
    )
    # One row per 1000 seconds of the time span: small enough for one ordered window.
    per_blk = keyed.groupBy(blk).agg(F.max(value).alias("_m")).select(
        blk, F.max("_m").over(Window.orderBy(blk).rowsBetween(*earlier)).alias("_p3")
    )
    joined = rows.join(per_ms, ms).join(per_sec, sec).join(per_blk, blk)
    return joined.withColumn(out, F.greatest("_p0", "_p1", "_p2", "_p3")).drop(ms, sec, blk, "_p0", "_p1", "_p2", "_p3")


def per_message_watermark_audit(clicks: DataFrame, delay_seconds: int = DEFAULT_DELAY_SECONDS) -> DataFrame:
    """Per click: its arrival delay and whether it is behind a per-message watermark.

    ``behind`` is true when the click's window end is at or before ``W - delay``,
    with ``W`` the greatest click time among clicks that arrived strictly earlier.
    """
    keyed = clicks.select("*", F.unix_micros("timestamp").alias("ts_us"), F.unix_micros("click_time").alias("ct_us"))
    marked = strictly_earlier_max(keyed, "ts_us", "ct_us")
    behind = window_end_micros() <= F.col("prev_max") - F.lit(delay_seconds * 1_000_000)
    return marked.select(
        "topic", "partition", "offset", "click_time",
        delay_seconds_col(),
        F.coalesce(behind, F.lit(False)).alias("behind"),
    )


def delay_seconds_col() -> Column:
    """Message timestamp minus click time, in seconds (negative for fast producer clocks)."""
    return ((F.unix_micros("timestamp") - F.unix_micros("click_time")) / F.lit(1e6)).alias("delay_s")


def delay_bucket(delay: Column) -> Column:
    expr = None
    for name, lo, hi in DELAY_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (delay >= lo)
        if hi is not None:
            cond = cond & (delay < hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def lateness_histogram(clicks: DataFrame) -> DataFrame:
    """Clicks and share per arrival-delay bucket (buckets without clicks have no row)."""
    delay = (F.unix_micros("timestamp") - F.unix_micros("click_time")) / F.lit(1e6)
    counts = clicks.groupBy(delay_bucket(delay).alias("bucket")).agg(F.count(F.lit(1)).alias("clicks"))
    # At most six rows: the share uses a window over all of them.
    return counts.select(
        "bucket", "clicks", (F.col("clicks") / F.sum("clicks").over(Window.partitionBy())).alias("share")
    )
