"""Event-time window counts over typed clicks, in batch.

Windows are labelled the way the live count labels them: a one-second window
``[s, s + 1 s)`` is reported at its end, so a click at 12:00:00 counts at 12:00:01.
Every operator aggregates raw clicks once (partially per task), and later steps
work on the small per-second or per-bucket result instead of re-expanding clicks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _seconds(c: Column | str) -> Column:
    return F.unix_seconds(F.col(c) if isinstance(c, str) else c)


def window_end_second(t: Column | str) -> Column:
    """End of the one-second tumbling window that holds ``t``."""
    return F.timestamp_seconds(_seconds(t) + 1)


def second_counts(clicks: DataFrame, time_col: str = "click_time") -> DataFrame:
    """Clicks per event-time second: ``[click_time (window end), click_count INT]``.

    Seconds without clicks have no row; there is no late drop.
    """
    return (
        clicks.select(window_end_second(time_col).alias("click_time"))
        .groupBy("click_time")
        .agg(F.count(F.lit(1)).cast("int").alias("click_count"))
    )


def project_window_end(windowed: DataFrame) -> DataFrame:
    """``[window, count]`` from a window aggregate to ``[click_time, click_count INT]``."""
    return windowed.select(
        F.col("window.end").alias("click_time"), F.col("count").cast("int").alias("click_count")
    )


def sliding_counts(
    clicks: DataFrame, size_seconds: int = 60, slide_seconds: int = 10, time_col: str = "click_time"
) -> DataFrame:
    """Clicks in windows ``[s, s + size)`` for every ``s`` that is a multiple of ``slide``.

    Clicks are first counted per slide-wide bucket; each bucket count is then added
    to the ``size / slide`` windows that contain it. The expansion happens on the
    bucket counts, never on raw clicks.
    """
    if size_seconds % slide_seconds:
        raise ValueError("window size must be a multiple of the slide")
    per_window = size_seconds // slide_seconds
    buckets = (
        clicks.select(F.floor(_seconds(time_col) / slide_seconds).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    windows = buckets.select(
        F.explode(F.sequence(F.col("bucket") - (per_window - 1), F.col("bucket"))).alias("start_bucket"),
        "n",
    )
    return (
        windows.groupBy("start_bucket")
        .agg(F.sum("n").alias("click_count"))
        .select(
            F.timestamp_seconds(F.col("start_bucket") * slide_seconds).alias("window_start"),
            F.timestamp_seconds(F.col("start_bucket") * slide_seconds + size_seconds).alias("window_end"),
            "click_count",
        )
    )


def minute_summary(clicks: DataFrame, time_col: str = "click_time") -> DataFrame:
    """Per minute of event time: clicks, active seconds and the busiest second's count."""
    per_second = clicks.groupBy(F.floor(_seconds(time_col)).alias("sec")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_second.groupBy(F.floor(F.col("sec") / 60).alias("minute")).agg(
        F.sum("n").alias("clicks"),
        F.count(F.lit(1)).cast("int").alias("active_seconds"),
        F.max("n").cast("int").alias("peak_count"),
    ).select(F.timestamp_seconds(F.col("minute") * 60).alias("minute_start"), "clicks", "active_seconds", "peak_count")


def spike_seconds(
    clicks: DataFrame,
    lookback_seconds: int = 60,
    min_count: int = 20,
    factor: float = 3.0,
    time_col: str = "click_time",
) -> DataFrame:
    """Seconds whose count is at least ``min_count`` and ``factor`` times the median of
    the preceding ``lookback_seconds`` seconds (empty seconds count 0).

    Each active second sends its count forward to the ``lookback_seconds`` seconds
    whose look-back window holds it, so no join of expanded rows is needed. Per
    target second the present counts form a group of at most ``lookback_seconds``
    values; sorted, with the missing seconds as zeros in front, the median is read
    off by position.
    """
    per_second = clicks.groupBy(F.floor(_seconds(time_col)).alias("sec")).agg(
        F.count(F.lit(1)).cast("int").alias("click_count")
    )
    forward = per_second.select(
        F.explode(F.sequence(F.col("sec") + 1, F.col("sec") + lookback_seconds)).alias("target"),
        F.col("click_count").alias("n"),
    )
    windows_ = forward.groupBy("target").agg(F.sort_array(F.collect_list("n")).alias("present"))
    zeros = F.lit(lookback_seconds) - F.size("present")

    def nth(i: int):
        # The i-th smallest (0-based) of the padded window.
        return F.when(F.lit(i) < zeros, F.lit(0)).otherwise(F.get(F.col("present"), F.lit(i) - zeros))

    lo, hi = (lookback_seconds - 1) // 2, lookback_seconds // 2
    baselines = windows_.select("target", ((nth(lo) + nth(hi)) / 2).cast("double").alias("baseline"))
    candidates = per_second.filter(F.col("click_count") >= min_count)
    joined = candidates.join(baselines, candidates.sec == baselines.target, "left")
    baseline = F.coalesce(F.col("baseline"), F.lit(0.0))
    return joined.filter(F.col("click_count") >= F.lit(factor) * baseline).select(
        F.timestamp_seconds(F.col("sec")).alias("second_start"), "click_count", baseline.alias("baseline")
    )


def count_quantiles(
    series: DataFrame, value_col: str = "click_count", quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """One row: number of values and approximate quantiles (rank error about 1/accuracy)."""
    approx = F.percentile_approx(value_col, list(quantiles), accuracy)
    names = [f"p{round(q * 100)}" for q in quantiles]
    return series.agg(F.count(F.lit(1)).alias("n_seconds"), approx.alias("q")).select(
        "n_seconds", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(names)]
    )
