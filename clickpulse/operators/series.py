"""The dashboard's trailing series and its per-poll summaries.

A poll at ``as_of`` shows the per-second counts strictly between ``t - 259 s`` and
``t - 59 s``, where ``t`` is ``as_of`` cut to the whole second: a 200-second span
ending 59 seconds ago, at most 199 points. Seconds without a row are skipped, not
zero-filled; an empty slice becomes the single point ``(1970-01-01 00:00:00, 0)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.operators import serving
from clickpulse.schemas import SERVING_TTL_SECONDS

LOOKBACK_SECONDS = 259
LAG_SECONDS = 59
EPOCH = "1970-01-01 00:00:00"
# Axis floor and ceiling of the chart, and its minimum number of ticks.
Y_FLOOR = 0
Y_CEILING = 45
MIN_TICKS = 6


def trailing_bounds(as_of: Column, lookback: int = LOOKBACK_SECONDS, lag: int = LAG_SECONDS) -> tuple[Column, Column]:
    """Exclusive bounds ``(t - lookback, t - lag)`` with ``t`` = ``as_of`` cut to the second."""
    t = F.unix_seconds(as_of)
    return F.timestamp_seconds(t - lookback), F.timestamp_seconds(t - lag)


def filter_time_range(series: DataFrame, start: Column, end: Column, time_col: str = "click_time") -> DataFrame:
    """Keep ``start < time < end``; both bounds are exclusive."""
    return series.filter((F.col(time_col) > start) & (F.col(time_col) < end))


def default_row_if_empty(series: DataFrame) -> DataFrame:
    """An empty series becomes the single point ``(epoch, 0)``."""
    placeholder = series.agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") == 0).select(
        F.to_timestamp(F.lit(EPOCH)).alias("click_time"), F.lit(0).alias("click_count")
    )
    return series.select("click_time", "click_count").unionByName(placeholder)


def with_position(series: DataFrame) -> DataFrame:
    """0-based rank by time. The series is one bounded slice (at most 199 points)."""
    return series.withColumn("position", (F.row_number().over(Window.orderBy("click_time")) - 1).cast("int"))


def trailing_series(
    writes: DataFrame,
    as_of: str | Column,
    lookback: int = LOOKBACK_SECONDS,
    lag: int = LAG_SECONDS,
    ttl_seconds: int = SERVING_TTL_SECONDS,
) -> DataFrame:
    """The series one poll at ``as_of`` sees, with positions, ordered by time."""
    a = serving.as_timestamp(as_of)
    start, end = trailing_bounds(a, lookback, lag)
    in_range = (F.col("click_time") > start) & (F.col("click_time") < end)
    store = serving.interval_store_at(writes, a, ttl_seconds, time_filter=in_range)
    return with_position(default_row_if_empty(store)).orderBy("click_time")


def series_value_range(series: DataFrame, value_col: str = "click_count") -> DataFrame:
    """Axis range of a series: ``least(0, lowest)`` to ``greatest(45, highest)``."""
    return series.agg(
        F.least(F.lit(Y_FLOOR), F.min(value_col)).cast("int").alias("y_min"),
        F.greatest(F.lit(Y_CEILING), F.max(value_col)).cast("int").alias("y_max"),
    )


def scale_ticks(count: Column) -> Column:
    """Ticks for the newest count: the greater of 6 and count / 10 rounded half to even."""
    return F.greatest(F.lit(MIN_TICKS), F.bround(count.cast("double") / 10, 0).cast("int")).cast("int")


def latest_point(series: DataFrame) -> DataFrame:
    """The newest point of a series."""
    return series.orderBy(F.desc("click_time")).limit(1).select("click_time", "click_count")


def poll_series(
    polls: DataFrame,
    writes: DataFrame,
    lookback: int = LOOKBACK_SECONDS,
    lag: int = LAG_SECONDS,
    ttl_seconds: int = SERVING_TTL_SECONDS,
) -> DataFrame:
    """For every poll, the series it was served: ``poll_id, click_time, click_count, real``.

    Each write version of the per-second table is visible to polls in a span of
    store times and to polls whose slice contains its second, i.e. polls whose
    whole second lies in ``(click_time + lag, click_time + lookback)``. A version is
    expanded into the poll seconds it can serve (at most ``lookback - lag - 1``,
    independent of how many polls there are), then joined with the polls on that
    second, and the exact ``as_of`` test runs in the join condition. Polls whose
    slice is empty get the placeholder point with ``real = false``.
    """
    versions = serving.interval_versions(writes, ttl_seconds)
    ct = F.unix_seconds("click_time")
    first = F.greatest(ct + lag + 1, F.unix_seconds("visible_from"))
    # A poll second s can see the version if some as_of in [s, s + 1) is before visible_to.
    last = F.least(ct + lookback - 1, F.ceil(F.unix_micros("visible_to") / F.lit(1_000_000)).cast("long") - 1)
    # sequence() counts down when first > last, so empty spans are removed first.
    expanded = (
        versions.select("click_time", "click_count", "visible_from", "visible_to", first.alias("first"), last.alias("last"))
        .filter(F.col("first") <= F.col("last"))
        .select(
            "click_time", "click_count", "visible_from", "visible_to",
            F.explode(F.sequence("first", "last")).alias("poll_second"),
        )
        # Expanded rows are many times what their source's size suggests: too many to broadcast.
        .hint("merge")
    )
    p = polls.select("poll_id", "as_of", F.unix_seconds("as_of").alias("poll_second"))
    cond = (
        (p.poll_second == expanded.poll_second)
        & (p.as_of >= expanded.visible_from)
        & (p.as_of < expanded.visible_to)
    )
    joined = p.join(expanded, cond, "left").select(
        p.poll_id, expanded.click_time, expanded.click_count
    )
    return joined.select(
        "poll_id",
        F.coalesce("click_time", F.to_timestamp(F.lit(EPOCH))).alias("click_time"),
        F.coalesce("click_count", F.lit(0)).cast("int").alias("click_count"),
        F.col("click_time").isNotNull().alias("real"),
    )


def poll_series_positions(served: DataFrame) -> DataFrame:
    """Positions within each poll's series: a window per poll (at most 199 rows)."""
    order = Window.partitionBy("poll_id").orderBy("click_time")
    return served.select(
        "poll_id", "click_time", "click_count", (F.row_number().over(order) - 1).cast("int").alias("position")
    )


def frame_stats(served: DataFrame) -> DataFrame:
    """Per poll: real points, axis range, newest point and tick count of its series."""
    stats = served.groupBy("poll_id").agg(
        F.sum(F.col("real").cast("int")).cast("int").alias("points"),
        F.least(F.lit(Y_FLOOR), F.min("click_count")).cast("int").alias("y_min"),
        F.greatest(F.lit(Y_CEILING), F.max("click_count")).cast("int").alias("y_max"),
        F.max_by(F.struct("click_time", "click_count"), "click_time").alias("latest"),
    )
    return stats.select(
        "poll_id", "points", "y_min", "y_max",
        F.col("latest.click_time").alias("latest_time"),
        F.col("latest.click_count").alias("latest_count"),
        scale_ticks(F.col("latest.click_count")).alias("ticks"),
    )


def newest_in_second(writes: DataFrame, ttl_seconds: int = SERVING_TTL_SECONDS) -> DataFrame:
    """The newest second of the per-second table that is visible in each part of each store second:
    ``poll_second, visible_from, visible_to, newest``.

    Rewrites within the TTL keep a second visible, so the writes of a second merge into spans. Of all
    spans that cover a whole store second only the newest click time stays; those that begin or end
    within it keep their bounds. So there are few rows for each store second, however many writes.
    """
    ttl = F.expr(f"INTERVAL {ttl_seconds} SECONDS")
    order = Window.partitionBy("click_time").orderBy("written_at")
    begins = F.coalesce(F.lag("written_at").over(order) + ttl < F.col("written_at"), F.lit(False))
    marked = writes.filter(F.col("written_at").isNotNull()).select("click_time", "written_at", begins.cast("int").alias("begins"))
    numbered = marked.withColumn("span", F.sum("begins").over(order))
    spans = numbered.groupBy("click_time", "span").agg(F.min("written_at").alias("start"), (F.max("written_at") + ttl).alias("end"))
    last = F.ceil(F.unix_micros("end") / F.lit(1_000_000)).cast("long") - 1
    expanded = spans.select("click_time", "start", "end", F.explode(F.sequence(F.unix_seconds("start"), last)).alias("poll_second"))
    return expanded.groupBy(
        "poll_second",
        F.greatest("start", F.timestamp_seconds("poll_second")).alias("visible_from"),
        F.least("end", F.timestamp_seconds(F.col("poll_second") + 1)).alias("visible_to"),
    ).agg(F.max("click_time").alias("newest"))


def poll_freshness(polls: DataFrame, writes: DataFrame, ttl_seconds: int = SERVING_TTL_SECONDS) -> DataFrame:
    """Per poll: the newest second visible in the per-second table at poll time, and how
    many seconds it lags the poll (null when nothing is visible).

    Polls are joined with the newest visible seconds of their own second and tested exactly on ``as_of``.
    """
    shown = newest_in_second(writes, ttl_seconds)
    p = polls.select("poll_id", "as_of", F.unix_seconds("as_of").alias("poll_second"))
    cond = (p.poll_second == shown.poll_second) & (p.as_of >= shown.visible_from) & (p.as_of < shown.visible_to)
    newest = p.join(shown, cond, "left").groupBy(p.poll_id, p.as_of).agg(F.max(shown.newest).alias("newest"))
    lag = (F.unix_micros("as_of") - F.unix_micros("newest")) / F.lit(1e6)
    return newest.select("poll_id", "as_of", F.col("newest").alias("newest_visible"), lag.alias("lag_s"))


def running_totals(counts: DataFrame, seconds: DataFrame) -> DataFrame:
    """For each distinct ``second``, the ``total`` of all counts up to and including it.

    Counts and lookups are summed in the order of time within each hour, onto the hours
    before; so no window holds more than an hour's seconds, or one row for each hour.
    """
    points = counts.select(F.unix_seconds("click_time").alias("second"), F.col("click_count").cast("long").alias("n"))
    points = points.unionByName(seconds.select("second", F.lit(0).cast("long").alias("n"))).groupBy("second").agg(F.sum("n").alias("n"))
    points = points.withColumn("hour", F.floor(F.col("second") / 3600))
    hours = points.groupBy("hour").agg(F.sum("n").alias("in_hour"))
    before = F.sum("in_hour").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)) - F.col("in_hour")
    within = F.sum("n").over(Window.partitionBy("hour").orderBy("second"))
    summed = points.withColumn("within", within).join(hours.select("hour", before.alias("before")), "hour")
    return summed.select("second", (F.col("before") + F.col("within")).alias("total"))


def poll_completeness(polls: DataFrame, writes: DataFrame, lookback: int = LOOKBACK_SECONDS, lag: int = LAG_SECONDS) -> DataFrame:
    """Per poll: the clicks its series showed, those that its span finally had, and their ratio.

    The final clicks of a span are the difference of two running totals, however long it is.
    """
    final = writes.groupBy("click_time").agg(F.max_by("click_count", serving.write_order()).alias("click_count"))
    cut = F.unix_seconds("as_of")
    spans = polls.select("poll_id", (cut - lookback).alias("low"), (cut - lag - 1).alias("high"))
    totals = running_totals(final, spans.select(F.explode(F.array("low", "high")).alias("second")).distinct())
    bound = lambda name: totals.select(F.col("second").alias(name), F.col("total").alias(f"to_{name}"))
    shown = poll_series(polls, writes, lookback, lag).groupBy("poll_id").agg(F.sum("click_count").alias("shown_clicks"))
    joined = spans.join(bound("low"), "low").join(bound("high"), "high").join(shown, "poll_id")
    return joined.withColumn("final_clicks", F.col("to_high") - F.col("to_low")).select(
        "poll_id", "shown_clicks", "final_clicks", F.try_divide("shown_clicks", "final_clicks").alias("completeness")
    )
