"""Distinct counts, heavy hitters and seeded sampling over clicks.

Distinct counts need no de-duplication of copies (a copy names the same place),
so they run straight off the parse. Sampling decides per message from a hash of
the seed and the message key alone, so a copy is kept or dropped together with
its original, reruns agree on any cluster layout, and the sample is taken before
any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def hour_start(t: Column | str = "click_time") -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(t) if isinstance(t, str) else t) / 3600) * 3600)


def distinct_places_per_hour(clicks: DataFrame) -> DataFrame:
    """Exact distinct (country, city) per hour of click time."""
    return (
        clicks.select(hour_start().alias("hour_start"), "country", "city")
        .groupBy("hour_start")
        .agg(F.count_distinct("country", "city").alias("places"))
    )


def approx_distinct_places_per_hour(clicks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct places per hour (relative standard deviation ``rsd``).

    One aggregation with fixed-size sketches per hour; no shuffle of places.
    """
    place = F.xxhash64("country", "city")
    return (
        clicks.select(hour_start().alias("hour_start"), place.alias("place"))
        .groupBy("hour_start")
        .agg(F.approx_count_distinct("place", rsd).alias("places"))
    )


def uniform_draw(seed: int, purpose: str, *cols: Column | str) -> Column:
    """A uniform value in [0, 1) determined by ``seed``, ``purpose`` and the given columns."""
    h = F.xxhash64(F.lit(f"{seed}:{purpose}"), *cols)
    return (h.bitwiseAND(F.lit(_MANTISSA))).cast("double") / F.lit(float(1 << 53))


def keep_sample(df: DataFrame, fraction: float, seed: int, key: list[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by ``seed`` and ``key``."""
    return df.filter(uniform_draw(seed, "sample", *key) < F.lit(fraction))


def sampled_hourly_estimate(clicks: DataFrame, fraction: float = 0.01) -> DataFrame:
    """Per hour: the sampled clicks and the estimate ``sampled / fraction``."""
    return (
        clicks.groupBy(hour_start().alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("sampled"))
        .select("hour_start", "sampled", (F.col("sampled") / F.lit(fraction)).alias("estimate"))
    )


def heavy_hitters(place_counts: DataFrame, share: float = 0.01) -> DataFrame:
    """Places holding at least ``share`` of all clicks, from per-place counts.

    The total is a scalar subquery: computed once and applied as a constant.
    """
    total = place_counts.agg(F.sum("click_count")).scalar()
    return place_counts.filter(F.col("click_count") >= F.lit(share) * total).select(
        "country", "city", "click_count"
    )


def top_places(place_counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` places with most clicks; ties by country then city (code point order)."""
    top = place_counts.orderBy(F.desc("click_count"), "country", "city").limit(k)
    order = Window.orderBy(F.desc("click_count"), "country", "city")
    # At most k rows reach this window.
    return top.select(
        F.row_number().over(order).cast("int").alias("place_rank"), "country", "city", "click_count"
    )
