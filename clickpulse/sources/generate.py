"""Seeded synthetic clicks, generated in parallel on the cluster.

Every random value is drawn from a hash of the seed, a purpose and the row's
identity, so the same arguments give the same rows on any number of partitions.
Places are drawn uniformly from a place list; the list is a small fixed table,
numbered once and broadcast to the generated rows.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.operators.approx import uniform_draw

LIVE_START = "2026-03-02 09:00:00"
# Bounds of the historical random-time mode, both inclusive.
HISTORY_START = "2017-01-01 00:00:00"
HISTORY_END = "2018-07-31 00:00:00"
# Smallest burst of the live mode; each burst adds a uniform draw below records_per_run.
MIN_BURST = 30
DEFAULT_RUN_MINUTES = 5
DEFAULT_RECORDS_PER_RUN = 20
DEFAULT_SLEEP_MS = 300
# Mean clicks per burst with the defaults: 30 + (20 - 1) / 2.
MEAN_BURST = MIN_BURST + (DEFAULT_RECORDS_PER_RUN - 1) / 2


def _epoch_seconds(text: str) -> int:
    return int(dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc).timestamp())


def _numbered_places(places: DataFrame) -> DataFrame:
    # The place list is a fixed lookup table (a few hundred rows).
    return F.broadcast(
        places.select(
            (F.row_number().over(Window.orderBy("place_id", "country", "city")) - 1).alias("place_index"),
            "country", "city",
        )
    )


def _pick_place(df: DataFrame, places: DataFrame, draw: Column) -> DataFrame:
    numbered = _numbered_places(places)
    n = places.agg(F.count(F.lit(1))).scalar()
    picked = df.withColumn("place_index", F.floor(draw * n))
    return picked.join(numbered, "place_index").drop("place_index")


def generate_live_clicks(
    spark: SparkSession,
    places: DataFrame,
    start: str = LIVE_START,
    run_minutes: int = DEFAULT_RUN_MINUTES,
    records_per_run: int = DEFAULT_RECORDS_PER_RUN,
    sleep_ms: int = DEFAULT_SLEEP_MS,
    seed: int = 42,
) -> DataFrame:
    """Bursts ``b = 0, 1, ...`` while ``b * sleep_ms`` is under ``run_minutes``; burst ``b``
    has ``30 + u`` clicks (``u`` uniform in ``[0, records_per_run)``) stamped
    ``start + b * sleep_ms`` cut to the second, each at a uniformly drawn place."""
    bursts = math.ceil(run_minutes * 60_000 / sleep_ms)
    start_ms = _epoch_seconds(start) * 1000
    size = F.lit(MIN_BURST) + F.floor(uniform_draw(seed, "burst", "burst") * records_per_run).cast("int")
    clicks = spark.range(bursts).select(F.col("id").alias("burst")).select(
        "burst", F.explode(F.sequence(F.lit(1), size)).alias("n"),
    ).select(
        "burst", "n",
        F.timestamp_seconds(F.floor((F.lit(start_ms) + F.col("burst") * sleep_ms) / 1000)).alias("click_time"),
    )
    out = _pick_place(clicks, places, uniform_draw(seed, "geo", "burst", "n"))
    return out.select("burst", "click_time", "country", "city")


def generate_random_time_clicks(
    spark: SparkSession,
    places: DataFrame,
    n: int,
    seed: int = 42,
    start: str = HISTORY_START,
    end: str = HISTORY_END,
) -> DataFrame:
    """``n`` clicks with ids 0 to n-1, whole-second times uniform in ``[start, end]`` and
    uniformly drawn places."""
    lo, hi = _epoch_seconds(start), _epoch_seconds(end)
    clicks = spark.range(n).select(
        "id",
        F.timestamp_seconds(F.lit(lo) + F.floor(uniform_draw(seed, "time", "id") * (hi - lo + 1))).alias("click_time"),
    )
    out = _pick_place(clicks, places, uniform_draw(seed, "geo", "id"))
    return out.select("id", "click_time", "country", "city")


def stream_live_clicks(
    spark: SparkSession,
    places: DataFrame,
    start: str = LIVE_START,
    records_per_run: int = DEFAULT_RECORDS_PER_RUN,
    sleep_ms: int = DEFAULT_SLEEP_MS,
    bursts_per_trigger: int = 1,
    seed: int = 42,
) -> DataFrame:
    """The live bursts as an unbounded stream: each trigger of the ``rate-micro-batch``
    source brings the next ``bursts_per_trigger`` bursts, with the same clicks the batch
    generator gives for those bursts (the draws depend only on seed and burst)."""
    start_ms = _epoch_seconds(start) * 1000
    bursts = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", bursts_per_trigger)
        .option("startTimestamp", start_ms)
        .option("advanceMillisPerBatch", sleep_ms * bursts_per_trigger)
        .load()
        .select(F.col("value").alias("burst"))
    )
    size = F.lit(MIN_BURST) + F.floor(uniform_draw(seed, "burst", "burst") * records_per_run).cast("int")
    clicks = bursts.select("burst", F.explode(F.sequence(F.lit(1), size)).alias("n")).select(
        "burst", "n",
        F.timestamp_seconds(F.floor((F.lit(start_ms) + F.col("burst") * sleep_ms) / 1000)).alias("click_time"),
    )
    out = _pick_place(clicks, places, uniform_draw(seed, "geo", "burst", "n"))
    return out.select("burst", "click_time", "country", "city")
