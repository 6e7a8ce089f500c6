"""Connected components of links that may be too many for one machine."""

from __future__ import annotations

import gc
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.files import remove_folder


_made: list[str] = []


def shared_folder(spark: SparkSession) -> str:
    """A new folder for intermediate tables under ``spark.checkpoint.dir``, which all executors must reach.

    Without that setting a session on one machine gets a temporary folder; a cluster has none to offer.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        base = f"file://{tempfile.mkdtemp(prefix='corpus-')}"
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    _made.append(f"{base.rstrip('/')}/{uuid.uuid4().hex}")
    return _made[-1]


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the shared folders that are made within the block when it ends; results must be stored elsewhere by then."""
    first = len(_made)
    try:
        yield
    finally:
        while len(_made) > first:
            remove_folder(spark, _made.pop())


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table under the folder and read it back, so that later steps do not depend on executors that may be lost."""
    release_shuffles(df.sparkSession)
    df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
    release_shuffles(df.sparkSession)
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps: it does so when the driver collects its garbage."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node``, ``root`` for each node of the links ``a``, ``b``: the root is the least node that the node reaches.

    Every round points each node at the least node among itself and its neighbours, then
    links those two (large-star and small-star), until nothing changes. Rounds grow with
    the logarithm of a component's size.
    """
    spark = links.sparkSession
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), folder, "links-0")
    before = None
    for step in range(1, 60):
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("low", "node"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        least = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(least, "node")
        small = small.where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root")).union(least.select("node", "low"))
        edges = stored(small.where("node <> root").distinct(), folder, f"links-{step}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state
    raise RuntimeError("components did not settle")
