"""Gapless numbers for the rows of a sorted table that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from llm.components import stored

_PART_BITS = 33


def numbered(rows: DataFrame, group: str, order: list[str], folder: str, name: str) -> DataFrame:
    """The rows with their ``place`` (from 0) in the order within their group, and the group's ``total`` rows.

    The sorted rows are stored. Each of their parts is then moved by the rows before it, so a
    group may be spread over any number of tasks. ``group`` must not be null.
    """
    keys = [group, *order]
    rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id())
    rows = stored(rows, folder, name).withColumn("part", F.shiftright("place", _PART_BITS))
    parts = rows.groupBy(group, "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    before = F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    moves = parts.select(group, "part", (before - F.col("first")).alias("move"), F.sum("n").over(whole).alias("total"))
    return rows.join(moves, [group, "part"]).withColumn("place", F.col("place") + F.col("move")).drop("part", "move")
