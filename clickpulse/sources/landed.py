"""Landed text files of historical clicks, read line by line.

Lines are split on ``\\n`` only, so a carriage return before it stays part of the
line, as the producers wrote it. Each line gets its file path and 1-based line
number without reading any file in one task: a file may be split across tasks,
each split reads its lines in order, and the number of lines in every earlier
split of the same file is added as an offset. The per-split counts are one row
per split (a metadata-sized table), so finding the offsets is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_landed_lines(spark: SparkSession, path: str, options: dict[str, str] | None = None) -> DataFrame:
    """``source_file, line_no, value`` for every line of the text files under ``path``."""
    opts = {"lineSep": "\n", **(options or {})}
    raw = spark.read.options(**opts).text(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("row_id"),
        "value",
    )
    # Rows of one split are read by one task in file order with consecutive ids.
    splits = raw.groupBy("source_file", "split_start").agg(
        F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first_id")
    )
    earlier = Window.partitionBy("source_file").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "source_file", "split_start", "first_id", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    return raw.join(offsets, ["source_file", "split_start"]).select(
        "source_file",
        (F.col("before") + F.col("row_id") - F.col("first_id") + 1).alias("line_no"),
        "value",
    )
