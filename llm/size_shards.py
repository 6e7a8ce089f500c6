"""Shards of nearly equal bytes by sampled splitters.

Rows are ordered by a key that puts equal texts side by side. A sample of keys, drawn in
proportion to size, gives quantile boundaries that cut the order into many small ranges.
Ranges that turn out overfull are sampled again and subdivided. The exact bytes before each
range and within it then place every row, so a shard misses its share by one row at most; a
large group of equal texts is cut where a shard is full.

Everything is a column expression; only boundaries and range totals, whose number is fixed,
reach the driver. Null texts are empty; rows without an id come last among equal texts.
Repeated rows are separate rows. An empty table gives an empty result.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm.components import shared_folder, stored
from llm.texts import id_order

SHARDS = 40
ROW_BYTES = 16
RANGES_PER_SHARD = 32
SAMPLES_PER_RANGE = 8
#: A range with more than so many times its share is subdivided.
OVERFULL = 2.5
MAX_ROUNDS = 4

_COPY_BITS = 24


def sized_rows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32`` and the sort ``key``: the text's hash, then bits that tell copies apart."""
    text = F.coalesce("text", F.lit(""))
    copies = F.xxhash64(id_order(), F.lit("copy")).bitwiseAND(F.lit((1 << _COPY_BITS) - 1))
    key = F.shiftleft(F.shiftright(F.xxhash64(text), _COPY_BITS), _COPY_BITS).bitwiseOR(copies)
    return docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), key.alias("key"), id_order().alias("doc"))


def _longs(values: list[int]) -> Column:
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def range_of(key: Column, splitters: list[int]) -> Column:
    """How many splitters are at or below the key; looked up by block, then within the block."""
    if not splitters:
        return F.lit(0)
    width = int(len(splitters) ** 0.5) + 1
    blocks = [splitters[i : i + width] for i in range(0, len(splitters), width)]
    up_to = lambda column: F.size(F.filter(column, lambda x: x <= key))
    block = up_to(_longs([b[0] for b in blocks]))
    table = F.transform(F.split(F.lit(";".join(",".join(map(str, b)) for b in blocks)), ";"), lambda x: F.split(x, ",").cast("array<long>"))
    return F.when(block == 0, 0).otherwise((block - 1) * width + up_to(F.element_at(table, F.greatest(block, F.lit(1)))))


def _sample(rows: DataFrame, bytes_per_sample: float) -> list[tuple[int, float]]:
    """Keys drawn with a chance in proportion to size, with the bytes that each stands for; the same rows every time."""
    chance = F.least(F.lit(1.0), F.col("size") / F.lit(bytes_per_sample))
    draw = F.pmod(F.xxhash64("key", "doc", "size"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return sorted((r.key, r.stands) for r in rows.where(draw < chance).select("key", (F.col("size") / chance).alias("stands")).collect())


def _quantiles(sample: list[tuple[int, float]], width: float) -> list[int]:
    """Keys at every ``width`` bytes of the sample."""
    out, full = [], width
    for (key, _), so_far in zip(sample, accumulate(x[1] for x in sample)):
        if so_far >= full:
            out.append(key)
            full = so_far + width
    return out


def find_splitters(rows: DataFrame, total: int, ranges: int) -> tuple[list[int], dict[int, tuple[int, int]]]:
    """Boundaries of about ``ranges`` ranges of similar size, and the bytes and rows of each range."""
    share = total / ranges
    splitters = sorted(set(_quantiles(_sample(rows, share / SAMPLES_PER_RANGE), share)))
    for _ in range(MAX_ROUNDS):
        placed = rows.withColumn("range", range_of(F.col("key"), splitters))
        totals = {r.range: (r.bytes, r.rows) for r in placed.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()}
        over = [k for k, (size, n) in totals.items() if size > OVERFULL * share and n > 1]
        more = set(_quantiles(_sample(placed.where(F.col("range").isin(over)), share / SAMPLES_PER_RANGE / 8), share / 2)) - set(splitters) if over else set()
        if not more:
            break
        splitters = sorted({*splitters, *more})
    else:
        placed = rows.withColumn("range", range_of(F.col("key"), splitters))
        totals = {r.range: (r.bytes, r.rows) for r in placed.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()}
    return splitters, totals


def shard_by_bytes(docs: DataFrame, folder: str, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and the row's ``slot`` in its shard."""
    rows = stored(sized_rows(docs), folder, "sized-rows")
    total = rows.agg(F.sum("size")).first()[0] or 1
    splitters, totals = find_splitters(rows, total, shards * RANGES_PER_SHARD)
    before, offsets = (0, 0), []
    for k in range(len(splitters) + 1):
        offsets.append(before)
        before = tuple(a + b for a, b in zip(before, totals.get(k, (0, 0))))
    offset = lambda i: F.element_at(_longs([x[i] for x in offsets]), F.col("range") + 1)
    order = Window.partitionBy("range").orderBy("key", "doc", "text_crc32", "size")
    placed = rows.withColumn("range", range_of(F.col("key"), splitters)).withColumns({
        "before": offset(0) + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"),
        "place": offset(1) + F.row_number().over(order) - 1,
    })
    # The middle of the row, on a line from the first byte to the last, falls into its shard.
    shard = F.floor((F.col("before") + F.col("size") / 2) / F.lit(total) * shards).cast("int")
    placed = stored(placed.select("doc_id", "size", "text_crc32", F.least(shard, F.lit(shards - 1)).alias("shard"), "place"), folder, "placed-rows")
    heads = {r.shard: r.head for r in placed.groupBy("shard").agg(F.min("place").alias("head")).collect()}
    head = F.element_at(_longs([heads.get(i, 0) for i in range(shards)]), F.col("shard") + 1)
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("place") - head).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in forty shards of nearly equal bytes."""
    placed = shard_by_bytes(spark.read.parquet(f"{tables_dir}/documents.parquet"), shared_folder(spark))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
