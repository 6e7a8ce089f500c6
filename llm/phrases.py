"""Phrases whose words stand together more often than by chance, for each language.

Words are counted first; those of at least ``least`` occurrences get numbers, and each text block
is rewritten in them. Runs of two words, then of three to five, are counted in quotient filters
over these numbers: each task fills its own and hands them on in shards, whose sorted filters
merge. A run can only be frequent if every pair in it is, so longer runs are counted where a
bit table of fixed size knows all their pairs; a wrong yes costs a counter and changes no result.

A text is cut into pieces at ``.,;:!?`` and line ends, and phrases never cross pieces. Only A-Z
are lower-cased. Null texts have no words, rows without a language count as ``und``, repeated
rows count each time, other columns play no part, and an empty table gives an empty result.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm.components import shared_folder, stored
from llm.counting_filter import CountingFilter
from llm.texts import LOWER, mix

LEAST = 100
LONGEST = 5
BEST = 2000
#: A block ends with so many words or different words.
BLOCK_WORDS, BLOCK_VOCABULARY = 1 << 23, 1 << 19
#: Words of a row of numbers, runs in a task's filter, and words of the corpus for each shard of the filters.
ROW_WORDS, FILTER_RUNS, SHARD_WORDS = 1 << 20, 1 << 22, 1 << 20
#: Size of the table of frequent pairs, in bits.
PAIR_BITS = 1 << 26

_LOWER = LOWER.tobytes()
_WORDS = re.compile(rb"[^ \t.,;:!?\n-\r]+|[.,;:!?\n-\r]")
_ENDS = [bytes([b]) for b in b".,;:!?\n\x0b\x0c\r"]
_FILTER = "lang string, words int, shard long, marks binary, remainders binary, others binary, small binary, large binary"
_RUN = "lang string, ids array<long>, a long, bit long"


def _planes(codes: np.ndarray) -> bytes:
    """Numbers with their low bytes first, then the next, and so on: mostly equal high bytes compress well."""
    return codes.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _codes(planes: pa.Scalar) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes.as_buffer(), np.uint8).reshape(4, -1).T).view("<u4").ravel()


def text_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of texts of one language: their distinct ``words`` with ``counts``, and ``codes``, which number the words from 1 and have 0 between pieces."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 33
        numbers, codes, held = defaultdict(dict), defaultdict(list), 0

        def blocks() -> Iterator[pa.RecordBatch]:
            nonlocal block
            for lang, known in numbers.items():
                found = np.concatenate(codes[lang])
                counts = np.bincount(found, minlength=len(known) + 1)[len(_ENDS) + 1 :]
                found = np.where(found > len(_ENDS), found - len(_ENDS), 0)
                words = [w.decode() for w in list(known)[len(_ENDS) :]]
                yield pa.RecordBatch.from_pydict({"block": [block], "lang": [lang], "words": [words], "counts": [counts.tolist()], "codes": [_planes(found)]}, _BLOCKS)
                block += 1
            numbers.clear()
            codes.clear()

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                if not text.is_valid:
                    continue
                known = numbers[lang]
                if not known:
                    known.update((end, i + 1) for i, end in enumerate(_ENDS))
                found = _WORDS.findall(text.as_buffer().to_pybytes().translate(_LOWER))
                codes[lang].append(np.array([known.setdefault(w, len(known) + 1) for w in found] + [0], np.uint32))
                held += len(found)
                if held >= BLOCK_WORDS or sum(map(len, numbers.values())) >= BLOCK_VOCABULARY:
                    yield from blocks()
                    held = 0
        yield from blocks()

    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(read, "block long, lang string, words array<string>, counts array<long>, codes binary")


_BLOCKS = pa.schema([("block", pa.int64()), ("lang", pa.string()), ("words", pa.list_(pa.string())), ("counts", pa.list_(pa.int64())), ("codes", pa.binary())])


def vocabulary(blocks: DataFrame, least: int, folder: str) -> DataFrame:
    """Words of at least ``least`` occurrences ``a`` with their number ``id``, once for each ``block`` that has them, there as ``code``."""
    rows = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("code", "w")).select("block", "lang", "code", F.col("w.words").alias("word"), F.col("w.counts").alias("a"))
    rows = rows.withColumn("a", F.sum("a").over(Window.partitionBy("lang", "word"))).where(F.col("a") >= least)
    rows = stored(rows.withColumn("part", F.spark_partition_id()), folder, "words")
    # All rows of a word are in one part, so numbers within the parts, dealt in turn, are unique.
    parts = (rows.agg(F.max("part")).first()[0] or 0) + 1
    rank = F.dense_rank().over(Window.partitionBy("part").orderBy("lang", "word"))
    return stored(rows.withColumn("id", rank.cast("long") * parts + F.col("part")).drop("part"), folder, "vocabulary")


def numbered_blocks(blocks: DataFrame, words: DataFrame) -> DataFrame:
    """The blocks in the numbers of the vocabulary; 0 stands for other words and piece ends."""
    known = words.groupBy("block").agg(F.collect_list("code").alias("code"), F.collect_list("id").alias("id"))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                new = np.zeros(batch.column("size")[i].as_py() + 1, np.uint32)
                new[batch.column("code")[i].values.to_numpy() + 1] = batch.column("id")[i].values.to_numpy()
                codes = new[_codes(batch.column("codes")[i])]
                # No counted run holds a 0, so rows may end there.
                ends = np.flatnonzero(codes == 0)
                cuts = np.unique(ends[np.searchsorted(ends, np.arange(ROW_WORDS, ends[-1], ROW_WORDS))]).tolist()
                for a, b in zip([0, *cuts], [*cuts, len(codes)]):
                    yield pa.RecordBatch.from_arrays([batch.column("lang").slice(i, 1), pa.array([_planes(codes[a:b])])], ["lang", "codes"])

    rows = blocks.select("block", "lang", "codes", F.size("words").alias("size")).join(known, "block")
    return rows.select("lang", "codes", "size", "code", "id").mapInArrow(rewrite, "lang string, codes binary")


def _pair_bits(lang: str, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The place of each pair of numbers in the table of frequent pairs."""
    packed = first.astype(np.uint64) << np.uint64(32) | second.astype(np.uint64)
    return mix(packed + np.uint64(zlib.crc32(lang.encode()))) & np.uint64(PAIR_BITS - 1)


def frequent_runs(blocks: DataFrame, lengths: range, least: int, id_bits: int, shard_bits: int, pairs=None) -> DataFrame:
    """Runs of the given lengths with at least ``least`` occurrences ``a``, and the ``bit`` of their last pair.

    ``pairs``: a broadcast table; runs with a pair outside it are not counted.
    """
    names = [c.split()[0] for c in _FILTER.split(", ")]
    kinds = [pa.string(), pa.int32(), pa.int64()] + [pa.binary()] * 5

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(list), 0

        def filters() -> Iterator[pa.RecordBatch]:
            for (lang, n), runs in held.items():
                counted = CountingFilter.of_runs(np.concatenate(runs), id_bits)
                shard = (counted.keys & np.uint64(2**shard_bits - 1)).astype(np.int64)
                order = np.argsort(shard, kind="stable")
                found, starts = np.unique(shard[order], return_index=True)
                rows = [(lang, n, s, *counted.where(at).to_bytes(shard_bits)) for s, at in zip(found.tolist(), np.split(order, starts[1:]))]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)
            held.clear()

        for batch in batches:
            for lang, data in zip(batch.column("lang").to_pylist(), batch.column("codes")):
                codes = _codes(data)
                whole = pair = (codes[:-1] > 0) & (codes[1:] > 0)
                if pairs is not None:
                    bits = _pair_bits(lang, codes[:-1], codes[1:])
                    whole = pair = pair & (pairs.value[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                for n in range(2, lengths.stop):
                    if n > 2:
                        whole = whole[:-1] & pair[n - 2 :]
                    if n in lengths:
                        at = np.flatnonzero(whole)
                        held[lang, n].append(codes[at[:, None] + np.arange(n)])
                        size += len(at)
                if size >= FILTER_RUNS:
                    yield from filters()
                    size = 0
        yield from filters()

    def merge(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        lang, n, shard = (k.as_py() for k in key)
        columns = [rows.column(c).to_pylist() for c in names[3:]]
        total = CountingFilter.merged([CountingFilter.from_bytes(n, id_bits, shard_bits, shard, *row) for row in zip(*columns)])
        total = total.where(total.counts >= least)
        ids = total.runs()
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1) * n, pa.int32()), pa.array(ids.ravel(), pa.int64()))
        bits = _pair_bits(lang, ids[:, -2], ids[:, -1]).astype(np.int64)
        return pa.table([pa.array([lang] * len(ids), pa.string()), lists, pa.array(total.counts), pa.array(bits)], ["lang", "ids", "a", "bit"])

    return blocks.mapInArrow(count, _FILTER).groupBy("lang", "words", "shard").applyInArrow(merge, _RUN)


def pair_table(pairs: DataFrame) -> np.ndarray:
    """The bits of all frequent pairs as bytes; its size does not depend on their number."""
    table = np.zeros(PAIR_BITS // 8, np.uint8)
    bit = F.col("bit") + 1
    for r in pairs.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).toLocalIterator():
        table[(r.bucket - 1) * len(r.bits) : r.bucket * len(r.bits)] = np.frombuffer(r.bits, np.uint8)
    return table


def scored(runs: DataFrame, totals: DataFrame) -> DataFrame:
    """Runs of several words with the score of their weakest cut: how far its parts' meeting exceeds chance, in thousandths.

    ``runs`` have ``lang``, ``ids`` and ``a``, single words among them. Runs that stand inside a
    longer one at every occurrence are left out.
    """
    longer = runs.where(F.size("ids") > 1)
    # What holds of a longer run holds of those between, so one word more is enough to look at.
    within = F.array(F.slice("ids", 1, F.size("ids") - 1), F.slice("ids", 2, F.size("ids") - 1))
    wider = longer.where(F.size("ids") > 2).select("lang", F.explode(within).alias("ids"), "a").groupBy("lang", "ids").agg(F.max("a").alias("wider"))
    own = longer.join(wider, ["lang", "ids"], "left").where("wider is null or wider < a").select("lang", "ids", "a")
    cuts = own.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)))
    cuts = cuts.withColumns({"left": F.slice("ids", F.lit(1), F.col("k")), "right": F.slice("ids", F.col("k") + 1, F.size("ids"))})
    part = lambda side, count: runs.select("lang", F.col("ids").alias(side), F.col("a").alias(count))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(totals, "lang")
    exact = lambda name: f"cast({name} as decimal(19,0))"
    score = F.expr(f"({exact('a')} * {exact('n')} * 1000) div ({exact('l')} * {exact('r')})")
    weakest = cuts.groupBy("lang", "ids", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "ids", "a", "n", "cut.l", "cut.r", "cut.score")


def best_phrases(docs: DataFrame, folder: str, least: int = LEAST, longest: int = LONGEST, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language with their ``rank``, counts and ``score``."""
    blocks = stored(text_blocks(docs), folder, "blocks")
    words = vocabulary(blocks, least, folder)
    codes = stored(numbered_blocks(blocks, words), folder, "codes")
    totals = blocks.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    total, last = totals.agg(F.sum("n")).first()[0] or 1, words.agg(F.max("id")).first()[0] or 1
    sizes = last.bit_length(), (total // SHARD_WORDS).bit_length()
    words = words.select("lang", "id", "word", "a").distinct()
    pairs = stored(frequent_runs(codes, range(2, 3), least, *sizes), folder, "pairs")
    known = docs.sparkSession.sparkContext.broadcast(pair_table(pairs))
    runs = pairs.union(frequent_runs(codes, range(3, longest + 1), least, *sizes, known)).drop("bit")
    runs = stored(runs.union(words.select("lang", F.array("id").alias("ids"), "a")), folder, "runs")
    rows = stored(scored(runs, totals), folder, "scored")
    spelled = rows.select("lang", "ids", F.posexplode("ids").alias("at", "id")).join(words.select("lang", "id", "word"), ["lang", "id"])
    spelled = spelled.groupBy("lang", "ids").agg(F.array_join(F.sort_array(F.collect_list(F.struct("at", "word"))).getField("word"), " ").alias("phrase"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Each language's best are first sought within many parts, as one may have most phrases.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    rows = rows.join(spelled, ["lang", "ids"]).withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= best)
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return rows.where(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of all documents."""
    return best_phrases(spark.read.parquet(f"{tables_dir}/documents.parquet"), shared_folder(spark))
