"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint is embedded as the bit counts of its segments. The Manhattan distance of two
such vectors never exceeds the number of differing bits, so fingerprints within ``max_bits``
lie within ``max_bits`` of each other there. The segments form ``max_bits + 3`` groups; at
most ``max_bits`` groups can differ, hence two close vectors agree on some three groups. Each
choice of three groups is a grid whose cells hold the vectors equal there. Within a cell the
distance of the vectors is tested first, then the bits themselves.

A null or empty text, or one without words, has fingerprint zero and links like any other.
Rows without an id order last and their component may have no id. Repeated rows get equal
results; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.components import connected_components, shared_folder, stored
from llm.texts import LOWER, NOT_WHITE, Chunk, chunks

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
SEGMENT_BITS = 2  # _manhattan() relies on it
#: Cells of up to so many fingerprints are compared neighbour by neighbour, larger ones by growing clusters.
SMALL_CELL = 24


def fingerprints(chunk: Chunk, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprint of each text of a chunk."""
    chunk.find_words(NOT_WHITE)
    letters = np.zeros(len(chunk.data) + 1, bool)
    letters[:-1] = NOT_WHITE[chunk.data]
    gaps = np.zeros(len(chunk.data) + 1, bool)
    gaps[chunk.ends] = True
    kept = letters | gaps & ~letters
    lowered = np.full(len(kept), 32, np.uint8)
    lowered[:-1][letters[:-1]] = LOWER[chunk.data[letters[:-1]]]
    place = np.concatenate([[0], np.cumsum(kept)])
    joined = lowered[kept].tobytes()
    starts, ends, first = place[chunk.starts], place[chunk.ends], chunk.first
    counts = np.diff(first)
    shingles = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(shingles)])
    text = np.repeat(np.arange(chunk.size), shingles)
    from_word = np.arange(bounds[-1]) - bounds[text] + first[text]
    to_word = np.minimum(from_word + shingle_words, first[text + 1]) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts[from_word].tolist(), ends[to_word].tolist())), np.uint64, len(text))
    out = np.zeros(chunk.size, np.uint64)
    full = np.flatnonzero(shingles)
    if len(full):
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, bounds[full], axis=0, dtype=np.int32)
        out[full] = np.packbits(2 * ones > shingles[full, None], axis=1, bitorder="little").view("<u8").ravel()
    return out


def fingerprint_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed number, of every document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                ids = batch.column("doc_id").slice(chunk.first_row, chunk.size)
                yield pa.RecordBatch.from_arrays([ids, pa.array(fingerprints(chunk, shingle_words).view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "doc_id long, bits long")


def segment_counts(bits: np.ndarray) -> np.ndarray:
    """The number of ones in each segment, a row for each fingerprint."""
    ones = np.unpackbits(bits.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return ones.reshape(len(bits), -1, SEGMENT_BITS).sum(axis=2, dtype=np.uint8)


def grid_cells(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``cell``, ``bits``: each fingerprint in one cell of every grid."""
    segments = np.arange(64 // SEGMENT_BITS)
    groups = np.array_split(segments, max_bits + 3)
    grids = [np.concatenate(x) for x in combinations(groups, 3)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 20_000):
                column = batch.column("bits").slice(part, 20_000)
                bits = column.to_numpy(zero_copy_only=False)
                counts = segment_counts(bits).astype(np.int64)
                for i, grid in enumerate(grids):
                    # Counts are 0 to SEGMENT_BITS, so they are the digits of a number; its grid comes last.
                    cell = counts[:, grid] @ (SEGMENT_BITS + 1) ** np.arange(len(grid), dtype=np.int64) * len(grids) + i
                    yield pa.RecordBatch.from_arrays([pa.array(cell), column], ["cell", "bits"])

    return prints.mapInArrow(read, "cell long, bits long")


def _manhattan(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of the segment counts, two bits to a count, for all segments of a number at once."""
    low, one = np.uint64(0x5555555555555555), np.uint64(1)
    apart = ((a & low) + (a >> one & low)) ^ ((b & low) + (b >> one & low))
    return np.bitwise_count((apart | apart >> one) & low) + np.bitwise_count(apart >> one & ~apart & low)


def _close(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Which fingerprints differ in at most ``max_bits`` bits; only those with close segment counts are compared."""
    near = _manhattan(a, b) <= max_bits
    near[near] = np.bitwise_count((a ^ b)[near]) <= max_bits
    return near


def _grow(bits: np.ndarray, max_bits: int) -> Iterator[tuple[np.uint64, np.ndarray]]:
    """Links that connect all close fingerprints of a cell: each cluster grows from its members, which leave the rest."""
    rest, edge = bits, []
    while len(rest):
        if not edge:
            edge, rest = [rest[0]], rest[1:]
        centre = edge.pop()
        near = _close(centre, rest, max_bits)
        if near.any():
            yield centre, rest[near]
            edge.extend(rest[near])
            rest = rest[~near]


def close_pairs(cells: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``a``, ``b``: links that connect all fingerprints within ``max_bits`` of each other."""

    def links(cell: np.ndarray, bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        bounds = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1], [True]]))
        sizes = np.diff(bounds)
        small = np.repeat(sizes <= SMALL_CELL, sizes)
        for lag in range(1, min(SMALL_CELL, len(cell))):
            at = np.flatnonzero((cell[lag:] == cell[:-lag]) & small[lag:])
            if not len(at):
                break
            at = at[_close(bits[at], bits[at + lag], max_bits)]
            yield bits[at], bits[at + lag]
        for i in np.flatnonzero(sizes > SMALL_CELL):
            for centre, near in _grow(bits[bounds[i] : bounds[i + 1]], max_bits):
                yield np.full(len(near), centre), near

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64), np.zeros(0, np.uint64)]
        for batch in (x for x in batches if x.num_rows):
            held = [np.concatenate([x, batch.column(i).to_numpy(zero_copy_only=False).view(x.dtype)]) for i, x in enumerate(held)]
            whole = int(np.searchsorted(held[0], held[0][-1]))  # the last cell may go on in the next batch
            yield from _pairs(links(*(x[:whole] for x in held)))
            held = [x[whole:] for x in held]
        yield from _pairs(links(*held))

    placed = cells.repartition("cell").sortWithinPartitions("cell", "bits")
    return placed.mapInArrow(read, "a long, b long").distinct()


def _pairs(links: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    found = [x for x in links if len(x[0])]
    if found:
        a, b = (np.concatenate(x) for x in zip(*found))
        yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])


def near_duplicates(docs: DataFrame, folder: str, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id``, the least id among all documents linked directly or through others."""
    prints = stored(fingerprint_documents(docs, shingle_words), folder, "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("least")), folder, "distinct")
    roots = connected_components(close_pairs(grid_cells(distinct.select("bits"), max_bits), max_bits), folder)
    rooted = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    classes = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("bits", "component_id")
    return prints.join(classes, "bits")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), shared_folder(spark))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, folder: str, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the least id of each component, with all its columns; rows without an id stay."""
    found = near_duplicates(docs, folder, shingle_words, max_bits)
    gone = found.where("doc_id <> component_id").select(F.col("doc_id").alias("__gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["__gone"], "left_anti")
