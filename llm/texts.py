"""Whole texts of Arrow batches as byte arrays, cut into words and hashed without Python loops.

A batch is handled in chunks of about a megabyte of text, so memory stays bounded; a
longer text is a chunk of its own. Nulls read as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20

#: ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
NOT_WHITE = np.ones(256, bool)
NOT_WHITE[[9, 10, 11, 12, 13, 32]] = False

#: A-Z to a-z, all other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[i] = np.multiply.accumulate(factors)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``values[start:end]``, equal for equal runs wherever they stand."""
    power, inverse = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def window_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive values."""
    starts = np.arange(max(0, len(values) - length + 1))
    return span_hashes(values, starts, starts + length)


def window_minima(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive keys."""
    if len(keys) < width:
        return keys[:0]
    least, span = keys, 1
    while span * 2 <= width:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    n = len(keys) - width + 1
    return np.minimum(least[:n], least[width - span : width - span + n])


class Chunk:
    """Consecutive texts of a batch: ``data`` holds their bytes, text i at ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, first_row: int, data: np.ndarray, offsets: np.ndarray):
        self.first_row, self.data, self.offsets = first_row, data, offsets
        self.size = len(offsets) - 1

    def find_words(self, letters: np.ndarray) -> None:
        """Set ``starts`` and ``ends`` of all words, and ``first``: text i has the words ``first[i]:first[i + 1]``."""
        inside = letters[self.data]
        before, after = np.zeros(len(inside), bool), np.zeros(len(inside), bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(inside))]
        before[edges], after[edges - 1] = False, False
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    def word_hashes(self) -> np.ndarray:
        return span_hashes(_BYTE_VALUES[self.data], self.starts, self.ends)

    def byte_values(self) -> np.ndarray:
        return _BYTE_VALUES[self.data]

    def owners(self, bounds: np.ndarray) -> np.ndarray:
        """The text of every byte or word, given the texts' bounds in that unit."""
        return np.repeat(np.arange(self.size), np.diff(bounds))

    def values_of(self, batch: pa.RecordBatch, column: str) -> np.ndarray:
        """Another column's values for the chunk's texts."""
        return batch.column(column).slice(self.first_row, self.size).to_numpy(zero_copy_only=False)

    def text_of(self, positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The text that holds each position, given the texts' bounds in the same unit."""
        return np.searchsorted(bounds, positions, side="right") - 1


def chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The texts of a string column as chunks, in order."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, side="right")) - 1)
        yield Chunk(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def text_version() -> Column:
    """Tells rows apart that share an id but not their text; part of every internal row key."""
    return F.hash(F.coalesce(F.col("text"), F.lit("")))


def id_order() -> Column:
    """The document id to order by; documents without one come last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))


def keyed(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text`` of the documents, and the row key ``doc``, ``version``.

    Rows that repeat in full share their key and so get equal results.
    """
    return docs.select("doc_id", "text", id_order().alias("doc"), text_version().alias("version"))


_PLACE_BITS = np.uint64(30)


def least_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """Where the least of every ``width`` consecutive hashes stands, the first of equals.

    Equal runs have it at the same place, so it marks them for a join.
    """
    keys = hashes >> _PLACE_BITS << _PLACE_BITS | np.arange(len(hashes), dtype=np.uint64)
    return (window_minima(keys, width) & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)


def repeated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start`` to ``start + length - 1`` of every range, one after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Batches sorted by a key, dealt anew so that no key is cut."""
    held: list[pa.RecordBatch] = []
    for batch in (b for b in batches if b.num_rows):
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and (cut or held[-1].column(key)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)
