"""Removal of byte strings that stand in earlier documents, by suffix sorting.

Equal strings of 50 bytes hold the same least-hashed short run of bytes, so those runs tell
where strings can repeat: only text around runs that several documents hold goes on, and the
run deals it out so that equal strings meet. There the suffixes are sorted in two stages:
those smaller than their successor directly, the others by scans over the buckets of their
first byte. Neighbours in that order with a common prefix of 50 bytes are equal strings; all
but those of the first document are removed. Strings around a run that is too common for one
task are dealt one by one, by all of their bytes.

A null text is empty. Rows without an id come last in the order. Rows that share an id are one
document. An empty table gives an empty result. Texts are UTF-8 bytes, so what is left of a
text need not be valid UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.components import release_shuffles, shared_folder, stored
from llm.texts import Chunk, chunks, keyed, least_places, mix, repeated_ranges, span_hashes, whole_groups, window_hashes

STRING_BYTES = 50
GRAM_BYTES = 16

#: A span holds the first byte of its strings, where their least run stands from there, two
#: hashes of the text beside that run, and the number of strings.
_COUNT_BITS, _SIDE_BITS, _RUN_BITS = 6, 9, 6
_SIDES = (1 << 2 * _SIDE_BITS) - 1 << _COUNT_BITS
_RUN_SHIFT = _COUNT_BITS + 2 * _SIDE_BITS
_AT_SHIFT = _RUN_SHIFT + _RUN_BITS
#: Added to such a span: its run is held by several documents, as the task that read it knows.
_SHARED = 1 << 62
#: Added to all but one of those in a batch: they need no answer and may go to any task.
_FREE = 1 << 61

#: Runs with fewer places than this never overfill a task.
COMMON_PLACES = 1000

_FRAGMENT = "gram long, doc long, version int, at long, n int, text binary"
_PLACE = "doc long, span long, gram long"
_SPAN = "doc long, version int, at long, n int"


def _names(schema: str) -> list[str]:
    return [x.split()[0] for x in schema.split(", ")]


def _heads(*keys: np.ndarray) -> np.ndarray:
    """Where any of the sorted keys changes, the start included."""
    if not len(keys[0]):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], np.any([k[1:] != k[:-1] for k in keys], axis=0)]))


def _sizes(heads: np.ndarray, total: int) -> np.ndarray:
    return np.diff(np.append(heads, total))


def string_runs(chunk: Chunk, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Strings that follow each other and share their least run of bytes: its hash, their text and span."""
    values = chunk.byte_values()
    grams = window_hashes(values, gram)
    anchor = least_places(grams, length - gram + 1)
    text = chunk.owners(chunk.offsets)[: len(anchor)]
    at = np.flatnonzero(np.arange(length, len(anchor) + length) <= chunk.offsets[text + 1])
    anchor, text = anchor[at], text[at]
    heads = _heads(anchor, text)
    n, at, anchor, text = _sizes(heads, len(at)), at[heads], anchor[heads], text[heads]
    # Equal strings also agree on half of their other bytes, before the run or after it.
    half = (length - gram + 1) // 2
    before = span_hashes(values, np.maximum(anchor - half, chunk.offsets[text]), anchor)
    after = span_hashes(values, anchor + gram, np.minimum(anchor + gram + half, chunk.offsets[text + 1]))
    span = at - chunk.offsets[text] << _RUN_BITS | anchor - at
    for side in (before, after):
        span = span << _SIDE_BITS | (side >> np.uint64(64 - _SIDE_BITS)).astype(np.int64)
    return grams[anchor], text, span << _COUNT_BITS | n


def _held_by_several(gram: np.ndarray, doc: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether another document, or one known to share, has the run and the text on a side of it; the first of each such group."""
    several, first = np.zeros(len(gram), bool), np.zeros(len(gram), bool)
    for shift in (_COUNT_BITS, _COUNT_BITS + _SIDE_BITS):
        side = span >> shift & (1 << _SIDE_BITS) - 1
        order = np.lexsort((side, gram))
        heads = _heads(gram[order], side[order])
        found = np.minimum.reduceat(doc[order], heads) != np.maximum.reduceat(doc[order], heads)
        found |= np.maximum.reduceat(span[order], heads) >= _SHARED
        several[order] |= np.repeat(found, _sizes(heads, len(order)))
        first[order[heads]] = True
    return several, first


def shared_runs(docs: DataFrame, length: int = STRING_BYTES, gram: int = GRAM_BYTES) -> DataFrame:
    """``doc`` with the ``span`` of its strings that another document may hold, too.

    Rows without ``doc`` tell how many such places (``span``) a common run (``gram``) has.
    """
    if length >= 1 << _RUN_BITS:
        raise ValueError(f"strings must be shorter than {1 << _RUN_BITS} bytes")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for chunk in chunks(batch.column("text")):
                key, text, span = string_runs(chunk, length, gram)
                found.append((key, chunk.values_of(batch, "doc")[text], span))
            key, doc, span = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
            if len(key):
                several, first = _held_by_several(key, doc, span)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(doc), pa.array(span + several * _SHARED + (several & ~first) * _FREE)], ["gram", "doc", "span"])

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "gram"):
            key, doc, span = (table.column(x).to_numpy() for x in ("gram", "doc", "span"))
            keep, _ = _held_by_several(key, doc, span)
            yield pa.RecordBatch.from_arrays([pa.array(doc[keep]), pa.array(span[keep] % _FREE & ~_SIDES), pa.nulls(int(keep.sum()), pa.int64())], _names(_PLACE))
            heads = _heads(key)
            places = np.add.reduceat(keep.astype(np.int64), heads)
            common = places >= COMMON_PLACES
            if common.any():
                yield pa.RecordBatch.from_arrays([pa.nulls(int(common.sum()), pa.int64()), pa.array(places[common]), pa.array(key[heads[common]])], _names(_PLACE))

    places = docs.select("doc", "text").mapInArrow(read, "gram long, doc long, span long")
    to = F.when(F.col("span").bitwiseAND(F.lit(_FREE)) != 0, F.xxhash64("doc", "span")).otherwise(F.col("gram"))
    return places.repartition(to).sortWithinPartitions("gram").mapInArrow(share, _PLACE)


def overfull_runs(places: DataFrame, tasks: int) -> np.ndarray:
    """Common runs with more than half the places that each of the tasks gets on average: at most ``2 * tasks`` runs."""
    counts = places.where("doc is null").groupBy("gram").agg(F.sum("span").alias("places"))
    total = places.where("doc is not null").count()
    return np.array([r.gram for r in counts.where(F.col("places") * 2 * tasks > total).collect()], np.int64).view(np.uint64)


def _copied(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, at_once: int = 1 << 14) -> bytes:
    """The bytes of all ranges, one after the other; few ranges at once, as each byte takes some numbers to find."""
    parts = (slice(i, i + at_once) for i in range(0, len(starts), at_once))
    return b"".join(data[repeated_ranges(starts[x], sizes[x])].tobytes() for x in parts)


def fragments(docs: DataFrame, overfull: np.ndarray, length: int = STRING_BYTES, gram: int = GRAM_BYTES) -> DataFrame:
    """``text`` that holds ``n`` whole strings from byte ``at`` on, for each of the documents' runs.

    Fragments are dealt by the hash of their run, but each string of an ``overfull`` run is a
    fragment of its own, dealt by the hash of the whole string.
    Of equal fragments in a batch only those of the first document go on; the others are known
    to repeat and have no text.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text"), 4 << 20):
                part = batch.slice(chunk.first_row, chunk.size)
                text = np.repeat(np.arange(chunk.size), part.column("spans").value_lengths().to_numpy(zero_copy_only=False))
                span = part.column("spans").flatten().to_numpy(zero_copy_only=False)
                start, n = (span >> _AT_SHIFT) + chunk.offsets[text], span % (1 << _COUNT_BITS)
                whole = start + n + length - 1 <= chunk.offsets[text + 1]  # else of another text with this id
                text, span, start, n = text[whole], span[whole], start[whole], n[whole]
                values, run = chunk.byte_values(), start + (span >> _RUN_SHIFT) % (1 << _RUN_BITS)
                key = span_hashes(values, run, run + gram)
                single = np.isin(key, overfull)
                if single.any():
                    strings = np.where(single, n, 1)
                    start = repeated_ranges(start, strings)
                    text, key, n, single = (np.repeat(x, strings) for x in (text, key, np.where(single, 1, n), single))
                sizes = n + length - 1
                doc, version = (chunk.values_of(batch, x)[text] for x in ("doc", "version"))
                content = span_hashes(values, start, start + sizes)
                key = np.where(single, content, key)
                order = np.lexsort((doc, content))
                heads = _heads(content[order])
                first = np.empty(len(order), np.int64)
                first[order] = np.repeat(doc[order][heads], _sizes(heads, len(order)))
                later = doc > first
                sizes = np.where(later, 0, sizes)
                data = pa.py_buffer(_copied(chunk.data, start, sizes))
                bounds = pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
                key = np.where(later, mix(content + start.astype(np.uint64) + mix(doc.astype(np.uint64))), key)
                columns = [pa.array(x) for x in (key.view(np.int64), doc, version, start - chunk.offsets[text], n.astype(np.int32))]
                yield pa.RecordBatch.from_arrays([*columns, pa.Array.from_buffers(pa.binary(), len(sizes), [None, bounds, data])], _names(_FRAGMENT))

    return docs.select("doc", "version", "text", "spans").mapInArrow(read, _FRAGMENT)


class SuffixOrder:
    """Suffixes of some fragments, sorted by their first ``depth`` bytes in two stages."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, wanted: np.ndarray, depth: int):
        """``wanted`` marks the suffixes asked for; fragment i is ``data[bounds[i]:bounds[i + 1]]``."""
        self.data, self.depth = data, depth
        self.end = np.repeat(bounds[1:], np.diff(bounds))
        self.padded = np.concatenate([data, np.zeros(depth, np.uint8)])
        heads = np.zeros(len(data) + 1, bool)
        heads[bounds] = True
        self.starts = heads[:-1]
        # A suffix is smaller than its successor if the first byte that differs from its own is larger; the end is smallest.
        change = np.flatnonzero(heads[1:] | np.append(data[1:] != data[:-1], True))
        run_end = np.repeat(change, np.diff(np.concatenate([[-1], change])))
        after = np.append(data, 0)[run_end + 1]
        self.smaller = (after > data) & ~heads[run_end + 1]
        # A larger suffix is placed by its successor, so that one is sorted along, and so on.
        self.member = wanted.copy()
        edge = np.flatnonzero(wanted & ~self.smaller & ~heads[1:])
        while len(edge):
            edge = edge[~self.member[edge + 1]] + 1
            self.member[edge] = True
            edge = edge[~self.smaller[edge] & ~heads[edge + 1]]
        self.wanted = wanted

    def directly(self, at: np.ndarray) -> np.ndarray:
        """Sort suffixes by their bytes up to the depth; those that end before have zeros there."""
        strings = np.ndarray((len(self.data),), f"S{self.depth}", self.padded, strides=(1,))[at]
        left = self.end[at] - at
        short = np.flatnonzero(left < self.depth)
        strings.view(np.uint8).reshape(-1, self.depth)[short] *= np.arange(self.depth) < left[short, None]
        return at[np.argsort(strings, kind="stable")]

    def sorted(self) -> np.ndarray:
        """The wanted suffixes in order."""
        members = np.flatnonzero(self.member)
        direct = self.directly(members[self.smaller[members]])
        of_byte = np.searchsorted(self.data[direct], np.arange(257))
        placed: list[list[np.ndarray]] = [[] for _ in range(256)]

        def induce(successors: np.ndarray, byte: int) -> None:
            """Put the suffixes before these, if larger, into the buckets of their first bytes."""
            before = successors[~self.starts[successors]] - 1
            self.deal(before[self.member[before] & (self.data[before] > byte)], placed)

        last = members[self.end[members] == members + 1]
        self.deal(last, placed)
        out = []
        for byte in range(256):
            layer = np.concatenate(placed[byte]) if placed[byte] else members[:0]
            bucket = [layer]
            while len(layer):  # runs of the same byte
                layer = layer[~self.starts[layer]] - 1
                layer = layer[self.member[layer] & (self.data[layer] == byte)]
                bucket.append(layer)
            bucket.append(direct[of_byte[byte] : of_byte[byte + 1]])
            whole = np.concatenate(bucket)
            if len(whole):
                induce(whole, byte)
                out.append(whole)
        order = np.concatenate(out) if out else members
        return order[self.wanted[order]]

    def deal(self, suffixes: np.ndarray, placed: list[list[np.ndarray]]) -> None:
        if len(suffixes):
            first = self.data[suffixes]
            order = np.argsort(first, kind="stable")
            cuts = np.flatnonzero(np.diff(first[order])) + 1
            for part in np.split(suffixes[order], cuts):
                placed[self.data[part[0]]].append(part)

    def same_prefix(self, order: np.ndarray) -> np.ndarray:
        """Whether each suffix shares its first ``depth`` bytes with the one before it."""
        words = np.ndarray((len(self.data),), np.uint64, self.padded, strides=(1,))
        same = np.ones(max(len(order) - 1, 0), bool)
        for k in [*range(0, self.depth - 8, 8), self.depth - 8]:
            key = words[order + k]
            same &= key[1:] == key[:-1]
        return np.concatenate([[False], same])[: len(order)]


def repeated_spans(parts: DataFrame, length: int = STRING_BYTES) -> DataFrame:
    """``n`` strings from byte ``at`` on that also start in a document with a smaller id."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "gram"):
            doc, version, at, n = (table.column(x).to_numpy() for x in ("doc", "version", "at", "n"))
            text = pa.concat_arrays(table.column("text").chunks)
            sizes = np.diff(np.frombuffer(text.buffers()[1], np.int32)[: len(text) + 1])
            known = sizes == 0
            if known.any():
                yield pa.RecordBatch.from_arrays([pa.array(x[known]) for x in (doc, version, at, n)], _names(_SPAN))
            doc, version, at, n, sizes = (x[~known] for x in (doc, version, at, n, sizes))
            if len(doc) < 2:
                continue
            data = np.frombuffer(text.buffers()[2], np.uint8)[: sizes.sum()]
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            wanted = np.zeros(len(data), bool)
            wanted[repeated_ranges(bounds[:-1], n)] = True
            suffixes = SuffixOrder(data, bounds, wanted, length)
            order = suffixes.sorted()
            owner = np.searchsorted(bounds, order, side="right") - 1
            heads = np.flatnonzero(~suffixes.same_prefix(order))
            first = np.repeat(np.minimum.reduceat(doc[owner], heads), np.diff(np.append(heads, len(order))))
            gone = np.sort(order[doc[owner] > first])
            if len(gone):
                owner = np.searchsorted(bounds, gone, side="right") - 1
                cut = np.flatnonzero(np.concatenate([[True], (gone[1:] != gone[:-1] + 1) | (owner[1:] != owner[:-1])]))
                row = owner[cut]
                length_of = np.diff(np.append(cut, len(gone))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (doc[row], version[row], at[row] + gone[cut] - bounds[row], length_of)], _names(_SPAN))

    return parts.repartition("gram").sortWithinPartitions("gram").mapInArrow(read, _SPAN)


def without_repeats(docs: DataFrame, folder: str, length: int = STRING_BYTES, gram: int = GRAM_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of every document."""
    rows = keyed(docs)
    places = stored(shared_runs(rows, length, gram), folder, "shared-runs")
    overfull = overfull_runs(places, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    runs = places.where("doc is not null").groupBy("doc").agg(F.collect_list("span").alias("spans"))
    parts = fragments(rows.select("doc", "version", "text").join(runs, "doc"), overfull, length, gram)
    spans = stored(repeated_spans(parts, length), folder, "repeated-spans").groupBy("doc", "version").agg(F.collect_list("at").alias("at"), F.collect_list("n").alias("n"))

    release_shuffles(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                part = batch.slice(chunk.first_row, chunk.size)
                at, n = part.column("at"), part.column("n")
                owner = np.repeat(np.arange(chunk.size), at.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                starts = chunk.offsets[owner] + at.flatten().to_numpy(zero_copy_only=False)
                change = np.zeros(len(chunk.data) + 1, np.int32)
                np.add.at(change, starts, 1)
                np.add.at(change, starts + n.flatten().to_numpy(zero_copy_only=False) + length - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                before = np.concatenate([[False], gone])[: len(gone)]
                before[chunk.offsets[:-1][np.diff(chunk.offsets) > 0]] = False
                count = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[chunk.offsets])
                removed = count(gone)
                kept = chunk.data[~gone].tobytes()
                bounds = np.concatenate([[0], np.cumsum(np.diff(chunk.offsets) - removed)]).astype(np.int32)
                columns = [part.column("doc_id"), pa.array(np.diff(chunk.offsets)), pa.array(removed), pa.array(count(gone & ~before))]
                yield pa.RecordBatch.from_arrays([*columns, pa.Array.from_buffers(pa.binary(), chunk.size, [None, pa.py_buffer(bounds), pa.py_buffer(kept)])], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.join(spans, ["doc", "version"], "left").select("doc_id", "text", "at", "n").mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of every document stand in earlier ones, and a digest of the bytes that stay."""
    cut = without_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"), shared_folder(spark))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
