"""Removal of word spans that stand earlier in the corpus, by a compacted De Bruijn graph.

Every window of twenty words is an edge of the graph. Windows are dealt by the least-hashed
short run of words inside them, which equal windows share, so all copies of an edge meet.
Windows whose run is too common for one task are dealt one by one, by all of their words.
Edges that occur once are dropped. Neighbouring edges with the same occurrences form pieces,
and joins chain pieces that always follow each other into nonbranching paths. Edges are short
hashes, so each occurrence of a path is verified by the words at its source coordinates; those
with the words of an earlier occurrence are removed.

A null text has no words. Rows without an id come last in the order. Rows that repeat in full
count as one document and get equal results. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm.components import shared_folder, stored
from llm.texts import NOT_WHITE, chunks, keyed, least_places, mix, repeated_ranges, span_hashes, whole_groups, window_hashes

WINDOW_WORDS = 20
GRAM_WORDS = 4
EDGE_BYTES = 5

_RUN = "gram long, doc long, version int, at int, n int, edges binary"
_PIECE = "gram long, edge long, doc long, version int, at int, n int"
_SPAN = "path long, doc long, version int, at int, n int, words long"


def _pack(values: np.ndarray) -> np.ndarray:
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :EDGE_BYTES]


def _unpack(data: np.ndarray) -> np.ndarray:
    whole = np.zeros((len(data) // EDGE_BYTES, 8), np.uint8)
    whole[:, :EDGE_BYTES] = data.reshape(-1, EDGE_BYTES)
    return whole.view("<u8").ravel()


NO_RUNS = np.zeros(0, np.uint64)


def overfull_runs(docs: DataFrame, tasks: int, window: int = WINDOW_WORDS, gram: int = GRAM_WORDS) -> np.ndarray:
    """Runs of words with more different edge runs than each of the tasks gets on average: fewer than ``2 * tasks``.

    A batch leaves out what holds under a quarter of that share in it. So a run that has the
    whole share keeps three quarters of its count, and half of the share is asked for.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_runs_of(c, batch, window, gram) for c in chunks(batch.column("text"))]
            parts = [p for p in parts if len(p[0])]
            if parts:
                grams, content = (np.concatenate([p[i] for p in parts]) for i in (0, 5))
                _, different = np.unique(content, return_index=True)
                found, times = np.unique(grams[different], return_counts=True)
                common = times * 4 * tasks > len(different)
                yield pa.RecordBatch.from_arrays([pa.array([None, *found[common].view(np.int64)], pa.int64()), pa.array([len(different), *times[common]], pa.int64())], ["gram", "times"])

    counts = docs.select("doc", "version", "text").mapInArrow(read, "gram long, times long").groupBy("gram").agg(F.sum("times").alias("times"))
    # The row without a run holds the sum of all; at most ``2 * tasks`` others can have the share.
    most = counts.orderBy(F.desc("times")).limit(2 * tasks + 1).collect()
    whole = sum(r.times for r in most if r.gram is None)
    return np.array([r.gram for r in most if r.gram is not None and r.times * 2 * tasks > whole], np.int64).view(np.uint64)


def edge_runs(docs: DataFrame, window: int = WINDOW_WORDS, gram: int = GRAM_WORDS, overfull: np.ndarray = NO_RUNS) -> DataFrame:
    """Consecutive edges that share their least run of words, with that run's hash as ``gram``.

    Each edge of an ``overfull`` run stands alone, with its own hash as ``gram``.
    Of equal runs in a batch only the first goes on; the others are known to stand later and
    have no edges, only their place, under a gram of their own.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_runs_of(c, batch, window, gram, overfull) for c in chunks(batch.column("text"))]
            parts = [p for p in parts if len(p[0])]
            if not parts:
                continue
            grams, doc, version, at, n, content = (np.concatenate([p[i] for p in parts]) for i in range(6))
            edges = np.concatenate([p[6] for p in parts])
            order = np.lexsort((at, version, doc, content))
            equal = content[order[1:]] == content[order[:-1]]
            later = np.zeros(len(order), bool)
            later[order[1:]] = equal
            same_place = np.zeros(len(order), bool)
            same_place[order[1:]] = equal & (doc[order[1:]] == doc[order[:-1]]) & (version[order[1:]] == version[order[:-1]]) & (at[order[1:]] == at[order[:-1]])
            # A row that repeats in full has the same place as the row before: it follows that row's fate.
            head = np.flatnonzero(~same_place[order])
            fate = later[order[head]]
            later[order] = np.repeat(fate, np.diff(np.append(head, len(order))))
            keep = ~same_place
            sizes = np.where(later, 0, n)[keep]
            packed = _pack(edges[repeated_ranges((np.cumsum(n) - n)[keep], sizes)]).tobytes()
            bounds = np.concatenate([[0], np.cumsum(sizes * EDGE_BYTES)]).astype(np.int32)
            grams = np.where(later, mix(content + at.astype(np.uint64) + mix(doc.astype(np.uint64))), grams)[keep]
            binary = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(packed)])
            columns = [pa.array(grams.view(np.int64)), pa.array(doc[keep]), pa.array(version[keep]), pa.array(at[keep].astype(np.int32)), pa.array(n[keep].astype(np.int32)), binary]
            yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in _RUN.split(", ")])

    return docs.select("doc", "version", "text").mapInArrow(read, _RUN)


def _runs_of(chunk, batch: pa.RecordBatch, window: int, gram: int, overfull: np.ndarray = NO_RUNS) -> tuple[np.ndarray, ...]:
    """Gram, document, version, first word, edge count and content hash of each run, and all edges."""
    chunk.find_words(NOT_WHITE)
    words = chunk.word_hashes()
    grams, edges = window_hashes(words, gram), window_hashes(words, window)
    anchor = least_places(grams, window - gram + 1)
    at = np.arange(len(edges))
    text = chunk.owners(chunk.first)[: len(at)]
    inside = at + window <= chunk.first[text + 1]
    at, text, anchor, edges = at[inside], text[inside], anchor[inside], edges[inside]
    if not len(at):
        return (at,) * 7
    alone = np.isin(grams[anchor], overfull)
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | alone[1:]]))
    content = mix(np.add.reduceat(edges, first) ^ mix(edges[first]))
    rows = text[first] + chunk.first_row
    doc, version = (batch.column(x).to_numpy(zero_copy_only=False)[rows] for x in ("doc", "version"))
    return np.where(alone[first], edges[first], grams[anchor[first]]), doc, version, at[first] - chunk.first[text[first]], np.diff(np.append(first, len(at))), content, edges


def repeated_pieces(runs: DataFrame) -> DataFrame:
    """Runs of edges that occur more than once, cut where the set of their occurrences changes.

    ``gram`` and ``edge`` name the piece; both are null where a run is known to stand later.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "gram"):
            # Rows that repeat in full, but came in different batches, give the same runs at the same places.
            places = [table.column(x).to_numpy() for x in ("gram", "doc", "version", "at")]
            again = np.all([x[1:] == x[:-1] for x in places], axis=0)
            if again.any():
                table = table.filter(pa.array(np.concatenate([[True], ~again])))
            gram, doc, version, at, n = (table.column(x).to_numpy() for x in ("gram", "doc", "version", "at", "n"))
            data = table.column("edges").combine_chunks()
            data = data if isinstance(data, pa.Array) else data.chunk(0)
            offsets = np.frombuffer(data.buffers()[1], np.int32)[data.offset : data.offset + len(data) + 1]
            edges = _unpack(np.frombuffer(data.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]])
            known = np.diff(offsets) == 0
            if known.any():
                nothing = pa.nulls(int(known.sum()), pa.int64())
                yield _piece_batch(nothing, nothing, doc[known], version[known], at[known], n[known])
            rows = np.repeat(np.arange(len(gram)), np.diff(offsets) // EDGE_BYTES)
            if not len(rows):
                continue
            group = np.cumsum(np.concatenate([[0], gram[1:] != gram[:-1]]))[rows]
            keys = group.astype(np.uint64) << np.uint64(8 * EDGE_BYTES) | edges
            order = np.argsort(keys, kind="stable")
            heads = np.flatnonzero(np.concatenate([[True], keys[order[1:]] != keys[order[:-1]]]))
            place = mix(mix(doc.astype(np.uint64) + mix(version.astype(np.uint64))) + at.astype(np.uint64))
            sizes = np.diff(np.append(heads, len(order)))
            times, holders = np.empty(len(order), np.int64), np.empty(len(order), np.uint64)
            times[order] = np.repeat(sizes, sizes)
            # Runs have different places, but edges of one run stand at different places of it.
            holders[order] = np.repeat(np.add.reduceat(place[rows][order], heads), sizes)
            cut = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (holders[1:] != holders[:-1])]))
            length = np.diff(np.append(cut, len(rows)))
            cut, length = cut[times[cut] > 1], length[times[cut] > 1]
            if len(cut):
                row = rows[cut]
                within = cut - np.searchsorted(rows, row)
                yield _piece_batch(pa.array(gram[row]), pa.array(edges[cut].view(np.int64)), doc[row], version[row], at[row] + within, length)

    return runs.repartition("gram").sortWithinPartitions("gram", "doc", "version", "at").mapInArrow(read, _PIECE)


def _piece_batch(gram: pa.Array, edge: pa.Array, doc: np.ndarray, version: np.ndarray, at: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    columns = [gram, edge, pa.array(doc), pa.array(version), pa.array(at.astype(np.int32)), pa.array(n.astype(np.int32))]
    return pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in _PIECE.split(", ")])


def paths(pieces: DataFrame) -> DataFrame:
    """Every occurrence of a nonbranching path: ``path``, ``doc``, ``version``, ``at``, ``n`` edges."""
    order = Window.partitionBy("doc", "version").orderBy("at")
    placed = pieces.select(F.struct("gram", "edge").alias("piece"), "doc", "version", "at", "n").withColumns({
        "next": F.when(F.lead("at").over(order) == F.col("at") + F.col("n"), F.lead("piece").over(order)),
        "last": F.when(F.lag(F.col("at") + F.col("n")).over(order) == F.col("at"), F.lag("piece").over(order)),
    })

    def only(column: str) -> Column:
        """The neighbour, if every occurrence has it."""
        return F.when((F.count(column) == F.count("*")) & (F.min(column) == F.max(column)), F.min(column)).alias(column)

    neighbours = placed.groupBy("piece").agg(only("next"), only("last"))
    before, after = neighbours.where("next is not null").alias("x"), neighbours.where("last is not null").alias("y")
    chained = before.join(after, (F.col("x.next") == F.col("y.piece")) & (F.col("y.last") == F.col("x.piece"))).select("y.piece", F.lit(0).alias("head"))
    numbered = placed.join(chained, "piece", "left").withColumn("path", F.sum(F.coalesce("head", F.lit(1))).over(order))
    occurrences = numbered.groupBy("doc", "version", "path").agg(F.min_by("piece", "at").alias("first"), F.min("at").alias("at"), F.sum("n").cast("int").alias("n"))
    return occurrences.select(F.xxhash64("first").alias("path"), "doc", "version", "at", "n")


def with_words(docs: DataFrame, spans: DataFrame, window: int) -> DataFrame:
    """The spans with ``words``, a hash of all words that stand at their place in the documents."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                chunk.find_words(NOT_WHITE)
                part = batch.slice(chunk.first_row, chunk.size)
                owner = np.repeat(np.arange(chunk.size), part.column("at").value_lengths().to_numpy(zero_copy_only=False))
                path, at, n = (part.column(x).flatten() for x in ("path", "at", "n"))
                starts = chunk.first[owner] + at.to_numpy(zero_copy_only=False)
                # Mixed words give a hash that does not depend on that of the edges.
                words = span_hashes(mix(chunk.word_hashes()), starts, starts + n.to_numpy(zero_copy_only=False) + window - 1)
                doc, version = (part.column(x).take(pa.array(owner)) for x in ("doc", "version"))
                yield pa.RecordBatch.from_arrays([path, doc, version, at, n, pa.array(words.view(np.int64))], [x.split()[0] for x in _SPAN.split(", ")])

    of_text = spans.groupBy("doc", "version").agg(F.collect_list(F.struct("path", "at", "n")).alias("span"))
    placed = docs.join(of_text, ["doc", "version"]).select("doc", "version", "text", "span.path", "span.at", "span.n")
    return placed.mapInArrow(read, _SPAN).distinct()


def later_spans(docs: DataFrame, folder: str, window: int = WINDOW_WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """``doc``, ``version``, ``at``, ``n``: runs of ``n`` windows from word ``at`` that all stand earlier too."""
    overfull = overfull_runs(docs, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), window, gram)
    pieces = stored(repeated_pieces(edge_runs(docs, window, gram, overfull)), folder, "pieces")
    # Stored first, so that the shuffles of the paths are gone when the texts are shuffled.
    occurrences = stored(paths(pieces.where("gram is not null")), folder, "paths")
    spans = stored(with_words(docs, occurrences, window), folder, "spans")
    # Where different words got equal edges, some windows of a path can still be equal: each is compared by itself.
    mixed = spans.groupBy("path").agg(F.min("words").alias("low"), F.max("words").alias("high")).where("low <> high").select("path")
    if not mixed.isEmpty():
        windows = spans.join(mixed, "path", "left_semi").select("path", "doc", "version", F.explode(F.expr("sequence(at, at + n - 1)")).alias("at"), F.lit(1).alias("n"))
        spans = stored(spans.join(mixed, "path", "left_anti").union(with_words(docs, windows, window)), folder, "compared-spans")
    source = F.struct("doc", "version", "at")
    firsts = spans.groupBy("path", "words").agg(F.min(source).alias("source"))
    later = spans.join(firsts, ["path", "words"]).where(source > F.col("source"))
    return pieces.where("gram is null").select("doc", "version", "at", "n").union(later.select("doc", "version", "at", "n"))


def without_repeats(docs: DataFrame, folder: str, window: int = WINDOW_WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` words, joined by a space, of every document."""
    rows = keyed(docs)
    spans = later_spans(rows, folder, window, gram).groupBy("doc", "version").agg(F.collect_list("at").alias("at"), F.collect_list("n").alias("n"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                chunk.find_words(NOT_WHITE)
                part = batch.slice(chunk.first_row, chunk.size)
                at, n = part.column("at"), part.column("n")
                owner = np.repeat(np.arange(chunk.size), at.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                starts = chunk.first[owner] + at.flatten().to_numpy(zero_copy_only=False)
                change = np.zeros(len(chunk.starts) + 1, np.int64)
                np.add.at(change, starts, 1)
                np.add.at(change, starts + n.flatten().to_numpy(zero_copy_only=False) + window - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[chunk.first])
                text, kept = chunk.data.tobytes(), []
                for i in range(chunk.size):
                    if removed[i]:
                        left = np.flatnonzero(~gone[chunk.first[i] : chunk.first[i + 1]]) + chunk.first[i]
                        kept.append(b" ".join([text[a:b] for a, b in zip(chunk.starts[left].tolist(), chunk.ends[left].tolist())]))
                    else:
                        kept.append(b" ".join(text[chunk.offsets[i] : chunk.offsets[i + 1]].split()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(chunk.first)), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.join(spans, ["doc", "version"], "left").select("doc_id", "text", "at", "n").mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand earlier, and a digest of the words that stay."""
    cut = without_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"), shared_folder(spark))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
