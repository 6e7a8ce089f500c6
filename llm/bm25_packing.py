"""Training sequences of related documents, packed by lexical retrieval.

Every document is tokenized and cut into full windows; only what is left over needs company.
Leftovers with a common rare-hash token lie side by side in shards of bounded size. Each shard
has a BM25 inverted index: a seed document retrieves its best unused neighbours, which fill
its window; the last one is cut to fit and its rest stays available. Only the last window of
a task can have padding.

A null or empty text is just the end token. Token statistics cover all documents. Rows without
an id are packed like others; repeated rows are separate documents. An empty table gives an
empty result. Strings of special tokens inside texts are ordinary text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.byte_pairs import coder
from llm.components import shared_folder, stored

WINDOW_TOKENS = 2048
END_TOKEN = 1
SHARD_TOKENS = 1 << 19
#: Usual BM25 settings: saturation of a repeated term, and how far length counts.
K1, B = 1.2, 0.75

_PIECE = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def tokenized(docs: DataFrame, tokenizer_file: str, window: int = WINDOW_TOKENS, end: int = END_TOKEN) -> DataFrame:
    """Pieces of all documents: full windows with their sequence, leftovers without one.

    Each task adds a row with the number of documents that hold each token.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = coder(tokenizer_file)
        size = len(tokenizer.tokens)
        order = np.random.default_rng(3).permutation(size)
        held, totals, sequence = np.zeros(size, np.int64), np.zeros(2, np.int64), TaskContext.get().partitionId() << 33
        names = [x.split()[0] for x in _PIECE.split(", ")] + ["place", "seen"]
        kinds = [pa.int64()] * 6 + [pa.binary(), pa.int32(), pa.binary()]
        batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, rows = batch.slice(at, 500), []
                found, bounds = tokenizer.encode([t or "" for t in part.column("text").to_pylist()], special=False)
                for doc_id, a, b in zip(part.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                    ids = np.append(found[a:b], tokenizer.kind.type(end))
                    terms = np.unique(ids)
                    held[terms] += 1
                    totals += 1, len(ids)
                    for start in range(0, len(ids), window):
                        piece = ids[start : start + window]
                        if len(piece) == window:
                            rows.append((doc_id, start, window, len(ids), sequence, 0, piece.astype("<u4").tobytes(), None, None))
                            sequence += 2
                        else:
                            rows.append((doc_id, start, len(piece), len(ids), None, None, piece.tobytes(), int(order[terms].min()), None))
                yield batch_of(rows)
        yield batch_of([(None,) * 8 + (np.concatenate([totals, held]).tobytes(),)])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, f"{_PIECE}, place int, seen binary")


class Shard:
    """The inverted index of some pieces and the greedy filling of windows from it."""

    def __init__(self, pieces: list[tuple], rarity: np.ndarray, mean_length: float):
        """``pieces``: document, start, token count of the document, ids."""
        self.pieces = pieces
        lengths = np.array([len(p[3]) for p in pieces])
        owner = np.repeat(np.arange(len(pieces)), lengths)
        keys, times = np.unique(owner * len(rarity) + np.concatenate([p[3] for p in pieces]), return_counts=True)
        owner, term = np.divmod(keys, len(rarity))
        self.first = np.searchsorted(owner, np.arange(len(pieces) + 1))
        terms, self.term = np.unique(term, return_inverse=True)
        weight = rarity[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[owner] / mean_length))
        order = np.argsort(self.term, kind="stable")
        self.owner, self.weight = owner[order], weight[order]
        self.postings = np.searchsorted(self.term[order], np.arange(len(terms) + 1))

    def scores(self, seed: int) -> np.ndarray:
        """BM25 of every piece for the terms of the seed."""
        terms = self.term[self.first[seed] : self.first[seed + 1]]
        sizes = self.postings[terms + 1] - self.postings[terms]
        at = np.repeat(self.postings[terms] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.bincount(self.owner[at], self.weight[at], len(self.pieces))

    def windows(self, window: int) -> Iterator[list[tuple]]:
        """Filled windows as lists of pieces; the last may be short."""
        done, unused = np.zeros(len(self.pieces), np.int64), np.ones(len(self.pieces), bool)
        for seed in range(len(self.pieces)):
            while unused[seed]:
                filled, room, scores, at = [], window, None, seed
                while True:
                    doc, start, tokens, ids = self.pieces[at]
                    part = ids[done[at] : done[at] + room]
                    filled.append((doc, start + int(done[at]), tokens, part))
                    done[at] += len(part)
                    room -= len(part)
                    unused[at] = done[at] < len(ids)
                    if not room or not unused.any():
                        break
                    scores = self.scores(seed) if scores is None else scores
                    at = int(np.where(unused, scores, -1).argmax())
                yield filled


def token_statistics(pieces: DataFrame) -> np.ndarray:
    """Number of documents, their tokens, and how many documents hold each token of the vocabulary."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = sum((np.frombuffer(x, np.int64) for x in batch.column("seen").to_pylist()), total)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["seen"])

    rows = pieces.where("seen is not null").select("seen").repartition(32).mapInArrow(add, "seen binary")
    return sum((np.frombuffer(r.seen, np.int64) for r in rows.toLocalIterator()), np.zeros(1, np.int64))


def packed(docs: DataFrame, folder: str, tokenizer_file: str, window: int = WINDOW_TOKENS, end: int = END_TOKEN) -> DataFrame:
    """Pieces with their sequence and place in it; ``ids`` are little-endian unsigned 32-bit numbers."""
    pieces = stored(tokenized(docs, tokenizer_file, window, end), folder, "pieces")
    total = token_statistics(pieces)
    n_docs, mean_length, held = max(total[0], 1), max(total[1:2].sum(), 1) / max(total[0], 1), total[2:]
    rarity = np.log1p((n_docs - held + 0.5) / (held + 0.5))
    kind = np.dtype("<u2" if len(held) <= 1 << 16 else "<u4")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, waiting, tokens = (TaskContext.get().partitionId() << 33) + 1, [], 0
        names, kinds = [x.split()[0] for x in _PIECE.split(", ")], [pa.int64()] * 6 + [pa.binary()]

        def pack(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal sequence, waiting, tokens
            rows, short = [], []
            for filled in Shard(waiting, rarity, mean_length).windows(window) if waiting else ():
                if not last and sum(len(p[3]) for p in filled) < window:
                    short = filled  # goes on in the next shard
                    continue
                offset = 0
                for doc, start, doc_tokens, ids in filled:
                    rows.append((doc, start, len(ids), doc_tokens, sequence, offset, ids.astype("<u4").tobytes()))
                    offset += len(ids)
                sequence += 2
            waiting, tokens = short, sum(len(p[3]) for p in short)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for doc, start, doc_tokens, ids in zip(*(batch.column(x).to_pylist() for x in ("doc_id", "start", "doc_tokens", "ids"))):
                waiting.append((doc, start, doc_tokens, np.frombuffer(ids, kind)))
                tokens += len(waiting[-1][3])
                if tokens >= SHARD_TOKENS:
                    yield from pack(last=False)
        yield from pack(last=True)

    order = ("place", "doc_id", "start")
    left = pieces.where("sequence_id is null and ids is not null").select("doc_id", "start", "doc_tokens", "ids", "place")
    columns = [x.split()[0] for x in _PIECE.split(", ")]
    return pieces.where("sequence_id is not null").select(columns).unionByName(left.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(fill, _PIECE))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens, with a checksum of each piece's ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return checksums(packed(docs, shared_folder(spark), tokenizer_file or default_tokenizer()))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def checksums(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
