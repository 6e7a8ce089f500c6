"""Document quality from line labels: a linear-chain conditional random field marks each
line as content or boilerplate, and the share of words in content lines decides retention.

Nulls and texts without words have no lines and fail the base rule. Repeated rows get equal
results. Lines without a word carry no label. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.texts import NOT_WHITE, Chunk, chunks, span_hashes, window_hashes

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_CONTENT_SHARE = 0.5
#: The labeller is fitted on at most so many labelled documents of each quality.
SAMPLE_DOCS = 600

SYMBOLS = b"#*$%&|<>"
FEATURES = ("bias", "log words", "word length", "symbols", "pipes", "capitals", "digits", "exclamations", "repeated", "full stop")

SCHEMA = """doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long,
n_repeat_words long, content_words long, base_failed boolean, kept boolean"""


def _counts(data: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Running count of the bytes that ``members`` marks."""
    out = np.zeros(len(data) + 1, np.int64)
    np.cumsum(members[data], out=out[1:])
    return out


def _members(of: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(of)] = True
    return table


_CHARACTER_STARTS = (np.arange(256) & 0xC0) != 0x80
_CLASSES = {"symbols": _members(SYMBOLS), "pipes": _members(b"|"), "capitals": _members(bytes(range(65, 91))), "digits": _members(b"0123456789"), "exclamations": _members(b"!")}


def _earlier_equal(keys: np.ndarray) -> np.ndarray:
    """Whether an equal key stands earlier in the array."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys), bool)
    same[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return same


class Lines:
    """The lines with a word of a chunk's texts, their features, and counts for each text."""

    def __init__(self, chunk: Chunk):
        chunk.find_words(NOT_WHITE)
        data, first = chunk.data, chunk.first
        breaks = np.flatnonzero(data == 10)
        starts = np.sort(np.concatenate([chunk.offsets[:-1], breaks + 1]), kind="stable")
        ends = np.sort(np.concatenate([breaks, chunk.offsets[1:]]), kind="stable")
        from_word, to_word = np.searchsorted(chunk.starts, starts), np.searchsorted(chunk.starts, ends)
        full = to_word > from_word
        starts, ends, from_word, to_word = starts[full], ends[full], from_word[full], to_word[full]
        self.words = to_word - from_word
        text = chunk.text_of(from_word, first)
        self.first = np.searchsorted(text, np.arange(chunk.size + 1))
        values = chunk.byte_values()
        repeated = _earlier_equal(span_hashes(values, starts, ends) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        letters = _counts(data, NOT_WHITE & _CHARACTER_STARTS)
        totals = {k: _counts(data, v) for k, v in _CLASSES.items()}
        share = {k: (v[ends] - v[starts]) / self.words for k, v in totals.items()}
        characters = letters[ends] - letters[starts]
        last = data[chunk.ends[to_word - 1] - 1] if len(starts) else data[:0]
        self.features = np.column_stack([
            np.ones(len(starts)), np.log1p(self.words), np.minimum(characters / self.words, 30) / 10,
            np.minimum(share["symbols"], 3), np.minimum(share["pipes"], 1), share["capitals"] / np.maximum(characters / self.words, 1),
            np.minimum(share["digits"], 5) / 5, np.minimum(share["exclamations"], 2), repeated, last == ord("."),
        ]).astype(np.float32)
        self.n_words = np.diff(first)
        self.word_chars = np.diff(letters[chunk.offsets])
        self.n_symbols = np.diff(totals["symbols"][chunk.offsets])
        self.n_dup_lines = self.per_text(repeated)
        self.n_repeat_words = self._repeat_words(chunk)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(values) + 1, np.int64)
        np.cumsum(values, out=sums[1:])
        return np.diff(sums[self.first])

    @staticmethod
    def _repeat_words(chunk: Chunk, length: int = 3) -> np.ndarray:
        """Words of each text inside a window of three that its text holds twice or more."""
        windows = window_hashes(chunk.word_hashes(), length)
        at = np.arange(len(windows))
        text = chunk.owners(chunk.first)[: len(at)]
        inside = at + length <= chunk.first[text + 1]
        at, keys = at[inside], (windows + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))[inside]
        order = np.argsort(keys)
        equal = keys[order[1:]] == keys[order[:-1]]
        twice = np.zeros(len(keys), bool)
        twice[order[1:][equal]] = twice[order[:-1][equal]] = True
        covered = np.zeros(len(chunk.starts) + length, bool)
        for i in range(length):
            covered[at[twice] + i] = True
        sums = np.concatenate([[0], np.cumsum(covered)])
        return np.diff(sums[chunk.first])


def _steps(lengths: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Sequences from long to short, and how many reach each step."""
    order = np.argsort(-lengths, kind="stable")
    longest = int(lengths.max(initial=0))
    return order, [int(x) for x in np.searchsorted(-lengths[order], -np.arange(1, longest + 1), side="right")]


class LineLabeller:
    """A conditional random field of two labels, 0 boilerplate and 1 content."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves = weights, moves

    @classmethod
    def fit(cls, features: np.ndarray, first: np.ndarray, labels: np.ndarray, rounds: int = 120) -> LineLabeller:
        """Maximise the likelihood of the labels of the sequences ``first[i]:first[i + 1]`` by gradient steps."""
        model = cls(np.zeros((features.shape[1], 2)), np.zeros((2, 2)))
        order, active = _steps(np.diff(first))
        heads = first[:-1][order]
        seen = np.zeros((2, 2))
        inner = np.ones(len(labels), bool)
        inner[first[:-1][np.diff(first) > 0]] = False
        later = np.flatnonzero(inner)
        np.add.at(seen, (labels[later - 1], labels[later]), 1)
        target = features.T @ np.eye(2)[labels]
        mean, square = [np.zeros_like(model.weights), np.zeros_like(model.moves)], [np.zeros_like(model.weights), np.zeros_like(model.moves)]
        for step in range(1, rounds + 1):
            scores = features @ model.weights
            ahead, behind, pairs = np.zeros_like(scores), np.zeros_like(scores), np.zeros((2, 2))
            for t, n in enumerate(active):
                at = heads[:n] + t
                ahead[at] = scores[at] + (np.logaddexp.reduce(ahead[at - 1][:, :, None] + model.moves, axis=1) if t else 0)
            for t in range(len(active) - 2, -1, -1):
                at = heads[: active[t + 1]] + t
                behind[at] = np.logaddexp.reduce(model.moves + (scores + behind)[at + 1][:, None, :], axis=2)
            both = ahead + behind
            total = np.logaddexp.reduce(both, axis=1)
            if len(later):
                joint = ahead[later - 1][:, :, None] + model.moves + (scores + behind)[later][:, None, :] - total[later][:, None, None]
                pairs = np.exp(joint).sum(axis=0)
            slopes = (target - features.T @ np.exp(both - total[:, None]) - 0.5 * model.weights, seen - pairs - 0.5 * model.moves)
            for i, (values, slope) in enumerate(zip((model.weights, model.moves), slopes)):
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                square[i] = 0.99 * square[i] + 0.01 * slope**2
                values += 0.15 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-9)
        return model

    def decode(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The likeliest labels of each sequence (Viterbi), all sequences side by side."""
        scores = features @ self.weights
        order, active = _steps(np.diff(first))
        heads = first[:-1][order]
        best, came = scores.copy(), np.zeros(scores.shape, np.int8)
        for t, n in enumerate(active[1:], 1):
            at = heads[:n] + t
            ways = best[at - 1][:, :, None] + self.moves
            came[at] = ways.argmax(axis=1)
            best[at] = scores[at] + ways.max(axis=1)
        labels = best.argmax(axis=1)
        for t in range(len(active) - 1, 0, -1):
            at = heads[: active[t]] + t
            labels[at - 1] = came[at, labels[at]]
        return labels


def labelled_lines(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Line features of at most ``sample_docs`` documents of each quality, picked by a hash of the id."""
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    picked = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs) for q in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(picked[0].unionAll(picked[1])), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                lines = Lines(chunk)
                rows = batch.slice(chunk.first_row, chunk.size)
                parts = [lines.features[a:b].tobytes() for a, b in zip(lines.first[:-1], lines.first[1:])]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("quality"), pa.array(parts, pa.binary())], ["doc_id", "quality", "features"])

    return sample.mapInArrow(features, "doc_id long, quality int, features binary")


def fit_labeller(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LineLabeller | None:
    """Fit the labeller from document labels; None unless both qualities occur.

    Lines take their document's label first. A poor document may hold good lines, so its
    lines are labelled anew by the first model and the model is fitted again.
    """
    rows = sorted((r for r in labelled_lines(docs, labels, sample_docs).collect() if r.features), key=lambda r: (r.doc_id, r.features))
    if len({r.quality for r in rows}) < 2:
        return None
    sequences = [np.frombuffer(r.features, np.float32).reshape(-1, len(FEATURES)) for r in rows]
    features = np.concatenate(sequences).astype(float)
    first = np.concatenate([[0], np.cumsum([len(x) for x in sequences])])
    good = np.repeat([r.quality for r in rows], np.diff(first))
    model = LineLabeller.fit(features, first, good)
    return LineLabeller.fit(features, first, np.where(good == 1, 1, model.decode(features, first)))


def judge(chunk: Chunk, labeller: LineLabeller | None, min_words: int = MIN_WORDS, max_repeat_percent: int = MAX_REPEAT_PERCENT, min_content_share: float = MIN_CONTENT_SHARE) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Counts of each text, whether it fails the base rule, and whether it is kept.

    Without a labeller every line counts as content.
    """
    lines = Lines(chunk)
    content = labeller.decode(lines.features, lines.first) if labeller else np.ones(len(lines.words), int)
    content_words = lines.per_text(lines.words * content)
    failed = (lines.n_words < min_words) | (100 * lines.n_repeat_words > max_repeat_percent * lines.n_words)
    kept = ~failed & (content_words >= min_content_share * lines.n_words)
    return [lines.n_words, lines.word_chars, lines.n_symbols, lines.n_dup_lines, lines.n_repeat_words, content_words], failed, kept


def score_documents(docs: DataFrame, labeller: LineLabeller | None, **limits: float) -> DataFrame:
    """Counts and verdict for every document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in SCHEMA.split(",")]
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                counts, failed, kept = judge(chunk, labeller, **limits)
                ids = batch.column("doc_id").slice(chunk.first_row, chunk.size)
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(x, pa.int64()) for x in counts), pa.array(failed), pa.array(kept)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, SCHEMA)


def keep_good_documents(docs: DataFrame, labels: DataFrame, **limits: float) -> DataFrame:
    """The rows of the documents that are kept, with all their columns."""
    labeller = fit_labeller(docs, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [judge(chunk, labeller, **limits)[2] for chunk in chunks(batch.column("text"))]
            yield batch.filter(pa.array(np.concatenate(kept))) if kept else batch

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and the retention verdict of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return score_documents(docs, fit_labeller(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))
