"""Token ids of whole texts by byte-pair merging, and texts back from their ids.

A text is cut into words as the vocabulary's file says. Each short word is a contiguous row of
part ids beside the ranks of its adjacent pairs: find the least rank, delete the boundary there,
look up the ranks of the new part's neighbours, until no pair is in the vocabulary. Rows of many
words form a matrix, so every step serves all of them; each unfinished row loses one part a step.
A long word merges all pairs of the least rank at once, which gives the same parts.

Null texts are empty and have no ids. Strings of special tokens inside texts become those
tokens, as the ``tokenizers`` library has it by default. Repeated rows are separate rows, other
columns stay as they are, and an empty table gives an empty result.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from llm.texts import repeated_ranges

#: Words remembered in each worker, and texts handled at once.
REMEMBERED = 1_500_000
TEXTS = 500
#: Longer words, in bytes, do not fit the matrix.
SHORT = 64

_NONE = np.iinfo(np.int32).max

# Characters whose classes are the same in all versions of Unicode in use.
_SETTLED = [chr(c) for a, b in ((0, 0x250), (0x2010, 0x2028), (0x2030, 0x205F)) for c in range(a, b)]
_class = lambda kind: re.escape("".join(c for c in _SETTLED if unicodedata.category(c)[0] == kind))
_L, _N, _S = _class("L"), _class("N"), "\t-\r \x85\xa0"
_WORDS = re.compile(rf" ?[{_L}]+|'(?:[stmd]|re|ve|ll)| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+")
_UNSETTLED = re.compile(f"[^{re.escape(''.join(_SETTLED))}]")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else the next from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Numbers(dict):
    """Numbers words in the order of their first use; ``new`` are those since the list was last emptied."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number


class BytePairs:
    """A vocabulary of merges, read from a ``tokenizers`` file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters, ids = byte_letters(), spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = {i: bytes(letters[c] for c in token) for token, i in ids.items()} | {i: token.encode() for token, i in special.items()}
        self.tokens = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.of_byte = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.of_byte[byte] = ids[letter]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.kind = np.dtype("<u2" if len(self.tokens) <= 1 << 16 else "<u4")
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.special_ids = special
        self.split = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        self.forget()

    def forget(self) -> None:
        """Start anew: word i has the ids ``ids[starts[i]:starts[i] + sizes[i]]``."""
        self.numbers, self.ids = Numbers(), np.zeros(0, self.kind)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of parts; pairs with a gap (below 0) or outside the vocabulary have none."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (right >= 0) & (left >= 0), self.ranks[at], _NONE)

    def merge_rows(self, parts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge each row of part ids, filled up with -1; yields row numbers with their final parts."""
        rows, ranks = np.arange(len(parts)), self.pair_ranks(parts[:, :-1], parts[:, 1:])
        while len(rows):
            each = np.arange(len(rows))
            cut = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            least = ranks[each, cut] if ranks.shape[1] else np.full(len(rows), _NONE)
            done = least == _NONE
            if done.any():
                yield rows[done], parts[done]
                rows, parts, ranks, cut, least = (x[~done] for x in (rows, parts, ranks, cut, least))
                each = np.arange(len(rows))
            if not len(rows):
                return
            width = parts.shape[1]
            parts[each, cut] = self.merged[least]
            keep = np.ones(parts.shape, bool)
            keep[each, cut + 1] = False
            parts = parts[keep].reshape(len(rows), width - 1)
            keep = np.ones(ranks.shape, bool)
            keep[each, cut] = False
            ranks = ranks[keep].reshape(len(rows), width - 2)
            left, right = cut > 0, cut < width - 2
            ranks[each[left], cut[left] - 1] = self.pair_ranks(parts[each[left], cut[left] - 1], parts[each[left], cut[left]])
            ranks[each[right], cut[right]] = self.pair_ranks(parts[each[right], cut[right]], parts[each[right], cut[right] + 1])

    def merge_long(self, parts: np.ndarray) -> np.ndarray:
        """The final parts of one long word."""
        while len(parts) > 1:
            ranks = self.pair_ranks(parts[:-1], parts[1:])
            least = ranks.min()
            if least == _NONE:
                break
            at = np.flatnonzero(ranks == least)
            # In a run such as "aaa" pairs overlap: every second one of the run merges.
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            parts[at] = self.merged[least]
            parts = np.delete(parts, at + 1)
        return parts

    def learn(self, words: list[str]) -> None:
        """Find and remember the ids of new words."""
        codes = [w.encode() for w in words]
        lengths, found = np.fromiter(map(len, codes), np.int64, len(codes)), []
        # A cut text never has a special token's string as a word of its own.
        marks = [i for i, w in enumerate(words) if w in self.special_ids]
        found += [(np.array([i]), np.array([[self.special_ids[words[i]]]])) for i in marks]
        lengths[marks] = 0
        found += [(np.array([i]), self.merge_long(self.of_byte[np.frombuffer(codes[i], np.uint8)])[None]) for i in np.flatnonzero(lengths > SHORT).tolist()]
        low = 0
        for high in (4, 8, 12, 16, 24, 32, SHORT):
            some = np.flatnonzero((lengths > low) & (lengths <= high))
            low = high
            parts = np.full((len(some), high), -1, np.int64)
            parts[np.arange(high) < lengths[some, None]] = self.of_byte[np.frombuffer(b"".join([codes[i] for i in some.tolist()]), np.uint8)]
            found += [(some[rows], final) for rows, final in self.merge_rows(parts)]
        sizes = np.zeros(len(words), np.int64)
        for rows, final in found:
            sizes[rows] = (final >= 0).sum(1)
        starts = np.cumsum(sizes) - sizes
        ids = np.zeros(sizes.sum(), self.kind)
        for rows, final in found:
            ids[repeated_ranges(starts[rows], sizes[rows])] = final[final >= 0]
        self.starts, self.sizes = np.concatenate([self.starts, starts + len(self.ids)]), np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, ids])

    def words(self, text: str) -> list[str]:
        """The words of a text without special tokens; together they are the text."""
        if _UNSETTLED.search(text):
            return [text[a:b] for _, (a, b) in self.split(text)]
        return _WORDS.findall(text)

    def encode(self, texts: list[str], special: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and their bounds: text i has ``ids[bounds[i]:bounds[i + 1]]``.

        ``special``: strings of special tokens become those tokens.
        """
        if len(self.numbers) > REMEMBERED:
            self.forget()
        words, ends = [], [0]
        for text in texts:
            if special and self.special.search(text):
                marks = [*self.special.findall(text), ""]
                for part, mark in zip(self.special.split(text), marks):
                    words += self.words(part) + [mark] * bool(mark)
            else:
                words += self.words(text)
            ends.append(len(words))
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        self.learn(self.numbers.new)
        self.numbers.new.clear()
        sizes = self.sizes[numbers]
        return self.ids[repeated_ranges(self.starts[numbers], sizes)], np.concatenate([[0], np.cumsum(sizes)])[ends]


@functools.cache
def coder(tokenizer_file: str) -> BytePairs:
    """One coder for each vocabulary in every worker, so that later tasks find its words remembered."""
    return BytePairs(tokenizer_file)


def _with_column(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    names = [n for n in batch.schema.names if n != name]
    return pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), column], [*names, name])


def _map(docs: DataFrame, name: str, kind: T.DataType, read) -> DataFrame:
    fields = [f for f in docs.schema.fields if f.name != name]
    return docs.mapInArrow(read, T.StructType([*fields, T.StructField(name, kind)]))


def encoded(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """The rows with the ids of their whole texts in a column ``ids``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = coder(tokenizer_file)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                found, bounds = pairs.encode([t or "" for t in part.column(text).to_pylist()])
                yield _with_column(part, ids, pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found.astype(np.int32))))

    return _map(docs, ids, T.ArrayType(T.IntegerType()), read)


def decoded(rows: DataFrame, tokenizer_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """The rows with the text that their ids stand for; bytes that are no UTF-8 become U+FFFD, and null ids no text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = coder(tokenizer_file).tokens
        data, sizes = np.frombuffer(b"".join(tokens), np.uint8), np.array([len(t) for t in tokens])
        starts = np.cumsum(sizes) - sizes
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                column = part.column(ids)
                flat = column.flatten().to_numpy(zero_copy_only=False)
                spelled = data[repeated_ranges(starts[flat], sizes[flat])].tobytes()
                ends = np.concatenate([[0], np.cumsum(sizes[flat])])[np.cumsum([n or 0 for n in pa.compute.list_value_length(column).to_pylist()])].tolist()
                texts = [spelled[a:b].decode(errors="replace") for a, b in zip([0, *ends[:-1]], ends)]
                yield _with_column(part, text, pa.array(texts, pa.string(), mask=column.is_null().to_numpy(zero_copy_only=False)))

    return _map(rows, text, T.StringType(), read)


def document_round_trips(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document's token count, with checksums of its ids and of the text decoded from them."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    rows = decoded(encoded(docs, path).drop("text"), path)
    return rows.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
