"""Benchmark decontamination by winnowing.

Texts are lower-cased (A-Z) and cut into words. Of every ten consecutive words the run of
four words with the least hash is selected, so any ten words that a document shares with a
benchmark item give both the same fingerprint at the same place. Documents and items join
on fingerprints, and each match is extended word by word; it counts if ten words agree. An
item of fewer words is matched whole.

Null texts and texts without words never match. Items without an id are not reported.
Repeated rows get equal results; an empty benchmark leaves all documents clean.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.components import shared_folder, stored
from llm.texts import LOWER, Chunk, chunks, id_order, least_places, text_version, window_hashes

WINDOW_WORDS = 10
GRAM_WORDS = 4
#: Up to so many benchmark fingerprints are sent to the tasks that read documents, which then
#: return only matches. A larger benchmark joins with all fingerprints of the documents.
MAX_SENT_KEYS = 2_000_000

#: Digits, letters and all bytes beyond ASCII.
LETTERS = np.zeros(256, bool)
LETTERS[48:58] = LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True

def winnowed(chunk: Chunk, hashes: np.ndarray, window: int, gram: int) -> np.ndarray:
    """First words of the selected grams of a chunk's texts, in order."""
    least = least_places(window_hashes(hashes, gram), window - gram + 1)
    text = chunk.owners(chunk.first)[: len(least)]
    return np.unique(least[np.arange(window, len(least) + window) <= chunk.first[text + 1]])


class Fingerprints:
    """Keys of a chunk's texts with their first word ``at``, their ``length`` and ``text``."""

    def __init__(self, chunk: Chunk, window: int, gram: int, short: list[int] | None):
        """``short``: lengths of whole short items to look for; None if the texts are items themselves."""
        chunk.data = LOWER[chunk.data]
        chunk.find_words(LETTERS)
        self.chunk, self.window, self.gram = chunk, window, gram
        hashes, counts = chunk.word_hashes(), np.diff(chunk.first)
        at = winnowed(chunk, hashes, window, gram)
        found = [(window_hashes(hashes, gram)[at], at, np.full(len(at), gram))]
        for n in range(1, window) if short is None else short:
            keys = window_hashes(hashes, n)
            if short is None:
                at = chunk.first[:-1][counts == n]
            else:
                at = np.arange(len(keys))
                at = at[at + n <= chunk.first[chunk.text_of(at, chunk.first) + 1]]
            found.append((keys[at] ^ np.uint64(n << 56), at, np.full(len(at), -n)))
        self.keys, self.at, self.length = (np.concatenate(x) for x in zip(*found))
        self.text = chunk.text_of(self.at, chunk.first)

    def select(self, mask: np.ndarray) -> None:
        self.keys, self.at, self.length, self.text = self.keys[mask], self.at[mask], self.length[mask], self.text[mask]

    def columns(self) -> list[pa.Array]:
        """Key, place in the text, words before the gram in its surroundings, and those surroundings.

        The surroundings hold every window that contains the gram; of a short item, just itself.
        """
        first = self.chunk.first
        reach = self.window - self.gram
        low = np.where(self.length > 0, np.maximum(self.at - reach, first[self.text]), self.at)
        high = np.where(self.length > 0, np.minimum(self.at + self.window, first[self.text + 1]), self.at - self.length)
        words = self.chunk.data.tobytes()
        starts, ends = self.chunk.starts, self.chunk.ends
        around = [b" ".join([words[s:e] for s, e in zip(starts[a:b].tolist(), ends[a:b].tolist())]) for a, b in zip(low.tolist(), high.tolist())]
        return [pa.array(self.keys.view(np.int64)), pa.array(self.at - first[self.text]), pa.array(self.at - low), pa.array(around, pa.binary())]


def item_fingerprints(items: DataFrame, window: int = WINDOW_WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """``key``, ``item_id``, ``need``, ``item_before``, ``item_around``: the selected grams of the items.

    ``need``: how many words must agree; below the window length for a whole short item.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                found = Fingerprints(chunk, window, gram, None)
                key, _, before, around = found.columns()
                ids = batch.column("item_id").take(pa.array(found.text + chunk.first_row))
                need = pa.array(np.where(found.length > 0, window, -found.length), pa.int32())
                yield pa.RecordBatch.from_arrays([key, ids, need, before, around], ["key", "item_id", "need", "item_before", "item_around"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.where("item_id is not null").select("item_id", "text").mapInArrow(read, f"key long, item_id {kind}, need int, item_before long, item_around binary")


def document_fingerprints(docs: DataFrame, short: list[int], sent: np.ndarray | None, window: int = WINDOW_WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """A row for each document: its word count and its fingerprints, only those in ``sent`` if given."""
    names = ("key", "at", "before", "around")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                found = Fingerprints(chunk, window, gram, short)
                if sent is not None:
                    place = np.minimum(np.searchsorted(sent, found.keys), max(len(sent) - 1, 0))
                    found.select(sent[place] == found.keys if len(sent) else np.zeros(len(found.keys), bool))
                order = np.argsort(found.text, kind="stable")
                found.select(order)
                bounds = pa.array(np.searchsorted(found.text, np.arange(chunk.size + 1)), pa.int32())
                rows = batch.slice(chunk.first_row, chunk.size)
                lists = [pa.ListArray.from_arrays(bounds, x) for x in found.columns()]
                yield pa.RecordBatch.from_arrays([*(rows.column(x) for x in ("doc_id", "doc", "version")), pa.array(np.diff(chunk.first)), *lists], ["doc_id", "doc", "version", "n_words", *names])

    keyed = docs.select("doc_id", id_order().alias("doc"), text_version().alias("version"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return keyed.mapInArrow(read, f"doc_id {kind}, doc long, version int, n_words long, key array<long>, at array<long>, before array<long>, around array<binary>")


def _extended(matches: DataFrame) -> DataFrame:
    """The agreeing words around each match, ``low`` to ``high`` in the document, where they are enough."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("at", "before", "around", "item_before", "item_around", "need")
        for batch in batches:
            low, high = [], []
            for at, before, around, item_before, item_around, need in zip(*(batch.column(x).to_pylist() for x in names)):
                ours, theirs = around.split(b" "), item_around.split(b" ")
                a, b, left, right = before, item_before, 0, 0
                while left < min(a, b) and ours[a - left - 1] == theirs[b - left - 1]:
                    left += 1
                while right < min(len(ours) - a, len(theirs) - b) and ours[a + right] == theirs[b + right]:
                    right += 1
                enough = left + right >= need
                low.append(at - left if enough else None)
                high.append(at + right if enough else None)
            columns = [*(batch.column(x) for x in ("doc", "version", "item_id")), pa.array(low, pa.int64()), pa.array(high, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "version", "item_id", "low", "high"])

    kind = matches.schema["item_id"].dataType.simpleString()
    return matches.mapInArrow(read, f"doc long, version int, item_id {kind}, low long, high long").where("low is not null")


def contamination(docs: DataFrame, items: DataFrame, folder: str, window: int = WINDOW_WORDS, gram: int = GRAM_WORDS, max_sent_keys: int = MAX_SENT_KEYS) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` words inside shared windows, and the sorted ``items`` that share them."""
    tests = stored(item_fingerprints(items, window, gram), folder, "item-fingerprints")
    short = sorted(r.need for r in tests.where(F.col("need") < window).select("need").distinct().collect())
    keys = tests.select("key").distinct()
    sent = None
    if keys.count() <= max_sent_keys:
        sent = np.sort(np.array([r.key for r in keys.collect()], np.int64).view(np.uint64))
    found = stored(document_fingerprints(docs, short, sent, window, gram), folder, "document-fingerprints")
    each = found.where(F.size("key") > 0).distinct().select("doc", "version", F.explode(F.arrays_zip("key", "at", "before", "around")).alias("f")).select("doc", "version", "f.*")
    hits = stored(_extended(each.join(tests, "key")), folder, "hits")
    words = hits.select("doc", "version", F.explode(F.sequence("low", F.col("high") - 1)).alias("word")).distinct().groupBy("doc", "version").agg(F.count("*").alias("n_hit"))
    named = hits.select("doc", "version", F.col("item_id").cast("string").alias("item")).distinct().groupBy("doc", "version").agg(F.sort_array(F.collect_list("item")).alias("items"))
    counts = found.select("doc_id", "doc", "version", "n_words").join(words.join(named, ["doc", "version"]), ["doc", "version"], "left")
    return counts.select("doc_id", "doc", "version", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and benchmark items shared by every document."""
    docs, items = (spark.read.parquet(f"{tables_dir}/{x}.parquet") for x in ("documents", "benchmark"))
    found = contamination(docs, items, shared_folder(spark))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, folder: str) -> DataFrame:
    """The documents that share no window with the benchmark, with all their columns."""
    bad = contamination(docs, items, folder).where("n_hit > 0").select(F.col("doc").alias("__doc"), F.col("version").alias("__version")).distinct()
    return docs.join(bad, (id_order() == F.col("__doc")) & (text_version() == F.col("__version")), "left_anti")
