"""Removal of repeated spans against a plain search for earlier windows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm import debruijn_spans, suffix_spans
from llm.texts import keyed
from tests.llm.conftest import prose

LAST = 2**63 - 1


def _texts(docs):
    rows = {(LAST if r.doc_id is None else r.doc_id, r.text or "") for r in docs.collect()}
    return sorted(rows)


def _check_words(docs, folder):
    seen, expected = set(), {}
    for doc, text in _texts(docs):
        words, gone = text.split(), set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        expected[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    got = debruijn_spans.without_repeats(docs, folder).collect()
    assert len(got) == docs.count()
    assert {(LAST if r.doc_id is None else r.doc_id): (r.n_words, r.n_removed, r.kept) for r in got} == expected
    assert any(removed for _, removed, _ in expected.values())


def test_repeated_words_go(docs, folder):
    _check_words(docs, folder)


def test_different_words_with_equal_edges_stay(spark, folder):
    # The windows that end in these two words are equal in all bytes that edges keep.
    start, ends = [f"w{i}" for i in range(28, 48)], ("x1677180", "x3679975")
    texts = [" ".join(x) for x in ([*start[1:], ends[0]], [*start[1:], ends[1]], [*start, ends[0]], [*start, ends[1]])]
    _check_words(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4, "doc_id"), folder)
    assert debruijn_spans.later_spans(keyed(spark.createDataFrame(list(enumerate(texts[:2])), "doc_id long, text string").repartition(4, "doc_id")), folder + "2").count() == 0


def test_rows_that_repeat_in_other_partitions_count_once(spark, folder):
    shared = prose(1, 60)
    rows = [(i, prose(i + 2, 40) + shared) for i in (0, 1, 2, 0, 2)]
    _check_words(spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), "doc_id long, text string"), folder)


def test_windows_around_a_common_run_are_spread(spark, folder):
    # Made up for the test: every text holds the same 21 words between words of its own.
    passage = " ".join(f"notice{i}" for i in range(21))
    rows = [(i, f"{prose(2 * i, 12)} {passage} {prose(2 * i + 1, 12)}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(12)
    _check_words(docs, folder)
    overfull = debruijn_spans.overfull_runs(keyed(docs), 8)
    assert 0 < len(overfull) < 16
    edges = lambda runs: debruijn_spans.edge_runs(keyed(docs), overfull=runs).groupBy("gram").agg(F.sum(F.octet_length("edges")).alias("size")).agg(F.max("size")).first()[0]
    assert edges(overfull) * 4 < edges(overfull[:0])


def test_repeated_bytes_go(docs, folder):
    _check_bytes(docs, folder)


def test_strings_around_a_common_run_are_spread(spark, folder):
    # Made up for the test: every text holds the same 56 bytes between words of its own.
    passage = "this notice stands in the middle of every single document"[:56]
    rows = [(i, f"{prose(2 * i, 4)} {passage} {prose(2 * i + 1, 4)}") for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(12)
    _check_bytes(docs, folder)
    places = spark.read.parquet(f"{folder}/shared-runs")
    overfull = suffix_spans.overfull_runs(places, 8)
    assert 0 < len(overfull) <= 16
    spans = places.where("doc is not null").groupBy("doc").agg(F.collect_list("span").alias("spans"))
    largest = lambda runs: suffix_spans.fragments(keyed(docs).join(spans, "doc"), runs).groupBy("gram").count().agg(F.max("count")).first()[0]
    assert largest(overfull) < suffix_spans.COMMON_PLACES < largest(overfull[:0])


def _check_bytes(docs, folder):
    seen, expected = {}, {}
    for doc, text in _texts(docs):
        data = text.encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if seen.setdefault(data[i : i + 50], doc) < doc:
                gone[i : i + 50] = b"\1" * 50
        expected[doc] = (len(data), sum(gone), bytes(x for x, y in zip(data, gone) if not y))
    got = suffix_spans.without_repeats(docs, folder).collect()
    assert len(got) == docs.count()
    assert {(LAST if r.doc_id is None else r.doc_id): (r.n_bytes, r.n_removed, bytes(r.kept)) for r in got} == expected


def test_empty_tables(no_docs, folder):
    assert debruijn_spans.without_repeats(no_docs, folder + "1").count() == 0
    assert suffix_spans.without_repeats(no_docs, folder + "2").count() == 0


@pytest.mark.parametrize("letters", [2, 3, 5])
def test_two_stage_order_is_the_order_of_the_strings(letters):
    pick, depth = np.random.default_rng(letters), 9
    for _ in range(60):
        parts = [pick.integers(97, 97 + letters, pick.integers(depth, 40)).astype(np.uint8) for _ in range(6)]
        data, bounds = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        wanted = np.zeros(len(data), bool)
        for a, b in zip(bounds[:-1], bounds[1:]):
            wanted[a : b - depth + 1] = True
        suffixes = suffix_spans.SuffixOrder(data, bounds, wanted, depth)
        order = suffixes.sorted()
        strings = [data[i : i + depth].tobytes() for i in order]
        assert sorted(order) == np.flatnonzero(wanted).tolist()
        assert strings == sorted(strings)
        assert suffixes.same_prefix(order).tolist() == [False, *(a == b for a, b in zip(strings, strings[1:]))]
