"""Quality, near duplicates, benchmark passages and secrets on small corpora."""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from llm import benchmark_winnowing, quality_lines, secret_ownership, simhash_segments
from tests.llm.conftest import prose


def test_quality_labels_separate_held_out_documents(spark):
    junk = lambda seed: " | ".join(prose(seed, 80).split())
    rows = [(i, prose(i, 80) if i % 2 else junk(i), i % 2) for i in range(120)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:60]], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_lines.keep_good_documents(docs, labels).collect()}
    assert sum((i in kept) == bool(good) for i, _, good in rows[60:]) >= 57


def test_quality_counts_of_odd_rows(docs, no_docs):
    got = {r.doc_id: r for r in quality_lines.score_documents(docs, None).collect()}
    assert (got[1].n_words, got[2].n_words, got[3].n_words, got[9].n_words) == (0, 0, 0, 2)
    assert got[1].base_failed and not got[1].kept and got[8].n_words > 3000
    assert quality_lines.score_documents(no_docs, None).count() == 0


def test_fingerprints_link_within_four_bits(docs, no_docs, folder):
    got = simhash_segments.near_duplicates(docs, folder).collect()
    prints = {}
    for r in docs.collect():
        words = (r.text or "").translate({c: c + 32 for c in range(65, 91)}).split()
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        prints.setdefault(r.doc_id, sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    assert {r.doc_id: r.bits % 2**64 for r in got} == prints
    reach = {d: {d} for d in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if bin(prints[a] ^ prints[b]).count("1") <= 4:
                    reach[a] |= reach[b]
    assert {r.doc_id: r.component_id for r in got} == {d: min(x for x in r if x is not None) for d, r in reach.items()}
    assert simhash_segments.near_duplicates(no_docs, folder + "2").count() == 0


def test_segment_counts_bound_the_bits():
    a, b = np.random.default_rng(1).integers(0, 2**63, (2, 500), dtype=np.uint64)
    plain = np.abs(simhash_segments.segment_counts(a).astype(int) - simhash_segments.segment_counts(b)).sum(axis=1)
    assert (simhash_segments._manhattan(a, b) == plain).all()
    assert (plain <= np.bitwise_count(a ^ b)).all()


def test_benchmark_passages_are_found_either_way(spark, docs, folder):
    items = spark.createDataFrame([(1, prose(1, 60)[40:260]), (2, "One, TWO"), (3, None), (4, prose(77, 30)), (None, "one two")], "item_id long, text string")
    ways = [benchmark_winnowing.contamination(docs, items, f"{folder}-{n}", max_sent_keys=n).select("doc_id", "n_words", "n_hit", "items") for n in (0, 10**6)]
    sent, joined = (sorted(map(tuple, w.collect()), key=str) for w in ways)
    assert sent == joined
    found = {row[0]: row[3] for row in sent}
    assert found[4] == ["1"] and found[9] == ["2"] and found[0] == [] and found[1] == []
    assert {r.doc_id for r in benchmark_winnowing.drop_contaminated(docs, items, folder).collect()}.isdisjoint({4, 5, 6, 9, None})


def test_secret_spans_and_masks(spark, folder):
    # Credentials made up for the test.
    key, own = "AKIA" + "Q7" * 8, "Zz9_" * 7
    rows = [(1, f'é api_key = "{"ab1" * 4}" and {key}', "s1", 5), (2, f"{'0f' * 16} token: short", "s2", 5), (3, None, None, 0), (4, f"use {own} here", "s4", 5), (5, "password=token=abcdefgh", "s1", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    got = {r.doc_id: [(s.kind, s.start, s.stop) for s in r.spans] for r in secret_ownership.secrets(docs, folder).collect()}
    text = rows[0][1]
    assert got[1] == [("assign", 2, text.index('" and')), ("access", text.index(key), len(text))]
    assert got == {**got, 2: [("hex", 0, 32)], 3: [], 4: [("owned", 4, 32)], 5: [("assign", 0, 23)]}
    for owners, found in ((2, 1), (3, 0)):
        shared = docs.union(spark.createDataFrame([(4 + i, own, f"s{4 + i}", 5) for i in range(2, owners + 1)], docs.schema))
        assert {r.doc_id: len(r.spans) for r in secret_ownership.secrets(shared, f"{folder}-{owners}").collect()}[4] == found
    masked = {r.doc_id: r for r in secret_ownership.mask_secrets(docs, folder + "3").collect()}
    assert masked[4].text == "use [secret] here" and masked[4].n_chars == 17 and masked[3].text is None
    assert not re.search("AKIA|ab1", masked[1].text)
