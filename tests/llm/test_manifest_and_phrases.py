"""The Merkle manifest, phrase counts and byte-pair ids against plain versions."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm import byte_pairs, merkle_manifest, phrases
from llm.counting_filter import CountingFilter
from tests.llm.conftest import prose


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    fields = [row.doc_id, row.source, row.lang, row.n_chars, row.text]
    return _hash(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in fields))


def _root(nodes):
    while len(nodes) > 1:
        nodes = [_hash(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def _with_fields(docs):
    return docs.withColumns({"lang": F.when(F.col("version") % 5 > 0, F.concat(F.lit("l"), F.col("version") % 3)), "n_chars": F.length("text"), "path": F.lit(1), "root": F.lit("x")})


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_manifest_equals_a_plain_tree(docs, folder, levels):
    docs = _with_fields(docs)
    by_lang = defaultdict(list)
    for r in docs.collect():
        by_lang[r.lang].append((r.doc_id is None, r.doc_id or 0, _leaf(r)))
    subroots = {lang: _root([x[2] for x in sorted(rows)]) for lang, rows in by_lang.items()}
    root = _root([subroots[lang] for lang in sorted(subroots, key=lambda x: (x is not None, x))])
    rows = merkle_manifest.manifest(docs, folder, levels=levels)
    rows = rows.withColumn("folded", merkle_manifest.folded(F.col("leaf"), F.col("path"))).withColumn("wrong", merkle_manifest.folded(F.reverse("leaf"), F.col("path"))).collect()
    assert sorted((r.leaf, r.subroot) for r in rows) == sorted((x[2], subroots[lang]) for lang, found in by_lang.items() for x in found)
    assert {r.root for r in rows} == {root} == {r.folded for r in rows} and root not in {r.wrong for r in rows}


def test_manifest_of_no_documents(no_docs, folder):
    assert merkle_manifest.manifest(_with_fields(no_docs), folder).count() == 0


def _plain_phrases(rows, least, best):
    counts = defaultdict(Counter)
    for lang, text in rows:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            for n in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, count in counts.items():
        total, found = sum(v for k, v in count.items() if len(k) == 1), []
        some = [(k, a) for k, a in count.items() if len(k) > 1 and a >= least]
        inside = {k[i:j] for k, a in some for i in range(len(k)) for j in range(i + 2, len(k) + 1) if j - i < len(k) and a >= count[k[i:j]]}
        for k, a in some:
            if k not in inside:
                score, _, l, r = min((1000 * a * total // (count[k[:i]] * count[k[i:]]), i, count[k[:i]], count[k[i:]]) for i in range(1, len(k)))
                found.append((-score, -a, " ".join(k), l, r))
        out += [(lang, i + 1, phrase, -a, l, r, total, -score) for i, (score, a, phrase, l, r) in enumerate(sorted(found)[:best])]
    return sorted(out)


def test_phrases_equal_plain_counts(spark, docs, folder):
    rows = [(("a", "b", None, "und")[i % 4], prose(i % 40, 300).replace(" 1", "\x0b").lower() + " x\ty x y X Y.") for i in range(80)]
    docs = spark.createDataFrame(rows, "lang string, text string").unionByName(docs.select(F.col("source").alias("lang"), "text"))
    got = phrases.best_phrases(docs.withColumn("word", F.lit(1)), folder, least=2, best=60).collect()
    want = _plain_phrases([(r.lang, r.text) for r in docs.collect()], 2, 60)
    assert sorted(map(tuple, got)) == want and len(want) > 100


def test_phrases_of_no_texts(no_docs, folder):
    assert phrases.best_phrases(no_docs.withColumn("lang", F.lit("a")), folder).count() == 0


@pytest.mark.parametrize("id_bits", [2, 13, 32])
@pytest.mark.parametrize("words", [2, 3, 5])
def test_filters_lose_nothing(words, id_bits):
    pick = np.random.default_rng(words)
    parts = [pick.integers(0, min(high, 2**id_bits), (size, words)) for high, size in ((3, 4000), (2**32, 3000), (2, 0), (9, 1))]
    shards, found = defaultdict(list), {}
    for part in parts:
        counted = CountingFilter.of_runs(part, id_bits)
        for shard in range(8):
            stored = counted.where(counted.keys % np.uint64(8) == shard).to_bytes(3)
            shards[shard].append(CountingFilter.from_bytes(words, id_bits, 3, shard, *stored))
    for filters in shards.values():
        total = CountingFilter.merged(filters)
        found |= dict(zip(map(tuple, total.runs().tolist()), total.counts.tolist()))
    assert found == Counter(map(tuple, np.concatenate(parts).tolist()))


SNIPPETS = "a b ing  's 're 'LL xxxxx é ß 1 ² … — € 中 文 😀 ! .. <|endoftext|> ​ 　 \x85 \xa0 \x1c ɏ ɐ".split(" ") + [" ", "\n", "\r\n", "\t", "  "]


def test_ids_equal_the_tokenizer_library(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, pick = Tokenizer.from_file(path), random.Random(5)
    texts = ["".join(pick.choices(SNIPPETS, k=pick.randint(0, 50))) for _ in range(3000)] + ["a" * 5000, "ab" * 700 + "a", "中" * 300, "x" * 64, "x" * 65]
    docs = docs.select("text", F.lit("old").alias("ids"), "doc").union(spark.createDataFrame([(t, "", 0) for t in texts], "text string, ids string, doc long"))
    rows = byte_pairs.decoded(byte_pairs.encoded(docs, path), path).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r.ids == plain.encode(r.text or "", add_special_tokens=False).ids and r.decoded == (r.text or "")


def test_ids_of_no_texts(spark, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert byte_pairs.decoded(byte_pairs.encoded(no_docs, path), path).count() == 0
    odd = spark.createDataFrame([(None,), ([],), ([50000, 178],)], "ids array<int>")
    decoded = [r.decoded for r in byte_pairs.decoded(odd, path).collect()]
    assert decoded[:2] == [None, ""] and decoded[2] is not None
