"""Corpus queries against short plain versions over tables that the tests build, and the whole pipeline."""

from __future__ import annotations

import gzip
import json
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from llm import benchmark_winnowing, main_text, quality_lines, secret_ownership, size_shards, warc_derivatives
from tests.llm.conftest import prose

# Made-up credentials and benchmark items for the tests.
KEY, HEX = "AKIA" + "QWERTYUIOPASDFGH12", "0123456789abcdef" * 2
ITEMS = [("b1", "which river runs past the old stone bridge before it meets the northern sea"), ("b2", "seven winters called again"), ("b3", None), ("b4", " .,! "), (None, "which river runs past the old stone bridge before it meets the southern sea")]
ODD = [
    f"password = 'hunter2-hunter2' and token:abc Secret=\"ABCDEFGH12345678\" {KEY} {HEX}", f"api_key={HEX}{HEX} x{KEY}", "a b c a b c a b c\n\na b c\na b c # $ <x>",
    "He asked: Which RIVER runs past the old stone bridge, before it meets the northern sea?", "seven winters called again", "word " * 60, None, "",
]


def _written(spark, folder, docs):
    docs = docs.select("doc_id", "text", "source").withColumns({"lang": F.lit("en"), "n_chars": F.length("text")})
    extra = [(100 + i, text, f"s{i % 4}", "en", len(text or "")) for i, text in enumerate(ODD)]
    extra += [(200 + i, prose(i + 50, 120), f"s{i % 4}", "en", 1) for i in range(30)]
    docs.unionByName(spark.createDataFrame(extra, "doc_id long, text string, source string, lang string, n_chars int")).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(200 + i, i % 2, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture
def tables(spark, docs, tmp_path):
    return _written(spark, f"{tmp_path}/tables", docs)


def _rows(spark, tables, plain):
    return Counter((r.doc_id, *plain(r.text or "")) for r in spark.read.parquet(f"{tables}/documents.parquet").collect())


WORD = re.compile("[^ \t-\r]+")


def _quality(text):
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_quality_counts_equal_a_plain_version(spark, tables):
    got = quality_lines.document_quality(spark, tables).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got) == _rows(spark, tables, _quality)
    assert not any(r.kept for r in got if r.base_failed)


ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def _secrets(text):
    spans = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    listed = ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans))
    return *(sum(x[1] == i for x in spans) for i in range(3)), sha256(listed.encode()).hexdigest()


def test_base_secrets_equal_a_plain_version(spark, tables):
    got = secret_ownership.document_secrets(spark, tables).collect()
    want = _rows(spark, tables, _secrets)
    whole = Counter((r.doc_id, r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in got)
    assert whole == want and sum(n_hex for _, _, _, n_hex, _ in want) >= 2


def _leaks(text):
    words = lambda x: re.findall("[^\x00-/:-`{-\x7f]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in x or ""))
    own, hit, items = words(text), set(), set()
    for item_id, item in ITEMS:
        item = words(item)
        size = min(len(item), 10)
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if size else set()
        at = [i for i in range(len(own) - size + 1) if tuple(own[i : i + size]) in windows]
        hit |= {i + j for i in at for j in range(size)}
        items |= {item_id} if at else set()
    return len(own), len(hit), len(items), bool(hit)


def test_contamination_equals_a_plain_version(spark, tables):
    got = benchmark_winnowing.document_contamination(spark, tables).collect()
    rows = Counter((r.doc_id, r.n_words, r.n_hit, r.contaminated) for r in got)
    want = _rows(spark, tables, _leaks)
    assert rows == Counter({k[:3] + k[4:]: n for k, n in want.items()}) and any(k[2] for k in want)


def test_shard_sizes_and_checksums_equal_a_plain_version(spark, tables):
    got = Counter((r.doc_id, r.size, r.text_crc32) for r in size_shards.document_shards(spark, tables).collect())
    assert got == _rows(spark, tables, lambda text: (len(text.encode()) + 16, zlib.crc32(text.encode())))


def test_pipeline_over_odd_rows(spark, tables):
    ids = {r.doc_id for r in corpus_pipeline.run(spark, tables).collect()}
    assert ids & set(range(200, 230)) and not ids & {1, 2, 3, 9, 103, 104, 105, 106, 107} and 7 not in ids


def test_pipeline_over_no_documents(spark, tables, tmp_path):
    empty = f"{tmp_path}/empty"
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0


def test_stray_quotes_and_formulas_in_pages():
    page = main_text.Page("""<p class="x" y">One.</p><p title='a > b'>So <math><mi>x</mi><mo>=</mo><mn>1</mn></math> holds.</p><p it's>Two.</p>""")
    every = [1.0] * (len(page.tags) - 1)
    assert page.text(main_text.np.array(every), main_text.np.array(every) - 1) == "One. So x=1 holds. Two."


@pytest.mark.parametrize("encoding", ["", "gzip", "deflate"])
@pytest.mark.parametrize("chunked", [False, True])
def test_encoded_responses_become_readable(encoding, chunked):
    page = "<title>T</title><p>Grüße aus der Ferne</p>".encode()
    stored = {"gzip": gzip.compress, "deflate": zlib.compress}.get(encoding, bytes)(page)
    headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Encoding: {encoding}\r\n"
    if chunked:
        headers += "Transfer-Encoding: chunked\r\n"
        stored = b"".join(b"%x;a=b\r\n%b\r\n" % (len(stored[i : i + 20]), stored[i : i + 20]) for i in range(0, len(stored), 20)) + b"0\r\n\r\n"
    about, text = warc_derivatives.derived_records("<urn:uuid:1>", None, None, headers.encode() + b"\r\n" + stored)
    assert text[-1] == "Grüße aus der Ferne" and json.loads(about[-1])["payload-digest"] == warc_derivatives.digest(stored)
