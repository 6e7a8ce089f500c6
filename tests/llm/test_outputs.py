"""Shards, packed sequences, page text and archive records on small inputs."""

from __future__ import annotations

import json
import random
from collections import defaultdict

import numpy as np
import pytest

from llm import bm25_packing, main_text, size_shards, warc_derivatives


def test_shards_are_even_and_gapless(spark, folder):
    text = "copy " * 20
    docs = spark.createDataFrame([(i, text if i % 3 == 0 else f"{i} " * (i % 40)) for i in range(3000)], "doc_id long, text string")
    shards = defaultdict(list)
    for r in size_shards.shard_by_bytes(docs, folder, shards=8).collect():
        shards[r.shard].append(r)
    sizes = [sum(r.size for r in rows) for rows in shards.values()]
    assert len(shards) == 8 and max(sizes) - min(sizes) <= 2 * 250
    assert all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in shards.values())


def test_shards_of_odd_rows(docs, no_docs, folder):
    assert size_shards.shard_by_bytes(docs, folder).count() == docs.count()
    assert size_shards.shard_by_bytes(no_docs, folder + "2").count() == 0


def test_packing_keeps_every_token_once(docs, no_docs, folder):
    from tokenizers import Tokenizer

    path = bm25_packing.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    docs = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in bm25_packing.packed(docs, folder, path, window=256).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for r in docs.collect():
        parts = sorted(pieces[r.doc_id], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist()
        assert ids == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
        assert [p.start for p in parts] == [0, *np.cumsum([p.length for p in parts])[:-1]]
    for rows in sequences.values():
        rows.sort(key=lambda p: p.offset)
        assert [p.offset for p in rows] == [0, *np.cumsum([p.length for p in rows])[:-1]] and sum(p.length for p in rows) <= 256
    assert bm25_packing.packed(no_docs, folder + "2", path).count() == 0


def test_main_text_of_held_out_and_odd_pages(spark):
    trees = main_text.fit_trees(spark)
    pick, right = random.Random(99), 0
    for _ in range(100):
        page = main_text.Page(main_text.labelled_page(pick))
        truth = np.array(['data-keep="1"' in names for names in page.names[1:]], float)
        right += page.text(*trees.log_chances(page.features())) == page.text(truth, 1 - truth)
    assert right >= 90
    rows = [(1, None, None), (2, "u", ""), (3, "u", "<nav><a href=x>Menu</a></nav><article><h1>A &amp; B</h1><p>One<b>two</b>\n three.<p>Four, five.</article><footer>(c)</footer>")]
    got = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string"), trees).collect()}
    assert got == {1: "", 2: "", 3: "A & B Onetwo three. Four, five."}


@pytest.mark.parametrize("rest", ["<body><p>One two.</p>", "<p>One two.</p>", "One two.", "</head><body><p>One two.</p>"])
def test_a_head_may_lack_its_end_tag(rest):
    source = f"<html><head><meta charset=utf-8><!-- <p> --><title>T</title><script>'<p>no</p>'</script>\n{rest}"
    page = main_text.Page(source)
    every = np.ones(len(page.tags) - 1)
    assert page.text(every, every - 1) == "One two." == warc_derivatives.plain_text(source)


@pytest.mark.parametrize("compression", ["none"])
def test_archive_records_name_their_source(spark, tmp_path, compression):
    page = "<title>T &lt;</title><p>Grüße</p><p>an <a href='/x'>alle</a></p>".encode("latin-1")
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-Extra: 1\r\n\r\n" + page
    rows = [("<urn:uuid:1>", "http://a.example/", "2026-01-01T00:00:00Z", block), (None, None, None, None)]
    records = warc_derivatives.derive(spark.createDataFrame(rows, "record_id string, target_uri string, date string, block binary"))
    about, text = records.where("refers_to = '<urn:uuid:1>'").orderBy("record_type", ascending=False).collect()
    assert text.block == "Grüße\nan alle" and text.concurrent_to == about.record_id and text.source_payload_digest == warc_derivatives.digest(page)
    told = json.loads(about.block)
    assert told["headers"][1] == ["X-Extra", "1"] and told["title"] == "T <" and told["links"] == ["/x"]
    assert records.count() == 4
    warc_derivatives.write_warc(records.where("target_uri is not null").coalesce(1), f"{tmp_path}/warc", compression)
    (file,) = tmp_path.glob("warc/part-*")
    data, read = file.read_bytes(), []
    while data:
        head, _, data = data.partition(b"\r\n\r\n")
        size = int(head.rpartition(b"Content-Length: ")[2])
        read.append(data[:size].decode())
        assert data[size : size + 4] == b"\r\n\r\n"
        data = data[size + 4 :]
    assert sorted(read) == sorted([about.block, text.block])
