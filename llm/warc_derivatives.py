"""Metadata and plain-text records derived from archived web responses.

Each response gives a metadata record (status, source headers, digests, title, links) and a
conversion record with its text. Both name the response in ``refers_to`` and each other in
``concurrent_to``, keep its address and date, and carry digests of the source payload and of
their own block. Record ids follow from the response's id, so a repeated run, or a task run
again, gives the same records.

A response without a block gives records of an empty payload. One without an id gets an id
from its address, date and block. Repeated responses give repeated records; an empty table
gives an empty result.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERSION = "WARC/1.1"
_IDS = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the name space for addresses

RECORD = """record_type string, record_id string, refers_to string, concurrent_to string, target_uri string, date string,
content_type string, source_status int, source_content_type string, source_payload_digest string, block_digest string, block string"""

#: What follows a head's start tag and belongs to the head: its end tag may be missing.
IN_HEAD = r"(?:\s+|<!--.*?(?:-->|$)|<(?P<inner>script|style|noscript|template|title)\b.*?(?:</(?P=inner)\s*>|$)|</?(?:meta|link|base)\b[^>]*>)*+(?:</head\s*>)?"
_UNSEEN = re.compile(rf"<!--.*?(?:-->|$)|<(script|style|noscript|template|title)\b.*?(?:</\1\s*>|$)|<head\b[^>]*>{IN_HEAD}", re.S | re.I)
_TITLE = re.compile(r"<title[^>]*>(.*?)</title", re.S | re.I)
_LINK = re.compile(r"""<a\s[^>]*?href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_BREAK = re.compile(r"</?(?:p|div|br|hr|h[1-6]|li|ul|ol|dl|dt|dd|tr|table|section|article|aside|nav|header|footer|form|main|blockquote|pre|figure|title|body)\b[^>]*>", re.I)
_TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)


def digest(data: bytes) -> str:
    """A labelled digest as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(block: bytes) -> tuple[int | None, list[list[str]], bytes]:
    """Status, headers in order, and payload of an HTTP response."""
    head, _, payload = block.partition(b"\r\n\r\n")
    if not head.startswith(b"HTTP/"):
        return None, [], block
    first, *lines = head.decode("latin-1").split("\r\n")
    status = first.split(" ")[1:2]
    headers = [[name.strip(), value.strip()] for name, colon, value in (x.partition(":") for x in lines) if colon]
    return int(status[0]) if status and status[0].isdigit() else None, headers, payload


def unpacked(payload: bytes, headers: list[list[str]]) -> bytes:
    """The payload as it was before its transfer and content encodings; what cannot be undone stays as it is."""
    named = {name.lower(): value.lower() for name, value in headers}
    if "chunked" in named.get("transfer-encoding", ""):
        whole, rest = [], payload
        while (size := re.match(rb"([0-9a-fA-F]+)[^\r\n]*\r\n", rest)) and int(size[1], 16):
            whole.append(rest[size.end() : size.end() + int(size[1], 16)])
            rest = rest[size.end() + int(size[1], 16) + 2 :]
        payload = b"".join(whole) if whole or size else payload
    if named.get("content-encoding", "") in ("gzip", "x-gzip", "deflate"):
        for window in (47, -15):  # with a header, then without one
            try:
                return zlib.decompressobj(window).decompress(payload)
            except zlib.error:
                pass
    return payload


def decoded(payload: bytes, content_type: str) -> str:
    """The payload as text, in the charset that its header names, else UTF-8."""
    named = _CHARSET.search(content_type)
    try:
        return payload.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def plain_text(page: str) -> str:
    """All text of a page, a line for each block."""
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", _UNSEEN.sub("", page))))
    return "\n".join(line for line in (" ".join(x.split()) for x in text.split("\n")) if line)


def derived_records(record_id: str | None, target_uri: str | None, date: str | None, block: bytes | None) -> Iterator[tuple]:
    """The metadata and the conversion record of one response."""
    block = block or b""
    status, headers, payload = split_response(block)
    kind = next((value for name, value in headers if name.lower() == "content-type"), "")
    source = record_id or f"<urn:uuid:{uuid.uuid5(_IDS, f'{target_uri} {date} {digest(block)}')}>"
    own = {x: f"<urn:uuid:{uuid.uuid5(_IDS, f'{source} {x}')}>" for x in ("metadata", "conversion")}
    page = decoded(unpacked(payload, headers), kind)
    title = _TITLE.search(page)
    seen = digest(payload)
    about = {
        "status": status, "headers": headers, "payload-length": len(payload), "payload-digest": seen, "block-digest": digest(block),
        "title": " ".join(html.unescape(title[1]).split()) if title else None, "links": [html.unescape(a or b or c) for a, b, c in _LINK.findall(page)],
    }
    is_page = not kind or "html" in kind.lower()
    texts = {"metadata": ("application/json", json.dumps(about, ensure_ascii=False)), "conversion": ("text/plain", plain_text(page) if is_page else page if kind.lower().startswith("text/") else "")}
    for record_type, (content_type, text) in texts.items():
        other = own["conversion" if record_type == "metadata" else "metadata"]
        yield record_type, own[record_type], source, other, target_uri, date, content_type, status, kind or None, seen, digest(text.encode()), text


def derive(responses: DataFrame) -> DataFrame:
    """Both records of every response; ``responses`` has ``record_id``, ``target_uri``, ``date`` and the HTTP ``block``."""
    names = [x.split()[0] for x in RECORD.split(",")]
    kinds = [pa.int32() if " int" in x else pa.string() for x in RECORD.split(",")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                columns = (batch.column(x).slice(at, 200).to_pylist() for x in ("record_id", "target_uri", "date", "block"))
                rows = [record for response in zip(*columns) for record in derived_records(*response)]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)

    return responses.select("record_id", "target_uri", "date", F.col("block").cast("binary")).mapInArrow(read, RECORD)


def record_text() -> Column:
    """A derived record as it stands in a WARC file, without the blank lines that end it."""
    fields = {
        "WARC-Type": "record_type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to", "WARC-Concurrent-To": "concurrent_to", "WARC-Target-URI": "target_uri",
        "WARC-Date": "date", "Content-Type": "content_type", "WARC-Block-Digest": "block_digest",
    }
    lines = [F.concat(F.lit(f"{name}: "), F.col(column)) for name, column in fields.items()]
    size = F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string"))
    return F.concat(F.concat_ws("\r\n", F.lit(VERSION), *lines, size), F.lit("\r\n\r\n"), F.col("block"))


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write derived records as WARC files, one for each partition."""
    records.select(record_text().alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", compression).text(path)
