"""Metadata and plain-text records derived from web archive responses.

Each response record gives two derived records that point back to it by
WARC-Refers-To: a `metadata` record with the HTTP status, the source's headers
and digests as JSON, and a `conversion` record with the page as plain text.
Identifiers are derived from the response's own, so a repeated run builds the
same records.

Input columns: `headers` (map of WARC header names to values) and `block` (the
HTTP message, binary).  Null headers or blocks count as empty.  A block
without an HTTP head is all body.  Chunked and compressed (gzip, deflate)
bodies are unpacked; what can't be unpacked stays as it is.  Unknown charsets are
read as UTF-8.  Responses of other types than text, such as images, give only the metadata record.  Repeated rows give repeated records; extra
columns are ignored.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SILENT = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|head)\b[^>]*>.*?(?:</\1\s*>|\Z)", re.S | re.I)
LINE_BREAKS = re.compile(
    r"</?(?:p|div|h[1-6]|li|ul|ol|dl|dt|dd|table|tr|td|th|section|article|main|nav|aside|header|footer|form|blockquote|pre|hr|br|body)"
    r"\b[^>]*>", re.I)
TAG = re.compile(r"<[!?/a-zA-Z][^>]*>")
CHARSET = re.compile(r"charset=[\"']?([\w-]+)", re.I)
#: Content types whose body is text that people read.
TEXT_TYPE = re.compile(r"\s*(?:$|;|text/|application/(?:xhtml|xml|json))", re.I)
DERIVED = pa.schema([("headers", pa.map_(pa.string(), pa.string())), ("block", pa.binary())])


def digest(data: bytes) -> str:
    """A labelled SHA-1 digest as archives write it."""
    return "sha1:" + b32encode(sha1(data).digest()).decode()


def plain_text(html: str) -> str:
    """All visible text of a page, a line per block."""
    text = TAG.sub("", LINE_BREAKS.sub("\n", SILENT.sub("", html).replace("\n", " ")))
    return "\n".join(line for part in unescape(text).split("\n") if (line := " ".join(part.split())))


def http_parts(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers in order, and body of an HTTP message."""
    head, found, body = block.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"HTTP/"):
        return "", [], block
    status, *lines = head.decode("latin-1").split("\r\n")
    return status, [(name.strip(), value.strip()) for name, _, value in (line.partition(":") for line in lines)], body


def without_chunks(body: bytes) -> bytes:
    """The content of a body in chunked transfer encoding, or the body itself if it isn't."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) > 0:
        size = body[at:end].partition(b";")[0].strip()
        if not re.fullmatch(rb"[0-9a-fA-F]{1,16}", size):
            break
        if not int(size, 16):
            return b"".join(parts)
        at = end + 2 + int(size, 16)
        parts.append(body[end + 2:at])
        at += 2
    # A body that was cut off keeps the chunks that came.
    return b"".join(parts) if parts else body


def unpacked(body: bytes, fields: list[tuple[str, str]]) -> bytes:
    """The content of an HTTP body without its transfer and content encodings."""
    encodings = {name.lower(): value.lower() for name, value in fields}
    if "chunked" in encodings.get("transfer-encoding", ""):
        body = without_chunks(body)
    for encoding in reversed(encodings.get("content-encoding", "").split(",")):
        # gzip and zlib have a head that says so; deflate may come without.
        for window in {"gzip": (47,), "x-gzip": (47,), "deflate": (47, -15)}.get(encoding.strip(), ()):
            try:
                body = zlib.decompressobj(window).decompress(body)
                break
            except zlib.error:
                continue
    return body


def page_of(body: bytes, content_type: str) -> str:
    """A body as text, in the charset that its content type names if there is such a text encoding."""
    charset = CHARSET.search(content_type)
    try:
        return body.decode(charset[1] if charset else "utf-8", "replace")
    except (LookupError, UnicodeError):
        return body.decode("utf-8", "replace")


def derived_records(headers: dict[str, str], block: bytes) -> Iterator[tuple[list[tuple[str, str]], bytes]]:
    """Headers and block of the metadata record of one response, and of the conversion record if it is text."""
    status, fields, body = http_parts(block)
    source = headers.get("WARC-Record-ID", "")
    payload = headers.get("WARC-Payload-Digest") or digest(body)
    kind = next((value for name, value in fields if name.lower() == "content-type"), "")
    about = {"status": status, "http_headers": fields, "warc_headers": headers, "payload_digest": payload,
             "block_digest": headers.get("WARC-Block-Digest") or digest(block), "payload_length": len(body)}
    records = [("metadata", "application/json", json.dumps(about, ensure_ascii=False, sort_keys=True))]
    if TEXT_TYPE.match(kind):
        records.append(("conversion", "text/plain; charset=utf-8", plain_text(page_of(unpacked(body, fields), kind))))
    for record_type, content_type, content in records:
        data = content.encode("utf-8", "replace")
        own = [("WARC-Type", record_type),
               ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {record_type}')}>"),
               ("WARC-Refers-To", source), ("WARC-Target-URI", headers.get("WARC-Target-URI")),
               ("WARC-Date", headers.get("WARC-Date")), ("WARC-Source-Payload-Digest", payload),
               ("WARC-Block-Digest", digest(data)), ("Content-Type", content_type), ("Content-Length", str(len(data)))]
        yield [(name, value) for name, value in own if value], data


def build_derivatives(responses: DataFrame) -> DataFrame:
    """`headers` and `block` of the metadata record and, for text, the conversion record of each response."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = [record for headers, block in zip(part["headers"], part["block"])
                        for record in derived_records(dict(headers.as_py() or []), block.as_py() or b"")]
                yield pa.record_batch([*map(list, zip(*rows))], schema=DERIVED)

    return responses.select("headers", "block").mapInArrow(build, "headers map<string,string>, block binary")


def record_bytes(records: DataFrame) -> DataFrame:
    """Adds `record`: each record as it stands in an archive file."""
    head = F.array_join(F.transform(F.map_entries("headers"), lambda e: F.concat(e["key"], F.lit(": "), e["value"])), "\r\n")
    return records.withColumn("record", F.concat(
        F.encode(F.concat(F.lit("WARC/1.1\r\n"), head, F.lit("\r\n\r\n")), "UTF-8"), "block", F.lit(b"\r\n\r\n")))


def derivative_index(responses: DataFrame) -> DataFrame:
    """The derived records with their linking headers as columns and their block as text."""
    named = {"record_id": "WARC-Record-ID", "refers_to": "WARC-Refers-To", "record_type": "WARC-Type",
             "target_uri": "WARC-Target-URI", "warc_date": "WARC-Date", "source_digest": "WARC-Source-Payload-Digest",
             "block_digest": "WARC-Block-Digest", "content_type": "Content-Type"}
    return build_derivatives(responses).select(
        *[F.try_element_at("headers", F.lit(header)).alias(name) for name, header in named.items()],
        F.try_element_at("headers", F.lit("Content-Length")).cast("long").alias("content_length"),
        F.decode("block", "UTF-8").alias("content"))
