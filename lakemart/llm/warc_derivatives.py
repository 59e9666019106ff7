"""Metadata and plain-text conversion records made from WARC response records.

Each response gives a ``metadata`` record with what its HTTP headers and page
say, and, if it holds text, a ``conversion`` record with that text.  Both name
the response in WARC-Refers-To and keep its address, date and payload digest, so
that a derivative can always be traced back and checked against its source.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from lakemart.llm.html_tree import read_page

_TITLE = re.compile(r"<title[^>]*>(.*?)</title", re.I | re.S)
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
#: Response headers that the metadata record repeats.
SOURCE_HEADERS = ("content-type", "content-language", "last-modified", "etag", "server", "location")
COLUMNS = (
    "source_id string, record_id string, record_type string, target_uri string, warc_date string, "
    "source_digest string, block_digest string, content_length long, record binary, problem string"
)
_SCHEMA = pa.schema(
    [(name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind]) for name, kind in (c.split() for c in COLUMNS.split(", "))]
)


def digest(data: bytes) -> str:
    """A labelled SHA-1 digest, as WARC writes it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def _headers(block: bytes) -> tuple[str, dict[str, str]]:
    """The first line, and the fields by lower-case name; folded lines are joined."""
    lines = re.sub(r"\r?\n[ \t]+", " ", block.decode("utf-8", "replace")).splitlines()
    fields: dict[str, str] = {}
    for line in lines[1:]:
        name, colon, value = line.partition(":")
        if colon:
            fields.setdefault(name.strip().lower(), value.strip())
    return (lines or [""])[0], fields


def _split(data: bytes) -> tuple[bytes, bytes]:
    """What stands before and after the first empty line."""
    found = re.search(rb"\r?\n\r?\n", data)
    return (data[: found.start()], data[found.end() :]) if found else (data, b"")


def _unchunked(body: bytes) -> bytes:
    parts, at = [], 0
    while (end := body.find(b"\n", at)) >= 0:
        size = int(body[at:end].split(b";")[0].strip() or b"0", 16)
        if not size:
            break
        parts.append(body[end + 1 : end + 1 + size])
        at = end + 1 + size
        at += 2 if body[at : at + 2] == b"\r\n" else 1
    return b"".join(parts)


def _decoded(body: bytes, codings: str) -> bytes:
    """The body without its content codings, the last of which was applied last; raises ValueError for unknown ones."""
    for coding in reversed([c.strip() for c in codings.lower().split(",")]):
        if coding in ("", "identity"):
            continue
        if coding not in ("gzip", "x-gzip", "deflate"):
            raise ValueError(f"content coding {coding} is not supported")
        parts, rest = [], body
        while rest and (not parts or coding != "deflate" and rest[:2] == b"\x1f\x8b"):  # gzip bodies may have several members
            stream = zlib.decompressobj(47 if "gzip" in coding else (15 if rest[:1] == b"\x78" else -15))
            parts.append(stream.decompress(rest) + stream.flush())
            if not stream.eof:
                raise ValueError("the compressed body is cut off")
            rest = stream.unused_data
        body = b"".join(parts)
    return body


def _text_of(http: dict[str, str], body: bytes) -> tuple[str | None, str]:
    """(plain text, page title); no text for content that is none."""
    kind = http.get("content-type", "text/html").lower()
    if not (kind.startswith("text/") or "html" in kind or "xml" in kind):
        return None, ""
    if "chunked" in http.get("transfer-encoding", "").lower():
        body = _unchunked(body)
    body = _decoded(body, http.get("content-encoding", ""))
    charset = _CHARSET.search(kind)
    try:
        text = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        text = body.decode("utf-8", "replace")
    if "html" not in kind:
        return text, ""
    title = _TITLE.search(text)
    return "\n".join(run for _, run, _ in read_page(text).runs), " ".join(title[1].split()) if title else ""


def _record(kind: str, source: dict[str, str], source_digest: str, content_type: str, block: bytes, concurrent: str | None) -> dict:
    """A WARC record whose id depends on its source and kind only, so that a rerun gives the same."""
    source_id = source["warc-record-id"]
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {kind}')}>"
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_id,
        "WARC-Date": source.get("warc-date", ""),
        "WARC-Target-URI": source.get("warc-target-uri", ""),
        "WARC-Refers-To": source_id,
        "WARC-Refers-To-Target-URI": source.get("warc-target-uri", ""),
        "WARC-Refers-To-Date": source.get("warc-date", ""),
        "WARC-Concurrent-To": concurrent or "",
        "WARC-Source-Payload-Digest": source_digest,
        "WARC-Block-Digest": digest(block),
        "Content-Type": content_type,
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return {
        "source_id": source_id,
        "record_id": record_id,
        "record_type": kind,
        "target_uri": source.get("warc-target-uri"),
        "warc_date": source.get("warc-date"),
        "source_digest": source_digest,
        "block_digest": fields["WARC-Block-Digest"],
        "content_length": len(block),
        "record": f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n",
    }


def derive(record: bytes) -> list[dict]:
    """The derivatives of one response record; raises ValueError if it is none."""
    head, block = _split(record)
    version, source = _headers(head)
    if not version.startswith("WARC/") or source.get("warc-type") != "response" or "warc-record-id" not in source:
        raise ValueError("not a WARC response record")
    block = block[: int(source.get("content-length", len(block)))]
    http_head, body = _split(block)
    status, http = _headers(http_head)
    source_digest = source.get("warc-payload-digest") or digest(body)
    text, title = _text_of(http, body)
    facts = {"http-status": " ".join(status.split()[1:2]), "title": title, "text-characters": "" if text is None else str(len(text))}
    facts |= {f"http-{name}": http[name] for name in SOURCE_HEADERS if name in http}
    fields = "".join(f"{name}: {value}\r\n" for name, value in facts.items() if value).encode()
    metadata = _record("metadata", source, source_digest, "application/warc-fields", fields, None)
    if text is None:
        return [metadata]
    return [metadata, _record("conversion", source, source_digest, "text/plain; charset=utf-8", text.encode("utf-8", "replace"), metadata["record_id"])]


def _derive_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            rows: list[dict] = []
            for record in batch.column("record").slice(at, 200).to_pylist():
                try:
                    rows += derive(record or b"")
                except (ValueError, zlib.error) as error:
                    rows.append({"problem": f"{type(error).__name__}: {error}"})
            yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)


def derivative_records(responses: DataFrame) -> DataFrame:
    """One row per derivative of ``responses`` (record: the bytes of a WARC response record).

    ``record`` holds the whole derivative, ready to be written to a WARC file;
    the other columns repeat its fields.  Chunked and compressed bodies are
    decoded; a content coding other than gzip and deflate is a problem.  A response without text, such as an image, gives a metadata record
    alone, and an empty body an empty conversion.

    A record that is null, broken or no response gives one row that has only
    ``problem``, so nothing is lost in silence.  Repeated records give repeated
    derivatives with the same ids.  Other columns are ignored.
    """
    return responses.select("record").mapInArrow(_derive_all, COLUMNS)
