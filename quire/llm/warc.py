"""WARC archives of web pages: writing with deduplicated payloads, and salvage reading.

Archives go through Spark's own writers and readers, so they can live in any
store. The reader checks every record. After a failed check it looks for the
next gzip member or version line that starts a valid record, goes on from
there, and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tables import stored

_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_NEXT = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, content: str = "") -> str:
    """A record's URN; it ends with the page id in hexadecimal, or is made from the content where there is none."""
    if page_id is None:
        return f"<{uuid5(NAMESPACE_URL, content).urn}>"
    h = f"{page_id & (1 << 64) - 1:016x}"
    return f"<urn:uuid:70616765-0000-8000-{h[:4]}-{h[4:]}>"


def _page_id(record_id: str) -> int:
    value = int(record_id.rstrip(">").replace("-", "")[-16:], 16)
    return value - (1 << 64) if value >> 63 else value


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record. A revisit keeps the HTTP header and leaves the payload to the page it names."""
    kind = "response" if refers_to is None else "revisit"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if refers_to is None:
        block += payload
    record_id = _record_id(page_id, f"{url} {payload_digest(payload)}")
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else record_id[1:-1]
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {record_id}", f"WARC-Date: {date}", f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", f"WARC-Block-Digest: sha1:{payload_digest(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: {_record_id(refers_to)}", f"WARC-Profile: {_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """`(page_id, refers_to)` of pages whose payload another page already has.

    Of equal payloads of at least `least_bytes`, the one with the largest page
    id is kept. A null page has an empty payload.
    """

    def run(batches):
        for batch in batches:
            html = [(t or "").encode() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([hashlib.sha1(h).digest() for h in html]), pa.array([len(h) for h in html])], ["page_id", "digest", "size"])

    found = stored(pages.select("page_id", "html").mapInArrow(run, "page_id long, digest binary, size long"), "payload-digests")
    found = found.where(F.col("size") >= least_bytes)
    kept = found.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return found.join(kept, "digest").where("page_id != refers_to").select("page_id", "refers_to")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, date: str = "2024-01-01T00:00:00Z", archive_bytes: int = 32 << 20) -> None:
    """Write a record for each page of `(page_id, url, html)` to archives below `path`.

    Page ids must differ, but can be null: such pages are read back without an
    id, and always whole. An archive holds at most `archive_bytes`, or one larger
    record, so that a reader can take it whole.
    """
    # Stored first: Spark then knows its size and copies it to all tasks only if it is small.
    known = stored(revisits(pages, least_bytes), "revisits")

    def run(batches):
        held, size = [], 0
        for batch in batches:
            for i, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                record = make_record(i, url, (html or "").encode(), refers_to, date)
                if held and size + len(record) > archive_bytes:
                    yield _archive(held)
                    held, size = [], 0
                held.append(record)
                size += len(record)
        if held:
            yield _archive(held)

    archives = pages.select("page_id", "url", "html").join(known, "page_id", "left").mapInArrow(run, "value string")
    archives.write.option("lineSep", "\n").option("maxRecordsPerFile", 1).text(path)


def _archive(records: list[bytes]) -> pa.RecordBatch:
    """Records as one line of text; the writer ends it with the line feed left out here."""
    return pa.RecordBatch.from_arrays([pa.array([b"".join(records)[:-1]], pa.binary()).cast(pa.string())], ["value"])


@dataclass
class Record:
    """A valid record, or a gap if `reason` is set."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes = b""
    reason: str | None = None


def _parse(data: bytes, at: int) -> Record:
    """The record that starts at a position of uncompressed data; ValueError if it isn't valid."""
    start = _VERSION.match(data, at)
    if not start:
        raise ValueError("no version line")
    end = data.find(b"\r\n\r\n", start.end() - 2)
    if end < 0:
        raise ValueError("unfinished header")
    headers = {}
    for line in data[start.end() : end].decode("utf-8", "replace").split("\r\n"):
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError("bad header line")
        headers[name.strip().lower()] = value.strip()
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("no length")
    stop = end + 4 + int(headers["content-length"])
    if data[stop : stop + 4] != b"\r\n\r\n":
        raise ValueError("wrong length")
    block = data[end + 4 : stop]
    if (digest := headers.get("warc-block-digest", "")).startswith("sha1:") and digest[5:] != payload_digest(block):
        raise ValueError("wrong digest")
    return Record(at, stop + 4 - at, headers, block)


def _readable(data: bytes, at: int, step: int = 1 << 16) -> bytes:
    """What a damaged gzip member holds up to the first byte that can't be decompressed."""
    unzip, out = zlib.decompressobj(31), bytearray()
    for low in range(at, len(data), step):
        before = unzip.copy()
        try:
            out += unzip.decompress(data[low : low + step])
        except zlib.error:
            # An error discards all that its call gave, so take the last step in bytes.
            for i in range(low, low + step):
                try:
                    out += before.decompress(data[i : i + 1])
                except zlib.error:
                    return bytes(out)
    return bytes(out)


def _member(data: bytes, at: int) -> tuple[list[Record], int | None]:
    """The records of one gzip member with the gaps between, and where it ends: None if it is damaged."""
    unzip = zlib.decompressobj(31)
    try:
        text = unzip.decompress(memoryview(data)[at:])
    except zlib.error:
        text = _readable(data, at)
    end = len(data) - len(unzip.unused_data) if unzip.eof else None
    records = list(read_records(text))
    if all(r.reason for r in records):
        raise ValueError("bad gzip member")
    return [replace(r, offset=at, length=(end or at) - at) for r in records if end or not r.reason], end


def read_records(data: bytes) -> Iterator[Record]:
    """Every valid record of an archive, compressed or not, and the gaps between.

    Records of a gzip member have the member's place. Of a damaged member, the
    records before the damage are returned, with length 0, and then a gap.
    """
    at, gap, reason = 0, None, ""
    saved: list[dict[str, str]] = []  # of the damaged member in the present gap
    while at < len(data):
        records, end, problem = [], None, "damaged gzip member"
        try:
            if data[at : at + 2] == b"\x1f\x8b":
                records, end = _member(data, at)
            else:
                records = [_parse(data, at)]
                end = at + records[0].length
        except ValueError as e:
            problem = str(e)
        # Gzip may store text as it is, so the search can meet saved records again.
        records = [r for r in records if not saved or r.headers not in saved]
        if end and records:
            if gap is not None:
                yield Record(gap, at - gap, {}, b"", reason)
            yield from records
            at, gap, saved = end, None, []
            continue
        if gap is None:
            gap, reason = at, problem
        yield from records
        saved += [r.headers for r in records]
        found = _NEXT.search(data, at + 1)
        at = found.start() if found else len(data)
    if gap is not None:
        yield Record(gap, at - gap, {}, b"", reason)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record and every gap of the archives at `path`.

    Returns `(file, offset, length, record_type, page_id, refers_to, url,
    payload_digest, payload_bytes, payload, gap)`. Gaps have a reason in `gap`
    and null for all that describes a record. A revisit's `payload` is null; size
    and digest are those of the full payload. Ids are null in archives that
    `write_archives` didn't make.
    """

    def run(batches):
        for batch in batches:
            for name, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = []
                for r in read_records(data.as_py()):
                    rows.append(_row(name, r))
                    if len(rows) == 500:
                        yield _batch(rows)
                        rows = []
                if rows:
                    yield _batch(rows)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, _FIELDS)


_FIELDS = "file string, offset long, length long, record_type string, page_id long, refers_to long, url string, payload_digest string, payload_bytes long, payload binary, gap string"
_TYPES = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}


def _row(name: str, r: Record) -> tuple:
    if r.reason:
        return name, r.offset, r.length, None, None, None, None, None, None, None, r.reason
    head, _, payload = r.block.partition(b"\r\n\r\n")
    kind = r.headers.get("warc-type")
    size = re.search(rb"(?i)\r\ncontent-length: *(\d+)", head) if kind == "revisit" else None
    ids = [_page_id(x) if (x := r.headers.get(h, "")).startswith("<urn:uuid:70616765-0000-8000-") else None for h in ("warc-record-id", "warc-refers-to")]
    digest = r.headers.get("warc-payload-digest", "").removeprefix("sha1:") or payload_digest(payload)
    return name, r.offset, r.length, kind, *ids, r.headers.get("warc-target-uri"), digest, int(size[1]) if size else len(payload), None if kind == "revisit" else payload, None


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    fields = [f.split() for f in _FIELDS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, _TYPES[t]) for c, (_, t) in zip(zip(*rows), fields)], [n for n, _ in fields])
