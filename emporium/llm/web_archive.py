"""Web pages as WARC archives with a two-level capture index.

Index lines are sorted by URL key, which starts with the reversed host, so
pages of a site lie together. Blocks of lines are compressed one by one; each
index file ends with a directory of the first line of every block. A look-up
finds the file, then the block, then the line by binary search, and reads only
that block and the bytes of the record.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.storage import open_folder, stored

ARCHIVE_BYTES = 256 << 20
BLOCK_LINES = 2000
REVISIT_FROM_BYTES = 100
#: Archive bytes for each task that looks up pages.
BYTES_PER_READER = 8 << 20
NO_ID = -(2**63)

_URL = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?([^#]*)"


def url_key(url: Column) -> Column:
    """``com,example,www)/path?query`` for a URL, without scheme, port and fragment; null gives ``)``."""
    url = F.coalesce(url, F.lit(""))
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(url, _URL, 1)), r"\.")), ",")
    return F.concat(host, F.lit(")"), F.regexp_extract(url, _URL, 2))


class _NewFile:
    """A file under a fresh name that knows how much was written."""

    def __init__(self, folder: str, suffix: str):
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        self.name, self.size = f"{uuid.uuid4().hex}{suffix}", 0
        self.out = system.open_output_stream(f"{path}/{self.name}", compression=None)

    def add(self, data: bytes) -> tuple[int, int]:
        at = self.size
        self.out.write(data)
        self.size += len(data)
        return at, len(data)


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A gzip member with one WARC record: the response, or a revisit with the response's HTTP header only."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:x-page:{uuid.uuid4() if page_id is None else page_id}>"), ("WARC-Date", date)]
    if url is not None:
        fields.append(("WARC-Target-URI", "".join(c if c > " " else f"%{ord(c):02X}" for c in url)))
    fields.append(("WARC-Payload-Digest", f"sha256:{digest}"))
    if refers_to is None:
        block += payload
    else:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), ("WARC-Refers-To", f"<urn:x-page:{refers_to}>")]
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=1, mtime=0)


def parse_record(data: bytes) -> dict:
    """The fields of a record written by ``record_bytes``, with length and digest of its full payload."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == "response" and (len(payload) != length or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda name: int(text) if (text := fields.get(name, "")[12:-1]).lstrip("-").isdigit() else None
    return {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "payload_bytes": length, "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"), "payload": payload if fields["WARC-Type"] == "response" else None}


_CAPTURES = pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])


def _write_archives(batches: Iterable[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    file = None
    for batch in batches:
        captures = []
        for page_id, url, html, key, digest, refers_to in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            file = file or _NewFile(folder, ".warc.gz")
            at, size = file.add(record_bytes(page_id, url, (html or "").encode(), digest, refers_to, date))
            captures.append((key, NO_ID if page_id is None else page_id, file.name, at, size))
            if file.size >= ARCHIVE_BYTES:
                file = file.out.close()
        if captures:
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*captures, strict=True), _CAPTURES, strict=True)], schema=_CAPTURES)
    if file:
        file.out.close()


def _write_index(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    file, lines, directory = None, [], []

    def block() -> None:
        directory.append([*lines[0][:2], *file.add(zlib.compress(json.dumps(lines).encode()))])
        lines.clear()

    for batch in batches:
        for line in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            file = file or _NewFile(folder, ".idx")
            lines.append(line)
            if len(lines) == BLOCK_LINES:
                block()
    if file:
        if lines:
            block()
        at, size = file.add(zlib.compress(json.dumps(directory).encode()))
        file.out.close()
        yield pa.RecordBatch.from_pylist([{"key": directory[0][0], "page_id": directory[0][1], "file": file.name, "offset": at, "length": size}], schema=_CAPTURES)


@dataclass
class CaptureIndex:
    """The index files in key order: their first lines and where their directories lie."""

    folder: str
    first: list[tuple[str, int]]
    directories: list[tuple[str, int, int]]
    archive_bytes: int


def write_archive(pages: DataFrame, folder: str, date: str = "2018-10-17T00:00:00Z") -> CaptureIndex:
    """Write a WARC record for every row of ``pages`` (page_id, url, html) and index the records.

    The payload is the html in UTF-8; null is empty. Of equal payloads of 100
    bytes or more, the one with the smallest page_id is written and the others
    become revisit records that refer to it. Rows with a null page_id are
    always written in full. The driver gets one row per index file.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html", url_key(F.col("url")).alias("key"), F.sha2(payload, 256).alias("digest"))
    keys = stored(pages.where(F.octet_length(payload) >= REVISIT_FROM_BYTES).where("page_id is not null").select("page_id", "digest").distinct(), "payloads")
    originals = stored(keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1"), "originals")
    revisits = keys.join(originals, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to")
    typed = pages.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "key", "digest", "refers_to")
    schema = "key string, page_id bigint, file string, offset bigint, length bigint"
    captures = stored(typed.mapInArrow(lambda batches: _write_archives(batches, folder, date), schema), "captures")
    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    files = stored(ordered.mapInArrow(lambda batches: _write_index(batches, folder), schema), "index-files").collect()
    files.sort(key=lambda row: (row["key"].encode(), row["page_id"]))
    return CaptureIndex(folder, [(row["key"].encode(), row["page_id"]) for row in files], [(row["file"], row["offset"], row["length"]) for row in files], captures.agg(F.sum("length")).first()[0] or 0)


class _Reader:
    """Range reads of a folder's files; the files and index blocks read last stay open."""

    def __init__(self, folder: str):
        self.system, self.path = open_folder(folder)
        self.file = lru_cache(64)(lambda name: self.system.open_input_file(f"{self.path}/{name}"))
        self.lines = lru_cache(16)(self._lines)

    def read(self, name: str, at: int, size: int) -> bytes:
        return self.file(name).read_at(size, at)

    def _lines(self, name: str, at: int, size: int) -> tuple[list[tuple[bytes, int]], list[list]]:
        lines = json.loads(zlib.decompress(self.read(name, at, size)))
        return [(line[0].encode(), line[1]) for line in lines], lines

    def captures(self, index: CaptureIndex, wanted: tuple[bytes, int]) -> Iterator[tuple[str, int, int]]:
        """Archive file, offset and length of each capture with this key and page id."""
        for i in range(max(0, bisect_left(index.first, wanted) - 1), bisect_right(index.first, wanted)):
            name = index.directories[i][0]
            first, blocks = self.lines(*index.directories[i])
            for _, _, at, size in blocks[max(0, bisect_left(first, wanted) - 1) : bisect_right(first, wanted)]:
                keys, lines = self.lines(name, at, size)
                for line in lines[bisect_left(keys, wanted) : bisect_right(keys, wanted)]:
                    yield tuple(line[2:])


_RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def _read(batches: Iterable[pa.RecordBatch], index: CaptureIndex, with_payload: bool) -> Iterator[pa.RecordBatch]:
    reader = _Reader(index.folder)
    for batch in batches:
        records, size = [], 0
        for key, page_id in zip(batch.column("key").to_pylist(), batch.column("page_id").to_pylist(), strict=True):
            for place in reader.captures(index, (key.encode(), page_id)):
                record = parse_record(reader.read(*place))
                if not with_payload:
                    record["payload"] = None
                size += len(record["payload"] or b"")
                records.append(record)
            if size > 16 << 20:
                yield pa.RecordBatch.from_pylist(records, schema=_RECORDS)
                records, size = [], 0
        yield pa.RecordBatch.from_pylist(records, schema=_RECORDS)


def read_captures(index: CaptureIndex, wanted: DataFrame, with_payload: bool = True) -> DataFrame:
    """Look up pages (page_id, url) in an archive and read their records.

    Returns page_id, url, payload_bytes, payload_digest (SHA-256), record_type,
    refers_to and payload for every record of a wanted page; pages that were
    not archived give no row, and repeated requests count once. Revisit records
    have no payload of their own. Damaged records fail the job.
    """
    page_id = F.coalesce(F.col("page_id").cast("bigint"), F.lit(NO_ID))
    keys = wanted.select(url_key(F.col("url")).alias("key"), page_id.alias("page_id")).distinct()
    shared = wanted.sparkSession.sparkContext.broadcast(index)
    ordered = keys.repartitionByRange(1 + index.archive_bytes // BYTES_PER_READER, "key", "page_id").sortWithinPartitions("key", "page_id")
    schema = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"
    return ordered.mapInArrow(lambda batches: _read(batches, shared.value, with_payload), schema)
