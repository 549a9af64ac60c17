"""WARC archives as a Spark data source, ``format("warc")``.

Archives are written with one gzip member per record.  Each member states its
own length in a gzip extra field, so a reader can pass over a record without
inflating it; archives without that field are read as well.  The reader plans
partitions by byte ranges of files, takes filters on header columns from Spark,
reads a record's headers first and inflates a payload only if its record passes
the filters and the payload column is wanted.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

#: Columns of a record and the WARC header each one comes from.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes long, payload binary"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAGIC = b"\x1f\x8b\x08"
_BLOCK = 4 << 20


def write_warc(records: DataFrame, path: str) -> None:
    """Add archives of ``records`` to a folder; it has the columns of ``SCHEMA``.

    payload_digest and payload_bytes are worked out from the payload and may be
    null.  A revisit record keeps both but not its payload.  A null payload is
    empty.  Files appear only once all of them are written.
    """
    records.sparkSession.dataSource.register(WarcSource)
    columns = [F.col(name) for name in records.sparkSession.createDataFrame([], SCHEMA).columns]
    records.select(*columns).write.format("warc").mode("append").save(path)


def read_warc(spark: SparkSession, path: str, *columns: str) -> DataFrame:
    """Records of all ``.warc`` and ``.warc.gz`` files in a folder.

    Name the ``columns`` to read, all of ``SCHEMA`` by default.  The payload is
    null for records without one of their own, such as revisits.
    """
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    schema = spark.createDataFrame([], SCHEMA).select(*columns or "*").schema
    return spark.read.format("warc").schema(schema).load(path)


def archive_pages(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Archive web pages (page_id, url, html), each distinct page only once.

    Of the pages with equal html of at least ``least_bytes`` bytes, the one with
    the least page_id becomes a response record and the others revisit it.  Null
    html counts as empty.
    """
    pages = pages.select("page_id", "url", "html")
    html = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    hashes = pages.select("page_id", F.sha1(html).alias("hash")).where(F.octet_length(html) >= least_bytes)
    firsts = hashes.groupBy("hash").agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages")).where("pages > 1")
    again = hashes.join(firsts, "hash").where("page_id != first_id").select(F.col("page_id").alias("again_id"), "first_id").distinct()
    records = pages.join(again, F.col("page_id") == F.col("again_id"), "left").select(
        F.concat(F.lit("<urn:page:"), F.col("page_id"), F.lit(">")).alias("record_id"),
        F.when(F.col("first_id").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.col("url").cast("string").alias("target_uri"),
        F.concat(F.lit("<urn:page:"), F.col("first_id"), F.lit(">")).alias("refers_to"),
        F.lit(None).cast("string").alias("payload_digest"),
        F.lit(None).cast("long").alias("payload_bytes"),
        html.alias("payload"),
    )
    write_warc(records, path)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Per archived page, what its record's headers say; no payload is inflated."""

    def page(column: str):
        return F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).cast("long")

    records = read_warc(spark, path, "record_id", "record_type", "refers_to", "payload_digest", "payload_bytes")
    return records.where(F.col("record_type").isin("response", "revisit")).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"),
        "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
    )


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], schema.names, int(self.options.get("partitionBytes", 64 << 20)))

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only ever added to a folder")
        return WarcWriter(self.options["path"])


@dataclass
class _Written(WriterCommitMessage):
    file: str


class WarcWriter(DataSourceArrowWriter):
    """Each task writes a hidden file; the commit makes all of them visible."""

    def __init__(self, path: str):
        self.path = path
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        system, folder = _file_system(self.path)
        system.create_dir(folder, recursive=True)
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        with system.open_output_stream(posixpath.join(folder, f"_{name}"), compression=None) as out:
            out.write(_member(f"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:{uuid.uuid4()}>\r\nWARC-Date: {self.date}\r\nContent-Length: 0\r\n\r\n\r\n\r\n".encode()))
            for batch in iterator:
                for k in range(batch.num_rows):
                    out.write(_member(_record({name: batch.column(name)[k].as_py() for name in batch.schema.names}, self.date)))
        return _Written(name)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        system, folder = _file_system(self.path)
        for message in filter(None, messages):
            system.move(posixpath.join(folder, f"_{message.file}"), posixpath.join(folder, message.file))

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        """Hidden files stay behind; readers ignore them."""


@dataclass
class _Range(InputPartition):
    file: str
    low: int
    high: int


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str], partition_bytes: int):
        self.path, self.columns, self.partition_bytes = path, columns, partition_bytes
        self.filters: list[tuple[str, str, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for one in filters:
            name = one.attribute[0] if hasattr(one, "attribute") and len(one.attribute) == 1 else None
            if name in HEADERS and isinstance(one, (EqualTo, StringStartsWith, IsNotNull, In)):
                self.filters.append((HEADERS[name].lower(), type(one).__name__, getattr(one, "value", None)))
            else:
                yield one

    def partitions(self) -> list[InputPartition]:
        system, folder = _file_system(self.path)
        found = []
        for file in system.get_file_info(fs.FileSelector(folder, recursive=True)):
            if file.is_file and re.search(r"\.warc(\.gz)?$", file.path) and not file.base_name.startswith(("_", ".")):
                found += [_Range(file.path, low, low + self.partition_bytes) for low in range(0, file.size, self.partition_bytes)]
        return found

    def read(self, partition: _Range) -> Iterator[pa.RecordBatch]:
        system, _ = _file_system(self.path)
        with system.open_input_file(partition.file) as file:
            rows, size = [], 0
            for row in self._rows(_Window(file), partition):
                rows.append(row)
                size += len(row.get("payload") or b"") + 200
                if size > _BLOCK:
                    yield self._batch(rows)
                    rows, size = [], 0
            if rows:
                yield self._batch(rows)

    def _batch(self, rows: list[dict]) -> pa.RecordBatch:
        kinds = {"payload": pa.binary(), "payload_bytes": pa.int64()}
        return pa.RecordBatch.from_arrays([pa.array([row.get(name) for row in rows], kinds.get(name, pa.string())) for name in self.columns], self.columns)

    def _passes(self, headers: dict[str, str]) -> bool:
        for name, test, value in self.filters:
            own = headers.get(name)
            if own is None or (test == "EqualTo" and own != value) or (test == "In" and own not in value) or (test == "StringStartsWith" and not own.startswith(value)):
                return False
        return True

    def _rows(self, window: _Window, part: _Range) -> Iterator[dict]:
        packed = part.file.endswith(".gz")
        at = _next_record(window, part.low, packed) if part.low else 0
        while at < min(part.high, window.size):
            record = (_Packed if packed else _Plain)(window, at)
            headers = _headers(record.head(b"\r\n\r\n"))
            length = int(headers.get("content-length", 0))
            row = None
            if self._passes(headers):
                row = {name: headers.get(header.lower()) for name, header in HEADERS.items()}
                http = "http" in headers.get("content-type", "")
                if http and ("payload_bytes" in self.columns or "payload" in self.columns):
                    head = record.head(b"\r\n\r\n")
                    stated = _headers(head).get("content-length")
                    row["payload_bytes"] = int(stated) if stated else length - len(head)
                    if "payload" in self.columns and headers.get("warc-type") != "revisit":
                        row["payload"] = record.take(length - len(head))
                elif not http:
                    row["payload_bytes"] = length
                    if "payload" in self.columns:
                        row["payload"] = record.take(length)
            at = record.end(length)
            if row:
                yield row


class _Window:
    """Reads of a file through one block kept in memory."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.size = file, file.size()
        self.low, self.block = 0, b""

    def get(self, at: int, size: int) -> bytes:
        if at < self.low or at + size > self.low + len(self.block):
            self.low, self.block = at, self.file.read_at(max(size, _BLOCK), at)
        return self.block[at - self.low : at - self.low + size]


class _Packed:
    """One gzip member, inflated only as far as it is read."""

    def __init__(self, window: _Window, at: int):
        self.window, self.start, self.at = window, at, at
        self.inflate = zlib.decompressobj(wbits=31)
        self.ready = b""

    def _more(self, size: int) -> bool:
        if self.inflate.eof or self.at >= self.window.size:
            return False
        given = self.inflate.unconsumed_tail or self.window.get(self.at, 16_384)
        before = len(given)
        self.ready += self.inflate.decompress(given, size)
        self.at += before - len(self.inflate.unconsumed_tail) - len(self.inflate.unused_data)
        return True

    def head(self, mark: bytes) -> bytes:
        while mark not in self.ready and self._more(2_048):
            pass
        size = self.ready.find(mark) + len(mark) if mark in self.ready else len(self.ready)
        out, self.ready = self.ready[:size], self.ready[size:]
        return out

    def take(self, size: int) -> bytes:
        parts = [self.ready]
        while (missing := size - sum(map(len, parts))) > 0:
            self.ready = b""
            if not self._more(max(missing, 2_048)):
                break
            parts.append(self.ready)
        whole = b"".join(parts)
        self.ready = whole[size:]
        return whole[:size]

    def end(self, length: int) -> int:
        stated = _stated_length(self.window.get(self.start, 24))
        if stated:
            return self.start + stated
        while self._more(1 << 20):
            self.ready = b""
        return self.at if self.inflate.eof else self.window.size


class _Plain:
    """One record of an archive that is not compressed."""

    def __init__(self, window: _Window, at: int):
        self.window, self.at = window, at
        self.body: int | None = None

    def head(self, mark: bytes) -> bytes:
        size = 4_096
        while mark not in (seen := self.window.get(self.at, size)) and len(seen) == size:
            size *= 2
        out = seen[: seen.find(mark) + len(mark)] if mark in seen else seen
        self.at += len(out)
        if self.body is None:
            self.body = self.at
        return out

    def take(self, size: int) -> bytes:
        return self.window.get(self.at, size)

    def end(self, length: int) -> int:
        return self.body + length + 4


def _next_record(window: _Window, at: int, packed: bool) -> int:
    """Where the first record from ``at`` on begins."""
    mark = _MAGIC if packed else b"WARC/1."
    while at < window.size:
        block = window.get(at, 1 << 20)
        found = block.find(mark)
        if found < 0:
            at += max(1, len(block) - len(mark) + 1)
            continue
        at += found
        if not packed and (at == 0 or window.get(at - 4, 4) == b"\r\n\r\n"):
            return at
        if packed:
            try:
                if zlib.decompressobj(wbits=31).decompress(window.get(at, 4_096), 7) == b"WARC/1.":
                    return at
            except zlib.error:
                pass
        at += 1
    return window.size


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in lines) if colon}


def _record(row: dict, date: str) -> bytes:
    """A record's bytes: WARC headers, HTTP headers and, unless revisited, the payload."""
    payload = row["payload"] or b""
    revisit = row["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    headers = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": row["target_uri"],
        "WARC-Refers-To": row["refers_to"],
        "WARC-Profile": _REVISIT if revisit else None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(body)),
    }
    # A line break inside a value would start another header.
    lines = [f"{name}: {re.sub(r'[\x00-\x1f\x7f]', lambda c: f'%{ord(c[0]):02X}', value)}" for name, value in headers.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + body + b"\r\n\r\n"


def _member(data: bytes) -> bytes:
    """One gzip member with its lengths in an ``sl`` extra field."""
    press = zlib.compressobj(4, zlib.DEFLATED, -15)
    body = press.compress(data) + press.flush()
    size = 24 + len(body) + 8
    if size >= 1 << 32 or len(data) >= 1 << 32:
        return struct.pack("<3sBIBB", _MAGIC, 0, 0, 0, 255) + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)
    head = struct.pack("<3sBIBBH2sHII", _MAGIC, 4, 0, 0, 255, 12, b"sl", 8, size, len(data))
    return head + body + struct.pack("<II", zlib.crc32(data), len(data))


def _stated_length(head: bytes) -> int | None:
    if len(head) == 24 and head[3] & 4 and head[12:16] == b"sl\x08\x00":
        return struct.unpack_from("<I", head, 16)[0]
    return None
