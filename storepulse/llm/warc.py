"""Web archives (WARC) as a Spark data source.

    register(spark)
    spark.read.format("warc").load(folder).where("record_type = 'response'")
    records.write.format("warc").mode("append").save(folder)

Archives are gzip files with one member per record. The reader cuts large
files into byte ranges and begins each at the next member. It inflates the
headers of a record first. Conditions on header columns are checked there, and
the payload is inflated only if the record passes and the query's schema has
the column ``payload``.

The writer notes the length of each member in its gzip header, so a reader can
pass over it without inflating it. Each writing task makes files with names of
their own; a manifest that is written at the end names those that count, so
files of failed attempts are never read.
"""

from __future__ import annotations

import base64
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "record_date": "WARC-Date",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_length long, payload binary"
LENGTH_HEADER = "X-Payload-Length"
MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 16
END_OF_HEADERS = b"\r\n\r\n"
MANIFEST = "_manifest-"


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The store that holds ``path``, and the path in it."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def gzip_member(record: bytes) -> bytes:
    """``record`` as a gzip member that tells its own length and that of the record in the extra field ``sl``."""
    deflate = zlib.compressobj(6, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = deflate.compress(record) + deflate.flush()
    length = 10 + 14 + len(body) + 8
    head = MAGIC + b"\x04\0\0\0\0\0\xff" + struct.pack("<H2sHII", 12, b"sl", 8, length, len(record) & 0xFFFFFFFF)
    return head + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def record_bytes(row: Row) -> bytes:
    """A row of the schema as a WARC record; a missing payload is an empty one."""
    values = row.asDict()
    payload = bytes(values.get("payload") or b"")
    lines = ["WARC/1.1"]
    for name, header in HEADERS.items():
        value = values.get(name)
        if name == "payload_digest" and value:
            value = "sha1:" + base64.b32encode(bytes.fromhex(value)).decode()
        if value is not None:
            lines.append(f"{header}: " + " ".join(str(value).split()))
    if values.get("payload_length") is not None:
        lines.append(f"{LENGTH_HEADER}: {values['payload_length']}")
    lines.append(f"Content-Length: {len(payload)}")
    return "\r\n".join(lines).encode() + END_OF_HEADERS + payload + END_OF_HEADERS


def parse_headers(head: bytes) -> dict[str, str]:
    """Header names in lower case with their values."""
    pairs = (line.split(":", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def header_values(headers: dict[str, str]) -> dict[str, str | int | None]:
    """The schema's header columns; a base-32 SHA-1 digest becomes lower-case hex."""
    found: dict[str, str | int | None] = {name: headers.get(header.lower()) for name, header in HEADERS.items()}
    digest = str(found["payload_digest"] or "")
    if digest.startswith("sha1:") and len(digest) == 37:
        found["payload_digest"] = base64.b32decode(digest[5:].upper()).hex()
    length = headers.get(LENGTH_HEADER.lower())
    found["payload_length"] = int(length) if length else None
    return found


class Member:
    """One record of an archive, inflated no further than asked."""

    def __init__(self, file, start: int, packed: bool) -> None:
        self.file, self.start, self.packed = file, start, packed
        self.inflate = zlib.decompressobj(zlib.MAX_WBITS | 16)
        self.taken, self.data, self.ended = 0, bytearray(), False
        self.length = None

    def _more(self, keep: bool = True) -> None:
        self.file.seek(self.start + self.taken)
        chunk = self.file.read(CHUNK)
        if not self.taken and self.packed and chunk[3:4] == b"\x04" and chunk[12:14] == b"sl":
            self.length = struct.unpack_from("<I", chunk, 16)[0]
        self.taken += len(chunk)
        self.ended = not chunk
        if self.packed:
            chunk = self.inflate.decompress(chunk)
            self.taken -= len(self.inflate.unused_data)
            self.ended |= self.inflate.eof
        if keep:
            self.data += chunk

    def headers(self) -> dict[str, str] | None:
        """The record's headers, or None at the end of the archive."""
        while (end := self.data.find(END_OF_HEADERS)) < 0:
            if self.ended:
                return None
            self._more()
        self.body = end + len(END_OF_HEADERS)
        found = parse_headers(bytes(self.data[:end]))
        self.size = int(found.get("content-length", 0))
        return found

    def payload(self) -> bytes:
        """The record's block, without the HTTP headers that come before a stored response."""
        while len(self.data) < self.body + self.size and not self.ended:
            self._more()
        return bytes(self.data[self.body : self.body + self.size])

    def end(self) -> int:
        """Where the next record begins."""
        if not self.packed:
            return self.start + self.body + self.size + len(END_OF_HEADERS)
        if self.length:
            return self.start + self.length
        while not self.ended:
            self._more(keep=False)
        return self.start + self.taken


def first_member(file, start: int, end: int) -> int | None:
    """The first place from ``start`` on, before ``end``, where a gzip member with a WARC record begins."""
    at, window = start, b""
    while at < end + len(MAGIC):
        file.seek(at)
        window = file.read(CHUNK)
        found = window.find(MAGIC)
        while found >= 0 and at + found < end:
            file.seek(at + found)
            try:
                if zlib.decompressobj(zlib.MAX_WBITS | 16).decompress(file.read(4096), 5) == b"WARC/":
                    return at + found
            except zlib.error:
                pass  # these three bytes lie inside compressed data
            found = window.find(MAGIC, found + 1)
        if len(window) < CHUNK:
            return None
        at += CHUNK - len(MAGIC) + 1
    return None


@dataclass
class ByteRange(InputPartition):
    """The records that begin in a part of a file."""

    path: str
    start: int
    end: int


class WarcReader(DataSourceReader):
    """Reads records; see the module's description."""

    def __init__(self, schema: StructType, options: dict[str, str]) -> None:
        self.columns = schema.names
        self.path = options["path"]
        self.split_bytes = int(options.get("split_bytes", 64 << 20))
        self.wanted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.wanted.append((f.attribute[0], frozenset([f.value] if isinstance(f, EqualTo) else f.value)))
            else:
                yield f

    def partitions(self) -> list[ByteRange]:
        store, folder = filesystem(self.path)
        info = store.get_file_info(folder)
        files = [info] if info.type == fs.FileType.File else store.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        manifests = [f for f in files if f.base_name.startswith(MANIFEST)]
        if manifests:
            named = set()
            for manifest in manifests:
                with store.open_input_stream(manifest.path) as lines:
                    named.update(lines.read().decode().split())
            files = [f for f in files if f.base_name in named]
        ranges = []
        for f in sorted((f for f in files if f.base_name.endswith((".warc", ".warc.gz"))), key=lambda f: f.path):
            step = self.split_bytes if f.path.endswith(".gz") else max(1, f.size)
            ranges += [ByteRange(f.path, start, min(start + step, f.size)) for start in range(0, f.size, step)]
        return ranges or [ByteRange("", 0, 0)]

    def read(self, partition: ByteRange) -> Iterator[tuple]:
        if not partition.end:
            return
        store, _ = filesystem(self.path)
        packed = partition.path.endswith(".gz")
        with store.open_input_file(partition.path) as file:
            at = first_member(file, partition.start, partition.end) if packed else partition.start
            while at is not None and at < partition.end:
                member = Member(file, at, packed)
                headers = member.headers()
                if headers is None:
                    return
                values = header_values(headers)
                if all(values[name] in allowed for name, allowed in self.wanted):
                    if "payload" in self.columns:
                        payload = member.payload()
                        if str(values["content_type"]).startswith("application/http"):
                            payload = payload.partition(END_OF_HEADERS)[2]
                        values["payload"] = payload
                    yield tuple(values[name] for name in self.columns)
                at = member.end()


@dataclass
class Written(WriterCommitMessage):
    """The file of one writing task."""

    name: str


class WarcWriter(DataSourceWriter):
    """Writes one archive file per task."""

    def __init__(self, options: dict[str, str]) -> None:
        self.path = options["path"]

    def write(self, iterator: Iterator[Row]) -> Written:
        store, folder = filesystem(self.path)
        store.create_dir(folder, recursive=True)
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for row in iterator:
                out.write(gzip_member(record_bytes(row)))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = filesystem(self.path)
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/{MANIFEST}{uuid.uuid4().hex}", compression=None) as out:
            out.write("\n".join(m.name for m in messages if m).encode())

    def abort(self, messages: list[Written | None]) -> None:
        """Nothing names the files of a failed job, so readers pass them over."""


class WarcSource(DataSource):
    """The data source ``warc``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to: write with mode 'append'")
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to the session, with conditions passed down to the reader."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html", min_bytes: int = 1000) -> DataFrame:
    """A WARC record for each row of ``pages``, to be written with the format ``warc``.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the largest key is stored as a response. The others revisit it and have no
    payload of their own. A null text is an empty payload. Rows that repeat the
    largest key are each a response, and so are rows with a null key. Other
    columns are left out.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("target_uri"), payload.alias("payload"))
    rows = rows.withColumn("payload_digest", F.sha1("payload")).withColumn("payload_length", F.length("payload").cast("long"))
    last = (
        rows.where(F.col("payload_length") >= min_bytes)
        .groupBy(F.col("payload_digest").alias("digest"))
        .agg(F.max("key").alias("last"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    joined = rows.join(last, F.col("payload_digest") == F.col("digest"), "left")
    revisit = F.coalesce(F.col("key") < F.col("last"), F.lit(False))
    record_id = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    return joined.select(
        record_id(F.col("key")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.when(revisit, record_id(F.col("last"))).alias("refers_to"),
        "payload_digest",
        F.lit("text/html; charset=utf-8").alias("content_type"),
        "payload_length",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def page_key(record_id: str) -> Column:
    """The page's key in a record id that ``page_records`` made, null if it had none."""
    return F.regexp_extract(record_id, "^<urn:page:(.*)>$", 1).try_cast("long")
