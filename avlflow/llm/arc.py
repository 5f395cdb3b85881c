"""Convert ARC archives, the older web archive format, to WARC, and read WARC archives.

An ARC record is a header line, whose fields depend on the file's version, and as many
bytes as the line declares.  The converter works out what WARC wants and ARC lacks:
record ids, record types, dates in ISO form and digests.  Payloads that were archived
before become revisit records, which name the first one instead of repeating it.

Archives are read whole by a task, one after the other, and uncompressed as a stream;
by custom they stay near 100 MB.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Fields after the URL in a record's header line, by the version of the file.
VERSION_FIELDS = {
    b"1": ("ip", "date", "mime", "length"),
    b"2": ("ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}

# Smaller payloads are always written out: a revisit record would save nothing.
REVISIT_BYTES = 100

# The HTTP header that carries the number of a record at its source.
SOURCE_HEADER = "X-Source-Id"

_RECORD = (
    "record_id string, url string, ip string, date string, mime string, source_id long, "
    "payload_bytes long, payload_sha256 string, truncated boolean, head int, block binary"
)
_DAMAGE = "path string, place long, damage string, bytes long"
_WARC = "record_type string, record_id string, refers_to string, url string, date string, source_id long, payload_bytes long, payload_sha256 string"


def _stream(content: bytes) -> io.BufferedIOBase:
    raw = io.BytesIO(content)
    return gzip.open(raw) if content[:2] == b"\x1f\x8b" else raw


def _http_head(block: bytes) -> int:
    """Bytes before an HTTP message's payload."""
    end = block.find(b"\r\n\r\n") if block.startswith(b"HTTP/") else -4
    return len(block) if end == -1 else end + 4


def _source_id(head: bytes) -> int | None:
    found = re.search(rb"(?im)^%s: *(-?\d+)\r?$" % SOURCE_HEADER.encode(), head)
    return int(found[1]) if found else None


class _Reader:
    """A stream that takes back what was read too far."""

    def __init__(self, stream: io.BufferedIOBase):
        self.stream, self.held, self.at = stream, io.BytesIO(), 0

    def _count(self, data: bytes) -> bytes:
        self.at += len(data)
        return data

    def read(self, size: int) -> bytes:
        held = self.held.read(size)
        return self._count(held + self.stream.read(size - len(held)))

    def line(self) -> bytes:
        held = self.held.readline()
        return self._count(held if held.endswith(b"\n") else held + self.stream.readline())

    def take_back(self, data: bytes) -> None:
        self.held = io.BytesIO(data + self.held.read())
        self.at -= len(data)


def _header(line: bytes, fields: tuple[str, ...]) -> dict[str, str] | None:
    """A record's header fields, or None where the line can't be one."""
    url, *values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields))
    header = dict(zip(fields, values), url=url)
    fits = len(values) == len(fields) and all(header[name].isascii() and header[name].isdigit() for name in ("date", "length"))
    return header if fits else None


def _starts_record(line: bytes, fields: tuple[str, ...]) -> bool:
    return line.startswith(b"filedesc://") or _header(line, fields) is not None


def _up_to_next_record(reader: _Reader, fields: tuple[str, ...]) -> bytes:
    lines = []
    while line := reader.line():
        if _starts_record(line, fields):
            reader.take_back(line)
            break
        lines.append(line)
    return b"".join(lines)


def _block(reader: _Reader, size: int, fields: tuple[str, ...]) -> tuple[bytes, bool]:
    """The content of a record, and whether its declared size was right.

    It was if an empty line, another record or the end of the file follows.  Otherwise the content ends at the next header.
    """
    block = reader.read(size)
    line = reader.line()
    reader.take_back(line)
    if len(block) == size and (not line.strip() or _starts_record(line, fields)):
        return block, True
    reader.take_back(block)
    found = _up_to_next_record(reader, fields)
    # A line feed parts the records.
    return (found if found == block else found.removesuffix(b"\n")), False


def read_arc(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes, str]]:
    """Records of an ARC file: place, header fields, content, and damage.

    Damage is empty for a sound record, ``length`` where the declared length was wrong or the file ends
    too early, and ``header`` for a stretch without a readable header, which has no fields.
    Reading goes on at the next header.  A header cut by line breaks in its URL is put together again.
    """
    reader, fields = _Reader(_stream(content)), VERSION_FIELDS[b"1"]
    while line := reader.line():
        start = reader.at - len(line)
        if not line.strip():
            continue
        if line.startswith(b"filedesc://"):
            # The first record describes the file; its second line starts with the version.
            size = line.split()[-1]
            about = reader.read(int(size)) if size.isdigit() else _up_to_next_record(reader, fields)
            fields = VERSION_FIELDS.get(about[:1], fields)
            continue
        header = _header(line, fields)
        if not header:
            broken = line + _up_to_next_record(reader, fields)
            following = reader.line()
            header = _header(following, fields)
            if not header or re.match(r"[A-Za-z][\w+.-]*:", header["url"]) or not re.match(rb"[A-Za-z][\w+.-]*:", broken):
                reader.take_back(following)
                yield start, {}, broken, "header"
                continue
            header["url"] = broken.decode("utf-8", "replace").replace("\r", "%0D").replace("\n", "%0A") + header["url"]
        block, sound = _block(reader, int(header["length"]), fields)
        yield start, header, block, "" if sound else "length"


def arc_records(archives: DataFrame) -> DataFrame:
    """Parse ARC files, given as rows of Spark's ``binaryFile`` source, into one row per record.

    Stretches without a readable header are left out; ``damaged_parts`` lists them.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                rows, held = [], 0
                for place, header, block, damage in read_arc(content.as_py()):
                    if not header:
                        continue
                    head = _http_head(block)
                    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{path.as_py().rsplit('/', 1)[-1]}#{place}")
                    digest = hashlib.sha256(memoryview(block)[head:]).hexdigest()
                    about = (header["url"], header["ip"], header["date"], header["mime"], _source_id(block[:head]))
                    rows.append((f"urn:uuid:{name}", *about, len(block) - head, digest, damage == "length", head, block))
                    held += len(block)
                    if held > 4 << 20:
                        yield _batch(rows, _RECORD)
                        rows, held = [], 0
                yield _batch(rows, _RECORD)

    return archives.select("path", "content").mapInArrow(parse, _RECORD)


def damaged_parts(archives: DataFrame) -> DataFrame:
    """Where ARC files (``binaryFile`` rows) are damaged: ``path, place, damage, bytes``, as ``read_arc`` tells them."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                yield _batch([(path.as_py(), place, damage, len(block)) for place, _, block, damage in read_arc(content.as_py()) if damage], _DAMAGE)

    return archives.select("path", "content").mapInArrow(parse, _DAMAGE)


_ARROW = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary()}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(field.split() for field in schema.split(", ")))
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, _ARROW[k]) for c, k in zip(columns, kinds)], names)


def find_revisits(records: DataFrame) -> DataFrame:
    """Records whose payload the record with the smallest source id already has: ``record_id, first``."""
    slim = records.select("record_id", "url", "date", "source_id", "payload_sha256", "payload_bytes").where(F.col("payload_bytes") >= REVISIT_BYTES).checkpoint()
    order = F.coalesce("source_id", F.lit(2**63 - 1)).alias("order")
    firsts = slim.groupBy("payload_sha256").agg(F.min(F.struct(order, "record_id", "url", "date")).alias("first"), F.count("*").alias("n")).where("n > 1")
    return slim.join(firsts, "payload_sha256").where(F.col("record_id") != F.col("first.record_id")).select("record_id", F.col("first").dropFields("order").alias("first"))


def _iso(date: str) -> str:
    """A 14-digit date; missing digits count as the start of their period."""
    date = date + "00000101000000"[len(date) :]
    return f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z"


def _warc_record(row: dict) -> bytes:
    first, block, http = row["first"], row["block"], row["block"].startswith(b"HTTP/")
    lines = [
        ("WARC-Type", "revisit" if first else "response" if http else "resource"),
        ("WARC-Record-ID", f"<{row['record_id']}>"),
        ("WARC-Date", _iso(row["date"])),
        ("WARC-Target-URI", row["url"]),
        ("WARC-IP-Address", row["ip"]),
        ("WARC-Payload-Digest", f"sha256:{row['payload_sha256']}"),
        ("WARC-Payload-Length", row["payload_bytes"]),  # an extension: a revisit would lose it
        ("Content-Type", "application/http; msgtype=response" if http else row["mime"]),
    ]
    if first:
        block = block[: row["head"]]
        lines += [
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            ("WARC-Refers-To", f"<{first['record_id']}>"),
            ("WARC-Refers-To-Target-URI", first["url"]),
            ("WARC-Refers-To-Date", _iso(first["date"])),
        ]
    if row["truncated"]:
        lines.append(("WARC-Truncated", "length"))
    lines.append(("Content-Length", len(block)))
    return b"".join([b"WARC/1.1\r\n", *(f"{k}: {v}\r\n".encode() for k, v in lines), b"\r\n", block, b"\r\n\r\n"])


def convert_to_warc(archives: DataFrame, path: str) -> None:
    """Write the records of ARC files (``binaryFile`` rows) as gzipped WARC files to a new folder."""
    records = arc_records(archives)
    joined = records.join(find_revisits(records), "record_id", "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Spark's text writer ends each row with the last line feed.
            for at in range(0, len(batch), 256):
                yield pa.RecordBatch.from_arrays([pa.array([_warc_record(r)[:-1] for r in batch.slice(at, 256).to_pylist()], pa.binary())], ["record"])

    lines = joined.mapInArrow(write, "record binary").select(F.col("record").cast("string"))
    lines.write.option("compression", "gzip").option("lineSep", "\n").text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files in a folder, payload lengths and digests taken from the payloads themselves.

    A revisit has no payload; its header tells both.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                stream, rows = _stream(content.as_py()), []
                while line := stream.readline():
                    if not line.startswith(b"WARC/"):
                        continue
                    fields = {}
                    while line := stream.readline().rstrip(b"\r\n"):
                        name, _, value = line.decode("utf-8", "replace").partition(":")
                        fields[name.lower()] = value.strip()
                    block = stream.read(int(fields["content-length"]))
                    head = _http_head(block)
                    size, digest = len(block) - head, hashlib.sha256(memoryview(block)[head:]).hexdigest()
                    if fields["warc-type"] == "revisit":
                        size, digest = int(fields["warc-payload-length"]), fields["warc-payload-digest"].partition(":")[2]
                    refers_to = fields.get("warc-refers-to", "").strip("<>") or None
                    about = (fields.get("warc-target-uri"), fields.get("warc-date"), _source_id(block[:head]))
                    rows.append((fields["warc-type"], fields["warc-record-id"].strip("<>"), refers_to, *about, size, digest))
                yield _batch(rows, _WARC)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, _WARC)


def payload_report(warc: DataFrame) -> DataFrame:
    """Per record: source id, payload length and digest, type, and for a revisit the source id it refers to."""
    targets = warc.where("record_type <> 'revisit'").select(F.col("record_id").alias("refers_to"), F.col("source_id").alias("refers_to_source"))
    return warc.join(targets, "refers_to", "left").select("source_id", "payload_bytes", "payload_sha256", "record_type", "refers_to_source")
