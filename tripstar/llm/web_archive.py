"""Converting legacy ARC archives into WARC archives, and reading those.

An ARC file begins with a version block whose last line names the fields of
all record headers: five in version 1, ten in version 2. Each record is a
header line, so many bytes as it declares, and a line feed. The converter
gives every record the identifier, date, type and digests that a WARC record
needs. Records that repeat an earlier payload become revisits.

Archives are files of bounded size that Spark writes and reads whole, so they
can lie in any storage and every file is a task of its own.
"""

from __future__ import annotations

import gzip
import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from io import BytesIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.llm.tables import measured
from tripstar.llm.text import small_batches
from tripstar.session import stored

ARCHIVE_BYTES = 8 << 20  # after so many bytes a new archive begins
LAST_MEMBER = gzip.compress(b"", mtime=0)  # an empty one marks the end of a compressed archive
VERSION_1 = b"URL IP-address Archive-date Content-type Archive-length"
VERSION_2 = b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"

ARC_RECORD = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("ip", T.StringType()), T.StructField("date", T.StringType()),
    T.StructField("content_type", T.StringType()), T.StructField("http_header", T.StringType()),
    T.StructField("payload", T.BinaryType())])


def parse_arc(data: bytes) -> Iterator[tuple[str, str, str, str, str, bytes]]:
    """(url, ip, date, content type, HTTP header, payload) of every record after the version block.

    A header that lacks fields or a record shorter than declared ends the archive with an error.
    """
    at, names = 0, None
    while at < len(data):
        end = data.index(b"\n", at)
        fields = data[at:end].rstrip(b"\r").split(b" ")
        if len(fields) != (names or 5):
            raise ValueError(f"ARC header at byte {at} has {len(fields)} fields")
        body = data[end + 1:end + 1 + int(fields[-1])]
        if len(body) != int(fields[-1]):
            raise ValueError(f"ARC record at byte {at} ends early")
        at = end + 2 + len(body)
        if names is None:
            names = len(body.strip().rsplit(b"\n", 1)[-1].split(b" "))
            continue
        head, gap, payload = body.partition(b"\r\n\r\n") if body.startswith(b"HTTP/") else (b"", b"", body)
        url, ip, date, kind = (f.decode() for f in fields[:4])
        yield url, ip, date, kind, (head + gap).decode("latin-1"), payload


def uncompressed(data: bytes) -> bytes:
    """The contents of all gzip members; read as a stream, since gzip.decompress copies the rest after every member."""
    with gzip.open(BytesIO(data)) as members:
        return members.read()


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    for batch in batches:
        for content in batch.column("content"):
            data = content.as_py()
            yield uncompressed(data) if data.startswith(b"\x1f\x8b") else data


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all ARC files of a folder, of either version, plain or compressed with gzip."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data in _contents(batches):
            rows = list(parse_arc(data))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.binary() if i == 5 else pa.string())
                                              for i in range(6)], ARC_RECORD.names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, ARC_RECORD)


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of the payload in upper-case base 32."""
    return b32encode(sha1(payload).digest()).decode()


def record_id(*parts: str) -> str:
    """The same identifier for the same parts, so that a repeated conversion gives equal archives."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(parts))}>"


def warc_record(url: str, ip: str, date: str, http_header: str, payload: bytes, digest: str, key: str,
                first_key: str | None) -> bytes:
    """A response record, or a revisit record without the payload if an earlier key has the same one."""
    revisit = first_key is not None
    block = http_header.encode("latin-1") + (b"" if revisit else payload)
    day = f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z"
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id(key)}",
             f"WARC-Date: {day}", f"WARC-Target-URI: {url}", f"WARC-IP-Address: {ip}",
             f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Block-Digest: sha1:{payload_digest(block)}",
             f"WARC-Payload-Length: {len(payload)}", f"WARC-Source-Key: {key}"]
    if revisit:
        lines += [f"WARC-Refers-To: {record_id(first_key)}", f"WARC-Refers-To-Source-Key: {first_key}",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_warc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields, by lower-case name, and the block of every record."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = data[at:end].decode().split("\r\n")
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head[1:])}
        start, length = end + 4, int(fields["content-length"])
        yield fields, data[start:start + length]
        at = start + length + 4


def compressed(record: bytes) -> bytes:
    """The record as a gzip member of its own, so that readers can begin at its offset."""
    return gzip.compress(record, compresslevel=6, mtime=0)


def warcinfo_record() -> bytes:
    """The first record of an archive, which says what the others are."""
    block = b"format: WARC File Format 1.1\r\ndescription: converted from ARC\r\n"
    lines = ["WARC/1.1", "WARC-Type: warcinfo", f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>",
             f"WARC-Date: {datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}", "Content-Type: application/warc-fields",
             f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def pack(records: Iterator[bytes], head: bytes = b"") -> Iterator[bytes]:
    """Records joined to archives that each begin with `head` and end after ARCHIVE_BYTES."""
    parts, size = [head], 0
    for record in records:
        parts.append(record)
        size += len(record)
        if size >= ARCHIVE_BYTES:
            yield b"".join(parts)
            parts, size = [head], 0
    if len(parts) > 1:
        yield b"".join(parts)


def write_archives(archives: DataFrame, path: str, end: bytes, compression: str = "none") -> None:
    """Write every row of the one binary column as a file of its own.

    All archives must end with `end`, which the writer puts in place anew.
    """
    content = F.col(archives.columns[0])
    archives.select(F.substring(content, F.lit(1), F.octet_length(content) - len(end)).cast("string")) \
        .write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1").option("lineSep", end.decode("latin-1")) \
        .option("compression", compression).text(path)


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, key: Column) -> None:
    """Write the records of the ARC files of a folder as WARC files into a new folder.

    `key` is a number from the columns of ARC_RECORD that names a record. Of
    records with equal payloads, also empty ones, that with the smallest key
    becomes a response and the others revisit it. Every archive begins with a
    warcinfo record, and every record is compressed by itself. A folder without records
    gives one without archives.
    """
    records = read_arc(spark, arc_path).withColumn("key", key.cast("long")).withColumn("same", F.sha1("payload"))
    repeated = stored(spark, records.groupBy("same").agg(F.min("key").alias("first"), F.count("*").alias("n"))
                      .where("n > 1").drop("n"), "repeated-payloads")
    first = F.when(F.col("first") != F.col("key"), F.col("first")).alias("first")
    marked = records.join(measured(repeated), "same", "left").select(*ARC_RECORD.names, "key", first)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def lines() -> Iterator[bytes]:
            for batch in small_batches(batches, "payload"):
                for url, ip, date, _, header, payload, key, first in zip(*(c.to_pylist() for c in batch.columns)):
                    yield compressed(warc_record(url, ip, date, header, payload, payload_digest(payload), str(key),
                                                 None if first is None else str(first)))

        for archive in pack(lines(), compressed(warcinfo_record())):
            yield pa.RecordBatch.from_arrays([pa.array([archive + LAST_MEMBER], pa.binary())], ["archive"])

    write_archives(marked.mapInArrow(write, "archive binary"), warc_path, LAST_MEMBER)


WARC_RECORD = "key long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files of a folder, with the size and digest of each full payload.

    Those of responses are taken from the payload itself, those of revisits from the header.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data in _contents(batches):
            rows = []
            for fields, block in parse_warc(data):
                if fields["warc-type"] == "warcinfo":
                    continue
                size, digest = int(fields["warc-payload-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
                if fields["warc-type"] == "response":
                    payload = block.partition(b"\r\n\r\n")[2] if block.startswith(b"HTTP/") else block
                    size, digest = len(payload), payload_digest(payload)
                first = fields.get("warc-refers-to-source-key")
                rows.append((int(fields["warc-source-key"]), fields["warc-target-uri"], fields["warc-type"],
                             int(first) if first else None, size, digest))
            types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                                             ["key", "url", "record_type", "refers_to", "payload_bytes", "payload_digest"])

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, WARC_RECORD)
