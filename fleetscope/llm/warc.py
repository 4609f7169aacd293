"""Web archives: written with one gzip member per record and read back record by record.

Archives go through Spark's own writer and reader, so any store that Spark
reaches can hold them. Each file is a plain ``.warc.gz`` stream whose last member
is empty and marks the end.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# An empty gzip member: header (magic, deflate, no flags, no time, fastest, unknown system), empty block, CRC and size.
END_MEMBER = bytes([0x1F, 0x8B, 8, 0, 0, 0, 0, 0, 4, 255, 3, 0, 0, 0, 0, 0, 0, 0, 0, 0])
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_FIELDS = "record_id string, record_type string, target_uri string, refers_to string, payload binary, payload_bytes long, payload_digest string, digest_ok boolean"


def gzip_member(data: bytes, level: int = 3) -> bytes:
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def build_record(record_id: str, kind: str, uri: str, date: str, payload: bytes, digest: str, refers_to: str | None = None) -> bytes:
    """One record. A revisit keeps the HTTP header, with the length of the full payload, and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if kind == "response" else b"")
    clean = "".join(c for c in uri if c > " " and c != "\x7f")
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}", f"WARC-Target-URI: {clean}",
             f"WARC-Payload-Digest: sha256:{digest}", f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_members(archive: bytes, step: int = 1 << 16) -> Iterator[bytes]:
    """The content of each gzip member in turn, unpacked ``step`` bytes at a time."""
    at, view = 0, memoryview(archive)
    while at < len(archive):
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if at >= len(archive):
                raise ValueError("the archive ends inside a record")
            piece = view[at:at + step]
            parts.append(unpacker.decompress(piece))
            at += len(piece) - len(unpacker.unused_data)
        yield b"".join(parts)


def _header(data: bytes, start: int) -> tuple[dict[str, str], int]:
    end = data.index(b"\r\n\r\n", start)
    fields = (line.split(":", 1) for line in data[start:end].decode("utf-8").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, v in fields}, end + 4


def read_records(archive: bytes) -> Iterator[tuple]:
    """Records of one archive in order, as RECORD_FIELDS. Each is framed by its content length and checked by its digests.

    A member without a record ends the archive; a record that is cut off or framed wrongly raises ValueError.
    """
    for data in read_members(archive):
        if not data:
            continue
        if not data.startswith(b"WARC/"):
            raise ValueError("a member does not start with a record")
        head, start = _header(data, 0)
        size = int(head["content-length"])
        block = data[start:start + size]
        if len(block) != size or data[start + size:] != b"\r\n\r\n":
            raise ValueError("content length and record differ")
        ok = head.get("warc-block-digest", "").removeprefix("sha256:") == hashlib.sha256(block).hexdigest()
        http, body = _header(block, 0) if block.startswith(b"HTTP/") else ({}, 0)
        payload = block[body:] if head["warc-type"] != "revisit" else None
        digest = head.get("warc-payload-digest", "").removeprefix("sha256:")
        if payload is not None:
            ok &= digest == hashlib.sha256(payload).hexdigest()
        length = int(http.get("content-length", size - body))
        yield (head["warc-record-id"].strip("<>"), head["warc-type"], head.get("warc-target-uri"),
               head.get("warc-refers-to", "").strip("<>") or None, payload, length, digest, ok)


def write_archives(records: DataFrame, folder: str, archive_bytes: int = 16_000_000) -> None:
    """Write rows (record_id, target_uri, date, payload, payload_digest, refers_to) as archives into ``folder``.

    A row with ``refers_to`` becomes a revisit record, any other a response. An archive is closed once it holds
    ``archive_bytes``, so a task keeps about one archive in memory.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for r in (dict(zip(batch.schema.names, row, strict=True)) for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)):
                kind = "response" if r["refers_to"] is None else "revisit"
                held.append(gzip_member(build_record(r["record_id"], kind, r["target_uri"] or "", r["date"], r["payload"] or b"", r["payload_digest"], r["refers_to"])))
                size += len(held[-1])
                if size >= archive_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(held)], pa.binary())], names=["archive"])
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(held)], pa.binary())], names=["archive"])

    columns = ["record_id", "target_uri", "date", "payload", "payload_digest", "refers_to"]
    archives = records.select(*columns).mapInArrow(pack, "archive binary")
    # The text writer copies bytes as they are; what it puts after its one row per file is the closing gzip member.
    (archives.select(F.col("archive").cast("string").alias("value")).write.option("encoding", "ISO-8859-1")
     .option("lineSep", END_MEMBER.decode("latin-1")).option("maxRecordsPerFile", 1).text(folder))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every archive in ``folder``, one row each, in the columns of RECORD_FIELDS."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.string(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]
        names = [x.split()[0] for x in RECORD_FIELDS.split(", ")]

        def made(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

        for batch in batches:
            for archive in batch.column("content"):
                rows, size = [], 0
                for record in read_records(archive.as_py()):
                    rows.append(record)
                    size += len(record[4] or b"")
                    if size > 4_000_000 or len(rows) >= 5_000:
                        yield made(rows)
                        rows, size = [], 0
                if rows:
                    yield made(rows)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(unpack, RECORD_FIELDS)


def archive_pages(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 100) -> None:
    """Archive one record per page; of equal payloads of at least ``least_bytes`` only the smallest key keeps its payload.

    Payloads are the html in UTF-8; null counts as empty. Keys must not repeat with different payloads of equal digest;
    rows with the same key and payload are both written as that key's record.
    """
    html_bytes = F.coalesce(F.encode(html, "UTF-8"), F.lit(b""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("target_uri"), html_bytes.alias("payload"))
    rows = rows.withColumn("payload_digest", F.sha2("payload", 256))
    # Only digests and keys are grouped. A digest that many pages share is combined before the shuffle.
    firsts = rows.where(F.octet_length("payload") >= least_bytes).groupBy("payload_digest").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    identifier = lambda c: F.concat(F.lit("urn:page:"), c.cast("string"))
    date = F.lit("2000-01-01T00:00:00Z")
    joined = rows.join(firsts, "payload_digest", "left")
    write_archives(joined.select(identifier(F.coalesce(F.col("key").cast("string"), F.lit("none"))).alias("record_id"), "target_uri", date.alias("date"), "payload", "payload_digest",
                                 F.when(F.col("first") != F.col("key"), identifier(F.col("first"))).alias("refers_to")), folder)


