"""Web archives compressed with Zstandard: writer, reader and payload deduplication.

An archive starts with a skippable frame that holds a compression dictionary, followed by
one frame per WARC record.  The reader loads the dictionary, decodes frame by frame, and
checks the header, the stated lengths and the payload digest of each record.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.llm.rows import file_at, shared_folder
from termsift.session import stored

DICTIONARY = 0x184D2A5D
DICTIONARY_BYTES, SAMPLES = 16 << 10, 200
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URN = re.compile(r"<urn:page:(-?\d+|none)>")
READ_BYTES = 1 << 14


def urn(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, date: str,
           refers_to: int | None = None) -> bytes:
    """One WARC record.  A revisit holds the HTTP header only, with the payload's length."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", urn(page_id)), ("WARC-Date", date)]
    if url is not None:
        fields.append(("WARC-Target-URI", url.replace("\r", "%0D").replace("\n", "%0A")))
    if revisit:
        fields += [("WARC-Refers-To", urn(refers_to)), ("WARC-Profile", REVISIT_PROFILE)]
    fields += [("WARC-Payload-Digest", f"sha256:{digest}"), ("Content-Type", "application/http; msgtype=response"),
               ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def page_of(record_id: str | None) -> int | None:
    """The page_id within a record id of :func:`record`; None for ids of other writers."""
    own = URN.fullmatch(record_id or "")
    return int(own[1]) if own and own[1] != "none" else None


def parse(data: bytes) -> dict | None:
    """The page a record describes; None for records that hold none, such as ``warcinfo``.

    Archives of other writers are read too: their record ids stay text, and payloads without a SHA-256
    digest get one.  Raises ``ValueError`` where header, lengths or digest are wrong.
    """
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not found or not version.startswith("WARC/1.") or not {"warc-type", "warc-record-id", "content-length"} <= set(fields):
        raise ValueError("not a WARC record")
    record_id, kind = fields["warc-record-id"], fields["warc-type"].lower()
    if fields["content-length"] != str(len(rest) - 4) or rest[-4:] != b"\r\n\r\n":
        raise ValueError(f"{record_id}: wrong record length")
    if kind not in ("response", "revisit"):
        return None
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    sent = re.search(rb"(?mi)^content-length: *(\d+)", http)
    stated = re.fullmatch(r"sha-?256:([0-9a-f]{64})", fields.get("warc-payload-digest", "").lower())
    length, digest = int(sent[1]) if sent else None, stated[1] if stated else None
    if kind == "response":
        actual = hashlib.sha256(payload).hexdigest()
        if length not in (None, len(payload)) or digest not in (None, actual):
            raise ValueError(f"{record_id}: wrong payload")
        length, digest = len(payload), actual
    refers_to = fields.get("warc-refers-to") if kind == "revisit" else None
    return {"page_id": page_of(record_id), "url": fields.get("warc-target-uri"), "payload_bytes": length, "payload_digest": digest,
            "record_type": kind, "refers_to": page_of(refers_to), "payload": payload if kind == "response" else None,
            "record_id": record_id, "refers_to_id": refers_to}


def write_archive(uri: str, records: Iterator[bytes], level: int = 3) -> int:
    """Writes an archive with a dictionary trained on its first records; returns their number."""
    first = [r for _, r in zip(range(SAMPLES), records)]
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:8192] for r in first], k=256, d=8).as_bytes()
    except zstandard.ZstdError:  # too few records, or records too short
        trained = b""
    packer = zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
    fs, path = file_at(uri)
    n = 0
    with fs.open_output_stream(path, compression=None) as out:
        out.write(struct.pack("<II", DICTIONARY, len(trained)) + trained)
        for part in (first, records):
            for n, data in enumerate(part, n + 1):
                out.write(packer.compress(data))
    return n


def read_archive(uri: str) -> Iterator[bytes]:
    """The records of an archive, one frame each."""
    fs, path = file_at(uri)
    with fs.open_input_stream(path, compression=None) as file:
        magic, length = struct.unpack("<II", file.read(8))
        if magic != DICTIONARY:
            raise ValueError(f"{uri}: no dictionary frame")
        trained = file.read(length)
        if trained[:4] == zstandard.FRAME_HEADER:
            trained = zstandard.ZstdDecompressor().decompress(trained)
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
        rest = file.read(READ_BYTES)
        while rest:
            frame, parts = unpacker.decompressobj(), []
            while not frame.eof:
                if not rest:
                    raise ValueError(f"{uri}: ends within a record")
                parts.append(frame.decompress(rest))
                rest = b"" if frame.eof else file.read(READ_BYTES)
            rest = frame.unused_data or file.read(READ_BYTES)
            yield b"".join(parts)


def write(pages: DataFrame, smallest: int = 100) -> DataFrame:
    """Writes ``pages (page_id, url, html)`` to archives in the shared folder; returns one row
    per archive, ``(path, records)``.

    A null html is an empty payload.  Of equal payloads of at least ``smallest`` bytes, the page
    with the smallest page_id becomes a response and the others revisit it.  Rows that repeat
    that page_id are responses too.  Pages without page_id are responses.  A task that is run
    again writes a new archive, and only that of the finished attempt is listed.
    """
    spark = pages.sparkSession
    folder, date = shared_folder(spark, "archives"), datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256))
    # Stored, so Spark knows its size and joins it without moving the pages where it is small.
    repeated = stored(rows.where((F.octet_length("html") >= smallest) & F.col("page_id").isNotNull())
                      .groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                      .where("n > 1").select("digest", "first"), "repeated-payloads")
    marked = rows.join(repeated, "digest", "left").withColumn(
        "refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first")))
    schema = pa.schema([("path", pa.string()), ("records", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record(row["page_id"], row["url"], row["html"].encode(), row["digest"], date, row["refers_to"])
                   for batch in batches for row in batch.to_pylist())
        first = next(records, None)
        if first is not None:
            path = f"{folder}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:8]}.warc.zst"
            n = write_archive(path, (r for part in ([first], records) for r in part))
            yield pa.RecordBatch.from_pylist([{"path": path, "records": n}], schema=schema)

    return stored(marked.select("page_id", "url", "html", "digest", "refers_to")
                  .mapInArrow(run, "path string, records long"), "archive-list")


def read(archives: DataFrame) -> DataFrame:
    """The pages in ``archives (path)``, one row per response or revisit; other records are skipped.

    ``payload`` is null for revisits; their length and digest are those of the page they refer to, where the
    record states them.  ``page_id`` and ``refers_to`` are known for archives of :func:`write` only,
    ``record_id`` and ``refers_to_id`` for all.
    """
    fields = [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
              ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
              ("record_id", pa.string()), ("refers_to_id", pa.string())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column("path").to_pylist()):
            rows: list[dict] = []
            for data in read_archive(path):
                if (page := parse(data)) is not None:
                    rows.append(page)
                if len(rows) == 1024:
                    yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(fields))
                    rows.clear()
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(fields))

    return archives.repartition(max(1, archives.count())).mapInArrow(
        run, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
             "refers_to long, payload binary, record_id string, refers_to_id string")
