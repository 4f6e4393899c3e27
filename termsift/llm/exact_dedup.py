"""Exact deduplication of texts with an extendible-hash index on shared files.

Texts are equal when they agree in everything but white space.  Each task first merges the
equal texts it reads, so a text with countless copies moves once per several megabytes of
other texts.  Owner tasks then take ranges of the hash key.  An owner gathers rows up to a
fixed size and works them into its index together, so that a batch reads each bucket and each
file of texts once, however many copies it holds.  A text's bucket is found through a directory
of pointers; a bucket that is too full is split, and the directory doubles when the split needs
one more bit.  Keys that collide are chained in their bucket and told apart by comparing bytes.
Buckets and texts lie in the shared folder: memory holds the directory and one batch.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsift.llm.rows import file_at, shared_folder, slices
from termsift.session import stored

WHITE_SPACE = b" \t\n\x0b\f\r"
BUCKET = 1 << 14
MERGED_BYTES = 8 << 20
WAITING_BYTES = 32 << 20
KEY_RANGES = 1 << 16

ENTRY = np.dtype([("key", "<i8"), ("digest", "V32"), ("file", "<i4"), ("start", "<i8"), ("length", "<i8"),
                  ("points", "<i8"), ("doc_id", "<i8"), ("has_id", "?"), ("rows", "<i8")])


class TaskFiles:
    """Files of one task in the shared folder."""

    def __init__(self, folder: str):
        self.fs, self.base = file_at(f"{folder}/{uuid.uuid4().hex}")
        self.made, self.present = 0, set()

    def create(self) -> tuple[int, pa.NativeFile]:
        """Number and output stream of a new file."""
        self.made += 1
        self.present.add(self.made)
        return self.made, self.fs.open_output_stream(f"{self.base}-{self.made}", compression=None)

    def open(self, number: int) -> pa.NativeFile:
        return self.fs.open_input_file(f"{self.base}-{number}")

    def remove(self, numbers: Iterable[int]) -> None:
        for number in list(numbers):
            self.fs.delete_file(f"{self.base}-{number}")
            self.present.discard(number)


class Bucket:
    """All entries whose keys end in the same ``depth`` bits; ``file`` is None while it has none."""

    def __init__(self, depth: int):
        self.depth, self.file = depth, None


class ExtendibleIndex:
    """Counts the rows of each text and finds the one that stays."""

    def __init__(self, files: TaskFiles, bucket: int = BUCKET, waiting_bytes: int = WAITING_BYTES):
        self.files, self.size, self.limit = files, bucket, waiting_bytes
        self.depth, self.directory = 0, [Bucket(0)]
        self.waiting, self.waiting_bytes = {}, 0
        self.pack, self.unpack = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()

    def add(self, key: int, digest: bytes, text: bytes, points: int, doc_id: int | None, rows: int) -> None:
        """Adds rows with one text; the longest original, then the smallest doc_id, stays."""
        row = self.waiting.get((key, text))
        if row is None:
            self.waiting[key, text] = [digest, points, doc_id, rows]
            self.waiting_bytes += len(text)
            if self.waiting_bytes >= self.limit:
                self.flush()
            return
        if before((points, doc_id), (row[1], row[2])):
            row[1:3] = points, doc_id
        row[3] += rows

    def flush(self) -> None:
        """Works the waiting rows into the buckets."""
        if not self.waiting:
            return
        keys: dict[Bucket, list] = {}
        for row in self.waiting:
            keys.setdefault(self.directory[row[0] & ((1 << self.depth) - 1)], []).append(row)
        known = self.known_texts(keys)
        number, out = self.files.create()
        with out:
            for bucket, rows in keys.items():
                entries, new = self.entries(bucket), []
                places = {(e["file"], e["start"]): i for i, e in self.chained(entries, rows)}
                for key, text in rows:
                    digest, points, doc_id, count = self.waiting[key, text]
                    if (key, text) in known:
                        entry = entries[places[known[key, text]]]
                        if before((points, doc_id), (int(entry["points"]), int(entry["doc_id"]) if entry["has_id"] else None)):
                            entry["points"], entry["doc_id"], entry["has_id"] = points, doc_id or 0, doc_id is not None
                        entry["rows"] += count
                    else:
                        packed = self.pack.compress(text)
                        new.append((key, digest, number, out.tell(), len(packed), points, doc_id or 0, doc_id is not None, count))
                        out.write(packed)
                self.store(bucket, np.concatenate([entries, np.array(new, ENTRY)]))
        self.waiting, self.waiting_bytes = {}, 0

    def known_texts(self, keys: dict[Bucket, list]) -> dict[tuple[int, bytes], tuple[int, int]]:
        """Places of the waiting texts that are in the index, from comparing their bytes."""
        chains: dict[int, list] = {}
        for bucket, rows in keys.items():
            for _, entry in self.chained(self.entries(bucket), rows):
                chains.setdefault(int(entry["file"]), []).append((int(entry["start"]), int(entry["length"]), int(entry["key"])))
        known = {}
        for number, places in chains.items():
            with self.files.open(number) as data:
                for start, length, key in sorted(places):
                    data.seek(start)
                    text = self.unpack.decompress(data.read(length))
                    if (key, text) in self.waiting:
                        known[key, text] = number, start
        return known

    @staticmethod
    def chained(entries: np.ndarray, rows: list) -> Iterator[tuple[int, np.void]]:
        """The entries, with their positions, that share a key with one of the rows."""
        for i in np.flatnonzero(np.isin(entries["key"], np.array([key for key, _ in rows], np.int64))):
            yield i, entries[i]

    def entries(self, bucket: Bucket) -> np.ndarray:
        if bucket.file is None:
            return np.empty(0, ENTRY)
        with self.files.open(bucket.file) as data:
            return np.frombuffer(data.read(), ENTRY).copy()

    def store(self, bucket: Bucket, entries: np.ndarray) -> None:
        """Writes a bucket anew.  One that is too full is dealt out to two by one more bit of its
        keys, unless all of them are equal; the directory doubles if it lacks that bit."""
        if bucket.file is not None:
            self.files.remove([bucket.file])
            bucket.file = None
        if len(entries) > self.size and (entries["key"] != entries["key"][0]).any():
            if bucket.depth == self.depth:
                self.directory += self.directory
                self.depth += 1
            bit = 1 << bucket.depth
            halves = Bucket(bucket.depth + 1), Bucket(bucket.depth + 1)
            for i in range(int(entries["key"][0]) & (bit - 1), len(self.directory), bit):
                self.directory[i] = halves[bool(i & bit)]
            upper = (entries["key"] >> bucket.depth & 1).astype(bool)
            self.store(halves[0], entries[~upper])
            self.store(halves[1], entries[upper])
        elif len(entries):
            bucket.file, out = self.files.create()
            with out:
                out.write(entries.tobytes())

    def groups(self) -> Iterator[np.ndarray]:
        """The entries of all texts, one bucket at a time."""
        self.flush()
        for bucket in dict.fromkeys(self.directory):
            yield self.entries(bucket)


def before(a: tuple[int, int | None], b: tuple[int, int | None]) -> bool:
    """Whether the row ``(code points, doc_id)`` stays rather than another; null ids come last."""
    return (-a[0], a[1] is None, a[1] or 0) < (-b[0], b[1] is None, b[1] or 0)


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without white space; null counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    for c in WHITE_SPACE.decode():
        text = F.replace(text, F.lit(c), F.lit(""))
    return F.sha2(text, 256)


def merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct text, with its digest and the row that stays.  Texts are merged until
    the distinct ones reach a fixed size, then handed on."""
    schema = pa.schema([("key_range", pa.int32()), ("digest", pa.binary()), ("bare", pa.binary()),
                        ("points", pa.int64()), ("doc_id", pa.int64()), ("rows", pa.int64())])

    def merged(found: dict[bytes, list]) -> pa.RecordBatch:
        digests = [hashlib.sha256(bare).digest() for bare in found]
        columns = [int.from_bytes(d[6:8], "little") % KEY_RANGES for d in digests], digests, list(found), *zip(*found.values())
        return pa.RecordBatch.from_arrays([pa.array(c, field.type) for c, field in zip(columns, schema)], schema=schema)

    found, size = {}, 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            text = text.as_py() or ""
            bare = text.encode().translate(None, WHITE_SPACE)
            group = found.get(bare)
            if group is None:
                found[bare] = [len(text), doc_id, 1]
                size += len(bare)
                if size >= MERGED_BYTES:
                    yield merged(found)
                    found, size = {}, 0
                continue
            group[2] += 1
            if before((len(text), doc_id), (group[0], group[1])):
                group[:2] = len(text), doc_id
    if found:
        yield merged(found)


def repeated_texts(docs: DataFrame) -> DataFrame:
    """``(text_sha256, keep_id, group_size)`` of every text that two or more rows share."""
    folder = shared_folder(docs.sparkSession, "text-index")
    schema = pa.schema([("text_sha256", pa.string()), ("keep_id", pa.int64()), ("group_size", pa.int64())])

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = TaskFiles(folder)
        try:
            index = ExtendibleIndex(files)
            for batch in slices(batches):
                for digest, *row in zip(*(batch.column(c).to_pylist() for c in ("digest", "bare", "points", "doc_id", "rows"))):
                    index.add(int.from_bytes(digest[:8], "little", signed=True), digest, *row)
            for entries in index.groups():
                entries = entries[entries["rows"] > 1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([d.tobytes().hex() for d in entries["digest"]], pa.string()),
                     pa.array(entries["doc_id"], pa.int64(), mask=~entries["has_id"]),
                     pa.array(entries["rows"], pa.int64())], schema=schema)
        finally:
            files.remove(files.present)

    merged = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        merge_copies, "key_range int, digest binary, bare binary, points long, doc_id long, rows long")
    return merged.repartition("key_range").mapInArrow(own, "text_sha256 string, keep_id long, group_size long")


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text_sha256, keep_id, group_size`` and ``kept`` added (or replaced).

    A null text counts as empty.  Of equal texts, the row with the most code points, then the
    smallest doc_id, stays.  Rows that share a doc_id are taken as one document and stay or go
    together; a row without doc_id stays only if no row with one has its text and length.
    """
    names = [c for c in docs.columns if c.lower() not in ("text_sha256", "keep_id", "group_size", "kept")]
    repeated = stored(repeated_texts(docs), "repeated-texts")
    keyed = docs.select(*(F.col(f"`{c}`") for c in names), text_digest(F.col("text")).alias("text_sha256"))
    single = F.col("group_size").isNull()
    return keyed.join(repeated, "text_sha256", "left").select(
        *(F.col(f"`{c}`") for c in names), "text_sha256",
        F.when(single, F.col("doc_id")).otherwise(F.col("keep_id")).cast("long").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (single | F.col("keep_id").eqNullSafe(F.col("doc_id"))).alias("kept"))
