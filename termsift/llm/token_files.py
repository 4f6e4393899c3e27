"""Token ids in seekable Zstandard files, and their reader.

A file is a row of independent Zstandard frames, each with the ids of some documents in
ascending doc_id order.  Two skippable frames close it: an index of the documents of each
frame, and a seek table in the public Zstandard seekable format, with the sizes and a
checksum of each frame.  A reader therefore decompresses only the frames that hold the
documents it was asked for, and any Zstandard tool can decompress the whole file.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsift.llm.rows import file_at, id_and_text, shared_folder
from termsift.llm.word_ids import encoder
from termsift.session import stored

SEEK_TABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = 0x184D2A50
FRAME_IDS = 1 << 17
NO_ID = -(1 << 63)  # stands for a null doc_id, which sorts first in Spark too
ENTRY = struct.Struct("<III")
PLACE = struct.Struct("<qqq")


def write_file(uri: str, documents: Iterator[tuple[int | None, bytes]], level: int = 1) -> tuple[int, int]:
    """Writes ``(doc_id, ids)`` in the order given; returns the numbers of documents and ids."""
    fs, path = file_at(uri)
    compressor = zstandard.ZstdCompressor(level=level)
    seek, index, held, waiting = [], [], [], 0
    n_documents = n_ids = 0
    with fs.open_output_stream(path, compression=None) as out:
        def close_frame() -> None:
            doc_ids = np.array([NO_ID if i is None else i for i, _ in held], dtype="<i8")
            lengths = np.array([len(ids) // 4 for _, ids in held], dtype="<i8")
            data = b"".join([struct.pack("<q", len(held)), doc_ids.tobytes(), lengths.tobytes(), *(ids for _, ids in held)])
            frame = compressor.compress(data)
            out.write(frame)
            seek.append(ENTRY.pack(len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
            index.append(PLACE.pack(int(doc_ids[0]), int(doc_ids[-1]), n_ids - waiting))
            held.clear()

        for doc_id, ids in documents:
            held.append((doc_id, ids))
            n_documents, n_ids, waiting = n_documents + 1, n_ids + len(ids) // 4, waiting + len(ids) // 4
            if waiting >= FRAME_IDS:
                close_frame()
                waiting = 0
        if held:
            close_frame()
        out.write(struct.pack("<II", INDEX, PLACE.size * len(index)) + b"".join(index))
        out.write(struct.pack("<II", SEEK_TABLE, ENTRY.size * len(seek) + 9) + b"".join(seek)
                  + struct.pack("<IBI", len(seek), 1 << 7, SEEKABLE))
    return n_documents, n_ids


def read_file(uri: str, wanted: list[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """``(doc_id, start, ids)`` of all documents, or of those ``wanted``.  ``start`` counts the
    ids before a document in this file.  Damaged files raise ``ValueError``."""
    fs, path = file_at(uri)
    with fs.open_input_file(path) as file:
        size = file.size()
        file.seek(size - 9)
        frames, _, magic = struct.unpack("<IBI", file.read(9))
        table = ENTRY.size * frames + 17
        tail = table + PLACE.size * frames + 8
        if magic != SEEKABLE or tail > size:
            raise ValueError(f"{uri}: no seek table")
        file.seek(size - tail)
        data = file.read(tail)
        places = list(PLACE.iter_unpack(data[8:8 + PLACE.size * frames]))
        entries = list(ENTRY.iter_unpack(data[-table + 8:-9]))
        ordered = None if wanted is None else np.unique(np.array(wanted, dtype="i8"))
        position = 0
        for (packed, unpacked, checksum), (first, last, start) in zip(entries, places):
            if ordered is None or np.searchsorted(ordered, first) < np.searchsorted(ordered, last, "right"):
                file.seek(position)
                frame = zstandard.ZstdDecompressor().decompress(file.read(packed))
                if len(frame) != unpacked or xxhash.xxh64_intdigest(frame) & 0xFFFFFFFF != checksum:
                    raise ValueError(f"{uri}: frame at {position} is damaged")
                n = struct.unpack_from("<q", frame)[0]
                doc_ids, lengths = np.frombuffer(frame, "<i8", 2 * n, 8).reshape(2, n).tolist()
                at = 8 + 16 * n
                for doc_id, length in zip(doc_ids, lengths):
                    if ordered is None or doc_id in ordered:
                        yield None if doc_id == NO_ID else doc_id, start, frame[at:at + 4 * length]
                    at, start = at + 4 * length, start + length
            position += packed


def write(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Writes the ids of all documents in ascending doc_id order to files in the shared folder.

    Returns one row per file, ``(shard, path, documents, n_ids, start)``: files follow each
    other in the order of ``shard``, and ``start`` counts the ids in the files before.
    ``tokenizer`` is the content of a ``tokenizers`` file; ``end_id`` closes every document, so a
    null or empty text is one id.  Null doc_ids come first; rows that share a doc_id are kept,
    in any order.  A task that is run again writes new files, and only those of the finished
    attempt are listed.
    """
    folder = shared_folder(docs.sparkSession, "token-files")
    end = end_id.to_bytes(4, "little")
    schema = pa.schema([("shard", pa.int32()), ("path", pa.string()), ("documents", pa.int64()), ("n_ids", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard = encoder(tokenizer).encode, TaskContext.get().partitionId()
        documents = ((doc_id, encode(text.as_py()) + end) for batch in batches
                     for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")))
        first = next(documents, None)
        if first is not None:
            path = f"{folder}/{shard:06d}-{uuid.uuid4().hex[:8]}.tokens.zst"
            counts = write_file(path, (d for part in ([first], documents) for d in part))
            yield pa.RecordBatch.from_pylist([{"shard": shard, "path": path, "documents": counts[0], "n_ids": counts[1]}], schema=schema)

    files = stored(id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
                   .mapInArrow(run, "shard int, path string, documents long, n_ids long"), "token-file-list")
    before = F.sum("n_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    return files.withColumn("start", F.coalesce(before, F.lit(0)))


def read(files: DataFrame, doc_ids: list[int] | None = None) -> DataFrame:
    """``(doc_id, start, ids)`` of the documents in the files of :func:`write`, or of those in
    ``doc_ids``.  ``start`` counts the ids of all documents before, in all files."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                rows: list[dict] = []
                for doc_id, start, ids in read_file(file["path"], doc_ids):
                    rows.append({"doc_id": doc_id, "start": start + file["start"], "ids": ids})
                    if len(rows) == 2048:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows.clear()
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return files.repartition(max(1, files.count())).mapInArrow(run, "doc_id long, start long, ids binary")
