"""Packing token sequences into windows of one length with multiway differencing.

Each task packs the documents it reads, so nothing is shuffled.  Whole windows are cut off
long documents.  What remains is gathered into groups of bounded size, and each group is
divided by Karmarkar-Karp differencing: every item starts as a partition with one filled
part, and the two partitions with the largest imbalance are merged so that the fullest parts
of one meet the emptiest of the other.  The windows come out nearly equal.  Whenever the
fullest exceeds the capacity, the group is divided again into more windows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from termsift.llm.rows import id_and_text, slices
from termsift.llm.word_ids import encoder

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                    ("offset", pa.int64()), ("ids", pa.binary())])
PIECES_DDL = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
              "offset long, ids binary")


def differencing(sizes: list[int], k: int) -> list[list[int]]:
    """Divides items into ``k`` parts of nearly equal total size; returns item positions.

    A partition is held as its non-empty parts ``(size, items)``, largest first.
    """
    heap = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    for turn in range(len(sizes), 2 * len(sizes) - 1):
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        shared = max(0, len(a) + len(b) - k)
        apart, meet = len(a) - shared, len(b) - shared
        parts = a[:apart] + b[:meet] + [(x[0] + y[0], x[1] + y[1])
                                        for x, y in zip(a[apart:], reversed(b[meet:]))]
        parts.sort(key=lambda part: -part[0])
        least = parts[-1][0] if len(parts) == k else 0
        heapq.heappush(heap, (least - parts[0][0], turn, parts))
    return [items for _, items in heap[0][2]] if heap else []


def windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Nearly equal windows of at most ``capacity``; no size may exceed it."""
    total = sum(sizes)
    k = -(-total // capacity)
    while True:
        parts = differencing(sizes, k)
        over = max((sum(sizes[i] for i in part) for part in parts), default=0) - capacity
        if over <= 0:
            return parts
        k = max(k + 1, total // (capacity - min(over, capacity // 2) // 2))


def pack(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1,
         largest_piece: int = 512, group: int = 1024) -> DataFrame:
    """One row per piece of a document: its place in the document and in a window, and its ids.

    ``tokenizer`` is the content of a ``tokenizers`` file.  ``end_id`` closes every document, so
    a null or empty text is one id.  ``start`` counts the document's ids before the piece,
    ``offset`` those of the window.  ``ids`` holds little-endian unsigned 32-bit integers.
    What long documents leave over is cut into pieces of at most ``largest_piece``, because
    smaller items balance better; ``group`` pieces are divided at a time.  Rows with the same
    doc_id are packed as separate documents; a null doc_id stays null.
    """
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        sequence = TaskContext.get().partitionId() << 36
        out: list[tuple] = []
        waiting: list[tuple] = []

        def divide() -> None:
            nonlocal sequence
            for items in windows([piece[2] for piece in waiting], window):
                offset = 0
                for i in items:
                    doc_id, start, length, total, ids = waiting[i]
                    out.append((doc_id, start, length, total, sequence, offset, ids))
                    offset += length
                sequence += 1
            waiting.clear()

        def batch() -> pa.RecordBatch:
            made = pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*out), PIECES)], schema=PIECES)
            out.clear()
            return made

        for rows in slices(batches):
            for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text")):
                ids = encode(text.as_py()) + end
                total = len(ids) // 4
                whole = total - total % window
                for start in range(0, whole, window):
                    out.append((doc_id, start, window, total, sequence, 0, ids[4 * start:4 * (start + window)]))
                    sequence += 1
                cuts = -(-(total - whole) // largest_piece)
                bounds = [whole + (total - whole) * i // cuts for i in range(cuts + 1)] if cuts else []
                for start, stop in zip(bounds, bounds[1:]):
                    waiting.append((doc_id, start, stop - start, total, ids[4 * start:4 * stop]))
                if len(waiting) >= group:
                    divide()
                if len(out) >= 1024:
                    yield batch()
        if waiting:
            divide()
        if out:
            yield batch()

    return id_and_text(docs).mapInArrow(run, PIECES_DDL)
