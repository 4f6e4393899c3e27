"""Exact k-means on whole numbers with dictionaries of subvectors.

The dimensions are cut into short blocks.  Within a chunk of vectors each block takes few
distinct values, so a chunk is stored as a dictionary of these subvectors per block and a code
per vector.  A round computes the distance of every distinct subvector to every centroid once
and adds up the distances of a vector by its codes.  The sums of a cluster follow in the same
way, from how often it holds each code.  All arithmetic is on 64-bit integers, so the result does
not depend on how the vectors are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.llm.vectors import in_steps, summed, whole_vectors
from termsift.session import stored

CHUNK = 16_384
CHUNKS = pa.schema([("ids", pa.list_(pa.int64())), ("codes", pa.list_(pa.int32())),
                    ("dictionaries", pa.list_(pa.list_(pa.int64())))])
CHUNKS_DDL = "ids array<long>, codes array<int>, dictionaries array<array<long>>"
OUTPUT = ("vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")


class Chunk:
    """Vectors as one dictionary of subvectors per block of dimensions, and their codes."""

    def __init__(self, ids: pa.Array, codes: np.ndarray, dictionaries: list[np.ndarray]):
        self.ids, self.codes, self.dictionaries = ids, codes, dictionaries

    @classmethod
    def encoded(cls, ids: pa.Array, vectors: np.ndarray, block: int) -> Chunk:
        codes, dictionaries = [], []
        for start in range(0, vectors.shape[1], block):
            distinct, code = np.unique(vectors[:, start:start + block], axis=0, return_inverse=True)
            dictionaries.append(distinct)
            codes.append(code.ravel().astype(np.int32))
        return cls(ids, np.array(codes), dictionaries)

    def as_batch(self) -> pa.RecordBatch:
        """The chunk as a single row."""
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        ends = np.cumsum([0, *(d.size for d in self.dictionaries)], dtype=np.int32)
        entries = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([d.ravel() for d in self.dictionaries])))
        return pa.RecordBatch.from_arrays([one(self.ids), one(pa.array(self.codes.ravel())), one(entries)], schema=CHUNKS)

    @classmethod
    def from_batch(cls, batch: pa.RecordBatch, row: int, widths: list[int]) -> Chunk:
        ids, codes, dictionaries = (batch.column(name)[row].values for name in CHUNKS.names)
        return cls(ids, codes.to_numpy().reshape(len(widths), -1),
                   [dictionaries[i].values.to_numpy().reshape(-1, width) for i, width in enumerate(widths)])

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cluster and squared distance of every vector; of equally near centroids the first."""
        distances, start = np.zeros((len(self.ids), len(centroids)), np.int64), 0
        for code, distinct in zip(self.codes, self.dictionaries):
            apart = distinct[:, None, :] - centroids[None, :, start:start + distinct.shape[1]]
            distances += (apart * apart).sum(axis=2)[code]
            start += distinct.shape[1]
        cluster = distances.argmin(axis=1)
        return cluster, distances[np.arange(len(cluster)), cluster]

    def sums(self, cluster: np.ndarray, k: int) -> np.ndarray:
        """Per cluster the sum of its vectors and, last, their number."""
        out = []
        for code, distinct in zip(self.codes, self.dictionaries):
            held = np.bincount(cluster * len(distinct) + code, minlength=k * len(distinct)).reshape(k, -1)
            out.append(held @ distinct)
        return np.hstack([*out, np.bincount(cluster, minlength=k)[:, None]])


def widths_of(length: int, block: int) -> list[int]:
    return [min(block, length - start) for start in range(0, length, block)]


def encode(rows: DataFrame, length: int, scale: float, block: int) -> DataFrame:
    """Chunks of ``rows (vec_id, vector)``: each a row of ids, codes and dictionaries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[pa.Array, np.ndarray]] = []

        def chunk() -> pa.RecordBatch:
            made = Chunk.encoded(pa.concat_arrays([ids for ids, _ in waiting]), np.vstack([v for _, v in waiting]), block)
            waiting.clear()
            return made.as_batch()

        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK):
                part = batch.slice(start, CHUNK)
                if sum(len(ids) for ids, _ in waiting) + part.num_rows > CHUNK:
                    yield chunk()
                waiting.append((part.column("vec_id"), in_steps(part.column("vector"), scale)))
        if waiting:
            yield chunk()

    return rows.mapInArrow(run, CHUNKS_DDL)


def first_centroids(rows: DataFrame, k: int, seed: int, scale: float) -> np.ndarray:
    """The vectors with the ``k`` smallest SHA-256 of ``seed:vec_id``; equal ids by their vectors."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = rows.select(key.alias("key"), "vector").orderBy("key", "vector").limit(k).toArrow()
    return in_steps(first.column("vector").combine_chunks(), scale) if first.num_rows else np.empty((0, 0), np.int64)


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, length: int = 64, scale: float = 64, seed: int = 1,
            block: int = 2, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The cluster of every vector after ``rounds`` rounds, its squared distance to the centroid, the
    sum of these distances over the cluster and over all vectors, and a digest of the centroid.

    Entries are measured in whole steps, ``floor(scale * entry)``.  A round assigns every vector to
    the nearest centroid, the first of equally near ones, and moves each centroid to the floor of
    its vectors' mean; a centroid without vectors stays.  ``centroid_sha256`` digests the centroid's
    entries as decimal numbers joined by commas.

    Vectors of another length, null vectors and those with null or non-finite entries are left out.
    Repeated rows and null ids stay.  Fewer than ``k`` vectors give as many centroids as there are
    vectors, and none give no rows.
    """
    rows = whole_vectors(vectors, length, id_col, vector_col)
    centroids = first_centroids(rows, k, seed, scale)
    if not len(centroids):
        return rows.sparkSession.createDataFrame([], OUTPUT)
    k, widths = len(centroids), widths_of(length, block)
    chunks = stored(encode(rows, length, scale, block), "subvectors")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
        return (Chunk.from_batch(batch, row, widths) for batch in batches for row in range(batch.num_rows))

    def cluster_sums(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        parts = [chunk.sums(chunk.nearest(centroids)[0], k) for chunk in read(batches)]
        return sum(parts) if parts else None

    def cluster_inertia(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        total = np.zeros(k, np.int64)
        for chunk in read(batches):
            np.add.at(total, *chunk.nearest(centroids))
        return total

    for _ in range(rounds):
        sums = summed(chunks, cluster_sums, "long").reshape(k, -1)
        held = sums[:, -1:]
        centroids = np.where(held > 0, sums[:, :-1] // np.maximum(held, 1), centroids)
    inertia = summed(chunks, cluster_inertia, "long")
    digests = np.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in read(batches):
            at, distance = chunk.nearest(centroids)
            yield pa.RecordBatch.from_pydict({
                "vec_id": chunk.ids, "cluster": pa.array(at.astype(np.int32)), "distance": pa.array(distance),
                "cluster_inertia": pa.array(inertia[at]), "inertia": pa.array(np.full(len(at), inertia.sum())),
                "centroid_sha256": pa.array(digests[at])})

    return chunks.mapInArrow(run, OUTPUT)
