"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

Documents are linked when their 64-bit fingerprints differ in at most three bits.  To find
all such pairs without comparing all documents, every fingerprint is entered in 15 tables
under the bits that the table's mask keeps.  The masks follow from a linear code: bit i has
a non-zero vector v(i) of four bits, and the mask of w keeps the bits whose v(i) has an odd
overlap with w.  For any three bits there is a w that drops all of them, so every pair within
the radius meets in some table, although each key has about 34 of the 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.llm.components import components
from termsift.llm.rows import id_and_text, per_batch
from termsift.session import stored

BITS, RADIUS = 64, 3
# Most fingerprints of a bucket that are compared directly; larger buckets get longer keys.
# Not under 128, which is what a bucket of the longest keys can hold.
COMPARED = 2048
SLICE = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of all word shingles of a text, repeats included."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    windows = (map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle
               else [b" ".join(words)])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, windows, repeat(42)), dtype="<u8")
    ones = sum(np.unpackbits(hashes[i:i + SLICE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
               for i in range(0, len(hashes), SLICE))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def covering_masks(kept: int = 0, radius: int = RADIUS) -> list[int]:
    """Masks that keep the bits of ``kept`` and about half of the others, such that any
    ``radius`` of the others are dropped together by some mask."""
    free = [b for b in range(BITS) if not kept >> b & 1]
    vectors = 2 ** (radius + 1) - 1
    return [kept | sum(1 << b for i, b in enumerate(free) if (i % vectors + 1 & w).bit_count() & 1)
            for w in range(1, vectors + 1)]


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def links_within(prints: np.ndarray, ids: np.ndarray, radius: int = RADIUS) -> Iterator[tuple[int, int]]:
    """Links that connect what a chain of close fingerprints connects: one per fingerprint at
    most, from the smallest id of its chain."""
    order = np.argsort(ids)
    prints, ids = prints[order], ids[order]
    left = np.arange(1, len(ids))
    first, frontier = 0, np.array([0])
    while len(left):
        near = np.zeros(len(left), dtype=bool)
        for i in range(0, len(frontier), 64):
            near |= (np.bitwise_count(prints[frontier[i:i + 64], None] ^ prints[None, left]) <= radius).any(axis=0)
        frontier, left = left[near], left[~near]
        for i in frontier:
            yield int(ids[first]), int(ids[i])
        if not len(frontier) and len(left):
            first, frontier, left = left[0], left[:1], left[1:]


def close_links(prints: DataFrame) -> DataFrame:
    """``(a, b)`` doc_id links among distinct fingerprints ``(print, doc_id)``.

    Buckets of more than ``COMPARED`` fingerprints are never gathered: their members are entered
    again under longer keys, by masks that cover the bits left.  The third keys have 57 bits or
    more, so a bucket then holds 128 distinct fingerprints at most and nothing is left out.
    """
    spark = prints.sparkSession
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(rows: dict[str, list]) -> dict[str, list]:
        found = [link for bucket in rows["members"] for link in links_within(
            np.array([m["print"] for m in bucket], dtype="i8").view("u8"), np.array([m["doc_id"] for m in bucket], dtype="i8"))]
        return {"a": [a for a, _ in found], "b": [b for _, b in found]}

    masks = covering_masks()
    entered = prints.select("print", "doc_id", F.explode(F.array(*(F.lit(signed(m)) for m in masks))).alias("mask"))
    links = []
    while True:
        entered = entered.withColumn("key", F.col("print").bitwiseAND(F.col("mask")))
        sizes = stored(entered.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1"), "bucket-sizes")
        members = entered.join(sizes, ["mask", "key"])
        links.append(members.where(F.col("n") <= COMPARED).groupBy("mask", "key")
                     .agg(F.collect_list(F.struct("print", "doc_id")).alias("members")).select("members")
                     .mapInArrow(per_batch(compare, schema), "a long, b long"))
        crowded = {row["mask"] for row in sizes.where(F.col("n") > COMPARED).select("mask").distinct().collect()}
        if not crowded:
            break
        finer = spark.createDataFrame([(m, signed(n)) for m in crowded for n in covering_masks(m % (1 << BITS))], "mask long, next long")
        entered = stored(members.where(F.col("n") > COMPARED).join(F.broadcast(finer), "mask")
                         .select("print", "doc_id", F.col("next").alias("mask")).distinct(), "crowded-buckets")
    found = links[0]
    for more in links[1:]:
        found = found.unionByName(more)
    return found.distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per row of ``docs``.

    ``fingerprint`` has 16 hexadecimal digits.  ``component_id`` is the smallest doc_id that a
    chain of links reaches.  Null and blank texts have fingerprint zero and are linked like any
    other; rows without doc_id get a fingerprint and the component of their equals, if any.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("print", pa.int64())])
    prints = stored(id_and_text(docs).mapInArrow(per_batch(lambda rows: {
        "doc_id": rows["doc_id"], "print": [fingerprint(t, shingle) for t in rows["text"]]}, schema), "doc_id long, print long"),
        "fingerprints")
    distinct = stored(prints.where("doc_id IS NOT NULL").groupBy("print").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    roots = components(close_links(distinct))
    named = stored(distinct.withColumnRenamed("doc_id", "node").join(roots, "node", "left")
                   .select("print", F.coalesce("root", "node").alias("component_id")), "fingerprint-components")
    return prints.join(named, "print", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
