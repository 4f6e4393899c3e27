"""Packing whole documents into as few windows as possible with a grouping genetic algorithm.

The texts are encoded once and stored in pieces.  Only the lengths of the pieces take part in the
search.  They are dealt evenly to problems of bounded size, and each problem is solved by several
islands: populations of packings that evolve on different tasks.  A child takes over whole
well-filled windows from one parent and keeps the windows of the other that hold none of the same
pieces.  Pieces that have lost their window go where they fit best.  After each epoch every
island hands its best packing to the next one.  A problem is settled once a packing reaches the
lower bound for the number of windows.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.llm.byte_ids import byte_encoder
from termsift.llm.rows import id_and_text, slices
from termsift.session import stored

PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids_crc32", pa.int64()), ("ids", pa.binary())])
PIECES_DDL = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
Bins = list[list[int]]


def cut(docs: DataFrame, vocabulary: str, window: int, end_id: int) -> DataFrame:
    """The encoded documents, cut into windows from their end if they are longer than one."""
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoder(vocabulary).encode
        for rows in slices(batches, 256):
            out = []
            for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text")):
                ids = encode(text.as_py()) + end
                total = len(ids) // 4
                bounds = [0, *range(total % window or window, total + 1, window)]
                for piece, (start, stop) in enumerate(zip(bounds, bounds[1:])):
                    part = ids[4 * start:4 * stop]
                    out.append((doc_id, piece, start, stop - start, zlib.crc32(part), part))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), PIECES)], schema=PIECES)

    return id_and_text(docs).mapInArrow(run, PIECES_DDL)


def fewest(sizes: np.ndarray, window: int) -> int:
    """A lower bound for the number of windows.

    For any small size s, pieces over ``window - s`` share their window with no piece of s or
    more, pieces over half a window need one each, and what the latter leave free limits how many
    of the others fit beside them.
    """
    best = -(-int(sizes.sum()) // window)
    for s in np.unique(sizes[2 * sizes <= window]):
        alone = int((sizes > window - s).sum())
        large = sizes[(2 * sizes > window) & (sizes <= window - s)]
        small = int(sizes[(2 * sizes <= window) & (sizes >= s)].sum())
        left = small - (len(large) * window - int(large.sum()))
        best = max(best, alone + len(large) + max(0, -(-left // window)))
    return max(best, int((2 * sizes > window).sum()))


def place(bins: Bins, items: list[int], sizes: list[int], window: int) -> Bins:
    """Puts ``items``, in the given order, into the fullest of ``bins`` they fit in, or a new one."""
    by_room: dict[int, Bins] = {}
    rooms = 0  # bit r is set while a window has room for exactly r
    for held in bins:
        room = window - sum(map(sizes.__getitem__, held))
        by_room.setdefault(room, []).append(held)
        rooms |= 1 << room
    for item in items:
        size = sizes[item]
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            held = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, held = window, []
            bins.append(held)
        held.append(item)
        by_room.setdefault(room - size, []).append(held)
        rooms |= 1 << (room - size)
    return bins


def cost(bins: Bins, sizes: list[int], window: int) -> tuple[int, float]:
    """Fewer windows are better, and of as many those that are unevenly filled: they leave more room."""
    return len(bins), -sum((sum(map(sizes.__getitem__, held)) / window) ** 2 for held in bins)


def child(giver: Bins, keeper: Bins, sizes: list[int], window: int, rng: random.Random) -> Bins:
    """Windows of ``giver`` injected into ``keeper``."""
    filled = sorted(giver, key=lambda held: -sum(map(sizes.__getitem__, held)))
    given = rng.sample(filled[:len(filled) // 2 + 1], len(filled) // 4 + 1)
    taken = set().union(*given)
    kept = [held for held in keeper if taken.isdisjoint(held)]
    # A few of the emptiest windows are dissolved too, so that their pieces can fill others.
    kept.sort(key=lambda held: sum(map(sizes.__getitem__, held)))
    kept = kept[rng.randrange(1 + len(kept) // 16):]
    placed = taken.union(*kept)
    # Sizes fall, up to a little disorder that makes children differ.
    free = sorted((i for i in range(len(sizes)) if i not in placed), key=lambda i: -sizes[i] * rng.uniform(0.9, 1))
    return place([list(held) for held in (*given, *kept)], free, sizes, window)


def evolve(sizes: list[int], population: list[Bins], window: int, children: int, members: int, bound: int,
           rng: random.Random) -> list[Bins]:
    """The population after ``children`` births, best packing first.  Stops at the lower bound."""
    falling = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    ranked = [(cost(bins, sizes, window), n, bins) for n, bins in enumerate(population or [place([], falling, sizes, window)])]
    ranked.sort()
    while len(ranked) < members and ranked[0][0][0] > bound:
        bins = place([], sorted(falling, key=lambda i: -sizes[i] * rng.uniform(0.7, 1)), sizes, window)
        ranked.append((cost(bins, sizes, window), len(ranked), bins))
    for birth in range(children):
        ranked.sort()
        if ranked[0][0][0] <= bound or len(ranked) < 2:
            break
        a, b = sorted(rng.sample(range(len(ranked)), 2))
        bins = child(ranked[a][2], ranked[b][2], sizes, window, rng)
        made = cost(bins, sizes, window)
        if made < ranked[-1][0] and all(made != other[0] for other in ranked):
            ranked[-1] = (made, members + birth, bins)
    return [bins for _, _, bins in sorted(ranked)[:members]]


ISLANDS = pa.schema([("problem", pa.int64()), ("island", pa.int32()), ("windows", pa.int64()), ("settled", pa.bool_()),
                     ("sizes", pa.list_(pa.int32())), ("population", pa.list_(pa.list_(pa.int32())))])
ISLANDS_DDL = ("problem long, island int, windows long, settled boolean, sizes array<int>, "
               "population array<array<int>>")


def epoch(islands: DataFrame, turn: int, window: int, children: int, members: int) -> DataFrame:
    """Evolves every island once.  A packing is stored as the number of each piece's window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes, population = row["sizes"], []
                for numbers in row["population"]:
                    bins: Bins = [[] for _ in range(max(numbers) + 1)]
                    for item, number in enumerate(numbers):
                        bins[number].append(item)
                    population.append(bins)
                bound = fewest(np.array(sizes), window)
                rng = random.Random(f"{row['problem']} {row['island']} {turn}")
                found = evolve(sizes, population, window, children, members, bound, rng)
                numbered = np.zeros((len(found), len(sizes)), np.int32)
                for n, bins in enumerate(found):
                    for number, held in enumerate(bins):
                        numbered[n, held] = number
                yield pa.RecordBatch.from_pylist([row | {
                    "windows": len(found[0]), "settled": len(found[0]) <= bound, "population": list(numbered)}], schema=ISLANDS)

    return islands.mapInArrow(run, ISLANDS_DDL)


def search(problems: DataFrame, window: int, islands: int, epochs: int, children: int, members: int) -> DataFrame:
    """``(problem, packing)``: the number of each piece's window in the best packing found for
    ``problems (problem, sizes)``."""
    spread = problems.sparkSession.sparkContext.defaultParallelism
    none = F.array().cast("array<array<int>>")
    world = problems.select("problem", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
                            F.lit(0).cast("long").alias("windows"), F.lit(False).alias("settled"), "sizes", none.alias("population"))
    best = []
    for turn in range(epochs):
        world = stored(epoch(world.repartition(spread, "problem", "island"), turn, window, children, members), "islands")
        best.append(world.select("problem", "windows", "island", F.get("population", F.lit(0)).alias("packing"), F.lit(turn).alias("turn")))
        # The best packing of an island moves on to the next; one settled island settles the problem.
        settled = world.where("settled").select("problem").distinct()
        moved = world.select("problem", ((F.col("island") + 1) % islands).alias("island"), F.get("population", F.lit(0)).alias("guest"))
        world = world.join(settled, "problem", "left_anti").join(moved, ["problem", "island"]).select(
            "problem", "island", "windows", "settled", "sizes", F.array_append("population", F.col("guest")).alias("population"))
    every = best[0]
    for other in best[1:]:
        every = every.unionByName(other)
    return every.groupBy("problem").agg(F.min_by("packing", F.struct("windows", "turn", "island")).alias("packing"))


def places_in_windows(packed: DataFrame) -> DataFrame:
    """``(key, sequence_id, offset)`` of every piece, from rows of ``(problem, keys, sizes, packing)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                problem = batch.column("problem")[row].as_py()
                keys, sizes, packing = (batch.column(c)[row].values.to_numpy() for c in ("keys", "sizes", "packing"))
                by_window = np.argsort(packing, kind="stable")
                before = np.cumsum(sizes[by_window]) - sizes[by_window]
                number = packing[by_window]
                first = np.searchsorted(number, number)  # where the piece's window begins
                yield pa.RecordBatch.from_pydict({
                    "key": pa.array(keys[by_window]), "sequence_id": pa.array(2 * ((problem << 24) + number.astype(np.int64)) + 1),
                    "offset": pa.array((before - before[first]).astype(np.int64))})

    return packed.select("problem", "keys", "sizes", "packing").mapInArrow(run, "key long, sequence_id long, offset long")


def pack(docs: DataFrame, vocabulary: str, window: int = 2048, end_id: int = 0, problem: int = 2048, islands: int = 3,
         epochs: int = 3, children: int = 40, members: int = 8) -> DataFrame:
    """One row per piece of a document: its place in the document and in a window, and its ids.

    ``vocabulary`` is the content of a byte-level ``tokenizers`` file.  ``end_id`` closes every
    document, so a null or empty text is one id.  Documents of at most ``window`` ids stay whole; of
    longer ones the first piece may be shorter than a window.  ``start`` counts the document's ids before
    the piece, ``offset`` those of the window.  ``ids`` holds little-endian unsigned 32-bit
    integers and ``ids_crc32`` their checksum.  About ``problem`` pieces are packed together.  Rows with
    the same doc_id are packed as separate documents; a null doc_id stays null.
    """
    pieces = stored(cut(docs, vocabulary, window, end_id).select(F.monotonically_increasing_id().alias("key"), "*"), "pieces")
    short = pieces.where(F.col("length") < window).select("key", "length")
    problems = max(1, -(-short.count() // problem))
    # The key holds the number of the task and of the row.  Rows are dealt in turn, from another problem for each task.
    task, row = F.shiftright("key", 33), F.col("key").bitwiseAND(F.lit((1 << 33) - 1))
    dealt = stored(short.groupBy(F.pmod(row + F.xxhash64(task), F.lit(problems)).alias("problem")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("length").cast("int").alias("size"), "key"))).alias("items"))
        .select("problem", F.col("items.size").alias("sizes"), F.col("items.key").alias("keys")), "packing-problems")
    found = search(dealt.select("problem", "sizes"), window, islands, epochs, children, members)
    places = places_in_windows(dealt.join(found, "problem"))
    whole = pieces.where(F.col("length") == window).select("*", (2 * F.col("key")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return pieces.where(F.col("length") < window).join(places, "key").unionByName(whole).drop("key")
