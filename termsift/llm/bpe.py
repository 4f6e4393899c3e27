"""Byte-pair encoding and decoding of whole texts.

A text is split into words by the vocabulary's pattern, and each word is merged on its own.
A word holds two short arrays: the boundaries of its parts and the rank of each adjacent
pair.  The lowest rank is found by scanning, its boundary is deleted, and the ranks beside it
are looked up again.  Scanning is quickest for short words.  Longer ones keep their ranks in
a heap, as the time of the scan grows with the square of the length.
"""

from __future__ import annotations

import functools
import heapq
import json

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from termsift.llm.rows import id_and_text, per_batch

PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# A space between two others, or a last one after another: here pieces are not independent.
RUN_OF_SPACES = regex.compile(r"\p{White_Space} (?:\p{White_Space}|\Z)")
SHORT = 256
KEPT_PIECES = 300_000
NONE = 1 << 60


def byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary: itself
    where it is visible, else the next free one from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairs(dict):
    """Vocabulary and merge ranks; maps a piece of text to its ids (32-bit little-endian)."""

    def __init__(self, spec: str):
        super().__init__()
        names, parsed = byte_names(), json.loads(spec)
        as_bytes = lambda token: bytes(names[c] for c in token)
        model = parsed["model"]
        self.ids = {as_bytes(token): i for token, i in model["vocab"].items() if all(c in names for c in token)}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(as_bytes(a), as_bytes(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.first = {a + b: rank for (a, b), rank in self.ranks.items() if len(a) == len(b) == 1}
        self.added = {t["content"]: t["id"] for t in parsed.get("added_tokens") or []}
        self.tokens = {i: token for token, i in self.ids.items()} | {i: t.encode() for t, i in self.added.items()}
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.words = regex.compile(PATTERN)

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word."""
        if len(word) > SHORT:
            return self.merge_long(word)
        ranks, bounds = self.ranks, list(range(len(word) + 1))
        first = self.first.get
        adjacent = [first(word[i:i + 2], NONE) for i in range(len(word) - 1)]
        while adjacent and (lowest := min(adjacent)) != NONE:
            i = adjacent.index(lowest)
            del adjacent[i], bounds[i + 1]
            if i < len(adjacent):
                adjacent[i] = ranks.get((word[bounds[i]:bounds[i + 1]], word[bounds[i + 1]:bounds[i + 2]]), NONE)
            if i:
                adjacent[i - 1] = ranks.get((word[bounds[i - 1]:bounds[i]], word[bounds[i]:bounds[i + 1]]), NONE)
        return [self.ids[word[a:b]] for a, b in zip(bounds, bounds[1:])]

    def merge_long(self, word: bytes) -> list[int]:
        """The same merges with a heap of ranks; ``after`` and ``before`` link the parts."""
        n = len(word)
        after, before = list(range(1, n + 2)), list(range(-1, n))
        rank = lambda a: self.ranks.get((word[a:after[a]], word[after[a]:after[after[a]]]), NONE) if after[a] < n else NONE
        heap = [(r, a, a + 1, a + 2) for a in range(n - 1) if (r := rank(a)) != NONE]
        heapq.heapify(heap)
        gone = bytearray(n)
        while heap:
            _, a, middle, end = heapq.heappop(heap)
            if gone[a] or after[a] != middle or gone[middle] or after[middle] != end:
                continue
            gone[middle], after[a] = 1, end
            if end < n:
                before[end] = a
            for start in (before[a], a):
                if start >= 0 and (r := rank(start)) != NONE:
                    heapq.heappush(heap, (r, start, after[start], after[after[start]]))
        parts, a = [], 0
        while a < n:
            parts.append(self.ids[word[a:after[a]]])
            a = after[a]
        return parts

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= KEPT_PIECES:
            self.clear()
        words = self.words.findall(piece)
        if len(words) == 1:
            ids = np.array(self.merge(piece.encode()), dtype="<u4").tobytes()
        else:
            ids = b"".join([self[word] for word in words])
            if len(words) > 2:  # seldom seen again
                return ids
        self[piece] = ids
        return ids

    def encode_plain(self, text: str) -> bytes:
        if RUN_OF_SPACES.search(text):
            return b"".join(map(self.__getitem__, self.words.findall(text)))
        first, *rest = text.split(" ")
        return (self[first] if first else b"") + b"".join([self[" " + piece] for piece in rest])

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; none for null.  Strings of added tokens become those tokens."""
        if not text:
            return b""
        if self.split_added is None or not any(t in text for t in self.added):
            return self.encode_plain(text)
        return b"".join(self.added[part].to_bytes(4, "little") if part in self.added else self.encode_plain(part)
                        for part in self.split_added.split(text) if part)

    def decode(self, ids: bytes) -> str:
        """Text of ids; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode("utf-8", "replace")


@functools.lru_cache(maxsize=1)
def byte_pairs(spec: str) -> BytePairs:
    """One vocabulary per Python worker, kept between its tasks."""
    return BytePairs(spec)


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``(doc_id, ids)``, one row per row of ``docs``: the ids of its whole text as
    little-endian unsigned 32-bit integers.

    ``vocabulary`` is the content of a byte-level ``tokenizers`` file.  A null or empty text
    has no ids; repeated rows and null doc_ids are kept.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])
    return id_and_text(docs).mapInArrow(per_batch(lambda rows: {
        "doc_id": rows["doc_id"], "ids": list(map(byte_pairs(vocabulary).encode, rows["text"]))}, schema),
        "doc_id long, ids binary")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``(doc_id, ids, text)``: the text that the ids of :func:`encode` stand for."""
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("text", pa.string())])
    return encoded.select("doc_id", "ids").mapInArrow(per_batch(lambda rows: rows | {
        "text": [byte_pairs(vocabulary).decode(ids or b"") for ids in rows["ids"]]}, schema),
        "doc_id long, ids binary, text string")
