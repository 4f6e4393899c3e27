"""Selecting the best terms of a category without those that occur in the same documents.

Candidates are taken in blocks, best first.  How many documents hold two terms is counted with
bitmaps: within a task, every candidate has one bit per document of a batch, and a pair is one
``AND`` over two bitmaps.  Only a candidate's own category and terms of comparable frequency are paired.
The driver holds one block per unfinished category, never documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.operators.selection import top_terms
from termsift.profiles import DEFAULT_K

DOCUMENTS_AT_A_TIME = 4096
PAIRS_AT_A_TIME = 8192


def held_together(terms: DataFrame, words: list[str], first: np.ndarray, second: np.ndarray) -> dict[int, int]:
    """Per pair ``(words[first[i]], words[second[i]])`` held by any document, the documents that hold both.

    ``terms`` has one row per document with its distinct ``terms``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, both = pa.array(words, pa.string()), np.zeros(len(first), np.int64)
        for whole in batches:
            for start in range(0, whole.num_rows, DOCUMENTS_AT_A_TIME):
                column = whole.slice(start, DOCUMENTS_AT_A_TIME).column("terms")
                at = pc.index_in(column.flatten(), value_set=known).to_numpy(zero_copy_only=False)
                doc = np.repeat(np.arange(len(column)), np.diff(column.offsets.to_numpy()))
                present = np.zeros((len(words), len(column)), bool)
                seen = ~np.isnan(at.astype(float))
                present[at[seen].astype(int), doc[seen]] = True
                bits = np.packbits(present, axis=1)
                for i in range(0, len(first), PAIRS_AT_A_TIME):
                    pair = slice(i, i + PAIRS_AT_A_TIME)
                    both[pair] += np.bitwise_count(bits[first[pair]] & bits[second[pair]]).sum(axis=1, dtype=np.int64)
        found = np.flatnonzero(both)
        yield pa.RecordBatch.from_pydict({"pair": pa.array(found), "n": pa.array(both[found])})

    return {r.pair: r.n for r in terms.select("terms").mapInArrow(run, "pair long, n long")
            .groupBy("pair").agg(F.sum("n").alias("n")).collect()}


def non_redundant(scores: DataFrame, terms: DataFrame, k: int = DEFAULT_K, block: int = 150) -> DataFrame:
    """``(category, term, chi2, rank, full_rank)``: the best ``k`` terms per category of which none is
    redundant with a better one that was kept.

    ``scores (category, term, chi2, n_t)`` is a stored table, ``n_t`` being the documents that hold the term;
    ``terms`` has one row per document of the corpus with its distinct ``terms``.  Two terms are redundant
    if half of the documents with either hold both.
    """
    kept: dict[str, list] = defaultdict(list)
    unfinished, start = None, 0
    while unfinished is None or unfinished:
        rows = top_terms(scores if unfinished is None else scores.where(F.col("category").isin(unfinished)), start + block)
        fresh: dict[str, list] = defaultdict(list)
        for r in rows.where(F.col("rank") > start).orderBy("category", "rank").collect():
            fresh[r.category].append(r)
        words = sorted({r.term for c, new in fresh.items() for r in (*kept[c], *new)})
        number = {w: i for i, w in enumerate(words)}
        pairs = [(number[a.term], number[b.term]) for c, new in fresh.items() for i, b in enumerate(new)
                 for a in (*kept[c], *new[:i]) if 2 * min(a.n_t, b.n_t) >= max(a.n_t, b.n_t)]
        pairs = sorted({(min(p), max(p)) for p in pairs})
        both = held_together(terms, words, *np.array(pairs, int).reshape(-1, 2).T) if pairs else {}
        together = {pairs[i]: n for i, n in both.items()}
        for category, new in fresh.items():
            chosen = kept[category]
            for b in new:
                shared = ((together.get((min(x := (number[a.term], number[b.term])), max(x)), 0), a) for a in chosen)
                if len(chosen) < k and not any(3 * n >= a.n_t + b.n_t for n, a in shared):
                    chosen.append(b)
        unfinished = [c for c, new in fresh.items() if len(new) == block and len(kept[c]) < k]
        start, block = start + block, 2 * block
    found = [(c, r.term, r.chi2, i, r.rank) for c, chosen in kept.items() for i, r in enumerate(chosen, 1)]
    return scores.sparkSession.createDataFrame(found, "category string, term string, chi2 double, rank int, full_rank int")
