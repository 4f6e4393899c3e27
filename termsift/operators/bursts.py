"""Periods in which a term is far more common than usual.

Every term is a short series of months, each normal or raised.  The best sequence is found by
dynamic programming over the months, for a whole batch of terms at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIE = 1e-9


def raised_months(held: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which months are raised, and what calling them so gains, for rows of documents per month
    that hold a term; ``documents`` counts all per month.

    Each stretch of raised months costs ``ln(number of months)``.  Of equally good choices the one with
    the fewest raised months is taken.
    """
    terms, months = held.shape
    usual = (held.sum(axis=1) / documents.sum())[:, None]
    gains = held * math.log(2) + (documents - held) * np.log((1 - 2 * usual) / (1 - usual))
    better = lambda a, b: (a[0] > b[0] + TIE) | ((a[0] > b[0] - TIE) & (a[1] < b[1]))
    cost = math.log(months)
    normal, raised = (np.zeros(terms), np.zeros(terms)), (np.full(terms, -np.inf), np.zeros(terms))
    came_down, stayed_up = np.zeros((2, terms, months), bool)
    for m in range(months):
        down, up = better(raised, normal), ~better((normal[0] - cost, normal[1]), raised)
        came_down[:, m], stayed_up[:, m] = down, up
        after = [np.where(down, r, n) for r, n in zip(raised, normal)]
        raised = (np.where(up, raised[0], normal[0] - cost) + gains[:, m], np.where(up, raised[1], normal[1]) + 1)
        normal = tuple(after)
    chosen, now = np.zeros((terms, months), bool), better(raised, normal)
    for m in reversed(range(months)):
        chosen[:, m] = now
        now = np.where(now, stayed_up[:, m], came_down[:, m])
    return chosen, gains


def bursts(monthly: DataFrame, documents: list[int]) -> DataFrame:
    """``(term, first, last, documents, weight)`` per burst, months as positions in ``documents``.

    ``monthly (term, month, n)`` counts the documents of each month that hold a term.  Terms that half of all
    documents or more hold are left out.
    """
    per_month, total = np.array(documents), sum(documents)
    # What a term can gain at most must exceed the cost of a burst.
    series = monthly.groupBy("term").agg(F.sum("n").alias("n"), F.collect_list(F.struct("month", "n")).alias("months")).where(
        (2 * F.col("n") < total) & (F.col("n") * math.log(2) > math.log(max(1, len(documents))))).select(
        "term", F.col("months.month").alias("month"), F.col("months.n").alias("n"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term, month, n = (batch.column(c) for c in ("term", "month", "n"))
            held = np.zeros((batch.num_rows, len(per_month)), np.int64)
            held[np.repeat(np.arange(batch.num_rows), np.diff(month.offsets.to_numpy())), month.flatten().to_numpy()] = n.flatten().to_numpy()
            chosen, gains = raised_months(held, per_month)
            edges = np.diff(np.pad(chosen, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            (row, first), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
            sums = [np.pad(np.cumsum(x, axis=1), ((0, 0), (1, 0))) for x in (held, gains)]
            yield pa.RecordBatch.from_pydict({
                "term": term.take(pa.array(row)), "first": pa.array(first.astype(np.int32)), "last": pa.array((end - 1).astype(np.int32)),
                "documents": pa.array(sums[0][row, end] - sums[0][row, first]), "weight": pa.array(sums[1][row, end] - sums[1][row, first])})

    return series.mapInArrow(run, "term string, first int, last int, documents long, weight double")
