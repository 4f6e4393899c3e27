"""Embedding vectors as numpy matrices inside tasks, and sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Entries up to this many steps keep sums and squared distances within 64 bits.
MOST_STEPS = 1 << 27


def whole_vectors(vectors: DataFrame, length: int | None = None, id_col: str = "vec_id",
                  vector_col: str = "embedding") -> DataFrame:
    """``(vec_id, vector)`` of the rows whose vector is not null or empty and has only finite
    entries, and exactly ``length`` of them if that is given.  Repeated rows stay."""
    v = F.col("vector")
    whole = (F.array_min(v) > float("-inf")) & (F.array_max(v) < float("inf")) & F.forall(v, lambda c: c.isNotNull())
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector")).where(whole)
    return rows if length is None else rows.where(F.size("vector") == length)


def in_steps(column: pa.ListArray, scale: float) -> np.ndarray:
    """The vectors of a batch as rows of whole numbers ``floor(scale * entry)``."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    steps = np.floor(entries * scale)
    if len(steps) and np.abs(steps).max() > MOST_STEPS:
        raise OverflowError(f"a vector has an entry beyond {MOST_STEPS} steps of 1/{scale}")
    return steps.astype(np.int64).reshape(len(column), -1)


def summed(rows: DataFrame, partial: Callable[[Iterator[pa.RecordBatch]], np.ndarray | None], kind: str) -> np.ndarray | None:
    """The sum of one array per task, of the same size in each; None when no task has rows.

    ``partial`` makes a task's array of its rows, or None without rows.  The arrays are added
    by Spark, cell by cell, so the driver gets one number per cell however many tasks there are.
    ``kind`` is ``long``, which stays exact, or ``double``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = partial(batches)
        if cells is not None:
            yield pa.RecordBatch.from_pydict({"cell": pa.array(np.arange(cells.size)), "value": pa.array(cells.ravel())})

    cells = (rows.mapInArrow(run, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
             .orderBy("cell").toArrow())
    return cells.column("value").to_numpy() if cells.num_rows else None
