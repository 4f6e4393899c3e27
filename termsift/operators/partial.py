"""Merging partial document counts emitted by counting tasks.

A partial count row is ``(batch_id, task_id, category, term, n)``; a null term
carries the category's document count.  Every row adds - equal rows included -
so the merge is a sum, which does not depend on how rows were split into
batches, tasks or merges.  The sum has a partial step inside each task, so a hot
category or term is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.sources.snapshots import SnapshotTable


def merged_counts(rows: DataFrame) -> DataFrame:
    """``(category, term, n)`` summed over all rows; the null term is its own key."""
    return rows.groupBy("category", "term").agg(F.sum("n").alias("n"))


def merge_into(store: SnapshotTable, batch: DataFrame, version: int | None = None) -> int | None:
    """Add the rows of batches not merged before into the stored count table.

    The snapshot records which ``batch_id`` values it holds, so after a restart
    a batch already merged is not added again.  Returns the new version, or
    None when nothing was new.
    """
    counts, seen = store.read("data"), store.read("batches")
    fresh = batch if seen is None else batch.join(seen, "batch_id", "left_anti")
    fresh_ids = fresh.select("batch_id").distinct()
    if fresh_ids.isEmpty():
        return None
    added = merged_counts(fresh)
    total = added if counts is None else merged_counts(counts.unionByName(added))
    batches = fresh_ids if seen is None else seen.unionByName(fresh_ids)
    return store.commit({"data": total, "batches": batches}, version)
