"""Latest version of each record, as an order-free, idempotent merge.

A revised record keeps its key and gets a later arrival time.  Reducing a set of
rows to the latest per key is an aggregation with ``max_by``: it has a partial
step, so a key's versions are combined inside each task, and merging the same
rows twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(rows: DataFrame, key: str = "review_id",
                    order: str = "arrived_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``.

    Rows sharing key and order are copies, so which of them wins does not
    matter.  Column order and types are kept.
    """
    cols = rows.columns
    packed = F.struct(*[F.col(c) for c in cols])
    latest = rows.groupBy(key).agg(F.max_by(packed, F.col(order)).alias("_row"))
    return latest.select(*[F.col("_row")[c].alias(c) for c in cols])


def merge_latest(stored: DataFrame | None, batch: DataFrame, key: str = "review_id",
                 order: str = "arrived_at") -> DataFrame:
    """The stored table after upserting ``batch``: a stored row is replaced only
    by one with a later ``order``."""
    rows = batch if stored is None else stored.unionByName(batch)
    return latest_versions(rows, key, order)
