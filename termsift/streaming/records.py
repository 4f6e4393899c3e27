"""Streaming record maintenance: review line ingestion and latest versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termsift.operators.versions import merge_latest
from termsift.plans import maintenance
from termsift.session import exists, list_dirs, new_work_dir
from termsift.sources import jsonl
from termsift.sources.snapshots import SnapshotTable
from termsift.sources.tables import REVIEWS
from termsift.streaming import runner


def keep_latest_versions(rows: DataFrame, out: str, key: str = "review_id",
                         order: str = "arrived_at", available_now: bool = True):
    """Upsert each micro-batch of records into the table of latest versions: a
    stored row is replaced only by one with a later ``order``."""
    store = SnapshotTable(rows.sparkSession, f"{out}/table")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if not store.is_committed(batch_id + 1):
            store.merge(batch_id + 1, "data", batch, [key], lambda base, new: merge_latest(base, new, key, order))
            store.mark(batch_id + 1)

    return runner.start(rows, on_batch, f"{out}/checkpoint", "append", available_now)


def streaming_latest_versions(spark: SparkSession, data_dir: str, out: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """The latest version of every review, kept up to date as records stream in."""
    out = out or new_work_dir(spark, "streaming_latest_versions")
    rows = runner.read_stream(spark, data_dir, "reviews", max_files_per_trigger)
    keep_latest_versions(rows, out).awaitTermination()
    return runner.result(SnapshotTable(spark, f"{out}/table"), "data", REVIEWS)


def keep_ingesting_lines(lines: DataFrame, out: str, available_now: bool = True):
    """Parse each micro-batch of raw review lines once; accepted records and
    quarantined lines go to ``out/batch=<id>/status=...``.  A replayed batch
    overwrites its own folder."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        jsonl.ingest(jsonl.classify(batch), f"{out}/batch={batch_id:012d}", mode="overwrite")

    return runner.start(lines, on_batch, f"{out}/checkpoint", "append", available_now)


def _batches(spark: SparkSession, out: str, status: str) -> list[str]:
    return [f"{out}/{d}/status={status}" for d in list_dirs(spark, out)
            if d.startswith("batch=") and exists(spark, f"{out}/{d}/status={status}")]


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """Accepted records of every ingested batch."""
    paths = _batches(spark, out, "accepted")
    if not paths:
        return spark.createDataFrame([], jsonl.RECORD)
    return spark.read.parquet(*paths).select(*[f.name for f in jsonl.RECORD.fields])


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Quarantined lines of every ingested batch."""
    paths = _batches(spark, out, "quarantined")
    if not paths:
        return spark.createDataFrame([], "line_id long, file_name string, line_no long, "
                                         "reason string")
    return spark.read.parquet(*paths).select("line_id", "file_name", "line_no", "reason")


def streaming_review_lines_ingest(spark: SparkSession, data_dir: str, out: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Review JSON lines ingested as files arrive; returns the accepted records."""
    out = out or new_work_dir(spark, "streaming_review_lines")
    lines = runner.read_stream(spark, data_dir, "review_lines", max_files_per_trigger)
    keep_ingesting_lines(lines, out).awaitTermination()
    return read_ingested(spark, out)



# DuckDB statement of what the stream holds once every row is processed.
STREAMING_LATEST_VERSIONS_SQL = maintenance.REVIEWS_LATEST_VERSIONS_SQL
