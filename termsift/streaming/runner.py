"""Starting streams and keeping their results in snapshot stores."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from termsift.session import is_dir
from termsift.sources.snapshots import SnapshotTable
from termsift.sources.tables import SCHEMAS

BatchFunction = Callable[[DataFrame, int], None]


def read_stream(spark: SparkSession, folder: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``<table>.parquet`` of ``folder`` (one file or a folder of part
    files) as a stream with the table's declared schema."""
    if is_dir(spark, f"{folder}/{table}.parquet"):
        return read_stream_files(spark, f"{folder}/{table}.parquet", table, max_files_per_trigger)
    reader = spark.readStream.schema(SCHEMAS[table]).option("pathGlobFilter", f"{table}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_stream_files(spark: SparkSession, folder: str, table: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Every Parquet file arriving in ``folder`` as a stream of ``table`` rows."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start(stream: DataFrame, on_batch: BatchFunction, checkpoint: str,
          output_mode: str = "append", available_now: bool = True,
          interval: str = "1 minute") -> StreamingQuery:
    """Start ``stream`` into ``on_batch``.  ``available_now`` processes what has
    arrived and stops; otherwise a micro-batch runs every ``interval``."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=interval))
    return writer.start()


def run_to_end(stream: DataFrame, on_batch: BatchFunction, checkpoint: str,
               output_mode: str = "append") -> None:
    """Process everything available, then return; errors of the stream raise."""
    start(stream, on_batch, checkpoint, output_mode).awaitTermination()


def result(store: SnapshotTable, part: str, empty_schema) -> DataFrame:
    """The latest committed ``part``, or an empty table of ``empty_schema``."""
    found = store.read(part)
    return found if found is not None else store.spark.createDataFrame([], empty_schema)
