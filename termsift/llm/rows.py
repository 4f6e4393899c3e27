"""Small helpers the operators share: table columns, Arrow batches and shared files."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.session import new_work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of ``data_dir``; a single file or a folder of part files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def short_batches(spark: SparkSession, rows: int = 500) -> None:
    """Sets how many rows Spark hands to Python at a time in this session.  The usual 10,000 are
    many for whole texts, and both sides hold a batch in memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only ``(doc_id, text)``, so other columns of ``docs`` are neither read nor in the way."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("string").alias("text"))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in smaller parts, so fewer of their texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def per_batch(make: Callable[[dict[str, list]], dict[str, list]],
              schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` from one that turns columns into columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_pydict(make(batch.to_pydict()), schema=schema)
    return run


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder, in the one the cluster shares, that tasks write files of their own to."""
    folder = new_work_dir(spark, name)
    if "://" not in folder and folder.startswith("file:"):
        folder = folder.removeprefix("file:")
    fs, path = pyarrow.fs.FileSystem.from_uri(folder)
    fs.create_dir(path, recursive=True)
    return folder


def file_at(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system and path of a URI, for reading or writing outside Spark's own formats."""
    return pyarrow.fs.FileSystem.from_uri(uri)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file.  It is read once where the query starts and travels to
    the tasks with their code, so executors need no copy of the folder.

    ``folder`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()
