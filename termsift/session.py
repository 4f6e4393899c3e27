"""Session-level helpers: work folders, stored tables, parallelism of small inputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables and stream checkpoints written by the jobs.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session without
    that setting gets a fresh private folder, because a machine-local folder is
    not visible to the executors of a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        checkpoint = spark.sparkContext.getCheckpointDir()
        root = checkpoint or None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="termsift-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder name under :func:`work_root` that no earlier run has used."""
    return f"{work_root(spark)}/termsift/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under a fresh work folder and read it back.

    For an intermediate table that several branches of a plan consume: Spark
    would otherwise recompute it once per branch.  Writing it to the shared
    folder also cuts the lineage, so a lost executor does not send the job back
    to the raw input.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread a table over the cluster's cores when one task would read it all.

    That is a table no larger than one input split by Spark's own estimate, so
    at most a split (128 MB unless set otherwise) is ever shuffled and no job
    runs to find out.  Larger inputs are returned unchanged.
    """
    spark = df.sparkSession
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if size <= spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes():
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def _located(spark: SparkSession, path: str):
    """Hadoop's file system and path object for ``path``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _located(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _located(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def _names(spark: SparkSession, path: str, folders: bool) -> list[str]:
    fs, hpath = _located(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if bool(s.isDirectory()) == folders)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    return _names(spark, path, folders=True)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path`` (empty when it does not exist)."""
    return _names(spark, path, folders=False)


def touch(spark: SparkSession, path: str) -> None:
    fs, hpath = _located(spark, path)
    fs.create(hpath, True).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text file, replacing an earlier one."""
    fs, hpath = _located(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """A short text file as a whole."""
    return "\n".join(r.value for r in spark.read.text(path, wholetext=True).collect())


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made itself in this run."""
    fs, hpath = _located(spark, path)
    fs.delete(hpath, True)


__all__ = ["work_root", "new_work_dir", "stored", "spread", "exists", "is_dir", "list_dirs", "list_files", "touch",
           "write_text", "read_text", "delete_own"]
