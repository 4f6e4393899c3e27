"""A table kept as numbered, committed snapshots under one folder.

Each merge writes the next snapshot and then a commit marker; readers only see
committed snapshots, so a job that dies mid-write leaves the previous state
intact and a restart continues from it.  Streaming jobs number snapshots by
micro-batch id, which makes a replayed micro-batch a no-op.

Large parts are split into buckets by a hash of their key.  A merge rewrites only
the buckets it has keys in; an index names, for every bucket, the snapshot that
holds it.  The last two snapshots stay readable.  What older ones held is deleted
by the run that wrote it.  A table format with ``MERGE`` support would replace
this where one is installed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift import session

MARKER = "_COMMITTED"
BUCKET = "_bucket"


class SnapshotTable:
    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        """``buckets`` is for a new table; choose it so that a bucket is at most a few GB."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self._made: set[str] = set()

    def _dir(self, version: int) -> str:
        return f"{self.root}/v={version:012d}"

    def _versions(self, committed: bool) -> list[int]:
        found = []
        for name in session.list_dirs(self.spark, self.root):
            if not name.startswith("v="):
                continue
            version = int(name[2:])
            if not committed or session.exists(self.spark, f"{self._dir(version)}/{MARKER}"):
                found.append(version)
        return sorted(found)

    def latest(self, before: int | None = None) -> int | None:
        """The newest committed version, or the newest older than ``before``."""
        versions = [v for v in self._versions(committed=True) if before is None or v < before]
        return versions[-1] if versions else None

    def next_version(self) -> int:
        versions = self._versions(committed=False)
        return (versions[-1] + 1) if versions else 1

    def is_committed(self, version: int) -> bool:
        return session.exists(self.spark, f"{self._dir(version)}/{MARKER}")

    def _index(self, version: int | None, name: str) -> dict[int, str] | None:
        """The folder of every bucket of a part; None when it is not split."""
        if version is None or not session.exists(self.spark, f"{self._dir(version)}/{name}.index"):
            return None
        lines = session.read_text(self.spark, f"{self._dir(version)}/{name}.index").splitlines()
        return {int(bucket): f"{self._dir(int(at))}/{name}/{BUCKET}={bucket}" for bucket, at in map(str.split, lines)}

    def read(self, part: str = "data", version: int | None = None) -> DataFrame | None:
        """A part of a snapshot, by default the newest; None when there is none, or no row in any bucket."""
        version = self.latest() if version is None else version
        if version is None:
            return None
        index = self._index(version, part)
        if index is None:
            return self.spark.read.parquet(f"{self._dir(version)}/{part}")
        return self.spark.read.parquet(*index.values()) if index else None

    def write_part(self, version: int, name: str, df: DataFrame) -> DataFrame:
        """Write one part of an uncommitted snapshot and return it as stored."""
        path = f"{self._dir(version)}/{name}"
        df.write.mode("overwrite").parquet(path)
        self._made.add(path)
        return self.spark.read.parquet(path)

    def merge(self, version: int, name: str, changes: DataFrame, keys: list[str],
              combine: Callable[[DataFrame | None, DataFrame], DataFrame]) -> DataFrame | None:
        """Write a part as ``combine(stored rows, changes)`` and return it as stored.

        ``changes`` is evaluated once.  ``combine`` gets only the stored rows of the buckets
        that ``changes`` has keys in (None when there are none), and the other buckets stay where they are.
        """
        bucket = F.pmod(F.xxhash64(*keys), F.lit(self.buckets)).cast("int")
        staged = self.write_part(version, f"{name}-changes", changes.withColumn(BUCKET, bucket))
        touched = {r[0] for r in staged.select(BUCKET).distinct().collect()}
        index = self._index(self.latest(before=version), name) or {}
        stored = [path for b, path in index.items() if b in touched]
        rows = combine(self.spark.read.parquet(*stored) if stored else None, staged.drop(BUCKET))
        path = f"{self._dir(version)}/{name}"
        rows.withColumn(BUCKET, bucket).repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(path)
        written = {int(d.partition("=")[2]) for d in session.list_dirs(self.spark, path)}
        self._made |= {f"{path}/{BUCKET}={b}" for b in written}
        holders = {b: int(p.split("/v=")[-1].split("/")[0]) for b, p in index.items() if b not in touched}
        holders |= {b: version for b in written}
        session.write_text(self.spark, f"{path}.index", "\n".join(f"{b} {v}" for b, v in sorted(holders.items())))
        return self.read(name, version)

    def mark(self, version: int) -> None:
        """Commit a snapshot, and delete what this run wrote for snapshots before the previous one."""
        session.touch(self.spark, f"{self._dir(version)}/{MARKER}")
        kept = self._versions(committed=True)[-2:]
        needed = {path for v in kept for name in session.list_files(self.spark, self._dir(v)) if name.endswith(".index")
                  for path in self._index(v, name.removesuffix(".index")).values()}
        old = {path for path in self._made if int(path.split("/v=")[-1].split("/")[0]) < kept[0]} - needed
        for path in old:
            session.delete_own(self.spark, path)
        self._made -= old

    def commit(self, parts: dict[str, DataFrame], version: int | None = None) -> int:
        """Write every part of a new snapshot, then mark it committed.

        A version that is already committed is left as it is, so a replayed
        micro-batch cannot damage it.
        """
        if version is not None and self.is_committed(version):
            return version
        version = self.next_version() if version is None else version
        for name, df in parts.items():
            self.write_part(version, name, df)
        self.mark(version)
        return version
