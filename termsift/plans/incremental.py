"""The main report over a folder that files keep arriving in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.operators import report as R
from termsift.operators.documents import corpus
from termsift.operators.partial import merged_counts
from termsift.plans.presence import presence_counts
from termsift.profiles import DEFAULT_K
from termsift.session import spread
from termsift.sources import jsonl, sinks
from termsift.sources.snapshots import SnapshotTable
from termsift.streaming.counts import COUNT_KEYS, write_selection


def refresh_report(spark: SparkSession, folder: str, stopwords, out: str, k: int = DEFAULT_K) -> DataFrame:
    """Add the files of ``folder`` that were not counted before to the stored counts, and write the report anew.

    Only new files are read.  Their counts, their names and the report are committed together
    under ``out/table``, so a run that fails and is started again counts each file once.
    Invalid lines are set aside with their reason under ``out/lines``.  The report is
    written as text under ``out/report``, a folder per run that found new files.  Returns ``(line_no, line)``; without
    new files that is the last report, and nothing is written.
    """
    store = SnapshotTable(spark, f"{out}/table")
    counted, version = store.read("files"), (store.latest() or 0) + 1
    names = jsonl.file_names(spark, folder)
    # A run lists its input files on the driver, as every Spark read does.
    new = sorted(r.path for r in (names if counted is None else names.join(counted, "path", "left_anti")).collect())
    if new or counted is None:
        run = f"run={version:06d}"
        fresh = spark.createDataFrame([(path,) for path in new], "path string")
        store.write_part(version, "files", fresh if counted is None else counted.unionByName(fresh))
        counts = store.read("counts") if counted is not None else None
        if new:
            jsonl.ingest(jsonl.classify(spread(jsonl.read_lines(spark, new))), f"{out}/lines/{run}", mode="overwrite")
            docs = corpus(jsonl.read_accepted(spark, f"{out}/lines/{run}"), "review_text", "category")
            counts = store.merge(version, "counts", presence_counts(docs, stopwords), COUNT_KEYS,
                                 lambda base, added: added if base is None else merged_counts(base.unionByName(added)))
        write_selection(store, version, counts, k)
        some = F.lit(0 if counts is None else 1)
        report = store.write_part(version, "report", R.report_lines(store.read("data", version), documents=some))
        sinks.write_report_text(report, f"{out}/report/{run}", mode="overwrite")
        store.mark(version)
    return store.read("report")
