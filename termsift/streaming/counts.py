"""Streaming counts and selections over arriving reviews and partial counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.operators import counts as C
from termsift.operators import documents as D
from termsift.operators import partial, scoring, selection
from termsift.plans import corpora, maintenance, review_terms
from termsift.profiles import DEFAULT_K
from termsift.session import exists, new_work_dir
from termsift.sources.snapshots import SnapshotTable
from termsift.streaming import runner

COUNT_KEYS = ["category", "term"]


def _upsert(base: DataFrame | None, updates: DataFrame, keys: list[str]) -> DataFrame:
    """``base`` with the rows of ``updates`` replacing those of equal ``keys``, where null equals null."""
    if base is None:
        return updates
    same = F.lit(True)
    for k in keys:
        same = same & base[k].eqNullSafe(updates[k])
    return base.join(updates, same, "left_anti").unionByName(updates)


def _review_documents(spark: SparkSession, folder: str, max_files: int | None) -> DataFrame:
    reviews = runner.read_stream(spark, folder, "reviews", max_files)
    return D.corpus(reviews, "review_text", "category")


def keep_term_category_counts(docs: DataFrame, stopwords, out: str,
                              available_now: bool = True):
    """Keep ``(category, term, a)`` presence counts of a document stream in ``out``.

    The counts live in the stream's state (under ``out/checkpoint``); each
    micro-batch emits the pairs it changed with their new totals, which replace
    the stored rows.  Returns the running query.
    """
    store = SnapshotTable(docs.sparkSession, f"{out}/table")
    counts = D.postings(docs, stopwords).groupBy(*COUNT_KEYS).agg(F.count(F.lit(1)).alias("a"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_counts(store, batch, batch_id)

    return runner.start(counts, on_batch, f"{out}/checkpoint", "update", available_now)


def upsert_counts(store: SnapshotTable, updates: DataFrame, batch_id: int) -> None:
    """Replace the stored counts of the pairs in ``updates`` (new totals) as
    snapshot ``batch_id + 1``; a replayed batch changes nothing."""
    version = batch_id + 1
    if not store.is_committed(version):
        store.merge(version, "data", updates, COUNT_KEYS, lambda base, new: _upsert(base, new, COUNT_KEYS))
        store.mark(version)


def streaming_term_category_counts(spark: SparkSession, data_dir: str,
                                   out: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Presence counts per (category, term) kept up to date as reviews arrive."""
    out = out or new_work_dir(spark, "streaming_term_category_counts")
    docs = _review_documents(spark, data_dir, max_files_per_trigger)
    stop = corpora.stopword_list(spark, data_dir, corpora.REVIEW_STOPWORDS)
    keep_term_category_counts(docs, stop, out).awaitTermination()
    return runner.result(SnapshotTable(spark, f"{out}/table"), "data",
                         "category string, term string, a long")


def keep_top_terms(docs: DataFrame, stopwords, out: str, k: int = DEFAULT_K,
                   available_now: bool = True):
    """Keep the best ``k`` presence chi-square terms per category of a document
    stream in ``out``.

    The stream's state holds single-pass counts (pairs, and per category under a
    null term its documents).  After each micro-batch the changed counts are
    merged into the stored count table and the selection is recomputed from it,
    so the stored selection always equals the batch selection over the rows
    seen so far.  The recomputation reads the count table, not the corpus.
    """
    store = SnapshotTable(docs.sparkSession, f"{out}/table")
    counts = (D.postings_with_documents(docs, stopwords)
              .groupBy(*COUNT_KEYS).agg(F.count(F.lit(1)).alias("n")))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if not store.is_committed(version):
            merged = store.merge(version, "counts", batch, COUNT_KEYS, lambda base, new: _upsert(base, new, COUNT_KEYS))
            write_selection(store, version, merged, k)
            store.mark(version)

    return runner.start(counts, on_batch, f"{out}/checkpoint", "update", available_now)


def write_selection(store: SnapshotTable, version: int, counts: DataFrame | None, k: int) -> None:
    """Write the best ``k`` terms per category of single-pass ``counts (category, term, n)``."""
    if counts is None:
        top = store.spark.createDataFrame([], "category string, term string, chi2 double, rank int")
    else:
        totals = store.write_part(version, "totals", C.category_counts(counts))
        scores = scoring.chi2_scores(scoring.cells(C.term_category_counts(counts), totals))
        top = selection.top_terms(scores, k).select("category", "term", "chi2", F.col("rank").cast("int"))
    store.write_part(version, "data", top)


def streaming_top_terms(spark: SparkSession, data_dir: str, out: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The best 75 presence chi-square terms per category, maintained as reviews arrive."""
    out = out or new_work_dir(spark, "streaming_top_terms")
    docs = _review_documents(spark, data_dir, max_files_per_trigger)
    stop = corpora.stopword_list(spark, data_dir, corpora.REVIEW_STOPWORDS)
    keep_top_terms(docs, stop, out).awaitTermination()
    return runner.result(SnapshotTable(spark, f"{out}/table"), "data",
                         "category string, term string, chi2 double, rank int")


def keep_merged_partial_counts(rows: DataFrame, out: str, available_now: bool = True):
    """Add each micro-batch of partial count rows into the stored count table."""
    store = SnapshotTable(rows.sparkSession, f"{out}/table")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        add_partial_counts(store, batch, batch_id)

    return runner.start(rows, on_batch, f"{out}/checkpoint", "append", available_now)


def add_partial_counts(store: SnapshotTable, rows: DataFrame, batch_id: int) -> None:
    """Add partial count rows to the counts stored before ``batch_id``, as
    snapshot ``batch_id + 1``; a replayed batch changes nothing, so its rows are added once."""
    version = batch_id + 1
    if not store.is_committed(version):
        store.merge(version, "data", partial.merged_counts(rows), COUNT_KEYS,
                    lambda base, new: new if base is None else partial.merged_counts(base.unionByName(new)))
        store.mark(version)


def streaming_partial_counts_merge(spark: SparkSession, data_dir: str, out: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Partial counts merged into the stored count table as counting tasks report them."""
    out = out or new_work_dir(spark, "streaming_partial_counts")
    rows = runner.read_stream(spark, data_dir, "partial_counts", max_files_per_trigger)
    keep_merged_partial_counts(rows, out).awaitTermination()
    return runner.result(SnapshotTable(spark, f"{out}/table"), "data",
                         "category string, term string, n long")


def keep_monthly_top_terms(docs: DataFrame, stopwords, out: str, lateness: str = "31 days",
                           time_col: str = "review_time", k: int = DEFAULT_K,
                           available_now: bool = True):
    """Best ``k`` terms per category and month of ``time_col``, emitted once per
    month when the watermark closes it.

    The watermark trails the latest month seen by ``lateness``; a review whose
    month is already closed when it arrives is late and left out.  Each closed
    month's counts leave the state exactly once, are written under
    ``out/counts``, and its selection under ``out/top``, one folder per batch.
    """
    month = F.date_trunc("month", F.col(time_col))
    timed = docs.withColumn("month", month).withWatermark("month", lateness)
    counts = (D.postings_with_documents(timed, stopwords, keep=["month"])
              .groupBy("month", *COUNT_KEYS).agg(F.count(F.lit(1)).alias("n")))
    spark = docs.sparkSession

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        path = f"{out}/counts/batch={batch_id:012d}"
        batch.write.mode("overwrite").parquet(path)
        closed = spark.read.parquet(path)
        pairs = closed.where(F.col("term").isNotNull()).withColumnRenamed("n", "a")
        totals = closed.where(F.col("term").isNull()).select("month", "category",
                                                            F.col("n").alias("n_c"))
        scores = scoring.chi2_scores(scoring.cells(pairs, totals, by=["month"]), keep_cells=True)
        top = selection.top_terms(scores.select("month", "category", "term", "chi2"), k,
                                  by=["month"])
        (top.select(F.date_format("month", "yyyy-MM").alias("month"), "category", "term", "chi2",
                    F.col("rank").cast("int"))
            .write.mode("overwrite").parquet(f"{out}/top/batch={batch_id:012d}"))

    return runner.start(counts, on_batch, f"{out}/checkpoint", "append", available_now)


def read_monthly_top_terms(spark: SparkSession, out: str) -> DataFrame:
    path = f"{out}/top"
    if not exists(spark, path):
        return spark.createDataFrame(
            [], "month string, category string, term string, chi2 double, rank int")
    return spark.read.parquet(f"{path}/batch=*").select("month", "category", "term", "chi2",
                                                        "rank")


def streaming_monthly_top_terms(spark: SparkSession, data_dir: str, out: str | None = None,
                                lateness: str = "31 days",
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Top terms per category and review month, emitted as months close."""
    out = out or new_work_dir(spark, "streaming_monthly_top_terms")
    reviews = runner.read_stream(spark, data_dir, "reviews", max_files_per_trigger)
    docs = (reviews.where(F.col("review_text").isNotNull() & F.col("category").isNotNull())
            .select(F.col("review_text").alias("text"), "category", "review_time"))
    stop = corpora.stopword_list(spark, data_dir, corpora.REVIEW_STOPWORDS)
    keep_monthly_top_terms(docs, stop, out, lateness).awaitTermination()
    return read_monthly_top_terms(spark, out)


# DuckDB statements of what the streams hold once every row is processed: the
# batch results over the whole table.
STREAMING_TERM_CATEGORY_COUNTS_SQL = review_terms.TERM_CATEGORY_COUNTS_SQL
STREAMING_TOP_TERMS_SQL = review_terms.TOP_TERMS_SQL
STREAMING_PARTIAL_COUNTS_MERGE_SQL = maintenance.MERGE_PARTIAL_COUNTS_SQL
