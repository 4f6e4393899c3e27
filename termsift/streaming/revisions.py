"""Selections over a stream of records that are revised after they were counted.

The latest version of every record is stored with the terms it contributes.  When a
newer version arrives, the terms of the older one are subtracted from the stored
counts and its own are added, so the text of the corpus is never read again.  Counts
are signed while they travel and only the buckets with changed keys are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.functions.text import presence_terms
from termsift.operators.versions import latest_versions
from termsift.plans import corpora, review_terms
from termsift.profiles import DEFAULT_K
from termsift.session import new_work_dir
from termsift.sources.snapshots import SnapshotTable
from termsift.streaming import runner
from termsift.streaming.counts import COUNT_KEYS, write_selection

VERSION = ("arrived_at", "category", "terms")


def _replace_older(base: DataFrame | None, new: DataFrame, batch: int) -> DataFrame:
    """Latest versions after ``new``; a replaced one stays beside its successor as ``old_*``."""
    nothing = {"old_category": F.lit(None).cast("string"), "old_terms": F.lit(None).cast("array<string>")}
    if base is None:
        return new.withColumns({**nothing, "changed_by": F.lit(batch)})
    b, n = base.alias("b"), new.alias("n")
    newer = F.col("b.review_id").isNull() | (F.col("n.arrived_at") > F.col("b.arrived_at"))
    return b.join(n, F.col("b.review_id") == F.col("n.review_id"), "full").select(
        F.coalesce("b.review_id", "n.review_id").alias("review_id"),
        *[F.when(newer, F.col(f"n.{c}")).otherwise(F.col(f"b.{c}")).alias(c) for c in VERSION],
        *[F.when(newer, F.col(f"b.{c}")).alias(f"old_{c}") for c in ("category", "terms")],
        F.when(newer, F.lit(batch)).otherwise(F.col("b.changed_by")).alias("changed_by"))


def signed_counts(changed: DataFrame) -> DataFrame:
    """``(category, term, n)``: what replacing the old versions by the new ones adds to the
    single-pass counts.  A null term counts documents."""
    def contribution(category: str, terms: str, sign: int) -> DataFrame:
        # Versions without text or category have null terms and contribute nothing.
        marked = F.array_append(terms, F.lit(None).cast("string"))
        return changed.select(F.col(category).alias("category"), F.explode(marked).alias("term"), F.lit(sign).alias("n"))
    both = contribution("category", "terms", 1).unionByName(contribution("old_category", "old_terms", -1))
    return both.groupBy(*COUNT_KEYS).agg(F.sum("n").alias("n")).where("n != 0")


def _add(base: DataFrame | None, delta: DataFrame) -> DataFrame:
    rows = delta if base is None else base.unionByName(delta)
    return rows.groupBy(*COUNT_KEYS).agg(F.sum("n").alias("n")).where("n > 0")


def apply_revisions(store: SnapshotTable, records: DataFrame, batch_id: int, stopwords, k: int = DEFAULT_K) -> None:
    """Bring versions, counts and selection up to date with ``records (review_id, arrived_at,
    review_text, category)`` as snapshot ``batch_id + 1``; a replayed batch changes nothing."""
    version = batch_id + 1
    if store.is_committed(version):
        return
    usable = F.col("review_text").isNotNull() & F.col("category").isNotNull()
    newest = latest_versions(records.select("review_id", "arrived_at", "review_text", "category")).select(
        "review_id", "arrived_at", F.when(usable, F.col("category")).alias("category"),
        F.when(usable, presence_terms(F.col("review_text"), stopwords)).alias("terms"))
    versions = store.merge(version, "versions", newest, ["review_id"],
                           lambda base, new: _replace_older(base, new, version))
    if versions is None:  # the batch is empty and nothing came before it
        counts = None
    else:
        counts = store.merge(version, "counts", signed_counts(versions.where(F.col("changed_by") == version)), COUNT_KEYS, _add)
    write_selection(store, version, counts, k)
    store.mark(version)


def keep_top_terms_with_revisions(reviews: DataFrame, stopwords, out: str, k: int = DEFAULT_K,
                                  available_now: bool = True):
    """Keep the best ``k`` terms per category of the latest versions of a stream of reviews in ``out``.

    Of each ``review_id`` only the version with the greatest ``arrived_at`` counts, whatever the
    order of arrival.  After every micro-batch the selection equals that of a batch job over the
    rows seen so far.  Returns the running query.
    """
    store = SnapshotTable(reviews.sparkSession, f"{out}/table")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        apply_revisions(store, batch, batch_id, stopwords, k)

    return runner.start(reviews, on_batch, f"{out}/checkpoint", "append", available_now)


def streaming_top_terms_with_revisions(spark: SparkSession, data_dir: str, out: str | None = None,
                                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The best 75 terms per category, kept right while reviews are revised."""
    out = out or new_work_dir(spark, "streaming_top_terms_with_revisions")
    reviews = runner.read_stream(spark, data_dir, "reviews", max_files_per_trigger)
    stop = corpora.stopword_list(spark, data_dir, corpora.REVIEW_STOPWORDS)
    keep_top_terms_with_revisions(reviews, stop, out).awaitTermination()
    return runner.result(SnapshotTable(spark, f"{out}/table"), "data",
                         "category string, term string, chi2 double, rank int")


# DuckDB statement of what the stream holds once every row is processed.
STREAMING_TOP_TERMS_WITH_REVISIONS_SQL = review_terms.TOP_TERMS_LATEST_VERSIONS_SQL
