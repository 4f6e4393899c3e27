"""Tables that classifiers train on: a clean corpus and its feature vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.operators import documents as D
from termsift.operators import selection
from termsift.operators.versions import latest_versions
from termsift.plans import corpora
from termsift.plans import sql_text as S
from termsift.plans.presence import presence_top_terms
from termsift.plans.reports import MERGED_DICTIONARY_DISTINCT_SQL
from termsift.plans.validation import normalised_label
from termsift.profiles import DEFAULT_K
from termsift.session import new_work_dir, spread, stored
from termsift.sources.tables import read_table


def prepare_corpus(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """``(review_id, raw_category, category, review_text)``: the latest version of
    every usable review, with one spelling for each category.

    Of labels that differ in case, white space or Unicode form only, the one most
    reviews carry is chosen, then the smallest.  The corpus goes to ``out/table``;
    reviews without text or category go to ``out/set_aside`` with the reason.
    """
    out = out or new_work_dir(spark, "corpus")
    reviews = read_table(spark, data_dir, "reviews").select("review_id", "arrived_at", "category", "review_text")
    latest = stored(latest_versions(reviews), "latest_reviews").drop("arrived_at").withColumn(
        "reason", F.when(F.col("review_text").isNull(), "no text").when(F.col("category").isNull(), "no category"))
    latest.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(f"{out}/set_aside")
    usable = latest.where(F.col("reason").isNull()).withColumnRenamed("category", "raw_category")
    labels = stored(usable.groupBy("raw_category").agg((-F.count(F.lit(1))).alias("order"))
                    .withColumn("normalised", normalised_label("raw_category")), "labels")
    chosen = labels.groupBy("normalised").agg(
        F.min(F.struct("order", "raw_category"))["raw_category"].alias("category"))
    names = stored(labels.join(chosen, "normalised").select("raw_category", "category"), "label_names")
    (usable.join(names, "raw_category").select("review_id", "raw_category", "category", "review_text")
           .write.mode("errorifexists").parquet(f"{out}/table"))
    return spark.read.parquet(f"{out}/table")


def feature_vectors(docs: DataFrame, dictionary: DataFrame, stop) -> DataFrame:
    """``docs`` without its text, with the ``positions`` of the terms of ``dictionary
    (position, term)`` it holds, ascending, and their ``counts``.

    The columns of ``docs`` besides ``text`` must tell its rows apart.
    """
    keys = [c for c in docs.columns if c != "text"]
    found = F.when(F.col("position").isNotNull(), F.struct("position", "tf"))
    return (D.term_frequencies(docs, stop, keep=keys, outer=True).join(dictionary, "term", "left")
            .groupBy(*keys).agg(F.sort_array(F.collect_list(found)).alias("found"))
            .select(*keys, F.col("found.position").alias("positions"), F.col("found.tf").alias("counts")))


def review_feature_vectors(spark: SparkSession, data_dir: str, k: int = DEFAULT_K,
                           out: str | None = None) -> DataFrame:
    """Every review as term counts over the merged dictionary of selected terms.

    The rows go to ``out/table`` and the dictionary to ``out/dictionary``.
    """
    out = out or new_work_dir(spark, "features")
    stop = corpora.stopword_list(spark, data_dir, corpora.REVIEW_STOPWORDS)
    top = presence_top_terms(corpora.reviews_corpus(spark, data_dir), stop, k)
    selection.merged_dictionary(top, distinct=True).write.mode("errorifexists").parquet(f"{out}/dictionary")
    # Numbered straight after the scan, so a task that is run again gives the same numbers.
    docs = spread(read_table(spark, data_dir, "reviews")
                  .where(F.col("review_text").isNotNull() & F.col("category").isNotNull())
                  .select(F.monotonically_increasing_id().alias("doc"), "review_id", "category",
                          F.col("review_text").alias("text")))
    features = feature_vectors(docs, spark.read.parquet(f"{out}/dictionary"), stop)
    features.drop("doc").write.mode("errorifexists").parquet(f"{out}/table")
    return spark.read.parquet(f"{out}/table")


# DuckDB statement of what review_feature_vectors returns, over the same tables.

REVIEW_FEATURE_VECTORS_SQL = S.with_(
    S.stopwords(corpora.REVIEW_STOPWORDS),
    "docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, review_id, review_text AS text, category "
    "FROM reviews WHERE review_text IS NOT NULL AND category IS NOT NULL)",
    S.TOKENS, f"dictionary AS ({MERGED_DICTIONARY_DISTINCT_SQL})",
    "hits AS (SELECT doc, position, count(*)::BIGINT AS n FROM tokens JOIN dictionary USING (term) GROUP BY ALL)",
    "vectors AS (SELECT doc, list(position ORDER BY position) AS positions, list(n ORDER BY position) AS counts "
    "FROM hits GROUP BY doc)",
) + ("SELECT review_id, category, coalesce(positions, []) AS positions, coalesce(counts, []) AS counts "
     "FROM docs LEFT JOIN vectors USING (doc)")
