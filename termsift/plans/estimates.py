"""Estimates with bounded memory: sketches and samples.

The exact pipeline shuffles one row per observed (category, term) pair.  These
jobs trade exactness for memory where the vocabulary is huge: each task keeps a
fixed-size sketch per group, and only the sketches cross the network.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.operators import documents as D
from termsift.operators import scoring, selection
from termsift.plans import corpora
from termsift.plans.presence import category_totals, presence_top_terms, small_totals
from termsift.session import stored

# Least buckets of the hashed count sketch behind approx_top_terms, and the buckets
# searched per term wanted: a good term may share its bucket with a common one.
SKETCH_BUCKETS = 1 << 18
SEARCHED = 4


def _reviews(spark: SparkSession, data_dir: str):
    return (corpora.reviews_corpus(spark, data_dir),
            corpora.stopword_list(spark, data_dir, corpora.REVIEW_STOPWORDS))


def approx_vocabulary_size(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct terms per category from HyperLogLog++ sketches.

    With a relative standard deviation of 1%, an estimate strays 5% only at five
    standard deviations.  Categories whose documents yield no term estimate 0,
    since their only rows are the null document markers.
    """
    docs, stop = _reviews(spark, data_dir)
    marked = D.postings_with_documents(docs, stop)
    return marked.groupBy("category").agg(
        F.approx_count_distinct("term", rsd).cast("long").alias("distinct_terms_estimate"))


def _locally_frequent(tolerance: float):
    """Per task: exact document counts of its terms, keeping only terms held by
    at least ``tolerance`` of the task's documents, plus one null-term row with
    the task's document count."""
    def merged(parts):
        if not parts:
            return pd.Series(dtype="int64")
        return pd.concat(parts).groupby(level=0).sum()

    def run(batches):
        parts, documents = [], 0
        for batch in batches:
            documents += len(batch)
            terms = batch["terms"].explode().dropna()
            if len(terms):
                parts.append(terms.value_counts())
            if len(parts) > 32:
                parts = [merged(parts)]
        counts = merged(parts)
        kept = counts[counts >= tolerance * documents]
        yield pd.DataFrame({"term": list(kept.index) + [None],
                            "n": list(kept.astype("int64")) + [documents]})
    return run


def frequent_terms_approx(spark: SparkSession, data_dir: str, support: float = 0.01,
                          tolerance: float = 0.001) -> DataFrame:
    """Terms in at least ``support`` of the documents, by lossy counting.

    Every task counts its documents' terms exactly and forwards only those held
    by at least ``tolerance`` of its own documents, so the shuffle carries the
    locally frequent terms alone.  A term loses less than ``tolerance * N_i`` in
    task ``i``, so its estimate is below its true count by less than
    ``tolerance * N``.  Reporting every estimate of at least
    ``(support - tolerance) * N`` therefore finds each term at ``support`` and
    none below ``support - tolerance``.
    """
    docs, stop = _reviews(spark, data_dir)
    terms = D.with_terms(docs, stop).select("terms")
    local = terms.mapInPandas(_locally_frequent(tolerance), "term string, n long")
    estimates = local.groupBy("term").agg(F.sum("n").alias("documents_estimate"))
    n_docs = docs.agg(F.count(F.lit(1))).scalar()
    threshold = F.lit(support - tolerance) * n_docs
    return estimates.where(F.col("term").isNotNull()
                           & (F.col("documents_estimate") >= threshold))


def approx_top_terms(spark: SparkSession, data_dir: str, k: int = 75,
                     buckets: int | None = None) -> DataFrame:
    """Best ``k`` terms per category among those a hashed count sketch points to.

    Terms are hashed into ``buckets``, by default as many as the vocabulary is
    estimated to have terms, and chi-square is computed for (category, bucket)
    counts.  The terms of each category's best buckets are then counted exactly
    and ranked by their own chi-square.  The scores are exact; a term is missed
    only where others in its bucket hide it.
    """
    docs, stop = _reviews(spark, data_dir)
    postings = D.postings(docs, stop)
    if buckets is None:
        buckets = max(SKETCH_BUCKETS, postings.agg(F.approx_count_distinct("term")).first()[0])
    postings = postings.withColumn("bucket", F.pmod(F.xxhash64("term"), F.lit(buckets)))
    sketch = (postings.groupBy("category", F.col("bucket").alias("term"))
              .agg(F.count(F.lit(1)).alias("a")))
    sketch = stored(sketch, "sketch")
    totals = small_totals(category_totals(docs))
    scores = scoring.chi2_scores(scoring.cells(sketch, totals))
    # At most SEARCHED * k buckets per category, stored so Spark knows how few they are.
    chosen = stored(selection.top_terms(scores, SEARCHED * k).select(F.col("term").alias("bucket")).distinct(),
                    "sketch_selection")
    # Counted in every category, because a term's score needs its total.
    pairs = stored(postings.join(chosen, "bucket", "left_semi").groupBy("category", "term")
                   .agg(F.count(F.lit(1)).alias("a")), "candidates")
    exact = scoring.chi2_scores(scoring.cells(pairs, totals))
    return selection.top_terms(exact, k).select("category", "term", "chi2",
                                                F.col("rank").cast("int"))


def sampled_top_terms(spark: SparkSession, data_dir: str, fraction: float = 0.25,
                      seed: int = 20140101, k: int = 75) -> DataFrame:
    """Best ``k`` terms per category estimated from a Bernoulli sample of documents.

    Chi-square grows in proportion to the corpus, so sample scores are divided
    by ``fraction`` to estimate full-corpus scores.  ``sampled_documents`` tells
    how many documents the estimate rests on.
    """
    docs, stop = _reviews(spark, data_dir)
    # Stored, because a second read of the sample could draw other documents.
    sample = stored(docs.sample(withReplacement=False, fraction=fraction, seed=seed), "sample")
    top = presence_top_terms(sample, stop, k)
    size = sample.agg(F.count(F.lit(1))).scalar()
    return top.select("category", "term", (F.col("chi2") / F.lit(fraction)).alias("chi2"),
                      "rank", size.alias("sampled_documents"))


__all__ = ["approx_vocabulary_size", "frequent_terms_approx", "approx_top_terms",
           "sampled_top_terms"]
