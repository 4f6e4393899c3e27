"""Jobs without a fixed result, checked against exact counts, a brute-force
version or held-out accuracy."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F
from termsift.plans import estimates, models, review_terms, validation
from termsift.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_vocabulary_size_within_five_percent(spark, tables):
    exact = {r.category: r.distinct_terms
             for r in review_terms.category_vocabulary_sizes(spark, tables).collect()}
    got = {r.category: r.distinct_terms_estimate
           for r in estimates.approx_vocabulary_size(spark, tables).collect()}
    assert got.keys() == exact.keys()
    for category, size in exact.items():
        assert (got[category] == 0) == (size == 0)
        assert abs(got[category] - size) <= 0.05 * size


def test_sketched_top_terms_close_to_exact(spark, tables):
    exact = {(r.category, r.term) for r in review_terms.top_terms(spark, tables).collect()}
    got = estimates.approx_top_terms(spark, tables).collect()
    pairs = {(r.category, r.term) for r in got}
    assert max(r.rank for r in got) <= 75
    assert len(pairs & exact) >= 0.9 * len(exact)


def test_terms_that_share_a_bucket_keep_their_own_scores(spark, tables):
    exact = {(r.category, r.term): r.chi2 for r in review_terms.chi2_scores(spark, tables).collect()}
    best = {(r.category, r.term) for r in review_terms.top_terms(spark, tables).collect()}
    got = estimates.approx_top_terms(spark, tables, buckets=2048).collect()
    assert all(abs(r.chi2 - exact[r.category, r.term]) <= 1e-9 * r.chi2 for r in got)
    assert len({(r.category, r.term) for r in got} & best) >= 0.9 * len(best)


def test_full_sample_is_the_exact_selection(spark, tables):
    exact = sorted((r.category, r.term, r.rank)
                   for r in review_terms.top_terms(spark, tables).collect())
    got = sorted((r.category, r.term, r.rank)
                 for r in estimates.sampled_top_terms(spark, tables, fraction=1.0).collect())
    assert got == exact


def test_half_sample_keeps_ranks_bounded(spark, tables):
    got = estimates.sampled_top_terms(spark, tables, fraction=0.5)
    assert got.groupBy("category").count().agg(F.max("count")).first()[0] <= 75
    assert got.select("sampled_documents").distinct().count() == 1


def _majority_share(result):
    rows = result.collect()
    total = sum(r.test_documents for r in rows)
    return max(r.test_documents for r in rows) / total, sum(r.correct for r in rows) / total


@pytest.mark.parametrize("job", [models.naive_bayes_category_model,
                                 models.logistic_category_model])
def test_models_beat_the_majority_class(spark, data_root, job):
    result = job(spark, f"{data_root}/sf0.01")
    majority, accuracy = _majority_share(result)
    assert accuracy > majority
    rows = result.collect()
    assert all(0 <= r.correct <= r.test_documents for r in rows)


def _normalise(label):
    folded = unicodedata.normalize("NFKC", label).casefold()
    return " ".join(folded.split())


def test_label_variants_brute_force(spark, tables):
    labels = {}
    for r in read_table(spark, tables, "reviews").where(F.col("category").isNotNull()) \
            .groupBy("category").count().collect():
        labels[r.category] = r["count"]
    groups = {}
    for label in labels:
        groups.setdefault(_normalise(label), []).append(label)
    want = sorted((norm, label, labels[label]) for norm, members in groups.items()
                  if len(members) >= 2 for label in members)
    got = sorted((r.normalised, r.label, r.rows)
                 for r in validation.category_label_variants(spark, tables).collect())
    assert got == want


def test_naive_bayes_with_one_category_follows_the_prior(spark):
    docs = spark.createDataFrame([(i, "good book", "x") for i in range(6)], "doc long, text string, category string")
    assert [tuple(r) for r in models.naive_bayes(docs, docs, []).collect()] == [("x", 6, 6)]
