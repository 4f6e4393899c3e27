"""Physical plan shape and invariants of the statistic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from termsift.plans import corpora, review_terms, steps, vocabulary
from termsift.plans.presence import presence_cells, presence_counts, presence_scores, presence_top_terms
from tests.oracle import assert_same_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def reviews(spark, data_root):
    path = f"{data_root}/sf0.01"
    return (corpora.reviews_corpus(spark, path),
            corpora.stopword_list(spark, path, corpora.REVIEW_STOPWORDS))


def test_top_terms_reads_the_text_once(spark, data_root, reviews):
    counting = executed_plan(presence_counts(*reviews))
    assert counting.count("FileScan") == 1
    assert "ReadSchema: struct<category:string,review_text:string>" in counting
    # All else comes from the stored counts.
    plan = executed_plan(review_terms.top_terms(spark, f"{data_root}/sf0.01"))
    assert "review_text" not in plan
    assert "WindowGroupLimit" in plan
    assert not any(node in plan + counting for node in PYTHON_NODES)


@pytest.mark.parametrize("job", [steps.attach_term_totals, steps.attach_category_totals, steps.attach_corpus_total,
                                 review_terms.top_terms_by_product_category, vocabulary.category_tree_terms])
def test_totals_come_from_stored_counts(spark, data_root, job):
    assert "review_text" not in executed_plan(job(spark, f"{data_root}/sf0.001"))


def test_term_totals_use_no_window(spark, data_root):
    plan = executed_plan(review_terms.contingency_table(spark, f"{data_root}/sf0.01"))
    assert "Window" not in plan


def test_result_ignores_partitioning(spark, reviews):
    docs, stop = reviews
    one = presence_top_terms(docs.repartition(1), stop).collect()
    many = presence_top_terms(docs.repartition(13), stop).collect()
    assert_same_rows(one, many, rel=0.0)


def test_textbook_cells_are_a_partition_of_n(spark, reviews):
    docs, stop = reviews
    bad = presence_cells(docs, stop).where(
        (F.least("a", "b", "c", "d") < 0) | (F.col("a") + F.col("b") + F.col("c") + F.col("d")
                                              != F.col("n")))
    assert bad.count() == 0


def test_scores_lie_in_zero_to_n(spark, reviews):
    docs, stop = reviews
    n = docs.count()
    out = presence_scores(docs, stop).where(
        (F.col("chi2") < 0) | (F.col("chi2") > n * (1 + 1e-12)))
    assert out.count() == 0


def test_duplicating_the_corpus_doubles_scores(spark, reviews):
    docs, stop = reviews
    once = {(r.category, r.term): r.chi2 for r in presence_scores(docs, stop).collect()}
    twice = {(r.category, r.term): r.chi2
             for r in presence_scores(docs.unionByName(docs), stop).collect()}
    assert once.keys() == twice.keys()
    for key, score in once.items():
        if score is None:
            assert twice[key] is None
        else:
            assert twice[key] == pytest.approx(2 * score, rel=1e-9, abs=1e-9)
