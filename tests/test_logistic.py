"""The logistic model against Spark ML's, and its gradient against a plain sum."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, StringIndexer

from termsift.operators import logistic

TERMS = [f"t{i:02}" for i in range(30)]


def _documents(spark, n=900):
    """Random documents of four categories, each of which prefers terms of its own."""
    draw = np.random.default_rng(5)
    rows = []
    for i in range(n):
        own = int(draw.choice(4, p=[0.5, 0.3, 0.15, 0.05]))
        odds = np.where(np.arange(30) % 4 == own, 0.3, 0.1)
        rows.append((f"c{own}", [t for t, held in zip(TERMS, draw.random(30) < odds) if held] + ["unknown"]))
    return spark.createDataFrame(rows, "category string, terms array<string>").repartition(3)


def test_gradient_is_the_sum_over_all_documents(spark):
    draw = np.random.default_rng(6)
    held = draw.random((200, 30)) < 0.2
    labels = draw.integers(0, 4, 200)
    weights, intercepts = draw.normal(size=(30, 4)), draw.normal(size=4)
    examples = spark.createDataFrame([(int(c), [int(t) for t in np.flatnonzero(h)]) for c, h in zip(labels, held)],
                                     "label int, positions array<int>").repartition(3)
    loss, gradient = logistic._loss_and_gradient(examples, weights, intercepts)

    odds = np.exp(held @ weights + intercepts)
    share = odds / odds.sum(axis=1, keepdims=True)
    missed = share - np.eye(4)[labels]
    assert np.isclose(loss, -np.log(share[np.arange(200), labels]).sum(), rtol=1e-12)
    assert np.allclose(gradient, np.vstack([held.T @ missed, missed.sum(axis=0)]), atol=1e-9)


def test_same_model_as_spark_ml(spark):
    docs = _documents(spark).cache()
    classes, weights, intercepts = logistic.fit(docs, TERMS, 0.01, 100)

    labels = StringIndexer(inputCol="category", outputCol="label").fit(docs)
    vectors = CountVectorizerModel.from_vocabulary(TERMS, inputCol="terms", outputCol="features", binary=True)
    model = LogisticRegression(family="multinomial", regParam=0.01).fit(labels.transform(vectors.transform(docs)))
    assert classes == labels.labels
    assert np.allclose(weights.T, model.coefficientMatrix.toArray(), atol=5e-3)
    assert np.allclose(intercepts - intercepts.mean(), model.interceptVector.toArray(), atol=5e-3)


def test_documents_without_known_terms_get_the_likeliest_category(spark):
    classes, weights, intercepts = ["x", "y"], np.array([[0.0, 5.0]]), np.array([1.0, 0.0])
    docs = spark.createDataFrame([("y", ["a", "b"]), ("y", ["b"]), ("z", [])], "category string, terms array<string>")
    got = logistic.assign(docs, ["a"], classes, weights, intercepts)
    assert sorted(tuple(r) for r in got.collect()) == [("y", "x"), ("y", "y"), ("z", "x")]
