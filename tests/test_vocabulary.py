"""Significance, redundancy, phrases, misspellings and bursts against brute force on small invented data."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from termsift.operators import bursts, phrases, redundancy, significance, spelling
from termsift.operators.scoring import chi2_scores
from termsift.plans.presence import presence_cells
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module")
def invented(spark):
    """Made-up documents: some terms follow their category, some follow each other, one text repeats often."""
    rng, rows = random.Random(11), []
    for i in range(400):
        category = "abc"[rng.randrange(3)]
        words = [f"w{chr(97 + int(rng.expovariate(0.2)) % 26)}" for _ in range(rng.randrange(0, 12))]
        words += [f"{category}{category}"] * (rng.random() < 0.5)
        if rng.random() < 0.3:
            words += ["pair", "twin"] if rng.random() < 0.9 else ["pair"]
        rows.append((i, " ".join(words), category))
    rows += [(1000 + i, "one two three four five six seven eight nine ten eleven", "a") for i in range(9)]
    return spark.createDataFrame(rows, "doc long, text string, category string").repartition(4), rows


def test_q_values_follow_the_step_up_rule(spark, invented):
    docs, _ = invented
    cells = presence_cells(docs.select("text", "category"))
    tests = []
    for r in chi2_scores(cells, keep_cells=True).collect():
        rows, columns = (r.a + r.b, r.c + r.d), (r.a + r.c, r.b + r.d)
        if min(x * y / r.n for x in rows for y in columns) >= 5:
            tests.append((r.category, r.term, r.chi2, math.erfc(math.sqrt(r.chi2 / 2)), r.a * r.d > r.b * r.c))
    rank = lambda x: sum(t[3] <= x for t in tests)
    expected = []
    for category, term, chi2, p, over in tests:
        q = min(x * len(tests) / rank(x) for x in {t[3] for t in tests} if x >= p)
        if q <= 0.2:
            expected.append((category, term, chi2, p, q, over))
    assert 3 < len(expected) < len(tests)
    assert_same_rows(significance.significant_pairs(cells, rate=0.2).collect(), expected)


def test_no_test_gives_no_finding(spark):
    docs = spark.createDataFrame([("one two", "a"), ("two", "b")], "text string, category string")
    assert significance.significant_pairs(presence_cells(docs)).count() == 0


@pytest.mark.parametrize("least", [5, 8, 500])
def test_phrases_equal_a_count_of_all_runs(spark, invented, least):
    docs, rows = invented
    per_document, per_category = Counter(), Counter()
    for _, text, category in rows:
        words = text.split()
        runs = {" ".join(words[i:j]) for i in range(len(words)) for j in range(i + 2, len(words) + 1)}
        per_document.update(runs)
        per_category.update((category, run) for run in runs)
    expected = [(c, run, n) for (c, run), n in per_category.items() if per_document[run] >= least]
    assert (max((run.count(" ") for _, run, _ in expected), default=0) == 10) == (least < 500)
    got = phrases.frequent_phrases(docs.select("doc", "category", F.split("text", " ").alias("tokens")), least)
    assert_same_rows(got.collect(), expected)


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_misspellings_equal_all_pairs_of_similar_terms(spark):
    rng = random.Random(2)
    counts = {"".join(rng.choice("abé🎉") for _ in range(rng.randrange(3, 8))): int(10 ** rng.uniform(0, 5)) for _ in range(600)}
    counts |= {"aaaaab": 1, "aaaaaa": 10, "aaaaaé": 10, "aaaba": 100, "aaaaa": 1000}
    nearest = {}
    for t, n in counts.items():
        similar = [(-m, u) for u, m in counts.items() if len(t) >= 5 and m >= 10 * n and one_edit(t, u)]
        if similar:
            nearest[t] = min(similar)[1]
    expected = []
    for t, u in nearest.items():
        while u in nearest:
            u = nearest[u]
        expected.append((t, counts[t], u, counts[u]))
    assert len(expected) > 50
    got = spelling.misspellings(spark.createDataFrame(list(counts.items()), "term string, n_t long"))
    assert_same_rows(got.collect(), expected)


def test_shortened_forms_are_not_gathered_in_the_driver(spark, scratch_dir):
    counts = spark.range(1, 2000).select(F.concat(F.lit("made up "), "id").alias("term"), F.col("id").alias("documents"))
    counts.write.parquet(f"{scratch_dir}/counts")
    nearest = spelling.nearest_common(spark.read.parquet(f"{scratch_dir}/counts"))
    assert nearest.count() > 0
    assert "Broadcast" not in nearest._jdf.queryExecution().executedPlan().toString()


def test_raised_months_equal_an_exhaustive_search():
    rng = np.random.default_rng(1)
    for months in (1, 2, 5, 7):
        documents = rng.integers(0, 30, months) + 1
        documents[months // 2] = 0 if months > 2 else documents[months // 2]
        held = rng.binomial(documents, rng.choice([0.05, 0.45], (60, months)))
        held = held[(held.sum(axis=1) > 0) & (2 * held.sum(axis=1) < documents.sum())]
        chosen, gains = bursts.raised_months(held, documents)
        for r, flags in zip(held, chosen):
            p = r.sum() / documents.sum()
            def value(choice):
                total = sum(x * math.log(2) + (d - x) * math.log((1 - 2 * p) / (1 - p)) for x, d, c in zip(r, documents, choice) if c)
                return total - math.log(months) * sum(c and not before for before, c in zip((False, *choice), choice))
            every = [(value(c), -sum(c)) for c in itertools.product((False, True), repeat=months)]
            most = max(v for v, _ in every)
            assert value(flags) == pytest.approx(most, abs=1e-8)
            assert -sum(flags) == max(s for v, s in every if v > most - 1e-9)


def test_bursts_are_runs_of_raised_months(spark):
    monthly = [("steady", m, 5) for m in range(12)] + [("sudden", m, 40) for m in (3, 4, 9)] + [("sudden", 0, 1), ("rare", 2, 1), ("common", 1, 900)]
    got = bursts.bursts(spark.createDataFrame(monthly, "term string, month int, n long"), [100] * 12).orderBy("first").collect()
    assert [tuple(r)[:4] for r in got] == [("sudden", 3, 4, 80), ("sudden", 9, 9, 40)]
    p = 121 / 1200
    assert got[1].weight == pytest.approx(40 * math.log(2) + 60 * math.log((1 - 2 * p) / (1 - p)))
