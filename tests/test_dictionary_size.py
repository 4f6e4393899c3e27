"""Cross-validated accuracy by dictionary size against plain loops over made-up documents."""

from __future__ import annotations

import math
import random
from collections import Counter
from pathlib import Path

import pytest

from termsift.plans.dictionary_size import accuracy_by_size


def selected(train, k):
    """Distinct terms among the best ``k`` of each category by presence chi-square."""
    n, chosen = len(train), set()
    n_t = Counter(t for words, _ in train for t in set(words))
    for category in {c for _, c in train}:
        n_c = sum(c == category for _, c in train)
        held = Counter(t for words, c in train if c == category for t in set(words))
        scores = []
        for t, a in held.items():
            b, c = n_t[t] - a, n_c - a
            d = n - a - b - c
            below = (a + b) * (c + d) * (a + c) * (b + d)
            if below:
                scores.append((-n * float(a * d - b * c) ** 2 / below, t))
        chosen |= {t for _, t in sorted(scores)[:k]}
    return chosen


def correct_documents(rows, k, folds):
    correct = 0
    for fold in range(folds):
        train = [(text.split(), c) for i, text, c in rows if i % folds != fold]
        terms, classes = selected(train, k), sorted({c for _, c in train})
        occ = {c: Counter(t for words, x in train if x == c for t in words if t in terms) for c in classes}
        for i, text, own in rows:
            if i % folds != fold or not train:
                continue
            scores = {c: math.log(sum(x == c for _, x in train) / len(train)) + sum(
                math.log((occ[c][t] + 1) / (sum(occ[c].values()) + len(terms))) for t in text.split() if t in terms)
                for c in classes}
            best = max(scores.values())
            correct += own == min(c for c in classes if abs(scores[c] - best) <= 1e-9 * abs(best))
    return correct


def made_up(seed):
    rng, rows = random.Random(seed), []
    for i in range(150):
        category = rng.choice("aaabbc")
        words = [f"w{chr(97 + int(rng.expovariate(0.15)) % 26)}" for _ in range(rng.randrange(0, 9))]
        words += [category + rng.choice("xyz")] * rng.randrange(0, 3)
        rows.append((i - 20, " ".join(words), category))
    return rows + rows[:7] + [(3, "", "only here")]


@pytest.mark.parametrize("rows", [made_up(1), [(5, "one two", "a"), (10, "two", "b")], [(i, "same words", "a") for i in range(6)], []],
                         ids=["mixed", "one fold", "one category", "empty"])
def test_accuracy_equals_separate_models(spark, rows):
    docs = spark.createDataFrame(rows, "id long, text string, category string")
    got = accuracy_by_size(docs, [], sizes=(1, 3, 40)).orderBy("k").collect()
    expected = [(k, len(rows), correct_documents(rows, k, 5)) for k in (1, 3, 40)]
    assert [(r.k, r.documents, r.correct) for r in got] == expected
    assert [r.accuracy for r in got] == [c / n if n else None for _, n, c in expected]


def test_what_is_stored_does_not_grow_with_documents_times_classes(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(f"w{chr(97 + rng.randrange(10))}{chr(97 + rng.randrange(10))}" for _ in range(30)), f"made up {i * 7 % 30}")
            for i in range(2000)]
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    size = lambda: sum(f.stat().st_size for f in root.rglob("*.parquet") if f.is_file())
    before = size()
    accuracy_by_size(spark.createDataFrame(rows, "id long, text string, category string"), []).collect()
    assert size() - before < 2 * sum(len(text) for _, text, _ in rows)
