"""Tokens, counts and selections against a direct Python implementation of the
definitions, on random made-up texts full of delimiters, digits, case and
non-ASCII letters."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from termsift.functions import text as T
from termsift.plans.presence import presence_top_terms
from termsift.profiles import AS_WRITTEN, TEXTBOOK

ALPHABET = (list("abcAB") + list(" \t\n\r") + list("!\"#$%&'()*+,-./:;=?@[]_{}~§€")
            + list("07٣１²") + ["é", "É", "ß", "Σ", "σ", "ς", "Ο", "İ", "ı", "😀", " ", "’",
                                "<", "|", "^"])
STOP = ["the", "ab", "Ab"]


def python_pieces(text: str, line_breaks: bool) -> list[str]:
    delimiters = re.escape(" \t!\"#$%&'()*+,-./:;=?@[]_{}~§€" + ("\r\n" if line_breaks else ""))
    return re.split(f"[{delimiters}\\d]+", text)


def python_terms(text: str, profile) -> list[str]:
    pieces = python_pieces(text, profile.split_line_breaks)
    if profile.fold_first:
        folded = [p.lower() for p in pieces if len(p) >= 2]
        return sorted({t for t in folded if t not in STOP})
    kept = [p for p in dict.fromkeys(pieces) if p not in STOP and len(p) >= 2]
    return sorted(p.lower() for p in kept)


def random_texts(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 30))) for _ in range(n)]


@pytest.mark.parametrize("profile", [TEXTBOOK, AS_WRITTEN], ids=["textbook", "as_written"])
def test_tokens_and_terms(spark, profile):
    texts = random_texts(7, 400) + ["ΟΔΟΣ.ab", "İ İx", "x\r\ny", "ab AB ab"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    rows = df.select("id", T.raw_tokens(F.col("text"), profile).alias("pieces"),
                     F.sort_array(T.presence_terms(F.col("text"), STOP, profile)).alias("terms")
                     ).collect()
    for r in rows:
        text = texts[r.id]
        assert r.pieces == python_pieces(text, profile.split_line_breaks), repr(text)
        assert r.terms == python_terms(text, profile), repr(text)


def python_top_terms(docs, profile, k):
    n = len(docs)
    n_c, a = {}, {}
    for category, text in docs:
        n_c[category] = n_c.get(category, 0) + 1
        for term in python_terms(text, profile):
            a[(category, term)] = a.get((category, term), 0) + 1
    n_t = {}
    for (_, term), count in a.items():
        n_t[term] = n_t.get(term, 0) + count
    scores = {}
    for (category, term), av in a.items():
        b, c = n_t[term] - av, n_c[category] - av
        d = n - av - b - c if profile.fold_first else n - av + b + c
        denominator = (av + b) * (c + d) * (av + c) * (b + d)
        if denominator != 0:
            scores[(category, term)] = n * (av * d - b * c) ** 2 / denominator
    ranked = {}
    for category in n_c:
        mine = sorted(((-s, t) for (cat, t), s in scores.items() if cat == category))
        for rank, (neg, term) in enumerate(mine[:k], start=1):
            ranked[(category, term)] = (-neg, rank)
    return ranked


@pytest.mark.parametrize("profile", [TEXTBOOK, AS_WRITTEN], ids=["textbook", "as_written"])
def test_selection(spark, profile):
    rng = random.Random(11)
    words = ["ab", "Ab", "cd", "ÉF", "éf", "ΟΔΟΣ", "οδος", "straße", "İx", "gh", "the", "zz"]
    docs = []
    for _ in range(120):
        category = rng.choice(["x", "y", "z", "Z"])
        text = " ".join(rng.choice(words) for _ in range(rng.randint(0, 6)))
        docs.append((category, text + rng.choice(["", ".", "\n", " 42"])))
    df = spark.createDataFrame(docs, "category string, text string")
    got = {(r.category, r.term): (r.chi2, r.rank)
           for r in presence_top_terms(df, STOP, k=5, profile=profile).collect()}
    want = python_top_terms(docs, profile, 5)
    assert got.keys() == want.keys()
    for key, (score, rank) in want.items():
        assert got[key][1] == rank, key
        assert math.isclose(got[key][0], score, rel_tol=1e-9, abs_tol=1e-12), key
