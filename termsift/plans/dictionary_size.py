"""How many terms per category a classifier needs: cross-validated accuracy by dictionary size.

Documents fall into folds by their id.  Each fold is classified by a naive Bayes model
(as in :func:`termsift.plans.models.assign_categories`) trained on the others, once per dictionary size.
All these models come from one read of the text:

    one row per document with its term frequencies, stored
      == shuffle by (category, term) == counts per fold; a training set is the sum of the other folds
      -> chi2, best terms per training set; a term's best rank tells which dictionaries hold it
    documents in groups of one fold == shuffle by group, with the fold's dictionary == correct documents per size

A document is shuffled once, as one row: its scores, one per class and size, never leave their task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termsift.operators import documents as D
from termsift.operators import scoring, selection
from termsift.plans import corpora
from termsift.plans.models import TIE_TOLERANCE
from termsift.session import spread, stored
from termsift.sources.tables import read_table

SIZES = (10, 25, 50, 75, 150, 300)
FOLDS = 5
GROUP_DOCUMENTS = 20_000  # scored by one task at a time
SCORES_AT_ONCE = 250_000


def _training_sums(rows: DataFrame, keys: list[str], sums: dict, folds: int) -> DataFrame:
    """``(fold, *keys, *sums)``: sums over all folds but ``fold``, for every ``fold`` that is left out.

    Keys without a row in the other folds are left out; the first of ``sums`` must be positive in every row.
    """
    per_fold = rows.groupBy(*keys).agg(*[
        F.coalesce(F.sum(F.when(F.col("fold") == f, value)), F.lit(0)).alias(f"{name}_{f}")
        for name, value in sums.items() for f in range(folds)])
    others = F.array(*[F.struct(F.lit(f).alias("fold"), *[
        sum((F.col(f"{name}_{g}") for g in range(folds) if g != f), F.lit(0).cast("long")).alias(name) for name in sums])
        for f in range(folds)])
    return per_fold.select(*keys, F.explode(others).alias("t")).select("t.fold", *keys, *[f"t.{name}" for name in sums]).where(
        F.col(next(iter(sums))) > 0)


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Where each row's list begins in the joined lists (and their end), and the joined lists."""
    ends = np.cumsum(pc.list_value_length(column).to_numpy())
    return np.concatenate([[0], ends]).astype(np.int64), pc.list_flatten(column)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length, one range after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def correct_by_size(documents: pa.Table, model: pa.Table, sizes: Sequence[int]) -> np.ndarray:
    """How many of ``documents (cls, terms, tf)`` get their own class, for each of the ascending ``sizes``.

    ``model (term, rank, classes, n)`` holds each term's occurrences in the classes that have seen it, and
    under a null term the training documents of each class.
    """
    correct = np.zeros(len(sizes), np.int64)
    totals = model.filter(pc.is_null(model["term"]))
    if not totals.num_rows or not documents.num_rows:
        return correct
    classes, n_c = (_lists(totals[c])[1].to_numpy() for c in ("classes", "n"))
    order = np.argsort(classes)  # class numbers follow the order of their names
    classes, prior = classes[order], np.log(n_c[order] / n_c.sum())

    known = model.filter(pc.is_valid(model["term"]))
    size = np.searchsorted(sizes, known["rank"].to_numpy())  # the smallest dictionary that holds the term
    first, seen = _lists(known["classes"])
    seen, occ = np.searchsorted(classes, seen.to_numpy()), _lists(known["n"])[1].to_numpy()
    weight, shape = np.log(occ + 1.0), (len(sizes), len(classes))
    s_c = np.bincount(np.repeat(size, np.diff(first)) * shape[1] + seen, occ, shape[0] * shape[1]).reshape(shape).cumsum(axis=0)
    v = np.bincount(size, minlength=shape[0]).cumsum()
    per_token = np.log(np.maximum(s_c + v[:, None], 1))  # without a dictionary the prior decides

    begin, terms = _lists(documents["terms"])
    tf, own = _lists(documents["tf"])[1].to_numpy(), documents["cls"].to_numpy()
    number = pc.fill_null(pc.index_in(terms, value_set=known["term"].combine_chunks()), -1).to_numpy()
    step = max(1, SCORES_AT_ONCE // (shape[0] * shape[1]))
    for low in range(0, len(own), step):
        high = min(low + step, len(own))
        at = slice(begin[low], begin[high])
        row = np.repeat(np.arange(high - low), np.diff(begin[low:high + 1]))
        held = number[at] >= 0
        term, times, cell = number[at][held], tf[at][held], row[held] * shape[0]
        cell += size[term]
        tokens = np.bincount(cell, times, (high - low) * shape[0]).reshape(-1, shape[0], 1).cumsum(axis=1)
        counts = first[term + 1] - first[term]
        entries = _ranges(first[term], counts)
        scores = np.bincount(np.repeat(cell * shape[1], counts) + seen[entries], np.repeat(times, counts) * weight[entries],
                             (high - low) * shape[0] * shape[1]).reshape(-1, *shape).cumsum(axis=1)
        scores = scores + prior - tokens * per_token
        best = scores.max(axis=2, keepdims=True)
        chosen = classes[(np.abs(scores - best) <= TIE_TOLERANCE * np.abs(best)).argmax(axis=2)]
        correct += (chosen == own[low:high, None]).sum(axis=0)
    return correct


def accuracy_by_size(docs: DataFrame, stop, sizes: Sequence[int] = SIZES, folds: int = FOLDS) -> DataFrame:
    """``(k, documents, correct, accuracy)`` for each of ``sizes``, the terms selected per category.

    ``docs`` holds ``(id, text, category)``; ``id`` modulo ``folds`` is the document's fold.  Documents
    without any training document are never correct, and accuracy is null without documents.
    """
    sizes = sorted(sizes)
    fold = F.pmod("id", F.lit(folds)).cast("int").alias("fold")
    placed = spread(docs.select(fold, "category", "text")).withColumn("place", F.rand(0))  # stored, so that it stays the same
    rows = stored(D.with_frequencies(placed, stop, keep=["fold", "category", "place"]), "document-terms")
    totals = stored(_training_sums(rows, ["category"], {"n_c": F.lit(1)}, folds), "training-totals")
    pairs = stored(_training_sums(rows.select("fold", "category", F.explode("frequencies").alias("t")).select("fold", "category", "t.*"),
                                  ["category", "term"], {"a": F.lit(1), "occ": F.col("tf")}, folds), "training-pairs")
    scores = scoring.chi2_scores(scoring.cells(pairs.drop("occ"), totals, by=["fold"]), keep_cells=True)
    ranks = stored(selection.top_terms(scores, max(sizes), by=["fold"]).groupBy("fold", "term").agg(F.min("rank").alias("rank")), "ranks")

    names = stored(rows.groupBy("category").agg(F.count(F.lit(1)).alias("documents")).select(
        "category", F.row_number().over(Window.orderBy("category")).alias("cls"), "documents"), "classes")
    listed = F.collect_list(F.struct("cls", "n")).alias("seen")
    known = (pairs.join(ranks, ["fold", "term"]).join(names, "category").withColumn("n", F.col("occ"))
             .groupBy("fold", "term", "rank").agg(listed))
    model = stored(known.unionByName(totals.join(names, "category").withColumn("n", F.col("n_c")).groupBy("fold").agg(listed),
                                     allowMissingColumns=True)
                   .select("fold", "term", "rank", F.col("seen.cls").alias("classes"), F.col("seen.n").alias("n")), "models")

    n_docs = names.agg(F.coalesce(F.sum("documents"), F.lit(0))).first()[0]
    groups = 1 + n_docs // (folds * GROUP_DOCUMENTS)
    documents = rows.join(names, "category").select(
        "fold", F.floor(F.col("place") * groups).cast("int").alias("part"), "cls",
        F.col("frequencies.term").alias("terms"), F.col("frequencies.tf").alias("tf"))
    models = model.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

    def score(documents: pa.Table, model: pa.Table) -> pa.Table:
        return pa.table({"k": pa.array(sizes, pa.int32()), "correct": pa.array(correct_by_size(documents, model, sizes), pa.int64())})

    correct = (documents.groupBy("fold", "part").cogroup(models.groupBy("fold", "part"))
               .applyInArrow(score, "k int, correct long").groupBy("k").agg(F.sum("correct").alias("correct")))
    ks = docs.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, sizes))).alias("k"))
    return (ks.join(correct, "k", "left")
            .select("k", F.lit(n_docs).cast("long").alias("documents"), F.coalesce("correct", F.lit(0)).cast("long").alias("correct"))
            .withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("documents").cast("double"))))


def choose_dictionary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated accuracy of the review classifier for 10 to 300 selected terms per category."""
    reviews = read_table(spark, data_dir, "reviews").where("review_text IS NOT NULL AND category IS NOT NULL")
    docs = reviews.select(F.col("review_id").alias("id"), F.col("review_text").alias("text"), "category")
    return accuracy_by_size(docs, corpora.stopword_list(spark, data_dir, corpora.REVIEW_STOPWORDS))
