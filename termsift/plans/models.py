"""Category classifiers trained on the selected terms, scored on held-out reviews.

Both models use the terms that chi-square selection picks on the training
reviews (even ``review_id``) as their vocabulary and report, per category of
the test reviews (odd ``review_id``), how many were classified correctly.

The naive Bayes model is a table of per-term log weights joined to the test
tokens, so training and scoring are Spark joins and aggregations.  The logistic
model is fitted in passes over the documents, each a Spark job that adds up the
gradients of its tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.operators import documents as D
from termsift.operators import logistic
from termsift.plans import corpora
from termsift.plans import sql_text as S
from termsift.plans.presence import presence_top_terms
from termsift.session import spread, stored
from termsift.sources.tables import read_table

TIE_TOLERANCE = 1e-9


def _split_reviews(spark: SparkSession, data_dir: str):
    """Training and test documents ``(doc, review_id, text, category)``.

    ``doc`` numbers the documents straight after the scan, before any shuffle:
    a scan split re-reads the same rows in the same order, so the number is
    stable across the branches of a plan and across task retries.
    """
    reviews = read_table(spark, data_dir, "reviews")
    docs = (reviews.select("review_id", F.col("review_text").alias("text"), "category")
            .where(F.col("text").isNotNull() & F.col("category").isNotNull())
            .withColumn("doc", F.monotonically_increasing_id()))
    docs = spread(docs)
    even = F.pmod(F.col("review_id"), F.lit(2)) == 0
    return docs.where(even), docs.where(~even)


def _vocabulary(train: DataFrame, stop) -> DataFrame:
    """``(term)``: distinct terms selected on the training documents."""
    return presence_top_terms(train.select("text", "category"), stop).select("term").distinct()


def best_class(rows: DataFrame, keep: list[str]) -> DataFrame:
    """``(*keep, cls, s)``: the class with the highest of ``scores``, an array of
    ``(cls, s)``.  Scores within the tolerance tie, and the smallest class wins."""
    best = rows.select(*keep, "scores", F.array_max(F.transform("scores", lambda x: x["s"])).alias("s"))
    tied = F.filter("scores", lambda x: F.abs(x["s"] - F.col("s")) <= F.lit(TIE_TOLERANCE) * F.abs(F.col("s")))
    return best.select(*keep, F.array_min(F.transform(tied, lambda x: x["cls"])).alias("cls"), "s")


def assign_categories(train: DataFrame, docs: DataFrame, vocabulary: DataFrame, stop) -> DataFrame:
    """``docs`` without its text, with the category ``assigned`` by multinomial naive Bayes.

    ``train`` holds ``(text, category)``, ``vocabulary`` distinct ``(term)`` rows, and
    ``docs`` a ``text`` and columns that tell its rows apart.

    For class c: prior ``ln(N_c / N)`` and ``P(t|c) = (occ(t, c) + 1) / (S_c + |V|)``
    where ``occ`` counts token occurrences of vocabulary terms in c's training
    documents and ``S_c`` their sum.  A document's score for c is
    ``prior_c + sum over its vocabulary tokens of ln P(t|c)``, which splits into
    ``prior_c - L * ln(S_c + |V|)`` (``L`` its vocabulary tokens) plus
    ``ln(occ(t, c) + 1)`` over the tokens c has seen.  So a document is scored only
    for classes that have seen one of its terms.  The best of the others depends on
    ``L`` alone and is found once per length.  Scores within 1e-9 (relative) of the
    best tie, and ties go to the smallest category.  Without training documents
    ``assigned`` is null.
    """
    keys = [c for c in docs.columns if c != "text"]
    vocabulary = stored(vocabulary, "vocabulary")
    v_size = vocabulary.agg(F.count(F.lit(1))).scalar()
    occ = stored(D.postings(train, stop, repeats=True).join(vocabulary, "term", "left_semi")
                 .groupBy("category", "term").agg(F.count(F.lit(1)).alias("occ")),
                 "class_term_occurrences")
    n_c = stored(train.groupBy("category").agg(F.count(F.lit(1)).alias("n_c")), "class_documents")
    s_c = occ.groupBy("category").agg(F.sum("occ").alias("s_c"))
    classes = stored(n_c.join(s_c, "category", "left").select(
        F.col("category").alias("cls"), F.ln(F.col("n_c") / n_c.agg(F.sum("n_c")).scalar()).alias("prior"),
        # Without a vocabulary no token is scored and the prior decides.
        F.coalesce(F.ln(F.coalesce("s_c", F.lit(0)) + v_size), F.lit(0.0)).alias("per_token")), "class_constants")

    # Each vocabulary token adds 1 to L (the null class) and a weight to every class that has seen it.
    weights = occ.select("term", F.col("category").alias("cls"), F.ln(F.col("occ") + 1.0).alias("w")).unionByName(
        vocabulary.select("term", F.lit(None).cast("string").alias("cls"), F.lit(1.0).alias("w")))
    seen = (D.term_frequencies(docs, stop, keep=keys, outer=True).join(weights, "term", "left")
            .groupBy(*keys, "cls").agg(F.sum(F.col("tf") * F.col("w")).alias("w"))
            .join(classes, "cls", "left"))
    known = F.col("cls").isNotNull()
    rows = stored(seen.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(~known, F.col("w"))), F.lit(0.0)).alias("tokens"),
        F.collect_list(F.when(known, F.struct("cls", "prior", "per_token", "w"))).alias("seen")), "class_weights")

    constants = classes.agg(F.collect_list(F.struct("cls", "prior", "per_token"))).scalar()
    by_length = best_class(rows.select("tokens").distinct().withColumn("classes", constants).select(
        "tokens", F.transform("classes", lambda c: F.struct(
            c["cls"].alias("cls"), (c["prior"] - F.col("tokens") * c["per_token"]).alias("s"))).alias("scores")), ["tokens"])
    scored = rows.join(by_length, "tokens").select(*keys, F.array_append(
        F.transform("seen", lambda c: F.struct(
            c["cls"].alias("cls"), (c["prior"] - F.col("tokens") * c["per_token"] + c["w"]).alias("s"))),
        F.struct("cls", "s")).alias("scores"))
    return best_class(scored, keys).select(*keys, F.col("cls").alias("assigned"))


def _accuracy(assigned: DataFrame) -> DataFrame:
    """``(category, test_documents, correct)`` from each document's own and assigned category."""
    return assigned.groupBy("category").agg(
        F.count(F.lit(1)).alias("test_documents"),
        F.count(F.when(F.col("assigned") == F.col("category"), 1)).alias("correct"))


def naive_bayes(train: DataFrame, test: DataFrame, stop) -> DataFrame:
    """``(category, test_documents, correct)`` of the model on ``test (doc, text, category)``."""
    return _accuracy(assign_categories(train, test.select("doc", "category", "text"), _vocabulary(train, stop), stop))


def label_uncategorised_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """A category for every review that came without one, by naive Bayes on the
    terms selected from all labelled reviews."""
    train = corpora.reviews_corpus(spark, data_dir)
    stop = corpora.stopword_list(spark, data_dir, corpora.REVIEW_STOPWORDS)
    unlabelled = spread(read_table(spark, data_dir, "reviews")
                        .where(F.col("category").isNull() & F.col("review_text").isNotNull())
                        .select(F.monotonically_increasing_id().alias("doc"), "review_id", "arrived_at",
                                F.col("review_text").alias("text"), F.lit(None).cast("string").alias("category")))
    return assign_categories(train, unlabelled, _vocabulary(train, stop), stop).select(
        "review_id", "arrived_at", F.col("assigned").alias("predicted_category"))


def naive_bayes_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes on the selected terms: held-out accuracy per review category."""
    train, test = _split_reviews(spark, data_dir)
    stop = corpora.stopword_list(spark, data_dir, corpora.REVIEW_STOPWORDS)
    return naive_bayes(train, test, stop)


def logistic_regression(train: DataFrame, test: DataFrame, stop, reg_param: float = 0.01,
                        max_iter: int = 100) -> DataFrame:
    """``(category, test_documents, correct)`` of a multinomial logistic model on
    the presence of the selected terms, with L2 regularisation.

    The model's coefficients, one per class and term, are held in the driver, and
    so are the selected terms (75 per class at most).
    """
    terms = sorted(r.term for r in _vocabulary(train, stop).collect())
    model = logistic.fit(D.with_terms(train, stop), terms, reg_param, max_iter)
    return _accuracy(logistic.assign(D.with_terms(test, stop), terms, *model))


def logistic_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regularised multinomial logistic regression on presence of the selected
    terms: held-out accuracy per review category."""
    train, test = _split_reviews(spark, data_dir)
    stop = corpora.stopword_list(spark, data_dir, corpora.REVIEW_STOPWORDS)
    return logistic_regression(train, test, stop)


# DuckDB statements of what the naive Bayes jobs return, written straight from the
# model's definition (every test document against every class).

_TRAIN_TOP_TERMS = S.presence_top(S.documents(
    "SELECT review_text AS text, category FROM reviews WHERE review_text IS NOT NULL "
    "AND category IS NOT NULL AND review_id % 2 = 0"), corpora.REVIEW_STOPWORDS)


def _assigned_sql(top_terms: str, train: str, where: str) -> str:
    return S.with_(
        S.stopwords(corpora.REVIEW_STOPWORDS),
        f"v AS (SELECT DISTINCT term FROM ({top_terms}) t)",
        f"alld AS MATERIALIZED (SELECT row_number() OVER () AS doc, {train} AS train, review_text AS text, "
        f"category, review_id, arrived_at FROM reviews WHERE {where})",
        f"pieces AS (SELECT doc, unnest({S.split('text')}) AS piece FROM alld)",
        f"vtoks AS (SELECT doc, {S.fold('piece')} AS term FROM pieces WHERE length(piece) >= 2 "
        f"AND {S.fold('piece')} NOT IN (SELECT word FROM stop) AND {S.fold('piece')} IN "
        "(SELECT term FROM v))",
        "occ AS (SELECT d.category, t.term, count(*) AS occ FROM vtoks t JOIN alld d USING (doc) "
        "WHERE d.train GROUP BY ALL)",
        "cls AS (SELECT category, count(*) AS n_c FROM alld WHERE train GROUP BY ALL)",
        "sc AS (SELECT c.category, c.n_c, coalesce(sum(o.occ), 0) AS s_c FROM cls c "
        "LEFT JOIN occ o USING (category) GROUP BY ALL)",
        "test AS (SELECT doc, category, review_id, arrived_at FROM alld WHERE NOT train)",
        "tf AS (SELECT doc, term, count(*) AS tf FROM vtoks WHERE doc IN (SELECT doc FROM test) "
        "GROUP BY ALL)",
        "scores AS (SELECT t.doc, c.category AS cls, ln(c.n_c / (SELECT sum(n_c) FROM cls)) + "
        "coalesce(sum(tf.tf * ln((coalesce(o.occ, 0) + 1) / (c.s_c + (SELECT count(*) FROM v)))), 0) "
        "AS score FROM test t CROSS JOIN sc c LEFT JOIN tf ON tf.doc = t.doc "
        "LEFT JOIN occ o ON o.category = c.category AND o.term = tf.term "
        "GROUP BY t.doc, c.category, c.n_c, c.s_c)",
        "best AS (SELECT doc, max(score) AS best FROM scores GROUP BY doc)",
        "assigned AS (SELECT s.doc, min(s.cls) AS cls FROM scores s JOIN best b USING (doc) "
        f"WHERE abs(s.score - b.best) <= {TIE_TOLERANCE} * abs(b.best) GROUP BY s.doc)",
    )


NAIVE_BAYES_CATEGORY_MODEL_SQL = _assigned_sql(
    _TRAIN_TOP_TERMS, "review_id % 2 = 0", "review_text IS NOT NULL AND category IS NOT NULL",
) + ("SELECT t.category, count(*)::BIGINT AS test_documents, "
     "count(*) FILTER (WHERE a.cls = t.category)::BIGINT AS correct "
     "FROM test t JOIN assigned a USING (doc) GROUP BY t.category")

LABEL_UNCATEGORISED_REVIEWS_SQL = _assigned_sql(
    S.presence_top(S.REVIEW_DOCUMENTS, corpora.REVIEW_STOPWORDS), "category IS NOT NULL", "review_text IS NOT NULL",
) + "SELECT review_id, arrived_at, cls AS predicted_category FROM test LEFT JOIN assigned USING (doc)"
