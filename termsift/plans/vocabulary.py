"""Jobs that look closer at the vocabulary of the reviews: which terms are significant, which
repeat each other, which belong together as phrases, are misspelt, or came in bursts.

Documents, terms and the stopword list are those of :mod:`termsift.plans.review_terms`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.functions import text as T
from termsift.operators import (bursts, documents, phrases, redundancy, scoring, selection, significance, spelling,
                                stability)
from termsift.operators.counts import category_counts, term_category_counts, term_counts
from termsift.operators.versions import latest_versions
from termsift.plans import corpora
from termsift.plans import sql_text as S
from termsift.plans.presence import (category_totals, presence_cells, presence_counts, presence_pairs,
                                     presence_top_terms, small_totals)
from termsift.session import spread, stored
from termsift.sources.tables import read_table


def _corpus(spark: SparkSession, data_dir: str):
    return (corpora.reviews_corpus(spark, data_dir),
            corpora.stopword_list(spark, data_dir, corpora.REVIEW_STOPWORDS))


def significant_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """All terms significantly linked to a category, at most 5% of them expected to be false."""
    return significance.significant_pairs(presence_cells(*_corpus(spark, data_dir)))


def non_redundant_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best 75 terms per category without those that occur in the same documents as a better one."""
    docs, stop = _corpus(spark, data_dir)
    cells = scoring.chi2_scores(presence_cells(docs, stop), keep_cells=True)
    scores = stored(cells.select("category", "term", "chi2", (F.col("a") + F.col("b")).alias("n_t")), "scores")
    return redundancy.non_redundant(scores, documents.with_terms(docs, stop))


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best 75 phrases of two or more words per category, over the latest version of each review.

    A phrase takes part if at least 5 documents and one in a thousand hold it.
    """
    latest = latest_versions(read_table(spark, data_dir, "reviews").select("review_id", "arrived_at", "review_text", "category"))
    stop = corpora.stopword_list(spark, data_dir, corpora.REVIEW_STOPWORDS)
    docs = stored(latest.where("review_text IS NOT NULL AND category IS NOT NULL").select(
        F.col("review_id").alias("doc"), "category", T.occurrence_terms(F.col("review_text"), stop).alias("tokens")), "tokens")
    least = max(5, -(-docs.count() // 1000))
    pairs = stored(phrases.frequent_phrases(docs, least).withColumnRenamed("phrase", "term"), "phrase-counts")
    scores = scoring.chi2_scores(scoring.cells(pairs, small_totals(category_totals(docs))))
    return selection.top_terms(scores).select("category", F.col("term").alias("phrase"), F.size(F.split("term", " ")).alias("words"),
                                              "chi2", F.col("rank").cast("int"))


def misspelt_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms one edit away from a far more common one, and the term to count them under."""
    return spelling.misspellings(term_counts(presence_pairs(*_corpus(spark, data_dir))))


def term_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which far more reviews than usual held a term."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    day = F.to_utc_timestamp(F.col("review_time"), zone)
    reviews = read_table(spark, data_dir, "reviews").withColumn("month", 12 * F.year(day) + F.month(day) - 1)
    docs = spread(reviews.where("review_text IS NOT NULL AND category IS NOT NULL AND month IS NOT NULL").select(
        F.col("review_text").alias("text"), F.col("month").alias("category")))
    counts = stored(presence_counts(docs, corpora.stopword_list(spark, data_dir, corpora.REVIEW_STOPWORDS)), "monthly-counts")
    held = {r.category: r.n_c for r in category_counts(counts).collect()}  # one row per month
    first = min(held, default=0)
    monthly = term_category_counts(counts).select("term", (F.col("category") - first).alias("month"), F.col("a").alias("n"))
    found = bursts.bursts(monthly, [held.get(m, 0) for m in range(first, max(held, default=-1) + 1)])
    date = lambda month: F.make_date(((F.col(month) + first) / 12).cast("int"), (F.col(month) + first) % 12 + 1, F.lit(1))
    return found.select("term", date("first").alias("first_month"), date("last").alias("last_month"), "documents", "weight")


def category_tree_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best 75 terms of every node of the catalogue's category tree, against its siblings.

    Terms are counted per product next to the scan; only these counts are joined to the catalogue
    and added up along each product's path, so the text is read once for the whole tree.
    """
    reviews = read_table(spark, data_dir, "reviews")
    docs = spread(documents.corpus(reviews, "review_text", "asin"))
    counts = presence_counts(docs, corpora.stopword_list(spark, data_dir, corpora.REVIEW_STOPWORDS))
    path = F.col("category_path")
    end = F.coalesce(F.array_position(F.transform(path, lambda x: x.isNull()), True), F.lit(0))
    known = F.when(end > 0, F.slice(path, F.lit(1), (end - 1).cast("int"))).otherwise(path)
    nodes = F.transform(known, lambda name, i: F.struct(F.slice(known, F.lit(1), i).alias("parent"), name.alias("category")))
    catalogue = read_table(spark, data_dir, "products").select(F.col("asin").alias("product"), F.explode(nodes).alias("node"))
    tree = stored(counts.withColumnRenamed("category", "product").join(catalogue, "product")
                  .groupBy("node.parent", "node.category", "term").agg(F.sum("n").alias("n")), "tree-counts")
    pairs = tree.where(F.col("term").isNotNull()).withColumnRenamed("n", "a")
    totals = stored(tree.where(F.col("term").isNull()).select("parent", "category", F.col("n").alias("n_c")), "tree-totals")
    scores = scoring.chi2_scores(scoring.cells(pairs, totals, by=["parent"]), keep_cells=True)
    return selection.top_terms(scores, by=["parent"]).select("parent", "category", "term", "chi2", F.col("rank").cast("int"))


def selection_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """The selected terms with the share of resampled corpora that would select them again."""
    docs, stop = _corpus(spark, data_dir)
    chosen = stored(presence_top_terms(docs, stop).select("category", "term", "rank"), "selection")
    return stability.selection_shares(documents.with_terms(docs, stop), chosen)


# DuckDB statement of what the tree job returns, written straight from its definition.
CATEGORY_TREE_TERMS_SQL = S.with_(
    S.stopwords(corpora.REVIEW_STOPWORDS),
    "src AS (SELECT row_number() OVER () AS doc, r.review_text AS text, '' AS category, CASE WHEN list_position(p.category_path, NULL) > 0 "
    "THEN p.category_path[1:list_position(p.category_path, NULL) - 1] ELSE p.category_path END AS path "
    "FROM reviews r JOIN products p USING (asin) WHERE r.review_text IS NOT NULL)",
    "docs AS (SELECT doc, text, category FROM src)", S.PRESENCE_POSTINGS,
    "nodes AS (SELECT doc, path[1:i - 1] AS parent, path[i] AS category FROM (SELECT doc, path, unnest(range(1, len(path) + 1)) AS i FROM src))",
    "nc AS (SELECT parent, category, count(*)::BIGINT AS n_c FROM nodes GROUP BY ALL)",
    "pa AS (SELECT n.parent, n.category, p.term, count(*)::BIGINT AS a FROM nodes n JOIN postings p USING (doc) GROUP BY ALL)",
    "base AS (SELECT pa.*, (sum(a) OVER (PARTITION BY pa.parent, term) - a)::BIGINT AS b, (nc.n_c - a)::BIGINT AS c, "
    "(SELECT sum(n_c) FROM nc t WHERE t.parent = pa.parent)::BIGINT AS n FROM pa JOIN nc ON nc.parent = pa.parent AND nc.category = pa.category)",
    f"scored AS (SELECT parent, category, term, {S.chi2_expression(d='n - a - b - c')} AS chi2 FROM base)",
) + ("SELECT * FROM (SELECT parent, category, term, chi2, row_number() OVER (PARTITION BY parent, category ORDER BY chi2 DESC, term)::INTEGER "
     "AS rank FROM scored WHERE chi2 IS NOT NULL) WHERE rank <= 75")
