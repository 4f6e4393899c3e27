"""Presence chi-square jobs over the review corpus and its variants.

Documents are reviews with a text and a category label taken exactly as stored;
repeated rows are separate documents.  The stopword list is ``en_basic`` from
``stopword_lines`` unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termsift.operators import counts as C
from termsift.operators import documents as D
from termsift.operators import scoring, selection
from termsift.operators.versions import latest_versions
from termsift.plans import corpora
from termsift.plans import sql_text as S
from termsift.plans.presence import (cells_from_counts, presence_cells, presence_counts, presence_scores,
                                     presence_top_terms)
from termsift.profiles import AS_WRITTEN, DEFAULT_K, TEXTBOOK
from termsift.session import spread, stored
from termsift.sources.tables import read_table


def _reviews(spark: SparkSession, data_dir: str, label=None):
    docs = corpora.reviews_corpus(spark, data_dir, label)
    return docs, corpora.stopword_list(spark, data_dir, corpora.REVIEW_STOPWORDS)


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best 75 terms per category by document-presence chi-square, ranked."""
    docs, stop = _reviews(spark, data_dir)
    return presence_top_terms(docs, stop)


def top_terms_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best 75 terms per category under the legacy job's semantics."""
    docs, stop = _reviews(spark, data_dir)
    return presence_top_terms(docs, stop, profile=AS_WRITTEN)


def chi2_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square of every observed (category, term) pair, textbook profile."""
    docs, stop = _reviews(spark, data_dir)
    return presence_scores(docs, stop)


def chi2_scores_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square of every observed pair as the legacy job computes it."""
    docs, stop = _reviews(spark, data_dir)
    return presence_scores(docs, stop, profile=AS_WRITTEN)


def contingency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2x2 cells ``a, b, c, d, n`` of every observed pair."""
    docs, stop = _reviews(spark, data_dir)
    return presence_cells(docs, stop)


def single_pass_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair counts and, under a null term, category document counts, from one scan."""
    docs, stop = _reviews(spark, data_dir)
    return presence_counts(docs, stop)


def term_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of each category holding each term (cell A)."""
    docs, stop = _reviews(spark, data_dir)
    return C.term_category_counts(presence_counts(docs, stop))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per category, including those that yield no term."""
    docs, _ = _reviews(spark, data_dir)
    return docs.groupBy("category").agg(F.count(F.lit(1)).alias("n_c"))


def corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total number of documents N."""
    docs, _ = _reviews(spark, data_dir)
    return docs.agg(F.count(F.lit(1)).alias("n"))


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents holding each term across all categories."""
    docs, stop = _reviews(spark, data_dir)
    return D.postings(docs, stop).groupBy("term").agg(F.count(F.lit(1)).alias("n_t"))


def term_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One (category, term) row per document and distinct term."""
    docs, stop = _reviews(spark, data_dir)
    return D.postings(docs, stop)


def nonempty_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories in which at least one document has a term."""
    docs, stop = _reviews(spark, data_dir)
    return D.postings(docs, stop).select("category").distinct()


def empty_documents_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, its documents and those left without any term."""
    docs, stop = _reviews(spark, data_dir)
    terms = D.with_terms(docs, stop)
    return terms.groupBy("category").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count(F.when(F.size("terms") == 0, 1)).alias("empty_documents"))


def category_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, its documents and its number of distinct terms."""
    docs, stop = _reviews(spark, data_dir)
    counts = presence_counts(docs, stop)
    return counts.groupBy("category").agg(
        F.sum(F.when(F.col("term").isNull(), F.col("n"))).alias("documents"),
        F.count("term").alias("distinct_terms"))


def negatively_associated_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected terms rarer in their category than elsewhere (``a*d < b*c``)."""
    docs, stop = _reviews(spark, data_dir)
    scored = presence_scores(docs, stop, keep_cells=True)
    top = selection.top_terms(scored, DEFAULT_K)
    wide = "decimal(20,0)"
    rarer = (F.col("a").cast(wide) * F.col("d").cast(wide)
             < F.col("b").cast(wide) * F.col("c").cast(wide))
    return top.where(rarer).select("category", "term", "chi2", F.col("rank").cast("int"),
                                   "a", "b", "c", "d")


def cutoff_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories whose 75-term cut falls inside a group of equal scores."""
    docs, stop = _reviews(spark, data_dir)
    return selection.cutoff_ties(presence_scores(docs, stop), DEFAULT_K)


def profile_selection_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected pairs that only one of the two profiles selects."""
    docs, stop = _reviews(spark, data_dir)
    both = (presence_top_terms(docs, stop, profile=TEXTBOOK)
            .select("category", "term", F.lit("textbook").alias("selected_in"), "rank")
            .unionByName(presence_top_terms(docs, stop, profile=AS_WRITTEN)
                         .select("category", "term", F.lit("as_written").alias("selected_in"),
                                 "rank")))
    return (both.groupBy("category", "term")
                .agg(F.count(F.lit(1)).alias("_in"), F.max("selected_in").alias("selected_in"),
                     F.max("rank").alias("rank"))
                .where(F.col("_in") == 1)
                .select("category", "term", "selected_in", F.col("rank").cast("int")))


def selected_terms_with_line_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-written selections whose term holds a CR or LF and would split a report line."""
    return (top_terms_as_written(spark, data_dir)
            .where(F.col("term").rlike("[\\r\\n]"))
            .select("category", "term", "rank"))


def dictionary_coverage_by_k(spark: SparkSession, data_dir: str,
                             max_k: int = DEFAULT_K) -> DataFrame:
    """For k = 1..75: merged dictionary size and share of documents it covers.

    A term enters the dictionary at its best rank over the categories, and a
    document is covered from the smallest such rank among its terms.  So one
    pass over the postings gives every k: each document contributes one row
    (its first k), and cumulative sums over the 75 cuts do the rest.
    """
    docs, stop = _reviews(spark, data_dir)
    selected = stored(presence_top_terms(docs, stop, max_k), "selection")
    entry_rank = stored(selected.groupBy("term").agg(F.min("rank").alias("k")), "dictionary")
    # Documents are numbered straight after the scan, before the spread, so a
    # retried task sees the same numbers.
    reviews = read_table(spark, data_dir, "reviews")
    with_id = spread(D.corpus(reviews, "review_text", "category")
                     .withColumn("doc", F.monotonically_increasing_id()))
    doc_first = (D.postings(with_id, stop, keep=["doc"])
                 .join(entry_rank, "term")
                 .groupBy("doc").agg(F.min("k").alias("k")))
    n_docs = docs.agg(F.count(F.lit(1))).scalar()
    cuts = spark.range(1, max_k + 1).select(F.col("id").cast("int").alias("k"))
    new_terms = entry_rank.groupBy("k").agg(F.count(F.lit(1)).alias("new_terms"))
    new_docs = doc_first.groupBy("k").agg(F.count(F.lit(1)).alias("new_docs"))
    upto = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_k = (cuts.join(new_terms, "k", "left").join(new_docs, "k", "left")
                 .select("k", F.sum(F.coalesce("new_terms", F.lit(0))).over(upto).alias("dictionary_terms"),
                         F.sum(F.coalesce("new_docs", F.lit(0))).over(upto).alias("covered_documents")))
    return per_k.select("k", F.col("dictionary_terms").cast("long"),
                        F.col("covered_documents").cast("long"),
                        F.try_divide(F.col("covered_documents").cast("double"),
                                     n_docs.cast("double")).alias("coverage"))


def top_terms_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best 75 terms per star rating."""
    docs, stop = _reviews(spark, data_dir, label=F.col("rating").cast("string"))
    return presence_top_terms(docs, stop)


def top_terms_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best 75 terms per UTC calendar year of the review: vocabulary drift."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    year = F.year(F.to_utc_timestamp(F.col("review_time"), zone))
    docs, stop = _reviews(spark, data_dir, label=F.lpad(year.cast("string"), 4, "0"))
    return presence_top_terms(docs, stop)


def top_terms_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best 75 terms per product: many categories, one of them very hot."""
    docs, stop = _reviews(spark, data_dir, label=F.col("asin"))
    return presence_top_terms(docs, stop)


def top_terms_by_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best 75 terms per catalogue category, each review labelled by its product.

    A review belongs to exactly one product, so a catalogue category's cell A
    is the sum of its products' cells.  The counts are therefore taken per
    (product, term) next to the scan - with map-side partial counts, so the hot
    product is combined inside every task - and only that aggregated table is
    joined to the catalogue.  The review text never crosses the network for the
    join.  Reviews without a product or with a null ``main_category`` are left
    out, from N as well.
    """
    reviews = read_table(spark, data_dir, "reviews")
    docs = spread(D.corpus(reviews, "review_text", "asin"))
    counts = presence_counts(docs, corpora.stopword_list(spark, data_dir, corpora.REVIEW_STOPWORDS))
    catalogue = (read_table(spark, data_dir, "products")
                 .where(F.col("main_category").isNotNull())
                 .select(F.col("asin").alias("category"), "main_category"))
    by_category = stored(counts.join(catalogue, "category").groupBy(F.col("main_category").alias("category"), "term")
                         .agg(F.sum("n").alias("n")), "counts")
    scores = scoring.chi2_scores(cells_from_counts(by_category))
    return selection.top_terms(scores).select("category", "term", "chi2",
                                              F.col("rank").cast("int"))


def top_terms_by_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best 75 terms of the review titles per category: what the short titles
    distinguish, next to what the review bodies do."""
    reviews = read_table(spark, data_dir, "reviews")
    docs = spread(D.corpus(reviews, "summary", "category"))
    stop = corpora.stopword_list(spark, data_dir, corpora.REVIEW_STOPWORDS)
    return presence_top_terms(docs, stop)


def top_terms_by_helpfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best 75 terms separating reviews most voters found helpful from the rest.

    Only reviews with at least one vote and a known helpful count are
    documents; the label is ``helpful`` when more than half of the votes say so,
    else ``unhelpful``.
    """
    helpful = F.col("helpful_votes") * 2 > F.col("total_votes")
    voted = (F.col("total_votes") > 0) & F.col("helpful_votes").isNotNull()
    label = F.when(voted, F.when(helpful, F.lit("helpful")).otherwise(F.lit("unhelpful")))
    docs, stop = _reviews(spark, data_dir, label=label)
    return presence_top_terms(docs, stop)


def top_terms_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best 75 terms per category over the latest version of each review."""
    reviews = read_table(spark, data_dir, "reviews").select("review_id", "arrived_at",
                                                           "review_text", "category")
    # Only the columns the selection needs cross the shuffle by review_id.
    latest = latest_versions(reviews)
    docs = spread(D.corpus(latest, "review_text", "category"))
    stop = corpora.stopword_list(spark, data_dir, corpora.REVIEW_STOPWORDS)
    return presence_top_terms(docs, stop)


# DuckDB statements of what the jobs above return, over the same tables.

def _review_sql(*ctes: str) -> str:
    return S.with_(S.stopwords(corpora.REVIEW_STOPWORDS), S.REVIEW_DOCUMENTS, *ctes)


TOP_TERMS_SQL = S.presence_top(S.REVIEW_DOCUMENTS, corpora.REVIEW_STOPWORDS)

TOP_TERMS_AS_WRITTEN_SQL = S.presence_top(S.REVIEW_DOCUMENTS, corpora.REVIEW_STOPWORDS,
                                          as_written=True)

CHI2_SCORES_SQL = (_review_sql(S.PRESENCE_POSTINGS, S.cells(), S.SCORED)
                   + "SELECT category, term, chi2 FROM scored")

CHI2_SCORES_AS_WRITTEN_SQL = (_review_sql(S.AS_WRITTEN_POSTINGS, S.cells(1), S.SCORED)
                              + "SELECT category, term, chi2 FROM scored")

CONTINGENCY_TABLE_SQL = (_review_sql(S.PRESENCE_POSTINGS, S.cells())
                         + "SELECT category, term, a, b, c, d, n FROM cells")

SINGLE_PASS_COUNTS_SQL = (_review_sql(S.PRESENCE_POSTINGS, S.POSTING_COUNTS)
                          + "SELECT category, term, a AS n FROM a "
                            "UNION ALL SELECT category, NULL, n_c FROM nc")

TERM_CATEGORY_COUNTS_SQL = (_review_sql(S.PRESENCE_POSTINGS, S.POSTING_COUNTS)
                            + "SELECT category, term, a FROM a")

CATEGORY_COUNTS_SQL = (S.with_(S.REVIEW_DOCUMENTS)
                       + "SELECT category, count(*)::BIGINT AS n_c FROM docs GROUP BY category")

CORPUS_SIZE_SQL = S.with_(S.REVIEW_DOCUMENTS) + "SELECT count(*)::BIGINT AS n FROM docs"

TERM_COUNTS_SQL = (_review_sql(S.PRESENCE_POSTINGS)
                   + "SELECT term, count(*)::BIGINT AS n_t FROM postings GROUP BY term")

TERM_POSTINGS_SQL = _review_sql(S.PRESENCE_POSTINGS) + "SELECT category, term FROM postings"

NONEMPTY_CATEGORIES_SQL = (_review_sql(S.PRESENCE_POSTINGS)
                           + "SELECT DISTINCT category FROM postings")

EMPTY_DOCUMENTS_BY_CATEGORY_SQL = (
    _review_sql(S.PRESENCE_POSTINGS, "per_doc AS (SELECT DISTINCT doc FROM postings)")
    + "SELECT category, count(*)::BIGINT AS documents, "
      "count(*) FILTER (WHERE per_doc.doc IS NULL)::BIGINT AS empty_documents "
      "FROM docs LEFT JOIN per_doc USING (doc) GROUP BY category")

CATEGORY_VOCABULARY_SIZES_SQL = (
    _review_sql(S.PRESENCE_POSTINGS)
    + "SELECT d.category, d.documents, coalesce(v.distinct_terms, 0)::BIGINT AS distinct_terms "
      "FROM (SELECT category, count(*)::BIGINT AS documents FROM docs GROUP BY ALL) d "
      "LEFT JOIN (SELECT category, count(DISTINCT term) AS distinct_terms FROM postings "
      "GROUP BY ALL) v USING (category)")

NEGATIVELY_ASSOCIATED_SELECTIONS_SQL = (
    _review_sql(S.PRESENCE_POSTINGS, S.cells(),
                f"scored AS (SELECT category, term, {S.chi2_expression()} AS chi2, a, b, c, d "
                "FROM cells)",
                S.ranked(extra=", a, b, c, d"))
    + "SELECT category, term, chi2, rank, a, b, c, d FROM ranked "
      "WHERE a::HUGEINT * d < b::HUGEINT * c")

CUTOFF_TIES_SQL = (
    _review_sql(S.PRESENCE_POSTINGS, S.cells(), S.SCORED, S.ranked(k=76),
                "cut AS (SELECT category, max(chi2) FILTER (WHERE rank = 75) AS s75, "
                "max(chi2) FILTER (WHERE rank = 76) AS s76 FROM ranked GROUP BY category)",
                "tied AS (SELECT s.category, cut.s75 AS score, count(*)::BIGINT AS tied_terms "
                "FROM scored s JOIN cut ON s.category = cut.category AND s.chi2 = cut.s75 "
                "WHERE cut.s75 = cut.s76 GROUP BY ALL)")
    + "SELECT tied.category, tied.score, tied.tied_terms, "
      "(SELECT count(*) FROM ranked r WHERE r.category = tied.category AND r.rank <= 75 "
      "AND r.chi2 = tied.score)::BIGINT AS kept_terms FROM tied")

PROFILE_SELECTION_CHANGES_SQL = (
    f"WITH tb AS ({TOP_TERMS_SQL}), aw AS ({TOP_TERMS_AS_WRITTEN_SQL})\n"
    "SELECT coalesce(tb.category, aw.category) AS category, coalesce(tb.term, aw.term) AS term, "
    "CASE WHEN aw.term IS NULL THEN 'textbook' ELSE 'as_written' END AS selected_in, "
    "coalesce(tb.rank, aw.rank) AS rank "
    "FROM tb FULL JOIN aw ON tb.category = aw.category AND tb.term = aw.term "
    "WHERE tb.term IS NULL OR aw.term IS NULL")

SELECTED_TERMS_WITH_LINE_BREAKS_SQL = (
    f"SELECT category, term, rank FROM ({TOP_TERMS_AS_WRITTEN_SQL}) s "
    "WHERE regexp_matches(term, '[\\r\\n]')")

DICTIONARY_COVERAGE_BY_K_SQL = (
    _review_sql(S.PRESENCE_POSTINGS, S.cells(), S.SCORED, S.ranked(),
                "entry AS (SELECT term, min(rank) AS k FROM ranked GROUP BY term)",
                "doc_first AS (SELECT p.doc, min(e.k) AS k FROM postings p JOIN entry e "
                "USING (term) GROUP BY p.doc)",
                "ks AS (SELECT range::INTEGER AS k FROM range(1, 76))")
    + "SELECT ks.k, (SELECT count(*) FROM entry WHERE entry.k <= ks.k)::BIGINT AS dictionary_terms, "
      "(SELECT count(*) FROM doc_first WHERE doc_first.k <= ks.k)::BIGINT AS covered_documents, "
      "(SELECT count(*) FROM doc_first WHERE doc_first.k <= ks.k)::DOUBLE "
      "/ (SELECT count(*) FROM docs)::DOUBLE AS coverage FROM ks")

TOP_TERMS_BY_RATING_SQL = S.presence_top(S.documents(
    "SELECT review_text AS text, CAST(rating AS VARCHAR) AS category FROM reviews "
    "WHERE review_text IS NOT NULL AND rating IS NOT NULL"), corpora.REVIEW_STOPWORDS)

TOP_TERMS_BY_YEAR_SQL = S.presence_top(S.documents(
    "SELECT review_text AS text, lpad(CAST(year(review_time) AS VARCHAR), 4, '0') AS category "
    "FROM reviews WHERE review_text IS NOT NULL"), corpora.REVIEW_STOPWORDS)

TOP_TERMS_BY_PRODUCT_SQL = S.presence_top(S.documents(
    "SELECT review_text AS text, asin AS category FROM reviews WHERE review_text IS NOT NULL"),
    corpora.REVIEW_STOPWORDS)

TOP_TERMS_BY_PRODUCT_CATEGORY_SQL = S.presence_top(S.documents(
    "SELECT r.review_text AS text, p.main_category AS category FROM reviews r "
    "JOIN products p USING (asin) WHERE r.review_text IS NOT NULL "
    "AND p.main_category IS NOT NULL"), corpora.REVIEW_STOPWORDS)

TOP_TERMS_LATEST_VERSIONS_SQL = S.presence_top(S.documents(
    "SELECT review_text AS text, category FROM (SELECT * FROM reviews QUALIFY row_number() "
    "OVER (PARTITION BY review_id ORDER BY arrived_at DESC) = 1) l "
    "WHERE review_text IS NOT NULL AND category IS NOT NULL"), corpora.REVIEW_STOPWORDS)

TOP_TERMS_BY_SUMMARY_SQL = S.presence_top(S.documents(
    "SELECT summary AS text, category FROM reviews "
    "WHERE summary IS NOT NULL AND category IS NOT NULL"), corpora.REVIEW_STOPWORDS)

TOP_TERMS_BY_HELPFULNESS_SQL = S.presence_top(S.documents(
    "SELECT review_text AS text, CASE WHEN helpful_votes * 2 > total_votes THEN 'helpful' "
    "ELSE 'unhelpful' END AS category FROM reviews "
    "WHERE review_text IS NOT NULL AND total_votes > 0 AND helpful_votes IS NOT NULL"),
    corpora.REVIEW_STOPWORDS)
