"""Corpora and stopword lists built from the stored tables.

Each corpus is ``(text, category)`` with one row per document; rows without a
text or label are set aside.  Small single-file inputs are spread over the
cores before tokenising (see :func:`termsift.session.spread`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.operators.documents import corpus
from termsift.session import spread
from termsift.sources import stopwords as S
from termsift.sources.tables import read_table

REVIEW_STOPWORDS = "en_basic"
SHARED_STOPWORDS = "minimal"


def stopword_list(spark: SparkSession, data_dir: str, list_name: str):
    """The cleaned words of ``list_name`` from ``stopword_lines``: a list when small."""
    lines = read_table(spark, data_dir, "stopword_lines")
    return S.resolve(S.stopword_words(lines, list_name))


def reviews_corpus(spark: SparkSession, data_dir: str, label=None) -> DataFrame:
    """Reviews as documents: ``review_text`` labelled by ``category`` (or ``label``)."""
    reviews = read_table(spark, data_dir, "reviews")
    return spread(corpus(reviews, "review_text", "category", category=label))


def documents_corpus(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """The shared ``documents`` table labelled by ``lang`` or ``source``."""
    return spread(corpus(read_table(spark, data_dir, "documents"), "text", label))


def conversations_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversation turns labelled by speaker role."""
    return spread(corpus(read_table(spark, data_dir, "conversations"), "text", "role"))


def part_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part names labelled by part type: a corpus of very short texts."""
    return spread(corpus(read_table(spark, data_dir, "part"), "p_name", "p_type"))


def labelled_documents_corpus(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """Documents joined to their ``labels`` row, labelled by ``quality`` or ``toxic``.

    Documents without a labels row, or with a null label, are left out.  Both
    tables are keyed by ``doc_id``; Spark broadcasts the labels when small.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", label)
    joined = docs.join(labels, "doc_id")
    return spread(corpus(joined, "text", label, category=F.col(label).cast("string")))
