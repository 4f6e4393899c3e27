"""Prepares a corpus for training: from raw documents to packed token windows.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps; the last one
returns packed pieces.  :func:`run` stores the result of each stage before the next reads it,
so a lost executor never sends the work back beyond one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.llm import exact_dedup, languages, packing, quality, simhash
from termsift.llm.rows import short_batches, table, tokenizer_file
from termsift.session import stored

LEAST_SHARE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without letters, null and empty ones included, and those where no language
    has half of the text.  Repeated rows are judged alike."""
    short_batches(spark)
    found = languages.identify(docs.select("doc_id", "text", "lang", "source", "n_chars"), languages.train(docs))
    return found.where((F.col("lang_pred") != languages.NO_LANGUAGE) & (F.col("score") >= LEAST_SHARE)).select(
        "doc_id", "text", "lang", "source", "n_chars")


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes bad lines, and documents that fail the basic measures (null and empty ones do) or lose too much."""
    short_batches(spark)
    cleaned = quality.clean(docs).where("kept")
    return cleaned.select("doc_id", F.col("clean_text").alias("text"), "lang", "source",
                          F.length("clean_text").cast("long").alias("n_chars"))


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group with equal text, and one row of each document.

    Only ids are joined to the texts, so the texts are not shuffled while Spark can broadcast
    these.  Rows that share a doc_id, or have none, stay or go together if their texts differ, and
    become one row, the longest, if they are equal but for white space.
    """
    short_batches(spark)
    marked = exact_dedup.mark_duplicates(docs.select("doc_id", "text"))
    ids = stored(marked.groupBy(F.col("doc_id").alias("id")).agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("rows"))
                 .where("NOT kept OR rows > 1"), "exact-duplicates")
    same, columns = F.col("doc_id").eqNullSafe(F.col("id")), ["doc_id", "text", "lang", "source", "n_chars"]
    single = docs.join(ids, same, "left_anti").select(columns)
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", "")
    repeated = docs.join(ids.where("kept"), same, "left_semi").groupBy("doc_id", F.sha2(text, 256)).agg(
        F.max_by(F.struct(columns), F.struct(F.length("text"), "text")).alias("row"))
    return single.unionByName(repeated.select("row.*"))


def distinct_content(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document, that with the smallest doc_id, of each group of near duplicates.  Documents
    without words are near duplicates of each other, and those without a doc_id stay."""
    short_batches(spark)
    dropped = stored(simhash.near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct(), "near-duplicates")
    return docs.join(dropped, "doc_id", "left_anti").select("doc_id", "text", "lang", "source", "n_chars")


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts and packs the documents into windows of 2048 tokens.  A null or empty text is one token."""
    short_batches(spark)
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [("language", known_language), ("quality", good_quality), ("exact duplicates", distinct_texts),
          ("near duplicates", distinct_content), ("packing", packed)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed pieces."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
