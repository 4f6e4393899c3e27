"""Jobs over the tables ``documents``, ``pages`` and ``embeddings``, each taking ``(spark, data_dir)``.

They call the operators of this package with production parameters and return one row per
document, page, piece or vector.  Long contents are returned as digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.llm import (bpe, clustering, exact_dedup, genetic_packing, languages, licenses, masked_model, packing,
                          quality, simhash, token_files, warc, whitening)
from termsift.llm.rows import table, tokenizer_file

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes every text with byte pairs and decodes it again; digests of ids and text."""
    vocabulary = tokenizer_file(BYTE_VOCABULARY)
    decoded = bpe.decode(bpe.encode(table(spark, data_dir, "documents"), vocabulary), vocabulary)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token ids of all documents to seekable files and reads them back."""
    files = token_files.write(table(spark, data_dir, "documents"), tokenizer_file(WORD_VOCABULARY), end_id=2)
    return token_files.read(files).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                          F.crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs all documents into training windows of 2048 tokens."""
    pieces = packing.pack(table(spark, data_dir, "documents"), tokenizer_file(WORD_VOCABULARY))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups documents with equal text and names the one that stays."""
    return exact_dedup.mark_duplicates(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to web archives and reads them back."""
    return warc.read(warc.write(table(spark, data_dir, "pages"))).drop("payload", "url")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finds known licence texts and notices in all documents."""
    return licenses.scan(table(spark, data_dir, "documents"), licenses.known_licenses(spark))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleans all documents line by line and says which are worth keeping."""
    return quality.clean(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text", "clean_text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups documents with nearly equal text."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learns languages from labelled documents and predicts that of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return languages.identify(docs, languages.train(docs)).select(
        "doc_id", languages.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "languages")


def fluency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores how well the words of every document fit together."""
    return masked_model.fluency(table(spark, data_dir, "documents"))


def fewest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs all documents whole into as few windows of 2048 tokens as can be found."""
    return genetic_packing.pack(table(spark, data_dir, "documents"), tokenizer_file(BYTE_VOCABULARY)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened principal components of all embeddings, in steps of 1/64."""
    return whitening.whiten(table(spark, data_dir, "embeddings"), components=32, scale=64, offset=1_000_000)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorts all embeddings of 64 entries into 16 clusters in three exact rounds."""
    return clustering.cluster(table(spark, data_dir, "embeddings"), k=16, rounds=3, length=64, scale=64, seed=1)
