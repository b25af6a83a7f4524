"""The training-data operators applied to the tables of a folder.

Each function takes ``(spark, tables_dir)``, applies one operator with its production
parameters to its whole table and returns the full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (contamination, language, main_text, mixing, near_duplicates,
                        pieces, quality, ranked_search, secret_scan, toxicity)
from quarry.sources.tables import read_table


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each: sources weigh 5, 2 and 1 in turn,
    share 150 % of all words, and are read twice at most."""
    docs = read_table(spark, tables_dir, "documents")
    return mixing.mix_sources(docs, weights=(5.0, 2.0, 1.0), share=1.5, max_epochs=2).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("repeats")).alias("taken"), "source", "repeats")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, and whether it passes the quality rules."""
    return quality.quality_verdicts(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document by profiles learned from three quarters of the
    documents; those held out (crc32 of the doc_id leaves 2 by 4) only get predictions."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", "lang",
        (F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2)
        .alias("held_out"))
    profiles = language.learn_profiles(docs.where("not held_out").drop("held_out"))
    return language.identify_languages(docs.drop("lang"), profiles).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = main_text.extract_main_text(read_table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, by a classifier that learns from two thirds of the
    labels; documents whose crc32 of the doc_id leaves 1 by 3 are held out."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    weights = toxicity.learn_toxicity(docs.join(labels.where(~held_out), "doc_id"))
    return toxicity.score_toxicity(docs, weights).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token in the documents that looks like a secret, with the forest's verdict."""
    docs = read_table(spark, tables_dir, "documents")
    forest = secret_scan.train_forest(secret_scan.example_findings(spark))
    return secret_scan.scan_secrets(docs, forest).drop("token")


def piece_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to its exact text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = pieces.decode_documents(pieces.encode_documents(docs))
    return decoded.select(
        "doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles share 85 % of their union."""
    docs = read_table(spark, tables_dir, "documents")
    return near_duplicates.near_duplicates(docs, shingle_words=3, percent=85)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in ten-word passages of benchmark items."""
    return contamination.contaminated_documents(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.ranked_documents(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
