"""From crawled documents to encoded training text, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that go on to the
next; :func:`run` writes every stage's result and reads it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import language, mixing, near_duplicates, pieces, secret_scan
from quarry.llm.common import saved
from quarry.sources.tables import read_table

USUAL_LANGUAGE_SCORE = 0.2   # long texts in alphabetic scripts score over 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the languages that ``docs`` names; a missing lang is filled in.

    Texts without a letter, and those less like every language profile than labelled texts of
    their length, are rejected. If no document has a lang, there is nothing to learn from and
    all stay.
    """
    profiles = language.learn_profiles(docs.select("doc_id", "text", "lang"))
    if not profiles:
        return docs
    whole = docs.select("text", "lang", F.struct("*").alias("_row"))
    found = saved(language.identify_languages(whole, profiles), "corpus-languages")
    found = language.in_known_languages(found, USUAL_LANGUAGE_SCORE)
    return found.withColumn("_lang", F.coalesce("lang", "lang_pred")).select(
        *(F.col("_lang").alias(c) if c == "lang" else F.col("_row")[c].alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group of near copies."""
    copies = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*(f"`{c}`" for c in docs.columns))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a placeholder for every secret that the forest confirms."""
    forest = secret_scan.train_forest(secret_scan.example_findings(spark))
    return secret_scan.redact_secrets(docs, forest)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their target weights."""
    return mixing.mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with the SentencePiece ids of their text."""
    return pieces.encode_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret redaction", redact_secrets),
    ("source mixing", mix_sources),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), "corpus-stage")
    return docs
