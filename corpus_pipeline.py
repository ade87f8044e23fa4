"""From raw documents to token ids: the stages that a training corpus passes, in order.

Every stage takes (spark, docs, tables_dir), with docs the table that the stage before has written,
and returns the table for the next one. Nulls, empty texts and repeated rows are treated as the
operators say: a document without a letter has no language and goes; of near duplicates, and of
repeated rows, one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchpoint.llm import byte_pairs, decontamination, jobs, language_id, minmax_dedup, secret_ledger
from touchpoint.session import stored


def with_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told; the languages are learned from those that name one.

    If none does, every document with a letter stays.
    """
    profiles = language_id.learn_profiles(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify_languages(docs.select("text", F.struct("*").alias("doc")), profiles)
    return found.where(F.col("lang_pred") != language_id.UNDETERMINED).select("doc.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return minmax_dedup.without_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with the passages of benchmark items cut out."""
    return _counted(decontamination.without_benchmark(docs, jobs.read(spark, tables_dir, "benchmark")))


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a placeholder for every secret."""
    return _counted(secret_ledger.without_secrets(docs, jobs.scanned(docs)))


def tokenized(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their token ids."""
    return byte_pairs.encode(docs, jobs.rank_file())


def _counted(docs: DataFrame) -> DataFrame:
    """`docs` with n_chars, where it is a column, brought in line with the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


STAGES = [
    ("language identification", with_language),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("secret removal", without_secrets),
    ("tokenization", tokenized),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table documents; each result is written before the next stage reads it."""
    docs = jobs.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
