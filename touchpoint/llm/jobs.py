"""Corpus jobs over a folder of tables: documents, benchmark, labels, pages.

Each takes (spark, tables_dir) and returns one row per document or page. Some return counts and
digests, by which two runs can be compared; the operators in the modules beside this one return
texts and spans.
"""

from __future__ import annotations

import os
from pathlib import Path
from secrets import token_bytes

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchpoint.llm import (byte_pairs, collocations, decision_list, decontamination, language_id, minmax_dedup, page_text,
                            pseudonyms, repeated_passages, secret_ledger, severity, simhash_dedup, text_statistics)
from touchpoint.sources.tables import table_path

#: Spark setting with the path of the ledger that scans for secrets keep, so that known texts are not scanned again.
SECRET_LEDGER = "spark.touchpoint.secretLedger"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def rank_file() -> str:
    """The multilingual ranks in the folder that TOKENIZER_DIR names."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / RANK_FILE)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids, by checksum, is held out from learning."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    profiles = language_id.learn_profiles(docs.where(~held_out))
    found = language_id.identify_languages(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the bytes they decode to."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    coded = byte_pairs.decode(byte_pairs.encode(docs, rank_file()).drop("text"), rank_file())
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def scanned(docs: DataFrame) -> DataFrame:
    """The ledger of the secrets in `docs`: the one that the setting SECRET_LEDGER names, brought up to date, or a new one."""
    path = docs.sparkSession.conf.get(SECRET_LEDGER, None)
    return secret_ledger.kept_ledger(docs, path) if path else secret_ledger.updated_ledger(docs)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document by kind, with the digest of the three basic kinds' spans and the list of all spans."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = secret_ledger.secret_spans(docs, scanned(docs)).drop("text")
    of_kind = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(listed(of_kind("assign", "access", "hex")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    found = minmax_dedup.near_duplicates(read(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document holds of the benchmark's items."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.benchmark_hits(docs, read(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document goes if passages of 50 bytes or more stay only where they come first."""
    return repeated_passages.without_repeated_passages(read(spark, tables_dir, "documents"))


def document_pseudonyms(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """Every document with pseudonyms for personal values; without a key, one is drawn for this run alone."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = pseudonyms.with_pseudonyms(docs, key or token_bytes(32))
    return found.select("doc_id", "text", *(F.col("replaced")[kind].alias(f"n_{kind}") for kind in pseudonyms.KINDS))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents to keep: fixed limits on length and repetition, then rules learned from the quality labels.

    rule is the number of the learned rule that rejects a document.
    """
    counted = text_statistics.with_statistics(read(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
    rules = decision_list.learn_from(counted, read(spark, tables_dir, "labels"))
    return (
        counted.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
        .withColumn("rule", decision_list.verdict(rules))
        .select("doc_id", *text_statistics.COUNTS, "base_failed", F.expr("not base_failed and rule is null").alias("kept"), "rule")
    )


def document_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of every document's language, learned from the toxicity labels, and whether it is toxic."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("grade"))
    found = severity.with_severity(docs, severity.learn_severity(docs, labels))
    return found.select("doc_id", "severity", (F.coalesce("grade", F.lit(0.0)) > 0).alias("toxic"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return page_text.with_page_text(read(spark, tables_dir, "pages").select("page_id", "url", "html")).drop("html")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of two and three words in each language that occur together most above chance."""
    return collocations.collocations(read(spark, tables_dir, "documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 64-bit fingerprint of every document, and the group of documents with nearly the same."""
    return simhash_dedup.similar_documents(read(spark, tables_dir, "documents"))
