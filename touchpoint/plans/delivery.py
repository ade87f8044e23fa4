"""Delivery hygiene of the event tables: dedup, repeat audit and row validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchpoint.operators.dedup import first_arrival
from touchpoint.operators.validation import checkout_failures, click_failures, enrichment_losses
from touchpoint.sources.tables import Tables


def checkout_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per checkout_id: its first arrival."""
    return first_arrival(Tables(spark, tables_dir).checkouts, "checkout_id")


def click_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per click_id: its first arrival."""
    return first_arrival(Tables(spark, tables_dir).ad_clicks, "click_id")


def repeat_report(df: DataFrame, table_name: str, id_col: str) -> DataFrame:
    """Per ingestion day: rows, distinct ids, exact repeats and redeliveries.

    Copies first collapse to distinct (id, ingested_at) arrivals with a
    count, partially aggregated so a much-copied event folds map-side; the
    first arrival of each id then marks later arrivals as redeliveries.
    """
    arrivals = df.groupBy(id_col, "ingested_at").agg(F.count("*").alias("n"))
    first = arrivals.groupBy(id_col).agg(F.min("ingested_at").alias("_first"))
    marked = arrivals.join(first, id_col).withColumn("ingest_date", F.to_date("ingested_at"))
    return (marked.groupBy("ingest_date")
            .agg(F.sum("n").alias("rows"), F.countDistinct(id_col).alias("distinct_ids"),
                 F.count("*").alias("_arrivals"),
                 F.count_if(F.col("ingested_at") > F.col("_first")).alias("redeliveries"))
            .select(F.lit(table_name).alias("table_name"), "ingest_date", F.col("rows").cast("bigint"),
                    "distinct_ids", (F.col("rows") - F.col("_arrivals")).cast("bigint").alias("exact_repeats"),
                    "redeliveries"))


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return (repeat_report(t.ad_clicks, "ad_clicks", "click_id")
            .unionByName(repeat_report(t.checkouts, "checkouts", "checkout_id")))


def checkout_validation_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(checkout_id, rule) for each failed check of the raw checkout rows."""
    t = Tables(spark, tables_dir)
    return checkout_failures(t.checkouts, t.users, t.products)


def attribution_quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per checkout day: arrivals, those the attribution's lookups drop (unknown user, unknown product) and those kept."""
    t = Tables(spark, tables_dir)
    return enrichment_losses(t.checkouts, t.users, t.products)


def click_validation_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(click_id, rule) for each failed check of the raw click rows."""
    t = Tables(spark, tables_dir)
    return click_failures(t.ad_clicks, t.users)
