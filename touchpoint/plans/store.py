"""Merging fresh attribution into the stored keyed result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchpoint.plans.attribution import attributed_per_checkout
from touchpoint.plans.reports import published
from touchpoint.schemas import ATTRIBUTION_COLUMNS
from touchpoint.sinks.keyed_table import VersionedTable, upsert_rows
from touchpoint.sources.tables import Tables


def merge_attribution(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored rows with keys not among ``fresh``, plus ``fresh`` (amounts as doubles). Nothing is deleted."""
    return upsert_rows(published(stored), published(fresh), "checkout_id")


def merge_outcomes(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Per checkout_id in either table: 'inserted', 'kept', 'unchanged' or 'changed'.

    Columns compare null-safely, amounts as numbers.
    """
    s = published(stored)
    f = published(fresh)
    others = [c for c in ATTRIBUTION_COLUMNS if c != "checkout_id"]
    sa = s.select("checkout_id", F.lit(True).alias("_in_s"), *[F.col(c).alias(f"s_{c}") for c in others])
    fa = f.select("checkout_id", F.lit(True).alias("_in_f"), *[F.col(c).alias(f"f_{c}") for c in others])
    same = F.lit(True)
    for c in others:
        same = same & F.col(f"s_{c}").eqNullSafe(F.col(f"f_{c}"))
    j = sa.join(fa, "checkout_id", "full")
    outcome = (F.when(F.col("_in_s").isNull(), F.lit("inserted"))
               .when(F.col("_in_f").isNull(), F.lit("kept"))
               .when(same, F.lit("unchanged")).otherwise(F.lit("changed")))
    return j.select("checkout_id", outcome.alias("outcome"))


def attribution_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored result table after merging a fresh per-checkout attribution into it."""
    t = Tables(spark, tables_dir)
    return merge_attribution(t.attribution_store, attributed_per_checkout(t))


def attribution_merge_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many keys a fresh attribution would insert, change, leave equal, or not touch."""
    t = Tables(spark, tables_dir)
    return (merge_outcomes(t.attribution_store, attributed_per_checkout(t))
            .groupBy("outcome").agg(F.count("*").alias("keys")))


def write_merged_attribution(spark: SparkSession, tables_dir: str, table_root: str) -> int:
    """Upsert a fresh attribution into the keyed table at ``table_root`` (seeded from the stored table).

    Readers see the new rows once all of them are written.
    """
    t = Tables(spark, tables_dir)
    table = VersionedTable(spark, table_root)
    if not table.exists():
        table.replace(published(t.attribution_store))
    return table.upsert(published(attributed_per_checkout(t)))
