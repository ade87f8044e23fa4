"""Trailing-hour reports over the keyed result table.

Every report reads the result table, keeps the rows whose
``checkout_timestamp`` is at or after ``as_of - span`` (no upper bound, so
future-dated rows count) and aggregates.  Labels group by their exact stored
string; a null label forms its own group whose count is 0, because counts
count the label column, not rows.  All reports of one refresh take the same
``as_of`` so they describe the same instant.

The filter is a plain range predicate on the scan column, so it is pushed
into the Parquet reader; the aggregations are two-phase (partial counts per
task, then a small merge), and the one top-k uses a bounded sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from touchpoint.schemas import ATTRIBUTION_COLUMNS
from touchpoint.sources.tables import load_table

DEFAULT_AS_OF = "2024-03-30 12:00:00"
SPAN = "1 hour"
TOP_K = 10


def instant(as_of) -> Column:
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, Column):
        return as_of
    return F.to_timestamp(F.lit(str(as_of)))


def published(df: DataFrame) -> DataFrame:
    """The fourteen published columns, amounts as doubles; helper columns hidden."""
    return df.select(*[F.col(c).cast(DoubleType()).alias(c) if c in ("total_amount", "profit") else F.col(c)
                       for c in ATTRIBUTION_COLUMNS])


def attribution_table(spark: SparkSession, tables_dir: str, view_name: str | None = "checkout_attribution") -> DataFrame:
    """The result table for reporting, registered for SQL under ``view_name``."""
    df = published(load_table(spark, tables_dir, "attribution_store"))
    if view_name:
        df.createOrReplaceTempView(view_name)
    return df


def trailing_window(df: DataFrame, as_of=None, span: str = SPAN) -> DataFrame:
    """Rows with ``checkout_timestamp >= as_of - span``; inclusive, no upper bound."""
    return df.filter(F.col("checkout_timestamp") >= instant(as_of) - F.expr(f"INTERVAL {span}"))


def is_failed_payment() -> Column:
    """The dashboard's failure test: a description other than the string 'None' (null never fails)."""
    return F.col("payment_description").isNotNull() & (F.col("payment_description") != F.lit("None"))


def failed_payments(df: DataFrame) -> DataFrame:
    return df.filter(is_failed_payment())


def count_by(df: DataFrame, label: str) -> DataFrame:
    """Count of non-null ``label`` per exact label value; the null group shows 0."""
    return df.groupBy(label).agg(F.count(label).alias("count"))


def order_by_count(counts: DataFrame, label: str) -> DataFrame:
    """Largest count first, ties by label ascending, null label last."""
    return counts.orderBy(F.col("count").desc(), F.col(label).asc_nulls_last())


def checkouts_by_source_of(df: DataFrame, as_of=None) -> DataFrame:
    return order_by_count(count_by(trailing_window(df, as_of), "source"), "source")


def checkouts_by_category_of(df: DataFrame, as_of=None) -> DataFrame:
    return order_by_count(count_by(trailing_window(df, as_of), "category"), "category")


def top_categories_of(df: DataFrame, as_of=None, k: int = TOP_K) -> DataFrame:
    return checkouts_by_category_of(df, as_of).limit(k)


def checkouts_by_gender_of(df: DataFrame, as_of=None) -> DataFrame:
    return count_by(trailing_window(df, as_of), "gender")


def gender_share_of(df: DataFrame, as_of=None) -> DataFrame:
    """Each gender's percent of the trailing-hour count; null when no gender is known.

    The total is taken over the aggregated rows (one per distinct gender), so
    the single-partition window only ever sees a handful of rows.
    """
    counts = checkouts_by_gender_of(df, as_of)
    total = F.sum("count").over(Window.partitionBy())
    return counts.withColumn("percent", F.try_divide(F.col("count") * F.lit(100.0), total))


def failures_by_reason_of(df: DataFrame, as_of=None) -> DataFrame:
    return order_by_count(count_by(failed_payments(trailing_window(df, as_of)), "payment_description"),
                          "payment_description")


def revenue_profit_series_of(df: DataFrame, as_of=None) -> DataFrame:
    """One point per row of the trailing hour; no summing, bucketing or sorting."""
    return trailing_window(df, as_of).select(
        F.col("total_amount").cast(DoubleType()).alias("revenue"),
        F.col("profit").cast(DoubleType()).alias("profit"), "checkout_timestamp")


def snapshot_rows(df: DataFrame, *more: str) -> DataFrame:
    """The labels that the count panels group by, and how many rows (``n``) have them."""
    return df.select(*more, "source", "category", "gender",
                     F.when(is_failed_payment(), F.col("payment_description")).alias("failure"),
                     F.lit(1).cast("bigint").alias("n"))


def dashboard_snapshot_of(df: DataFrame, as_of=None, k: int = TOP_K) -> DataFrame:
    """One refresh of the four count panels at a single instant, as (report, label, count)."""
    return snapshot_of_counts(snapshot_rows(trailing_window(df, as_of)), k)


def snapshot_of_counts(window: DataFrame, k: int = TOP_K) -> DataFrame:
    """The four count panels from rows of ``snapshot_rows``.

    All four panels come from one scan and one aggregation over grouping
    sets (source, category, gender, failure reason), so a refresh reads the
    trailing hour once however many panels it feeds.  The category panel's
    top-k is then ranked among the few aggregated category rows.
    """
    labels = ["source", "category", "gender", "failure"]
    counts = window.groupingSets([[c] for c in labels], *labels).agg(
        F.grouping_id().alias("_set"), *[F.sum(F.when(F.col(c).isNotNull(), F.col("n")).otherwise(0)).alias(f"_n_{c}") for c in labels])
    # grouping_id has a bit per column, set when the column is not grouped (first column highest).
    set_ids = {c: (1 << len(labels)) - 1 - (1 << (len(labels) - 1 - i)) for i, c in enumerate(labels)}
    report = label = count = None
    for c in labels:
        is_set = F.col("_set") == F.lit(set_ids[c])
        report = (F.when(is_set, F.lit(c)) if report is None else report.when(is_set, F.lit(c)))
        label = (F.when(is_set, F.col(c)) if label is None else label.when(is_set, F.col(c)))
        count = (F.when(is_set, F.col(f"_n_{c}")) if count is None else count.when(is_set, F.col(f"_n_{c}")))
    rows = counts.select(report.alias("report"), label.alias("label"), count.alias("count"))
    # Rows without a failure carry a null reason; they are not part of the failure panel.
    rows = rows.filter((F.col("report") != "failure") | F.col("label").isNotNull())
    rank = F.row_number().over(Window.partitionBy("report")
                               .orderBy(F.col("count").desc(), F.col("label").asc_nulls_last()))
    return (rows.withColumn("_rank", rank)
            .filter((F.col("report") != "category") | (F.col("_rank") <= k))
            .drop("_rank"))


def source_gender_breakdown_of(df: DataFrame, as_of=None) -> DataFrame:
    return (trailing_window(df, as_of).groupBy("source", "gender")
            .agg(F.count("*").alias("checkouts")))


def failures_by_source_of(df: DataFrame, as_of=None) -> DataFrame:
    return (trailing_window(df, as_of).groupBy("source")
            .agg(F.count("*").alias("checkouts"), F.count_if(is_failed_payment()).alias("failed"))
            .withColumn("failed_share", F.col("failed") / F.col("checkouts")))


# ---------------------------------------------------------------- jobs


def _store(spark, tables_dir):
    return attribution_table(spark, tables_dir, view_name=None)


def attribution_table_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed result table as served: fourteen columns, amounts as doubles, view registered."""
    return attribution_table(spark, tables_dir)


def last_hour_attributions(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return trailing_window(_store(spark, tables_dir), as_of)


def checkouts_by_source(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return checkouts_by_source_of(_store(spark, tables_dir), as_of)


def checkouts_by_category(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return checkouts_by_category_of(_store(spark, tables_dir), as_of)


def top_categories(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, k: int = TOP_K) -> DataFrame:
    return top_categories_of(_store(spark, tables_dir), as_of, k)


def checkouts_by_gender(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return checkouts_by_gender_of(_store(spark, tables_dir), as_of)


def gender_share(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return gender_share_of(_store(spark, tables_dir), as_of)


def failures_by_reason(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return failures_by_reason_of(_store(spark, tables_dir), as_of)


def failed_payment_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose payment failed by the dashboard's test, over the whole table."""
    return failed_payments(_store(spark, tables_dir)).select(
        "checkout_id", "payment_status", "payment_description", "checkout_timestamp")


def revenue_profit_series(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return revenue_profit_series_of(_store(spark, tables_dir), as_of)


def dashboard_snapshot(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return dashboard_snapshot_of(_store(spark, tables_dir), as_of)


def source_gender_breakdown(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return source_gender_breakdown_of(_store(spark, tables_dir), as_of)


def failures_by_source(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return failures_by_source_of(_store(spark, tables_dir), as_of)
