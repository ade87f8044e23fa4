"""Checkout attribution: credit each checkout with a click of the same user.

The plan (batch form of the continuous job)::

    checkouts -> users -> products -> first arrival per checkout_id
              -> earliest click of the user in [checkout - lookback, checkout]
              -> revenue, profit -> 14 result columns

Two scopes exist.  ``"checkout"`` keeps one row per enriched checkout with its
earliest candidate click, which is what the result table's key promises.
``"user"`` reproduces the ranking as the original job codes it: candidate
pairs are ranked per *clicking user*, so each clicking user keeps one pair and
all clickless checkouts share one group that keeps a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchpoint.functions.money import profit, to_money, total_amount
from touchpoint.operators.dedup import first_arrival
from touchpoint.operators.enrich import enrich
from touchpoint.operators.interval import earliest_within, pairs_within
from touchpoint.operators.touches import CHECKOUT, touch_events
from touchpoint.schemas import ATTRIBUTION_COLUMNS
from touchpoint.sources.tables import Tables

LOOKBACK = "1 hour"
SHORT_LOOKBACK = "15 seconds"
CLICK_FIELDS = ["click_id", "source"]


# Checkout columns the attribution result is computed from.
ATTRIBUTION_INPUTS = ("checkout_id", "user_id", "product_id", "quantity", "shipping_cost", "discount",
                      "payment_method", "payment_status", "payment_description", "checkout_timestamp",
                      "ingested_at")


def enriched_checkouts(checkouts: DataFrame, users: DataFrame, products: DataFrame,
                       columns: tuple[str, ...] = ATTRIBUTION_INPUTS, order: str = "ingested_at") -> DataFrame:
    """Checkouts with a known user and product, once per checkout_id (first arrival by ``order``).

    Only ``columns`` are kept (plus ``gender``, ``category``, ``price`` and
    ``commission_rate``).  The projection comes before the dedup on purpose:
    the first-arrival aggregate carries every column it is given, so pruning
    here is what keeps unused columns out of the scan and the shuffle.
    """
    wanted = dict.fromkeys(["checkout_id", "user_id", "product_id", order, *columns])
    keep = [c for c in wanted if c in checkouts.columns]
    return first_arrival(enrich(checkouts.select(*keep), users, products), "checkout_id", order=order)


def click_candidates(clicks: DataFrame) -> DataFrame:
    """The click columns attribution needs; pruning here keeps the scan narrow."""
    return clicks.select("user_id", "click_timestamp", *CLICK_FIELDS)


def credit_first_click(enriched: DataFrame, clicks: DataFrame, lookback: str = LOOKBACK,
                       bucket: str | None = None) -> DataFrame:
    """Per-checkout scope: add ``source``, ``click_timestamp`` and ``click_id`` of the earliest click.

    The credited click has the checkout's user and
    ``click_timestamp <= checkout_timestamp <= click_timestamp + lookback``;
    ties on time go to the smallest click_id.  All three are null when no
    click qualifies.
    """
    matched = earliest_within(
        enriched, click_candidates(clicks),
        probe_key="user_id", probe_time=F.col("checkout_timestamp") - F.expr(f"INTERVAL {lookback}"),
        target_key="user_id", target_time="click_timestamp", span=lookback,
        target_fields=CLICK_FIELDS, match_col="_click", bucket=bucket)
    return (matched
            .withColumn("source", F.col("_click.source"))
            .withColumn("click_timestamp", F.col("_click.click_timestamp"))
            .withColumn("click_id", F.col("_click.click_id"))
            .drop("_click"))


def first_pair_per_user(credited: DataFrame) -> DataFrame:
    """User scope: the first candidate pair per clicking user, plus one clickless row.

    Pairs are ordered by (click_timestamp, checkout_timestamp, checkout_id,
    click_id), nulls first.  A user's first pair holds the earliest click of
    its checkout, so it is among the per-checkout results ``credited``: the
    minimum per user, gathered map-side, finds it.
    """
    order = ["click_timestamp", "checkout_timestamp", "checkout_id", "click_id"]
    rest = [c for c in credited.columns if c not in order]
    clicking = F.when(F.col("click_timestamp").isNotNull(), F.col("user_id"))
    return (credited.groupBy(clicking.alias("_clicking")).agg(F.min(F.struct(*order, *rest)).alias("w"))
            .select(*[F.col(f"w.{c}").alias(c) for c in credited.columns]))


# Checkout columns each result column is computed from (beyond the key, user, product and times).
_RESULT_INPUTS = {
    "quantity": ("quantity",), "payment_method": ("payment_method",), "payment_status": ("payment_status",),
    "payment_description": ("payment_description",), "total_amount": ("quantity", "discount"),
    "profit": ("quantity", "discount", "shipping_cost"),
}


def inputs_for(columns) -> tuple[str, ...]:
    """Checkout columns needed to produce the result ``columns``."""
    base = ["checkout_id", "user_id", "product_id", "checkout_timestamp", "ingested_at"]
    for c in columns:
        base.extend(_RESULT_INPUTS.get(c, ()))
    return tuple(dict.fromkeys(base))


def project_attribution(credited: DataFrame, extra: tuple[str, ...] = (),
                        columns: tuple[str, ...] | None = None) -> DataFrame:
    """The result columns (all fourteen by default), amounts rounded half-up to decimal(6,2), then ``extra``."""
    price, qty, disc = F.col("price"), F.col("quantity"), F.col("discount")
    exprs = {c: F.col(c) for c in ATTRIBUTION_COLUMNS}
    exprs["total_amount"] = to_money(total_amount(price, qty, disc)).alias("total_amount")
    exprs["profit"] = to_money(profit(price, qty, disc, F.col("shipping_cost"),
                                      F.col("commission_rate"))).alias("profit")
    wanted = ATTRIBUTION_COLUMNS if columns is None else [c for c in ATTRIBUTION_COLUMNS if c in columns]
    return credited.select(*[exprs[c] for c in wanted], *extra)


def attribute_checkouts(checkouts: DataFrame, clicks: DataFrame, users: DataFrame, products: DataFrame,
                        scope: str = "checkout", lookback: str = LOOKBACK,
                        columns: tuple[str, ...] | None = None, bucket: str | None = None) -> DataFrame:
    """The whole attribution on bounded input, in either scope.

    ``columns`` limits the result to those of the fourteen columns a caller
    needs; only the checkout columns they are computed from are read.
    ``bucket`` narrows the time buckets of the click matching below the
    lookback, for users so active that one lookback of their clicks is too
    much for a task (the result does not change).
    """
    if scope not in ("checkout", "user"):
        raise ValueError("scope must be 'checkout' or 'user'")
    inputs = ATTRIBUTION_INPUTS if columns is None else inputs_for(columns)
    enriched = enriched_checkouts(checkouts, users, products, columns=inputs)
    credited = credit_first_click(enriched, clicks, lookback, bucket)
    if scope == "user":
        credited = first_pair_per_user(credited)
    return project_attribution(credited, columns=columns)


def attributed_per_checkout(tables: Tables, lookback: str = LOOKBACK,
                            columns: tuple[str, ...] | None = None) -> DataFrame:
    return attribute_checkouts(tables.checkouts, tables.ad_clicks, tables.users, tables.products,
                               "checkout", lookback, columns)


# ---------------------------------------------------------------- jobs


def attribution_backfill_per_checkout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit each enriched checkout with its user's earliest click in the hour before it."""
    return attributed_per_checkout(Tables(spark, tables_dir))


def attribution_backfill_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The as-coded ranking: one row per clicking user plus one row for all clickless checkouts."""
    t = Tables(spark, tables_dir)
    return attribute_checkouts(t.checkouts, t.ad_clicks, t.users, t.products, "user")


def first_click_15s_per_checkout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-checkout attribution with the fifteen-second lookback."""
    return attributed_per_checkout(Tables(spark, tables_dir), SHORT_LOOKBACK)


def attribution_for_day(checkouts: DataFrame, clicks: DataFrame, users: DataFrame,
                        products: DataFrame, day: str, lookback: str = LOOKBACK) -> DataFrame:
    """Attribution of one UTC day's checkouts, reading only the clicks that can matter.

    The range predicate on click time reaches the Parquet scan (row-group
    skipping, partition pruning on a date-partitioned landing table), and so
    does the one that finds the checkout_ids with an arrival on that day.
    Copies of a checkout may differ in time, so its first arrival is chosen
    among all of them, and counts if it falls on the day.
    """
    start = F.to_timestamp(F.lit(day))
    end = start + F.expr("INTERVAL 1 DAY")
    on_day = (F.col("checkout_timestamp") >= start) & (F.col("checkout_timestamp") < end)
    arrivals = checkouts.join(checkouts.filter(on_day).select("checkout_id").distinct(), "checkout_id", "left_semi")
    day_clicks = clicks.filter((F.col("click_timestamp") >= start - F.expr(f"INTERVAL {lookback}"))
                               & (F.col("click_timestamp") < end))
    return attribute_checkouts(arrivals, day_clicks, users, products, "checkout", lookback).filter(on_day)


def attribution_daily_increment(spark: SparkSession, tables_dir: str, day: str = "2024-03-15") -> DataFrame:
    """Recompute attribution for one day's checkouts only."""
    t = Tables(spark, tables_dir)
    return attribution_for_day(t.checkouts, t.ad_clicks, t.users, t.products, day)


def checkout_click_pairs(spark: SparkSession, tables_dir: str, lookback: str = LOOKBACK) -> DataFrame:
    """Every candidate click of each enriched checkout (left interval join, no ranking)."""
    t = Tables(spark, tables_dir)
    enriched = enriched_checkouts(t.checkouts, t.users, t.products,
                                  columns=("checkout_id", "user_id", "checkout_timestamp")).select(
        "checkout_id", "user_id", "checkout_timestamp")
    clicks = t.ad_clicks.select(F.col("user_id").alias("click_user_id"), "click_id", "source",
                                "click_timestamp")
    pairs = pairs_within(enriched, clicks, left_key="user_id", left_time="checkout_timestamp",
                         right_key="click_user_id", right_time="click_timestamp", span=lookback)
    # Repeated deliveries of a click give one pair.
    return (pairs.groupBy("checkout_id", "user_id", "checkout_timestamp", "click_id")
            .agg(F.min(F.struct("click_timestamp", "source")).alias("c"))
            .select("checkout_id", "user_id", "checkout_timestamp", "click_id",
                    F.col("c.source").alias("source"), F.col("c.click_timestamp").alias("click_timestamp")))


def candidate_click_histogram(spark: SparkSession, tables_dir: str, lookback: str = LOOKBACK) -> DataFrame:
    """How many enriched checkouts had 0, 1, 2, ... candidate clicks, and how many had tied first clicks.

    Candidates are counted by running totals, so no pair is built.
    """
    t = Tables(spark, tables_dir)
    enriched = enriched_checkouts(t.checkouts, t.users, t.products, columns=("checkout_timestamp",)).select(
        "checkout_id", "user_id", "checkout_timestamp")
    events = touch_events(enriched, t.ad_clicks, lookback, ties=True).filter(F.col("_kind") == CHECKOUT)
    return (events.groupBy(F.col("touches").alias("candidates"))
            .agg(F.count("*").alias("checkouts"), F.count_if(F.col("first_touch.ties") >= 2).alias("tied_first")))


# ---------------------------------------------------------------- writers


def write_backfill(spark: SparkSession, tables_dir: str, table_root: str, scope: str = "checkout") -> str:
    """Write the backfill as the keyed table at ``table_root`` (a new snapshot; readers switch atomically).

    The result is a pure function of the inputs, so rerunning on the same
    input writes an identical table.
    """
    from touchpoint.sinks.keyed_table import VersionedTable
    t = Tables(spark, tables_dir)
    rows = attribute_checkouts(t.checkouts, t.ad_clicks, t.users, t.products, scope)
    return VersionedTable(spark, table_root).replace(rows)


def write_day(spark: SparkSession, tables_dir: str, table_path: str, day: str) -> None:
    """Recompute one day and overwrite only that day's partition of a date-partitioned result table."""
    from touchpoint.sinks.keyed_table import overwrite_day
    rows = attribution_daily_increment(spark, tables_dir, day)
    overwrite_day(rows, table_path, day)
