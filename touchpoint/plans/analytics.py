"""Analyses built on the per-checkout attribution.

Each starts from the attributed rows (one per enriched checkout) and
aggregates.  Grouping keys are low-cardinality (day, hour, source, category)
or per user/product, and every aggregation is partial, so a hot source or
category is summed inside the tasks that read it before anything shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

from touchpoint.operators.interval import earliest_within
from touchpoint.operators.touches import CHECKOUT, OPENS, so_far, touch_events
from touchpoint.plans.attribution import (CLICK_FIELDS, LOOKBACK, SHORT_LOOKBACK, attributed_per_checkout, click_candidates,
                                          credit_first_click, enriched_checkouts, inputs_for, project_attribution)
from touchpoint.session import stored
from touchpoint.sources.tables import Tables

SUM_MONEY = DecimalType(16, 2)
TOP_K = 10
WEEK_MICROS = 7 * 24 * 3600 * 1_000_000
# Accuracy of percentile_approx: its rank error is at most n / accuracy,
# well inside one percent of n.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation asked of the distinct-count sketch; estimates
# then fall within a few percent of the exact count.
DISTINCT_RSD = 0.01


_CREDIT = ("source", "click_timestamp")


def _money_sum(col: str):
    return F.sum(col).cast(SUM_MONEY)


def timed(df: DataFrame) -> DataFrame:
    return df.filter(F.col("checkout_timestamp").isNotNull())


def daily_by(df: DataFrame, label: str) -> DataFrame:
    return (timed(df).groupBy(F.to_date("checkout_timestamp").alias("checkout_date"), label)
            .agg(F.count("*").alias("checkouts"), _money_sum("total_amount").alias("revenue"),
                 _money_sum("profit").alias("profit")))


def source_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily checkouts, revenue and profit per credited source (null source = no click)."""
    cols = ("checkout_timestamp", "source", "total_amount", "profit")
    return daily_by(attributed_per_checkout(Tables(spark, tables_dir), columns=cols), "source")


def category_daily_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily checkouts, units, revenue and profit per product category."""
    cols = ("checkout_timestamp", "category", "quantity", "total_amount", "profit")
    df = timed(attributed_per_checkout(Tables(spark, tables_dir), columns=cols))
    return (df.groupBy(F.to_date("checkout_timestamp").alias("checkout_date"), "category")
            .agg(F.count("*").alias("checkouts"), F.sum("quantity").cast("bigint").alias("units"),
                 _money_sum("total_amount").alias("revenue"), _money_sum("profit").alias("profit")))


def revenue_profit_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly revenue and profit per credited source: the bucketed time series."""
    cols = ("checkout_timestamp", "source", "total_amount", "profit")
    df = timed(attributed_per_checkout(Tables(spark, tables_dir), columns=cols))
    return (df.groupBy(F.date_trunc("hour", "checkout_timestamp").alias("hour_start"), "source")
            .agg(F.count("*").alias("checkouts"), _money_sum("total_amount").alias("revenue"),
                 _money_sum("profit").alias("profit")))


def unattributed_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: checkouts, how many had a click to credit, and that share."""
    df = timed(attributed_per_checkout(Tables(spark, tables_dir), columns=("checkout_timestamp", "click_timestamp")))
    return (df.groupBy(F.to_date("checkout_timestamp").alias("checkout_date"))
            .agg(F.count("*").alias("checkouts"), F.count("click_timestamp").alias("with_click"))
            .withColumn("without_click", F.col("checkouts") - F.col("with_click"))
            .withColumn("share_with_click", F.col("with_click") / F.col("checkouts"))
            .select("checkout_date", "checkouts", "with_click", "without_click", "share_with_click"))


def click_to_checkout_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per credited source: count, min, median and max seconds from credited click to checkout.

    The median is exact (the ceil(n/2)-th smallest).  ``percentile_disc``
    keeps a count per distinct value, and delays are millisecond values
    within one hour, so its buffer is bounded by the lookback, not the data.
    """
    cols = ("checkout_timestamp", "click_timestamp", "source")
    df = attributed_per_checkout(Tables(spark, tables_dir), columns=cols).filter(F.col("click_timestamp").isNotNull())
    delay = ((F.unix_micros("checkout_timestamp") - F.unix_micros("click_timestamp")) / F.lit(1e6))
    return (df.withColumn("delay", delay.cast(DoubleType()))
            .groupBy("source")
            .agg(F.count("*").alias("credited"), F.min("delay").alias("min_delay"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)").alias("median_delay"),
                 F.max("delay").alias("max_delay")))


def _credited_by_source(df: DataFrame, name: str) -> DataFrame:
    return df.filter(F.col("click_timestamp").isNotNull()).groupBy("source").agg(F.count("*").alias(name))


def lookback_comparison_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkouts credited per source under the one-hour and the fifteen-second lookbacks.

    Each checkout looks for its earliest click from both instants on, in one pass over the clicks.
    """
    t = Tables(spark, tables_dir)
    enriched = enriched_checkouts(t.checkouts, t.users, t.products, columns=inputs_for(("source",)))
    since = F.array(*(F.struct(F.lit(name).alias("lookback"), (F.col("checkout_timestamp") - F.expr(f"INTERVAL {span}")).alias("since"))
                      for name, span in (("1h", LOOKBACK), ("15s", SHORT_LOOKBACK))))
    found = earliest_within(
        enriched.select("user_id", "checkout_timestamp", F.inline(since)), click_candidates(t.ad_clicks),
        probe_key="user_id", probe_time=F.col("since"), target_key="user_id", target_time="click_timestamp",
        span=LOOKBACK, target_fields=CLICK_FIELDS, match_col="click")
    credited = found.filter("click.click_timestamp <= checkout_timestamp AND click.source IS NOT NULL")
    return credited.groupBy(F.col("click.source").alias("source")).agg(
        *(F.count_if(F.col("lookback") == name).alias(f"credited_{name}") for name in ("1h", "15s")))


def scope_comparison_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per source under the per-checkout and the as-coded per-user attribution."""
    t = Tables(spark, tables_dir)
    enriched = enriched_checkouts(t.checkouts, t.users, t.products, columns=inputs_for(("source",)))
    credited = credit_first_click(enriched, t.ad_clicks)
    # Per user and source: how many checkouts, and the first of them in the order that ranks a user's pairs.
    clicking = F.when(F.col("click_timestamp").isNotNull(), F.col("user_id"))
    first = F.min(F.struct("click_timestamp", "checkout_timestamp", "checkout_id", "click_id", "source")).alias("first")
    per_group = (credited.groupBy(clicking.alias("user"), "source").agg(F.count("*").alias("n"), first)
                 .groupBy("user").agg(F.collect_list(F.struct("source", "n")).alias("counts"), F.min("first").alias("first")))
    counts = per_group.select(F.explode("counts").alias("c"), (F.col("first.source").eqNullSafe(F.col("c.source"))).alias("wins"))
    return counts.groupBy(F.col("c.source").alias("source")).agg(
        F.sum("c.n").alias("checkouts_per_checkout"), F.count_if("wins").alias("checkouts_per_user"))


def source_click_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per click source: distinct clicks, checkouts credited to them, and their ratio."""
    t = Tables(spark, tables_dir)
    clicks = t.ad_clicks.groupBy("source").agg(F.countDistinct("click_id").alias("clicks"))
    credited = _credited_by_source(attributed_per_checkout(t, columns=_CREDIT), "credited_checkouts")
    c = clicks.withColumnRenamed("source", "_cs")
    joined = c.join(credited, c["_cs"].eqNullSafe(credited["source"]), "left")
    return joined.select(F.col("_cs").alias("source"), "clicks",
                         F.coalesce("credited_checkouts", F.lit(0)).cast("bigint").alias("credited_checkouts"),
                         (F.coalesce("credited_checkouts", F.lit(0)) / F.col("clicks")).cast(DoubleType())
                         .alias("conversion"))


def source_hourly_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per click hour and source: distinct clicks, checkouts credited to them, and their ratio.

    A credited checkout counts in the hour of the click that earned it, so
    each row says how many of that hour's clicks turned into a checkout.
    Both sides are aggregated to (hour, source) before they meet, so the
    join is between two small summaries whatever the click volume.
    """
    t = Tables(spark, tables_dir)
    clicks = (t.ad_clicks.groupBy(F.date_trunc("hour", "click_timestamp").alias("_ch"), F.col("source").alias("_cs"))
              .agg(F.countDistinct("click_id").alias("clicks")))
    credited = (attributed_per_checkout(t, columns=_CREDIT)
                .filter(F.col("click_timestamp").isNotNull())
                .groupBy(F.date_trunc("hour", "click_timestamp").alias("hour_start"), "source")
                .agg(F.count("*").alias("credited_checkouts")))
    cond = clicks["_ch"].eqNullSafe(credited["hour_start"]) & clicks["_cs"].eqNullSafe(credited["source"])
    joined = clicks.join(credited, cond, "left")
    n = F.coalesce("credited_checkouts", F.lit(0))
    return joined.select(F.col("_ch").alias("hour_start"), F.col("_cs").alias("source"), "clicks",
                         n.cast("bigint").alias("credited_checkouts"),
                         (n / F.col("clicks")).cast(DoubleType()).alias("conversion"))


def approx_distinct_clickers_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct clicking users per source (HyperLogLog++ sketch, mergeable per task)."""
    clicks = Tables(spark, tables_dir).ad_clicks
    return (clicks.groupBy("source")
            .agg(F.approx_count_distinct("user_id", rsd=DISTINCT_RSD).cast(DoubleType()).alias("distinct_users")))


def approx_amount_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of revenue per category (mergeable sketches)."""
    df = (attributed_per_checkout(Tables(spark, tables_dir), columns=("category", "total_amount"))
          .filter(F.col("total_amount").isNotNull()))
    q = F.percentile_approx(F.col("total_amount").cast(DoubleType()), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (df.groupBy("category").agg(F.count("*").alias("n"), q.alias("q"))
            .select("category", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def top_products_by_revenue(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The k products with the largest attributed revenue, ties by product_id."""
    t = Tables(spark, tables_dir)
    df = attributed_per_checkout(t, columns=("product_id", "total_amount"))
    top = (df.groupBy("product_id")
           .agg(F.count("*").alias("checkouts"), _money_sum("total_amount").alias("revenue"))
           .filter(F.col("revenue").isNotNull())
           .orderBy(F.col("revenue").desc(), F.col("product_id").asc())
           .limit(k))
    # Only k rows need a category, so the lookup joins after the top-k; the
    # limit bounds that side, which the planner broadcasts.
    cats = t.products.select("product_id", "category")
    return (top.join(cats, "product_id", "left")
            .select("product_id", "category", "checkouts", "revenue")
            .orderBy(F.col("revenue").desc(), F.col("product_id").asc()))


def user_first_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per buyer: the source credited on their earliest attributed checkout, and their checkout count."""
    cols = ("user_id", "checkout_id", "checkout_timestamp", "source")
    df = timed(attributed_per_checkout(Tables(spark, tables_dir), columns=cols))
    return (df.groupBy("user_id")
            .agg(F.min(F.struct("checkout_timestamp", "checkout_id", "source")).alias("f"),
                 F.count("*").alias("checkouts"))
            .select("user_id", F.col("f.checkout_id").alias("first_checkout_id"),
                    F.col("f.checkout_timestamp").alias("first_checkout_timestamp"),
                    F.col("f.source").alias("first_source"), "checkouts"))


def acquisition_cohort_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What buyers bring, week by week after their first checkout, per week and source of that checkout.

    Each user's first checkout is a partial minimum and joins back to their checkouts, so a user with
    very many of them is split over tasks. All users of a cohort bought in week 0, which gives its size.
    """
    cols = ("user_id", "checkout_id", "checkout_timestamp", "source", "total_amount", "profit")
    df = stored(timed(attributed_per_checkout(Tables(spark, tables_dir), columns=cols)), "attributed")
    first = df.groupBy("user_id").agg(F.min(F.struct("checkout_timestamp", "checkout_id", "source")).alias("first"))
    since = F.unix_micros("checkout_timestamp") - F.unix_micros("first.checkout_timestamp")
    cohort = ["cohort_week", "first_source"]
    per_user = (df.join(first, "user_id")
                .groupBy(F.to_date(F.date_trunc("week", "first.checkout_timestamp")).alias("cohort_week"),
                         F.col("first.source").alias("first_source"),
                         F.floor(since / F.lit(WEEK_MICROS)).cast("int").alias("week_number"), "user_id")
                .agg(F.count("*").alias("n"), F.sum("total_amount").alias("amount"), F.sum("profit").alias("gain")))
    weeks = (per_user.groupBy(*cohort, "week_number")
             .agg(F.count("*").alias("buyers"), F.sum("n").alias("checkouts"),
                  _money_sum("amount").alias("revenue"), _money_sum("gain").alias("profit")))
    size = F.max(F.when(F.col("week_number") == 0, F.col("buyers"))).over(Window.partitionBy(*cohort))
    return (weeks.withColumn("cohort_users", size)
            .select(*cohort, "week_number", "cohort_users", "buyers", "checkouts", "revenue", "profit"))


def payment_failure_rate_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of payments with status exactly 'Failed' per payment method, over distinct enriched checkouts."""
    from touchpoint.plans.attribution import enriched_checkouts
    t = Tables(spark, tables_dir)
    co = enriched_checkouts(t.checkouts, t.users, t.products, columns=("payment_method", "payment_status"))
    return (co.groupBy("payment_method")
            .agg(F.count("*").alias("checkouts"),
                 F.count_if(F.col("payment_status") == F.lit("Failed")).alias("failed"))
            .withColumn("failure_rate", (F.col("failed") / F.col("checkouts")).cast(DoubleType())))


def multi_touch_attribution(spark: SparkSession, tables_dir: str, lookback: str = LOOKBACK) -> DataFrame:
    """What each source earns if the first click, the last click or all clicks before a checkout share the credit.

    Credit is the checkout and its revenue.  No pair of click and checkout is built: what a click gets of all
    checkouts it touches is the difference of a running total (see ``operators/touches.py``).
    """
    t = Tables(spark, tables_dir)
    enriched = enriched_checkouts(t.checkouts, t.users, t.products, columns=inputs_for(("total_amount",)))
    checkouts = project_attribution(enriched, columns=("user_id", "checkout_timestamp", "total_amount"))
    checkouts = checkouts.select("user_id", "checkout_timestamp", F.coalesce("total_amount", F.lit(0).cast("decimal(6,2)")).alias("revenue"))
    events = touch_events(checkouts, t.ad_clicks, lookback)
    share = F.when((F.col("_kind") == CHECKOUT) & (F.col("touches") > 0), 1 / F.col("touches"))
    events = events.withColumns({
        "_count": F.count(share).over(so_far()), "_shares": F.coalesce(F.sum(share).over(so_far()), F.lit(0.0)),
        "_revenue": F.coalesce(F.sum(share * F.col("revenue").cast("double")).over(so_far()), F.lit(0.0))})
    sign = F.when(F.col("_kind") == OPENS, -1).otherwise(1)
    none, nothing = F.lit(0), F.lit(0).cast("decimal(6,2)")

    def credit(source, touched, first, last, shares, first_revenue, last_revenue, revenue_shares):
        return F.struct(source.alias("source"), touched.cast("long").alias("touched"), first.alias("first"), last.alias("last"),
                        shares.cast("double").alias("shares"), first_revenue.alias("first_revenue"),
                        last_revenue.alias("last_revenue"), revenue_shares.cast("double").alias("revenue_shares"))

    of_checkout = F.array(credit(F.col("first_touch.source"), none, F.lit(1), none, none, F.col("revenue"), nothing, none),
                          credit(F.col("last_touch.source"), none, none, F.lit(1), none, nothing, F.col("revenue"), none))
    of_click = F.array(credit(F.col("source"), sign * F.col("_count"), none, none, sign * F.col("_shares"), nothing, nothing,
                              sign * F.col("_revenue")))
    credits = (events.filter((F.col("_kind") != CHECKOUT) | (F.col("touches") > 0))
               .select(F.inline(F.when(F.col("_kind") == CHECKOUT, of_checkout).otherwise(of_click))))
    return (credits.groupBy("source")
            .agg(F.sum("touched").alias("_touched"), F.sum("first").alias("first_checkouts"), F.sum("last").alias("last_checkouts"),
                 F.sum("shares").alias("linear_checkouts"), F.sum("first_revenue").cast("decimal(16,2)").alias("first_revenue"),
                 F.sum("last_revenue").cast("decimal(16,2)").alias("last_revenue"), F.sum("revenue_shares").alias("linear_revenue"))
            .filter("_touched > 0").drop("_touched"))
