"""Every change of the attributed checkouts as events arrive, hour by hour.

A checkout enters the result table in the hour it first arrives, credited with the earliest click
that has arrived by then.  It changes again only when a click before that one comes in.  So it is
enough to know, for each hour in which clicks around a checkout arrived, the earliest of them; the
running minimum over these hours gives the versions of the row, without a table for each hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchpoint.functions.timefmt import interval_micros
from touchpoint.operators.interval import earliest_within
from touchpoint.plans.attribution import CLICK_FIELDS, LOOKBACK, enriched_checkouts, project_attribution
from touchpoint.schemas import ATTRIBUTION_COLUMNS
from touchpoint.session import stored
from touchpoint.sources.tables import Tables


def attribution_changes(checkouts: DataFrame, clicks: DataFrame, users: DataFrame, products: DataFrame,
                        lookback: str = LOOKBACK) -> DataFrame:
    """Rows that each hour's arrivals ``insert`` or ``replace`` in the per-checkout result table.

    Applied in the order of ``arrival_hour`` they build up the attribution of everything.  An earlier
    click with the same time and source as the credited one changes no column, and so makes no row.
    """
    arrival = F.date_trunc("hour", "ingested_at")
    enriched = stored(enriched_checkouts(checkouts, users, products).withColumn("since", arrival), "enriched-checkouts")
    arrived = (clicks.filter(F.col("user_id").isNotNull() & F.col("click_timestamp").isNotNull())
               .select("user_id", "click_timestamp", *CLICK_FIELDS, arrival.alias("arrived")))

    stretch = lambda time: F.floor(F.unix_micros(time) / interval_micros(lookback))
    own = stretch("click_timestamp")
    hours = arrived.select("user_id", F.explode(F.array(own, own + 1)).alias("stretch"), "arrived").distinct()
    keys = enriched.select("checkout_id", "user_id", "checkout_timestamp", "since")
    probes = keys.withColumn("stretch", stretch("checkout_timestamp")).join(hours, ["user_id", "stretch"]).select(
        "checkout_id", "checkout_timestamp", F.greatest("since", "arrived").alias("arrival_hour"), F.struct("user_id", "arrived").alias("user_hour"))
    found = earliest_within(
        probes, arrived.withColumn("user_hour", F.struct("user_id", "arrived")),
        probe_key="user_hour", probe_time=F.col("checkout_timestamp") - F.expr(f"INTERVAL {lookback}"),
        target_key="user_hour", target_time="click_timestamp", span=lookback, target_fields=CLICK_FIELDS, match_col="click")

    # What no click changes enters with the checkout, and its later versions take it over.
    fixed = [c for c in ATTRIBUTION_COLUMNS if c not in ("checkout_id", "source", "click_timestamp")]
    entered = project_attribution(enriched, extra=("since",), columns=("checkout_id", *fixed)).select(
        "checkout_id", F.col("since").alias("arrival_hour"), F.struct(*fixed).alias("fixed"))
    steps = (found.filter(F.col("click").isNotNull()).select("checkout_id", "arrival_hour", "click")
             .unionByName(entered, allowMissingColumns=True).filter(F.col("checkout_id").isNotNull()))
    # Steps of one hour all see the earliest click of that hour, so only the first of them can be a change.
    in_order = Window.partitionBy("checkout_id").orderBy("arrival_hour")
    versions = steps.withColumns({"click": F.min("click").over(in_order), "fixed": F.first("fixed", ignorenulls=True).over(in_order)}).select(
        "checkout_id", "arrival_hour", "fixed", F.struct("click.source", "click.click_timestamp").alias("credit"))
    before = F.lag("credit").over(in_order)
    change = F.when(F.row_number().over(in_order) == 1, "insert").when(~F.col("credit").eqNullSafe(before), "replace")
    changes = versions.withColumn("change", change).filter(F.col("change").isNotNull())
    return changes.select("*", "fixed.*", "credit.*").select("arrival_hour", "change", *ATTRIBUTION_COLUMNS)


def attribution_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every hour of arrivals adds to the result table or corrects in it, however late events are."""
    t = Tables(spark, tables_dir)
    return attribution_changes(t.checkouts, t.ad_clicks, t.users, t.products)
