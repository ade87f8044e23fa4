"""How buyers behave between clicks and payments: visits, repeated payments, and the busiest hours."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchpoint.functions.timefmt import interval_micros
from touchpoint.operators.dedup import first_arrival
from touchpoint.plans.attribution import enriched_checkouts, inputs_for, project_attribution
from touchpoint.plans.reports import SPAN
from touchpoint.sources.tables import Tables

VISIT_PAUSE = "1 hour"


def sessions(events: DataFrame, pause: str = VISIT_PAUSE) -> DataFrame:
    """Visits from ``events`` (user_id, time, click: struct click_id, source; null for checkouts).

    A visit goes on as long as each event comes at most ``pause`` after the one before.  Events of one user and
    one stretch of that length always belong together, so they are summed first, within the tasks that read them.  Only
    these sums, a few for each day however busy the user, are then put in order.
    """
    width = interval_micros(pause)
    time = F.unix_micros("time")
    first_click = F.min(F.when(F.col("click").isNotNull(), F.struct("time", "click")))
    stretches = (events.groupBy("user_id", F.floor(time / width).alias("stretch"))
                 .agg(F.min("time").alias("start"), F.max("time").alias("end"), F.count("click").alias("clicks"),
                      F.count("*").alias("events"), first_click.alias("first")))
    in_order = Window.partitionBy("user_id").orderBy("stretch")
    since = F.unix_micros("start") - F.unix_micros(F.lag("end").over(in_order))
    numbered = (stretches.withColumn("opens", F.when(since <= width, 0).otherwise(1))
                .withColumn("visit", F.sum("opens").over(in_order)))
    return (numbered.groupBy("user_id", "visit")
            .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("clicks").alias("clicks"),
                 (F.sum("events") - F.sum("clicks")).alias("checkouts"), F.min("first").alias("first"))
            .select("user_id", "session_start", "session_end", "clicks", "checkouts", F.col("first.click.source").alias("first_source")))


def visit_events(t: Tables) -> DataFrame:
    """Clicks and checkouts, once each, as ``sessions`` takes them."""
    clicks = first_arrival(t.ad_clicks.select("click_id", "user_id", "source", "click_timestamp", "ingested_at"), "click_id")
    checkouts = first_arrival(t.checkouts.select("checkout_id", "user_id", "checkout_timestamp", "ingested_at"), "checkout_id")
    events = (clicks.select("user_id", F.col("click_timestamp").alias("time"), F.struct("click_id", "source").alias("click"))
              .unionByName(checkouts.select("user_id", F.col("checkout_timestamp").alias("time")), allowMissingColumns=True))
    return events.filter(F.col("user_id").isNotNull() & F.col("time").isNotNull())


def shopping_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visit of every user: how long it lasts, what opens it and how many purchases it brings."""
    return sessions(visit_events(Tables(spark, tables_dir)))


def source_moves(events: DataFrame, pause: str = VISIT_PAUSE) -> DataFrame:
    """How often visitors move from one source to the next: ``origin``, ``target`` and ``moves``.

    Both are structs that hold a source, which may be null.  A null origin is the start of a path (a visit's first
    click, or its first after a checkout), a null target a checkout.  Clicks after which a visit ends have no move.
    The event before one lies in the same stretch of ``pause`` or is the last of the stretch before, which is carried
    over, so a user with a large part of all events is spread over tasks.
    """
    width = interval_micros(pause)
    event = F.struct("time", F.col("click").isNull().alias("checkout"), "click").alias("event")
    placed = events.select("user_id", F.floor(F.unix_micros("time") / width).alias("stretch"), event)
    carried = (placed.groupBy("user_id", "stretch").agg(F.max("event").alias("event"))
               .select("user_id", (F.col("stretch") + 1).alias("stretch"), "event", F.lit(False).alias("own")))
    in_order = Window.partitionBy("user_id", "stretch").orderBy("event")
    both = placed.withColumn("own", F.lit(True)).unionByName(carried).withColumn("before", F.lag("event").over(in_order))
    same_visit = F.unix_micros("event.time") - F.unix_micros("before.time") <= width
    origin = F.when(same_visit & ~F.col("before.checkout"), F.struct("before.click.source"))
    target = F.when(~F.col("event.checkout"), F.struct("event.click.source"))
    return (both.filter("own").select(origin.alias("origin"), target.alias("target"))
            .filter(F.col("origin").isNotNull() | F.col("target").isNotNull())
            .groupBy("origin", "target").agg(F.count("*").alias("moves")))


def _removal_effects(moves: pd.DataFrame) -> pd.DataFrame:
    """What the chance of a purchase loses without each source, from the moves between all of them."""
    text = lambda column: [value if isinstance(value, str) else None for value in column]
    place = {name: k for k, name in enumerate(dict.fromkeys(s for s, buys in zip(text(moves["to"]), moves["buys"]) if not buys), 1)}
    starts, buys, n = moves["starts"].to_numpy(bool), moves["buys"].to_numpy(bool), moves["moves"].to_numpy(float)
    origin = np.where(starts, 0, [place.get(s, 0) for s in text(moves["from"])])
    target = np.where(buys, 0, [place.get(s, 0) for s in text(moves["to"])])
    # every step is entered once and left once
    steps = np.bincount(target[~buys], n[~buys], len(place) + 1)
    left = np.append(n[starts].sum(), steps[1:])
    follow, bought = np.zeros((len(left), len(left))), np.bincount(origin[buys], n[buys], len(left)) / left
    follow[origin[~buys], target[~buys]] = n[~buys] / left[origin[~buys]]
    visits = np.linalg.inv(np.eye(len(left)) - follow)
    chance = visits @ bought
    found = pd.DataFrame({"source": list(place), "clicks": steps[1:].astype(int), "removal_effect": None, "credited_purchases": None})
    if buys.any():
        # a purchase is lost if its path ever comes to the source
        effect = visits[0, 1:] / np.diag(visits)[1:] * chance[1:] / chance[0]
        found["removal_effect"] = effect.round(6)
        found["credited_purchases"] = (n[buys].sum() * effect / effect.sum()).round(6)
    return found


def source_removal_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the chance of a purchase falls if a source is taken out of all click paths, and its share of purchases.

    Click paths are taken as a Markov chain over sources.  Only the counted moves between sources meet in one task: at
    most the square of the number of sources, however many events there are.
    """
    moves = source_moves(visit_events(Tables(spark, tables_dir))).select(
        F.col("origin").isNull().alias("starts"), F.col("origin.source").alias("from"),
        F.col("target").isNull().alias("buys"), F.col("target.source").alias("to"), "moves")
    return moves.groupBy().applyInPandas(_removal_effects, "source string, clicks long, removal_effect double, credited_purchases double")


def failed_payment_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unbroken run of failed payments of a buyer for one product, and the successful one that follows it, if any."""
    t = Tables(spark, tables_dir)
    columns = ("checkout_id", "user_id", "product_id", "payment_description", "checkout_timestamp", "total_amount")
    enriched = enriched_checkouts(t.checkouts, t.users, t.products, columns=inputs_for(columns))
    rows = project_attribution(enriched, columns=columns).filter(
        F.col("checkout_timestamp").isNotNull() & F.col("payment_description").isNotNull())
    succeeded = F.col("payment_description") == "None"
    in_order = Window.partitionBy("user_id", "product_id").orderBy("checkout_timestamp", "checkout_id")
    # a run ends with the next success, so rows with equally many successes before them belong together
    before = F.coalesce(F.sum(succeeded.cast("int")).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    row = F.struct("checkout_timestamp", "checkout_id", "payment_description", "total_amount")
    return (rows.withColumn("run", before).groupBy("user_id", "product_id", "run")
            .agg(F.min(F.when(~succeeded, row)).alias("first"), F.max(F.when(~succeeded, row)).alias("last"),
                 F.count_if(~succeeded).alias("attempts"), F.max(F.when(succeeded, row)).alias("recovery"))
            .filter("attempts > 0")
            .select(F.col("first.checkout_id").alias("first_checkout_id"), "user_id", "product_id",
                    F.col("first.checkout_timestamp").alias("first_failed_at"), "attempts",
                    F.col("last.payment_description").alias("last_reason"), F.col("last.total_amount").alias("amount"),
                    F.col("recovery.checkout_id").alias("recovered_by"), F.col("recovery.checkout_timestamp").alias("recovered_at")))


def trailing_hour_peaks(spark: SparkSession, tables_dir: str, span: str = SPAN) -> DataFrame:
    """For each day and label of the dashboard, the highest trailing-hour count and when it was first reached.

    A count can only peak when a row comes in, or at midnight with the rows of the evening before.  Rows are filed
    by label and stretch of time, and once more in the next stretch, which still counts them, so that a label with
    a large part of all rows is spread over tasks.
    """
    width = interval_micros(span)
    table = Tables(spark, tables_dir).attribution_store.filter(F.col("checkout_timestamp").isNotNull())
    failure = F.when(F.col("payment_description") != "None", F.col("payment_description"))
    labels = F.array(*(F.struct(F.lit(name).alias("report"), value.alias("label")) for name, value in (
        ("source", F.col("source")), ("category", F.col("category")), ("gender", F.col("gender")), ("failure", failure))))
    rows = (table.select(F.unix_micros("checkout_timestamp").alias("time"), F.inline(labels)).filter("label IS NOT NULL")
            .groupBy("report", "label", "time").agg(F.count("*").alias("n")))
    day = interval_micros("1 day")
    midnight = (F.floor(F.col("time") / day) + 1) * day
    stretch = F.floor(F.col("time") / width)
    placed = rows.select("report", "label", F.inline(F.array(
        F.struct("time", "n", stretch.alias("stretch"), F.lit(True).alias("instant")),
        F.struct("time", "n", (stretch + 1).alias("stretch"), F.lit(False).alias("instant")))))
    midnights = (rows.filter(midnight - F.col("time") <= width).select("report", "label", midnight.alias("time")).distinct()
                 .select("report", "label", "time", F.lit(0).cast("long").alias("n"), stretch.alias("stretch"), F.lit(True).alias("instant")))
    trailing = Window.partitionBy("report", "label", "stretch").orderBy("time").rangeBetween(-width, Window.currentRow)
    counted = placed.unionByName(midnights).withColumn("count", F.sum("n").over(trailing)).filter("instant")
    best = F.min(F.struct((-F.col("count")).alias("less"), "time")).alias("best")
    return (counted.groupBy(F.to_date(F.timestamp_micros("time")).alias("day"), "report", "label").agg(best)
            .select("day", "report", "label", (-F.col("best.less")).alias("peak"), F.timestamp_micros("best.time").alias("peak_at")))
