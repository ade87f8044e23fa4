"""What the continuous jobs produce when the event tables are replayed as streams.

The replay delivers each table in ``ingested_at`` order, one micro-batch per
UTC hour of ``ingested_at`` (hours without rows are skipped).  Before each
batch, each stream's watermark is the largest event time it delivered in
earlier batches minus the delay (15 s); the job's watermark is the smaller of
the two and exists only once both streams have delivered.  Rows whose event
time is null or below that watermark are late and never reach the join.
These are the event-time rules Structured Streaming applies with
``withWatermark`` and the default "min" multi-watermark policy; computing
them in batch gives an exact, repeatable account of a replay (including its
late rows as a side output) without running hundreds of micro-batches.

The batch-level table (one row per hour with rows) is as long as the replayed
span in hours, not as the data: it is computed and stored once, and broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchpoint.operators.dedup import first_arrival
from touchpoint.operators.interval import pairs_within
from touchpoint.plans.attribution import LOOKBACK, attribute_checkouts
from touchpoint.schemas import ATTRIBUTION_COLUMNS
from touchpoint.session import stored
from touchpoint.sources.tables import Tables

DELAY = "15 seconds"


def _hour(col: str):
    return F.date_trunc("hour", col)


def batch_watermarks(streams: dict[str, tuple[DataFrame, str]], delay: str = DELAY) -> DataFrame:
    """Per batch hour: the shared watermark in force before that batch (null before all streams start)."""
    per_hour = None
    for name, (df, time_col) in streams.items():
        h = (df.groupBy(_hour("ingested_at").alias("batch_hour"))
             .agg(F.max(time_col).alias(f"_max_{name}")))
        per_hour = h if per_hour is None else per_hour.join(h, "batch_hour", "full")
    earlier = Window.orderBy("batch_hour").rowsBetween(Window.unboundedPreceding, -1)
    seen = [F.max(f"_max_{name}").over(earlier) for name in streams]
    shared = F.least(*seen) if len(seen) > 1 else seen[0]
    all_started = F.lit(True)
    for s in seen:
        all_started = all_started & s.isNotNull()
    return per_hour.select("batch_hour", F.when(all_started, shared - F.expr(f"INTERVAL {delay}")).alias("watermark"))


def mark_late(df: DataFrame, time_col: str, watermarks: DataFrame) -> DataFrame:
    """Add ``late`` (event time below the batch's watermark) and ``null_time``."""
    marked = df.withColumn("batch_hour", _hour("ingested_at")).join(F.broadcast(watermarks), "batch_hour", "left")
    return (marked.withColumn("null_time", F.col(time_col).isNull())
            .withColumn("late", F.coalesce(F.col(time_col) < F.col("watermark"), F.lit(False)))
            .drop("batch_hour", "watermark"))


def shared_watermarks(clicks: DataFrame, checkouts: DataFrame, delay: str = DELAY) -> DataFrame:
    """The stored ``batch_watermarks`` of both event tables replayed together."""
    return stored(batch_watermarks({"clicks": (clicks, "click_timestamp"),
                                    "checkouts": (checkouts, "checkout_timestamp")}, delay), "watermarks")


def replayed_streams(tables: Tables, delay: str = DELAY) -> tuple[DataFrame, DataFrame]:
    """(clicks, checkouts) with late and null_time flags under the shared watermark."""
    return flag_replay(tables.ad_clicks, tables.checkouts, delay)


def flag_replay(clicks: DataFrame, checkouts: DataFrame, delay: str = DELAY) -> tuple[DataFrame, DataFrame]:
    """Late and null_time flags for both event tables replayed together."""
    wm = shared_watermarks(clicks, checkouts, delay)
    return mark_late(clicks, "click_timestamp", wm), mark_late(checkouts, "checkout_timestamp", wm)


def _accepted(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("late") & ~F.col("null_time")).drop("late", "null_time")


def late_event_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stream and ingestion day: rows, rows ignored as late, rows without event time."""
    clicks, checkouts = replayed_streams(Tables(spark, tables_dir))

    def count(df, name):
        return (df.groupBy(F.to_date("ingested_at").alias("ingest_date"))
                .agg(F.count("*").alias("rows"), F.count_if("late").alias("late_rows"),
                     F.count_if("null_time").alias("null_time_rows"))
                .select(F.lit(name).alias("stream"), "ingest_date", "rows", "late_rows", "null_time_rows"))

    return count(clicks, "clicks").unionByName(count(checkouts, "checkouts"))


def stream_late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click and checkout the live job ignores as late, with the watermark it fell behind."""
    t = Tables(spark, tables_dir)
    watermarks = shared_watermarks(t.ad_clicks, t.checkouts)

    def late(df, stream, id_col, time_col):
        return (df.withColumn("batch_hour", _hour("ingested_at")).join(F.broadcast(watermarks), "batch_hour")
                .filter(F.col(time_col) < F.col("watermark"))
                .select(F.lit(stream).alias("stream"), F.col(id_col).alias("event_id"), "user_id",
                        F.col(time_col).alias("event_time"), "ingested_at", "watermark"))

    return (late(t.ad_clicks, "clicks", "click_id", "click_timestamp")
            .unionByName(late(t.checkouts, "checkouts", "checkout_id", "checkout_timestamp")))


def stream_click_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The appended output of the streaming left interval join, over the rows it does not drop."""
    clicks, checkouts = replayed_streams(Tables(spark, tables_dir))
    co = _accepted(checkouts).select("checkout_id", "user_id", "checkout_timestamp")
    cl = _accepted(clicks).select(F.col("user_id").alias("click_user_id"), "click_id", "source", "click_timestamp")
    pairs = pairs_within(co, cl, left_key="user_id", left_time="checkout_timestamp",
                         right_key="click_user_id", right_time="click_timestamp", span=LOOKBACK)
    return pairs.select("checkout_id", "user_id", "checkout_timestamp", "click_id", "source", "click_timestamp")


def replay_attribution(clicks: DataFrame, checkouts: DataFrame, users: DataFrame, products: DataFrame,
                       scope: str = "checkout") -> DataFrame:
    """Final keyed table of the continuous job after replaying the two event tables."""
    flagged_clicks, flagged_checkouts = flag_replay(clicks, checkouts)
    return attribute_checkouts(_accepted(flagged_checkouts), _accepted(flagged_clicks), users, products, scope)


def _stream_attribution(spark, tables_dir, scope):
    t = Tables(spark, tables_dir)
    return replay_attribution(t.ad_clicks, t.checkouts, t.users, t.products, scope)


def attribution_stream_per_checkout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final keyed table of the continuous per-checkout job after a replay."""
    return _stream_attribution(spark, tables_dir, "checkout")


def touched_by_late_events(clicks: DataFrame, checkouts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clicks, checkouts) that decide on checkouts which ignored events can have changed.

    Takes both tables as ``flag_replay`` returns them.  These are all arrivals of checkouts that were ignored
    themselves or whose user has a late click in the same or the preceding hour, and these users' clicks around them.
    """
    hours = lambda time, *offsets: F.explode(F.array(*(_hour(time) + F.expr(f"INTERVAL {k} HOUR") for k in offsets)))
    late_hours = clicks.filter("late").select("user_id", hours("click_timestamp", 0, 1).alias("_hour")).distinct()
    reached = checkouts.withColumn("_hour", _hour("checkout_timestamp")).join(late_hours, ["user_id", "_hour"], "left_semi")
    ids = checkouts.filter("late OR null_time").select("checkout_id").unionByName(reached.select("checkout_id")).distinct()
    arrivals = stored(checkouts.join(ids, "checkout_id", "left_semi"), "touched-checkouts")
    around = arrivals.select("user_id", hours("checkout_timestamp", -1, 0).alias("_hour")).distinct()
    near = clicks.withColumn("_hour", _hour("click_timestamp")).join(around, ["user_id", "_hour"], "left_semi").drop("_hour")
    return stored(near, "touched-clicks"), arrivals


def attribution_late_correction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full attribution of each checkout that late events left missing or different in the live table.

    Upserting the result into the live table by checkout_id gives the full backfill.  Only checkouts that
    ignored events can have changed are attributed again.
    """
    t = Tables(spark, tables_dir)
    clicks, checkouts = touched_by_late_events(*replayed_streams(t))
    live = attribute_checkouts(_accepted(checkouts), _accepted(clicks), t.users, t.products)
    return changed_attributions(live, attribute_checkouts(checkouts, clicks, t.users, t.products))


def changed_attributions(live: DataFrame, full: DataFrame) -> DataFrame:
    """Rows of ``full`` that ``live`` lacks or has with other values, and which of both (``change``)."""
    stored_rows = live.select(F.col("checkout_id").alias("live_id"), F.struct(*ATTRIBUTION_COLUMNS).alias("live"))
    change = (F.when(F.col("live_id").isNull(), "missing")
              .when(~F.struct(*ATTRIBUTION_COLUMNS).eqNullSafe(F.col("live")), "changed"))
    return (full.join(stored_rows, F.col("checkout_id") == F.col("live_id"), "left")
            .select(*full.columns, change.alias("change"))
            .filter(F.col("change").isNotNull()))


def attribution_stream_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final keyed table of the continuous as-coded (per clicking user) job after a replay."""
    return _stream_attribution(spark, tables_dir, "user")


def stream_checkout_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appended output of streaming checkout dedup: first non-late arrival per checkout_id."""
    checkouts = Tables(spark, tables_dir).checkouts
    wm = batch_watermarks({"checkouts": (checkouts, "checkout_timestamp")})
    return first_arrival(_accepted(mark_late(checkouts, "checkout_timestamp", wm)), "checkout_id")
