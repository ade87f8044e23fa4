"""The continuous attribution job.

Plan::

    checkouts stream -> watermark, drop late -> users, products (stream-static) --+
                                                                                  +-> left interval join
    clicks stream ----> watermark, drop late -> click columns --------------------+   (state bounded by
        -> foreachBatch: merge each micro-batch's pairs into the keyed table          the watermarks)

The interval join buffers both sides in the state store and drops each
buffered row once the watermark makes further matches impossible; a
checkout without a click is emitted, null-padded, when the watermark passes
it.  Spark cannot rank rows on a stream, so the earliest click is kept by
the table: the rows that batches add for a key are folded by taking minima,
which ignore arrival order and repetition.  An earlier click arriving later
therefore replaces the winner, and replaying a batch after a failure changes
nothing.

Dimensions are joined as static DataFrames: a JDBC dimension is re-read
every micro-batch, so catalogue changes reach later checkouts only; a file
dimension keeps the file list it started with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from touchpoint.operators.enrich import enrich
from touchpoint.plans.attribution import LOOKBACK, credit_first_click, enriched_checkouts, project_attribution
from touchpoint.plans.reports import published
from touchpoint.plans.stream_replay import changed_attributions
from touchpoint.schemas import ATTRIBUTION
from touchpoint.sinks.keyed_table import VersionedTable
from touchpoint.streaming.sources import WATERMARK_DELAY, drop_late_events

CHECKPOINT_EVERY = "10 seconds"
HELPERS = ["ingested_at", "click_id", "click_user_id"]
_RESULT = ATTRIBUTION.fieldNames()
# The keyed table as the job stores it: the published columns plus merge helpers.
STORED = StructType(ATTRIBUTION.fields + [StructField("ingested_at", TimestampType()),
                                          StructField("click_id", StringType()),
                                          StructField("click_user_id", StringType())])
_CLICK = ["click_timestamp", "click_id", "source", "click_user_id"]


def stream_match_clicks(checkouts: DataFrame, clicks: DataFrame, lookback: str = LOOKBACK) -> DataFrame:
    """Watermarked left interval join of enriched checkouts to the same user's clicks."""
    cl = clicks.select(F.col("user_id").alias("click_user_id"), "click_id", "source", "click_timestamp")
    cond = F.expr(f"""user_id = click_user_id AND click_timestamp <= checkout_timestamp
                      AND checkout_timestamp <= click_timestamp + INTERVAL {lookback}""")
    return checkouts.join(cl, cond, "leftOuter")


def attribution_pairs(checkouts: DataFrame, clicks: DataFrame, users: DataFrame, products: DataFrame,
                      lookback: str = LOOKBACK, delay: str = WATERMARK_DELAY) -> DataFrame:
    """The streaming part of the job: watermarks, enrichment, interval join, result columns.

    The watermarks are declared on the raw streams, before enrichment, so
    every delivered row advances event time even if its lookup fails; rows
    without event time or behind the watermark are dropped before the join.
    Helper columns (arrival time, click id and the click's user) ride along
    for the merge.
    """
    co = drop_late_events(checkouts, "checkout_timestamp", ["checkout_id", "ingested_at"], delay)
    cl = drop_late_events(clicks, "click_timestamp", ["click_id", "ingested_at"], delay)
    joined = stream_match_clicks(enrich(co, users, products), cl, lookback)
    return project_attribution(joined, extra=tuple(HELPERS))


def first_click_of_checkout(row: Column) -> Column:
    """Fold of all rows of a checkout: the first arrival's values with the earliest click seen so far."""
    values = [c for c in STORED.fieldNames() if c not in _CLICK]
    arrival = F.min(F.when(row.isNotNull(), F.struct(row["ingested_at"].alias("ingested_at"), *(row[c].alias(c) for c in values if c != "ingested_at"))))
    click = F.min(F.when(row["click_timestamp"].isNotNull(), F.struct(*(row[c].alias(c) for c in _CLICK))))
    return F.struct(*((click if c in _CLICK else arrival)[c].alias(c) for c in STORED.fieldNames()))


def first_pair_of_user(row: Column) -> Column:
    """Fold of all rows of a clicking user (null for checkouts without a click): the first pair.

    Pairs are ordered by (click_timestamp, checkout_timestamp, checkout_id, click_id), nulls first,
    and by arrival on full ties.
    """
    order = ["click_timestamp", "checkout_timestamp", "checkout_id", "click_id", "ingested_at"]
    rest = [c for c in STORED.fieldNames() if c not in order]
    first = F.min(F.when(row.isNotNull(), F.struct(*(row[c].alias(c) for c in order + rest))))
    return F.struct(*(first[c].alias(c) for c in STORED.fieldNames()))


# The key of the result table and the fold of its rows, by scope.
SCOPES = {"checkout": ("checkout_id", first_click_of_checkout), "user": ("click_user_id", first_pair_of_user)}


def live_table(spark: SparkSession, table_root: str, scope: str = "checkout") -> VersionedTable:
    """The table that the continuous job of this scope writes, helper columns included."""
    if scope not in SCOPES:
        raise ValueError("scope must be 'checkout' or 'user'")
    return VersionedTable(spark, table_root, SCOPES[scope][1])


class AttributionMerge:
    """The foreachBatch function: adds one micro-batch to the result table.

    A batch writes one row for each checkout (or clicking user) it has news of and reads nothing that
    is stored: the table folds rows of one key when it is read.
    """

    def __init__(self, table_root: str, scope: str):
        live_table(None, table_root, scope)
        self.table_root, self.scope = table_root, scope

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        key, fold = SCOPES[self.scope]
        rows = batch.groupBy(F.col(key).alias("_key")).agg(fold(F.struct(*STORED.fieldNames())).alias("row")).select("row.*")
        live_table(batch.sparkSession, self.table_root, self.scope).merge(
            rows.select(key, *(c for c in rows.columns if c != key)))


def start_attribution_stream(checkouts: DataFrame, clicks: DataFrame, users: DataFrame, products: DataFrame,
                             table_root: str, checkpoint: str, scope: str = "checkout",
                             lookback: str = LOOKBACK, delay: str = WATERMARK_DELAY,
                             every: str = CHECKPOINT_EVERY, available_now: bool = False,
                             query_name: str = "checkout_attribution") -> StreamingQuery:
    """Start the named continuous job; returns the query (``.status``, ``.lastProgress``).

    Offsets, join state and the batch log live under ``checkpoint``; a
    restarted query resumes from there, and the merge makes a re-run batch
    harmless.  ``every`` is the trigger (and so checkpoint) interval;
    ``available_now`` processes what has arrived and stops, for backfills.
    """
    pairs = attribution_pairs(checkouts, clicks, users, products, lookback, delay)
    writer = (pairs.writeStream.queryName(query_name).option("checkpointLocation", checkpoint)
              .foreachBatch(AttributionMerge(table_root, scope)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def attribution_table_rows(table_root: str, spark: SparkSession, scope: str = "checkout") -> DataFrame:
    """The published fourteen columns of the job's result table (helpers hidden), one row for each checkout."""
    rows = live_table(spark, table_root, scope).read()
    if scope == "user":
        # Copies of a checkout may have been matched and unmatched; the credited row stands.
        rows = rows.groupBy("checkout_id").agg(F.min(F.struct(F.isnull("click_timestamp"), F.struct(*_RESULT).alias("row"))).alias("one")).select("one.row.*")
    return published(rows)


def correct_live_table(table_root: str, checkouts: DataFrame, clicks: DataFrame, users: DataFrame, products: DataFrame) -> int | None:
    """Upsert the attribution of ``checkouts`` by all ``clicks`` into the live table, where it differs from what is there.

    Run it every night over the checkouts that late events can have changed, or over all.  Returns the table's
    version; a run that finds nothing to correct makes no new one.
    """
    full = project_attribution(credit_first_click(enriched_checkouts(checkouts, users, products), clicks), extra=("ingested_at", "click_id"))
    full = full.withColumn("click_user_id", F.when(F.col("click_timestamp").isNotNull(), F.col("user_id")))
    table = live_table(checkouts.sparkSession, table_root)
    return table.upsert(changed_attributions(table.read(STORED), full).drop("change"))


def dropped_late_rows(query: StreamingQuery) -> int:
    """Rows dropped as late over the query's recent micro-batches (a metric beside the output)."""
    return sum(op.get("numRowsDroppedByWatermark", 0)
               for progress in query.recentProgress for op in progress.get("stateOperators", []))
