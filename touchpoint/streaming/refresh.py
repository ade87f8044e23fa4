"""Keep the trailing-hour reports current: recompute them on a clock, not only on new events.

A rate source ticks once per trigger; each tick's timestamp is the ``as_of``
of one refresh.  The refresh re-reads the result table (so it sees the
latest snapshot), computes the five reports at that single instant and
writes them, tagged with ``as_of``, to a partition of its own in two report
tables, which a refresh that runs again replaces.  Rows age out of
the trailing hour as the clock moves even when no events arrive.  With counts
kept by the minute (``plans/panes.py``) a refresh adds up these.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchpoint.plans.panes import snapshot_from_panes
from touchpoint.plans.reports import dashboard_snapshot_of, gender_share_of, revenue_profit_series_of

REFRESH_EVERY = "5 seconds"


def clock(spark: SparkSession, start_ms: int | None = None, step: str = REFRESH_EVERY) -> DataFrame:
    """One tick per micro-batch.  With ``start_ms`` the clock is synthetic and repeatable
    (each batch advances by ``step``); otherwise it follows the wall clock."""
    if start_ms is None:
        return spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    from touchpoint.functions.timefmt import interval_micros
    return (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1)
            .option("startTimestamp", start_ms).option("advanceMillisPerBatch", interval_micros(step) // 1000)
            .load())


class ReportRefresh:
    """foreachBatch function: one refresh of every report at the tick's instant."""

    def __init__(self, load_results: Callable[[], DataFrame], sink_root: str, load_panes: Callable[[], DataFrame] | None = None):
        self.load_results, self.load_panes = load_results, load_panes
        self.sink_root = sink_root.rstrip("/")

    def __call__(self, ticks: DataFrame, batch_id: int) -> None:
        as_of = ticks.agg(F.max("timestamp")).first()[0]
        if as_of is None:
            return
        results = self.load_results()
        stamp = [F.lit(as_of).cast("timestamp").alias("as_of")]
        counts = snapshot_from_panes(self.load_panes(), results, as_of) if self.load_panes else dashboard_snapshot_of(results, as_of)
        shares = gender_share_of(results, as_of).select(
            F.lit("gender_share").alias("report"), F.col("gender").alias("label"), "count", "percent")
        (counts.withColumn("percent", F.lit(None).cast("double")).unionByName(shares)
         .select(*stamp, "report", "label", "count", "percent")
         .write.mode("overwrite").parquet(f"{self.sink_root}/counts/refresh_id={batch_id}"))
        (revenue_profit_series_of(results, as_of).select(*stamp, "revenue", "profit", "checkout_timestamp")
         .write.mode("overwrite").parquet(f"{self.sink_root}/series/refresh_id={batch_id}"))


def start_report_refresh(spark: SparkSession, load_results: Callable[[], DataFrame], sink_root: str,
                         checkpoint: str, every: str = REFRESH_EVERY, start_ms: int | None = None,
                         available_now: bool = False,
                         load_panes: Callable[[], DataFrame] | None = None) -> StreamingQuery:
    """Start the refresh loop; with ``available_now`` it runs a single refresh and stops."""
    writer = (clock(spark, start_ms, every).writeStream.queryName("report_refresh")
              .option("checkpointLocation", checkpoint).foreachBatch(ReportRefresh(load_results, sink_root, load_panes)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()
