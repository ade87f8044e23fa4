"""Report counts kept by the minute, so that a refresh need not count the trailing hour's rows again.

A pane holds the counts of one minute by source, category, gender and failure reason.  When result rows
change, the panes of their minutes are counted anew.  A refresh adds up whole panes and reads only the rows
of the minute in which the trailing hour begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchpoint.plans.reports import SPAN, TOP_K, instant, snapshot_of_counts, snapshot_rows
from touchpoint.sinks.keyed_table import VersionedTable

_LABELS = ["source", "category", "gender", "failure"]
PANES = "minute timestamp, counts array<struct<source:string,category:string,gender:string,failure:string,n:bigint>>"


def _minute(time: str):
    return F.date_trunc("minute", time)


def minute_panes(results: DataFrame) -> DataFrame:
    """The pane of every minute in which ``results`` has rows (PANES)."""
    counts = (results.filter(F.col("checkout_timestamp").isNotNull())
              .withColumn("minute", _minute("checkout_timestamp")).transform(snapshot_rows, "minute")
              .groupBy("minute", *_LABELS).agg(F.sum("n").alias("n")))
    return counts.groupBy("minute").agg(F.collect_list(F.struct(*_LABELS, "n")).alias("counts"))


def update_panes(panes: VersionedTable, results: DataFrame, changed: DataFrame) -> None:
    """Count the minutes of ``changed`` (checkout_timestamp) anew from ``results``.

    Give the old and the new times of rows that moved; a minute without rows left loses its pane.
    """
    minutes = changed.select(_minute("checkout_timestamp").alias("minute")).filter(F.col("minute").isNotNull()).distinct()
    touched = results.join(minutes, _minute("checkout_timestamp") == F.col("minute"), "left_semi")
    fresh = minutes.join(minute_panes(touched), "minute", "left")
    panes.upsert(fresh.filter(F.col("counts").isNotNull()))
    if panes.exists():
        panes.delete(fresh.filter(F.col("counts").isNull()).select("minute"))


def snapshot_from_panes(panes: DataFrame, results: DataFrame, as_of=None, k: int = TOP_K, span: str = SPAN) -> DataFrame:
    """The dashboard's four count panels (report, label, count), as counted from the rows themselves."""
    start = instant(as_of) - F.expr(f"INTERVAL {span}")
    whole = F.date_trunc("minute", start + F.expr("INTERVAL 59999999 MICROSECONDS"))
    edge = results.filter((F.col("checkout_timestamp") >= start) & (F.col("checkout_timestamp") < whole))
    counts = panes.filter(F.col("minute") >= whole).select(F.inline("counts"))
    return snapshot_of_counts(counts.unionByName(snapshot_rows(edge)), k)
