"""Jobs that run a real stream over a landed table and return what it wrote.

Their output lands under the session's checkpoint folder
(``spark.checkpoint.dir``), in a fresh sub-folder per run.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from touchpoint.plans.reports import published
from touchpoint.schemas import CHECKOUTS
from touchpoint.session import checkpoint_root
from touchpoint.sources.tables import load_table, table_path
from touchpoint.streaming.lookup import start_to_files, with_processing_time
from touchpoint.streaming.refresh import start_report_refresh
from touchpoint.streaming.sources import file_event_stream

REFRESH_START = "2024-03-30 12:00:00"
REFRESHES = 3


def _run_dir(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"


def processing_time_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the checkouts table and stamp each row with its processing instant."""
    run = _run_dir(spark, "processing_time_lookup")
    # A pattern, because a stream takes a table stored as one file only so.
    stream = file_event_stream(spark, f"{table_path(tables_dir, 'checkouts')}*", CHECKOUTS)
    q = start_to_files(with_processing_time(stream), f"{run}/out", f"{run}/checkpoint",
                       "processing_time_lookup", available_now=True)
    q.awaitTermination()
    return spark.read.parquet(f"{run}/out")


def report_refresh_stream(spark: SparkSession, tables_dir: str, refreshes: int = REFRESHES,
                          start: str = REFRESH_START) -> DataFrame:
    """Refresh the trailing-hour reports on a five-second clock, re-reading the result table each time.

    Runs ``refreshes`` ticks of a repeatable clock starting at ``start`` and
    returns every refresh's report rows (as_of, report, label, count, percent).
    """
    run = _run_dir(spark, "report_refresh")
    start_ms = int(dt.datetime.fromisoformat(start).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)

    def load_results():
        return published(load_table(spark, tables_dir, "attribution_store"))

    for _ in range(refreshes):
        q = start_report_refresh(spark, load_results, f"{run}/reports", f"{run}/checkpoint",
                                 start_ms=start_ms, available_now=True)
        q.awaitTermination()
    return spark.read.parquet(f"{run}/reports/counts").select(
        "as_of", "refresh_id", "report", "label", "count", "percent")
