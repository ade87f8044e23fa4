"""The result table kept right however late events arrive, with a log of its changes for other systems.

Every batch is stored as it came.  Only checkouts that it can have changed are attributed again: those
it brings, and those of its clicks' users within the hour after.  They are attributed once without and
once with the batch's events, and the difference goes to the log and into the keyed table.  Both sides
depend on stored events alone, so a batch that runs again after a stop writes the same changes in place
of its own.

``<root>/events/<stream>/batch=<id>`` holds the events, ``log/batch=<id>`` the changes, ``table`` the result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from touchpoint.plans.attribution import attribute_checkouts
from touchpoint.plans.stream_replay import changed_attributions, touched_by_late_events
from touchpoint.schemas import ATTRIBUTION
from touchpoint.sinks.keyed_table import VersionedTable
from touchpoint.streaming.late_events import STREAMS, both_streams

_LOGGED = StructType(ATTRIBUTION.fields).add("change", "string").add("batch", "long")


class ChangeWriter:
    """foreachBatch function: logs what a batch inserts or replaces and upserts it."""

    def __init__(self, root: str, load_users: Callable[[], DataFrame], load_products: Callable[[], DataFrame]):
        self.root, self.load_users, self.load_products = root.rstrip("/"), load_users, load_products

    def _delivered(self, spark: SparkSession, stream: str, batch_id: int) -> DataFrame:
        """All events of a stream up to this batch; ``late`` marks those it brought."""
        schema = StructType(list(STREAMS[stream][0].fields)).add("batch", "long")
        events = spark.read.schema(schema).parquet(f"{self.root}/events/{stream}").filter(F.col("batch") <= batch_id)
        return events.select(*STREAMS[stream][0].fieldNames(), (F.col("batch") == batch_id).alias("late"), F.lit(False).alias("null_time"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            for stream in STREAMS:
                (batch.where(F.col(stream).isNotNull()).select(f"{stream}.*")
                 .write.mode("overwrite").parquet(f"{self.root}/events/{stream}/batch={batch_id}"))
        finally:
            batch.unpersist()
        clicks, checkouts = touched_by_late_events(*(self._delivered(spark, s, batch_id) for s in ("clicks", "checkouts")))
        users, products = self.load_users(), self.load_products()
        before = attribute_checkouts(checkouts.filter("NOT late"), clicks.filter("NOT late"), users, products)
        changes = changed_attributions(before, attribute_checkouts(checkouts, clicks, users, products))
        kind = F.when(F.col("change") == "missing", "insert").otherwise("replace")
        changes.withColumn("change", kind).write.mode("overwrite").parquet(f"{self.root}/log/batch={batch_id}")
        logged = change_log(spark, self.root).filter(F.col("batch") == batch_id)
        VersionedTable(spark, f"{self.root}/table").upsert(logged.select(*ATTRIBUTION.fieldNames()))


def start_change_log(clicks: DataFrame, checkouts: DataFrame, load_users: Callable[[], DataFrame],
                     load_products: Callable[[], DataFrame], root: str, checkpoint: str, every: str = "1 hour",
                     available_now: bool = False, query_name: str = "attribution_changes") -> StreamingQuery:
    """Start the job on both event streams; a restarted query goes on after the last batch that it finished."""
    writer = (both_streams(clicks, checkouts).writeStream.queryName(query_name).option("checkpointLocation", checkpoint)
              .foreachBatch(ChangeWriter(root, load_users, load_products)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def change_log(spark: SparkSession, root: str) -> DataFrame:
    """All changes so far: the new row, ``change`` (insert or replace) and the ``batch`` that made it."""
    return spark.read.schema(_LOGGED).parquet(f"{root.rstrip('/')}/log")
