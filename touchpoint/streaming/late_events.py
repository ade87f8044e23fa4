"""Late events set aside beside the accepted ones, so that a correction can use them later.

One query takes both topics.  Before a batch the watermark is the smaller of both streams' largest
event time in earlier batches, minus the delay; there is none until both have delivered.  Events
behind it are late.  The maxima are logged with every batch, so a restarted query goes on with the
same watermark, and a batch that runs again writes the same rows in place of its own.

``<root>/<stream>/batch=<id>/fate=accepted`` holds what the attribution reads, ``fate=late`` the rest,
each with all columns and the batch's watermark; together they are the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchpoint.schemas import AD_CLICKS, CHECKOUTS
from touchpoint.streaming.sources import WATERMARK_DELAY, file_event_stream

# Stream: schema, id and event time.
STREAMS = {"clicks": (AD_CLICKS, "click_id", "click_timestamp"),
           "checkouts": (CHECKOUTS, "checkout_id", "checkout_timestamp")}
_MAXIMA = "clicks timestamp, checkouts timestamp, watermark timestamp"


def both_streams(clicks: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Both streams as one: each row fills the column named after its stream."""
    tagged = (df.select(F.struct(*STREAMS[name][0].fieldNames()).alias(name)) for name, df in (("clicks", clicks), ("checkouts", checkouts)))
    one, other = tagged
    return one.unionByName(other, allowMissingColumns=True)


class LateSplit:
    """foreachBatch function: writes a batch's accepted and late events and logs how far event time has come."""

    def __init__(self, root: str, delay: str = WATERMARK_DELAY):
        self.root, self.delay = root.rstrip("/"), delay

    def _log(self, batch_id: int) -> str:
        return f"{self.root}/watermarks/batch={batch_id}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = spark.read.schema(_MAXIMA).parquet(self._log(batch_id - 1)) if batch_id else spark.createDataFrame([(None, None, None)], _MAXIMA)
        # least() skips nulls, but there is no watermark while a stream has not delivered
        shared = F.when(F.col("clicks").isNotNull() & F.col("checkouts").isNotNull(), F.least("clicks", "checkouts"))
        before = before.withColumn("watermark", shared - F.expr(f"INTERVAL {self.delay}"))
        watermark = before.first().watermark
        batch = batch.persist()
        try:
            for name, (schema, _, time) in STREAMS.items():
                rows = batch.where(F.col(name).isNotNull()).select(f"{name}.*", F.lit(watermark).cast("timestamp").alias("watermark"))
                fate = F.when(F.col(time) < F.col("watermark"), "late").otherwise("accepted")
                (rows.withColumn("fate", fate).hint("rebalance", "fate")
                 .write.mode("overwrite").partitionBy("fate").parquet(f"{self.root}/{name}/batch={batch_id}"))
            now = batch.agg(*(F.max(F.col(name)[time]).alias(f"new_{name}") for name, (_, _, time) in STREAMS.items()))
            reached = (F.greatest(name, f"new_{name}").alias(name) for name in STREAMS)
            before.crossJoin(now).select(*reached, "watermark").write.mode("overwrite").parquet(self._log(batch_id))
        finally:
            batch.unpersist()


def start_late_split(clicks: DataFrame, checkouts: DataFrame, root: str, checkpoint: str, delay: str = WATERMARK_DELAY,
                     every: str = "10 seconds", available_now: bool = False, query_name: str = "late_split") -> StreamingQuery:
    """Start splitting both event streams; the attribution job then reads ``accepted_events``."""
    writer = (both_streams(clicks, checkouts).writeStream.queryName(query_name).option("checkpointLocation", checkpoint)
              .foreachBatch(LateSplit(root, delay)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def accepted_events(spark: SparkSession, root: str, stream: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The accepted events of one stream, as a stream."""
    return file_event_stream(spark, f"{root}/{stream}/*/fate=accepted", STREAMS[stream][0], max_files_per_trigger=max_files_per_trigger)


def late_events(spark: SparkSession, root: str) -> DataFrame:
    """All late events so far, with the watermark they fell behind."""
    found = None
    for name, (schema, event_id, time) in STREAMS.items():
        stored = spark.read.schema(f"{_ddl(schema)}, watermark timestamp, fate string").option("basePath", f"{root}/{name}").parquet(f"{root}/{name}")
        late = stored.where("fate = 'late'").select(F.lit(name).alias("stream"), F.col(event_id).alias("event_id"), "user_id",
                                                    F.col(time).alias("event_time"), "ingested_at", "watermark")
        found = late if found is None else found.unionByName(late)
    return found


def _ddl(schema) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
