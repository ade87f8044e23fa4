"""Processing-time stamps and first-arrival dedup on the checkout stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchpoint.streaming.sources import WATERMARK_DELAY, with_event_watermark


def with_processing_time(df: DataFrame, now: Column | None = None) -> DataFrame:
    """Add ``processing_timestamp``: the instant the row is processed (one value per micro-batch).

    This is the instant dimension rows are looked up for the row.  Pass
    ``now`` to pin it, as tests do.
    """
    return df.withColumn("processing_timestamp", now if now is not None else F.current_timestamp())


def dedup_checkouts(stream: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Each checkout_id passes once, at its first non-late arrival.

    Rows without event time are ignored.  An id is remembered until the
    watermark passes its event time by ``delay``; a copy with the same event
    time that arrives after that is late and dropped, and so an id passes
    twice only if a copy carries an event time later than that.
    """
    timed = stream.filter(F.col("checkout_timestamp").isNotNull())
    return with_event_watermark(timed, "checkout_timestamp", delay).dropDuplicatesWithinWatermark(["checkout_id"])


def start_to_files(df: DataFrame, path: str, checkpoint: str, query_name: str,
                   available_now: bool = False, every: str = "10 seconds") -> StreamingQuery:
    """Append a stream to Parquet files (exactly once through the file sink's commit log)."""
    writer = (df.writeStream.queryName(query_name).format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()
