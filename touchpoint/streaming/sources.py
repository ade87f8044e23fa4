"""Streaming sources for the two event topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchpoint.sources.messages import decode_records

WATERMARK_DELAY = "15 seconds"


def file_event_stream(spark: SparkSession, path: str, schema, fmt: str = "parquet",
                      max_files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """Events landed as files under ``path``, read with a declared schema as they arrive."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def kafka_records(spark: SparkSession, options: dict, topic: str) -> DataFrame:
    """Raw records of ``topic`` from the earliest offset, shaped like the landed record table.

    Needs the Kafka connector on the classpath; offsets are tracked in the
    query's checkpoint, so no consumer group is shared between jobs.
    """
    raw = (spark.readStream.format("kafka").options(**options)
           .option("subscribe", topic).option("startingOffsets", "earliest").load())
    return raw.select("topic", F.col("partition").alias("topic_partition"),
                      F.col("offset").alias("topic_offset"), F.col("key").cast("string").alias("message_key"),
                      F.col("value").cast("string").alias("value"), F.col("timestamp").alias("broker_timestamp"))


def kafka_event_stream(spark: SparkSession, options: dict, topic: str) -> tuple[DataFrame, DataFrame]:
    """Decoded events and quarantined records of one topic, both as streams."""
    return decode_records(kafka_records(spark, options, topic), topic)


def with_event_watermark(stream: DataFrame, column: str, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Declare event time and the disorder tolerated before rows count as late."""
    return stream.withWatermark(column, delay)


def drop_late_events(stream: DataFrame, column: str, identity: list[str],
                     delay: str = WATERMARK_DELAY) -> DataFrame:
    """Ignore events without event time or later than the watermark, as the job promises.

    A stream-stream outer join alone does not do this: it still joins a late
    row against buffered rows (and emits a late left row null-padded).  A
    watermarked ``dropDuplicates`` on the event's identity plus its event
    time is Spark's own late-row filter: it drops rows at or below the
    watermark of the batch they arrive in, keeps state only while copies can
    still arrive, and otherwise collapses exact copies only.
    """
    return (with_event_watermark(stream.filter(F.col(column).isNotNull()), column, delay)
            .dropDuplicates([*identity, column]))
