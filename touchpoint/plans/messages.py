"""Jobs over the raw topic records: decode, audit, attribute, publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchpoint.plans.attribution import ATTRIBUTION_INPUTS, CLICK_FIELDS, credit_first_click, enriched_checkouts, project_attribution
from touchpoint.sources.messages import (CHECKOUT_TOPIC, CLICK_TOPIC, decode_records, encode_events,
                                         rejection_flags)
from touchpoint.session import stored
from touchpoint.sources.tables import Tables


def click_message_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed click rows from the clicks topic; unreadable records are left out."""
    return decode_records(Tables(spark, tables_dir).raw_messages, CLICK_TOPIC)[0]


def checkout_message_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed checkout rows from the checkouts topic; unreadable records are left out."""
    return decode_records(Tables(spark, tables_dir).raw_messages, CHECKOUT_TOPIC)[0]


def message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of either topic that fail to decode, with the reason."""
    raw = Tables(spark, tables_dir).raw_messages
    return decode_records(raw, CLICK_TOPIC)[1].unionByName(decode_records(raw, CHECKOUT_TOPIC)[1])


def topic_decode_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: records, offset range, rejected records and repeated payloads.

    A repeat is a non-null value equal to the value of a smaller offset in
    the same partition: per (partition, value) all but one record repeat.
    Both aggregations are partial, so a payload sent many times collapses
    before the shuffle.
    """
    flagged = rejection_flags(Tables(spark, tables_dir).raw_messages)
    per_value = (flagged.groupBy("topic", "topic_partition", "value")
                 .agg(F.count("*").alias("n"), F.count_if("rejected").alias("rej"),
                      F.min("topic_offset").alias("lo"), F.max("topic_offset").alias("hi")))
    repeats = F.when(F.col("value").isNotNull(), F.col("n") - 1).otherwise(0)
    return (per_value.groupBy("topic", "topic_partition")
            .agg(F.sum("n").alias("records"), F.min("lo").alias("min_offset"), F.max("hi").alias("max_offset"),
                 F.sum("rej").alias("rejected"), F.sum(repeats).alias("repeated_values"))
            .select("topic", "topic_partition", F.col("records").cast("bigint"), "min_offset", "max_offset",
                    F.col("rejected").cast("bigint"), F.col("repeated_values").cast("bigint")))


def attribution_from_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end from topic records: decode, enrich, credit the earliest click, build the result.

    Among decoded records of one checkout_id the smallest
    (topic_partition, topic_offset) wins, so a re-sent payload cannot change
    the row.
    """
    t = Tables(spark, tables_dir)
    raw = t.raw_messages
    # What attribution needs of the decoded topics is stored first (as a typed
    # table would be), so its plan starts from plain scans of typed rows.
    position = ("topic_partition", "topic_offset")
    clicks = stored(decode_records(raw, CLICK_TOPIC)[0].select("user_id", "click_timestamp", *CLICK_FIELDS), "clicks")
    inputs = [c for c in ATTRIBUTION_INPUTS if c != "ingested_at"]
    checkouts = (stored(decode_records(raw, CHECKOUT_TOPIC)[0].select(*inputs, *position), "checkouts")
                 .withColumn("_pos", F.struct("topic_partition", "topic_offset")))
    enriched = enriched_checkouts(checkouts, t.users, t.products, order="_pos").drop("_pos")
    return project_attribution(credit_first_click(enriched, clicks))


def event_message_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The click and checkout tables as one unkeyed JSON message per row, by topic."""
    t = Tables(spark, tables_dir)
    return (encode_events(t.ad_clicks, CLICK_TOPIC, "click_id")
            .unionByName(encode_events(t.checkouts, CHECKOUT_TOPIC, "checkout_id")))
