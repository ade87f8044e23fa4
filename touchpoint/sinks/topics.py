"""Delivering encoded event messages: one unkeyed message per row, on its topic."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_to_kafka(messages: DataFrame, options: dict) -> None:
    """Write (topic, value) rows to Kafka; no key, so the broker spreads them over partitions."""
    messages.select("topic", "value").write.format("kafka").options(**options).save()


def publish_to_files(messages: DataFrame, path: str) -> None:
    """Write each topic's messages as newline-delimited JSON under ``path/topic=<name>``."""
    messages.select("topic", "value").write.mode("append").partitionBy("topic").text(path)
