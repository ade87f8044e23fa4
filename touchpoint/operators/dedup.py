"""Collapse repeated deliveries of an event to its first arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_arrival(df: DataFrame, key: str, order: str = "ingested_at") -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` value, columns unchanged.

    Written as ``min(struct(order, ...))`` per key so that the aggregation is
    partial: copies collapse map-side before the shuffle, which keeps a key
    with very many copies from piling up in one task.  Rows equal in key and
    order are copies, so the choice is deterministic; remaining ties are
    broken by the other columns.
    """
    rest = [c for c in df.columns if c not in (key, order)]
    packed = F.struct(F.col(order), *[F.col(c) for c in rest]).alias("_first")
    return (df.groupBy(key).agg(F.min(packed).alias("_first"))
            .select(F.col(key), *[F.col(f"_first.{c}").alias(c) for c in [order] + rest])
            .select(*df.columns))
