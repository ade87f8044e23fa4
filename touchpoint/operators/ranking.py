"""Ranking candidate pairs when the pairs themselves are at hand.

The attribution jobs never build pairs to rank them (see ``interval.py``);
this is the direct form for callers that already hold candidate pairs, such
as the output of ``checkout_click_pairs``.  Ranks follow the rank order
(click_timestamp, checkout_timestamp, checkout_id, click_id), ascending,
nulls first.  Keeping rank 1 lets Spark cut each group to its top row
before the shuffle (a partial window group limit), but a group still has
to be sorted whole in one task, so a group's size bounds the cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANK_ORDER = ["click_timestamp", "checkout_timestamp", "checkout_id", "click_id"]


def rank_pairs(pairs: DataFrame, scope: str) -> DataFrame:
    """Add ``rn``: the pair's position within its checkout (scope 'checkout') or clicking user ('user').

    In the user scope, pairs without a click share one group (null click user).
    """
    key = {"checkout": "checkout_id", "user": "click_user_id"}[scope]
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in RANK_ORDER])
    return pairs.withColumn("rn", F.row_number().over(w))


def first_pairs(pairs: DataFrame, scope: str) -> DataFrame:
    """The first pair of each group."""
    return rank_pairs(pairs, scope).filter(F.col("rn") == 1).drop("rn")
