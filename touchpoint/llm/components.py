"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchpoint.session import stored


def _to_least(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours, and the node itself, to the least of them all.

    `edges` (a, b). A node's neighbours never meet in one place: only their minimum is gathered.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return edges.join(least, "a")


def components(edges: DataFrame) -> DataFrame:
    """(node, label) of every node of `edges` (a, b) but the least of each component, which is the label.

    Alternates two contractions until the edges no longer change: all neighbours larger than a
    node move to the node's least neighbour, then all smaller ones do. The number of rounds grows
    with the logarithm of the longest path. `edges` is read several times: pass a written table.
    """
    mark = None
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smaller = _to_least(larger)
        links = stored(
            smaller.select("a", F.col("least").alias("b"))
            .unionByName(smaller.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
            .distinct(),
            "links",
        )
        before, mark = mark, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("label"))
