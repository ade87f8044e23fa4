"""Enrichment with the product values in force when each micro-batch is processed.

A Parquet table joined as the static side of a stream keeps the files it
listed when the query started, so catalogue changes would stay invisible
until a restart.  Here each micro-batch re-reads the dimensions through the
given loaders and looks every checkout up at its processing instant
(``ingested_at``), so a change reaches exactly the checkouts processed after
it, without restarting the query.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchpoint.plans.dimensions import live_product_enrichment


class LiveEnrichment:
    """foreachBatch function: enrich one micro-batch with freshly read dimensions and write it.

    A batch has a partition of its own, so a batch that runs again replaces what it wrote before.
    """

    def __init__(self, load_users: Callable[[], DataFrame], load_products: Callable[[], DataFrame],
                 load_updates: Callable[[], DataFrame], sink_path: str):
        self.load_users, self.load_products, self.load_updates = load_users, load_products, load_updates
        self.sink_path = sink_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        enriched = live_product_enrichment(batch, self.load_users(), self.load_products(), self.load_updates())
        enriched.write.mode("overwrite").parquet(f"{self.sink_path}/batch={batch_id}")


def start_live_enrichment(checkouts: DataFrame, load_users, load_products, load_updates, sink_path: str,
                          checkpoint: str, available_now: bool = False, every: str = "10 seconds",
                          query_name: str = "live_product_enrichment") -> StreamingQuery:
    writer = (checkouts.writeStream.queryName(query_name).option("checkpointLocation", checkpoint)
              .foreachBatch(LiveEnrichment(load_users, load_products, load_updates, sink_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()
