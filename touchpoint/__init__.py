"""touchpoint: marketing-click attribution for an online shop, on Spark.

The library reads click and checkout events, enriches each checkout with its
user and product, credits the earliest click of the same user in a lookback
window, computes revenue and profit, keeps the results in a keyed table and
reports on them.  Batch and Structured Streaming jobs share the same
DataFrame functions.
"""

__all__ = ["schemas", "session"]
