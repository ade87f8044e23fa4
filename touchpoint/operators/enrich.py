"""Dimension lookups of a checkout: its user and its product.

Both are inner equi-joins, so a checkout whose user or product is unknown is
dropped (the validation module lists those rows instead of losing them
silently).  Only the columns the result needs are taken from each dimension;
Spark broadcasts a dimension whose size in bytes is below its threshold.
"""

from pyspark.sql import DataFrame


def enrich_users(checkouts: DataFrame, users: DataFrame) -> DataFrame:
    """Inner lookup on exact ``user_id``; adds ``gender``."""
    dim = users.select("user_id", "gender")
    return checkouts.join(dim, "user_id", "inner")


def enrich_products(checkouts: DataFrame, products: DataFrame) -> DataFrame:
    """Inner lookup on exact ``product_id``; adds ``category``, ``price``, ``commission_rate``."""
    dim = products.select("product_id", "category", "price", "commission_rate")
    return checkouts.join(dim, "product_id", "inner")


def enrich(checkouts: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Users first, then products, as the attribution job does."""
    return enrich_products(enrich_users(checkouts, users), products)
