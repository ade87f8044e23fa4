"""Product values over time: the catalogue row plus its later changes.

A change row sets its non-null fields from ``updated_at`` on.  Changes are
few next to checkouts (thousands), so they are folded into validity
intervals per product, [from, to), each carrying the values in force; a
checkout then finds its interval by an equi-join on product_id plus a range
condition.  The interval table is broadcast when its size is checked;
beyond that the join shuffles on product_id and adaptive skew handling
splits a product that dominates the checkouts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


FIELDS = ["price", "commission_rate", "category"]


def _changes_per_instant(updates: DataFrame) -> DataFrame:
    """One row per (product, instant): repeats change nothing; disagreeing fields take one of the values."""
    return (updates.groupBy("product_id", "updated_at")
            .agg(*[F.max(f).alias(f) for f in FIELDS]))


def value_intervals(products: DataFrame, updates: DataFrame) -> DataFrame:
    """(product_id, valid_from, valid_to, price, commission_rate, category) for every change instant.

    ``valid_to`` is the next change instant of the product, or null.  Values
    are the latest non-null change of each field at or before ``valid_from``,
    falling back to the catalogue row.
    """
    known = products.select("product_id", *[F.col(f).alias(f"_base_{f}") for f in FIELDS])
    changes = _changes_per_instant(updates.join(known.select("product_id"), "product_id", "left_semi"))
    w = Window.partitionBy("product_id").orderBy("updated_at")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = changes.select(
        "product_id", F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(w).alias("valid_to"),
        *[F.last(f, ignorenulls=True).over(upto).alias(f"_chg_{f}") for f in FIELDS])
    return (carried.join(known, "product_id")
            .select("product_id", "valid_from", "valid_to",
                    *[F.coalesce(f"_chg_{f}", f"_base_{f}").alias(f) for f in FIELDS]))


def products_as_of(products: DataFrame, updates: DataFrame, as_of) -> DataFrame:
    """The catalogue as it stood at ``as_of``: changes up to then applied; name and brand kept."""
    instant = F.to_timestamp(F.lit(str(as_of)))
    upto = updates.filter(F.col("updated_at") <= instant)
    latest = (_changes_per_instant(upto).groupBy("product_id")
              .agg(*[F.max_by(f, F.when(F.col(f).isNotNull(), F.col("updated_at"))).alias(f"_chg_{f}")
                     for f in FIELDS]))
    return (products.join(latest, "product_id", "left")
            .select("product_id", "product_name",
                    F.coalesce("_chg_category", "category").alias("category"), "brand",
                    F.coalesce("_chg_price", "price").alias("price"),
                    F.coalesce("_chg_commission_rate", "commission_rate").alias("commission_rate")))


def with_product_values_at(rows: DataFrame, products: DataFrame, updates: DataFrame, at: str) -> DataFrame:
    """Add price, commission_rate and category in force at each row's ``at`` instant.

    Rows must carry ``product_id``; rows of unknown products are dropped.
    """
    intervals = value_intervals(products, updates)
    base = products.select("product_id", *[F.col(f).alias(f"_base_{f}") for f in FIELDS])
    r = rows.join(base, "product_id")
    i = intervals.select(F.col("product_id").alias("_ip"), "valid_from", "valid_to",
                         *[F.col(f).alias(f"_iv_{f}") for f in FIELDS])
    cond = ((r["product_id"] == i["_ip"]) & (i["valid_from"] <= r[at])
            & (i["valid_to"].isNull() | (r[at] < i["valid_to"])))
    joined = r.join(i, cond, "left")
    return joined.select(*rows.columns,
                         *[F.when(F.col("_ip").isNotNull(), F.col(f"_iv_{f}")).otherwise(F.col(f"_base_{f}")).alias(f)
                           for f in FIELDS])
