"""Dimension tables read from a relational database over JDBC.

A JDBC DataFrame is re-read every time it is evaluated, so a streaming job
joining it as a static side sees catalogue changes in its next micro-batch.
Reads are split across tasks by ``predicates`` (one query per predicate)
or by a numeric partition column with bounds.  Needs the database's JDBC
driver on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchpoint.functions.money import to_money


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    predicates: list[str] | None = None) -> DataFrame:
    props = dict(properties or {})
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def users_table(spark: SparkSession, url: str, properties: dict | None = None, table: str = "shop.users",
                predicates: list[str] | None = None) -> DataFrame:
    """The users dimension: user_id, name, email, gender, birth_day, location, phone, registration_date."""
    df = read_jdbc_table(spark, url, table, properties, predicates)
    return df.select("user_id", "name", "email", "gender", F.col("birth_day").cast("date"), "location",
                     "phone", F.col("registration_date").cast("date"))


def products_table(spark: SparkSession, url: str, properties: dict | None = None, table: str = "shop.products",
                   predicates: list[str] | None = None) -> DataFrame:
    """The products dimension, price and commission narrowed to decimal(6,2) (null when they do not fit)."""
    df = read_jdbc_table(spark, url, table, properties, predicates)
    return df.select("product_id", "product_name", "category", "brand",
                     to_money(F.col("price")).alias("price"), to_money(F.col("commission_rate")).alias("commission_rate"))
