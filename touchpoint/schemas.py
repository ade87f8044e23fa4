"""Declared schemas of every relation the jobs read or write.

Nothing is inferred: each source is read with one of these, so a drifting
producer fails loudly instead of changing column types.
"""

from pyspark.sql.types import (DateType, DecimalType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

MONEY = DecimalType(6, 2)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# A click event as decoded from the clicks topic.
CLICK_EVENT = _struct(
    ("click_id", StringType()), ("user_id", StringType()), ("source", StringType()),
    ("user_agent", StringType()), ("ip_address", StringType()),
    ("click_timestamp", TimestampType()),
)

# A checkout event as decoded from the checkouts topic.
CHECKOUT_EVENT = _struct(
    ("checkout_id", StringType()), ("user_id", StringType()), ("product_id", StringType()),
    ("quantity", IntegerType()), ("shipping_cost", MONEY), ("discount", MONEY),
    ("payment_method", StringType()), ("payment_status", StringType()),
    ("payment_description", StringType()), ("shipping_address", StringType()),
    ("checkout_timestamp", TimestampType()),
)

# Landed event tables carry the broker arrival time as well.
AD_CLICKS = StructType(CLICK_EVENT.fields + [StructField("ingested_at", TimestampType(), True)])
CHECKOUTS = StructType(CHECKOUT_EVENT.fields + [StructField("ingested_at", TimestampType(), True)])

USERS = _struct(
    ("user_id", StringType()), ("name", StringType()), ("email", StringType()),
    ("gender", StringType()), ("birth_day", DateType()), ("location", StringType()),
    ("phone", StringType()), ("registration_date", DateType()),
)

PRODUCTS = _struct(
    ("product_id", StringType()), ("product_name", StringType()), ("category", StringType()),
    ("brand", StringType()), ("price", MONEY), ("commission_rate", MONEY),
)

PRODUCT_UPDATES = _struct(
    ("product_id", StringType()), ("updated_at", TimestampType()), ("price", MONEY),
    ("commission_rate", MONEY), ("category", StringType()),
)

RAW_MESSAGES = _struct(
    ("topic", StringType()), ("topic_partition", IntegerType()), ("topic_offset", LongType()),
    ("message_key", StringType()), ("value", StringType()), ("broker_timestamp", TimestampType()),
)

DIMENSION_CSV = _struct(
    ("file_name", StringType()), ("line_number", IntegerType()), ("line", StringType()),
)

# The fourteen published columns of the keyed result table, amounts as decimals.
ATTRIBUTION = _struct(
    ("checkout_id", StringType()), ("user_id", StringType()), ("product_id", StringType()),
    ("quantity", IntegerType()), ("total_amount", MONEY), ("payment_method", StringType()),
    ("payment_status", StringType()), ("payment_description", StringType()),
    ("gender", StringType()), ("category", StringType()), ("profit", MONEY),
    ("source", StringType()), ("checkout_timestamp", TimestampType()),
    ("click_timestamp", TimestampType()),
)

# The same table as stored and served: amounts as doubles.
ATTRIBUTION_STORE = StructType([
    StructField(f.name, DoubleType() if f.name in ("total_amount", "profit") else f.dataType, True)
    for f in ATTRIBUTION.fields
])

ATTRIBUTION_COLUMNS = [f.name for f in ATTRIBUTION.fields]

TABLE_SCHEMAS = {
    "ad_clicks": AD_CLICKS,
    "checkouts": CHECKOUTS,
    "users": USERS,
    "products": PRODUCTS,
    "product_updates": PRODUCT_UPDATES,
    "raw_messages": RAW_MESSAGES,
    "dimension_csv": DIMENSION_CSV,
    "attribution_store": ATTRIBUTION_STORE,
}

# Column limits of the keyed database tables, in characters.
USERS_GENDER_MAX = 2
USERS_STRING_MAX = 255
PRODUCTS_STRING_MAX = 355
RESULT_STRING_MAX = 255
