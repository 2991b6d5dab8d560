"""Fixed schemas of the shop's tables.

Every column is nullable: the tables arrive as the loaders receive them.  Timestamps are
instants; reports take their UTC calendar dates.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)

ORDERS = StructType(
    [
        StructField("id", LongType()),
        StructField("customer_id", LongType()),
        StructField("purchase_ts", TimestampType()),
        StructField("product_id", StringType()),
        StructField("product_name", StringType()),
        StructField("currency", StringType()),
        StructField("usd_price", MONEY),
        StructField("purchase_platform", StringType()),
    ]
)

ACCOUNTS = StructType(
    [
        StructField("id", LongType()),
        StructField("marketing_channel", StringType()),
        StructField("account_creation_method", StringType()),
        StructField("country_code", StringType()),
        StructField("loyalty_program", IntegerType()),
        StructField("created_on", DateType()),
    ]
)

GEO_LOOKUP = StructType([StructField("country", StringType()), StructField("region", StringType())])

ORDER_STATUS = StructType(
    [
        StructField("order_id", LongType()),
        StructField("purchase_ts", TimestampType()),
        StructField("ship_ts", TimestampType()),
        StructField("delivery_ts", TimestampType()),
        StructField("refund_ts", TimestampType()),
    ]
)

STATUS_UPDATES = StructType(
    [
        StructField("event_id", LongType()),
        StructField("order_id", LongType()),
        StructField("milestone", StringType()),
        StructField("event_ts", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("source", StringType()),
    ]
)

# Raw export lines: every field text, exactly as received.
EXPORT_LINES = StructType(
    [StructField("line_no", LongType()), StructField("source_file", StringType())]
    + [StructField(f.name, StringType()) for f in ORDERS.fields]
)

# Table name -> schema, for the four tables every report reads.
STORE_TABLES = {
    "shop_orders": ORDERS,
    "accounts": ACCOUNTS,
    "geo_lookup": GEO_LOOKUP,
    "order_status": ORDER_STATUS,
}
