"""Declared schemas of the shop entities, raw envelopes and parsed payloads."""

from pyspark.sql import types as T

USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("street_address", T.StringType()),
    T.StructField("phone_number", T.StringType()),
    T.StructField("birth_number", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("administrative_unit", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("jobs", T.ArrayType(T.StringType())),
])

VIP_USERS = T.StructType([T.StructField("id", T.LongType())])

PRODUCTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("pages", T.ArrayType(T.StringType())),
])

ORDERS = T.StructType([
    T.StructField("orderId", T.LongType()),
    T.StructField("userId", T.LongType()),
    T.StructField("orderDate", T.TimestampType()),
    T.StructField("orderValue", T.DoubleType()),
])

ORDER_ITEMS = T.StructType([
    T.StructField("orderId", T.LongType()),
    T.StructField("rowId", T.IntegerType()),
    T.StructField("productId", T.LongType()),
])

# Broker record as a Kafka-compatible source delivers it.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

USER_EMAILS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("updated", T.TimestampType()),
])

SHOP_EVENTS = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# The six declared pageview payload fields, in payload order.
PAGEVIEW_FIELDS = ["user_id", "http_method", "uri", "client_ip", "user_agent", "latency"]
STAR_FIELDS = ["user_id", "stars"]

PARSED_PAGEVIEWS = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("http_method", T.StringType()),
    T.StructField("uri", T.StringType()),
    T.StructField("client_ip", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("latency", T.DoubleType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("event_offset", T.LongType()),
])

PARSED_STARS = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("stars", T.IntegerType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("event_offset", T.LongType()),
])

# Topic records that could not be parsed.
QUARANTINE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("event_offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("raw_value", T.StringType()),
])

# Nested shop event payload (one JSON object per row of the text topic).
SHOP_EVENT_ITEM = T.StructType([
    T.StructField("coupon", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("item_revenue_in_usd", T.DoubleType()),
    T.StructField("price_in_usd", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
])

SHOP_EVENT_PAYLOAD = T.StructType([
    T.StructField("device", T.StringType()),
    T.StructField("ecommerce", T.StructType([
        T.StructField("purchase_revenue_in_usd", T.DoubleType()),
        T.StructField("total_item_quantity", T.LongType()),
        T.StructField("unique_items", T.LongType()),
    ])),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_previous_timestamp", T.LongType()),
    T.StructField("event_timestamp", T.LongType()),
    T.StructField("geo", T.StructType([
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
    ])),
    T.StructField("items", T.ArrayType(SHOP_EVENT_ITEM)),
    T.StructField("traffic_source", T.StringType()),
    T.StructField("user_first_touch_timestamp", T.LongType()),
    T.StructField("user_id", T.StringType()),
])

ENGAGEMENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("pageviews", T.LongType()),
    T.StructField("orders", T.LongType()),
    T.StructField("total_orders_value", T.DoubleType()),
    T.StructField("avg_order_value", T.DoubleType()),
    T.StructField("total_items", T.LongType()),
    T.StructField("avg_stars", T.DoubleType()),
    T.StructField("is_vip", T.BooleanType()),
])
