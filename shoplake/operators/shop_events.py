"""Nested shop events: parsing JSON text and working with item arrays.

Item arrays are handled with Spark's higher-order functions (filter,
transform, exists, aggregate) inside each row, so per-event results need no
explode-and-regroup and repeated input rows stay repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake import schemas
from shoplake.sources.topics import as_int

# The 18 item codes: line C, D or S x wood ASH or OAK x size L, M or S.
ITEM_CODES = [f"{line}_{wood}_{size}" for line in "CDS" for wood in ("ASH", "OAK") for size in "LMS"]


def parse_shop_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flat typed columns of events whose text is a JSON object, and the rest.

    ``items`` is kept (as an array of structs) for the item-level queries.
    """
    text = F.col("value")
    is_object = F.json_object_keys(text).isNotNull()
    parsed = events.select(text, is_object.alias("_ok"),
                           F.from_json(text, schemas.SHOP_EVENT_PAYLOAD).alias("j"))
    good = parsed.where("_ok").select(
        as_int(F.col("j.user_id"), "bigint").alias("user_id"),
        F.col("j.event_name").alias("event_name"),
        F.timestamp_micros(F.col("j.event_timestamp")).alias("event_ts"),
        F.col("j.device").alias("device"),
        F.col("j.geo.city").alias("geo_city"),
        F.col("j.geo.state").alias("geo_state"),
        F.col("j.traffic_source").alias("traffic_source"),
        F.col("j.ecommerce.purchase_revenue_in_usd").alias("purchase_revenue_in_usd"),
        F.when(F.col("j.items").isNotNull(), F.size("j.items")).alias("item_count"),
        F.col("j.items").alias("items"))
    bad = parsed.where(~F.col("_ok")).select(text.alias("raw_value"))
    return good, bad


# A made-up purchase with every field of a shop event.
SAMPLE_EVENT = """{
  "device": "macOS", "event_name": "finalize", "user_id": "U1", "traffic_source": "email",
  "event_timestamp": 1593878946592107, "event_previous_timestamp": 1593878093000000,
  "user_first_touch_timestamp": 1593876996000000, "geo": {"city": "Brno", "state": "JM"},
  "ecommerce": {"purchase_revenue_in_usd": 99.5, "total_item_quantity": 1, "unique_items": 1},
  "items": [{"coupon": "TEN", "item_id": "C_OAK_S", "item_name": "Small oak chair",
             "item_revenue_in_usd": 99.5, "price_in_usd": 110.5, "quantity": 1}]
}"""


def parse_by_example(events: DataFrame, sample: str = SAMPLE_EVENT) -> DataFrame:
    """Events whose text is a JSON object, with the fields and types of one sample event."""
    text = F.col("value")
    return events.where(F.json_object_keys(text).isNotNull()).select(
        F.from_json(text, F.schema_of_json(F.lit(sample))).alias("event")).select("event.*")


PARSED_COLUMNS = ["user_id", "event_name", "event_ts", "device", "geo_city", "geo_state",
                  "traffic_source", "purchase_revenue_in_usd", "item_count"]


def purchases(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_name") == "finalize")


def revenue_by_state(events: DataFrame) -> DataFrame:
    """Mean purchase revenue and purchase count per region (nested key and measure)."""
    return purchases(events).groupBy("geo_state").agg(
        F.avg("purchase_revenue_in_usd").alias("avg_revenue"), F.count(F.lit(1)).alias("purchases"))


def _code_quantity(items: Column, code: str) -> Column:
    matching = F.filter(items, lambda x: (x["item_id"] == code) & x["quantity"].isNotNull())
    return F.when(F.size(matching) > 0,
                  F.aggregate(matching, F.lit(0).cast("bigint"), lambda acc, x: acc + x["quantity"]))


def item_quantity_pivot(events: DataFrame) -> DataFrame:
    """Per purchase, the quantity of each of the 18 item codes as its own column."""
    return purchases(events).select("user_id", "event_ts",
                                    *[_code_quantity(F.col("items"), c).alias(c) for c in ITEM_CODES])


def line_item_sales(events: DataFrame) -> DataFrame:
    """Items of purchases exploded and totalled per day and user."""
    items = purchases(events).select(F.to_date("event_ts").alias("order_date"), "user_id",
                                     F.explode("items").alias("item"))
    return items.groupBy("order_date", "user_id").agg(
        F.sum("item.price_in_usd").alias("total_price"),
        F.sum("item.quantity").alias("total_quantity"),
        F.count(F.lit(1)).alias("item_rows"))


def user_item_sets(events: DataFrame) -> DataFrame:
    """Per user, the sorted distinct item codes of all their events."""
    pairs = (events.where(F.col("user_id").isNotNull())
             .select("user_id", F.explode("items.item_id").alias("item_id")).distinct())
    # A NULL id adds nothing to the set, but its user has an item.
    return pairs.groupBy("user_id").agg(F.array_sort(F.collect_list("item_id")).alias("item_ids"))


def large_item_revenue(events: DataFrame) -> DataFrame:
    """Per purchase, its large-size items and their revenue in whole cents."""
    large = F.filter(F.col("items"), lambda x: x["item_id"].endswith("_L"))
    out = purchases(events).select(
        "user_id", "event_ts",
        F.transform(large, lambda x: x["item_id"]).alias("large_items"),
        F.transform(large, lambda x: (x["item_revenue_in_usd"] * 100).cast("int")).alias("revenue_cents"))
    return out.where(F.size("large_items") > 0)


def coupon_usage(events: DataFrame) -> DataFrame:
    """Per event with items: any coupon used, and the folded total quantity."""
    items = F.col("items")
    return events.where(F.size(items) > 0).select(
        "user_id", "event_ts", "event_name",
        F.exists(items, lambda x: x["coupon"].isNotNull()).alias("has_coupon"),
        F.aggregate(items, F.lit(0).cast("bigint"), lambda acc, x: acc + x["quantity"]).cast("int")
        .alias("total_quantity"))


def with_users(events: DataFrame, users: DataFrame) -> DataFrame:
    """Events with the user's name and region where the user is known."""
    dim = users.select(F.col("id").alias("user_id"), "name", "administrative_unit").distinct()
    return events.join(dim, ["user_id"], "left").select(*PARSED_COLUMNS, "name", "administrative_unit")
