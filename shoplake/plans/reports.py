"""Reports and cleaned views over the shop's tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans import analytics, inputs
from shoplake.plans.analytics_sql import PARSE_SHOP_EVENTS_SQL
from shoplake.session import in_utc
from shoplake.sources.tables import read_table

PRODUCT_ITEM_COUNTS_SQL = """
WITH ids AS (SELECT id AS product_id FROM products UNION SELECT productId FROM order_items)
SELECT ids.product_id, any_value(p.name) AS name, count(i.orderId) AS item_rows, count(DISTINCT i.orderId) AS orders
FROM ids LEFT JOIN products p ON p.id = ids.product_id LEFT JOIN order_items i ON i.productId = ids.product_id
GROUP BY ids.product_id
"""

BUYER_RETENTION_SQL = """
WITH orders AS (SELECT userId, date_trunc('month', orderDate)::DATE AS month FROM shop_orders
                WHERE userId IS NOT NULL AND orderDate IS NOT NULL),
     firsts AS (SELECT userId, min(month) AS cohort_month FROM orders GROUP BY userId),
     sizes AS (SELECT cohort_month, count(*) AS cohort_buyers FROM firsts GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since,
       count(DISTINCT userId) AS buyers, any_value(cohort_buyers) AS cohort_buyers
FROM orders JOIN firsts USING (userId) JOIN sizes USING (cohort_month)
GROUP BY ALL
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT orderId, productId FROM order_items),
     sizes AS (SELECT productId, count(*) AS n FROM held GROUP BY productId),
     pairs AS (SELECT a.productId AS product_a, b.productId AS product_b, count(*) AS orders
               FROM held a JOIN held b ON a.orderId = b.orderId AND a.productId < b.productId GROUP BY ALL)
SELECT product_a, product_b, orders,
       orders::DOUBLE * (SELECT count(DISTINCT orderId) FROM held) / (a.n * b.n) AS lift
FROM pairs JOIN sizes a ON a.productId = product_a JOIN sizes b ON b.productId = product_b
"""

DANGLING_REFERENCES_SQL = f"""
WITH refs AS (
  SELECT 'vip_users.id' AS reference, 'user' AS kind, id AS value FROM vip_users
  UNION ALL SELECT 'shop_orders.userId', 'user', userId FROM shop_orders
  UNION ALL SELECT 'user_emails.user_id', 'user', user_id FROM user_emails
  UNION ALL SELECT 'email_updates.user_id', 'user', user_id FROM email_updates
  UNION ALL SELECT 'pageview_events.user_id', 'user', user_id FROM ({inputs.PARSED_PAGEVIEWS_SQL})
  UNION ALL SELECT 'star_events.user_id', 'user', user_id FROM ({inputs.PARSED_STARS_SQL})
  UNION ALL SELECT 'shop_events.user_id', 'user', user_id FROM ({PARSE_SHOP_EVENTS_SQL})
  UNION ALL SELECT 'order_items.orderId', 'order', orderId FROM order_items
  UNION ALL SELECT 'order_items.productId', 'product', productId FROM order_items),
known AS (SELECT 'user' AS kind, id AS value FROM shop_users UNION SELECT 'order', orderId FROM shop_orders
          UNION SELECT 'product', id FROM products)
SELECT reference, count(r.value) AS "rows", count(r.value) FILTER (k.value IS NULL) AS dangling_rows,
       count(DISTINCT r.value) FILTER (k.value IS NULL) AS dangling_ids
FROM refs r LEFT JOIN known k ON k.kind = r.kind AND k.value = r.value
GROUP BY reference
"""


@in_utc
def product_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item rows and distinct orders per product, with unsold products and ids past the catalog.

    Rows are counted per product and order first, so a product that is in a
    large part of all orders is spread over many tasks.
    """
    per_order = read_table(spark, tables_dir, "order_items").groupBy("productId", "orderId").agg(F.count("*").alias("n"))
    sold = per_order.groupBy(F.col("productId").alias("sold_id")).agg(
        F.sum("n").alias("item_rows"), F.count("orderId").alias("orders"))
    catalog = read_table(spark, tables_dir, "products").select("id", "name")
    return catalog.join(sold, F.col("id") == F.col("sold_id"), "full").select(
        F.coalesce("id", "sold_id").alias("product_id"), "name",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("item_rows", "orders")))


@in_utc
def buyer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many buyers of each first-order month order again in each later month."""
    months = read_table(spark, tables_dir, "shop_orders").filter("userId is not null and orderDate is not null").select(
        "userId", F.trunc("orderDate", "month").alias("month")).distinct()
    firsts = months.groupBy(F.col("userId").alias("buyer")).agg(F.min("month").alias("cohort_month"))
    counts = months.join(firsts, F.col("userId") == F.col("buyer")).groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since")).agg(
        F.count("*").alias("buyers"))
    sizes = counts.filter("months_since = 0").select(
        F.col("cohort_month").alias("cohort"), F.col("buyers").alias("cohort_buyers"))
    return counts.join(sizes, F.col("cohort_month") == F.col("cohort")).select(
        "cohort_month", "months_since", "buyers", "cohort_buyers")


@in_utc
def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every two products that share an order: how many orders hold both, and how far that exceeds chance.

    ``lift`` is 1 for products bought independently of each other.
    """
    held = read_table(spark, tables_dir, "order_items").select("orderId", "productId").distinct()
    a, b = (held.select("orderId", F.col("productId").alias(name)) for name in ("product_a", "product_b"))
    pairs = a.join(b, "orderId").where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders"))
    sizes = held.groupBy("productId").agg(F.count(F.lit(1)).alias("n"))
    size_a, size_b = (sizes.select(F.col("productId").alias(f"product_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    total = held.select("orderId").distinct().count()
    return pairs.join(size_a, "product_a").join(size_b, "product_b").select(
        "product_a", "product_b", "orders",
        (F.col("orders").cast("double") * total / (F.col("n_a") * F.col("n_b"))).alias("lift"))


@in_utc
def dangling_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every reference between the shop's tables: rows, and rows and ids that point to nothing.

    Rows are counted per value before the lookup, so a value that fills much of
    a table is looked up once.
    """
    def table(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name)

    items = table("order_items")
    references = {
        "vip_users.id": ("user", table("vip_users"), "id"),
        "shop_orders.userId": ("user", table("shop_orders"), "userId"),
        "user_emails.user_id": ("user", table("user_emails"), "user_id"),
        "email_updates.user_id": ("user", table("email_updates"), "user_id"),
        "pageview_events.user_id": ("user", inputs.pageviews(spark, tables_dir, "user_id"), "user_id"),
        "star_events.user_id": ("user", inputs.stars(spark, tables_dir, "user_id"), "user_id"),
        "shop_events.user_id": ("user", analytics.parse_shop_events(spark, tables_dir), "user_id"),
        "order_items.orderId": ("order", items, "orderId"),
        "order_items.productId": ("product", items, "productId")}
    targets = {"user": (table("shop_users"), "id"), "order": (table("shop_orders"), "orderId"),
               "product": (table("products"), "id")}
    used = reduce(DataFrame.unionByName, (
        rows.where(F.col(column).isNotNull()).select(
            F.lit(name).alias("reference"), F.lit(kind).alias("kind"), F.col(column).cast("bigint").alias("value"))
        for name, (kind, rows, column) in references.items()))
    known = reduce(DataFrame.unionByName, (
        rows.select(F.lit(kind).alias("kind"), F.col(column).cast("bigint").alias("value"))
        for kind, (rows, column) in targets.items())).distinct().withColumn("exists", F.lit(True))
    counts = used.groupBy("reference", "kind", "value").agg(F.count(F.lit(1)).alias("n")).join(
        known, ["kind", "value"], "left").groupBy("reference").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("exists").isNull(), F.col("n"))).alias("dangling_rows"),
        F.count_if(F.col("exists").isNull()).alias("dangling_ids"))
    # A reference without any value is reported too.
    names = spark.range(1).select(F.explode(F.array(*map(F.lit, references))).alias("reference"))
    return names.join(counts, "reference", "left").fillna(0)


@in_utc
def impute_order_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with their buyer's region and city, missing values filled and flagged.

    An order value becomes the approximate median, a region the most frequent
    one among orders (the first in binary order on a tie), a city ``unknown``.
    """
    users = read_table(spark, tables_dir, "shop_users").select("id", "administrative_unit", "city").dropDuplicates(["id"])
    orders = read_table(spark, tables_dir, "shop_orders").join(users, F.col("userId") == F.col("id"), "left").select(
        F.col("orderId").alias("order_id"), F.col("orderValue").alias("order_value"), "administrative_unit", "city")
    median = orders.agg(F.percentile_approx("order_value", 0.5)).first()[0]
    top = orders.dropna(subset=["administrative_unit"]).groupBy("administrative_unit").count().orderBy(
        F.desc("count"), "administrative_unit").first()
    fill = {"order_value": F.lit(median).cast("double"),
            "administrative_unit": F.lit(top and top[0]).cast("string"), "city": F.lit("unknown")}
    return orders.select("order_id", *(F.coalesce(c, value).alias(c) for c, value in fill.items()),
                         *(F.col(c).isNull().cast("int").alias(f"{c}_was_missing") for c in fill))


def tidy(text: Column) -> Column:
    """Text without white space at its ends and with single spaces inside; NULL if empty."""
    return F.nullif(F.trim(F.regexp_replace(text, r"[ \t\r\n]+", " ")), F.lit(""))


@in_utc
def clean_user_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One tidy row per user: names, places, phone numbers, birth numbers and jobs in one form."""
    users = read_table(spark, tables_dir, "shop_users").dropDuplicates(["id"])
    phone = F.nullif(F.regexp_replace("phone_number", r"[ \t\r\n]+", ""), F.lit(""))
    birth = F.regexp_replace("birth_number", r"[ \t\r\n]+", "")
    # array_distinct keeps the first of equal titles in place.
    jobs = F.array_distinct(F.filter(F.transform("jobs", tidy), lambda job: job.isNotNull()))
    return users.select(
        "id", F.initcap(tidy(F.col("name"))).alias("name"), tidy(F.col("city")).alias("city"),
        tidy(F.col("administrative_unit")).alias("administrative_unit"),
        F.when(phone.startswith("+"), phone).otherwise(F.concat(F.lit("+420"), phone)).alias("phone_number"),
        F.when(birth.rlike(r"^[0-9]{6}/?[0-9]{3,4}\z"),
               F.regexp_replace(birth, r"^([0-9]{6})/?([0-9]+)$", "$1/$2")).alias("birth_number"),
        jobs.alias("jobs"))
