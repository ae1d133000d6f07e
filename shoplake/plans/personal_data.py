"""Personal data over time: the history of e-mail addresses, and erasure on request."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from shoplake import schemas, sinks
from shoplake.session import in_utc, lake_root
from shoplake.sources import topics
from shoplake.sources.tables import read_table


# --- e-mail history ----------------------------------------------------------------

def email_periods(statements: DataFrame) -> DataFrame:
    """Periods in which each e-mail was valid, from ``user_id``, ``email`` and ``updated``."""
    by_time = Window.partitionBy("user_id").orderBy("updated")
    changes = statements.withColumn("first", F.row_number().over(by_time) == 1).withColumn(
        "before", F.lag("email").over(by_time)).where(F.col("first") | ~F.col("email").eqNullSafe(F.col("before")))
    return changes.select("user_id", "email", F.col("updated").alias("valid_from"),
                          F.lead("updated").over(by_time).alias("valid_to"))


def extend_email_history(statements: DataFrame, table: str) -> DataFrame:
    """Add statements to the stored history in ``table`` and return all its periods.

    What users stated is stored beside the periods, so statements may come in
    any order, late ones and repeats included. Of several for one user and
    moment the smallest e-mail counts, and none only if nothing else was said.
    """
    spark = statements.sparkSession
    stated = statements.select("user_id", "email", "updated")
    if sinks.table_meta(spark, f"{table}/statements"):
        stated = stated.unionByName(sinks.read_lake_table(spark, f"{table}/statements"))
    sinks.replace_table(stated.groupBy("user_id", "updated").agg(F.min("email").alias("email")), f"{table}/statements")
    sinks.replace_table(email_periods(sinks.read_lake_table(spark, f"{table}/statements")), f"{table}/periods")
    return sinks.read_lake_table(spark, f"{table}/periods")


@in_utc
def user_email_history(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Every e-mail address a user has had, with the period in which it was valid."""
    stated = read_table(spark, tables_dir, "user_emails").unionByName(read_table(spark, tables_dir, "email_updates"))
    return extend_email_history(stated, f"{lake_root(spark, tables_dir, lake_dir)}/silver/email_history")


USER_EMAIL_HISTORY_SQL = """
WITH statements AS (
  SELECT user_id, updated, min(email) AS email
  FROM (SELECT user_id, email, updated FROM user_emails UNION ALL SELECT user_id, email, updated FROM email_updates)
  GROUP BY user_id, updated),
compared AS (
  SELECT *, lag(email) OVER w AS before, row_number() OVER w AS n
  FROM statements WINDOW w AS (PARTITION BY user_id ORDER BY updated))
SELECT user_id, email, updated AS valid_from, lead(updated) OVER (PARTITION BY user_id ORDER BY updated) AS valid_to
FROM compared WHERE n = 1 OR email IS DISTINCT FROM before
"""


# --- erasure -------------------------------------------------------------------------

# Columns that name the user of a row. Items come first: they are found through the orders, which must still be there.
USER_COLUMNS = {
    "order_items": ["order_user"], "shop_orders": ["userId"], "shop_users": ["id"], "vip_users": ["id"],
    "user_emails": ["user_id"], "email_updates": ["user_id"], "pageview_events": ["payload_user"],
    "star_events": ["payload_user"], "shop_events": ["payload_user", "key_user"]}


def with_users(rows: DataFrame, name: str, orders: DataFrame) -> DataFrame:
    """``rows`` of a table with the columns that name their user, where it has none of its own."""
    if name == "order_items":
        buyers = orders.select(F.col("orderId").alias("of_order"), F.col("userId").alias("order_user"))
        return rows.join(buyers, F.col("orderId") == F.col("of_order"), "left").drop("of_order")
    if name == "shop_events":
        event = F.from_json("value", schemas.SHOP_EVENT_PAYLOAD)
        readable = F.when(F.json_object_keys("value").isNotNull(), event["user_id"])
        return rows.withColumns({"payload_user": topics.as_int(readable, "bigint"),
                                 "key_user": topics.as_int(F.col("key"), "bigint")})
    if name in ("pageview_events", "star_events"):
        user = F.when(F.col("valid"), topics.as_int(F.col("j.user_id"), "bigint"))
        return topics.parsed_once(rows, ["user_id"]).withColumn("payload_user", user).drop("j", "valid")
    return rows


def erase(spark: SparkSession, tables_dir: str, user_ids: DataFrame, store: str) -> DataFrame:
    """Store all tables below ``store`` without the rows of ``user_ids`` and count what was erased.

    ``user_ids`` has one column of ids. Tables that ``store`` holds already are
    read from there, so that further requests add to earlier ones and repeated
    ones erase nothing. Rows whose user is missing or unreadable stay.
    """
    listed = user_ids.toDF("listed").distinct().checkpoint()

    def current(name: str) -> DataFrame:
        held = sinks.table_meta(spark, f"{store}/{name}")
        return sinks.read_lake_table(spark, f"{store}/{name}") if held else read_table(spark, tables_dir, name)

    report = []
    for name, users in USER_COLUMNS.items():
        table = current(name)
        rows = with_users(table, name, current("shop_orders"))
        for user in users:
            rows = rows.join(listed.select(F.col("listed").alias(f"listed_{user}")),
                             F.col(user) == F.col(f"listed_{user}"), "left")
        erased = reduce(lambda a, b: a | b, (F.col(f"listed_{user}").isNotNull() for user in users))
        seen = Observation()
        counted = rows.withColumn("erased", erased).observe(
            seen, F.count(F.lit(1)).alias("before"), F.count_if("erased").alias("erased"))
        sinks.replace_table(counted.where("NOT erased").select(*table.columns), f"{store}/{name}")
        report.append((name, seen.get.get("before", 0), seen.get.get("erased", 0)))
    return spark.createDataFrame(report, "table_name STRING, rows_before BIGINT, rows_erased BIGINT")


@in_utc
def erase_users(spark: SparkSession, tables_dir: str, lake_dir: str | None = None,
                user_ids: DataFrame | None = None) -> DataFrame:
    """Erase users who asked to be forgotten from every table and topic; rows held and erased per table.

    Without a list of requests, every user whose id 21 divides stands in for them.
    """
    if user_ids is None:
        user_ids = read_table(spark, tables_dir, "shop_users").where("id % 21 = 0").select("id")
    return erase(spark, tables_dir, user_ids, f"{lake_root(spark, tables_dir, lake_dir)}/without_erased_users")
