"""Tables and a view that SQL users can query by name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import sinks
from shoplake.plans import engagement, inputs
from shoplake.session import in_utc, lake_root

DATABASE = "mydb"
TABLES = {
    "users": inputs.users,
    "vipusers": inputs.vip,
    "products": inputs.products,
    "orders": inputs.orders,
    "items": inputs.items,
    "pageviews": inputs.pageviews,
    "stars": inputs.stars,
    "engagements": engagement.compute_engagements,
}
ORDER_TIMES_VIEW = f"""
CREATE OR REPLACE VIEW {DATABASE}.mydata AS
SELECT orderId, userId, orderValue,
       dayofweek(orderDate) AS dayofweek, month(orderDate) AS month, hour(orderDate) AS hour
FROM {DATABASE}.orders
"""


def publish_table(df: DataFrame, name: str, folder: str) -> None:
    """Let the named table show the rows of ``df``.

    The rows are written to a new place below ``folder`` before the table is
    pointed there, so its readers see either the old rows or the new ones.
    """
    spark, path = df.sparkSession, f"{folder}/{sinks.new_version_id()}"
    df.write.parquet(path)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=path, source="parquet", schema=df.schema)


@in_utc
def publish_named_tables(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Publish the shop's tables and the view ``mydata`` in one database, with their row counts.

    The view gives weekday, month and hour (UTC) of every order and follows
    the orders table when that is published again.
    """
    folder = f"{lake_root(spark, tables_dir, lake_dir)}/{DATABASE}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE} LOCATION '{folder}'")
    for name, rows in TABLES.items():
        publish_table(rows(spark, tables_dir), f"{DATABASE}.{name}", f"{folder}/{name}")
    spark.sql(ORDER_TIMES_VIEW)
    return reduce(DataFrame.union, [
        spark.table(f"{DATABASE}.{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("name"), F.lit(kind).alias("kind"), "rows")
        for name, kind in [*((t, "table") for t in TABLES), ("mydata", "view")]])


# Reference SQL (DuckDB dialect): the row counts that the names must show.
NAMED_TABLES_SQL = f"""
SELECT * FROM (
    SELECT 'users' AS name, 'table' AS kind, count(*) AS rows FROM shop_users
    UNION ALL SELECT 'vipusers', 'table', count(*) FROM vip_users
    UNION ALL SELECT 'products', 'table', count(*) FROM products
    UNION ALL SELECT 'orders', 'table', count(*) FROM shop_orders
    UNION ALL SELECT 'items', 'table', count(*) FROM order_items
    UNION ALL SELECT 'pageviews', 'table', count(*) FROM ({inputs.PARSED_PAGEVIEWS_SQL})
    UNION ALL SELECT 'stars', 'table', count(*) FROM ({inputs.PARSED_STARS_SQL})
    UNION ALL SELECT 'engagements', 'table', count(DISTINCT id) FROM shop_users
    UNION ALL SELECT 'mydata', 'view', count(*) FROM shop_orders)
"""
