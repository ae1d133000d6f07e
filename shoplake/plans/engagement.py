"""Engagement jobs: the gold table, its single-join variant and the export."""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import sinks
from shoplake.operators import engagement as eng
from shoplake.plans import inputs
from shoplake.session import in_utc, lake_root


@in_utc
def compute_engagements(spark: SparkSession, tables_dir: str, compat: bool = False) -> DataFrame:
    """Engagement rows over the raw tables of ``tables_dir``."""
    return eng.engagements(
        inputs.users(spark, tables_dir), inputs.pageviews(spark, tables_dir, "user_id"),
        inputs.orders(spark, tables_dir), inputs.items(spark, tables_dir),
        inputs.stars(spark, tables_dir), inputs.vip(spark, tables_dir), compat=compat)


@in_utc
def user_engagements(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Replace the gold engagements table and return its rows.

    Per user: pageview and order counts, order value sum and mean, item-row
    total, mean stars and VIP flag.
    """
    table = f"{lake_root(spark, tables_dir, lake_dir)}/gold/engagements"
    sinks.replace_table(compute_engagements(spark, tables_dir), table,
                        description="Per-user engagement, one row per user id")
    return sinks.read_lake_table(spark, table)


@in_utc
def user_engagements_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement numbers of the single-join formulation (inputs joined before aggregating)."""
    return compute_engagements(spark, tables_dir, compat=True)


def _of_day(rows: DataFrame, time: str, day: datetime.date | None) -> DataFrame:
    if day is None:
        return rows.where(F.col(time).isNull())
    start = F.lit(f"{day} 00:00:00 UTC").cast("timestamp")
    return rows.where((F.col(time) >= start) & (F.col(time) < start + F.expr("INTERVAL 24 HOURS")))


@in_utc
def refresh_daily_engagement(spark: SparkSession, tables_dir: str, days: list[datetime.date | None] | None = None,
                             lake_dir: str | None = None) -> DataFrame:
    """Recompute ``days`` of the daily engagement table, or all of it, and return its rows.

    Only the activity of these days is read; other days keep their stored rows.
    None as a day stands for the orders without a date.
    """
    table = f"{lake_root(spark, tables_dir, lake_dir)}/gold/daily_engagement"
    views = inputs.pageviews(spark, tables_dir, "user_id")
    orders, stars = inputs.orders(spark, tables_dir), inputs.stars(spark, tables_dir)
    if days is not None:
        views, orders, stars = (
            reduce(DataFrame.union, [_of_day(rows, time, day) for day in dict.fromkeys(days)])
            for rows, time in ((views, "ts"), (orders, "orderDate"), (stars, "ts")))
    rows = eng.daily_engagement(inputs.users(spark, tables_dir), views, orders, inputs.items(spark, tables_dir), stars)
    sinks.replace_days(rows, table, days)
    return sinks.read_days(spark, table, rows.schema)


def engagement_by_day(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Pageviews, orders and ratings per user and UTC day, stored by day."""
    return refresh_daily_engagement(spark, tables_dir, lake_dir=lake_dir)


@in_utc
def engagements_export(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Export the engagement table once as external Parquet in the gold folder."""
    path = f"{lake_root(spark, tables_dir, lake_dir)}/gold/engagements_export"
    return sinks.export_once(eng.engagements_export(compute_engagements(spark, tables_dir)), path)


@in_utc
def order_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: buyer, value and item-row count, orders without items kept."""
    return eng.order_item_counts(inputs.orders(spark, tables_dir), inputs.items(spark, tables_dir))


@in_utc
def user_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: order total and VIP flag with region and birth number."""
    return eng.user_spend(inputs.users(spark, tables_dir), inputs.orders(spark, tables_dir),
                          inputs.vip(spark, tables_dir))


# Reference SQL (DuckDB dialect): per-user aggregates joined one-to-one.
USER_ENGAGEMENTS_SQL = f"""
WITH pv AS ({inputs.PARSED_PAGEVIEWS_SQL}),
     st AS ({inputs.PARSED_STARS_SQL}),
     u AS (SELECT id, any_value(user_name) AS user_name, any_value(city) AS city
           FROM shop_users GROUP BY id),
     pvc AS (SELECT user_id, count(*) AS n FROM pv GROUP BY user_id),
     ic AS (SELECT orderId, count(*) AS n FROM order_items GROUP BY orderId),
     oc AS (SELECT o.userId AS user_id, count(*) AS n, sum(o.orderValue) AS s,
                   avg(o.orderValue) AS a, sum(coalesce(ic.n, 0)) AS items
            FROM shop_orders o LEFT JOIN ic ON o.orderId = ic.orderId
            WHERE o.userId IS NOT NULL GROUP BY o.userId),
     sc AS (SELECT user_id, avg(stars) AS a FROM st GROUP BY user_id),
     vc AS (SELECT DISTINCT id FROM vip_users)
SELECT u.id, u.user_name, u.city,
       coalesce(pvc.n, 0)::BIGINT AS pageviews, coalesce(oc.n, 0)::BIGINT AS orders,
       oc.s AS total_orders_value, oc.a AS avg_order_value, oc.items::BIGINT AS total_items,
       sc.a AS avg_stars, vc.id IS NOT NULL AS is_vip
FROM u LEFT JOIN pvc ON pvc.user_id = u.id LEFT JOIN oc ON oc.user_id = u.id
       LEFT JOIN sc ON sc.user_id = u.id LEFT JOIN vc ON vc.id = u.id
"""

# Reference SQL (DuckDB dialect): a day's activity of each kind, stacked and folded.
ENGAGEMENT_BY_DAY_SQL = f"""
WITH items AS (SELECT orderId, count(*) AS n FROM order_items GROUP BY orderId),
     activity AS (
         SELECT user_id AS id, ts::DATE AS day, 1 AS view, NULL::BIGINT AS items, NULL::DOUBLE AS value, NULL::INT AS stars
         FROM ({inputs.PARSED_PAGEVIEWS_SQL})
         UNION ALL
         SELECT userId, orderDate::DATE, NULL, coalesce(n, 0), orderValue, NULL
         FROM shop_orders LEFT JOIN items USING (orderId)
         UNION ALL
         SELECT user_id, ts::DATE, NULL, NULL, NULL, stars FROM ({inputs.PARSED_STARS_SQL}) WHERE stars IS NOT NULL)
SELECT id, day, count(view) AS pageviews, count(items) AS orders, count(value) AS valued_orders,
       sum(value) AS total_orders_value, avg(value) AS avg_order_value, sum(items)::BIGINT AS total_items,
       count(stars) AS ratings, avg(stars) AS avg_stars
FROM activity WHERE id IN (SELECT id FROM shop_users) GROUP BY id, day
"""

# Reference SQL (DuckDB dialect): the single join, rows multiplied
# by every one-to-many input, then aggregated.
USER_ENGAGEMENTS_COMPAT_SQL = f"""
WITH pv AS ({inputs.PARSED_PAGEVIEWS_SQL}),
     st AS ({inputs.PARSED_STARS_SQL}),
     oi AS (SELECT o.orderId, o.userId, o.orderValue, count(i.orderId) AS items
            FROM shop_orders o LEFT JOIN order_items i ON i.orderId = o.orderId
            GROUP BY o.orderId, o.userId, o.orderValue)
SELECT u.id, any_value(u.user_name) AS user_name, any_value(u.city) AS city,
       count(p.user_id)::BIGINT AS pageviews, count(oi.orderId)::BIGINT AS orders,
       sum(oi.orderValue) AS total_orders_value, avg(oi.orderValue) AS avg_order_value,
       sum(oi.items)::BIGINT AS total_items, avg(s.stars) AS avg_stars,
       count(v.id) > 0 AS is_vip
FROM shop_users u
LEFT JOIN pv p ON p.user_id = u.id
LEFT JOIN oi ON oi.userId = u.id
LEFT JOIN st s ON s.user_id = u.id
LEFT JOIN vip_users v ON v.id = u.id
GROUP BY u.id
"""
