"""What visitors do: the way to an order, slow pages, open visits and visitors of a period."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import sinks
from shoplake.operators import clickstream as cs
from shoplake.operators import shop_events as se
from shoplake.operators import timelines
from shoplake.plans import analytics, clickstream, inputs
from shoplake.plans.analytics_sql import SE
from shoplake.plans.clickstream_sql import USER_SESSIONS_SQL
from shoplake.session import in_utc, lake_root

RECORD_ORDER = ["partition", "event_offset"]


def _purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.purchases(analytics.shop_events(spark, tables_dir)).select(
        "user_id", F.col("event_ts").alias("ordered_at"), "purchase_revenue_in_usd")


@in_utc
def last_view_before_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each finished order with the last page its buyer viewed before it, if any."""
    views = inputs.pageviews(spark, tables_dir, "uri").withColumnRenamed("ts", "viewed_at")
    return timelines.last_before(_purchases(spark, tables_dir), views, "user_id", "ordered_at", "viewed_at",
                                 RECORD_ORDER, ["viewed_at", "uri"])


LAST_VIEW_BEFORE_ORDER_SQL = f"""
WITH {SE}, views AS ({inputs.PARSED_PAGEVIEWS_SQL}),
     facts AS (SELECT row_number() OVER () AS n, user_id, event_ts AS ordered_at, purchase_revenue_in_usd
               FROM se WHERE event_name = 'finalize'),
     found AS (SELECT n, max({{'ts': ts, 'p': "partition", 'o': event_offset, 'uri': uri}}) AS last
               FROM facts JOIN views USING (user_id) WHERE ts <= ordered_at GROUP BY n)
SELECT user_id, ordered_at, purchase_revenue_in_usd, last.ts AS viewed_at, last.uri AS uri
FROM facts LEFT JOIN found USING (n)
"""


@in_utc
def slow_client_alerts(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Every view above 2000 ms that is at least its user's third within ten minutes.

    The stream stores the slow views, a small part of all, and keeps nothing of
    a user in memory. What is the third is read from the stored ones, so late
    records count as well.
    """
    path = clickstream.run_alerts(spark, tables_dir, lake_dir, 2000, "slow_views", "parquet", False)
    slow = spark.read.schema("user_id BIGINT, ts TIMESTAMP, partition INT, event_offset BIGINT").parquet(path)
    return timelines.repeated_within(slow, "user_id", 10, 3, RECORD_ORDER).select(
        "user_id", "ts", F.col("so_many").alias("slow_views"), F.col("since").alias("slow_since"), *RECORD_ORDER)


SLOW_CLIENT_ALERTS_SQL = f"""
WITH slow AS (SELECT * FROM ({inputs.PARSED_PAGEVIEWS_SQL}) WHERE latency > 2000)
SELECT a.user_id, a.ts, count(*)::BIGINT AS slow_views, min(b.ts) AS slow_since, a."partition", a.event_offset
FROM slow a JOIN slow b ON a.user_id = b.user_id AND b.ts >= a.ts - INTERVAL 10 MINUTE
     AND (b.ts, b."partition", b.event_offset) <= (a.ts, a."partition", a.event_offset)
GROUP BY ALL HAVING count(*) >= 3
"""


@in_utc
def concurrent_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, the visits that are open and the most that are open at one moment."""
    return timelines.open_at_once(clickstream.user_sessions(spark, tables_dir), "started", "ended")


CONCURRENT_VISITS_SQL = f"""
WITH visits AS ({USER_SESSIONS_SQL}),
     hours AS (SELECT unnest(range(date_trunc('hour', started), ended + INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour_start,
                      started, ended FROM visits),
     moments AS (SELECT DISTINCT hour_start, greatest(started, hour_start) AS moment FROM hours),
     busy AS (SELECT hour_start, moment, count(*) AS n FROM moments JOIN visits ON started <= moment AND ended >= moment GROUP BY ALL)
SELECT hour_start, (SELECT count(*) FROM hours h WHERE h.hour_start = busy.hour_start)::BIGINT AS visits,
       max(n)::BIGINT AS peak, arg_max(moment, (n, -epoch_us(moment))) AS peak_at
FROM busy GROUP BY hour_start
"""


# Steps on the way to an order, as sections of the shop.
FUNNEL = ["produkt", "kosik", "pokladna"]


def section(uri: Column) -> Column:
    """The first part of a path, in lower case."""
    return F.lower(F.regexp_extract(uri, r"^/([^/?]*)", 1))


@in_utc
def purchase_funnel(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """When each user first reached a product page, then the basket, the checkout and an order.

    A step is the smallest of a user's views that come after the step before,
    so each is an aggregate and a user's views are never sorted.
    """
    views = clickstream.parse_pageviews(spark, tables_dir, lake_dir).select(
        "user_id", section(F.col("uri")).alias("section"), F.struct("ts", *RECORD_ORDER).alias("place"))
    steps, reached = [], None
    for name in FUNNEL:
        there = views.where(F.col("section") == name)
        if reached is not None:
            there = there.join(reached.withColumnRenamed("place", "before"), "user_id").where(F.col("place") > F.col("before"))
        reached = there.groupBy("user_id").agg(F.min("place").alias("place"))
        steps.append(reached.select("user_id", F.col("place.ts").alias("reached_at")))
    orders = _purchases(spark, tables_dir).join(steps[-1], "user_id").where("ordered_at >= reached_at")
    steps.append(orders.groupBy("user_id").agg(F.min("ordered_at").alias("reached_at")))
    rows = [step.select("user_id", F.lit(number).alias("step"), "reached_at") for number, step in enumerate(steps, 1)]
    return rows[0].union(rows[1]).union(rows[2]).union(rows[3])


PURCHASE_FUNNEL_SQL = f"""
WITH {SE}, views AS (SELECT user_id, lower(regexp_extract(uri, '^/([^/?]*)', 1)) AS section, ts, "partition" AS p, event_offset AS o
                     FROM ({inputs.PARSED_PAGEVIEWS_SQL})),
     s1 AS (SELECT user_id, min((ts, p, o)) AS place FROM views WHERE section = 'produkt' GROUP BY 1),
     s2 AS (SELECT user_id, min((ts, p, o)) AS place FROM views JOIN s1 USING (user_id)
            WHERE section = 'kosik' AND (ts, p, o) > place GROUP BY 1),
     s3 AS (SELECT user_id, min((ts, p, o)) AS place FROM views JOIN s2 USING (user_id)
            WHERE section = 'pokladna' AND (ts, p, o) > place GROUP BY 1),
     s4 AS (SELECT user_id, min(event_ts) AS reached FROM se JOIN s3 USING (user_id)
            WHERE event_name = 'finalize' AND event_ts >= place[1] GROUP BY 1)
SELECT user_id, 1 AS step, place[1] AS reached_at FROM s1 UNION ALL SELECT user_id, 2, place[1] FROM s2
UNION ALL SELECT user_id, 3, place[1] FROM s3 UNION ALL SELECT user_id, 4, reached FROM s4
"""

# Registers of a visitor summary, as a power of two: a standard error of 0.6 %.
SUMMARY_SIZE = 15


def summarise_visitors(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> str:
    """Store one mergeable summary of the distinct visitors of each UTC day."""
    table = f"{lake_root(spark, tables_dir, lake_dir)}/gold/daily_visitors"
    views = inputs.pageviews(spark, tables_dir, "user_id")
    sinks.replace_table(views.groupBy(F.to_date("ts").alias("day")).agg(
        F.hll_sketch_agg("user_id", SUMMARY_SIZE).alias("visitors")), table)
    return table


def visitors_between(spark: SparkSession, table: str, first: datetime.date, last: datetime.date) -> int:
    """About how many distinct users came from ``first`` to ``last``, both included."""
    days = sinks.read_lake_table(spark, table).where(F.col("day").between(F.lit(first), F.lit(last)))
    return days.agg(F.hll_sketch_estimate(F.hll_union_agg("visitors"))).first()[0] or 0


@in_utc
def visitors_of_any_period(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """For each day about how many distinct users came that day, in 7 and in 30 days up to it.

    Only the stored summaries are read; each goes to the days whose periods it is part of.
    """
    days = sinks.read_lake_table(spark, summarise_visitors(spark, tables_dir, lake_dir))
    spread = days.select("visitors", F.posexplode(F.sequence("day", F.date_add("day", 29))).alias("age", "day"))
    return spread.join(days.select("day"), "day", "left_semi").groupBy("day").agg(*(
        F.expr(f"hll_sketch_estimate(hll_union_agg(visitors) FILTER (WHERE age < {n}))").alias(f"users_{n}d")
        for n in (1, 7, 30)))
