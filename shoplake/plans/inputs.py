"""Shared batch inputs of the jobs, read from a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.sources import topics
from shoplake.sources.tables import read_table


def users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_users")


def vip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vip_users")


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "products")


def orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_orders")


def items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_items")


def raw_pageviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pageview_events")


def raw_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "star_events")


def pageviews(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Distinct, valid, typed pageviews, with all payload fields or only those named."""
    return topics.valid_records(raw_pageviews(spark, tables_dir), "pageviews", columns or None)


def stars(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Distinct, valid, typed star ratings, with all payload fields or only those named."""
    return topics.valid_records(raw_stars(spark, tables_dir), "stars", columns or None)


# Reference SQL (DuckDB dialect) of the parsed topics, over views named after
# the raw tables. Queries of other modules build on these two fragments.
PARSED_PAGEVIEWS_SQL = r"""
SELECT ts,
       TRY_CAST(trim(json_extract_string(v, '$.user_id')) AS BIGINT) AS user_id,
       json_extract_string(v, '$.http_method') AS http_method,
       json_extract_string(v, '$.uri') AS uri,
       json_extract_string(v, '$.client_ip') AS client_ip,
       json_extract_string(v, '$.user_agent') AS user_agent,
       CASE WHEN regexp_matches(json_extract_string(v, '$.latency'),
                                '^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$')
            THEN TRY_CAST(trim(json_extract_string(v, '$.latency')) AS DOUBLE) END AS latency,
       "partition", event_offset
FROM (SELECT DISTINCT "topic", "partition", "offset" AS event_offset, "timestamp" AS ts,
             try(decode(value)) AS v
      FROM pageview_events)
WHERE json_valid(v) AND json_type(v) = 'OBJECT'
  AND regexp_matches(coalesce(json_extract_string(v, '$.user_id'), ''), '^\s*[-+]?[0-9]+\s*$')
"""

PARSED_STARS_SQL = r"""
SELECT ts,
       TRY_CAST(trim(json_extract_string(v, '$.user_id')) AS BIGINT) AS user_id,
       CASE WHEN regexp_matches(json_extract_string(v, '$.stars'), '^\s*[-+]?[0-9]+\s*$')
            THEN TRY_CAST(trim(json_extract_string(v, '$.stars')) AS INTEGER) END AS stars,
       "partition", event_offset
FROM (SELECT DISTINCT "topic", "partition", "offset" AS event_offset, "timestamp" AS ts,
             try(decode(value)) AS v
      FROM star_events)
WHERE json_valid(v) AND json_type(v) = 'OBJECT'
  AND regexp_matches(coalesce(json_extract_string(v, '$.user_id'), ''), '^\s*[-+]?[0-9]+\s*$')
"""
