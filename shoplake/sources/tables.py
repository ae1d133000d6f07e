"""Batch readers for stored tables.

Every job names its inputs by entity; ``read_table`` resolves a name inside a
folder of Parquet tables (``<dir>/<name>.parquet`` or ``<dir>/<name>/``) and
applies the declared schema, so column pruning and filters reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import schemas

DECLARED = {
    "shop_users": schemas.USERS,
    "vip_users": schemas.VIP_USERS,
    "products": schemas.PRODUCTS,
    "shop_orders": schemas.ORDERS,
    "order_items": schemas.ORDER_ITEMS,
    "pageview_events": schemas.ENVELOPE,
    "star_events": schemas.ENVELOPE,
    "user_emails": schemas.USER_EMAILS,
    "email_updates": schemas.USER_EMAILS,
    "shop_events": schemas.SHOP_EVENTS,
}


def table_path(tables_dir: str, name: str, spark: SparkSession | None = None) -> str:
    """Path of table ``name`` inside ``tables_dir``: ``<name>.parquet`` when that
    exists, else the folder ``<name>``. With a session the check goes through
    the cluster's file system (HDFS, object stores), else the local one."""
    base = tables_dir.rstrip("/")
    single = f"{base}/{name}.parquet"
    if spark is not None:
        from shoplake.sinks import path_exists
        return single if path_exists(spark, single) else f"{base}/{name}"
    return single if os.path.exists(single) else os.path.join(tables_dir, name)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a stored table, cast to its declared schema when it has one."""
    df = spark.read.parquet(table_path(tables_dir, name, spark))
    schema = DECLARED.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_path(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a table folder in place (Parquet, JSON, CSV, ORC)."""
    return spark.read.format(fmt).load(path)
