"""Relational sources: full snapshots of SQL tables over JDBC.

A snapshot is one consistent read of the whole table. With a numeric key
and bounds the read is split into ``num_partitions`` range queries that run
in parallel on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_snapshot(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                  partition_column: str | None = None, lower_bound: int | None = None,
                  upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a whole SQL table, optionally as parallel key ranges."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def register_table(spark: SparkSession, name: str, url: str, table: str, user: str | None = None,
                   password_option: str | None = None) -> None:
    """Name a remote table for SQL as a temporary view (credentials stay out of the catalog)."""
    options = [f"url '{url}'", f"dbtable '{table}'"]
    if user:
        options.append(f"user '{user}'")
    if password_option:
        options.append(f"password '{password_option}'")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} USING jdbc OPTIONS ({', '.join(options)})")
