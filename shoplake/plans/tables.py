"""Table jobs: partitioned writes, checked overwrites, merges, clones,
layout rewrites, quality rules and reader-dependent views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import schemas, sinks
from shoplake.functions import features as fx
from shoplake.operators import features as feat
from shoplake.operators import tables as tb
from shoplake.plans import clickstream, inputs, ml
from shoplake.session import in_utc, lake_root
from shoplake.sources.tables import read_table


def _root(spark, tables_dir, lake_dir):
    return lake_root(spark, tables_dir, lake_dir)


@in_utc
def orders_by_month(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Orders written in folders by year and month of the order date (overwrite)."""
    table = f"{_root(spark, tables_dir, lake_dir)}/silver/orders_by_month"
    orders = inputs.orders(spark, tables_dir)
    out = orders.withColumns({"order_year": F.year("orderDate"), "order_month": F.month("orderDate")})
    sinks.replace_table(out, table, partition_by=["order_year", "order_month"])
    return sinks.read_lake_table(spark, table).select(
        *[f.name for f in schemas.ORDERS.fields],
        F.col("order_year").cast("int"), F.col("order_month").cast("int"))


def _silver_orders(spark, tables_dir, lake_dir):
    """The silver orders table, created from the orders snapshot when absent."""
    table = f"{_root(spark, tables_dir, lake_dir)}/silver/orders"
    if sinks.table_meta(spark, table) is None:
        sinks.replace_table(read_table(spark, tables_dir, "shop_orders"), table,
                            description="Orders, silver copy of the snapshot")
    return table


@in_utc
def overwrite_orders_checked(spark: SparkSession, tables_dir: str, lake_dir: str | None = None,
                             new_data: DataFrame | None = None) -> DataFrame:
    """Replace the silver orders rows only when the new data has the identical schema.

    A refused overwrite leaves the table unchanged; the current rows are returned.
    """
    table = _silver_orders(spark, tables_dir, lake_dir)
    data = new_data if new_data is not None else read_table(spark, tables_dir, "shop_orders")
    sinks.overwrite_if_same_schema(data, table)
    return sinks.read_lake_table(spark, table)


def append_orders(table: str, batch: DataFrame) -> DataFrame:
    """The orders table after appending a batch whose columns may be in another order."""
    sinks.append_by_name(batch, table)
    return sinks.read_lake_table(batch.sparkSession, table)


@in_utc
def merge_user_emails(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Upsert e-mail changes: fill missing e-mails of known users, insert new users."""
    table = f"{_root(spark, tables_dir, lake_dir)}/silver/user_emails"
    target = read_table(spark, tables_dir, "user_emails")
    source = read_table(spark, tables_dir, "email_updates")
    merged = tb.merge_fill_missing(target, source, "user_id", "email", "updated")
    sinks.replace_table(merged, table, description="User e-mails with merged updates")
    return sinks.read_lake_table(spark, table)


@in_utc
def clone_orders_table(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """An independent full copy of the silver orders table (own files, same layout)."""
    root = _root(spark, tables_dir, lake_dir)
    source = _silver_orders(spark, tables_dir, lake_dir)
    meta = sinks.table_meta(spark, source)
    clone = f"{root}/silver/orders_clone"
    sinks.replace_table(sinks.read_lake_table(spark, source), clone, partition_by=meta["partition_by"],
                        description="Full copy of the silver orders table")
    return sinks.read_lake_table(spark, clone)


TARGET_FILE_BYTES = 128 * 1024 * 1024
DATE_FOLDERS = ["year", "month", "day"]


@in_utc
def compact_pageview_archive(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Rewrite the raw pageview archive as few large files per date folder."""
    root = _root(spark, tables_dir, lake_dir)
    source = clickstream.run_raw_pageviews_archive(spark, tables_dir, lake_dir)
    rows = spark.read.schema(clickstream.PV_ARCHIVE_SCHEMA).parquet(source)
    table = f"{root}/bronze/pageviews_compacted"
    version = f"{table}/v-{sinks.new_version_id()}"
    tb.compact(rows, version, DATE_FOLDERS, tb.folder_sizes(rows, DATE_FOLDERS), TARGET_FILE_BYTES)
    sinks.commit_version(spark, table, version, "parquet", DATE_FOLDERS, "Compacted raw pageview archive")
    return spark.read.schema(clickstream.PV_ARCHIVE_SCHEMA).parquet(version).select(*clickstream.PV_ARCHIVE_COLUMNS)


@in_utc
def cluster_pageview_archive(spark: SparkSession, tables_dir: str, lake_dir: str | None = None,
                             files: int | None = None) -> DataFrame:
    """Rewrite the raw pageview archive clustered along a Z-curve of user and time.

    By default files are near the target size, and at least 16, so that a filter can skip some.
    """
    root = _root(spark, tables_dir, lake_dir)
    source = clickstream.run_raw_pageviews_archive(spark, tables_dir, lake_dir)
    rows = spark.read.schema(clickstream.PV_ARCHIVE_SCHEMA).parquet(source)
    if files is None:
        size = tb.folder_sizes(rows, DATE_FOLDERS).agg(F.sum("bytes")).first()[0] or 0
        files = max(16, size // TARGET_FILE_BYTES)
    table = f"{root}/bronze/pageviews_clustered"
    version = f"{table}/v-{sinks.new_version_id()}"
    tb.cluster_by(rows, version, ("user_id", "EventEnqueuedUtcTime"), files)
    sinks.commit_version(spark, table, version, "parquet", [], "Raw pageview archive clustered by user and time")
    return spark.read.schema(clickstream.PV_ARCHIVE_SCHEMA).parquet(version).select(*clickstream.PV_ARCHIVE_COLUMNS)


def order_rules() -> dict:
    """Named quality rules of the orders table (NULL counts as a violation)."""
    return {"valid_user": F.col("userId").isNotNull(),
            "valid_date": F.col("orderDate").isNotNull(),
            "valid_value": F.col("orderValue") > 0}


@in_utc
def validate_orders(spark: SparkSession, tables_dir: str, lake_dir: str | None = None,
                    fail: bool = False) -> DataFrame:
    """Violations per quality rule; the clean orders table keeps passing rows.

    In fail mode any violation stops the job before anything is written.
    """
    report, clean = tb.check_rules(inputs.orders(spark, tables_dir), order_rules())
    report = report.cache()
    if fail:
        broken = [r.rule for r in report.collect() if r.violations > 0]
        if broken:
            raise ValueError(f"orders violate {broken}")
    sinks.replace_table(clean, f"{_root(spark, tables_dir, lake_dir)}/silver/orders_clean",
                        description="Orders passing valid_user, valid_date and valid_value")
    return report


@in_utc
def redact_user_contacts(spark: SparkSession, tables_dir: str, is_member: bool = False) -> DataFrame:
    """Users with street address and phone number redacted for non-members."""
    users = inputs.users(spark, tables_dir).select("id", "name", "city", "street_address", "phone_number")
    return tb.redact_columns(users, ["street_address", "phone_number"], is_member)


@in_utc
def mask_user_emails(spark: SparkSession, tables_dir: str, is_privileged: bool = False) -> DataFrame:
    """E-mail addresses reduced to their domain for unprivileged readers."""
    return tb.mask_email(read_table(spark, tables_dir, "user_emails"), "email", is_privileged)


ORDER_VALUE_LIMIT = 1_000_000


@in_utc
def restrict_large_orders(spark: SparkSession, tables_dir: str, is_privileged: bool = False) -> DataFrame:
    """Orders above one million (and unknown values) hidden from unprivileged readers."""
    return tb.restrict_rows(inputs.orders(spark, tables_dir), F.col("orderValue") <= ORDER_VALUE_LIMIT,
                            is_privileged)


@in_utc
def merge_user_features(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Upsert a per-user order count into the user feature table, adding the column."""
    root = _root(spark, tables_dir, lake_dir)
    old = ml.user_features(spark, tables_dir, lake_dir)
    new = (inputs.orders(spark, tables_dir).where(F.col("userId").isNotNull())
           .groupBy(F.col("userId").alias("user_id")).agg(F.count(F.lit(1)).alias("order_count")))
    merged = feat.merge_features(old, new, ["user_id"]).select("user_id", *fx.USER_FEATURES, "order_count")
    table = f"{root}/{ml.USER_FEATURE_TABLE}"
    feat.write_features(merged, table, ["user_id"], "Per-user features with order counts")
    return feat.read_features(spark, table)
