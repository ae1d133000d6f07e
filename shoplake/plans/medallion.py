"""Lake ingestion and refresh: landed files and SQL snapshots to bronze,
bronze to silver, and the gold engagement refresh over the stream-fed tables.

Landed documents are loaded incrementally (each file once, resumable);
the SQL tables are full snapshots that replace the previous copy. Both
topics are parsed incrementally into silver. ``medallion_run`` runs the
whole lake refresh in order; every step can be re-run without adding
duplicates.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake import schemas, sinks
from shoplake.operators import engagement as eng
from shoplake.plans import clickstream
from shoplake.session import in_utc, lake_root
from shoplake.sources import files
from shoplake.sources.tables import read_table, table_path
from shoplake.streaming import runner

LANDED = {
    # entity: (landed table name, declared schema, keep lineage columns)
    "users": ("shop_users", schemas.USERS, True),
    "vipusers": ("vip_users", schemas.VIP_USERS, False),
    "products": ("products", schemas.PRODUCTS, False),
}
SNAPSHOTS = {"orders": "shop_orders", "items": "order_items"}
LOG = logging.getLogger(__name__)


def _root(spark, tables_dir, lake_dir):
    return lake_root(spark, tables_dir, lake_dir)


@in_utc
def run_load(spark: SparkSession, tables_dir: str, entity: str, lake_dir: str | None = None) -> str:
    """Incrementally load one landed entity into its bronze table."""
    root = _root(spark, tables_dir, lake_dir)
    name, schema, lineage = LANDED[entity]
    landing = table_path(tables_dir, name, spark)
    fmt = "json" if landing.endswith(".json") else "parquet"
    return files.load_incremental(spark, landing, fmt, schema, f"{root}/bronze/{entity}",
                                  f"{root}/_checkpoints/load_{entity}", lineage=lineage)


@in_utc
def load_users_incremental(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Landed user documents appended to bronze users, each file once, with lineage."""
    path = run_load(spark, tables_dir, "users", lake_dir)
    bronze = T.StructType(schemas.USERS.fields + [T.StructField("receipt_time", T.TimestampType()),
                                                  T.StructField("source_file", T.StringType())])
    return spark.read.schema(bronze).parquet(path)


@in_utc
def load_vip_users_incremental(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """The landed VIP list appended to bronze vipusers (repeats kept)."""
    return spark.read.schema(schemas.VIP_USERS).parquet(run_load(spark, tables_dir, "vipusers", lake_dir))


@in_utc
def load_products_folder(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """The landed product documents appended to bronze products."""
    return spark.read.schema(schemas.PRODUCTS).parquet(run_load(spark, tables_dir, "products", lake_dir))


def load_documents(spark: SparkSession, users: str, vip: str, products: str, lake_dir: str) -> DataFrame:
    """Load landed JSON documents into the bronze tables users, vipusers and products.

    ``users`` and ``vip`` hold one document per line, ``products`` is a folder
    with one document per file. Documents are read under their declared
    schemas; a missing path or a malformed document fails the load. Returns
    one row per document: its entity, id, name, description and ``entries``
    (a user's jobs, a product's pages).
    """
    loaded = []
    for entity, path, entries in (("users", users, "jobs"), ("vipusers", vip, None), ("products", products, "pages")):
        _, schema, _ = LANDED[entity]
        documents = files.read_json(spark, path, schema, multi_line=entity == "products", strict=True)
        table = f"{lake_dir}/bronze/{entity}"
        sinks.replace_table(documents, table)
        rows = sinks.read_lake_table(spark, table).select("*", F.lit(entity).alias("entity"))
        loaded.append(rows.withColumnRenamed(entries, "entries") if entries else rows)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), loaded).select(
        "entity", "id", "name", "description", "entries")


def snapshot_table(source: DataFrame, path: str) -> str:
    """Replace a bronze snapshot with a full copy of ``source`` (Snappy Parquet)."""
    return sinks.replace_table(source, path, description="Full snapshot of a SQL table")


@in_utc
def run_snapshot(spark: SparkSession, tables_dir: str, entity: str, lake_dir: str | None = None,
                 source: DataFrame | None = None) -> str:
    """Snapshot one SQL table into bronze. ``source`` is the table as read
    (for example ``sources.jdbc.read_snapshot``); by default the stored copy."""
    root = _root(spark, tables_dir, lake_dir)
    src = source if source is not None else read_table(spark, tables_dir, SNAPSHOTS[entity])
    table = f"{root}/bronze/{entity}"
    snapshot_table(src, table)
    return table


@in_utc
def snapshot_orders(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Full snapshot of the orders table into bronze, replacing the previous one."""
    return sinks.read_lake_table(spark, run_snapshot(spark, tables_dir, "orders", lake_dir))


@in_utc
def snapshot_order_items(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Full snapshot of the order items table into bronze, replacing the previous one."""
    return sinks.read_lake_table(spark, run_snapshot(spark, tables_dir, "items", lake_dir))


# --- bronze to silver ----------------------------------------------------------------

def _copy_stream(spark, root, entity, bronze, schema, partition_by=None):
    silver = f"{root}/silver/{entity}"
    df = spark.readStream.schema(schema).parquet(bronze)
    runner.drain(df, silver, f"{root}/_checkpoints/silver_{entity}", partition_by=partition_by)
    return spark.read.schema(schema).parquet(silver).count()


@in_utc
def bronze_to_silver(spark: SparkSession, tables_dir: str, lake_dir: str | None = None,
                     compat: bool = False) -> DataFrame:
    """Copy seven bronze entities to silver and report each one's status.

    Snapshot entities (orders, items) replace silver; the others append only
    rows not copied before (a checkpointed stream over the bronze table). A
    failing entity is reported and the others still load. With ``compat``
    snapshots are appended as insert-only sinks do, so every run adds another
    full copy of orders and items.
    """
    root = _root(spark, tables_dir, lake_dir)
    steps = []

    def landed(entity):
        def run():
            bronze = run_load(spark, tables_dir, entity, lake_dir)
            schema = spark.read.parquet(bronze).schema
            return _copy_stream(spark, root, entity, bronze, schema)
        return run

    def snapshot(entity):
        def run():
            bronze = run_snapshot(spark, tables_dir, entity, lake_dir)
            silver = f"{root}/silver/{entity}"
            if compat and sinks.table_meta(spark, silver) is not None:
                sinks.append_by_name(sinks.read_lake_table(spark, bronze), silver)
            else:
                sinks.replace_table(sinks.read_lake_table(spark, bronze), silver)
            return sinks.read_lake_table(spark, silver).count()
        return run

    def archive(entity, build, schema):
        def run():
            bronze = build(spark, tables_dir, lake_dir)
            return _copy_stream(spark, root, f"{entity}_archive", bronze, T.StructType.fromDDL(schema),
                                ["year", "month", "day"])
        return run

    steps = [("users", "append", landed("users")), ("vipusers", "append", landed("vipusers")),
             ("products", "append", landed("products")),
             ("orders", "append" if compat else "overwrite", snapshot("orders")),
             ("items", "append" if compat else "overwrite", snapshot("items")),
             ("pageviews", "append", archive("pageviews", clickstream.run_raw_pageviews_archive,
                                             clickstream.PV_ARCHIVE_SCHEMA)),
             ("stars", "append", archive("stars", clickstream.run_raw_stars_archive,
                                         clickstream.STAR_ARCHIVE_SCHEMA))]
    report = []
    for entity, mode, run in steps:
        try:
            report.append((entity, mode, "succeeded", int(run())))
        except Exception:
            LOG.exception("copying %s from bronze to silver failed", entity)
            report.append((entity, mode, "failed", None))
    return spark.createDataFrame(report, "entity STRING, mode STRING, status STRING, rows BIGINT")


# --- gold refresh --------------------------------------------------------------------

def engagements_from_lake(spark: SparkSession, root: str) -> DataFrame:
    """Engagement rows over the stream-fed bronze and silver tables."""
    users = spark.read.parquet(f"{root}/bronze/users").select(*[f.name for f in schemas.USERS.fields])
    vip = spark.read.schema(schemas.VIP_USERS).parquet(f"{root}/bronze/vipusers")
    orders = sinks.read_lake_table(spark, f"{root}/bronze/orders")
    items = sinks.read_lake_table(spark, f"{root}/bronze/items")
    pageviews, stars = (runner.read_folder(spark, clickstream.parsed_path(root, topic), schema)
                        for topic, (_, schema) in clickstream.SOURCES.items())
    return eng.engagements(users, pageviews, orders, items, stars, vip)


def refresh_gold(spark: SparkSession, root: str) -> DataFrame:
    """Recompute the engagement table in full and replace the gold version."""
    table = f"{root}/gold/engagements"
    sinks.replace_table(engagements_from_lake(spark, root), table,
                        description="Per-user engagement, one row per user id")
    return sinks.read_lake_table(spark, table)


@in_utc
def refresh_engagements(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Drain the incremental loads and topic parsers, then recompute gold in full."""
    root = _root(spark, tables_dir, lake_dir)
    run_load(spark, tables_dir, "users", lake_dir)
    run_load(spark, tables_dir, "vipusers", lake_dir)
    run_snapshot(spark, tables_dir, "orders", lake_dir)
    run_snapshot(spark, tables_dir, "items", lake_dir)
    clickstream.run_parse_topics(spark, tables_dir, lake_dir)
    return refresh_gold(spark, root)


@in_utc
def medallion_run(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """The whole lake refresh end to end, in order, each step resumable.

    Incremental loads of users, VIP list and products; snapshots of orders
    and items; parsing of both topics; the severe-latency alerts and the
    pageview-star correlation as streaming tables; then the gold refresh.
    """
    root = _root(spark, tables_dir, lake_dir)
    for entity in ("users", "vipusers", "products"):
        run_load(spark, tables_dir, entity, lake_dir)
    for entity in ("orders", "items"):
        run_snapshot(spark, tables_dir, entity, lake_dir)
    pv, st = clickstream.run_parse_topics(spark, tables_dir, lake_dir)
    pending = []
    clickstream.run_alerts(spark, tables_dir, lake_dir, 4000, "pageviews_severe_latency", "parquet", False, pv,
                           defer=pending)
    clickstream.run_correlation(spark, tables_dir, lake_dir, "elapsed", pv, st, defer=pending)
    runner.drain_all(pending)
    return refresh_gold(spark, root)


def lake_row_counts(spark: SparkSession, root: str) -> dict:
    """Row counts of the intermediate tables (for checking re-runs add nothing)."""
    out = {}
    for name in ("bronze/users", "bronze/vipusers", "bronze/products", "silver/pageviews", "silver/stars",
                 "silver/pageviews_severe_latency", "silver/pageview_star_pairs"):
        if sinks.path_exists(spark, f"{root}/{name}"):
            out[name] = spark.read.parquet(f"{root}/{name}").count()
    for name in ("bronze/orders", "bronze/items"):
        out[name] = sinks.read_lake_table(spark, f"{root}/{name}").count()
    return out
