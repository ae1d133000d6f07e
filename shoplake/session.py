"""Session settings and the location of the lake's working folders."""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Callable

from pyspark.sql import SparkSession

# Version of the lake's table and checkpoint layouts.
LAKE_VERSION = "7"

# Settings every job relies on: UTC wall clock, adaptive execution with
# skew-join splitting and partition coalescing, and ANSI-safe parsing.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "shoplake",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Pin the runtime SQL settings on an existing session."""
    for key, value in DEFAULT_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:
            pass


def in_utc(job: Callable) -> Callable:
    """Let a job read days and hours in UTC, whatever time zone its caller's session has.

    Spark binds the time zone to an expression when the expression is built, so
    the result stays right after the caller's setting is back in place.
    """
    @functools.wraps(job)
    def run(spark: SparkSession, *args, **kwargs):
        zone = spark.conf.get("spark.sql.session.timeZone")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        try:
            return job(spark, *args, **kwargs)
        finally:
            spark.conf.set("spark.sql.session.timeZone", zone)
    return run


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Lineage cuts, stream checkpoints and lake tables live below it, so every
    executor and a restarted driver see the same files.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        # The warehouse folder is the other location every executor shares.
        value = spark.conf.get("spark.sql.warehouse.dir")
    return value.rstrip("/")


def lake_root(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> str:
    """Root of the bronze/silver/gold folders fed from ``tables_dir``.

    An explicit ``lake_dir`` wins. Otherwise the lake sits in the shared
    checkpoint folder under a name derived from the input folder and the
    library's output version, so runs over the same inputs resume the same
    checkpoints and tables, and a release that changes an output layout
    starts a new lake instead of resuming an incompatible checkpoint.
    """
    if lake_dir:
        return lake_dir.rstrip("/")
    place = tables_dir.rstrip("/") if "://" in tables_dir else os.path.abspath(tables_dir)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/shoplake-lake-{LAKE_VERSION}-{tag}"
