"""Run transformations as checkpointed streams and read their outputs back.

A job drains the input that is available (``availableNow``) and stops, or
runs continuously with a processing-time trigger. The checkpoint makes a
restart resume where the last committed micro-batch ended, so no record is
lost or written twice; file sinks commit through their metadata log.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.sinks import path_exists

# JSON lines keep microseconds and the UTC offset of timestamps.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def format_options(fmt: str) -> dict:
    """Writer and reader options of a file format."""
    return JSON_OPTIONS if fmt == "json" else {}


def stream_source_path(path: str, spark: SparkSession | None = None) -> str:
    """Path a file stream source accepts for ``path``.

    File streams watch folders; a single landed file is watched through a
    glob that matches exactly that file. With a session the check goes
    through the cluster's file system, else the local one.
    """
    if spark is not None:
        jvm = spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        is_file = fs.exists(jpath) and fs.getFileStatus(jpath).isFile()
    else:
        is_file = os.path.isfile(path)
    if is_file:
        return path[:-1] + f"[{path[-1]}]"
    return path


def start(df: DataFrame, sink_path: str | None, checkpoint: str, fmt: str = "parquet",
          partition_by: list[str] | None = None, output_mode: str = "append",
          trigger: str | None = "availableNow", foreach_batch=None, query_name: str | None = None):
    """Start a streaming write; ``trigger`` is availableNow, once, or an interval."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger == "availableNow":
        writer = writer.trigger(availableNow=True)
    elif trigger == "once":
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    writer = writer.format(fmt).options(**format_options(fmt))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start(sink_path)


def drain(df: DataFrame, sink_path: str | None, checkpoint: str, **kwargs):
    """Process all available input into the sink, then stop.

    Returns the finished query, whose progress reports rows and state sizes.
    """
    query = start(df, sink_path, checkpoint, **kwargs)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query


def drain_all(specs: list[tuple]) -> list:
    """Drain independent streams together: start all, then wait for all.

    ``specs`` holds (df, sink_path, checkpoint, options) tuples. The queries
    share the executors; the first failure is raised once all have stopped.
    """
    queries = [start(df, path, ckpt, **opts) for df, path, ckpt, opts in specs]
    errors = []
    for query in queries:
        query.awaitTermination()
        if query.exception():
            errors.append(query.exception())
    if errors:
        raise errors[0]
    return queries


def state_rows(query) -> int:
    """Rows left in the state stores of a finished query (0 when stateless)."""
    progress = query.lastProgress or {}
    return sum(op.get("numRowsTotal", 0) for op in progress.get("stateOperators", []))


def add_records(path: str, rows_of: Callable[[DataFrame], DataFrame], keys: list[str], layout: list[str],
                day: Column, time_col: str = "timestamp"):
    """A foreachBatch writer that adds the rows which the table at ``path`` does not hold yet.

    ``rows_of`` makes the table's rows, each once, from a micro-batch. They are
    compared by ``keys`` with what is stored for the days that the micro-batch
    touches, a day more on either side. So copies and replayed micro-batches
    add nothing, a record counts however late it comes, and the stream keeps
    no state. ``layout`` names the folder columns, ``day`` is the date that they
    stand for, and ``time_col`` is the time in the micro-batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # A stream switches adaptive execution off for the sake of its state; there is none here.
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        # A task that meets few folders keeps their files open instead of sorting its rows by folder.
        spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "8")
        rows = rows_of(batch)
        if path_exists(spark, path) and not spark.read.schema(rows.schema).parquet(path).isEmpty():
            first, last = batch.agg(F.date_sub(F.to_date(F.min(time_col)), 1), F.date_add(F.to_date(F.max(time_col)), 1)).first()
            held = spark.read.schema(rows.schema).parquet(path).where(day.between(F.lit(first), F.lit(last)))
            rows = rows.join(held.select(keys), keys, "left_anti").select(rows.columns)
        rows.write.mode("append").partitionBy(*layout).parquet(path)
    return write


def read_folder(spark: SparkSession, path: str, schema: T.StructType, stream: bool = False) -> DataFrame:
    """The ``schema`` columns of a table laid out by ``day``, as a batch or as a stream."""
    reader = spark.readStream if stream else spark.read
    return reader.schema(T.StructType([*schema.fields, T.StructField("day", T.DateType())])).parquet(path).select(schema.names)


def upsert_batches(path: str, fmt: str = "json", partition_by: list[str] | None = None):
    """A foreachBatch writer for update-mode aggregates.

    Each micro-batch's updated rows go to their own ``batch_id=N`` folders,
    below those of ``partition_by``. A replayed batch recomputes the same rows and appends them again; readers
    take one row of the latest batch per key (``read_upserts``), so a replay
    changes nothing and no earlier output is ever deleted.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").format(fmt).options(
            **format_options(fmt)).partitionBy(*(partition_by or []), "batch_id").save(path)
    return write


def read_batches(spark: SparkSession, path: str, fmt: str, schema) -> DataFrame:
    """All rows that ``upsert_batches`` wrote; none if no batch has come yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).options(**format_options(fmt)).schema(schema).load(path)


def read_upserts(spark: SparkSession, path: str, keys: list[str], fmt: str, schema) -> DataFrame:
    """Current rows of an update-mode output: the latest batch's row per key."""
    df = read_batches(spark, path, fmt, schema)
    cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("r"))
    return latest.select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols])


def dated_columns(ts_col: str) -> list:
    """Zero-padded UTC year, month and day folder keys of a timestamp."""
    return [F.date_format(ts_col, "yyyy").alias("year"), F.date_format(ts_col, "MM").alias("month"),
            F.date_format(ts_col, "dd").alias("day")]
