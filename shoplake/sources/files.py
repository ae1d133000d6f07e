"""Landed files: incremental loads, JSON and CSV readers, schema inference.

Incremental loads are file streams with a checkpoint: every run drains the
files that arrived since the last run and stops, so each file is loaded
exactly once and a stopped load resumes where it ended.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.streaming import runner


def stream_files(spark: SparkSession, path: str, fmt: str, schema: T.StructType,
                 options: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of a landing folder as a stream, read with a declared schema."""
    reader = spark.readStream.format(fmt).schema(schema).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(runner.stream_source_path(path, spark))


def with_lineage(df: DataFrame) -> DataFrame:
    """Add the load time and the path of the file each row came from."""
    return df.select("*", F.current_timestamp().alias("receipt_time"),
                     F.col("_metadata.file_path").alias("source_file"))


def load_incremental(spark: SparkSession, landing: str, fmt: str, schema: T.StructType, table: str,
                     checkpoint: str, lineage: bool = False, options: dict | None = None) -> str:
    """Append files not loaded before from ``landing`` to ``table``, then stop."""
    df = stream_files(spark, landing, fmt, schema, options)
    if lineage:
        df = with_lineage(df)
    runner.drain(df, table, checkpoint)
    return table


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None,
              multi_line: bool = False, strict: bool = False) -> DataFrame:
    """JSON lines (or one document per file with ``multi_line``).

    With ``strict`` a malformed document fails the read.
    """
    reader = spark.read.option("multiLine", multi_line).option("mode", "FAILFAST" if strict else "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def infer_json_schema(spark: SparkSession, path: str, hints: dict[str, str] | None = None,
                      as_strings: bool = False) -> T.StructType:
    """Infer a JSON schema over all lines, typed (or all strings), hints winning.

    ``hints`` maps a top-level field to a DDL type that replaces the inferred one.
    """
    inferred = (spark.read.option("samplingRatio", 1.0).option("primitivesAsString", as_strings)
                .json(path).schema)
    hints = hints or {}
    fields = [T.StructField(f.name, T.DataType.fromDDL(hints[f.name]) if f.name in hints else f.dataType)
              for f in inferred.fields if f.name != "_corrupt_record"]
    return T.StructType(fields)


def schema_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """One row per top-level field: name and Spark SQL type."""
    return spark.createDataFrame([(f.name, f.dataType.simpleString()) for f in schema.fields],
                                 "field STRING, data_type STRING")


def save_schema(spark: SparkSession, schema: T.StructType, path: str) -> None:
    """Persist a schema as JSON so later loads can declare it."""
    from shoplake import sinks
    sinks.write_text(spark, path, schema.json())


def load_schema(spark: SparkSession, path: str) -> T.StructType:
    from shoplake import sinks
    return T.StructType.fromJson(json.loads(sinks.read_text(spark, path)))


CSV_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = "|", header: bool = True,
             timestamp_format: str = CSV_TIMESTAMP) -> DataFrame:
    """Delimited text with a header under a declared schema; empty fields are NULL."""
    return (spark.read.schema(schema).option("header", header).option("sep", sep)
            .option("timestampFormat", timestamp_format).option("nullValue", "")
            .option("mode", "PERMISSIVE").csv(path))


def write_csv(df: DataFrame, path: str, sep: str = "|", timestamp_format: str = CSV_TIMESTAMP) -> None:
    """Export as delimited text with a header; NULL as an empty field."""
    (df.write.mode("errorifexists").option("header", True).option("sep", sep)
     .option("timestampFormat", timestamp_format).option("nullValue", "").csv(path))
