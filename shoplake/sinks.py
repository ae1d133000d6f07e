"""Writers for lake tables: replace, create-once, append and partitioned layouts.

Tables are folders of Parquet (or JSON lines) files under a lake root. A
replaced table is written to a fresh folder and then swapped in through a
small pointer file, so readers never see a half-written table and a job can
replace a table it reads.
"""

from __future__ import annotations

import datetime
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (any Hadoop-compatible store)."""
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder unless it exists, so that readers find it before the first row comes."""
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing it (metadata, pointers, specs)."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file written by ``write_text``; None when absent."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[tuple[str, int]]:
    """Data files under a folder, recursively, as (path, size) pairs."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    it = fs.listFiles(jpath, True)
    out = []
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if name.startswith(("_", ".")) or not name.endswith(suffix):
            continue
        out.append((st.getPath().toString(), st.getLen()))
    return out


POINTER = "_current"


def replace_table(df: DataFrame, table_dir: str, fmt: str = "parquet",
                  partition_by: list[str] | None = None, description: str | None = None,
                  properties: dict | None = None) -> str:
    """Create or replace a table; the schema may change between versions.

    The new version is written to its own folder, then the pointer is moved,
    which is the commit. Returns the folder of the new version.
    """
    spark = df.sparkSession
    version = f"{table_dir}/v-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(version)
    meta = {"path": version, "format": fmt, "partition_by": partition_by or [],
            "description": description, "properties": properties or {}}
    write_text(spark, f"{table_dir}/{POINTER}", json.dumps(meta))
    return version


def new_version_id() -> str:
    """Name of a fresh version folder."""
    return uuid.uuid4().hex


def commit_version(spark: SparkSession, table_dir: str, version: str, fmt: str,
                   partition_by: list[str], description: str | None = None) -> None:
    """Make an already written version folder the current version of a table."""
    meta = {"path": version, "format": fmt, "partition_by": partition_by,
            "description": description, "properties": {}}
    write_text(spark, f"{table_dir}/{POINTER}", json.dumps(meta))


def table_meta(spark: SparkSession, table_dir: str) -> dict | None:
    """Metadata stored with the current version of a table."""
    text = read_text(spark, f"{table_dir}/{POINTER}")
    return json.loads(text) if text else None


def read_lake_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the current version of a table written by ``replace_table``."""
    meta = table_meta(spark, table_dir)
    if meta is None:
        raise FileNotFoundError(f"no table at {table_dir}")
    return spark.read.format(meta["format"]).load(meta["path"])


DAY_VERSIONS = "_days"
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def replace_days(df: DataFrame, table_dir: str, days: list[datetime.date | None] | None = None) -> None:
    """Replace the rows of ``days`` (all days if None) in a table laid out by ``day``.

    The new rows go to a fresh folder; then a small file that names the folder
    of every day is replaced, which is the commit. Other days' files stay as
    they are.
    """
    spark, version = df.sparkSession, new_version_id()
    folder = f"{table_dir}/version={version}"
    if days is None:
        # Many days, each a small share of the rows: spread their folders over all tasks.
        rows = df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "day")
    else:
        rows = df.hint("rebalance", "day")  # splits a large day
    rows.write.partitionBy("day").parquet(folder)
    versions = {} if days is None else json.loads(read_text(spark, f"{table_dir}/{DAY_VERSIONS}") or "{}")
    for day in days or []:
        versions.pop(str(day or NO_DAY), None)
    fs, jpath = _fs(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(jpath)]
    versions |= {name.removeprefix("day="): version for name in names if name.startswith("day=")}
    write_text(spark, f"{table_dir}/{DAY_VERSIONS}", json.dumps(versions))


def read_days(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """The current rows of a table written by ``replace_days``."""
    versions = json.loads(read_text(spark, f"{table_dir}/{DAY_VERSIONS}") or "{}")
    if not versions:
        return spark.createDataFrame([], schema)
    folders = [f"{table_dir}/version={version}" for version in set(versions.values())]
    stored = spark.read.schema(StructType([*schema.fields, StructField("version", StringType())])).option(
        "basePath", table_dir).parquet(*folders)
    # Both columns are folder names, so Spark reads the files of the current versions only.
    place = F.concat(F.coalesce(F.col("day").cast("string"), F.lit(NO_DAY)), F.lit("/"), "version")
    return stored.where(place.isin([f"{day}/{version}" for day, version in versions.items()])).select(schema.names)


def export_once(df: DataFrame, path: str) -> DataFrame:
    """Write an external Snappy Parquet export only if it does not exist yet.

    An existing export is never refreshed; its stored rows are returned. A
    folder left without its success marker is reported, not removed.
    """
    spark = df.sparkSession
    if not path_exists(spark, f"{path}/_SUCCESS"):
        if path_exists(spark, path):
            raise FileExistsError(f"{path} holds an incomplete export; remove it to export again")
        df.write.mode("errorifexists").option("compression", "snappy").parquet(path)
    return spark.read.parquet(path)


def append_by_name(df: DataFrame, table_dir: str) -> None:
    """Append rows to the current version of a table, matching columns by name.

    Columns are reordered to the table's order; a missing or extra column is
    an error rather than a silent NULL or drop.
    """
    spark = df.sparkSession
    meta = table_meta(spark, table_dir)
    if meta is None:
        raise FileNotFoundError(f"no table at {table_dir}")
    current = read_lake_table(spark, table_dir)
    if sorted(current.columns) != sorted(df.columns):
        raise ValueError(f"columns {df.columns} do not match the table's {current.columns}")
    rows = df.select([df[c].cast(current.schema[c].dataType).alias(c) for c in current.columns])
    writer = rows.write.mode("append").format(meta["format"])
    if meta["partition_by"]:
        writer = writer.partitionBy(*meta["partition_by"])
    writer.save(meta["path"])


def overwrite_if_same_schema(df: DataFrame, table_dir: str) -> bool:
    """Replace a table's rows only when ``df`` has the identical schema.

    Names, types and column order must match; otherwise nothing is written
    and False is returned.
    """
    spark = df.sparkSession
    current = read_lake_table(spark, table_dir)
    same = [(f.name, f.dataType) for f in current.schema.fields] == \
           [(f.name, f.dataType) for f in df.schema.fields]
    if not same:
        return False
    meta = table_meta(spark, table_dir)
    replace_table(df, table_dir, fmt=meta["format"], partition_by=meta["partition_by"],
                  description=meta.get("description"), properties=meta.get("properties"))
    return True


def rename_files(spark: SparkSession, folder: str, suffix: str, new_suffix: str) -> None:
    """Give the files that this run wrote to ``folder`` another suffix."""
    for path, _ in list_files(spark, folder, suffix):
        fs, source = _fs(spark, path)
        target = _fs(spark, path.removesuffix(suffix) + new_suffix)[1]
        if not fs.rename(source, target):
            raise OSError(f"cannot rename {path}")
