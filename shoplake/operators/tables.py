"""Table recipes: upserts, checked overwrites, compaction, clustering,
quality rules and reader-dependent masking.

Rewrites never modify their input in place: the new layout is written to
its own folder, so a failure leaves the old table intact.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# --- upserts ----------------------------------------------------------------------

def latest_per_key(df: DataFrame, key: str, ts: str, value: str) -> DataFrame:
    """One row per key: the latest ``ts``; ties prefer a non-NULL ``value``,
    then the smallest value in binary order.

    A min over an ordering struct is an ordinary aggregate, so it combines
    map-side instead of sorting each key's rows.
    """
    order = F.struct((F.unix_micros(F.col(ts)) * -1).alias("t"), F.col(value).isNull().alias("n"),
                     F.col(value).alias("v"), F.col(ts).alias("ts"))
    best = df.groupBy(key).agg(F.min(order).alias("b"))
    return best.select(key, F.col("b.v").alias(value), F.col("b.ts").alias(ts))


def merge_fill_missing(target: DataFrame, source: DataFrame, key: str, value: str, ts: str) -> DataFrame:
    """Upsert: matched rows take the source only where the target value is
    NULL and the source value is not; unmatched source rows are inserted."""
    src = latest_per_key(source, key, ts, value)
    t = target.select(key, F.col(value).alias("t_v"), F.col(ts).alias("t_ts"), F.lit(True).alias("t_in"))
    s = src.select(key, F.col(value).alias("s_v"), F.col(ts).alias("s_ts"), F.lit(True).alias("s_in"))
    joined = t.join(s, key, "full_outer")
    take_source = F.col("t_in").isNull() | (F.col("t_v").isNull() & F.col("s_v").isNotNull())
    return joined.select(key, F.when(take_source, F.col("s_v")).otherwise(F.col("t_v")).alias(value),
                         F.when(take_source, F.col("s_ts")).otherwise(F.col("t_ts")).alias(ts))


# --- reader-dependent views -----------------------------------------------------

REDACTED = "REDACTED"


def redact_columns(df: DataFrame, columns: list[str], allowed: bool) -> DataFrame:
    """Replace ``columns`` with the text REDACTED unless the reader is allowed."""
    if allowed:
        return df
    return df.withColumns({c: F.lit(REDACTED) for c in columns})


def email_domain(email: Column) -> Column:
    """Text after the last @ (empty without one); NULL stays NULL."""
    return F.regexp_extract(email, r"@([^@]*)$", 1)


def mask_email(df: DataFrame, column: str, allowed: bool) -> DataFrame:
    if allowed:
        return df
    return df.withColumn(column, email_domain(F.col(column)))


def restrict_rows(df: DataFrame, predicate: Column, allowed: bool) -> DataFrame:
    """Unprivileged readers see only rows where ``predicate`` is true."""
    return df if allowed else df.where(predicate)


# --- quality rules ----------------------------------------------------------------

def check_rules(df: DataFrame, rules: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Violation count per named rule (NULL counts as a violation) and the
    rows that pass every rule. The counts are one aggregate."""
    passes = {name: F.coalesce(cond, F.lit(False)) for name, cond in rules.items()}
    counts = df.agg(*[F.count_if(~p).alias(name) for name, p in passes.items()])
    report = counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(name).cast("bigint").alias("violations"))
        for name in rules])))
    clean = df
    for p in passes.values():
        clean = clean.where(p)
    return report, clean


# --- layout rewrites ----------------------------------------------------------------

def compact(df: DataFrame, path: str, partition_cols: list[str], folder_bytes: DataFrame | None = None,
            target_bytes: int = 128 * 1024 * 1024) -> None:
    """Rewrite a partitioned table as few large files per folder.

    ``folder_bytes`` gives the bytes of each partition folder
    (``folder_sizes``). A folder is split into buckets of one and a half to
    three times the target, each written by one task: rows take less room in
    large files than in small ones, and no file should end below the target. A
    smaller folder becomes a single file.
    """
    if folder_bytes is not None:
        buckets = folder_bytes.select(*partition_cols, F.greatest(
            F.lit(1), F.floor(F.col("bytes") / F.lit(1.5 * target_bytes))).cast("int").alias("_buckets"))
        df = df.join(buckets, partition_cols, "left").fillna({"_buckets": 1})
        bucket = F.pmod(F.xxhash64(*df.columns), F.col("_buckets"))
    else:
        bucket = F.lit(0)
    out = df.withColumn("_bucket", bucket).repartition(*[F.col(c) for c in partition_cols], F.col("_bucket"))
    out.drop("_bucket", "_buckets").write.mode("errorifexists").partitionBy(*partition_cols).parquet(path)


def interleave_bits(x: Column, y: Column, bits: int) -> Column:
    """Z-order value of two non-negative ints of ``bits`` bits each."""
    z = F.lit(0).cast("bigint")
    for i in range(bits):
        z = z.bitwiseOR(F.shiftleft(F.shiftright(x, i).bitwiseAND(1).cast("bigint"), 2 * i + 1))
        z = z.bitwiseOR(F.shiftleft(F.shiftright(y, i).bitwiseAND(1).cast("bigint"), 2 * i))
    return z


def zorder(df: DataFrame, columns: tuple[str, str], bits: int = 10, rel_error: float = 0.001) -> DataFrame:
    """Rows ordered along a Z-curve of two columns.

    Each column is mapped to its approximate quantile bucket (2^bits buckets,
    boundaries from a sketch: only the boundaries reach the driver), the two
    bucket numbers are bit-interleaved, and the table is range-partitioned
    and sorted by the result, so each file covers a narrow box of both.
    """
    n = 2 ** bits
    out = df
    idx = []
    for i, c in enumerate(columns):
        num = F.col(c).cast("double") if dict(df.dtypes)[c] != "timestamp" else F.unix_micros(c).cast("double")
        out = out.withColumn(f"_z{i}", num)
        splits = out.approxQuantile(f"_z{i}", [k / n for k in range(1, n)], rel_error)
        bounds = sorted(set(s for s in splits if s is not None and not math.isnan(s)))
        bounds = [-math.inf] + bounds + [math.inf]
        out = Bucketizer(splits=bounds, inputCol=f"_z{i}", outputCol=f"_b{i}", handleInvalid="keep").transform(out)
        idx.append(F.col(f"_b{i}").cast("int"))
    out = out.withColumn("_zvalue", interleave_bits(idx[0], idx[1], bits + 1))
    return out.drop("_z0", "_z1", "_b0", "_b1")


def cluster_by(df: DataFrame, path: str, columns: tuple[str, str], files: int,
               partition_cols: list[str] | None = None) -> None:
    """Write ``df`` to ``path`` clustered along the Z-curve of two columns."""
    z = zorder(df, columns)
    out = z.repartitionByRange(files, "_zvalue").sortWithinPartitions("_zvalue").drop("_zvalue")
    writer = out.write.mode("errorifexists")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def folder_sizes(table: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Bytes per partition folder of a table read from files; no column data is read."""
    files = table.select(*partition_cols, "_metadata.file_path", "_metadata.file_size").distinct()
    return files.groupBy(*partition_cols).agg(F.sum("file_size").alias("bytes"))
