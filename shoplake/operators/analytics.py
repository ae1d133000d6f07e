"""Generic analytics recipes: frequency tables, profiles, histograms, sets.

Every aggregate here combines partially per task before its shuffle; only
bounded results (bin edges, category lists) ever reach the driver.
"""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Frequency table of a column (NULL is its own value), most frequent first."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name)).orderBy(F.desc(count_name), column)


def distinct_counts(df: DataFrame, key: str, entity: str, name: str) -> DataFrame:
    """Number of distinct ``entity`` values per ``key``, most frequent first."""
    return (df.select(key, entity).distinct().groupBy(key).agg(F.count(F.lit(1)).alias(name))
            .orderBy(F.desc(name), key))


def profile(df: DataFrame, column: str, accuracy: int = 10000) -> DataFrame:
    """Count, nulls, zeros, mean, sample deviation, extremes and quartiles.

    One aggregate; quartiles come from the approximate percentile sketch
    (relative rank error 1/accuracy), so the profile is a single pass.
    """
    c = F.col(column)
    q = F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy)
    stats = df.agg(F.count(c).alias("count"), F.count_if(c.isNull()).alias("nulls"),
                   F.count_if(c == 0).alias("zeros"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("stddev"),
                   F.min(c).alias("min"), q.alias("q"), F.max(c).alias("max"))
    names = ["count", "nulls", "zeros", "mean", "stddev", "min", "p25", "p50", "p75", "max"]
    values = [F.col("count"), F.col("nulls"), F.col("zeros"), F.col("mean"), F.col("stddev"), F.col("min"),
              F.col("q")[0], F.col("q")[1], F.col("q")[2], F.col("max")]
    pairs = F.array(*[F.struct(F.lit(n).alias("statistic"), v.cast("double").alias("value"))
                      for n, v in zip(names, values)])
    return stats.select(F.inline(pairs))


def histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Counts in ``bins`` equal-width bins between the column's min and max.

    The bounds are one aggregate; each value's bin is a built-in expression
    (the maximum falls in the last bin), counted per bin and joined to the
    full list of bins so empty bins appear with 0.
    """
    spark = df.sparkSession
    c = F.col(column)
    lo, hi = df.agg(F.min(c), F.max(c)).collect()[0]
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return all_bins.select("bin", F.lit(None).cast("double").alias("lower"),
                               F.lit(None).cast("double").alias("upper"), F.lit(0).cast("bigint").alias("count"))
    width = (hi - lo) / bins
    if width == 0:
        b = F.lit(1)
    else:
        b = F.least(F.floor((c - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = df.where(c.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    return (all_bins.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
            .orderBy("bin"))


def top_k(df: DataFrame, k: int, order: list, rank_name: str = "rank") -> DataFrame:
    """The first k rows by ``order``, numbered 1..k.

    ``orderBy().limit()`` plans a per-task top-k merged once, so no full sort.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def index_and_one_hot(df: DataFrame, column: str, index_col: str, vector_col: str) -> DataFrame:
    """Index categories by descending frequency (ties alphabetical, NULL rows
    skipped) and encode the index as a one-hot array without the last slot."""
    indexer = StringIndexer(inputCol=column, outputCol=index_col, handleInvalid="skip",
                            stringOrderType="frequencyDesc")
    indexed = indexer.fit(df).transform(df)
    encoder = OneHotEncoder(inputCols=[index_col], outputCols=["_vec"], dropLast=True)
    encoded = encoder.fit(indexed).transform(indexed)
    return encoded.withColumn(index_col, F.col(index_col).cast("int")) \
        .withColumn(vector_col, vector_to_array("_vec")).drop("_vec")
