"""Feature tables of the order-value model and generic feature preparation.

The user table is built on the per-user spend aggregate, the order table is
a single projection of the orders (no shuffle), and the training set looks
user features up by key. Category lists are fixed, not inferred per batch,
so training and scoring see identical columns.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake import sinks
from shoplake.functions import features as fx
from shoplake.operators.engagement import user_spend


def user_features(users: DataFrame, orders: DataFrame, vip: DataFrame, as_of_year: int = 2024) -> DataFrame:
    """Per user: spend (0 when none), VIP, age-band, sex and region flags."""
    spend = user_spend(users, orders, vip)
    bn, region = F.col("birth_number"), F.col("administrative_unit")
    cols = {"total_orders_value": F.coalesce("total_orders_value", F.lit(0.0)),
            "is_vip": F.col("is_vip").cast("int"),
            **fx.age_band_flags(bn, as_of_year),
            "is_woman": fx.is_woman(bn),
            **fx.region_dummies(region)}
    return spend.select("user_id", *[c.alias(n) for n, c in cols.items()])


def order_features(orders: DataFrame) -> DataFrame:
    """Per order: ids, value and the 20 weekday, month and time-of-day flags."""
    flags = fx.time_flags(F.col("orderDate"))
    return orders.select(F.col("orderId").alias("order_id"), F.col("userId").alias("user_id"),
                         F.col("orderValue").alias("order_value"),
                         *[c.alias(n) for n, c in flags.items()])


def lookup_features(df: DataFrame, features: DataFrame, key: str, names: list[str] | None = None) -> DataFrame:
    """Add the named features (or all) of a keyed feature table by key (left join)."""
    names = names or [c for c in features.columns if c != key]
    return df.join(features.select(key, *names), [key], "left").select(*df.columns, *names)


def training_set(orders_features: DataFrame, user_feats: DataFrame, label: str = "order_value",
                 exclude: list[str] | None = None) -> DataFrame:
    """Label and order flags plus user features looked up by user id.

    Exclusions that name absent columns are ignored.
    """
    out = lookup_features(orders_features, user_feats, "user_id")
    drop = [c for c in (exclude or []) if c in out.columns]
    return out.drop(*drop)


def check_key(df: DataFrame, keys: list[str]) -> None:
    """Fail unless the key columns are non-NULL and unique."""
    any_null = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()
    stats = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
             .agg(F.count_if(F.col("n") > 1).alias("dupes"),
                  F.sum(F.when(any_null, F.col("n"))).alias("nulls")).collect()[0])
    if stats.dupes or stats.nulls:
        raise ValueError(f"key {keys} has {stats.dupes} repeated and {stats.nulls or 0} NULL values")


def write_features(df: DataFrame, table_dir: str, keys: list[str], description: str) -> str:
    """Overwrite a keyed feature table after checking its key."""
    check_key(df, keys)
    return sinks.replace_table(df, table_dir, description=description,
                               properties={"primary_keys": keys})


def read_features(spark, table_dir: str) -> DataFrame:
    return sinks.read_lake_table(spark, table_dir)


def merge_features(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert rows and add columns: the union of both schemas by key.

    Columns present in both take the new value where the new side has the
    key; columns only on one side keep that side's values.
    """
    both = old.join(new.withColumn("_new", F.lit(True)), keys, "full_outer")
    old_cols = [c for c in old.columns if c not in keys]
    new_cols = [c for c in new.columns if c not in keys]
    out = [F.col(k) for k in keys]
    for c in old_cols:
        if c in new_cols:
            out.append(F.when(F.col("_new"), new[c]).otherwise(old[c]).alias(c))
        else:
            out.append(F.col(c))
    out += [F.col(c) for c in new_cols if c not in old_cols]
    return both.select(*out)


def drop_sparse(df: DataFrame, label: str, features: list[str], min_present: int,
                max_null_share: float = 0.5) -> DataFrame:
    """Drop unlabelled rows, rows with fewer than ``min_present`` non-NULL
    features, then feature columns more than ``max_null_share`` NULL.

    The column null shares are one aggregate over the kept rows; only the
    per-column shares reach the driver.
    """
    present = sum((F.col(c).isNotNull().cast("int") for c in features), F.lit(0))
    kept = df.where(F.col(label).isNotNull() & (present >= min_present))
    shares = kept.agg(*[F.avg(F.col(c).isNull().cast("double")).alias(c) for c in features]).collect()[0]
    drop = [c for c in features if shares[c] is not None and shares[c] > max_null_share]
    return kept.drop(*drop)


def impute_mean(df: DataFrame, column: str) -> DataFrame:
    """Fill NULLs with the column mean and flag them in ``<column>_was_missing``."""
    mean = df.agg(F.avg(column)).collect()[0][0]
    return df.withColumns({
        f"{column}_was_missing": F.col(column).isNull().cast("int"),
        column: F.coalesce(F.col(column), F.lit(mean).cast("double"))})


def stable_split(key: Column, seed: int = 42, test_percent: int = 20) -> Column:
    """'test' or 'train' from a seeded hash of the key alone.

    The same key gets the same split under any partitioning and whatever
    other rows exist.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(100))
    return F.when(bucket < test_percent, F.lit("test")).otherwise(F.lit("train"))


def lookup_spec(feature_table: str, key: str, names: list[str]) -> str:
    """JSON record of a feature lookup, stored with a model or a training set."""
    return json.dumps({"table": feature_table, "lookup_key": key, "feature_names": names})
