"""Sales figures: subtotals by region and month, spending over time, changes between snapshots, forecasts."""

from __future__ import annotations

import datetime
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.plans import inputs
from shoplake.plans.reports import tidy
from shoplake.session import in_utc

# DuckDB's reading of a tidy region.
REGIONS_SQL = r"""SELECT DISTINCT id AS "userId", nullif(trim(regexp_replace(administrative_unit, '[ \t\r\n]+', ' ', 'g')), '')
                  AS administrative_unit FROM shop_users"""


def _regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.users(spark, tables_dir).select(
        F.col("id").alias("userId"), tidy(F.col("administrative_unit")).alias("administrative_unit")).distinct()


@in_utc
def revenue_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, buyers and revenue by region, month and VIP status, with all subtotals.

    The flags ``by_...`` tell a subtotal (NULL means all) from an unknown value.
    Orders are added up per buyer and month first, so the subtotals are made
    from few rows.
    """
    monthly = inputs.orders(spark, tables_dir).groupBy("userId", F.to_date(F.date_trunc("month", "orderDate")).alias("month")).agg(
        F.count("*").alias("orders"), F.sum("orderValue").alias("revenue"))
    vip = inputs.vip(spark, tables_dir).select(F.col("id").alias("userId"), F.lit(True).alias("listed")).distinct()
    rows = monthly.join(_regions(spark, tables_dir), "userId", "left").join(vip, "userId", "left").withColumn(
        "is_vip", F.coalesce("listed", F.lit(False)))
    return rows.cube("administrative_unit", "month", "is_vip").agg(
        *((F.grouping(c) == 0).alias(f"by_{name}") for c, name in (
            ("administrative_unit", "region"), ("month", "month"), ("is_vip", "vip"))),
        F.sum("orders").alias("orders"), F.count_distinct("userId").alias("buyers"), F.sum("revenue").alias("revenue")).select(
        "by_region", "by_month", "by_vip", "administrative_unit", "month", "is_vip", "orders", "buyers", "revenue")


REVENUE_CUBE_SQL = f"""
WITH regions AS ({REGIONS_SQL}),
     o AS (SELECT administrative_unit, date_trunc('month', "orderDate")::DATE AS month,
                  coalesce("userId" IN (SELECT id FROM vip_users), false) AS is_vip, "userId", "orderValue"
           FROM shop_orders LEFT JOIN regions USING ("userId"))
SELECT grouping(administrative_unit) = 0 AS by_region, grouping(month) = 0 AS by_month, grouping(is_vip) = 0 AS by_vip,
       administrative_unit, month, is_vip, count(*)::BIGINT AS orders, count(DISTINCT "userId")::BIGINT AS buyers,
       sum("orderValue") AS revenue
FROM o GROUP BY CUBE (administrative_unit, month, is_vip)
"""


@in_utc
def rolling_spend(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """What each buyer ordered and spent in the 30 days up to each day with an order of theirs."""
    orders = inputs.orders(spark, tables_dir).where("userId IS NOT NULL AND orderDate IS NOT NULL")
    daily = orders.groupBy(F.col("userId").alias("user_id"), F.to_date("orderDate").alias("day")).agg(
        F.count("*").alias("orders"), F.sum("orderValue").alias("spend"))
    recent = Window.partitionBy("user_id").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    return daily.select("user_id", "day", F.sum("orders").over(recent).alias(f"orders_{days}d"),
                        F.sum("spend").over(recent).alias(f"spend_{days}d"))


ROLLING_SPEND_SQL = """
WITH o AS (SELECT "userId" AS user_id, "orderDate"::DATE AS day, "orderValue" AS value FROM shop_orders
           WHERE "userId" IS NOT NULL AND "orderDate" IS NOT NULL)
SELECT d.user_id, d.day, count(*)::BIGINT AS orders_30d, sum(o.value) AS spend_30d
FROM (SELECT DISTINCT user_id, day FROM o) d JOIN o ON o.user_id = d.user_id AND o.day BETWEEN d.day - 29 AND d.day
GROUP BY ALL
"""


def snapshot_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows that two snapshots of a table hold in different numbers.

    Rows are equal when all columns are, NULLs included. A row is ``added`` if
    the earlier snapshot has no row with its ``key``, ``removed`` if the later
    one has none, else ``changed``. Returns the columns of the table,
    ``change``, ``copies_before`` and ``copies_after``.
    """
    counted = before.withColumn("side", F.lit(0)).unionByName(after.withColumn("side", F.lit(1))).groupBy(before.columns).agg(
        F.count_if(F.col("side") == 0).alias("copies_before"), F.count_if(F.col("side") == 1).alias("copies_after"))
    same_key = Window.partitionBy(key)
    change = F.when(F.sum("copies_before").over(same_key) == 0, "added").when(
        F.sum("copies_after").over(same_key) == 0, "removed").otherwise("changed")
    return counted.withColumn("change", change).where("copies_before <> copies_after").select(
        *before.columns, "change", "copies_before", "copies_after")


HELD_OUT_DAYS = FORECAST_DAYS = 30
WEEK = 7
# Smoothing weights to choose from: of the level, the trend and the weekday effects.
WEIGHTS = np.array(list(product((0.02, 0.1, 0.3, 0.6), (0.0, 0.01, 0.1), (0.0, 0.05, 0.2))))


def smooth(series: np.ndarray, weights: np.ndarray, ahead: int) -> np.ndarray:
    """Continue a daily series by exponential smoothing, once for each row of ``weights``.

    Level, trend and weekday effects start from a least-squares line through
    the series and follow each day's error by the share that their weight says.
    """
    days = np.arange(len(series))
    weekdays = (days[:, None] % WEEK == np.arange(1, WEEK)).astype(float)
    level, trend, *effects = np.linalg.lstsq(np.column_stack([np.ones(len(series)), days, weekdays]), series, rcond=None)[0]
    of_level, of_trend, of_week = weights.T
    level, trend = np.full(len(weights), level - trend), np.full(len(weights), trend)
    week = np.tile([0.0, *effects], (len(weights), 1))
    for day, value in enumerate(series):
        error = value - (level + trend + week[:, day % WEEK])
        level = level + trend + of_level * error
        trend = trend + of_level * of_trend * error
        week[:, day % WEEK] += of_week * (1 - of_level) * error
    future = np.arange(1, ahead + 1)
    return level[:, None] + trend[:, None] * future + week[:, (len(series) - 1 + future) % WEEK]


def smoothed_forecast(series: np.ndarray) -> tuple[np.ndarray, float | None, float | None]:
    """The next days of a series, and the errors on its held-out end of this method and of a constant.

    The weights are those that best forecast the last 30 days from the days before.
    """
    if len(series) <= HELD_OUT_DAYS:
        return smooth(series, WEIGHTS[len(WEIGHTS) // 2:][:1], FORECAST_DAYS)[0], None, None
    known, held_out = series[:-HELD_OUT_DAYS], series[-HELD_OUT_DAYS:]
    errors = np.sqrt(((smooth(known, WEIGHTS, HELD_OUT_DAYS) - held_out) ** 2).mean(axis=1))
    best = int(errors.argmin())
    constant = np.sqrt(((known.mean() - held_out) ** 2).mean())
    return smooth(series, WEIGHTS[best:best + 1], FORECAST_DAYS)[0], float(errors[best]), float(constant)


@in_utc
def forecast_by_smoothing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order value of the next 30 days per region by exponential smoothing, checked on held-out days.

    Daily totals are one aggregate; each region's series, one number a day, is
    continued in its own task. Orders of unknown buyers are a region of their own.
    """
    daily = inputs.orders(spark, tables_dir).where("orderDate IS NOT NULL").join(
        _regions(spark, tables_dir), "userId", "left").groupBy("administrative_unit", F.to_date("orderDate").alias("day")).agg(
        F.sum(F.coalesce("orderValue", F.lit(0.0))).alias("value"))
    last_day = daily.agg(F.max("day")).first()[0]

    def continued(rows: pd.DataFrame) -> pd.DataFrame:
        days = pd.date_range(rows["day"].min(), last_day)
        series = pd.Series(rows["value"].to_numpy(), pd.to_datetime(rows["day"])).reindex(days, fill_value=0.0)
        forecast, error, constant = smoothed_forecast(series.to_numpy())
        return pd.DataFrame({
            "administrative_unit": rows["administrative_unit"].iloc[0],
            "day": [last_day + datetime.timedelta(days=i) for i in range(1, FORECAST_DAYS + 1)],
            "forecast": forecast, "holdout_rmse": error, "constant_rmse": constant})

    return daily.groupBy("administrative_unit").applyInPandas(
        continued, "administrative_unit STRING, day DATE, forecast DOUBLE, holdout_rmse DOUBLE, constant_rmse DOUBLE")
