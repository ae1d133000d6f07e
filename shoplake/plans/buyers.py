"""What buyers will do next: their chance of another order, products they may like, and how well values are predicted."""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake import sinks
from shoplake.operators import features as feat
from shoplake.operators import models, taste
from shoplake.plans import inputs, ml
from shoplake.plans.reports import clean_user_directory
from shoplake.session import in_utc, lake_root

SEED = 42
HORIZON_MONTHS = 3
HABITS = ["log_orders", "log_recent_orders", "log_days_silent", "log_days_known", "log_spent"]


# --- chance of another order ---------------------------------------------------

def buying_habits(orders: DataFrame, as_of: list) -> DataFrame:
    """Each buyer's habits as known on every day of ``as_of``, and whether an order came later.

    Only ``ordered_again`` looks at orders after ``as_of``. Buyers without an
    order up to that day are left out.
    """
    dated = orders.where("userId IS NOT NULL AND orderDate IS NOT NULL").select(
        F.col("userId").alias("user_id"), F.to_date("orderDate").alias("day"), F.col("orderValue").alias("value"),
        F.explode(F.array(*map(F.lit, as_of))).alias("as_of"))
    known = F.col("day") <= F.col("as_of")
    recent = known & (F.col("day") > F.add_months("as_of", -HORIZON_MONTHS))
    habits = dated.groupBy("as_of", "user_id").agg(
        F.count_if(known).alias("orders"), F.count_if(recent).alias("recent_orders"),
        F.max(F.when(known, F.col("day"))).alias("last_day"), F.min(F.when(known, F.col("day"))).alias("first_day"),
        F.coalesce(F.sum(F.when(known & (F.col("value") > 0), F.col("value"))), F.lit(0.0)).alias("spent"),
        (F.max("day") > F.col("as_of")).alias("ordered_again")).where("orders > 0")
    return habits.select(
        "as_of", "user_id", "orders", "ordered_again", F.log1p("orders").alias("log_orders"),
        F.log1p("recent_orders").alias("log_recent_orders"),
        F.log1p(F.datediff("as_of", "last_day")).alias("log_days_silent"),
        F.log1p(F.datediff("as_of", "first_day")).alias("log_days_known"), F.log1p("spent").alias("log_spent"))


def fit_reorder_model(train: DataFrame, path: str) -> PipelineModel:
    """Fit the chance of another order on ``train``, store the model and return what was stored."""
    spark = train.sparkSession
    labelled = train.withColumn("label", F.col("ordered_again").cast("double"))
    fitted = Pipeline(stages=[models.assembler(HABITS), LogisticRegression(regParam=0.001)]).fit(labelled)
    version = f"{path}/v-{sinks.new_version_id()}"
    fitted.write().save(version)
    sinks.write_text(spark, f"{path}/spec.json", json.dumps({"features": HABITS, "pipeline": version}))
    return PipelineModel.load(version)


@in_utc
def predict_reorders(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Every buyer's chance of another order within three months.

    The model learns from what was known three months before the last order of
    all; it is applied to that day, where held-out buyers show its worth, and to
    the last day. Without a buyer to learn from every chance is one half.
    """
    orders = inputs.orders(spark, tables_dir)
    day = F.to_date(F.max(F.when(F.col("userId").isNotNull(), F.col("orderDate"))))
    past, last = orders.agg(F.add_months(day, -HORIZON_MONTHS), day).first()
    known = F.col("as_of") == F.lit(past)
    rows = buying_habits(orders, [F.lit(past).cast("date"), F.lit(last).cast("date")]).withColumn(
        "split", F.when(known, feat.stable_split(F.col("user_id"), SEED))).withColumn(
        "ordered_again", F.when(known, F.col("ordered_again"))).checkpoint()
    train = rows.where("split = 'train'")
    if train.isEmpty():
        scored = rows.withColumn("chance", F.lit(0.5))
    else:
        model = fit_reorder_model(train, f"{lake_root(spark, tables_dir, lake_dir)}/models/reorders")
        scored = model.transform(rows).withColumn("chance", vector_to_array("probability")[1])
    return scored.select("as_of", "user_id", "orders", "ordered_again", "split", F.col("chance").alias("probability"))


# --- recommendations -------------------------------------------------------------

def numbered(ids: DataFrame, name: str) -> DataFrame:
    """The distinct rows of ``ids`` with a number from 0 in column ``name``, as an INT."""
    placed = ids.distinct().withColumn("place", F.monotonically_increasing_id()).checkpoint()
    part, within = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(part.alias("part")).count().select(
        "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    return placed.join(starts, part == F.col("part")).select(*ids.columns, (F.col("start") + within).cast("int").alias(name))


def matches(bought: DataFrame, k: int) -> DataFrame:
    """Products that suit each buyer by their taste, at least ``k`` new ones where so many were ever sold.

    ``bought`` has distinct ``user_id`` and ``product_id``. Taste is learned by
    factorising who bought what.
    """
    users = numbered(bought.select("user_id"), "user_no")
    products = numbered(bought.select("product_id"), "product_no")
    ratings = bought.join(users, "user_id").join(products, "product_id").select(
        "user_no", "product_no", F.lit(1.0).alias("bought")).checkpoint()
    model = ALS(rank=12, regParam=0.1, alpha=10.0, implicitPrefs=True, seed=SEED, userCol="user_no",
                itemCol="product_no", ratingCol="bought").fit(ratings)
    pairs = taste.best_new_products(model.userFactors, model.itemFactors, ratings, k)
    return pairs.join(users, "user_no").join(products, "product_no").select("user_id", "product_id", "score")


@in_utc
def recommend_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every buyer the ``k`` products that suit them best among those they have not bought.

    Where too few products were ever sold to others, or nothing is known of a
    buyer's taste, the most popular and then the unsold products follow.
    """
    orders = inputs.orders(spark, tables_dir).where("userId IS NOT NULL").select("orderId", F.col("userId").alias("user_id"))
    every = inputs.items(spark, tables_dir).join(orders, "orderId").select(
        "user_id", F.col("productId").alias("product_id")).distinct().checkpoint()
    catalog = inputs.products(spark, tables_dir).select(F.col("id").alias("product_id"))
    bought = every.join(catalog, "product_id", "left_semi").select("user_id", "product_id").checkpoint()
    if bought.isEmpty():
        suited = spark.createDataFrame([], "user_id BIGINT, product_id BIGINT, score DOUBLE")
    else:
        suited = matches(bought, k).checkpoint()
    # No buyer needs more than k of the popular products, or k of those that nobody bought.
    popular = catalog.join(bought.groupBy("product_id").agg(F.count("*").alias("buyers")), "product_id", "left")
    spare = [popular.where(sold).orderBy(F.desc("buyers"), "product_id").limit(k)
             for sold in ("buyers IS NOT NULL", "buyers IS NULL")]
    spare = F.array(*(F.struct(F.lit(row.product_id).alias("product_id"), F.lit(place).alias("place"))
                      for place, row in enumerate(spare[0].collect() + spare[1].collect())))
    counts = suited.groupBy("user_id").agg(F.count("*").alias("n"))
    lacking = every.select("user_id").distinct().join(counts, "user_id", "left").where(F.coalesce("n", F.lit(0)) < k)
    further = lacking.select("user_id", F.inline(spare.cast("array<struct<product_id:bigint,place:int>>"))).join(
        bought, ["user_id", "product_id"], "left_anti").join(suited, ["user_id", "product_id"], "left_anti")
    user = Window.partitionBy("user_id")
    rows = suited.withColumn("place", F.lit(-1)).unionByName(further, allowMissingColumns=True)
    return rows.withColumn("rank", F.row_number().over(user.orderBy("place", F.desc("score"), "product_id"))).where(
        F.col("rank") <= k).select("user_id", "rank", "product_id", F.coalesce(
            "score", F.least(F.min("score").over(user), F.lit(0.0)), F.lit(0.0)).alias("score"))


# --- the order-value model in SQL ---------------------------------------------------

PREDICTION_REPORT = f"""
WITH predicted AS (
  SELECT user_id, {ml.LABEL} AS actual, {ml.SQL_MODEL}({', '.join(ml.FEATURES)}) AS prediction FROM {{orders}})
SELECT administrative_unit, count(*) AS orders, avg(actual) AS avg_order_value, avg(prediction) AS avg_prediction,
       sqrt(avg(power(prediction - actual, 2))) AS rmse
FROM predicted LEFT JOIN {{users}} AS users ON users.id = predicted.user_id
WHERE actual IS NOT NULL AND prediction IS NOT NULL
GROUP BY administrative_unit
"""


@in_utc
def prediction_report_in_sql(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Predicted and real order values per region, by an SQL query that calls the stored model."""
    ml.register_order_model(spark, tables_dir, lake_dir)
    return spark.sql(PREDICTION_REPORT, orders=ml.compute_training_set(spark, tables_dir),
                     users=clean_user_directory(spark, tables_dir).select("id", "administrative_unit"))
