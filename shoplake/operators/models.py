"""Model fitting, scoring and evaluation on Spark.

Least-squares fits reduce the data to sufficient statistics in one
distributed aggregate (the Gram matrix X'X and X'y, partial sums per task),
so only a (k+1) x (k+1) matrix reaches the driver whatever the row count.
MLlib estimators are used where a model object is the product (pipelines,
trees, forests, boosting, clustering, tuning).
"""

from __future__ import annotations

import json
import math
import random

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def assembler(features: list[str], output: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=features, outputCol=output)


def linear_pipeline(features: list[str], label: str, reg: float = 0.0, elastic_net: float = 0.0,
                    standardize: bool = False) -> Pipeline:
    """Assemble the named features and fit a least-squares linear model."""
    lr = LinearRegression(featuresCol="features", labelCol=label, predictionCol="prediction",
                          regParam=reg, elasticNetParam=elastic_net, standardization=standardize,
                          solver="normal" if elastic_net == 0 else "auto", fitIntercept=True)
    return Pipeline(stages=[assembler(features), lr])


def coefficient_table(model: PipelineModel, features: list[str]) -> list[tuple[str, float]]:
    """(feature, weight) pairs of a fitted linear pipeline plus the intercept."""
    lr = model.stages[-1]
    rows = [(name, float(w)) for name, w in zip(features, lr.coefficients.toArray())]
    return rows + [("intercept", float(lr.intercept))]


def _gram_columns(features: list[str], label: str) -> list[Column]:
    xs = [F.lit(1.0)] + [F.col(c).cast("double") for c in features]
    cols = []
    for i in range(len(xs)):
        for j in range(i, len(xs)):
            cols.append(F.sum(xs[i] * xs[j]).alias(f"g_{i}_{j}"))
        cols.append(F.sum(xs[i] * F.col(label).cast("double")).alias(f"b_{i}"))
    cols.append(F.count(F.lit(1)).alias("n"))
    return cols


def _solve(row, k: int, l2: float) -> np.ndarray:
    g = np.zeros((k + 1, k + 1))
    b = np.zeros(k + 1)
    for i in range(k + 1):
        for j in range(i, k + 1):
            g[i, j] = g[j, i] = row[f"g_{i}_{j}"] or 0.0
        b[i] = row[f"b_{i}"] or 0.0
    penalty = np.full(k + 1, l2)
    penalty[0] = 0.0   # the intercept is not penalised
    a = g + np.diag(penalty)
    # Minimum-norm solution: fitted values are unique even without full rank.
    return np.linalg.lstsq(a, b, rcond=None)[0] if l2 == 0 else np.linalg.solve(a, b)


def least_squares(df: DataFrame, features: list[str], label: str, l2: float = 0.0) -> tuple[float, list[float]]:
    """Intercept and weights minimising sum (y - x.w - c)^2 + l2 * |w|^2."""
    row = df.agg(*_gram_columns(features, label)).collect()[0]
    sol = _solve(row.asDict(), len(features), l2)
    return float(sol[0]), [float(x) for x in sol[1:]]


def grouped_least_squares(df: DataFrame, group: str, features: list[str], label: str,
                          l2: float = 0.0) -> DataFrame:
    """One least-squares fit per group: a coefficient row per group.

    The Gram sums are one grouped aggregate; each group's small system is then
    solved in its own task. Output: group, intercept, weights (array).
    """
    k = len(features)
    sums = df.groupBy(group).agg(*_gram_columns(features, label))
    schema = T.StructType([sums.schema[group], T.StructField("intercept", T.DoubleType()),
                           T.StructField("weights", T.ArrayType(T.DoubleType()))])

    def solve(pdf):
        import pandas as pd
        out = []
        for _, r in pdf.iterrows():
            sol = _solve(r.to_dict(), k, l2)
            out.append({group: r[group], "intercept": float(sol[0]), "weights": [float(x) for x in sol[1:]]})
        return pd.DataFrame(out, columns=[group, "intercept", "weights"])

    return sums.groupBy(group).applyInPandas(solve, schema)


def linear_prediction(features: list[str], intercept: Column | float, weights) -> Column:
    """x.w + c as a built-in expression (weights: list of floats or array column)."""
    if isinstance(weights, Column):
        terms = [F.col(c).cast("double") * weights.getItem(i) for i, c in enumerate(features)]
    else:
        terms = [F.col(c).cast("double") * F.lit(float(w)) for c, w in zip(features, weights)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total + (intercept if isinstance(intercept, Column) else F.lit(float(intercept)))


def regression_metrics(pred: DataFrame, label: str = "order_value", prediction: str = "prediction") -> DataFrame:
    """RMSE, MSE, MAE and R2 in one aggregate over the scored rows."""
    err = F.col(label) - F.col(prediction)
    stats = pred.agg(F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
                     F.sum(err * err).alias("sse"), F.var_pop(label).alias("var"),
                     F.count(F.lit(1)).alias("n"))
    return stats.select(F.sqrt("mse").alias("rmse"), "mse", "mae",
                        (F.lit(1.0) - F.col("sse") / (F.col("var") * F.col("n"))).alias("r2"))


def predict_batches(df: DataFrame, features: list[str], intercept: float, weights: list[float],
                    keep: list[str]) -> DataFrame:
    """Score with a linear model batch by batch (``mapInPandas``).

    The coefficients travel as one broadcast and are materialised once per
    task; each Arrow batch is one matrix product.
    """
    spark = df.sparkSession
    coef = spark.sparkContext.broadcast(json.dumps({"intercept": intercept, "weights": weights}))
    out_schema = T.StructType([df.schema[c] for c in keep] + [T.StructField("prediction", T.DoubleType())])

    def score(batches):
        model = json.loads(coef.value)
        w = np.asarray(model["weights"], dtype=float)
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=float)
            res = pdf[keep].copy()
            res["prediction"] = x @ w + model["intercept"]
            yield res

    return df.select(*keep, *[c for c in features if c not in keep]).mapInPandas(score, out_schema)


def importances(model: PipelineModel, features: list[str]) -> list[float]:
    """Each feature's share in what the splits of a tree, forest or boosted model gained."""
    return [float(share) for share in model.stages[-1].featureImportances.toArray()[:len(features)]]


def numbered(rows: DataFrame, name: str = "number") -> DataFrame:
    """Number rows from 0 without gaps, task by task. ``rows`` must be stored, so that they keep their places."""
    placed = rows.withColumns({"_part": F.spark_partition_id(), "_own": F.monotonically_increasing_id()})
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_part").agg(F.count("*").alias("n"), F.min("_own").alias("_first")).withColumn(
        "start", F.coalesce(F.sum("n").over(before), F.lit(0)))
    return placed.join(parts, "_part").withColumn(name, F.col("start") + F.col("_own") - F.col("_first")).drop(
        "_part", "_own", "_first", "n", "start")


def error_growth(model: PipelineModel, rows: DataFrame, features: list[str], label: str, seed: int = 42) -> dict[str, float]:
    """By how much the mean squared error grows when one feature is shuffled among ``rows``.

    Every row is paired with another one by a random step through all of them.
    It is then scored once per feature, with that feature's value taken from
    its partner. ``rows`` must be stored. No rows give no growth.
    """
    indexed = numbered(rows.select(label, *features))
    n = indexed.count()
    if not n:
        return {}
    draw = random.Random(seed)
    step = next(s for s in iter(lambda: draw.randrange(1, n + 1), None) if math.gcd(s, n) == 1)
    shift = draw.randrange(n)
    scored = model.transform(indexed).select("number", label, *features, F.col("prediction").alias("plain"))
    partner = indexed.select(((F.col("number") * step + shift) % n).alias("number"), F.struct(*features).alias("other"))
    variants = scored.join(partner, "number").withColumn("shuffled", F.explode(F.array(*map(F.lit, features)))).select(
        label, "plain", "shuffled",
        *(F.when(F.col("shuffled") == f, F.col(f"other.{f}")).otherwise(F.col(f)).alias(f) for f in features))
    growth = (F.col("prediction") - F.col(label)) ** 2 - (F.col("plain") - F.col(label)) ** 2
    return {r.shuffled: r.growth for r in model.transform(variants).groupBy("shuffled").agg(F.avg(growth).alias("growth")).collect()}
