"""Order-value model jobs: feature tables, training set, fits, scoring, tuning.

The feature tables are keyed and stored in the lake; the linear model is
stored with the lookup spec that tells scoring jobs how to fetch user
features by key. Splits come from a seeded hash of the key, so they do not
depend on partitioning.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import RFormula, StandardScaler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake import schemas, sinks
from shoplake.functions import features as fx
from shoplake.operators import features as feat
from shoplake.operators import models
from shoplake.plans import engagement as eng_job
from shoplake.plans import inputs
from shoplake.session import in_utc, lake_root
from shoplake.sources.tables import table_path

SEED = 42
LABEL = "order_value"
FEATURES = fx.MODEL_FEATURES
USER_FEATURE_TABLE = "features/user_features"
ORDER_FEATURE_TABLE = "features/order_features"
MODEL_DIR = "models/order_value"


def _root(spark, tables_dir, lake_dir):
    return lake_root(spark, tables_dir, lake_dir)


# --- feature tables ------------------------------------------------------------

@in_utc
def compute_user_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.user_features(inputs.users(spark, tables_dir), inputs.orders(spark, tables_dir),
                              inputs.vip(spark, tables_dir), as_of_year=2024)


@in_utc
def compute_order_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.order_features(inputs.orders(spark, tables_dir))


@in_utc
def user_features(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Keyed user feature table: spend, VIP, age band, sex and region flags."""
    table = f"{_root(spark, tables_dir, lake_dir)}/{USER_FEATURE_TABLE}"
    feat.write_features(compute_user_features(spark, tables_dir), table, ["user_id"],
                        "Per-user features of the order-value model, as of 2024")
    return feat.read_features(spark, table)


@in_utc
def order_features(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Keyed order feature table: value plus weekday, month and time-of-day flags."""
    table = f"{_root(spark, tables_dir, lake_dir)}/{ORDER_FEATURE_TABLE}"
    feat.write_features(compute_order_features(spark, tables_dir), table, ["order_id"],
                        "Per-order time flags and value of the order-value model")
    return feat.read_features(spark, table)


@in_utc
def compute_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.training_set(compute_order_features(spark, tables_dir),
                             compute_user_features(spark, tables_dir),
                             exclude=["customer_id", "product_id"])


@in_utc
def training_set(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Order features with the user's features looked up by user id."""
    root = _root(spark, tables_dir, lake_dir)
    users = user_features(spark, tables_dir, lake_dir)
    orders = order_features(spark, tables_dir, lake_dir)
    ts = feat.training_set(orders, users, exclude=["customer_id", "product_id"])
    spec = feat.lookup_spec(f"{root}/{USER_FEATURE_TABLE}", "user_id", fx.USER_FEATURES)
    table = f"{root}/features/training_set"
    sinks.replace_table(ts, table, description="Order-value training rows",
                        properties={"feature_lookups": json.loads(spec), "label": LABEL})
    return sinks.read_lake_table(spark, table)


def scorable_rows(ts: DataFrame) -> DataFrame:
    """Rows with all 39 features, whether or not they have a label."""
    return ts.dropna(subset=FEATURES)


def eligible_rows(ts: DataFrame, seed: int = SEED) -> DataFrame:
    """Rows with a label and all 39 features, tagged train or test."""
    return scorable_rows(ts).where(F.col(LABEL).isNotNull()).withColumn(
        "split", feat.stable_split(F.col("order_id"), seed))


@in_utc
def formula_features(spark: SparkSession, tables_dir: str,
                     formula: str = f"{LABEL} ~ . - order_id - user_id") -> DataFrame:
    """Label and feature vector of the complete training rows, as a model formula describes them."""
    rows = compute_training_set(spark, tables_dir).dropna(subset=[LABEL, *FEATURES])
    return RFormula(formula=formula).fit(rows).transform(rows).select(
        "order_id", "label", vector_to_array("features").alias("features"))


# --- the linear order-value model ---------------------------------------------

@in_utc
def fit_order_model(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> str:
    """Fit the unregularised linear model on train rows and store it with its lookups."""
    root = _root(spark, tables_dir, lake_dir)
    rows = eligible_rows(compute_training_set(spark, tables_dir))
    model = models.linear_pipeline(FEATURES, LABEL).fit(rows.where("split = 'train'"))
    path = f"{root}/{MODEL_DIR}"
    # Each fit is stored in its own folder; the spec written last points at it.
    pipeline_path = f"{path}/v-{sinks.new_version_id()}/pipeline"
    model.write().save(pipeline_path)
    spec = {"features": FEATURES, "label": LABEL, "pipeline": pipeline_path,
            "split": {"rule": "xxhash64(seed, order_id) % 100 < 20", "seed": SEED},
            "lookups": json.loads(feat.lookup_spec(f"{root}/{USER_FEATURE_TABLE}", "user_id", fx.USER_FEATURES)),
            "coefficients": models.coefficient_table(model, FEATURES)}
    sinks.write_text(spark, f"{path}/spec.json", json.dumps(spec))
    return path


@in_utc
def load_order_model(spark: SparkSession, tables_dir: str, lake_dir: str | None = None):
    """The stored model and its spec, fitting it first when none is stored."""
    path = f"{_root(spark, tables_dir, lake_dir)}/{MODEL_DIR}"
    if not sinks.path_exists(spark, f"{path}/spec.json"):
        fit_order_model(spark, tables_dir, lake_dir)
    spec = json.loads(sinks.read_text(spark, f"{path}/spec.json"))
    return PipelineModel.load(spec["pipeline"]), spec


def _predictions(spark, tables_dir, lake_dir):
    model, _ = load_order_model(spark, tables_dir, lake_dir)
    rows = eligible_rows(compute_training_set(spark, tables_dir))
    return model.transform(rows)


@in_utc
def train_order_value(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Fit the order-value regression (80/20 split) and return every eligible row's prediction."""
    fit_order_model(spark, tables_dir, lake_dir)
    return _predictions(spark, tables_dir, lake_dir).select("order_id", "split", "prediction")


@in_utc
def order_value_metrics(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """RMSE, MSE, MAE and R2 of the stored model on its test rows."""
    pred = _predictions(spark, tables_dir, lake_dir).where("split = 'test'")
    return models.regression_metrics(pred, LABEL)


@in_utc
def explain_order_model(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Fitted weight per feature name, plus the intercept."""
    _, spec = load_order_model(spark, tables_dir, lake_dir)
    return spark.createDataFrame([tuple(r) for r in spec["coefficients"]], "feature STRING, coefficient DOUBLE")


# The scoring request: five users on a Monday evening in December.
SCORING_USERS = [101, 220, 333, 412, 6899]
SCORING_FLAGS = {"dayofweek_2": 1, "month_12": 1, "timeofday_evening": 1}


@in_utc
def current_user_features(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """The stored user feature table, brought up to date with the orders that have landed."""
    return user_features(spark, tables_dir, lake_dir)


@in_utc
def score_orders_batch(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Score the literal request with the stored model, fetching user features by key."""
    model, spec = load_order_model(spark, tables_dir, lake_dir)
    user_feats = current_user_features(spark, tables_dir, lake_dir).where(F.col("user_id").isin(SCORING_USERS))
    flags = {c: SCORING_FLAGS.get(c, 0) for c in fx.ORDER_FLAGS}
    request = spark.createDataFrame([(u, *flags.values()) for u in SCORING_USERS],
                                    ["user_id", *flags.keys()])
    lk = spec["lookups"]
    rows = feat.lookup_features(request, user_feats, lk["lookup_key"], lk["feature_names"])
    known = rows.where(F.col("total_orders_value").isNotNull())
    scored = model.transform(known).select("user_id", "prediction")
    return rows.select("user_id").join(scored, "user_id", "left")


@in_utc
def score_orders_stream(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Score landed orders as they arrive; predictions appended to a table.

    The time flags of an order are computed on the way, so the stream reads a
    source that stays in place and a further run scores new orders only.
    """
    from shoplake.streaming import runner
    root = _root(spark, tables_dir, lake_dir)
    model, spec = load_order_model(spark, tables_dir, lake_dir)
    user_feats = current_user_features(spark, tables_dir, lake_dir)
    landed = runner.stream_source_path(table_path(tables_dir, "shop_orders", spark), spark)
    orders = feat.order_features(spark.readStream.schema(schemas.ORDERS).parquet(landed))
    rows = scorable_rows(feat.lookup_features(orders, user_feats, "user_id", spec["lookups"]["feature_names"]))
    out = model.transform(rows).select("order_id", "prediction")
    path = f"{root}/gold/order_value_predictions"
    runner.drain(out, path, f"{root}/_checkpoints/order_value_predictions")
    return spark.read.schema("order_id BIGINT, prediction DOUBLE").parquet(path)


@in_utc
def score_orders_in_batches(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Apply the stored model to all orders with complete features, batch by batch (mapInPandas)."""
    _, spec = load_order_model(spark, tables_dir, lake_dir)
    coef = dict(spec["coefficients"])
    rows = scorable_rows(compute_training_set(spark, tables_dir))
    return models.predict_batches(rows, FEATURES, coef["intercept"], [coef[c] for c in FEATURES], ["order_id"])


SQL_MODEL = "predict_order_value"


def register_order_model(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> str:
    """Let SQL of this session call the stored model as a function of its features; returns the name.

    The function is an SQL expression, so Spark plans it like any other. It gives
    NULL if a feature is NULL.
    """
    _, spec = load_order_model(spark, tables_dir, lake_dir)
    weights = dict(spec["coefficients"])
    terms = [f"{weights[c]!r}D * {c}" for c in spec["features"]]
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {SQL_MODEL}({', '.join(f'{c} DOUBLE' for c in spec['features'])}) "
              f"RETURNS DOUBLE RETURN {weights['intercept']!r}D + {' + '.join(terms)}")
    return SQL_MODEL


@in_utc
def train_log_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares on ln(order value); predictions exponentiated back."""
    rows = eligible_rows(compute_training_set(spark, tables_dir)).where(F.col(LABEL) > 0) \
        .withColumn("log_value", F.ln(LABEL))
    model = models.linear_pipeline(FEATURES, "log_value").fit(rows.where("split = 'train'"))
    return model.transform(rows).select("order_id", "split", F.exp("prediction").alias("prediction"))


RIDGE_PENALTY = 0.9


@in_utc
def ridge_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ridge regression (penalty 0.9 on raw weights, intercept free) on the same split."""
    rows = eligible_rows(compute_training_set(spark, tables_dir))
    c, w = models.least_squares(rows.where("split = 'train'"), FEATURES, LABEL, l2=RIDGE_PENALTY)
    return rows.select("order_id", "split", models.linear_prediction(FEATURES, c, w).alias("prediction"))


@in_utc
def constant_baseline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of predicting the training mean for every test row."""
    rows = eligible_rows(compute_training_set(spark, tables_dir))
    m = rows.where("split = 'train'").agg(F.avg(LABEL)).collect()[0][0]
    metrics = models.regression_metrics(rows.where("split = 'test'").withColumn("prediction", F.lit(m)))
    return metrics.select(F.lit(m).alias("baseline"), "rmse", "r2")


@in_utc
def score_by_region(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Per-region least-squares fits of order value on the 20 order flags.

    One grouped aggregate builds every region's normal equations; the
    coefficient table (one stored model per region) is joined back by region.
    """
    root = _root(spark, tables_dir, lake_dir)
    users = inputs.users(spark, tables_dir).select("id", F.col("administrative_unit").alias("region")).distinct()
    rows = (compute_order_features(spark, tables_dir).where(F.col(LABEL).isNotNull())
            .join(users.withColumnRenamed("id", "user_id"), "user_id", "inner"))
    coef = models.grouped_least_squares(rows, "region", fx.ORDER_FLAGS, LABEL)
    table = f"{root}/models/order_value_by_region"
    sinks.replace_table(coef, table, description="Per-region linear order-value models")
    stored = sinks.read_lake_table(spark, table)
    joined = rows.join(stored, rows["region"].eqNullSafe(stored["region"]), "inner").drop(stored["region"])
    return joined.select("order_id", "region",
                         models.linear_prediction(fx.ORDER_FLAGS, F.col("intercept"), F.col("weights")).alias("prediction"))


# --- other estimators -------------------------------------------------------------

VIP_FEATURES = [c for c in fx.USER_FEATURES if c != "is_vip"]


def _vip_rows(spark, tables_dir):
    uf = compute_user_features(spark, tables_dir)
    return uf.withColumn("label", F.col("is_vip").cast("double")) \
        .withColumn("split", feat.stable_split(F.col("user_id"), SEED))


def _vip_model(rows):
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                            regParam=0.01, elasticNetParam=0.5, maxIter=100)
    return Pipeline(stages=[models.assembler(VIP_FEATURES), lr]).fit(rows.where("split = 'train'"))


@in_utc
def vip_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elastic-net multinomial logistic regression of VIP status on user features."""
    rows = _vip_rows(spark, tables_dir)
    pred = _vip_model(rows).transform(rows)
    return pred.select("user_id", "split", F.col("label").cast("int").alias("is_vip"),
                       F.col("prediction").cast("int").alias("predicted_vip"),
                       vector_to_array(F.col("probability"))[1].alias("vip_probability"))


@in_utc
def vip_classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area, accuracy, precision, recall and F1 on held-out users."""
    rows = _vip_rows(spark, tables_dir)
    pred = _vip_model(rows).transform(rows.where("split = 'test'"))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(pred)
    y, p = F.col("label"), F.col("prediction")
    stats = pred.agg(F.avg((y == p).cast("double")).alias("accuracy"),
                     F.sum(((y == 1) & (p == 1)).cast("double")).alias("tp"),
                     F.sum(((y == 0) & (p == 1)).cast("double")).alias("fp"),
                     F.sum(((y == 1) & (p == 0)).cast("double")).alias("fn"))
    # Undefined ratios (no predicted or no actual VIPs) are NULL.
    precision = F.try_divide(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = F.try_divide(F.col("tp"), F.col("tp") + F.col("fn"))
    return stats.select(F.lit(auc).alias("roc_auc"), "accuracy", precision.alias("precision"),
                        recall.alias("recall"),
                        F.try_divide(2 * precision * recall, precision + recall).alias("f1"))


def _indexed_rows(spark, tables_dir):
    """Training rows with categories as indices instead of dummies."""
    orders = inputs.orders(spark, tables_dir)
    uf = compute_user_features(spark, tables_dir)
    hour = F.hour("orderDate")
    region_index = F.lit(0)
    for i, name in enumerate(fx.REGIONS, start=1):
        region_index = region_index + F.col(f"administrative_unit_{name}") * i
    band = F.when(F.col("is_child") == 1, 1).when(F.col("is_teenager") == 1, 2) \
        .when(F.col("is_adult") == 1, 3).otherwise(0)
    base = orders.select(F.col("orderId").alias("order_id"), F.col("userId").alias("user_id"),
                         F.col("orderValue").alias(LABEL),
                         F.dayofweek("orderDate").cast("double").alias("weekday"),
                         F.month("orderDate").cast("double").alias("month"),
                         F.when(hour.between(6, 9), 1).when(hour.between(10, 16), 2)
                         .when(hour.between(17, 21), 3).otherwise(0).cast("double").alias("time_of_day"))
    rows = base.join(uf, "user_id", "inner").select(
        "order_id", LABEL, "weekday", "month", "time_of_day", region_index.cast("double").alias("region"),
        band.cast("double").alias("age_band"), F.col("is_woman").cast("double").alias("is_woman"),
        F.col("is_vip").cast("double").alias("is_vip"), "total_orders_value")
    rows = rows.where(F.col(LABEL).isNotNull() & F.col("weekday").isNotNull())
    return rows.withColumn("split", feat.stable_split(F.col("order_id"), SEED))


TREE_FEATURES = ["weekday", "month", "time_of_day", "region", "age_band", "is_woman", "is_vip",
                 "total_orders_value"]


@in_utc
def order_value_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision tree on indexed categories (weekday, month, band, region...)."""
    rows = _indexed_rows(spark, tables_dir)
    return _tree_pipeline().fit(rows.where("split = 'train'")).transform(rows).select("order_id", "split", "prediction")


def _tree_pipeline() -> Pipeline:
    return Pipeline(stages=[models.assembler(TREE_FEATURES, "raw"),
                            VectorIndexer(inputCol="raw", outputCol="features", maxCategories=16),
                            DecisionTreeRegressor(labelCol=LABEL, maxDepth=6, maxBins=32, seed=SEED)])


def _forest():
    return RandomForestRegressor(labelCol=LABEL, numTrees=30, maxDepth=6, seed=SEED)


def _boosted():
    return GBTRegressor(labelCol=LABEL, maxIter=100, stepSize=0.1, maxDepth=4, seed=SEED)


def _fit_predict(estimator, rows):
    pipe = Pipeline(stages=[models.assembler(FEATURES), estimator])
    return pipe.fit(rows.where("split = 'train'")).transform(rows)


@in_utc
def order_value_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random-forest regression of order value on the 39 features."""
    rows = eligible_rows(compute_training_set(spark, tables_dir))
    return _fit_predict(_forest(), rows).select("order_id", "split", "prediction")


@in_utc
def order_value_boosted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient-boosted trees: 100 trees, step 0.1, depth 4."""
    rows = eligible_rows(compute_training_set(spark, tables_dir)).checkpoint()
    return _fit_predict(_boosted(), rows).select("order_id", "split", "prediction")


@in_utc
def order_model_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each feature adds to the tree, forest and boosted models of order value.

    ``importance`` is its share in the gain of all splits; ``error_growth`` is how
    much the squared error on test rows grows once its values are shuffled.
    """
    flags, indexed = eligible_rows(compute_training_set(spark, tables_dir)).checkpoint(), _indexed_rows(spark, tables_dir).checkpoint()
    table = []
    for name, pipe, rows, features in (
            ("tree", _tree_pipeline(), indexed, TREE_FEATURES),
            ("forest", Pipeline(stages=[models.assembler(FEATURES), _forest()]), flags, FEATURES),
            ("boosted", Pipeline(stages=[models.assembler(FEATURES), _boosted()]), flags, FEATURES)):
        model = pipe.fit(rows.where("split = 'train'"))
        shares = dict(zip(features, models.importances(model, features)))
        growth = models.error_growth(model, rows.where("split = 'test'").checkpoint(), features, LABEL, SEED)
        # A feature that no split uses cannot change a prediction.
        table += [(name, f, share, growth.get(f, 0.0) if share else 0.0) for f, share in shares.items()]
    return spark.createDataFrame(table, "model STRING, feature STRING, importance DOUBLE, error_growth DOUBLE")


@in_utc
def compare_regressors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaderboard by test RMSE of five order-value models on one shared split."""
    rows = eligible_rows(compute_training_set(spark, tables_dir)).checkpoint()
    test = rows.where("split = 'test'")
    scores = []
    lin = models.linear_pipeline(FEATURES, LABEL).fit(rows.where("split = 'train'"))
    scores.append(("linear", lin.transform(test)))
    c, w = models.least_squares(rows.where("split = 'train'"), FEATURES, LABEL, l2=RIDGE_PENALTY)
    scores.append(("ridge", test.withColumn("prediction", models.linear_prediction(FEATURES, c, w))))
    tree = DecisionTreeRegressor(labelCol=LABEL, maxDepth=6, seed=SEED)
    scores.append(("tree", _fit_predict(tree, rows).where("split = 'test'")))
    scores.append(("forest", _fit_predict(_forest(), rows).where("split = 'test'")))
    scores.append(("boosted", _fit_predict(_boosted(), rows).where("split = 'test'")))
    table = [(name, float(models.regression_metrics(p).collect()[0]["rmse"])) for name, p in scores]
    table.sort(key=lambda r: r[1])
    return spark.createDataFrame([(i + 1, n, r) for i, (n, r) in enumerate(table)],
                                 "rank INT, model STRING, rmse DOUBLE")


@in_utc
def grid_search_order_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-fold cross-validated grid over regularisation strength and mix."""
    rows = eligible_rows(compute_training_set(spark, tables_dir)).checkpoint()
    pipe = models.linear_pipeline(FEATURES, LABEL)
    lr = pipe.getStages()[-1]
    lr.setSolver("auto")
    grid = ParamGridBuilder().addGrid(lr.regParam, [0.0, 1.0, 100.0]) \
        .addGrid(lr.elasticNetParam, [0.0, 0.5]).build()
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, numFolds=3, seed=SEED, parallelism=4,
                        evaluator=RegressionEvaluator(labelCol=LABEL, metricName="rmse"))
    fitted = cv.fit(rows.where("split = 'train'"))
    best = int(np.argmin(fitted.avgMetrics))
    test_rmse = RegressionEvaluator(labelCol=LABEL, metricName="rmse").evaluate(
        fitted.bestModel.transform(rows.where("split = 'test'")))
    out = [(float(pm[lr.regParam]), float(pm[lr.elasticNetParam]), float(m), i == best,
            test_rmse if i == best else None) for i, (pm, m) in enumerate(zip(grid, fitted.avgMetrics))]
    return spark.createDataFrame(out, "reg_param DOUBLE, elastic_net_param DOUBLE, cv_rmse DOUBLE, "
                                      "best BOOLEAN, test_rmse DOUBLE")


@in_utc
def random_search_order_model(spark: SparkSession, tables_dir: str, trials: int = 8) -> DataFrame:
    """Random search over five kinds of range, then a refit on train plus validation rows.

    Kinds: log-uniform (regParam), uniform (elasticNetParam), integer
    (maxIter), choice (standardization) and quantised uniform (tol).
    """
    rows = eligible_rows(compute_training_set(spark, tables_dir)).checkpoint()
    pipe = models.linear_pipeline(FEATURES, LABEL)
    lr = pipe.getStages()[-1]
    lr.setSolver("l-bfgs")
    rng = np.random.default_rng(SEED)
    maps = []
    for _ in range(trials):
        maps.append({lr.regParam: float(10 ** rng.uniform(-3, 2)),
                     lr.elasticNetParam: float(rng.uniform(0, 1)),
                     lr.maxIter: int(rng.integers(10, 101)),
                     lr.standardization: bool(rng.choice([True, False])),
                     lr.tol: float(np.round(rng.uniform(1e-7, 1e-5) / 1e-7) * 1e-7)})
    tvs = TrainValidationSplit(estimator=pipe, estimatorParamMaps=maps, trainRatio=0.75, seed=SEED,
                               parallelism=4, evaluator=RegressionEvaluator(labelCol=LABEL, metricName="rmse"))
    train = rows.where("split = 'train'")
    fitted = tvs.fit(train)
    best = int(np.argmin(fitted.validationMetrics))
    # Refit the chosen parameters on all training rows (train plus validation).
    final = pipe.copy(maps[best]).fit(train)
    test_rmse = RegressionEvaluator(labelCol=LABEL, metricName="rmse").evaluate(
        final.transform(rows.where("split = 'test'")))
    out = [(i + 1, float(m[lr.regParam]), float(m[lr.elasticNetParam]), int(m[lr.maxIter]),
            bool(m[lr.standardization]), float(m[lr.tol]), float(v), i == best,
            test_rmse if i == best else None)
           for i, (m, v) in enumerate(zip(maps, fitted.validationMetrics))]
    return spark.createDataFrame(out, "trial INT, reg_param DOUBLE, elastic_net_param DOUBLE, max_iter INT, "
                                      "standardization BOOLEAN, tol DOUBLE, validation_rmse DOUBLE, "
                                      "chosen BOOLEAN, test_rmse DOUBLE")


@in_utc
def user_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """K-means (k = 3, 20 iterations) over standardised per-user engagement features."""
    eng = eng_job.compute_engagements(spark, tables_dir)
    cols = ["pageviews", "orders", "total_orders_value", "avg_stars"]
    # Scaling, every pass of the clustering and the prediction read these rows; the events behind them are parsed once.
    rows = eng.select("id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols]).checkpoint()
    pipe = Pipeline(stages=[models.assembler(cols, "raw"),
                            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
                            KMeans(k=3, maxIter=20, seed=SEED, featuresCol="features", predictionCol="cluster")])
    return pipe.fit(rows).transform(rows).select("id", *cols, "cluster")


FORECAST_DAYS = 30


@in_utc
def forecast_daily_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next 30 days of daily order value per region: linear trend plus weekday effects.

    Daily totals are one aggregate; each region's series is fitted in its own
    task (``applyInPandas``), so regions scale out independently.
    """
    users = inputs.users(spark, tables_dir).select("id", F.col("administrative_unit").alias("region")).distinct()
    daily = (inputs.orders(spark, tables_dir).where(F.col("orderValue").isNotNull() & F.col("orderDate").isNotNull())
             .join(users.withColumnRenamed("id", "userId"), "userId", "inner")
             .groupBy("region", F.to_date("orderDate").alias("ds")).agg(F.sum("orderValue").alias("y")))
    schema = T.StructType([T.StructField("region", T.StringType()), T.StructField("ds", T.DateType()),
                           T.StructField("yhat", T.DoubleType())])
    # All regions are forecast from the same day on; a quiet one has sold nothing since its last order.
    last_day = daily.agg(F.max("ds")).first()[0]

    def fit(pdf):
        import pandas as pd
        pdf = pdf.sort_values("ds")
        ds = pd.to_datetime(pdf["ds"])
        start, end = ds.min(), pd.Timestamp(last_day)
        full = pd.DataFrame({"ds": pd.date_range(start, end, freq="D")})
        full = full.merge(pd.DataFrame({"ds": ds, "y": pdf["y"].to_numpy()}), on="ds", how="left").fillna({"y": 0.0})

        def design(dates):
            t = (dates - start).dt.days.to_numpy(dtype=float)
            dow = dates.dt.dayofweek.to_numpy()
            cols = [np.ones_like(t), t] + [(dow == k).astype(float) for k in range(1, 7)]
            return np.column_stack(cols)

        beta = np.linalg.lstsq(design(full["ds"]), full["y"].to_numpy(), rcond=None)[0]
        future = pd.Series(pd.date_range(end + pd.Timedelta(days=1), periods=FORECAST_DAYS, freq="D"))
        yhat = design(future) @ beta
        return pd.DataFrame({"region": pdf["region"].iloc[0], "ds": future.dt.date, "yhat": yhat})

    return daily.groupBy("region").applyInPandas(fit, schema)
