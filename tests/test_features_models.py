import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.functions import features as fx
from shoplake.operators import features as feat
from shoplake.operators import models
from shoplake.plans import engagement as eng_job
from shoplake.plans import ml
from shoplake.plans import ml_sql
from tests.conftest import assert_same, duck

FLAG_COLUMNS = ", ".join(f"{c} int" for c in fx.ORDER_FLAGS)


@pytest.fixture(scope="module")
def ml_lake(tmp_path_factory):
    return str(tmp_path_factory.mktemp("mllake"))


def test_user_features(spark, sf01, ml_lake):
    df = ml.user_features(spark, sf01, ml_lake)
    assert df.columns == ["user_id"] + fx.USER_FEATURES
    assert_same(df, duck(sf01), ml_sql.USER_FEATURES_SQL)


def test_user_features_odd(spark, odd):
    assert_same(ml.compute_user_features(spark, odd), duck(odd), ml_sql.USER_FEATURES_SQL)


def test_order_and_training_features(spark, sf01, ml_lake):
    assert_same(ml.order_features(spark, sf01, ml_lake), duck(sf01), ml_sql.ORDER_FEATURES_SQL)
    ts = ml.training_set(spark, sf01, ml_lake)
    assert ts.columns == ["order_id", "user_id", "order_value"] + fx.MODEL_FEATURES
    assert_same(ts, duck(sf01), ml_sql.TRAINING_SET_SQL)


def test_user_spend(spark, sf01):
    assert_same(eng_job.user_spend(spark, sf01), duck(sf01), ml_sql.USER_SPEND_SQL)


def test_birth_and_region_edges(spark):
    rows = [("120101/1234", "Jihočeský kraj"), ("110101/1234", "Kraj Vysočina"), ("060101/1234", None),
            ("050101/123", "Hlavní město Praha"), ("595101/123", "Ústecký kraj"), ("580101/123", "x"),
            ("240101/1234", " Zlínský kraj"), ("250101/1234", "Zlínský kraj"), ("neuvedeno", None), (None, None)]
    df = spark.createDataFrame(rows, "bn string, region string")
    out = df.select(*[c.alias(n) for n, c in fx.age_band_flags(F.col("bn")).items()],
                    fx.is_woman(F.col("bn")).alias("w"), fx.normalize_region(F.col("region")).alias("r")).collect()
    bands = [(r.is_child, r.is_teenager, r.is_adult) for r in out]
    assert bands == [(1, 0, 0), (0, 1, 0), (0, 1, 0), (0, 0, 1), (0, 0, 1), (0, 0, 0), (1, 0, 0), (0, 0, 0),
                     (0, 0, 0), (0, 0, 0)]
    assert [r.w for r in out][:5] == [0, 0, 0, 0, 1]
    assert [r.r for r in out][:5] == ["Jihocesky", "Vysocina", None, "Hlavni mesto Praha", "Ustecky"]
    assert out[6].r == " Zlinsky"


def test_time_of_day_edges(spark):
    import datetime
    hours = [5, 6, 9, 10, 16, 17, 21, 22]
    df = spark.createDataFrame([(datetime.datetime(2024, 1, 1, h),) for h in hours], "ts timestamp")
    flags = fx.time_flags(F.col("ts"))
    got = [(r.m, r.d, r.e) for r in df.select(flags["timeofday_morning"].alias("m"),
                                               flags["timeofday_day"].alias("d"),
                                               flags["timeofday_evening"].alias("e")).collect()]
    assert got == [(0, 0, 0), (1, 0, 0), (1, 0, 0), (0, 1, 0), (0, 1, 0), (0, 0, 1), (0, 0, 1), (0, 0, 0)]


def _eligible_pandas(spark, sf):
    return ml.eligible_rows(ml.compute_training_set(spark, sf)).toPandas()


def test_linear_model_matches_numpy(spark, sf01, ml_lake):
    pred = ml.train_order_value(spark, sf01, ml_lake).toPandas().set_index("order_id")
    rows = _eligible_pandas(spark, sf01).set_index("order_id")
    train = rows[rows.split == "train"]
    x = np.column_stack([np.ones(len(train)), train[fx.MODEL_FEATURES].to_numpy(float)])
    beta = np.linalg.lstsq(x, train["order_value"].to_numpy(float), rcond=None)[0]
    fitted = x @ beta
    assert np.allclose(pred.loc[train.index, "prediction"].to_numpy(), fitted, rtol=1e-6, atol=1e-3)
    share = (rows.split == "test").mean()
    assert 0.1 < share < 0.3
    metrics = ml.order_value_metrics(spark, sf01, ml_lake).collect()[0]
    test = rows[rows.split == "test"]
    err = test["order_value"] - pred.loc[test.index, "prediction"]
    assert abs(metrics.rmse - float(np.sqrt((err ** 2).mean()))) < 1e-6 * max(1, metrics.rmse)
    coef = {r.feature: r.coefficient for r in ml.explain_order_model(spark, sf01, ml_lake).collect()}
    assert len(coef) == 40 and "intercept" in coef


def test_scoring_paths_agree(spark, sf01, ml_lake):
    base = {r.order_id: r.prediction for r in ml.train_order_value(spark, sf01, ml_lake).collect()}
    batches = {r.order_id: r.prediction for r in ml.score_orders_in_batches(spark, sf01, ml_lake).collect()}
    stream = {r.order_id: r.prediction for r in ml.score_orders_stream(spark, sf01, ml_lake).collect()}
    due = {r.order_id for r in ml.compute_training_set(spark, sf01).dropna(subset=fx.MODEL_FEATURES).collect()}
    assert set(batches) == set(stream) == due > set(base)
    again = [r.order_id for r in ml.score_orders_stream(spark, sf01, ml_lake).collect()]
    assert sorted(again) == sorted(due)
    for k in base:
        assert abs(batches[k] - base[k]) < 1e-6 * max(1.0, abs(base[k]))
        assert abs(stream[k] - base[k]) < 1e-6 * max(1.0, abs(base[k]))
    req = {r.user_id: r.prediction for r in ml.score_orders_batch(spark, sf01, ml_lake).collect()}
    assert set(req) == set(ml.SCORING_USERS)
    assert req[6899] is None


def test_ridge_matches_closed_form(spark, sf01):
    pred = ml.ridge_order_value(spark, sf01).toPandas().set_index("order_id")
    rows = _eligible_pandas(spark, sf01).set_index("order_id")
    train = rows[rows.split == "train"]
    x = np.column_stack([np.ones(len(train)), train[fx.MODEL_FEATURES].to_numpy(float)])
    pen = np.eye(x.shape[1]) * 0.9
    pen[0, 0] = 0
    beta = np.linalg.solve(x.T @ x + pen, x.T @ train["order_value"].to_numpy(float))
    assert np.allclose(pred.loc[train.index, "prediction"].to_numpy(), x @ beta, rtol=1e-6, atol=1e-3)


def test_log_model_and_baseline(spark, sf01):
    pred = ml.train_log_value(spark, sf01).toPandas().set_index("order_id")
    rows = _eligible_pandas(spark, sf01).set_index("order_id")
    train = rows[rows.split == "train"]
    x = np.column_stack([np.ones(len(train)), train[fx.MODEL_FEATURES].to_numpy(float)])
    x /= np.maximum(np.abs(x).max(axis=0), 1)
    y = np.log(train["order_value"].to_numpy(float))
    fitted = x @ np.linalg.lstsq(x, y, rcond=None)[0]
    assert np.allclose(np.log(pred.loc[train.index, "prediction"].to_numpy()), fitted, atol=1e-4)
    base = ml.constant_baseline_metrics(spark, sf01).collect()[0]
    assert base.r2 <= 1e-12


def test_region_models(spark, sf01):
    pred = ml.score_by_region(spark, sf01).toPandas()
    rows = ml.compute_order_features(spark, sf01).where("order_value IS NOT NULL").toPandas()
    users = spark.read.parquet(f"{sf01}/shop_users.parquet").groupBy("id").agg(
        F.first("administrative_unit").alias("region")).toPandas()
    rows = rows.merge(users, left_on="user_id", right_on="id")
    assert len(pred) == len(rows)
    some = rows[rows.region == rows.region.dropna().iloc[0]]
    x = np.column_stack([np.ones(len(some)), some[fx.ORDER_FLAGS].to_numpy(float)])
    fitted = x @ np.linalg.lstsq(x, some["order_value"].to_numpy(float), rcond=None)[0]
    got = pred.set_index("order_id").loc[some.order_id, "prediction"].to_numpy()
    assert np.allclose(got, fitted, rtol=1e-6, atol=1e-3)


def test_grouped_least_squares_one_feature_matches_slope(spark):
    df = spark.createDataFrame([("a", 1.0, 3.0), ("a", 2.0, 5.0), ("a", 3.0, 7.5), ("b", 1.0, 1.0), ("b", 1.0, 2.0)],
                               "g string, x double, y double")
    coef = {r.g: r for r in models.grouped_least_squares(df, "g", ["x"], "y").collect()}
    slope = df.where("g = 'a'").agg(F.regr_slope("y", "x")).collect()[0][0]
    assert abs(coef["a"].weights[0] - slope) < 1e-9
    # Rank-deficient group: fitted value is still the mean.
    assert abs(coef["b"].intercept + coef["b"].weights[0] - 1.5) < 1e-9


def test_stable_split_independent_of_partitioning(spark):
    a = spark.range(0, 20000).repartition(3).select("id", feat.stable_split(F.col("id")).alias("s"))
    b = spark.range(0, 20000).repartition(11).select("id", feat.stable_split(F.col("id")).alias("s2"))
    joined = a.join(b, "id")
    assert joined.where("s != s2").count() == 0
    share = a.where("s = 'test'").count() / 20000
    assert abs(share - 0.2) < 0.01


def test_merge_and_impute(spark, sf01):
    old = spark.createDataFrame([(1, 1.0), (2, None)], "k bigint, a double")
    new = spark.createDataFrame([(2, 5), (3, 7)], "k bigint, b bigint")
    got = sorted(feat.merge_features(old, new, ["k"]).collect())
    assert [tuple(r) for r in got] == [(1, 1.0, None), (2, None, 5), (3, None, 7)]
    df = spark.createDataFrame([(1, 2.0), (2, None), (3, 4.0)], "id bigint, v double")
    out = {r.id: (r.v, r.v_was_missing) for r in feat.impute_mean(df, "v").collect()}
    assert out == {1: (2.0, 0), 2: (3.0, 1), 3: (4.0, 0)}


def test_other_estimators_run(spark, sf001):
    assert ml.vip_classifier(spark, sf001).count() > 0
    m = ml.vip_classification_metrics(spark, sf001).collect()[0]
    assert 0 <= m.accuracy <= 1
    clusters = ml.user_clusters(spark, sf001)
    assert set(r.cluster for r in clusters.collect()) <= {0, 1, 2}
    assert ml.order_value_tree(spark, sf001).count() > 0
    f = ml.forecast_daily_order_value(spark, sf001).toPandas()
    assert (f.groupby("region", dropna=False).size() == 30).all()


def test_formula_features_hold_the_training_columns(spark, sf001):
    rows = ml.eligible_rows(ml.compute_training_set(spark, sf001))
    want = {r.order_id: (r[ml.LABEL], [float(r[c]) for c in ml.FEATURES]) for r in rows.collect()}
    got = {r.order_id: (r.label, r.features) for r in ml.formula_features(spark, sf001).collect()}
    assert got == want and want
