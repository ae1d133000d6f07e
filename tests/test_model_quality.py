"""Every estimator on a made-up shop whose order values follow weekday and VIP status."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from shoplake import schemas
from shoplake.plans import engagement, ml


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Made-up users, VIP list and orders: Mondays and VIPs bring higher values, the rest is noise."""
    folder, pick = tmp_path_factory.mktemp("shop"), random.Random(7)
    users = [{"id": i, "name": f"U{i}", "birth_number": f"{pick.randint(54, 99)}{pick.randint(1, 12):02}15/1234",
              "administrative_unit": pick.choice(["Jihočeský kraj", "Kraj Vysočina", "Hlavní město Praha"])} for i in range(120)]
    orders = []
    for i in range(6000):
        when = datetime.datetime(2020, 1, 1) + datetime.timedelta(minutes=pick.randrange(700 * 1440))
        user = pick.randrange(120)
        value = 1000 + 4000 * (when.weekday() == 0) + 2000 * (user < 40) + pick.randint(0, 300)
        orders.append((i, user, when, float(value)))
    spark.createDataFrame([tuple(u.get(f.name) for f in schemas.USERS.fields) for u in users], schemas.USERS).write.parquet(str(folder / "shop_users"))
    spark.createDataFrame([(i,) for i in range(40)], schemas.VIP_USERS).write.parquet(str(folder / "vip_users"))
    spark.createDataFrame(orders, schemas.ORDERS).write.parquet(str(folder / "shop_orders"))
    return str(folder)


@pytest.fixture(scope="module")
def baseline(spark, shop):
    return ml.constant_baseline_metrics(spark, shop).first().rmse


@pytest.mark.parametrize("job", [ml.order_value_tree, ml.order_value_forest, ml.order_value_boosted], ids=lambda j: j.__name__)
def test_trees_beat_a_constant_on_test_rows(spark, shop, baseline, job):
    values = spark.read.parquet(f"{shop}/shop_orders").select(F.col("orderId").alias("order_id"), "orderValue")
    test = job(spark, shop).where("split = 'test'").join(values, "order_id")
    assert test.agg(F.sqrt(F.avg((F.col("prediction") - F.col("orderValue")) ** 2))).first()[0] < 0.7 * baseline


def test_searches_and_leaderboard_find_good_models(spark, shop, baseline):
    board = {r.model: r for r in ml.compare_regressors(spark, shop).collect()}
    assert [r.rank for r in sorted(board.values(), key=lambda r: r.rmse)] == [1, 2, 3, 4, 5]
    assert all(r.rmse < 0.7 * baseline for r in board.values())
    for job in (ml.grid_search_order_model, ml.random_search_order_model):
        rows = job(spark, shop).collect()
        chosen = [r for r in rows if r.test_rmse is not None]
        assert len(chosen) == 1 and chosen[0].test_rmse < 0.7 * baseline


def test_importances_show_what_values_follow(spark, shop):
    rows = {(r.model, r.feature): r for r in ml.order_model_importances(spark, shop).collect()}
    for model, monday in (("tree", "weekday"), ("forest", "dayofweek_2"), ("boosted", "dayofweek_2")):
        own = {f: r for (m, f), r in rows.items() if m == model}
        assert abs(sum(r.importance for r in own.values()) - 1) < 1e-6
        assert max(own.values(), key=lambda r: r.error_growth).feature == monday
        assert own[monday].error_growth > 1e6
        month = own.get("month") or own["month_3"]
        assert abs(month.error_growth) < 0.05 * own[monday].error_growth
        assert all(r.error_growth == 0 for r in own.values() if r.importance == 0)


def test_classifier_finds_vip_users(spark, shop):
    # Their orders bring three times as much, which their total spend shows.
    metrics = ml.vip_classification_metrics(spark, shop).first()
    assert metrics.roc_auc > 0.9


def test_clusters_separate_made_up_groups(spark, shop, tmp_path):
    orders = spark.read.parquet(f"{shop}/shop_orders")
    for name in ("shop_users", "vip_users"):
        spark.read.parquet(f"{shop}/{name}").write.parquet(str(tmp_path / name))
    # Three groups of users: without orders, with few, with very many.
    keep = orders.where("userId % 3 = 1 AND orderId % 8 = 0 OR userId % 3 = 2")
    keep.write.parquet(str(tmp_path / "shop_orders"))
    spark.createDataFrame([], "orderId long, rowId int, productId long").write.parquet(str(tmp_path / "order_items"))
    for topic in ("pageview_events", "star_events"):
        spark.createDataFrame([], schemas.ENVELOPE).write.parquet(str(tmp_path / topic))
    found = {r.id: r.cluster for r in ml.user_clusters(spark, str(tmp_path)).collect()}
    idle = {found[i] for i in range(0, 120, 3)}
    busy = [found[i] for i in range(2, 120, 3)]
    assert len(idle) == 1 and sum(c not in idle for c in busy) > 0.95 * len(busy)


def test_export_is_written_once(spark, sf001, lake):
    first = engagement.engagements_export(spark, sf001, lake)
    table = {r.id: r for r in engagement.user_engagements(spark, sf001, lake).collect()}
    assert first.columns[3] == "is_vip" and first.count() == len(table)
    for row in first.collect():
        assert row.is_vip == int(table[row.id].is_vip) and row.pageviews == table[row.id].pageviews
    assert sorted(map(str, engagement.engagements_export(spark, sf001, lake).collect())) == sorted(map(str, first.collect()))


def test_clusters_do_not_read_the_events_again(spark, sf001):
    assert ml.user_clusters(spark, sf001).inputFiles() == []
