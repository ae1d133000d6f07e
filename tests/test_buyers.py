"""Chances of another order, recommendations and the model in SQL."""

import datetime
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from shoplake.plans import buyers, ml
from tests.conftest import check_columns


def made_up_shop(spark, folder, orders, items=(), products=()):
    """Orders, items and products invented for a test, as tables in ``folder``."""
    for name, rows, schema in (
            ("shop_orders", orders, "orderId long, userId long, orderDate timestamp, orderValue double"),
            ("order_items", items, "orderId long, rowId int, productId long"),
            ("products", products, "id long, name string, description string, pages array<string>")):
        spark.createDataFrame(list(rows), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_reorders_are_learned_from_habits(spark, tmp_path):
    """Every third made-up buyer orders each week, the others once or twice in a year."""
    pick, start, rows = random.Random(3), datetime.datetime(2023, 1, 1, 12), []
    for user in range(600):
        for day in range(user % 7, 364, 7) if user % 3 == 0 else sorted(pick.sample(range(364), pick.randint(1, 2))):
            rows.append((len(rows), user, start + datetime.timedelta(days=day), 10.0))
    rows += [(90_000, None, start, 1.0), (90_001, 5, None, 1.0), (90_002, 7, datetime.datetime(2023, 12, 30), None)]
    found = buyers.predict_reorders(spark, made_up_shop(spark, tmp_path, rows), str(tmp_path / "lake"))
    check_columns(found, "as_of date, user_id bigint, orders bigint, ordered_again boolean, split string, probability double")
    found = found.collect()
    past, last = datetime.date(2023, 9, 30), datetime.date(2023, 12, 30)
    dated = [(user, at.date()) for _, user, at, _ in rows if user is not None and at]
    for as_of in (past, last):
        known = [user for user, day in dated if day <= as_of]
        assert {r.user_id: r.orders for r in found if r.as_of == as_of} == {user: known.count(user) for user in set(known)}
    later = {user for user, day in dated if day > past}
    assert all(r.ordered_again == (r.user_id in later) for r in found if r.as_of == past)
    assert all(r.ordered_again is None and r.split is None for r in found if r.as_of == last)
    train, test = ([r for r in found if r.split == name] for name in ("train", "test"))
    share = sum(r.ordered_again for r in train) / len(train)
    error = sum((r.probability - r.ordered_again) ** 2 for r in test)
    assert error < 0.7 * sum((share - r.ordered_again) ** 2 for r in test)


def test_reorders_without_history(spark, tmp_path):
    rows = [(1, 4, datetime.datetime(2024, 5, 31), 2.0)]
    found = buyers.predict_reorders(spark, made_up_shop(spark, tmp_path / "one", rows), str(tmp_path / "lake")).collect()
    assert [tuple(r) for r in found] == [(datetime.date(2024, 5, 31), 4, 1, None, None, 0.5)]
    assert buyers.predict_reorders(spark, made_up_shop(spark, tmp_path / "none", []), str(tmp_path / "lake")).isEmpty()


def test_recommendations_follow_taste(spark, tmp_path):
    """Made-up buyers of two kinds, each of whom buys at random from their own half of 60 products."""
    pick, orders, items = random.Random(4), [], []
    for user in range(200):
        orders.append((user, user + 2 ** 40, datetime.datetime(2024, 1, 1), 1.0))
        items += [(user, i, product) for i, product in enumerate(pick.sample(range(user % 2 * 30, user % 2 * 30 + 30), 12))]
    # One buyer of everything but three products, one of an unknown product only; two products were never sold.
    orders += [(900, 1, None, None), (901, 2, None, None), (902, None, None, None)]
    items += [(900, i, i) for i in range(57)] + [(901, 0, 777), (902, 0, 5), (999, 0, 5), (900, 99, 1)]
    products = [(i, "p", None, None) for i in range(62)]
    found = {}
    for r in buyers.recommend_products(spark, made_up_shop(spark, tmp_path, orders, items, products)).collect():
        found.setdefault(r.user_id, []).append(r)
    assert len(found) == 202
    bought = {user: {p for o, _, p in items if o == order} for order, user, *_ in orders}
    for user, rows in found.items():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, min(10, len(set(range(62)) - bought[user])) + 1))
        assert len({r.product_id for r in rows} - bought[user]) == len(rows) and all(r.product_id < 62 for r in rows)
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
    own = [r.product_id // 30 == r.user_id % 2 for rows in found.values() for r in rows if r.user_id >= 2 ** 40]
    assert sum(own) >= 0.9 * len(own)


def test_model_can_be_called_from_sql(spark, sf01, lake):
    report = {r.administrative_unit: r for r in buyers.prediction_report_in_sql(spark, sf01, lake).collect()}
    predicted = ml.train_order_value(spark, sf01, lake).join(
        ml.training_set(spark, sf01, lake).select("order_id", "user_id", "order_value"), "order_id")
    users = buyers.clean_user_directory(spark, sf01).select(F.col("id").alias("user_id"), "administrative_unit")
    want = predicted.join(users, "user_id", "left").groupBy("administrative_unit").agg(
        F.count("*"), F.avg("order_value"), F.avg("prediction"),
        F.sqrt(F.avg((F.col("prediction") - F.col("order_value")) ** 2))).collect()
    assert len(want) == len(report) > 1
    for region, *values in want:
        assert list(report[region])[1:] == pytest.approx(values)
    assert spark.sql(f"SELECT {ml.SQL_MODEL}({', '.join(['NULL'] + ['0'] * (len(ml.FEATURES) - 1))})").first()[0] is None
