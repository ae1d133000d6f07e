import math

import numpy as np
from pyspark.sql import functions as F

from shoplake.operators import analytics as an
from shoplake.operators import shop_events as se
from shoplake.operators.features import drop_sparse
from shoplake.plans import analytics as job
from shoplake.plans import analytics_sql as sql
from shoplake.plans import ml
from shoplake.plans.tables_sql import CLEAN_TRAINING_ROWS_SQL
from tests.conftest import assert_same, duck


def test_shop_events(spark, sf01):
    con = duck(sf01)
    assert_same(job.parse_shop_events(spark, sf01), con, sql.PARSE_SHOP_EVENTS_SQL)
    assert_same(job.revenue_by_state(spark, sf01), con, sql.REVENUE_BY_STATE_SQL)
    assert_same(job.item_quantity_pivot(spark, sf01), con, sql.ITEM_QUANTITY_PIVOT_SQL)
    assert_same(job.line_item_sales(spark, sf01), con, sql.LINE_ITEM_SALES_SQL)
    assert_same(job.user_item_sets(spark, sf01), con, sql.USER_ITEM_SETS_SQL)
    assert_same(job.large_item_revenue(spark, sf01), con, sql.LARGE_ITEM_REVENUE_SQL)
    assert_same(job.coupon_usage(spark, sf01), con, sql.COUPON_USAGE_SQL)
    assert_same(job.shop_events_with_users(spark, sf01), con, sql.SHOP_EVENTS_WITH_USERS_SQL)


def test_shop_events_odd(spark, odd):
    con = duck(odd)
    assert_same(job.parse_shop_events(spark, odd), con, sql.PARSE_SHOP_EVENTS_SQL)
    assert_same(job.coupon_usage(spark, odd), con, sql.COUPON_USAGE_SQL)
    total = spark.read.parquet(f"{odd}/shop_events.parquet").count()
    assert job.parse_shop_events(spark, odd).count() + job.shop_events_quarantine(spark, odd).count() == total


def test_frequency_tables(spark, sf01):
    con = duck(sf01)
    assert_same(job.http_method_counts(spark, sf01), con, sql.HTTP_METHOD_COUNTS_SQL)
    assert_same(job.distinct_vip_users(spark, sf01), con, sql.DISTINCT_VIP_USERS_SQL)
    assert_same(job.city_user_counts(spark, sf01), con, sql.CITY_USER_COUNTS_SQL)
    assert_same(job.job_title_counts(spark, sf01), con, sql.JOB_TITLE_COUNTS_SQL)
    assert_same(job.city_job_sets(spark, sf01), con, sql.CITY_JOB_SETS_SQL)
    assert_same(job.users_with_job(spark, sf01), con, sql.USERS_WITH_JOB_SQL)
    assert_same(job.top_spenders(spark, sf01), con, sql.TOP_SPENDERS_SQL)


def test_frequency_tables_odd(spark, odd):
    con = duck(odd)
    assert_same(job.city_job_sets(spark, odd), con, sql.CITY_JOB_SETS_SQL)
    assert_same(job.job_title_counts(spark, odd), con, sql.JOB_TITLE_COUNTS_SQL)


def test_approx_visitors_within_tolerance(spark, sf01):
    got = {r.day: r for r in job.approx_daily_visitors(spark, sf01).collect()}
    exact = duck(sf01).sql(sql.APPROX_DAILY_VISITORS_EXACT_SQL).fetchall()
    assert len(got) == len(exact)
    for day, pageviews, users in exact:
        assert got[day].pageviews == pageviews
        assert abs(got[day].approx_users - users) <= max(0.1 * users, 2)


def test_profile(spark, sf01):
    prof = {r.statistic: r.value for r in job.order_value_profile(spark, sf01).collect()}
    n, nulls, zeros, mean, sd, lo, hi = duck(sf01).sql(sql.ORDER_VALUE_EXACT_SQL).fetchall()[0]
    assert (prof["count"], prof["nulls"], prof["zeros"]) == (n, nulls, zeros)
    assert math.isclose(prof["mean"], mean) and math.isclose(prof["stddev"], sd)
    assert (prof["min"], prof["max"]) == (lo, hi)
    values = np.sort(spark.read.parquet(f"{sf01}/shop_orders.parquet").where("orderValue IS NOT NULL")
                     .toPandas()["orderValue"].to_numpy())
    for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
        ranks = np.nonzero(values == prof[name])[0]
        assert len(ranks) and min(abs(ranks - q * n)).min() <= 0.01 * n + 1


def test_histogram(spark, sf01):
    assert_same(job.latency_histogram(spark, sf01), duck(sf01), sql.LATENCY_HISTOGRAM_SQL)
    flat = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    rows = an.histogram(flat, "x", 20).collect()
    assert len(rows) == 20 and rows[0]["count"] == 2 and sum(r["count"] for r in rows) == 2


def test_cleaning_and_imputing(spark, sf01):
    clean = job.clean_training_rows(spark, sf01)
    ts = ml.compute_training_set(spark, sf01)
    assert clean.columns == ts.columns
    expected = ts.where(F.col("order_value").isNotNull() & F.col("total_orders_value").isNotNull()).count()
    assert clean.count() == expected
    assert_same(clean, duck(sf01), CLEAN_TRAINING_ROWS_SQL)
    assert_same(job.impute_order_values(spark, sf01), duck(sf01), sql.IMPUTE_ORDER_VALUES_SQL)


def test_sparse_column_dropped(spark):
    df = spark.createDataFrame([(1.0, 1, None), (2.0, 1, None), (None, 1, 1), (3.0, None, 1)],
                               "y double, a int, b int")
    out = drop_sparse(df, "y", ["a", "b"], min_present=1)
    assert out.columns == ["y", "a"] and out.count() == 3


def test_encoding(spark, sf01):
    enc = job.encode_http_methods(spark, sf01)
    counts = {r.http_method: r["count"] for r in job.http_method_counts(spark, sf01).collect() if r.http_method}
    order = sorted(counts, key=lambda m: (-counts[m], m))
    k = len(order)
    rows = enc.collect()
    assert len(rows) == sum(counts.values())
    for r in rows[:500]:
        assert len(r.method_vector) == k - 1
        assert order[r.method_index] is not None
        assert sum(r.method_vector) == (1.0 if r.method_index < k - 1 else 0.0)


def test_stable_split(spark, sf01):
    a = job.stable_split(spark, sf01)
    b = job.stable_split(spark, sf01)
    assert a.join(b.withColumnRenamed("split", "s2"), "order_id").where("split != s2").count() == 0
    assert a.count() == duck(sf01).sql(sql.STABLE_SPLIT_COUNT_SQL).fetchall()[0][0]


def test_encoding_matches_sql(spark, sf01, odd):
    assert_same(job.encode_http_methods(spark, sf01), duck(sf01), sql.ENCODE_HTTP_METHODS_SQL)
    assert_same(job.encode_http_methods(spark, odd), duck(odd), sql.ENCODE_HTTP_METHODS_SQL)


def test_events_take_names_and_types_from_the_sample(spark):
    """Made-up events."""
    events = spark.createDataFrame([('{"user_id": "007", "items": [], "new": 1, "geo": {"city": " x"}}',),
                                    ("[1]",), (None,), ("{}",)], "value string")
    out = se.parse_by_example(events)
    assert dict(out.dtypes)["ecommerce"] == (
        "struct<purchase_revenue_in_usd:double,total_item_quantity:bigint,unique_items:bigint>")
    assert dict(out.dtypes)["event_timestamp"] == "bigint" and "new" not in out.columns
    rows = sorted(((r.user_id, r["items"], r.geo and r.geo.city) for r in out.collect()), key=str)
    assert rows == [("007", [], " x"), (None, None, None)]
