from shoplake.operators import engagement as eng
from shoplake.plans import engagement as job
from tests.conftest import assert_same, check_columns, duck

ENG_COLUMNS = ("id bigint, user_name string, city string, pageviews bigint, orders bigint, "
               "total_orders_value double, avg_order_value double, total_items bigint, "
               "avg_stars double, is_vip boolean")


def test_user_engagements_matches_sql(spark, sf01, lake):
    df = job.user_engagements(spark, sf01, lake)
    check_columns(df, ENG_COLUMNS)
    assert_same(df, duck(sf01), job.USER_ENGAGEMENTS_SQL)


def test_user_engagements_rerun_replaces(spark, sf001, lake):
    first = job.user_engagements(spark, sf001, lake).count()
    second = job.user_engagements(spark, sf001, lake).count()
    assert first == second == spark.read.parquet(f"{sf001}/shop_users.parquet").select("id").distinct().count()


def test_compat_matches_naive_join(spark, sf01):
    df = job.user_engagements_compat(spark, sf01)
    check_columns(df, ENG_COLUMNS)
    assert_same(df, duck(sf01), job.USER_ENGAGEMENTS_COMPAT_SQL)


def test_compat_on_odd_tables(spark, odd):
    assert_same(job.user_engagements_compat(spark, odd), duck(odd), job.USER_ENGAGEMENTS_COMPAT_SQL)
    assert_same(job.compute_engagements(spark, odd), duck(odd), job.USER_ENGAGEMENTS_SQL)


def test_fan_out_edge_case(spark):
    users = spark.createDataFrame([(1, "a", "X"), (2, "b", "Y")], "id bigint, user_name string, city string")
    pv = spark.createDataFrame([(1,), (1,), (1,)], "user_id bigint")
    orders = spark.createDataFrame([(10, 1, 10.0), (11, 1, 30.0)], "orderId bigint, userId bigint, orderValue double")
    items = spark.createDataFrame([(10, 1), (10, 2), (11, 1), (99, 1)], "orderId bigint, rowId int")
    stars = spark.createDataFrame([(1, 4), (1, 5)], "user_id bigint, stars int")
    vip = spark.createDataFrame([(1,), (1,)], "id bigint")
    plain = {r.id: r for r in eng.engagements(users, pv, orders, items, stars, vip).collect()}
    assert (plain[1].pageviews, plain[1].orders, plain[1].total_orders_value, plain[1].total_items) == (3, 2, 40.0, 3)
    assert (plain[1].avg_order_value, plain[1].avg_stars, plain[1].is_vip) == (20.0, 4.5, True)
    idle = plain[2]
    assert (idle.pageviews, idle.orders, idle.total_orders_value, idle.total_items, idle.avg_stars, idle.is_vip) == \
        (0, 0, None, None, None, False)
    compat = {r.id: r for r in eng.engagements(users, pv, orders, items, stars, vip, compat=True).collect()}
    assert (compat[1].pageviews, compat[1].orders, compat[1].total_orders_value, compat[1].total_items) == (24, 24, 480.0, 36)


def test_order_item_counts(spark, sf01):
    df = job.order_item_counts(spark, sf01)
    check_columns(df, "order_id bigint, user_id bigint, order_value double, items_count bigint")
    sql = """SELECT o.orderId AS order_id, o.userId AS user_id, o.orderValue AS order_value,
                    count(i.orderId)::BIGINT AS items_count
             FROM shop_orders o LEFT JOIN order_items i ON i.orderId = o.orderId
             GROUP BY ALL"""
    assert_same(df, duck(sf01), sql)


def test_engagement_plan_has_no_cartesian_product(spark, sf01):
    plan = job.compute_engagements(spark, sf01, compat=True)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
