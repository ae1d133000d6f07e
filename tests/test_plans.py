"""Plan and state properties: no pair explosion, no row-at-a-time Python,
pruned scans, partial aggregation, bounded streaming state."""

import datetime

import pytest
from pyspark.sql import types as T

from shoplake import schemas
from shoplake.operators import clickstream as cs
from shoplake.plans import analytics, clickstream, engagement, inputs, ml, tables
from shoplake.streaming import runner


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [
    engagement.user_engagements_compat, engagement.order_item_counts, engagement.user_spend,
    clickstream.vip_pageviews_compat, clickstream.first_event_after_gap, clickstream.adjust_event_time,
    clickstream.method_counts_adjusted, clickstream.pageview_star_correlation_exact,
    ml.compute_training_set, analytics.job_title_counts, analytics.city_job_sets, analytics.top_spenders,
    analytics.item_quantity_pivot, analytics.line_item_sales, analytics.coupon_usage,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_pair_explosion_or_row_udf(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_engagement_scans_are_pruned_and_partially_aggregated(spark, sf001):
    plan = plan_text(engagement.compute_engagements(spark, sf001))
    assert "ReadSchema: struct<id:bigint,city:string,user_name:string>" in plan
    assert "ReadSchema: struct<orderId:bigint>" in plan          # item rows: only the order id
    assert "partial_count" in plan                                # map-side combine before shuffles
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint,timestamp:timestamp>" in plan


def test_payloads_are_parsed_once(spark, sf001):
    plan = inputs.pageviews(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1 and "Generate explode" in plan
    assert "SortAggregate" not in plan_text(inputs.pageviews(spark, sf001))


def test_filters_reach_the_scan(spark, sf001):
    plan = plan_text(tables.restrict_large_orders(spark, sf001))
    assert "PushedFilters: [IsNotNull(orderValue), LessThanOrEqual(orderValue,1000000.0)]" in plan


def test_correlation_join_state_is_bounded(spark, tmp_path):
    # Made-up stream: one user's views and stars spread over two days.
    start = datetime.datetime(2024, 3, 1)
    pv_rows = [(start + datetime.timedelta(minutes=7 * i), 1, "GET", f"/{i}", "", "ua", 1.0, 0, i)
               for i in range(400)]
    st_rows = [(start + datetime.timedelta(minutes=7 * i + 3), 1, 5, 0, i) for i in range(0, 400, 5)]
    pv_dir, st_dir = tmp_path / "pv", tmp_path / "st"
    spark.createDataFrame(pv_rows, schemas.PARSED_PAGEVIEWS).write.parquet(str(pv_dir))
    spark.createDataFrame(st_rows, schemas.PARSED_STARS).write.parquet(str(st_dir))
    pv = spark.readStream.schema(schemas.PARSED_PAGEVIEWS).parquet(str(pv_dir))
    st = spark.readStream.schema(schemas.PARSED_STARS).parquet(str(st_dir))
    pairs = cs.correlate(pv, st, 15, "elapsed", watermark="1 hour")
    query = runner.drain(pairs, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    expected = sum(1 for p in pv_rows for s in st_rows
                   if -60 < (s[0] - p[0]).total_seconds() < 960)
    assert spark.read.parquet(str(tmp_path / "out")).count() == expected
    # After the watermark moved past the data, state holds only the last hour or so.
    assert runner.state_rows(query) < (len(pv_rows) + len(st_rows)) / 4


def test_users_are_broadcast_only_below_the_size_that_the_session_allows(spark, sf001):
    alerts = cs.enriched_alerts(inputs.pageviews(spark, sf001), inputs.users(spark, sf001))
    assert "BroadcastHashJoin" in plan_text(alerts)
    limits = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for limit in limits:
        spark.conf.set(limit, "100")
    try:
        shuffled = cs.enriched_alerts(inputs.pageviews(spark, sf001), inputs.users(spark, sf001))
        assert "BroadcastHashJoin" not in plan_text(shuffled)
    finally:
        for limit in limits:
            spark.conf.unset(limit)


def test_window_state_is_evicted_by_the_watermark(spark, tmp_path):
    # Made-up stream: views every 3 minutes over two days, two methods.
    start = datetime.datetime(2024, 3, 1)
    rows = [(start + datetime.timedelta(minutes=3 * i), 1, "GET" if i % 2 else "POST", "/", "", "ua", 1.0, 0, i)
            for i in range(960)]
    src = tmp_path / "pv"
    spark.createDataFrame(rows, schemas.PARSED_PAGEVIEWS).write.parquet(str(src))
    stream = spark.readStream.schema(schemas.PARSED_PAGEVIEWS).parquet(str(src))
    for name, keys, out in (
            ("counts", ["WindowEnd", "http_method"], cs.method_counts(stream, watermark="1 hour")),
            ("first", ["user_id", "hour_start"], cs.first_event_per_hour(stream, watermark="1 hour"))):
        query = runner.drain(out, None, str(tmp_path / f"ckpt-{name}"), output_mode="update",
                             foreach_batch=runner.upsert_batches(str(tmp_path / name)))
        schema = T.StructType(out.schema.fields).add("batch_id", "long")
        groups = runner.read_upserts(spark, str(tmp_path / name), keys, "json", schema).count()
        assert groups > 0
        # Only the groups of the last hour or so stay in state once the watermark has passed.
        assert runner.state_rows(query) < 60, (name, runner.state_rows(query))


def test_days_and_hours_are_utc_in_any_session(spark, sf001):
    from shoplake.plans import analytics, ml, reports
    jobs = [analytics.approx_daily_visitors, ml.compute_order_features, reports.buyer_retention]
    want = [sorted(map(str, job(spark, sf001).collect())) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [sorted(map(str, job(spark, sf001).collect())) for job in jobs] == want
        assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
