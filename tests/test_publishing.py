"""Named tables, the daily engagement table and openings on the pageview stream."""

import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shoplake.plans import clickstream, clickstream_sql, engagement, medallion, publishing
from tests.conftest import assert_same, duck, normalise


def test_tables_are_readable_by_name_and_replaced(spark, sf001, lake):
    for _ in range(2):
        assert_same(publishing.publish_named_tables(spark, sf001, lake), duck(sf001), publishing.NAMED_TABLES_SQL)
    times = "SELECT orderId, dayofweek, month, hour FROM mydb.mydata"
    want = normalise(spark.sql(times).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert normalise(spark.sql(times).collect()) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert want == normalise(duck(sf001).sql(
        "SELECT orderId, dayofweek(orderDate) + 1, month(orderDate), hour(orderDate) FROM shop_orders").fetchall())


def test_daily_engagement(spark, sf01, odd, lake):
    for tables in (sf01, odd):
        assert_same(engagement.engagement_by_day(spark, tables, f"{lake}-{len(tables)}"), duck(tables),
                    engagement.ENGAGEMENT_BY_DAY_SQL)


def test_refreshing_days_replaces_only_those(spark, sf001, odd, lake):
    before = normalise(engagement.engagement_by_day(spark, sf001, lake).collect())
    # The other tables stand for the same shop after its past has changed.
    day = spark.read.parquet(f"{odd}/shop_orders.parquet").agg(F.to_date(F.max("orderDate"))).first()[0]
    days = [day, None, datetime.date(1999, 1, 1)]
    after = normalise(engagement.refresh_daily_engagement(spark, odd, days, lake).collect())
    changed = normalise(duck(odd).sql(engagement.ENGAGEMENT_BY_DAY_SQL).fetchall())
    chosen = {str(day), None}
    is_chosen = lambda row: (row[1] if row[1] is None else str(row[1])[:10]) in chosen
    assert [r for r in after if is_chosen(r)] == [r for r in changed if is_chosen(r)] != []
    assert [r for r in after if not is_chosen(r)] == [r for r in before if not is_chosen(r)]


def test_openings_on_the_stream(spark, sf01, lake):
    for _ in range(2):
        assert_same(clickstream.first_event_after_gap_stream(spark, sf01, lake), duck(sf01),
                    clickstream_sql.FIRST_EVENT_AFTER_GAP_SQL)


def test_missing_documents_fail_the_load(spark, tmp_path):
    (tmp_path / "users.json").write_text('{"id": 1, "name": "made up", "jobs": []}\n')
    with pytest.raises(AnalysisException):
        medallion.load_documents(spark, str(tmp_path / "users.json"), str(tmp_path / "none.json"),
                                 str(tmp_path / "none"), str(tmp_path / "lake"))
