import json
import os

from shoplake import schemas, sinks
from shoplake.plans import clickstream, engagement, medallion
from shoplake.sources import files
from tests.conftest import assert_same, duck


def test_incremental_loads(spark, sf01, lake):
    users = medallion.load_users_incremental(spark, sf01, lake)
    con = duck(sf01)
    cols = [f.name for f in schemas.USERS.fields]
    assert_same(users.select(*cols), con, "SELECT * FROM shop_users")
    assert users.where("receipt_time IS NULL OR source_file IS NULL").count() == 0
    again = medallion.load_users_incremental(spark, sf01, lake)
    assert again.count() == users.count()
    assert_same(medallion.load_vip_users_incremental(spark, sf01, lake), con, "SELECT * FROM vip_users")
    assert_same(medallion.load_products_folder(spark, sf01, lake), con, "SELECT * FROM products")
    assert medallion.load_vip_users_incremental(spark, sf01, lake).count() == con.sql(
        "SELECT count(*) FROM vip_users").fetchall()[0][0]


def test_new_files_add_only_their_rows(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    # Made-up product documents for the test.
    docs = [{"id": 1, "name": "a", "description": None, "pages": ["/p/1"]},
            {"id": 2, "name": "b", "description": "x", "pages": []}]
    (landing / "f1.json").write_text("\n".join(json.dumps(d) for d in docs))
    table, ckpt = str(tmp_path / "bronze"), str(tmp_path / "ckpt")
    files.load_incremental(spark, str(landing), "json", schemas.PRODUCTS, table, ckpt)
    files.load_incremental(spark, str(landing), "json", schemas.PRODUCTS, table, ckpt)
    assert spark.read.parquet(table).count() == 2
    (landing / "f2.json").write_text(json.dumps({"id": 3, "name": "c", "description": None, "pages": None}))
    files.load_incremental(spark, str(landing), "json", schemas.PRODUCTS, table, ckpt)
    assert sorted(r.id for r in spark.read.parquet(table).collect()) == [1, 2, 3]


def test_snapshots_replace(spark, sf01, lake):
    con = duck(sf01)
    assert_same(medallion.snapshot_orders(spark, sf01, lake), con, "SELECT * FROM shop_orders")
    assert_same(medallion.snapshot_orders(spark, sf01, lake), con, "SELECT * FROM shop_orders")
    assert_same(medallion.snapshot_order_items(spark, sf01, lake), con, "SELECT * FROM order_items")


def test_bronze_to_silver(spark, sf001, lake):
    report = {r.entity: r for r in medallion.bronze_to_silver(spark, sf001, lake).collect()}
    assert all(r.status == "succeeded" for r in report.values()), report
    con = duck(sf001)
    for entity, table in (("users", "shop_users"), ("vipusers", "vip_users"), ("products", "products"),
                          ("orders", "shop_orders"), ("items", "order_items")):
        assert report[entity].rows == con.sql(f"SELECT count(*) FROM {table}").fetchall()[0][0]
    assert report["pageviews"].rows == clickstream.raw_pageviews_archive(spark, sf001, lake).count()
    assert report["stars"].rows == clickstream.raw_stars_archive(spark, sf001, lake).count()
    again = {r.entity: r.rows for r in medallion.bronze_to_silver(spark, sf001, lake).collect()}
    assert again == {k: v.rows for k, v in report.items()}


def test_failure_is_isolated(spark, tmp_path, sf001):
    # A tables folder without the products file: that entity fails, others load.
    partial = tmp_path / "tables"
    partial.mkdir()
    for name in os.listdir(sf001):
        if name != "products.parquet":
            os.symlink(os.path.join(sf001, name), partial / name)
    report = {r.entity: r.status for r in medallion.bronze_to_silver(spark, str(partial), str(tmp_path / "lake"))
              .collect()}
    assert report["products"] == "failed"
    assert report["users"] == "succeeded" and report["orders"] == "succeeded"


def test_refresh_and_medallion_equal_engagements(spark, sf01, lake):
    con = duck(sf01)
    assert_same(medallion.refresh_engagements(spark, sf01, lake), con, engagement.USER_ENGAGEMENTS_SQL)
    run = medallion.medallion_run(spark, sf01, lake)
    assert_same(run, con, engagement.USER_ENGAGEMENTS_SQL)
    before = medallion.lake_row_counts(spark, lake)
    assert_same(medallion.medallion_run(spark, sf01, lake), con, engagement.USER_ENGAGEMENTS_SQL)
    assert medallion.lake_row_counts(spark, lake) == before
    assert sinks.table_meta(spark, f"{lake}/gold/engagements")["description"]


def test_clickstream_outputs(spark, sf01, lake):
    report = {r.output: r for r in clickstream.clickstream_outputs(spark, sf01, lake).collect()}
    assert len(report) == 8
    single = {
        "high_latency_alerts": clickstream.high_latency_alerts,
        "method_counts": clickstream.method_counts,
        "first_event_per_hour": clickstream.first_event_per_hour,
        "vip_pageviews": clickstream.vip_pageviews,
        "pageview_star_correlation_boundary": clickstream.pageview_star_correlation_boundary,
        "enriched_latency_alerts": clickstream.enriched_latency_alerts,
        "raw_pageviews_archive": clickstream.raw_pageviews_archive,
        "raw_stars_archive": clickstream.raw_stars_archive,
    }
    for name, fn in single.items():
        assert report[name].rows == fn(spark, sf01, lake + "-single").count(), name
    assert {r.format for r in report.values()} == {"parquet", "json"}
    again = {r.output: r.rows for r in clickstream.clickstream_outputs(spark, sf01, lake).collect()}
    assert again == {k: v.rows for k, v in report.items()}


def test_bronze_to_silver_compat_appends_snapshots(spark, sf001, lake):
    first = {r.entity: r for r in medallion.bronze_to_silver(spark, sf001, lake, compat=True).collect()}
    second = {r.entity: r for r in medallion.bronze_to_silver(spark, sf001, lake, compat=True).collect()}
    assert first["orders"].mode == "append"
    assert second["orders"].rows == 2 * first["orders"].rows
    assert second["items"].rows == 2 * first["items"].rows
    assert second["users"].rows == first["users"].rows


def test_append_by_name(spark, tmp_path):
    table = str(tmp_path / "t")
    sinks.replace_table(spark.createDataFrame([(1, "a")], "k bigint, v string"), table)
    sinks.append_by_name(spark.createDataFrame([("b", 2)], "v string, k int"), table)
    assert sorted(tuple(r) for r in sinks.read_lake_table(spark, table).collect()) == [(1, "a"), (2, "b")]
    try:
        sinks.append_by_name(spark.createDataFrame([(3,)], "k bigint"), table)
        raised = False
    except ValueError:
        raised = True
    assert raised
