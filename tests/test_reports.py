"""Shop reports compared with their reference SQL, and cleaned values case by case."""

from shoplake import schemas
from shoplake.plans import reports
from tests.conftest import assert_same, duck


def test_reports_match_sql(spark, sf01, odd):
    for tables in (sf01, odd):
        con = duck(tables)
        assert_same(reports.product_item_counts(spark, tables), con, reports.PRODUCT_ITEM_COUNTS_SQL)
        assert_same(reports.buyer_retention(spark, tables), con, reports.BUYER_RETENTION_SQL)
        assert_same(reports.products_bought_together(spark, tables), con, reports.PRODUCTS_BOUGHT_TOGETHER_SQL)
        assert_same(reports.dangling_references(spark, tables), con, reports.DANGLING_REFERENCES_SQL)


def test_order_profile_fills_only_missing_values(spark, sf01):
    rows = reports.impute_order_profile(spark, sf01).toPandas().set_index("order_id")
    con = duck(sf01)
    known = dict(con.sql("SELECT orderId, orderValue FROM shop_orders WHERE orderValue IS NOT NULL").fetchall())
    assert len(rows) == con.sql("SELECT count(*) FROM shop_orders").fetchall()[0][0]
    filled = rows[rows.order_value_was_missing == 1].order_value.unique()
    assert len(filled) == 1 and abs(sum(v <= filled[0] for v in known.values()) / len(known) - 0.5) < 0.01
    assert all(rows.order_value[i] == v for i, v in known.items())
    assert not rows.isna().any().any() and (rows.city[rows.city_was_missing == 1] == "unknown").all()


def test_user_directory(spark, tmp_path):
    """Made-up users."""
    base = {f.name: None for f in schemas.USERS.fields}
    users = [base | {"id": 1, "name": " JAN\t novÁK ", "city": "  ", "phone_number": "603 111\n222",
                     "birth_number": "9051011234", "jobs": ["a  b", None, "a b", " "]},
             base | {"id": 2, "phone_number": "+1 2", "birth_number": "505101/123", "jobs": []},
             base | {"id": 3, "phone_number": " ", "birth_number": "neuvedeno"}]
    spark.createDataFrame([tuple(u[f.name] for f in schemas.USERS.fields) for u in users + users[:1]],
                          schemas.USERS).write.parquet(str(tmp_path / "shop_users"))
    rows = {r.id: tuple(r)[1:] for r in reports.clean_user_directory(spark, str(tmp_path)).collect()}
    assert rows == {1: ("Jan Novák", None, None, "+420603111222", "905101/1234", ["a b"]),
                    2: (None, None, None, "+12", "505101/123", []), 3: (None, None, None, None, None, None)}
