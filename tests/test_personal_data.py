"""History of e-mail addresses and erasure of users."""

import datetime
import json
import random

from shoplake.plans import personal_data
from shoplake.sinks import read_lake_table
from shoplake.sources.tables import read_table
from tests.conftest import assert_same, duck, normalise


def test_email_history_matches_sql(spark, sf01, odd, tmp_path):
    for tables in (sf01, odd):
        for _ in range(2):
            assert_same(personal_data.user_email_history(spark, tables, str(tmp_path / tables[-3:])), duck(tables),
                        personal_data.USER_EMAIL_HISTORY_SQL)


def test_statements_may_come_in_any_order(spark, tmp_path):
    pick, day = random.Random(5), datetime.datetime(2024, 1, 1)
    rows = [(pick.randrange(4), pick.choice(["a@x", "A@x", "b@x ", None]), day + datetime.timedelta(days=pick.randrange(9)))
            for _ in range(50)]
    schema = "user_id long, email string, updated timestamp"
    whole = personal_data.extend_email_history(spark.createDataFrame(rows, schema), str(tmp_path / "whole")).collect()
    pick.shuffle(rows)
    for part in (rows[:20], rows[20:40], rows[30:]):
        found = personal_data.extend_email_history(spark.createDataFrame(part, schema), str(tmp_path / "parts")).collect()
    assert normalise(found) == normalise(whole)


def test_erased_users_leave_every_table(spark, sf01, lake):
    found = {r.table_name: r for r in personal_data.erase_users(spark, sf01, lake).collect()}
    ids = {r.id for r in read_table(spark, sf01, "shop_users").collect() if r.id % 21 == 0}
    orders = {r.orderId for r in read_table(spark, sf01, "shop_orders").collect() if r.userId in ids}

    def payload_user(value):
        try:
            return int(json.loads(value)["user_id"])
        except (ValueError, TypeError, KeyError):
            return None

    gone = {"shop_users": lambda r: r.id in ids, "vip_users": lambda r: r.id in ids,
            "shop_orders": lambda r: r.userId in ids, "order_items": lambda r: r.orderId in orders,
            "user_emails": lambda r: r.user_id in ids, "email_updates": lambda r: r.user_id in ids,
            "pageview_events": lambda r: payload_user(r.value) in ids, "star_events": lambda r: payload_user(r.value) in ids,
            "shop_events": lambda r: payload_user(r.value) in ids or (r.key or "").isdigit() and int(r.key) in ids}
    assert set(found) == set(gone)
    for name, is_gone in gone.items():
        rows = read_table(spark, sf01, name).collect()
        left = [r for r in rows if not is_gone(r)]
        assert (found[name].rows_before, found[name].rows_erased) == (len(rows), len(rows) - len(left)), name
        stored = read_lake_table(spark, f"{lake}/without_erased_users/{name}")
        assert sorted(map(str, stored.collect())) == sorted(map(str, left))
    assert all(r.rows_erased == 0 for r in personal_data.erase_users(spark, sf01, lake).collect())
