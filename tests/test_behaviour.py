"""What visitors do, compared with reference SQL and with plain scans of small made-up rows."""

import datetime
import random

import pytest

from shoplake.operators import timelines
from shoplake.plans import behaviour, inputs
from tests.conftest import assert_same, duck

START = datetime.datetime(2024, 3, 1)


@pytest.mark.parametrize("name", ["last_view_before_order", "concurrent_visits"])
def test_batch_reports_match_sql(spark, sf01, odd, name):
    for tables in (sf01, odd):
        assert_same(getattr(behaviour, name)(spark, tables), duck(tables), getattr(behaviour, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", ["slow_client_alerts", "purchase_funnel"])
def test_stream_reports_match_sql(spark, sf01, lake, name):
    for _ in range(2):
        assert_same(getattr(behaviour, name)(spark, sf01, lake), duck(sf01), getattr(behaviour, f"{name.upper()}_SQL"))


def moments(pick, n, minutes):
    return [START + datetime.timedelta(seconds=30 * pick.randrange(2 * minutes)) for _ in range(n)]


def test_last_event_before_a_fact(spark):
    """Made-up events: many ties, gaps of days and facts without key or time."""
    pick = random.Random(1)
    events = [(pick.randrange(3), at, i % 2, i) for i, at in enumerate(moments(pick, 60, 5000))]
    facts = [(pick.choice([0, 1, 2, 7, None]), at, i) for i, at in enumerate(moments(pick, 80, 6000))]
    facts += [(user, at, 90 + i) for i, (user, at, *_) in enumerate(events[:10])] + [(1, None, 100), facts[0]]
    found = timelines.last_before(
        spark.createDataFrame(facts, "user long, asked timestamp, n int"),
        spark.createDataFrame(events, "user long, seen timestamp, part int, place int"),
        "user", "asked", "seen", ["part", "place"], ["seen", "place"]).collect()
    want = []
    for user, asked, n in facts:
        before = [(seen, part, place) for u, seen, part, place in events if u == user and asked and seen <= asked]
        last = max(before, default=(None, None, None))
        want.append((user, asked, n, last[0], last[2]))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))


def test_third_event_within_ten_minutes(spark):
    pick = random.Random(2)
    events = [(pick.randrange(2), at, i) for i, at in enumerate(moments(pick, 200, 600))]
    found = timelines.repeated_within(spark.createDataFrame(events, "user long, ts timestamp, n int"), "user", 10, 3, ["n"])
    want = []
    for user, ts, n in events:
        near = [t for u, t, m in events if u == user and ts - datetime.timedelta(minutes=10) <= t and (t, m) <= (ts, n)]
        if len(near) >= 3:
            want.append((user, ts, n, len(near), min(near)))
    assert sorted(tuple(r) for r in found.collect()) == sorted(want) and want


def test_open_intervals_per_hour(spark):
    """Made-up intervals of no length up to a day, many of them touching."""
    pick = random.Random(3)
    spans = [(at, at + datetime.timedelta(seconds=30 * pick.choice([0, 1, 2, 50, 120, 2880]))) for at in moments(pick, 150, 4000)]
    spans += [(START + datetime.timedelta(hours=90), START + datetime.timedelta(hours=91))] * 2
    found = timelines.open_at_once(spark.createDataFrame(spans, "a timestamp, b timestamp"), "a", "b").collect()
    want, hour = [], START
    while hour <= max(b for _, b in spans):
        end = hour + datetime.timedelta(hours=1)
        inside = [(a, b) for a, b in spans if a < end and b >= hour]
        counts = {at: sum(a <= at <= b for a, b in inside) for at in {max(a, hour) for a, _ in inside}}
        if inside:
            peak = max(counts.values())
            want.append((hour, len(inside), peak, min(at for at, n in counts.items() if n == peak)))
        hour = end
    assert sorted(tuple(r) for r in found) == want


def test_visitors_of_any_range_from_the_stored_summaries(spark, sf01, lake):
    views = {(r.ts.date(), r.user_id) for r in inputs.pageviews(spark, sf01, "user_id").collect()}
    days = {day for day, _ in views}

    def close(found, first, last):
        exact = len({user for day, user in views if first <= day <= last})
        return abs(found - exact) <= max(2, 0.03 * exact)

    rows = behaviour.visitors_of_any_period(spark, sf01, lake).collect()
    assert {r.day for r in rows} == days
    for row in rows:
        for n, found in ((1, row.users_1d), (7, row.users_7d), (30, row.users_30d)):
            assert close(found, row.day - datetime.timedelta(days=n - 1), row.day)
    table = behaviour.summarise_visitors(spark, sf01, lake)
    first, last = sorted(days)[2], sorted(days)[12]
    assert close(behaviour.visitors_between(spark, table, first, last), first, last)
    assert behaviour.visitors_between(spark, table, datetime.date(1999, 1, 1), datetime.date(1999, 1, 2)) == 0
