import datetime

import pytest
from pyspark.sql import functions as F

from shoplake.operators import clickstream as cs
from shoplake.plans import clickstream as job
from shoplake.plans import clickstream_sql as sql
from shoplake.sources import topics
from tests.conftest import assert_same, check_columns, duck

PV_COLUMNS = ("ts timestamp, user_id bigint, http_method string, uri string, client_ip string, "
              "user_agent string, latency double, partition int, event_offset bigint")


@pytest.fixture(scope="module")
def shared_lake(tmp_path_factory):
    return str(tmp_path_factory.mktemp("clicklake"))


def test_parse_pageviews(spark, sf01, shared_lake):
    df = job.parse_pageviews(spark, sf01, shared_lake)
    check_columns(df, PV_COLUMNS)
    assert_same(df, duck(sf01), sql.PARSE_PAGEVIEWS_SQL)
    bad = job.quarantine(spark, sf01, "pageviews", shared_lake)
    raw = spark.read.parquet(f"{sf01}/pageview_events.parquet").select("partition", "offset").distinct().count()
    assert df.count() + bad.count() == raw
    # A second run over the same input adds nothing.
    assert job.parse_pageviews(spark, sf01, shared_lake).count() == df.count()


def test_parse_stars(spark, sf01, shared_lake):
    df = job.parse_stars(spark, sf01, shared_lake)
    check_columns(df, "ts timestamp, user_id bigint, stars int, partition int, event_offset bigint")
    assert_same(df, duck(sf01), sql.PARSE_STARS_SQL)


def test_parse_odd(spark, odd, tmp_path):
    df = job.parse_pageviews(spark, odd, str(tmp_path))
    assert_same(df, duck(odd), sql.PARSE_PAGEVIEWS_SQL)


def test_alerts(spark, sf01, shared_lake):
    assert_same(job.high_latency_alerts(spark, sf01, shared_lake), duck(sf01), sql.HIGH_LATENCY_ALERTS_SQL)
    assert_same(job.severe_latency_alerts(spark, sf01, shared_lake), duck(sf01), sql.SEVERE_LATENCY_ALERTS_SQL)


def test_enriched_alerts(spark, sf01, shared_lake):
    assert_same(job.enriched_latency_alerts(spark, sf01, shared_lake), duck(sf01), sql.ENRICHED_LATENCY_ALERTS_SQL)


def test_vip_pageviews(spark, sf01, shared_lake):
    assert_same(job.vip_pageviews(spark, sf01, shared_lake), duck(sf01), sql.VIP_PAGEVIEWS_SQL)
    assert_same(job.vip_pageviews_compat(spark, sf01), duck(sf01), sql.VIP_PAGEVIEWS_COMPAT_SQL)


def test_correlation(spark, sf01, shared_lake):
    assert_same(job.pageview_star_correlation(spark, sf01, shared_lake), duck(sf01),
                sql.PAGEVIEW_STAR_CORRELATION_SQL)
    assert_same(job.pageview_star_correlation_boundary(spark, sf01, shared_lake), duck(sf01),
                sql.PAGEVIEW_STAR_CORRELATION_BOUNDARY_SQL)


def test_windows(spark, sf01, shared_lake):
    assert_same(job.method_counts(spark, sf01, shared_lake), duck(sf01), sql.METHOD_COUNTS_SQL)
    assert_same(job.first_event_per_hour(spark, sf01, shared_lake), duck(sf01), sql.FIRST_EVENT_PER_HOUR_SQL)


def test_gap_and_adjustment(spark, sf01):
    assert_same(job.first_event_after_gap(spark, sf01), duck(sf01), sql.FIRST_EVENT_AFTER_GAP_SQL)
    assert_same(job.adjust_event_time(spark, sf01), duck(sf01), sql.ADJUST_EVENT_TIME_SQL)
    assert_same(job.method_counts_adjusted(spark, sf01), duck(sf01), sql.METHOD_COUNTS_ADJUSTED_SQL)


def test_stars_with_users(spark, sf01, shared_lake):
    assert_same(job.stars_with_users(spark, sf01, shared_lake), duck(sf01), sql.STARS_WITH_USERS_SQL)


def test_archives(spark, sf01, shared_lake):
    pv = job.raw_pageviews_archive(spark, sf01, shared_lake)
    assert pv.count() == duck(sf01).sql(sql.RAW_PAGEVIEWS_ARCHIVE_COUNT_SQL).fetchall()[0][0]
    assert pv.where("year != date_format(EventEnqueuedUtcTime, 'yyyy') OR "
                    "day != date_format(EventEnqueuedUtcTime, 'dd')").count() == 0
    raw = job.archive_raw_events(spark, sf01, shared_lake)
    expect = spark.read.parquet(f"{sf01}/pageview_events.parquet").select("partition", "offset").distinct().count() \
        + spark.read.parquet(f"{sf01}/star_events.parquet").select("partition", "offset").distinct().count()
    assert raw.count() == expect
    assert job.archive_raw_events(spark, sf01, shared_lake).count() == expect


def _ts(s):
    return datetime.datetime.fromisoformat(s)


def test_correlation_edges(spark):
    pv = spark.createDataFrame([(_ts("2024-03-01 10:00:30"), 1, "GET", "/", "", "ua", 1.0, 0, 1)],
                               PV_COLUMNS.replace(" timestamp", " timestamp"))
    offsets = [-60, -59, -30, 0, 900, 929, 930, 959, 960]
    base = _ts("2024-03-01 10:00:30")
    stars = spark.createDataFrame(
        [(base + datetime.timedelta(seconds=s), 1, 5, 0, i) for i, s in enumerate(offsets)],
        "ts timestamp, user_id bigint, stars int, partition int, event_offset bigint")

    def kept(mode):
        return sorted(offsets[r.star_offset] for r in cs.correlate(pv, stars, 15, mode).collect())
    assert kept("elapsed") == [-59, -30, 0, 900, 929, 930, 959]
    assert kept("boundary") == [-30, 0, 900, 929]
    assert kept("exact") == [0, 900]


def test_window_edge_and_gap(spark):
    rows = [(_ts("2024-03-01 10:05:00"), 1, "GET", "/a", "", "ua", 1.0, 0, 1)]
    pv = spark.createDataFrame(rows, PV_COLUMNS)
    end = cs.method_counts(pv).collect()[0].WindowEnd
    assert end == _ts("2024-03-01 10:05:00")
    assert cs.method_counts(pv, closed="left").collect()[0].WindowEnd == _ts("2024-03-01 10:10:00")
    times = ["2024-03-01 10:10:00", "2024-03-01 10:59:00", "2024-03-01 11:01:00",
             "2024-03-02 00:30:00", "2024-03-01 23:50:00", "2024-03-02 02:00:00.000001", "2024-03-02 01:00:00"]
    pv = spark.createDataFrame([(_ts(t), 1, "GET", t, "", "ua", 1.0, 0, i) for i, t in enumerate(times)], PV_COLUMNS)
    firsts = sorted(r.uri for r in cs.first_event_after_gap(pv).collect())
    assert firsts == ["2024-03-01 10:10:00", "2024-03-01 23:50:00", "2024-03-02 02:00:00.000001"]
    hourly = sorted(r.uri for r in cs.first_event_per_hour(pv).collect())
    assert "2024-03-01 11:01:00" in hourly and "2024-03-01 10:59:00" not in hourly


def test_adjustment_example(spark):
    recs = spark.createDataFrame(
        [(0, 0, _ts("2024-03-01 10:02:00")), (0, 1, _ts("2024-03-01 10:00:00")),
         (0, 2, _ts("2024-03-01 10:03:00")), (1, 0, _ts("2024-03-01 09:00:00"))],
        "partition int, event_offset bigint, ts timestamp")
    got = {(r.partition, r.event_offset): r.adjusted_ts for r in cs.adjust_event_time(recs, 50, chunk_offsets=2).collect()}
    assert got[(0, 1)] == _ts("2024-03-01 10:01:10")
    assert got[(0, 0)] == _ts("2024-03-01 10:02:00")
    assert got[(0, 2)] == _ts("2024-03-01 10:03:00")
    assert got[(1, 0)] == _ts("2024-03-01 09:00:00")


def test_correlation_plan_splits_users_by_bucket(spark, sf01):
    from shoplake.plans import inputs
    pairs = cs.correlate(inputs.pageviews(spark, sf01), inputs.stars(spark, sf01))
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_payload_is_checked_and_parsed_in_one_pass(spark):
    # Payloads made up for this test, most of them broken on purpose.
    good = b'{"user_id": 5, "uri": "/a"}'
    values = [good, good + b" ", b'{"user_id": "5", "uri": "/a"}', good + b" x", good + good, good + b"," + good, good[:-1],
              b"[" + good + b"]", b"", b"5", b"null", b"{}", b'{"user_id": 5, "uri": "\xff"}', None]
    records = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset INT, value BINARY")
    parsed = topics.parsed_once(records, ["user_id", "uri"])
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1 and "lengthOfJsonArray" not in plan
    assert {r.offset: (r.user_id, r.uri) for r in parsed.where("valid").select("offset", "j.*").collect()} == {
        0: ("5", "/a"), 1: ("5", "/a"), 2: ("5", "/a")}


def test_quarantine_and_exact(spark, sf01, shared_lake):
    assert_same(job.pageview_quarantine(spark, sf01, shared_lake), duck(sf01), sql.PAGEVIEW_QUARANTINE_SQL)
    assert_same(job.pageview_star_correlation_exact(spark, sf01), duck(sf01), sql.PAGEVIEW_STAR_CORRELATION_EXACT_SQL)


def test_gap_of_any_length_matches_a_plain_scan(spark, sf01):
    from shoplake.plans import inputs
    pv = inputs.pageviews(spark, sf01)
    views = sorted((r.user_id, r.ts, r.partition, r.event_offset) for r in pv.collect())
    for minutes in (7, 60, 1500):
        gap = datetime.timedelta(minutes=minutes)
        want = [v for before, v in zip([None] + views, views)
                if before is None or before[0] != v[0] or v[1] - before[1] > gap]
        got = cs.first_event_after_gap(pv, minutes).select("user_id", "ts", "partition", "event_offset")
        assert sorted(tuple(r) for r in got.collect()) == want


def test_busy_users_are_reduced_before_any_sort(spark, sf01):
    """The window only sees one row per user and stretch, made by an aggregate below it."""
    plan = job.first_event_after_gap(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Window") < plan.index("Aggregate")


def test_sessions_match_sql(spark, sf01, odd):
    for tables in (sf01, odd):
        assert_same(job.user_sessions(spark, tables), duck(tables), sql.USER_SESSIONS_SQL)


def test_latency_percentiles_stay_within_their_rank_error(spark, sf01):
    import math
    from shoplake.plans import inputs
    groups = {}
    for r in inputs.pageviews(spark, sf01).where("latency is not null").collect():
        end = math.ceil(r.ts.timestamp() / 300) * 300
        groups.setdefault((end, r.http_method), []).append(r.latency)
    rows = job.method_latency_percentiles(spark, sf01).collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = sorted(groups[r.WindowEnd.timestamp(), r.http_method])
        n = len(values)
        assert r.measured == n and r.p50 <= r.p95 <= r.p99
        for q, p in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            e = max(1, n / 100)
            low, high = (min(max(k, 1), n) for k in (math.floor(q * n - e), math.ceil(q * n + e)))
            assert values[low - 1] <= p <= values[high - 1]


def test_rescued_fields_match_a_plain_json_parse(spark, sf01):
    import json
    got = {(r.partition, r.event_offset): r.rescued for r in job.rescue_pageview_fields(spark, sf01).collect()}
    parsed = set(got)
    declared = {"user_id", "http_method", "uri", "client_ip", "user_agent", "latency"}
    raw = spark.read.parquet(f"{sf01}/pageview_events.parquet").select("partition", "offset", "value").collect()
    with_new = 0
    for r in raw:
        key = (r.partition, r.offset)
        if key not in parsed:
            continue
        doc = json.loads(bytes(r.value).decode("utf-8"))
        extra = {k: (v if isinstance(v, str) else json.dumps(v)) for k, v in doc.items() if k not in declared}
        assert (got[key] or {}) == extra, key
        with_new += bool(extra)
    assert with_new > 0


@pytest.fixture(scope="module")
def many_days(spark, tmp_path_factory):
    """Made-up views of 20 days, in no order of time, each with a copy."""
    value = F.format_string('{"user_id": "%d", "http_method": "GET", "uri": "%s"}', "id", F.concat(
        *(F.sha2(F.concat("id", F.lit(f"/{i}")), 512) for i in range(4))))
    rows = spark.range(0, 16000, 1, 4).select(
        F.lit(None).cast("binary").alias("key"), value.cast("binary").alias("value"), F.lit("pageviews").alias("topic"),
        F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.timestamp_seconds(1_704_067_200 + F.col("id") * 7919 % 20 * 86400).alias("timestamp"), F.lit(0).alias("timestampType"))
    folder = tmp_path_factory.mktemp("days")
    rows.union(rows).write.parquet(f"{folder}/pageview_events.parquet")
    return str(folder)


def test_a_day_is_written_by_few_tasks(spark, many_days, lake):
    for path in (job.run_parse_pageviews(spark, many_days, lake), job.run_raw_pageviews_archive(spark, many_days, lake)):
        stored = spark.read.parquet(path)
        assert stored.count() == 16000
        assert len(stored.inputFiles()) < 40
