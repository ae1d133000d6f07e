import datetime

from pyspark.sql import functions as F

from shoplake import schemas
from shoplake.operators import clickstream as cs
from shoplake.plans import clickstream
from shoplake.sources import topics
from shoplake.streaming import runner
from shoplake.streaming.event_time import adjust_batches, read_adjusted
from tests.conftest import normalise


def test_stream_adjustment_equals_batch(spark, sf01, tmp_path):
    records = clickstream.distinct_raw_records(spark, sf01).select(
        "partition", F.col("offset").alias("event_offset"), F.col("timestamp").alias("ts"))
    batch = cs.adjust_event_time(records, 50)
    # Land the records as three files by offset range, consumed one per micro-batch,
    # so the running maximum has to cross batch boundaries through the state.
    landing = str(tmp_path / "landing")
    bounds = records.agg(F.percentile_approx("event_offset", [1 / 3, 2 / 3])).collect()[0][0]
    cuts = [None, *bounds, None]
    for i in range(3):
        part = records
        if cuts[i] is not None:
            part = part.where(F.col("event_offset") > cuts[i])
        if cuts[i + 1] is not None:
            part = part.where(F.col("event_offset") <= cuts[i + 1])
        part.coalesce(1).write.parquet(f"{landing}/f{i}")
    stream = (spark.readStream.schema(records.schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", True).parquet(landing))
    out = str(tmp_path / "out")
    batches, write = [], adjust_batches(out, 50)

    def write_twice(rows, batch_id):
        # The second write stands for a replay after a stop.
        batches.append(batch_id)
        write(rows, batch_id)
        write(rows, batch_id)

    runner.drain(stream, None, str(tmp_path / "ckpt"), foreach_batch=write_twice)
    assert batches == [0, 1, 2]
    got = normalise([tuple(r) for r in read_adjusted(spark, out).collect()])
    want = normalise([tuple(r) for r in batch.select("partition", "event_offset", "ts", "adjusted_ts").collect()])
    assert len(got) == len(want) and got == want


def test_schema_evolution_modes(spark):
    # Made-up payloads for the test: the second and third carry a new field.
    rows = [('{"user_id": 1, "uri": "/a"}',), ('{"user_id": 2, "uri": "/b", "referrer": "x"}',),
            ('{"user_id": 3, "referrer": {"k": 1}}',), ('{"user_id": 4',)]
    raw = spark.createDataFrame(rows, "value string").withColumn("value", F.col("value").cast("binary")) \
        .withColumn("offset", F.monotonically_increasing_id())
    declared = ["user_id", "uri"]
    added, _ = topics.evolve_schema(raw, declared, "add")
    assert added.columns == ["offset", "user_id", "uri", "referrer"]
    assert sorted((r.user_id, r.referrer) for r in added.collect()) == \
        [("1", None), ("2", "x"), ("3", '{"k":1}')]
    rescued, _ = topics.evolve_schema(raw, declared, "rescue")
    assert sorted((r.user_id, r.rescued and r.rescued.get("referrer")) for r in rescued.collect()) == \
        [("1", None), ("2", "x"), ("3", '{"k":1}')]
    kept, rejected = topics.evolve_schema(raw, declared, "reject")
    assert [r.user_id for r in kept.collect()] == ["1"] and rejected.count() == 2
    ignored, _ = topics.evolve_schema(raw, declared, "ignore")
    assert ignored.columns == ["offset", "user_id", "uri"] and ignored.count() == 3


def test_parse_resumes_after_a_stop_without_loss_or_duplicates(spark, sf01, tmp_path):
    from shoplake.plans import inputs
    import time
    raw = spark.read.parquet(f"{sf01}/pageview_events.parquet")
    landing = tmp_path / "landing"
    # Three landed files in arrival (time) order; each also re-lands a few
    # records of the previous file, as a repeated landing would.
    cuts = raw.agg(F.percentile_approx(F.unix_micros("timestamp"), [1 / 3, 2 / 3])).collect()[0][0]
    bounds = [None, *cuts, None]
    us = F.unix_micros("timestamp")
    for i in range(3):
        part = raw
        if bounds[i] is not None:
            part = part.where(us > bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(us <= bounds[i + 1])
        if i > 0:
            previous = raw.where(us <= bounds[i]) if bounds[i - 1] is None else \
                raw.where((us > bounds[i - 1]) & (us <= bounds[i]))
            part = part.unionByName(previous.where(F.col("offset") % 50 == 0))
        part.coalesce(1).write.parquet(str(landing / f"f{i}"))

    def stream():
        return (spark.readStream.schema(schemas.ENVELOPE).option("maxFilesPerTrigger", 1)
                .option("recursiveFileLookup", True).parquet(str(landing)))
    lake = str(tmp_path / "lake")
    df, path, ckpt, options = clickstream.parse_spec(spark, sf01, lake, "pageviews", stream())
    first = runner.start(df, path, ckpt, trigger="1 second", **options)
    deadline = time.time() + 60
    while time.time() < deadline and not (first.lastProgress and first.lastProgress.get("numInputRows")):
        time.sleep(0.5)
    first.stop()
    silver = clickstream.parsed_path(lake, "pageviews")
    partial = runner.read_folder(spark, silver, schemas.PARSED_PAGEVIEWS).count()
    clickstream.run_parse_pageviews(spark, sf01, lake, stream())
    got = normalise([tuple(r) for r in runner.read_folder(spark, silver, schemas.PARSED_PAGEVIEWS).collect()])
    want = normalise([tuple(r) for r in inputs.pageviews(spark, sf01).select(schemas.PARSED_PAGEVIEWS.names).collect()])
    assert partial <= len(want)
    assert got == want


def test_records_of_a_lagging_partition_are_kept(spark, tmp_path):
    """Made-up pageviews: a second landing is two months behind the first, with five broken payloads."""
    tables, lake = tmp_path / "tables", str(tmp_path / "lake")

    def land(name, partition, month, payloads):
        rows = [(None, bytearray(p), "pageviews", partition, i, datetime.datetime(2024, month, 5, 12, 0, i), 0)
                for i, p in enumerate(payloads)]
        spark.createDataFrame(rows, schemas.ENVELOPE).coalesce(1).write.parquet(str(tables / "pageview_events" / name))

    good = [b'{"user_id": %d, "http_method": "GET", "latency": 3000}' % i for i in range(10)]
    broken = [b'{"user_id": 1, "uri": "\xff"}', b"{'user_id': 1}", b'{"user_id": 1, "latency": NaN}',
              b'{"user_id": 1} x', b'{"user_id": 1}{"user_id": 2}']

    def source():
        return spark.readStream.schema(schemas.ENVELOPE).option("recursiveFileLookup", True).parquet(
            str(tables / "pageview_events"))

    for name, partition, month, payloads, views, bad in (("a", 0, 3, good, 10, 0), ("b", 1, 1, good + broken, 20, 5)):
        land(name, partition, month, payloads)
        silver = clickstream.run_parse_pageviews(spark, str(tables), lake, source())
        assert spark.read.parquet(silver).count() == views
        assert clickstream.quarantine(spark, str(tables), lake_dir=lake).count() == bad


def test_records_of_two_years_ago_count_in_every_output(spark, tmp_path):
    """Made-up views and stars: the second landing is two years behind the first and re-lands one of its records."""
    lake = str(tmp_path / "lake")

    def land(name, topic, rows):
        records = [(None, bytearray(body), topic, 0, offset, when, 0) for offset, when, body in rows]
        spark.createDataFrame(records, schemas.ENVELOPE).coalesce(1).write.parquet(str(tmp_path / topic / name))

    def view(offset, when, latency=3000):
        return offset, when, b'{"user_id": 1, "http_method": "GET", "uri": "/a", "latency": %d}' % latency

    def star(offset, when):
        return offset, when, b'{"user_id": 1, "stars": 4}'

    def source(topic):
        return spark.readStream.schema(schemas.ENVELOPE).option("recursiveFileLookup", True).parquet(str(tmp_path / topic))

    def landed(topic):
        return topics.valid_records(spark.read.schema(schemas.ENVELOPE).option("recursiveFileLookup", True).parquet(
            str(tmp_path / topic)), topic)

    def rows(df, columns=None):
        return normalise([tuple(r) for r in df.select(*(columns or df.columns)).collect()])

    def outputs():
        pv, st = clickstream.run_parse_topics(spark, "", lake, source("pageviews"), source("stars"))
        alerts = clickstream.run_alerts(spark, "", lake, 2000, "alerts", "parquet", False, pv)
        pairs = clickstream.run_correlation(spark, "", lake, "elapsed", pv, st)
        archive = clickstream.run_raw_pageviews_archive(spark, "", lake, source("pageviews"))
        return {
            "views": runner.read_folder(spark, pv, schemas.PARSED_PAGEVIEWS),
            "alerts": spark.read.schema(schemas.PARSED_PAGEVIEWS).parquet(alerts),
            "pairs": spark.read.schema(clickstream.CORRELATION_SCHEMA).parquet(pairs),
            "counts": clickstream.read_method_counts(spark, clickstream.run_method_counts(spark, "", lake, pv)),
            "first": clickstream.read_first_events(spark, clickstream.run_first_event_per_hour(spark, "", lake, pv)),
            "archive": spark.read.parquet(archive)}

    late, now = datetime.datetime(2022, 3, 5, 12, 0), datetime.datetime(2024, 3, 5, 12, 0)
    minute = datetime.timedelta(minutes=1)
    land("a", "pageviews", [view(1, now), view(2, now + minute), view(3, now + 2 * minute, 5)])
    land("a", "stars", [star(1, now + 3 * minute)])
    assert outputs()["pairs"].count() == 3
    land("b", "pageviews", [view(4, late), view(5, now - minute), view(2, now + minute)])
    land("b", "stars", [star(2, late + minute), star(3, now + 4 * minute)])
    for _ in range(2):  # the second run has no new input
        found, views, stars = outputs(), landed("pageviews"), landed("stars")
        assert found["views"].count() == found["archive"].count() == 5
        assert rows(found["views"]) == rows(views, schemas.PARSED_PAGEVIEWS.names)
        assert rows(found["alerts"]) == rows(cs.high_latency(views), schemas.PARSED_PAGEVIEWS.names)
        pairs = cs.correlate(views, stars)
        assert rows(found["pairs"], pairs.columns) == rows(pairs) and pairs.count() == 9
        assert rows(found["counts"]) == rows(cs.method_counts(views))
        assert rows(found["first"]) == rows(cs.first_event_per_hour(views).drop("partition", "event_offset"))
