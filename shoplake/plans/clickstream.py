"""Clickstream jobs: parsing, archives, alerts, correlations and windowed counts.

Topic jobs read the landed broker records as streams and drain them into
checkpointed sinks under the lake root, then return the rows their output
holds. Re-running a job with no new input adds nothing; a stopped job
resumes from its checkpoint. Downstream jobs stream from the silver parsed
tables, which the parse jobs maintain.

The streams keep no state and drop nothing as late. A micro-batch is compared
with the stored records of the same days, and counts, first views and pairs
are stored per micro-batch and put together when they are read. So lagging
partitions and backfills count like any other record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake import schemas
from shoplake.operators import clickstream as cs
from shoplake.plans import inputs
from shoplake.session import in_utc, lake_root
from shoplake.sinks import make_folder
from shoplake.sources import topics
from shoplake.sources.tables import table_path
from shoplake.streaming import runner

@in_utc
def topic_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The landed records of a topic as a stream."""
    return topics.read_landed_topic(
        spark, runner.stream_source_path(table_path(tables_dir, name, spark), spark), stream=True)


def _root(spark, tables_dir, lake_dir):
    return lake_root(spark, tables_dir, lake_dir)


def _ckpt(root: str, name: str) -> str:
    return f"{root}/_checkpoints/{name}"


def _run(defer, df, path, checkpoint, **options) -> None:
    """Drain a stream now, or add it to ``defer`` to be drained with others."""
    if defer is None:
        runner.drain(df, path, checkpoint, **options)
    else:
        defer.append((df, path, checkpoint, options))


# --- silver parsed topics -------------------------------------------------

SOURCES = {"pageviews": ("pageview_events", schemas.PARSED_PAGEVIEWS), "stars": ("star_events", schemas.PARSED_STARS)}
RECORD_KEYS = ["topic", "partition", "event_offset"]


def parsed_path(root: str, topic: str, valid: bool = True) -> str:
    """Folder of a topic's parsed records, or of those that could not be parsed."""
    return f"{root}/silver/{topic}/valid={str(valid).lower()}"


def parse_spec(spark, tables_dir, root, topic, source=None) -> tuple:
    """One stream that parses each record once and writes good and bad ones in one pass."""
    raw = source if source is not None else topic_stream(spark, tables_dir, SOURCES[topic][0])
    for valid in (True, False):
        make_folder(spark, parsed_path(root, topic, valid))

    def rows_of(batch: DataFrame) -> DataFrame:
        return topics.sorted_records(topics.by_time(batch), topic).withColumn("day", F.to_date("ts"))

    write = runner.add_records(f"{root}/silver/{topic}", rows_of, RECORD_KEYS, ["valid", "day"], F.col("day"))
    return raw, None, _ckpt(root, f"parse_{topic}"), {"foreach_batch": write}


@in_utc
def run_parse_pageviews(spark: SparkSession, tables_dir: str, lake_dir: str | None = None,
                        source: DataFrame | None = None) -> str:
    """Drain the pageview topic into silver parsed pageviews and quarantine."""
    root = _root(spark, tables_dir, lake_dir)
    runner.drain_all([parse_spec(spark, tables_dir, root, "pageviews", source)])
    return parsed_path(root, "pageviews")


@in_utc
def run_parse_stars(spark: SparkSession, tables_dir: str, lake_dir: str | None = None,
                    source: DataFrame | None = None) -> str:
    """Drain the star topic into silver parsed stars and quarantine."""
    root = _root(spark, tables_dir, lake_dir)
    runner.drain_all([parse_spec(spark, tables_dir, root, "stars", source)])
    return parsed_path(root, "stars")


@in_utc
def run_parse_topics(spark: SparkSession, tables_dir: str, lake_dir: str | None = None,
                     pv_source: DataFrame | None = None, st_source: DataFrame | None = None) -> tuple[str, str]:
    """Drain both topics into silver together."""
    root = _root(spark, tables_dir, lake_dir)
    runner.drain_all([parse_spec(spark, tables_dir, root, "pageviews", pv_source),
                      parse_spec(spark, tables_dir, root, "stars", st_source)])
    return parsed_path(root, "pageviews"), parsed_path(root, "stars")


@in_utc
def parse_pageviews(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Parse raw pageview records into the typed silver table, quarantining bad ones."""
    path = run_parse_pageviews(spark, tables_dir, lake_dir)
    return runner.read_folder(spark, path, schemas.PARSED_PAGEVIEWS)


@in_utc
def parse_stars(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Parse raw star records into the typed silver table, quarantining bad ones."""
    path = run_parse_stars(spark, tables_dir, lake_dir)
    return runner.read_folder(spark, path, schemas.PARSED_STARS)


@in_utc
def quarantine(spark: SparkSession, tables_dir: str, topic: str = "pageviews",
               lake_dir: str | None = None) -> DataFrame:
    """Records of a topic that could not be parsed, with their raw value."""
    root = _root(spark, tables_dir, lake_dir)
    return runner.read_folder(spark, parsed_path(root, topic, False), schemas.QUARANTINE)


def _pageview_source(spark, tables_dir, lake_dir, pv_path=None):
    path = pv_path or run_parse_pageviews(spark, tables_dir, lake_dir)
    return runner.read_folder(spark, path, schemas.PARSED_PAGEVIEWS, stream=True)


def _star_source(spark, tables_dir, lake_dir, st_path=None):
    path = st_path or run_parse_stars(spark, tables_dir, lake_dir)
    return runner.read_folder(spark, path, schemas.PARSED_STARS, stream=True)


def _read_dated(spark, path, fmt, schema, columns=None):
    """Read a dated output; ``schema`` is a StructType or a DDL string."""
    if isinstance(schema, str):
        full = schema + ", year STRING, month STRING, day STRING"
        columns = columns or [part.strip().split(" ")[0] for part in schema.split(",")]
    else:
        full = T.StructType(schema.fields + [T.StructField(n, T.StringType()) for n in ("year", "month", "day")])
    return (spark.read.format(fmt).options(**runner.format_options(fmt)).schema(full)
            .load(path).select(*columns))


# --- raw archives ----------------------------------------------------------

DATED = ["year", "month", "day"]


def archive_rows(raw: DataFrame, topic: str) -> DataFrame:
    """Raw records of a topic as the bronze archive keeps them.

    Distinct records whose value is a JSON object; fields typed loosely
    (user_id BIGINT, latency FLOAT, NULL when not castable), with transport
    metadata and zero-padded date folder keys of the enqueue time.
    """
    fields, typed = topics.TOPICS[topic]
    parsed = topics.parsed_once(raw, fields).where(topics.is_json_object(F.col("j")))
    rows = parsed.select("topic", *map(typed, fields), F.col("partition").alias("PartitionId"), "offset",
                         F.col("timestamp").alias("EventEnqueuedUtcTime")).distinct()
    if topic == "pageviews":
        rows = rows.withColumn("latency", F.col("latency").cast("float"))
    return rows.withColumn("EventProcessedUtcTime", F.current_timestamp()).select(
        "*", *runner.dated_columns("EventEnqueuedUtcTime"))


PV_ARCHIVE_COLUMNS = ["user_id", "http_method", "uri", "client_ip", "user_agent", "latency",
                      "EventProcessedUtcTime", "PartitionId", "EventEnqueuedUtcTime",
                      "year", "month", "day"]
STAR_ARCHIVE_COLUMNS = ["user_id", "stars", "EventProcessedUtcTime", "PartitionId",
                        "EventEnqueuedUtcTime", "year", "month", "day"]
PV_ARCHIVE_SCHEMA = ("user_id BIGINT, http_method STRING, uri STRING, client_ip STRING, "
                     "user_agent STRING, latency FLOAT, EventProcessedUtcTime TIMESTAMP, "
                     "PartitionId INT, EventEnqueuedUtcTime TIMESTAMP, year STRING, month STRING, day STRING")
STAR_ARCHIVE_SCHEMA = ("user_id BIGINT, stars INT, EventProcessedUtcTime TIMESTAMP, PartitionId INT, "
                       "EventEnqueuedUtcTime TIMESTAMP, year STRING, month STRING, day STRING")


def folder_date() -> Column:
    """The date of a year, month and day folder."""
    return F.make_date(*(F.col(c).cast("int") for c in DATED))


def _run_archive(spark, tables_dir, lake_dir, topic, source, defer) -> str:
    root = _root(spark, tables_dir, lake_dir)
    raw = source if source is not None else topic_stream(spark, tables_dir, SOURCES[topic][0])
    path = f"{root}/bronze/{topic}"
    write = runner.add_records(path, lambda batch: archive_rows(topics.by_time(batch), topic), ["topic", "PartitionId", "offset"],
                               DATED, folder_date())
    _run(defer, raw, None, _ckpt(root, f"raw_{topic}_archive"), foreach_batch=write)
    return path


def run_raw_pageviews_archive(spark, tables_dir, lake_dir=None, source=None, defer=None) -> str:
    return _run_archive(spark, tables_dir, lake_dir, "pageviews", source, defer)


def run_raw_stars_archive(spark, tables_dir, lake_dir=None, source=None, defer=None) -> str:
    return _run_archive(spark, tables_dir, lake_dir, "stars", source, defer)


@in_utc
def raw_pageviews_archive(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Raw pageviews with transport metadata, Parquet in year/month/day folders."""
    path = run_raw_pageviews_archive(spark, tables_dir, lake_dir)
    return spark.read.schema(PV_ARCHIVE_SCHEMA).parquet(path).select(*PV_ARCHIVE_COLUMNS)


@in_utc
def raw_stars_archive(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Raw star messages with transport metadata, Parquet in year/month/day folders."""
    path = run_raw_stars_archive(spark, tables_dir, lake_dir)
    return spark.read.schema(STAR_ARCHIVE_SCHEMA).parquet(path).select(*STAR_ARCHIVE_COLUMNS)


RAW_ARCHIVE_SCHEMA = ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
                      "timestamp TIMESTAMP, timestampType INT, capture_minute TIMESTAMP")


def run_archive_raw_events(spark, tables_dir, lake_dir=None) -> str:
    """Land both topics once, laid out by topic, partition and capture minute."""
    root = _root(spark, tables_dir, lake_dir)
    path = f"{root}/bronze/raw_events"
    raw = topic_stream(spark, tables_dir, "pageview_events").unionByName(
        topic_stream(spark, tables_dir, "star_events"))
    layout = ["topic", "partition", "capture_minute"]

    def rows_of(batch: DataFrame) -> DataFrame:
        # One task per capture folder, so each micro-batch adds one file per folder.
        return batch.distinct().withColumn("capture_minute", F.date_trunc("minute", "timestamp")).repartition(*layout)

    write = runner.add_records(path, rows_of, ["topic", "partition", "offset"], layout, F.to_date("capture_minute"))
    runner.drain(raw, None, _ckpt(root, "archive_raw_events"), foreach_batch=write)
    return path


@in_utc
def archive_raw_events(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Archive every raw record of both topics unchanged (key, value, transport fields)."""
    path = run_archive_raw_events(spark, tables_dir, lake_dir)
    return (spark.read.schema(RAW_ARCHIVE_SCHEMA).parquet(path)
            .select("key", "value", "topic", "partition", "offset", "timestamp", "capture_minute"))


# --- alerts and lookups ------------------------------------------------------

ALERT_COLUMNS = cs.PV_COLUMNS


def run_alerts(spark, tables_dir, lake_dir, threshold, name, fmt, dated, pv_path=None, defer=None) -> str:
    root = _root(spark, tables_dir, lake_dir)
    alerts = cs.high_latency(_pageview_source(spark, tables_dir, lake_dir, pv_path), threshold)
    path = f"{root}/silver/{name}"
    if dated:
        alerts = alerts.select("*", *runner.dated_columns("ts"))
    _run(defer, alerts, path, _ckpt(root, name), fmt=fmt,
                 partition_by=["year", "month", "day"] if dated else None)
    return path


@in_utc
def high_latency_alerts(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Every pageview slower than 2000 ms, as dated JSON lines."""
    path = run_alerts(spark, tables_dir, lake_dir, 2000, "pageviews_high_latency", "json", True)
    return _read_dated(spark, path, "json", schemas.PARSED_PAGEVIEWS, ALERT_COLUMNS)


@in_utc
def severe_latency_alerts(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Every pageview slower than 4000 ms, as a streaming table."""
    path = run_alerts(spark, tables_dir, lake_dir, 4000, "pageviews_severe_latency", "parquet", False)
    return spark.read.schema(schemas.PARSED_PAGEVIEWS).parquet(path).select(*ALERT_COLUMNS)


ENRICHED_COLUMNS = ["user_id", "http_method", "client_ip", "user_agent", "latency", "ts", "uri",
                    *cs.USER_ATTRIBUTES, "partition", "event_offset"]
ENRICHED_SCHEMA = ("user_id BIGINT, http_method STRING, client_ip STRING, user_agent STRING, "
                   "latency DOUBLE, ts TIMESTAMP, uri STRING, name STRING, city STRING, "
                   "street_address STRING, phone_number STRING, birth_number STRING, user_name STRING, "
                   "administrative_unit STRING, description STRING, partition INT, event_offset BIGINT")


def run_enriched_alerts(spark, tables_dir, lake_dir=None, pv_path=None, users=None, defer=None) -> str:
    root = _root(spark, tables_dir, lake_dir)
    users = users if users is not None else inputs.users(spark, tables_dir)
    out = cs.enriched_alerts(_pageview_source(spark, tables_dir, lake_dir, pv_path), users, 2000)
    path = f"{root}/silver/pageviews_high_latency_enriched"
    _run(defer, out.select("*", *runner.dated_columns("ts")), path,
                 _ckpt(root, "pageviews_high_latency_enriched"), fmt="json",
                 partition_by=["year", "month", "day"])
    return path


@in_utc
def enriched_latency_alerts(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Latency alerts above 2000 ms with the user's attributes; unknown users drop out."""
    path = run_enriched_alerts(spark, tables_dir, lake_dir)
    return _read_dated(spark, path, "json", ENRICHED_SCHEMA, ENRICHED_COLUMNS)


VIP_COLUMNS = ["user_id", "http_method", "client_ip", "user_agent", "latency", "ts", "uri",
               "partition", "event_offset"]
VIP_SCHEMA = ("user_id BIGINT, http_method STRING, client_ip STRING, user_agent STRING, latency DOUBLE, "
              "ts TIMESTAMP, uri STRING, partition INT, event_offset BIGINT")


def run_vip_pageviews(spark, tables_dir, lake_dir=None, pv_path=None, vip=None, defer=None) -> str:
    root = _root(spark, tables_dir, lake_dir)
    vip = vip if vip is not None else inputs.vip(spark, tables_dir)
    out = cs.vip_pageviews(_pageview_source(spark, tables_dir, lake_dir, pv_path), vip)
    path = f"{root}/bronze/vip_only"
    _run(defer, out.select("*", *runner.dated_columns("ts")), path, _ckpt(root, "vip_only"),
                 partition_by=["year", "month", "day"])
    return path


@in_utc
def vip_pageviews(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Pageviews of VIP users, once each, as dated Parquet in bronze."""
    path = run_vip_pageviews(spark, tables_dir, lake_dir)
    return _read_dated(spark, path, "parquet", VIP_SCHEMA, VIP_COLUMNS)


@in_utc
def vip_pageviews_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pageviews repeated once per VIP list row of their user, numbered by copy_no."""
    return cs.vip_pageviews(inputs.pageviews(spark, tables_dir), inputs.vip(spark, tables_dir), compat=True)


STARS_USERS_SCHEMA = ("user_id BIGINT, stars INT, ts TIMESTAMP, ts_epoch BIGINT, name STRING, city STRING, "
                      "administrative_unit STRING, partition INT, event_offset BIGINT")


def stars_enriched(stars: DataFrame, users: DataFrame) -> DataFrame:
    """Valid ratings (1-5) of known users with the user's name, city and region."""
    dim = cs.distinct_user_attributes(users, ["name", "city", "administrative_unit"]) \
        .withColumnRenamed("id", "user_id")
    return (stars.where(F.col("stars").between(1, 5)).join(dim, ["user_id"], "inner")
            .select("user_id", "stars", "ts", F.unix_seconds("ts").alias("ts_epoch"), "name", "city",
                    "administrative_unit", "partition", "event_offset"))


@in_utc
def stars_with_users(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Enrich the star stream with the rating user's details (stream-static join)."""
    root = _root(spark, tables_dir, lake_dir)
    out = stars_enriched(_star_source(spark, tables_dir, lake_dir), inputs.users(spark, tables_dir))
    path = f"{root}/silver/stars_with_users"
    runner.drain(out, path, _ckpt(root, "stars_with_users"))
    return spark.read.schema(STARS_USERS_SCHEMA).parquet(path)


# --- correlation -------------------------------------------------------------

CORRELATION_SCHEMA = ("user_id BIGINT, http_method STRING, uri STRING, client_ip STRING, user_agent STRING, "
                      "latency DOUBLE, stars INT, pv_partition INT, pv_offset BIGINT, "
                      "star_partition INT, star_offset BIGINT")
BOUNDARY_SCHEMA = ("user_id BIGINT, http_method STRING, client_ip STRING, user_agent STRING, latency DOUBLE, "
                   "ts TIMESTAMP, uri STRING, stars INT, pv_partition INT, pv_offset BIGINT, "
                   "star_partition INT, star_offset BIGINT")


PAIR_KEYS = ["pv_partition", "pv_offset", "star_partition", "star_offset"]


def run_correlation(spark, tables_dir, lake_dir=None, mode="elapsed", pv_path=None, st_path=None, defer=None) -> str:
    """Add the pairs of every new view or star with all stored ones near it in time."""
    root = _root(spark, tables_dir, lake_dir)
    if pv_path is None and st_path is None:
        pv_path, st_path = run_parse_topics(spark, tables_dir, lake_dir)
    view_stream = _pageview_source(spark, tables_dir, lake_dir, pv_path).withColumn("topic", F.lit("pageviews"))
    star_stream = _star_source(spark, tables_dir, lake_dir, st_path).withColumn("topic", F.lit("stars"))
    star_key = ["partition", "event_offset"]

    def pairs_of(batch: DataFrame) -> DataFrame:
        views, stars = (batch.where(F.col("topic") == topic).select(SOURCES[topic][1].names) for topic in SOURCES)
        around = batch.agg(F.date_sub(F.to_date(F.min("ts")), 1), F.date_add(F.to_date(F.max("ts")), 1)).first()
        stored_views, stored_stars = (
            runner.read_folder(batch.sparkSession, parsed_path(root, topic), SOURCES[topic][1]).where(
                F.to_date("ts").between(*map(F.lit, around))) for topic in SOURCES)
        # Stars are few: new ones meet all views, and new views meet the other stars. Both are taken from the stored
        # table, whose size Spark knows, so that it can bring them to the views instead of shuffling all views.
        new_stars, older_stars = (
            stored_stars.join(stars.select(*star_key), star_key, how) for how in ("left_semi", "left_anti"))
        pairs = cs.correlate(stored_views, new_stars, 15, mode, with_ts=True).unionByName(
            cs.correlate(views, older_stars, 15, mode, with_ts=True))
        return pairs.select("*", *runner.dated_columns("ts"))

    name = "pageviews_stars_correlation" if mode == "boundary" else "pageview_star_pairs"
    write = runner.add_records(f"{root}/silver/{name}", pairs_of, PAIR_KEYS, DATED, folder_date(), "ts")
    _run(defer, view_stream.unionByName(star_stream, allowMissingColumns=True), None, _ckpt(root, name), foreach_batch=write)
    return f"{root}/silver/{name}"


@in_utc
def pageview_star_correlation(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Each pageview paired with the same user's stars 0-15 whole minutes later."""
    path = run_correlation(spark, tables_dir, lake_dir, "elapsed")
    return _read_dated(spark, path, "parquet", CORRELATION_SCHEMA)


@in_utc
def pageview_star_correlation_boundary(spark: SparkSession, tables_dir: str,
                                       lake_dir: str | None = None) -> DataFrame:
    """Pairs whose minute boundaries crossed number 0-15, with the pageview time."""
    path = run_correlation(spark, tables_dir, lake_dir, "boundary")
    return _read_dated(spark, path, "parquet", BOUNDARY_SCHEMA)


# --- windowed aggregates -----------------------------------------------------

METHOD_COUNT_SCHEMA = "count BIGINT, http_method STRING, WindowEnd TIMESTAMP, year STRING, month STRING, day STRING, batch_id BIGINT"
FIRST_EVENT_SCHEMA = ("user_id BIGINT, hour_start TIMESTAMP, ts TIMESTAMP, client_ip STRING, uri STRING, partition INT, "
                      "event_offset BIGINT, year STRING, month STRING, day STRING, batch_id BIGINT")


def _run_parts(spark, tables_dir, lake_dir, pv_path, defer, name, parts_of, time_col) -> str:
    """Store what ``parts_of`` makes of each micro-batch of pageviews as dated JSON lines."""
    root = _root(spark, tables_dir, lake_dir)
    path = f"{root}/silver/{name}"
    write = runner.upsert_batches(path, "json", DATED)
    _run(defer, _pageview_source(spark, tables_dir, lake_dir, pv_path), None, _ckpt(root, name),
         foreach_batch=lambda batch, number: write(parts_of(batch).select("*", *runner.dated_columns(time_col)), number))
    return path


def run_method_counts(spark, tables_dir, lake_dir=None, pv_path=None, defer=None) -> str:
    return _run_parts(spark, tables_dir, lake_dir, pv_path, defer, "pageviews_by_http_method", cs.method_counts, "WindowEnd")


def read_method_counts(spark: SparkSession, path: str) -> DataFrame:
    """Counts added up over all micro-batches; one that was written twice counts once."""
    parts = runner.read_batches(spark, path, "json", METHOD_COUNT_SCHEMA).select(
        "count", "http_method", "WindowEnd", "batch_id").distinct()
    return parts.groupBy("http_method", "WindowEnd").agg(F.sum("count").alias("count")).select(
        "count", "http_method", "WindowEnd")


@in_utc
def method_counts(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Five-minute right-closed tumbling counts per HTTP method, by window end."""
    return read_method_counts(spark, run_method_counts(spark, tables_dir, lake_dir))


def run_first_event_per_hour(spark, tables_dir, lake_dir=None, pv_path=None, defer=None) -> str:
    return _run_parts(spark, tables_dir, lake_dir, pv_path, defer, "first_event_in_user_sequence",
                      cs.first_event_per_hour, "hour_start")


def read_first_events(spark: SparkSession, path: str) -> DataFrame:
    """The first of the first views that the micro-batches held."""
    return cs.first_event_per_hour(runner.read_batches(spark, path, "json", FIRST_EVENT_SCHEMA)).drop(
        "partition", "event_offset")


@in_utc
def first_event_per_hour(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """The first pageview of each user in each UTC clock hour."""
    return read_first_events(spark, run_first_event_per_hour(spark, tables_dir, lake_dir))


# --- batch clickstream analytics ---------------------------------------------

@in_utc
def first_event_after_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pageviews with no earlier view of the same user in the preceding 60 minutes."""
    return cs.first_event_after_gap(inputs.pageviews(spark, tables_dir, "client_ip", "uri"), 60)


VIEW_TYPE = "STRUCT<ts: TIMESTAMP, partition: INT, event_offset: BIGINT, client_ip: STRING, uri: STRING>"
STRETCH_SCHEMA = f"user_id BIGINT, stretch BIGINT, first {VIEW_TYPE}, last {VIEW_TYPE}"


@in_utc
def first_event_after_gap_stream(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Opening views as in ``first_event_after_gap``, kept up to date on the pageview stream.

    Each micro-batch adds the first and last view of its users' active hours.
    What opens a sequence is read from all of them, so a record counts however
    late it comes, and the stream itself keeps no state.
    """
    root = _root(spark, tables_dir, lake_dir)
    path = f"{root}/silver/active_hours"
    write = runner.upsert_batches(path, "parquet")
    runner.drain(_pageview_source(spark, tables_dir, lake_dir), None, _ckpt(root, "active_hours"),
                 foreach_batch=lambda batch, number: write(cs.active_stretches(batch, 60), number))
    return cs.opening_views(runner.read_batches(spark, path, "parquet", STRETCH_SCHEMA), 60)


@in_utc
def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's visits, an hour of silence apart, with length and entry and exit pages."""
    return cs.user_sessions(inputs.pageviews(spark, tables_dir, "client_ip", "uri"), 60)


@in_utc
def method_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate latency percentiles per five-minute window and HTTP method."""
    return cs.latency_percentiles(inputs.pageviews(spark, tables_dir, "http_method", "latency"))


@in_utc
def distinct_raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each pageview record stands in its topic, and its time."""
    return inputs.raw_pageviews(spark, tables_dir).select("topic", "partition", "offset", "timestamp").distinct()


@in_utc
def adjust_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record: its time moved forward when it arrived out of order (50 s tolerance)."""
    records = distinct_raw_records(spark, tables_dir).select(
        "partition", F.col("offset").alias("event_offset"), F.col("timestamp").alias("ts"))
    return cs.adjust_event_time(records, 50).select("partition", "event_offset", "ts", "adjusted_ts")


@in_utc
def method_counts_adjusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute counts per HTTP method placed by adjusted record time."""
    # Parsed first: only the method and whether the record counts go through the time adjustment.
    records = topics.parsed_once(inputs.raw_pageviews(spark, tables_dir), ["user_id", "http_method"]).select(
        "topic", "partition", F.col("offset").alias("event_offset"), F.col("timestamp").alias("ts"),
        F.col("j.http_method").alias("http_method"), "valid").distinct()
    return cs.method_counts(cs.adjust_event_time(records, 50).where("valid"), time_col="adjusted_ts")


@in_utc
def rescue_pageview_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed pageviews with undeclared payload fields kept in one rescued map."""
    raw = inputs.raw_pageviews(spark, tables_dir)
    # As text, since maps cannot be compared when copies are dropped.
    rescued = F.to_json(topics.rescue_fields(raw, schemas.PAGEVIEW_FIELDS))
    good = topics.valid_records(raw.withColumn("rescued", rescued), "pageviews", ["latency"], ["rescued"])
    return good.select("partition", "event_offset", "user_id", "latency",
                       F.from_json("rescued", "MAP<STRING, STRING>").alias("rescued"))


# --- the combined clickstream job ----------------------------------------------

PAGEVIEW_TOPIC = "pageviews"
STAR_TOPIC = "stars"


LANDING_SCHEMA = ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
                  "timestamp TIMESTAMP, timestampType INT, capture_date DATE")


@in_utc
def run_land_topics(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> str:
    """Read both topics once into the job's landing table (by topic and day).

    This is the only reader of the topics; every output of the clickstream
    job streams from the landing. Copies of a record are dropped here.
    """
    root = _root(spark, tables_dir, lake_dir)
    path = f"{root}/bronze/landing"
    raw = topic_stream(spark, tables_dir, "pageview_events").unionByName(
        topic_stream(spark, tables_dir, "star_events"))
    write = runner.add_records(path, lambda batch: topics.by_time(batch).distinct().withColumn("capture_date", F.to_date("timestamp")),
                               ["topic", "partition", "offset"], ["topic", "capture_date"], F.col("capture_date"))
    runner.drain(raw, None, _ckpt(root, "landing"), foreach_batch=write)
    return path


def landed_topic(spark: SparkSession, landing: str, topic: str) -> DataFrame:
    """One topic of the landing table as a stream of envelope records."""
    return (spark.readStream.schema(LANDING_SCHEMA).parquet(landing)
            .where(F.col("topic") == topic).drop("capture_date"))


def _rows(spark, path, fmt, schema, read=None):
    if read:
        return read(spark, path).count()
    return spark.read.format(fmt).options(**runner.format_options(fmt)).schema(schema).load(path).count()


@in_utc
def clickstream_outputs(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Run the clickstream job: both topics landed once, eight dated outputs.

    A landing stream is the only reader of the topics; every output is its
    own checkpointed stream over the landing (or over the silver parsed
    tables derived from it), with users and the VIP list as static lookups.
    Returns each output's format and row count once the streams are drained.
    """
    root = _root(spark, tables_dir, lake_dir)
    job = f"{root}/clickstream"
    landing = run_land_topics(spark, tables_dir, job)
    pv, st = run_parse_topics(spark, tables_dir, job, landed_topic(spark, landing, PAGEVIEW_TOPIC),
                              landed_topic(spark, landing, STAR_TOPIC))
    users, vip = inputs.users(spark, tables_dir), inputs.vip(spark, tables_dir)
    dated = ", year STRING, month STRING, day STRING"
    pv_ddl = ("ts TIMESTAMP, user_id BIGINT, http_method STRING, uri STRING, client_ip STRING, "
              "user_agent STRING, latency DOUBLE, partition INT, event_offset BIGINT")
    landed_pv, landed_st = (landed_topic(spark, landing, t) for t in (PAGEVIEW_TOPIC, STAR_TOPIC))
    pending = []
    outputs = [
        ("raw_pageviews_archive", "parquet",
         run_raw_pageviews_archive(spark, tables_dir, job, landed_pv, defer=pending), PV_ARCHIVE_SCHEMA, None),
        ("raw_stars_archive", "parquet",
         run_raw_stars_archive(spark, tables_dir, job, landed_st, defer=pending), STAR_ARCHIVE_SCHEMA, None),
        ("vip_pageviews", "parquet", run_vip_pageviews(spark, tables_dir, job, pv, vip, defer=pending),
         VIP_SCHEMA + dated, None),
        ("pageview_star_correlation_boundary", "parquet",
         run_correlation(spark, tables_dir, job, "boundary", pv, st, defer=pending), BOUNDARY_SCHEMA + dated, None),
        ("method_counts", "json", run_method_counts(spark, tables_dir, job, pv, defer=pending),
         METHOD_COUNT_SCHEMA, read_method_counts),
        ("high_latency_alerts", "json",
         run_alerts(spark, tables_dir, job, 2000, "pageviews_high_latency", "json", True, pv, defer=pending),
         pv_ddl + dated, None),
        ("enriched_latency_alerts", "json", run_enriched_alerts(spark, tables_dir, job, pv, users, defer=pending),
         ENRICHED_SCHEMA + dated, None),
        ("first_event_per_hour", "json", run_first_event_per_hour(spark, tables_dir, job, pv, defer=pending),
         FIRST_EVENT_SCHEMA, read_first_events),
    ]
    # The eight outputs are independent streams: drain them together.
    runner.drain_all(pending)
    report = [(name, fmt, _rows(spark, path, fmt, schema, read)) for name, fmt, path, schema, read in outputs]
    return spark.createDataFrame(report, "output STRING, format STRING, rows BIGINT")


# --- further clickstream outputs -------------------------------------------------

@in_utc
def pageview_quarantine(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Pageview records that could not be parsed, kept with their raw value."""
    run_parse_pageviews(spark, tables_dir, lake_dir)
    return quarantine(spark, tables_dir, "pageviews", lake_dir)


@in_utc
def pageview_star_correlation_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs whose star came 0 to 900 seconds after the pageview (the plain reading)."""
    return cs.correlate(inputs.pageviews(spark, tables_dir), inputs.stars(spark, tables_dir), 15, "exact")
