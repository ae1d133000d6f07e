import datetime

from pyspark.sql import functions as F

from shoplake import sinks
from shoplake.operators import tables as tb
from shoplake.plans import clickstream
from shoplake.plans import tables as job
from shoplake.plans import ml_sql
from shoplake.plans import tables_sql as tsql
from tests.conftest import assert_same, duck

ORDERS_SQL = "SELECT * FROM shop_orders"


def test_orders_by_month(spark, sf01, lake):
    assert_same(job.orders_by_month(spark, sf01, lake), duck(sf01), tsql.ORDERS_BY_MONTH_SQL)
    meta = sinks.table_meta(spark, f"{lake}/silver/orders_by_month")
    assert meta["partition_by"] == ["order_year", "order_month"]


def test_checked_overwrite(spark, sf01, lake):
    assert_same(job.overwrite_orders_checked(spark, sf01, lake), duck(sf01), ORDERS_SQL)
    assert_same(job.overwrite_orders_checked(spark, sf01, lake), duck(sf01), ORDERS_SQL)
    renamed = spark.read.parquet(f"{sf01}/shop_orders.parquet").withColumnRenamed("orderValue", "value")
    extra = spark.read.parquet(f"{sf01}/shop_orders.parquet").withColumn("x", F.lit(1))
    retyped = spark.read.parquet(f"{sf01}/shop_orders.parquet").withColumn("userId", F.col("userId").cast("int"))
    for bad in (renamed, extra, retyped, renamed.limit(3)):
        assert_same(job.overwrite_orders_checked(spark, sf01, lake, new_data=bad), duck(sf01), ORDERS_SQL)


def test_clone_is_independent(spark, sf01, lake):
    clone = job.clone_orders_table(spark, sf01, lake)
    assert_same(clone, duck(sf01), ORDERS_SQL)
    src = sinks.table_meta(spark, f"{lake}/silver/orders")["path"]
    dst = sinks.table_meta(spark, f"{lake}/silver/orders_clone")["path"]
    assert src != dst and not dst.startswith(src)


def test_merge_user_emails(spark, sf01, odd, lake):
    assert_same(job.merge_user_emails(spark, sf01, lake), duck(sf01), tsql.MERGE_USER_EMAILS_SQL)
    assert_same(job.merge_user_emails(spark, odd, lake + "-odd"), duck(odd), tsql.MERGE_USER_EMAILS_SQL)


def test_merge_edge_cases(spark):
    t0 = datetime.datetime(2024, 1, 1)
    t1 = datetime.datetime(2024, 3, 1)
    target = spark.createDataFrame([(1, None, t0), (2, "b@x", t0)], "user_id bigint, email string, updated timestamp")
    source = spark.createDataFrame([(1, None, t1), (1, "z@x", t1), (1, "a@x", t1), (2, "new@x", t1), (3, None, t1)],
                                   "user_id bigint, email string, updated timestamp")
    got = {r.user_id: (r.email, r.updated) for r in tb.merge_fill_missing(target, source, "user_id", "email",
                                                                           "updated").collect()}
    assert got == {1: ("a@x", t1), 2: ("b@x", t0), 3: (None, t1)}


def test_validate_orders(spark, sf01, lake):
    con = duck(sf01)
    assert_same(job.validate_orders(spark, sf01, lake), con, tsql.VALIDATE_ORDERS_SQL)
    assert_same(sinks.read_lake_table(spark, f"{lake}/silver/orders_clean"), con, tsql.CLEAN_ORDERS_SQL)
    any_violation = any(n for _, n in con.sql(tsql.VALIDATE_ORDERS_SQL).fetchall())
    try:
        job.validate_orders(spark, sf01, lake + "-fail", fail=True)
        raised = False
    except ValueError:
        raised = True
    assert raised == any_violation
    assert not sinks.path_exists(spark, f"{lake}-fail/silver/orders_clean") or not raised


def test_reader_views(spark, sf01):
    con = duck(sf01)
    assert_same(job.redact_user_contacts(spark, sf01), con, tsql.REDACT_USER_CONTACTS_SQL)
    assert job.redact_user_contacts(spark, sf01, is_member=True).where("street_address = 'REDACTED'").count() == 0
    assert_same(job.mask_user_emails(spark, sf01), con, tsql.MASK_USER_EMAILS_SQL)
    assert_same(job.restrict_large_orders(spark, sf01), con, tsql.RESTRICT_LARGE_ORDERS_SQL)
    assert job.restrict_large_orders(spark, sf01, is_privileged=True).count() == con.sql(
        "SELECT count(*) FROM shop_orders").fetchall()[0][0]


def test_merge_user_features(spark, sf01, lake):
    assert_same(job.merge_user_features(spark, sf01, lake), duck(sf01), ml_sql.MERGE_USER_FEATURES_SQL)


def test_compaction_and_clustering(spark, sf01, lake):
    source = spark.read.schema(clickstream.PV_ARCHIVE_SCHEMA).parquet(
        clickstream.run_raw_pageviews_archive(spark, sf01, lake)).drop("EventProcessedUtcTime")
    compacted = job.compact_pageview_archive(spark, sf01, lake).drop("EventProcessedUtcTime")
    assert compacted.exceptAll(source).count() == 0 and source.exceptAll(compacted).count() == 0
    version = sinks.table_meta(spark, f"{lake}/bronze/pageviews_compacted")["path"]
    per_folder = {}
    for path, size in sinks.list_files(spark, version, ".parquet"):
        folder = path.rsplit("/", 1)[0]
        per_folder.setdefault(folder, []).append(size)
    assert per_folder and all(sum(s < 128 * 1024 * 1024 for s in sizes) <= 1 for sizes in per_folder.values())
    clustered = job.cluster_pageview_archive(spark, sf01, lake, files=8).drop("EventProcessedUtcTime")
    assert clustered.exceptAll(source).count() == 0 and source.exceptAll(clustered).count() == 0
    # Each file covers a narrow share of users.
    version = sinks.table_meta(spark, f"{lake}/bronze/pageviews_clustered")["path"]
    spans = (spark.read.parquet(version).groupBy(F.input_file_name().alias("f"))
             .agg(F.countDistinct("user_id").alias("u")).collect())
    users = source.select("user_id").distinct().count()
    assert len(spans) > 1 and sorted(r.u for r in spans)[len(spans) // 2] < users


def test_zorder_bits():
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    df = spark.createDataFrame([(0, 0), (1, 0), (0, 1), (1, 1), (3, 3)], "x int, y int")
    z = [r.z for r in df.select(tb.interleave_bits(F.col("x"), F.col("y"), 2).alias("z")).collect()]
    assert z == [0, 2, 1, 3, 15]


def test_compaction_leaves_one_small_file_at_most(spark, tmp_path):
    rows = spark.range(300_000).select(F.xxhash64("id").alias("x"), (F.col("id") % 10 > 8).cast("int").alias("part"))
    source, out, target = str(tmp_path / "small"), str(tmp_path / "large"), 200_000
    rows.repartition(24).write.partitionBy("part").parquet(source)
    table = spark.read.parquet(source)
    tb.compact(table, out, ["part"], tb.folder_sizes(table, ["part"]), target)
    assert spark.read.parquet(out).exceptAll(table).isEmpty() and spark.read.parquet(out).count() == 300_000
    for part, at_least in ((0, 2), (1, 1)):
        sizes = [size for _, size in sinks.list_files(spark, f"{out}/part={part}", ".parquet")]
        assert len(sizes) >= at_least and sum(size < target for size in sizes) <= 1


def test_clustered_files_can_be_skipped(spark, sf01, lake):
    """A filter on one user or one hour needs a part of the files only."""
    job.cluster_pageview_archive(spark, sf01, lake)
    files = spark.read.parquet(sinks.table_meta(spark, f"{lake}/bronze/pageviews_clustered")["path"]).groupBy(
        F.input_file_name()).agg(F.min("user_id"), F.max("user_id"), F.min("EventEnqueuedUtcTime"),
                                 F.max("EventEnqueuedUtcTime")).collect()
    for low, high in ((1, 2), (3, 4)):
        middle = sorted(f[low] for f in files)[len(files) // 2]
        assert sum(f[low] <= middle <= f[high] for f in files) <= 0.6 * len(files)
