"""Analytics jobs over users, orders, pageviews and nested shop events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import features as fx
from shoplake.operators import analytics as an
from shoplake.operators import features as feat
from shoplake.operators import shop_events as se
from shoplake.plans import inputs
from shoplake.plans import ml
from shoplake.session import in_utc
from shoplake.sources.tables import read_table


def _distinct_users(spark, tables_dir, columns):
    # Copies of a user are identical rows, so a distinct keeps one per id.
    return inputs.users(spark, tables_dir).select("id", *columns).distinct()


@in_utc
def approx_daily_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: exact pageviews and approximate distinct visitors (HyperLogLog++)."""
    pv = inputs.pageviews(spark, tables_dir, "user_id")
    return pv.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("pageviews"), F.approx_count_distinct("user_id", 0.02).alias("approx_users"))


@in_utc
def order_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of order values, one row per statistic."""
    return an.profile(inputs.orders(spark, tables_dir), "orderValue")


@in_utc
def latency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pageview latency counts in 20 equal-width bins between its extremes."""
    return an.histogram(inputs.pageviews(spark, tables_dir, "latency"), "latency", 20)


def _user_jobs(spark, tables_dir):
    return _distinct_users(spark, tables_dir, ["city", "jobs"])


@in_utc
def job_title_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct users listing each job title."""
    jobs = _user_jobs(spark, tables_dir).select("id", F.explode("jobs").alias("job")).where(F.col("job").isNotNull())
    return an.distinct_counts(jobs, "job", "id", "users")


@in_utc
def city_job_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, the sorted distinct job titles of its users (empty when none)."""
    jobs = _user_jobs(spark, tables_dir).select("city", F.explode_outer("jobs").alias("job")).distinct()
    return jobs.groupBy("city").agg(F.array_sort(F.collect_list("job")).alias("jobs"))


JOB_TITLE = "Programátor"


@in_utc
def users_with_job(spark: SparkSession, tables_dir: str, title: str = JOB_TITLE) -> DataFrame:
    """Users whose job list contains ``title``, with their first listed job."""
    users = _user_jobs(spark, tables_dir)
    return users.where(F.array_contains("jobs", title)).select("id", F.element_at("jobs", 1).alias("first_job"))


@in_utc
def top_spenders(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k buyers with the highest total order value (ties by smaller id)."""
    totals = (inputs.orders(spark, tables_dir).where(F.col("userId").isNotNull())
              .groupBy(F.col("userId").alias("user_id")).agg(F.sum("orderValue").alias("total_orders_value"))
              .where(F.col("total_orders_value").isNotNull()))
    top = an.top_k(totals, k, [F.desc("total_orders_value"), F.asc("user_id")])
    return top.select(F.col("rank").cast("int"), "user_id", "total_orders_value")


@in_utc
def http_method_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of HTTP methods over parsed pageviews."""
    return an.value_counts(inputs.pageviews(spark, tables_dir, "http_method"), "http_method")


@in_utc
def distinct_vip_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The VIP list without repeats, with how often each id is listed."""
    return an.value_counts(inputs.vip(spark, tables_dir), "id", "rows")


@in_utc
def city_user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct users per city."""
    return an.distinct_counts(inputs.users(spark, tables_dir), "city", "id", "users")


@in_utc
def clean_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows without unlabelled or sparse rows and mostly-empty columns."""
    ts = ml.compute_training_set(spark, tables_dir)
    return feat.drop_sparse(ts, "order_value", fx.MODEL_FEATURES, min_present=30, max_null_share=0.5)


@in_utc
def impute_order_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order values with NULLs replaced by the mean and a was-missing flag."""
    return feat.impute_mean(inputs.orders(spark, tables_dir).select("orderId", "orderValue"), "orderValue")


@in_utc
def encode_http_methods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HTTP methods indexed by frequency and one-hot encoded."""
    pv = inputs.pageviews(spark, tables_dir, "http_method").select("partition", "event_offset", "http_method")
    return an.index_and_one_hot(pv, "http_method", "method_index", "method_vector") \
        .select("partition", "event_offset", "method_index", "method_vector")


@in_utc
def stable_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders split 80/20 by a seeded hash of the order id."""
    return inputs.orders(spark, tables_dir).select(
        F.col("orderId").alias("order_id"), feat.stable_split(F.col("orderId"), 42).alias("split"))


# --- nested shop events ---------------------------------------------------------

@in_utc
def shop_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed shop events, items kept."""
    return se.parse_shop_events(read_table(spark, tables_dir, "shop_events"))[0]


@in_utc
def parse_shop_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested shop events flattened into typed columns (JSON objects only)."""
    return shop_events(spark, tables_dir).select(*se.PARSED_COLUMNS)


@in_utc
def shop_events_by_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shop events with all nested fields, named and typed after one sample event."""
    return se.parse_by_example(read_table(spark, tables_dir, "shop_events"))


@in_utc
def shop_events_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shop event rows whose text is not a JSON object."""
    return se.parse_shop_events(read_table(spark, tables_dir, "shop_events"))[1]


@in_utc
def revenue_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.revenue_by_state(shop_events(spark, tables_dir))


@in_utc
def item_quantity_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.item_quantity_pivot(shop_events(spark, tables_dir))


@in_utc
def line_item_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.line_item_sales(shop_events(spark, tables_dir))


@in_utc
def user_item_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.user_item_sets(shop_events(spark, tables_dir))


@in_utc
def large_item_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.large_item_revenue(shop_events(spark, tables_dir))


@in_utc
def coupon_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.coupon_usage(shop_events(spark, tables_dir))


@in_utc
def shop_events_with_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed shop events with the user's name and region where known."""
    return se.with_users(shop_events(spark, tables_dir), inputs.users(spark, tables_dir))
