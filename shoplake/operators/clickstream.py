"""Clickstream transformations over parsed pageviews and stars.

Each function takes and returns DataFrames and works on batch and streaming
inputs alike, unless its docstring says otherwise. Hot users (a monitoring
account can send a tenth of all views) are split by time buckets wherever a
join or window would otherwise put all of one user's rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


PV_COLUMNS = ["ts", "user_id", "http_method", "uri", "client_ip", "user_agent", "latency",
              "partition", "event_offset"]

# User attributes an enriched alert carries (all but id and jobs).
USER_ATTRIBUTES = ["name", "city", "street_address", "phone_number", "birth_number",
                   "user_name", "administrative_unit", "description"]


def high_latency(pageviews: DataFrame, threshold: float = 2000) -> DataFrame:
    """Pageviews slower than ``threshold`` ms (strictly); NULL never alerts."""
    return pageviews.where(F.col("latency") > F.lit(float(threshold)))


def distinct_user_attributes(users: DataFrame, columns: list[str]) -> DataFrame:
    """One row per user id with the given attributes (copies are identical,
    so grouping by all of them is a hash aggregate that keeps one row)."""
    return users.select("id", *columns).distinct()


def enriched_alerts(pageviews: DataFrame, users: DataFrame, threshold: float = 2000) -> DataFrame:
    """Slow pageviews joined to their user's attributes; unknown users drop out.

    The filter runs before the join, so only alerts reach the shuffle.
    """
    alerts = high_latency(pageviews, threshold)
    dim = distinct_user_attributes(users, USER_ATTRIBUTES).withColumnRenamed("id", "user_id")
    return alerts.join(dim, ["user_id"], "inner").select(
        "user_id", "http_method", "client_ip", "user_agent", "latency", "ts", "uri",
        *USER_ATTRIBUTES, "partition", "event_offset")


def vip_pageviews(pageviews: DataFrame, vip: DataFrame, compat: bool = False) -> DataFrame:
    """Pageviews of VIP users.

    The VIP list is drawn with replacement; by default each pageview appears
    once (semi join on distinct ids). ``compat`` repeats it once per VIP list
    row, numbering the copies in ``copy_no``, as the literal inner join did.
    """
    cols = ["user_id", "http_method", "client_ip", "user_agent", "latency", "ts", "uri",
            "partition", "event_offset"]
    if not compat:
        ids = vip.select(F.col("id").alias("user_id")).distinct()
        return pageviews.join(ids, ["user_id"], "left_semi").select(*cols)
    counts = vip.groupBy(F.col("id").alias("user_id")).agg(F.count(F.lit(1)).alias("n"))
    return (pageviews.join(counts, ["user_id"], "inner")
            .select(*cols, F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("copy_no")))


# Correlation bucket: joins match on (user, hour bucket) so one user's rows
# spread over many keys; each pageview is sent to every bucket its search
# interval touches.
CORRELATION_BUCKET_SECONDS = 3600


def _epoch_seconds(ts: Column) -> Column:
    return F.unix_micros(ts) / F.lit(1_000_000)


def correlate(pageviews: DataFrame, stars: DataFrame, minutes: int = 15, mode: str = "elapsed",
              watermark: str | None = None, with_ts: bool = False) -> DataFrame:
    """Pair each pageview with the same user's stars up to ``minutes`` later.

    With d = star.ts - pageview.ts, ``elapsed`` keeps -60 s < d < (minutes+1)*60 s,
    i.e. the minute difference truncated toward zero lies in 0..minutes;
    ``boundary`` keeps pairs whose minute-truncated times differ by 0..minutes
    and adds the pageview time ``ts``. Both are inside the elapsed bounds,
    which are the join's interval condition; the boundary rule is a residual.
    ``with_ts`` adds the pageview time in the other modes too. On streams pass
    ``watermark`` so the join state is evicted.
    """
    lo_s, hi_s = -60, (minutes + 1) * 60
    b = CORRELATION_BUCKET_SECONDS
    pv = pageviews
    st = stars
    if watermark:
        pv = pv.withWatermark("ts", watermark)
        st = st.withWatermark("ts", watermark)
    pv_sec = _epoch_seconds(F.col("ts"))
    pv = pv.select(
        F.col("user_id").alias("pv_user"), F.col("ts").alias("pv_ts"), "http_method", "uri",
        "client_ip", "user_agent", "latency", F.col("partition").alias("pv_partition"),
        F.col("event_offset").alias("pv_offset"),
        F.explode(F.sequence(F.floor((pv_sec + lo_s) / b), F.floor((pv_sec + hi_s) / b))).alias("pv_bucket"))
    st = st.select(
        F.col("user_id").alias("st_user"), F.col("ts").alias("st_ts"), "stars",
        F.col("partition").alias("star_partition"), F.col("event_offset").alias("star_offset"),
        F.floor(_epoch_seconds(F.col("ts")) / b).alias("st_bucket"))
    cond = ((F.col("pv_user") == F.col("st_user")) & (F.col("pv_bucket") == F.col("st_bucket"))
            & (F.col("st_ts") > F.col("pv_ts") - F.expr(f"INTERVAL {-lo_s} SECONDS"))
            & (F.col("st_ts") < F.col("pv_ts") + F.expr(f"INTERVAL {hi_s} SECONDS")))
    if mode == "boundary":
        minute_gap = (F.unix_seconds(F.date_trunc("minute", F.col("st_ts")))
                      - F.unix_seconds(F.date_trunc("minute", F.col("pv_ts")))) / 60
        cond = cond & minute_gap.between(0, minutes)
    elif mode == "exact":
        cond = cond & (F.col("st_ts") >= F.col("pv_ts")) & \
            (F.col("st_ts") <= F.col("pv_ts") + F.expr(f"INTERVAL {minutes * 60} SECONDS"))
    elif mode != "elapsed":
        raise ValueError(f"unknown correlation mode {mode!r}")
    joined = pv.join(st, cond, "inner")
    base = [F.col("pv_user").alias("user_id"), *([F.col("pv_ts").alias("ts")] if with_ts else []), "http_method", "uri", "client_ip", "user_agent",
            "latency", "stars", "pv_partition", "pv_offset", "star_partition", "star_offset"]
    if mode == "boundary":
        return joined.select(
            F.col("pv_user").alias("user_id"), "http_method", "client_ip", "user_agent", "latency",
            F.col("pv_ts").alias("ts"), "uri", "stars", "pv_partition", "pv_offset",
            "star_partition", "star_offset")
    return joined.select(*base)


def right_closed_window(ts: Column, size: str) -> Column:
    """Epoch-aligned tumbling window closed on the right: (end - size, end].

    Spark's windows are [start, end); shifting the time back by one
    microsecond moves a view at exactly ``end`` into the window ending there.
    """
    return F.window(ts - F.expr("INTERVAL 1 MICROSECOND"), size)


def method_counts(pageviews: DataFrame, size: str = "5 minutes", closed: str = "right",
                  time_col: str = "ts", watermark: str | None = None) -> DataFrame:
    """Tumbling count of pageviews per HTTP method, labelled by window end.

    For right-closed windows the time is shifted back by one microsecond in
    its own column, and the watermark is set on that column, so the window
    key carries the event time and its state is evicted as the watermark
    passes (a window over an expression would keep every window forever).
    """
    df = pageviews
    t = time_col
    if closed == "right":
        t = "_window_time"
        df = df.withColumn(t, F.col(time_col) - F.expr("INTERVAL 1 MICROSECOND"))
    if watermark:
        df = df.withWatermark(t, watermark)
    win = F.window(t, size)
    return (df.groupBy(win.alias("w"), "http_method")
            .agg(F.count(F.lit(1)).alias("count"))
            .select("count", "http_method", F.col("w.end").alias("WindowEnd")))


def first_event_per_hour(pageviews: DataFrame, watermark: str | None = None) -> DataFrame:
    """First view of each user in each UTC clock hour; ties by (partition, offset).

    A min over a struct ordered (ts, partition, offset) is an ordinary
    aggregate, so it combines map-side and needs no sort of a user's rows. The
    first views of any parts of the input can be put through it again.
    """
    df = pageviews
    if watermark:
        df = df.withWatermark("ts", watermark)
    first = F.min(F.struct("ts", "partition", "event_offset", "client_ip", "uri"))
    if df.isStreaming:
        grouped = df.groupBy("user_id", F.window("ts", "1 hour").alias("w")) \
            .agg(first.alias("f")).withColumn("hour_start", F.col("w.start"))
    else:
        grouped = df.groupBy("user_id", F.date_trunc("hour", "ts").alias("hour_start")).agg(first.alias("f"))
    return grouped.select("user_id", "hour_start", *(F.col(f"f.{c}").alias(c) for c in (
        "ts", "client_ip", "uri", "partition", "event_offset")))


def active_stretches(pageviews: DataFrame, gap_minutes: int) -> DataFrame:
    """First view, last view and view count per user and gap-long stretch of the clock."""
    us = F.unix_micros("ts")
    view = F.struct("ts", "partition", "event_offset", "client_ip", "uri")
    return pageviews.groupBy("user_id", (us - F.pmod(us, F.lit(gap_minutes * 60 * 1_000_000))).alias("stretch")).agg(
        F.min(view).alias("first"), F.max(view).alias("last"), F.count(F.lit(1)).alias("views"))


def _with_openings(stretches: DataFrame, gap_minutes: int) -> DataFrame:
    """Mark the stretches whose first view opens a sequence (``opens``).

    Views of one stretch are less than the gap apart, so only the first of them
    can open a sequence: it does when the user's latest view before the stretch
    is more than the gap older. A busy user is reduced to one row per stretch
    before anything is sorted.
    """
    before = F.unix_micros(F.lag("last.ts").over(Window.partitionBy("user_id").orderBy("stretch")))
    return stretches.withColumn(
        "opens", before.isNull() | (F.unix_micros("first.ts") - before > gap_minutes * 60 * 1_000_000))


def opening_views(stretches: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Views that open a sequence, from ``active_stretches`` of any parts of the views.

    Several rows of one user and stretch are folded into one, so parts may be
    added in any order, and repeated parts change nothing.
    """
    whole = stretches.groupBy("user_id", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return _with_openings(whole, gap_minutes).where("opens").select(
        "user_id", *(F.col(f"first.{c}").alias(c) for c in ("ts", "client_ip", "uri", "partition", "event_offset")))


def first_event_after_gap(pageviews: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Views with no earlier view of the same user in the preceding gap (batch).

    Views are ordered per user by (ts, partition, offset).
    """
    return opening_views(active_stretches(pageviews, gap_minutes), gap_minutes)


def user_sessions(pageviews: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Visits of each user, separated by more than ``gap_minutes`` without a view (batch)."""
    so_far = Window.partitionBy("user_id").orderBy("stretch")
    numbered = _with_openings(active_stretches(pageviews, gap_minutes), gap_minutes).withColumn(
        "session", F.sum(F.col("opens").cast("int")).over(so_far))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("views").alias("views")).select(
        "user_id", F.col("first.ts").alias("started"), F.col("last.ts").alias("ended"), "views",
        F.col("first.uri").alias("entry_uri"), F.col("last.uri").alias("exit_uri"))


def latency_percentiles(pageviews: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Approximate median, 95th and 99th percentile of latency per right-closed window and HTTP method.

    Ranks are off by at most a thousandth of the group, or by one view in small groups.
    """
    measured = pageviews.where(F.col("latency").isNotNull())
    return measured.groupBy(right_closed_window(F.col("ts"), size).alias("w"), "http_method").agg(
        F.count(F.lit(1)).alias("measured"),
        F.percentile_approx(F.col("latency").cast("double"), [0.5, 0.95, 0.99], 1000).alias("p")).select(
        F.col("w.end").alias("WindowEnd"), "http_method", "measured",
        *(F.col("p")[i].alias(name) for i, name in enumerate(("p50", "p95", "p99"))))


def adjust_event_time(records: DataFrame, disorder_seconds: int = 50,
                      chunk_offsets: int = 1 << 20) -> DataFrame:
    """Move out-of-order records forward instead of dropping them (batch).

    Within each broker partition, in offset order, M is the greatest record
    time among earlier offsets; ``adjusted_ts = greatest(ts, M - disorder)``.
    The running maximum is a two-level prefix scan: offsets are cut into
    chunks, chunk maxima are scanned per partition (a small table), and each
    chunk scans its own rows starting from the carry of the chunks before, so
    no single task sorts a whole partition.

    ``records`` has ``partition``, ``event_offset`` and ``ts`` (one row per
    record); other columns are carried along.
    """
    chunk = F.floor(F.col("event_offset") / chunk_offsets)
    df = records.withColumn("_chunk", chunk)
    chunk_max = df.groupBy("partition", "_chunk").agg(F.max("ts").alias("_cmax"))
    carry_w = Window.partitionBy("partition").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carries = chunk_max.select("partition", "_chunk", F.max("_cmax").over(carry_w).alias("_carry"))
    inner_w = Window.partitionBy("partition", "_chunk").orderBy("event_offset") \
        .rowsBetween(Window.unboundedPreceding, -1)
    scanned = df.join(carries, ["partition", "_chunk"], "left") \
        .withColumn("_before", F.greatest(F.max("ts").over(inner_w), F.col("_carry")))
    shifted = F.col("_before") - F.expr(f"INTERVAL {disorder_seconds} SECONDS")
    return scanned.withColumn("adjusted_ts", F.greatest(F.col("ts"), F.coalesce(shifted, F.col("ts")))) \
        .drop("_chunk", "_carry", "_before")
