"""Joins and running figures along the time line of each user or of the whole shop.

A busy user can hold a tenth of all rows, and a busy hour more than one task
should sort. So rows are cut into buckets of time, each bucket is worked on by
itself, and only one small row per bucket is carried to the next ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000


def _bucket(ts: str | Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / (seconds * MICROS))


def last_before(facts: DataFrame, events: DataFrame, key: str, fact_time: str, event_time: str,
                order: list[str], keep: list[str], bucket_seconds: int = 3600) -> DataFrame:
    """Add to each fact the last event of the same ``key`` that is not after it.

    Of events at the same time the last by ``order`` counts. ``keep`` names the
    event columns to add; they are NULL where there is no such event, or the
    fact has no key or time. Facts may repeat and all of them stay.
    """
    placed = F.col(key).isNotNull() & F.col(fact_time).isNotNull()
    wanted = events.join(facts.where(placed).select(key).distinct(), [key], "left_semi")
    event = F.struct(event_time, *order, *(c for c in keep if c not in (event_time, *order))).alias("event")
    seen = wanted.select(key, F.col(event_time).alias("at"), event)
    asked = facts.where(placed).select(key, F.col(fact_time).alias("at"), F.struct(*facts.columns).alias("fact"))
    line = seen.unionByName(asked, allowMissingColumns=True).withColumn("bucket", _bucket("at", bucket_seconds))

    latest = line.groupBy(key, "bucket").agg(F.max("event").alias("latest"))
    before = Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = latest.select(key, "bucket", F.last("latest", ignorenulls=True).over(before).alias("carried"))
    # Events come before facts of the same time.
    so_far = Window.partitionBy(key, "bucket").orderBy("at", F.col("fact").isNotNull(), "event").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = line.withColumn("found", F.last("event", ignorenulls=True).over(so_far)).where("fact IS NOT NULL").join(
        carried, [key, "bucket"], "left").withColumn("found", F.coalesce("found", "carried"))
    return found.select("fact.*", *(F.col(f"found.{c}").alias(c) for c in keep)).unionByName(
        facts.where(~placed), allowMissingColumns=True)


def repeated_within(events: DataFrame, key: str, minutes: int, times: int, order: list[str]) -> DataFrame:
    """Events that are at least the ``times``-th of their ``key`` within ``minutes``.

    Adds ``so_many``, the events of that time up to this one, and ``since``, the
    time of the first of them. Events of the same time stand in ``order``.
    """
    span = minutes * 60
    home = _bucket("ts", span)
    # A span reaches into the bucket before its own, so each event also goes to the next one.
    spread = events.withColumn("home", home).withColumn("bucket", F.explode(F.array(F.col("home"), F.col("home") + 1)))
    near = Window.partitionBy(key, "bucket").orderBy(F.unix_micros("ts")).rangeBetween(-span * MICROS, 0)
    same = Window.partitionBy(key, "bucket", "ts")
    later = F.count("*").over(same) - F.row_number().over(same.orderBy(*order))
    return spread.withColumns({"so_many": F.count("*").over(near) - later, "since": F.min("ts").over(near)}).where(
        (F.col("bucket") == F.col("home")) & (F.col("so_many") >= times)).drop("home", "bucket")


def open_at_once(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Per clock hour, how many intervals are open, and the most at one moment.

    Both ends belong to an interval. Starts and ends are counted along the
    minutes of the clock, and the number that is open passes from one minute to
    the next, so no two intervals ever meet. Returns ``hour_start``, ``visits``,
    ``peak`` and ``peak_at``, the first moment of the peak.
    """
    minute = F.date_trunc("minute", "at").alias("minute")
    moves = intervals.select(F.explode(F.array(
        F.struct(F.col(start).alias("at"), F.lit(1).alias("change")),
        F.struct(F.col(end).alias("at"), F.lit(-1).alias("change")))).alias("m")).select("m.*").select("*", minute)
    # One row per minute in which something happens: few enough for one sorted run.
    happened = moves.groupBy("minute").agg(F.sum("change").alias("net"), F.sum((F.col("change") > 0).cast("long")).alias("starts"))
    line = Window.orderBy("minute")
    balance = happened.withColumns({
        "after": F.sum("net").over(line), "next": F.lead("minute").over(line)}).withColumn("carry", F.col("after") - F.col("net"))
    # While intervals stay open, hours in which nothing happens count too.
    hour, next_hour = F.date_trunc("hour", "minute") + F.expr("INTERVAL 1 HOUR"), F.date_trunc("hour", "next")
    quiet = balance.where((F.col("after") > 0) & (next_hour >= hour)).select(
        F.explode(F.sequence(hour, next_hour, F.expr("INTERVAL 1 HOUR"))).alias("minute"),
        F.lit(0).cast("long").alias("starts"), F.col("after").alias("carry"))
    minutes = balance.select("minute", "starts", "carry").unionByName(quiet)

    # At one moment starts come before ends.
    up_to = Window.partitionBy("minute").orderBy("at", F.desc("change")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = moves.withColumn("so_far", F.sum("change").over(up_to)).groupBy("minute").agg(
        F.min(F.struct((-F.col("so_far")).alias("less"), "at")).alias("top"))
    hours = minutes.groupBy(F.date_trunc("hour", "minute").alias("hour_start")).agg(
        F.min_by("carry", F.struct("minute", "starts")).alias("open"), F.sum("starts").alias("starts"))
    carried = minutes.select(F.col("minute").alias("at"), "minute", F.lit(0).cast("long").alias("less"), "carry").where("carry > 0")
    tops = running.join(balance.select("minute", "carry"), "minute").select(F.col("top.at").alias("at"), "minute", "top.less", "carry")
    peaks = tops.unionByName(carried).groupBy(F.date_trunc("hour", "minute").alias("hour_start")).agg(
        F.min(F.struct((F.col("less") - F.col("carry")).alias("less"), "at")).alias("top"))
    return hours.join(peaks, "hour_start").select(
        "hour_start", (F.col("open") + F.col("starts")).alias("visits"), (-F.col("top.less")).alias("peak"),
        F.col("top.at").alias("peak_at"))
