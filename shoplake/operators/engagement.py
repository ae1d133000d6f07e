"""Per-user engagement: the gold table of the shop.

Every input is aggregated to one row per user before any join, so the joins
are one-to-one on the user id and the result never materialises the product
of a user's pageviews, orders, stars and VIP rows. Joining all inputs first
multiplies them; ``engagements(compat=True)`` reproduces its numbers
in closed form from the same per-user aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_users(users: DataFrame, columns: list[str]) -> DataFrame:
    """One row per user id, plus ``copies``: how many identical rows it had.

    Repeated user rows are identical landed copies, so grouping by the id
    and its attributes yields one row per id; as grouping keys the
    attributes keep the aggregate hash-based and combined map-side.
    """
    return users.groupBy("id", *columns).agg(F.count(F.lit(1)).alias("copies"))


def order_item_counts(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per order: buyer, value and number of item rows (0 when none).

    Items are counted per order before the join (partial aggregation keeps the
    shuffle at one row per order and map task); orphan items find no order and
    drop out of the left join.
    """
    per_order = items.groupBy("orderId").agg(F.count(F.lit(1)).alias("items_count"))
    return (orders.select("orderId", "userId", "orderValue")
            .join(per_order, "orderId", "left")
            .select(F.col("orderId").alias("order_id"),
                    F.col("userId").alias("user_id"),
                    F.col("orderValue").alias("order_value"),
                    F.coalesce("items_count", F.lit(0)).cast("bigint").alias("items_count")))


def order_stats(order_items: DataFrame) -> DataFrame:
    """Per buyer: order count, value sum and mean, item-row total."""
    return (order_items.where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(
                F.count(F.lit(1)).alias("orders"),
                F.sum("order_value").alias("total_orders_value"),
                F.avg("order_value").alias("avg_order_value"),
                F.sum("items_count").alias("total_items")))


def pageview_counts(pageviews: DataFrame) -> DataFrame:
    """Per user: number of parsed pageviews."""
    return pageviews.groupBy("user_id").agg(F.count(F.lit(1)).alias("pageviews"))


def star_stats(stars: DataFrame) -> DataFrame:
    """Per user: number of star records and mean of the non-NULL ratings."""
    return stars.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("star_rows"),
        F.avg("stars").alias("avg_stars"))


def vip_counts(vip: DataFrame) -> DataFrame:
    """Per VIP id: how many times it is listed."""
    return vip.groupBy("id").agg(F.count(F.lit(1)).alias("vip_rows")).withColumnRenamed("id", "user_id")


def engagements(users: DataFrame, pageviews: DataFrame, orders: DataFrame, items: DataFrame,
                stars: DataFrame, vip: DataFrame, compat: bool = False) -> DataFrame:
    """The engagement table: one row per distinct user id.

    ``pageviews`` and ``stars`` are parsed topic rows (``user_id`` and, for
    stars, ``stars``); ``orders``/``items`` the order and item-row tables;
    ``vip`` the VIP list (ids may repeat). Activity of unknown users drops out.

    With ``compat`` the counts and sums are those of the single join
    of users, pageviews, orders with item counts, stars and VIP rows, where
    each input multiplies the others: with U user copies and P, O, S, V rows
    (p, o, s, v the same but at least 1), pageviews = U*P*o*s*v,
    orders = U*O*p*s*v and the two sums scale by U*p*s*v.
    """
    base = distinct_users(users, ["user_name", "city"])
    pv = pageview_counts(pageviews)
    od = order_stats(order_item_counts(orders, items))
    st = star_stats(stars)
    vp = vip_counts(vip)
    joined = (base.join(pv.withColumnRenamed("user_id", "id"), "id", "left")
              .join(od.withColumnRenamed("user_id", "id"), "id", "left")
              .join(st.withColumnRenamed("user_id", "id"), "id", "left")
              .join(vp.withColumnRenamed("user_id", "id"), "id", "left"))
    P = F.coalesce("pageviews", F.lit(0))
    O = F.coalesce("orders", F.lit(0))
    if compat:
        U = F.col("copies")
        p = F.greatest(P, F.lit(1))
        o = F.greatest(O, F.lit(1))
        s = F.greatest(F.coalesce("star_rows", F.lit(0)), F.lit(1))
        v = F.greatest(F.coalesce("vip_rows", F.lit(0)), F.lit(1))
        pageviews_out = U * P * o * s * v
        orders_out = U * O * p * s * v
        scale = U * p * s * v
        value_out = F.col("total_orders_value") * scale
        items_out = F.col("total_items") * scale
    else:
        pageviews_out, orders_out = P, O
        value_out, items_out = F.col("total_orders_value"), F.col("total_items")
    return joined.select(
        F.col("id"), F.col("user_name"), F.col("city"),
        pageviews_out.cast("bigint").alias("pageviews"),
        orders_out.cast("bigint").alias("orders"),
        value_out.cast("double").alias("total_orders_value"),
        F.col("avg_order_value"),
        items_out.cast("bigint").alias("total_items"),
        F.col("avg_stars"),
        F.col("vip_rows").isNotNull().alias("is_vip"))


def daily_engagement(users: DataFrame, pageviews: DataFrame, orders: DataFrame, items: DataFrame,
                     stars: DataFrame) -> DataFrame:
    """What each known user did on each UTC day, one row per day with any activity.

    Each input is aggregated to one row per user and day; these rows are stacked
    and folded together, so no input multiplies another. Orders without a date
    share a row whose day is NULL. Sums and means are NULL where there is
    nothing to count.
    """
    def per_day(rows: DataFrame, user: str, time: str, **measures) -> DataFrame:
        return rows.groupBy(F.col(user).alias("id"), F.to_date(time).alias("day")).agg(
            *(measure.alias(name) for name, measure in measures.items()))

    rows = F.count(F.lit(1))
    per_order = items.groupBy("orderId").agg(rows.alias("items_count"))
    views = per_day(pageviews, "user_id", "ts", pageviews=rows)
    bought = per_day(orders.join(per_order, "orderId", "left"), "userId", "orderDate", orders=rows,
                     valued_orders=F.count("orderValue"), total_orders_value=F.sum("orderValue"),
                     avg_order_value=F.avg("orderValue"), total_items=F.sum(F.coalesce("items_count", F.lit(0))))
    rated = per_day(stars.where(F.col("stars").isNotNull()), "user_id", "ts", ratings=rows, avg_stars=F.avg("stars"))
    stacked = views.unionByName(bought, allowMissingColumns=True).unionByName(rated, allowMissingColumns=True)
    # At most one of the stacked rows has a value for a measure.
    measures = [F.max(c).alias(c) for c in stacked.columns if c not in ("id", "day")]
    return stacked.groupBy("id", "day").agg(*measures).join(users.select("id"), "id", "left_semi").fillna(
        0, ["pageviews", "orders", "valued_orders", "ratings"]).select(
        "id", "day", "pageviews", "orders", "valued_orders", "total_orders_value", "avg_order_value",
        "total_items", "ratings", "avg_stars")


def engagements_export(engagement: DataFrame) -> DataFrame:
    """The export layout: VIP as 0/1 in fourth place."""
    return engagement.select(
        "id", "user_name", "city", F.col("is_vip").cast("int").alias("is_vip"),
        "pageviews", "orders", "total_orders_value", "avg_order_value", "total_items", "avg_stars")


def user_spend(users: DataFrame, orders: DataFrame, vip: DataFrame, compat: bool = False) -> DataFrame:
    """Per distinct user: region, birth number, order total and VIP flag.

    The VIP list is reduced to distinct ids before the join, so repeated VIP
    rows do not multiply the sum; ``compat`` multiplies it by the VIP rows as
    the single join does.
    """
    base = distinct_users(users, ["administrative_unit", "birth_number"])
    spend = (orders.where(F.col("userId").isNotNull()).groupBy("userId")
             .agg(F.sum("orderValue").alias("total_orders_value"))
             .withColumnRenamed("userId", "id"))
    vp = vip_counts(vip).withColumnRenamed("user_id", "id")
    joined = base.join(spend, "id", "left").join(vp, "id", "left")
    total = F.col("total_orders_value")
    if compat:
        total = total * F.greatest(F.coalesce("vip_rows", F.lit(0)), F.lit(1)) * F.col("copies")
    return joined.select(
        F.col("id").alias("user_id"), "administrative_unit", "birth_number",
        total.cast("double").alias("total_orders_value"),
        F.col("vip_rows").isNotNull().alias("is_vip"))
