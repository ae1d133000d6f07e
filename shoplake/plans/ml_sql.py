"""Reference SQL (DuckDB dialect) of the feature tables and simple model stats."""

from shoplake.functions.features import ACCENTED, PLAIN, REGIONS

_REGION = (f"replace(replace(translate(administrative_unit, '{ACCENTED}', '{PLAIN}'), ' kraj', ''), "
           "'Kraj ', '')")
_YY = "TRY_CAST(substring(birth_number, 1, 2) AS INTEGER)"
_AGE = f"(2024 - CASE WHEN {_YY} > 24 THEN {_YY} + 1900 ELSE {_YY} + 2000 END)"

USER_FEATURES_SQL = f"""
WITH u AS (SELECT id, any_value(birth_number) AS birth_number,
                  any_value(administrative_unit) AS administrative_unit
           FROM shop_users GROUP BY id),
     s AS (SELECT userId, sum(orderValue) AS total FROM shop_orders GROUP BY userId),
     v AS (SELECT DISTINCT id FROM vip_users)
SELECT u.id AS user_id, coalesce(s.total, 0.0) AS total_orders_value,
       CASE WHEN v.id IS NOT NULL THEN 1 ELSE 0 END AS is_vip,
       CASE WHEN {_AGE} <= 12 THEN 1 ELSE 0 END AS is_child,
       CASE WHEN {_AGE} BETWEEN 13 AND 18 THEN 1 ELSE 0 END AS is_teenager,
       CASE WHEN {_AGE} BETWEEN 19 AND 65 THEN 1 ELSE 0 END AS is_adult,
       CASE WHEN TRY_CAST(substring(birth_number, 3, 2) AS INTEGER) > 12 THEN 1 ELSE 0 END AS is_woman,
       {", ".join(f"CASE WHEN {_REGION} = '{r}' THEN 1 ELSE 0 END AS administrative_unit_{r}" for r in REGIONS)}
FROM u LEFT JOIN s ON s.userId = u.id LEFT JOIN v ON v.id = u.id
"""

_DOW = "(dayofweek(orderDate) + 1)"
_FLAGS = ", ".join(
    [f"CASE WHEN {_DOW} = {k} THEN 1 ELSE 0 END AS dayofweek_{k}" for k in range(2, 8)]
    + [f"CASE WHEN month(orderDate) = {k} THEN 1 ELSE 0 END AS month_{k}" for k in range(2, 13)]
    + ["CASE WHEN hour(orderDate) BETWEEN 6 AND 9 THEN 1 ELSE 0 END AS timeofday_morning",
       "CASE WHEN hour(orderDate) BETWEEN 10 AND 16 THEN 1 ELSE 0 END AS timeofday_day",
       "CASE WHEN hour(orderDate) BETWEEN 17 AND 21 THEN 1 ELSE 0 END AS timeofday_evening"])

ORDER_FEATURES_SQL = f"""
SELECT orderId AS order_id, userId AS user_id, orderValue AS order_value, {_FLAGS}
FROM shop_orders
"""

TRAINING_SET_SQL = f"""
WITH o AS ({ORDER_FEATURES_SQL}), uf AS ({USER_FEATURES_SQL})
SELECT o.*, {", ".join("uf." + c for c in ["total_orders_value", "is_vip", "is_child", "is_teenager",
                                           "is_adult", "is_woman"] + [f"administrative_unit_{r}" for r in REGIONS])}
FROM o LEFT JOIN uf ON uf.user_id = o.user_id
"""

USER_SPEND_SQL = """
WITH u AS (SELECT id, any_value(administrative_unit) AS administrative_unit,
                  any_value(birth_number) AS birth_number FROM shop_users GROUP BY id),
     s AS (SELECT userId, sum(orderValue) AS total FROM shop_orders GROUP BY userId),
     v AS (SELECT DISTINCT id FROM vip_users)
SELECT u.id AS user_id, u.administrative_unit, u.birth_number, s.total AS total_orders_value,
       v.id IS NOT NULL AS is_vip
FROM u LEFT JOIN s ON s.userId = u.id LEFT JOIN v ON v.id = u.id
"""

IMPUTE_ORDER_VALUES_SQL = """
SELECT orderId, coalesce(orderValue, (SELECT avg(orderValue) FROM shop_orders)) AS orderValue,
       CASE WHEN orderValue IS NULL THEN 1 ELSE 0 END AS orderValue_was_missing
FROM shop_orders
"""

MERGE_USER_FEATURES_SQL = f"""
WITH uf AS ({USER_FEATURES_SQL}),
     n AS (SELECT userId AS user_id, count(*)::BIGINT AS order_count FROM shop_orders
           WHERE userId IS NOT NULL GROUP BY userId)
SELECT coalesce(uf.user_id, n.user_id) AS user_id,
       {", ".join("uf." + c for c in ["total_orders_value", "is_vip", "is_child", "is_teenager",
                                      "is_adult", "is_woman"] + [f"administrative_unit_{r}" for r in REGIONS])},
       n.order_count
FROM uf FULL OUTER JOIN n ON n.user_id = uf.user_id
"""
