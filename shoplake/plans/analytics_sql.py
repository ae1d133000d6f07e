"""Reference SQL (DuckDB dialect) of the analytics jobs."""

from shoplake.operators.shop_events import ITEM_CODES
from shoplake.plans.inputs import PARSED_PAGEVIEWS_SQL

_ITEMS_TYPE = ('[{"coupon": "VARCHAR", "item_id": "VARCHAR", "item_revenue_in_usd": "DOUBLE", '
               '"price_in_usd": "DOUBLE", "quantity": "BIGINT"}]')

PARSED_SHOP_EVENTS_SQL = rf"""
SELECT CASE WHEN regexp_matches(json_extract_string(v, '$.user_id'), '^\s*[-+]?[0-9]+\s*$')
            THEN TRY_CAST(trim(json_extract_string(v, '$.user_id')) AS BIGINT) END AS user_id,
       json_extract_string(v, '$.event_name') AS event_name,
       make_timestamp(TRY_CAST(json_extract(v, '$.event_timestamp') AS BIGINT)) AS event_ts,
       json_extract_string(v, '$.device') AS device,
       json_extract_string(v, '$.geo.city') AS geo_city,
       json_extract_string(v, '$.geo.state') AS geo_state,
       json_extract_string(v, '$.traffic_source') AS traffic_source,
       TRY_CAST(json_extract(v, '$.ecommerce.purchase_revenue_in_usd') AS DOUBLE) AS purchase_revenue_in_usd,
       CAST(json_array_length(json_extract(v, '$.items')) AS INTEGER) AS item_count,
       from_json(json_extract(v, '$.items'), '{_ITEMS_TYPE}') AS items
FROM (SELECT value AS v FROM shop_events WHERE json_valid(value) AND json_type(value) = 'OBJECT')
"""

SE = f"se AS ({PARSED_SHOP_EVENTS_SQL})"

PARSE_SHOP_EVENTS_SQL = f"""WITH {SE}
SELECT user_id, event_name, event_ts, device, geo_city, geo_state, traffic_source,
       purchase_revenue_in_usd, item_count FROM se"""

REVENUE_BY_STATE_SQL = f"""WITH {SE}
SELECT geo_state, avg(purchase_revenue_in_usd) AS avg_revenue, count(*)::BIGINT AS purchases
FROM se WHERE event_name = 'finalize' GROUP BY geo_state"""

ITEM_QUANTITY_PIVOT_SQL = f"""WITH {SE}
SELECT user_id, event_ts, {", ".join(
    f"CAST(list_sum(list_transform(list_filter(items, lambda x:x.item_id = '{c}' AND x.quantity IS NOT NULL), "
    f"lambda x:x.quantity)) AS BIGINT) AS {c}" for c in ITEM_CODES)}
FROM se WHERE event_name = 'finalize'"""

LINE_ITEM_SALES_SQL = f"""WITH {SE}, it AS (SELECT CAST(event_ts AS DATE) AS order_date, user_id,
                                              unnest(items) AS item FROM se WHERE event_name = 'finalize')
SELECT order_date, user_id, sum(item.price_in_usd) AS total_price,
       sum(item.quantity)::BIGINT AS total_quantity, count(*)::BIGINT AS item_rows
FROM it GROUP BY ALL"""

USER_ITEM_SETS_SQL = f"""WITH {SE}, it AS (SELECT user_id, unnest(items).item_id AS item_id FROM se
                                             WHERE user_id IS NOT NULL)
SELECT user_id, list_sort(list(DISTINCT item_id)) AS item_ids FROM it WHERE item_id IS NOT NULL GROUP BY user_id"""

LARGE_ITEM_REVENUE_SQL = f"""WITH {SE}, l AS (SELECT user_id, event_ts,
       list_filter(items, lambda x:suffix(x.item_id, '_L')) AS large FROM se WHERE event_name = 'finalize')
SELECT user_id, event_ts, list_transform(large, lambda x:x.item_id) AS large_items,
       list_transform(large, lambda x:CAST(trunc(x.item_revenue_in_usd * 100) AS INTEGER)) AS revenue_cents
FROM l WHERE len(large) > 0"""

COUPON_USAGE_SQL = f"""WITH {SE}
SELECT user_id, event_ts, event_name,
       len(list_filter(items, lambda x:x.coupon IS NOT NULL)) > 0 AS has_coupon,
       CASE WHEN len(list_filter(items, lambda x:x.quantity IS NULL)) > 0 THEN NULL
            ELSE CAST(list_sum(list_transform(items, lambda x:x.quantity)) AS INTEGER) END AS total_quantity
FROM se WHERE len(items) > 0"""

SHOP_EVENTS_WITH_USERS_SQL = f"""WITH {SE},
     u AS (SELECT id, any_value(name) AS name, any_value(administrative_unit) AS administrative_unit
           FROM shop_users GROUP BY id)
SELECT user_id, event_name, event_ts, device, geo_city, geo_state, traffic_source,
       purchase_revenue_in_usd, item_count, u.name, u.administrative_unit
FROM se LEFT JOIN u ON u.id = se.user_id"""

PV = f"pv AS ({PARSED_PAGEVIEWS_SQL})"

HTTP_METHOD_COUNTS_SQL = f"WITH {PV} SELECT http_method, count(*)::BIGINT AS count FROM pv GROUP BY ALL"

DISTINCT_VIP_USERS_SQL = "SELECT id, count(*)::BIGINT AS rows FROM vip_users GROUP BY id"

CITY_USER_COUNTS_SQL = "SELECT city, count(DISTINCT id)::BIGINT AS users FROM shop_users GROUP BY city"

JOB_TITLE_COUNTS_SQL = """
WITH u AS (SELECT id, any_value(jobs) AS jobs FROM shop_users GROUP BY id),
     j AS (SELECT id, unnest(jobs) AS job FROM u)
SELECT job, count(DISTINCT id)::BIGINT AS users FROM j WHERE job IS NOT NULL GROUP BY job
"""

CITY_JOB_SETS_SQL = """
WITH u AS (SELECT id, any_value(city) AS city, any_value(jobs) AS jobs FROM shop_users GROUP BY id),
     j AS (SELECT city, unnest(CASE WHEN len(jobs) > 0 THEN jobs ELSE [NULL] END) AS job FROM u)
SELECT city, coalesce(list_sort(list(DISTINCT job) FILTER (WHERE job IS NOT NULL)), []) AS jobs
FROM j GROUP BY city
"""

USERS_WITH_JOB_SQL = """
WITH u AS (SELECT id, any_value(jobs) AS jobs FROM shop_users GROUP BY id)
SELECT id, jobs[1] AS first_job FROM u WHERE list_contains(jobs, 'Programátor')
"""

TOP_SPENDERS_SQL = """
WITH t AS (SELECT userId AS user_id, sum(orderValue) AS total_orders_value FROM shop_orders
           WHERE userId IS NOT NULL GROUP BY userId HAVING sum(orderValue) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY total_orders_value DESC, user_id) AS INTEGER) AS rank,
       user_id, total_orders_value
FROM t QUALIFY rank <= 100
"""

STABLE_SPLIT_COUNT_SQL = "SELECT count(*) FROM shop_orders"

APPROX_DAILY_VISITORS_EXACT_SQL = f"""WITH {PV}
SELECT CAST(ts AS DATE) AS day, count(*)::BIGINT AS pageviews, count(DISTINCT user_id)::BIGINT AS approx_users
FROM pv GROUP BY ALL"""

ORDER_VALUE_EXACT_SQL = """
SELECT count(orderValue), count(*) FILTER (WHERE orderValue IS NULL), count(*) FILTER (WHERE orderValue = 0),
       avg(orderValue), stddev_samp(orderValue), min(orderValue), max(orderValue)
FROM shop_orders
"""

LATENCY_HISTOGRAM_SQL = f"""WITH {PV},
     b AS (SELECT min(latency) AS lo, max(latency) AS hi FROM pv),
     x AS (SELECT CASE WHEN b.hi = b.lo THEN 1
                       ELSE least(CAST(floor((latency - b.lo) / ((b.hi - b.lo) / 20)) AS INTEGER) + 1, 20) END AS bin
           FROM pv, b WHERE latency IS NOT NULL),
     c AS (SELECT bin, count(*) AS n FROM x GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, b.lo + (g.bin - 1) * ((b.hi - b.lo) / 20) AS lower,
       b.lo + g.bin * ((b.hi - b.lo) / 20) AS upper, coalesce(c.n, 0)::BIGINT AS count
FROM range(1, 21) g(bin) CROSS JOIN b LEFT JOIN c ON c.bin = g.bin
"""

IMPUTE_ORDER_VALUES_SQL = """
SELECT orderId, coalesce(orderValue, (SELECT avg(orderValue) FROM shop_orders)) AS orderValue,
       CASE WHEN orderValue IS NULL THEN 1 ELSE 0 END AS orderValue_was_missing
FROM shop_orders
"""

# Methods ranked by descending count, ties in ascending text order; one-hot
# without the last slot.
ENCODE_HTTP_METHODS_SQL = f"""WITH {PV},
     c AS (SELECT http_method, count(*) AS n FROM pv WHERE http_method IS NOT NULL GROUP BY http_method),
     r AS (SELECT http_method, CAST(row_number() OVER (ORDER BY n DESC, http_method) - 1 AS INTEGER) AS idx,
                  count(*) OVER () AS k FROM c)
SELECT pv."partition", pv.event_offset, r.idx AS method_index,
       list_transform(range(0, k - 1), lambda i: CAST(CASE WHEN i = r.idx THEN 1 ELSE 0 END AS DOUBLE))
           AS method_vector
FROM pv JOIN r ON r.http_method = pv.http_method"""
