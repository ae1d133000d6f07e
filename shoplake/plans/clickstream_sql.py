"""Reference SQL (DuckDB dialect) stating what the clickstream jobs return.

Each constant reads views named after the raw tables and is used by the
tests to check the Spark jobs row for row.
"""

from shoplake.plans.inputs import PARSED_PAGEVIEWS_SQL, PARSED_STARS_SQL

PV = f"pv AS ({PARSED_PAGEVIEWS_SQL})"
ST = f"st AS ({PARSED_STARS_SQL})"

PARSE_PAGEVIEWS_SQL = f"WITH {PV} SELECT * FROM pv"

PARSE_STARS_SQL = f"WITH {ST} SELECT * FROM st"

HIGH_LATENCY_ALERTS_SQL = f"WITH {PV} SELECT * FROM pv WHERE latency > 2000"

SEVERE_LATENCY_ALERTS_SQL = f"WITH {PV} SELECT * FROM pv WHERE latency > 4000"

ENRICHED_LATENCY_ALERTS_SQL = f"""
WITH {PV},
     u AS (SELECT id, any_value(name) AS name, any_value(city) AS city,
                  any_value(street_address) AS street_address, any_value(phone_number) AS phone_number,
                  any_value(birth_number) AS birth_number, any_value(user_name) AS user_name,
                  any_value(administrative_unit) AS administrative_unit,
                  any_value(description) AS description
           FROM shop_users GROUP BY id)
SELECT pv.user_id, http_method, client_ip, user_agent, latency, ts, uri, u.name, u.city,
       u.street_address, u.phone_number, u.birth_number, u.user_name, u.administrative_unit,
       u.description, "partition", event_offset
FROM pv JOIN u ON u.id = pv.user_id WHERE latency > 2000
"""

VIP_PAGEVIEWS_SQL = f"""
WITH {PV}
SELECT user_id, http_method, client_ip, user_agent, latency, ts, uri, "partition", event_offset
FROM pv WHERE user_id IN (SELECT id FROM vip_users)
"""

VIP_PAGEVIEWS_COMPAT_SQL = f"""
WITH {PV}
SELECT user_id, http_method, client_ip, user_agent, latency, ts, uri, "partition", event_offset,
       CAST(row_number() OVER (PARTITION BY "partition", event_offset) AS INTEGER) AS copy_no
FROM pv JOIN vip_users v ON v.id = pv.user_id
"""

PAGEVIEW_STAR_CORRELATION_SQL = f"""
WITH {PV}, {ST}
SELECT pv.user_id, pv.http_method, pv.uri, pv.client_ip, pv.user_agent, pv.latency, st.stars,
       pv."partition" AS pv_partition, pv.event_offset AS pv_offset,
       st."partition" AS star_partition, st.event_offset AS star_offset
FROM pv JOIN st ON st.user_id = pv.user_id
WHERE epoch_us(st.ts) - epoch_us(pv.ts) > -60000000
  AND epoch_us(st.ts) - epoch_us(pv.ts) < 960000000
"""

PAGEVIEW_STAR_CORRELATION_BOUNDARY_SQL = f"""
WITH {PV}, {ST}
SELECT pv.user_id, pv.http_method, pv.client_ip, pv.user_agent, pv.latency, pv.ts, pv.uri, st.stars,
       pv."partition" AS pv_partition, pv.event_offset AS pv_offset,
       st."partition" AS star_partition, st.event_offset AS star_offset
FROM pv JOIN st ON st.user_id = pv.user_id
WHERE (epoch(date_trunc('minute', st.ts)) - epoch(date_trunc('minute', pv.ts))) / 60 BETWEEN 0 AND 15
"""

# A view at exactly a window end belongs to the window ending there.
METHOD_COUNTS_SQL = f"""
WITH {PV}
SELECT count(*)::BIGINT AS count, http_method,
       make_timestamp((ceil(epoch_us(ts) / 300000000.0) * 300000000)::BIGINT) AS WindowEnd
FROM pv GROUP BY ALL
"""

FIRST_EVENT_PER_HOUR_SQL = f"""
WITH {PV}
SELECT user_id, date_trunc('hour', ts) AS hour_start,
       arg_min(ts, (ts, "partition", event_offset)) AS ts,
       arg_min(client_ip, (ts, "partition", event_offset)) AS client_ip,
       arg_min(uri, (ts, "partition", event_offset)) AS uri
FROM pv GROUP BY ALL
"""

FIRST_EVENT_AFTER_GAP_SQL = f"""
WITH {PV}
SELECT user_id, ts, client_ip, uri, "partition", event_offset
FROM pv p
WHERE NOT EXISTS (
  SELECT 1 FROM pv q
  WHERE q.user_id = p.user_id
    AND (q.ts, q."partition", q.event_offset) < (p.ts, p."partition", p.event_offset)
    AND q.ts >= p.ts - INTERVAL 60 MINUTE)
"""

ADJUST_EVENT_TIME_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset" AS event_offset, "timestamp" AS ts FROM pageview_events),
     m AS (SELECT *, max(ts) OVER (PARTITION BY "partition" ORDER BY event_offset
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM r)
SELECT "partition", event_offset, ts,
       CASE WHEN before IS NULL THEN ts ELSE greatest(ts, before - INTERVAL 50 SECOND) END AS adjusted_ts
FROM m
"""

METHOD_COUNTS_ADJUSTED_SQL = f"""
WITH {PV},
     r AS (SELECT DISTINCT "partition", "offset" AS event_offset, "timestamp" AS ts FROM pageview_events),
     m AS (SELECT *, max(ts) OVER (PARTITION BY "partition" ORDER BY event_offset
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM r),
     a AS (SELECT "partition", event_offset,
                  CASE WHEN before IS NULL THEN ts ELSE greatest(ts, before - INTERVAL 50 SECOND) END AS adj
           FROM m)
SELECT count(*)::BIGINT AS count, http_method,
       make_timestamp((ceil(epoch_us(adj) / 300000000.0) * 300000000)::BIGINT) AS WindowEnd
FROM pv JOIN a USING ("partition", event_offset) GROUP BY ALL
"""

STARS_WITH_USERS_SQL = f"""
WITH {ST},
     u AS (SELECT id, any_value(name) AS name, any_value(city) AS city,
                  any_value(administrative_unit) AS administrative_unit FROM shop_users GROUP BY id)
SELECT st.user_id, stars, ts, CAST(floor(epoch_us(ts) / 1000000) AS BIGINT) AS ts_epoch,
       u.name, u.city, u.administrative_unit, "partition", event_offset
FROM st JOIN u ON u.id = st.user_id WHERE stars BETWEEN 1 AND 5
"""

RAW_PAGEVIEWS_ARCHIVE_COUNT_SQL = """
SELECT count(*) FROM (SELECT DISTINCT "topic", "partition", "offset" FROM pageview_events
                      WHERE json_valid(try(decode(value))) AND json_type(try(decode(value))) = 'OBJECT')
"""

HTTP_METHOD_COUNTS_SQL = f"WITH {PV} SELECT http_method, count(*)::BIGINT AS count FROM pv GROUP BY ALL"

APPROX_DAILY_VISITORS_EXACT_SQL = f"""
WITH {PV} SELECT CAST(ts AS DATE) AS day, count(*)::BIGINT AS pageviews,
                 count(DISTINCT user_id)::BIGINT AS approx_users FROM pv GROUP BY ALL
"""

PAGEVIEW_STAR_CORRELATION_EXACT_SQL = f"""
WITH {PV}, {ST}
SELECT pv.user_id, pv.http_method, pv.uri, pv.client_ip, pv.user_agent, pv.latency, st.stars,
       pv."partition" AS pv_partition, pv.event_offset AS pv_offset,
       st."partition" AS star_partition, st.event_offset AS star_offset
FROM pv JOIN st ON st.user_id = pv.user_id
WHERE epoch_us(st.ts) - epoch_us(pv.ts) BETWEEN 0 AND 900000000
"""

PAGEVIEW_QUARANTINE_SQL = r"""
SELECT "topic", "partition", event_offset, ts, v AS raw_value
FROM (SELECT DISTINCT "topic", "partition", "offset" AS event_offset, "timestamp" AS ts,
             try(decode(value)) AS v FROM pageview_events)
WHERE CASE WHEN NOT coalesce(json_valid(v), false) THEN true
           WHEN json_type(v) <> 'OBJECT' THEN true
           ELSE NOT regexp_matches(coalesce(json_extract_string(v, '$.user_id'), ''), '^\s*[-+]?[0-9]+\s*$')
      END
"""

USER_SESSIONS_SQL = f"""
WITH views AS ({PARSED_PAGEVIEWS_SQL}),
     gaps AS (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts, "partition", event_offset) AS before FROM views),
     numbered AS (SELECT *, sum(CASE WHEN before IS NULL OR ts - before > INTERVAL 60 MINUTE THEN 1 ELSE 0 END)
                            OVER (PARTITION BY user_id ORDER BY ts, "partition", event_offset) AS session FROM gaps)
SELECT user_id, min(ts) AS started, max(ts) AS ended, count(*) AS views,
       first(uri ORDER BY ts, "partition", event_offset) AS entry_uri,
       last(uri ORDER BY ts, "partition", event_offset) AS exit_uri
FROM numbered GROUP BY user_id, session
"""
