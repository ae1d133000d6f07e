"""Reference SQL (DuckDB dialect) of the table jobs."""

from shoplake.functions.features import MODEL_FEATURES
from shoplake.plans.ml_sql import TRAINING_SET_SQL

ORDERS_BY_MONTH_SQL = """
SELECT *, CAST(year(orderDate) AS INTEGER) AS order_year, CAST(month(orderDate) AS INTEGER) AS order_month
FROM shop_orders
"""

# The latest change per user (ties: non-NULL e-mail first, then the smallest
# e-mail), filling missing target e-mails and inserting new users.
MERGE_USER_EMAILS_SQL = """
WITH s AS (SELECT user_id, email, updated FROM email_updates
           QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated DESC, email IS NULL, email) = 1)
SELECT coalesce(t.user_id, s.user_id) AS user_id,
       CASE WHEN t.user_id IS NULL OR (t.email IS NULL AND s.email IS NOT NULL) THEN s.email ELSE t.email END
           AS email,
       CASE WHEN t.user_id IS NULL OR (t.email IS NULL AND s.email IS NOT NULL) THEN s.updated ELSE t.updated END
           AS updated
FROM user_emails t FULL OUTER JOIN s ON s.user_id = t.user_id
"""

VALIDATE_ORDERS_SQL = """
SELECT * FROM (VALUES
  ('valid_user', (SELECT count(*) FROM shop_orders WHERE userId IS NULL)),
  ('valid_date', (SELECT count(*) FROM shop_orders WHERE orderDate IS NULL)),
  ('valid_value', (SELECT count(*) FROM shop_orders WHERE orderValue IS NULL OR orderValue <= 0))
) t(rule, violations)
"""

CLEAN_ORDERS_SQL = """
SELECT * FROM shop_orders WHERE userId IS NOT NULL AND orderDate IS NOT NULL AND orderValue > 0
"""

REDACT_USER_CONTACTS_SQL = """
SELECT id, name, city, 'REDACTED' AS street_address, 'REDACTED' AS phone_number FROM shop_users
"""

MASK_USER_EMAILS_SQL = r"""
SELECT user_id,
       CASE WHEN email IS NULL THEN NULL WHEN contains(email, '@') THEN regexp_extract(email, '@([^@]*)$', 1)
            ELSE '' END AS email,
       updated
FROM user_emails
"""

RESTRICT_LARGE_ORDERS_SQL = "SELECT * FROM shop_orders WHERE orderValue <= 1000000"

CLEAN_TRAINING_ROWS_SQL = f"""
WITH ts AS ({TRAINING_SET_SQL})
SELECT * FROM ts
WHERE order_value IS NOT NULL
  AND ({" + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in MODEL_FEATURES)}) >= 30
"""
