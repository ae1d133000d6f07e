"""The feature and masking expressions as SQL functions.

Registered as SQL-bodied temporary functions, they are inlined into the
query plan like any built-in expression (no Python at run time), so SQL
users get the same definitions as the DataFrame jobs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from shoplake.functions.features import ACCENTED, PLAIN

FUNCTIONS = {
    "email_domain": ("email STRING", "STRING", r"regexp_extract(email, '@([^@]*)$', 1)"),
    "normalize_region": ("region STRING", "STRING",
                         f"replace(replace(translate(region, '{ACCENTED}', '{PLAIN}'), ' kraj', ''), 'Kraj ', '')"),
    "birth_year": ("birth_number STRING, as_of_year INT", "INT",
                   "CASE WHEN try_cast(substring(birth_number, 1, 2) AS INT) > as_of_year % 100 "
                   "THEN try_cast(substring(birth_number, 1, 2) AS INT) + 1900 "
                   "ELSE try_cast(substring(birth_number, 1, 2) AS INT) + 2000 END"),
    "is_woman": ("birth_number STRING", "INT",
                 "CASE WHEN try_cast(substring(birth_number, 3, 2) AS INT) > 12 THEN 1 ELSE 0 END"),
    "time_of_day": ("ts TIMESTAMP", "STRING",
                    "CASE WHEN hour(ts) BETWEEN 6 AND 9 THEN 'morning' WHEN hour(ts) BETWEEN 10 AND 16 THEN 'day' "
                    "WHEN hour(ts) BETWEEN 17 AND 21 THEN 'evening' WHEN ts IS NOT NULL THEN 'night' END"),
}


def register(spark: SparkSession) -> list[str]:
    """Create the functions for this session; returns their names."""
    for name, (params, returns, body) in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    return list(FUNCTIONS)
