import datetime
import math
import os
import tempfile

import duckdb
import pytest

from shoplake.session import build_session

TABLES = ["shop_users", "vip_users", "products", "shop_orders", "order_items",
          "pageview_events", "star_events", "user_emails", "email_updates", "shop_events"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    extra = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    session = build_session("local[*]", "shoplake-tests", extra_conf=extra)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shoplake-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf01():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture()
def lake(tmp_path):
    return str(tmp_path / "lake")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "toArray"):
        return tuple(round(float(x), 6) for x in v.toArray())
    return v


def normalise(rows) -> list:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, con, sql: str, columns: list[str] | None = None):
    """The Spark result equals the reference SQL as a multiset of rows."""
    rel = con.sql(sql)
    if columns is None:
        columns = spark_df.columns
    assert list(rel.columns) == list(spark_df.columns), (rel.columns, spark_df.columns)
    got = normalise([tuple(r[c] for c in columns) for r in spark_df.collect()])
    want = normalise(rel.fetchall())
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)


def check_columns(df, spec: str):
    """The DataFrame has exactly the named columns with the given SQL types."""
    want = [tuple(part.strip().split(" ", 1)) for part in spec.split(",")]
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    assert got == [(n, t.lower()) for n, t in want], got
