"""Shared fixtures: a local Spark session, the test-data folders and DuckDB for stated SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

PROJECT_TABLES = [
    "employee_events",
    "employee_events_v2",
    "legacy_export",
    "key_lookups",
    "name_lookups",
    "departments",
    "report_dates",
]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tidemark-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tidemark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return data_dir("odd")


def duck(base_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in PROJECT_TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def cell(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, float):
        return repr(round(v, 6))
    return str(v)


def rows_of(rows) -> list[tuple]:
    """Order-free, type-tolerant form of result rows (multiset as a sorted list)."""
    return sorted(tuple(cell(v) for v in r) for r in rows)


def assert_same_rows(df, sql: str, base_dir: str):
    got = rows_of(tuple(r) for r in df.collect())
    res = duck(base_dir).execute(sql)
    cols = [d[0] for d in res.description]
    want = rows_of(res.fetchall())
    assert df.columns == cols
    assert len(got) == len(want)
    assert got == want
