"""Shared fixtures: one local Spark session, the landed test tables, a DuckDB comparer."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

FEED_TABLES = ("meter_readings", "weather_readings", "device_readings", "grid_readings", "tariff_records")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="wattwise-test-")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("wattwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", work)
        s.sparkContext.setCheckpointDir(work)
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="wattwise-case-")


def duck(feed_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{feed_dir}/{t}.parquet', union_by_name=true)")
    return con


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        v = v.replace(tzinfo=None) - (v.utcoffset() or __import__("datetime").timedelta(0))
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, "nan") if isinstance(v, float) and math.isnan(v) else (2, str(_norm(v))) for v in row)


def same(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    return _norm(a) == _norm(b)


def assert_rows_equal(got: list[tuple], want: list[tuple], ordered: bool = False):
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"row {i} widths differ"
        for j, (x, y) in enumerate(zip(g, w)):
            assert same(x, y), f"row {i} col {j}: {x!r} != {y!r}\n got {g}\nwant {w}"


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(r) for r in con.execute(sql).fetchall()]
