"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("tick_history", "quote_messages", "quote_snapshots", "api_requests", "watchlist", "events")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="coinflux-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("coinflux-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return scale_dir("sf0.001")


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    return a == b


def assert_rows_equal(spark_df, sql: str, folder: str, key: list[str]) -> None:
    """Compare a Spark result with DuckDB SQL over the same tables, matched by ``key``."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    con = duck_views(folder)
    rel = con.sql(sql)
    assert list(rel.columns) == cols, (rel.columns, cols)
    want = [tuple(_norm(v) for v in row) for row in rel.fetchall()]
    idx = [cols.index(k) for k in key]

    def keyed(rows):
        out = {}
        for r in rows:
            k = tuple(r[i] for i in idx)
            assert k not in out, f"duplicate key {k}"
            out[k] = r
        return out

    g, w = keyed(got), keyed(want)
    assert set(g) == set(w), (sorted(set(g) - set(w), key=str)[:5], sorted(set(w) - set(g), key=str)[:5])
    for k, row in w.items():
        other = g[k]
        for c, a, b in zip(cols, other, row):
            assert _close(a, b), (k, c, a, b)
