"""Shared fixtures: a local Spark session, DuckDB over the stored tables, and a frame comparer."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ["readings", "impressions", "forecast_files", "net_inputs", "net_params"]


REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    os.environ["PYTHONPATH"] = REPO + os.pathsep + os.environ.get("PYTHONPATH", "")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("moodrank-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="moodrank-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf001):
    return duck_over(sf001)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat(sep=" ")
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    return v


def _records(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    pdf = pdf.astype(object).where(pd.notnull(pdf), None)
    return [tuple(_norm(v) for v in row) for row in pdf[cols].itertuples(index=False, name=None)]


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def sort_key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str] | None = None, rel: float = 1e-6, abs_: float = 1e-9):
    """Compare a Spark result with expected rows on the expected columns, order-free."""
    cols = list(expected.columns)
    got = spark_df.select(*cols).toPandas()
    a = _records(got, cols)
    b = _records(expected, cols)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    order = [cols.index(k) for k in key] if key else list(range(len(cols)))

    def k(row):
        return sort_key([row[i] for i in order] + list(row))

    a.sort(key=k)
    b.sort(key=k)
    for x, y in zip(a, b):
        assert _close(x, y, rel, abs_), f"row mismatch:\n spark {x}\n  want {y}"


def assert_matches_sql(spark_df, con, sql: str, key: list[str] | None = None, rel: float = 1e-6, abs_: float = 1e-9):
    expected = con.execute(sql).df()
    assert_same_rows(spark_df, expected, key, rel, abs_)
