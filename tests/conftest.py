"""Shared fixtures: one local session, the test warehouses and a DuckDB comparison helper."""

from __future__ import annotations

import decimal
import glob
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from tallyspark.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "tallyspark-tests",
        master="local[*]",
        **{"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyspark-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir) -> str | None:
    path = os.path.join(data_dir, "odd")
    return path if os.path.isdir(path) else None


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``root`` registered as a view under its name."""
    con = duckdb.connect()
    for f in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, bytearray):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    """Rows as sorted tuples with decimals, floats and arrays made comparable."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same_rows(df, con, sql: str) -> None:
    got = normalized(df.collect())
    want = normalized(con.execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
