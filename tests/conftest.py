"""Shared fixtures: one local Spark session, the test tables, a DuckDB oracle."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("payments", "payment_feed", "payment_files", "vocab_state", "scaler_state")


def data_root() -> str:
    # The folder holding sf0.001, sf0.01 and sf0.1 must be given explicitly.
    return os.environ["TEST_DATA_DIR"]


def tables_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("payprep-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return tables_dir("sf0.001")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    return value


def rows_of(df, digits: int = 6) -> list[tuple]:
    return sorted(
        (tuple(_norm(v, digits) for v in r) for r in df.collect()),
        key=lambda t: tuple((v is None, str(v)) for v in t),
    )


def duck_rows(con, sql: str, digits: int = 6) -> list[tuple]:
    rel = con.sql(sql)
    return sorted(
        (tuple(_norm(v, digits) for v in r) for r in rel.fetchall()),
        key=lambda t: tuple((v is None, str(v)) for v in t),
    )
