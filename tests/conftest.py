"""Shared fixtures: one local Spark session and the test data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from geotally.session import build_session

TABLES = ["trace_lines", "interaction_writes", "report_bodies", "gazetteer_lines",
          "border_files"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("geotally-tests", master="local[8]", shuffle_partitions=8,
                            conf={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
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


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


@pytest.fixture
def out_dir():
    return tempfile.mkdtemp(prefix="geotally-test-")


def canon(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    """Rows as sorted tuples with floats rounded and nulls unified."""
    def cell(v):
        if v is None or v is pd.NA:
            return "None"
        if isinstance(v, float):
            return "nan" if math.isnan(v) else repr(round(v, 9))
        if isinstance(v, datetime.datetime) and v.time() == datetime.time(0):
            return v.date().isoformat()
        return str(v)
    return sorted(tuple(cell(v) for v in row) for row in df[cols].itertuples(index=False))


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    cols = list(expected.columns)
    assert sorted(got.columns) == sorted(cols)
    g, e = canon(got, cols), canon(expected, cols)
    assert len(g) == len(e)
    assert g == e
