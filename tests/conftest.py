"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from quarry.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=8, extra={"spark.ui.showConsoleProgress": "false"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    for f in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM '{f}'")
    return con


def normalise(rows) -> list[tuple]:
    """Rows as sortable tuples, doubles rounded to 6 decimals, lists as tuples."""
    out = []
    for r in rows:
        vals = []
        for v in tuple(r):
            if isinstance(v, float):
                v = round(v, 6)
            elif isinstance(v, list):
                v = tuple(v)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)
