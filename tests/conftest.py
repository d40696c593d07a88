"""Shared fixtures: one local Spark session, the stored tables and DuckDB views over them."""

from __future__ import annotations

import math
import os
import sys
from pathlib import Path

import duckdb
import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from tidewater.session import build_session  # the package lives one folder up

TABLES = ["aquaculture_wide", "country_names", "farmed_fish_output", "capture_fish_output", "seafood_output",
          "seafood_supply", "ocean_obs_raw", "ocean_obs_arrays", "ocean_obs_reviewed", "bulletin_pages", "landing_files", "file_ledger"]


def data_root() -> Path:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(value)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8, app_name="tidewater-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables_dir(request) -> str:
    folder = data_root() / request.param
    if not folder.exists():
        pytest.skip(f"no {request.param} tables")
    return str(folder)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.001")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(tables_dir):
    con = duck_for(tables_dir)
    yield con
    con.close()


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "")
        return (2, float(f"{v:.6g}"))
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, (int,)):
        return (2, float(v))
    if isinstance(v, (list, tuple)):
        return (5, tuple(_key(x) for x in v))
    return (4, str(v))


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, columns: list[str] | None = None) -> None:
    """Equal as multisets of rows, floats to about nine significant digits, NaN equal to NaN."""
    got = [tuple(r) for r in actual]
    want = [tuple(r) for r in expected]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    got.sort(key=lambda r: tuple(_key(v) for v in r))
    want.sort(key=lambda r: tuple(_key(v) for v in r))
    for i, (g, w) in enumerate(zip(got, want)):
        assert all(_same(x, y) for x, y in zip(g, w)), f"row {i}: {g} != {w} (columns {columns})"


def compare_with_sql(df, con, sql: str) -> None:
    """Run ``sql`` on DuckDB and compare with the DataFrame, columns by name."""
    rel = con.sql(sql)
    assert sorted(rel.columns) == sorted(df.columns), f"{rel.columns} vs {df.columns}"
    expected = con.sql(f"SELECT {', '.join(chr(34) + c + chr(34) for c in df.columns)} FROM ({sql})").fetchall()
    assert_same_rows(df.collect(), expected, df.columns)
