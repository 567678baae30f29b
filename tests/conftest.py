"""Shared fixtures: one local Spark session, the sample-table folder, and a
DuckDB comparison helper."""

from __future__ import annotations

import datetime
import glob
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from linkrank.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="linkrank-tests", shuffle_partitions=4)
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="linkrank-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="linkrank-test-")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(f)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{f}'")
    return con


def _norm(v, digits: int):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _sort_key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else x) for x in row)


def assert_frames_match(got: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6,
                        abs_tol: float = 1e-9, ordered: bool = False) -> None:
    """Same columns and rows; floats equal within tolerance; any row order unless ``ordered``."""
    assert list(got.columns) == list(expected.columns)
    g = [tuple(_norm(x, 9) for x in r) for r in got.itertuples(index=False)]
    e = [tuple(_norm(x, 9) for x in r) for r in expected.itertuples(index=False)]
    assert len(g) == len(e)
    if not ordered:
        g, e = sorted(g, key=repr), sorted(e, key=repr)
        if any(isinstance(x, float) for r in g[:1] for x in r):
            g, e = sorted(g, key=_sort_key), sorted(e, key=_sort_key)
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (a, b)
                assert abs(x - y) <= max(abs_tol, rel * abs(y)), (a, b)
            elif isinstance(x, tuple):
                assert len(x) == len(y) and all(
                    (abs(p - q) <= max(abs_tol, rel * abs(q))) if isinstance(p, float) else p == q
                    for p, q in zip(x, y)), (a, b)
            else:
                assert x == y, (a, b)
