"""Shared fixtures: one local Spark session, the test tables and a DuckDB checker."""

from __future__ import annotations

import math
import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
# Python workers import the package too.
os.environ["PYTHONPATH"] = REPO + os.pathsep + os.environ.get("PYTHONPATH", "")
if REPO not in sys.path:
    sys.path.insert(0, REPO)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    from chronoweave.context import build_session

    scratch = tempfile.mkdtemp(prefix="chronoweave-test-")
    session = build_session("local[4]", app="chronoweave-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": scratch})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def table_dir(request) -> str:
    """The regular tables, and the small copy with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck(base_dir: str):
    import duckdb

    from chronoweave.sources.tables import SCHEMAS

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in list(SCHEMAS) + ["customer"]:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    import datetime

    import numpy as np
    import pandas as pd

    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v) is True:
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating, float)):
        return round(float(v), 6)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def assert_same_rows(df, con, sql: str):
    """The Spark result equals the DuckDB result as a multiset of rows (floats to 6 places)."""
    columns = df.columns
    got = rows_of([r.asDict(recursive=True) for r in df.collect()], columns)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    exp = rows_of([dict(zip(names, r)) for r in rel.fetchall()], columns)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for i, (a, b) in enumerate(zip(got, exp)):
        assert a == b, f"first difference at sorted row {i}:\n spark  {a}\n duckdb {b}"
