"""Shared fixtures: one local Spark session, the sample tables and a DuckDB
connection with the same tables registered as views.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from adtally.session import build_session
from adtally.sources.schemas import SCHEMAS

SCALE = "sf0.01"
# The small copy of the tables with NULLs, repeated rows and repeated keys.
ODD = "odd"


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="adtally-test-ckpt-")
        session.conf.set("spark.checkpoint.dir", folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], SCALE)


def duck_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every stored table under ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(data_root):
    con = duck_over(data_root)
    yield con
    con.close()


@pytest.fixture(scope="session")
def scale_roots() -> dict[str, str]:
    base = os.environ["TEST_DATA_DIR"]
    return {SCALE: os.path.join(base, SCALE), ODD: os.path.join(base, ODD)}


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(records: list[tuple]) -> list[tuple]:
    return [tuple(_norm_value(v) for v in r) for r in records]


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6f}" if isinstance(v, float) else str(v)) for v in row)


def assert_same_rows(spark_df, duck_rel, float_tol: float = 1e-6):
    """Compare a Spark result with a DuckDB result as multisets of rows, columns by
    position and name, floats within a relative tolerance."""
    s_cols = spark_df.columns
    d_cols = [c[0] for c in duck_rel.description]
    assert s_cols == d_cols, f"columns differ:\n spark {s_cols}\n duck  {d_cols}"
    s_rows = sorted(_rows([tuple(r) for r in spark_df.collect()]), key=_sort_key)
    d_rows = sorted(_rows(duck_rel.fetchall()), key=_sort_key)
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} duck {len(d_rows)}"
    for i, (a, b) in enumerate(zip(s_rows, d_rows)):
        for col, x, y in zip(s_cols, a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"row {i} col {col}: {x} != {y}\n{a}\n{b}"
                    continue
                assert math.isclose(float(x), float(y), rel_tol=float_tol, abs_tol=float_tol), \
                    f"row {i} col {col}: {x} != {y}\n{a}\n{b}"
            else:
                assert x == y, f"row {i} col {col}: {x!r} != {y!r}\n spark {a}\n duck  {b}"
