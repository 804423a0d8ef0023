"""Every job that has reference SQL returns the same rows as that SQL run by DuckDB
over the same tables: the sample tables and the small copy with NULLs, repeated
rows and repeated keys."""

from __future__ import annotations

import pytest

from adtally.catalog import JOBS
from adtally.oracle import ORACLE_SQL
from tests.conftest import ODD, SCALE, assert_same_rows, duck_over

_CONNECTIONS: dict[str, object] = {}


@pytest.mark.parametrize("scale", [SCALE, ODD])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, scale_roots, scale, name, monkeypatch):
    root = scale_roots[scale]
    if name.startswith("ingest_") or name.endswith("_refresh"):
        # Thousands of small folders; test_stores.py tests how they are written.
        monkeypatch.setattr("adtally.stores.write_partitions", lambda *args, **kwargs: None)
    if root not in _CONNECTIONS:
        _CONNECTIONS[root] = duck_over(root)
    result = JOBS[name](spark, root)
    expected = _CONNECTIONS[root].sql(ORACLE_SQL[name])
    assert_same_rows(result, expected)
