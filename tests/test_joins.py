"""Size-checked broadcast: the join strategy changes with the bound, the rows never do."""

from __future__ import annotations

import contextlib
import io

from adtally.functions.joins import small_side


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _join(spark, max_rows):
    big = spark.createDataFrame([(f"c{i % 5}", i) for i in range(2000)], "client_id string, n int")
    side = spark.createDataFrame([(f"c{i}", float(i)) for i in range(4)] + [(None, 9.0)],
                                 "client_id string, cpa double")
    return big.join(small_side(side, "test_side", max_rows), "client_id", "left")


def test_small_side_broadcasts_within_bound_and_shuffles_beyond(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        within = _join(spark, 5)
        beyond = _join(spark, 4)
        within.collect()
        beyond.collect()
        assert "BroadcastHashJoin" in _plan(within)
        assert "BroadcastHashJoin" not in _plan(beyond)
        rows = lambda df: sorted((r["client_id"], r["n"], r["cpa"]) for r in df.collect())
        assert rows(within) == rows(beyond)
        got = rows(within)
        assert len(got) == 2000
        assert sum(1 for r in got if r[2] is None) == 400
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
