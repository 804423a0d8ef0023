"""Stored outputs: partition replacement, the registered keyword fact, restatement
that empties vanished partitions, and the spend feed file layout."""

from __future__ import annotations

import pytest
import datetime as dt
import glob
import os
import tempfile


from adtally.sources.schemas import KEYWORD_FACT_SCHEMA
from adtally.sources.sinks import (
    FACT_COLUMNS,
    SPEND_FEED_HEADER,
    replace_months,
    write_keyword_fact,
    write_partitions,
    write_spend_feed,
)


def test_partitions_are_replaced_one_by_one_and_empty_input_keeps_them(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="daily-"), "t")
    d1, d2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    schema = "client_id string, date date, k string, v bigint"
    write_partitions(spark.createDataFrame([("a", d1, "x", 1), ("a", d2, "x", 2), ("b", d1, "x", 3)], schema),
                     path, ["client_id", "date"], ["k"])
    # a re-delivered day for client a replaces only that partition
    write_partitions(spark.createDataFrame([("a", d1, "y", 10)], schema), path, ["client_id", "date"], ["k"])
    write_partitions(spark.createDataFrame([], schema), path, ["client_id", "date"], ["k"])
    got = sorted((r["client_id"], r["date"], r["k"], r["v"]) for r in spark.read.parquet(path).collect())
    assert got == [("a", d1, "y", 10), ("a", d2, "x", 2), ("b", d1, "x", 3)]


def _fact(spark, rows):
    cols = [c.split() for c in KEYWORD_FACT_SCHEMA.split(", ")]
    full = []
    for client, keyword, clicks in rows:
        values = {"client_id": client, "campaign_id": "1", "day": dt.date(2026, 1, 1), "campaign": "c",
                  "ad_group_id": "2", "ad_group": "g", "keyword": keyword, "match_type": "EXACT", "clicks": clicks}
        full.append(tuple(values.get(name, 0 if t in ("bigint",) else 0.0 if t == "double" else None)
                          for name, t in cols))
    return spark.createDataFrame(full, KEYWORD_FACT_SCHEMA)


def test_keyword_fact_rerun_replaces_exactly_its_month(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="warehouse-"), "keyword_fact")
    write_keyword_fact(spark, _fact(spark, [("a", "k1", 1), ("b", "k2", 2)]), path, "2026-01", table="fact_t")
    write_keyword_fact(spark, _fact(spark, [("a", "k3", 3)]), path, "2026-02", table="fact_t")
    # rerun January: client b has no rows any more, its January partition becomes empty
    stored = write_keyword_fact(spark, _fact(spark, [("a", "k1", 5)]), path, "2026-01", table="fact_t")
    assert stored.columns == FACT_COLUMNS
    got = sorted((r["month"], r["client_id"], r["keyword"], r["clicks"])
                 for r in spark.table("fact_t").collect())
    assert got == [("2026-01", "a", "k1", 5), ("2026-02", "a", "k3", 3)]
    # a second identical rerun changes nothing
    write_keyword_fact(spark, _fact(spark, [("a", "k1", 5)]), path, "2026-01", table="fact_t")
    assert sorted((r["month"], r["client_id"], r["keyword"], r["clicks"])
                  for r in spark.table("fact_t").collect()) == got


def test_replace_months_leaves_other_months(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="warehouse-"), "t")
    schema = "v bigint, client_id string, month string"
    replace_months(spark, spark.createDataFrame([(1, "a", "m1"), (2, "a", "m2"), (3, "b", "m2")], schema),
                   path, ["m1", "m2"], "months_t")
    replace_months(spark, spark.createDataFrame([(9, "a", "m2")], schema), path, ["m2"], "months_t")
    got = sorted(tuple(r) for r in spark.table("months_t").select("month", "client_id", "v").collect())
    assert got == [("m1", "a", 1), ("m2", "a", 9)]


def test_spend_feed_file_layout(spark):
    feed = spark.createDataFrame(
        [("c", "111", 'Brand "A"', dt.date(2026, 2, 2), 3, 1.5, 0.0),
         ("c", "111", 'Brand "A"', dt.date(2026, 2, 1), 4, 2.254321, 1.0)],
        "client_id string, campaign_id string, ad_group string, day date, clicks bigint, cost double, "
        "conversions double")
    target = write_spend_feed(feed, tempfile.mkdtemp(prefix="feed-"), "2026-02")
    files = [f for f in glob.glob(os.path.join(target, "part-*")) if os.path.getsize(f) >= 0]
    assert len(files) == 1
    lines = open(files[0]).read().split("\n")
    assert lines[:3] == ["", "", SPEND_FEED_HEADER]
    assert lines[3] == '111,"Brand ""A""",2026-02-01,4,2.254321,1.0'
    assert lines[4] == '111,"Brand ""A""",2026-02-02,3,1.5,0.0'


def test_a_table_elsewhere_is_never_dropped(spark):
    spark.sql("CREATE TABLE taken_name (x int) USING parquet")
    try:
        spark.sql("INSERT INTO taken_name VALUES (1)")
        with pytest.raises(ValueError):
            write_keyword_fact(spark, _fact(spark, [("a", "k1", 1)]), tempfile.mkdtemp(), "2026-01", table="taken_name")
        assert spark.table("taken_name").count() == 1
    finally:
        spark.sql("DROP TABLE taken_name")


def test_two_exported_months_stay_and_earlier_results_too(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="warehouse-"), "keyword_fact")
    first = write_keyword_fact(spark, _fact(spark, [("a", "k1", 1)]), path, "2026-01", table="fact_months")
    write_keyword_fact(spark, _fact(spark, [("a", "k2", 2), ("b", "k3", 2)]), path, "2026-02", table="fact_months")
    write_keyword_fact(spark, _fact(spark, []), path, "2026-01", table="fact_months")
    assert first.count() == 1
    assert spark.table("fact_months").where("month = '2026-02'").count() == 2
