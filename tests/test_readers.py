"""Readers of landed files, on small files the tests write."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from adtally.sources.readers import (
    keep_one,
    query,
    read_action_log,
    read_daily,
    read_keyed_json,
    read_market_report,
    read_monthly,
    read_outcomes,
    union_reports,
)


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_read_daily_takes_client_and_date_from_the_path(spark):
    root = tempfile.mkdtemp(prefix="landed-")
    _write(f"{root}/alpha/campaigns/2026-01-31.csv", "campaign_id,clicks\n1,5\n2,7\n")
    _write(f"{root}/alpha/campaigns/2026-02-01.csv", "campaign_id,clicks\n1,3\n")
    _write(f"{root}/beta/campaigns/2026-02-01.csv", "campaign_id,clicks\n9,1\n")
    _write(f"{root}/beta/keywords/2026-02-01.csv", "campaign_id,clicks\n9,100\n")
    ddl = "campaign_id string, clicks bigint"
    got = sorted(tuple(r) for r in read_daily(spark, root, "campaigns", ddl).collect())
    assert got == [("1", 3, "alpha", dt.date(2026, 2, 1)), ("1", 5, "alpha", dt.date(2026, 1, 31)),
                   ("2", 7, "alpha", dt.date(2026, 1, 31)), ("9", 1, "beta", dt.date(2026, 2, 1))]
    feb = read_daily(spark, root, "campaigns", ddl, clients=["alpha"], months=["2026-02"]).collect()
    assert [(r["client_id"], r["clicks"]) for r in feb] == [("alpha", 3)]
    assert read_daily(spark, root, "campaigns", ddl, clients=["gamma"]).count() == 0


def test_read_monthly_variant_from_the_file_name(spark):
    root = tempfile.mkdtemp(prefix="landed-")
    _write(f"{root}/alpha/attribution/2026-01.csv", "campaign_id,apps\n1,2\n")
    _write(f"{root}/alpha/attribution/2026-01_linear.csv", "campaign_id,apps\n1,4\n")
    got = sorted((r["month"], r["variant"], r["apps"])
                 for r in read_monthly(spark, root, "attribution", "campaign_id string, apps bigint").collect())
    assert got == [("2026-01", "", 2), ("2026-01", "linear", 4)]


def test_market_report_defaults_and_error_bodies(spark):
    root = tempfile.mkdtemp(prefix="market-")
    _write(f"{root}/a.csv", "Keyword;Search Volume;CPC;Related Relevance\nauto loan;1000;2.5;0.5\nnoise;10;x;0.05\n")
    _write(f"{root}/b.csv", "ERROR 50 :: NOTHING FOUND\n")
    cols = {"keyword": "Keyword", "volume": "Search Volume", "cpc": "CPC", "relevance": "Related Relevance",
            "competition": "Competition"}
    rows = read_market_report(spark, root, "related", cols).collect()
    assert [(r["keyword"], r["volume"], r["cpc"], r["competition"]) for r in rows] == [("auto loan", 1000.0, 2.5, 0.0)]


def test_keyed_json_object_or_array(spark):
    root = tempfile.mkdtemp(prefix="json-")
    _write(f"{root}/registry.json", '{"123": {"name": "A", "client_id": "a"}, "456": {"name": "B", "client_id": null}}')
    _write(f"{root}/list.json", '[{"name": "C", "client_id": "c"}]')
    keyed = sorted(tuple(r) for r in read_keyed_json(spark, f"{root}/registry.json",
                                                     "name string, client_id string", "customer_id").collect())
    assert keyed == [("123", "A", "a"), ("456", "B", None)]
    listed = read_keyed_json(spark, f"{root}/list.json", "name string, client_id string", "customer_id").collect()
    assert [(r["name"], r["customer_id"]) for r in listed] == [("C", None)]
    assert read_keyed_json(spark, f"{root}/missing.json", "name string", "customer_id").count() == 0


def test_action_log_skips_corrupt_and_combined_files(spark):
    root = tempfile.mkdtemp(prefix="log-")
    _write(f"{root}/20260101T080000_bid.json",
           '{"timestamp": "2026-01-01T08:00:00", "action_type": "bid", "details": {"new": 1.2}}')
    _write(f"{root}/20260102T080000_pause.json", '{"timestamp": "2026-01-02T08:00:00", "action_')
    _write(f"{root}/combined_log.json", '{"timestamp": "2026-01-03T08:00:00", "action_type": "x"}')
    rows = read_action_log(spark, root).collect()
    assert [(r["action_type"], r["details"]) for r in rows] == [("bid", '{"new":1.2}')]


def test_outcomes_take_the_first_alias_with_rows(spark):
    root = tempfile.mkdtemp(prefix="outcomes-")
    rows = [("2026-01", "1", 3), ("2026-02", "1", 4)]
    spark.createDataFrame(rows, "MONTH string, Campaign_ID string, Apps bigint").write.parquet(f"{root}/client=old_name")
    spark.createDataFrame([("2026-02", "1", 9)], "MONTH string, Campaign_ID string, Apps bigint").write.parquet(
        f"{root}/client=new_name")
    aliases = spark.createDataFrame([("acme", "new_name", 1), ("acme", "old_name", 2)],
                                    "client_id string, alias string, priority int")
    got = sorted((r["month"], r["alias"], r["apps"]) for r in read_outcomes(spark, root, aliases).collect())
    assert got == [("2026-01", "old_name", 3), ("2026-02", "new_name", 9)]


def test_union_keep_one_and_query(spark):
    a = spark.createDataFrame([("k", 1, 2.0)], "keyword string, clicks bigint, cost double")
    b = spark.createDataFrame([("k", 1)], "keyword string, clicks bigint")
    u = union_reports([a, b, a], ["clicks", "cost"])
    assert sorted(tuple(r) for r in u.collect()) == [("k", 1, 0.0), ("k", 1, 2.0), ("k", 1, 2.0)]
    firsts = keep_one(spark.createDataFrame([("k", 2, "b"), ("k", 1, "a"), ("j", 5, "c")],
                                            "key string, seq int, v string"), ["key"], [F.col("seq")])
    assert sorted((r["key"], r["v"]) for r in firsts.collect()) == [("j", "c"), ("k", "a")]
    got = query(spark, {"t": a}, "SELECT keyword FROM t WHERE clicks >= :n", {"n": 1}).collect()
    assert [r[0] for r in got] == ["k"]


def test_filter_report_strips_client_prefixes(spark):
    from adtally.operators.rollups import filter_report

    rows = spark.createDataFrame([("c1", "ACME - Auto Loans", "auto loan", "EXACT"),
                                  ("c2", "ACME - Auto Loans", "auto loan", "PHRASE"),
                                  ("c1", "Savings", "auto savings", "BROAD")],
                                 "client_id string, campaign_name string, keyword string, match_type string")
    got = sorted(tuple(r) for r in filter_report(rows, prefixes={"c1": "ACME - "}).collect())
    assert got == [("c1", "Auto Loans", "auto loan", "EXACT"), ("c2", "ACME - Auto Loans", "auto loan", "PHRASE")]
