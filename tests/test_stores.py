"""Stored runs over the small odd tables: layout of the written partitions, reruns
that leave the store unchanged, report documents and the appended action log."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from adtally import stores
from adtally.stores import (
    store_anomaly_report,
    store_daily_ingest,
    store_dashboard,
    store_monthly_rollup,
    store_social_dashboard,
    store_table,
    store_weekly_change_plan,
    store_weekly_recommendations,
)
from tests.conftest import ODD


def test_daily_ingest_layout_and_rerun(spark, scale_roots):
    root = scale_roots[ODD]
    store = tempfile.mkdtemp(prefix="store-")
    days = ("2026-01-30", "2026-02-02")
    first = sorted(tuple(r) for r in store_daily_ingest(spark, root, store, *days).collect())
    assert {name for name in os.listdir(store)} >= {"campaigns", "keywords", "click_records", "search_terms", "social"}
    client_dirs = [d for d in os.listdir(os.path.join(store, "campaigns")) if d.startswith("client_id=")]
    assert client_dirs and all(d2.startswith("date=")
                               for d2 in os.listdir(os.path.join(store, "campaigns", client_dirs[0]))
                               if not d2.startswith((".", "_")))
    second = sorted(tuple(r) for r in store_daily_ingest(spark, root, store, *days).collect())
    assert first == second
    stored = spark.read.parquet(os.path.join(store, "click_records"))
    assert stored.count() == stored.select("client_id", "gclid").distinct().count()


def test_dashboard_store_writes_datasets_and_manifest(spark, scale_roots):
    store = tempfile.mkdtemp(prefix="store-")
    totals = store_dashboard(spark, scale_roots[ODD], store, ["2026-02"])
    for name in ("campaigns", "keywords", "search_terms", "channels", "devices", "locations", "daily_series"):
        stored = spark.read.parquet(os.path.join(store, name))
        assert stored.count() > 0, name
    for client in os.listdir(os.path.join(store, "keywords")):
        if client.startswith("client_id="):
            for month in os.listdir(os.path.join(store, "keywords", client)):
                files = [f for f in os.listdir(os.path.join(store, "keywords", client, month))
                         if f.endswith(".parquet")]
                assert len(files) == 1, (client, month, files)
    kw = spark.read.parquet(os.path.join(store, "keywords"))
    want = totals.where(F.col("dataset") == "keywords").agg(F.sum("rows")).first()[0]
    assert kw.count() == want
    assert spark.read.parquet(os.path.join(store, "month_manifest")).count() > 0


def test_anomaly_documents_hold_at_most_the_leading_anomalies(spark, scale_roots):
    store = tempfile.mkdtemp(prefix="store-")
    summary = store_anomaly_report(spark, scale_roots[ODD], store)
    docs = spark.read.json(os.path.join(store, "anomaly_report"))
    assert docs.count() == summary.count()
    sizes = docs.select(F.size("campaign_anomalies").alias("c"), F.size("keyword_anomalies").alias("k")).collect()
    assert all((r["c"] or 0) <= 20 and (r["k"] or 0) <= 15 for r in sizes)


def test_change_log_is_appended(spark, scale_roots):
    store = tempfile.mkdtemp(prefix="store-")
    plan = store_weekly_change_plan(spark, scale_roots[ODD], store, "2026-04-06 08:00:00")
    store_weekly_change_plan(spark, scale_roots[ODD], store, "2026-04-13 08:00:00")
    log = spark.read.json(os.path.join(store, "action_log"))
    assert log.count() == 2 * plan.count()
    assert set(log.columns) >= {"timestamp", "action_type", "details", "client_id"}


def test_stored_table_replaces_only_delivered_partitions(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="store-"), "t")
    rows = lambda *r: spark.createDataFrame(r, "client_id string, date string, n int")
    store_table(spark, rows(("007", "2026-01-01", 1), ("007", "2026-01-02", 2)), path, ["client_id", "date"])
    again = store_table(spark, rows(("007", "2026-01-02", 3)), path, ["client_id", "date"])
    store_table(spark, rows(("007", "2026-01-02", 3)).limit(0), path, ["client_id", "date"])
    assert [tuple(r) for r in again.collect()] == [("007", "2026-01-02", 3)]
    stored = spark.read.schema("n int, client_id string, date string").parquet(path)
    assert {tuple(r) for r in stored.collect()} == {(1, "007", "2026-01-01"), (3, "007", "2026-01-02")}


def test_rollup_and_social_stores(spark, scale_roots):
    store = tempfile.mkdtemp(prefix="store-")
    campaigns = store_monthly_rollup(spark, scale_roots[ODD], store)
    assert spark.read.parquet(os.path.join(store, "campaigns")).count() == campaigns.count() > 0
    assert {"daily_series", "keywords"} <= set(os.listdir(store))
    social = tempfile.mkdtemp(prefix="store-")
    store_social_dashboard(spark, scale_roots[ODD], social)
    keys = [r.client_key for r in spark.read.parquet(os.path.join(social, "month_manifest")).collect()]
    assert keys and all(k.endswith("__meta") for k in keys)


def test_recommendations_of_a_large_client_fill_several_documents(spark, scale_roots, monkeypatch):
    monkeypatch.setattr(stores, "DOCUMENT_ITEMS", 5, raising=False)
    store = tempfile.mkdtemp(prefix="store-")
    summary = {r["client_id"]: r for r in store_weekly_recommendations(spark, scale_roots[ODD], store).collect()}
    docs = spark.read.json(os.path.join(store, "weekly_recommendations")).collect()
    kinds = [k for k in ("opportunities", "negatives", "bid_changes", "structure", "competitors") if k in docs[0]]
    most = max(r[k] for r in summary.values() for k in kinds)
    assert most > 20 and max(len(d[k] or []) for d in docs for k in kinds) < most
    assert sum(d["summary"] is not None for d in docs) == len(summary)
    for client, row in summary.items():
        for kind in kinds:
            assert sum(len(d[kind] or []) for d in docs if str(d["client_id"]) == client) == row[kind]
