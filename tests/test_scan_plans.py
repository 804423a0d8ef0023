"""The stored-table scans receive the jobs' filters and read only the fields they use."""

from __future__ import annotations

import contextlib
import datetime
import io
import itertools
import re

import pytest
from pyspark.sql import functions as F

from adtally.operators.anomalies import weekday_modifiers_job
from adtally.operators.reports import kpi_timeseries_job
from adtally.operators.rollups import load_counts_job
from adtally.plans.rules import keyword_window
from adtally.sources import ingest
from adtally.sources.ingest import campaign_daily_micros, in_month, keyword_daily_micros
from adtally.sources.schemas import SCHEMAS
from adtally.sources.tables import Tables


def _plan(df) -> list[str]:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    # show the whole read schema instead of its first 100 characters
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    out = io.StringIO()
    try:
        with contextlib.redirect_stdout(out):
            df.explain()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    return out.getvalue().splitlines()


def _scans(df) -> list[str]:
    return [line for line in _plan(df) if "FileScan" in line]


def test_keyword_window_filters_reach_the_scan(spark, data_root):
    t = Tables(spark, data_root)
    scans = _scans(keyword_window(keyword_daily_micros(t.keyword_report), "2026-03-31", 30))
    assert len(scans) == 1
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", scans[0]).group(1)
    assert "GreaterThanOrEqual(date,2026-03-01)" in pushed and "LessThan(date,2026-03-31)" in pushed


def test_campaign_daily_scan_skips_impression_shares(spark, data_root):
    t = Tables(spark, data_root)
    scans = _scans(campaign_daily_micros(t.campaign_report, t.account_registry))
    report = [s for s in scans if "campaign_report" in s]
    assert report
    for scan in report:
        schema = re.search(r"ReadSchema: (\S+)", scan).group(1)
        assert "cost_micros" in schema and "impression_share" not in schema


@pytest.mark.parametrize("job, first, last", [(kpi_timeseries_job, "2026-01-01", "2026-03-31"),
                                              (weekday_modifiers_job, "2026-03-02", "2026-03-31"),
                                              ])
def test_campaign_report_scan_gets_the_date_range(spark, data_root, job, first, last):
    report = [s for s in _scans(job(spark, data_root)) if "campaign_report" in s]
    assert report
    for scan in report:
        pushed = re.search(r"PushedFilters: \[(.*?)\], ReadSchema", scan).group(1)
        assert f"GreaterThanOrEqual(segments.date,{first})" in pushed and f"LessThanOrEqual(segments.date,{last})" in pushed


def test_invalid_dates_within_a_month_are_rejected(spark):
    """Records with made-up dates."""
    days = ["2026-02-01", "2026-02-28", "2026-02-30", "2026-02-1", "2026-03-01", "2026-01-31", "", None]
    report = spark.createDataFrame(
        [("1", (7, "c", "ENABLED", "SEARCH"), (1, 1, 1, 1.0, *[None] * 6), (d, "MOBILE", "SEARCH"), None) for d in days],
        SCHEMAS["campaign_report"])
    registry = spark.createDataFrame([], SCHEMAS["account_registry"])
    got = campaign_daily_micros(in_month(report, "2026-02"), registry).collect()
    assert sorted(str(r.date) for r in got) == ["2026-02-01", "2026-02-28"]


def test_clicks_are_spread_over_tasks_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(ingest, "TASK_ROWS", 10, raising=False)
    # Made-up clicks, each delivered twice; the later delivery has the city.
    given = spark.range(400).select(F.concat(F.lit("click-"), (F.col("id") % 200).cast("string")).alias("gclid"),
                                    F.concat(F.lit("client-"), (F.col("id") % 2).cast("string")).alias("client_id"),
                                    F.timestamp_seconds("id").alias("landed_at"),
                                    F.when(F.col("id") >= 200, "Bern").alias("city"))
    texts = [*ingest.KW6, "network", "region", "country"]
    clicks = given.select("*", F.lit("2026-01-01").cast("date").alias("date"), *[F.lit("x").alias(c) for c in texts])
    kept = ingest.ingest_click_records(clicks).withColumn("task", F.spark_partition_id()).collect()
    assert len(kept) == len({r.gclid for r in kept}) == 200 and {r.city for r in kept} == {"Bern"}
    assert max(sum(r.task == task for r in kept) for task in {r.task for r in kept}) < 40


def _click_campaigns(spark, root):
    return ingest.ingest_click_records(Tables(spark, root).ad_clicks).select("client_id", "gclid", "campaign_id")


@pytest.mark.parametrize("job", [_click_campaigns])
def test_jobs_that_use_only_the_campaign_of_clicks_read_no_other_texts(spark, data_root, job):
    clicks = [s for s in _scans(job(spark, data_root)) if "ad_clicks.parquet" in s]
    assert clicks
    for scan in clicks:
        schema = re.search(r"ReadSchema: (\S+)", scan).group(1)
        assert "campaign_id" in schema and "ad_group" not in schema and "city" not in schema


def test_a_click_keeps_the_columns_of_one_delivery(spark):
    """Made-up clicks whose deliveries landed at one moment, with missing ids, campaigns and cities."""
    texts = [None, "a", "b"]
    rows = [(gclid, client, None if day is None else datetime.date(2026, 1, day), campaign, name, group, None, None, None,
             "SEARCH", city, None, None, datetime.datetime(2026, 1, 3, tzinfo=datetime.timezone.utc))
            for i, (day, campaign, name, group, city) in enumerate(itertools.product([None, 1, 2], texts, texts, texts, texts))
            for gclid, client in [(None if i % 7 == 0 else f"g{i % 7}", None if i % 5 == 0 else "c")]]
    clicks = spark.createDataFrame(rows, SCHEMAS["ad_clicks"])
    rank = lambda row: [(v is not None, v or "") if not isinstance(v, datetime.date) else (True, str(v)) for v in row[2:13]]
    latest = {}
    for row in rows:
        latest[row[:2]] = max(latest.get(row[:2], row), row, key=rank)
    got = ingest.ingest_click_records(clicks).select(clicks.columns[:13]).collect()
    assert len(got) == len(latest) and {tuple(r) for r in got} == {row[:13] for row in latest.values()}


def test_clicks_to_count_are_not_sorted_while_they_are_read(spark, data_root):
    plan = _plan(load_counts_job(spark, data_root))
    above = [plan[i - 1] for i, line in enumerate(plan) if "FileScan" in line and "ad_clicks.parquet" in line]
    assert above and all("Exchange hashpartitioning(client_id" in line for line in above)


@pytest.mark.parametrize("table", ["campaign_report", "keyword_report", "ad_clicks", "search_term_report"])
def test_rows_to_count_are_dealt_before_they_are_aggregated(spark, data_root, table):
    plan = _plan(load_counts_job(spark, data_root))
    scans = [i for i, line in enumerate(plan) if "FileScan" in line and f"{table}.parquet" in line]
    assert scans
    for i in scans:
        steps = [re.search(r"[A-Z]\w+", line).group() for line in plan[i - 1::-1]]
        assert not [step for step in steps[:steps.index("Exchange")] if step.endswith("Aggregate") or step == "Sort"]
