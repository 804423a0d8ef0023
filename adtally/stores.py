"""Stored runs: the daily ingest, the dashboard refresh, the monthly click
attribution, the weekly reports and the action log, each writing its outputs under
a ``store`` folder the way downstream readers expect them.

The query functions elsewhere return DataFrames; these functions add how the outputs are
stored: dynamic partition overwrite by client and day or month (an empty
result leaves what is stored, a re-delivered day or rerun month replaces only its
own partitions), fixed column order, and JSON documents per client for reports.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.exprs import month_key
from adtally.functions.joins import small_side
from adtally.functions.windows import top_k
from adtally.operators.accounts import conversion_audit
from adtally.operators.anomalies import (
    anomaly_daily,
    anomaly_monthly_keywords,
    anomaly_summary,
    campaign_anomalies,
    campaign_health,
    detect_trends,
    keyword_anomalies,
)
from adtally.operators.attribution import (
    attribute_clicks_by_month,
    campaign_attribution,
    keyword_attribution,
    match_stats,
)
from adtally.operators.outcomes import daily_keyword_allocation
from adtally.operators.recommend import (
    bid_recommendations,
    competitor_insights,
    keyword_opportunities,
    keyword_performance_of,
    negative_suggestions,
    recommendation_summary,
    search_term_performance_of,
    structure_recommendations,
)
from adtally.operators.rollups import (
    dashboard_datasets,
    dashboard_totals,
    daily_timeseries,
    month_manifest,
    monthly_campaigns,
    monthly_keywords,
    social_monthly,
)
from adtally.plans.changes import action_log_entries, weekly_change_plan_of
from adtally.sources.ingest import (
    campaign_daily_micros,
    client_for_customer,
    ingest_campaign_daily,
    ingest_click_records,
    ingest_keyword_daily,
    ingest_search_terms,
    ingest_social_insights,
    keyword_daily_micros,
)
from adtally.sources.sinks import append_action_log, stage, write_partitions, write_report
from adtally.session import new_run_folder
from adtally.sources.tables import Tables


def _path(store: str, name: str) -> str:
    return os.path.join(store, name)


def _between(df: DataFrame, start: str | None, end: str | None, col: str = "date") -> DataFrame:
    if start:
        df = df.where(F.col(col) >= F.to_date(F.lit(start)))
    if end:
        df = df.where(F.col(col) <= F.to_date(F.lit(end)))
    return df


def store_table(spark: SparkSession, df: DataFrame, path: str, keys: list[str], sort: list[str] | None = None,
                files: int | None = None) -> DataFrame:
    """Replace the partitions of ``path`` that ``df`` has rows for and return these rows.

    A key ``month`` that ``df`` lacks is taken from ``date``. The rows come from their staged copy, so they
    keep their types and stay readable when a later run replaces the partitions.
    """
    rows = stage(spark, df, os.path.basename(path))
    stored = rows if set(keys) <= set(rows.columns) else rows.withColumn("month", month_key("date"))
    write_partitions(stored, path, keys, sort, files)
    return rows


def store_daily_ingest(spark: SparkSession, root: str, store: str, start: str | None = None,
                       end: str | None = None) -> DataFrame:
    """Load the report days in ``[start, end]`` (all when not given) and return the rows
    stored per client, date and dataset for those days.

    Campaigns, keywords and click records go to one partition per client and date
    (a click landing late goes to its own click date); search terms to one per
    client and month; social insights to one per client, month and breakdown. The
    date range is a filter on the click and report dates, so the scans skip the
    other days' row groups.
    """
    t = Tables(spark, root)
    daily = {
        "campaigns": _between(ingest_campaign_daily(t.campaign_report, t.account_registry), start, end),
        "keywords": ingest_keyword_daily(_between(t.keyword_report, start, end)),
        "click_records": _between(ingest_click_records(t.ad_clicks), start, end),
    }
    for name, df in daily.items():
        write_partitions(df, _path(store, name), ["client_id", "date"], ["campaign_id"])
    terms = ingest_search_terms(_between(t.search_term_report, start, end))
    write_partitions(terms.withColumn("month", month_key("date")), _path(store, "search_terms"),
                     ["client_id", "month"], ["campaign_id"])
    social = _between(ingest_social_insights(t.social_report), start, end)
    write_partitions(social.withColumn("month", month_key("date")), _path(store, "social"),
                     ["client_id", "month", "breakdown"], ["campaign_id"])
    counts = None
    for name in daily:
        c = (_between(spark.read.parquet(_path(store, name)), start, end).groupBy("client_id", "date")
             .agg(F.count(F.lit(1)).alias("rows")).withColumn("dataset", F.lit(name)))
        counts = c if counts is None else counts.unionByName(c)
    return counts


# Column order of each stored dashboard dataset.
DASHBOARD_ORDER = {
    "campaigns": ["month", "campaign_id", "campaign_name", "impressions", "clicks", "cost", "conversions"],
    "keywords": ["month", "campaign_id", "campaign_name", "ad_group_id", "ad_group_name", "keyword", "match_type",
                 "impressions", "clicks", "cost", "conversions"],
    "search_terms": ["month", "search_term", "campaign_id", "campaign_name", "ad_group_id", "ad_group_name",
                     "keyword", "match_type", "impressions", "clicks", "cost", "conversions"],
    "channels": ["month", "network", "impressions", "clicks", "cost", "conversions"],
    "devices": ["month", "device", "impressions", "clicks", "cost", "conversions"],
    "locations": ["month", "location", "clicks"],
}


def store_dashboard(spark: SparkSession, root: str, store: str, months: list[str] | None = None) -> DataFrame:
    """Write each monthly dashboard dataset and the daily campaign series, one file per
    client and month in a fixed column order, and the per-client month manifest.
    ``months`` limits the refresh to those months. A month without rows keeps its
    earlier files. Returns the dashboard totals of the refreshed months."""
    t = Tables(spark, root)
    datasets = dashboard_datasets(spark, root)
    if months:
        datasets = {name: df.where(F.col("month").isin(months)) for name, df in datasets.items()}
    for name, df in datasets.items():
        cols = [c for c in DASHBOARD_ORDER[name] if c in df.columns]
        datasets[name] = stage(spark, df, name)
        write_partitions(datasets[name].select("client_id", *cols), _path(store, name),
                         ["client_id", "month"], cols[1:2], files=1)
    series = daily_timeseries(campaign_daily_micros(t.campaign_report, t.account_registry)).withColumn(
        "month", month_key("date"))
    if months:
        series = series.where(F.col("month").isin(months))
    write_partitions(series, _path(store, "daily_series"), ["client_id", "month"], ["date"], files=1)
    (month_manifest(campaign_daily_micros(t.campaign_report, t.account_registry), t.social_report)
     .write.mode("overwrite").parquet(_path(store, "month_manifest")))
    return dashboard_totals(datasets)


def store_social_dashboard(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Write the six social breakdown reports, one file per client, breakdown and month, and the
    manifest of the months that hold social data."""
    t = Tables(spark, root)
    monthly = store_table(spark, social_monthly(ingest_social_insights(t.social_report)), _path(store, "social_monthly"),
                          ["client_id", "breakdown", "month"], ["dim"], files=1)
    no_search = spark.createDataFrame([], "client_id string, date date")
    month_manifest(no_search, t.social_report).write.mode("overwrite").parquet(_path(store, "month_manifest"))
    return monthly


def store_monthly_rollup(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Write the monthly campaign totals, the daily series and the monthly keyword totals, one file per client
    and month. Returns the campaign totals."""
    t = Tables(spark, root)
    daily = stage(spark, campaign_daily_micros(t.campaign_report, t.account_registry), "campaign_daily")
    keys = ["client_id", "month"]
    store_table(spark, daily_timeseries(daily), _path(store, "daily_series"), keys, ["date"], files=1)
    store_table(spark, monthly_keywords(keyword_daily_micros(t.keyword_report)), _path(store, "keywords"), keys,
                ["campaign_id"], files=1)
    return store_table(spark, monthly_campaigns(daily), _path(store, "campaigns"), keys, ["campaign_id"], files=1)


def store_click_attribution(spark: SparkSession, root: str, store: str, month: str = "2026-01") -> DataFrame:
    """Write the month's keyword and campaign attribution, one partition per client and
    month marked ``method=gclid`` (a month without matches leaves earlier files), and
    the month's match statistics; return the keyword attribution of the month."""
    t = Tables(spark, root)
    pairs = stage(spark, attribute_clicks_by_month(t.ad_clicks, t.loan_applications, months=[month]), "attribution")
    marked = {"keyword_attribution": keyword_attribution(pairs, keep_month=True),
              "campaign_attribution": campaign_attribution(pairs, keep_month=True)}
    for name, df in marked.items():
        write_partitions(df.withColumn("method", F.lit("gclid")), _path(store, name),
                         ["method", "client_id", "month"], ["campaign_id"], files=1)
    stats = match_stats(t.ad_clicks, t.loan_applications).where(F.col("month") == month)
    write_partitions(stats, _path(store, "match_stats"), ["month"], ["client_id"])
    return keyword_attribution(pairs)


def store_anomaly_report(spark: SparkSession, root: str, store: str, campaign_k: int = 20,
                         keyword_k: int = 15) -> DataFrame:
    """One nested report document per client: summary, campaign health, the leading
    ``campaign_k`` campaign and ``keyword_k`` keyword anomalies (newest first, then
    largest absolute z-score) and the trends. Returns the summary."""
    daily = stage(spark, anomaly_daily(spark, root), "anomaly_daily")
    health, camp = campaign_health(daily), campaign_anomalies(daily)
    kw, trends = keyword_anomalies(anomaly_monthly_keywords(spark, root)), detect_trends(daily)
    summary = stage(spark, anomaly_summary(health, camp, kw, trends), "anomaly_summary")
    top_c = top_k(camp, ["client_id"], [F.col("date").desc(), F.abs("z_score").desc(), F.col("campaign_id"),
                                        F.col("metric")], campaign_k, ["campaign_id", "metric", "date"])
    top_k_kw = top_k(kw, ["client_id"], [F.col("month").desc(), F.abs("z_score").desc(), F.col("campaign_id"),
                                         F.col("keyword"), F.col("metric")], keyword_k, ["keyword", "metric"])
    parts = {
        "health": health.groupBy("client_id").agg(F.collect_list(F.struct(*[c for c in health.columns
                                                                           if c != "client_id"])).alias("health")),
        "campaign_anomalies": top_c.groupBy("client_id").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", F.struct(
                *[c for c in camp.columns if c != "client_id"]).alias("r")))), lambda x: x["r"]).alias(
                "campaign_anomalies")),
        "keyword_anomalies": top_k_kw.groupBy("client_id").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", F.struct(
                *[c for c in kw.columns if c != "client_id"]).alias("r")))), lambda x: x["r"]).alias(
                "keyword_anomalies")),
        "trends": trends.groupBy("client_id").agg(F.collect_list(F.struct(*[c for c in trends.columns
                                                                           if c != "client_id"])).alias("trends")),
    }
    docs = summary.select("client_id", F.struct(*[c for c in summary.columns if c != "client_id"]).alias("summary"))
    for df in parts.values():
        docs = docs.join(df, "client_id", "left")
    write_report(docs, _path(store, "anomaly_report"))
    return summary


# Items of one kind that a recommendation document holds, about.
DOCUMENT_ITEMS = 10_000


def recommendation_documents(summary: DataFrame, parts: dict[str, DataFrame], size: int) -> DataFrame:
    """Nested documents with the ``summary`` of each client and its items, one list for each of ``parts``.

    A client with more than ``size`` items of a kind gets several documents, numbered by ``part``. Its items
    are spread over them by hash, so no task holds a whole client; the first one has the summary.
    """
    most = F.greatest(*[F.col(name) for name in parts])
    n_parts = small_side(summary.select("client_id", F.greatest(F.lit(1), F.ceil(most / size)).alias("_parts")),
                         "recommendation_parts")
    nested = lambda df: F.struct(*[c for c in df.columns if c != "client_id"])
    rows = summary.select("client_id", F.lit(0).cast("long").alias("part"), nested(summary).alias("summary"))
    for name, df in parts.items():
        items = df.select("client_id", nested(df).alias(name)).join(n_parts, "client_id").select(
            "client_id", F.pmod(F.xxhash64(name), "_parts").alias("part"), name)
        rows = rows.unionByName(items, allowMissingColumns=True)
    lists = [F.collect_list(name).alias(name) for name in parts]
    return rows.groupBy("client_id", "part").agg(F.first("summary", ignorenulls=True).alias("summary"), *lists).select(
        "client_id", "part", "summary", *[F.when(F.size(name) > 0, F.col(name)).alias(name) for name in parts])


def store_weekly_recommendations(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Nested recommendation documents per client (one, or several for a large client) plus flat files of
    opportunities, negatives and bid changes per client. Returns the summary."""
    t = Tables(spark, root)
    # both profiles feed five parts and four writes: staged once instead of recomputed per write
    perf = stage(spark, keyword_performance_of(t, keep_sets=True), "keyword_profile")
    terms = stage(spark, search_term_performance_of(t, keep_sets=True), "search_term_profile")
    parts = {
        "opportunities": keyword_opportunities(t.market_keywords, perf),
        "negatives": negative_suggestions(terms),
        "bid_changes": bid_recommendations(perf, t.market_keywords),
        "structure": structure_recommendations(perf),
        "competitors": competitor_insights(t.market_keywords, perf),
    }
    summary = stage(spark, recommendation_summary(perf, terms, parts), "recommendation_summary")
    docs = recommendation_documents(summary, parts, DOCUMENT_ITEMS)
    write_report(docs, _path(store, "weekly_recommendations"))
    for name in ("opportunities", "negatives", "bid_changes"):
        (parts[name].write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("client_id").option("header", True).csv(_path(store, name)))
    return summary


def store_conversion_audit(spark: SparkSession, root: str, store: str) -> DataFrame:
    """One audit document per client (account) listing its conversion actions."""
    t = Tables(spark, root)
    audit = stage(spark, conversion_audit(t.conversion_actions), "conversion_audit")
    docs = (client_for_customer(audit, t.account_registry)
            .groupBy("client_id").agg(F.collect_list(F.struct(*audit.columns)).alias("conversion_actions")))
    write_report(docs, _path(store, "conversion_audit"))
    return audit


def store_keyword_allocation(spark: SparkSession, root: str, store: str, month: str = "2026-01",
                             model: str = "cost_share") -> DataFrame:
    """Write the cost-share allocation of the month, one partition per client and month
    tagged with the model name."""
    t = Tables(spark, root)
    alloc = stage(spark, daily_keyword_allocation(t.campaign_report, t.account_registry, t.keyword_report,
                                                  t.loan_applications, month), "keyword_allocation")
    write_partitions(alloc.withColumn("model", F.lit(model)).withColumn("month", month_key("date")),
                     _path(store, "keyword_allocation"), ["model", "client_id", "month"], ["campaign_id"], files=1)
    return alloc


def store_change_log(plan: DataFrame, store: str, at: str) -> None:
    """Append one action log entry per planned change: timestamp, action type and the
    change as JSON details. Nothing is sent anywhere."""
    append_action_log(action_log_entries(plan, at), _path(store, "action_log"))


def store_weekly_change_plan(spark: SparkSession, root: str, store: str, at: str) -> DataFrame:
    """The weekly change plan, staged once, with one action log entry appended per change."""
    plan = stage(spark, weekly_change_plan_of(Tables(spark, root)), "weekly_change_plan")
    store_change_log(plan, store, at)
    return plan


# ---------------------------------------------------------------- jobs over stored tables
# Each writes its outputs in a new folder under the checkpoint directory and returns
# the query result.

def anomaly_report_job(spark: SparkSession, root: str) -> DataFrame:
    return store_anomaly_report(spark, root, new_run_folder(spark, "anomaly_report"))


def weekly_recommendations_job(spark: SparkSession, root: str) -> DataFrame:
    return store_weekly_recommendations(spark, root, new_run_folder(spark, "weekly_recommendations"))


def conversion_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return store_conversion_audit(spark, root, new_run_folder(spark, "conversion_audit"))


def daily_keyword_allocation_job(spark: SparkSession, root: str) -> DataFrame:
    return store_keyword_allocation(spark, root, new_run_folder(spark, "keyword_allocation"))


def social_dashboard_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    return store_social_dashboard(spark, root, new_run_folder(spark, "social_dashboard"))


def click_attribution_month_job(spark: SparkSession, root: str) -> DataFrame:
    return store_click_attribution(spark, root, new_run_folder(spark, "click_attribution"))


def weekly_change_plan_job(spark: SparkSession, root: str, at: str = "2026-04-06 08:00:00") -> DataFrame:
    return store_weekly_change_plan(spark, root, new_run_folder(spark, "weekly_change_plan"), at)


def monthly_rollup_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    return store_monthly_rollup(spark, root, new_run_folder(spark, "monthly_rollup"))


def dashboard_monthly_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    return store_dashboard(spark, root, new_run_folder(spark, "dashboard"))


def ingest_campaign_daily_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return store_table(spark, ingest_campaign_daily(t.campaign_report, t.account_registry),
                       _path(new_run_folder(spark, "ingest"), "campaigns"), ["client_id", "date"], ["campaign_id"])


def ingest_keyword_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return store_table(spark, ingest_keyword_daily(Tables(spark, root).keyword_report),
                       _path(new_run_folder(spark, "ingest"), "keywords"), ["client_id", "date"], ["campaign_id"])


def ingest_click_records_job(spark: SparkSession, root: str) -> DataFrame:
    return store_table(spark, ingest_click_records(Tables(spark, root).ad_clicks),
                       _path(new_run_folder(spark, "ingest"), "click_records"), ["client_id", "date"], ["campaign_id"])


def ingest_search_terms_job(spark: SparkSession, root: str) -> DataFrame:
    return store_table(spark, ingest_search_terms(Tables(spark, root).search_term_report),
                       _path(new_run_folder(spark, "ingest"), "search_terms"), ["client_id", "month"], ["campaign_id"])


def ingest_social_insights_job(spark: SparkSession, root: str) -> DataFrame:
    return store_table(spark, ingest_social_insights(Tables(spark, root).social_report),
                       _path(new_run_folder(spark, "ingest"), "social"), ["client_id", "month", "breakdown"], ["campaign_id"])
