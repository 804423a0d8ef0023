"""Bidding settings and ad creatives as delivered, in the form that planning jobs read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.sources.tables import Tables


def latest_deliveries(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Of rows with equal ``keys``, the one delivered last (the largest ``record_id``)."""
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*rows.columns), "record_id").alias("_row")).select("_row.*")


def _money(micros: str) -> Column:
    """Micros as money; 0 means that nothing is set."""
    return F.nullif(F.col(micros), F.lit(0)) / 1_000_000


def normalize_bidding(config: DataFrame) -> DataFrame:
    """One row per day and enabled ad group of an enabled campaign, with its bid and targets.

    ``target_cpa`` is the first of the two delivered targets that is not zero. Zero targets and bids are NULL.
    """
    live = latest_deliveries(config, ["client_id", "snapshot_date", "campaign_id", "ad_group_id"]).where(
        (F.col("campaign_status") == "ENABLED") & (F.col("ad_group_status") == "ENABLED"))
    return live.select(
        "client_id", "snapshot_date", "campaign_id", "campaign_name", "ad_group_id", "ad_group_name", "bidding_strategy",
        F.coalesce(_money("target_cpa_micros"), _money("max_conversions_cpa_micros")).alias("target_cpa"),
        F.nullif(F.col("target_roas"), F.lit(0.0)).alias("target_roas"),
        _money("impression_share_micros").alias("target_impression_share"),
        _money("cpc_bid_micros").alias("cpc_bid"), _money("daily_budget_micros").alias("daily_budget"),
        "goal_cpa", "goal_roas", "goal_share")


def settings_in_force(config: DataFrame, as_of: str, keys: list[str], values: list[str], max_age: int = 7) -> DataFrame:
    """``values`` of :func:`normalize_bidding` as they were set on the day ``as_of``, per ``keys``.

    They come from the latest snapshot up to that day, at most ``max_age`` days old: what has no newer one is no
    longer run. A value that the latest snapshot leaves unset is unset, whatever it was before. Only the snapshots of these
    days are read.
    """
    day = F.lit(as_of).cast("date")
    recent = config.where((F.col("snapshot_date") <= day) & (F.col("snapshot_date") > F.date_sub(day, max_age)))
    return normalize_bidding(recent).groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.struct("snapshot_date", "campaign_id", "ad_group_id")).alias("_set")).select(*keys, "_set.*")


def client_goals(config: DataFrame, as_of: str) -> DataFrame:
    """Each client's own targets in force: ``target_cpa``, ``target_roas`` and ``target_impression_share``."""
    goals = settings_in_force(config, as_of, ["client_id"], ["goal_cpa", "goal_roas", "goal_share"])
    return goals.toDF("client_id", "target_cpa", "target_roas", "target_impression_share")


def campaign_budgets(config: DataFrame, as_of: str) -> DataFrame:
    """``daily_budget`` in force of each enabled campaign."""
    return settings_in_force(config, as_of, ["client_id", "campaign_id"], ["daily_budget"])


def normalize_creatives(report: DataFrame) -> DataFrame:
    """Daily metrics of ads that were shown and are not removed, their texts joined by `` | ``."""
    shown = latest_deliveries(report.where(F.col("breakdown") == "ad"), ["client_id", "date", "ad_group_id", "ad_id"]).where(
        (F.col("impressions") > 0) & F.coalesce(F.col("status") != "REMOVED", F.lit(True)))
    return shown.select(
        "client_id", "date", "campaign_id", "campaign_name", "ad_group_id", "ad_group_name", "ad_id", "ad_type", "status",
        "ad_strength", *[F.array_join(c, " | ").alias(c) for c in ("headlines", "descriptions", "final_urls")],
        "impressions", "clicks", (F.col("cost_micros") / 1_000_000).alias("cost"), "conversions")


def normalize_bidding_job(spark: SparkSession, root: str) -> DataFrame:
    return normalize_bidding(Tables(spark, root).bidding_config)


def normalize_creatives_job(spark: SparkSession, root: str) -> DataFrame:
    return normalize_creatives(Tables(spark, root).ad_report)
