"""Account changes made, tried and planned, as the planning rules read them.

The log of account changes is a list of events. From it follow the changes that a cool-down or a rollback check
looks at, and which of them still hold: a change holds until the same setting of the same entity is changed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.plans.rules import PAUSE_DEFAULTS, gate_actions, rollback_candidates
from adtally.sources.ingest import between_dates, campaign_daily_micros
from adtally.sources.tables import Tables

ENTITY = ["client_id", "entity_type", "entity_id"]


def applied_changes(actions: DataFrame) -> DataFrame:
    """Changes that took effect, with their ``timestamp``; trial runs changed nothing and are left out."""
    return actions.where((F.col("stage") == "applied") & F.col("logged_at").isNotNull()).withColumnRenamed(
        "logged_at", "timestamp")


def planned_changes(actions: DataFrame, min_clicks: int = PAUSE_DEFAULTS["zero_conv_min_clicks"]) -> DataFrame:
    """The new plan as :func:`gate_actions` takes it, one row per entity and kind of change.

    Of an entity planned several times for the same, the largest change stays, then the first. ``reason`` tells
    pauses of keywords and ads that drew clicks without converting from others.
    """
    change = F.col("change_pct")
    action = F.when(F.col("action") != "bid", F.col("action")).when(change < 0, "bid_decrease").otherwise("bid_increase")
    idle = (F.col("conversions") == 0) & (F.col("clicks") >= min_clicks)
    reason = F.when(F.col("action") != "pause", "planned").when(idle, "clicks_without_conversion").when(
        F.col("ad_strength") == "POOR", "poor_ad").otherwise("planned")
    rows = actions.where(F.col("stage") == "planned").withColumn("action", action).withColumn("reason", reason)
    first = F.struct(F.coalesce(F.abs(change), F.lit(-1.0)), -F.col("action_id"))
    kept = ["campaign_id", "change_pct", "reason"]
    return rows.groupBy(*ENTITY, "action").agg(F.max_by(F.struct(kept), first).alias("_row")).select(
        *ENTITY, "action", "_row.*")


def campaign_spend(actions: DataFrame) -> DataFrame:
    """``daily_cost`` of each campaign, as the plan states it."""
    return actions.where(F.col("stage") == "planned").groupBy("client_id", "campaign_id").agg(
        F.max("campaign_daily_spend").alias("daily_cost"))


def changes_in_force(log: DataFrame) -> DataFrame:
    """For each entity and kind of change the last one applied: the setting that a rollback would restore."""
    last = F.struct("timestamp", "action_id")
    rows = F.struct("campaign_id", "timestamp", "old_value", "new_value")
    return log.groupBy(*ENTITY, "action").agg(F.max_by(rows, last).alias("_row")).select(*ENTITY, "action", "_row.*")


def rollback_runs(log: DataFrame, campaign_daily: DataFrame, **settings) -> DataFrame:
    """:func:`rollback_candidates` for the runs in a log of applied changes, one run per client and day.

    ``changes`` counts a run's changes and ``in_force`` those that no later run has replaced, which are what a
    rollback can undo.
    """
    run = F.date_trunc("day", "timestamp").alias("run_at")
    made = log.groupBy("client_id", run).agg(F.count("*").alias("changes"))
    held = changes_in_force(log).groupBy("client_id", run).agg(F.count("*").alias("in_force"))
    days = log.select("client_id", "campaign_id", F.date_trunc("day", "timestamp").alias("timestamp"))
    return (rollback_candidates(days, campaign_daily, **settings).join(made, ["client_id", "run_at"])
            .join(held, ["client_id", "run_at"], "left").fillna(0, subset=["in_force"]))


def gate_actions_job(spark: SparkSession, root: str, at: str = "2026-04-01 08:00:00") -> DataFrame:
    """The planned changes that may be made now, held against the changes of the last day."""
    actions = Tables(spark, root).account_actions
    return gate_actions(planned_changes(actions), applied_changes(actions), campaign_spend(actions), at)


def rollback_candidates_job(spark: SparkSession, root: str, since: str = "2025-10-01", until: str = "2026-04-01") -> DataFrame:
    """The runs of ``[since, until]`` and whether cost per acquisition more than doubled after them."""
    t = Tables(spark, root)
    log = applied_changes(t.account_actions).where(F.to_date("timestamp").between(since, until))
    # A week before the first run and a day after the last are compared.
    report = between_dates(t.campaign_report, F.date_sub(F.lit(since).cast("date"), 7), F.date_add(F.lit(until).cast("date"), 1))
    return rollback_runs(log, campaign_daily_micros(report, t.account_registry))
