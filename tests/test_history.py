"""Settings in force on a day, and what follows from the log of account changes. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from adtally.plans.history import applied_changes, campaign_spend, planned_changes, rollback_runs
from adtally.plans.rules import gate_actions
from adtally.sources.ingest import between_dates, campaign_device_records
from adtally.sources.schemas import SCHEMAS
from adtally.sources.settings import campaign_budgets, client_goals
from pyspark.sql import functions as F


def rows_of(spark, table: str, rows: list[dict]):
    schema = spark.createDataFrame([], SCHEMAS[table]).schema
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def snapshot(record_id: int, day: int, goal: float | None, budget: int, **more) -> dict:
    return {"record_id": record_id, "client_id": "c", "snapshot_date": dt.date(2026, 3, day), "campaign_id": "1",
            "ad_group_id": "g", "campaign_status": "ENABLED", "ad_group_status": "ENABLED", "goal_cpa": goal,
            "daily_budget_micros": budget * 1_000_000, **more}


def test_settings_are_those_in_force_on_the_day(spark):
    config = rows_of(spark, "bidding_config", [
        snapshot(1, 10, 50.0, 20), snapshot(2, 12, 80.0, 30), snapshot(3, 12, 90.0, 35), snapshot(4, 14, None, 40),
        snapshot(5, 14, 70.0, 99, campaign_status="PAUSED", campaign_id="2")])
    goal = lambda day: [r.target_cpa for r in client_goals(config, day).collect()]
    budget = lambda day: {r.campaign_id: r.daily_budget for r in campaign_budgets(config, day).collect()}
    # The later delivery of a day counts, an unset target ends the earlier one, and settings expire.
    assert [goal(f"2026-03-{d:02}") for d in (9, 10, 11, 12, 13, 14, 20, 21)] == [[], [50.0], [50.0], [90.0], [90.0], [None], [None], []]
    assert budget("2026-03-11") == {"1": 20.0} and budget("2026-03-15") == {"1": 40.0}


def action(action_id: int, stage: str, kind: str, entity: str, at: str | None = None, **more) -> dict:
    return {"action_id": action_id, "client_id": "c", "stage": stage, "action": kind, "entity_type": "ad" if entity[0] == "a" else "keyword",
            "entity_id": entity, "campaign_id": "1", "logged_at": at and dt.datetime.fromisoformat(at + "+00:00"), **more}


def test_gate_holds_what_was_changed_within_a_day(spark):
    actions = rows_of(spark, "account_actions", [
        action(1, "applied", "bid", "k1", "2026-03-31 09:00:00"), action(2, "applied", "bid", "k2", "2026-03-31 07:00:00"),
        action(3, "dry_run", "bid", "k3", "2026-03-31 20:00:00"), action(4, "applied", "pause", "a1", "2026-03-31 12:00:00"),
        *(action(10 + i, "planned", "bid", f"k{i}", change_pct=0.05) for i in (1, 2, 3)),
        action(20, "planned", "bid", "k3", change_pct=0.5), action(21, "planned", "pause", "a1"),
        action(22, "planned", "pause", "a2", clicks=90, conversions=0.0, campaign_daily_spend=900.0)])
    gated = gate_actions(planned_changes(actions), applied_changes(actions), campaign_spend(actions), "2026-04-01 08:00:00")
    got = {r.entity_id: (r.status, r.capped_change_pct, r.approval_level) for r in gated.collect()}
    assert got == {"k1": ("held:cool_down", 0.05, 3), "k2": ("approved", 0.05, 3), "k3": ("approved", 0.3, 3),
                   "a1": ("held:cool_down", None, 3), "a2": ("approved", None, 3)}


def test_rollback_counts_changes_that_still_hold(spark):
    log = applied_changes(rows_of(spark, "account_actions", [
        action(1, "applied", "bid", "k1", "2026-03-10 08:00:00", old_value=1.0, new_value=2.0),
        action(2, "applied", "bid", "k2", "2026-03-10 08:05:00", old_value=1.0, new_value=2.0),
        action(3, "applied", "bid", "k2", "2026-03-20 08:00:00", old_value=2.0, new_value=1.0),
        action(4, "dry_run", "bid", "k1", "2026-03-21 08:00:00")]))
    cost = lambda day: 30_000_000 if day == 11 else 10_000_000
    daily = spark.createDataFrame([("c", "1", dt.date(2026, 3, d), cost(d), 1.0) for d in range(3, 25)],
                                  "client_id string, campaign_id string, date date, cost_micros bigint, conversions double")
    got = {r.run_at.day: (r.rollback, r.changes, r.in_force) for r in rollback_runs(log, daily).collect()}
    assert got == {10: (True, 2, 1), 20: (False, 1, 1)}


def test_date_range_of_campaign_records_reaches_the_scan(spark, data_root, capsys):
    report = spark.read.schema(SCHEMAS["campaign_report"]).parquet(f"{data_root}/campaign_report.parquet")
    registry = spark.read.schema(SCHEMAS["account_registry"]).parquet(f"{data_root}/account_registry.parquet")
    day = lambda text: F.lit(text).cast("date")
    some = campaign_device_records(between_dates(report, day("2026-03-01"), day("2026-03-05")), registry)
    some.explain("formatted")
    assert "GreaterThanOrEqual(segments.date,2026-03-01)" in capsys.readouterr().out
    everything = campaign_device_records(report, registry).where(F.col("date").between("2026-03-01", "2026-03-05"))
    assert some.exceptAll(everything).isEmpty() and everything.exceptAll(some).isEmpty() and not some.isEmpty()
