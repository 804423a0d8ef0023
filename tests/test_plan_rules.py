"""Planning rules on small hand-built inputs, each compared with a plain-Python
statement of the rule (brute force) or with hand-computed values."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from adtally.plans.audiences import audience_targeting
from adtally.plans.rules import (
    ad_window,
    gate_actions,
    pause_candidates,
    reallocate_budget,
    rollback_candidates,
    target_bid_rules,
)

KEY = "client_id string, campaign_id string, ad_group_id string, keyword string, match_type string"


def _targets(spark, rows):
    cols = ("client_id string, target_cpa double, target_roas double, target_impression_share double, "
            "lookback_days double, min_clicks double, zero_conv_min_clicks double, cpa_high double, cpa_low double, "
            "roas_high double, roas_low double, roas_min_spend double, share_room double, max_increase double, "
            "max_decrease double")
    defaults = (14.0, 10.0, 50.0, 1.3, 0.7, 1.5, 0.7, 50.0, 0.9, 0.15, 0.30)
    return spark.createDataFrame([(*r, *defaults) for r in rows], cols)


def test_bid_rules_take_the_first_rule_that_applies(spark):
    # keyword: clicks, cost, conversions, value, campaign share
    cases = {
        "zero": (60, 100.0, 0.0, 0.0, 0.5),      # zero conversions on 50+ clicks
        "high": (20, 300.0, 2.0, 0.0, 0.5),      # CPA 150 > 1.3 x 100
        "low": (20, 100.0, 2.0, 0.0, 0.5),       # CPA 50 < 0.7 x 100, share 0.5 < 0.9
        "low_full": (20, 100.0, 2.0, 0.0, 0.95),  # CPA low but no room: falls to ROAS rules
        "roas_low": (5, 80.0, 1.0, 10.0, 0.95),   # ROAS 0.125 < 0.7 x 1.0, spend > 50
        "roas_high": (5, 20.0, 1.0, 40.0, 0.95),  # ROAS 2.0 > 1.5 x 1.0
        "share": (5, 20.0, 0.2, 20.0, 0.3),      # CPA 100 within 130, share 0.3 < target 0.6
        "none": (5, 20.0, 0.2, 20.0, 0.7),       # nothing applies
    }
    window = spark.createDataFrame(
        [("c1", f"cmp_{k}", "ag", k, "EXACT", v[0], 1000, v[1], v[2]) for k, v in cases.items()],
        KEY + ", clicks bigint, impressions bigint, cost double, conversions double")
    values = spark.createDataFrame([("c1", f"cmp_{k}", "ag", k, "EXACT", v[3]) for k, v in cases.items()],
                                   KEY + ", value double")
    shares = spark.createDataFrame([("c1", f"cmp_{k}", v[4], 0.1) for k, v in cases.items()],
                                   "client_id string, campaign_id string, impression_share double, "
                                   "budget_lost_share double")
    bids = spark.createDataFrame([("c1", f"cmp_{k}", "ag", k, "EXACT", f"r_{k}", 7, 2_000_000) for k in cases],
                                 KEY + ", resource_name string, quality_score int, bid_micros bigint")
    targets = _targets(spark, [("c1", 100.0, 1.0, 0.6)])
    got = {r["keyword"]: r for r in target_bid_rules(window, values, shares, bids, targets).collect()}
    # 'low_full' has a low CPA but no room to grow; its ROAS 0 is below 0.7 x 1.0 on spend 100
    expected = {"zero": ("zero_conversions", -0.30), "high": ("cpa_above_target", -0.15),
                "low": ("cpa_below_target", 0.10), "low_full": ("roas_below_target", -0.20),
                "roas_low": ("roas_below_target", -0.20), "roas_high": ("roas_above_target", 0.10),
                "share": ("impression_share_recovery", 0.05)}
    assert set(got) == set(expected)
    for k, (rule, change) in expected.items():
        assert got[k]["rule"] == rule, k
        assert got[k]["change_pct"] == pytest.approx(change), k
        assert got[k]["new_bid"] == pytest.approx(round(2.0 * (1 + change), 2)), k
        assert got[k]["new_bid_micros"] == round(got[k]["new_bid"] * 1_000_000)


def test_bid_changes_are_clamped_to_client_limits(spark):
    window = spark.createDataFrame([("c1", "cmp", "ag", "kw", "EXACT", 60, 1000, 100.0, 0.0)],
                                   KEY + ", clicks bigint, impressions bigint, cost double, conversions double")
    values = spark.createDataFrame([], KEY + ", value double")
    shares = spark.createDataFrame([], "client_id string, campaign_id string, impression_share double, "
                                       "budget_lost_share double")
    bids = spark.createDataFrame([("c1", "cmp", "ag", "kw", "EXACT", "r", 7, 1_000_000)],
                                 KEY + ", resource_name string, quality_score int, bid_micros bigint")
    targets = _targets(spark, [("c1", 100.0, None, None)]).withColumn("max_decrease", F.lit(0.1))
    (row,) = target_bid_rules(window, values, shares, bids, targets).collect()
    assert row["rule"] == "zero_conversions" and row["change_pct"] == pytest.approx(-0.1)
    assert row["new_bid"] == pytest.approx(0.9)


def test_budget_moves_keep_the_total_and_respect_floor_and_cap(spark):
    as_of = "2026-04-01"
    # five campaigns of one client: efficiency (conversions per cost) decreasing with the id
    rows = [("c1", "k1", "best", 1, 500.0, 50.0, dt.date(2025, 1, 1), 0.3),
            ("c1", "k2", "good", 1, 500.0, 20.0, dt.date(2025, 1, 1), 0.0),
            ("c1", "k3", "mid", 1, 500.0, 10.0, dt.date(2025, 1, 1), 0.0),
            ("c1", "k4", "weak", 1, 500.0, 5.0, dt.date(2025, 1, 1), 0.0),
            ("c1", "k5", "worst", 1, 1000.0, 0.0, dt.date(2025, 1, 1), 0.0),
            ("c1", "k6", "young", 1, 1000.0, 0.0, dt.date(2026, 3, 20), 0.0)]
    window = spark.createDataFrame(rows, "client_id string, campaign_id string, campaign_name string, days int, "
                                         "cost double, conversions double, first_seen date, "
                                         "budget_lost_share double")
    budgets = spark.createDataFrame([("c1", f"k{i}", b) for i, b in
                                     [(1, 40.0), (2, 40.0), (3, 40.0), (4, 40.0), (5, 12.0), (6, 50.0)]],
                                    "client_id string, campaign_id string, daily_budget double")
    got = {r["campaign_id"]: r for r in reallocate_budget(window, budgets, as_of).collect()}
    # k6 is younger than 30 days; k5 gives min(1.2, 12 - 10) = 1.2; k1 can take 10 (25% of 40)
    assert set(got) == {"k1", "k5"}
    assert got["k5"]["role"] == "source" and got["k5"]["change"] == pytest.approx(-1.2)
    assert got["k1"]["role"] == "target" and got["k1"]["change"] == pytest.approx(1.2)
    assert sum(r["change"] for r in got.values()) == pytest.approx(0.0)


def test_pause_candidates_keywords_and_ad_groups(spark):
    window = spark.createDataFrame([
        ("c1", "cmp", "ag1", "free", "EXACT", 60, 1000, 90.0, 0.0),
        ("c1", "cmp", "ag1", "dear", "EXACT", 25, 1000, 400.0, 1.0),
        ("c1", "cmp", "ag2", "poor", "EXACT", 5, 1000, 60.0, 1.0),
        ("c1", "cmp", "ag2", "fine", "EXACT", 30, 1000, 300.0, 30.0),
        ("c1", "cmp", "ag3", "wasted", "EXACT", 10, 1000, 250.0, 0.0),
    ], KEY + ", clicks bigint, impressions bigint, cost double, conversions double")
    bids = spark.createDataFrame([
        ("c1", "cmp", "ag1", "free", "EXACT", "r1", 8),
        ("c1", "cmp", "ag1", "dear", "EXACT", "r2", 8),
        ("c1", "cmp", "ag2", "poor", "EXACT", "r3", 2),
        ("c1", "cmp", "ag2", "fine", "EXACT", "r4", 0),
        ("c1", "cmp", "ag3", "wasted", "EXACT", "r5", 9),
    ], KEY + ", resource_name string, quality_score int")
    criteria = spark.createDataFrame([
        ("r1", "c1", "cmp", "ag1", False, "ENABLED"), ("r2", "c1", "cmp", "ag1", False, "ENABLED"),
        ("r3", "c1", "cmp", "ag2", False, "ENABLED"), ("r4", "c1", "cmp", "ag2", False, "ENABLED"),
        ("r5", "c1", "cmp", "ag3", False, "ENABLED"),
    ], "resource_name string, client_id string, campaign_id string, ad_group_id string, negative boolean, "
       "status string")
    targets = spark.createDataFrame([("c1", 40.0)], "client_id string, target_cpa double")
    got = {(r["level"], r["keyword"] or r["ad_group_id"]): r["reason"]
           for r in pause_candidates(window, bids, targets, criteria).collect()}
    # account CPA = 1100 / 32 = 34.4: 'dear' (CPA 400) is above 3x; 'poor' has score 2 and CPA 60 > 40
    assert got == {
        ("keyword", "free"): "clicks_without_conversion",
        ("keyword", "dear"): "cost_far_above_account",
        ("keyword", "poor"): "poor_quality_over_target",
        ("ad_group", "ag1"): "all_keywords_paused",
        ("ad_group", "ag3"): "spend_without_conversion",
    }


def test_pause_candidates_seldom_clicked_on_all_levels_and_ads(spark):
    # clicks, impressions, cost, conversions; the client's click-through rate is 660 / 14,000 = 4.7 %
    kinds = {"good": ("ag1", 600, 8000, 600.0, 60.0), "dull": ("ag1", 40, 3000, 40.0, 4.0),
             "rare": ("ag2", 20, 3000, 20.0, 2.0)}
    window = spark.createDataFrame([("c1", "cmp", v[0], k, "EXACT", *v[1:]) for k, v in kinds.items()],
                                   KEY + ", clicks bigint, impressions bigint, cost double, conversions double")
    bids = spark.createDataFrame([("c1", "cmp", v[0], k, "EXACT", k, 8) for k, v in kinds.items() if k != "rare"],
                                 KEY + ", resource_name string, quality_score int")
    criteria = spark.createDataFrame(
        [(k, "c1", "cmp", v[0], False, "ENABLED") for k, v in kinds.items()],
        "resource_name string, client_id string, campaign_id string, ad_group_id string, negative boolean, status string")
    targets = spark.createDataFrame([("c1", 20.0)], "client_id string, target_cpa double")
    day = dt.date(2026, 3, 25)
    ads = {"fine": ("ENABLED", "GOOD", 5000, 500, 500.0, 50.0), "free": ("ENABLED", "GOOD", 900, 60, 60.0, 0.0),
           "dear": ("ENABLED", "GOOD", 900, 60, 600.0, 1.0), "poor": ("ENABLED", "POOR", 900, 60, 100.0, 4.0),
           "dull": ("ENABLED", "GOOD", 2000, 40, 40.0, 4.0), "off": ("PAUSED", "POOR", 2000, 60, 60.0, 0.0)}
    creatives = spark.createDataFrame(
        [("c1", day, "cmp", "ag1", k, *v) for k, v in ads.items()],
        "client_id string, date date, campaign_id string, ad_group_id string, ad_id string, status string, "
        "ad_strength string, impressions bigint, clicks bigint, cost double, conversions double")
    rows = pause_candidates(window, bids, targets, criteria, ad_window(creatives, "2026-04-01", 30)).collect()
    assert {(r["level"], r["keyword"] or r["ad_id"] or r["ad_group_id"]): r["reason"] for r in rows} == {
        ("keyword", "dull"): "seldom_clicked",
        ("ad_group", "ag2"): "seldom_clicked",
        ("ad", "free"): "clicks_without_conversion",
        ("ad", "dear"): "cost_far_above_account",
        ("ad", "poor"): "poor_quality_over_target",
        ("ad", "dull"): "seldom_clicked",
    }


def _gate_brute(plan, log, at, limit=100, cap=0.30):
    """The gating rules in plain Python."""
    at_ts = dt.datetime.fromisoformat(at)
    cooled = {(c, t, e) for ts, c, t, e in log if at_ts - dt.timedelta(hours=24) < ts <= at_ts}
    used = {}
    for ts, c, _, _ in log:
        if ts.date() == at_ts.date() and ts <= at_ts:
            used[c] = used.get(c, 0) + 1
    out = {}
    by_client = {}
    for c, et, eid, cmp, action, pct, reason in plan:
        if (c, et, eid) in cooled:
            out[(c, et, eid, action)] = "held:cool_down"
            continue
        capped = pct if pct is None else max(-cap, min(cap, pct))
        size = 1.0 if action == "pause" else abs(capped)
        by_client.setdefault(c, []).append((-size, et, eid, action))
    for c, rows in by_client.items():
        rows.sort()
        room = max(0, limit - used.get(c, 0))
        for i, (_, et, eid, action) in enumerate(rows):
            out[(c, et, eid, action)] = "approved" if i < room else "held:daily_limit"
    return out


def test_gate_actions_matches_brute_force_on_a_skewed_plan(spark):
    rng = random.Random(7)
    at = "2026-04-01 08:00:00"
    plan = []
    # one client holds most planned actions; changes drawn from a few values so ties occur
    for i in range(900):
        client = "big" if i < 700 else f"c{i % 5}"
        pct = rng.choice([-0.45, -0.3, -0.15, 0.05, 0.1, 0.25, None])
        action = "pause" if pct is None else ("bid_increase" if pct > 0 else "bid_decrease")
        plan.append((client, "keyword", f"kw{i:04d}", f"cmp{i % 9}", action, pct, "rule"))
    at_ts = dt.datetime.fromisoformat(at)
    log = [(at_ts - dt.timedelta(hours=rng.choice([1, 5, 23, 25, 30])), c, et, eid)
           for c, et, eid, *_ in rng.sample(plan, 120)]
    log += [(at_ts.replace(hour=2), "c1", "keyword", f"old{i}") for i in range(97)]
    plan_df = spark.createDataFrame(plan, "client_id string, entity_type string, entity_id string, "
                                          "campaign_id string, action string, change_pct double, reason string")
    log_df = spark.createDataFrame(log, "timestamp timestamp, client_id string, entity_type string, "
                                        "entity_id string")
    spend = spark.createDataFrame([("big", "cmp0", 900.0)], "client_id string, campaign_id string, daily_cost double")
    rows = gate_actions(plan_df, log_df, spend, at, buckets=8).collect()
    got = {(r["client_id"], r["entity_type"], r["entity_id"], r["action"]): r["status"] for r in rows}
    assert got == _gate_brute(plan, log, at)
    for r in rows:
        if r["campaign_id"] == "cmp0" and r["client_id"] == "big":
            assert r["approval_level"] == 3
        elif r["action"] != "pause":
            mag = abs(r["capped_change_pct"])
            assert mag <= 0.30 + 1e-12
            assert r["approval_level"] == (1 if mag <= 0.10 else 2 if mag <= 0.20 else 3)


def test_rollback_flags_a_doubled_cpa(spark):
    day = dt.date(2026, 3, 10)
    daily = []
    for off in range(-7, 0):
        daily.append(("c1", "a", day + dt.timedelta(days=off), 10_000_000, 1.0))   # CPA 10 before
        daily.append(("c2", "b", day + dt.timedelta(days=off), 10_000_000, 1.0))
    daily.append(("c1", "a", day + dt.timedelta(days=1), 30_000_000, 1.0))         # CPA 30 after: flagged
    daily.append(("c2", "b", day + dt.timedelta(days=1), 15_000_000, 1.0))         # CPA 15 after: kept
    daily_df = spark.createDataFrame(daily, "client_id string, campaign_id string, date date, cost_micros bigint, "
                                            "conversions double")
    run = dt.datetime(2026, 3, 10, 8)
    log = spark.createDataFrame([(run, "c1", "a"), (run, "c2", "b")],
                                "timestamp timestamp, client_id string, campaign_id string")
    got = {r["client_id"]: r for r in rollback_candidates(log, daily_df).collect()}
    assert got["c1"]["rollback"] and not got["c2"]["rollback"]
    assert got["c1"]["pre_cpa"] == pytest.approx(10.0) and got["c1"]["post_cpa"] == pytest.approx(30.0)


def test_gate_approves_one_action_per_entity(spark):
    plan = spark.createDataFrame([("c", "keyword", "k", "1", "bid_decrease", -0.2, "r"), ("c", "keyword", "k", "1", "pause", None, "r")],
                                 "client_id string, entity_type string, entity_id string, campaign_id string, "
                                 "action string, change_pct double, reason string")
    log = spark.createDataFrame([], "timestamp timestamp, client_id string, entity_type string, entity_id string")
    spend = spark.createDataFrame([], "client_id string, campaign_id string, daily_cost double")
    got = {r["action"]: r["status"] for r in gate_actions(plan, log, spend, "2026-04-01 08:00:00").collect()}
    assert got == {"pause": "approved", "bid_decrease": "held:other_action"}


def test_audience_rules_match_by_name_and_channel(spark):
    campaigns = spark.createDataFrame([
        ("c1", "1", "SEARCH | Brand | Auto Loan | Town", "SEARCH"),
        ("c1", "2", "DISPLAY | Remarketing | Savings | Town", "DISPLAY"),
    ], "client_id string, campaign_id string, campaign_name string, channel_type string")
    rules = [("searchers", "bid", 1.1, "search", []), ("newcomers", "bid", 0.9, "acquisition", []),
             ("drivers", "cross_sell", 1.2, "name", ["Boat", "Auto Loan"]), ("savers", "exclude", None, "name", ["Savings"])]
    got = {(r["campaign_id"], r["audience"]): r["matched_on"] for r in audience_targeting(campaigns, rules).collect()}
    assert got == {("1", "searchers"): "SEARCH", ("1", "newcomers"): "acquisition", ("1", "drivers"): "auto loan",
                   ("2", "savers"): "savings"}
