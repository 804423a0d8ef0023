"""Audiences, their bid modifiers, ad reviews and search phrases on small made-up rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adtally.operators.search_phrases import search_term_phrases
from adtally.plans.audiences import build_audiences, build_audiences_job, tune_audience_modifiers, tune_audience_modifiers_job
from adtally.plans.creatives import creative_review, creative_review_job
from adtally.sources.schemas import SCHEMAS
from tests.conftest import ODD, SCALE


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_audiences_hold_only_members_who_agreed(spark):
    # invented people
    members = spark.createDataFrame([
        (1, "c", "active", True, " Ann@Mail.test ", "(555) 010-1", "Ann", "Lee", "1", ["card", "card"], 9e4),
        (2, "c", "active", False, "bob@mail.test", "", "Bob", "Ray", "1", ["card"], None),
        (3, "c", "dormant", True, "BOB@mail.test", "5550103", None, "", None, None, None),
        (4, "c", "active", None, "eve@mail.test", None, None, None, None, ["card"], None),
        (5, "c", "closed", True, "kim@mail.test", None, None, None, None, ["card"], None),
        (6, "c", "dormant", True, "", None, None, None, None, ["card"], None)], SCHEMAS["members"])
    at = dt.datetime(2026, 3, 30)
    visits = spark.createDataFrame([(1, "c", "v1", at, "view", "u"), (2, "c", "v1", at, "submit", "u"),
                                    (3, "c", "v2", at, "view", "u"), (4, "c", "v3", dt.datetime(2025, 1, 1), "view", "u")],
                                   SCHEMAS["site_visits"])
    rows = build_audiences(members, visits).collect()
    assert {(r.audience, r.member_id) for r in rows if r.member_id} == {
        ("holds:card", 1), ("large_deposits", 1), ("dormant", 3)}
    by_member = {r.member_id: r for r in rows}
    assert by_member[1].email_hash == sha("ann@mail.test") and by_member[1].phone_hash == sha("5550101")
    # the address that another member refused marketing for is left out
    assert by_member[3].email_hash is None and by_member[3].phone_hash == sha("5550103")
    assert {(r.audience, r.visitor_hash) for r in rows if r.visitor_hash} == {("applied", sha("v1")), ("visited_only", sha("v2"))}


def report_rows(spark, rows: list[dict]):
    return spark.createDataFrame([{"record_id": i, "client_id": "c", "campaign_id": "1", **r} for i, r in enumerate(rows)],
                                 SCHEMAS["ad_report"])


def test_modifiers_move_a_quarter_of_the_way(spark):
    day = dt.date(2026, 3, 1)
    row = lambda audience, cost, modifier: {"breakdown": "audience", "date": day, "audience": audience, "conversions": 10.0,
                                            "cost_micros": cost * 1_000_000, "bid_modifier": modifier}
    rows = [row(None, 1000, None), row("half", 500, 1.0), row("half", 500, 1.0), row("same", 1000, None), row("cheap", 10, 2.0)]
    found = {r.audience: r.new_modifier for r in tune_audience_modifiers(report_rows(spark, rows)).collect()}
    assert found == {"half": pytest.approx(1.25), "cheap": 3.0}


def test_review_finds_worn_out_and_outperformed_ads(spark):
    day = lambda n: dt.date(2026, 3, 1) + dt.timedelta(n)
    ads = [("a", day(n), "POOR", 1000, 100 if n < 10 else 50, 10.0) for n in range(20)]
    ads += [("b", day(n), "GOOD", 1000, 100, 1.0) for n in range(20)]
    df = spark.createDataFrame(ads, "ad_id string, date date, ad_strength string, impressions long, clicks long, conversions double")
    df = df.select("*", *[F.lit("x").alias(c) for c in ("client_id", "campaign_id", "campaign_name", "ad_group_id", "ad_group_name")])
    found = {(r.ad_id, r.finding): r.value for r in creative_review(df).collect()}
    assert found == {("a", "poor_strength"): None, ("a", "worn_out"): pytest.approx(0.5),
                     ("b", "outperformed"): pytest.approx(200 / 1500 / 0.01)}


def test_phrases_match_brute_force(spark):
    terms = [("c", "Car  loan car loan", 1, 1_000_000, 0.0), ("c", "car loan CAR loan ", 2, 2_000_000, 1.0),
             ("c", "loan", 3, 4_000_000, 0.0), ("d", "\t", 1, 1, 0.0), ("d", None, 1, 1, 0.0), ("d", "é-b c d e", 1, 8_000_000, 0.0)]
    df = spark.createDataFrame(terms, "client_id string, search_term string, clicks long, cost_micros long, conversions double")
    merged, expected = defaultdict(lambda: [0, 0, 0.0]), defaultdict(lambda: [0, 0, 0.0, 0.0, 0.0])
    for client, term, *values in terms:
        if words := tuple((term or "").lower().split()):
            merged[client, words] = [a + b for a, b in zip(merged[client, words], values)]
    for (client, words), (clicks, micros, conversions) in merged.items():
        for n, phrase in {(n, " ".join(words[i:i + n])) for n in (1, 2, 3) for i in range(len(words) - n + 1)}:
            add = [1, clicks, micros / 1e6, conversions, 0 if conversions else micros / 1e6]
            expected[client, phrase, n] = [a + b for a, b in zip(expected[client, phrase, n], add)]
    found = {(r.client_id, r.phrase, r.words): [r.terms, r.clicks, r.cost, r.conversions, r.wasted_cost]
             for r in search_term_phrases(df).collect()}
    assert found == expected


@pytest.mark.parametrize("scale", [SCALE, ODD])
@pytest.mark.parametrize("job", [build_audiences_job, tune_audience_modifiers_job, creative_review_job])
def test_jobs_find_something_in_stored_tables(spark, job, scale):
    assert job(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale)).count() > 0
