"""Bidding settings and creatives: hand-made deliveries."""

from __future__ import annotations

import datetime as dt

from adtally.sources.schemas import SCHEMAS
from adtally.sources.settings import normalize_bidding, normalize_creatives

DAY = dt.date(2026, 3, 1)


def test_bidding_takes_the_last_delivery_and_the_first_target_that_is_set(spark):
    def row(record, group, status="ENABLED", cpa=0, other=None, bid=0):
        return (record, "c", DAY, "1", "n", "ENABLED", "TARGET_CPA", cpa, other, 0.0, None, 5_000_000, group, "g", status, bid,
                None, None, None)

    config = spark.createDataFrame([row(1, "a", cpa=9_000_000), row(2, "a", other=4_000_000), row(3, "b", "PAUSED")],
                                   SCHEMAS["bidding_config"])
    got = normalize_bidding(config).collect()
    assert [(r.ad_group_id, r.target_cpa, r.target_roas, r.cpc_bid, r.daily_budget) for r in got] == [("a", 4.0, None, None, 5.0)]


def test_creatives_join_texts_and_leave_out_unseen_and_removed_ads(spark):
    def row(record, ad, status="ENABLED", seen=10, heads=("x", "y")):
        return (record, "c", DAY, "ad", "1", "n", seen, 1, 2_000_000, 0.5, "g", "g", ad, "t", status, None, list(heads), None, [], None, None)

    report = spark.createDataFrame([row(1, "a"), row(2, "b", "REMOVED"), row(3, "d", seen=0)], SCHEMAS["ad_report"])
    got = normalize_creatives(report).collect()
    assert [(r.ad_id, r.headlines, r.descriptions, r.final_urls, r.cost) for r in got] == [("a", "x | y", None, "", 2.0)]
