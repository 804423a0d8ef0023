"""Click id stitching against a plain scan of each visitor's events."""

from __future__ import annotations

import datetime as dt
import random

from adtally.operators.touch import multi_touch, multi_touch_attribution_job, stitch_click_ids


def _visits(seed: int = 5):
    rng = random.Random(seed)
    start = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(1500):
        # one visitor holds most events; timestamps repeat so views and submissions tie
        visitor = "hot" if i % 4 else f"v{i % 7}"
        ts = start + dt.timedelta(seconds=rng.randint(0, 200) * 1800)
        kind = rng.choice(["view", "view", "submit"])
        url = f"https://example.test/p?gclid=g{i}" if kind == "view" and rng.random() < 0.6 else "https://example.test/p"
        rows.append((i, "c1", visitor, ts, kind, url))
    return rows


def _brute(rows, ttl_days):
    out = {}
    for eid, client, visitor, ts, kind, _ in rows:
        if kind != "submit":
            continue
        views = [(v_ts, v_id, url.split("gclid=")[1]) for v_id, c, v, v_ts, k, url in rows
                 if c == client and v == visitor and k == "view" and "gclid=" in url and v_ts <= ts]
        last = max(views) if views else None
        fresh = last is not None and last[0] >= ts - dt.timedelta(days=ttl_days)
        out[eid] = last[2] if fresh else None
    return out


def test_stitching_equals_a_scan_of_earlier_views(spark):
    rows = _visits()
    df = spark.createDataFrame(rows, "event_id bigint, client_id string, visitor_id string, ts timestamp, "
                                     "kind string, url string")
    want = _brute(rows, 2)
    for width in (60, 4 * 3600):
        got = {r["event_id"]: r["gclid"] for r in stitch_click_ids(df, ttl_days=2, bucket_seconds=width).collect()}
        assert got == want
    assert any(v is None for v in want.values()) and any(v is not None for v in want.values())


def test_multi_touch_of_one_busy_visitor_matches_brute_force(spark):
    """Views and submissions are made up; many fall on the same moment or on the edge of the look-back."""
    rng, start, day = random.Random(6), dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), dt.timedelta(days=1)
    events = [(i, "c", "v", start + rng.randrange(12) * day, rng.choice(["view", "view", "submit"]),
               f"https://x.example/?gclid=g{rng.randrange(6)}") for i in range(300)]
    visits = spark.createDataFrame(events, "event_id long, client_id string, visitor_id string, ts timestamp, kind string, url string")
    clicks = spark.createDataFrame([("c", f"g{i}", f"campaign{i % 3}") for i in range(5)],
                                   "client_id string, gclid string, campaign_id string")
    expected: dict[tuple, list] = {}
    for sub in (e for e in events if e[4] == "submit"):
        seen = sorted((e[3], e[0], f"campaign{int(e[5][-1]) % 3}") for e in events
                      if e[4] == "view" and e[5][-1] != "5" and sub[3] - 2 * day <= e[3] <= sub[3])
        for model, part in (("first", seen[:1]), ("last", seen[-1:]), ("linear", seen)):
            for _, _, campaign in part:
                credit = expected.setdefault((model, campaign), [0.0, set()])
                credit[0] += 1 / len(part)
                credit[1].add(sub[0])
    got = {(r.model, r.campaign_id): (round(r.credit, 6), r.submissions) for r in multi_touch(visits, clicks, ttl_days=2).collect()}
    assert got == {k: (round(credit, 6), len(subs)) for k, (credit, subs) in expected.items()}


def test_clicks_are_not_searched_again_for_each_model(spark, data_root):
    credit = multi_touch_attribution_job(spark, data_root)
    plan = credit._jdf.queryExecution().optimizedPlan().toString()
    assert "gclid" not in plan
