"""Rule-based optimisation plans: target-driven bid moves, budget shifts between
campaigns, pause candidates, gating of planned actions and rollback checks.

Every rule reads aggregated delivery (keyword or campaign grain over a trailing
window ending before ``as_of``), so the inputs shuffle once at their natural
grain. Per-client settings are one row per client and are joined with a
broadcast hint: their size is bounded by the number of clients, not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.exprs import lower_trim, ratio, round_half_up
from adtally.functions.joins import small_side
from adtally.operators.attribution import attribute_clicks_by_month
from adtally.sources.ingest import between_dates, campaign_daily_micros, campaign_device_records, keyword_daily_micros
from adtally.sources.settings import campaign_budgets, client_goals, normalize_creatives
from adtally.sources.tables import Tables

# Default thresholds of the bid rules; a per-client settings row overrides any of them.
BID_RULE_DEFAULTS = {
    "lookback_days": 14,
    "min_clicks": 10,
    "zero_conv_min_clicks": 50,
    "cpa_high": 1.3,
    "cpa_low": 0.7,
    "roas_high": 1.5,
    "roas_low": 0.7,
    "roas_min_spend": 50.0,
    "share_room": 0.90,
    "max_increase": 0.15,
    "max_decrease": 0.30,
}

# Bid rules in the order they are tried, with the change each one asks for.
BID_RULES = [
    ("zero_conversions", -0.30),
    ("cpa_above_target", -0.15),
    ("cpa_below_target", 0.10),
    ("roas_below_target", -0.20),
    ("roas_above_target", 0.10),
    ("impression_share_recovery", 0.05),
]

KEY5 = ["client_id", "campaign_id", "ad_group_id", "keyword", "match_type"]


def _day(as_of: str, minus_days: int = 0) -> Column:
    return F.date_sub(F.to_date(F.lit(as_of)), minus_days)


def keyword_window(keyword_daily: DataFrame, as_of: str, days: int) -> DataFrame:
    """Keyword delivery summed over ``[as_of - days, as_of)`` per client, campaign, ad group,
    lower-trimmed keyword text and match type; cost stays in micros until the end."""
    rows = keyword_daily.where((F.col("date") >= _day(as_of, days)) & (F.col("date") < _day(as_of)))
    return (rows.groupBy("client_id", "campaign_id", "ad_group_id", lower_trim("keyword").alias("keyword"),
                         "match_type")
            .agg(F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions"),
                 (F.sum("cost_micros").cast("decimal(38,0)") / F.lit(1_000_000)).cast("double").alias("cost"),
                 F.sum("conversions").alias("conversions")))


def window_months(as_of: str, days: int) -> list[str]:
    """The click months (``yyyy-MM``) that ``[as_of - days, as_of)`` touches."""
    end = dt.date.fromisoformat(as_of[:10])
    start = end - dt.timedelta(days=days)
    months, d = [], dt.date(start.year, start.month, 1)
    while d < end:
        months.append(f"{d.year:04d}-{d.month:02d}")
        d = dt.date(d.year + d.month // 12, d.month % 12 + 1, 1)
    return months


def attributed_window(clicks: DataFrame, apps: DataFrame, as_of: str, days: int,
                      pairs: DataFrame | None = None) -> DataFrame:
    """Click-attributed applications of the clicks of ``[as_of - days, as_of)``.

    ``pairs``: attributed pairs already computed for a span covering the window (for
    example staged once for several runs); they are only filtered to the window."""
    if pairs is None:
        pairs = attribute_clicks_by_month(clicks, apps, months=window_months(as_of, days))
    return pairs.where((F.col("date") >= _day(as_of, days)) & (F.col("date") < _day(as_of)))


def funded_value() -> Column:
    return F.sum(F.when(F.col("funded") == 1, F.col("lifetime_value")).otherwise(0.0))


def keyword_value_window(pairs: DataFrame, as_of: str, days: int) -> DataFrame:
    """Funded lifetime value attributed to each keyword's clicks of ``[as_of - days, as_of)``."""
    rows = pairs.where((F.col("date") >= _day(as_of, days)) & (F.col("date") < _day(as_of))
                       & F.col("keyword").isNotNull())
    return (rows.groupBy("client_id", "campaign_id", "ad_group_id", lower_trim("keyword").alias("keyword"),
                         "match_type")
            .agg(funded_value().alias("value")))


def campaign_share_window(records: DataFrame, as_of: str, days: int) -> DataFrame:
    """Mean search impression share and budget-lost share per campaign over the window."""
    rows = records.where((F.col("date") >= _day(as_of, days)) & (F.col("date") < _day(as_of)))
    return rows.groupBy("client_id", "campaign_id").agg(
        F.avg("search_impr_share").alias("impression_share"),
        F.avg("search_budget_lost_impr_share").alias("budget_lost_share"))


def live_bids(criteria: DataFrame, with_bid: bool = True) -> DataFrame:
    """Enabled positive keyword criteria in enabled campaigns (that carry a bid, unless
    ``with_bid`` is false), keyed by lower-trimmed text."""
    bid = F.coalesce("current_bid_micros", "effective_bid_micros")
    live = ~F.col("negative") & (F.col("status") == "ENABLED") & (F.col("campaign_status") == "ENABLED")
    return (criteria.where(live & bid.isNotNull() if with_bid else live)
            .select("client_id", "campaign_id", "ad_group_id", lower_trim("keyword").alias("keyword"),
                    "match_type", "resource_name", "quality_score", bid.alias("bid_micros")))


def client_targets(keyword_daily: DataFrame, records: DataFrame, as_of: str, days: int = 90,
                   settings: DataFrame | None = None, pairs: DataFrame | None = None) -> DataFrame:
    """Per-client targets: configured values where ``settings`` has them, else the
    client's own account figures over the ``days`` before ``as_of``: CPA, the mean
    search impression share and, given the attributed ``pairs`` of those days, ROAS.
    Without a ROAS target the ROAS rules do not fire. One row per client."""
    kw = keyword_daily.where((F.col("date") >= _day(as_of, days)) & (F.col("date") < _day(as_of)))
    cpa = (kw.groupBy("client_id")
           .agg(F.sum("cost_micros").alias("_cost"), F.sum("conversions").alias("_conv"))
           .select("client_id", (F.col("_cost") / F.lit(1_000_000)).alias("_cost"),
                   ratio(F.col("_cost") / F.lit(1_000_000), "_conv").alias("account_cpa")))
    if pairs is not None:
        value = pairs.groupBy("client_id").agg(funded_value().alias("_value"))
        cpa = cpa.join(value, "client_id", "left").withColumn(
            "account_roas", F.when(F.col("_value") > 0, ratio("_value", "_cost"))).drop("_value")
    else:
        cpa = cpa.withColumn("account_roas", F.lit(None).cast("double"))
    cpa = cpa.drop("_cost")
    share = (records.where((F.col("date") >= _day(as_of, days)) & (F.col("date") < _day(as_of)))
             .groupBy("client_id").agg(F.avg("search_impr_share").alias("account_share")))
    out = cpa.join(share, "client_id", "full")
    cols = ["target_cpa", "target_roas", "target_impression_share", *BID_RULE_DEFAULTS]
    if settings is None:
        out = out.select("client_id", "account_cpa", "account_share", "account_roas",
                         *[F.lit(None).cast("double").alias(c) for c in cols])
    else:
        present = set(settings.columns)
        conf = settings.select("client_id", *[(F.col(c) if c in present else F.lit(None)).cast("double").alias(c)
                                              for c in cols])
        out = out.join(conf, "client_id", "left")
    return out.select(
        "client_id",
        F.coalesce("target_cpa", "account_cpa").alias("target_cpa"),
        F.coalesce("target_roas", "account_roas").alias("target_roas"),
        F.coalesce("target_impression_share", "account_share").alias("target_impression_share"),
        *[F.coalesce(F.col(k), F.lit(float(v))).alias(k) for k, v in BID_RULE_DEFAULTS.items()])


def target_bid_rules(window: DataFrame, values: DataFrame, shares: DataFrame, bids: DataFrame,
                     targets: DataFrame) -> DataFrame:
    """Bid moves for live keywords from their window delivery against client targets.

    Rules, first that applies (thresholds from the client's settings):
    zero conversions on at least ``zero_conv_min_clicks`` clicks: -30%;
    CPA above ``cpa_high`` x target on ``min_clicks``: -15%;
    CPA below ``cpa_low`` x target with impression share below ``share_room``: +10%;
    ROAS below ``roas_low`` x target with spend above ``roas_min_spend``: -20%;
    ROAS above ``roas_high`` x target: +10%;
    impression share below its target with CPA within ``cpa_high`` x target: +5%.
    Each change is clamped to ``[-max_decrease, max_increase]``. ROAS is the attributed
    funded lifetime value divided by cost (2.0: value twice the cost).
    """
    t = small_side(targets, "bid_targets")  # one row per client
    rows = (window.join(bids, KEY5, "inner")
            .join(values, KEY5, "left")
            .join(shares, ["client_id", "campaign_id"], "left")
            .join(t, "client_id", "left"))
    clicks, conv, cost = F.col("clicks"), F.col("conversions"), F.col("cost")
    cpa = F.when(conv > 0, cost / conv)
    roas = F.when(cost > 0, F.coalesce("value", F.lit(0.0)) / cost)
    share = F.col("impression_share")
    tcpa, troas, tshare = F.col("target_cpa"), F.col("target_roas"), F.col("target_impression_share")
    enough = clicks >= F.col("min_clicks")
    conds = {
        "zero_conversions": (clicks >= F.col("zero_conv_min_clicks")) & (conv == 0),
        "cpa_above_target": enough & (cpa > tcpa * F.col("cpa_high")),
        "cpa_below_target": enough & (cpa < tcpa * F.col("cpa_low")) & (share < F.col("share_room")),
        "roas_below_target": (cost > F.col("roas_min_spend")) & (roas < troas * F.col("roas_low")),
        "roas_above_target": roas > troas * F.col("roas_high"),
        "impression_share_recovery": (share < tshare) & (cpa <= tcpa * F.col("cpa_high")),
    }
    rule, change = F.lit(None).cast("string"), F.lit(None).cast("double")
    for name, pct in reversed(BID_RULES):
        hit = F.coalesce(conds[name], F.lit(False))
        rule = F.when(hit, F.lit(name)).otherwise(rule)
        change = F.when(hit, F.lit(pct)).otherwise(change)
    clamped = F.greatest(-F.col("max_decrease"), F.least(F.col("max_increase"), change))
    current = (F.col("bid_micros").cast("decimal(38,0)") / F.lit(1_000_000)).cast("double")
    out = rows.select(
        "client_id", "resource_name", "campaign_id", "ad_group_id", "keyword", "match_type",
        "clicks", "cost", "conversions", F.coalesce("value", F.lit(0.0)).alias("value"),
        round_half_up(cpa, 2).alias("cpa"), round_half_up(roas, 4).alias("roas"),
        round_half_up(share, 4).alias("impression_share"),
        round_half_up(tcpa, 2).alias("target_cpa"), "target_roas",
        round_half_up(tshare, 4).alias("target_impression_share"),
        "quality_score", rule.alias("rule"), clamped.alias("change_pct"), current.alias("current_bid"))
    out = out.where(F.col("rule").isNotNull())
    new_bid = round_half_up(F.col("current_bid") * (F.lit(1.0) + F.col("change_pct")), 2)
    return out.withColumn("new_bid", new_bid).withColumn(
        "new_bid_micros", (F.col("new_bid").cast("decimal(20,2)") * F.lit(1_000_000)).cast("bigint"))


# Budget shift settings: share moved from each source, the daily floor a budget keeps,
# the largest raise one target takes, and how many days a campaign must have run.
BUDGET_DEFAULTS = {"lookback_days": 30, "shift": 0.10, "floor": 10.0, "max_raise": 0.25, "min_age_days": 30,
                   "bad_cpa": 2.0, "good_cpa": 0.5}


def campaign_window(campaign_daily: DataFrame, shares: DataFrame, as_of: str, days: int) -> DataFrame:
    """Campaign delivery over ``[as_of - days, as_of)`` with its first day ever seen and
    its mean budget-lost impression share."""
    first_seen = campaign_daily.groupBy("client_id", "campaign_id").agg(F.min("date").alias("first_seen"))
    rows = campaign_daily.where((F.col("date") >= _day(as_of, days)) & (F.col("date") < _day(as_of)))
    sums = rows.groupBy("client_id", "campaign_id").agg(
        F.max(F.struct("date", "campaign_name")).getField("campaign_name").alias("campaign_name"),
        F.countDistinct("date").alias("days"),
        (F.sum("cost_micros").cast("decimal(38,0)") / F.lit(1_000_000)).cast("double").alias("cost"),
        F.sum("conversions").alias("conversions"))
    return (sums.join(first_seen, ["client_id", "campaign_id"], "inner")
            .join(shares.select("client_id", "campaign_id", "budget_lost_share"), ["client_id", "campaign_id"],
                  "left"))


def reallocate_budget(window: DataFrame, budgets: DataFrame, as_of: str, **settings) -> DataFrame:
    """Move budget from the least efficient fifth of a client's campaigns to the best fifth.

    Campaigns with spend in the window and at least ``min_age_days`` of history are
    ranked by conversions per unit cost into fifths by percent rank within the client
    (1 + floor(5 x percent rank), the last one folded into the fifth), so a client with
    two campaigns has a best and a worst fifth; the window runs over per-campaign totals. A bottom-fifth campaign whose CPA is above
    ``bad_cpa`` x the account CPA (or that has no conversions) gives ``shift`` of its
    budget, never going under ``floor``. A top-fifth campaign with CPA below ``good_cpa``
    x the account CPA that loses impression share to budget receives, in proportion to
    its budget, at most ``max_raise`` of it. Givers are scaled down when receivers cannot
    take the whole pool, so the client's total budget does not change.
    """
    s = {**BUDGET_DEFAULTS, **settings}
    w = (window.where((F.col("cost") > 0) & (F.col("first_seen") <= _day(as_of, int(s["min_age_days"]))))
         .join(budgets.select("client_id", "campaign_id", "daily_budget"), ["client_id", "campaign_id"], "inner"))
    per_client = Window.partitionBy("client_id")
    eff = F.col("conversions") / F.col("cost")
    rank = F.percent_rank().over(per_client.orderBy(eff.desc(), F.col("campaign_id")))
    w = (w.withColumn("fifth", F.least(F.lit(5), F.floor(rank * 5).cast("int") + 1))
         .withColumn("account_cpa", ratio(F.sum("cost").over(per_client), F.sum("conversions").over(per_client)))
         .withColumn("cpa", ratio("cost", "conversions")))
    budget = F.col("daily_budget")
    bad = (F.col("fifth") == 5) & (F.col("conversions").eqNullSafe(0) | (F.col("cpa") > s["bad_cpa"] * F.col("account_cpa")))
    good = ((F.col("fifth") == 1) & (F.col("cpa") < s["good_cpa"] * F.col("account_cpa"))
            & (F.coalesce("budget_lost_share", F.lit(0.0)) > 0))
    give = F.when(bad, F.greatest(F.lit(0.0), F.least(budget * s["shift"], budget - s["floor"])))
    room = F.when(good, budget * s["max_raise"])
    w = (w.withColumn("_give", F.coalesce(give, F.lit(0.0))).withColumn("_room", F.coalesce(room, F.lit(0.0)))
         .withColumn("_pool", F.sum("_give").over(per_client))
         .withColumn("_space", F.sum("_room").over(per_client))
         .withColumn("_moved", F.least("_pool", "_space")))
    delta = (F.when(F.col("_give") > 0, -F.col("_give") * F.col("_moved") / F.col("_pool"))
             .when(F.col("_room") > 0, F.col("_room") * F.col("_moved") / F.col("_space")))
    out = w.withColumn("change", delta).where(F.col("change").isNotNull() & (F.col("change") != 0))
    return out.select(
        "client_id", "campaign_id", "campaign_name", "fifth", "cost", "conversions",
        round_half_up("cpa", 2).alias("cpa"), round_half_up("account_cpa", 2).alias("account_cpa"),
        round_half_up("daily_budget", 2).alias("daily_budget"),
        round_half_up(budget + F.col("change"), 2).alias("new_budget"),
        round_half_up("change", 2).alias("change"),
        F.when(F.col("change") < 0, "source").otherwise("target").alias("role"))


# Pause rule settings (clicks and spend over the look-back window).
PAUSE_DEFAULTS = {"lookback_days": 30, "zero_conv_min_clicks": 50, "cpa_min_clicks": 20, "cpa_multiplier": 3.0,
                  "low_quality": 3, "ad_group_min_spend": 200.0, "ctr_min_impressions": 1000, "ctr_share": 0.5}
# Days over which the click-through rates of ads are compared.
AD_CTR_DAYS = 14


def ad_window(creatives: DataFrame, as_of: str, days: int, ctr_days: int = AD_CTR_DAYS) -> DataFrame:
    """Delivery of each ad over ``[as_of - days, as_of)`` with its latest status and strength.

    ``ctr``, ``ctr_impressions`` and ``group_ctr``, the rate of all ads of the ad group, cover the last ``ctr_days``."""
    rows = creatives.where((F.col("date") >= _day(as_of, max(days, ctr_days))) & (F.col("date") < _day(as_of)))
    total = lambda c, n: F.sum(F.when(F.col("date") >= _day(as_of, n), F.col(c)).otherwise(0))
    ads = rows.groupBy("client_id", "campaign_id", "ad_group_id", "ad_id").agg(
        F.max_by(F.struct("status", "ad_strength"), "date").alias("_now"),
        *[total(c, days).alias(c) for c in ("clicks", "cost", "conversions")],
        total("clicks", ctr_days).alias("_ctr_clicks"), total("impressions", ctr_days).alias("ctr_impressions"))
    group = Window.partitionBy("client_id", "campaign_id", "ad_group_id")
    return ads.select(
        "client_id", "campaign_id", "ad_group_id", "ad_id", "_now.*", "clicks", "cost", "conversions", "ctr_impressions",
        ratio("_ctr_clicks", "ctr_impressions").alias("ctr"),
        ratio(F.sum("_ctr_clicks").over(group), F.sum("ctr_impressions").over(group)).alias("group_ctr"))


def pause_candidates(window: DataFrame, bids: DataFrame, targets: DataFrame, criteria: DataFrame,
                     ads: DataFrame | None = None, **settings) -> DataFrame:
    """Keywords, ad groups and, given the :func:`ad_window` rows, ads to pause, each with its first reason.

    Keywords (live criteria with delivery in the window): no conversions on at least
    ``zero_conv_min_clicks`` clicks; CPA above ``cpa_multiplier`` x the client's CPA on at
    least ``cpa_min_clicks`` clicks; quality score of ``low_quality`` or less (a score of
    0 is unscored) with CPA above the client's target. Ad groups: no enabled keyword
    left once the flagged keywords are paused; or spend above ``ad_group_min_spend``
    with no conversions. Enabled ads: as keywords, with a strength of POOR as low quality.

    Last, on all levels: more than ``ctr_min_impressions`` impressions with a click-through rate below
    ``ctr_share`` x that of the client's keywords, or for an ad that of its ad group.
    """
    s = {**PAUSE_DEFAULTS, **settings}
    per_client = window.groupBy("client_id").agg(
        ratio(F.sum("cost"), F.sum("conversions")).alias("account_cpa"),
        ratio(F.sum("clicks"), F.sum("impressions")).alias("account_ctr"))
    accounts = small_side(per_client, "pause_client_rates")
    goals = small_side(targets.select("client_id", "target_cpa"), "pause_targets")
    kw = window.join(bids, KEY5, "inner").join(accounts, "client_id", "left").join(goals, "client_id", "left")
    cpa = ratio("cost", "conversions")
    qs = F.when(F.col("quality_score") > 0, F.col("quality_score"))

    def seldom_clicked(ctr: Column, impressions: str, usual: str) -> Column:
        return (F.col(impressions) > s["ctr_min_impressions"]) & (ctr < s["ctr_share"] * F.col(usual))

    def reason(poor: Column, seldom: Column) -> Column:
        return (F.when((F.col("clicks") >= s["zero_conv_min_clicks"]) & (F.col("conversions") == 0),
                       "clicks_without_conversion")
                .when((F.col("clicks") >= s["cpa_min_clicks"]) & (cpa > s["cpa_multiplier"] * F.col("account_cpa")),
                      "cost_far_above_account")
                .when(poor & (cpa > F.col("target_cpa")), "poor_quality_over_target")
                .when(seldom, "seldom_clicked"))

    low_ctr = seldom_clicked(ratio("clicks", "impressions"), "impressions", "account_ctr")
    keywords = (kw.withColumn("reason", reason(qs <= s["low_quality"], low_ctr)).where(F.col("reason").isNotNull())
                .select("client_id", F.lit("keyword").alias("level"), "campaign_id", "ad_group_id",
                        "resource_name", "keyword", "match_type", "clicks", "cost", "conversions",
                        round_half_up(cpa, 2).alias("cpa"), "quality_score", "reason"))
    enabled = (criteria.where(~F.col("negative") & F.col("ad_group_id").isNotNull())
               .select("client_id", "campaign_id", "ad_group_id", "resource_name",
                       (F.col("status") == "ENABLED").alias("_on")))
    flagged = keywords.select("resource_name", F.lit(True).alias("_flagged"))
    remaining = (enabled.join(flagged, "resource_name", "left")
                 .groupBy("client_id", "campaign_id", "ad_group_id")
                 .agg(F.count_if(F.col("_on") & F.col("_flagged").isNull()).alias("_left")))
    spend = window.groupBy("client_id", "campaign_id", "ad_group_id").agg(
        F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions"), F.sum("cost").alias("cost"),
        F.sum("conversions").alias("conversions"))
    groups = (remaining.join(spend, ["client_id", "campaign_id", "ad_group_id"], "full")
              .join(accounts, "client_id", "left"))
    g_reason = (F.when(F.col("_left") == 0, "all_keywords_paused")
                .when((F.col("cost") > s["ad_group_min_spend"]) & (F.col("conversions") == 0),
                      "spend_without_conversion")
                .when(low_ctr, "seldom_clicked"))
    ad_groups = (groups.withColumn("reason", g_reason).where(F.col("reason").isNotNull())
                 .select("client_id", F.lit("ad_group").alias("level"), "campaign_id", "ad_group_id",
                         F.lit(None).cast("string").alias("resource_name"), F.lit(None).cast("string").alias("keyword"),
                         F.lit(None).cast("string").alias("match_type"), "clicks", "cost", "conversions",
                         round_half_up(ratio("cost", "conversions"), 2).alias("cpa"),
                         F.lit(None).cast("int").alias("quality_score"), "reason"))
    found = keywords.unionByName(ad_groups).withColumn("ad_id", F.lit(None).cast("string"))
    if ads is None:
        return found
    live = (ads.where(F.col("status") == "ENABLED").join(accounts, "client_id", "left")
            .join(goals, "client_id", "left"))
    why = reason(F.col("ad_strength") == "POOR", seldom_clicked(F.col("ctr"), "ctr_impressions", "group_ctr"))
    return found.unionByName(
        live.withColumn("reason", why).where(F.col("reason").isNotNull())
        .select("client_id", F.lit("ad").alias("level"), "campaign_id", "ad_group_id", "ad_id", "clicks", "cost",
                "conversions", round_half_up(cpa, 2).alias("cpa"), "reason"), allowMissingColumns=True)


# Gate settings: the largest bid change one action may make, actions per client and
# day, the cool-down between changes of one entity, and the daily campaign spend
# above which any action needs a person's approval.
GATE_DEFAULTS = {"max_change": 0.30, "daily_limit": 100, "cool_down_hours": 24, "high_spend": 500.0,
                 "buckets": 64}


def planned_actions(bid_moves: DataFrame, pauses: DataFrame, budget_moves: DataFrame | None = None) -> DataFrame:
    """Bid moves, pauses and budget changes in one action form:
    client_id, entity_type, entity_id, campaign_id, action, change_pct, reason."""
    bids = bid_moves.select(
        "client_id", F.lit("keyword").alias("entity_type"), F.col("resource_name").alias("entity_id"),
        "campaign_id", F.when(F.col("change_pct") > 0, "bid_increase").otherwise("bid_decrease").alias("action"),
        "change_pct", F.col("rule").alias("reason"))
    stops = pauses.select(
        "client_id", F.col("level").alias("entity_type"),
        F.coalesce("resource_name", F.concat_ws(":", "campaign_id", "ad_group_id", "ad_id")).alias("entity_id"),
        "campaign_id", F.lit("pause").alias("action"), F.lit(None).cast("double").alias("change_pct"), "reason")
    out = bids.unionByName(stops)
    if budget_moves is not None:
        out = out.unionByName(budget_moves.select(
            "client_id", F.lit("campaign").alias("entity_type"), F.col("campaign_id").alias("entity_id"),
            "campaign_id", F.lit("budget").alias("action"),
            (F.col("change") / F.col("daily_budget")).alias("change_pct"), F.col("role").alias("reason")))
    return out


def _top_per_client(df: DataFrame, order: list[Column], limit_col: str, buckets: int) -> DataFrame:
    """``_rank`` within the client by ``order``, computed only for rows that can be inside
    the client's limit: first per (client, hash bucket) keeping the bucket's best
    ``limit`` rows, then per client over those. A client holding most rows therefore
    spreads over ``buckets`` tasks; the rows never reaching the second pass get NULL."""
    bucket = F.pmod(F.xxhash64("entity_type", "entity_id"), F.lit(buckets))
    first = Window.partitionBy("client_id", "_bucket").orderBy(*order)
    ranked = (df.withColumn("_bucket", bucket).withColumn("_r1", F.row_number().over(first)))
    inside = ranked.where(F.col("_r1") <= F.col(limit_col))
    second = Window.partitionBy("client_id").orderBy(*order)
    ranked_inside = inside.withColumn("_rank", F.row_number().over(second)).select(
        "client_id", "entity_type", "entity_id", "action", "_rank")
    return ranked.join(ranked_inside, ["client_id", "entity_type", "entity_id", "action"], "left").drop(
        "_bucket", "_r1")


def gate_actions(plan: DataFrame, log: DataFrame, daily_spend: DataFrame, at: str, **settings) -> DataFrame:
    """Apply caps, the cool-down, the daily action limit and approval levels to a plan.

    ``plan``: :func:`planned_actions` rows. ``log``: earlier actions (timestamp,
    client_id, entity_type, entity_id). ``daily_spend``: client_id, campaign_id,
    mean daily cost. ``at``: the run time.

    A bid change is capped at ``max_change``. An entity changed within
    ``cool_down_hours`` before ``at`` is held back, and so are all but the largest of several
    actions on one entity. Of the rest, each client takes at
    most ``daily_limit`` actions on ``at``'s day, counting actions already logged that day,
    the largest changes first (pauses rank as full changes). Levels: 1 for bid changes
    up to 10% and zero-conversion keyword pauses; 2 for bid changes up to 20%, budget
    shifts up to 15% and other keyword pauses; 3 for anything larger, ad group pauses,
    and any action on a campaign spending more than ``high_spend`` a day.
    """
    s = {**GATE_DEFAULTS, **settings}
    ts = F.to_timestamp(F.lit(at))
    recent = (log.where((F.col("timestamp") > ts - F.expr(f"INTERVAL {int(s['cool_down_hours'])} HOURS"))
                        & (F.col("timestamp") <= ts))
              .select("client_id", "entity_type", "entity_id").distinct()
              .withColumn("_cool", F.lit(True)))
    used = (log.where((F.to_date("timestamp") == F.to_date(ts)) & (F.col("timestamp") <= ts))
            .groupBy("client_id").agg(F.count(F.lit(1)).alias("_used")))
    rows = (plan.join(recent, ["client_id", "entity_type", "entity_id"], "left")
            .join(small_side(used, "gate_used_today"), "client_id", "left")
            .join(daily_spend.select("client_id", "campaign_id", "daily_cost"), ["client_id", "campaign_id"], "left"))
    cap = float(s["max_change"])
    is_bid = F.col("action").startswith("bid_")
    capped = F.when(is_bid, F.signum("change_pct") * F.least(F.abs("change_pct"), F.lit(cap))).otherwise(
        F.col("change_pct"))
    rows = (rows.withColumn("capped_change_pct", capped)
            .withColumn("_limit", F.greatest(F.lit(0), F.lit(int(s["daily_limit"])) - F.coalesce("_used", F.lit(0)))))
    size = F.when(F.col("action") == "pause", F.lit(1.0)).otherwise(F.abs("capped_change_pct"))
    order = [size.desc(), F.col("entity_type"), F.col("entity_id"), F.col("action")]
    # One change per entity and run: the largest, so a pause wins over a bid change.
    nth = F.row_number().over(Window.partitionBy("client_id", "entity_type", "entity_id").orderBy(*order))
    rows = rows.withColumn("_again", nth > 1)
    free = rows.where(F.col("_cool").isNull() & ~F.col("_again"))
    ranked = _top_per_client(free, order, "_limit", int(s["buckets"]))
    held = rows.where(F.col("_cool").isNotNull() | F.col("_again")).withColumn("_rank", F.lit(None).cast("int"))
    allr = ranked.unionByName(held)
    status = (F.when(F.col("_cool").isNotNull(), "held:cool_down")
              .when(F.col("_again"), "held:other_action")
              .when(F.col("_rank").isNull() | (F.col("_rank") > F.col("_limit")), "held:daily_limit")
              .otherwise("approved"))
    mag = F.abs("capped_change_pct")
    level = (F.when(F.coalesce(F.col("daily_cost"), F.lit(0.0)) > s["high_spend"], 3)
             .when(is_bid & (mag <= 0.10), 1).when(is_bid & (mag <= 0.20), 2).when(is_bid, 3)
             .when(F.col("action") == "budget", F.when(mag <= 0.15, 2).otherwise(3))
             .when((F.col("entity_type") == "keyword") & (F.col("reason") == "clicks_without_conversion"), 1)
             .when(F.col("entity_type") == "keyword", 2)
             .otherwise(3))
    return allr.select(
        "client_id", "entity_type", "entity_id", "campaign_id", "action", "reason", "change_pct",
        round_half_up("capped_change_pct", 4).alias("capped_change_pct"),
        (is_bid & (F.abs("change_pct") > cap)).alias("capped"),
        status.alias("status"), level.alias("approval_level"))


def action_log(gated: DataFrame, at: str) -> DataFrame:
    """Log rows for the approved actions of a gated plan, stamped ``at``."""
    return (gated.where(F.col("status") == "approved")
            .select(F.to_timestamp(F.lit(at)).alias("timestamp"), "client_id", "entity_type", "entity_id",
                    "campaign_id", "action", "capped_change_pct", "reason"))


ROLLBACK_DEFAULTS = {"pre_days": 7, "post_days": 1, "spike": 2.0}


def rollback_candidates(log: DataFrame, campaign_daily: DataFrame, **settings) -> DataFrame:
    """Runs after which the touched campaigns' CPA more than doubled.

    A run is one log timestamp of one client. Its campaigns are compared over the
    ``pre_days`` full days before the run day and the ``post_days`` days after it. Each
    run-campaign pair is expanded to those days (a bounded explode) and equi-joined with
    the daily table on client, campaign and date, so no range join is needed. With no
    conversions after the run, the post CPA is undefined and the run is flagged when
    post spend alone exceeds ``spike`` x the pre CPA.
    """
    s = {**ROLLBACK_DEFAULTS, **settings}
    pre, post = int(s["pre_days"]), int(s["post_days"])
    runs = (log.select("client_id", F.col("timestamp").alias("run_at"), "campaign_id").distinct()
            .withColumn("_off", F.explode(F.array(*[F.lit(i) for i in [*range(-pre, 0), *range(1, post + 1)]])))
            .withColumn("date", F.date_add(F.to_date("run_at"), F.col("_off"))))
    daily = campaign_daily.select("client_id", "campaign_id", "date", "cost_micros", "conversions")
    j = runs.join(daily, ["client_id", "campaign_id", "date"], "left")
    is_post = F.col("_off") > 0
    sums = j.groupBy("client_id", "run_at").agg(
        F.countDistinct("campaign_id").alias("campaigns"),
        (F.sum(F.when(~is_post, F.col("cost_micros"))).cast("decimal(38,0)") / 1_000_000).cast("double").alias("pre_cost"),
        F.sum(F.when(~is_post, F.col("conversions"))).alias("pre_conversions"),
        (F.sum(F.when(is_post, F.col("cost_micros"))).cast("decimal(38,0)") / 1_000_000).cast("double").alias("post_cost"),
        F.sum(F.when(is_post, F.col("conversions"))).alias("post_conversions"))
    pre_cpa = ratio("pre_cost", "pre_conversions")
    post_cpa = ratio("post_cost", "post_conversions")
    spike = float(s["spike"])
    flag = F.coalesce(F.when(post_cpa.isNotNull(), post_cpa > spike * pre_cpa),
                      F.when(pre_cpa.isNotNull(), F.coalesce("post_cost", F.lit(0.0)) > spike * pre_cpa),
                      F.lit(False))
    return sums.select("client_id", "run_at", "campaigns", "pre_cost", "pre_conversions",
                       round_half_up(pre_cpa, 2).alias("pre_cpa"), "post_cost", "post_conversions",
                       round_half_up(post_cpa, 2).alias("post_cpa"), flag.alias("rollback"))


# ---------------------------------------------------------------- jobs over stored tables

AS_OF = "2026-04-01"


def _last_days(campaign_report: DataFrame, as_of: str, days: int) -> DataFrame:
    return between_dates(campaign_report, _day(as_of, days), _day(as_of, 1))


def bid_rule_inputs(t: Tables, as_of: str = AS_OF, settings: DataFrame | None = None,
                    pairs: DataFrame | None = None):
    """Window delivery, attributed value, campaign shares, live bids and targets for the
    bid rules; ``pairs`` as in :func:`attributed_window`."""
    days = int(BID_RULE_DEFAULTS["lookback_days"])
    kd = keyword_daily_micros(t.keyword_report)
    records = campaign_device_records(_last_days(t.campaign_report, as_of, 90), t.account_registry)
    window = keyword_window(kd, as_of, days)
    pairs = attributed_window(t.ad_clicks, t.loan_applications, as_of, 90, pairs)
    values = keyword_value_window(pairs, as_of, days)
    shares = campaign_share_window(records, as_of, days)
    targets = client_targets(kd, records, as_of, settings=settings, pairs=pairs)
    return window, values, shares, live_bids(t.keyword_criteria), targets


def target_bid_rules_job(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Bid moves towards the targets that each client has set on the day; without one, towards its own average."""
    t = Tables(spark, root)
    return target_bid_rules(*bid_rule_inputs(t, as_of, client_goals(t.bidding_config, as_of)))


def reallocate_budget_job(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Budget moves between campaigns, starting from the budgets set on the day."""
    t, days = Tables(spark, root), int(BUDGET_DEFAULTS["lookback_days"])
    shares = campaign_share_window(
        campaign_device_records(_last_days(t.campaign_report, as_of, days), t.account_registry), as_of, days)
    # A campaign's age needs its first day, so delivery is read from the start.
    window = campaign_window(campaign_daily_micros(t.campaign_report, t.account_registry), shares, as_of, days)
    return reallocate_budget(window, campaign_budgets(t.bidding_config, as_of), as_of)


def pause_candidates_job(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, root)
    kd = keyword_daily_micros(t.keyword_report)
    records = campaign_device_records(_last_days(t.campaign_report, as_of, 90), t.account_registry)
    window = keyword_window(kd, as_of, int(PAUSE_DEFAULTS["lookback_days"]))
    return pause_candidates(window, live_bids(t.keyword_criteria, with_bid=False).drop("bid_micros"),
                            client_targets(kd, records, as_of, settings=client_goals(t.bidding_config, as_of)),
                            t.keyword_criteria,
                            ad_window(normalize_creatives(t.ad_report), as_of, int(PAUSE_DEFAULTS["lookback_days"])))
