"""Change plans: the bid, keyword, negative and device-modifier changes the weekly
job would make, as reviewable tables. Nothing here talks to an ad platform."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.exprs import lower_trim, round_half_up
from adtally.functions.joins import small_side
from adtally.functions.windows import top_k
from adtally.operators.recommend import (
    BIDS_SQL,
    NEGATIVES_SQL,
    OPPORTUNITIES_SQL,
    PERFORMANCE_SQL,
    RIVAL_BRANDS,
    TERMS_SQL,
    bid_recommendations,
    keyword_opportunities,
    keyword_performance,
    negative_suggestions,
    search_term_performance,
)
from adtally.sources.ingest import client_for_customer, keyword_daily_micros, search_terms_micros
from adtally.sources.tables import Tables

# Place names that route a new keyword to the geographic ad group.
GEO_WORDS = ["brindale", "ostmere", "lumhaven", "nevford", "fenmont"]
# Configured device bid modifier targets.
DEVICE_TARGETS = {"MOBILE": 1.2, "DESKTOP": 1.0, "TABLET": 0.8}
# Parts into which each client's negative terms are split before they meet its campaigns.
TERM_SHARES = 32


def plan_bids(recs: DataFrame, criteria: DataFrame, max_increase: float = 0.5) -> DataFrame:
    """One bid change per (recommendation, live criterion with that keyword text).

    ``new = max(current, min((current + market) / 2, current * (1 + max_increase)))``
    to 2 places whatever the action, so a decrease never goes below the current CPC.
    Micros come from the rounded decimal, never from a truncated float.
    """
    live = (criteria.where(~F.col("negative") & (F.col("status") != "REMOVED")
                           & (F.col("campaign_status") == "ENABLED"))
            .select("client_id", "resource_name", lower_trim("keyword").alias("keyword"),
                    F.col("current_bid_micros").alias("live_bid_micros")))
    j = recs.join(live, ["client_id", "keyword"], "inner")
    cur, mkt = F.col("current_cpc"), F.col("market_cpc")
    new_bid = round_half_up(F.greatest(cur, F.least((cur + mkt) / 2, cur * (1 + max_increase))), 2)
    j = j.withColumn("new_bid", new_bid)
    return j.select(
        "client_id", "resource_name", "keyword", "action", "current_cpc", "market_cpc", "new_bid",
        F.when(cur != 0, round_half_up(F.lit(100.0) * (F.col("new_bid") - cur) / cur, 1)).alias("pct_change"),
        (F.col("new_bid").cast("decimal(20,2)") * F.lit(1_000_000)).cast("bigint").alias("new_bid_micros"),
        "live_bid_micros")


def spend_guardrail(recs: DataFrame, limit: float = 50.0) -> DataFrame:
    """Estimated added weekly spend per client from bid increases (ignoring the cap);
    a client above ``limit`` has all its bid changes blocked."""
    cur, mkt = F.col("current_cpc"), F.col("market_cpc")
    impact = F.sum(F.greatest(F.lit(0.0), F.lit(0.5) * ((cur + mkt) / 2 - cur)))
    return (recs.groupBy("client_id").agg(impact.alias("_impact"))
            .select("client_id", round_half_up("_impact", 2).alias("impact"),
                    (F.col("_impact") > limit).alias("blocked")))


def plan_keywords(opportunities: DataFrame, criteria: DataFrame, brands: list[str] | None = None,
                  priority: str = "high", limit: int = 20, match_type: str = "BROAD",
                  geo_words: list[str] | None = None) -> DataFrame:
    """New keywords to add, routed to an ad group theme, plus rejection counts.

    Rejections in order: other priority, rival brand, already present. Routes: 'geo'
    ('near me' or a place name), 'price' ('rate' or 'apr'), else 'core'. The first
    ``limit`` survivors by opportunity rank are kept.
    """
    brands = brands or RIVAL_BRANDS
    kw = F.lower("keyword")
    brand = F.lit(False)
    for b in brands:
        brand = brand | kw.contains(b)
    present = (criteria.where(~F.col("negative"))
               .select("client_id", lower_trim("keyword").alias("_lk"), F.lit(True).alias("_present"))
               .distinct())
    rows = (opportunities.withColumn("_lk", lower_trim("keyword"))
            .join(present, ["client_id", "_lk"], "left"))
    reason = (F.when(F.col("priority") != priority, "priority").when(brand, "brand")
              .when(F.col("_present").isNotNull(), "present"))
    rows = rows.withColumn("_reason", reason)
    geo = kw.contains("near me")
    for g in geo_words or GEO_WORDS:
        geo = geo | kw.contains(g)
    route = F.when(geo, "geo").when(kw.contains("rate") | kw.contains("apr"), "price").otherwise("core")
    kept = rows.where(F.col("_reason").isNull())
    adds = (top_k(kept, ["client_id"], [F.col("rank")], limit, ["_lk"], "_n")
            .select("client_id", F.lit("add").alias("status"), "keyword", route.alias("route"),
                    F.lit(match_type).alias("match_type"), F.lit(None).cast("bigint").alias("count")))
    rejected = (rows.where(F.col("_reason").isNotNull())
                .groupBy("client_id", F.concat(F.lit("rejected:"), F.col("_reason")).alias("status"))
                .agg(F.count(F.lit(1)).alias("count"))
                .select("client_id", "status", F.lit(None).cast("string").alias("keyword"),
                        F.lit(None).cast("string").alias("route"), F.lit(None).cast("string").alias("match_type"),
                        "count"))
    return adds.unionByName(rejected)


def known_keywords(criteria: DataFrame, keyword_report: DataFrame) -> DataFrame:
    """Distinct lower-trimmed keyword texts per client, from the criteria (positive and
    negative) and the keyword report."""
    a = criteria.select("client_id", lower_trim("keyword").alias("_lk"))
    b = keyword_report.select("client_id", lower_trim("keyword").alias("_lk"))
    return a.unionByName(b).distinct()


def split_known_terms(candidates: DataFrame, known: DataFrame) -> DataFrame:
    """Each candidate row (``seq``, client, keyword as given) with ``known``: whether its
    lower-trimmed text is among the client's known keywords. ``known`` is distinct per
    client and text, so the left join never repeats a candidate."""
    k = known.withColumn("known", F.lit(True))
    return (candidates.withColumn("_lk", lower_trim("keyword"))
            .join(k, ["client_id", "_lk"], "left")
            .select("seq", "client_id", "keyword", F.coalesce("known", F.lit(False)).alias("known")))


def plan_negatives(suggestions: DataFrame, criteria: DataFrame) -> DataFrame:
    """Phrase negatives for suggested terms not already negative in the account, one per
    term and enabled campaign of the client. A client's terms are spread over ``TERM_SHARES``
    tasks, each of which gets all of the client's campaigns."""
    existing = (criteria.where(F.col("negative"))
                .select("client_id", lower_trim("keyword").alias("term")).distinct())
    terms = (suggestions.select("client_id", lower_trim("term").alias("term"), "reason")
             .join(existing, ["client_id", "term"], "left_anti"))
    campaigns = (criteria.where(F.col("campaign_status") == "ENABLED")
                 .select("client_id", "campaign_id", "campaign_name").distinct()
                 .withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(TERM_SHARES - 1)))))
    return (terms.withColumn("_share", F.pmod(F.hash("term"), F.lit(TERM_SHARES)))
            .join(campaigns, ["client_id", "_share"])
            .select("client_id", "term", "campaign_id", "campaign_name", F.lit("PHRASE").alias("match_type"),
                    "reason"))


def search_campaigns(campaign_report: DataFrame, registry: DataFrame) -> DataFrame:
    """Enabled search campaigns per client with their greatest name seen."""
    rows = (campaign_report.where((F.col("campaign.status") == "ENABLED")
                                  & (F.col("campaign.advertising_channel_type") == "SEARCH"))
            .select("customer_id", F.col("campaign.id").cast("string").alias("campaign_id"),
                    F.col("campaign.name").alias("campaign_name")))
    return (client_for_customer(rows, registry)
            .groupBy("client_id", "campaign_id").agg(F.max("campaign_name").alias("campaign_name")))


def plan_device_modifiers(campaigns: DataFrame, targets: dict[str, float] | None = None,
                          existing: DataFrame | None = None) -> DataFrame:
    """Per campaign and configured device: current modifier (1.0 when none exists), the
    target, 'update' or 'create', and whether the change is below 0.01."""
    targets = targets or DEVICE_TARGETS
    t = F.array(*[F.struct(F.lit(d).alias("device"), F.lit(float(v)).alias("target_modifier"))
                  for d, v in targets.items()])
    rows = campaigns.select("client_id", "campaign_id", "campaign_name", F.inline(t))
    if existing is not None:
        rows = rows.join(existing.select("client_id", "campaign_id", "device",
                                         F.col("current_modifier").alias("_cur")),
                         ["client_id", "campaign_id", "device"], "left")
    else:
        rows = rows.withColumn("_cur", F.lit(None).cast("double"))
    return rows.select(
        "client_id", "campaign_id", "campaign_name", "device",
        F.coalesce("_cur", F.lit(1.0)).alias("current_modifier"), "target_modifier",
        F.when(F.col("_cur").isNotNull(), "update").otherwise("create").alias("action"),
        (F.abs(F.col("target_modifier") - F.coalesce("_cur", F.lit(1.0))) < 0.01).alias("no_change"))


def weekly_change_plan(bids: DataFrame, guardrail: DataFrame, negatives: DataFrame,
                       devices: DataFrame) -> DataFrame:
    """All planned changes: bids of clients the guardrail does not block, negatives and
    device modifiers that change something. A blocked client keeps the latter two."""
    allowed = guardrail.where(~F.col("blocked")).select("client_id")
    b = (bids.join(small_side(allowed, "allowed_clients"), "client_id", "left_semi")  # one row per client
         .select("client_id", F.lit("bid").alias("change_type"), F.col("resource_name").alias("target"),
                 F.col("new_bid").alias("value")))
    n = negatives.select("client_id", F.lit("negative").alias("change_type"),
                         F.concat_ws(":", "campaign_id", "term").alias("target"),
                         F.lit(None).cast("double").alias("value"))
    d = (devices.where(~F.col("no_change"))
         .select("client_id", F.lit("device_modifier").alias("change_type"),
                 F.concat_ws(":", "campaign_id", "device").alias("target"),
                 F.col("target_modifier").alias("value")))
    return b.unionByName(n).unionByName(d)


def action_log_entries(plan: DataFrame, at: str) -> DataFrame:
    """One log entry per planned action: timestamp, action type and JSON details."""
    return plan.select(F.to_timestamp(F.lit(at)).alias("timestamp"), "client_id",
                       F.col("change_type").alias("action_type"),
                       F.to_json(F.struct("target", "value")).alias("details"))


# ---------------------------------------------------------------- jobs over stored tables

def _recs(t: Tables) -> DataFrame:
    return bid_recommendations(keyword_performance(keyword_daily_micros(t.keyword_report)), t.market_keywords)


def _suggestions(t: Tables) -> DataFrame:
    return negative_suggestions(search_term_performance(search_terms_micros(t.search_term_report), keep_sets=True))


def plan_bids_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return plan_bids(_recs(t), t.keyword_criteria)


def spend_guardrail_job(spark: SparkSession, root: str) -> DataFrame:
    return spend_guardrail(_recs(Tables(spark, root)))


def plan_keywords_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    opps = keyword_opportunities(t.market_keywords, keyword_performance(keyword_daily_micros(t.keyword_report)))
    return plan_keywords(opps, t.keyword_criteria)


def plan_negatives_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return plan_negatives(_suggestions(t), t.keyword_criteria)


def plan_device_modifiers_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return plan_device_modifiers(search_campaigns(t.campaign_report, t.account_registry))


def split_known_terms_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return split_known_terms(t.market_keywords, known_keywords(t.keyword_criteria, t.keyword_report))


def weekly_change_plan_of(t: Tables) -> DataFrame:
    """The weekly change plan over the stored tables (see :func:`weekly_change_plan`)."""
    recs = _recs(t)
    return weekly_change_plan(plan_bids(recs, t.keyword_criteria), spend_guardrail(recs),
                              plan_negatives(_suggestions(t), t.keyword_criteria),
                              plan_device_modifiers(search_campaigns(t.campaign_report, t.account_registry)))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LT = r"lower(regexp_replace({x}, '^\s+|\s+$', '', 'g'))"

SPLIT_KNOWN_TERMS_SQL = """
WITH known AS (
    SELECT DISTINCT client_id, """ + _LT.format(x="keyword") + """ AS k FROM keyword_criteria
    UNION
    SELECT DISTINCT client_id, """ + _LT.format(x="keyword") + """ AS k FROM keyword_report)
SELECT m.seq, m.client_id, m.keyword, k.k IS NOT NULL AS known
FROM market_keywords m
LEFT JOIN known k ON k.client_id = m.client_id AND k.k = """ + _LT.format(x="m.keyword")

# Bid recommendations with the live criteria of the same keyword text.
PLAN_BIDS_SQL = "WITH " + PERFORMANCE_SQL + "," + BIDS_SQL + """,
live AS (
    SELECT client_id, resource_name, """ + _LT.format(x="keyword") + """ AS keyword, current_bid_micros
    FROM keyword_criteria WHERE NOT negative AND status <> 'REMOVED' AND campaign_status = 'ENABLED'),
planned AS (
    SELECT b.client_id, l.resource_name, b.keyword, b.action, b.current_cpc, b.market_cpc,
           round(greatest(b.current_cpc, least((b.current_cpc + b.market_cpc) / 2, b.current_cpc * 1.5))
                 ::DECIMAL(38, 12), 2)::DOUBLE AS new_bid,
           l.current_bid_micros AS live_bid_micros
    FROM bids b JOIN live l USING (client_id, keyword))
SELECT client_id, resource_name, keyword, action, current_cpc, market_cpc, new_bid,
       CASE WHEN current_cpc <> 0
            THEN round((100.0 * (new_bid - current_cpc) / current_cpc)::DECIMAL(38, 12), 1)::DOUBLE END AS pct_change,
       (new_bid::DECIMAL(20, 2) * 1000000)::BIGINT AS new_bid_micros, live_bid_micros
FROM planned"""

SPEND_GUARDRAIL_SQL = "WITH " + PERFORMANCE_SQL + "," + BIDS_SQL + """
SELECT client_id, round(sum(greatest(0.0, 0.5 * ((current_cpc + market_cpc) / 2 - current_cpc)))::DECIMAL(38, 12), 2)
           ::DOUBLE AS impact,
       sum(greatest(0.0, 0.5 * ((current_cpc + market_cpc) / 2 - current_cpc))) > 50 AS blocked
FROM bids GROUP BY client_id"""

PLAN_NEGATIVES_SQL = "WITH " + TERMS_SQL + "," + NEGATIVES_SQL + """,
existing AS (SELECT DISTINCT client_id, """ + _LT.format(x="keyword") + """ AS term FROM keyword_criteria WHERE negative),
kept AS (
    SELECT client_id, """ + _LT.format(x="term") + """ AS term, reason FROM negs
    WHERE reason IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM existing e WHERE e.client_id = negs.client_id
                      AND e.term = """ + _LT.format(x="negs.term") + """)),
campaigns AS (SELECT DISTINCT client_id, campaign_id, campaign_name FROM keyword_criteria
              WHERE campaign_status = 'ENABLED')
SELECT k.client_id, k.term, c.campaign_id, c.campaign_name, 'PHRASE' AS match_type, k.reason
FROM kept k JOIN campaigns c USING (client_id)"""

PLAN_DEVICE_MODIFIERS_SQL = """
WITH client_map AS (
    SELECT customer_id, min(client_id) AS client_id FROM account_registry
    WHERE client_id IS NOT NULL GROUP BY customer_id),
campaigns AS (
    SELECT coalesce(m.client_id, 'account_' || r.customer_id) AS client_id, CAST(r.campaign.id AS VARCHAR) AS campaign_id,
           max(r.campaign.name) AS campaign_name
    FROM campaign_report r LEFT JOIN client_map m USING (customer_id)
    WHERE r.campaign.status = 'ENABLED' AND r.campaign.advertising_channel_type = 'SEARCH'
    GROUP BY ALL),
targets AS (SELECT * FROM (VALUES ('MOBILE', 1.2), ('DESKTOP', 1.0), ('TABLET', 0.8)) t(device, target_modifier))
SELECT c.client_id, c.campaign_id, c.campaign_name, t.device, 1.0::DOUBLE AS current_modifier,
       t.target_modifier::DOUBLE AS target_modifier, 'create' AS action,
       abs(t.target_modifier::DOUBLE - 1.0) < 0.01 AS no_change
FROM campaigns c, targets t"""

PLAN_KEYWORDS_SQL = "WITH " + PERFORMANCE_SQL + "," + OPPORTUNITIES_SQL + """,
present AS (SELECT DISTINCT client_id, """ + _LT.format(x="keyword") + """ AS k FROM keyword_criteria WHERE NOT negative),
r AS (
    SELECT o.*, lower(o.keyword) AS lk,
           CASE WHEN o.priority <> 'high' THEN 'priority'
                WHEN contains(lower(o.keyword), 'zentrabank') OR contains(lower(o.keyword), 'quorvest')
                     OR contains(lower(o.keyword), 'marlowe lending') OR contains(lower(o.keyword), 'oakpine financial')
                     OR contains(lower(o.keyword), 'rivetcard') THEN 'brand'
                WHEN p.k IS NOT NULL THEN 'present' END AS reason
    FROM opps o LEFT JOIN present p ON p.client_id = o.client_id AND p.k = """ + _LT.format(x="o.keyword") + """),
kept AS (
    SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY rank) AS n FROM r WHERE reason IS NULL)
SELECT client_id, 'add' AS status, keyword,
       CASE WHEN contains(lk, 'near me') OR contains(lk, 'brindale') OR contains(lk, 'ostmere')
                 OR contains(lk, 'lumhaven') OR contains(lk, 'nevford') OR contains(lk, 'fenmont') THEN 'geo'
            WHEN contains(lk, 'rate') OR contains(lk, 'apr') THEN 'price' ELSE 'core' END AS route,
       'BROAD' AS match_type, NULL::BIGINT AS count
FROM kept WHERE n <= 20
UNION ALL
SELECT client_id, 'rejected:' || reason, NULL, NULL, NULL, count(*)::BIGINT FROM r WHERE reason IS NOT NULL
GROUP BY client_id, reason"""

WEEKLY_CHANGE_PLAN_SQL = """
SELECT client_id, 'bid' AS change_type, resource_name AS target, new_bid AS value FROM (""" + PLAN_BIDS_SQL + """) b
WHERE client_id NOT IN (SELECT client_id FROM (""" + SPEND_GUARDRAIL_SQL + """) g WHERE blocked)
UNION ALL
SELECT client_id, 'negative', campaign_id || ':' || term, NULL::DOUBLE FROM (""" + PLAN_NEGATIVES_SQL + """) n
UNION ALL
SELECT client_id, 'device_modifier', campaign_id || ':' || device, target_modifier
FROM (""" + PLAN_DEVICE_MODIFIERS_SQL + """) d WHERE NOT no_change"""
