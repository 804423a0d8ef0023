"""Audiences: the people in them, which bid, exclusion and cross-sell rules apply to which
campaigns, and how the bids for an audience follow its cost per acquisition.

Targeting rules match a campaign by its name or channel type. They are configuration (a few dozen entries), so they travel as a literal
array on every campaign row and are filtered in place: no join, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.exprs import nullif_blank
from adtally.sources.ingest import client_for_customer
from adtally.sources.settings import latest_deliveries
from adtally.sources.tables import Tables

# Audience rules: (audience, kind, bid modifier or None for an exclusion, match, patterns).
# match 'name' is a case-insensitive substring of the campaign name; 'search' is every
# search campaign; 'acquisition' is every campaign that is neither remarketing nor cross-sell.
AUDIENCE_RULES = [
    ("recent_applicants", "exclude", None, "acquisition", []),
    ("calculator_users", "bid", 1.25, "search", []),
    ("card_holders", "cross_sell", 1.10, "name", ["Vehicle", "Personal"]),
    ("borrowers", "cross_sell", 1.15, "name", ["Certificate", "Savings"]),
    ("savers", "bid", 0.80, "name", ["Mortgage", "Home Equity", "Loan"]),
]

# Campaign-name markers of campaigns that do not acquire new members.
NON_ACQUISITION = ["remarketing", "cross-sell"]


def _rules_array(rules) -> Column:
    return F.array(*[
        F.struct(F.lit(a).alias("audience"), F.lit(k).alias("kind"),
                 F.lit(m).cast("double").alias("bid_modifier"), F.lit(how).alias("match"),
                 F.array(*[F.lit(p.lower()) for p in pats]).cast("array<string>").alias("patterns"))
        for a, k, m, how, pats in rules])


def audience_targeting(campaigns: DataFrame, rules=None) -> DataFrame:
    """One row per campaign and matching rule.

    ``campaigns``: client_id, campaign_id, campaign_name, channel_type. ``matched_on``
    is the first pattern found in the name, 'SEARCH' for the search rule, or
    'acquisition'.
    """
    rules = rules or AUDIENCE_RULES
    name = F.lower(F.col("campaign_name"))
    acquisition = F.lit(True)
    for marker in NON_ACQUISITION:
        acquisition = acquisition & ~name.contains(marker)

    def first_pattern(r):
        return F.try_element_at(F.filter(r["patterns"], lambda p: name.contains(p)), F.lit(1))

    def matched(r):
        return (F.when(r["match"] == "search", F.when(F.col("channel_type") == "SEARCH", F.lit("SEARCH")))
                .when(r["match"] == "acquisition", F.when(acquisition, F.lit("acquisition")))
                .otherwise(first_pattern(r)))

    hits = F.filter(F.transform(_rules_array(rules), lambda r: r.withField("matched_on", matched(r))),
                    lambda r: r["matched_on"].isNotNull())
    return campaigns.select("client_id", "campaign_id", "campaign_name", "channel_type",
                            F.inline(hits)).select(
        "client_id", "campaign_id", "campaign_name", "channel_type", "audience", "kind", "bid_modifier",
        "matched_on")


def live_campaigns(campaign_report: DataFrame, registry: DataFrame) -> DataFrame:
    """Campaigns whose latest record is not removed, with the latest name and channel type."""
    rows = campaign_report.select(
        "customer_id", F.col("campaign.id").cast("string").alias("campaign_id"),
        F.struct("landed_at", F.col("segments.date").alias("day"), F.col("campaign.name").alias("campaign_name"),
                 F.col("campaign.status").alias("status"),
                 F.col("campaign.advertising_channel_type").alias("channel_type")).alias("r"))
    latest = rows.groupBy("customer_id", "campaign_id").agg(F.max("r").alias("r"))
    live = latest.where(F.col("r.status") != "REMOVED").select(
        "customer_id", "campaign_id", "r.campaign_name", "r.channel_type")
    return client_for_customer(live, registry).select("client_id", "campaign_id", "campaign_name", "channel_type")


def audience_targeting_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audience_targeting(live_campaigns(t.campaign_report, t.account_registry))


def _hashed(value: Column) -> Column:
    """SHA-256 of a normalised contact field; NULL when nothing is left of it."""
    return F.sha2(nullif_blank(value), 256)


def build_audiences(members: DataFrame, visits: DataFrame, rich_deposits: float = 50_000.0,
                    recent_days: int = 30, as_of: str = "2026-03-31") -> DataFrame:
    """Members of each audience with hashed contact fields, and visitors by their hashed id.

    Only members who agreed to marketing, haven't closed their account and can be reached by
    email or phone are included; a member may be in several audiences. An address or number that any member
    of the client refused marketing for is left out. Visitor audiences cover the last ``recent_days``
    days up to ``as_of``: those who applied, and those who looked around but didn't.
    """
    email = F.lower(F.trim(F.regexp_replace("email", r"\s", "")))
    contacts = members.select("*", _hashed(email).alias("email_hash"),
                              _hashed(F.regexp_replace("phone", r"[^0-9]", "")).alias("phone_hash"))
    agreed = contacts.where(F.col("marketing_consent") & (F.col("status") != "closed"))
    for field in ("email_hash", "phone_hash"):
        refused = contacts.where(~F.col("marketing_consent") & F.col(field).isNotNull()).select(
            "client_id", field, F.lit(True).alias("_refused")).distinct()
        agreed = (agreed.join(refused, ["client_id", field], "left")
                  .withColumn(field, F.when(F.col("_refused").isNull(), F.col(field))).drop("_refused"))
    products = F.transform(F.array_distinct(F.array_compact("products")), lambda p: F.concat(F.lit("holds:"), p))
    audiences = F.array_compact(F.concat(
        F.coalesce(products, F.array().cast("array<string>")),
        F.array(F.when(F.col("status") == "dormant", "dormant"),
                F.when(F.col("total_deposits") >= rich_deposits, "large_deposits"))))
    name = lambda c: _hashed(F.lower(F.trim(c))).alias(f"{c}_hash")
    people = agreed.where("email_hash is not null or phone_hash is not null").select(
        "client_id", F.explode(audiences).alias("audience"), "member_id", F.lit(None).cast("string").alias("visitor_hash"),
        "email_hash", "phone_hash", name("first_name"), name("last_name"), F.trim("postal_code").alias("postal_code"))
    end = F.to_timestamp(F.date_add(F.to_date(F.lit(as_of)), 1))
    recent = visits.where((F.col("ts") < end) & (F.col("ts") >= end - F.expr(f"INTERVAL {recent_days} DAYS")))
    visitors = (recent.where("visitor_id is not null").groupBy("client_id", "visitor_id")
                .agg(F.max(F.col("kind") == "submit").alias("_applied"))
                .select("client_id", F.when(F.col("_applied"), "applied").otherwise("visited_only").alias("audience"),
                        _hashed(F.col("visitor_id")).alias("visitor_hash")))
    return people.unionByName(visitors, allowMissingColumns=True)


def tune_audience_modifiers(report: DataFrame, step: float = 0.25, least_change: float = 0.05) -> DataFrame:
    """New bid modifiers for audiences whose cost per acquisition differs from that of other traffic.

    The modifier moves by ``step`` of the way to the campaign's cost per acquisition outside all audiences
    over the audience's own, within 0.5 to 3.0. An unset modifier counts as 1. Audiences or campaigns
    without conversions or cost give no rows, nor do changes up to ``least_change``.
    """
    rows = latest_deliveries(report.where(F.col("breakdown") == "audience"),
                             ["client_id", "date", "campaign_id", "audience"])
    sums = rows.groupBy("client_id", "campaign_id", "audience").agg(
        (F.sum("cost_micros") / F.nullif(F.sum("conversions"), F.lit(0.0)) / 1_000_000).alias("cpa"),
        F.max_by(F.struct("campaign_name", "bid_modifier"), F.struct("date", "record_id")).alias("_last"))
    base = sums.where("audience is null").select("client_id", "campaign_id", F.col("cpa").alias("baseline_cpa"))
    current = F.coalesce("_last.bid_modifier", F.lit(1.0))
    target = current + step * (F.col("baseline_cpa") / F.col("cpa") - current)
    moved = sums.where("audience is not null and cpa > 0").join(base.where("baseline_cpa > 0"), ["client_id", "campaign_id"]).select(
        "client_id", "campaign_id", "_last.campaign_name", "audience", "cpa", "baseline_cpa",
        current.alias("current_modifier"), F.greatest(F.lit(0.5), F.least(F.lit(3.0), target)).alias("new_modifier"))
    return moved.where(F.abs(F.col("new_modifier") - F.col("current_modifier")) > least_change)


def build_audiences_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return build_audiences(t.members, t.site_visits)


def tune_audience_modifiers_job(spark: SparkSession, root: str) -> DataFrame:
    return tune_audience_modifiers(Tables(spark, root).ad_report)
