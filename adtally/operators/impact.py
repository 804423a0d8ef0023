"""What account changes and audiences brought: cost per acquisition around changes, and conversion rates against a base."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.exprs import month_key, pct, ratio, sum_money
from adtally.sources.ingest import CAMPAIGN_DEVICE_RECORDS_SQL, campaign_daily_micros
from adtally.sources.tables import Tables

# Days before and after a change that are compared.
COMPARED_DAYS = 7


def action_impact(actions: DataFrame, campaign_daily: DataFrame, as_of: str = "2026-03-31") -> DataFrame:
    """Cost per acquisition before and after applied changes, per client, month, action and direction.

    Changes of one campaign on one day that agree in action and direction are one change. It is held against the
    campaign's ``COMPARED_DAYS`` days on either side, which must be over by ``as_of``; a missing day counts as 0.
    ``campaign_daily`` has ``cost_micros``.
    """
    moved = F.col("new_value") - F.col("old_value")
    direction = F.when(moved > 0, "up").when(moved < 0, "down").otherwise("none")
    changes = (actions.where((F.col("stage") == "applied") & F.col("logged_at").isNotNull())
               .select("client_id", "campaign_id", F.to_date("logged_at").alias("day"), "action", direction.alias("direction"))
               .where(F.date_add("day", COMPARED_DAYS) <= F.lit(as_of).cast("date")).distinct())
    # A row for each day to compare, so that the daily table is joined by equality.
    offsets = F.array(*[F.lit(n) for n in range(-COMPARED_DAYS, COMPARED_DAYS + 1) if n])
    days = (changes.withColumn("_offset", F.explode(offsets)).withColumn("date", F.date_add("day", F.col("_offset")))
            .join(campaign_daily.select("client_id", "campaign_id", "date", "cost_micros", "conversions"),
                  ["client_id", "campaign_id", "date"], "left"))
    before = F.col("_offset") < 0
    part = lambda side, c: F.when(side, F.coalesce(c, F.lit(0)))
    keys = ["client_id", "month", "action", "direction"]
    sums = days.withColumn("month", month_key("day")).groupBy(*keys).agg(
        F.count_if(F.col("_offset") == 1).alias("changes"),
        sum_money(part(before, "cost_micros")).alias("cost_before"), F.sum(part(before, "conversions")).alias("conversions_before"),
        sum_money(part(~before, "cost_micros")).alias("cost_after"), F.sum(part(~before, "conversions")).alias("conversions_after"))
    return (sums.withColumn("cpa_before", ratio("cost_before", "conversions_before"))
            .withColumn("cpa_after", ratio("cost_after", "conversions_after"))
            .withColumn("cpa_ratio", ratio("cpa_after", "cpa_before")))


def audience_lift(ad_report: DataFrame) -> DataFrame:
    """Monthly metrics per audience, and how its conversion rate compares with that of people in no audience.

    Those people are the rows without an audience; only campaigns in which the audience has rows that month count.
    Of repeated deliveries of a record the one with the highest ``record_id`` is kept.
    """
    metrics = ["impressions", "clicks", "cost_micros", "conversions"]
    latest = (ad_report.where(F.col("breakdown") == "audience").groupBy("client_id", "date", "campaign_id", "audience")
              .agg(F.max_by(F.struct(*metrics), "record_id").alias("_row")))
    monthly = latest.withColumn("month", month_key("date")).groupBy("client_id", "month", "campaign_id", "audience").agg(
        *[F.sum(f"_row.{m}").alias(m) for m in metrics])
    # A campaign's month has one row for each of its audiences.
    campaign = Window.partitionBy("client_id", "month", "campaign_id")
    base = lambda c: F.sum(F.when(F.col("audience").isNull(), F.col(c))).over(campaign)
    sums = (monthly.withColumn("_clicks", base("clicks")).withColumn("_conversions", base("conversions"))
            .where(F.col("audience").isNotNull()).groupBy("client_id", "month", "audience").agg(
                F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"), sum_money("cost_micros").alias("cost"),
                F.sum("conversions").alias("conversions"), F.sum("_clicks").alias("_clicks"),
                F.sum("_conversions").alias("_conversions")))
    return (sums.withColumn("conv_rate", pct("conversions", "clicks")).withColumn("cpa", ratio("cost", "conversions"))
            .withColumn("base_rate", pct("_conversions", "_clicks")).withColumn("lift", ratio("conv_rate", "base_rate"))
            .drop("_clicks", "_conversions"))


def action_impact_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return action_impact(t.account_actions, campaign_daily_micros(t.campaign_report, t.account_registry))


def audience_lift_job(spark: SparkSession, root: str) -> DataFrame:
    return audience_lift(Tables(spark, root).ad_report)


# ---------------------------------------------------------------- reference SQL (DuckDB)

ACTION_IMPACT_SQL = "WITH " + CAMPAIGN_DEVICE_RECORDS_SQL + """,
changes AS (
    SELECT DISTINCT client_id, campaign_id, logged_at::DATE AS day, action,
           CASE WHEN new_value > old_value THEN 'up' WHEN new_value < old_value THEN 'down' ELSE 'none' END AS direction
    FROM account_actions WHERE stage = 'applied' AND logged_at::DATE + 7 <= DATE '2026-03-31'),
compared AS (
    SELECT c.client_id, strftime(c.day, '%Y-%m') AS month, c.action, c.direction,
           (SELECT struct_pack(cost := sum(cost_micros) / 1e6, conv := sum(conversions)) FROM campaign_daily d
            WHERE d.client_id = c.client_id AND d.campaign_id = c.campaign_id AND d.date BETWEEN c.day - 7 AND c.day - 1) AS b,
           (SELECT struct_pack(cost := sum(cost_micros) / 1e6, conv := sum(conversions)) FROM campaign_daily d
            WHERE d.client_id = c.client_id AND d.campaign_id = c.campaign_id AND d.date BETWEEN c.day + 1 AND c.day + 7) AS a
    FROM changes c),
s AS (
    SELECT client_id, month, action, direction, count(*) AS changes,
           coalesce(sum(b.cost), 0) AS cost_before, coalesce(sum(b.conv), 0) AS conversions_before,
           coalesce(sum(a.cost), 0) AS cost_after, coalesce(sum(a.conv), 0) AS conversions_after
    FROM compared GROUP BY ALL)
SELECT *, cost_before / nullif(conversions_before, 0) AS cpa_before, cost_after / nullif(conversions_after, 0) AS cpa_after,
       cost_after / nullif(conversions_after, 0) / nullif(cost_before / nullif(conversions_before, 0), 0) AS cpa_ratio
FROM s"""

AUDIENCE_LIFT_SQL = """
WITH r AS (
    SELECT *, strftime(date, '%Y-%m') AS month FROM ad_report WHERE breakdown = 'audience'
    QUALIFY row_number() OVER (PARTITION BY client_id, date, campaign_id, audience ORDER BY record_id DESC) = 1),
a AS (
    SELECT client_id, month, audience, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
           sum(cost_micros) / 1e6 AS cost, sum(conversions) AS conversions
    FROM r WHERE audience IS NOT NULL GROUP BY ALL),
b AS (
    SELECT x.client_id, x.month, x.audience, 100 * sum(r.conversions) / nullif(sum(r.clicks), 0) AS base_rate
    FROM (SELECT DISTINCT client_id, month, audience, campaign_id FROM r WHERE audience IS NOT NULL) x
    JOIN r ON r.audience IS NULL AND r.client_id IS NOT DISTINCT FROM x.client_id AND r.month IS NOT DISTINCT FROM x.month
          AND r.campaign_id IS NOT DISTINCT FROM x.campaign_id
    GROUP BY ALL)
SELECT a.*, 100 * conversions / nullif(clicks, 0) AS conv_rate, cost / nullif(conversions, 0) AS cpa, base_rate,
       100 * conversions / nullif(clicks, 0) / nullif(base_rate, 0) AS lift
FROM a LEFT JOIN b ON a.client_id IS NOT DISTINCT FROM b.client_id AND a.month IS NOT DISTINCT FROM b.month
                  AND a.audience = b.audience"""
