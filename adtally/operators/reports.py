"""Dashboard queries: headline KPIs, drill-down, daily series and weekday profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.exprs import month_key, pct, ratio
from adtally.operators.attribution import keyword_fact_sql, attribute_clicks_by_month, keyword_fact_for_months
from adtally.sources.ingest import CAMPAIGN_DEVICE_RECORDS_SQL, between_dates, campaign_daily_micros, with_cost
from adtally.sources.tables import Tables


def kpis(campaign_daily: DataFrame, attributed: DataFrame) -> DataFrame:
    """Per client and month of delivery data: impressions, clicks, CTR, cost, CPA and,
    from click-attributed outcomes, funded, funded revenue, cost per funded and average
    funded value. The outcome columns are NULL without an outcome row, the ratios also
    when nothing is funded. ``campaign_daily`` needs ``cost_micros``; ``attributed`` is
    the all-months attribution with ``month``."""
    metrics = with_cost(campaign_daily.groupBy("client_id", month_key("date").alias("month"))
                        .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
                             F.sum("cost_micros").alias("cost_micros"), F.sum("conversions").alias("conversions")))
    outcomes = attributed.groupBy("client_id", "month").agg(
        F.sum("funded").cast("bigint").alias("funded"), F.sum("lifetime_value").alias("funded_revenue"),
        F.lit(True).alias("_has"))
    j = metrics.join(outcomes, ["client_id", "month"], "left")
    has = F.col("_has").isNotNull()
    return j.select(
        "client_id", "month", "impressions", "clicks", pct("clicks", "impressions").alias("ctr"),
        "cost", ratio("cost", "conversions").alias("cpa"),
        F.when(has, F.col("funded")).alias("funded"),
        F.when(has, F.col("funded_revenue")).alias("funded_revenue"),
        F.when(has, ratio("cost", "funded")).alias("cpf"),
        F.when(has, ratio("funded_revenue", "funded")).alias("avg_funded_value"))


DRILL_LEVELS = {0: "keyword", 1: "ad_group", 3: "campaign", 7: "account"}


def drill_down(fact: DataFrame) -> DataFrame:
    """Cost and funded outcomes at account, campaign, ad group and keyword level in one
    ``rollup``; columns below a row's level are NULL."""
    sums = (fact.rollup("client_id",
                        F.struct("campaign_id", "campaign").alias("_c"),
                        F.struct("ad_group_id", "ad_group").alias("_g"),
                        F.struct("keyword", "match_type").alias("_k"))
            .agg(F.grouping_id().alias("_gid"),
                 F.sum("clicks").alias("clicks"),
                 F.sum(F.col("cost").cast("decimal(38,6)")).cast("double").alias("cost"),
                 F.sum("apps").alias("apps"), F.sum("funded").alias("funded"), F.sum("value").alias("value"))
            .where(F.col("_gid").isin(list(DRILL_LEVELS))))
    level = F.coalesce(*[F.when(F.col("_gid") == g, F.lit(name)) for g, name in DRILL_LEVELS.items()])
    return sums.select(
        level.alias("level"), "client_id",
        F.col("_c.campaign_id").alias("campaign_id"), F.col("_c.campaign").alias("campaign"),
        F.col("_g.ad_group_id").alias("ad_group_id"), F.col("_g.ad_group").alias("ad_group"),
        F.col("_k.keyword").alias("keyword"), F.col("_k.match_type").alias("match_type"),
        "clicks", "cost", "apps", "funded", "value",
        ratio("cost", "funded").alias("cpf"), ratio("value", "funded").alias("avg_funded_value"))


def kpi_timeseries(campaign_daily: DataFrame, attributed: DataFrame, as_of: str = "2026-03-31",
                   span: int = 90) -> DataFrame:
    """Daily delivery metrics and funded applications (by click date) over
    ``(as_of - span, as_of]``; the full outer join of both sides is one union and one
    aggregation."""
    end = F.to_date(F.lit(as_of))
    in_span = (F.col("date") > F.date_sub(end, span)) & (F.col("date") <= end)
    z = F.lit(0).cast("bigint")
    m = campaign_daily.where(in_span).select(
        "client_id", "date", "impressions", "clicks", "cost_micros", "conversions", z.alias("funded"))
    o = attributed.where(in_span).select(
        "client_id", "date", z.alias("impressions"), z.alias("clicks"), z.alias("cost_micros"),
        F.lit(0.0).alias("conversions"), F.col("funded").cast("bigint").alias("funded"))
    sums = (m.unionByName(o).groupBy("client_id", "date")
            .agg(*[F.sum(c).alias(c) for c in ["impressions", "clicks", "cost_micros", "conversions", "funded"]]))
    return with_cost(sums).select("client_id", "date", "impressions", "clicks", "cost", "conversions", "funded")


def day_of_week_profile(campaign_daily: DataFrame) -> DataFrame:
    """Average daily metrics per client by weekday (1 = Monday .. 7 = Sunday) over the
    dates present."""
    daily = with_cost(campaign_daily.groupBy("client_id", "date")
                      .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
                           F.sum("cost_micros").alias("cost_micros"), F.sum("conversions").alias("conversions")))
    return (daily.groupBy("client_id", (F.weekday("date") + 1).alias("weekday"))
            .agg(F.count(F.lit(1)).alias("days"), F.avg("impressions").alias("impressions"),
                 F.avg("clicks").alias("clicks"), F.avg("cost").alias("cost"),
                 F.avg("conversions").alias("conversions")))


# ---------------------------------------------------------------- jobs over stored tables

def kpis_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return kpis(campaign_daily_micros(t.campaign_report, t.account_registry),
                attribute_clicks_by_month(t.ad_clicks, t.loan_applications))


def drill_down_job(spark: SparkSession, root: str, month: str = "2026-01") -> DataFrame:
    t = Tables(spark, root)
    return drill_down(keyword_fact_for_months(t.keyword_report, t.ad_clicks, t.loan_applications, [month]))


def kpi_timeseries_job(spark: SparkSession, root: str, as_of: str = "2026-03-31", span: int = 90) -> DataFrame:
    t = Tables(spark, root)
    end = F.to_date(F.lit(as_of))
    report = between_dates(t.campaign_report, F.date_sub(end, span - 1), end)
    return kpi_timeseries(campaign_daily_micros(report, t.account_registry),
                          attribute_clicks_by_month(t.ad_clicks, t.loan_applications), as_of, span)


def day_of_week_profile_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return day_of_week_profile(campaign_daily_micros(t.campaign_report, t.account_registry))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Every (click, eligible application) pair over all click months, with the click month.
ALL_MONTHS_PAIRS_SQL = """
click_rows AS (SELECT client_id, gclid, date, strftime(date, '%Y-%m') AS month FROM ad_clicks),
months AS (SELECT DISTINCT month FROM click_rows),
apps AS (
    SELECT client_id, click_id AS gclid, CASE WHEN funded THEN 1 ELSE 0 END AS funded,
           coalesce(lifetime_value, 0.0) AS lifetime_value, report_completion_timestamp AS t
    FROM loan_applications WHERE click_id IS NOT NULL AND click_id <> ''),
eligible AS (
    SELECT m.month, a.* FROM apps a JOIN months m
      ON a.t >= CAST(strptime(m.month || '-01', '%Y-%m-%d') AS TIMESTAMP) AT TIME ZONE 'UTC'
     AND a.t < CAST(strptime(m.month || '-01', '%Y-%m-%d') + INTERVAL 2 MONTH AS TIMESTAMP) AT TIME ZONE 'UTC'),
pairs AS (
    SELECT c.client_id, c.month, c.date, e.funded, e.lifetime_value
    FROM click_rows c JOIN eligible e ON c.client_id = e.client_id AND c.gclid = e.gclid AND c.month = e.month)"""

KPIS_SQL = "WITH " + CAMPAIGN_DEVICE_RECORDS_SQL + "," + ALL_MONTHS_PAIRS_SQL + """,
m AS (SELECT client_id, strftime(date, '%Y-%m') AS month, sum(impressions)::BIGINT AS impressions,
             sum(clicks)::BIGINT AS clicks, sum(cost_micros) / 1e6 AS cost, sum(conversions) AS conversions
      FROM campaign_daily GROUP BY ALL),
o AS (SELECT client_id, month, sum(funded)::BIGINT AS funded, sum(lifetime_value) AS funded_revenue
      FROM pairs GROUP BY ALL)
SELECT m.client_id, m.month, m.impressions, m.clicks,
       CASE WHEN m.impressions <> 0 THEN 100.0 * m.clicks / m.impressions END AS ctr, m.cost,
       CASE WHEN m.conversions <> 0 THEN m.cost / m.conversions END AS cpa,
       o.funded, o.funded_revenue,
       CASE WHEN o.funded <> 0 THEN m.cost / o.funded END AS cpf,
       CASE WHEN o.funded <> 0 THEN o.funded_revenue / o.funded END AS avg_funded_value
FROM m LEFT JOIN o USING (client_id, month)"""

KPI_TIMESERIES_SQL = "WITH " + CAMPAIGN_DEVICE_RECORDS_SQL + "," + ALL_MONTHS_PAIRS_SQL + """,
m AS (SELECT client_id, date, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
             sum(cost_micros) AS cost_micros, sum(conversions) AS conversions
      FROM campaign_daily WHERE date > DATE '2026-03-31' - INTERVAL 90 DAY AND date <= DATE '2026-03-31' GROUP BY ALL),
o AS (SELECT client_id, date, sum(funded)::BIGINT AS funded FROM pairs
      WHERE date > DATE '2026-03-31' - INTERVAL 90 DAY AND date <= DATE '2026-03-31' GROUP BY ALL)
SELECT coalesce(m.client_id, o.client_id) AS client_id, coalesce(m.date, o.date) AS date,
       coalesce(m.impressions, 0)::BIGINT AS impressions, coalesce(m.clicks, 0)::BIGINT AS clicks,
       coalesce(m.cost_micros, 0) / 1e6 AS cost, coalesce(m.conversions, 0.0) AS conversions,
       coalesce(o.funded, 0)::BIGINT AS funded
FROM m FULL JOIN o ON m.client_id = o.client_id AND m.date = o.date"""

DAY_OF_WEEK_PROFILE_SQL = "WITH " + CAMPAIGN_DEVICE_RECORDS_SQL + """,
d AS (SELECT client_id, date, sum(impressions) AS impressions, sum(clicks) AS clicks,
             sum(cost_micros) / 1e6 AS cost, sum(conversions) AS conversions
      FROM campaign_daily GROUP BY ALL)
SELECT client_id, isodow(date)::INT AS weekday, count(*)::BIGINT AS days, avg(impressions) AS impressions,
       avg(clicks) AS clicks, avg(cost) AS cost, avg(conversions) AS conversions
FROM d GROUP BY ALL"""

DRILL_DOWN_SQL = "WITH fact AS (SELECT * FROM " + keyword_fact_sql("2026-01", False) + """),
g AS (
    SELECT grouping(campaign_id, campaign, ad_group_id, ad_group, keyword, match_type) AS gid,
           client_id, campaign_id, campaign, ad_group_id, ad_group, keyword, match_type,
           sum(clicks)::BIGINT AS clicks, sum(cost) AS cost, sum(apps)::BIGINT AS apps,
           sum(funded)::BIGINT AS funded, sum(value) AS value
    FROM fact
    GROUP BY GROUPING SETS ((client_id), (client_id, campaign_id, campaign),
                            (client_id, campaign_id, campaign, ad_group_id, ad_group),
                            (client_id, campaign_id, campaign, ad_group_id, ad_group, keyword, match_type)))
SELECT CASE gid WHEN 0 THEN 'keyword' WHEN 3 THEN 'ad_group' WHEN 15 THEN 'campaign' ELSE 'account' END AS level,
       client_id, campaign_id, campaign, ad_group_id, ad_group, keyword, match_type, clicks, cost, apps, funded, value,
       CASE WHEN funded <> 0 THEN cost / funded END AS cpf,
       CASE WHEN funded <> 0 THEN value / funded END AS avg_funded_value
FROM g"""
