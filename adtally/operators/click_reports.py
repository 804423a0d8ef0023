"""What clicks led to: how long applications take after the click, and where the clicks came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.exprs import month_key, ratio
from adtally.operators.attribution import eligible_applications_by_month
from adtally.sources.ingest import CLICK_RECORDS_SQL, ingest_click_records
from adtally.sources.tables import Tables

HORIZONS = [7, 14, 30, 60, 90]


def attribution_maturity(clicks: DataFrame, apps: DataFrame, as_of: str = "2026-03-31") -> DataFrame:
    """Applications completed within each of ``HORIZONS`` days after their click, per client and click month.

    A month is ``complete`` for a horizon once all of its clicks are that many days old on ``as_of``. Clicks
    count from their earliest date, whatever was delivered later.
    """
    first = (clicks.where("gclid != ''").groupBy("client_id", F.col("gclid").alias("click_id"))
             .agg(F.min("date").alias("clicked")))
    matched = apps.select("client_id", "click_id", "funded", "report_completion_timestamp").join(
        first, ["client_id", "click_id"])
    lag = F.greatest(F.date_diff(F.to_date("report_completion_timestamp"), "clicked"), F.lit(0))
    matched = matched.select("client_id", month_key("clicked").alias("month"), lag.alias("lag"), "funded")
    within = [F.count_if(cond).alias(f"{name}_{days}") for days in HORIZONS
              for name, cond in (("apps", F.col("lag") <= days), ("funded", (F.col("lag") <= days) & F.col("funded")))]
    sums = matched.groupBy("client_id", "month").agg(
        F.count("lag").alias("all_apps"), F.count_if(F.col("funded") & F.col("lag").isNotNull()).alias("all_funded"),
        *within)
    steps = F.array(*[F.struct(F.lit(days).alias("horizon"), F.col(f"apps_{days}").alias("apps"),
                               F.col(f"funded_{days}").alias("funded")) for days in HORIZONS])
    last_day = F.last_day(F.to_date(F.concat("month", F.lit("-01"))))
    return (sums.select("client_id", "month", "all_apps", "all_funded", F.inline(steps))
            .select("client_id", "month", "horizon", "apps", "funded", ratio("apps", "all_apps").alias("apps_share"),
                    ratio("funded", "all_funded").alias("funded_share"),
                    (F.date_add(last_day, F.col("horizon")) <= F.to_date(F.lit(as_of))).alias("complete")))


def geo_attribution(click_records: DataFrame, apps: DataFrame, lookahead: int = 2) -> DataFrame:
    """Clicks and the outcomes of their applications per client, click month and place.

    Applications are summed per click before they meet the clicks, so every click counts once.
    """
    sums = {"approved": "approved", "funded": "funded", "production": "production_value", "value": "lifetime_value"}
    outcomes = (eligible_applications_by_month(apps, lookahead).groupBy("month", "client_id", "gclid")
                .agg(F.count("*").alias("apps"), *[F.sum(c).alias(name) for name, c in sums.items()]))
    clicks = click_records.select("client_id", month_key("date").alias("month"), "gclid", "country", "region", "city")
    totals = (clicks.join(outcomes, ["month", "client_id", "gclid"], "left")
              .groupBy("client_id", "month", "country", "region", "city")
              .agg(F.count("*").alias("clicks"), *[F.sum(c).alias(c) for c in ("apps", *sums)]))
    return totals.fillna(0, ["apps", *sums])


def attribution_maturity_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return attribution_maturity(t.ad_clicks, t.loan_applications)


def geo_attribution_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return geo_attribution(ingest_click_records(t.ad_clicks), t.loan_applications)


# ---------------------------------------------------------------- reference SQL (DuckDB)

ATTRIBUTION_MATURITY_SQL = """
WITH c AS (SELECT client_id, gclid, min(date) AS d FROM ad_clicks WHERE gclid <> '' GROUP BY ALL),
m AS (SELECT a.client_id, strftime(d, '%Y-%m') AS month, a.funded,
             greatest(date_diff('day', d, CAST(a.report_completion_timestamp AS DATE)), 0) AS lag
      FROM loan_applications a JOIN c ON c.client_id = a.client_id AND c.gclid = a.click_id
      WHERE a.report_completion_timestamp IS NOT NULL),
h AS (SELECT unnest([7, 14, 30, 60, 90]) AS horizon)
SELECT client_id, month, horizon, count(*) FILTER (lag <= horizon) AS apps,
       count(*) FILTER (lag <= horizon AND funded) AS funded,
       count(*) FILTER (lag <= horizon) / count(*) AS apps_share,
       CASE WHEN count(*) FILTER (funded) > 0
            THEN count(*) FILTER (lag <= horizon AND funded) / count(*) FILTER (funded) END AS funded_share,
       last_day(CAST(month || '-01' AS DATE)) + horizon <= DATE '2026-03-31' AS complete
FROM m, h GROUP BY client_id, month, horizon"""

GEO_ATTRIBUTION_SQL = "WITH " + CLICK_RECORDS_SQL + """,
j AS (SELECT c.*, a.application_id, a.approved, a.funded, a.production_value, a.lifetime_value
      FROM click_records c LEFT JOIN loan_applications a
        ON a.client_id = c.client_id AND a.click_id = c.gclid AND a.click_id <> ''
       AND a.report_completion_timestamp >= date_trunc('month', c.date)
       AND a.report_completion_timestamp < date_trunc('month', c.date) + INTERVAL 2 MONTH)
SELECT client_id, strftime(date, '%Y-%m') AS month, country, region, city, count(DISTINCT gclid) AS clicks,
       count(application_id) AS apps, count(*) FILTER (approved) AS approved, count(*) FILTER (funded) AS funded,
       coalesce(sum(production_value), 0) AS production, coalesce(sum(lifetime_value), 0) AS value
FROM j GROUP BY ALL"""
