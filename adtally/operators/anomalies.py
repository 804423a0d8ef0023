"""Monitoring: rolling z-score anomalies, peer anomalies, campaign health and trends.

The detectors compute all metrics' statistics under one window specification,
so Spark sorts each campaign's rows once, then unpivot the metrics with
``inline(array(struct(...)))`` and filter to flagged rows. Windows are always
partitioned by (client, campaign) or (client, month, campaign), never by
client alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.exprs import KW6, pct, ratio, round_half_up
from adtally.functions.windows import rolling_stats, top_k
from adtally.operators.rollups import latest_months, monthly_keywords
from adtally.sources.ingest import (
    CAMPAIGN_DEVICE_RECORDS_SQL,
    KEYWORD_DAILY_SQL,
    between_dates,
    campaign_daily_micros,
    keyword_daily_micros,
    with_cost,
)
from adtally.sources.tables import Tables

MIN_STD = 1e-9


def campaign_daily_named(daily_micros: DataFrame) -> DataFrame:
    """Daily campaign rows (cost in currency units) whose ``campaign_name`` is the
    campaign's name on its earliest date (then the smallest)."""
    per_campaign = Window.partitionBy("client_id", "campaign_id")
    first_name = F.min(F.struct("date", "campaign_name")).over(per_campaign)["campaign_name"]
    daily = with_cost(daily_micros)
    return daily.withColumn("campaign_name", first_name).select(
        "client_id", "campaign_id", "campaign_name", "date", "impressions", "clicks", "cost", "conversions")


def _campaign_metrics() -> dict[str, Column]:
    return {
        "ctr": pct("clicks", "impressions", 0.0),
        "conv_rate": pct("conversions", "clicks", 0.0),
        "cpc": ratio("cost", "clicks", 0.0),
        "cpa": ratio("cost", "conversions", 0.0),
        "cost": F.col("cost").cast("double"),
    }


def _flag(metric: str, z: Column, threshold: float, two_sided: set[str], low_only: set[str]) -> Column:
    if metric in two_sided:
        return F.abs(z) > threshold
    if metric in low_only:
        return z < -threshold
    return z > threshold


def campaign_anomalies(daily: DataFrame, as_of: str = "2026-03-31", window: int = 14,
                       threshold: float = 2.0, lookback: int = 60) -> DataFrame:
    """Campaign-days whose metric deviates from the trailing ``window`` rows (the current
    row included) by more than ``threshold`` population standard deviations.

    CTR and conversion rate flag in both directions; CPA, CPC and cost only when
    high. Scoring needs 3 rows and a non-zero deviation. The look-back filter applies
    after the window, so early rows still feed the statistics.
    """
    metrics = _campaign_metrics()
    base = daily.withColumns({f"v_{m}": e for m, e in metrics.items()})
    stats = rolling_stats(base, ["client_id", "campaign_id"], ["date"], {m: f"v_{m}" for m in metrics}, window)
    scored = stats.where(F.col("date") >= F.date_sub(F.to_date(F.lit(as_of)), lookback))
    entries = []
    for m in metrics:
        std = F.col(f"std_{m}")
        ok = (F.col(f"n_{m}") >= 3) & (std >= MIN_STD)
        z = F.when(ok, F.round((F.col(f"v_{m}") - F.col(f"mean_{m}")) / std, 9))
        entries.append(F.struct(F.lit(m).alias("metric"), F.col(f"v_{m}").alias("value"),
                                F.col(f"mean_{m}").alias("mean"), std.alias("std"), z.alias("z"),
                                _flag(m, z, threshold, {"ctr", "conv_rate"}, set()).alias("flag")))
    long = scored.select("client_id", "date", "campaign_id", "campaign_name", "impressions", "clicks",
                         "cost", "conversions", F.inline(F.array(*entries)))
    flagged = long.where(F.col("flag"))
    return flagged.select(
        "client_id", "date", "campaign_id", "campaign_name", "metric",
        round_half_up("value", 4).alias("value"),
        round_half_up("mean", 4).alias("rolling_mean"),
        round_half_up("std", 4).alias("rolling_stddev"),
        round_half_up("z", 2).alias("z_score"),
        F.when(F.abs("z") > threshold + 1, "critical").otherwise("warning").alias("severity"),
        "impressions", "clicks", "cost", "conversions")


def keyword_anomalies(monthly_kw: DataFrame, threshold: float = 2.0, months: int = 3,
                      min_clicks: int = 5) -> DataFrame:
    """Keywords whose monthly CPA or CPC is high, or CTR or conversion rate low, against
    peer keywords of the same client, month and campaign (self included)."""
    rows = latest_months(monthly_kw, months).drop("month_rank").where(F.col("clicks") >= min_clicks)
    metrics = {
        "cpa": ratio("cost", "conversions"),
        "cpc": ratio("cost", "clicks"),
        "ctr": pct("clicks", "impressions", 0.0),
        "conv_rate": pct("conversions", "clicks"),
    }
    peers = Window.partitionBy("client_id", "month", "campaign_id")
    base = rows.withColumns({f"v_{m}": e for m, e in metrics.items()})
    stats = {}
    for m in metrics:
        v = F.col(f"v_{m}")
        stats[f"n_{m}"] = F.count(v).over(peers)
        stats[f"mean_{m}"] = F.avg(v).over(peers)
        stats[f"std_{m}"] = F.stddev_pop(v).over(peers)
    scored = base.withColumns(stats)
    entries = []
    for m in metrics:
        std = F.col(f"std_{m}")
        ok = F.col(f"v_{m}").isNotNull() & (F.col(f"n_{m}") >= 3) & (std >= MIN_STD)
        z = F.when(ok, F.round((F.col(f"v_{m}") - F.col(f"mean_{m}")) / std, 9))
        entries.append(F.struct(F.lit(m).alias("metric"), F.col(f"v_{m}").alias("value"),
                                F.col(f"mean_{m}").alias("mean"), std.alias("std"), z.alias("z"),
                                _flag(m, z, threshold, set(), {"ctr", "conv_rate"}).alias("flag")))
    long = scored.select("client_id", "month", *KW6, "impressions", "clicks", "cost", "conversions",
                         F.inline(F.array(*entries)))
    return long.where(F.col("flag")).select(
        "client_id", "month", *KW6, "metric",
        round_half_up("value", 4).alias("value"),
        round_half_up("mean", 4).alias("group_mean"),
        round_half_up("std", 4).alias("group_stddev"),
        round_half_up("z", 2).alias("z_score"),
        F.when(F.abs("z") > threshold + 1, "critical").otherwise("warning").alias("severity"),
        "impressions", "clicks", "cost", "conversions")


def campaign_health(daily: DataFrame, as_of: str = "2026-03-31", lookback: int = 60) -> DataFrame:
    """Per campaign over the look-back: days present, sums, CPA, CTR and cost per day present."""
    recent = daily.where(F.col("date") >= F.date_sub(F.to_date(F.lit(as_of)), lookback))
    sums = (recent.groupBy("client_id", "campaign_id", "campaign_name")
            .agg(F.count(F.lit(1)).alias("days"), F.sum("impressions").alias("impressions"),
                 F.sum("clicks").alias("clicks"),
                 F.sum(F.col("cost").cast("decimal(38,6)")).cast("double").alias("cost"),
                 F.sum("conversions").alias("conversions")))
    return sums.select("client_id", "campaign_id", "campaign_name", "days", "impressions", "clicks", "cost",
                       "conversions", ratio("cost", "conversions").alias("cpa"),
                       pct("clicks", "impressions", 0.0).alias("ctr"),
                       (F.col("cost") / F.col("days")).alias("cost_per_day"))


TREND_LABELS = {
    "cpa": "Cost per acquisition",
    "ctr": "Click-through rate",
    "cost_per_day": "Daily spend",
    "conversions_per_day": "Daily conversions",
}


def detect_trends(daily: DataFrame, as_of: str = "2026-03-31", lookback: int = 60,
                  recent_days: int = 7, min_change: float = 20.0, spend_alert: float = 30.0) -> DataFrame:
    """Compare each campaign's last ``recent_days`` days with the rest of the look-back.

    Both periods are summed in one conditional aggregation; the four metrics are
    then unpivoted and filtered to changes of at least ``min_change`` percent.
    """
    as_of_d = F.to_date(F.lit(as_of))
    recent_start = F.date_sub(as_of_d, recent_days)
    prior_start = F.date_sub(as_of_d, lookback)
    is_recent = F.col("date") >= recent_start
    is_prior = (F.col("date") >= prior_start) & (F.col("date") < recent_start)
    cost_dec = F.col("cost").cast("decimal(38,6)")

    def period(cond: Column, p: str) -> list[Column]:
        return [F.count_if(cond).alias(f"{p}_days"),
                F.sum(F.when(cond, F.col("impressions"))).alias(f"{p}_impr"),
                F.sum(F.when(cond, F.col("clicks"))).alias(f"{p}_clicks"),
                F.sum(F.when(cond, cost_dec)).cast("double").alias(f"{p}_cost"),
                F.sum(F.when(cond, F.col("conversions"))).alias(f"{p}_conv")]

    sums = (daily.where(F.col("date") >= prior_start)
            .groupBy("client_id", "campaign_id", "campaign_name")
            .agg(*period(is_recent, "r"), *period(is_prior, "p"))
            .where((F.col("r_days") > 0) & (F.col("p_days") > 0)))

    def values(p: str) -> dict[str, Column]:
        return {
            "cpa": F.col(f"{p}_cost") / F.greatest(F.col(f"{p}_conv"), F.lit(0.001)),
            "ctr": F.lit(100.0) * F.col(f"{p}_clicks") / F.greatest(F.col(f"{p}_impr"), F.lit(1)),
            "cost_per_day": F.col(f"{p}_cost") / F.col(f"{p}_days"),
            "conversions_per_day": F.col(f"{p}_conv") / F.col(f"{p}_days"),
        }

    rv, pv = values("r"), values("p")
    entries = [F.struct(F.lit(m).alias("metric"), F.lit(TREND_LABELS[m]).alias("label"),
                        rv[m].cast("double").alias("recent"), pv[m].cast("double").alias("prior"))
               for m in TREND_LABELS]
    long = sums.select("client_id", "campaign_id", "campaign_name", "r_days", "p_days",
                       F.inline(F.array(*entries)))
    change = F.lit(100.0) * (F.col("recent") - F.col("prior")) / F.col("prior")
    long = long.where(F.col("prior") != 0).withColumn("change", change).where(F.abs("change") >= min_change)
    up = F.col("change") > 0
    concerning = (((F.col("metric") == "cpa") & up)
                  | ((F.col("metric") == "ctr") & ~up)
                  | ((F.col("metric") == "conversions_per_day") & ~up)
                  | ((F.col("metric") == "cost_per_day") & (F.col("change") > spend_alert)))
    return long.select(
        "client_id", "campaign_id", "campaign_name", "metric", "label",
        round_half_up("recent", 2).alias("recent_value"),
        round_half_up("prior", 2).alias("prior_value"),
        round_half_up("change", 1).alias("pct_change"),
        F.when(up, "up").otherwise("down").alias("direction"),
        concerning.alias("concerning"),
        F.col("r_days").alias("recent_days"), F.col("p_days").alias("prior_days"))


def top_campaign_anomalies(anomalies: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` leading anomalies per client: newest date, then largest absolute z."""
    order = [F.col("date").desc(), F.abs("z_score").desc(), F.col("campaign_id"), F.col("metric")]
    return (top_k(anomalies, ["client_id"], order, k, ["campaign_id", "metric", "date"])
            .select("client_id", "rank", "date", "campaign_id", "campaign_name", "metric", "value",
                    "z_score", "severity"))


def anomaly_summary(health: DataFrame, campaign: DataFrame, keyword: DataFrame, trends: DataFrame) -> DataFrame:
    """Counts per client with any health row: anomalies and critical ones at each level,
    warnings, trends and concerning trends."""
    clients = health.select("client_id").distinct()
    c = campaign.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("campaign_anomalies"),
        F.count_if(F.col("severity") == "critical").alias("campaign_critical"),
        F.count_if(F.col("severity") == "warning").alias("_cw"))
    k = keyword.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("keyword_anomalies"),
        F.count_if(F.col("severity") == "critical").alias("keyword_critical"),
        F.count_if(F.col("severity") == "warning").alias("_kw"))
    t = trends.groupBy("client_id").agg(F.count(F.lit(1)).alias("trends"),
                                         F.count_if("concerning").alias("concerning_trends"))
    out = clients.join(c, "client_id", "left").join(k, "client_id", "left").join(t, "client_id", "left")
    z = F.lit(0).cast("bigint")
    return out.select(
        "client_id",
        F.coalesce("campaign_anomalies", z).alias("campaign_anomalies"),
        F.coalesce("campaign_critical", z).alias("campaign_critical"),
        F.coalesce("keyword_anomalies", z).alias("keyword_anomalies"),
        F.coalesce("keyword_critical", z).alias("keyword_critical"),
        (F.coalesce("_cw", z) + F.coalesce("_kw", z)).alias("warnings"),
        F.coalesce("trends", z).alias("trends"),
        F.coalesce("concerning_trends", z).alias("concerning_trends"))


def weekday_modifiers(daily: DataFrame, as_of: str = "2026-03-31", days: int = 30,
                      ratio_needed: float = 1.5, weekday_step: float = 0.15,
                      weekend_step: float = -0.10) -> DataFrame:
    """Campaigns whose weekday conversion rate exceeds ``ratio_needed`` x the weekend rate
    over the last ``days`` days, with suggested weekday and weekend modifiers."""
    as_of_d = F.to_date(F.lit(as_of))
    window = daily.where((F.col("date") > F.date_sub(as_of_d, days)) & (F.col("date") <= as_of_d))
    weekend = F.dayofweek("date").isin(1, 7)
    sums = window.groupBy("client_id", "campaign_id").agg(
        F.sum(F.when(~weekend, F.col("conversions"))).alias("wd_conv"),
        F.sum(F.when(~weekend, F.col("clicks"))).alias("wd_clicks"),
        F.sum(F.when(weekend, F.col("conversions"))).alias("we_conv"),
        F.sum(F.when(weekend, F.col("clicks"))).alias("we_clicks"))
    rates = sums.select(
        "client_id", "campaign_id",
        F.coalesce(pct("wd_conv", "wd_clicks"), F.lit(0.0)).alias("weekday_rate"),
        F.coalesce(pct("we_conv", "we_clicks"), F.lit(0.0)).alias("weekend_rate"))
    return (rates.where(F.col("weekday_rate") > ratio_needed * F.col("weekend_rate"))
            .withColumn("weekday_modifier", F.lit(weekday_step))
            .withColumn("weekend_modifier", F.lit(weekend_step)))


# ---------------------------------------------------------------- jobs over stored tables

def anomaly_daily(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return campaign_daily_named(campaign_daily_micros(t.campaign_report, t.account_registry))


def anomaly_monthly_keywords(spark: SparkSession, root: str) -> DataFrame:
    return monthly_keywords(keyword_daily_micros(Tables(spark, root).keyword_report))


def campaign_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    return campaign_anomalies(anomaly_daily(spark, root))


def keyword_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    return keyword_anomalies(anomaly_monthly_keywords(spark, root))


def campaign_health_job(spark: SparkSession, root: str) -> DataFrame:
    return campaign_health(anomaly_daily(spark, root))


def detect_trends_job(spark: SparkSession, root: str) -> DataFrame:
    return detect_trends(anomaly_daily(spark, root))


def top_campaign_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    return top_campaign_anomalies(campaign_anomalies_job(spark, root))




def weekday_modifiers_job(spark: SparkSession, root: str, as_of: str = "2026-03-31", days: int = 30) -> DataFrame:
    t = Tables(spark, root)
    end = F.to_date(F.lit(as_of))
    report = between_dates(t.campaign_report, F.date_sub(end, days - 1), end)
    return weekday_modifiers(campaign_daily_micros(report, t.account_registry), as_of, days)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_R4 = "round(({x})::DECIMAL(38, 12), {n})::DOUBLE"

# Daily campaign rows named by the campaign's earliest name, with the five rolling metrics.
DAILY_NAMED_SQL = CAMPAIGN_DEVICE_RECORDS_SQL + r""",
named AS (
    SELECT client_id, campaign_id,
           first_value(campaign_name) OVER (PARTITION BY client_id, campaign_id ORDER BY date, campaign_name)
               AS campaign_name,
           date, impressions, clicks, cost_micros / 1e6 AS cost, conversions
    FROM campaign_daily)"""

CAMPAIGN_ANOMALIES_SQL = "WITH " + DAILY_NAMED_SQL + """,
long AS (
    SELECT n.*, m.metric, m.value FROM named n, LATERAL (VALUES
        ('ctr', CASE WHEN impressions <> 0 THEN 100.0 * clicks / impressions ELSE 0.0 END),
        ('conv_rate', CASE WHEN clicks <> 0 THEN 100.0 * conversions / clicks ELSE 0.0 END),
        ('cpc', CASE WHEN clicks <> 0 THEN cost / clicks ELSE 0.0 END),
        ('cpa', CASE WHEN conversions <> 0 THEN cost / conversions ELSE 0.0 END),
        ('cost', cost)) AS m(metric, value)),
stats AS (
    SELECT *, count(value) OVER w AS n, avg(value) OVER w AS mean, stddev_pop(value) OVER w AS sd
    FROM long
    WINDOW w AS (PARTITION BY client_id, campaign_id, metric ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)),
scored AS (
    SELECT *, CASE WHEN n >= 3 AND sd >= 1e-9 THEN round((value - mean) / sd, 9) END AS z FROM stats
    WHERE date >= DATE '2026-03-31' - INTERVAL 60 DAY)
SELECT client_id, date, campaign_id, campaign_name, metric,
       """ + _R4.format(x="value", n=4) + """ AS value, """ + _R4.format(x="mean", n=4) + """ AS rolling_mean,
       """ + _R4.format(x="sd", n=4) + """ AS rolling_stddev, """ + _R4.format(x="z", n=2) + """ AS z_score,
       CASE WHEN abs(z) > 3.0 THEN 'critical' ELSE 'warning' END AS severity,
       impressions, clicks, cost, conversions
FROM scored
WHERE (metric IN ('ctr', 'conv_rate') AND abs(z) > 2.0) OR (metric IN ('cpa', 'cpc', 'cost') AND z > 2.0)"""

KEYWORD_ANOMALIES_SQL = "WITH " + KEYWORD_DAILY_SQL + """,
monthly AS (
    SELECT client_id, strftime(date, '%Y-%m') AS month, campaign_id, campaign_name, ad_group_id, ad_group_name,
           keyword, match_type, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
           sum(cost_micros) / 1e6 AS cost, sum(conversions) AS conversions
    FROM keyword_daily GROUP BY ALL),
ranked AS (SELECT client_id, month, dense_rank() OVER (PARTITION BY client_id ORDER BY month DESC) AS r
           FROM (SELECT DISTINCT client_id, month FROM monthly)),
rows AS (SELECT m.* FROM monthly m JOIN ranked r USING (client_id, month) WHERE r.r <= 3 AND m.clicks >= 5),
long AS (
    SELECT k.*, m.metric, m.value FROM rows k, LATERAL (VALUES
        ('cpa', CASE WHEN conversions <> 0 THEN cost / conversions END),
        ('cpc', cost / clicks),
        ('ctr', CASE WHEN impressions <> 0 THEN 100.0 * clicks / impressions ELSE 0.0 END),
        ('conv_rate', 100.0 * conversions / clicks)) AS m(metric, value)),
stats AS (
    SELECT *, count(value) OVER w AS n, avg(value) OVER w AS mean, stddev_pop(value) OVER w AS sd
    FROM long WINDOW w AS (PARTITION BY client_id, month, campaign_id, metric)),
scored AS (SELECT *, CASE WHEN value IS NOT NULL AND n >= 3 AND sd >= 1e-9 THEN round((value - mean) / sd, 9) END
                  AS z FROM stats)
SELECT client_id, month, campaign_id, campaign_name, ad_group_id, ad_group_name, keyword, match_type, metric,
       """ + _R4.format(x="value", n=4) + """ AS value, """ + _R4.format(x="mean", n=4) + """ AS group_mean,
       """ + _R4.format(x="sd", n=4) + """ AS group_stddev, """ + _R4.format(x="z", n=2) + """ AS z_score,
       CASE WHEN abs(z) > 3.0 THEN 'critical' ELSE 'warning' END AS severity,
       impressions, clicks, cost, conversions
FROM scored
WHERE (metric IN ('cpa', 'cpc') AND z > 2.0) OR (metric IN ('ctr', 'conv_rate') AND z < -2.0)"""

CAMPAIGN_HEALTH_SQL = "WITH " + DAILY_NAMED_SQL + """,
s AS (
    SELECT client_id, campaign_id, campaign_name, count(*)::BIGINT AS days, sum(impressions)::BIGINT AS impressions,
           sum(clicks)::BIGINT AS clicks, sum(cost::DECIMAL(38, 6))::DOUBLE AS cost, sum(conversions) AS conversions
    FROM named WHERE date >= DATE '2026-03-31' - INTERVAL 60 DAY GROUP BY ALL)
SELECT *, CASE WHEN conversions <> 0 THEN cost / conversions END AS cpa,
       CASE WHEN impressions <> 0 THEN 100.0 * clicks / impressions ELSE 0.0 END AS ctr, cost / days AS cost_per_day
FROM s"""

DETECT_TRENDS_SQL = "WITH " + DAILY_NAMED_SQL + """,
s AS (
    SELECT client_id, campaign_id, campaign_name,
           count(*) FILTER (WHERE r) AS r_days, sum(impressions) FILTER (WHERE r) AS r_impr,
           sum(clicks) FILTER (WHERE r) AS r_clicks, sum(cost::DECIMAL(38, 6)) FILTER (WHERE r)::DOUBLE AS r_cost,
           sum(conversions) FILTER (WHERE r) AS r_conv,
           count(*) FILTER (WHERE NOT r) AS p_days, sum(impressions) FILTER (WHERE NOT r) AS p_impr,
           sum(clicks) FILTER (WHERE NOT r) AS p_clicks,
           sum(cost::DECIMAL(38, 6)) FILTER (WHERE NOT r)::DOUBLE AS p_cost, sum(conversions) FILTER (WHERE NOT r) AS p_conv
    FROM (SELECT *, date >= DATE '2026-03-31' - INTERVAL 7 DAY AS r FROM named
          WHERE date >= DATE '2026-03-31' - INTERVAL 60 DAY)
    GROUP BY ALL HAVING count(*) FILTER (WHERE r) > 0 AND count(*) FILTER (WHERE NOT r) > 0),
long AS (
    SELECT s.client_id, s.campaign_id, s.campaign_name, s.r_days, s.p_days, m.* FROM s, LATERAL (VALUES
        ('cpa', 'Cost per acquisition', r_cost / greatest(r_conv, 0.001), p_cost / greatest(p_conv, 0.001)),
        ('ctr', 'Click-through rate', 100.0 * r_clicks / greatest(r_impr, 1), 100.0 * p_clicks / greatest(p_impr, 1)),
        ('cost_per_day', 'Daily spend', r_cost / r_days, p_cost / p_days),
        ('conversions_per_day', 'Daily conversions', r_conv / r_days, p_conv / p_days))
        AS m(metric, label, recent, prior)),
c AS (SELECT *, 100.0 * (recent - prior) / prior AS change FROM long WHERE prior <> 0)
SELECT client_id, campaign_id, campaign_name, metric, label,
       """ + _R4.format(x="recent", n=2) + """ AS recent_value, """ + _R4.format(x="prior", n=2) + """ AS prior_value,
       """ + _R4.format(x="change", n=1) + """ AS pct_change,
       CASE WHEN change > 0 THEN 'up' ELSE 'down' END AS direction,
       (metric = 'cpa' AND change > 0) OR (metric = 'ctr' AND change <= 0)
           OR (metric = 'conversions_per_day' AND change <= 0) OR (metric = 'cost_per_day' AND change > 30)
           AS concerning,
       r_days::BIGINT AS recent_days, p_days::BIGINT AS prior_days
FROM c WHERE abs(change) >= 20"""

TOP_CAMPAIGN_ANOMALIES_SQL = "WITH a AS (" + CAMPAIGN_ANOMALIES_SQL + """)
SELECT client_id, rank, date, campaign_id, campaign_name, metric, value, z_score, severity FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY client_id
                   ORDER BY date DESC, abs(z_score) DESC, campaign_id, metric) AS INT) AS rank FROM a)
WHERE rank <= 20"""

ANOMALY_REPORT_SQL = ("WITH h AS (" + CAMPAIGN_HEALTH_SQL + "), ca AS (" + CAMPAIGN_ANOMALIES_SQL
                      + "), ka AS (" + KEYWORD_ANOMALIES_SQL + "), tr AS (" + DETECT_TRENDS_SQL + """)
SELECT c.client_id,
       (SELECT count(*) FROM ca WHERE ca.client_id = c.client_id)::BIGINT AS campaign_anomalies,
       (SELECT count(*) FROM ca WHERE ca.client_id = c.client_id AND severity = 'critical')::BIGINT AS campaign_critical,
       (SELECT count(*) FROM ka WHERE ka.client_id = c.client_id)::BIGINT AS keyword_anomalies,
       (SELECT count(*) FROM ka WHERE ka.client_id = c.client_id AND severity = 'critical')::BIGINT AS keyword_critical,
       ((SELECT count(*) FROM ca WHERE ca.client_id = c.client_id AND severity = 'warning')
        + (SELECT count(*) FROM ka WHERE ka.client_id = c.client_id AND severity = 'warning'))::BIGINT AS warnings,
       (SELECT count(*) FROM tr WHERE tr.client_id = c.client_id)::BIGINT AS trends,
       (SELECT count(*) FROM tr WHERE tr.client_id = c.client_id AND concerning)::BIGINT AS concerning_trends
FROM (SELECT DISTINCT client_id FROM h) c""")

WEEKDAY_MODIFIERS_SQL = "WITH " + DAILY_NAMED_SQL + """,
s AS (
    SELECT client_id, campaign_id,
           coalesce(CASE WHEN sum(clicks) FILTER (WHERE isodow(date) <= 5) <> 0 THEN 100.0 *
               sum(conversions) FILTER (WHERE isodow(date) <= 5) / sum(clicks) FILTER (WHERE isodow(date) <= 5) END, 0.0)
               AS weekday_rate,
           coalesce(CASE WHEN sum(clicks) FILTER (WHERE isodow(date) > 5) <> 0 THEN 100.0 *
               sum(conversions) FILTER (WHERE isodow(date) > 5) / sum(clicks) FILTER (WHERE isodow(date) > 5) END, 0.0)
               AS weekend_rate
    FROM named WHERE date > DATE '2026-03-31' - INTERVAL 30 DAY AND date <= DATE '2026-03-31' GROUP BY ALL)
SELECT *, 0.15 AS weekday_modifier, -0.10 AS weekend_modifier FROM s WHERE weekday_rate > 1.5 * weekend_rate"""
