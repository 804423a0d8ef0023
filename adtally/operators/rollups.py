"""Daily and monthly rollups behind the dashboard.

All rollups are ``groupBy().agg(sum)``: Spark aggregates partially before
the shuffle, so the exchange carries one row per group and map task, not the
input rows. Keys always lead with ``client_id`` plus a finer column (date,
month, campaign), so one large client spreads over many reducers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.exprs import KW6, month_key, nullif_blank, round_half_up
from adtally.functions.windows import position_in_group
from adtally.sources.ingest import (
    campaign_daily_micros,
    campaign_device_records,
    ingest_click_records,
    ingest_social_insights,
    keyword_daily_micros,
    search_terms_micros,
    with_cost,
    ingest_campaign_daily,
    ingest_keyword_daily,
    ingest_search_terms,
)
from adtally.sources.ingest import (
    CAMPAIGN_DEVICE_RECORDS_SQL,
    INGEST_SOCIAL_INSIGHTS_SQL,
    CLICK_RECORDS_SQL,
    KEYWORD_DAILY_SQL,
    SEARCH_TERMS_SQL,
)
from adtally.sources.tables import Tables
from adtally.operators.metrics import with_rates


def metric_sums() -> list:
    """Sums of the four delivery metrics, cost kept in integer micros."""
    return [F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
            F.sum("cost_micros").alias("cost_micros"), F.sum("conversions").alias("conversions")]


def _sum_m4(df: DataFrame, keys: list) -> DataFrame:
    """Sum impressions, clicks, micros and conversions per key; cost in currency units."""
    return with_cost(df.groupBy(*keys).agg(*metric_sums())).select(
        *keys, "impressions", "clicks", "cost", "conversions")


def monthly_rollup(daily_micros: DataFrame, keys: list[str]) -> DataFrame:
    """Sum a daily table with ``cost_micros`` to (client, month, *keys)."""
    return _sum_m4(daily_micros.withColumn("month", month_key("date")), ["client_id", "month", *keys])


def daily_timeseries(daily_micros: DataFrame) -> DataFrame:
    """Daily sums per client, date, campaign id and name, with the report order
    (date, campaign name, campaign id) exposed as ``rank_in_client``."""
    sums = _sum_m4(daily_micros, ["client_id", "date", "campaign_id", "campaign_name"])
    return position_in_group(sums, ["client_id"], ["date"], ["campaign_name", "campaign_id"], "rank_in_client")


def monthly_campaigns(daily_micros: DataFrame) -> DataFrame:
    """Monthly campaign file: sums by client, month, campaign id and name."""
    return monthly_rollup(daily_micros, ["campaign_id", "campaign_name"])


def monthly_keywords(keyword_daily: DataFrame) -> DataFrame:
    """Monthly keyword metrics by client, month and the six keyword key columns."""
    return monthly_rollup(keyword_daily, KW6)


def monthly_search_terms(search_terms: DataFrame) -> DataFrame:
    return monthly_rollup(search_terms, ["search_term", *KW6])


def monthly_channels(device_records: DataFrame) -> DataFrame:
    return monthly_rollup(device_records, ["network"])


def monthly_devices(device_records: DataFrame) -> DataFrame:
    return monthly_rollup(device_records, ["device"])


def location_label(city: str = "city", region: str = "region", country: str = "country"):
    """Finest known location: city, else region, else 'Location {country}', else 'Location unknown'."""
    return F.coalesce(nullif_blank(city), nullif_blank(region),
                      F.concat(F.lit("Location "), F.col(country)), F.lit("Location unknown"))


def monthly_locations(click_records: DataFrame) -> DataFrame:
    """Monthly clicks per finest location label; click records carry no other metrics."""
    return (click_records
            .groupBy("client_id", month_key("date").alias("month"), location_label().alias("location"))
            .agg(F.count(F.lit(1)).alias("clicks"))
            .select("client_id", "month", "location",
                    F.lit(0).cast("bigint").alias("impressions"), "clicks",
                    F.lit(0.0).alias("cost"), F.lit(0.0).alias("conversions")))


SHARE_COLUMNS = ["search_impr_share", "search_top_impr_share", "search_abs_top_impr_share",
                 "search_budget_lost_impr_share", "search_rank_lost_impr_share",
                 "search_exact_match_impr_share"]


def auction_summary(device_records: DataFrame) -> DataFrame:
    """Enabled campaigns per month: metric sums (cost, conversions to 2 places) and the
    unweighted mean of each impression share over records, a missing share counting as 0."""
    enabled = device_records.where(F.col("campaign_status") == "ENABLED")
    sums = (enabled.groupBy("client_id", month_key("date").alias("month"), "campaign_id", "campaign_name")
            .agg(*metric_sums(),
                 *[F.avg(F.coalesce(F.col(s), F.lit(0.0))).alias(s) for s in SHARE_COLUMNS])
            .where(F.col("impressions") > 0))
    return sums.select(
        "client_id", "month", "campaign_id", "campaign_name", "impressions", "clicks",
        F.round(F.col("cost_micros").cast("decimal(38,0)") / F.lit(1_000_000), 2).cast("double").alias("cost"),
        round_half_up("conversions", 2).alias("conversions"),
        *[round_half_up(s, 4).alias(s) for s in SHARE_COLUMNS])


def campaign_rates(monthly: DataFrame) -> DataFrame:
    """Adds CTR and conversion rate (x100) and CPC, 0 on a zero denominator, and CPA,
    NULL without conversions."""
    return with_rates(monthly)


def late_click_report(ad_clicks: DataFrame, grace_days: int = 2) -> DataFrame:
    """Per client and click date: records, distinct clicks, late records (landed after
    midnight UTC ``grace_days`` after the click date) and re-delivered records."""
    cutoff = F.to_timestamp(F.date_add("date", grace_days))
    return (ad_clicks.groupBy("client_id", "date")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("gclid").alias("distinct_clicks"),
                 F.count_if(F.col("landed_at") > cutoff).alias("late"))
            .withColumn("redelivered", F.col("records") - F.col("distinct_clicks"))
            .select("client_id", "date", "records", "distinct_clicks", "late", "redelivered"))


def load_counts(campaigns: DataFrame, keywords: DataFrame, click_records: DataFrame,
                search_terms: DataFrame) -> DataFrame:
    """Rows stored per client, date and dataset by the daily ingest, one column per dataset."""
    names = ["campaigns", "keywords", "click_records", "search_terms"]
    tagged = None
    for name, df in zip(names, [campaigns, keywords, click_records, search_terms]):
        part = df.select("client_id", "date", F.lit(name).alias("dataset"))
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = tagged.groupBy("client_id", "date").pivot("dataset", names).count()
    return counts.select("client_id", "date",
                         *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def month_manifest(campaign_daily: DataFrame, social: DataFrame) -> DataFrame:
    """Months holding data per client, newest first; social data is keyed ``{client}__meta``."""
    search = campaign_daily.select(F.col("client_id").alias("client_key"), month_key("date").alias("month"))
    social_months = social.select(
        F.concat("client_id", F.lit("__meta")).alias("client_key"),
        month_key(F.try_to_date("date_start", "yyyy-MM-dd")).alias("month"))
    months = search.unionByName(social_months).where(F.col("month").isNotNull()).distinct()
    return (months.groupBy("client_key")
            .agg(F.array_join(F.sort_array(F.collect_list("month"), asc=False), ",").alias("months")))


def social_dimensions() -> dict:
    """The dimension value of each social breakdown report."""
    return {
        "campaign": F.concat_ws("|", "campaign_id", "campaign_name"),
        "adset": F.concat_ws("|", "adset_id", "adset_name"),
        "platform": F.col("platform"),
        "device": F.col("device"),
        "age_gender": F.concat_ws("|", "age", "gender"),
        "region": F.col("region"),
    }


def social_monthly(social_rows: DataFrame) -> DataFrame:
    """Six monthly breakdown reports in one pass: each breakdown's rows summed by its dimension."""
    dims = social_dimensions()
    dim = None
    for name, expr in dims.items():
        dim = (F.when(F.col("breakdown") == name, expr) if dim is None
               else dim.when(F.col("breakdown") == name, expr))
    return (social_rows.where(F.col("breakdown").isin(list(dims)))
            .groupBy("client_id", "breakdown", month_key("date").alias("month"), dim.alias("dim"))
            .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
                 F.sum(F.col("cost").cast("decimal(38,2)")).cast("double").alias("cost"),
                 F.sum("conversions").alias("conversions")))


def dashboard_totals(datasets: dict[str, DataFrame]) -> DataFrame:
    """Per client, month and dataset: rows and metric totals of the monthly outputs."""
    out = None
    for name, df in datasets.items():
        part = (df.groupBy("client_id", "month")
                .agg(F.count(F.lit(1)).alias("rows"), F.sum("impressions").alias("impressions"),
                     F.sum("clicks").alias("clicks"), F.sum("cost").alias("cost"),
                     F.sum("conversions").alias("conversions"))
                .select("client_id", "month", F.lit(name).alias("dataset"), "rows",
                        "impressions", "clicks", "cost", "conversions"))
        out = part if out is None else out.unionByName(part)
    return out


def latest_months(monthly: DataFrame, n: int = 3) -> DataFrame:
    """Rows of each client's ``n`` newest months that have data, with ``month_rank``.

    The distinct (client, month) list is tiny next to the rows, so it is ranked
    on its own and joined back instead of windowing over every row.
    """
    months = monthly.select("client_id", "month").distinct()
    ranked = months.withColumn(
        "month_rank", F.dense_rank().over(Window.partitionBy("client_id").orderBy(F.col("month").desc())))
    keep = ranked.where(F.col("month_rank") <= n)
    return monthly.join(keep, ["client_id", "month"], "inner")


def filter_report(monthly_keyword_rows: DataFrame, text: str = "auto",
                  match_types: tuple[str, ...] = ("EXACT", "PHRASE"),
                  prefixes: dict[str, str] | None = None) -> DataFrame:
    """Monthly keyword rows whose keyword contains ``text`` (ignoring case) and whose
    match type is one of ``match_types``. ``prefixes`` (client id to a campaign name
    prefix, configuration) removes each client's prefix from its campaign names for
    display; it is a literal map, so no join is needed."""
    cond = F.col("match_type").isin(list(match_types))
    if text:
        cond = cond & F.lower(F.col("keyword")).contains(text.lower())
    rows = monthly_keyword_rows.where(cond)
    if prefixes:
        pairs = [x for k, v in prefixes.items() for x in (F.lit(k), F.lit(v))]
        prefix = F.element_at(F.create_map(*pairs), F.col("client_id"))
        name = F.col("campaign_name")
        stripped = F.when(prefix.isNotNull() & name.startswith(prefix),
                          name.substr(F.length(prefix) + 1, F.length(name)))
        rows = rows.withColumn("campaign_name", F.coalesce(stripped, name))
    return rows


# ---------------------------------------------------------------- jobs over stored tables

def daily_timeseries_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return daily_timeseries(campaign_daily_micros(t.campaign_report, t.account_registry))


def monthly_keywords_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_keywords(keyword_daily_micros(Tables(spark, root).keyword_report))


def monthly_search_terms_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_search_terms(search_terms_micros(Tables(spark, root).search_term_report))


def monthly_channels_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return monthly_channels(campaign_device_records(t.campaign_report, t.account_registry, shares=False))


def monthly_devices_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return monthly_devices(campaign_device_records(t.campaign_report, t.account_registry, shares=False))


def monthly_locations_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_locations(ingest_click_records(Tables(spark, root).ad_clicks))


def auction_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return auction_summary(campaign_device_records(t.campaign_report, t.account_registry))


def campaign_rates_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return campaign_rates(monthly_campaigns(campaign_daily_micros(t.campaign_report, t.account_registry)))


def late_click_report_job(spark: SparkSession, root: str) -> DataFrame:
    return late_click_report(Tables(spark, root).ad_clicks)


def load_counts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return load_counts(campaign_daily_micros(t.campaign_report, t.account_registry),
                       keyword_daily_micros(t.keyword_report),
                       ingest_click_records(t.ad_clicks),
                       search_terms_micros(t.search_term_report))


def month_manifest_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return month_manifest(campaign_daily_micros(t.campaign_report, t.account_registry), t.social_report)


def dashboard_datasets(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    t = Tables(spark, root)
    devices = campaign_device_records(t.campaign_report, t.account_registry, shares=False)
    return {
        "campaigns": monthly_campaigns(campaign_daily_micros(t.campaign_report, t.account_registry)),
        "keywords": monthly_keywords(keyword_daily_micros(t.keyword_report)),
        "search_terms": monthly_search_terms(search_terms_micros(t.search_term_report)),
        "channels": monthly_channels(devices),
        "devices": monthly_devices(devices),
        "locations": monthly_locations(ingest_click_records(t.ad_clicks)),
    }


def latest_months_job(spark: SparkSession, root: str) -> DataFrame:
    monthly = monthly_keywords_job(spark, root)
    return latest_months(monthly).select(
        "client_id", "month", "month_rank", *KW6, "impressions", "clicks", "cost", "conversions")


def filter_report_job(spark: SparkSession, root: str) -> DataFrame:
    return filter_report(monthly_keywords_job(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_M4_SUMS = """sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       sum(cost_micros) / 1e6 AS cost, sum(conversions) AS conversions"""

MONTHLY_CAMPAIGNS_SQL = "WITH " + CAMPAIGN_DEVICE_RECORDS_SQL + f"""
SELECT client_id, strftime(date, '%Y-%m') AS month, campaign_id, campaign_name, {_M4_SUMS}
FROM campaign_daily GROUP BY ALL"""

DAILY_TIMESERIES_SQL = "WITH " + CAMPAIGN_DEVICE_RECORDS_SQL + f""",
sums AS (SELECT client_id, date, campaign_id, campaign_name, {_M4_SUMS} FROM campaign_daily GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY client_id ORDER BY date, campaign_name, campaign_id) AS INT)
       AS rank_in_client
FROM sums"""

MONTHLY_KEYWORDS_SQL = "WITH " + KEYWORD_DAILY_SQL + f""",
monthly_keywords AS (
    SELECT client_id, strftime(date, '%Y-%m') AS month, campaign_id, campaign_name, ad_group_id, ad_group_name,
           keyword, match_type, {_M4_SUMS}
    FROM keyword_daily GROUP BY ALL)
SELECT * FROM monthly_keywords"""

MONTHLY_SEARCH_TERMS_SQL = "WITH " + SEARCH_TERMS_SQL + f"""
SELECT client_id, strftime(date, '%Y-%m') AS month, search_term, campaign_id, campaign_name, ad_group_id,
       ad_group_name, keyword, match_type, {_M4_SUMS}
FROM search_terms GROUP BY ALL"""

MONTHLY_CHANNELS_SQL = "WITH " + CAMPAIGN_DEVICE_RECORDS_SQL + f"""
SELECT client_id, strftime(date, '%Y-%m') AS month, network, {_M4_SUMS} FROM device_records GROUP BY ALL"""

MONTHLY_DEVICES_SQL = "WITH " + CAMPAIGN_DEVICE_RECORDS_SQL + f"""
SELECT client_id, strftime(date, '%Y-%m') AS month, device, {_M4_SUMS} FROM device_records GROUP BY ALL"""

MONTHLY_LOCATIONS_SQL = "WITH " + CLICK_RECORDS_SQL + """
SELECT client_id, strftime(date, '%Y-%m') AS month,
       coalesce(nullif(city, ''), nullif(region, ''), 'Location ' || country, 'Location unknown') AS location,
       0::BIGINT AS impressions, count(*)::BIGINT AS clicks, 0.0::DOUBLE AS cost, 0.0::DOUBLE AS conversions
FROM click_records GROUP BY ALL"""

AUCTION_SUMMARY_SQL = "WITH " + CAMPAIGN_DEVICE_RECORDS_SQL + """
SELECT client_id, strftime(date, '%Y-%m') AS month, campaign_id, campaign_name,
       sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       round(sum(cost_micros)::DECIMAL(38, 0) / 1000000, 2)::DOUBLE AS cost,
       round(sum(conversions)::DECIMAL(38, 10), 2)::DOUBLE AS conversions,
       round(avg(coalesce(search_impr_share, 0))::DECIMAL(38, 12), 4)::DOUBLE AS search_impr_share,
       round(avg(coalesce(search_top_impr_share, 0))::DECIMAL(38, 12), 4)::DOUBLE AS search_top_impr_share,
       round(avg(coalesce(search_abs_top_impr_share, 0))::DECIMAL(38, 12), 4)::DOUBLE AS search_abs_top_impr_share,
       round(avg(coalesce(search_budget_lost_impr_share, 0))::DECIMAL(38, 12), 4)::DOUBLE
           AS search_budget_lost_impr_share,
       round(avg(coalesce(search_rank_lost_impr_share, 0))::DECIMAL(38, 12), 4)::DOUBLE
           AS search_rank_lost_impr_share,
       round(avg(coalesce(search_exact_match_impr_share, 0))::DECIMAL(38, 12), 4)::DOUBLE
           AS search_exact_match_impr_share
FROM device_records WHERE campaign_status = 'ENABLED'
GROUP BY ALL HAVING sum(impressions) > 0"""

CAMPAIGN_RATES_SQL = "WITH " + CAMPAIGN_DEVICE_RECORDS_SQL + f""",
monthly AS (SELECT client_id, strftime(date, '%Y-%m') AS month, campaign_id, campaign_name, {_M4_SUMS}
            FROM campaign_daily GROUP BY ALL)
SELECT *, CASE WHEN impressions <> 0 THEN 100.0 * clicks / impressions ELSE 0 END AS ctr,
       CASE WHEN clicks <> 0 THEN 100.0 * conversions / clicks ELSE 0 END AS conv_rate,
       CASE WHEN clicks <> 0 THEN cost / clicks ELSE 0 END AS cpc,
       CASE WHEN conversions <> 0 THEN cost / conversions END AS cpa
FROM monthly"""

LATE_CLICK_REPORT_SQL = """
SELECT client_id, date, count(*)::BIGINT AS records, count(DISTINCT gclid)::BIGINT AS distinct_clicks,
       count(*) FILTER (WHERE landed_at > CAST(date + INTERVAL 2 DAY AS TIMESTAMP) AT TIME ZONE 'UTC')::BIGINT
           AS late,
       (count(*) - count(DISTINCT gclid))::BIGINT AS redelivered
FROM ad_clicks GROUP BY ALL"""

LOAD_COUNTS_SQL = ("WITH " + CAMPAIGN_DEVICE_RECORDS_SQL + "," + KEYWORD_DAILY_SQL + "," + CLICK_RECORDS_SQL
                   + "," + SEARCH_TERMS_SQL + """,
tagged AS (
    SELECT client_id, date, 'campaigns' AS ds FROM campaign_daily
    UNION ALL SELECT client_id, date, 'keywords' FROM keyword_daily
    UNION ALL SELECT client_id, date, 'click_records' FROM click_records
    UNION ALL SELECT client_id, date, 'search_terms' FROM search_terms)
SELECT client_id, date,
       count(*) FILTER (WHERE ds = 'campaigns')::BIGINT AS campaigns,
       count(*) FILTER (WHERE ds = 'keywords')::BIGINT AS keywords,
       count(*) FILTER (WHERE ds = 'click_records')::BIGINT AS click_records,
       count(*) FILTER (WHERE ds = 'search_terms')::BIGINT AS search_terms
FROM tagged GROUP BY ALL""")

MONTH_MANIFEST_SQL = "WITH " + CAMPAIGN_DEVICE_RECORDS_SQL + """,
months AS (
    SELECT DISTINCT client_id AS client_key, strftime(date, '%Y-%m') AS month FROM campaign_daily
    UNION
    SELECT DISTINCT client_id || '__meta', strftime(CAST(TRY_STRPTIME(date_start, '%Y-%m-%d') AS DATE), '%Y-%m')
    FROM social_report)
SELECT client_key, string_agg(month, ',' ORDER BY month DESC) AS months
FROM months WHERE month IS NOT NULL GROUP BY client_key"""

SOCIAL_MONTHLY_SQL = """
WITH rows AS (""" + INGEST_SOCIAL_INSIGHTS_SQL + """)
SELECT client_id, breakdown, strftime(date, '%Y-%m') AS month,
       CASE breakdown WHEN 'campaign' THEN campaign_id || '|' || campaign_name
                      WHEN 'adset' THEN adset_id || '|' || adset_name
                      WHEN 'platform' THEN platform WHEN 'device' THEN device
                      WHEN 'age_gender' THEN age || '|' || gender WHEN 'region' THEN region END AS dim,
       sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       sum(cost::DECIMAL(38, 2))::DOUBLE AS cost, sum(conversions) AS conversions
FROM rows WHERE breakdown IN ('campaign', 'adset', 'platform', 'device', 'age_gender', 'region')
GROUP BY ALL"""

LATEST_MONTHS_SQL = "WITH " + KEYWORD_DAILY_SQL + f""",
monthly AS (
    SELECT client_id, strftime(date, '%Y-%m') AS month, campaign_id, campaign_name, ad_group_id, ad_group_name,
           keyword, match_type, {_M4_SUMS}
    FROM keyword_daily GROUP BY ALL),
ranked AS (SELECT client_id, month, CAST(dense_rank() OVER (PARTITION BY client_id ORDER BY month DESC) AS INT)
                  AS month_rank FROM (SELECT DISTINCT client_id, month FROM monthly))
SELECT m.client_id, m.month, r.month_rank, m.* EXCLUDE (client_id, month)
FROM monthly m JOIN ranked r USING (client_id, month) WHERE r.month_rank <= 3"""

FILTER_REPORT_SQL = MONTHLY_KEYWORDS_SQL + """
WHERE contains(lower(keyword), 'auto') AND match_type IN ('EXACT', 'PHRASE')"""

DASHBOARD_MONTHLY_REFRESH_SQL = "\nUNION ALL\n".join(
    f"""SELECT client_id, month, '{name}' AS dataset, count(*)::BIGINT AS rows, sum(impressions)::BIGINT AS impressions,
       sum(clicks)::BIGINT AS clicks, sum(cost) AS cost, sum(conversions) AS conversions
FROM ({sql}) GROUP BY client_id, month"""
    for name, sql in [("campaigns", MONTHLY_CAMPAIGNS_SQL), ("keywords", MONTHLY_KEYWORDS_SQL),
                      ("search_terms", MONTHLY_SEARCH_TERMS_SQL), ("channels", MONTHLY_CHANNELS_SQL),
                      ("devices", MONTHLY_DEVICES_SQL), ("locations", MONTHLY_LOCATIONS_SQL)])
