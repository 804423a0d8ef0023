"""Ingest: normalise landed report records into the daily tables.

Landed reports are re-delivered (the same record arrives again, sometimes
later with corrected numbers), so every normaliser first collapses deliveries
to the latest one. The collapse is a ``groupBy`` on the record key with
``max(struct(landed_at, ...))``, which picks a deterministic winner when
deliveries tie. Rows are dealt by the record key first: an aggregate placed
before the shuffle would hold or sort all that a task reads, and a well
compressed file has millions of rows in one split.

Money stays as integer micros (``cost_micros``) inside the jobs so sums are
exact and independent of partition order; :func:`with_cost` turns it into
currency units at the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.exprs import KW6, MICROS, to_number

# Rows that a task sorts at once, about.
TASK_ROWS = 1_000_000

# Second-platform action types that count as conversions (exact, case-sensitive).
SOCIAL_CONVERSION_ACTIONS = [
    "lead",
    "complete_registration",
    "submit_application",
    "contact",
    "schedule",
    "offsite_conversion.fb_pixel_lead",
    "offsite_conversion.fb_pixel_complete_registration",
    "offsite_conversion.fb_pixel_custom",
]


def with_cost(df: DataFrame, micros: str = "cost_micros", name: str = "cost") -> DataFrame:
    """Replace integer micros by a currency-unit double (exact decimal division)."""
    value = (F.col(micros).cast("decimal(38,0)") / F.lit(MICROS)).cast("double")
    return df.select(*[value.alias(name) if c == micros else F.col(c) for c in df.columns])


def client_for_customer(df: DataFrame, registry: DataFrame, customer_col: str = "customer_id") -> DataFrame:
    """Add ``client_id``: the registry's mapping for the account, else ``account_{customer_id}``.

    The registry is a per-account dimension; the planner broadcasts it while
    its file statistics are under the broadcast threshold and falls back to a
    sort-merge join otherwise.
    """
    mapping = (registry.select(F.col("customer_id").alias("_reg_customer"),
                               F.col("client_id").alias("_reg_client"))
               .where(F.col("_reg_client").isNotNull())
               .dropDuplicates(["_reg_customer"]))
    joined = df.join(mapping, df[customer_col] == mapping["_reg_customer"], "left")
    client = F.coalesce(F.col("_reg_client"), F.concat(F.lit("account_"), F.col(customer_col)))
    return joined.withColumn("client_id", client).drop("_reg_customer", "_reg_client")


def _share_fields() -> list[Column]:
    return [
        F.col("metrics.search_impression_share").alias("search_impr_share"),
        F.col("metrics.search_top_impression_share").alias("search_top_impr_share"),
        F.col("metrics.search_absolute_top_impression_share").alias("search_abs_top_impr_share"),
        F.col("metrics.search_budget_lost_impression_share").alias("search_budget_lost_impr_share"),
        F.col("metrics.search_rank_lost_impression_share").alias("search_rank_lost_impr_share"),
        F.col("metrics.search_exact_match_impression_share").alias("search_exact_match_impr_share"),
    ]


def _valid_date(text: Column) -> Column:
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def between_dates(campaign_report: DataFrame, start: Column, end: Column) -> DataFrame:
    """Records of ``[start, end]`` (dates). Valid dates are ISO text, so comparing text lets the scan skip other days."""
    day = F.col("segments.date")
    return campaign_report.where((day >= F.date_format(start, "yyyy-MM-dd")) & (day <= F.date_format(end, "yyyy-MM-dd")))


def in_month(campaign_report: DataFrame, month: str) -> DataFrame:
    """Records of one month (``yyyy-MM``)."""
    first = F.to_date(F.lit(month + "-01"))
    return between_dates(campaign_report, first, F.last_day(first))


def campaign_device_records(campaign_report: DataFrame, registry: DataFrame, shares: bool = True) -> DataFrame:
    """Campaign report records at device grain: latest delivery per record, mapped to a
    client, invalid dates rejected and zero-impression records dropped.

    Columns: client_id, customer_id, date, campaign_id, campaign_name, campaign_status,
    channel_type, device, network, landed_at, impressions, clicks, cost_micros,
    conversions and, unless ``shares`` is false, the six search impression shares.
    Without them the scan reads none of the share fields: they only break ties between
    deliveries that agree on everything else, and then only in the share columns.
    """
    flat = campaign_report.select(
        "customer_id",
        F.col("campaign.id").alias("campaign_key"),
        _valid_date(F.col("segments.date")).alias("date"),
        F.col("segments.device").alias("device"),
        F.struct(
            F.col("landed_at"),
            F.col("campaign.name").alias("campaign_name"),
            F.col("campaign.status").alias("campaign_status"),
            F.col("campaign.advertising_channel_type").alias("channel_type"),
            F.col("segments.ad_network_type").alias("network"),
            F.col("metrics.impressions").alias("impressions"),
            F.col("metrics.clicks").alias("clicks"),
            F.col("metrics.cost_micros").alias("cost_micros"),
            F.col("metrics.conversions").alias("conversions"),
            *(_share_fields() if shares else []),
        ).alias("rec"),
    ).where(F.col("date").isNotNull())
    keys = ["customer_id", "campaign_key", "date", "device"]
    latest = flat.repartition(*keys).groupBy(*keys).agg(F.max("rec").alias("rec"))
    records = latest.select(
        "customer_id",
        F.col("campaign_key").cast("string").alias("campaign_id"),
        "date", "device", "rec.*",
    ).where(F.col("impressions") != 0)
    return client_for_customer(records, registry)


def campaign_daily_micros(campaign_report: DataFrame, registry: DataFrame) -> DataFrame:
    """Daily campaign table with cost in micros; see :func:`ingest_campaign_daily`."""
    records = campaign_device_records(campaign_report, registry, shares=False)
    return (records.groupBy("client_id", "date", "campaign_id")
            .agg(F.max(F.struct("landed_at", "campaign_name", "campaign_status")).alias("_name"),
                 F.sum("impressions").alias("impressions"),
                 F.sum("clicks").alias("clicks"),
                 F.sum("cost_micros").alias("cost_micros"),
                 F.sum("conversions").alias("conversions"),
                 F.min("customer_id").alias("customer_id"))
            .select("client_id", "customer_id", "date", "campaign_id",
                    F.col("_name.campaign_name").alias("campaign_name"),
                    F.col("_name.campaign_status").alias("campaign_status"),
                    "impressions", "clicks", "cost_micros", "conversions"))


def ingest_campaign_daily(campaign_report: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per client, day and campaign summing the latest device records.

    The client comes from the registry (``account_{customer_id}`` when
    unmapped); the name and status are those of the latest-landed record.
    """
    daily = campaign_daily_micros(campaign_report, registry)
    return with_cost(daily).select("client_id", "date", "campaign_id", "campaign_name",
                                   "campaign_status", "impressions", "clicks", "cost", "conversions")


def keyword_daily_micros(keyword_report: DataFrame) -> DataFrame:
    """Daily keyword table with cost in micros; see :func:`ingest_keyword_daily`."""
    keys = ["client_id", "date", *KW6]
    latest = (keyword_report
              .repartition(*keys)
              .groupBy(*keys)
              .agg(F.max(F.struct("landed_at", "clicks", "cost_micros", "impressions",
                                  "conversions")).alias("rec")))
    return (latest.select(*keys, "rec.impressions", "rec.clicks", "rec.cost_micros", "rec.conversions")
            .where(F.col("impressions") != 0))


def ingest_keyword_daily(keyword_report: DataFrame) -> DataFrame:
    """Latest delivery of each (client, date, KW6) row, zero-impression rows dropped,
    micros converted to money. Names and keyword text are kept exactly."""
    return with_cost(keyword_daily_micros(keyword_report))


def _dealt(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` dealt by ``keys``, about ``TASK_ROWS`` rows a task at most.

    For clicks, by far the largest table: the usual number of tasks may be too small for them. The rows are counted
    from Parquet footers.
    """
    tasks = -(-df.count() // TASK_ROWS)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys) if tasks > usual else df.repartition(*keys)


def ingest_click_records(ad_clicks: DataFrame) -> DataFrame:
    """One row per (client, click id): the latest-landed delivery of the click.

    Structs compare field by field, so the campaign of the latest delivery is found without the fields after it. As an
    aggregate of its own, it lets jobs that use only the campaign leave the other columns out of the scan and the shuffle.
    """
    campaign = ["campaign_id", "campaign_name"]
    cols = ["date", *KW6, "network", "city", "region", "country"]
    latest = (_dealt(ad_clicks, ["client_id", "gclid"]).groupBy("client_id", "gclid")
              .agg(F.max(F.struct("landed_at", "date", *campaign)).alias("_campaign"),
                   F.max(F.struct("landed_at", *cols)).alias("rec")))
    return latest.select("client_id", "gclid",
                         *[F.col(f"{'_campaign' if c in campaign else 'rec'}.{c}").alias(c) for c in cols])


def search_terms_micros(search_term_report: DataFrame) -> DataFrame:
    """Search terms with impressions, blanks for missing keyword fields, each distinct
    delivered row counted once, summed per (client, date, term, KW6); cost in micros."""
    keys = ["client_id", "date", "search_term", *KW6]
    rows = (search_term_report
            .where(F.col("impressions") > 0)
            .withColumn("keyword", F.coalesce("keyword", F.lit("")))
            .withColumn("match_type", F.coalesce("match_type", F.lit("")))
            .repartition(*keys)
            .distinct())
    return rows.groupBy(*keys).agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("cost_micros").alias("cost_micros"),
        F.sum("conversions").alias("conversions"))


def ingest_search_terms(search_term_report: DataFrame) -> DataFrame:
    return with_cost(search_terms_micros(search_term_report))


def ingest_social_insights(social_report: DataFrame,
                           conversion_actions: list[str] | None = None) -> DataFrame:
    """Map second-platform insight rows to the common metric columns, row for row.

    Conversions are summed from the allow-listed action types inside each row's
    array (``aggregate(filter(...))``), so there is no explode and no shuffle.
    """
    allowed = F.array(*[F.lit(a) for a in (conversion_actions or SOCIAL_CONVERSION_ACTIONS)])
    conv = F.aggregate(
        F.filter(F.coalesce(F.col("actions"), F.array().cast("array<struct<action_type:string,value:string>>")),
                 lambda a: F.array_contains(allowed, a["action_type"])),
        F.lit(0.0),
        lambda acc, a: acc + F.coalesce(F.trim(a["value"]).try_cast("double"), F.lit(0.0)),
    )
    spend = F.coalesce(F.round(F.trim(F.col("spend")).try_cast("decimal(38,10)"), 2),
                       F.lit(0).cast("decimal(38,10)"))

    def blank(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(""))

    def unknown(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit("unknown"))

    return social_report.select(
        "client_id", "breakdown",
        F.try_to_date(F.col("date_start"), "yyyy-MM-dd").alias("date"),
        blank("campaign_id").alias("campaign_id"),
        blank("campaign_name").alias("campaign_name"),
        blank("adset_id").alias("adset_id"),
        blank("adset_name").alias("adset_name"),
        unknown("publisher_platform").alias("platform"),
        unknown("device_platform").alias("device"),
        unknown("age").alias("age"),
        unknown("gender").alias("gender"),
        unknown("region").alias("region"),
        to_number("impressions", "bigint").alias("impressions"),
        to_number("clicks", "bigint").alias("clicks"),
        spend.cast("double").alias("cost"),
        conv.alias("conversions"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Latest delivery of each campaign report record, mapped to its client, valid dates only,
# zero-impression records dropped; cost still in micros.
CAMPAIGN_DEVICE_RECORDS_SQL = r"""
campaign_records AS (
    SELECT customer_id, campaign.id AS campaign_key,
           CAST(TRY_STRPTIME(segments.date, '%Y-%m-%d') AS DATE) AS date,
           segments.device AS device, landed_at, campaign.name AS campaign_name,
           campaign.status AS campaign_status, campaign.advertising_channel_type AS channel_type,
           segments.ad_network_type AS network, metrics.impressions AS impressions,
           metrics.clicks AS clicks, metrics.cost_micros AS cost_micros, metrics.conversions AS conversions,
           metrics.search_impression_share AS search_impr_share,
           metrics.search_top_impression_share AS search_top_impr_share,
           metrics.search_absolute_top_impression_share AS search_abs_top_impr_share,
           metrics.search_budget_lost_impression_share AS search_budget_lost_impr_share,
           metrics.search_rank_lost_impression_share AS search_rank_lost_impr_share,
           metrics.search_exact_match_impression_share AS search_exact_match_impr_share
    FROM campaign_report
    WHERE regexp_full_match(segments.date, '\d{4}-\d{2}-\d{2}')
      AND TRY_STRPTIME(segments.date, '%Y-%m-%d') IS NOT NULL
),
campaign_latest AS (
    SELECT * FROM campaign_records
    QUALIFY row_number() OVER (PARTITION BY customer_id, campaign_key, date, device
        ORDER BY landed_at DESC, campaign_name DESC, campaign_status DESC, channel_type DESC, network DESC,
                 impressions DESC, clicks DESC, cost_micros DESC, conversions DESC) = 1
),
client_map AS (
    SELECT customer_id, min(client_id) AS client_id FROM account_registry
    WHERE client_id IS NOT NULL GROUP BY customer_id
),
device_records AS (
    SELECT coalesce(m.client_id, 'account_' || r.customer_id) AS client_id, r.customer_id,
           CAST(r.campaign_key AS VARCHAR) AS campaign_id, r.* EXCLUDE (customer_id, campaign_key)
    FROM campaign_latest r LEFT JOIN client_map m USING (customer_id)
    WHERE r.impressions <> 0
),
campaign_daily AS (
    SELECT client_id, date, campaign_id,
           arg_max(campaign_name, (landed_at, campaign_name)) AS campaign_name,
           arg_max(campaign_status, (landed_at, campaign_name, campaign_status)) AS campaign_status,
           sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
           sum(cost_micros)::BIGINT AS cost_micros, sum(conversions) AS conversions
    FROM device_records GROUP BY client_id, date, campaign_id
)"""

INGEST_CAMPAIGN_DAILY_SQL = "WITH " + CAMPAIGN_DEVICE_RECORDS_SQL + """
SELECT client_id, date, campaign_id, campaign_name, campaign_status, impressions, clicks,
       cost_micros / 1e6 AS cost, conversions
FROM campaign_daily"""

# Latest delivery per (client, date, KW6); ties by clicks, then cost; zero impressions dropped.
KEYWORD_DAILY_SQL = r"""
keyword_daily AS (
    SELECT * EXCLUDE (landed_at) FROM (
        SELECT client_id, date, campaign_id, campaign_name, ad_group_id, ad_group_name, keyword, match_type,
               impressions, clicks, cost_micros, conversions, landed_at
        FROM keyword_report
        QUALIFY row_number() OVER (
            PARTITION BY client_id, date, campaign_id, campaign_name, ad_group_id, ad_group_name, keyword, match_type
            ORDER BY landed_at DESC, clicks DESC, cost_micros DESC, impressions DESC, conversions DESC) = 1)
    WHERE impressions <> 0
)"""

INGEST_KEYWORD_DAILY_SQL = "WITH " + KEYWORD_DAILY_SQL + """
SELECT client_id, date, campaign_id, campaign_name, ad_group_id, ad_group_name, keyword, match_type,
       impressions, clicks, cost_micros / 1e6 AS cost, conversions
FROM keyword_daily"""

CLICK_RECORDS_SQL = r"""
click_records AS (
    SELECT client_id, gclid, date, campaign_id, campaign_name, ad_group_id, ad_group_name, keyword, match_type,
           network, city, region, country
    FROM ad_clicks
    QUALIFY row_number() OVER (PARTITION BY client_id, gclid
        ORDER BY landed_at DESC, date DESC, campaign_id DESC, campaign_name DESC, ad_group_id DESC,
                 ad_group_name DESC, keyword DESC, match_type DESC, network DESC, city DESC, region DESC,
                 country DESC) = 1
)"""

INGEST_CLICK_RECORDS_SQL = "WITH " + CLICK_RECORDS_SQL + "\nSELECT * FROM click_records"

SEARCH_TERMS_SQL = r"""
search_terms AS (
    SELECT client_id, date, search_term, campaign_id, campaign_name, ad_group_id, ad_group_name, keyword,
           match_type, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
           sum(cost_micros)::BIGINT AS cost_micros, sum(conversions) AS conversions
    FROM (SELECT DISTINCT client_id, date, search_term, campaign_id, campaign_name, ad_group_id, ad_group_name,
                 coalesce(keyword, '') AS keyword, coalesce(match_type, '') AS match_type,
                 impressions, clicks, cost_micros, conversions
          FROM search_term_report WHERE impressions > 0)
    GROUP BY ALL
)"""

INGEST_SEARCH_TERMS_SQL = "WITH " + SEARCH_TERMS_SQL + """
SELECT client_id, date, search_term, campaign_id, campaign_name, ad_group_id, ad_group_name, keyword, match_type,
       impressions, clicks, cost_micros / 1e6 AS cost, conversions
FROM search_terms"""

INGEST_SOCIAL_INSIGHTS_SQL = r"""
SELECT client_id, breakdown, CAST(TRY_STRPTIME(date_start, '%Y-%m-%d') AS DATE) AS date,
       coalesce(campaign_id, '') AS campaign_id, coalesce(campaign_name, '') AS campaign_name,
       coalesce(adset_id, '') AS adset_id, coalesce(adset_name, '') AS adset_name,
       coalesce(publisher_platform, 'unknown') AS platform, coalesce(device_platform, 'unknown') AS device,
       coalesce(age, 'unknown') AS age, coalesce(gender, 'unknown') AS gender,
       coalesce(region, 'unknown') AS region,
       coalesce(TRY_CAST(trim(impressions) AS BIGINT), 0) AS impressions,
       coalesce(TRY_CAST(trim(clicks) AS BIGINT), 0) AS clicks,
       coalesce(round(TRY_CAST(trim(spend) AS DECIMAL(38, 10)), 2), 0)::DOUBLE AS cost,
       coalesce((SELECT sum(coalesce(TRY_CAST(trim(a.value) AS DOUBLE), 0)) FROM unnest(actions) AS t(a)
                 WHERE a.action_type IN ('lead', 'complete_registration', 'submit_application', 'contact',
                     'schedule', 'offsite_conversion.fb_pixel_lead',
                     'offsite_conversion.fb_pixel_complete_registration',
                     'offsite_conversion.fb_pixel_custom')), 0.0) AS conversions
FROM social_report"""
