"""Declared schemas of the stored input tables.

Schemas are declared, never inferred: a reader applies them so a malformed
file fails loudly instead of silently changing column types.
"""

from __future__ import annotations

_DDL = {
    "ad_clicks": """gclid STRING, client_id STRING, date DATE, campaign_id STRING, campaign_name STRING,
        ad_group_id STRING, ad_group_name STRING, keyword STRING, match_type STRING, network STRING,
        city STRING, region STRING, country STRING, landed_at TIMESTAMP""",
    "keyword_report": """client_id STRING, date DATE, campaign_id STRING, campaign_name STRING,
        ad_group_id STRING, ad_group_name STRING, keyword STRING, match_type STRING, impressions BIGINT,
        clicks BIGINT, cost_micros BIGINT, conversions DOUBLE, landed_at TIMESTAMP""",
    "campaign_report": """customer_id STRING,
        campaign STRUCT<id: BIGINT, name: STRING, status: STRING, advertising_channel_type: STRING>,
        metrics STRUCT<impressions: BIGINT, clicks: BIGINT, cost_micros: BIGINT, conversions: DOUBLE,
            search_impression_share: DOUBLE, search_top_impression_share: DOUBLE,
            search_absolute_top_impression_share: DOUBLE, search_budget_lost_impression_share: DOUBLE,
            search_rank_lost_impression_share: DOUBLE, search_exact_match_impression_share: DOUBLE>,
        segments STRUCT<date: STRING, device: STRING, ad_network_type: STRING>,
        landed_at TIMESTAMP""",
    "search_term_report": """client_id STRING, date DATE, search_term STRING, campaign_id STRING,
        campaign_name STRING, ad_group_id STRING, ad_group_name STRING, keyword STRING, match_type STRING,
        impressions BIGINT, clicks BIGINT, cost_micros BIGINT, conversions DOUBLE""",
    "loan_applications": """application_id BIGINT, client_id STRING, click_id STRING, click_id_type STRING,
        approved BOOLEAN, funded BOOLEAN, production_value DOUBLE, lifetime_value DOUBLE,
        product_family STRING, category STRING, subcategory STRING, attribution STRING,
        landing_url STRING, report_completion_timestamp TIMESTAMP""",
    "social_report": """client_id STRING, account_id STRING, breakdown STRING, date_start STRING,
        campaign_id STRING, campaign_name STRING, adset_id STRING, adset_name STRING,
        publisher_platform STRING, device_platform STRING, age STRING, gender STRING, region STRING,
        impressions STRING, clicks STRING, spend STRING,
        actions ARRAY<STRUCT<action_type: STRING, value: STRING>>""",
    "market_keywords": """seq BIGINT, client_id STRING, kind STRING, seed STRING, domain STRING,
        keyword STRING, volume BIGINT, cpc DOUBLE, competition DOUBLE, relevance DOUBLE, position INT,
        traffic_pct DOUBLE, fetched_at TIMESTAMP""",
    "keyword_criteria": """resource_name STRING, client_id STRING, campaign_id STRING, campaign_name STRING,
        ad_group_id STRING, ad_group_name STRING, keyword STRING, match_type STRING, negative BOOLEAN,
        status STRING, campaign_status STRING, current_bid_micros BIGINT, effective_bid_micros BIGINT,
        quality_score INT, creative_quality STRING, landing_page_quality STRING, expected_ctr STRING,
        snapshot_date DATE""",
    "site_visits": """event_id BIGINT, client_id STRING, visitor_id STRING, ts TIMESTAMP, kind STRING,
        url STRING""",
    "conversion_actions": """conversion_action_id BIGINT, customer_id STRING, name STRING, type STRING,
        category STRING, status STRING, included_in_conversions BOOLEAN, counting_type STRING,
        attribution_model STRING, default_value DOUBLE, always_use_default_value BOOLEAN,
        click_through_lookback_days INT, view_through_lookback_days INT,
        tag_snippets ARRAY<STRUCT<type: STRING, page_header: STRING, event_snippet: STRING,
            global_site_tag: STRING>>""",
    "account_registry": """customer_id STRING, client_id STRING, name STRING, discovered_at TIMESTAMP,
        removed_at TIMESTAMP""",
    "account_listing": """customer_id STRING, name STRING, manager BOOLEAN, status STRING,
        currency_code STRING, time_zone STRING""",
    "bidding_config": """record_id BIGINT, client_id STRING, snapshot_date DATE, campaign_id STRING,
        campaign_name STRING, campaign_status STRING, bidding_strategy STRING, target_cpa_micros BIGINT,
        max_conversions_cpa_micros BIGINT, target_roas DOUBLE, impression_share_micros BIGINT,
        daily_budget_micros BIGINT, ad_group_id STRING, ad_group_name STRING, ad_group_status STRING,
        cpc_bid_micros BIGINT, goal_cpa DOUBLE, goal_roas DOUBLE, goal_share DOUBLE""",
    "ad_report": """record_id BIGINT, client_id STRING, date DATE, breakdown STRING, campaign_id STRING,
        campaign_name STRING, impressions BIGINT, clicks BIGINT, cost_micros BIGINT, conversions DOUBLE,
        ad_group_id STRING, ad_group_name STRING, ad_id STRING, ad_type STRING, status STRING,
        ad_strength STRING, headlines ARRAY<STRING>, descriptions ARRAY<STRING>, final_urls ARRAY<STRING>,
        audience STRING, bid_modifier DOUBLE""",
    "account_actions": """action_id BIGINT, client_id STRING, stage STRING, action STRING, entity_type STRING,
        entity_id STRING, campaign_id STRING, logged_at TIMESTAMP, old_value DOUBLE, new_value DOUBLE,
        change_pct DOUBLE, clicks BIGINT, conversions DOUBLE, ad_strength STRING, campaign_daily_spend DOUBLE""",
    "members": """member_id BIGINT, client_id STRING, status STRING, marketing_consent BOOLEAN, email STRING,
        phone STRING, first_name STRING, last_name STRING, postal_code STRING, products ARRAY<STRING>,
        total_deposits DOUBLE""",
}

# DDL text per table; ``spark.read.schema`` takes it as is.
SCHEMAS: dict[str, str] = {name: " ".join(ddl.split()) for name, ddl in _DDL.items()}

# Columns of the warehouse keyword fact, in stored order (the month is the partition column).
KEYWORD_FACT_DDL = """client_id STRING, campaign_id STRING, day DATE, campaign STRING, ad_group_id STRING,
    ad_group STRING, keyword STRING, match_type STRING, clicks BIGINT, cost DOUBLE, apps BIGINT,
    approved BIGINT, funded BIGINT, production DOUBLE, value DOUBLE, cc_appvd BIGINT,
    deposit_appvd BIGINT, personal_appvd BIGINT, vehicle_appvd BIGINT, heloc_appvd BIGINT"""
KEYWORD_FACT_SCHEMA = " ".join(KEYWORD_FACT_DDL.split())
