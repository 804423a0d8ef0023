"""Reference SQL (DuckDB dialect) stating what each job returns, gathered by name.

Each statement lives beside its job's code as a ``*_SQL`` constant and reads the
stored tables as views under their own names; the tests run them with DuckDB and
compare the rows with the Spark jobs.
"""

from __future__ import annotations

from adtally.operators import (
    accounts,
    anomalies,
    campaign_history,
    click_reports,
    conversion_upload,
    criteria,
    impact,
    reports,
    rollups,
    touch,
)
from adtally.plans import changes
from adtally.sources import ingest, sinks
from adtally.streaming import attribution as streaming_attribution

ORACLE_SQL: dict[str, str] = {
    "offline_conversion_upload": conversion_upload.OFFLINE_CONVERSION_UPLOAD_SQL,
    "ingest_campaign_daily": ingest.INGEST_CAMPAIGN_DAILY_SQL,
    "ingest_keyword_daily": ingest.INGEST_KEYWORD_DAILY_SQL,
    "ingest_click_records": ingest.INGEST_CLICK_RECORDS_SQL,
    "ingest_search_terms": ingest.INGEST_SEARCH_TERMS_SQL,
    "ingest_social_insights": ingest.INGEST_SOCIAL_INSIGHTS_SQL,
    "monthly_rollup_refresh": rollups.MONTHLY_CAMPAIGNS_SQL,
    "daily_timeseries": rollups.DAILY_TIMESERIES_SQL,
    "monthly_keywords": rollups.MONTHLY_KEYWORDS_SQL,
    "monthly_search_terms": rollups.MONTHLY_SEARCH_TERMS_SQL,
    "monthly_channels": rollups.MONTHLY_CHANNELS_SQL,
    "monthly_devices": rollups.MONTHLY_DEVICES_SQL,
    "monthly_locations": rollups.MONTHLY_LOCATIONS_SQL,
    "auction_summary": rollups.AUCTION_SUMMARY_SQL,
    "campaign_rates": rollups.CAMPAIGN_RATES_SQL,
    "late_click_report": rollups.LATE_CLICK_REPORT_SQL,
    "load_counts": rollups.LOAD_COUNTS_SQL,
    "month_manifest": rollups.MONTH_MANIFEST_SQL,
    "social_dashboard_refresh": rollups.SOCIAL_MONTHLY_SQL,
    "latest_months": rollups.LATEST_MONTHS_SQL,
    "filter_report": rollups.FILTER_REPORT_SQL,
    "campaign_anomalies": anomalies.CAMPAIGN_ANOMALIES_SQL,
    "keyword_anomalies": anomalies.KEYWORD_ANOMALIES_SQL,
    "campaign_health": anomalies.CAMPAIGN_HEALTH_SQL,
    "detect_trends": anomalies.DETECT_TRENDS_SQL,
    "top_campaign_anomalies": anomalies.TOP_CAMPAIGN_ANOMALIES_SQL,
    "anomaly_report": anomalies.ANOMALY_REPORT_SQL,
    "weekday_modifiers": anomalies.WEEKDAY_MODIFIERS_SQL,
    "active_accounts": accounts.ACTIVE_ACCOUNTS_SQL,
    "client_directory": accounts.CLIENT_DIRECTORY_SQL,
    "backfill_plan": accounts.BACKFILL_PLAN_SQL,
    "conversion_audit": accounts.CONVERSION_AUDIT_SQL,
    "missing_conversion_actions": accounts.MISSING_CONVERSION_ACTIONS_SQL,
    "conversion_tag_catalog": accounts.CONVERSION_TAG_CATALOG_SQL,
    "keyword_quality_scores": criteria.KEYWORD_QUALITY_SCORES_SQL,
    "campaign_quality_scores": criteria.CAMPAIGN_QUALITY_SCORES_SQL,
    "negative_keyword_list": criteria.NEGATIVE_KEYWORD_LIST_SQL,
    "negatives_by_month": criteria.NEGATIVES_BY_MONTH_SQL,
    "split_known_terms": changes.SPLIT_KNOWN_TERMS_SQL,
    "spend_feed_export": sinks.SPEND_FEED_EXPORT_SQL,
    "kpis": reports.KPIS_SQL,
    "kpi_timeseries": reports.KPI_TIMESERIES_SQL,
    "day_of_week_profile": reports.DAY_OF_WEEK_PROFILE_SQL,
    "drill_down": reports.DRILL_DOWN_SQL,
    "plan_bids": changes.PLAN_BIDS_SQL,
    "spend_guardrail": changes.SPEND_GUARDRAIL_SQL,
    "plan_negatives": changes.PLAN_NEGATIVES_SQL,
    "plan_device_modifiers": changes.PLAN_DEVICE_MODIFIERS_SQL,
    "stitch_click_ids": touch.STITCH_CLICK_IDS_SQL,
    "multi_touch_attribution": touch.MULTI_TOUCH_ATTRIBUTION_SQL,
    "plan_keywords": changes.PLAN_KEYWORDS_SQL,
    "weekly_change_plan": changes.WEEKLY_CHANGE_PLAN_SQL,
    "dashboard_monthly_refresh": rollups.DASHBOARD_MONTHLY_REFRESH_SQL,
    "streaming_attribution": streaming_attribution.STREAMING_ATTRIBUTION_SQL,
    "incremental_rollup_stream": rollups.MONTHLY_KEYWORDS_SQL,
    "attribution_maturity": click_reports.ATTRIBUTION_MATURITY_SQL,
    "geo_attribution": click_reports.GEO_ATTRIBUTION_SQL,
    "action_impact": impact.ACTION_IMPACT_SQL,
    "audience_lift": impact.AUDIENCE_LIFT_SQL,
    "campaign_history": campaign_history.CAMPAIGN_HISTORY_SQL,
}
