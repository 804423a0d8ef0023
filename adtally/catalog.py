"""Catalog of the library's jobs by name, used by the command line and the tests.

Each job is a function of ``(spark, root)`` that reads the stored tables under
``root`` and returns its result as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adtally.operators.rollups import (
    daily_timeseries_job,
    monthly_keywords_job,
    monthly_search_terms_job,
    monthly_channels_job,
    monthly_devices_job,
    monthly_locations_job,
    auction_summary_job,
    campaign_rates_job,
    late_click_report_job,
    load_counts_job,
    month_manifest_job,
    latest_months_job,
    filter_report_job,
)
from adtally.operators.attribution import (
    eligible_applications_job,
    attribute_clicks_job,
    campaign_attribution_job,
    match_stats_job,
    keyword_fact_export_job,
    restate_recent_months_job,
)
from adtally.operators.outcomes import (
    campaign_roi_job,
    ltv_by_source_job,
    list_clients_job,
    campaign_ids_from_paths_job,
    funnel_attribution_job,
)
from adtally.operators.anomalies import (
    campaign_anomalies_job,
    keyword_anomalies_job,
    campaign_health_job,
    detect_trends_job,
    top_campaign_anomalies_job,
    weekday_modifiers_job,
)
from adtally.operators.recommend import (
    keyword_performance_job,
    search_term_performance_job,
    keyword_opportunities_job,
    negative_suggestions_job,
    bid_recommendations_job,
    structure_recommendations_job,
    competitor_insights_job,
)
from adtally.operators.accounts import (
    active_accounts_job,
    assign_slugs_job,
    account_sync_job,
    client_directory_job,
    backfill_plan_job,
    missing_conversion_actions_job,
    conversion_tag_catalog_job,
)
from adtally.sources.settings import normalize_bidding_job, normalize_creatives_job
from adtally.operators.criteria import (
    keyword_quality_scores_job,
    campaign_quality_scores_job,
    negative_keyword_list_job,
    negatives_by_month_job,
)
from adtally.operators.tiers import (
    waterfall_attribution_job,
    tier_breakdown_job,
    compare_campaigns_job,
    explain_gap_job,
    attribution_findings_job,
    orphan_click_ids_job,
    validate_attribution_job,
)
from adtally.operators.reports import (
    kpis_job,
    drill_down_job,
    kpi_timeseries_job,
    day_of_week_profile_job,
)
from adtally.operators.touch import (
    stitch_click_ids_job,
    multi_touch_attribution_job,
)
from adtally.operators.click_reports import attribution_maturity_job, geo_attribution_job
from adtally.operators.campaign_history import campaign_history_job
from adtally.operators.conversion_upload import offline_conversion_upload_job
from adtally.operators.impact import action_impact_job, audience_lift_job
from adtally.operators.search_phrases import search_term_phrases_job
from adtally.plans.creatives import creative_review_job
from adtally.plans.audiences import audience_targeting_job, build_audiences_job, tune_audience_modifiers_job
from adtally.stores import (
    anomaly_report_job,
    click_attribution_month_job,
    conversion_audit_job,
    daily_keyword_allocation_job,
    dashboard_monthly_refresh_job,
    ingest_campaign_daily_job,
    ingest_click_records_job,
    ingest_keyword_daily_job,
    ingest_search_terms_job,
    ingest_social_insights_job,
    monthly_rollup_refresh_job,
    social_dashboard_refresh_job,
    weekly_change_plan_job,
    weekly_recommendations_job,
)
from adtally.sources.sinks import spend_feed_export_job
from adtally.plans.history import gate_actions_job, rollback_candidates_job
from adtally.plans.rules import pause_candidates_job, reallocate_budget_job, target_bid_rules_job
from adtally.streaming.attribution import streaming_attribution_job
from adtally.streaming.rollup import incremental_rollup_stream_job
from adtally.plans.changes import (
    plan_bids_job,
    spend_guardrail_job,
    plan_keywords_job,
    plan_negatives_job,
    plan_device_modifiers_job,
    split_known_terms_job,
)


JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "daily_timeseries": daily_timeseries_job,
    "monthly_rollup_refresh": monthly_rollup_refresh_job,
    "monthly_keywords": monthly_keywords_job,
    "monthly_search_terms": monthly_search_terms_job,
    "monthly_channels": monthly_channels_job,
    "monthly_devices": monthly_devices_job,
    "monthly_locations": monthly_locations_job,
    "auction_summary": auction_summary_job,
    "campaign_rates": campaign_rates_job,
    "late_click_report": late_click_report_job,
    "load_counts": load_counts_job,
    "month_manifest": month_manifest_job,
    "social_dashboard_refresh": social_dashboard_refresh_job,
    "dashboard_monthly_refresh": dashboard_monthly_refresh_job,
    "latest_months": latest_months_job,
    "filter_report": filter_report_job,
    "ingest_campaign_daily": ingest_campaign_daily_job,
    "ingest_keyword_daily": ingest_keyword_daily_job,
    "ingest_click_records": ingest_click_records_job,
    "ingest_search_terms": ingest_search_terms_job,
    "ingest_social_insights": ingest_social_insights_job,
    "eligible_applications": eligible_applications_job,
    "attribute_clicks": attribute_clicks_job,
    "click_attribution_month": click_attribution_month_job,
    "campaign_attribution": campaign_attribution_job,
    "match_stats": match_stats_job,
    "keyword_fact_export": keyword_fact_export_job,
    "restate_recent_months": restate_recent_months_job,
    "campaign_roi": campaign_roi_job,
    "ltv_by_source": ltv_by_source_job,
    "list_clients": list_clients_job,
    "campaign_ids_from_paths": campaign_ids_from_paths_job,
    "funnel_attribution": funnel_attribution_job,
    "daily_keyword_allocation": daily_keyword_allocation_job,
    "campaign_anomalies": campaign_anomalies_job,
    "keyword_anomalies": keyword_anomalies_job,
    "campaign_health": campaign_health_job,
    "detect_trends": detect_trends_job,
    "top_campaign_anomalies": top_campaign_anomalies_job,
    "anomaly_report": anomaly_report_job,
    "weekday_modifiers": weekday_modifiers_job,
    "keyword_performance": keyword_performance_job,
    "search_term_performance": search_term_performance_job,
    "keyword_opportunities": keyword_opportunities_job,
    "negative_suggestions": negative_suggestions_job,
    "bid_recommendations": bid_recommendations_job,
    "structure_recommendations": structure_recommendations_job,
    "competitor_insights": competitor_insights_job,
    "weekly_recommendations": weekly_recommendations_job,
    "active_accounts": active_accounts_job,
    "assign_slugs": assign_slugs_job,
    "account_sync": account_sync_job,
    "client_directory": client_directory_job,
    "backfill_plan": backfill_plan_job,
    "conversion_audit": conversion_audit_job,
    "missing_conversion_actions": missing_conversion_actions_job,
    "conversion_tag_catalog": conversion_tag_catalog_job,
    "normalize_bidding": normalize_bidding_job,
    "normalize_creatives": normalize_creatives_job,
    "keyword_quality_scores": keyword_quality_scores_job,
    "campaign_quality_scores": campaign_quality_scores_job,
    "negative_keyword_list": negative_keyword_list_job,
    "negatives_by_month": negatives_by_month_job,
    "waterfall_attribution": waterfall_attribution_job,
    "tier_breakdown": tier_breakdown_job,
    "compare_campaigns": compare_campaigns_job,
    "explain_gap": explain_gap_job,
    "attribution_findings": attribution_findings_job,
    "orphan_click_ids": orphan_click_ids_job,
    "validate_attribution": validate_attribution_job,
    "kpis": kpis_job,
    "drill_down": drill_down_job,
    "kpi_timeseries": kpi_timeseries_job,
    "day_of_week_profile": day_of_week_profile_job,
    "stitch_click_ids": stitch_click_ids_job,
    "multi_touch_attribution": multi_touch_attribution_job,
    "plan_bids": plan_bids_job,
    "spend_guardrail": spend_guardrail_job,
    "plan_keywords": plan_keywords_job,
    "plan_negatives": plan_negatives_job,
    "plan_device_modifiers": plan_device_modifiers_job,
    "weekly_change_plan": weekly_change_plan_job,
    "split_known_terms": split_known_terms_job,
    "spend_feed_export": spend_feed_export_job,
    "target_bid_rules": target_bid_rules_job,
    "reallocate_budget": reallocate_budget_job,
    "gate_actions": gate_actions_job,
    "rollback_candidates": rollback_candidates_job,
    "offline_conversion_upload": offline_conversion_upload_job,
    "action_impact": action_impact_job,
    "audience_lift": audience_lift_job,
    "pause_candidates": pause_candidates_job,
    "audience_targeting": audience_targeting_job,
    "attribution_maturity": attribution_maturity_job,
    "geo_attribution": geo_attribution_job,
    "campaign_history": campaign_history_job,
    "search_term_phrases": search_term_phrases_job,
    "creative_review": creative_review_job,
    "build_audiences": build_audiences_job,
    "tune_audience_modifiers": tune_audience_modifiers_job,
    "incremental_rollup_stream": incremental_rollup_stream_job,
    "streaming_attribution": streaming_attribution_job,
}
