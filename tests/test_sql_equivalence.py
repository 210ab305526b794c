"""Each job against plain SQL stating its result, on the small tables and the odd tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck
from wattleaf import jobs
from wattleaf.plans import devices_sql, diagnosis_sql, energy_sql, marts_sql, readings_sql, registry_sql, targets_sql, water_sql

CASES = {
    "meter_registry_clean": (jobs.meter_registry_clean, registry_sql.METER_REGISTRY_CLEAN_SQL),
    "quarantine_bad_readings": (jobs.quarantine_bad_readings, readings_sql.QUARANTINE_READINGS_SQL),
    "ingest_meter_readings": (jobs.ingest_meter_readings, readings_sql.CLEAN_READINGS_SQL),
    "latest_reading": (jobs.latest_reading, readings_sql.LATEST_READING_SQL),
    "readings_duplicate_report": (jobs.readings_duplicate_report, readings_sql.DUPLICATE_REPORT_SQL),
    "orphan_readings": (jobs.orphan_readings, readings_sql.ORPHAN_READINGS_SQL),
    "late_arrival_report": (jobs.late_arrival_report, readings_sql.LATE_ARRIVAL_REPORT_SQL),
    "reading_gap_report": (jobs.reading_gap_report, readings_sql.READING_GAP_REPORT_SQL),
    "hourly_consumption": (jobs.hourly_consumption, readings_sql.HOURLY_CONSUMPTION_SQL),
    "peak_demand_day": (jobs.peak_demand_day, readings_sql.PEAK_DEMAND_DAY_SQL),
    "estimated_share_month": (jobs.estimated_share_month, readings_sql.ESTIMATED_SHARE_MONTH_SQL),
    "weekday_weekend_profile": (jobs.weekday_weekend_profile, readings_sql.WEEKDAY_WEEKEND_PROFILE_SQL),
    "load_factor_month": (jobs.load_factor_month, readings_sql.LOAD_FACTOR_MONTH_SQL),
    "build_energy_day_mart": (jobs.build_energy_day_mart, energy_sql.ENERGY_DAY_MART_SQL),
    "build_energy_month_mart": (jobs.build_energy_month_mart, energy_sql.ENERGY_MONTH_MART_SQL),
    "energy_vs_target_day": (jobs.energy_vs_target_day, energy_sql.ENERGY_VS_TARGET_DAY_SQL),
    "energy_vs_target_month": (jobs.energy_vs_target_month, energy_sql.ENERGY_VS_TARGET_MONTH_SQL),
    "site_total_day": (jobs.site_total_day, energy_sql.SITE_TOTAL_DAY_SQL),
    "meter_total_rollup": (jobs.meter_total_rollup, energy_sql.METER_TOTAL_ROLLUP_SQL),
    "target_coverage_gaps": (jobs.target_coverage_gaps, energy_sql.TARGET_COVERAGE_GAPS_SQL),
    "notification_code_frequency": (jobs.notification_code_frequency, devices_sql.NOTIFICATION_CODE_FREQUENCY_SQL),
    "overview_month_header": (jobs.overview_month_header, energy_sql.OVERVIEW_MONTH_HEADER_SQL),
    "overview_cumulative_day": (jobs.overview_cumulative_day, energy_sql.OVERVIEW_CUMULATIVE_DAY_SQL),
    "electric_day_expense": (jobs.electric_day_expense, energy_sql.ELECTRIC_DAY_EXPENSE_SQL),
    "electric_ytd": (jobs.electric_ytd, energy_sql.ELECTRIC_YTD_SQL),
    "report_month_rollup": (jobs.report_month_rollup, energy_sql.REPORT_MONTH_ROLLUP_SQL),
    "cumulative_electric": (jobs.cumulative_electric, energy_sql.CUMULATIVE_ELECTRIC_SQL),
    "target_attainment_month": (jobs.target_attainment_month, energy_sql.TARGET_ATTAINMENT_MONTH_SQL),
    "meter_month_coverage": (jobs.meter_month_coverage, energy_sql.METER_MONTH_COVERAGE_SQL),
    "year_over_year_month": (jobs.year_over_year_month, energy_sql.YEAR_OVER_YEAR_MONTH_SQL),
    "rolling_7day_consumption": (jobs.rolling_7day_consumption, energy_sql.ROLLING_7DAY_CONSUMPTION_SQL),
    "offpeak_share_month": (jobs.offpeak_share_month, energy_sql.OFFPEAK_SHARE_MONTH_SQL),
    "meter_rank_within_site": (jobs.meter_rank_within_site, energy_sql.METER_RANK_WITHIN_SITE_SQL),
    "top_consumers_month": (jobs.top_consumers_month, energy_sql.TOP_CONSUMERS_MONTH_SQL),
    "anomaly_days_zscore": (jobs.anomaly_days_zscore, energy_sql.ANOMALY_DAYS_ZSCORE_SQL),
    "meter_trend_fit": (jobs.meter_trend_fit, energy_sql.METER_TREND_FIT_SQL),
    "carry_forward_targets": (jobs.carry_forward_targets, energy_sql.CARRY_FORWARD_TARGETS_SQL),
    "build_water_day_mart": (jobs.build_water_day_mart, water_sql.WATER_DAY_MART_SQL),
    "build_water_month_mart": (jobs.build_water_month_mart, water_sql.WATER_MONTH_MART_SQL),
    "water_day_error": (jobs.water_day_error, water_sql.WATER_DAY_ERROR_SQL),
    "water_day_running": (jobs.water_day_running, water_sql.WATER_DAY_RUNNING_SQL),
    "water_day_running_month_reset": (jobs.water_day_running_month_reset,
                                      water_sql.WATER_DAY_RUNNING_MONTH_RESET_SQL),
    "running_chronological": (jobs.running_chronological, water_sql.RUNNING_CHRONOLOGICAL_SQL),
    "water_month_max": (jobs.water_month_max, water_sql.WATER_MONTH_MAX_SQL),
    "water_month_running": (jobs.water_month_running, water_sql.WATER_MONTH_RUNNING_SQL),
    "water_month_ytd": (jobs.water_month_ytd, water_sql.WATER_MONTH_YTD_SQL),
    "cumulative_water": (jobs.cumulative_water, water_sql.CUMULATIVE_WATER_SQL),
    "tier_expense": (jobs.tier_expense, water_sql.TIER_EXPENSE_SQL),
    "tier_expense_chained": (jobs.tier_expense_chained, water_sql.TIER_EXPENSE_CHAINED_SQL),
    "overview_water_expense": (jobs.overview_water_expense, water_sql.OVERVIEW_WATER_EXPENSE_SQL),
    "consumption_report_day": (jobs.consumption_report_day, energy_sql.CONSUMPTION_SERIES_DAY_SQL),
    "electric_dashboard_month": (jobs.electric_dashboard_month, energy_sql.ELECTRIC_SERIES_MONTH_SQL),
    "site_report_month_rollup": (jobs.site_report_month_rollup, energy_sql.SITE_REPORT_MONTH_ROLLUP_SQL),
    "tariff_scenario_month": (jobs.tariff_scenario_month, energy_sql.TARIFF_SCENARIO_MONTH_SQL),
    "water_dashboard_day": (jobs.water_dashboard_day, water_sql.WATER_SERIES_DAY_SQL),
    "site_monthly_bill": (jobs.site_monthly_bill, water_sql.SITE_MONTHLY_BILL_SQL),
    "site_water_total_day": (jobs.site_water_total_day, water_sql.SITE_WATER_TOTAL_DAY_SQL),
    "night_flow_alerts": (jobs.night_flow_alerts, water_sql.NIGHT_FLOW_ALERTS_SQL),
    "meter_status_summary": (jobs.meter_status_summary, readings_sql.METER_STATUS_SUMMARY_SQL),
    "target_series_water": (jobs.target_series_water, targets_sql.TARGET_SERIES_WATER_SQL),
    "load_water_targets": (jobs.load_water_targets, targets_sql.LOAD_WATER_TARGETS_SQL),
    "delete_targets": (jobs.delete_targets, targets_sql.DELETE_TARGETS_SQL),
    "delete_preview_by_prefix": (jobs.delete_preview_by_prefix, targets_sql.DELETE_PREVIEW_SQL),
    "planning_targets": (jobs.planning_targets, targets_sql.PLANNING_TARGETS_SQL),
    "planning_water_targets": (jobs.planning_water_targets, targets_sql.PLANNING_WATER_TARGETS_SQL),
    "dedupe_targets": (jobs.dedupe_targets, targets_sql.DEDUPE_TARGETS_SQL),
    "target_split_check": (jobs.target_split_check, targets_sql.TARGET_SPLIT_CHECK_SQL),
    "target_day_conflicts": (jobs.target_day_conflicts, targets_sql.TARGET_DAY_CONFLICTS_SQL),
    "device_notifications_feed": (jobs.device_notifications_feed, devices_sql.NOTIFICATION_FEED_SQL),
    "device_alarm_summary": (jobs.device_alarm_summary, devices_sql.ALARM_SUMMARY_SQL),
    "device_outage_sessions": (jobs.device_outage_sessions, devices_sql.OUTAGE_SESSIONS_SQL),
    "publish_reporting_marts": (jobs.publish_reporting_marts, marts_sql.REPORTING_MARTS_SQL),
    "expense_gap_causes": (jobs.expense_gap_causes, diagnosis_sql.EXPENSE_GAP_CAUSES_SQL),
    "site_peak_contribution": (jobs.site_peak_contribution, diagnosis_sql.SITE_PEAK_CONTRIBUTION_SQL),
    "level_shift_dates": (jobs.level_shift_dates, diagnosis_sql.LEVEL_SHIFT_DATES_SQL),
    "estimate_missing_days": (jobs.estimate_missing_days, diagnosis_sql.ESTIMATE_MISSING_DAYS_SQL),
    "outage_gap_overlap": (jobs.outage_gap_overlap, devices_sql.OUTAGE_GAP_OVERLAP_SQL),
    "alarm_early_signs": (jobs.alarm_early_signs, devices_sql.ALARM_EARLY_SIGNS_SQL),
    "month_close_restatement": (jobs.month_close_restatement, readings_sql.MONTH_CLOSE_RESTATEMENT_SQL),
    "screen_reading_spikes": (jobs.screen_reading_spikes, readings_sql.READING_SPIKES_SQL),
    "alarm_consumption_context": (jobs.alarm_consumption_context, devices_sql.ALARM_CONSUMPTION_CONTEXT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_job_matches_sql(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, base), duck(base), sql)
