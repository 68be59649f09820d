"""Each query against its reference SQL on the test studies (sf0.01 and odd)."""

import os

import pytest

from pulsegrid.plans import daily, exports, reports, samples, sleep
from tests.compare import assert_same_rows, duckdb_rows

CASES = {
    "dedupe_observations": (samples.dedupe_observations, samples.DEDUPE_OBSERVATIONS_SQL),
    "dedupe_audit": (samples.dedupe_audit, samples.DEDUPE_AUDIT_SQL),
    "download_conflicts": (samples.download_conflicts, samples.DOWNLOAD_CONFLICTS_SQL),
    "add_utc_time": (samples.add_utc_time, samples.ADD_UTC_TIME_SQL),
    "clean_timezone": (samples.clean_timezone, samples.CLEAN_TIMEZONE_SQL),
    "add_local_time": (samples.add_local_time, samples.ADD_LOCAL_TIME_SQL),
    "validate_observations": (samples.validate_observations, samples.VALIDATE_OBSERVATIONS_SQL),
    "plausible_samples": (samples.plausible_samples, samples.PLAUSIBLE_SAMPLES_SQL),
    "stress_bands": (samples.stress_bands, samples.STRESS_BANDS_SQL),
    "qc_counts": (samples.qc_counts, samples.QC_COUNTS_SQL),
    "raw_overview": (samples.raw_overview, samples.RAW_OVERVIEW_SQL),
    "rows_per_participant": (samples.rows_per_participant, samples.ROWS_PER_PARTICIPANT_SQL),
    "participants_per_type": (samples.participants_per_type, samples.PARTICIPANTS_PER_TYPE_SQL),
    "loading_report": (samples.loading_report, samples.LOADING_REPORT_SQL),
    "simple_daily_steps": (daily.simple_daily_steps, daily.SIMPLE_DAILY_STEPS_SQL),
    "simple_daily_hr": (daily.simple_daily_hr, daily.SIMPLE_DAILY_HR_SQL),
    "simple_daily_stress": (daily.simple_daily_stress, daily.SIMPLE_DAILY_STRESS_SQL),
    "daily_bbi_check": (daily.daily_bbi_check, daily.DAILY_BBI_CHECK_SQL),
    "simple_daily_tables": (daily.simple_daily_tables, daily.SIMPLE_DAILY_TABLES_SQL),
    "wear_intervals": (daily.wear_intervals, daily.WEAR_INTERVALS_SQL),
    "daily_adherence": (daily.daily_adherence, daily.DAILY_ADHERENCE_SQL),
    "bbi_differences": (daily.bbi_differences, daily.BBI_DIFFERENCES_SQL),
    "daily_hrv": (daily.daily_hrv, daily.DAILY_HRV_SQL),
    "daily_stress": (daily.daily_stress, daily.DAILY_STRESS_SQL),
    "hourly_steps": (daily.hourly_steps, daily.HOURLY_STEPS_SQL),
    "daily_step_profile": (daily.daily_step_profile, daily.DAILY_STEP_PROFILE_SQL),
    "daily_step_totals": (daily.daily_step_totals, daily.DAILY_STEP_TOTALS_SQL),
    "daily_steps": (daily.daily_steps, daily.DAILY_STEPS_SQL),
    "daily_hr": (daily.daily_hr, daily.DAILY_HR_SQL),
    "combined_daily_table": (daily.combined_daily_table, daily.COMBINED_DAILY_TABLE_SQL),
    "valid_day_metrics": (daily.valid_day_metrics, daily.VALID_DAY_METRICS_SQL),
    "duplicate_days": (reports.duplicate_days, reports.DUPLICATE_DAYS_SQL),
    "daily_overview": (reports.daily_overview, reports.DAILY_OVERVIEW_SQL),
    "observed_days": (reports.observed_days, reports.OBSERVED_DAYS_SQL),
    "participant_medians": (reports.participant_medians, reports.PARTICIPANT_MEDIANS_SQL),
    "valid_days": (reports.valid_days, reports.VALID_DAYS_SQL),
    "missingness": (reports.missingness, reports.MISSINGNESS_SQL),
    "column_summary": (reports.column_summary, reports.COLUMN_SUMMARY_SQL),
    "discover_exports": (exports.discover_exports, exports.DISCOVER_EXPORTS_SQL),
    "export_provenance": (exports.export_provenance, exports.EXPORT_PROVENANCE_SQL),
    "read_exports": (exports.read_exports, exports.READ_EXPORTS_SQL),
    "skipped_export_files": (exports.skipped_export_files, exports.SKIPPED_EXPORT_FILES_SQL),
    "minute_signals": (sleep.minute_signals, sleep.MINUTE_SIGNALS_SQL),
    "minute_wear": (sleep.minute_wear, sleep.MINUTE_WEAR_SQL),
    "minute_features": (sleep.minute_features, sleep.MINUTE_FEATURES_SQL),
    "sleep_candidates": (sleep.sleep_candidates, sleep.SLEEP_CANDIDATES_SQL),
    "smooth_sleep": (sleep.smooth_sleep, sleep.SMOOTH_SLEEP_SQL),
    "bridge_gaps": (sleep.bridge_gaps, sleep.BRIDGE_GAPS_SQL),
    "keep_long_runs": (sleep.keep_long_runs, sleep.KEEP_LONG_RUNS_SQL),
    "classify_minutes": (sleep.classify_minutes, sleep.CLASSIFY_MINUTES_SQL),
    "assign_periods": (sleep.assign_periods, sleep.ASSIGN_PERIODS_SQL),
    "period_summary": (sleep.period_summary, sleep.PERIOD_SUMMARY_SQL),
    "daily_state_summary": (sleep.daily_state_summary, sleep.DAILY_STATE_SUMMARY_SQL),
}


@pytest.mark.parametrize("study", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, study, name):
    root = os.path.join(data_dir, study)
    query, sql = CASES[name]
    cols, rows = duckdb_rows(root, sql)
    result = query(spark, root)
    assert sorted(result.columns) == sorted(cols)
    assert_same_rows(result, cols, rows)
