"""Every library query with check SQL matches DuckDB on the stored tables."""

from __future__ import annotations

import pytest

from compare import diff, duck
from dormancy.plans import (
    backfill,
    block_jobs,
    enrichment_jobs as ej,
    enrichment_sql as es,
    extraction_jobs as xj,
    extraction_sql as xs,
    feature_jobs as fj,
    feature_sql as fs,
    model_jobs as mj,
    model_sql as ms,
    retention_jobs as rj,
    retention_sql as rs,
    usage_jobs as uj,
)

CASES = {
    "flatten_events": (xj.run_flatten_events, xs.FLATTEN_EVENTS_SQL),
    "allowed_app_events": (xj.run_allowed_app_events, xs.ALLOWED_APP_EVENTS_SQL),
    "event_dates_in_zone": (xj.run_event_dates_in_zone, xs.EVENT_DATES_IN_ZONE_SQL),
    "extract_daily_activity": (xj.run_extract_daily_activity, xs.EXTRACT_DAILY_ACTIVITY_SQL),
    "extract_keep_null_install": (xj.run_extract_keep_null_install, xs.EXTRACT_KEEP_NULL_INSTALL_SQL),
    "extraction_rejects": (xj.run_extraction_rejects, xs.EXTRACTION_REJECTS_SQL),
    "late_event_report": (xj.run_late_event_report, xs.LATE_EVENT_REPORT_SQL),
    "features_from_raw": (xj.run_features_from_raw, xs.FEATURES_FROM_RAW_SQL),
    "backfill_daily_activity": (backfill.run_backfill_daily_activity, xs.BACKFILL_DAILY_ACTIVITY_SQL),
    "scan_day_range": (fj.run_scan_day_range, fs.SCAN_DAY_RANGE_SQL),
    "lookback_window": (fj.run_lookback_window, fs.LOOKBACK_WINDOW_SQL),
    "lookahead_window": (fj.run_lookahead_window, fs.LOOKAHEAD_WINDOW_SQL),
    "window_coverage": (fj.run_window_coverage, fs.WINDOW_COVERAGE_SQL),
    "user_day_rollup": (fj.run_user_day_rollup, fs.USER_DAY_ROLLUP_SQL),
    "activity_gaps": (fj.run_activity_gaps, fs.ACTIVITY_GAPS_SQL),
    "user_gap_stats": (fj.run_user_gap_stats, fs.USER_GAP_STATS_SQL),
    "user_frequency_stats": (fj.run_user_frequency_stats, fs.USER_FREQUENCY_STATS_SQL),
    "user_recency": (fj.run_user_recency, fs.USER_RECENCY_SQL),
    "user_tenure": (fj.run_user_tenure, fs.USER_TENURE_SQL),
    "window_user_profiles": (fj.run_window_user_profiles, fs.WINDOW_USER_PROFILES_SQL),
    "action_features": (fj.run_action_features, fs.ACTION_FEATURES_SQL),
    "feature_count_report": (fj.run_feature_count_report, fs.FEATURE_COUNT_REPORT_SQL),
    "features_multi_window": (fj.run_features_multi_window, fs.FEATURES_MULTI_WINDOW_SQL),
    "features_from_day_blocks": (block_jobs.run_features_from_day_blocks, fs.FEATURES_MULTI_WINDOW_SQL),
    "features_all_apps": (fj.run_features_all_apps, fs.FEATURES_ALL_APPS_SQL),
    "features_rolling_watch_days": (fj.run_features_rolling_watch_days, fs.FEATURES_ROLLING_WATCH_DAYS_SQL),
    "active_users": (fj.run_active_users, fs.ACTIVE_USERS_SQL),
    "label_features": (fj.run_label_features, fs.LABEL_FEATURES_SQL),
    "label_balance": (fj.run_label_balance, fs.LABEL_BALANCE_SQL),
    "churned_users": (fj.run_churned_users, fs.CHURNED_USERS_SQL),
    "save_intermediates": (fj.run_save_intermediates, fs.SAVE_INTERMEDIATES_SQL),
    "features_with_app_data": (ej.run_features_with_app_data, es.FEATURES_WITH_APP_DATA_SQL),
    "features_with_device_info": (ej.run_features_with_device_info, es.FEATURES_WITH_DEVICE_INFO_SQL),
    "features_with_device_info_lenient": (
        ej.run_features_with_device_info_lenient,
        es.FEATURES_WITH_DEVICE_INFO_LENIENT_SQL,
    ),
    "features_with_initial_usage": (ej.run_features_with_initial_usage, es.FEATURES_WITH_INITIAL_USAGE_SQL),
    "merge_features": (ej.run_merge_features, es.MERGE_FEATURES_SQL),
    "enriched_training_set": (ej.run_enriched_training_set, es.ENRICHED_TRAINING_SET_SQL),
    "enriched_from_buckets": (ej.run_enriched_from_buckets, es.ENRICHED_TRAINING_SET_SQL),
    "os_version_code": (ej.run_os_version_code, es.OS_VERSION_CODE_SQL),
    "device_ram_numeric": (ej.run_device_ram_numeric, es.DEVICE_RAM_NUMERIC_SQL),
    "downsample_retained": (mj.run_downsample_retained, ms.DOWNSAMPLE_RETAINED_SQL),
    "train_test_split": (mj.run_train_test_split, ms.TRAIN_TEST_SPLIT_SQL),
    "label_index": (mj.run_label_index, ms.LABEL_INDEX_SQL),
    "categorical_feature_maps": (mj.run_categorical_feature_maps, ms.CATEGORICAL_FEATURE_MAPS_SQL),
    "feature_vectors": (mj.run_feature_vectors, ms.FEATURE_VECTORS_SQL),
    "training_set": (mj.run_training_set, ms.TRAINING_SET_SQL),
    "minmax_scaled_features": (mj.run_minmax_scaled_features, ms.MINMAX_SCALED_FEATURES_SQL),
    "user_timelines": (fj.run_user_timelines, fs.USER_TIMELINES_SQL),
    "label_window_retention": (rj.run_label_window_retention, rs.LABEL_WINDOW_RETENTION_SQL),
    "install_cohort_retention": (rj.run_install_cohort_retention, rs.INSTALL_COHORT_RETENTION_SQL),
    "build_initial_usage": (ej.run_build_initial_usage, es.BUILD_INITIAL_USAGE_SQL),
    "churner_return_rate": (rj.run_churner_return_rate, rs.CHURNER_RETURN_RATE_SQL),
    "labels_around_outages": (rj.run_labels_around_outages, rs.LABELS_AROUND_OUTAGES_SQL),
    "churn_rate_by_watch_day": (rj.run_churn_rate_by_watch_day, rs.CHURN_RATE_BY_WATCH_DAY_SQL),
    "churn_by_device_segment": (rj.run_churn_by_device_segment, rs.CHURN_BY_DEVICE_SEGMENT_SQL),
    "feature_drift_report": (rj.run_feature_drift_report, rs.FEATURE_DRIFT_REPORT_SQL),
    "feature_distribution_shift": (rj.run_feature_distribution_shift, rs.FEATURE_DISTRIBUTION_SHIFT_SQL),
    "days_until_return": (rj.run_days_until_return, rs.DAYS_UNTIL_RETURN_SQL),
    "app_sessions": (uj.run_app_sessions, uj.APP_SESSIONS_SQL),
    "app_switching": (uj.run_app_switching, uj.APP_SWITCHING_SQL),
    "last_known_device": (uj.run_last_known_device, uj.LAST_KNOWN_DEVICE_SQL),
}

_connections: dict[str, object] = {}


def _con(folder: str):
    if folder not in _connections:
        _connections[folder] = duck(folder)
    return _connections[folder]


@pytest.mark.parametrize("dataset", ["odd_dir", "small_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, request, dataset, name):
    folder = request.getfixturevalue(dataset)
    job, sql = CASES[name]
    only_spark, only_sql = diff(job(spark, folder), _con(folder), sql)
    assert not only_spark and not only_sql, (name, list(only_spark)[:3], list(only_sql)[:3])
