"""Tests that every query with an exact result matches its DuckDB reference SQL."""

import pytest

from stridemill.queries import (
    anomalies,
    anomalies_sql,
    archive,
    archive_sql,
    detectors,
    detectors_sql,
    exploration,
    exploration_sql,
    intake,
    intake_sql,
    live,
    live_sql,
    preparation,
    preparation_sql,
    segments,
    segments_sql,
    serving,
    serving_sql,
    tracking,
    tracking_sql,
)
from tests.support import assert_same_table, run_queries, run_sql

SQL_BY_QUERY = {
    intake.ingest_csv_uploads: intake_sql.RAW_TABLE,
    intake.check_csv_headers: intake_sql.HEADER_VALIDATION,
    intake.csv_cast_report: intake_sql.CAST_COUNTS,
    intake.missing_value_counts: intake_sql.MISSING_VALUES,
    intake.row_count_gate: intake_sql.COMPLETENESS_CHECK,
    exploration.profile_readings: exploration_sql.CHANNEL_PROFILE,
    exploration.activity_distribution: exploration_sql.ACTIVITY_SHARES,
    exploration.subject_distribution: exploration_sql.SUBJECT_COUNTS,
    exploration.activity_subject_crosstab: exploration_sql.ACTIVITY_BY_SUBJECT,
    exploration.correlation_matrix: exploration_sql.CORRELATIONS,
    exploration.activity_channel_profile: exploration_sql.CHANNELS_BY_ACTIVITY,
    exploration.subject_data_quality: exploration_sql.QUALITY_BY_SUBJECT,
    preparation.iqr_fences: preparation_sql.CHANNEL_FENCES,
    preparation.subject_fences: preparation_sql.SUBJECT_FENCES,
    preparation.stored_fence_check: preparation_sql.CLIPPING_REPORT,
    preparation.build_feature_table: preparation_sql.FEATURE_TABLE,
    preparation.apply_stored_features: preparation_sql.STORED_FEATURE_VECTORS,
    preparation.reload_scaler: preparation_sql.SCALED_REQUESTS,
    segments.assign_clusters: segments_sql.CLUSTERED_TABLE,
    segments.cluster_cost: segments_sql.CLUSTER_COSTS,
    segments.silhouette_squared: segments_sql.SQUARED_SILHOUETTES,
    segments.cluster_profiles: segments_sql.CLUSTER_PROFILES,
    segments.cluster_top_activities: segments_sql.TOP_ACTIVITIES,
    segments.cluster_activity_crosstab: segments_sql.CLUSTER_BY_ACTIVITY,
    segments.subject_segment_mix: segments_sql.SUBJECT_MIX,
    segments.centroid_drift: segments_sql.CENTROID_DRIFT,
    segments.assignment_agreement: segments_sql.ASSIGNMENT_PAIRS,
    tracking.filter_runs: tracking_sql.KMEANS_RUNS,
    tracking.elbow_k: tracking_sql.ELBOWS,
    tracking.best_silhouette_run: tracking_sql.BEST_SILHOUETTES,
    tracking.best_run: tracking_sql.BEST_RUNS,
    tracking.run_leaderboard: tracking_sql.LEADERBOARD,
    tracking.metric_curves: tracking_sql.METRIC_CURVES,
    detectors.isolation_scores: detectors_sql.ISOLATION_SCORES,
    detectors.lof_scores: detectors_sql.LOF_SCORES,
    detectors.knn_join: detectors_sql.SIMILAR_READINGS,
    detectors.spikes_hidden_by_clipping: detectors_sql.HIDDEN_SPIKES,
    anomalies.blend_anomaly_scores: anomalies_sql.BLENDED_SCORES,
    anomalies.anomaly_thresholds: anomalies_sql.THRESHOLD_SUMMARY,
    anomalies.top_anomalies: anomalies_sql.TOP_ANOMALIES,
    anomalies.search_anomalies: anomalies_sql.MATCHING_ANOMALIES,
    anomalies.anomaly_severity: anomalies_sql.SEVERITIES,
    anomalies.anomaly_rates: anomalies_sql.ANOMALY_RATES,
    anomalies.detector_agreement: anomalies_sql.DETECTOR_FLAG_COMBINATIONS,
    serving.validate_requests: serving_sql.REQUEST_VALIDATION,
    serving.predict_requests: serving_sql.PREDICTIONS,
    serving.rescore_readings: serving_sql.LIVE_SCORES,
    serving.calibrate_ratio_threshold: serving_sql.CALIBRATION,
    serving.publish_and_predict: serving_sql.REBUILT_MODEL_PREDICTIONS,
    archive.export_results: archive_sql.FILE_STATUSES,
    archive.load_results: archive_sql.RELEASE_SUMMARIES,
    archive.reload_exported_releases: archive_sql.RELEASE_SUMMARIES,
    archive.list_clusters: archive_sql.PUBLISHED_CLUSTERS,
    archive.cluster_feature_means: archive_sql.PUBLISHED_MEANS,
    archive.page_anomalies: archive_sql.ANOMALY_PAGES,
    archive.release_best_run: archive_sql.PUBLISHED_BEST_RUNS,
    archive.list_release_runs: archive_sql.FILTERED_PUBLISHED_RUNS,
    live.stream_ingest_uploads: intake_sql.RAW_TABLE,
    live.stream_detector_flags: live_sql.DETECTOR_FLAGS,
    live.stream_cluster_profiles: live_sql.CLUSTER_SUMMARIES,
    live.stream_predict_requests: serving_sql.PREDICTIONS,
    live.stream_hourly_alerts: live_sql.HOURLY_ALERTS,
    live.stream_fence_drift: live_sql.DAILY_FENCE_DRIFT,
    live.stream_subject_status: live_sql.LATEST_PER_SUBJECT,
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run only the queries selected in this pytest session and return their results."""
    queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    return run_queries(spark, data_dir, queries)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, data_dir, query):
    assert_same_table(results[query].result(), run_sql(data_dir, SQL_BY_QUERY[query]))
