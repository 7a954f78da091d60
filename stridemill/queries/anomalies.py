"""Anomaly queries using the two deployed detectors: blended scores, top 5% flagging and triage views."""

from pyspark.sql import DataFrame, SparkSession

from stridemill.frames import broadcast_if_small, create_local_dataframe
from stridemill.layout import CLUSTER_ID, LABELS, READING_ID
from stridemill.operators import anomalies
from stridemill.operators.anomalies import (
    DETECTOR_SCORES,
    SCORE_NAMES,
    AnomalyFilter,
    Thresholds,
)
from stridemill.queries.inputs import stored_features
from stridemill.sources.models import DeployedModel
from stridemill.workspace import materialize


def _compute_blended_scores(
    features: DataFrame, model: DeployedModel, *kept: str
) -> DataFrame:
    """Run the detectors once and blend their scores, returning only the scores and the ``kept`` columns."""
    df = model.with_cluster(features) if CLUSTER_ID in kept else features
    return anomalies.blend_scores(
        materialize(model.detectors.score(df).select(*kept, *DETECTOR_SCORES))
    )


def _flag_anomalies(features: DataFrame, model: DeployedModel, *kept: str) -> DataFrame:
    return anomalies.flag_tail(_compute_blended_scores(features, model, *kept))


def _flag_anomalies_with_thresholds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Thresholds]:
    blended = _compute_blended_scores(*stored_features(spark, data_dir))
    thresholds = anomalies.fit_thresholds(blended)
    return anomalies.flag_anomalies(blended, thresholds.combined_threshold), thresholds


def blend_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend both detector scores into one anomaly score per reading, and flag the top 5%."""
    return _flag_anomalies(*stored_features(spark, data_dir), READING_ID)


def anomaly_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three anomaly thresholds from current scores, with the resulting anomaly count and rate."""
    return anomalies.summarize(*_flag_anomalies_with_thresholds(spark, data_dir))


def anomaly_thresholds_approx(
    spark: SparkSession, data_dir: str, rank_error: float = 0.01
) -> DataFrame:
    """Estimate the three anomaly thresholds from quantile sketches, which saves a scan of the scores."""
    blended = _compute_blended_scores(*stored_features(spark, data_dir))
    n = blended.count()
    thresholds = anomalies.fit_thresholds(blended, rank_error=rank_error)
    rows = (
        (name, n, threshold) for name, threshold in zip(SCORE_NAMES, thresholds) if n
    )
    return create_local_dataframe(
        spark, rows, "score_name string, n bigint, threshold double"
    )


def top_anomalies(
    spark: SparkSession, data_dir: str, top: int = anomalies.MAX_PUBLISHED_RECORDS
) -> DataFrame:
    """Return full records for the most anomalous readings. Only these rows are joined back to the features."""
    features, model = stored_features(spark, data_dir)
    flagged = _flag_anomalies(features, model, READING_ID)
    records = model.with_cluster(
        features.join(
            broadcast_if_small(anomalies.get_top_anomalies(flagged, top), top),
            READING_ID,
        )
    )
    return anomalies.format_anomaly_records(
        records, "rank_no", READING_ID, "total_anomalies"
    )


def search_anomalies(
    spark: SparkSession, data_dir: str, wanted: AnomalyFilter | None = None
) -> DataFrame:
    """Search all flagged readings. The default filter is the first cluster, activity 0 and score >= 0.35."""
    features, model = stored_features(spark, data_dir)
    wanted = wanted or AnomalyFilter(
        cluster=min(model.centroids), activity=0, min_score=0.35
    )
    flagged = _flag_anomalies(features, model, READING_ID, CLUSTER_ID, *LABELS)
    matches = anomalies.search(flagged, wanted)
    return matches.select(
        READING_ID, "rank_no", "subject", "anomaly_score", "matched", "total_anomalies"
    )


def anomaly_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the severity of each flagged reading as low, medium or high."""
    flagged = _flag_anomalies(*stored_features(spark, data_dir), READING_ID, *LABELS)
    anomalous_readings = flagged.where("is_anomaly").select(
        READING_ID, "subject", "activity", "anomaly_score"
    )
    return anomalies.with_severity(anomalous_readings)


def anomaly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly rates per activity, subject and cluster."""
    flagged = _flag_anomalies(*stored_features(spark, data_dir), CLUSTER_ID, *LABELS)
    return anomalies.compute_anomaly_rates(
        flagged, {"activity": "activity", "subject": "subject", "cluster": CLUSTER_ID}
    )


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the anomaly flags from the two detectors and the blended score agree."""
    return anomalies.compute_detector_agreement(
        *_flag_anomalies_with_thresholds(spark, data_dir)
    )
