"""Streaming jobs that run until all available input in the data directory has been processed.

Rerunning a job with the same ``output_dir`` processes only the data that arrived since its last run.
"""

from pyspark.sql import DataFrame, SparkSession

from stridemill.layout import CLUSTER_ID, FEATURES
from stridemill.operators.segments import with_headline
from stridemill.queries.intake import RAW_COLUMNS
from stridemill.sources.models import DeployedModel
from stridemill.sources.tables import stream_table
from stridemill.streaming import readings, requests
from stridemill.workspace import scratch_path


def _resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or scratch_path(spark, "stream")


def stream_ingest_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally ingest uploaded CSV files into the raw table with exactly-once semantics."""
    job = readings.ingest_uploads(
        stream_table(spark, data_dir, "csv_uploads"),
        _resolve_output_dir(spark, output_dir),
    )
    return job.catch_up().select(*RAW_COLUMNS)


def stream_detector_flags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming readings with both deployed anomaly detectors and keep those crossing either stored threshold."""
    stream = stream_table(spark, data_dir, "readings")
    model = DeployedModel(spark, data_dir)
    return readings.detector_flags(
        stream, model, _resolve_output_dir(spark, output_dir)
    ).catch_up()


def stream_cluster_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the size, feature means and most frequent activity of each deployed cluster."""
    stream = stream_table(spark, data_dir, "readings")
    model = DeployedModel(spark, data_dir)
    profiles = readings.cluster_profiles(
        stream, model, _resolve_output_dir(spark, output_dir)
    ).catch_up()
    return with_headline(profiles).select(
        CLUSTER_ID, "n", "pct", "top_activity", *FEATURES
    )


def stream_predict_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and score incoming requests, loading the model only once."""
    stream = stream_table(spark, data_dir, "score_requests")
    model = DeployedModel(spark, data_dir)
    return requests.predict(
        stream, model.serving, _resolve_output_dir(spark, output_dir)
    ).catch_up()


def stream_hourly_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count predictions, anomalies and alerts per event-time hour and cluster, including late-arriving requests."""
    stream = stream_table(spark, data_dir, "score_requests")
    model = DeployedModel(spark, data_dir)
    return requests.hourly_alerts(
        stream, model.serving, _resolve_output_dir(spark, output_dir)
    ).catch_up()


def stream_fence_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count incoming values outside the deployed fences per day and channel to detect data drift."""
    stream = stream_table(spark, data_dir, "score_requests")
    model = DeployedModel(spark, data_dir)
    return requests.fence_drift(
        stream, model.fences, _resolve_output_dir(spark, output_dir)
    ).catch_up()


def stream_subject_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each subject's latest prediction by event time; late or redelivered requests cannot overwrite it."""
    stream = stream_table(spark, data_dir, "score_requests")
    model = DeployedModel(spark, data_dir)
    return requests.subject_status(
        stream, model.serving, _resolve_output_dir(spark, output_dir)
    ).catch_up()
