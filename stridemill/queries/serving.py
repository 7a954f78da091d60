"""Model serving queries: request validation, scoring, threshold calibration and model publishing."""

from pyspark.sql import DataFrame, SparkSession

from stridemill.layout import CLUSTER_ID, READING_ID
from stridemill.operators import scoring
from stridemill.operators.cleaning import drop_incomplete
from stridemill.plans import serving
from stridemill.plans.study import Study
from stridemill.queries.inputs import clean_readings, validated_requests
from stridemill.sources.models import DeployedModel
from stridemill.sources.requests import REQUEST_ID, distinct_requests, validate
from stridemill.sources.results import load_serving_model, publish_serving_model
from stridemill.sources.tables import read_table
from stridemill.workspace import scratch_path


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each distinct scoring request has twelve valid channel values and report any rejection reason."""
    validated = validate(read_table(spark, data_dir, "score_requests")).select(
        REQUEST_ID, "is_valid", "reject_reason"
    )
    return distinct_requests(validated)


def predict_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score valid requests with the deployed model and quarantine invalid ones with their rejection reasons."""
    model = DeployedModel(spark, data_dir).serving
    request_log = read_table(spark, data_dir, "score_requests")
    return serving.answer_requests(
        request_log, model, output_dir or scratch_path(spark, "answers")
    )


def rescore_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the serving model to all historical readings with twelve finite channel values and write the scores."""
    readings = drop_incomplete(read_table(spark, data_dir, "readings"), labels=())
    scored = scoring.score_readings(
        readings, DeployedModel(spark, data_dir).serving, READING_ID
    )
    scores = scored.select(
        READING_ID, CLUSTER_ID, "distance", "anomaly_score", "is_anomaly"
    )
    return Study.at(spark, output_dir).write_table("live_scores", scores)


def calibrate_ratio_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the anomaly score threshold that flags 5% of readings and compare it with the deployed threshold."""
    return scoring.calibration_report(
        clean_readings(spark, data_dir), DeployedModel(spark, data_dir).serving
    )


def publish_and_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the serving model on current readings, publish it, and score requests using only the saved artifacts."""
    rebuilt_model = serving.rebuild_serving_model(
        clean_readings(spark, data_dir), DeployedModel(spark, data_dir)
    )
    results_dir = Study.at(spark, output_dir).results
    publish_serving_model(spark, results_dir, rebuilt_model)
    predictions = serving.predictions(
        validated_requests(spark, data_dir), load_serving_model(spark, results_dir)
    )
    return predictions.select(REQUEST_ID, CLUSTER_ID, "anomaly_score", "is_anomaly")
