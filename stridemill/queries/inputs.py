"""Shared input DataFrames for the queries, loaded from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from stridemill.operators.cleaning import drop_incomplete
from stridemill.operators.features import Scaler, fit_fences, with_features
from stridemill.sources import requests
from stridemill.sources.models import DeployedModel
from stridemill.sources.tables import read_table


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with twelve finite channel values and a non-null activity and subject."""
    return drop_incomplete(read_table(spark, data_dir, "readings"))


def fitted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit IQR fences on the clean readings and use them to add clipped, unscaled features."""
    readings = clean_readings(spark, data_dir)
    return with_features(readings, fit_fences(readings))


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scaler on the clean readings and use it to add clipped, min-max scaled features."""
    readings = clean_readings(spark, data_dir)
    return Scaler.fit(readings).transform(readings)


def stored_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DeployedModel]:
    """Return the clean readings with unscaled features clipped to the deployed fences, and the deployed model."""
    model = DeployedModel(spark, data_dir)
    return model.with_features(clean_readings(spark, data_dir)), model


def clustered_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean readings with features and cluster assignments from the deployed model."""
    features, model = stored_features(spark, data_dir)
    return model.with_cluster(features)


def validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated scoring requests with their channel values and validation results."""
    request_log = read_table(spark, data_dir, "score_requests").select(
        requests.REQUEST_ID, "body"
    )
    return requests.validate_once(request_log)


def new_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel values of each distinct, valid scoring request."""
    return requests.accepted(validated_requests(spark, data_dir))
