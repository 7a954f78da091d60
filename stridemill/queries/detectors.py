"""Queries for the isolation forest and local outlier factor (LOF) detectors, and the k-NN searches used by LOF."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridemill.frames import repartition_if_small
from stridemill.functions.numeric import is_outside
from stridemill.layout import FEATURES, READING_ID
from stridemill.operators import neighbours
from stridemill.operators.features import add_magnitudes
from stridemill.operators.isolation import fit_forest
from stridemill.operators.lof import NUM_NEIGHBOURS, LocalOutlierFactor
from stridemill.operators.sampling import mark_stratified
from stridemill.queries.inputs import (
    clean_readings,
    fitted_features,
    new_readings,
    stored_features,
)
from stridemill.sources.models import DeployedModel
from stridemill.sources.requests import REQUEST_ID
from stridemill.workspace import materialize, materialize_columns

# Approximate searches prune regions beyond half the distance to the current k-th nearest neighbour.
APPROXIMATE_SLACK = 1.0


def _materialize_sample(marked: DataFrame) -> DataFrame:
    return materialize(marked.where("in_sample").select(READING_ID, *FEATURES))


def isolation_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isolation forest on the readings and return its node table for downstream scoring."""
    return fit_forest(fitted_features(spark, data_dir))


def isolation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every reading with the deployed isolation forest."""
    features, model = stored_features(spark, data_dir)
    return model.forest.score(repartition_if_small(features)).select(
        READING_ID, "mean_path", "iso_score"
    )


def lof_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit LOF on a 10% stratified sample and return each sampled reading's k-distance and density."""
    sample = _materialize_sample(mark_stratified(fitted_features(spark, data_dir)))
    return LocalOutlierFactor().fit(sample).select(READING_ID, "k_distance", "density")


def lof_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's LOF score against the deployed model's sample."""
    features, model = stored_features(spark, data_dir)
    return model.lof(repartition_if_small(features)).select(READING_ID, "lof_score")


def lof_scores_approx(
    spark: SparkSession, data_dir: str, slack: float = APPROXIMATE_SLACK
) -> DataFrame:
    """Score every reading against a new 10% sample, using a cheaper approximate nearest neighbour search."""
    marked = mark_stratified(fitted_features(spark, data_dir)).select(
        READING_ID, "in_sample", *FEATURES
    )
    detector = LocalOutlierFactor(slack=slack)
    scorer = detector.fit_scorer(_materialize_sample(marked))
    return scorer(repartition_if_small(marked)).select(
        READING_ID, "in_sample", "lof_score"
    )


def knn_join(spark: SparkSession, data_dir: str, k: int = NUM_NEIGHBOURS) -> DataFrame:
    """Find the exact k nearest historical readings for each request. Neither side is broadcast."""
    historical_features, model = stored_features(spark, data_dir)
    query_features = materialize_columns(
        model.with_features(new_readings(spark, data_dir)).select(REQUEST_ID, *FEATURES)
    )
    nearest = neighbours.knn_join(
        query_features, historical_features, k, query_id=REQUEST_ID, broadcast_limit=0
    )
    return nearest.withColumnRenamed("neighbor_id", READING_ID)


def knn_graph_approx(
    spark: SparkSession,
    data_dir: str,
    k: int = NUM_NEIGHBOURS,
    slack: float = APPROXIMATE_SLACK,
) -> DataFrame:
    """Build an approximate k-NN graph of the readings, with exact distances and no self-matches."""
    features, _ = stored_features(spark, data_dir)
    return neighbours.knn_join(
        features, features, k, exclude_self=True, slack=slack, broadcast_limit=0
    )


def spikes_hidden_by_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers that the LOF detector misses only because they are clipped before scoring."""
    model = DeployedModel(spark, data_dir)
    n_clipped = " + ".join(
        f"int({is_outside(channel, lo, hi)})"
        for channel, (lo, hi) in model.fences.items()
    )
    spikes = repartition_if_small(
        clean_readings(spark, data_dir)
        .withColumn("n_clipped", F.expr(n_clipped))
        .where("n_clipped > 0")
    )
    unclipped = model.lof(add_magnitudes(spikes)).withColumnRenamed(
        "lof_score", "lof_unclipped"
    )
    scored = model.lof(model.with_features(unclipped)).withColumnRenamed(
        "lof_score", "lof_clipped"
    )
    threshold = model.thresholds.lof_threshold
    is_hidden = (F.col("lof_unclipped") < threshold) & (
        F.col("lof_clipped") >= threshold
    )
    return scored.select(
        READING_ID,
        "n_clipped",
        "lof_clipped",
        "lof_unclipped",
        is_hidden.alias("is_hidden"),
    )
