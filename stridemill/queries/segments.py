"""Cluster assignment, profiling and evaluation of the deployed model on current readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridemill.frames import create_local_dataframe
from stridemill.layout import CLUSTER_ID, FEATURES, LABELS, READING_ID
from stridemill.operators import segments
from stridemill.operators.clustering.assignment import (
    with_nearest_centre,
    within_cluster_cost,
)
from stridemill.operators.clustering.silhouette import (
    SAMPLE_ROWS,
    euclidean_silhouettes,
    squared_silhouette,
)
from stridemill.operators.sampling import sample_n
from stridemill.operators.summaries import count_by, crosstab
from stridemill.plans.study import Study
from stridemill.queries.inputs import clustered_readings, stored_features


def assign_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each reading to the nearest deployed centroid in scaled feature space and write the clustered table."""
    clustered = clustered_readings(spark, data_dir).select(
        READING_ID, CLUSTER_ID, *LABELS, *FEATURES
    )
    return Study.at(spark, output_dir).write_table("clustered", clustered)


def cluster_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed cluster's sum of squared distances to its centroid (WSSSE)."""
    return within_cluster_cost(clustered_readings(spark, data_dir))


def silhouette_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for the deployed clusters over all readings, using squared Euclidean distance."""
    return squared_silhouette(clustered_readings(spark, data_dir))


def silhouette_euclidean(
    spark: SparkSession, data_dir: str, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Estimate the Euclidean silhouette score of the deployed clusters from a uniform sample."""
    features, model = stored_features(spark, data_dir)
    total = features.count()
    sample = model.with_cluster(sample_n(features, sample_rows, "eval", total=total))
    (silhouette,) = euclidean_silhouettes(sample, F.array(CLUSTER_ID)) or [None]
    metrics = (total, min(sample_rows, total), silhouette)
    report = create_local_dataframe(
        spark, [metrics], "n bigint, n_sampled bigint, silhouette double"
    )
    return report.withColumn("silhouette", F.round("silhouette", 4))


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cluster with its size, percentage of readings, unscaled feature means and top activities."""
    return segments.profiles(clustered_readings(spark, data_dir))


def cluster_top_activities(
    spark: SparkSession, data_dir: str, top: int = segments.TOP_ACTIVITIES
) -> DataFrame:
    """Return the ``top`` activities of each cluster, ranked by descending frequency."""
    return segments.top_activities(
        count_by(clustered_readings(spark, data_dir), CLUSTER_ID, "activity"), top
    )


def cluster_activity_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per cluster and activity label, filling missing combinations with zero."""
    return crosstab(clustered_readings(spark, data_dir), CLUSTER_ID, "activity")


def subject_segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each subject's readings across clusters and flag the dominant cluster."""
    return segments.mix_by(clustered_readings(spark, data_dir), "subject")


def centroid_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each deployed centroid with the current mean of its readings, to decide when to retrain."""
    features, model = stored_features(spark, data_dir)
    return segments.drift(model.with_cluster(features), model.centroids, model.ranges)


def assignment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew by comparing cluster assignments on scaled (training) and raw (serving) features."""
    features, model = stored_features(spark, data_dir)
    scaled_assignments = model.with_cluster(features, "scaled_cluster_id")
    assignment_pairs = with_nearest_centre(
        scaled_assignments, model.centroids, FEATURES, "raw_cluster_id"
    )
    return segments.label_agreement(
        assignment_pairs, "scaled_cluster_id", "raw_cluster_id"
    )
