"""Exploratory analysis of the cleaned, unclipped readings."""

from pyspark.sql import DataFrame, SparkSession

from stridemill.operators import profiling
from stridemill.operators.features import fit_fences
from stridemill.operators.summaries import crosstab
from stridemill.plans import stages
from stridemill.plans.study import Study
from stridemill.queries.inputs import clean_readings
from stridemill.sources.tables import read_table


def profile_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return summary statistics and outlier counts per channel, and write distribution and correlation reports."""
    return stages.profile(Study.at(spark, output_dir), clean_readings(spark, data_dir))


def activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of readings per activity."""
    return profiling.label_distribution(clean_readings(spark, data_dir), "activity")


def subject_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per subject, numbering the subjects in lexicographic order."""
    return profiling.ordered_distribution(clean_readings(spark, data_dir), "subject")


def activity_subject_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per activity and subject, filling missing combinations with zero."""
    return crosstab(clean_readings(spark, data_dir), "activity", "subject")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for every pair of channels."""
    return profiling.correlations(clean_readings(spark, data_dir))


def activity_channel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per activity and channel to show which channels distinguish activities."""
    return profiling.describe_groups(clean_readings(spark, data_dir), ["activity"])


def subject_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete and outlier readings per subject to identify unreliable devices."""
    fences = fit_fences(clean_readings(spark, data_dir))
    return profiling.quality_by_subject(read_table(spark, data_dir, "readings"), fences)
