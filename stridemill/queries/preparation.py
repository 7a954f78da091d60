"""Preprocessing queries: IQR fences, feature engineering and sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridemill.errors import DataQualityError
from stridemill.frames import create_local_dataframe, run_concurrently
from stridemill.layout import FEATURES, LABELS, READING_ID, SCALED_FEATURES
from stridemill.operators import features, sampling
from stridemill.operators.clustering.silhouette import SAMPLE_ROWS
from stridemill.operators.profiling import outlier_counts
from stridemill.plans import stages
from stridemill.plans.study import TRAIN_ROWS, Study
from stridemill.queries.inputs import clean_readings, new_readings
from stridemill.sources.models import DeployedModel, load_scaler, save_scaler
from stridemill.sources.requests import REQUEST_ID
from stridemill.sources.tables import read_table
from stridemill.workspace import materialize


def _fence_table(spark: SparkSession, quartiles: features.Bounds) -> DataFrame:
    rows = ((channel, q1, q3) for channel, (q1, q3) in quartiles.items())
    return features.with_fence_columns(
        create_local_dataframe(spark, rows, "channel string, q1 double, q3 double")
    )


def _materialize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the ID and activity columns of the clean readings.

    Exact sampling scans these repeatedly, and rerunning the cleaning step would read every channel each time.
    """
    return materialize(clean_readings(spark, data_dir).select(READING_ID, "activity"))


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and IQR outlier fences for each channel."""
    return _fence_table(spark, features.quartiles(clean_readings(spark, data_dir)))


def iqr_fences_approx(
    spark: SparkSession, data_dir: str, rank_error: float = 0.01
) -> DataFrame:
    """Estimate each channel's IQR fences from approximate quantiles, with an exact count of values outside them."""
    readings = clean_readings(spark, data_dir)
    quartiles = features.quartiles(readings, rank_error=rank_error)
    outliers = outlier_counts(
        readings,
        {channel: features.fence_pair(*pair) for channel, pair in quartiles.items()},
    )
    return outliers.join(F.broadcast(_fence_table(spark, quartiles)), "channel").select(
        "channel", "n", "q1", "q3", "lo", "hi", "outliers", "outlier_pct"
    )


def subject_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR fences per subject and channel to account for differences between wearers and devices."""
    return features.with_fence_columns(
        features.grouped_quartiles(clean_readings(spark, data_dir), ["subject"])
    )


def stored_fence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values clipped by the deployed fences per channel; raise ``DataQualityError`` if any remain outside."""
    report = features.clipping_report(
        clean_readings(spark, data_dir), DeployedModel(spark, data_dir).fences
    )
    rows = report.collect()
    if failed_channels := [row["channel"] for row in rows if row["n_remaining"]]:
        raise DataQualityError(
            f"values remain outside their fences after clipping: {failed_channels}"
        )
    return create_local_dataframe(spark, rows, report.schema)


def build_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the fences and scaler, and write the feature table used for clustering."""
    table = stages.build_features(
        Study.at(spark, output_dir), clean_readings(spark, data_dir)
    )
    return features.unpack_features(table).select(
        READING_ID, *LABELS, *FEATURES, *SCALED_FEATURES
    )


def apply_stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature vectors for all readings with the deployed fences and scaler; missing values are not imputed."""
    model = DeployedModel(spark, data_dir)
    scaled = features.Scaler(model.fences, model.ranges).transform(
        read_table(spark, data_dir, "readings")
    )
    return features.assemble_features(scaled).select(READING_ID, *FEATURES, "features")


def reload_scaler(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a scaler on historical readings, then reload it and apply it to the valid scoring requests."""
    path = Study.at(spark, output_dir).model_path("scaler")
    save_scaler(spark, features.Scaler.fit(clean_readings(spark, data_dir)), path)
    return (
        load_scaler(spark, path)
        .transform(new_readings(spark, data_dir))
        .select(REQUEST_ID, *SCALED_FEATURES)
    )


def sample_train_eval(
    spark: SparkSession,
    data_dir: str,
    train_rows: int = TRAIN_ROWS,
    eval_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Flag the independent, fixed-size training and evaluation samples shared by all runs of a sweep."""
    readings = _materialize_keys(spark, data_dir)
    total = readings.count()
    in_train, in_eval = run_concurrently(
        spark,
        lambda: sampling.in_fixed_sample(readings, train_rows, "train", total=total),
        lambda: sampling.in_fixed_sample(readings, eval_rows, "eval", total=total),
    )
    return readings.withColumns({"in_train": in_train, "in_eval": in_eval})


def stratified_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Flag approximately ``fraction`` of each activity's readings for fitting the anomaly detectors."""
    return sampling.mark_stratified(
        clean_readings(spark, data_dir).select(READING_ID, "activity"), fraction
    )


def stratified_sample_exact(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Flag exactly ``fraction`` of each activity's readings, regardless of class imbalance."""
    return sampling.mark_stratified(
        _materialize_keys(spark, data_dir), fraction, exact=True
    )
