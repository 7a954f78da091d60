"""Model persistence for the deployed model and for the scalers and cluster centres that jobs save."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stridemill.errors import IncompleteModelError
from stridemill.frames import collect_bounded, run_concurrently
from stridemill.layout import CHANNELS, CLUSTER_ID, FEATURES
from stridemill.operators.anomalies import SCORE_NAMES, Detectors, Thresholds
from stridemill.operators.clustering.assignment import (
    MAX_CLUSTERS,
    Centres,
    with_nearest_centre,
)
from stridemill.operators.features import (
    Bounds,
    Scaler,
    minmax_scale,
    scale_point,
    with_features,
)
from stridemill.operators.isolation import IsolationForest
from stridemill.operators.lof import LocalOutlierFactor, Scorer
from stridemill.operators.scoring import ServingModel
from stridemill.sources import files
from stridemill.sources.tables import SCHEMAS, read_table

MODEL_TABLES = tuple(name for name in SCHEMAS if name.startswith("model_"))


class DeployedModel:
    """The model in a data directory's ``model_*`` tables. Components are loaded lazily, with a size check."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir

    @cached_property
    def fences(self) -> Bounds:
        """The clipping bounds for each channel."""
        return self._keyed("model_fences", CHANNELS)

    @cached_property
    def ranges(self) -> Bounds:
        """The min-max scaling range for each feature."""
        return self._keyed("model_ranges", FEATURES)

    @cached_property
    def centroids(self) -> Centres:
        """The cluster centroids in unscaled units."""
        return self._keyed("model_centroids")

    @cached_property
    def scaled_centroids(self) -> Centres:
        """The centroids in the scaled feature space used for cluster assignment."""
        return {
            cluster_id: scale_point(centroid, self.ranges)
            for cluster_id, centroid in self.centroids.items()
        }

    @cached_property
    def thresholds(self) -> Thresholds:
        """The three anomaly score thresholds."""
        return Thresholds(
            *(
                threshold
                for (threshold,) in self._keyed(
                    "model_thresholds", SCORE_NAMES
                ).values()
            )
        )

    @cached_property
    def serving(self) -> ServingModel:
        """The model components used for online scoring."""
        return ServingModel(
            self.fences, self.centroids, self.thresholds.combined_threshold
        )

    @cached_property
    def forest(self) -> IsolationForest:
        """The isolation forest."""
        return IsolationForest.load(self._table("model_trees"))

    @cached_property
    def lof(self) -> Scorer:
        """The local outlier factor (LOF) scorer for the stored reference sample."""
        return LocalOutlierFactor().stored_scorer(self._table("model_points"))

    @cached_property
    def detectors(self) -> Detectors:
        """The isolation forest and LOF detectors."""
        return Detectors(
            *run_concurrently(self._spark, lambda: self.forest, lambda: self.lof)
        )

    def load_all(self) -> "DeployedModel":
        """Eagerly load all components. Raises ``IncompleteModelError`` naming the first missing or empty table."""
        for table_name in MODEL_TABLES:
            if self._table(table_name).isEmpty():
                raise IncompleteModelError(f"{table_name} lacks rows")
        run_concurrently(
            self._spark,
            lambda: self.serving,
            lambda: self.scaled_centroids,
            lambda: self.detectors,
        )
        return self

    def with_features(self, readings: DataFrame) -> DataFrame:
        """Clip the channels to the stored fences and add the magnitude columns."""
        return with_features(readings, self.fences)

    def with_cluster(
        self, features: DataFrame, output_col: str = CLUSTER_ID
    ) -> DataFrame:
        """Min-max scale the features and assign each row to the nearest scaled centroid."""
        return with_nearest_centre(
            minmax_scale(features, self.ranges), self.scaled_centroids, name=output_col
        )

    def _table(self, table_name: str) -> DataFrame:
        if not files.exists(self._spark, f"{self._data_dir}/{table_name}.parquet"):
            raise IncompleteModelError(f"{table_name} is missing")
        return read_table(self._spark, self._data_dir, table_name)

    def _keyed(self, table_name: str, required: tuple[str, ...] = ()) -> dict:
        """Collect a model table into a dict keyed by its first column, in ``required`` order or sorted by key."""
        columns = (
            collect_bounded(self._table(table_name), MAX_CLUSTERS, table_name)
            .to_pydict()
            .values()
        )
        lookup = {
            key: tuple(values)
            for key, *values in zip(*columns)
            if None not in (key, *values)
        }
        if not lookup or set(required) - set(lookup):
            raise IncompleteModelError(
                f"{table_name} lacks {[key for key in required if key not in lookup] or 'rows'}"
            )
        return {key: lookup[key] for key in required or sorted(lookup)}


def save_scaler(spark: SparkSession, scaler: Scaler, path: str) -> None:
    """Save the scaler's fences and ranges as JSON, overwriting any existing file."""
    files.write_json(spark, path, {"fences": scaler.fences, "ranges": scaler.ranges})


def load_scaler(spark: SparkSession, path: str) -> Scaler:
    """Load a saved scaler. Values round-trip exactly."""
    document = _read_model_json(spark, path)
    fences, ranges = (
        {name: tuple(bounds) for name, bounds in document[key].items()}
        for key in ("fences", "ranges")
    )
    if set(CHANNELS) - set(fences) or set(FEATURES) - set(ranges):
        raise IncompleteModelError(f"{path} does not cover every feature")
    return Scaler(fences, ranges)


def save_centres(spark: SparkSession, centres: Centres, path: str) -> None:
    """Save a k-means model as JSON, overwriting any existing file."""
    files.write_json(
        spark,
        path,
        {cluster_id: list(centre) for cluster_id, centre in centres.items()},
    )


def load_centres(spark: SparkSession, path: str) -> Centres:
    """Load a saved k-means model."""
    return {
        int(cluster_id): centre
        for cluster_id, centre in _read_model_json(spark, path).items()
    }


def _read_model_json(spark: SparkSession, path: str) -> dict:
    if not files.exists(spark, path):
        raise IncompleteModelError(f"{path} is missing")
    return files.read_json(spark, path)
