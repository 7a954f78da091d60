"""Configuration and output paths for an analysis."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stridemill.frames import COMPACT_CODEC
from stridemill.layout import LABELS
from stridemill.operators.anomalies import MAX_PUBLISHED_RECORDS, DetectorSettings
from stridemill.operators.cleaning import MINIMUM_ROWS
from stridemill.operators.clustering.silhouette import SAMPLE_ROWS
from stridemill.operators.clustering.sweep import SweepSettings
from stridemill.operators.features import IQR_FACTOR
from stridemill.sources.releases import release_folder
from stridemill.sources.tables import read_stage, write_stage
from stridemill.workspace import scratch_path

TRAIN_ROWS = 100_000


@dataclass(frozen=True)
class Settings:
    """Analysis configuration. By default, all models except the detectors use the full dataset."""

    minimum_rows: int = MINIMUM_ROWS
    required_labels: Sequence[str] = LABELS
    profile: bool = True
    iqr_factor: float = IQR_FACTOR
    quartile_rank_error: float = 0.0
    sweep: SweepSettings = SweepSettings()
    detectors: DetectorSettings = DetectorSettings()
    published_records: int = MAX_PUBLISHED_RECORDS
    release_id: int = 1


SAMPLED_SETTINGS = Settings(
    minimum_rows=0,
    required_labels=("activity",),
    profile=False,
    sweep=SweepSettings(
        kmeans_starts=5,
        kmeans_iterations=200,
        train_rows=TRAIN_ROWS,
        eval_rows=SAMPLE_ROWS,
        choose_by="silhouette",
    ),
    detectors=DetectorSettings(exact_sample=True),
)
"""Cheaper preset: skip profiling, fit on fixed-size samples and select k by silhouette. Every row is still scored."""


@dataclass(frozen=True)
class Study:
    """A single analysis whose outputs are stored under ``root``."""

    spark: SparkSession
    root: str
    settings: Settings = Settings()

    @classmethod
    def at(
        cls, spark: SparkSession, root: str | None, settings: Settings = Settings()
    ) -> "Study":
        """Create a study under ``root``, defaulting to a new path in the shared scratch directory."""
        return cls(spark, root or scratch_path(spark, "study"), settings)

    def table_path(self, name: str) -> str:
        """Return the path of the ``raw``, ``features``, ``clustered``, ``forest`` or ``scored`` table."""
        return f"{self.root}/tables/{name}"

    def report_path(self, name: str) -> str:
        """Return the path of an auxiliary report."""
        return f"{self.root}/reports/{name}"

    def model_path(self, name: str) -> str:
        """Return the path of the ``scaler``, ``kmeans`` or detector ``blend`` model."""
        return f"{self.root}/models/{name}.json"

    @property
    def results(self) -> str:
        """The directory where the stages write the six result sets."""
        return f"{self.root}/results"

    @property
    def export(self) -> str:
        """The export directory for the validated copy of the result sets."""
        return f"{self.root}/export"

    def release(self) -> str:
        """Return the release directory containing the exported result sets."""
        return release_folder(self.spark, self.export, self.settings.release_id)

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return it as stored."""
        return write_stage(df, self.table_path(name), codec=COMPACT_CODEC)

    def table(self, name: str) -> DataFrame:
        """Read a stored table."""
        return read_stage(self.spark, self.table_path(name))

    def write_report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a report and return it as stored."""
        return write_stage(df, self.report_path(name))

    def report(self, name: str) -> DataFrame:
        """Read a stored report."""
        return read_stage(self.spark, self.report_path(name))
