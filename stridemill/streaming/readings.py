"""Streaming jobs for uploads and readings."""

from pyspark.sql import DataFrame

from stridemill.frames import with_pushdown_barrier
from stridemill.layout import CLUSTER_ID, READING_ID
from stridemill.operators import segments
from stridemill.operators.anomalies import DETECTOR_SCORES, flag_detectors
from stridemill.operators.cleaning import coerce_types, drop_incomplete
from stridemill.sources.models import DeployedModel
from stridemill.sources.uploads import check_headers, upload_fields
from stridemill.streaming.job import StreamJob
from stridemill.streaming.sinks import AppendTable, KeyedTable


def ingest_uploads(uploads: DataFrame, output_dir: str) -> StreamJob:
    """Append each upload's complete readings to ``raw`` and record files with invalid headers in ``refused``."""

    def parse_readings(batch: DataFrame) -> DataFrame:
        return drop_incomplete(coerce_types(upload_fields(batch)))

    def get_rejected(batch: DataFrame) -> DataFrame:
        return check_headers(batch).where("NOT accepted")

    return StreamJob(
        uploads,
        output_dir,
        [AppendTable("raw", parse_readings), AppendTable("refused", get_rejected)],
    )


def detector_flags(
    readings: DataFrame, model: DeployedModel, output_dir: str
) -> StreamJob:
    """Append readings to ``flagged`` when either deployed detector's score crosses its stored threshold."""
    detectors = model.detectors
    thresholds = model.thresholds

    def get_flagged(features: DataFrame) -> DataFrame:
        scored = detectors.score(features).select(
            READING_ID, "subject", *DETECTOR_SCORES
        )
        scored = with_pushdown_barrier(
            scored, {name: scored[name] for name in DETECTOR_SCORES}
        )
        return flag_detectors(scored, thresholds).where("iso_flag OR lof_flag")

    return StreamJob(
        model.with_features(drop_incomplete(readings)),
        output_dir,
        [AppendTable("flagged", get_flagged)],
    )


def cluster_profiles(
    readings: DataFrame, model: DeployedModel, output_dir: str
) -> StreamJob:
    """Upsert cluster profiles into ``profiles``. The state holds one row of sums per cluster and activity."""
    totals = segments.activity_totals(
        model.with_cluster(model.with_features(drop_incomplete(readings)))
    )
    return StreamJob(
        totals,
        output_dir,
        [KeyedTable("profiles", [CLUSTER_ID], segments.profiles_from_totals)],
        "complete",
    )
