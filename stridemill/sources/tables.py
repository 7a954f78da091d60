"""Schemas and I/O for input tables (stored as ``NAME.parquet`` in the data directory) and job output tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stridemill.frames import table_writer
from stridemill.layout import CHANNELS, FEATURES


def double_columns_ddl(columns: Sequence[str]) -> str:
    """Return a DDL schema string that declares each column as a double."""
    return ", ".join(f"{column} double" for column in columns)


SCHEMAS = {
    "readings": f"reading_id bigint, {double_columns_ddl(CHANNELS)}, activity int, subject string",
    "csv_uploads": "upload_id bigint, file_name string, uploaded_at timestamp_ntz, file_text string",
    "score_requests": (
        "request_id bigint, subject string, sent_at timestamp_ntz, received_at timestamp_ntz, body string"
    ),
    "sweep_runs": (
        "run_id bigint, sweep_id bigint, algo string, k int, silhouette double, wssse double, logged_at timestamp_ntz"
    ),
    "archive_files": "release_id bigint, file_name string, file_text string",
    "recording_lines": "line_id bigint, line_text string",
    "model_fences": "channel string, lo double, hi double",
    "model_ranges": "feature string, lo double, hi double",
    "model_centroids": f"cluster_id bigint, {double_columns_ddl(FEATURES)}",
    "model_thresholds": "score_name string, threshold double",
    "model_trees": "tree_id bigint, node_no int, feature_no int, split_value double, n_rows int",
    "model_points": f"point_id bigint, {double_columns_ddl(FEATURES)}",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, bytes_per_batch: int = 1 << 40
) -> DataFrame:
    """Read a table from the data directory as a streaming file source."""
    # The braces make the path a glob pattern, so the file source also accepts a single file.
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")


def write_stage(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    codec: str | None = None,
) -> DataFrame:
    """Overwrite the table at ``path``, including its schema, and return a DataFrame that reads it back."""
    writer = (
        table_writer(df, codec)
        .format(file_format)
        .mode("overwrite")
        .option("overwriteSchema", "true")
    )
    writer.partitionBy(*partition_by).save(path)
    return df.sparkSession.read.format(file_format).schema(df.schema).load(path)


def read_stage(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a table written by :func:`write_stage`."""
    return spark.read.format(file_format).load(path)
