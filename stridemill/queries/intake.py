"""CSV upload ingestion and data quality checks on raw readings."""

from pyspark.sql import DataFrame, SparkSession

from stridemill.layout import CHANNELS, LABELS
from stridemill.operators import cleaning
from stridemill.plans import stages
from stridemill.plans.study import Settings, Study
from stridemill.sources import uploads
from stridemill.sources.tables import read_table

RAW_COLUMNS = ("upload_id", *CHANNELS, *LABELS)


def ingest_csv_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    minimum_rows: int = 0,
) -> DataFrame:
    """Load the uploaded CSV files into a validated, typed raw table, dropping incomplete rows."""
    study = Study.at(spark, output_dir, Settings(minimum_rows=minimum_rows))
    return stages.ingest(study, read_table(spark, data_dir, "csv_uploads")).select(
        *RAW_COLUMNS
    )


def check_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each upload's header and report missing, duplicate and extra columns."""
    return uploads.check_headers(read_table(spark, data_dir, "csv_uploads"))


def csv_cast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, unparseable and valid values of each required column in the accepted uploads."""
    return cleaning.cast_report(
        uploads.upload_fields(read_table(spark, data_dir, "csv_uploads"))
    )


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, NaN and infinite values per column to explain why readings will be dropped."""
    return cleaning.missing_values(read_table(spark, data_dir, "readings"))


def row_count_gate(
    spark: SparkSession, data_dir: str, minimum_rows: int = cleaning.MINIMUM_ROWS
) -> DataFrame:
    """Check whether enough complete readings remain for analysis."""
    return cleaning.check_completeness(
        read_table(spark, data_dir, "readings"), minimum_rows
    )
