"""Queries over the published results of earlier studies, across all releases."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridemill.operators.anomalies import AnomalyFilter
from stridemill.operators.selection import best_runs, mark_best, expand_by_algo_filter
from stridemill.plans import catalog
from stridemill.plans.catalog import PageRequest
from stridemill.plans.study import Study
from stridemill.sources import releases
from stridemill.sources.releases import RELEASE_ID
from stridemill.sources.tables import read_table
from stridemill.workspace import materialize

DEFAULT_PAGE_REQUESTS = {
    "default": PageRequest(),
    "filtered": PageRequest(
        page=2, size=20, where=AnomalyFilter(cluster=0, activity=0, min_score=0.6)
    ),
}
DEFAULT_ALGO_FILTERS = ("", "kmeans", "BisectingKMeans", "GAUSSIANMIXTURE")


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_files")


def export_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each release whose six result files all exist and parse, and return the status of every file."""
    return releases.export_releases(
        _read_archive(spark, data_dir), Study.at(spark, output_dir).export
    )


def load_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and summarize each valid release, and write a report listing missing or invalid files."""
    summaries = materialize(catalog.release_summaries(_read_archive(spark, data_dir)))
    rejected_files = summaries.select(
        RELEASE_ID, F.explode("unusable").alias("file_name")
    )
    Study.at(spark, output_dir).write_report("refused_releases", rejected_files)
    return releases.filter_valid_releases(summaries)


def reload_exported_releases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the valid releases and summarize them from the exported files only, as a consumer would see them."""
    export_dir = Study.at(spark, output_dir).export
    releases.export_releases(_read_archive(spark, data_dir), export_dir)
    return releases.filter_valid_releases(
        catalog.release_summaries(releases.read_export(spark, export_dir))
    )


def list_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each release's clusters in numeric order, with size and top activity."""
    return catalog.published_clusters(_read_archive(spark, data_dir))


def cluster_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published cluster's means in feature order, for comparison."""
    return catalog.published_means(_read_archive(spark, data_dir))


def page_anomalies(
    spark: SparkSession, data_dir: str, pages: Mapping[str, PageRequest] | None = None
) -> DataFrame:
    """Filter and paginate each release's anomaly records. Defaults to the first page and one filtered page."""
    return catalog.anomaly_pages(
        _read_archive(spark, data_dir), pages or DEFAULT_PAGE_REQUESTS
    )


def release_best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best run of each release's published sweep, with its selection criterion."""
    best = best_runs(
        materialize(catalog.published_runs(_read_archive(spark, data_dir))),
        by=[RELEASE_ID],
    )
    return best.select(RELEASE_ID, "algo", "k", "silhouette", "wssse", "chosen_by")


def list_release_runs(
    spark: SparkSession,
    data_dir: str,
    algo_filters: Sequence[str] = DEFAULT_ALGO_FILTERS,
) -> DataFrame:
    """List the runs per release and algorithm filter ("" matches all), flagging the best run in each group."""
    runs = expand_by_algo_filter(
        materialize(catalog.published_runs(_read_archive(spark, data_dir))),
        algo_filters,
    )
    marked = mark_best(runs, by=[RELEASE_ID, "algo_filter"]).withColumn(
        "run_no", F.col("run_id").cast("int")
    )
    return marked.select(
        RELEASE_ID,
        "algo_filter",
        "run_no",
        "algo",
        "k",
        "silhouette",
        "wssse",
        "is_best",
    )
