"""Queries over published result sets, for any number of releases at once.

Invalid releases are excluded from everything except the summaries.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridemill.layout import CLUSTER_ID, FEATURES
from stridemill.operators.anomalies import SCORES, AnomalyFilter
from stridemill.sources.releases import RELEASE_ID, load_releases, load_valid_releases

MAX_PAGE_SIZE = 200


@dataclass(frozen=True)
class PageRequest:
    """Pagination and filter parameters for published anomaly records. Page numbers are 1-based."""

    page: int = 1
    size: int = 50
    where: AnomalyFilter = AnomalyFilter()

    def __post_init__(self):
        if self.page < 1:
            raise ValueError("page must be 1 or more")
        if not 1 <= self.size <= MAX_PAGE_SIZE:
            raise ValueError(f"the page size must lie in 1..{MAX_PAGE_SIZE}")


def release_summaries(archive: DataFrame) -> DataFrame:
    """Summarize every release, valid or not: its ``unusable`` files, counts from the other files, and thresholds."""
    summary_exprs = {
        "k": "array_size(map_keys(cluster_stats))",
        "n_readings": "aggregate(map_values(cluster_stats), 0L, (total, entry) -> total + entry.size)",
        "feature_names": "array_join(flatten(transform(slice(map_values(centroids), 1, 1), m -> map_keys(m))), ',')",
        "total_anomalies": "anomalies.total_anomalies",
        "n_records": "array_size(anomalies.records)",
        "n_fences": "array_size(map_keys(iqr_bounds))",
        "n_runs": "array_size(experiment_results)",
        "thresholds": "anomaly_thresholds",
    }
    summaries = load_releases(
        archive, {name: F.expr(expr) for name, expr in summary_exprs.items()}
    )
    return summaries.select("*", "thresholds.*").drop("thresholds")


def _cluster_entries(archive: DataFrame) -> DataFrame:
    """Return one row per published cluster with ``k``, ``list_no`` (numeric ID order), ``cluster_id`` and ``entry``."""
    sorted_keys = f"sort_array(transform(map_keys(stats), name -> struct(bigint(name) AS {CLUSTER_ID}, name)))"
    entries = f"transform({sorted_keys}, (c, i) -> struct(c.{CLUSTER_ID}, i + 1 AS list_no, stats[c.name] AS entry))"
    releases = load_valid_releases(archive, {"stats": F.col("cluster_stats")})
    return releases.selectExpr(RELEASE_ID, f"inline({entries})", "size(stats) AS k")


def published_clusters(archive: DataFrame) -> DataFrame:
    """Return each release's clusters in numeric order, with size, percentage and top activity."""
    return _cluster_entries(archive).selectExpr(
        RELEASE_ID,
        CLUSTER_ID,
        "list_no",
        "k",
        "entry.size AS n",
        "entry.pct",
        "get(entry.top_activities, 0).activity AS top_activity",
        "get(entry.top_activities, 0).count AS top_count",
    )


def published_means(archive: DataFrame) -> DataFrame:
    """Return each published cluster's means in feature order. Missing means default to 0."""
    features = F.posexplode(F.lit(list(FEATURES))).alias("position", "feature")
    return (
        _cluster_entries(archive)
        .select(RELEASE_ID, CLUSTER_ID, "entry.feature_means", features)
        .selectExpr(
            RELEASE_ID,
            CLUSTER_ID,
            "position + 1 AS feature_no",
            "feature",
            "coalesce(feature_means[feature], 0D) AS mean",
        )
    )


def published_runs(archive: DataFrame) -> DataFrame:
    """Return each release's sweep as a runs table, with a 1-based ``run_id`` in stored order."""
    runs = load_valid_releases(archive, {"runs": F.col("experiment_results")}).select(
        RELEASE_ID, F.posexplode("runs")
    )
    return runs.selectExpr(RELEASE_ID, "bigint(pos + 1) AS run_id", "col.*")


def anomaly_pages(archive: DataFrame, requests: Mapping[str, PageRequest]) -> DataFrame:
    """Return the anomaly records for each release and named page request, in stored order.

    ``matched`` counts the stored records that match the filter; ``total_anomalies`` is the unfiltered total.
    """

    def build_page(anomalies: Column, name: str, request: PageRequest) -> Column:
        matching_records = F.filter(
            anomalies["records"],
            lambda r: request.where.matches(
                r["cluster"], r["activity"], r["anomaly_score"]
            ),
        )
        offset = min((request.page - 1) * request.size, 2**30)
        return F.struct(
            F.lit(name).alias("request"),
            F.lit(offset).alias("skipped"),
            F.size(matching_records).cast("bigint").alias("matched"),
            anomalies["total_anomalies"].alias("total_anomalies"),
            F.slice(matching_records, offset + 1, request.size).alias("records"),
        )

    def build_pages(anomalies: Column) -> Column:
        return F.when(
            anomalies.isNotNull(),
            F.array(*(build_page(anomalies, *request) for request in requests.items())),
        )

    pages = load_valid_releases(
        archive, {"pages": F.transform(F.array("anomalies"), build_pages)[0]}
    )
    return (
        pages.select(RELEASE_ID, F.inline("pages"))
        .select("*", F.posexplode("records"))
        .selectExpr(
            RELEASE_ID,
            "request",
            "skipped + pos + 1 AS match_no",
            "matched",
            "total_anomalies",
            "col.activity",
            "col.subject",
            f"col.cluster AS {CLUSTER_ID}",
            *(f"col.{name}" for name in (*SCORES, *FEATURES)),
        )
    )
