"""Tests for exporting and querying releases. All result files, including the truncated ones, are synthetic."""

import json
from pathlib import Path

import pytest

from stridemill.errors import IncompleteModelError
from stridemill.operators.anomalies import AnomalyFilter
from stridemill.plans import catalog
from stridemill.plans.catalog import PageRequest
from stridemill.queries.archive import list_release_runs, load_results, release_best_run
from stridemill.sources import files, releases
from tests.support import collect_sorted_rows

ANOMALY_RECORDS = [
    {"activity": i % 2, "subject": f"wéarer{i}", "cluster": 0, "anomaly_score": 0.9}
    for i in range(5)
]
DOCUMENTS = {
    "cluster_stats.json": {
        "10": {
            "size": 1,
            "pct": 25.0,
            "feature_means": {"al_y": 2.5, "other": 1},
            "top_activities": [],
        },
        "2": {
            "size": 3,
            "pct": 75.0,
            "feature_means": {},
            "top_activities": [{"activity": 0, "count": 3}],
        },
    },
    "anomalies.json": {"total_anomalies": 70, "records": ANOMALY_RECORDS},
    "anomaly_thresholds.json": {
        "iso_threshold": -0.5,
        "lof_threshold": -2,
        "combined_threshold": 0.3,
    },
    "centroids.json": {"10": {"gl_x": 1, "al_x": 2}, "2": {"ar_x": 3}},
    "iqr_bounds.json": {"al_x": [0, 1]},
    "experiment_results.json": [{"algo": "KMeans", "k": 2, "silhouette": 0.5}],
}
VALID_FILES = {
    name: json.dumps(document, ensure_ascii=False, indent=1)
    for name, document in DOCUMENTS.items()
}
MINIMAL_FILES = {
    **VALID_FILES,
    **dict.fromkeys(
        ["cluster_stats.json", "centroids.json", "iqr_bounds.json"], " {}\n"
    ),
    "anomalies.json": '{"total_anomalies": 0, "records": []}',
    "experiment_results.json": "[]",
}
RELEASES = {
    1: {**VALID_FILES, "notes.txt": "not exported"},
    2: MINIMAL_FILES,
    3: {**VALID_FILES, "centroids.json": VALID_FILES["centroids.json"][:-1]},
    4: {"Centroids.json": "{}"},
}


@pytest.fixture(scope="module")
def archive(spark):
    rows = [
        (release_id, *file)
        for release_id, contents in RELEASES.items()
        for file in contents.items()
    ]
    return spark.createDataFrame(
        rows, "release_id bigint, file_name string, file_text string"
    )


def read_exported_releases(version_dir):
    return {
        int(release_dir.name): {
            file.name: file.read_text() for file in release_dir.iterdir()
        }
        for release_dir in version_dir.iterdir()
    }


def test_export_writes_only_valid_releases_and_is_idempotent(spark, archive, tmp_path):
    for _ in range(2):
        statuses_df = releases.export_releases(archive, str(tmp_path))
        (version_dir,) = tmp_path.glob("edition-*")
        assert read_exported_releases(version_dir) == {1: VALID_FILES, 2: MINIMAL_FILES}
    assert collect_sorted_rows(
        statuses_df.groupBy("release_id", "exported", "status").count()
    ) == [
        (1, True, "ok", 6),
        (2, True, "ok", 6),
        (3, False, "invalid", 1),
        (3, False, "ok", 5),
        (4, False, "missing", 6),
    ]
    reloaded_df = releases.read_export(spark, str(tmp_path))
    assert (
        collect_sorted_rows(catalog.release_summaries(reloaded_df))
        == collect_sorted_rows(catalog.release_summaries(archive))[:2]
    )


def test_reexport_is_atomic_and_drops_newly_invalid_releases(spark, archive, tmp_path):
    def get_exported_ids():
        return collect_sorted_rows(
            releases.read_export(spark, str(tmp_path)).select("release_id").distinct()
        )

    def raise_connection_error(*_):
        raise ConnectionError

    incomplete_df = archive.where("release_id != 1 OR file_name != 'centroids.json'")
    releases.export_releases(archive, str(tmp_path))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "write_json", raise_connection_error)
        releases.export_releases(incomplete_df, str(tmp_path))
    assert get_exported_ids() == [(1,), (2,)]
    releases.export_releases(incomplete_df, str(tmp_path))
    assert get_exported_ids() == [(2,)]
    assert read_exported_releases(
        Path(releases.release_folder(spark, str(tmp_path), 1)).parent
    ) == {2: MINIMAL_FILES}


def test_best_run_is_selected_from_filtered_runs(spark, archive, tmp_path):
    runs = [
        ("KMeans", 4, 0.1, 50),
        ("Other", 2, 0.9, None),
        ("KMeans", 2, 0.5, 99),
        ("KMeans", 3, 0.2, 60),
    ]
    runs += [("other", 7, 0.9, None), ("KMeans", 5, 0.3, 45), ("Other ", 1, 1.0, None)]
    runs_json = json.dumps(
        [dict(zip(("algo", "k", "silhouette", "wssse"), run)) for run in runs]
    )
    archive.replace(VALID_FILES["experiment_results.json"], runs_json).write.parquet(
        str(tmp_path / "archive_files.parquet")
    )
    assert collect_sorted_rows(release_best_run(spark, str(tmp_path))) == [
        (1, "KMeans", 3, 0.2, 60.0, "elbow")
    ]
    result_df = list_release_runs(spark, str(tmp_path), ["", "OTHER", "Means"])
    assert collect_sorted_rows(
        result_df, "release_id", "algo_filter", "run_no", "is_best"
    ) == [
        *((1, "", run_no, run_no == 4) for run_no in range(1, 8)),
        (1, "OTHER", 2, True),
        (1, "OTHER", 5, False),
    ]


@pytest.mark.parametrize("damage", ["", VALID_FILES["centroids.json"][:-1], "{} {}"])
def test_malformed_file_is_named_in_error(spark, tmp_path, damage):
    for name, text in {**VALID_FILES, "centroids.json": damage}.items():
        (tmp_path / name).write_text(text)
    with pytest.raises(
        IncompleteModelError,
        match=r"unreadable result files: \['[^,]*centroids.json'\]",
    ):
        releases.read_results(spark, str(tmp_path))


def test_release_summaries(archive):
    summaries_df = catalog.release_summaries(archive)
    assert collect_sorted_rows(summaries_df, "release_id", "unusable") == [
        (1, []),
        (2, []),
        (3, ["centroids.json"]),
        (4, list(VALID_FILES)),
    ]
    assert collect_sorted_rows(releases.filter_valid_releases(summaries_df)) == [
        (1, 2, 4, "gl_x,al_x", 70, 5, 1, 1, -0.5, -2.0, 0.3),
        (2, 0, 0, "", 0, 0, 0, 0, -0.5, -2.0, 0.3),
    ]


def test_load_results_reports_missing_and_invalid_files(spark, archive, tmp_path):
    archive.write.parquet(str(tmp_path / "archive_files.parquet"))
    load_results(spark, str(tmp_path), str(tmp_path / "out"))
    rejected_df = spark.read.parquet(
        str(tmp_path / "out" / "reports" / "refused_releases")
    )
    assert collect_sorted_rows(rejected_df) == [
        (3, "centroids.json"),
        *((4, name) for name in sorted(VALID_FILES)),
    ]


def test_clusters_are_sorted_numerically(archive):
    assert collect_sorted_rows(catalog.published_clusters(archive)) == [
        (1, 2, 1, 2, 3, 75.0, 0, 3),
        (1, 10, 2, 2, 1, 25.0, None, None),
    ]
    means_df = catalog.published_means(archive)
    assert (means_df.count(), collect_sorted_rows(means_df.where("mean != 0"))) == (
        32,
        [(1, 10, 2, "al_y", 2.5)],
    )


def test_pagination_preserves_stored_order_and_stops_at_last_record(archive):
    pages = {f"page {page}": PageRequest(page, 2) for page in (1, 2, 3, 4, 10**12)}
    pages["resting"] = PageRequest(
        2, 2, AnomalyFilter(cluster=0, activity=0, min_score=0.9)
    )
    records_df = catalog.anomaly_pages(archive, pages)
    assert collect_sorted_rows(
        records_df, "request", "match_no", "subject", "matched", "total_anomalies"
    ) == [
        *((f"page {1 + i // 2}", i + 1, f"wéarer{i}", 5, 70) for i in range(5)),
        ("resting", 3, "wéarer4", 3, 70),
    ]


@pytest.mark.parametrize("page, size", [(0, 50), (1, 0), (1, 201)])
def test_invalid_page_requests_are_rejected(page, size):
    with pytest.raises(ValueError):
        PageRequest(page, size)
