"""Test score blending, anomaly flagging and reporting on precomputed scores."""

import numpy as np
import pytest

from stridemill.operators import anomalies
from stridemill.operators.anomalies import AnomalyFilter
from stridemill.queries import anomalies as queries
from stridemill.queries.anomalies_sql import BLENDED_SCORES
from tests.support import collect_sorted_rows, run_sql


def flagged(spark, scores):
    rows = [(i, *pair) for i, pair in enumerate(scores)]
    blended_df = anomalies.blend_scores(
        spark.createDataFrame(
            rows, "reading_id bigint, iso_score double, lof_score double"
        )
    )
    thresholds = anomalies.fit_thresholds(blended_df)
    return (
        anomalies.flag_anomalies(blended_df, thresholds.combined_threshold),
        thresholds,
    )


@pytest.fixture(scope="module")
def triage(spark):
    rows = [
        (0, 0.8, 1, 3, True),
        (1, 0.6, 0, 3, True),
        (2, 0.8, 1, 0, True),
        (3, 0.81, 0, 0, True),
        (4, 0.1, 0, 0, False),
    ]
    schema = "reading_id bigint, anomaly_score double, cluster_id bigint, activity int, is_anomaly boolean"
    return spark.createDataFrame(rows, schema)


def test_flags_top_five_percent_of_anomaly_scores(spark):
    flagged_df, thresholds = flagged(spark, [(-i / 100, -1.0 - i) for i in range(101)])
    assert thresholds == pytest.approx((-0.95, -96, 0.95))
    assert collect_sorted_rows(flagged_df.where("is_anomaly"), "reading_id") == [
        (i,) for i in range(96, 101)
    ]
    assert collect_sorted_rows(anomalies.summarize(flagged_df, thresholds))[0][3:] == (
        101,
        5,
        4.95,
    )
    assert collect_sorted_rows(
        anomalies.compute_detector_agreement(flagged_df, thresholds)
    ) == [(False,) * 3 + (96, 95.05), (True,) * 3 + (5, 4.95)]


def test_identical_scores_produce_no_anomalies(spark):
    flagged_df, _ = flagged(spark, [(-0.5, -1.0)] * 30)
    assert set(collect_sorted_rows(flagged_df, "anomaly_score", "is_anomaly")) == {
        (1.0, False)
    }
    assert anomalies.get_top_anomalies(flagged_df).isEmpty()


def test_top_anomalies_are_ranked_and_report_total_before_limit(triage):
    assert collect_sorted_rows(
        anomalies.get_top_anomalies(triage, 2),
        "rank_no",
        "reading_id",
        "total_anomalies",
    ) == [(1, 3, 4), (2, 0, 4)]


@pytest.mark.parametrize(
    "wanted, ids",
    [
        (AnomalyFilter(), [3, 0, 2, 1]),
        (AnomalyFilter(cluster=0), [3, 1]),
        (AnomalyFilter(activity=0), [3, 2]),
        (AnomalyFilter(min_score=0.8), [3, 0, 2]),
        (AnomalyFilter(cluster=1, activity=3, min_score=0.9), []),
    ],
)
def test_search_filters(triage, wanted, ids):
    actual = collect_sorted_rows(
        anomalies.search(triage, wanted),
        "rank_no",
        "reading_id",
        "matched",
        "total_anomalies",
    )
    assert actual == [
        (rank, reading_id, len(ids), 4) for rank, reading_id in enumerate(ids, start=1)
    ]


@pytest.mark.parametrize("score", [-0.1, 1.1, float("nan")])
def test_rejects_out_of_range_min_score(score):
    with pytest.raises(ValueError, match="min_score"):
        AnomalyFilter(min_score=score)


def test_score_on_threshold_gets_lower_severity(triage):
    actual = collect_sorted_rows(
        anomalies.with_severity(triage.where("reading_id IN (1, 2, 3)")),
        "score_pct",
        "severity",
    )
    assert actual == [(60, "low"), (80, "medium"), (81, "high")]


def test_approximate_thresholds_are_within_rank_error(spark, data_dir):
    scores = run_sql(data_dir, BLENDED_SCORES)
    actual = {
        name: values
        for name, *values in queries.anomaly_thresholds_approx(
            spark, data_dir
        ).collect()
    }
    quantile_specs = [
        ("iso", "iso_score", 0.05),
        ("lof", "lof_score", 0.05),
        ("combined", "anomaly_score", 0.95),
    ]
    for name, column, p in quantile_specs:
        lo, hi = np.quantile(scores[column], [p - 0.01, p + 0.01])
        assert actual[name][0] == len(scores) and lo <= actual[name][1] <= hi
