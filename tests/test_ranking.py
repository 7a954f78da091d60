"""Tests for row numbers, running totals and crosstabs on the small- and large-input code paths."""

import pytest
from pyspark.sql import functions as F

from stridemill import frames
from stridemill.operators import ranking, summaries
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where one group holds half the rows and another has a null key."""
    group_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 = 0 THEN NULL ELSE string(id % 40) END AS g"
    return spark.range(3000, numPartitions=5).selectExpr(
        "id", group_expr, "id * 7919 % 50 AS score"
    )


@pytest.fixture
def many_slices(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.parametrize("by", [(), ("g",)])
def test_partitioned_row_numbers_match_window_function(skewed, many_slices, by):
    order_by = [F.desc("score"), "id"]
    windowed_df = ranking.with_row_number(skewed, "p", order_by, by, group_bound=3000)
    partitioned_df = ranking.with_row_number(
        skewed, "p", order_by, by, group_bound=10**12
    )
    assert partitioned_df.columns == windowed_df.columns
    assert collect_sorted_rows(partitioned_df) == collect_sorted_rows(windowed_df)


def test_group_exceeding_window_limit_is_partitioned(skewed, many_slices, monkeypatch):
    assert "_slice" not in get_physical_plan(
        ranking.with_row_number(skewed, "p", ["id"], ["g"])
    )
    monkeypatch.setattr(ranking, "WINDOW_ROWS", 1499)
    assert "_slice" in get_physical_plan(
        ranking.with_row_number(skewed, "p", ["id"], ["g"])
    )


def test_running_total_accumulates_across_partitions(spark, many_slices):
    totals_df = ranking.with_running_total(spark.range(500), F.col("id"), ["id"])
    assert collect_sorted_rows(totals_df) == [
        (i, i * (i + 1) // 2, 499 * 500 // 2) for i in range(500)
    ]


def test_top_per_group_applies_limit_before_shuffle(skewed):
    top_df = ranking.top_per_group(skewed, ["g"], ["id"], 2)
    assert collect_sorted_rows(top_df.where("g = 'hot'"), "rank_no", "id") == [
        (1, 0),
        (2, 2),
    ]
    assert "Partial" in get_physical_plan(top_df)


def test_percentages_round_half_up(spark):
    counts_df = spark.createDataFrame([("a", 201), ("b", 19799)], "g string, n bigint")
    assert collect_sorted_rows(ranking.with_percentage(counts_df), "pct") == [
        (1.01,),
        (99.0,),
    ]


@pytest.mark.parametrize("large", [False, True])
def test_crosstab_fills_missing_combinations_with_zero(spark, monkeypatch, large):
    if large:
        monkeypatch.setattr(summaries, "LABELS_PER_BLOCK", 2)
        monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    pairs = [(0, "a"), (0, "a"), (1, "A"), (2, " a"), (None, "a"), (7, None), (9, "a")]
    result_df = summaries.crosstab(
        spark.createDataFrame(pairs, "activity int, subject string"),
        "activity",
        "subject",
    )
    expected = {
        (activity, subject): pairs.count((activity, subject))
        for activity, _ in pairs
        for _, subject in pairs
    }
    assert result_df.count() == len(expected)
    assert {
        (activity, subject): n for activity, subject, n in result_df.collect()
    } == expected
