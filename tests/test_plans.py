"""Tests for physical plan properties that determine how the queries scale to large inputs."""

import re

import numpy as np
import pytest

from stridemill import frames, workspace
from stridemill.errors import SizeLimitExceededError
from stridemill.layout import CHANNELS
from stridemill.operators.scoring import ServingModel, score_readings
from stridemill.queries import (
    archive,
    detectors,
    exploration,
    intake,
    preparation,
    segments,
    tracking,
)
from stridemill.queries.inputs import clean_readings, validated_requests
from stridemill.sources.tables import read_table
from tests.support import get_physical_plan


@pytest.fixture
def large_input(monkeypatch):
    """Treat the sample tables as large enough to use every core without repartitioning."""
    monkeypatch.setattr(frames, "BYTES_PER_CORE", 0)


@pytest.mark.parametrize(
    "query",
    [
        intake.check_csv_headers,
        preparation.apply_stored_features,
        detectors.isolation_scores,
        detectors.lof_scores,
        detectors.spikes_hidden_by_clipping,
    ],
)
def test_row_wise_queries_do_not_shuffle(spark, small_dir, large_input, query):
    plan = get_physical_plan(query(spark, small_dir))
    assert "Exchange" not in plan and plan.count("FileScan") == 1


@pytest.mark.parametrize(
    "query",
    [
        intake.missing_value_counts,
        exploration.activity_distribution,
        segments.cluster_cost,
        segments.centroid_drift,
        segments.assignment_agreement,
        archive.page_anomalies,
        tracking.best_run,
    ],
)
def test_summary_queries_scan_once_without_cross_joins(spark, small_dir, query):
    result_df = query(spark, small_dir)
    result_df.collect()
    final_plan = re.sub(
        r"(?ms)^([ :]*)\+- == Initial Plan ==\n(\1 .*?\n)*",
        "",
        get_physical_plan(result_df),
    )
    assert final_plan.count("FileScan") == 1
    assert "CartesianProduct" not in final_plan and "NestedLoop" not in final_plan


def test_request_bodies_are_never_shuffled(spark, small_dir, capsys):
    validated_requests(spark, small_dir).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert len(shuffle_inputs) == 1 and "body" not in shuffle_inputs[0]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    assert "EqualTo(algo,KMeans)" in get_physical_plan(
        tracking.best_silhouette_run(spark, small_dir)
    )
    assert "In(file_name" in get_physical_plan(archive.list_clusters(spark, small_dir))
    assert "struct<upload_id:bigint,file_text:string>" in get_physical_plan(
        intake.check_csv_headers(spark, small_dir)
    )


def test_codegen_for_fifteen_centroids_stays_within_jit_limit(
    spark, small_dir, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    centroids = dict(enumerate(np.random.default_rng(0).random((15, 16))))
    model = ServingModel(dict.fromkeys(CHANNELS, (-9, 9)), centroids, 0.5)
    stages = (
        score_readings(clean_readings(spark, small_dir), model)
        ._jdf.queryExecution()
        .debug()
        .codegenToSeq()
    )
    assert (
        0
        < max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))
        <= 8000
    )


def test_small_input_is_repartitioned_to_default_parallelism(spark, small_dir):
    repartitioned_df = frames.repartition_if_small(clean_readings(spark, small_dir))
    assert (
        repartitioned_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    )


def test_broadcast_and_collect_respect_row_limits(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(10)
    for count, expected in [
        (frames.BROADCAST_ROWS, True),
        (frames.BROADCAST_ROWS + 1, False),
    ]:
        assert (
            "Broadcast"
            in get_physical_plan(df.join(frames.broadcast_if_small(df, count), "id"))
        ) == expected
    assert frames.collect_bounded(df, 10, "ten").num_rows == 10
    with pytest.raises(SizeLimitExceededError, match="more than 9 rows"):
        frames.collect_bounded(df, 9, "ten")


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_SETTING)
    assert workspace.scratch_path(spark, "x").startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in file
        for file in workspace.materialize_columns(spark.range(3)).inputFiles()
    )
    assert (
        "ReliableCheckpointRDD"
        in workspace.materialize(spark.range(3)).rdd.toDebugString().decode()
    )


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(workspace, "CHECKPOINT_SETTING", "not.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        workspace.shared_folder(spark)
