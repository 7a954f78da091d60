"""Streams give the batch answer whatever the arrival order, and survive stops and replays."""

import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from stridemill.errors import IncompleteModelError, LostOutputError
from stridemill.queries import intake_sql, live, live_sql, serving_sql
from stridemill.streaming.job import STATE_SETTINGS
from stridemill.streaming.sinks import KeyedTable
from tests.support import assert_same_table, collect_sorted_rows, run_sql

JOBS = {
    live.stream_ingest_uploads: ("csv_uploads", intake_sql.RAW_TABLE),
    live.stream_detector_flags: ("readings", live_sql.DETECTOR_FLAGS),
    live.stream_cluster_profiles: ("readings", live_sql.CLUSTER_SUMMARIES),
    live.stream_predict_requests: ("score_requests", serving_sql.PREDICTIONS),
    live.stream_hourly_alerts: ("score_requests", live_sql.HOURLY_ALERTS),
    live.stream_fence_drift: ("score_requests", live_sql.DAILY_FENCE_DRIFT),
    live.stream_subject_status: ("score_requests", live_sql.LATEST_PER_SUBJECT),
}


@pytest.fixture
def inbox(small_dir, tmp_path):
    """A data folder with the deployed model, into which a test delivers files."""
    folder = tmp_path / "data"
    for table in ("csv_uploads", "readings", "score_requests"):
        (folder / f"{table}.parquet").mkdir(parents=True)
    for model in Path(small_dir).glob("model_*.parquet"):
        shutil.copyfile(model, folder / model.name)
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_shuffled_arrival_with_a_crash_gives_the_batch_answer(
    spark, configure, small_dir, inbox, tmp_path, job
):
    configure({"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"})
    name, statement = JOBS[job]
    table = pq.read_table(f"{small_dir}/{name}.parquet")
    first, second = np.array_split(np.random.default_rng(0).permutation(len(table)), 2)
    if name == "score_requests":
        second = np.concatenate([second, first[::3], np.full(len(table), second[0])])

    def run():
        return job(spark, str(inbox), str(tmp_path / "out"))

    assert run().isEmpty()
    for part, rows in enumerate((first, second)):
        pq.write_table(table.take(rows), inbox / f"{name}.parquet" / f"{part}.parquet")
        run()
    # Without its commit record, the last batch looks as if the job had died just after writing it.
    for record in (tmp_path / "out" / "checkpoint" / "commits").glob("*1*"):
        record.unlink()
    assert_same_table(run().toArrow(), run_sql(small_dir, statement))
    assert not list(tmp_path.rglob("_SUCCESS"))


@pytest.mark.parametrize("lost", ["batch=0", "_commits"])
def test_a_lost_batch_is_an_error_and_not_an_empty_table(
    spark, small_dir, tmp_path, lost
):
    assert not live.stream_predict_requests(spark, small_dir, str(tmp_path)).isEmpty()
    shutil.rmtree(tmp_path / "predictions" / lost)
    with pytest.raises(LostOutputError):
        live.stream_predict_requests(spark, small_dir, str(tmp_path))


def test_what_is_turned_away_is_kept_with_its_reason(spark, data_dir, tmp_path):
    live.stream_predict_requests(spark, data_dir, str(tmp_path / "requests"))
    rejected = spark.read.parquet(str(tmp_path / "requests" / "rejected")).drop("batch")
    expected = f"SELECT request_id, reject_reason FROM ({serving_sql.REQUEST_VALIDATION}) WHERE NOT is_valid"
    assert_same_table(rejected.toArrow(), run_sql(data_dir, expected))

    live.stream_ingest_uploads(spark, data_dir, str(tmp_path / "uploads"))
    refused = spark.read.parquet(str(tmp_path / "uploads" / "refused")).drop("batch")
    assert_same_table(
        refused.toArrow(),
        run_sql(data_dir, f"FROM ({intake_sql.HEADER_VALIDATION}) WHERE NOT accepted"),
    )


def test_state_is_kept_in_rocksdb_and_the_session_is_left_as_it_was(
    spark, small_dir, tmp_path
):
    live.stream_subject_status(spark, small_dir, str(tmp_path))
    assert list((tmp_path / "checkpoint" / "state").rglob("*.changelog"))
    assert [spark.conf.get(key, None) for key in STATE_SETTINGS] == [None, None]


def test_an_incomplete_model_fails_before_the_stream_starts(spark, inbox, tmp_path):
    fences = inbox / "model_fences.parquet"
    pq.write_table(pq.read_table(fences).slice(1), fences)
    with pytest.raises(IncompleteModelError, match="model_fences"):
        live.stream_predict_requests(spark, str(inbox), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_a_keyed_table_upserts_through_replays_and_prunes_only_what_its_own_run_wrote(
    spark, tmp_path
):
    table = KeyedTable("t", ["key"], snapshot_every=3)
    path = str(tmp_path)
    expected = {}
    for batch in (0, 1, 2, 2, 3, 3, 4, 5, 6):
        table = replace(table) if batch == 1 else table
        changes = {"always": batch, None: -batch, f"only {batch}": batch}
        table.write(
            spark.createDataFrame(list(changes.items()), "key string, value int"),
            path,
            batch,
        )
        expected |= changes
        found = collect_sorted_rows(table.read(spark, path))
        assert (len(found), dict(found)) == (len(expected), expected)
    left = ["changes-4", "changes-5", "snapshot-0", "snapshot-3", "snapshot-6"]
    assert sorted(folder.name for folder in tmp_path.glob("*-*")) == left

    (tmp_path / "_commits" / "6.json").unlink()
    assert dict(collect_sorted_rows(table.read(spark, path)))["always"] == 5
