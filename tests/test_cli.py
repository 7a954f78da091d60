"""Test the CLI end to end, from CSV input to predictions."""

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from stridemill.cli import QUERIES, main
from stridemill.queries.serving_sql import PREDICTIONS
from tests.support import run_sql

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def recording(small_dir, tmp_path):
    readings = pq.read_table(f"{small_dir}/readings.parquet").rename_columns(
        {"activity": "Activity", "al_x": "alx"}
    )
    pyarrow.csv.write_csv(readings, tmp_path / "recording.csv")
    return str(tmp_path / "recording.csv")


def test_analyze_then_predict(recording, small_dir, tmp_path, capsys):
    assert (
        main(
            [
                "analyze",
                recording,
                str(tmp_path / "study"),
                "--minimum-rows",
                "100",
                "--k",
                "2",
                "4",
            ]
        )
        == 0
    )
    assert "top_activity" in capsys.readouterr().out
    assert (
        main(
            [
                "predict",
                str(tmp_path / "study" / "export"),
                small_dir,
                str(tmp_path / "answers"),
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.startswith(
        f"{len(run_sql(small_dir, PREDICTIONS))} predictions"
    )


def test_validation_failure_prints_error_and_returns_nonzero_exit_code(
    recording, tmp_path, capsys
):
    assert main(["analyze", recording, str(tmp_path / "study"), "--own-headers"]) == 1
    assert "more than 1,000,000 are needed" in capsys.readouterr().err


def test_lists_queries_and_saves_query_results(small_dir, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    main(["query", "row_count_gate", small_dir, "--save", str(tmp_path / "gate")])
    assert pq.read_table(tmp_path / "gate")["passed"].to_pylist() == [False]
