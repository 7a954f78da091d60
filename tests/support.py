"""Helpers for comparing results and building small inputs."""

import math
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow as pa

from stridemill.sources.tables import SCHEMAS


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def run_queries(spark, data_dir: str, queries) -> dict:
    """Run small queries concurrently for speed and return a mapping from each query to its completed future."""
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for query in queries
        }


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert [_normalize_type(field.type) for field in actual.schema] == [
        _normalize_type(field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect the rows of a DataFrame as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def to_matrix(table: pa.Table, columns) -> np.ndarray:
    """Stack the given table columns into a 2D NumPy array."""
    return np.column_stack([table[name].to_numpy() for name in columns])


def create_points_df(spark, points, ids=None, id_column="reading_id"):
    """Return a DataFrame of points with an ID column, and its coordinate column names (``x0``, ``x1``, ...)."""
    points = np.asarray(points, float).reshape(len(points), -1)
    columns = {f"x{i}": values for i, values in enumerate(points.T)}
    ids = np.arange(len(points)) if ids is None else ids
    return spark.createDataFrame(pa.table({id_column: ids, **columns})), list(columns)


def get_physical_plan(df) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_type(data_type: pa.DataType):
    return (
        [_normalize_type(data_type.value_type)]
        if pa.types.is_list(data_type)
        else str(data_type).replace(" not null", "")
    )


def _sorted_rows(table: pa.Table) -> list[dict]:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _is_close(got, wanted) -> bool:
    if isinstance(got, dict) and isinstance(wanted, dict):
        return _is_close(list(got.values()), list(wanted.values()))
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
