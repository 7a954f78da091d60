"""DataFrame helpers shared by all operators, including size checks for collecting and broadcasting."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stridemill.errors import SizeLimitExceededError
from stridemill.functions.numeric import quoted
from stridemill.layout import READING_ID

BROADCAST_ROWS = 50_000
BYTES_PER_CORE = 8 << 20
# For tables with one row per reading. Snappy, Spark's default, barely compresses measurements, as numbers or text.
COMPACT_CODEC = "zstd"


def with_expressions(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expression strings in a single projection."""
    return rows.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def with_pushdown_barrier(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns, blocking predicate pushdown so downstream filters do not recompute them.

    Catalyst pushes a filter below a projection by copying the projected expressions into it. It
    cannot push one below a generator, so the columns are produced by a one-row ``inline``.
    """
    struct_col = F.struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = [quoted(name) for name in rows.columns if name not in columns]
    return rows.select(*passthrough_cols, struct_col.alias("_once")).select(
        *passthrough_cols, F.inline(F.array("_once"))
    )


def repartition_if_small(rows: DataFrame, key: str | Column = READING_ID) -> DataFrame:
    """Repartition a small input across all cores by its unique ``key``, ahead of expensive per-row work.

    A Parquet row group is read by one task, so a small table may use only a few cores regardless
    of its split count. Streaming inputs and inputs large enough to use every core are returned unchanged.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or input_bytes(rows) >= num_cores * BYTES_PER_CORE:
        return rows
    return rows.repartition(num_cores, key)


def input_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate, in bytes, for the largest source of ``rows``. Does not trigger a job."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a small DataFrame as an Arrow table, raising if it has more than ``max_rows`` rows."""
    table = rows.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise SizeLimitExceededError(f"{description} has more than {max_rows:,} rows")
    return table


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is small enough. Larger tables use a shuffle join, where AQE handles skew."""
    return F.broadcast(df) if row_count <= BROADCAST_ROWS else df


def null_safe_join(
    rows: DataFrame, groups_df: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group values back to ``rows`` using null-safe equality on the join keys."""
    key_aliases = {name: f"_group_{name}" for name in by}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return rows.join(
        groups_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model parameters. Reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def table_writer(rows: DataFrame, codec: str | None = None) -> DataFrameWriter:
    """Return a writer with Parquet dictionary encoding disabled for doubles, since measurements rarely repeat."""
    path_templates = {"double": "{}", "array<double>": "{}.list.element"}
    double_paths = [
        path_templates[dtype].format(name)
        for name, dtype in rows.dtypes
        if dtype in path_templates
    ]
    writer = rows.write.options(
        **{f"parquet.enable.dictionary#{path}": "false" for path in double_paths}
    )
    return writer.option("compression", codec) if codec else writer


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
