"""Corpus table readers and DataFrame transformations shared by several operators."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridemill.frames import repartition_if_small
from stridemill.operators.ranking import with_row_number
from stridemill.workspace import materialize_columns

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_SCHEMA = "item_id bigint, text string"

MAX_BROADCAST_KEYS = 500_000

_POSITIONS_PER_BLOCK = 1024
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents in ``data_dir``, repartitioning a small corpus if it has fewer files than there are cores."""
    docs = spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir}/documents.parquet")
    return (
        repartition_if_small(docs, "doc_id")
        if len(docs._jdf.inputFiles()) < spark.sparkContext.defaultParallelism
        else docs
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items in ``data_dir``, which must not appear in training data."""
    return spark.read.schema(BENCHMARK_SCHEMA).parquet(f"{data_dir}/benchmark.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def shields_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator so its ``_``-prefixed temporary columns cannot collide with input columns.

    Input columns with that prefix are renamed for the call and restored afterwards.
    """

    @wraps(operator)
    def wrapper(docs: DataFrame, *args, **kwargs) -> DataFrame:
        temp_names = {
            name: f"c{uuid.uuid4().hex}"
            for name in docs.columns
            if name.startswith("_")
        }
        result_df = operator(docs.withColumnsRenamed(temp_names), *args, **kwargs)
        return result_df.withColumnsRenamed(
            {temp_name: name for name, temp_name in temp_names.items()}
        )

    return wrapper


def with_updated_text(docs: DataFrame, new_text: Column) -> DataFrame:
    """Replace ``text`` where ``new_text`` is not null, and update ``n_chars`` if that column exists."""
    updates = {
        "text": F.coalesce(new_text, "text"),
        "n_chars": F.coalesce(F.length(new_text), "n_chars"),
    }
    return docs.withColumns(
        {name: value for name, value in updates.items() if name in docs.columns}
    )


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared directory and have Spark clean up shuffle files that are no longer needed."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_columns(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_keys_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``keys_df`` is small enough. Larger tables use a shuffle join.

    Triggers a count, and expects a materialized table with only a few numeric columns.
    """
    return F.broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def with_row_numbers(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    group_bound: int,
) -> DataFrame:
    """Add ``number``, the 1-based row number within each group. Rows that tie on ``order_by`` must be interchangeable.

    The source partition id breaks ties, so even a very large group of equal rows is split across tasks.
    """
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    return with_row_number(
        tagged_df, "number", [*order_by, "_origin"], partition_by, group_bound
    ).drop("_origin")


def with_running_totals(
    df: DataFrame, position: Column, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum of each amount over all rows whose integer ``position`` is at most the current row's.

    Rows are pre-aggregated in blocks of adjacent positions, so the single-partition window sees only one row per block.
    """
    blocked_df = df.withColumns(
        {"_position": position, "_block": F.floor(position / _POSITIONS_PER_BLOCK)}
    )
    block_totals_df = blocked_df.groupBy("_block").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    block_offsets = {
        f"_before_{name}": F.sum(name).over(Window.orderBy("_block")) - F.col(name)
        for name in amounts
    }
    block_window = Window.partitionBy("_block").orderBy("_position")
    running_totals = {
        name: F.sum(amount).over(block_window) + F.col(f"_before_{name}")
        for name, amount in amounts.items()
    }
    joined_df = blocked_df.join(
        block_totals_df.withColumns(block_offsets).drop(*amounts), "_block"
    )
    return joined_df.withColumns(running_totals).drop(
        "_block", "_position", *block_offsets
    )
