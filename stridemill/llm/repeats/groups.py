"""Find maximal repeats of any length, each with all its occurrences."""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridemill.llm.batches import slice_batches_by_key
from stridemill.llm.corpus import materialize
from stridemill.llm.expressions import let
from stridemill.llm.repeats.intervals import find_maximal_repeats
from stridemill.llm.repeats.pieces import (
    SKEW_THRESHOLD_RUNS,
    POSITION_KEY,
    ROW_KEY,
    extract_pieces,
    deduplicate_pieces,
    assign_row_keys,
    find_candidate_runs,
)

_GROUP_KEY = ["first_doc", "first_twin", "first_start", "length"]
_MEMBERS_SCHEMA = "piece binary, offset bigint, first_doc bigint, first_twin bigint, first_start bigint, length bigint"
_ROWS_PER_BATCH = 1 << 16


def repeat_groups(
    docs: DataFrame, length: int = 100, crowded_runs: int = SKEW_THRESHOLD_RUNS
) -> DataFrame:
    """Return one row per occurrence of a maximal repeat: ``group_id, length, doc_id, start, is_first``, in UTF-8 bytes.

    A group holds all occurrences of a substring of at least ``length`` bytes that cannot be extended
    in either direction without losing an occurrence. Every repeated ``length``-byte substring is contained
    in a group with exactly the same occurrences. Rows are ordered as for :func:`remove_repeats`.
    """
    texts = assign_row_keys(docs)
    candidate_runs = find_candidate_runs(texts, length, fold_periods=False)
    pieces = materialize(
        extract_pieces(texts, candidate_runs, length, crowded_runs, merge=False)
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_key(batches, "anchor", "piece"):
            for repeats in find_maximal_repeats(batch, length):
                for i in range(0, len(repeats.piece), _ROWS_PER_BATCH):
                    piece, offset, size, earliest_piece, earliest_offset = (
                        values[i : i + _ROWS_PER_BATCH] for values in repeats
                    )
                    doc, twin, start = (
                        batch[name].to_numpy()[earliest_piece] for name in POSITION_KEY
                    )
                    columns = [
                        batch["piece"].take(piece),
                        offset,
                        doc,
                        twin,
                        start + earliest_offset,
                        size,
                    ]
                    yield pa.record_batch(columns, ["piece", "offset", *_GROUP_KEY])

    members = pieces.join(
        materialize(
            deduplicate_pieces(pieces).mapInArrow(scan_partition, _MEMBERS_SCHEMA)
        ),
        "piece",
    )
    occurrences = materialize(
        members.select(
            *_GROUP_KEY, *ROW_KEY, (F.col("start") + F.col("offset")).alias("start")
        )
    )
    maximal_repeats = (
        _extend_repeats(_merge_overlapping_repeats(occurrences), texts, 2 * length)
        .distinct()
        .join(texts.select(*ROW_KEY, "doc_id"), ROW_KEY)
    )
    is_first = (F.array(*POSITION_KEY) == F.array(*_GROUP_KEY[:3])).alias("is_first")
    return maximal_repeats.select(
        F.xxhash64(*_GROUP_KEY).alias("group_id"), "length", "doc_id", "start", is_first
    )


def _merge_overlapping_repeats(occurrences: DataFrame) -> DataFrame:
    """Merge fragments of a repeat split across pieces: those that overlap and have the same relative occurrence offsets."""
    layout_hash = F.bit_xor(
        F.xxhash64(*ROW_KEY, F.col("start") - F.col("first_start"))
    ).alias("layout")
    partition_keys = ["first_doc", "first_twin", "layout"]
    window = Window.partitionBy(*partition_keys).orderBy("first_start", "length")
    end = F.col("first_start") + F.col("length")
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    fragments = occurrences.groupBy(*_GROUP_KEY).agg(layout_hash)
    fragments = fragments.withColumn(
        "opens", F.col("first_start") > F.coalesce(prev_max_end, F.lit(-1))
    )
    fragments = fragments.withColumn("chain", F.count_if("opens").over(window))
    merged_length = F.max(end).over(
        Window.partitionBy(*partition_keys, "chain")
    ) - F.col("first_start")
    merged = materialize(
        fragments.withColumn("whole", merged_length)
        .where("opens")
        .select(*_GROUP_KEY, "whole")
    )
    return materialize(
        occurrences.join(merged, _GROUP_KEY)
        .withColumn("length", F.col("whole"))
        .drop("whole")
    )


def _extend_repeats(
    occurrences: DataFrame, texts: DataFrame, context_size: int
) -> DataFrame:
    """Extend each group over the adjacent bytes shared by all its occurrences, widening the context each iteration.

    This is needed when a repeat spans a passage that has additional occurrences elsewhere.
    """
    before = F.col("before")
    after = F.col("after")
    finished = []
    updates = {name: F.col(name) - before for name in ("first_start", "start")}
    updates["length"] = before + F.col("length") + after
    while True:
        contexts = _with_context_bytes(occurrences, texts, context_size).groupBy(
            *_GROUP_KEY
        )
        extensions = materialize(
            contexts.agg(
                *(
                    _common_prefix_length(side).alias(side)
                    for side in ("before", "after")
                )
            )
        )
        extended = occurrences.join(extensions, _GROUP_KEY).withColumns(
            {**updates, "open": F.greatest(before, after) == context_size}
        )
        extended = materialize(extended.drop("before", "after").distinct())
        finished.append(extended.where(~F.col("open")).drop("open"))
        occurrences = extended.where("open").drop("open")
        context_size = min(8 * context_size, 1 << 20)
        if occurrences.isEmpty():
            return reduce(DataFrame.unionByName, finished)


def _with_context_bytes(
    occurrences: DataFrame, texts: DataFrame, context_size: int
) -> DataFrame:
    """Return the bytes ``before`` and ``after`` each occurrence as hex, with ``before`` reversed so both read outward."""

    def extract_context(content: Column, span: Column) -> Column:
        before_size = F.least(span["start"], F.lit(context_size))
        before = F.reverse(
            F.hex(F.substring(content, span["start"] - before_size + 1, before_size))
        )
        after = F.hex(
            F.substring(content, span["start"] + span["length"] + 1, context_size)
        )
        return F.struct(
            *(span[name].alias(name) for name in _GROUP_KEY),
            before.alias("before"),
            after.alias("after")
        )

    spans_by_row = occurrences.groupBy(*ROW_KEY).agg(
        F.collect_list(F.struct(*_GROUP_KEY, "start")).alias("found")
    )
    contexts = let(
        F.col("content"),
        lambda content: F.transform(
            "found", lambda span: extract_context(content, span)
        ),
    )
    return texts.join(spans_by_row, ROW_KEY).select(F.inline(contexts))


def _common_prefix_length(hex_column: str) -> Column:
    """Aggregate hex strings to their common prefix length in bytes. Comparing the min and max strings is sufficient."""
    matches = F.zip_with(
        F.split(F.min(hex_column), ""),
        F.split(F.max(hex_column), ""),
        lambda low, high: low.eqNullSafe(high),
    )
    return F.floor((F.array_position(F.array_append(matches, False), False) - 1) / 2)
