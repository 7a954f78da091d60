"""Deduplicate repeated substrings, keeping only the first occurrence."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridemill.llm.batches import (
    binary_array,
    flatten_bytes,
    list_array,
    sizes_to_offsets,
    get_value_lengths,
    slice_batches,
    slice_batches_by_key,
)
from stridemill.llm.repeats.intervals import find_maximal_repeats
from stridemill.llm.repeats.pieces import (
    SKEW_THRESHOLD_RUNS,
    ROW_KEY,
    extract_pieces,
    deduplicate_pieces,
    assign_row_keys,
    find_candidate_runs,
)
from stridemill.llm.words import find_true_runs

_FIRST_OCCURRENCES_SCHEMA = "doc bigint, twin bigint, start bigint, n_windows bigint"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeats(
    docs: DataFrame, length: int = 100, skew_threshold: int = SKEW_THRESHOLD_RUNS
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, maximal ``removed`` byte ranges and ``kept`` bytes.

    A byte is removed if it is part of a ``length``-byte substring that also starts earlier, either in a
    document with a smaller id or in the same document. Matching uses the original input, and a range can
    end mid-character. Null text is treated as empty and null ids sort first. Rows that share an id are
    ordered by a hash of their text, so the second of two identical rows has its text removed.

    Only the earliest copy of a piece can contain a first occurrence. Tasks therefore report which candidate
    windows to keep, which avoids sending a result back to every copy of a frequent passage.
    """
    texts = assign_row_keys(docs)
    candidate_runs = find_candidate_runs(texts, length, fold_periods=True)

    def find_first_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _find_first_occurrence_windows(pieces, length)
            for pieces in slice_batches_by_key(batches, "anchor", "piece")
        )

    def remove_partition_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _remove_batch_repeats(batch, length)
            for batch in slice_batches(batches, "content")
        )

    first_occurrences = deduplicate_pieces(
        extract_pieces(texts, candidate_runs, length, skew_threshold, merge=True)
    ).mapInArrow(find_first_occurrences, _FIRST_OCCURRENCES_SCHEMA)
    deltas = candidate_runs.select(
        *first_occurrences.columns, F.lit(1).alias("change")
    ).union(first_occurrences.withColumn("change", F.lit(-1)))
    runs_by_row = deltas.groupBy(*ROW_KEY).agg(
        F.collect_list(F.struct("start", "n_windows", "change")).alias("runs")
    )
    return texts.join(runs_by_row, ROW_KEY, "left").mapInArrow(
        remove_partition_repeats, _RESULT_SCHEMA
    )


def _find_first_occurrence_windows(
    pieces: pa.RecordBatch, length: int
) -> pa.RecordBatch:
    """Find runs of windows in each piece's earliest copy that are not in a later occurrence of a maximal repeat."""
    offsets = sizes_to_offsets(get_value_lengths(pieces["piece"]) - length + 1)
    coverage_deltas = np.zeros(offsets[-1] + 1, np.int64)
    for repeats in find_maximal_repeats(pieces, length):
        is_duplicate = (repeats.piece != repeats.earliest_piece) | (
            repeats.offset != repeats.earliest_offset
        )
        starts = offsets[repeats.piece[is_duplicate]] + repeats.offset[is_duplicate]
        np.add.at(coverage_deltas, starts, 1)
        np.add.at(
            coverage_deltas, starts + repeats.length[is_duplicate] - length + 1, -1
        )
    starts, ends = find_true_runs(np.cumsum(coverage_deltas[:-1]) == 0, offsets)
    piece_indices = np.searchsorted(offsets, starts, "right") - 1
    position_columns = {
        "start": pieces["start"].to_numpy()[piece_indices]
        + starts
        - offsets[piece_indices],
        "n_windows": ends - starts,
    }
    return pa.record_batch(
        {
            **{name: pieces[name].take(piece_indices) for name in ROW_KEY},
            **position_columns,
        }
    )


def _remove_batch_repeats(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    data, offsets = flatten_bytes(batch["content"])
    run_starts, n_windows, deltas = (
        field.to_numpy() for field in batch["runs"].flatten().flatten()
    )
    starts = offsets[pc.list_parent_indices(batch["runs"]).to_numpy()] + run_starts
    starts, ends = find_true_runs(
        _coverage_mask(len(data), starts, starts + n_windows, deltas), offsets
    )
    is_removed = _coverage_mask(
        len(data), starts, ends + length - 1, np.ones_like(starts)
    )
    starts, ends = find_true_runs(is_removed, offsets)

    span_offsets = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    remaining_bytes = binary_array(
        data[~is_removed], offsets - sizes_to_offsets(ends - starts)[span_offsets]
    )
    columns = {
        "doc_id": batch["doc_id"],
        "n_bytes": np.diff(offsets),
        "removed": list_array(spans, span_offsets),
    }
    return pa.record_batch({**columns, "kept": remaining_bytes})


def _coverage_mask(
    size: int, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return a mask of ``size`` positions that is true where the covering ranges have a positive total weight."""
    boundaries = np.concatenate([[0], starts, ends])
    order = np.argsort(boundaries)
    coverage = np.cumsum(np.concatenate([[0], weights, -weights])[order])
    return np.repeat(coverage > 0, np.diff(boundaries[order], append=size))
