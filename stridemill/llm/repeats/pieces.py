"""Extract pieces of text and group them by anchor to co-locate potentially duplicate windows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridemill.llm.batches import (
    SLICE_BYTES,
    binary_array,
    split_ranges_by_size,
    flatten_bytes,
    slice_batches,
)
from stridemill.llm.corpus import (
    broadcast_keys_if_small,
    materialize,
    text_or_empty,
    with_row_numbers,
)
from stridemill.llm.repeats.anchors import LONGEST, SHORTEST, find_anchor_runs
from stridemill.operators.ranking import max_group_size

ROW_KEY = ["doc", "twin"]
POSITION_KEY = [*ROW_KEY, "start"]
SKEW_THRESHOLD_RUNS = 30_000

_RUNS_SCHEMA = "anchor bigint, doc bigint, twin bigint, start bigint, n_windows bigint, weight bigint"
_PIECES_SCHEMA = (
    "anchor bigint, doc bigint, twin bigint, start bigint, piece binary, copies bigint"
)


def assign_row_keys(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and UTF-8 ``content`` with a unique, sortable key (``doc``, ``twin``)."""
    doc_id = F.col("doc_id").cast("bigint")
    texts = docs.select(doc_id, text_or_empty().cast("binary").alias("content"))
    texts = texts.withColumn("doc", F.coalesce("doc_id", F.lit(-(1 << 63))))
    if (max_rows_per_id := max_group_size(texts, ["doc"])) <= 1:
        # Catalyst would drop a literal 0 from join keys but not from grouping keys, causing an extra shuffle.
        return texts.withColumn("twin", F.col("doc") - F.col("doc"))
    hashes = {
        "checksum": F.hash("content").cast("bigint"),
        "digest": F.xxhash64("content"),
    }
    numbered = with_row_numbers(
        texts.withColumns(hashes),
        ["doc", "checksum"],
        ["digest", "doc_id"],
        max_rows_per_id,
    )
    return materialize(
        numbered.withColumn("twin", F.shiftleft("checksum", 32) + F.col("number")).drop(
            *hashes, "number"
        )
    )


def find_candidate_runs(texts: DataFrame, length: int, fold_periods: bool) -> DataFrame:
    """Materialize the runs of windows whose anchor occurs more than once; no other window can be a repeat.

    Within each slice of texts, an anchor's first run carries the count for all its runs. The rest are
    already known to be candidates and are partitioned by document. A frequent anchor therefore sends
    only one row per slice to its task, and only those rows get the anchor's total in ``n_runs``.
    """
    if not SHORTEST <= length <= LONGEST:
        raise ValueError(
            f"the length of a repeat must lie between {SHORTEST} and {LONGEST} bytes"
        )

    def compute_weighted_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "content", 8 * SLICE_BYTES):
            runs = find_anchor_runs(
                *flatten_bytes(batch["content"]), length, fold_periods
            )
            _, first_indices, counts = np.unique(
                runs.anchor, return_index=True, return_counts=True
            )
            weights = np.zeros(len(runs.anchor), np.int64)
            weights[first_indices] = counts + runs.repeats_anchor[first_indices]
            key_columns = {name: batch[name].take(runs.text) for name in ROW_KEY}
            position_columns = {"start": runs.start, "n_windows": runs.n_windows}
            yield pa.record_batch(
                {
                    "anchor": runs.anchor,
                    **key_columns,
                    **position_columns,
                    "weight": weights,
                }
            )

    runs = texts.select(*ROW_KEY, "content").mapInArrow(
        compute_weighted_runs, _RUNS_SCHEMA
    )
    anchor_window = Window.partitionBy(
        "anchor", F.when(F.col("weight") == 0, F.col("doc"))
    )
    return materialize(
        runs.withColumn("n_runs", F.sum("weight").over(anchor_window))
        .where(F.col("n_runs") != 1)
        .drop("weight")
    )


def extract_pieces(
    texts: DataFrame,
    candidate_runs: DataFrame,
    length: int,
    skew_threshold: int,
    merge: bool,
) -> DataFrame:
    """Extract each candidate run's bytes; ``merge`` deduplicates pieces per slice and counts their ``copies``.

    An anchor with more than ``skew_threshold`` runs would overload its task, so its pieces are
    split into single windows, each using its own hash as the anchor.
    """

    def extract_partition_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "content", 8 * SLICE_BYTES):
            for pieces in _extract_batch_pieces(batch, length):
                yield _merge_duplicate_pieces(pieces) if merge else pieces

    runs_by_row = candidate_runs.groupBy(*ROW_KEY).agg(
        F.collect_list(F.struct("anchor", "start", "n_windows")).alias("runs")
    )
    pieces = texts.join(runs_by_row, ROW_KEY).mapInArrow(
        extract_partition_pieces, _PIECES_SCHEMA
    )
    skewed_anchors = materialize(
        candidate_runs.where(F.col("n_runs") > skew_threshold)
        .select("anchor")
        .distinct()
    )
    flagged_pieces = pieces.join(
        broadcast_keys_if_small(skewed_anchors).withColumn("crowded", F.lit(True)),
        "anchor",
        "left",
    )
    shifts = F.sequence(
        F.lit(0), F.when(F.col("crowded"), F.length("piece") - length).otherwise(0)
    )
    window = F.substring("piece", F.col("shift") + 1, length)
    window_columns = {
        "anchor": F.xxhash64(window),
        "piece": window,
        "start": F.col("start") + F.col("shift"),
    }
    updates = {
        name: F.when(F.col("crowded"), value).otherwise(F.col(name))
        for name, value in window_columns.items()
    }
    return (
        flagged_pieces.withColumn("shift", F.explode(shifts))
        .withColumns(updates)
        .drop("crowded", "shift")
    )


def deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Return distinct pieces with their earliest position and total ``copies``, sorted by anchor within partitions."""
    aggregations = F.min(F.struct(*POSITION_KEY)).alias("earliest"), F.sum(
        "copies"
    ).alias("copies")
    merged = pieces.repartition("anchor").groupBy("anchor", "piece").agg(*aggregations)
    return merged.select(
        "anchor", "piece", "earliest.*", "copies"
    ).sortWithinPartitions("anchor")


def _extract_batch_pieces(
    batch: pa.RecordBatch, length: int
) -> Iterator[pa.RecordBatch]:
    data, offsets = flatten_bytes(batch["content"])
    runs = batch["runs"].flatten()
    rows = pc.list_parent_indices(batch["runs"]).to_numpy()
    starts = offsets[rows] + runs.field("start").to_numpy()
    sizes = runs.field("n_windows").to_numpy() + length - 1
    padded_windows = np.lib.stride_tricks.sliding_window_view(
        np.append(data, np.zeros(2 * length, np.uint8)), 2 * length
    )
    for chunk in split_ranges_by_size(sizes, 4 * SLICE_BYTES):
        content = padded_windows[starts[chunk]][
            np.arange(2 * length) < sizes[chunk, None]
        ]
        key_columns = {name: batch[name].take(rows[chunk]) for name in ROW_KEY}
        position_columns = {
            "anchor": runs.field("anchor")[chunk],
            **key_columns,
            "start": runs.field("start")[chunk],
        }
        piece = binary_array(content, np.concatenate([[0], np.cumsum(sizes[chunk])]))
        yield pa.record_batch(
            {
                **position_columns,
                "piece": piece,
                "copies": np.ones(len(piece), np.int64),
            }
        )


def _merge_duplicate_pieces(pieces: pa.RecordBatch) -> pa.RecordBatch:
    order = np.lexsort([pieces[name].to_numpy() for name in reversed(POSITION_KEY)])
    piece_codes = pieces["piece"].dictionary_encode().indices.to_numpy()[order]
    _, first_indices, copies = np.unique(
        piece_codes, return_index=True, return_counts=True
    )
    return (
        pieces.drop_columns("copies")
        .take(order[first_indices])
        .append_column("copies", pa.array(copies))
    )
