"""Find maximal repeats in pieces of text using an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

Suffixes that start with the same repeated string are adjacent in the suffix array. These longest common
prefix (LCP) intervals nest like the nodes of a suffix tree. Each represents a string that cannot be
extended to the right. It is a maximal repeat if it cannot be extended to the left either, that is, if its
suffixes are not all preceded by the same byte (the interval is left-diverse).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from stridemill.llm.batches import (
    split_ranges_by_size,
    expand_ranges,
    flatten_bytes,
    sizes_to_offsets,
    find_run_starts,
)
from stridemill.llm.repeats.anchors import substring_hashes

# Sentinel for differing preceding bytes. Also marks the start of a piece, which matches no other left context.
MIXED_LEFT_CONTEXT = 256

_SUFFIXES_PER_BATCH = 1 << 15


class Occurrences(NamedTuple):
    """Occurrences of maximal repeats. Occurrences of the same repeat share their ``length`` and earliest position."""

    piece: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    earliest_piece: np.ndarray
    earliest_offset: np.ndarray


def left_diverse_intervals(
    lcp: list[int], left_bytes: list[int], min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the first rank, size and prefix length of each left-diverse interval with an LCP of at least ``min_length``.

    ``lcp[i]`` is the common prefix length of the suffixes at ranks ``i`` and ``i + 1``, or
    0 for the last suffix. ``left_bytes[i]`` is the byte preceding suffix ``i``.
    """
    open_intervals = []
    for rank, (depth, left_byte) in enumerate(zip(lcp, left_bytes)):
        first_rank = rank
        while open_intervals and open_intervals[-1][0] >= depth:
            length, first_rank, interval_left_byte = open_intervals.pop()
            left_byte = (
                left_byte if left_byte == interval_left_byte else MIXED_LEFT_CONTEXT
            )
            if length > depth and left_byte == MIXED_LEFT_CONTEXT:
                yield first_rank, rank + 1 - first_rank, length
        if depth >= min_length:
            open_intervals.append((depth, first_rank, left_byte))


def find_maximal_repeats(
    pieces: pa.RecordBatch, min_length: int
) -> Iterator[Occurrences]:
    """Yield all occurrences of maximal repeats of at least ``min_length`` bytes within deduplicated pieces.

    Each input row has the bytes of a ``piece``, its number of ``copies``, and the ``doc``, ``twin`` and
    ``start`` of the earliest copy. A piece with several copies is itself a repeat.
    """
    data, offsets = flatten_bytes(pieces["piece"])
    sizes = np.diff(offsets)
    left_bytes = np.concatenate([[MIXED_LEFT_CONTEXT], data], dtype=np.int16)
    left_bytes[offsets] = MIXED_LEFT_CONTEXT
    doc, twin, start = (pieces[name].to_numpy() for name in ("doc", "twin", "start"))
    is_unreported = pieces["copies"].to_numpy() > 1

    for suffixes in _iter_candidate_suffixes(data, offsets, left_bytes, min_length):
        piece_ids = np.searchsorted(offsets, suffixes, "right") - 1
        order, lcp = _build_suffix_array(
            data, suffixes, offsets[piece_ids + 1] - suffixes
        )
        suffixes = suffixes[order]
        piece_ids = piece_ids[order]
        intervals = list(
            left_diverse_intervals(
                lcp.tolist(), left_bytes[suffixes].tolist(), min_length
            )
        )
        first_ranks, counts, lengths = np.array(intervals, np.int64).reshape(-1, 3).T

        local_offsets = suffixes - offsets[piece_ids]
        by_position = np.lexsort(
            (start[piece_ids] + local_offsets, twin[piece_ids], doc[piece_ids])
        )
        ranks = expand_ranges(first_ranks, counts)
        earliest = by_position[
            np.minimum.reduceat(
                np.argsort(by_position)[ranks], sizes_to_offsets(counts)[:-1]
            )
        ].repeat(counts)
        lengths = lengths.repeat(counts)
        repeats = Occurrences(
            piece_ids[ranks],
            local_offsets[ranks],
            lengths,
            piece_ids[earliest],
            local_offsets[earliest],
        )
        is_unreported[repeats.piece[repeats.length == sizes[repeats.piece]]] = False
        yield repeats

    whole_pieces = np.flatnonzero(is_unreported)
    yield Occurrences(
        whole_pieces,
        np.zeros_like(whole_pieces),
        sizes[whole_pieces],
        whole_pieces,
        np.zeros_like(whole_pieces),
    )


def _iter_candidate_suffixes(
    data: np.ndarray, offsets: np.ndarray, left_bytes: np.ndarray, min_length: int
) -> Iterator[np.ndarray]:
    """Yield suffixes in bounded batches of whole subtrees, pruning subtrees with no left-diverse interval."""
    suffixes = expand_ranges(offsets[:-1], np.diff(offsets) - min_length + 1)
    hashes = substring_hashes(data, min_length)[suffixes]
    order = np.argsort(hashes)
    suffixes, run_starts = suffixes[order], find_run_starts(hashes[order])
    counts = np.diff(run_starts, append=len(suffixes))
    min_left, max_left = (
        ufunc.reduceat(left_bytes[suffixes], run_starts)
        for ufunc in (np.minimum, np.maximum)
    )
    is_candidate = (counts > 1) & (
        (min_left != max_left) | (max_left == MIXED_LEFT_CONTEXT)
    )
    run_starts, counts = run_starts[is_candidate], counts[is_candidate]
    for subtrees in split_ranges_by_size(counts, _SUFFIXES_PER_BATCH):
        yield suffixes[expand_ranges(run_starts[subtrees], counts[subtrees])]


def _build_suffix_array(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of short suffixes and their LCP array: the prefix length each shares with the next."""
    width = int(sizes.max()) + 1
    rows = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
        starts
    ]
    rows[np.arange(width) >= sizes[:, None]] = 0
    order = np.lexsort((sizes, rows.view(f"S{width}").ravel()))
    rows, sizes = rows[order], sizes[order]
    mismatches = rows[:-1] != rows[1:]
    mismatches[np.arange(len(mismatches)), np.minimum(sizes[:-1], sizes[1:])] = True
    return order, np.append(mismatches.argmax(axis=1), 0)
