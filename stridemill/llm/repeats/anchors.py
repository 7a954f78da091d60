"""Content-defined anchors by winnowing: each window's minimum-hash substring (Schleimer, Wilkerson and Aiken, 2003)."""

from typing import NamedTuple

import numpy as np

from stridemill.llm.batches import expand_ranges
from stridemill.llm.words import sliding_uint64

SHORTEST, LONGEST = 8, 1024

_TILE_SIZE = 1 << 16
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that have the same anchor."""

    text: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    repeats_anchor: np.ndarray


def substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Compute a 64-bit hash of every ``size``-byte substring, doubling the hashed width at each step."""
    hashes = sliding_uint64(data)[: max(len(data) - 7, 0)] * np.uint64(_HASH_MULTIPLIER)
    hashes ^= hashes >> 32
    width = 8
    while width < size:
        step = min(width, size - width)
        combined = hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, width + 1, 1 << 64))
        combined += hashes[step:]
        hashes, width = combined, width + step
    return hashes


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, merge_periodic: bool = True
) -> AnchorRuns:
    """Group the ``length``-byte windows of every text into runs of at most ``length`` windows.

    In periodic text the anchor shifts to an identical substring every few bytes. ``merge_periodic`` merges
    such a region and splits it at fixed intervals, giving far fewer runs but boundaries that are not content-defined.
    """
    change_positions, anchors = _find_anchor_changes(data, length)
    window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    bounds = np.sort(np.concatenate([change_positions, offsets, window_ends]))
    starts, ends = (
        bounds[:-1][bounds[:-1] < bounds[1:]],
        bounds[1:][bounds[:-1] < bounds[1:]],
    )
    text_ids = np.searchsorted(offsets, starts, "right") - 1
    starts, ends, text_ids = (
        values[starts < window_ends[text_ids]] for values in (starts, ends, text_ids)
    )
    anchors = anchors[np.searchsorted(change_positions, starts, "right") - 1]

    is_run_start = np.ones(len(starts) + 1, bool)
    if merge_periodic:
        is_run_start[1:-1] = (anchors[1:] != anchors[:-1]) | (
            text_ids[1:] != text_ids[:-1]
        )
    first = np.flatnonzero(is_run_start[:-1])
    last = np.flatnonzero(is_run_start[1:])
    n_runs = -((starts[first] - ends[last]) // length)
    first = np.repeat(first, n_runs)
    last = np.repeat(last, n_runs)
    run_starts = starts[first] + length * expand_ranges(np.zeros_like(n_runs), n_runs)
    n_windows = np.minimum(ends[last] - run_starts, length)
    return AnchorRuns(
        text_ids[first],
        run_starts - offsets[text_ids[first]],
        n_windows,
        anchors[first],
        last > first,
    )


def _find_anchor_changes(
    data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the anchor position changes, and the hashes of the new anchors."""
    anchor_size = max(length // 4, SHORTEST)
    n_candidates = length - anchor_size + 1
    tile_offsets = np.arange(_TILE_SIZE, dtype=np.uint32)
    change_positions = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for tile_start in range(0, len(data) - length + 1, _TILE_SIZE - length):
        hashes = substring_hashes(
            data[tile_start : tile_start + _TILE_SIZE], anchor_size
        )
        min_keys = (hashes >> 48).astype(np.uint32) << 16 | tile_offsets[: len(hashes)]
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            width = width + step
        changes = np.flatnonzero(
            np.concatenate([[tile_start == 0], min_keys[1:] != min_keys[:-1]])
        )
        change_positions.append(tile_start + changes)
        anchors.append(hashes[min_keys[changes] & 0xFFFF])
    return np.concatenate(change_positions), np.concatenate(anchors).view(np.int64)
