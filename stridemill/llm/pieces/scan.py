"""Max-plus scan over the chunks of one text.

The state at a chunk boundary is the piece that covers the preceding byte. A chunk's transfer matrix
holds the weight of the best path from each entry state to each exit state.
"""

import itertools
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stridemill.llm.batches import split_ranges_by_size, flatten_bytes
from stridemill.llm.pieces.lattice import (
    LATTICE_BYTES,
    Edges,
    build_lattice_edges,
    forward,
)
from stridemill.llm.pieces.model import PieceModel

_SENTINEL_BYTE = b"\xff"


class Chunk(NamedTuple):
    """The bytes ``window[begin:end]`` of a text, with enough context to match pieces that cross either boundary."""

    window: bytes
    begin: int
    end: int


class Transfer(NamedTuple):
    """A chunk's transfer matrix and the number of bytes each exit state's piece extends past the boundary."""

    matrix: np.ndarray
    overhangs: np.ndarray


def split_into_chunks(model: PieceModel, text: bytes, chunk_bytes: int) -> list[Chunk]:
    """Split a normalised text into fixed-size chunks, adding the remainder to the last chunk."""
    context_bytes = int(model.sizes.max())
    size = max(chunk_bytes, context_bytes)
    boundaries = [0, *range(size, len(text) - size + 1, size), len(text)]
    spans = (
        (max(begin - context_bytes, 0), begin, end)
        for begin, end in itertools.pairwise(boundaries)
    )
    return [
        Chunk(text[offset : end + context_bytes], begin - offset, end - offset)
        for offset, begin, end in spans
    ]


def compute_transfers(model: PieceModel, chunks: Sequence[Chunk]) -> list[Transfer]:
    """Compute each chunk's ``Transfer``, up to an additive constant shared by all paths through the chunk."""
    trimmed_chunks = [_trim_chunk_interior(model, chunk) for chunk in chunks]
    unique_chunks = list(dict.fromkeys(trimmed_chunks))
    data, offsets = flatten_bytes(
        pa.array([chunk.window for chunk in unique_chunks], pa.binary())
    )
    edges = build_lattice_edges(model, data, offsets)
    order = np.lexsort((edges.end, edges.start))
    starts, ends, pieces = (column[order].astype(np.int64) for column in edges)
    max_piece_bytes = model.sizes.max()

    def get_boundary_states(offset: int, boundary: int) -> Edges:
        if boundary == 0:
            return Edges(np.zeros(1, int), np.zeros(1, int), np.array([model.nothing]))
        lo, hi = np.searchsorted(
            starts, [offset + boundary - max_piece_bytes, offset + boundary]
        )
        edge_indices = lo + np.flatnonzero(ends[lo:hi] >= offset + boundary)
        return Edges(
            starts[edge_indices] - offset,
            ends[edge_indices] - offset,
            pieces[edge_indices],
        )

    entry_states = [
        get_boundary_states(offset, chunk.begin)
        for offset, chunk in zip(offsets, unique_chunks)
    ]
    suffixes = [
        memoryview(chunk.window)[pos:]
        for chunk, entry in zip(unique_chunks, entry_states)
        for pos in entry.end
    ]
    viterbi_results = _run_viterbi(
        model, suffixes, np.concatenate([entry.piece for entry in entry_states])
    )
    transfers = {}
    for offset, chunk, entry in zip(offsets, unique_chunks, entry_states):
        best_weights = np.full((len(entry.end), len(chunk.window) + 1), -np.inf)
        last_pieces = np.full(best_weights.shape, model.nothing)
        for row, pos in enumerate(entry.end):
            best_weights[row, pos:], last_pieces[row, pos:] = next(viterbi_results)
        if chunk.end == len(chunk.window):
            transfers[chunk] = Transfer(best_weights[:, [-1]], np.zeros(1, int))
        else:
            exit_states = get_boundary_states(offset, chunk.end)
            weights = model.weights(
                last_pieces[:, exit_states.start].ravel(),
                np.tile(exit_states.piece, len(best_weights)),
            )
            transfers[chunk] = Transfer(
                best_weights[:, exit_states.start]
                + weights.reshape(len(best_weights), -1),
                exit_states.end - chunk.end,
            )
    return [transfers[chunk] for chunk in trimmed_chunks]


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the matrix product using ``max`` for addition and ``+`` for multiplication."""
    return (left[:, :, None] + right).max(axis=1)


def find_best_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return each chunk's exit state on the best path, using a binary tree reduction and top-down backtracking."""
    levels = [list(matrices)]
    while len(levels[-1]) > 1:
        levels.append(
            [reduce(max_plus, pair) for pair in itertools.batched(levels[-1], 2)]
        )
    states = [0, int(levels.pop()[0][0].argmax())]
    for level in reversed(levels):
        level_states = []
        for (entry_state, exit_state), pair in zip(
            itertools.pairwise(states), itertools.batched(level, 2)
        ):
            level_states.append(entry_state)
            if len(pair) == 2:
                level_states.append(
                    int((pair[0][entry_state] + pair[1][:, exit_state]).argmax())
                )
        states = [*level_states, states[-1]]
    return states[1:]


def _trim_chunk_interior(model: PieceModel, chunk: Chunk) -> Chunk:
    """Replace the text between the first and last safe split points with a sentinel byte.

    Every path passes through those points, so the text between them adds the same weight to each.
    """
    split_points = chunk.begin + np.flatnonzero(
        model.free_cuts(np.frombuffer(chunk.window, np.uint8))[chunk.begin : chunk.end]
    )
    if len(split_points) < 2:
        return chunk
    window = (
        chunk.window[: split_points[0]]
        + _SENTINEL_BYTE
        + chunk.window[split_points[-1] :]
    )
    return Chunk(window, chunk.begin, chunk.end - len(chunk.window) + len(window))


def _run_viterbi(
    model: PieceModel, texts: list[memoryview], previous_pieces: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each text, yield the weights and last pieces of the best paths to all its positions."""
    for batch_slice in split_ranges_by_size(
        np.array([len(text) for text in texts]), LATTICE_BYTES
    ):
        best_weights, last_pieces, lattice_offsets = forward(
            model,
            pa.array(map(bytes, texts[batch_slice]), pa.binary()),
            previous_pieces[batch_slice],
        )
        for start, stop in itertools.pairwise(lattice_offsets):
            yield best_weights[start:stop], last_pieces[start:stop]
