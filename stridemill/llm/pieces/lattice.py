"""Vectorised Viterbi search over the piece lattices of a batch of short texts."""

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stridemill.llm.batches import (
    split_ranges_by_size,
    flatten_bytes,
    list_array,
    find_run_starts,
    get_value_lengths,
)
from stridemill.llm.pieces.model import PieceModel

LATTICE_BYTES = 1 << 16


class Edges(NamedTuple):
    """Lattice edges: piece occurrences and their byte offsets in the concatenated texts."""

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray


def build_lattice_edges(
    model: PieceModel, data: np.ndarray, offsets: np.ndarray
) -> Edges:
    """Return an edge for every piece occurrence within a text, plus a byte fallback edge for each uncovered byte."""
    starts, text_ends = np.arange(len(data)), np.repeat(offsets[1:], np.diff(offsets))
    nodes = np.zeros(len(data), np.int64)
    match_ends = np.zeros(len(data), np.int64)
    edge_batches = []
    for size in itertools.takewhile(lambda _: len(starts), itertools.count(1)):
        nodes = model.step(nodes, data[starts + size - 1])
        pieces = model.piece_at[nodes]
        match_starts = starts[pieces >= 0]
        edge_batches.append((match_starts, match_starts + size, pieces[pieces >= 0]))
        match_ends[match_starts] = match_starts + size
        active = np.flatnonzero((nodes > 0) & (starts + size < text_ends))
        starts, text_ends, nodes = starts[active], text_ends[active], nodes[active]
    uncovered = np.flatnonzero(
        np.maximum.accumulate(match_ends) <= np.arange(len(data))
    )
    edge_batches.append((uncovered, uncovered + 1, model.byte_ids[data[uncovered]]))
    return Edges(
        *(np.concatenate(column, dtype=np.int32) for column in zip(*edge_batches))
    )


def forward(
    model: PieceModel, texts: pa.Array, previous_pieces: np.ndarray | int
) -> tuple[np.ndarray, ...]:
    """Run the Viterbi forward pass, continuing each text from its entry in ``previous_pieces``.

    Return the weight and last piece of the best path to each position, and each text's offset into
    those arrays. A text of ``n`` bytes has ``n + 1`` positions.
    """
    data, offsets = flatten_bytes(texts)
    edges = build_lattice_edges(model, data, offsets)
    text_indices = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))[
        edges.start
    ]
    depth = edges.end - offsets[text_indices]
    order = np.argsort(
        depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
    )
    sources = (edges.start + text_indices)[order]
    targets = (edges.end + text_indices)[order]
    pieces = edges.piece[order]

    lattice_offsets = offsets + np.arange(len(offsets))
    best_weights = np.full(lattice_offsets[-1], -np.inf)
    last_pieces = np.full(lattice_offsets[-1], model.nothing, np.int32)
    best_weights[lattice_offsets[:-1]], last_pieces[lattice_offsets[:-1]] = (
        0.0,
        previous_pieces,
    )
    for start, stop in itertools.pairwise([*find_run_starts(depth[order]), len(order)]):
        source = sources[start:stop]
        target = targets[start:stop]
        piece = pieces[start:stop]
        weight = best_weights[source] + model.weights(last_pieces[source], piece)
        np.maximum.at(best_weights, target, weight)
        best_edges = np.flatnonzero(
            (weight == best_weights[target]) & (weight > -np.inf)
        )
        last_pieces[target[best_edges]] = piece[best_edges]
    return best_weights, last_pieces, lattice_offsets


def best_paths(model: PieceModel, texts: pa.Array) -> pa.ListArray:
    """Return the piece ids on each text's best path by backtracking from its end. Requires at least one text."""
    paths = []
    for batch_slice in split_ranges_by_size(get_value_lengths(texts), LATTICE_BYTES):
        _, last_pieces, lattice_offsets = forward(
            model, texts[batch_slice], model.nothing
        )
        on_path = np.zeros(len(last_pieces), bool)
        positions = lattice_offsets[1:] - 1
        starts = lattice_offsets[:-1]
        while len(active := np.flatnonzero(positions > starts)):
            positions = positions[active]
            starts = starts[active]
            on_path[positions] = True
            positions -= model.sizes[last_pieces[positions]]
        ends = np.flatnonzero(on_path)
        paths.append(
            list_array(last_pieces[ends], np.searchsorted(ends, lattice_offsets))
        )
    return pa.concat_arrays(paths)
