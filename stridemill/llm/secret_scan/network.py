"""A small convolutional network over the bytes of a candidate and its context.

Bytes are embedded and convolved. Activations are max- and mean-pooled before, within and after the
candidate, then passed through one hidden layer to produce a logit. Long candidates span several windows.
"""

import itertools
import string
from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from stridemill.llm.optimizer import Adam, Weights
from stridemill.llm.secret_scan.rules import (
    BYTES_AFTER,
    BYTES_BEFORE,
    FINAL_CREDENTIAL_CUE,
    Finding,
)

CANDIDATE_BYTES = 40
EMBEDDING, WIDTH, FILTERS, HIDDEN = 12, 4, 32, 32

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "aeiouAEIOU",
    string.punctuation,
)
_POSITIONS = BYTES_BEFORE + CANDIDATE_BYTES + BYTES_AFTER - WIDTH + 1
_POOLING_REGIONS = [
    slice(*bounds)
    for bounds in itertools.pairwise(
        (0, BYTES_BEFORE - 1, _POSITIONS - BYTES_AFTER, _POSITIONS)
    )
]
_WINDOWS_PER_BATCH = 512


def extract_windows(findings: Sequence[Finding]) -> tuple[np.ndarray, np.ndarray]:
    """Return byte windows that cover every candidate, and the finding index of each window."""
    rows, finding_indices = [], []
    for i, (before, candidate, after) in enumerate(findings):
        # Replace any credential cue with the same sentinel (invalid in UTF-8) so the model generalises across cues.
        before = FINAL_CREDENTIAL_CUE.sub(b"\xff" * WIDTH, before)
        before = before[-BYTES_BEFORE:].rjust(BYTES_BEFORE, b"\0")
        after = after[:BYTES_AFTER].ljust(BYTES_AFTER, b"\0")
        last_start = max(len(candidate) - CANDIDATE_BYTES, 0)
        for start in (*range(0, last_start, CANDIDATE_BYTES), last_start):
            rows.append(
                before
                + candidate[start : start + CANDIDATE_BYTES].ljust(
                    CANDIDATE_BYTES, b"\0"
                )
                + after
            )
            finding_indices.append(i)
    return np.frombuffer(b"".join(rows), np.uint8).reshape(
        len(rows), _POSITIONS + WIDTH - 1
    ), np.array(finding_indices, int)


def predict_logits(weights: Weights, findings: Sequence[Finding]) -> np.ndarray:
    """Return the maximum logit over each finding's windows."""
    windows, finding_indices = extract_windows(findings)
    logits = np.full(len(findings), -np.inf)
    for start in range(0, len(windows), _WINDOWS_PER_BATCH):
        batch_slice = slice(start, start + _WINDOWS_PER_BATCH)
        np.maximum.at(
            logits,
            finding_indices[batch_slice],
            forward(weights, windows[batch_slice])[0],
        )
    return logits


def train(
    findings: Sequence[Finding], labels: np.ndarray, steps: int, seed: int
) -> Weights:
    """Minimise the cross-entropy loss on random minibatches of windows."""
    rng = np.random.default_rng(seed)
    weights = initialize_weights(rng)
    optimizer = Adam(weights)
    windows, finding_indices = extract_windows(findings)
    for step, batch_indices in enumerate(rng.integers(len(windows), size=(steps, 48))):
        optimizer.step(
            gradients(
                weights, windows[batch_indices], labels[finding_indices[batch_indices]]
            ),
            0.012 * (1 - step / steps),
        )
    return weights


def initialize_weights(rng: np.random.Generator) -> Weights:
    """Return random initial weights, with similar embeddings for bytes of the same character class."""
    n_pooled = 2 * len(_POOLING_REGIONS) * FILTERS
    shapes = {
        "filters": (WIDTH * EMBEDDING, FILTERS),
        "hidden": (n_pooled, HIDDEN),
        "output": (HIDDEN,),
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {
        "filter_bias": np.zeros(FILTERS),
        "hidden_bias": np.zeros(HIDDEN),
        "output_bias": np.zeros(1),
    }
    weights["embedding"] = rng.normal(0, 0.3, (256, EMBEDDING))
    for column, characters in enumerate(_CHARACTER_CLASSES):
        weights["embedding"][:, column] = np.isin(
            np.arange(256), list(characters.encode())
        )
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(weights: Weights, windows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the windows' logits, followed by the intermediate values needed for backpropagation."""
    embedded = weights["embedding"][windows].reshape(len(windows), -1)
    patches = sliding_window_view(embedded, WIDTH * EMBEDDING, axis=1)[
        :, ::EMBEDDING
    ].reshape(-1, WIDTH * EMBEDDING)
    activations = np.maximum(
        patches @ weights["filters"] + weights["filter_bias"], 0
    ).reshape(-1, _POSITIONS, FILTERS)
    pooled = np.hstack(
        [
            pool(activations[:, region], axis=1)
            for region in _POOLING_REGIONS
            for pool in (np.max, np.mean)
        ]
    )
    hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
    return (
        hidden @ weights["output"] + weights["output_bias"],
        hidden,
        pooled,
        activations,
        patches,
    )


def gradients(weights: Weights, windows: np.ndarray, labels: np.ndarray) -> Weights:
    """Compute the gradients of the mean cross-entropy loss."""
    logits, hidden, pooled, activations, patches = forward(weights, windows)
    d_logits = (sigmoid(logits) - labels) / len(labels)
    d_hidden = np.outer(d_logits, weights["output"]) * (hidden > 0)
    pooled_shape = (len(windows), len(_POOLING_REGIONS), 2, 1, FILTERS)
    d_pooled = (d_hidden @ weights["hidden"].T).reshape(pooled_shape)
    maxima = pooled.reshape(pooled_shape)[:, :, 0]
    d_activations = np.empty_like(activations)
    for i, region in enumerate(_POOLING_REGIONS):
        is_max = (activations[:, region] == maxima[:, i]).astype(activations.dtype)
        d_max_pool = is_max * (d_pooled[:, i, 0] / is_max.sum(axis=1, keepdims=True))
        d_activations[:, region] = d_max_pool + d_pooled[:, i, 1] / (
            region.stop - region.start
        )
    d_activations = (d_activations * (activations > 0)).reshape(-1, FILTERS)
    d_patches = (d_activations @ weights["filters"].T).reshape(
        -1, _POSITIONS, WIDTH, EMBEDDING
    )
    d_embedded = np.zeros((*windows.shape, EMBEDDING), activations.dtype)
    for shift in range(WIDTH):
        d_embedded[:, shift : shift + _POSITIONS] += d_patches[:, :, shift]
    d_embedding = [
        np.bincount(windows.ravel(), column, 256)
        for column in d_embedded.reshape(-1, EMBEDDING).T
    ]
    return {
        "embedding": np.column_stack(d_embedding),
        "filters": patches.T @ d_activations,
        "filter_bias": d_activations.sum(axis=0),
        "hidden": pooled.T @ d_hidden,
        "hidden_bias": d_hidden.sum(axis=0),
        "output": hidden.T @ d_logits,
        "output_bias": d_logits.sum(keepdims=True),
    }


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)
