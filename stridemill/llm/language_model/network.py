"""A feed-forward network that predicts a masked token from its left and right context.

The context embeddings feed one hidden layer. Vocabulary slots form a square grid, and the output is a
two-level softmax: one over rows, and one over columns given the row. Both add their logits to corpus
log-priors, so an untrained network is the unigram model. Activations have one column per token.
"""

from dataclasses import dataclass, replace

import numpy as np

from stridemill.llm.optimizer import Adam, Weights

BATCH_TOKENS = 1024


@dataclass(frozen=True)
class WindowNetwork:
    """A masked-token predictor with ``reach`` context tokens on each side.

    ``row_prior[row]`` and ``column_prior[column, row]`` are log-frequencies.
    """

    reach: int
    row_prior: np.ndarray
    column_prior: np.ndarray
    weights: Weights

    @classmethod
    def untrained(
        cls, slot_counts: np.ndarray, reach: int, embedding: int, hidden: int, seed: int
    ) -> "WindowNetwork":
        """Initialize a network. The number of slots must be a perfect square."""
        grid_size = round(len(slot_counts) ** 0.5)
        slot_probs = slot_counts.reshape(grid_size, grid_size) / slot_counts.sum()
        rng = np.random.default_rng(seed)
        input_dim = 2 * reach * embedding
        weights = {
            "embedding": rng.normal(0, 0.3, (grid_size * grid_size + 1, embedding)),
            "hidden": rng.normal(0, input_dim**-0.5, (hidden, input_dim)),
            "bias": np.full((hidden, 1), 0.1),
            "rows": np.zeros((grid_size, hidden)),
            "gates": rng.normal(0, 1, (hidden, grid_size)),
            "columns": np.zeros((grid_size, hidden)),
        }
        priors = np.log(slot_probs.sum(axis=1, keepdims=True)), np.log(
            slot_probs.T / slot_probs.sum(axis=1)
        )
        float32_weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }
        return cls(
            reach, *(prior.astype(np.float32) for prior in priors), float32_weights
        )

    def log_probabilities(self, slots: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's log-probability given its context. ``offsets`` marks the text boundaries."""
        padded, positions = self._padded(slots, offsets)
        probs = np.empty(len(slots))
        for start in range(0, len(slots), BATCH_TOKENS):
            contexts, targets = self._examples(
                padded, positions[start : start + BATCH_TOKENS]
            )
            row_probs, column_probs, *_ = self.forward(contexts, targets)
            rows, columns = np.divmod(targets, len(row_probs))
            indices = np.arange(len(targets))
            probs[start : start + BATCH_TOKENS] = (
                row_probs[rows, indices].astype(float) * column_probs[columns, indices]
            )
        return np.log(np.maximum(probs, 1e-60))

    def trained(
        self, slots: np.ndarray, offsets: np.ndarray, learning_rate: float, seed: int
    ) -> "WindowNetwork":
        """Return a copy trained for one shuffled epoch, with the learning rate decaying linearly to 0."""
        network = replace(
            self, weights={name: values.copy() for name, values in self.weights.items()}
        )
        optimizer = Adam(network.weights)
        padded, positions = self._padded(slots, offsets)
        np.random.default_rng(seed).shuffle(positions)
        for start in range(0, len(slots), BATCH_TOKENS):
            batch = self._examples(padded, positions[start : start + BATCH_TOKENS])
            optimizer.step(
                network.gradients(*batch), learning_rate * (1 - start / len(slots))
            )
        return network

    def forward(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return row probabilities, column probabilities given each target's row, and intermediate activations."""
        weights = self.weights
        grid_size = len(self.row_prior)
        inputs = weights["embedding"].take(contexts, axis=0).reshape(len(targets), -1)
        hidden = weights["hidden"] @ inputs.T
        hidden += weights["bias"]
        hidden *= hidden > 0
        row_one_hot = np.zeros((grid_size, len(targets)), hidden.dtype)
        row_one_hot[targets // grid_size, np.arange(len(targets))] = 1
        gates = weights["gates"] @ row_one_hot
        gated = hidden * gates
        row_probs = _softmax(weights["rows"] @ hidden, self.row_prior)
        column_probs = _softmax(
            weights["columns"] @ gated, self.column_prior @ row_one_hot
        )
        return row_probs, column_probs, gated, gates, row_one_hot, hidden, inputs

    def gradients(self, contexts: np.ndarray, targets: np.ndarray) -> Weights:
        """Compute the gradients of the negative log-likelihood, summed over the targets."""
        weights = self.weights
        d_rows, d_columns, gated, gates, row_one_hot, hidden, inputs = self.forward(
            contexts, targets
        )
        d_rows -= row_one_hot
        d_columns[targets % len(d_columns), np.arange(len(targets))] -= 1
        d_gated = weights["columns"].T @ d_columns
        d_hidden = weights["rows"].T @ d_rows
        d_hidden += d_gated * gates
        d_hidden *= hidden > 0
        n_slots, embedding_dim = weights["embedding"].shape
        weights_by_dim = (
            weights["hidden"]
            .reshape(len(hidden), -1, embedding_dim)
            .T.reshape(-1, len(hidden))
        )
        d_inputs = (weights_by_dim @ d_hidden).reshape(embedding_dim, -1)
        context_slots = contexts.T.ravel()
        return {
            "embedding": np.array(
                [np.bincount(context_slots, grad, n_slots) for grad in d_inputs],
                hidden.dtype,
            ).T,
            "hidden": d_hidden @ inputs,
            "bias": d_hidden.sum(axis=1, keepdims=True),
            "rows": d_rows @ hidden.T,
            "gates": (d_gated * hidden) @ row_one_hot.T,
            "columns": d_columns @ gated.T,
        }

    def flat_weights(self) -> np.ndarray:
        """Flatten all weights into one vector."""
        return np.concatenate([values.ravel() for values in self.weights.values()])

    def with_flat_weights(self, vector: np.ndarray) -> "WindowNetwork":
        """Return a copy with weights loaded from ``vector``; the inverse of :meth:`flat_weights`."""
        chunks = np.split(
            vector.astype(np.float32),
            np.cumsum([values.size for values in self.weights.values()]),
        )
        reshaped = {
            name: new.reshape(old.shape)
            for (name, old), new in zip(self.weights.items(), chunks)
        }
        return replace(self, weights=reshaped)

    def _padded(
        self, slots: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad each text so context windows cannot span texts. Return the padded array and the token positions."""
        positions = np.arange(len(slots)) + self.reach * np.repeat(
            np.arange(1, len(offsets)), np.diff(offsets)
        )
        padded = np.full(
            len(slots) + self.reach * len(offsets), self.column_prior.size, np.uint16
        )
        padded[positions] = slots
        return padded, positions

    def _examples(
        self, padded: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        context_offsets = np.array(
            [offset for offset in range(-self.reach, self.reach + 1) if offset]
        )
        return padded[positions[:, None] + context_offsets].astype(np.intp), padded[
            positions
        ].astype(np.intp)


def _softmax(logits: np.ndarray, log_prior: np.ndarray) -> np.ndarray:
    logits += log_prior
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=0)
    return logits
