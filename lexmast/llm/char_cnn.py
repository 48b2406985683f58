"""A small character-level CNN that classifies a string using its surrounding context.

Characters are embedded and convolved. The activations are max-pooled before, inside and after the
string, mean-pooled inside it, and passed through one hidden layer to produce a logit.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lexmast.llm.arrays import lengths_to_offsets, offsets_to_segment_ids, sigmoid

BEFORE_CHARS = 24
AFTER_CHARS = 12
_VALUE_CHARS_LIMIT = 44

_CHAR_VOCAB_SIZE = 128
_EMBEDDING_DIM = 12
_KERNEL_SIZE = 5
_N_FILTERS = 32
_HIDDEN_DIM = 24

_BEFORE_SLICE = slice(0, BEFORE_CHARS)
_VALUE_SLICE = slice(BEFORE_CHARS, BEFORE_CHARS + _VALUE_CHARS_LIMIT)
_AFTER_SLICE = slice(_VALUE_SLICE.stop, _VALUE_SLICE.stop + AFTER_CHARS)
_POOLING_REGIONS = (_BEFORE_SLICE, _VALUE_SLICE, _AFTER_SLICE)

_TRAINING_BATCH_SIZE = 64
_SCORING_BATCH_SIZE = 512


class Snippet(NamedTuple):
    """A string with its left and right context."""

    before: str
    value: str
    after: str


def encode(snippets: Iterable[Snippet]) -> tuple[np.ndarray, np.ndarray]:
    """Return rows of ASCII codes and each snippet's row offsets. Long values span several rows."""
    rows = []
    row_counts = []
    padding = _KERNEL_SIZE // 2
    for before, value, after in snippets:
        before = before[-BEFORE_CHARS:].rjust(BEFORE_CHARS + padding, "\0")
        after = after[:AFTER_CHARS].ljust(AFTER_CHARS + padding, "\0")
        last_start = max(len(value) - _VALUE_CHARS_LIMIT, 0)
        chunks = [
            value[start : start + _VALUE_CHARS_LIMIT]
            for start in [*range(0, last_start, _VALUE_CHARS_LIMIT), last_start]
        ]
        rows += [
            before + chunk.ljust(_VALUE_CHARS_LIMIT, "\0") + after for chunk in chunks
        ]
        row_counts.append(len(chunks))
    codes = np.frombuffer("".join(rows).encode("ascii", "replace"), np.uint8)
    return codes.reshape(-1, _AFTER_SLICE.stop + 2 * padding), lengths_to_offsets(
        row_counts
    )


class CharCNN:
    """A character-level CNN with about six thousand weights, stored by layer name."""

    def __init__(self, rng: np.random.Generator):
        def init_weights(n_in, n_out):
            return rng.normal(0, n_in**-0.5, (n_in, n_out))

        # Initialize characters of the same class similarly, to generalize from few examples.
        embedding = init_weights(_CHAR_VOCAB_SIZE, _EMBEDDING_DIM)
        for dim, is_in_class in enumerate(
            (str.islower, str.isupper, str.isdigit, str.isspace)
        ):
            embedding[:, dim] += [
                is_in_class(chr(code)) for code in range(_CHAR_VOCAB_SIZE)
            ]
        weights = {
            "embedding": embedding,
            "filters": init_weights(_KERNEL_SIZE * _EMBEDDING_DIM, _N_FILTERS),
            "filter_bias": np.zeros(_N_FILTERS),
            "hidden": init_weights(
                (len(_POOLING_REGIONS) + 1) * _N_FILTERS, _HIDDEN_DIM
            ),
            "hidden_bias": np.zeros(_HIDDEN_DIM),
            "output": init_weights(_HIDDEN_DIM, 1)[:, 0],
            "output_bias": np.zeros(1),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def logits(self, snippets: Iterable[Snippet]) -> np.ndarray:
        """Return each snippet's logit, taking the maximum over the chunks of a long value."""
        codes, offsets = encode(snippets)
        logits = np.empty(len(codes))
        for start in range(0, len(codes), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            logits[batch] = self._forward(codes[batch])[-1]
        return np.maximum.reduceat(logits, offsets[:-1])

    def train(
        self,
        snippets: list[Snippet],
        labels: np.ndarray,
        epochs: int,
        rng: np.random.Generator,
    ) -> None:
        """Minimize the log loss with Adam, decaying the learning rate linearly to zero."""
        codes, offsets = encode(snippets)
        labels = labels[offsets_to_segment_ids(offsets)].astype(np.float32)
        order = np.concatenate([rng.permutation(len(codes)) for _ in range(epochs)])
        exp_avg, exp_avg_sq = (dict.fromkeys(self.weights, 0.0) for _ in range(2))
        for step, start in enumerate(range(0, len(order), _TRAINING_BATCH_SIZE), 1):
            batch = order[start : start + _TRAINING_BATCH_SIZE]
            step_size = (
                0.02
                * (1 - start / len(order))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, grad in self.gradients(codes[batch], labels[batch]).items():
                exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * grad
                exp_avg_sq[name] = 0.99 * exp_avg_sq[name] + 0.01 * grad * grad
                self.weights[name] -= (
                    step_size * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-6)
                )

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Return the gradients of the batch's mean log loss, keyed by layer name."""
        patches, activations, pooled, hidden, logits = self._forward(codes)
        d_logits = (sigmoid(logits) - labels) / len(labels)
        d_hidden = np.outer(d_logits, self.weights["output"]) * (hidden > 0)
        *d_maxima, d_mean = np.split(
            d_hidden @ self.weights["hidden"].T, len(_POOLING_REGIONS) + 1, axis=1
        )

        d_activations = np.zeros_like(activations)
        d_activations[:, _VALUE_SLICE] = d_mean[:, None] / _VALUE_CHARS_LIMIT
        row, column = np.indices(d_mean.shape)
        for region, d_max in zip(_POOLING_REGIONS, d_maxima):
            d_activations[
                row, region.start + activations[:, region].argmax(axis=1), column
            ] += d_max
        d_activations = (d_activations * (activations > 0)).reshape(-1, _N_FILTERS)

        d_embedded = np.zeros((*codes.shape, _EMBEDDING_DIM), activations.dtype)
        for shift, kernel_slice in enumerate(
            np.split(self.weights["filters"], _KERNEL_SIZE)
        ):
            d_input = (d_activations @ kernel_slice.T).reshape(
                len(codes), -1, _EMBEDDING_DIM
            )
            d_embedded[:, shift : shift + _AFTER_SLICE.stop] += d_input
        d_by_dim = d_embedded.reshape(-1, _EMBEDDING_DIM).T
        return {
            "embedding": np.transpose(
                [np.bincount(codes.ravel(), d, _CHAR_VOCAB_SIZE) for d in d_by_dim]
            ),
            "filters": patches.T @ d_activations,
            "filter_bias": d_activations.sum(axis=0),
            "hidden": pooled.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": hidden.T @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        weights = self.weights
        windows = sliding_window_view(codes, _KERNEL_SIZE, axis=1)
        patches = (
            weights["embedding"]
            .take(windows, axis=0)
            .reshape(-1, _KERNEL_SIZE * _EMBEDDING_DIM)
        )
        activations = np.maximum(
            patches @ weights["filters"] + weights["filter_bias"], 0
        )
        activations = activations.reshape(len(codes), -1, _N_FILTERS)
        maxima = [activations[:, region].max(axis=1) for region in _POOLING_REGIONS]
        pooled = np.hstack([*maxima, activations[:, _VALUE_SLICE].mean(axis=1)])
        hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
        logits = hidden @ weights["output"] + weights["output_bias"]
        return patches, activations, pooled, hidden, logits


def calibrate(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling (Platt, 1999) on held-out logits and return the slope and intercept."""
    n_positive = np.count_nonzero(labels)
    n_negative = np.count_nonzero(~labels)
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design_matrix = np.column_stack([logits, np.ones(len(logits))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(design_matrix @ coefficients)
        hessian = (
            design_matrix.T * probs * (1 - probs)
        ) @ design_matrix + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, design_matrix.T @ (probs - targets))
    return coefficients


def threshold_for_recall(positive_scores: np.ndarray, min_recall: float) -> float:
    """Return the highest threshold that achieves ``min_recall`` on the positive examples."""
    n_required = max(int(np.ceil(min_recall * len(positive_scores))), 1)
    return float(np.sort(positive_scores)[-n_required])
