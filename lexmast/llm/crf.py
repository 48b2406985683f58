"""A linear-chain conditional random field over hashed features, vectorized across sequences."""

from typing import NamedTuple

import numpy as np

from lexmast.llm.arrays import lengths_to_offsets, expand_ranges, offsets_to_segment_ids


class Features(NamedTuple):
    """Flattened feature ids with per-word offsets. Every word has at least one feature."""

    numbers: np.ndarray
    bounds: np.ndarray

    def take(self, word_indices: np.ndarray) -> "Features":
        """Return the features of the words at the given indices."""
        starts = self.bounds[word_indices]
        lengths = self.bounds[word_indices + 1] - starts
        return Features(
            self.numbers[expand_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )


class LinearChainCRF:
    """Holds emission weights per label and feature, and transition weights per label pair."""

    def __init__(self, n_features: int, n_labels: int):
        self.weights = np.zeros((n_labels, n_features), np.float32)
        self.transitions = np.zeros((n_labels, n_labels))

    def scores(self, features: Features) -> np.ndarray:
        """Return the emission scores (summed feature weights) with shape (n_words, n_labels)."""
        starts = features.bounds[:-1]
        label_scores = [
            np.add.reduceat(row.take(features.numbers), starts) for row in self.weights
        ]
        return np.column_stack(label_scores).astype(np.float64)


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's marginal label probabilities and the expected transition counts.

    ``offsets`` splits the words into sequences, which are processed in lockstep. They are sorted by
    descending length, so those active at a time step are a prefix of those at the previous step.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    n_active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    step_offsets = lengths_to_offsets(n_active)
    word_indices = offsets[order][
        expand_ranges(np.zeros_like(n_active), n_active)
    ] + offsets_to_segment_ids(step_offsets)
    step_slices = [
        (slice(prev_start, prev_start + n), slice(start, start + n))
        for prev_start, start, n in zip(
            step_offsets.tolist(), step_offsets[1:].tolist(), n_active[1:].tolist()
        )
    ]

    emissions = np.exp(scores - scores.max(axis=1, keepdims=True)).take(
        word_indices, axis=0
    )
    exp_transitions = np.exp(transitions)
    ones = np.ones_like(transitions)
    forward = emissions / (emissions @ ones)
    backward = np.ones_like(emissions)
    for prev, curr in step_slices:
        forward_message = forward[prev] @ exp_transitions
        emissions[curr] /= (forward_message * emissions[curr]) @ ones
        forward[curr] = forward_message * emissions[curr]
    pairwise_sums = np.zeros_like(transitions)
    for prev, curr in reversed(step_slices):
        backward_message = emissions[curr] * backward[curr]
        backward[prev] = backward_message @ exp_transitions.T
        pairwise_sums += forward[prev].T @ backward_message

    marginals = np.empty_like(forward)
    marginals[word_indices] = forward * backward
    return marginals, pairwise_sums * exp_transitions


class CRFTrainer:
    """Maximizes a model's conditional likelihood with AdaGrad on batches of labelled sequences."""

    def __init__(
        self,
        model: LinearChainCRF,
        learning_rate: float = 0.1,
        transition_learning_rate: float = 0.5,
    ):
        self._model = model
        self._rate = learning_rate
        self._transition_rate = transition_learning_rate
        self._squares = np.ones_like(model.weights)
        self._transition_squares = np.ones_like(model.transitions)

    def step(self, features: Features, labels: np.ndarray, offsets: np.ndarray) -> None:
        """Apply one AdaGrad update. The gradient is the observed minus the expected counts."""
        model = self._model
        sequence_ids = offsets_to_segment_ids(offsets)
        marginals, expected_counts = forward_backward(
            model.scores(features), model.transitions, offsets
        )

        feature_ids, inverse_indices = np.unique(features.numbers, return_inverse=True)
        for label, probs in enumerate(marginals.T):
            residuals = np.repeat((labels == label) - probs, np.diff(features.bounds))
            grad = np.bincount(inverse_indices, residuals)
            self._squares[label, feature_ids] += grad**2
            model.weights[label, feature_ids] += (
                self._rate * grad / np.sqrt(self._squares[label, feature_ids])
            )

        grad = -expected_counts
        pair_starts = np.flatnonzero(sequence_ids[1:] == sequence_ids[:-1])
        np.add.at(grad, (labels[pair_starts], labels[pair_starts + 1]), 1)
        self._transition_squares += grad**2
        model.transitions += (
            self._transition_rate * grad / np.sqrt(self._transition_squares)
        )
