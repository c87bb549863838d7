"""A linear-chain conditional random field with two labels, on many sequences at once.

Sequences are given as one feature matrix plus the offsets where each sequence starts. Every pass walks the
positions of all sequences together, longest first, so the Python loop is as long as the longest sequence only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class LineField:
    """Weights of the field: per label and feature, and per pair of neighbouring labels."""

    emission: np.ndarray  # (features, 2)
    transition: np.ndarray  # (2, 2), from the row's label to the column's


def _steps(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence starts, longest first, and how many sequences reach each position."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    longest = int(lengths.max(initial=0))
    alive = len(order) - np.searchsorted(np.sort(lengths[order]), np.arange(longest), side="right")
    return offsets[:-1][order], alive


def viterbi(field: LineField, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The likeliest label sequence of each sequence; ties take label 0."""
    scores = features @ field.emission
    starts, alive = _steps(offsets)
    best, back = scores.copy(), np.zeros(scores.shape, dtype=np.int8)
    for t in range(1, len(alive)):
        at = starts[: alive[t]] + t
        paths = best[at - 1][:, :, None] + field.transition
        back[at] = paths.argmax(axis=1)
        best[at] += paths.max(axis=1)
    labels = np.zeros(len(scores), dtype=np.int8)
    for t in range(len(alive) - 1, -1, -1):
        at = starts[: alive[t]] + t
        labels[at] = best[at].argmax(axis=1)
        longer = at[: alive[t + 1]] if t + 1 < len(alive) else at[:0]
        labels[longer] = back[longer + 1, labels[longer + 1]]
    return labels


def _gradient(emission, transition, features, labels, starts, alive):
    """Gradient of the log-likelihood, by the forward-backward recursion in log space."""
    scores = features @ emission
    forward, backward = scores.copy(), np.zeros(scores.shape)
    for t in range(1, len(alive)):
        at = starts[: alive[t]] + t
        paths = forward[at - 1][:, :, None] + transition
        forward[at] += np.logaddexp(paths[:, 0], paths[:, 1])
    pairs = np.zeros((2, 2))
    for t in range(len(alive) - 2, -1, -1):
        at = starts[: alive[t + 1]] + t
        after = scores[at + 1] + backward[at + 1]
        paths = transition + after[:, None, :]
        backward[at] = np.logaddexp(paths[:, :, 0], paths[:, :, 1])
        joint = forward[at][:, :, None] + paths
        joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
        joint /= joint.sum(axis=(1, 2), keepdims=True)
        np.add.at(pairs, (labels[at], labels[at + 1]), 1)
        pairs -= joint.sum(axis=0)
    marginal = forward + backward
    marginal = np.exp(marginal - marginal.max(axis=1, keepdims=True))
    marginal /= marginal.sum(axis=1, keepdims=True)
    return features.T @ (np.eye(2)[labels] - marginal), pairs


def fit(features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, rounds: int = 150, rate: float = 0.1, penalty: float = 1e-3) -> LineField:
    """Maximise the penalised conditional likelihood with Adam steps over the whole sample."""
    size = features.shape[1]
    weights, first, second = np.zeros((size + 2, 2)), 0.0, 0.0
    starts, alive = _steps(offsets)
    for step in range(1, rounds + 1) if len(features) else ():
        by_feature, by_pair = _gradient(weights[:size], weights[size:], features, labels, starts, alive)
        slope = np.vstack([by_feature, by_pair]) / len(features) - penalty * weights
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        weights = weights + rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return LineField(weights[:size], weights[size:])
