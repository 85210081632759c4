"""NumPy conditional random field (CRF) over any token graph, using loopy belief propagation."""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

import numpy as np

# Messages have converged when no update changes a log belief by more than this.
TOLERANCE = 1e-3
# Halve the message step size at this interval to damp oscillations caused by cycles.
_SWEEPS_PER_HALVING = 25


class TokenGraph(NamedTuple):
    """Token graph where ``features[t, i]`` is the feature of node i for template t.

    ``edges`` holds a pair of endpoint arrays per edge type. For the types listed in ``averaged``,
    the first endpoint receives the mean of its incoming messages instead of the sum.
    """

    features: np.ndarray
    edges: list[tuple[np.ndarray, np.ndarray]]
    averaged: tuple[int, ...] = ()

    def voices(self) -> list[np.ndarray]:
        """Return the weight of each edge's message to its first endpoint, per edge type."""
        return [
            1 / np.bincount(a)[a] if edge_type in self.averaged else np.ones(len(a))
            for edge_type, (a, _) in enumerate(self.edges)
        ]


class Crf(NamedTuple):
    """Log potentials: ``unary[label, feature]`` and ``pairwise[edge type, label, label]``."""

    unary: np.ndarray
    pairwise: np.ndarray

    def marginals(
        self,
        graph: TokenGraph,
        tolerance: float = TOLERANCE,
        messages: list[np.ndarray] | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute label marginals per node and expected label-pair counts per edge type.

        Both are exact on a forest without averaging, and approximate otherwise. An edge is updated
        only while an endpoint's belief is changing, so a text's result is independent of the other
        texts in the graph. ``messages`` from a similar CRF give a warm start and are updated in
        place.
        """
        messages = messages or init_messages(graph, len(self.unary))
        potentials = np.exp(self.pairwise)
        beliefs = sum(self.unary.take(features, axis=1) for features in graph.features)
        for endpoints, edge_messages in zip(graph.edges, messages, strict=True):
            for endpoint, message in zip(endpoints, edge_messages, strict=True):
                _scatter_add(beliefs, endpoint, message)
        changed = np.ones(beliefs.shape[1], bool)
        edge_groups = list(
            zip(graph.edges, graph.voices(), potentials, messages, strict=True)
        )
        for sweep in count():
            active_nodes = changed
            changed = np.zeros_like(changed)
            for (a, b), message_weights, potential, edge_messages in edge_groups:
                active_edges = np.flatnonzero(active_nodes[a] | active_nodes[b])
                endpoints = (a[active_edges], b[active_edges])
                previous = edge_messages.take(active_edges, axis=2)
                cavity_a, cavity_b = _cavity_beliefs(beliefs, endpoints, previous)
                updated = np.log([potential @ cavity_b, potential.T @ cavity_a])
                updated[0] *= message_weights[active_edges]
                deltas = (updated - updated[:, :1] - previous) * 0.5 ** (
                    sweep // _SWEEPS_PER_HALVING
                )
                edge_messages[:, :, active_edges] = previous + deltas
                for endpoint, delta in zip(endpoints, deltas, strict=True):
                    _scatter_add(beliefs, endpoint, delta)
                    changed[endpoint[np.abs(delta).max(axis=0) > tolerance]] = True
            if not changed.any():
                break

        pair_counts = np.zeros_like(potentials)
        for edge_type, (endpoints, potential) in enumerate(
            zip(graph.edges, potentials, strict=True)
        ):
            cavity_a, cavity_b = _cavity_beliefs(
                beliefs, endpoints, messages[edge_type]
            )
            pair_counts[edge_type] = potential * (
                cavity_a / (cavity_a * (potential @ cavity_b)).sum(axis=0) @ cavity_b.T
            )
        return _softmax(beliefs), pair_counts


def init_messages(graph: TokenGraph, num_labels: int) -> list[np.ndarray]:
    """Return uniform log messages for each edge type, indexed as ``[endpoint, label, edge]``."""
    return [np.zeros((2, num_labels, len(a))) for a, _ in graph.edges]


def train(
    graph: TokenGraph,
    gold_labels: np.ndarray,
    num_labels: int,
    feature_costs: np.ndarray,
    *,
    num_steps: int = 100,
    learning_rate: float = 0.3,
    l2_penalty: float = 0.3,
    tolerance: float = 0.1,
) -> Crf:
    """Fit a CRF with Adam by maximising the L2-regularised likelihood of ``gold_labels``.

    The gradient is observed minus expected counts, with expectations from belief propagation. Each
    feature's ``l2_penalty`` is scaled by its entry in ``feature_costs``.
    """
    num_features = len(feature_costs)
    crf = Crf(
        np.zeros((num_labels, num_features)),
        np.zeros((len(graph.edges), num_labels, num_labels)),
    )
    one_hot = np.eye(num_labels)[:, gold_labels]
    observed_pairs = np.array([one_hot[:, a] @ one_hot[:, b].T for a, b in graph.edges])
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in crf] for _ in range(2)
    )
    messages = init_messages(graph, num_labels)
    for step in range(num_steps):
        node_marginals, expected_pairs = crf.marginals(graph, tolerance, messages)
        unary_grad = np.zeros_like(crf.unary)
        residuals = one_hot - node_marginals
        for template_features in graph.features:
            _scatter_add(unary_grad, template_features, residuals)
        unary_grad -= l2_penalty * feature_costs * crf.unary
        grads = (
            unary_grad,
            observed_pairs - expected_pairs - l2_penalty * crf.pairwise,
        )
        for weights, grad, m, v in zip(
            crf, grads, first_moments, second_moments, strict=True
        ):
            m += 0.3 * (grad - m)
            v += 0.1 * (grad**2 - v)
            weights += learning_rate * (1 - step / num_steps) * m / (np.sqrt(v) + 1e-3)
    return crf


def _cavity_beliefs(
    beliefs: np.ndarray, endpoints: tuple, messages: np.ndarray
) -> list[np.ndarray]:
    """Return each endpoint's belief, excluding the latest message from the opposite endpoint."""
    return [
        _softmax(beliefs.take(endpoint, axis=1) - incoming)
        for endpoint, incoming in zip(endpoints, messages)
    ]


def _scatter_add(totals: np.ndarray, columns: np.ndarray, updates: np.ndarray) -> None:
    for row, update in zip(totals, updates, strict=True):
        np.add.at(row, columns, update)


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=0))
    return weights / weights.sum(axis=0)
