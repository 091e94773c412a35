"""A skip-chain conditional random field (Sutton and McCallum, 2004), with loopy belief propagation in NumPy.

Nodes are tokens, and label 0 means "no entity". Chain edges connect adjacent tokens. Skip edges connect distant
mentions of a word to its *hub*, the mention most likely to be an entity under the linear chain alone. All edges of a
type share one table of potentials. A hub averages its incoming skip messages instead of summing them, so word
frequency does not bias the label. Messages are updated synchronously, so one graph can batch many documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

SWEEPS = 6


@dataclass(frozen=True)
class Graph:
    """A token graph. ``features`` holds feature indices, with one row per slot and one column per node.

    ``chained`` lists the nodes with a chain edge to the next node. ``mentions`` lists the nodes whose word is
    repeated, and ``words`` holds the word ID of each mention, contiguous from 0.
    """

    features: np.ndarray
    chained: np.ndarray
    mentions: np.ndarray
    words: np.ndarray


class _Edges(NamedTuple):
    """The endpoints of each edge. ``share`` weights the message sent to the first endpoint."""

    first: np.ndarray
    second: np.ndarray
    share: np.ndarray | float = 1.0

    def cavities(self, beliefs: np.ndarray, incoming: np.ndarray) -> list[np.ndarray]:
        """Return each endpoint's cavity distribution: its belief excluding the message from this edge."""
        return [
            _softmax(beliefs.take(nodes, axis=1) - message)
            for nodes, message in zip(self, incoming)
        ]


@dataclass(frozen=True)
class SkipChain:
    """CRF log-potentials: unary ``weights`` by label and feature, and pairwise ``pairs`` for chain and skip edges."""

    weights: np.ndarray
    pairs: np.ndarray

    def beliefs(self, graph: Graph) -> np.ndarray:
        """Return the approximate marginal probability of each label (rows) at each node (columns)."""
        return _softmax(self._propagate(*self._unroll(graph))[0])

    def _unroll(self, graph: Graph) -> tuple[np.ndarray, list[_Edges]]:
        """Compute the unary log-potentials and build the chain and skip edges."""
        unary = sum(self.weights.take(slot, axis=1) for slot in graph.features)
        chain = _Edges(graph.chained, graph.chained + 1)
        non_entity_probs = _softmax(
            self._propagate(unary, [chain])[0].take(graph.mentions, axis=1)
        )[0]
        counts = np.bincount(graph.words)
        hubs = graph.mentions[
            np.lexsort((non_entity_probs, graph.words))[counts.cumsum() - counts]
        ][graph.words]
        is_spoke = hubs != graph.mentions
        return unary, [
            chain,
            _Edges(
                hubs[is_spoke],
                graph.mentions[is_spoke],
                1 / (counts[graph.words[is_spoke]] - 1),
            ),
        ]

    def _propagate(
        self, unary: np.ndarray, edge_sets: Sequence[_Edges]
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Run belief propagation. Return the log-beliefs and, per edge type, the log-messages to both endpoints."""
        beliefs = unary
        messages = [
            np.zeros((2, len(unary), len(edges.first)), unary.dtype)
            for edges in edge_sets
        ]
        for _ in range(SWEEPS):
            updated = unary.copy()
            for edges, potentials, incoming in zip(
                edge_sets, np.exp(self.pairs), messages
            ):
                first, second = edges.cavities(beliefs, incoming)
                incoming[:] = np.log(potentials @ second) * edges.share, np.log(
                    potentials.T @ first
                )
                for nodes, message in zip(edges, incoming):
                    for label, row in enumerate(message):
                        np.add.at(updated[label], nodes, row)
            beliefs = updated
        return beliefs, messages

    def _gradient(
        self, graph: Graph, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return observed minus expected counts, using beliefs to approximate the exact marginals."""
        unary, edge_sets = self._unroll(graph)
        beliefs, messages = self._propagate(unary, edge_sets)
        feature_ids = graph.features.ravel()
        n_slots = len(graph.features)
        errors = targets - _softmax(beliefs)
        unary_grads = [
            np.bincount(feature_ids, np.tile(error, n_slots), self.weights.shape[1])
            for error in errors
        ]
        pairwise_grads = []
        for edges, potentials, incoming in zip(edge_sets, np.exp(self.pairs), messages):
            first, second = edges.cavities(beliefs, incoming)
            expected = potentials * (
                first / (first * (potentials @ second)).sum(axis=0) @ second.T
            )
            pairwise_grads.append(
                targets[:, edges.first] @ targets[:, edges.second].T - expected
            )
        return np.array(unary_grads), np.array(pairwise_grads)


def fit_skip_chain(
    graph: Graph,
    labels: np.ndarray,
    n_labels: int,
    n_features: int,
    n_steps: int = 50,
    l2_penalty: float = 0.2,
) -> SkipChain:
    """Maximise the L2-regularised likelihood of ``labels`` using Adam with a linearly decaying learning rate."""
    model = SkipChain(
        np.zeros((n_labels, n_features), "f4"), np.zeros((2, n_labels, n_labels), "f4")
    )
    targets = (np.arange(n_labels)[:, None] == labels).astype("f4")
    parameters = (model.weights, model.pairs)
    moments = [np.zeros((2, *param.shape)) for param in parameters]
    for step in range(n_steps):
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, model._gradient(graph, targets), moments
        ):
            gradient = gradient - l2_penalty * param
            first_moment += 0.2 * (gradient - first_moment)
            second_moment += 0.1 * (gradient**2 - second_moment)
            param += (
                0.4
                * (1 - step / n_steps)
                * first_moment
                / (np.sqrt(second_moment) + 0.1)
            )
    return model


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)
