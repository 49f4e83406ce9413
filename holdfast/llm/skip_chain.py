"""A skip-chain conditional random field (Sutton and McCallum, 2004) over one batch of texts.

Token features give unary label scores, and edges penalise differing labels at their endpoints. All
edges of a type share one table of pairwise potentials. Edges between adjacent tokens form chains;
edges between distant tokens create cycles, so marginals are estimated by loopy belief propagation.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

# A token resends its messages when an update changes one of its log-beliefs by more than this.
_MESSAGE_TOLERANCE = 1e-3
_MAX_SWEEPS = 30
_SWEEPS_PER_STEP = 3
_MIN_TEXTS = 5
_INITIAL_SKIP_COST = 10.0
_RATE, _MOMENTUM, _MEMORY = 0.6, 0.8, 0.9


class Edges(NamedTuple):
    """Edges of one type. Skip edges are undirected and start with a high label mismatch penalty."""

    left: np.ndarray
    right: np.ndarray
    skip: bool = False


class Graph(NamedTuple):
    """A token graph: `edges` grouped by type, plus arrays with one column per token.

    The arrays hold each token's `text` index, its mask of `allowed` labels, the 64-bit keys of its
    `features`, and the corresponding feature values (`shares`).
    """

    text: np.ndarray
    allowed: np.ndarray
    features: np.ndarray
    shares: np.ndarray
    edges: Sequence[Edges]


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)


def _accumulate_messages(
    beliefs: np.ndarray, tokens: np.ndarray, messages: np.ndarray
) -> None:
    for belief, message in zip(beliefs, messages):
        np.add.at(belief, tokens, message)


class _Messages:
    """Sum-product messages in log space, with one row per label and one column per edge."""

    def __init__(self, graph: Graph, labels: int) -> None:
        self._ends = [(edges.left, edges.right) for edges in graph.edges]
        self._sent = [np.zeros((2, labels, len(edges.left))) for edges in graph.edges]

    def pass_around(
        self, scores: np.ndarray, potentials: np.ndarray, max_sweeps: int
    ) -> np.ndarray:
        """Propagate and return beliefs. Only updated tokens resend, so texts converge independently."""
        beliefs = scores.copy()
        for (left, right), (forward, backward) in zip(self._ends, self._sent):
            _accumulate_messages(beliefs, right, forward)
            _accumulate_messages(beliefs, left, backward)
        is_active = np.ones(scores.shape[1], bool)
        for _ in range(max_sweeps):
            if not is_active.any():
                break
            senders = is_active
            is_active = np.zeros_like(is_active)
            for endpoints, messages, factor in zip(
                self._ends, self._sent, np.exp(potentials)
            ):
                for direction, transition in enumerate((factor.T, factor)):
                    active_edges = np.flatnonzero(senders[endpoints[direction]])
                    source = endpoints[direction][active_edges]
                    target = endpoints[1 - direction][active_edges]
                    source_probs = _softmax(
                        beliefs.take(source, 1)
                        - messages[1 - direction].take(active_edges, 1)
                    )
                    message = np.log(transition @ source_probs)
                    message -= message[0]
                    delta = message - messages[direction].take(active_edges, 1)
                    messages[direction][:, active_edges] = message
                    _accumulate_messages(beliefs, target, delta)
                    is_active[
                        target[np.abs(delta).max(axis=0) > _MESSAGE_TOLERANCE]
                    ] = True
        return beliefs

    def pair_counts(self, beliefs: np.ndarray, potentials: np.ndarray) -> np.ndarray:
        """Return the expected count of each label pair for each edge type."""
        counts = np.exp(potentials)
        for (left, right), (forward, backward), table in zip(
            self._ends, self._sent, counts
        ):
            left_probs = _softmax(beliefs.take(left, 1) - backward)
            right_probs = _softmax(beliefs.take(right, 1) - forward)
            table *= (
                left_probs
                / (left_probs * (table @ right_probs)).sum(axis=0)
                @ right_probs.T
            )
        return counts


class _MomentumOptimizer:
    """Gradient ascent with momentum, normalising each parameter's gradient by its running RMS."""

    def __init__(self, parameters: np.ndarray) -> None:
        self._parameters = parameters
        self._mean, self._square = np.zeros((2, *parameters.shape))

    def climb(
        self, gradient: np.ndarray, learning_rate: float, l1_penalty: float = 0.0
    ) -> None:
        """Take one gradient ascent step in place, then apply `l1_penalty` by soft thresholding."""
        self._mean += (1 - _MOMENTUM) * (gradient - self._mean)
        self._square += (1 - _MEMORY) * (gradient**2 - self._square)
        step_size = learning_rate / (np.sqrt(self._square) + 0.1)
        self._parameters += step_size * self._mean
        self._parameters -= self._parameters.clip(
            -step_size * l1_penalty, step_size * l1_penalty
        )


@dataclass(frozen=True)
class SkipChain:
    """A fitted CRF: known `features`, per-label `weights` (row 0 is zero), and edge `potentials`."""

    features: np.ndarray
    weights: np.ndarray
    potentials: np.ndarray

    @classmethod
    def fit(
        cls,
        graph: Graph,
        true_labels: np.ndarray,
        labels: int,
        num_steps: int = 60,
        l1_penalty: float = 0.3,
    ) -> "SkipChain":
        """Maximise the log-likelihood of `true_labels`, with L1 regularisation on the weights.

        Expected counts come from belief propagation, warm-started from the previous step's messages.
        Features seen in only a few texts are dropped to avoid memorising tokens. Edge potentials
        are capped at zero; otherwise a word could acquire a label through repetition alone.
        """
        text_ids = pd.Series(np.tile(graph.text, len(graph.features)))
        doc_frequency = text_ids.groupby(graph.features.ravel()).nunique()
        features = doc_frequency.index[doc_frequency >= _MIN_TEXTS].to_numpy()
        weights = np.zeros((len(features) + 1, labels))
        is_skip = np.array([edges.skip for edges in graph.edges])
        off_diagonal = 1 - np.eye(labels)
        potentials = -_INITIAL_SKIP_COST * is_skip[:, None, None] * off_diagonal
        model = cls(features, weights, potentials)
        messages = _Messages(graph, labels)
        weight_rows = model._rows(graph)
        one_hot = np.eye(labels)[:, true_labels]
        observed_counts = np.array(
            [one_hot[:, left] @ one_hot[:, right].T for left, right, _ in graph.edges]
        )
        feature_values = graph.shares * (weight_rows > 0)
        weight_optimizer = _MomentumOptimizer(weights)
        potential_optimizer = _MomentumOptimizer(potentials)
        for step in range(num_steps):
            beliefs = messages.pass_around(
                model._scores(graph, weight_rows), potentials, _SWEEPS_PER_STEP
            )
            gradient_terms = (
                (feature_values * residual).ravel()
                for residual in one_hot - _softmax(beliefs)
            )
            weight_grads = [
                np.bincount(weight_rows.ravel(), terms, len(weights))
                for terms in gradient_terms
            ]
            potential_grads = observed_counts - messages.pair_counts(
                beliefs, potentials
            )
            potential_grads[is_skip] += potential_grads[is_skip].transpose(0, 2, 1)
            learning_rate = _RATE * min(1, 2 - 2 * step / num_steps)
            weight_optimizer.climb(
                np.column_stack(weight_grads), learning_rate, l1_penalty
            )
            potential_optimizer.climb(potential_grads * off_diagonal, learning_rate)
            potentials.clip(max=0, out=potentials)
        return model

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the marginal label probabilities, with one row per token."""
        scores = self._scores(graph, self._rows(graph))
        messages = _Messages(graph, len(scores))
        return _softmax(messages.pass_around(scores, self.potentials, _MAX_SWEEPS)).T

    def _rows(self, graph: Graph) -> np.ndarray:
        indices = pd.Index(self.features).get_indexer(graph.features.ravel())
        return indices.reshape(graph.features.shape) + 1

    def _scores(self, graph: Graph, weight_rows: np.ndarray) -> np.ndarray:
        scores = sum(
            self.weights.T.take(rows, 1) * values
            for rows, values in zip(weight_rows, graph.shares)
        )
        return np.where(graph.allowed, scores, -np.inf)
