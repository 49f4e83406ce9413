"""A maximum-entropy model of the next output, with hashed features and a hierarchical softmax.

The outputs are the leaves of a Huffman tree of classes, so a prediction takes a few small
softmaxes instead of a single large one. Each context feature hashes to a row of weights for the
softmax within each class.

The log-likelihood gradient is each weight's observed count minus its expected count. Both are sums
over tokens, so tasks can accumulate them independently and partitioning does not affect the update.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from holdfast.llm.arrays import mix, counts_to_offsets, counts_to_segment_ids, spread

WIDTH = 8
# Token lags for each feature: a bigram, a trigram, and two skip-grams.
FEATURE_LAGS = ((1,), (1, 2), (2,), (3,))

_START_TOKEN = 2**64 - 1
_TOKENS_PER_BATCH = 8192
# All features update at once, so the learning rate scales each step down. The prior smooths low counts.
_RATE, _PRIOR = 0.4, 3.0


def hash_contexts(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of the lagged context tokens for each feature and token."""
    lagged_tokens = {}
    for lag in {lag for lags in FEATURE_LAGS for lag in lags}:
        lagged_tokens[lag] = np.roll(tokens.view(np.uint64), lag)
        pad_indices = spread(offsets[:-1], np.minimum(np.diff(offsets), lag))
        lagged_tokens[lag][pad_indices] = _START_TOKEN
    contexts = np.empty((len(FEATURE_LAGS), len(tokens)), np.uint32)
    for feature_index, lags in enumerate(FEATURE_LAGS):
        hashes = 0
        for lag in lags:
            hashes = mix(hashes + lagged_tokens[lag])
        contexts[feature_index] = hashes >> 32
    return contexts


def _build_class_tree(masses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each class's child masses, and the slots of all classes followed by all outputs."""
    n_classes = max(-(-(len(masses) - 1) // (WIDTH - 1)), 1)
    n_padding = n_classes * (WIDTH - 1) + 1 - len(masses)
    node_masses = np.concatenate([np.zeros(n_classes), masses, np.zeros(n_padding)])
    leaves = n_classes + np.argsort(node_masses[n_classes:], kind="stable")
    children = np.empty((n_classes, WIDTH), np.int64)
    next_unmerged = n_classes - 1
    for class_id in reversed(range(n_classes)):
        unmerged_classes = np.arange(
            next_unmerged, max(class_id, next_unmerged - WIDTH), -1
        )
        candidates = np.concatenate([leaves[:WIDTH], unmerged_classes])
        children[class_id] = candidates[
            np.argsort(node_masses[candidates], kind="stable")[:WIDTH]
        ]
        node_masses[class_id] = node_masses[children[class_id]].sum()
        n_internal = np.count_nonzero(children[class_id] < n_classes)
        leaves = leaves[WIDTH - n_internal :]
        next_unmerged = next_unmerged - n_internal
    slots = np.zeros(len(node_masses), np.int64)
    slots[children.ravel()] = np.arange(children.size)
    return node_masses[children], slots


def gradient_step(counts: np.ndarray) -> np.ndarray:
    """Compute the additive weight update from observed and expected counts.

    The update is the gradient divided by the counts' logarithmic mean, as in iterative scaling,
    so the step size suits both frequent and rare features.
    """
    observed, expected = counts + _PRIOR
    return _RATE * np.log(observed / expected)


@dataclass(frozen=True)
class ClassTree:
    """A Huffman tree rooted at class 0. `bias[c]` holds the unigram logits of class c's children.

    `seats` holds each class's slot, then each output's: child m of class c has slot c * WIDTH + m.
    """

    bias: np.ndarray
    seats: np.ndarray

    @classmethod
    def of(cls, masses: np.ndarray) -> "ClassTree":
        """Build a tree in which each output's probability is proportional to its mass."""
        child_masses, slots = _build_class_tree(masses)
        child_masses += 1e-12
        bias = np.log(child_masses / child_masses.sum(axis=1, keepdims=True))
        return cls(bias.astype(np.float32), slots.astype(np.int32))

    @cached_property
    def _paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The flattened leaf-to-root slots of all outputs, with each path's offset and length."""
        levels = [self.seats[len(self.bias) :]]
        while (has_next_level := levels[-1] >= WIDTH).any():
            levels.append(np.where(has_next_level, self.seats[levels[-1] // WIDTH], -1))
        paths = np.column_stack(levels).astype(np.int64)
        depths = np.count_nonzero(paths >= 0, axis=1)
        return paths[paths >= 0], counts_to_offsets(depths), depths

    def paths(self, outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each output's path length and the slots of those paths, concatenated in order."""
        slots, offsets, depths = self._paths
        depths = depths.take(outputs)
        return depths, slots.take(spread(offsets.take(outputs), depths))


class MaxEnt:
    """A class tree with zero-initialized weights. `rows_per_feature` must be a power of two."""

    def __init__(self, tree: ClassTree, rows_per_feature: int) -> None:
        self.tree, self.rows = tree, rows_per_feature
        self.weights = np.zeros(
            (len(FEATURE_LAGS) * rows_per_feature + len(tree.bias), WIDTH), np.float32
        )

    def log_probabilities(
        self, outputs: np.ndarray, contexts: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each output given its context."""
        log_probs = [
            np.add.reduceat(
                np.log(exp_logits.take(target_indices) / normalizers),
                counts_to_offsets(depths)[:-1],
            )
            for depths, _, exp_logits, normalizers, target_indices in self._choices(
                outputs, contexts
            )
        ]
        return np.concatenate(log_probs, dtype=np.float64)

    def no_counts(self) -> np.ndarray:
        """Return a zeroed accumulator for each weight's observed and expected counts."""
        return np.zeros((2, *self.weights.shape), np.float32)

    def tally(
        self, outputs: np.ndarray, contexts: np.ndarray, counts: np.ndarray
    ) -> None:
        """Add the observed and expected counts for `outputs` to `counts` in place."""
        # Viewing float32 pairs as complex64 lets each addition update two counts at once.
        observed = counts[0].ravel()
        expected = counts[1].view(np.complex64).T
        for _, active_rows, probs, normalizers, target_indices in self._choices(
            outputs, contexts
        ):
            probs *= (1 / normalizers)[:, None]
            target_children = target_indices & WIDTH - 1
            prob_pairs = probs.view(np.complex64).T.copy()
            for rows in active_rows:
                np.add.at(observed, rows * WIDTH + target_children, np.float32(1))
                for column, column_probs in zip(expected, prob_pairs):
                    np.add.at(column, rows, column_probs)

    def _choices(
        self, outputs: np.ndarray, contexts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield path lengths, active rows, exp(logits), normalizers and target indices by batch."""
        feature_offsets = np.arange(len(FEATURE_LAGS))[:, None] * self.rows
        for start in range(0, len(outputs), _TOKENS_PER_BATCH):
            batch = slice(start, start + _TOKENS_PER_BATCH)
            depths, slots = self.tree.paths(outputs[batch])
            class_ids = slots >> WIDTH.bit_length() - 1
            active_rows = (feature_offsets + (contexts[:, batch] & self.rows - 1)).take(
                counts_to_segment_ids(depths), 1
            )
            active_rows += class_ids
            logits = self.tree.bias.take(class_ids, axis=0)
            for rows in active_rows:
                logits += self.weights.take(rows, axis=0, mode="clip")
            exp_logits = np.exp(logits.clip(-40, 40, out=logits), out=logits)
            target_indices = (np.arange(len(slots)) - class_ids) * WIDTH + slots
            yield depths, active_rows, exp_logits, np.einsum(
                "ij->i", exp_logits
            ), target_indices
