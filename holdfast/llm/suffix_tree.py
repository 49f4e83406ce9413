"""A word-level suffix tree, truncated at a fixed depth and built one subtree at a time.

A suffix's path is encoded as fingerprints of its successive prefixes: one byte per word and eight
for the last. Once two paths diverge their remaining bytes are independent, so the collision
probability is at most 2**-64, and much lower if they diverge early.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from holdfast.llm.arrays import find, mix, counts_to_segment_ids
from holdfast.llm.parcels import make_records
from holdfast.llm.words import phrase_fingerprints, split_words


def leaf_dtype(depth: int) -> np.dtype:
    """Return the record dtype for a suffix: its path, start position and document id."""
    return np.dtype([("path", "u1", depth + 7), ("start", "i4"), ("doc_id", "i8")])


class FrequentPrefixes(NamedTuple):
    """Sorted prefixes of one length shared by too many suffixes, with their first occurrences."""

    length: int
    prefix: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray


class Suffixes:
    """The suffixes of at least `depth` words in a batch of passages (`doc_id`, `start`, `text`)."""

    def __init__(self, passages: pa.RecordBatch, depth: int) -> None:
        words = split_words(passages["text"])
        self._depth = depth
        self._words = words.fingerprints()
        self._firsts, passage_idx = words.windows(depth)
        self.doc_id = passages["doc_id"].to_numpy()[passage_idx]
        self.start = (
            self._firsts
            + (passages["start"].to_numpy() - words.offsets[:-1])[passage_idx]
        )

    def prefixes(self, indices: np.ndarray, length: int) -> np.ndarray:
        """Return fingerprints of the first `length` words of the suffixes at `indices`."""
        return phrase_fingerprints(self._words, self._firsts[indices], length).view(
            np.int64
        )

    def partition(
        self, frequent: Sequence[FrequentPrefixes]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's shortest infrequent prefix, and the indices of those without one."""
        partition_keys = np.zeros(len(self.start), np.int64)
        skewed_idx = np.arange(len(self.start))
        for level in frequent:
            partition_keys[skewed_idx] = self.prefixes(skewed_idx, level.length)
            skewed_idx = skewed_idx[find(level.prefix, partition_keys[skewed_idx]) >= 0]
        return partition_keys, skewed_idx

    def leaves(self) -> np.ndarray:
        """Return every suffix as a `leaf_dtype` record."""
        leaves = make_records(
            leaf_dtype(self._depth), doc_id=self.doc_id, start=self.start
        )
        prefix_hashes = np.zeros(len(leaves), np.uint64)
        for depth in range(self._depth):
            prefix_hashes = mix(prefix_hashes + self._words[depth:][self._firsts])
            leaves["path"][:, depth] = prefix_hashes >> 56
        leaves["path"][:, -8:] = prefix_hashes.view(np.uint8).reshape(-1, 8)
        return leaves


class Subtree:
    """The subtree under a set of prefixes, stored as its leaves sorted by path.

    `branching[i]` is the longest common prefix (LCP), in words, of leaf `i` and the previous leaf.
    An internal node of depth d is a run of leaves with an LCP of at least d.
    """

    def __init__(self, leaves: np.ndarray, depth: int) -> None:
        paths = leaves["path"].copy()
        order = np.argsort(paths.view(f"S{paths.shape[1]}").ravel())
        paths = paths.take(order, axis=0)
        mismatches = paths[1:] != paths[:-1]
        branch_depths = np.minimum(mismatches.argmax(axis=1), depth - 1)
        self.branching = np.append(
            0, np.where(mismatches.any(axis=1), branch_depths, depth)
        )
        self.leaves = leaves.take(order)

    def deep_nodes(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the leaves under internal nodes at least `depth` deep, and the count per node."""
        node_starts = np.flatnonzero(self.branching < depth)
        sizes = np.diff(node_starts, append=len(self.leaves))
        return self.leaves[np.repeat(sizes > 1, sizes)], sizes[sizes > 1]

    def repeats(self, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the leaves whose first `depth` words also occur in an earlier document.

        The document id and start position of each one's first occurrence are returned as well.
        """
        leaves, sizes = self.deep_nodes(depth)
        node_idx = counts_to_segment_ids(sizes)
        node_starts = np.cumsum(sizes) - sizes
        source_id = np.minimum.reduceat(leaves["doc_id"], node_starts)[node_idx]
        is_duplicate = leaves["doc_id"] > source_id
        source_starts = np.where(is_duplicate, np.iinfo(np.int32).max, leaves["start"])
        return (
            leaves[is_duplicate],
            source_id[is_duplicate],
            np.minimum.reduceat(source_starts, node_starts)[node_idx[is_duplicate]],
        )
