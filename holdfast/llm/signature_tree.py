"""A tree of set signatures, with a dual-tree traversal that finds candidate similar pairs."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

SIGNATURE_WORDS = 16
_FAN_OUT = 4
_WORDS_PER_BATCH = 1 << 19


class _Level(NamedTuple):
    """The nodes at one tree level. Each field aggregates over all sets in a node's subtree."""

    bitmap: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    # Maximum number of tokens that any one set lost to bit collisions in its signature.
    hidden: np.ndarray
    first_partner: np.ndarray
    partners_end: np.ndarray

    def parents(self) -> "_Level":
        starts = np.arange(0, len(self.bitmap), _FAN_OUT)
        reducers = (
            np.bitwise_or,
            np.minimum,
            np.maximum,
            np.maximum,
            np.minimum,
            np.maximum,
        )
        return _Level(
            *(reducer.reduceat(field, starts) for reducer, field in zip(reducers, self))
        )


def _count_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


def count_common_bits(
    bitmaps: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the bits set in both bitmaps for each pair of row indices."""
    counts = np.empty(len(left), np.int64)
    batch_size = max(_WORDS_PER_BATCH // bitmaps.shape[1], 1)
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        counts[batch] = _count_bits(
            bitmaps.take(left[batch], 0) & bitmaps.take(right[batch], 0)
        )
    return counts


class SignatureTree:
    """Index with sets at the leaves, and OR-combined bitmaps and size ranges at internal nodes."""

    def __init__(
        self,
        token_bitmaps: np.ndarray,
        sizes: np.ndarray,
        first_partner: np.ndarray,
        partners_end: np.ndarray,
    ) -> None:
        """Index sets of the given sizes, each to be compared with a range of the other sets.

        `token_bitmaps` has one row per set and one bit per token shared with another set. Its width
        is a multiple of `SIGNATURE_WORDS`, and each row is OR-folded into the set's signature.
        """
        bitmap = np.bitwise_or.reduce(
            token_bitmaps.reshape(len(token_bitmaps), -1, SIGNATURE_WORDS), axis=1
        )
        collisions = _count_bits(token_bitmaps) - _count_bits(bitmap)
        self._levels = [
            _Level(bitmap, sizes, sizes, collisions, first_partner, partners_end)
        ]
        while len(self._levels[-1].bitmap) > 1:
            self._levels.append(self._levels[-1].parents())

    def candidates(self, threshold_pct: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of pairs, including all with Jaccard similarity >= `threshold_pct`."""
        root = np.zeros(1, np.int64)
        return self._descend(len(self._levels) - 1, root, root, threshold_pct)

    def _descend(
        self, height: int, left: np.ndarray, right: np.ndarray, threshold_pct: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        left, right = self._prune(height, left, right, threshold_pct)
        if height == 0:
            yield left, right
            return
        left_offsets, right_offsets = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
        batch_size = _WORDS_PER_BATCH // SIGNATURE_WORDS // _FAN_OUT**2
        for start in range(0, len(left), batch_size):
            left_children = (
                left[start : start + batch_size, None] * _FAN_OUT + left_offsets
            ).ravel()
            right_children = (
                right[start : start + batch_size, None] * _FAN_OUT + right_offsets
            ).ravel()
            in_bounds = np.maximum(left_children, right_children) < len(
                self._levels[height - 1].bitmap
            )
            yield from self._descend(
                height - 1,
                left_children[in_bounds],
                right_children[in_bounds],
                threshold_pct,
            )

    def _prune(
        self, height: int, left: np.ndarray, right: np.ndarray, threshold_pct: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep the node pairs whose upper bound on Jaccard similarity meets the threshold."""
        nodes = self._levels[height]
        leaves_per_node = _FAN_OUT**height
        range_start = np.maximum(nodes.first_partner[left], right * leaves_per_node)
        in_range = range_start < np.minimum(
            nodes.partners_end[left], (right + 1) * leaves_per_node
        )
        left, right = left[in_range], right[in_range]
        max_overlap = count_common_bits(nodes.bitmap, left, right)
        max_overlap += np.minimum(nodes.hidden[left], nodes.hidden[right])
        max_overlap = np.minimum(
            max_overlap, np.minimum(nodes.largest[left], nodes.largest[right])
        )
        min_union = nodes.smallest[left] + nodes.smallest[right] - max_overlap
        is_candidate = 100 * max_overlap >= threshold_pct * min_union
        return left[is_candidate], right[is_candidate]
