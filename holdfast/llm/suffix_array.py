"""A word-level suffix array over the texts of a single task."""

from typing import NamedTuple

import numpy as np
import pandas as pd

from holdfast.llm.arrays import (
    find,
    factorize_rows,
    counts_to_offsets,
    find_runs,
    stable_argsort,
)

# Sorts before every word and never matches, even itself, so matches cannot cross text boundaries.
SEPARATOR = -1
# Bits per position, chosen so that three positions fit in one sort key.
_PLACE_BITS = 21


def append_separators(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Insert a separator after each text and return the new symbols and offsets."""
    return np.insert(symbols, offsets[1:], SEPARATOR), offsets + np.arange(len(offsets))


def to_dense_symbols(tokens: np.ndarray) -> np.ndarray:
    """Encode a stream of fingerprints as dense integer ids, preserving separators."""
    return np.where(tokens == SEPARATOR, SEPARATOR, factorize_rows(tokens[:, None]))


class Matches(NamedTuple):
    """Matched patterns, given by `starts` and `lengths`, that occur at `order[low:high]`."""

    starts: np.ndarray
    lengths: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, selection: np.ndarray) -> "Matches":
        """Select matches by index or boolean mask."""
        return Matches(*(field[selection] for field in self))

    def improve(self, longer: "Matches") -> None:
        """Overwrite matches in place with the longer matches that have the same start."""
        indices = self.starts.searchsorted(longer.starts)
        for field, values in zip(self, longer):
            field[indices] = values


class SuffixArray:
    """The suffixes of a separator-terminated symbol stream, sorted by prefix doubling.

    `order` holds their start positions. If `depth` is given, only that many symbols are compared,
    and suffixes that agree on all of them share a `rank`.
    """

    def __init__(self, symbols: np.ndarray, depth: int | None = None) -> None:
        size = len(symbols)
        depth = depth or size
        self.symbols = symbols
        self.order = stable_argsort(symbols - SEPARATOR)
        self.rank = np.empty(size, np.int64)
        self.rank[self.order] = np.arange(size)
        tied = np.arange(np.count_nonzero(symbols == SEPARATOR), size)
        tied = self._rank_ties(tied, symbols[self.order[tied]])
        prefix_length = 1
        while len(tied) and prefix_length < depth:
            step = min(prefix_length, depth - prefix_length)
            suffixes = self.order[tied]
            keys = self.rank[suffixes] * size + self.rank[suffixes + step]
            key_order = (
                stable_argsort(keys, _PLACE_BITS)
                if size < 1 << _PLACE_BITS
                else keys.argsort()
            )
            self.order[tied] = suffixes[key_order]
            tied = self._rank_ties(tied, keys[key_order])
            prefix_length += step

    def _rank_ties(self, positions: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
        """Rank the suffixes at `positions` by key and return the positions that are still tied."""
        starts, counts = find_runs(sorted_keys)
        self.rank[self.order[positions]] = np.repeat(positions[starts], counts)
        return positions[np.repeat(counts > 1, counts)]

    def longest_matches(
        self, patterns: np.ndarray, limits: np.ndarray | None = None
    ) -> Matches:
        """Binary-search for the longest match of each suffix of `patterns`, up to its length limit.

        No word is compared twice. Matches are doubled in length by combining the ranges already
        found for their halves, then extended with progressively shorter matches. Each suffix
        therefore needs a logarithmic number of searches, however long its match is.
        """
        limits = np.full(len(patterns), len(patterns)) if limits is None else limits
        alphabet_size = patterns.max(initial=0) - SEPARATOR + 1
        buckets = counts_to_offsets(
            np.bincount(self.symbols - SEPARATOR, minlength=alphabet_size)
        )
        low = buckets[patterns - SEPARATOR]
        high = buckets[patterns - SEPARATOR + 1]
        starts = np.flatnonzero((patterns != SEPARATOR) & (low < high))
        levels = [Matches(starts, np.ones_like(starts), low[starts], high[starts])]
        best = levels[0].take(np.arange(len(starts)))
        while len((doubled := self._extend(levels[-1], levels[-1], limits)).starts):
            best.improve(doubled)
            levels.append(doubled)
        for level, shorter_level in zip(levels[::-1], levels[-2::-1]):
            candidates = best.take(starts.searchsorted(level.starts))
            best.improve(self._extend(candidates, shorter_level, limits))
        return best

    def _extend(self, heads: Matches, tails: Matches, limits: np.ndarray) -> Matches:
        """Extend each head with its adjacent tail and return the extended matches that exist.

        Identical pairs share one binary search, which relies on suffixes with the same head being
        sorted by the rank of what follows it.
        """
        tail_idx = find(tails.starts, heads.starts + heads.lengths)
        can_extend = (tail_idx >= 0) & (
            heads.lengths + tails.lengths[tail_idx] <= limits[heads.starts]
        )
        heads = heads.take(can_extend)
        tails = tails.take(tail_idx[can_extend])
        codes = pd.factorize(heads.low * len(self.order) + heads.lengths)[0]
        codes, uniques = pd.factorize(codes * len(self.order) + tails.low)
        representatives = np.empty(len(uniques), np.int64)
        representatives[codes] = np.arange(len(codes))
        _, depths, low, high = heads.take(representatives)
        low = self._first_at_least(tails.low[representatives], depths, low, high)
        high = self._first_at_least(tails.high[representatives], depths, low, high)
        extended = Matches(
            heads.starts, heads.lengths + tails.lengths, low[codes], high[codes]
        )
        return extended.take(extended.low < extended.high)

    def _first_at_least(
        self, ranks: np.ndarray, depths: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Find the first suffix in each range whose rank at offset `depths` is at least `ranks`."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        # Most searches end at the first suffix in the range, so probe it before bisecting.
        middle = low[active]
        while len(active):
            is_below = self.rank[self.order[middle] + depths[active]] < ranks[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
            middle = (low[active] + high[active]) >> 1
        return low
