"""Learned binary codes and multi-index hashing over partitioned tables (Norouzi et al., 2012).

With m tables, step r probes table r mod m for substrings at Hamming distance r div m from the
query's. By the pigeonhole principle, a code missed by steps 0 to r differs in more than r bits.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from holdfast.llm.arrays import (
    find,
    counts_to_offsets,
    find_runs,
    spread,
    stable_argsort,
)

CODE_BITS = 128
_ROTATION_STEPS = 15
_PAIRS_PER_BATCH = 1 << 17
_VISITS_PER_BATCH = 1 << 13


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt


@dataclass(frozen=True)
class Quantizer:
    """Encodes rotated vectors as sign bits, so Hamming distance approximates angular distance.

    Indexed vectors are encoded relative to `centre`. Queries are not centred, since translating
    all indexed vectors equally preserves their ranking by inner product.
    """

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def learn(cls, sample: np.ndarray, seed: int) -> "Quantizer":
        """Fit a rotation to the sample using iterative quantisation (ITQ; Gong and Lazebnik)."""
        centre = sample.mean(axis=0)
        directions = np.unique(sample, axis=0) - centre
        directions /= np.maximum(
            np.linalg.norm(directions, axis=1, keepdims=True), 1e-300
        )
        random_matrix = np.random.default_rng(seed).normal(
            size=(len(centre), CODE_BITS)
        )
        rotation = _nearest_rotation(random_matrix)
        for _ in range(_ROTATION_STEPS):
            # Adding the current rotation preserves it in directions the sample does not span.
            rotation = _nearest_rotation(
                directions.T @ np.sign(directions @ rotation) + rotation
            )
        return cls(centre, rotation)

    def encode(self, directions: np.ndarray) -> np.ndarray:
        """Encode each direction vector as a row of 64-bit words."""
        return np.packbits(
            directions @ self.rotation > 0, axis=1, bitorder="little"
        ).view("<u8")


@functools.cache
def _bit_flip_masks(bits: int, least: int, most: int) -> np.ndarray:
    """Return all masks of width `bits` with a popcount from `least` to `most`, inclusive."""
    masks = np.zeros(1, np.int64)
    for bit in range(bits):
        masks = np.append(masks, masks[np.bitwise_count(masks) < most] | 1 << bit)
        masks = masks[np.bitwise_count(masks) >= least - (bits - 1 - bit)]
    return masks[np.bitwise_count(masks) >= least]


def _chunks(rows: np.ndarray, size: int) -> list[np.ndarray]:
    return np.split(rows, range(max(size, 1), len(rows), max(size, 1)))


@dataclass(frozen=True)
class Tables:
    """Hash table layout: one table per code substring, partitioned into cells by bit prefix."""

    substring_bits: int
    prefix_bits: int

    @classmethod
    def sized_for(cls, n_codes: int, min_cells: int) -> "Tables":
        """Size the tables for about one code per bucket and at least `min_cells` cells each."""
        bits = 16 if n_codes < 1 << 24 else 32
        return cls(bits, min((min_cells - 1).bit_length(), bits))

    @property
    def count(self) -> int:
        """The number of tables."""
        return CODE_BITS // self.substring_bits

    @property
    def suffix_bits(self) -> int:
        """The number of bits that identify a bucket within a cell."""
        return self.substring_bits - self.prefix_bits

    def substrings(self, codes: np.ndarray) -> np.ndarray:
        """Split codes into substrings, with one column per table."""
        return codes.view(f"<u{self.substring_bits // 8}")

    def cells_of(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's cell id in each table. Ids are unique across tables."""
        prefixes = self.substrings(codes).astype(np.int64) >> self.suffix_bits
        return np.arange(self.count) << self.prefix_bits | prefixes

    def distances(
        self, table: int, prev_radius: np.ndarray, radius: np.ndarray
    ) -> np.ndarray:
        """Return the min and max Hamming distance probed by steps in (`prev_radius`, `radius`]."""
        return np.array(
            [(prev_radius - table) // self.count + 1, (radius - table) // self.count]
        )

    def radius_for(self, flip_prob: float, max_miss_prob: float) -> int:
        """Return the first step at which a code's miss probability is at most `max_miss_prob`.

        Each bit differs from the query's with probability `flip_prob`. The result is well below
        the code's Hamming distance, as differing bits are rarely spread evenly across substrings.
        """
        bits = self.substring_bits
        pmf = [
            math.comb(bits, n) * flip_prob**n * (1 - flip_prob) ** (bits - n)
            for n in range(bits)
        ]
        tail_probs = 1 - np.cumsum([0, *pmf])
        n_probed = (
            np.arange(CODE_BITS)[:, None] - np.arange(self.count)
        ) // self.count + 1
        return int(np.count_nonzero(tail_probs[n_probed].prod(axis=1) > max_miss_prob))

    def routes(
        self, codes: np.ndarray, prev_radius: np.ndarray, radius: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of the (query index, cell id) pairs to probe."""
        for table, query_cells in enumerate(self.cells_of(codes).T):
            for (min_dist, max_dist), rows in _group_by_distance_range(
                self.distances(table, prev_radius, radius)
            ):
                masks = _bit_flip_masks(
                    self.prefix_bits, max(min_dist - self.suffix_bits, 0), max_dist
                )
                for chunk in _chunks(rows, _VISITS_PER_BATCH // max(len(masks), 1)):
                    yield np.repeat(chunk, len(masks)), (
                        query_cells[chunk, None] ^ masks
                    ).ravel()


def _group_by_distance_range(
    distances: np.ndarray,
) -> Iterator[tuple[list[int], np.ndarray]]:
    """Yield each non-empty distance range with the indices of its queries."""
    ranges, range_ids = np.unique(distances, axis=1, return_inverse=True)
    for range_id, (min_dist, max_dist) in enumerate(ranges.T.tolist()):
        if max(min_dist, 0) <= max_dist:
            yield [max(min_dist, 0), max_dist], np.flatnonzero(range_ids == range_id)


class Cell:
    """The codes in one cell, bucketed by their substring for that cell's table."""

    def __init__(self, tables: Tables, number: int, codes: np.ndarray) -> None:
        self._tables = tables
        self._number = number
        self._table = number >> tables.prefix_bits
        substrings = tables.substrings(codes)[:, self._table]
        self._rows = stable_argsort(substrings)
        self._codes = codes[self._rows]
        self._starts, self._sizes = find_runs(substrings[self._rows])
        self._values = substrings[self._rows[self._starts]]

    def probe(
        self,
        codes: np.ndarray,
        prev_radius: np.ndarray,
        radius: np.ndarray,
        max_dist: np.ndarray,
        n_retrieved: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query, row) indices for steps in (`prev_radius`, `radius`].

        Skips candidates whose Hamming distance exceeds `max_dist` or that another table finds at
        an earlier step. `n_retrieved` is incremented in place, including for skipped candidates.
        """
        tables = self._tables
        for queries, buckets in self._buckets(codes, prev_radius, radius):
            offsets = counts_to_offsets(self._sizes[buckets])
            split_points = offsets.searchsorted(
                range(_PAIRS_PER_BATCH, offsets[-1], _PAIRS_PER_BATCH)
            )
            for query_idx, bucket_idx in zip(
                np.split(queries, split_points), np.split(buckets, split_points)
            ):
                sizes = self._sizes[bucket_idx]
                query_idx = np.repeat(query_idx, sizes)
                entry_idx = spread(self._starts[bucket_idx], sizes)
                n_retrieved += np.bincount(query_idx, minlength=len(n_retrieved))
                diff_bits = codes.take(query_idx, 0) ^ self._codes.take(entry_idx, 0)
                candidates = np.flatnonzero(
                    sum(np.bitwise_count(diff_bits).T) <= max_dist[query_idx]
                )
                table_distances = np.bitwise_count(
                    tables.substrings(diff_bits.take(candidates, 0))
                )
                candidates = candidates[table_distances.argmin(axis=1) == self._table]
                yield query_idx[candidates], self._rows[entry_idx[candidates]]

    def _buckets(
        self, codes: np.ndarray, prev_radius: np.ndarray, radius: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the non-empty buckets in each query's distance range, scanning if there are few."""
        tables = self._tables
        substrings = tables.substrings(codes)[:, self._table]
        prefix_flips = tables.cells_of(codes)[:, self._table] ^ self._number
        substrings = (substrings ^ prefix_flips << tables.suffix_bits).astype(
            substrings.dtype
        )
        suffix_distances = tables.distances(
            self._table, prev_radius, radius
        ) - np.bitwise_count(prefix_flips)
        for (min_dist, max_dist), rows in _group_by_distance_range(suffix_distances):
            n_probes = sum(
                math.comb(tables.suffix_bits, bits)
                for bits in range(min_dist, max_dist + 1)
            )
            for chunk in _chunks(
                rows, _PAIRS_PER_BATCH // min(16 * n_probes + 1, len(self._values))
            ):
                if 16 * n_probes < len(self._values):
                    probe_keys = substrings[chunk, None] ^ _bit_flip_masks(
                        tables.suffix_bits, min_dist, max_dist
                    )
                    buckets = find(
                        self._values, probe_keys.ravel().astype(substrings.dtype)
                    )
                    yield np.repeat(chunk, n_probes)[buckets >= 0], buckets[
                        buckets >= 0
                    ]
                else:
                    distances = np.bitwise_count(substrings[chunk, None] ^ self._values)
                    hits = np.flatnonzero(
                        (distances >= min_dist) & (distances <= max_dist)
                    )
                    query_idx = hits // len(self._values)
                    yield chunk[query_idx], hits - query_idx * len(self._values)
