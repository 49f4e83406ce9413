"""A keyed permutation of an integer range, computed without a lookup table."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from holdfast.llm.arrays import mix

_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """Permutes 0 .. `size` - 1 by a Feistel network with cycle-walking (Black and Rogaway, 2002).

    The network's domain is `size` rounded up to a power of four. Out-of-range outputs are
    re-encrypted until they are back in range, which takes fewer than four passes on average.
    """

    size: int
    key: int

    def forward(self, values: np.ndarray) -> np.ndarray:
        """Apply the permutation to each value."""
        return self._walk(values, self._encrypt)

    def backward(self, values: np.ndarray) -> np.ndarray:
        """Apply the inverse permutation to each value."""
        return self._walk(values, self._decrypt)

    @property
    def _half_bits(self) -> int:
        return max((self.size - 1).bit_length() + 1, 2) // 2

    @property
    def _subkeys(self) -> np.ndarray:
        hashed_key = mix(np.array([self.key % 2**64], np.uint64))
        return mix(hashed_key + np.arange(_ROUNDS, dtype=np.uint64))

    def _scramble(self, half: np.ndarray, subkey: np.uint64) -> np.ndarray:
        return mix(half ^ subkey) >> (64 - self._half_bits)

    def _encrypt(self, values: np.ndarray) -> np.ndarray:
        left, right = np.divmod(values, 1 << self._half_bits)
        for subkey in self._subkeys:
            left, right = right, left ^ self._scramble(right, subkey)
        return left << self._half_bits | right

    def _decrypt(self, values: np.ndarray) -> np.ndarray:
        left, right = np.divmod(values, 1 << self._half_bits)
        for subkey in self._subkeys[::-1]:
            left, right = right ^ self._scramble(left, subkey), left
        return left << self._half_bits | right

    def _walk(
        self, values: np.ndarray, cipher: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only values from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = cipher(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)
