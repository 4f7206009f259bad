"""A keyed permutation that any task can evaluate per element, without a lookup table or a sort."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from clickloom.llm.arrays import splitmix64


@dataclass(frozen=True)
class FeistelPermutation:
    """A permutation of 0 to `size` - 1 determined by `key`. Not cryptographically secure.

    A Feistel network permutes a domain rounded up to a power of four. Cycle walking (Black and
    Rogaway, 2002) reapplies it until the value is in range, in under four iterations on average.
    """

    size: int
    key: int

    def forward(self, values: np.ndarray) -> np.ndarray:
        """Apply the permutation to each value."""
        return self._walk(values, lambda block: self._network(block, self._subkeys()))

    def backward(self, values: np.ndarray) -> np.ndarray:
        """Apply the inverse permutation to each value."""
        return self._walk(
            values, lambda block: self._network(block, self._subkeys()[::-1])
        )

    def _subkeys(self) -> np.ndarray:
        return np.frombuffer(hashlib.sha512(str(self.key).encode()).digest(), "<u8")

    def _network(self, values: np.ndarray, subkeys: np.ndarray) -> np.ndarray:
        half_bits = max(((self.size - 1).bit_length() + 1) // 2, 1)
        mask = (1 << half_bits) - 1
        left, right = values >> half_bits, values & mask
        for subkey in subkeys:
            left, right = right, left ^ (splitmix64(right ^ subkey) & mask)
        return right << half_bits | left

    def _walk(
        self, values: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if np.any(values >= self.size):
            raise ValueError(f"values must be from 0 to {self.size - 1}")
        pending_indices = np.arange(len(values))
        while len(pending_indices):
            values[pending_indices] = permute(values[pending_indices])
            pending_indices = pending_indices[values[pending_indices] >= self.size]
        return values.astype(np.int64)
