"""A keyed permutation of 0 .. size - 1 that needs no lookup table, so each task can evaluate it independently."""

import hashlib
from collections.abc import Callable

import numpy as np

from motecast.llm.arrays import splitmix64

_NUM_ROUNDS = 8


class FeistelPermutation:
    """A balanced Feistel network with cycle-walking (Black and Rogaway, 2002).

    The bit width is rounded up to an even number. An out-of-range output is re-encrypted until it
    is below ``size``, which takes fewer than four iterations on average. Suitable for shuffling,
    but not cryptographically secure.
    """

    def __init__(self, size: int, key: str) -> None:
        self.size = size
        self._half = np.uint64((max(size - 1, 1).bit_length() + 1) // 2)
        self._mask = (np.uint64(1) << self._half) - np.uint64(1)
        self._keys = np.frombuffer(
            hashlib.shake_256(key.encode()).digest(8 * _NUM_ROUNDS), "<u8"
        )

    def slots(self, indices: np.ndarray) -> np.ndarray:
        """Return the permuted position of each index."""
        return self._walk(indices, lambda values: self._encipher(values, self._keys))

    def numbers(self, positions: np.ndarray) -> np.ndarray:
        """Return the original index of each permuted position (the inverse of ``slots``)."""
        return self._walk(
            positions, lambda values: self._encipher(values, self._keys[::-1])
        )

    def _encipher(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        left = values >> self._half
        right = values & self._mask
        for round_key in round_keys:
            left, right = right, left ^ (splitmix64(right + round_key) & self._mask)
        return right << self._half | left

    def _walk(
        self, inputs: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(inputs).astype(np.uint64)
        pending_indices = np.arange(len(inputs))
        if (values >= self.size).any():
            raise ValueError(f"values must lie in 0 .. {self.size - 1}")
        while len(pending_indices):
            values[pending_indices] = permute(values[pending_indices])
            pending_indices = pending_indices[values[pending_indices] >= self.size]
        return values.astype(np.int64)
