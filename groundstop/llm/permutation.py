"""A keyed pseudorandom permutation of a range of any size, computed without a lookup table."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from groundstop.llm.arrays import GOLDEN_GAMMA, mix64

_ROUNDS = 6


@dataclass(frozen=True)
class FeistelPermutation:
    """A bijection on ``range(size)``, following Black and Rogaway (2002).

    A Feistel network permutes a domain whose size is the smallest even power of two covering the
    range. Out-of-range values are permuted again until they are in range (cycle walking).
    """

    size: int
    key: int

    def forward(self, positions: np.ndarray) -> np.ndarray:
        """Map original positions to permuted positions."""
        return self._walk(
            positions, lambda values: self._network(values, self._step_keys)
        )

    def backward(self, permuted: np.ndarray) -> np.ndarray:
        """Map permuted positions back to original positions."""
        return self._walk(
            permuted, lambda values: self._network(values, self._step_keys[::-1])
        )

    @property
    def _step_keys(self) -> np.ndarray:
        seed = mix64(np.array([self.key % 2**64], np.uint64))
        return mix64(seed + np.arange(1, _ROUNDS + 1, dtype=np.uint64) * GOLDEN_GAMMA)

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        left = values >> half_bits
        right = values & 2**half_bits - 1
        for key in round_keys:
            left, right = right, left ^ mix64(right + key) >> 64 - half_bits
        return right << half_bits | left

    def _walk(
        self, values: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"positions lie in range({self.size})")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)
