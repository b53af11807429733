"""Pseudo-random permutations that can be evaluated at any index without being materialized."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_NUM_ROUNDS = 5
_MIN_BITS = 6


class Permutations:
    """One permutation of ``0 .. size - 1`` per seed.

    Multiplication by an odd number, addition and xorshift are all bijective at a fixed bit width.
    Out-of-range results are scrambled again until they are below ``size`` (cycle walking).
    """

    def __init__(self, size: int, seeds: Sequence[int], stream: int) -> None:
        self._size = size
        self._bits = max(_MIN_BITS, (size - 1).bit_length())
        dtype = np.uint32 if self._bits < 32 else np.uint64
        keys = [
            np.random.SeedSequence([seed, stream]).generate_state(
                2 * _NUM_ROUNDS, dtype
            )
            for seed in seeds
        ]
        self._keys = np.array(keys).T.reshape(_NUM_ROUNDS, 2, -1)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the permuted ``positions``, one row per seed. Accepts one shared row or one row per seed."""
        permuted = self._scrambled(
            positions.astype(self._keys.dtype), self._keys[..., None]
        )
        flat = permuted.reshape(-1)
        pending = np.flatnonzero(flat >= self._size)
        while pending.size:
            flat[pending] = self._scrambled(
                flat[pending], self._keys.take(pending // permuted.shape[1], axis=-1)
            )
            pending = pending[flat[pending] >= self._size]
        return permuted

    def _scrambled(self, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        for multiplier, offset in keys:
            values = (values * (multiplier | 1) + offset) & (2**self._bits - 1)
            values ^= values >> (self._bits // 2)
        return values
