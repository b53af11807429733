"""Train/test splitting and clip sampling for the replicates of a few-shot experiment."""

from __future__ import annotations

import numpy as np

from speechtables.kernels.permutation import Permutations


class Splits:
    """Train/test splits for a set of replicates.

    Clips are indexed consecutively by language, and ``sizes`` gives the count per language. A replicate holds out
    the clips whose permuted index is below ``n_test``, so any task can determine a clip's split from its index.
    """

    def __init__(self, sizes: np.ndarray, n_test: int, replicates: np.ndarray) -> None:
        self.sizes = sizes
        self.n_test = n_test
        self.replicates = replicates
        self._order = Permutations(int(sizes.sum()), replicates, stream=0)

    def held_out(self, clip_indices: np.ndarray) -> np.ndarray:
        """Return a boolean mask of test set membership, indexed by replicate and clip."""
        return self._order.at(clip_indices) < self.n_test

    def drawn(self, k: int) -> np.ndarray:
        """Sample ``k`` training clips per replicate and language in random order, padding with -1 if too few exist."""
        sampled = np.full((len(self.replicates), len(self.sizes), k), -1)
        for language, size in enumerate(self.sizes.tolist()):
            permutations = Permutations(size, self.replicates, stream=1 + language)
            n_candidates = k
            is_done = False
            while not is_done:
                n_candidates = min(2 * n_candidates, size)
                clip_indices = self.sizes[:language].sum() + permutations.at(
                    np.arange(n_candidates)
                ).astype(np.int64)
                clip_indices[self.held_out(clip_indices)] = -1
                is_done = (
                    n_candidates == size or (clip_indices >= 0).sum(axis=1).min() >= k
                )
            train_first_order = np.argsort(clip_indices < 0, axis=1, stable=True)[:, :k]
            sampled[:, language, :size] = np.take_along_axis(
                clip_indices, train_first_order, axis=1
            )
        return sampled
