"""K-way merge of sorted byte string runs using loser trees that track longest common prefixes (LCPs).

Each tree entry stores the length of its LCP with the last output string. Of two entries, the one with the longer
LCP is smaller, so the strings need not be read. If the LCPs are equal, the comparison starts after the common
prefix (Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting", 2017).

Strings are the rows of a byte matrix. The key space is range-partitioned with one tree per range, and all trees
advance in lockstep, so each comparison is vectorised across trees.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# An entry is packed as ``lcp << 32 | row``. The sentinel for an exhausted run loses to every entry.
ROW_MASK = (1 << 32) - 1
EXHAUSTED = -1
MIN_ROWS_PER_TREE = 64
SAMPLES_PER_TREE = 16


def as_byte_strings(rows: np.ndarray) -> np.ndarray:
    """Return the rows of a byte matrix as fixed-width strings that NumPy sorts bytewise."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}")[:, 0]


def common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return each row's LCP length in bytes with the previous row, or 0 for the first row."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def merge_runs(
    rows: np.ndarray, lcps: np.ndarray, run_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``rows`` and the LCP array for that order.

    ``rows`` holds sorted runs delimited by ``run_offsets``, and ``lcps`` holds the LCP lengths within each run.
    """
    depth = (len(run_offsets) - 2).bit_length()
    n_leaves = 1 << depth
    starts, ends = _partition_key_ranges(rows, run_offsets, n_leaves)
    successor = np.append(
        lcps[1:].astype(np.int64) << 32 | np.arange(1, len(rows)), EXHAUSTED
    )
    successor[ends[ends > starts] - 1] = EXHAUSTED
    leaf = n_leaves + np.repeat(np.arange(len(run_offsets) - 1), np.diff(run_offsets))

    # Order trees by descending size so that the active trees always form a prefix.
    sizes = (ends - starts).sum(axis=1)
    tree_order = np.argsort(-sizes, kind="stable")
    output_offsets = (np.cumsum(sizes) - sizes)[tree_order]
    active_counts = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]

    comparator = _LcpComparator(rows)
    losers = np.empty((len(sizes), n_leaves), np.int64)
    winners = np.where(ends > starts, starts, EXHAUSTED)[tree_order].ravel()
    for level in reversed(range(depth)):
        winners, level_losers = comparator.play(winners[0::2], winners[1::2])
        losers[:, 1 << level : 2 << level] = level_losers.reshape(len(sizes), -1)

    losers = losers.ravel()
    tree_offsets = np.arange(len(sizes)) * n_leaves
    merged = np.empty(len(rows), np.int64)
    for step, n_active in enumerate(active_counts.tolist()):
        merged[output_offsets[:n_active] + step] = winners[:n_active]
        emitted_rows = winners[:n_active] & ROW_MASK
        winners = successor[emitted_rows]
        node = leaf[emitted_rows]
        for _ in range(depth):
            node >>= 1
            slot = tree_offsets[:n_active] + node
            winners, losers[slot] = comparator.play(winners, losers[slot])

    # Fix the LCPs at range boundaries: a tree's first row was never compared with the previous tree's last row.
    boundaries = output_offsets[: active_counts[0]]
    boundaries = boundaries[boundaries > 0]
    _, boundary_entries = comparator.play(
        merged[boundaries - 1] & ROW_MASK, merged[boundaries]
    )
    merged[boundaries] = boundary_entries
    return merged & ROW_MASK, merged >> 32


def _partition_key_ranges(
    rows: np.ndarray, run_offsets: np.ndarray, n_leaves: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) row offsets for each tree and run."""
    strings = as_byte_strings(rows)
    stride = max(MIN_ROWS_PER_TREE, n_leaves) // SAMPLES_PER_TREE
    splitters = np.sort(strings[::stride])[SAMPLES_PER_TREE::SAMPLES_PER_TREE]
    bounds = np.zeros((len(splitters) + 2, n_leaves), np.int64)
    for run, (start, end) in enumerate(pairwise(run_offsets)):
        bounds[0, run], bounds[-1, run] = start, end
        bounds[1:-1, run] = start + np.searchsorted(strings[start:end], splitters)
    return bounds[:-1], bounds[1:]


class _LcpComparator:
    """Compares tree entries whose LCP lengths are relative to the same smaller string."""

    def __init__(self, rows: np.ndarray) -> None:
        self.width = rows.shape[1]
        self.bytes = np.concatenate([rows.ravel(), np.zeros(self.width + 1, np.uint8)])
        self.tails = sliding_window_view(self.bytes, self.width + 1)

    def play(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare entries pairwise. Return the winners unchanged and the losers with their LCP against the winner."""
        winners = np.maximum(left, right)
        losers = np.minimum(left, right)
        tied = np.flatnonzero(((winners ^ losers) <= ROW_MASK) & (losers != EXHAUSTED))
        row_a = winners[tied]
        row_b = losers[tied] & ROW_MASK
        lcp, row_a = row_a >> 32, row_a & ROW_MASK
        offset_a = row_a * self.width + lcp
        offset_b = row_b * self.width + lcp
        mismatches = self.tails[offset_a] != self.tails[offset_b]
        mismatches[:, -1] = True
        suffix_lcp = mismatches.argmax(axis=1)
        smaller_row = np.where(
            self.bytes[offset_a + suffix_lcp] > self.bytes[offset_b + suffix_lcp],
            row_b,
            row_a,
        )
        winners[tied] = lcp << 32 | smaller_row
        losers[tied] = np.minimum(lcp + suffix_lcp, self.width) << 32 | (
            row_a + row_b - smaller_row
        )
        return winners, losers
