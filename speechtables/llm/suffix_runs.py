"""Sorted runs of a sparse suffix array: suffix extraction, front coding and duplicate detection.

A window is a substring of the minimum match length. Its anchor (minimizer) is the substring of ``anchor`` bytes with
the smallest hash, so equal windows have their anchors at the same offset (Roberts et al., "Reducing storage
requirements for biological sequence comparison", 2004). Only suffixes that start at an anchor are sorted. Each
extends to the end of its last window and stores the preceding bytes back to the start of its first, so every window
of every text is covered by exactly one suffix. Hashes are only used to select and route suffixes; equality is always
checked on the bytes.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from speechtables.llm.batches import (
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)
from speechtables.llm.loser_tree import (
    as_byte_strings,
    merge_runs,
    common_prefix_lengths,
)

SIGN_BIT = np.uint64(1 << 63)
POSITION_BITS = 24
NO_MARKS = np.empty((0, 2), np.int64)


class SortedRun(NamedTuple):
    """Sorted suffixes, one per row of bytes, and each row's longest common prefix (LCP) length with the previous row."""

    rows: np.ndarray
    shared: np.ndarray

    @classmethod
    def sort(cls, rows: np.ndarray) -> SortedRun:
        rows = rows.take(np.argsort(as_byte_strings(rows), kind="stable"), axis=0)
        return cls(rows, common_prefix_lengths(rows))

    def subset(self, mask: np.ndarray) -> SortedRun:
        """Filter the run to the rows where ``mask`` is true, deriving the new LCP lengths without comparing bytes."""
        indices = np.flatnonzero(mask)
        if not len(indices):
            return SortedRun(self.rows[:0], self.shared[:0])
        lcp = np.minimum.reduceat(
            self.shared[: indices[-1] + 1], np.append(0, indices[:-1] + 1)
        )
        return SortedRun(self.rows.take(indices, axis=0), lcp)


def unpack_marks(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode each mark into its first duplicate window's offset, its window count, and a within-document repeat flag."""
    return marks >> 16, marks >> 1 & 0x7FFF, (marks & 1).astype(bool)


class SuffixFormat:
    """The byte layout of suffixes for a given window length, and the operations that depend on it.

    Duplicates are reported as marks: rows of a document id and a bit-packed integer (see :func:`unpack_marks`).
    """

    def __init__(self, window: int) -> None:
        if not 10 <= window <= 255:
            raise ValueError("Repeats must be between 10 and 255 bytes long.")
        self.window = window
        self.anchor = max(8, window * 2 // 5)
        self.reach = window - self.anchor
        self.text_width = window + self.reach
        self.key_width = self.text_width + 2
        self.layout = np.dtype(
            [
                ("after", "u1", (window,)),
                ("before", "u1", (self.reach,)),
                ("n_after", "u1"),
                ("n_before", "u1"),
                ("doc", ">u8"),
                ("position", ">u4"),
                ("recurs", "u1"),
            ]
        )

    @property
    def bytes_per_suffix(self) -> float:
        """The expected distance in bytes between consecutive anchors."""
        return (self.reach + 2) / 2

    def fields(self, rows: np.ndarray) -> np.ndarray:
        return rows.view(self.layout)[:, 0]

    def draw(
        self, doc_ids: np.ndarray, positions: np.ndarray, chunks: Sequence[bytes]
    ) -> np.ndarray:
        """Extract the anchored suffixes from text chunks. Each chunk must be at least one window long."""
        offsets = lengths_to_offsets([len(chunk) for chunk in chunks])
        n_bytes = int(offsets[-1])
        data = np.frombuffer(
            b"".join([bytes(self.reach), *chunks, bytes(self.window + 8)]), np.uint8
        )
        words = np.ndarray(n_bytes + self.anchor, "<u8", data, self.reach, (1,)).copy()
        hashes = sum(
            words[offset : offset + n_bytes] * multiplier
            for offset, multiplier in _hash_terms(self.anchor)
        )
        rolling_min = hashes >> POSITION_BITS << POSITION_BITS | np.arange(
            n_bytes, dtype=np.uint64
        )
        width = 1
        while width <= self.reach:
            step = min(width, self.reach + 1 - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step

        windows = concat_ranges(offsets[:-1], np.diff(offsets) - self.window + 1)
        minimizers = rolling_min.take(windows)
        first_idx = np.flatnonzero(run_start_mask(minimizers))
        last_idx = np.append(first_idx[1:], len(windows)) - 1
        anchors = (minimizers[first_idx] & (1 << POSITION_BITS) - 1).astype(np.int64)
        chunk_idx = np.searchsorted(offsets, anchors, side="right") - 1

        rows = np.zeros((len(anchors), self.layout.itemsize), np.uint8)
        fields = self.fields(rows)
        fields["after"] = sliding_window_view(data, self.window)[anchors + self.reach]
        fields["before"] = sliding_window_view(data, self.reach)[anchors][:, ::-1]
        fields["n_after"], fields["n_before"] = (
            windows[last_idx] + self.window - anchors,
            anchors - windows[first_idx],
        )
        fields["doc"] = doc_ids[chunk_idx].view(np.uint64) ^ SIGN_BIT
        fields["position"] = positions[chunk_idx] + anchors - offsets[chunk_idx]
        rows[:, : self.text_width] *= self._in_use(rows)
        return rows

    def anchor_hashes(self, rows: np.ndarray) -> np.ndarray:
        return _hash_prefixes(rows, self.anchor)

    def route(
        self, run: SortedRun, hot_anchors: np.ndarray
    ) -> tuple[SortedRun, np.ndarray]:
        """Return the run, still sorted, and a routing key per suffix. Suffixes that share a window get the same key.

        To reduce skew, suffixes of ``hot_anchors`` are first expanded to one per window and keyed on the whole window.
        """
        keys = self.anchor_hashes(run.rows)
        is_hot = np.isin(keys, hot_anchors)
        if not is_hot.any():
            return run, keys
        run = SortedRun.sort(
            np.concatenate([run.rows[~is_hot], self._single_windows(run.rows[is_hot])])
        )
        keys = self.anchor_hashes(run.rows)
        return run, np.where(
            np.isin(keys, hot_anchors), _hash_prefixes(run.rows, self.key_width), keys
        )

    def pack(self, rows: np.ndarray) -> tuple[bytes, bytes]:
        """Front-code sorted suffixes and return their compressed metadata and tails (the bytes after each LCP)."""
        lcp = common_prefix_lengths(rows).astype("<u2")
        metadata = np.hstack(
            [lcp.view(np.uint8).reshape(-1, 2), rows[:, self.text_width :]]
        )
        tails = rows[:, : self.text_width][
            self._in_use(rows) & ~_prefix_mask(lcp, self.text_width)
        ]
        codec = pa.Codec("zstd", 3)
        return codec.compress(metadata.T.tobytes(), asbytes=True), codec.compress(
            tails.tobytes(), asbytes=True
        )

    def unpack(self, n_rows: int, metadata: bytes, tails: bytes) -> SortedRun:
        """Decode a run encoded by :meth:`pack`."""
        rows = np.zeros((n_rows, self.layout.itemsize), np.uint8)
        columns = (
            _decompress(metadata, n_rows * (2 + rows.shape[1] - self.text_width))
            .reshape(-1, n_rows)
            .T
        )
        lcp = columns[:, :2].copy().view("<u2")[:, 0]
        rows[:, self.text_width :] = columns[:, 2:]
        tail_mask = self._in_use(rows) & ~_prefix_mask(lcp, self.text_width)
        rows[:, : self.text_width][tail_mask] = _decompress(
            tails, np.count_nonzero(tail_mask)
        )
        # Restore the omitted prefix bytes by forward-filling each column from the byte just above each gap.
        column, row = np.divmod(
            np.flatnonzero(np.arange(self.text_width, dtype="<u2")[:, None] < lcp),
            n_rows,
        )
        gap_starts = np.flatnonzero(np.diff(column * n_rows + row, prepend=-1) != 1)
        rows[row, column] = np.repeat(
            rows[row[gap_starts] - 1, column[gap_starts]],
            np.diff(gap_starts, append=len(row)),
        )
        return SortedRun(rows, lcp)

    def merge(
        self, counts: Sequence[int], metadata: Sequence[bytes], tails: Sequence[bytes]
    ) -> SortedRun:
        """Merge several packed runs into one sorted run."""
        offsets = lengths_to_offsets(counts)
        rows = np.empty((offsets[-1], self.layout.itemsize), np.uint8)
        lcp = np.empty(offsets[-1], np.int64)
        for start, count, *packed in zip(
            offsets[:-1], counts, metadata, tails, strict=True
        ):
            if count:
                rows[start : start + count], lcp[start : start + count] = self.unpack(
                    count, *packed
                )
        if not len(rows):
            return SortedRun(rows, lcp)
        order, lcp = merge_runs(rows, lcp, np.unique(offsets))
        return SortedRun(rows.take(order, axis=0), lcp)

    def drop_copies(self, run: SortedRun) -> tuple[SortedRun, np.ndarray]:
        """Deduplicate suffixes, keeping the first occurrence, and return marks for duplicates in later documents.

        A duplicate within the earliest document sets ``recurs`` on the retained suffix instead, so that it is removed
        from the text only if the retained suffix is.
        """
        fields = self.fields(run.rows)
        is_first = run.shared < self.key_width
        duplicate_idx = np.flatnonzero(~is_first)
        original_idx = np.flatnonzero(is_first)[np.cumsum(is_first)[duplicate_idx] - 1]
        is_same_doc = fields["doc"][duplicate_idx] == fields["doc"][original_idx]
        fields["recurs"][original_idx[is_same_doc]] = 1
        duplicates = self.fields(run.rows[duplicate_idx[~is_same_doc]])
        return run.subset(is_first), _pack_marks(
            duplicates, duplicates["n_before"], self._window_counts(duplicates)
        )

    def repeated_windows(self, run: SortedRun) -> np.ndarray:
        """Return marks for the windows that also occur in a suffix of an earlier document."""
        max_lcp = np.maximum(run.shared, np.roll(run.shared, -1))
        is_candidate = max_lcp + self.fields(run.rows)["n_before"] >= self.window
        run = run.subset(is_candidate)
        max_lcp = max_lcp[is_candidate]
        fields = self.fields(run.rows)
        doc_ids = fields["doc"].astype(np.uint64)
        n_before = fields["n_before"].copy()
        n_after = fields["n_after"].copy()
        before_order = np.argsort(as_byte_strings(fields["before"]))
        before_lcp = common_prefix_lengths(fields["before"][before_order])
        before_rank = np.argsort(before_order)

        # Windows that start ``left_len`` bytes before their anchors are equal if they match on both sides of the anchor.
        is_duplicate = np.zeros((len(doc_ids), self.reach + 3), np.int8)
        for left_len in range(self.reach + 1):
            right_len = self.window - left_len
            candidates = np.flatnonzero(
                (n_before >= left_len) & (n_after >= right_len) & (max_lcp >= right_len)
            )
            after_groups = np.cumsum(run.shared < right_len)[candidates]
            before_groups = np.cumsum(before_lcp < left_len)[before_rank[candidates]]
            _, group_ids = np.unique(
                after_groups << 32 | before_groups, return_inverse=True
            )
            min_doc_ids = np.full(len(candidates), np.iinfo(np.uint64).max, np.uint64)
            np.minimum.at(min_doc_ids, group_ids, doc_ids[candidates])
            is_duplicate[candidates, left_len + 1] = (
                doc_ids[candidates] > min_doc_ids[group_ids]
            )
        row, bounds = np.nonzero(np.diff(is_duplicate, axis=1))
        return _pack_marks(
            self.fields(run.rows[row[::2]]),
            bounds[1::2] - 1,
            bounds[1::2] - bounds[::2],
        )

    def _window_counts(self, fields: np.ndarray) -> np.ndarray:
        return fields["n_before"].astype(np.int64) + fields["n_after"] - self.window + 1

    def _single_windows(self, rows: np.ndarray) -> np.ndarray:
        counts = self._window_counts(self.fields(rows))
        left_lens = concat_ranges(
            self.window - self.fields(rows)["n_after"].astype(np.int64), counts
        )
        window_rows = np.repeat(rows, counts, axis=0)
        fields = self.fields(window_rows)
        fields["n_before"], fields["n_after"] = left_lens, self.window - left_lens
        window_rows[:, : self.text_width] *= self._in_use(window_rows)
        return window_rows

    def _in_use(self, rows: np.ndarray) -> np.ndarray:
        """Return a mask of the text bytes in each suffix that belong to one of its windows. The rest are zero padding."""
        fields = self.fields(rows)
        return np.hstack(
            [
                _prefix_mask(fields["n_after"], self.window),
                _prefix_mask(fields["n_before"], self.reach),
            ]
        )


def _pack_marks(
    fields: np.ndarray, left_lens: np.ndarray, n_windows: np.ndarray
) -> np.ndarray:
    starts = fields["position"].astype(np.int64) - left_lens
    doc_ids = (fields["doc"].astype(np.uint64) ^ SIGN_BIT).view(np.int64)
    return np.column_stack([doc_ids, starts << 16 | n_windows << 1 | fields["recurs"]])


def _prefix_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return a boolean mask with ``width`` columns in which the first ``lengths[i]`` entries of row i are true."""
    return np.tri(width + 1, width, -1, bool).take(lengths, axis=0, mode="clip")


def _hash_terms(length: int) -> list[tuple[int, np.uint64]]:
    """Return the offsets of the 8-byte words that cover ``length`` bytes, each paired with an odd multiplier."""
    offsets = [*range(0, length - 8, 8), length - 8]
    return list(zip(offsets, mix64(np.array(offsets)) | 1, strict=True))


def _hash_prefixes(rows: np.ndarray, length: int) -> np.ndarray:
    """Return a non-negative 63-bit hash of the first ``length`` bytes of each row."""
    hashes = np.zeros(len(rows), np.uint64)
    for offset, _ in _hash_terms(length):
        hashes = mix64(hashes ^ rows[:, offset : offset + 8].view("<u8")[:, 0])
    return (hashes >> 1).view(np.int64)


def _decompress(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.Codec("zstd").decompress(data, size), np.uint8)
