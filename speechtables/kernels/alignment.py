"""Vectorized word alignment over batches of sentence pairs. Words are encoded as integers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

GAP_INDEX = -1

_DIAGONAL, _DELETION, _INSERTION = range(3)

# Limit on the total number of cells in a batch's padded edit distance matrices.
_MAX_CELLS = 4_000_000


@dataclass(frozen=True)
class _PairBatch:
    """A batch of similar-length sentence pairs, one per row, right-padded."""

    numbers: np.ndarray
    ref: np.ndarray
    ref_length: np.ndarray
    hyp: np.ndarray
    hyp_length: np.ndarray


def count_edits(
    refs: pa.ListArray, hyps: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the edits and substitutions in each pair's minimum-edit alignment, breaking ties by most matches.

    For a fixed edit count, more matches means fewer substitutions, so substitutions get a slightly higher cost.
    """
    edits, substitutions = np.zeros((2, len(refs)), np.int64)
    for batch in _batch_pairs_by_length(refs, hyps):
        edit_cost = batch.ref.shape[1] + 1
        total_cost = batch.hyp_length * edit_cost
        for row_idx, (costs, _, _) in enumerate(
            _iter_cost_rows(batch, edit_cost, edit_cost + 1), start=1
        ):
            finished = np.flatnonzero(batch.ref_length == row_idx)
            total_cost[finished] = costs[finished, batch.hyp_length[finished]]
        edits[batch.numbers], substitutions[batch.numbers] = np.divmod(
            total_cost, edit_cost
        )
    return edits, substitutions


def find_errors(refs: pa.ListArray, hyps: pa.ListArray) -> np.ndarray:
    """Return one row per edit: pair index, reference word index and hypothesis word index.

    Gaps are marked with ``GAP_INDEX``. The backtrace prefers a match or substitution, then a deletion.
    """
    errors = [np.empty((0, 3), np.int64)]
    for batch in _batch_pairs_by_length(refs, hyps):
        backpointers = np.full(
            (batch.ref.shape[1] + 1, len(batch.ref), batch.hyp.shape[1] + 1),
            _INSERTION,
            np.int8,
        )
        for row, (costs, diagonal_costs, deletion_costs) in zip(
            backpointers[1:], _iter_cost_rows(batch, 1, 1)
        ):
            row[costs == deletion_costs] = _DELETION
            row[:, 1:][costs[:, 1:] == diagonal_costs] = _DIAGONAL
        ref_pos = batch.ref_length.copy()
        hyp_pos = batch.hyp_length.copy()
        while (active := np.flatnonzero(ref_pos + hyp_pos)).size:
            edit_op = backpointers[ref_pos[active], active, hyp_pos[active]]
            ref_pos[active] -= edit_op != _INSERTION
            hyp_pos[active] -= edit_op != _DELETION
            ref_idx = np.where(edit_op == _INSERTION, GAP_INDEX, ref_pos[active])
            hyp_idx = np.where(edit_op == _DELETION, GAP_INDEX, hyp_pos[active])
            is_error = (edit_op != _DIAGONAL) | (
                batch.ref[active, ref_idx] != batch.hyp[active, hyp_idx]
            )
            errors.append(
                np.column_stack([batch.numbers[active], ref_idx, hyp_idx])[is_error]
            )
    return np.concatenate(errors)


def _iter_cost_rows(
    batch: _PairBatch, gap_cost: int, sub_cost: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the minimum, diagonal and deletion costs for each row of the edit distance matrices."""
    insertion_costs = np.arange(batch.hyp.shape[1] + 1) * gap_cost
    costs = np.tile(insertion_costs, (len(batch.ref), 1))
    for ref_words in batch.ref.T:
        diagonal_costs = costs[:, :-1] + sub_cost * (batch.hyp != ref_words[:, None])
        deletion_costs = costs + gap_cost
        candidate_costs = np.column_stack(
            [deletion_costs[:, 0], np.minimum(deletion_costs[:, 1:], diagonal_costs)]
        )
        costs = (
            np.minimum.accumulate(candidate_costs - insertion_costs, axis=1)
            + insertion_costs
        )
        yield costs, diagonal_costs, deletion_costs


def _batch_pairs_by_length(
    refs: pa.ListArray, hyps: pa.ListArray
) -> Iterator[_PairBatch]:
    max_lengths = np.maximum(
        refs.value_lengths().to_numpy(), hyps.value_lengths().to_numpy()
    )
    length_buckets = np.ceil(np.log2(max_lengths + 1)).astype(int)
    for bucket in np.unique(length_buckets):
        bucket_indices = np.flatnonzero(length_buckets == bucket)
        batch_size = max(1, _MAX_CELLS // 4**bucket)
        for indices in np.split(
            bucket_indices, range(batch_size, len(bucket_indices), batch_size)
        ):
            yield _PairBatch(
                indices,
                *_pad_sequences(refs.take(indices)),
                *_pad_sequences(hyps.take(indices)),
            )


def _pad_sequences(sequences: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    lengths = sequences.value_lengths().to_numpy().astype(np.int64)
    padded = np.zeros((len(lengths), max(1, lengths.max())), np.int32)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = (
        sequences.flatten().to_numpy()
    )
    return padded, lengths
