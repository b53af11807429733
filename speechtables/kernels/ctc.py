"""Forward algorithm for connectionist temporal classification (CTC; Graves et al., 2006)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits.astype(np.float64) - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


class Trellis:
    """CTC forward probabilities for a label sequence, given the frames processed so far.

    The states are the labels with a blank on each side, so memory use is independent of the number of frames.
    """

    def __init__(self, labels: np.ndarray, blank_id: int) -> None:
        self.tokens = np.full(2 * len(labels) + 1, blank_id)
        self.tokens[1::2] = labels
        # Log transition weights from one or two states back: 0 if allowed, otherwise -inf.
        self.step, self.skip, self.log_alpha = np.full((3, len(self.tokens)), -np.inf)
        self.step[1:] = 0
        self.skip[3::2][labels[1:] != labels[:-1]] = 0
        self.log_alpha[0] = 0
        self.n_frames = 0

    @property
    def log_likelihood(self) -> float:
        """The log-likelihood of the labels, or ``-inf`` if there are too few frames to align them."""
        return float(np.logaddexp.reduce(self.log_alpha[-2:]))


def advance(
    trellises: Sequence[Trellis], log_probs: np.ndarray, offsets: np.ndarray
) -> None:
    """Advance each trellis ``n`` in place over the frames ``log_probs[offsets[n]:offsets[n + 1]]``.

    The trellises are concatenated in descending order of frame count, so each time step is one vectorized update.
    """
    n_frames = np.diff(offsets)
    order = np.argsort(-n_frames)
    sorted_trellises = [trellises[idx] for idx in order]
    sizes = [len(trellis.tokens) for trellis in sorted_trellises]
    ends = np.cumsum(sizes)
    tokens = np.concatenate([trellis.tokens for trellis in sorted_trellises])
    step = np.concatenate([trellis.step for trellis in sorted_trellises])
    skip = np.concatenate([trellis.skip for trellis in sorted_trellises])
    padded = np.concatenate(
        [[-np.inf, -np.inf], *(trellis.log_alpha for trellis in sorted_trellises)]
    )
    log_alpha = padded[2:]
    log_alpha_shift1 = padded[1:-1]
    log_alpha_shift2 = padded[:-2]
    first_frame = np.repeat(offsets[order], sizes)

    n_active = np.searchsorted(-n_frames[order], -np.arange(n_frames.max()))
    for frame, end in enumerate(ends[n_active - 1]):
        incoming = np.logaddexp(
            log_alpha_shift1[:end] + step[:end], log_alpha_shift2[:end] + skip[:end]
        )
        log_alpha[:end] = (
            np.logaddexp(log_alpha[:end], incoming)
            + log_probs[first_frame[:end] + frame, tokens[:end]]
        )

    spans = [slice(ends[rank] - sizes[rank], ends[rank]) for rank in np.argsort(order)]
    for trellis, span, frame_count in zip(trellises, spans, n_frames):
        trellis.log_alpha = log_alpha[span]
        trellis.n_frames += int(frame_count)
