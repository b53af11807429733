"""Encode texts as code point arrays, in blocks whose size is bounded regardless of text length."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from speechtables.llm.batches import split_ranges_by_size, lengths_to_offsets, mix64

BLOCK_CHARACTERS = 1 << 19
SPACE = ord(" ")


class TextBlock(NamedTuple):
    """Text chunks padded with a space on each side. Chunk i spans ``bounds[i:i + 2]`` and is from text ``rows[i]``."""

    points: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray

    def alphabet(self) -> np.ndarray:
        """Return all characters up to the block's highest code point (at least ASCII), for building lookup tables."""
        return np.arange(int(self.points.max(initial=127)) + 1, dtype=np.uint32).view(
            "U1"
        )

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the source row index of each position. ``positions`` must be sorted ascending."""
        return np.repeat(self.rows, np.diff(np.searchsorted(positions, self.bounds)))

    def subset(self, positions: np.ndarray) -> TextBlock:
        """Return a block with only the characters at ``positions``, which must be sorted ascending."""
        return TextBlock(
            self.points.take(positions),
            np.searchsorted(positions, self.bounds),
            self.rows,
        )


def iter_text_blocks(texts: Sequence[str]) -> Iterator[TextBlock]:
    """Yield ``texts`` as blocks, in order. Texts longer than a block are split, at a space where possible."""
    chunks = [
        (row, f" {chunk} ")
        for row, text in enumerate(texts)
        for chunk in _split_text(text)
    ]
    lengths = np.array([len(chunk) for _, chunk in chunks], np.int64)
    for start, end in split_ranges_by_size(lengths, BLOCK_CHARACTERS):
        rows, contents = zip(*chunks[start:end], strict=True)
        code_points = np.frombuffer("".join(contents).encode("utf-32-le"), np.uint32)
        yield TextBlock(
            code_points, lengths_to_offsets(lengths[start:end]), np.array(rows)
        )


def _split_text(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > BLOCK_CHARACTERS:
        end = (
            text.rfind(" ", start, start + BLOCK_CHARACTERS) + 1
            or start + BLOCK_CHARACTERS
        )
        yield text[start:end]
        start = end
    yield text[start:]


class WordSpans:
    """The contiguous spans of a block where ``word_mask`` is true, with 64-bit prefix hashes."""

    def __init__(self, block: TextBlock, word_mask: np.ndarray) -> None:
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        self.starts = boundaries[::2]
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.rows = block.rows_at(self.starts)
        segment_starts = np.append(0, self.starts)
        offsets = np.arange(len(word_mask)) - np.repeat(
            segment_starts, np.diff(segment_starts, append=len(word_mask))
        )
        self._sums = np.cumsum(mix64(np.arange(256)).take(offsets & 255) * block.points)

    def hashes(
        self, lengths: np.ndarray | int, selection: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return a hash of the first ``lengths`` characters of each selected word."""
        before_start = self.starts[selection] - 1
        return self._sums.take(before_start + lengths) - self._sums.take(before_start)
