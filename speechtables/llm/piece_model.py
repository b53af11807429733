"""Load the vocabulary and piece scores from a SentencePiece model file."""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np

# Field numbers and enum values from the SentencePiece protobuf schema.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_TYPE, UNIGRAM, BPE = 3, 1, 2
CHARACTER_MAP, DUMMY_PREFIX, SQUEEZE_SPACES = 2, 3, 4
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)

SPACE_MARK = "▁"
UNKNOWN_SURFACE = " ⁇ "
UNKNOWN_PENALTY = 10.0
# Scores are quantized to multiples of this value so that sums are exact and rounding error cannot affect ties.
SCORE_UNIT = 2.0**-20


@dataclass(frozen=True)
class PieceModel:
    """Surface forms and scores indexed by piece id. ``vocabulary`` maps each matchable piece to its id.

    ``priorities`` holds BPE merge priorities and is empty for unigram models. ``byte_ids`` is empty without byte
    fallback. ``normalizer`` holds the serialized model if it normalizes text, and is None otherwise.
    """

    surfaces: list[bytes]
    scores: np.ndarray
    vocabulary: dict[bytes, int]
    priorities: dict[bytes, float]
    byte_ids: np.ndarray
    unknown_id: int
    dummy_prefix: bool
    normalizer: bytes | None

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a unigram or BPE model.

        Unigram scores are the model's log-probabilities. A BPE model only ranks its pieces, so their
        log-probabilities are derived from the ranks using Zipf's law.
        """
        model_bytes = Path(path).read_bytes()
        fields = list(_iter_protobuf_fields(model_bytes))
        pieces = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == PIECES
        ]
        trainer, normalizer = (
            dict(
                _iter_protobuf_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (TRAINER, NORMALIZER)
        )
        kinds = np.array([piece.get(PIECE_KIND, NORMAL) for piece in pieces])
        surfaces = [
            _surface_form(piece[PIECE_TEXT], kind)
            for piece, kind in zip(pieces, kinds, strict=True)
        ]
        vocabulary = {
            surfaces[i]: i
            for i in np.flatnonzero(np.isin(kinds, (NORMAL, USER_DEFINED))).tolist()
        }
        model_type = trainer.get(MODEL_TYPE, UNIGRAM)
        if model_type not in (UNIGRAM, BPE):
            raise ValueError(f"{path} is neither a unigram nor a BPE model.")

        scores = np.array(
            [
                struct.unpack("<f", piece.get(PIECE_SCORE, bytes(4)))[0]
                for piece in pieces
            ]
        )
        normal_ids = np.flatnonzero(kinds == NORMAL)
        priorities = {}
        if model_type == BPE:
            priorities = {surfaces[i]: scores.item(i) for i in normal_ids}
            weights = 1 / np.arange(1, len(normal_ids) + 1)
            scores[normal_ids[np.argsort(-scores[normal_ids], kind="stable")]] = np.log(
                weights / weights.sum()
            )
        unknown_id = int(np.flatnonzero(kinds == UNKNOWN)[0])
        scores[unknown_id] = scores[normal_ids].min() - UNKNOWN_PENALTY
        byte_ids = np.array(
            sorted(np.flatnonzero(kinds == BYTE), key=surfaces.__getitem__), np.int64
        )
        # UTF-8 continuation bytes score 0, so a byte-fallback character is penalized once, on its leading byte.
        scores[byte_ids] = np.where(
            np.arange(len(byte_ids)) >> 6 == 0b10, 0, scores[unknown_id]
        )

        normalizer_model = (
            model_bytes
            if normalizer.get(CHARACTER_MAP) or normalizer.get(SQUEEZE_SPACES, True)
            else None
        )
        scores, dummy_prefix = np.rint(scores / SCORE_UNIT) * SCORE_UNIT, bool(
            normalizer.get(DUMMY_PREFIX, True)
        )
        return cls(
            surfaces,
            scores,
            vocabulary,
            priorities,
            byte_ids,
            unknown_id,
            dummy_prefix,
            normalizer_model,
        )

    def follows(self, previous_id: int, piece_id: int) -> bool:
        """Return whether BPE encodes the concatenated text of the two pieces as exactly those two pieces.

        If merges cannot produce ``previous_id``, as at the start of a word, only ``piece_id`` is checked.
        """
        surfaces = self.surfaces
        pair = [
            surfaces[i]
            for i in (previous_id, piece_id)
            if i < len(surfaces) and self.vocabulary.get(surfaces[i]) == i
        ]
        symbols = [character.encode() for character in b"".join(pair).decode()]
        while len(symbols) > 1:
            merge_priorities = [
                self.priorities.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            best_idx = merge_priorities.index(max(merge_priorities))
            if merge_priorities[best_idx] == -math.inf:
                break
            symbols[best_idx : best_idx + 2] = [
                symbols[best_idx] + symbols[best_idx + 1]
            ]
        return symbols == pair


def _surface_form(piece: bytes, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(piece[1:-1], 16)])
    special_surfaces = {UNKNOWN: UNKNOWN_SURFACE.encode(), CONTROL: b""}
    return special_surfaces.get(kind, piece.replace(SPACE_MARK.encode(), b" "))


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a serialized protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] > 127:
            offset += 1
        offset += 1
        return sum(
            (byte & 127) << 7 * i for i, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[offset : offset + length]
            offset += length
