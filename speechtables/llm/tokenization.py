"""Encode texts as SentencePiece ids, with n-best segmentations, and decode ids back to text. Neither needs a shuffle.

Texts are split into words at every byte pair that occurs in no piece, and each distinct word in a batch is
segmented once (see ``piece_lattice``). The n best paths through a text can differ from the best path only in the
n - 1 words with the smallest score margins.
"""

from __future__ import annotations

import os
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speechtables.llm.batches import (
    append_columns,
    lengths_to_offsets,
    concat_ranges,
    text_or_empty,
)
from speechtables.llm.piece_lattice import Lattice, PairValidityCache, PieceTrie
from speechtables.llm.piece_model import SPACE_MARK, PieceModel

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
ENCODED_SCHEMA = (
    "ids array<int>, log_prob double, lossless boolean, "
    "runners_up array<struct<log_prob: double, edits: array<struct<start: int, length: int, ids: array<int>>>>>"
)
ENCODING_SLICE_BYTES = 1 << 21


def load_model(path: str | None = None) -> PieceModel:
    """Load a model file, defaulting to ``piece_bpe_32k.model`` in the ``TOKENIZER_DIR`` directory."""
    return PieceModel.load(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    )


def encode(docs: DataFrame, model: PieceModel, n_best: int = 4) -> DataFrame:
    """Tokenize the full ``text`` of every row, and add or replace these columns:

    - ``ids`` and ``log_prob``: the best segmentation, which is the model's default one, and its log-probability.
      Ties are broken in favour of longer final pieces.
    - ``runners_up``: up to ``n_best - 1`` alternatives, stored as edits of ``ids``; see :func:`segmentations`.
      For a BPE model, their ``log_prob`` includes a penalty for each deviation from the merge rules.
    - ``lossless``: whether decoding ``ids`` reproduces the text. Encoding can only be lossy if the model normalizes
      text or has no byte fallback.

    A null or empty text has no ids and a log-probability of 0. Rows are encoded independently of other rows and columns.
    """
    if n_best < 1:
        raise ValueError("At least the best segmentation must be asked for.")
    tokenizer = _Tokenizer(model)
    return append_columns(
        docs,
        [text_or_empty("text")],
        ENCODED_SCHEMA,
        lambda texts: tokenizer.encode(texts, n_best),
        ENCODING_SLICE_BYTES,
    )


def segmentations() -> Column:
    """Return all segmentations of an encoded row as full id lists, best first."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    alternatives = F.transform(
        "runners_up",
        lambda alt: F.aggregate(F.reverse(alt["edits"]), F.col("ids"), apply_edit),
    )
    return F.concat(F.array("ids"), alternatives)


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Add or replace ``decoded``, the text decoded from ``ids``. A null list decodes to an empty string.

    Control ids are dropped, null or out-of-range ids become U+2047 with a space on each side, and invalid UTF-8
    bytes become U+FFFD.
    """
    tokenizer = _Tokenizer(model)

    def decode_batch(ids: pa.Array) -> list[list[str]]:
        return [
            [
                text_bytes.decode(errors="replace")
                for text_bytes in tokenizer.decode(ids).to_pylist()
            ]
        ]

    return append_columns(
        df,
        [F.coalesce(F.col("ids").cast("array<bigint>"), F.array())],
        "decoded string",
        decode_batch,
    )


class _Tokenizer:
    """Wraps a model with lookup tables that each task builds lazily."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model

    @cached_property
    def trie(self) -> PieceTrie:
        return PieceTrie(self.model)

    @cached_property
    def verdicts(self) -> PairValidityCache:
        return PairValidityCache(self.model)

    @cached_property
    def surfaces(self) -> pa.Array:
        return pa.array(self.model.surfaces, pa.binary())

    @cached_property
    def normalizer(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model.normalizer)

    def encode(self, texts: pa.Array, n_best: int) -> list:
        normalized = [self._normalize(text).encode() for text in texts.to_pylist()]
        words, text_offsets, distinct_words = _split_words(normalized, self.trie.joined)
        word_offsets = lengths_to_offsets(pc.binary_length(distinct_words).to_numpy())
        word_bytes = np.frombuffer(
            distinct_words.buffers()[2], np.uint8, word_offsets[-1]
        )
        lattice = Lattice(
            self.model, self.trie, self.verdicts, word_bytes, word_offsets
        )

        n_ids = np.diff(lattice.id_offsets)[words]
        id_offsets = lengths_to_offsets(n_ids)
        ids = pa.ListArray.from_arrays(
            id_offsets[text_offsets],
            lattice.ids.take(concat_ranges(lattice.id_offsets[words], n_ids)),
        )
        row_indices = np.repeat(np.arange(len(texts)), np.diff(text_offsets))
        log_probs = np.bincount(
            row_indices, lattice.forward[lattice.ends][words], len(texts)
        )
        alternatives = [
            _next_best_segmentations(
                lattice,
                words[start:end],
                id_offsets[start:end] - id_offsets[start],
                log_prob,
                n_best - 1,
            )
            for start, end, log_prob in zip(
                text_offsets[:-1], text_offsets[1:], log_probs.tolist(), strict=True
            )
        ]
        return [
            ids,
            log_probs,
            pc.equal(self.decode(ids), texts.cast(pa.binary())),
            alternatives,
        ]

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.surfaces)),
            flat_ids,
            self.model.unknown_id,
        )
        pieces = pa.ListArray.from_arrays(
            lengths_to_offsets(ids.value_lengths().to_numpy()),
            self.surfaces.take(valid_ids),
        )
        decoded = pc.binary_join(pieces, b"")
        if not self.model.dummy_prefix:
            return decoded
        return pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, b""),
            decoded,
        )

    def _normalize(self, text: str) -> str:
        if self.model.normalizer:
            return self.normalizer.normalize(text).replace(SPACE_MARK, " ")
        return f" {text}" if text and self.model.dummy_prefix else text


def _split_words(
    texts: list[bytes], is_joined_pair: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.BinaryArray]:
    """Return each word's dictionary index, the offset of each text's first word, and the distinct words."""
    content = b"".join(texts)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    data = np.frombuffer(content, np.uint8).astype(np.uint16)
    is_word_start = np.ones(len(content) + 1, bool)
    is_word_start[1:-1] = ~is_joined_pair[data[:-1] << 8 | data[1:]]
    is_word_start[text_offsets] = True
    offsets = np.flatnonzero(is_word_start)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets, content))],
    )
    encoded = words.dictionary_encode()
    return (
        encoded.indices.to_numpy(),
        np.searchsorted(offsets, text_offsets),
        encoded.dictionary,
    )


def _next_best_segmentations(
    lattice: Lattice, words: np.ndarray, id_offsets: np.ndarray, log_prob: float, n: int
) -> list[tuple]:
    """Return a text's ``n`` next-best segmentations, each as a score and a list of edits to the best one."""
    if not n or not len(words):
        return []
    lowest_margin_indices = np.sort(
        np.argsort(lattice.margins[words], kind="stable")[:n]
    )
    candidate_words = words[lowest_margin_indices].tolist()
    starts = id_offsets[lowest_margin_indices].tolist()
    best_ids = [lattice.best_ids(word) for word in candidate_words]
    alternatives = (
        path for path in lattice.paths(candidate_words, n + 1) if path[1] != best_ids
    )
    return [
        (
            log_prob - loss,
            [
                (start, len(old), new)
                for start, old, new in zip(starts, best_ids, ids, strict=True)
                if new != old
            ],
        )
        for loss, ids in islice(alternatives, n)
    ]
