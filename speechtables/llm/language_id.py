"""Language identification with hyperdimensional profiles.

Each letter has a fixed random vector of +1 and -1. An n-gram's vector is the product of its letters' vectors, each
rotated by its position. A text's profile is the sum of its n-grams' vectors, and a language's prototype is the sum of
its texts' profiles (Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing", 2016).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechtables.llm.batches import (
    append_columns,
    concat_ranges,
    mix64,
    slice_batches,
    text_or_empty,
)
from speechtables.llm.characters import SPACE, TextBlock, iter_text_blocks

UNDETERMINED = "und"
MAX_LANGUAGES = 2048
NGRAM_SIZE = 3
GRAMS_PER_PRODUCT = 4096
# Cosine similarities that are equal to this many decimal places are treated as ties.
COSINE_DIGITS = 12


class LanguageModel(NamedTuple):
    """Language names in ascending order, and an L2-normalised prototype for each."""

    languages: list[str]
    prototypes: np.ndarray


def fit_language_model(docs: DataFrame, dimensions: int = 2048) -> LanguageModel:
    """Fit prototypes on the full ``text`` of rows with a non-null ``lang``. Each task emits one sum per language."""
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("The dimensions must be a positive multiple of 64.")

    def sum_profiles_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for batch in slice_batches(batches):
            langs = batch["lang"].dictionary_encode()
            membership = np.equal.outer(
                np.arange(len(langs.dictionary)), langs.indices.to_numpy()
            )
            profiles = compute_profiles(
                batch["text"].to_pylist(), dimensions, membership.astype(np.float32)
            )
            for lang, profile in zip(
                langs.dictionary.to_pylist(), profiles.astype(np.int64), strict=True
            ):
                sums[lang] += profile
        for lang, profile in sums.items():
            yield pa.record_batch(
                {
                    "lang": [lang] * dimensions,
                    "axis": np.arange(dimensions),
                    "total": profile,
                }
            )

    labelled = docs.select(
        text_or_empty("text").alias("text"), F.col("lang").cast("string")
    ).dropna()
    partial_sums = labelled.mapInArrow(
        sum_profiles_by_language, "lang string, axis bigint, total bigint"
    )
    totals = partial_sums.groupBy("lang", "axis").agg(F.sum("total").alias("total"))
    table = totals.limit(MAX_LANGUAGES * dimensions + 1).toArrow()
    if len(table) > MAX_LANGUAGES * dimensions:
        raise ValueError(f"The lang column holds more than {MAX_LANGUAGES} languages.")
    table = table.sort_by([("lang", "ascending"), ("axis", "ascending")])
    sums = table["total"].to_numpy().reshape(-1, dimensions)
    nonzero_rows = np.flatnonzero(sums.any(axis=1))
    prototypes = sums[nonzero_rows] / np.linalg.norm(
        sums[nonzero_rows], axis=1, keepdims=True
    )
    return LanguageModel(
        table["lang"].take(nonzero_rows * dimensions).to_pylist(), prototypes
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` (nearest prototype's language) and ``score`` (cosine similarity, clipped at 0).

    Ties go to the first language by name. Texts that are null or contain no letters get 'und' and 0, as do all texts
    if the model has no languages. Each row is classified independently, regardless of its other columns.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict_batch(texts: pa.Array) -> list:
        languages, prototypes = broadcast_model.value
        if not languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        profiles = compute_profiles(texts.to_pylist(), prototypes.shape[1])
        norms = np.linalg.norm(profiles, axis=1)
        similarities = (profiles @ prototypes.T / norms.clip(min=1)[:, None]).round(
            COSINE_DIGITS
        )
        predictions = np.array(languages, object)[similarities.argmax(axis=1)]
        return [
            np.where(norms > 0, predictions, UNDETERMINED),
            similarities.max(axis=1).clip(0, 1),
        ]

    return append_columns(
        docs, [text_or_empty("text")], "lang_pred string, score double", predict_batch
    )


def character_hypervectors(points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a bit-packed random vector per character, determined only by its code point. A set bit encodes -1."""
    return mix64(
        mix64(points)[:, None] + np.arange(dimensions // 64, dtype=np.uint64)
    ).view(np.uint8)


def compute_profiles(
    texts: list[str], dimensions: int, membership: np.ndarray | None = None
) -> np.ndarray:
    """Compute one profile per text, or the summed profile per group given a groups-by-texts ``membership`` matrix.

    Each n-gram is weighted by the bit length of its count, so that repeated content cannot dominate a profile.
    """
    sums = np.zeros((len(texts if membership is None else membership), dimensions))
    for block in map(
        _collapse_non_letters, iter_text_blocks([text.lower() for text in texts])
    ):
        starts = concat_ranges(
            block.bounds[:-1], (np.diff(block.bounds) - NGRAM_SIZE + 1).clip(min=0)
        )
        points = block.points.astype(np.int64)
        packed = sum(
            np.roll(points, -position) << 21 * position
            for position in range(NGRAM_SIZE)
        )
        ngrams = pa.array(packed.take(starts)).dictionary_encode()
        vocabulary = ngrams.dictionary.to_numpy()
        codes = ngrams.indices.to_numpy()
        rows = block.rows_at(starts)
        for offset in range(0, len(vocabulary), GRAMS_PER_PRODUCT):
            chunk = vocabulary[offset : offset + GRAMS_PER_PRODUCT]
            idx = np.flatnonzero((codes >= offset) & (codes < offset + len(chunk)))
            counts = np.bincount(
                rows[idx] * len(chunk) + codes[idx] - offset,
                minlength=len(texts) * len(chunk),
            )
            weights = (
                np.frexp(counts.astype(np.float32))[1]
                .astype(np.float32)
                .reshape(len(texts), -1)
            )
            sums += (
                weights if membership is None else membership @ weights
            ) @ _bind_ngrams(chunk, dimensions)
    return sums


def _bind_ngrams(ngrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute the vectors of n-grams packed at 21 bits per letter. XOR on sign bits implements multiplication."""
    sign_bits = np.zeros((len(ngrams), dimensions // 8), np.uint8)
    for position in range(NGRAM_SIZE):
        letters, inverse = np.unique(
            ngrams >> 21 * position & (1 << 21) - 1, return_inverse=True
        )
        sign_bits ^= np.roll(
            character_hypervectors(letters, dimensions), position, axis=1
        ).take(inverse, axis=0)
    return (1 - 2 * np.unpackbits(sign_bits, axis=1).view(np.int8)).astype(np.float32)


def _collapse_non_letters(block: TextBlock) -> TextBlock:
    """Replace each run of non-letter characters in the block with a single space."""
    is_letter = np.strings.isalpha(block.alphabet()).take(block.points)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[block.bounds[:-1]] = True
    return block._replace(points=np.where(is_letter, block.points, SPACE)).subset(
        np.flatnonzero(keep_mask)
    )
