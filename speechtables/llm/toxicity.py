"""Score texts for toxicity after normalizing leetspeak, spacing and repetition (see ``deobfuscation``).

The score is a noisy-OR over cues, which are words and word prefixes learnt from labelled texts: each occurrence
has an independent probability of making its text toxic. Scores are therefore not diluted by text length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechtables.llm.batches import (
    append_columns,
    run_start_mask,
    slice_batches,
    text_or_empty,
)
from speechtables.llm.characters import SPACE, WordSpans, iter_text_blocks
from speechtables.llm.corpus import sample_labelled_documents
from speechtables.llm.deobfuscation import (
    fit_character_model,
    deobfuscate_texts,
    restore_text,
)
from speechtables.workspace import materialize

STEM_LENGTHS = (4, 5, 6, 7)
# Minimum log-likelihood ratio in favour of the toxic class for a feature to be selected as a cue.
MIN_EVIDENCE = 5.0
# Added to each cue's occurrence count, so the probabilities of redundant cues shrink towards zero.
SMOOTHING_PSEUDOCOUNT = 1.0
EM_ITERATIONS = 40
PREFILTER_BITS = 18


class ToxicityModel(NamedTuple):
    """The character model, sorted cue hashes, per-cue probabilities and background (no-cue) probability."""

    surprise: np.ndarray
    cues: np.ndarray
    chances: np.ndarray
    background: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    max_examples: int = 30_000,
    max_cues: int = 4096,
) -> ToxicityModel:
    """Fit the character model on all ``docs``, and learn cues from at most ``max_examples`` labelled documents."""
    char_model = fit_character_model(docs)
    sample = restore_text(
        sample_labelled_documents(docs, labels, label, max_examples), char_model
    )
    sample = materialize(
        sample.select("restored", "label", F.xxhash64("doc_id").alias("example"))
    )
    n_examples, n_toxic = sample.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    cues = _select_cues(sample, (n_toxic + 0.5) / (n_examples + 1), max_cues)

    def find_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows, cue_indices, counts = _count_cues(batch["restored"].to_pylist(), cues)
            yield batch.select(["example", "label"]).take(rows).append_column(
                "cue", cue_indices
            ).append_column("n", counts)

    table = sample.mapInArrow(
        find_cues, "example bigint, label int, cue bigint, n bigint"
    ).toArrow()
    columns = table.sort_by([("example", "ascending"), ("cue", "ascending")]).columns
    cue_probs, background_prob = _fit_noisy_or(
        *(column.to_numpy() for column in columns), len(cues), n_examples, n_toxic
    )
    return ToxicityModel(char_model, cues, cue_probs, background_prob)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``restored``, the deobfuscated text, and ``score``, the probability that it is toxic.

    A text that is null, empty or has no cues gets the model's background probability, which is 0 if no training
    example was toxic. Rows are scored independently of other rows and columns.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> list:
        char_model, cues, cue_probs, background_prob = broadcast_model.value
        deobfuscated = deobfuscate_texts(texts.to_pylist(), char_model)
        rows, cue_indices, counts = _count_cues(deobfuscated, cues)
        return [
            deobfuscated,
            _noisy_or(
                rows, cue_probs[cue_indices], counts, len(deobfuscated), background_prob
            ),
        ]

    return append_columns(
        docs, [text_or_empty("text")], "restored string, score double", score_batch
    )


def _extract_features(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hashes of all words and word prefixes. A whole word includes its trailing space."""
    for block in iter_text_blocks(texts):
        words = WordSpans(block, block.points != SPACE)
        yield words.rows, words.hashes(words.lengths + 1).view(np.int64)
        for length in STEM_LENGTHS:
            eligible_indices = np.flatnonzero(words.lengths >= length)
            yield words.rows[eligible_indices], words.hashes(
                length, eligible_indices
            ).view(np.int64)


def _count_cues(
    texts: list[str], cues: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count cue occurrences per text, returning parallel arrays of row indices, cue indices and counts."""
    prefilter = np.zeros(1 << PREFILTER_BITS, bool)
    prefilter[cues >> 64 - PREFILTER_BITS] = True
    pairs = []
    for rows, hashes in _extract_features(texts):
        candidates = np.flatnonzero(prefilter[hashes >> 64 - PREFILTER_BITS])
        cue_indices = np.searchsorted(cues, hashes[candidates]).clip(max=len(cues) - 1)
        pairs.append(
            (rows[candidates] << 32 | cue_indices)[
                cues[cue_indices] == hashes[candidates]
            ]
        )
    distinct_pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
    return distinct_pairs >> 32, distinct_pairs & 0xFFFFFFFF, counts


def _select_cues(sample: DataFrame, toxic_prior: float, max_cues: int) -> np.ndarray:
    """Return the sorted hashes of the features most strongly associated with toxic texts."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows, hashes = map(
                np.concatenate,
                zip(*_extract_features(batch["restored"].to_pylist()), strict=True),
            )
            features = pa.array(hashes).dictionary_encode()
            pairs = np.sort(rows << 32 | features.indices.to_numpy())
            rows, feature_indices = np.divmod(pairs[run_start_mask(pairs)], 1 << 32)
            n_toxic = np.bincount(
                feature_indices, batch["label"].to_numpy()[rows]
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "cue": features.dictionary,
                    "n": np.bincount(feature_indices),
                    "n_toxic": n_toxic,
                }
            )

    partial_counts = sample.mapInArrow(
        count_doc_frequencies, "cue bigint, n bigint, n_toxic bigint"
    )
    counts = partial_counts.groupBy("cue").agg(
        F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")
    )
    toxic_rate = F.col("n_toxic") / F.col("n")
    n_clean = F.col("n") - F.col("n_toxic")
    clean_term = F.when(
        n_clean > 0, n_clean * F.log((1 - toxic_rate) / (1 - toxic_prior))
    ).otherwise(0)
    log_likelihood_ratio = (
        F.col("n_toxic") * F.log(toxic_rate / toxic_prior) + clean_term
    )
    candidates = counts.filter(
        (toxic_rate > math.sqrt(toxic_prior)) & (log_likelihood_ratio >= MIN_EVIDENCE)
    )
    return np.sort(
        candidates.orderBy(log_likelihood_ratio.desc(), "cue")
        .limit(max_cues)
        .toArrow()["cue"]
        .to_numpy()
    )


def _noisy_or(
    rows: np.ndarray,
    cue_probs: np.ndarray,
    counts: np.ndarray,
    n_rows: int,
    background_prob: float,
) -> np.ndarray:
    return 1 - (1 - background_prob) * np.exp(
        np.bincount(rows, counts * np.log1p(-cue_probs), n_rows)
    )


def _fit_noisy_or(
    example_ids: np.ndarray,
    labels: np.ndarray,
    cue_indices: np.ndarray,
    counts: np.ndarray,
    n_cues: int,
    n_examples: int,
    n_toxic: int,
) -> tuple[np.ndarray, float]:
    """Estimate the per-cue and background probabilities by expectation-maximisation."""
    occurrences = np.bincount(cue_indices, counts, n_cues) + SMOOTHING_PSEUDOCOUNT
    is_toxic = labels == 1
    toxic_ids_with_cues, rows = np.unique(example_ids[is_toxic], return_inverse=True)
    cue_indices = cue_indices[is_toxic]
    counts = counts[is_toxic]
    cue_probs = np.full(n_cues, 0.1)
    background_prob = 0.0
    for _ in range(EM_ITERATIONS):
        toxic_probs = _noisy_or(
            rows,
            cue_probs[cue_indices],
            counts,
            len(toxic_ids_with_cues),
            background_prob,
        )
        cue_probs = (
            cue_probs
            * np.bincount(cue_indices, counts / toxic_probs[rows], n_cues)
            / occurrences
        )
        background_prob = (
            n_toxic - len(toxic_ids_with_cues) + (background_prob / toxic_probs).sum()
        ) / (n_examples + 1)
    return cue_probs, float(background_prob)
