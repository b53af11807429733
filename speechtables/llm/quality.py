"""A k-nearest-neighbour document quality classifier in a latent semantic space.

Each text is represented as a bag of three kinds of terms: words, character-class trigrams (shapes), and distances
between repeated word bigrams. The latent space is a truncated SVD of the labelled examples' weighted term matrix
(Deerwester et al., "Indexing by Latent Semantic Analysis", 1990). The example vectors are broadcast, and every
document is compared with all of them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechtables.llm.batches import append_columns, mix64, text_or_empty
from speechtables.llm.characters import TextBlock, WordSpans, iter_text_blocks
from speechtables.llm.corpus import sample_labelled_documents

BLANK, LINE_END, LETTER, CAPITAL, DIGIT, PAUSE, EMPHASIS, SYMBOL = range(8)
TERMS_PER_KIND = {"words": 512, "shapes": 8**3, "repeats": 32}
N_TERMS = sum(TERMS_PER_KIND.values())
DOCUMENTS_PER_BATCH = 128
# Even dissimilar texts have high cosine similarity, so raw cosines would let many distant examples outvote a few
# close ones.
COSINE_POWER = 16


class QualityModel(NamedTuple):
    """The projection from term weights to the latent space, plus the training examples' unit vectors and labels."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    max_examples: int = 8192,
    rank: int = 48,
) -> QualityModel:
    """Fit a model on at most ``max_examples`` documents labelled good (1) or bad (0) in ``labels``.

    ``max_examples`` and ``rank`` bound the model size regardless of the corpus size.
    """

    def serialize_term_weights(texts: pa.Array) -> list[list[bytes]]:
        return [[row.tobytes() for row in compute_term_weights(texts.to_pylist())]]

    sample = append_columns(
        sample_labelled_documents(docs, labels, label_col, max_examples),
        [F.col("text")],
        "terms binary",
        serialize_term_weights,
    )
    table = sample.select("doc_id", "label", "terms").toArrow().sort_by("doc_id")
    term_weights = np.frombuffer(
        b"".join(table["terms"].to_pylist()), np.float32
    ).reshape(-1, N_TERMS)

    idf = (
        1
        + np.log((1 + len(term_weights)) / (1 + np.count_nonzero(term_weights, axis=0)))
    ).astype(np.float32)
    tfidf = _normalize_rows(term_weights * idf)
    _, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(np.float64))
    projection = (
        idf[:, None] * eigenvectors[:, ::-1][:, : min(rank, len(term_weights))]
    ).astype(np.float32)
    return QualityModel(
        projection,
        _normalize_rows(term_weights @ projection),
        table["label"].to_numpy(),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 15
) -> DataFrame:
    """Add or replace ``score``, the similarity-weighted fraction of good labels among a text's nearest neighbours.

    Each vote is weighted by cosine similarity raised to ``COSINE_POWER``. Examples tied with the k-th neighbour
    also vote. Null or blank texts score 0. A text with no positive similarity to any example scores 0.5, including
    when the model has no examples. Rows are scored independently, regardless of their other columns.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        projection, examples, labels = broadcast_model.value
        term_weights = compute_term_weights(texts.to_pylist())
        embeddings = _normalize_rows(term_weights @ projection)
        blocks = np.split(
            embeddings, range(DOCUMENTS_PER_BATCH, len(embeddings), DOCUMENTS_PER_BATCH)
        )
        scores = np.concatenate(
            [_knn_vote(block @ examples.T, labels, neighbours) for block in blocks]
        )
        return [np.where(term_weights.any(axis=1), scores, 0.0)]

    return append_columns(docs, [text_or_empty("text")], "score double", score_batch)


def compute_term_weights(texts: list[str]) -> np.ndarray:
    """Return the square roots of each text's term frequencies, normalized per term kind, or zeros if it has no words."""
    counts = [
        np.zeros((len(texts), n_terms), np.int64) for n_terms in TERMS_PER_KIND.values()
    ]
    for block in iter_text_blocks(texts):
        for matrix, (rows, term_ids) in zip(counts, _extract_terms(block), strict=True):
            matrix += np.bincount(
                rows * matrix.shape[1] + term_ids, minlength=matrix.size
            ).reshape(matrix.shape)
    term_freqs = np.hstack(
        [matrix / matrix.sum(axis=1, keepdims=True).clip(min=1) for matrix in counts],
        dtype=np.float32,
    )
    return np.sqrt(term_freqs) * counts[0].any(axis=1, keepdims=True)


def _extract_terms(block: TextBlock) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the row index and term id of every term occurrence, as one pair of arrays per term kind."""
    classes = _classify_characters(block.alphabet()).take(block.points)
    words = WordSpans(block, classes > LINE_END)
    hashes = mix64(words.hashes(words.lengths))

    cross_boundary_idx = np.concatenate(
        [block.bounds[1:-1] - 2, block.bounds[1:-1] - 1]
    )
    shapes = np.delete(
        classes[:-2] << 6 | classes[1:-1] << 3 | classes[2:], cross_boundary_idx
    )

    bigram_starts = np.flatnonzero(words.rows[:-1] == words.rows[1:])
    bigrams = (
        mix64(hashes[bigram_starts] + words.rows[bigram_starts].astype(np.uint64))
        ^ hashes[bigram_starts + 1]
    )
    position_bits = len(bigrams).bit_length()
    sorted_keys = np.sort(
        bigrams >> position_bits << position_bits
        | np.arange(len(bigrams), dtype=np.uint64)
    )
    positions = (sorted_keys & (1 << position_bits) - 1).astype(np.int64)
    repeat_idx = np.flatnonzero(
        (sorted_keys[1:] ^ sorted_keys[:-1]) >> position_bits == 0
    )
    distances = np.zeros(len(bigrams), np.int64)
    distances[positions[repeat_idx + 1]] = (
        positions[repeat_idx + 1] - positions[repeat_idx]
    )

    return [
        (words.rows, (hashes % TERMS_PER_KIND["words"]).astype(np.int64)),
        (np.repeat(block.rows, np.diff(block.bounds) - 2), shapes),
        (words.rows[bigram_starts], np.frexp(distances)[1]),
    ]


def _classify_characters(alphabet: np.ndarray) -> np.ndarray:
    class_masks = {
        LINE_END: alphabet == "\n",
        BLANK: np.strings.isspace(alphabet),
        CAPITAL: np.strings.isupper(alphabet),
        LETTER: np.strings.isalpha(alphabet),
        DIGIT: np.strings.isdigit(alphabet),
        PAUSE: np.isin(alphabet, list(".,;:")),
        EMPHASIS: np.isin(alphabet, list("!?")),
    }
    return np.select(list(class_masks.values()), list(class_masks), SYMBOL).astype(
        np.uint16
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1e-12)


def _knn_vote(cosines: np.ndarray, labels: np.ndarray, neighbours: int) -> np.ndarray:
    default_scores = np.full(len(cosines), 0.5)
    if not len(labels):
        return default_scores
    kth = max(0, len(labels) - neighbours)
    row_idx, example_idx = np.divmod(
        np.flatnonzero(cosines >= np.partition(cosines, kth)[:, [kth]]), len(labels)
    )
    weights = (
        cosines[row_idx, example_idx].astype(np.float64).clip(min=0) ** COSINE_POWER
    )
    totals = np.bincount(row_idx, weights)
    return np.divide(
        np.bincount(row_idx, weights * labels[example_idx]),
        totals,
        out=default_scores,
        where=totals > 0,
    )
