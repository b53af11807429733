"""Tests for language identification using hyperdimensional text profiles."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from speechtables.llm import jobs, language_id
from speechtables.llm.corpus import read_corpus_table
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, make_prose

CYRILLIC_SYLLABLES = "жи ша ко при вет ло ну да"


def compute_reference_profile(text: str, dimensions: int) -> np.ndarray:
    normalized = f" {' '.join(''.join(c if c.isalpha() else ' ' for c in text.lower()).split())} "
    profile = np.zeros(dimensions)
    for trigram, count in Counter(
        normalized[i : i + 3] for i in range(len(normalized) - 2)
    ).items():
        char_vectors = 1 - 2.0 * np.unpackbits(
            language_id.character_hypervectors(
                np.array([*map(ord, trigram)]), dimensions
            ),
            axis=1,
        )
        profile += count.bit_length() * np.prod(
            [np.roll(v, 8 * position) for position, v in enumerate(char_vectors)],
            axis=0,
        )
    return profile


def fit(spark, rows):
    return language_id.fit_language_model(
        spark.createDataFrame(rows, "text string, lang string")
    )


def test_profiles_match_reference_implementation(monkeypatch):
    monkeypatch.setattr(language_id, "GRAMS_PER_PRODUCT", 50)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        make_prose(1, 80),
        make_prose(2, 40, CYRILLIC_SYLLABLES),
    ]
    assert np.array_equal(
        language_id.compute_profiles(texts, 256),
        [compute_reference_profile(text, 256) for text in texts],
    )


def test_prototype_is_normalized_sum_of_labelled_profiles(spark):
    texts = [make_prose(seed, 30) for seed in range(5)]
    model = fit(
        spark,
        [
            *((text, "aa") for text in texts),
            (None, "bb"),
            ("1 2", "cc"),
            ("unlabelled", None),
        ],
    )
    profile_sum = sum(compute_reference_profile(text, 2048) for text in texts)
    assert model.languages == ["aa"] and model.prototypes[0] == pytest.approx(
        profile_sum / np.linalg.norm(profile_sum)
    )


def test_handles_edge_cases_long_texts_ties_and_column_collisions(spark):
    model = fit(
        spark,
        [
            (make_prose(1, 300), "twin"),
            (make_prose(1, 300), "lat"),
            (make_prose(2, 300, CYRILLIC_SYLLABLES), "cyr"),
        ],
    )
    texts = [
        *EDGE_CASE_TEXTS[:5],
        make_prose(3, 8),
        make_prose(4, 8, CYRILLIC_SYLLABLES),
        make_prose(5, 20) + " " + make_prose(6, 200_000, CYRILLIC_SYLLABLES),
    ]
    docs_df = make_documents_df(spark, texts).withColumns(
        {"lang_pred": F.lit(1), "score": F.lit("mine")}
    )
    rows = language_id.identify_languages(docs_df.union(docs_df), model).collect()
    assert [row.lang_pred for row in rows] == 2 * [*["und"] * 5, "lat", "cyr", "cyr"]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 < row.score <= 1 for row in rows
    )
    assert language_id.identify_languages(docs_df.limit(0), model).count() == 0
    assert {
        row.lang_pred
        for row in language_id.identify_languages(docs_df, fit(spark, [])).collect()
    } == {"und"}


def test_held_out_accuracy(spark, sample_dir):
    labels_df = read_corpus_table(spark, sample_dir, "documents").select(
        "doc_id", "lang"
    )
    rows = (
        jobs.document_languages(spark, sample_dir).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        len(rows) == labels_df.count()
        and np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98
    )
