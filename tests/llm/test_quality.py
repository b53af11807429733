"""Tests for the nearest-neighbour quality classifier."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from speechtables.llm import jobs, quality
from speechtables.llm.corpus import sample_labelled_documents, read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    copy_corpus,
    make_documents_df,
    compute_held_out_f1,
    labels,
    get_physical_plan,
    make_prose,
)


def make_low_quality_text(seed: int, n_words: int) -> str:
    """Generate uppercase text with exclamation marks (odd seeds) or repetitive text (even seeds)."""
    words = make_prose(seed, n_words).split()
    return (
        "!! ".join(words).upper()
        if seed % 2
        else " ".join(words[i // 20] for i in range(n_words))
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [make_prose(seed, 100 + 9 * seed) for seed in range(40)] + [
        make_low_quality_text(seed, 100 + 9 * seed) for seed in range(40)
    ]
    return quality.fit_quality_model(
        make_documents_df(spark, texts), labels(spark, "quality", [1] * 40 + [0] * 40)
    )


def test_scores_are_cosine_weighted_votes_of_nearest_neighbours(spark, model):
    texts = [
        make_prose(seed, 20 * seed) + " " + make_low_quality_text(seed, 200 - 20 * seed)
        for seed in range(11)
    ]
    scored_df = quality.score_quality(
        make_documents_df(spark, texts), model, neighbours=30
    )
    assert "Exchange" not in get_physical_plan(scored_df)
    for row in scored_df.collect():
        embedding = quality.compute_term_weights([row.text])[0] @ model.projection
        neighbours = sorted(
            zip(
                model.examples @ embedding / np.linalg.norm(embedding),
                model.labels,
                strict=True,
            )
        )[-30:]
        similarities, neighbour_labels = np.array(neighbours).T
        assert row.score == pytest.approx(
            np.average(neighbour_labels, weights=similarities**quality.COSINE_POWER),
            abs=1e-5,
        )


def test_close_neighbours_outweigh_majority_class(spark):
    texts = [make_prose(seed, 300) for seed in range(60)] + [
        make_low_quality_text(seed, 300) for seed in range(4)
    ]
    imbalanced_model = quality.fit_quality_model(
        make_documents_df(spark, texts), labels(spark, "quality", [1] * 60 + [0] * 4)
    )
    test_df = make_documents_df(
        spark,
        [
            make_low_quality_text(100, 300),
            make_low_quality_text(101, 300),
            make_prose(102, 300),
        ],
    )
    assert [
        row.score >= jobs.MIN_QUALITY
        for row in quality.score_quality(test_df, imbalanced_model).collect()
    ] == [0, 0, 1]


def test_term_weights_are_independent_of_batching():
    texts = [
        make_prose(1, 50),
        "",
        "a",
        make_low_quality_text(2, 70),
        "日本語 😀",
        make_prose(1, 50),
    ]
    assert np.array_equal(
        quality.compute_term_weights(texts),
        np.vstack([quality.compute_term_weights([text]) for text in texts]),
    )


def test_handles_edge_cases_long_texts_and_column_collisions(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(7, 300) + " " + make_low_quality_text(3, 150_000),
        make_prose(99, 300),
    ]
    docs_df = make_documents_df(spark, texts).withColumns(
        {"Score": F.lit("mine"), "terms": F.lit(1)}
    )
    scored_df = quality.score_quality(docs_df.union(docs_df), model)
    assert scored_df.columns == ["doc_id", "text", "terms", "score"]
    scores = [row.score for row in scored_df.orderBy("doc_id").collect()]
    assert scores[::2] == pytest.approx(scores[1::2]) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[:8] == [0] * 8 and scores[-3] < 0.1 and scores[-1] > 0.9
    assert quality.score_quality(docs_df.limit(0), model).count() == 0


def test_includes_tied_neighbours_and_scores_neutral_without_training_data(spark):
    docs_df = make_documents_df(spark, ["the same text"] * 4)
    tied_model = quality.fit_quality_model(
        docs_df, labels(spark, "quality", [1, 0, 0, 0])
    )
    assert quality.score_quality(
        docs_df, tied_model, neighbours=1
    ).first().score == pytest.approx(0.25)
    empty_model = quality.fit_quality_model(
        docs_df, labels(spark, "quality", [None, 7])
    )
    assert quality.score_quality(docs_df, empty_model).first().score == 0.5


def test_training_sample_is_size_limited_and_deduplicated(spark):
    docs_df = make_documents_df(spark, [None, *"abcdefg"])
    labels_df = labels(spark, "quality", [0, 1] * 10)
    assert (
        sample_labelled_documents(
            docs_df.union(docs_df), labels_df.union(labels_df), "quality", 100
        ).count()
        == 8
    )
    assert sample_labelled_documents(docs_df, labels_df, "quality", 5).count() == 5


def test_held_out_f1_without_label_leakage(spark, sample_dir, tmp_path):
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    predictions_df = jobs.quality_scores(spark, sample_dir)
    assert compute_held_out_f1(predictions_df, labels_df, "quality", positive=0) >= 0.9
    rows = collect_by_id(predictions_df)
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows.items()
    )
    flipped_labels_df = labels_df.withColumn(
        "quality", F.abs(F.col("quality") - jobs.label_is_held_out().cast("int"))
    )
    assert (
        collect_by_id(
            jobs.quality_scores(
                spark, copy_corpus(sample_dir, tmp_path, labels=flipped_labels_df)
            )
        )
        == rows
    )
