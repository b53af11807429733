"""Tests for the few-shot experiment and its numerical kernels."""

from __future__ import annotations

import csv
import math
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession

from speechtables.kernels import regression
from speechtables.kernels.permutation import Permutations
from speechtables.kernels.replicates import Splits
from speechtables.operators import few_shot
from speechtables.plans.languages import sli_kshot_experiment
from tests.brute_force import NewtonLogisticRegression, load_valid_clips
from tests.support import as_rows, assert_same_rows, make_df, read_parquet_rows

EMBEDDING_DIM = 6
SHOT_COUNTS = (1, 3, 9, -1)
TIE_TOLERANCE = 0.002


def make_small_clips(class_sizes: dict[str, int]) -> list[tuple[str, list[float]]]:
    rng = np.random.default_rng(3)
    return [
        (
            lang,
            (
                rng.normal(size=EMBEDDING_DIM)
                + 1.5 * np.eye(EMBEDDING_DIM)[class_index]
                + 2
            )
            .astype(np.float32)
            .tolist(),
        )
        for class_index, (lang, size) in enumerate(class_sizes.items())
        for _ in range(size)
    ]


def compute_weighted_f1(pairs: list[tuple[str, str]]) -> float:
    support = Counter(true for true, _ in pairs)
    predicted = Counter(label for _, label in pairs)
    return sum(
        n * 2 * pairs.count((lang, lang)) / (n + predicted[lang])
        for lang, n in support.items()
    ) / len(pairs)


def predict_top_languages(
    model: NewtonLogisticRegression, embedding: list[float]
) -> list[str]:
    probs = model.probabilities(embedding)
    return [
        lang
        for lang, prob in zip(model.languages, probs)
        if prob > probs.max() - TIE_TOLERANCE
    ]


def run_reference_experiment(
    clips: list[tuple[str, list[float]]], n_replicates: int
) -> list[tuple]:
    """Run the experiment on the same splits and samples, fitting each model sequentially with an exact solver.

    The last field of each row lists the F1 score for every way of breaking near ties; usually there is only one.
    """
    class_sizes = Counter(lang for lang, _ in clips)
    n_test = math.ceil(len(clips) / 5)
    rows = []
    for i in range(n_replicates):
        splits = Splits(np.array(list(class_sizes.values())), n_test, np.array([i]))
        test_mask = splits.held_out(np.arange(len(clips)))[0]
        test_clips, train_pool = (
            [clips[n] for n in np.flatnonzero(mask)] for mask in (test_mask, ~test_mask)
        )
        pool_sizes = Counter(lang for lang, _ in train_pool)
        assert len(test_clips) == n_test
        for k in SHOT_COUNTS:
            if not train_pool or min(pool_sizes.values()) < k:
                rows.append((i, k, None, n_test, None))
                continue
            sampled_indices = [n for n in splits.drawn(max(k, 1)).ravel() if n >= 0]
            assert (
                len(set(sampled_indices)) == len(sampled_indices)
                and not test_mask[sampled_indices].any()
            )
            train_clips = train_pool if k < 0 else [clips[n] for n in sampled_indices]
            model = NewtonLogisticRegression.fit(train_clips, balanced=True)
            predictions = [
                [(lang, label) for label in predict_top_languages(model, embedding)]
                for lang, embedding in test_clips
            ]
            rows.append(
                (
                    i,
                    k,
                    len(train_clips),
                    n_test,
                    [
                        compute_weighted_f1(list(pairs))
                        for pairs in product(*predictions)
                    ],
                )
            )
    return rows


@pytest.mark.parametrize(
    ("sizes", "n_replicates", "limits"),
    [
        (
            {"a": 40, "b": 11, "c": 25},
            30,
            {"CLIPS_PER_BLOCK": 16, "CLASSES_PER_WAVE": 24, "SUMS_PER_TASK": 3},
        ),
        ({"a": 20, "b": 1, "c": 12, "d": 9, "e": 9, "f": 9}, 30, {}),
        ({"a": 3, "b": 1}, 20, {}),
        ({"a": 1}, 2, {}),
        ({"a": 1100, "b": 11, "c": 300}, 10, {}),
    ],
)
def test_f1_scores_match_reference_implementation(
    spark, monkeypatch, sizes, n_replicates, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(few_shot, name, value)
    clips = make_small_clips(sizes)
    clips_df = make_df(
        spark,
        [(clip_id, *clip) for clip_id, clip in enumerate(clips)][::-1],
        "clip_id long, lang string, embedding array<float>",
    )

    actual = as_rows(
        few_shot.score_replicates(
            clips_df, n_replicates, SHOT_COUNTS, 20, EMBEDDING_DIM
        )
    )

    expected = sorted(run_reference_experiment(clips, n_replicates))
    for (*counts, f1, converged), (*expected_counts, valid_f1s) in zip(
        sorted(actual), expected, strict=True
    ):
        assert converged and counts == expected_counts
        assert (
            f1 is None
            if valid_f1s is None
            else min(abs(f1 - expected_f1) for expected_f1 in valid_f1s) < 0.00051
        )


def make_clips_df(spark: SparkSession, class_sizes: dict[str, int]) -> DataFrame:
    rows = [
        (clip_id, *clip) for clip_id, clip in enumerate(make_small_clips(class_sizes))
    ]
    return make_df(spark, rows, "clip_id long, lang string, embedding array<float>")


def test_model_shuffle_size_grows_sublinearly_with_block_count(spark, monkeypatch):
    clips_df = make_clips_df(spark, {"a": 3000, "b": 2000, "c": 3000})
    shuffle_bytes = Counter()
    original_repartition = type(clips_df).repartitionById

    def measure_and_repartition(df, n_partitions, partition_col):
        if {"wave", "tile"} <= set(df.columns):
            shuffle_bytes[few_shot.CLIPS_PER_BLOCK] += df.selectExpr(
                "sum(length(arrays))"
            ).first()[0]
        return original_repartition(df, n_partitions, partition_col)

    monkeypatch.setattr(type(clips_df), "repartitionById", measure_and_repartition)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    for block_size in (4000, 1000):
        monkeypatch.setattr(few_shot, "CLIPS_PER_BLOCK", block_size)
        assert (
            few_shot.score_replicates(clips_df, 100, (3, -1), 20, EMBEDDING_DIM)
            .filter("converged")
            .count()
            == 200
        )

    assert 0 < shuffle_bytes[1000] < 2 * shuffle_bytes[4000]


def test_scores_are_independent_of_blocks_per_task_and_blocks_are_unpersisted(
    spark, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr(few_shot, "CLIPS_PER_BLOCK", 800)
    monkeypatch.setattr(few_shot, "SUMS_PER_TASK", 3)
    clips_df = make_clips_df(spark, {"a": 1500, "b": 1000, "c": 1500})
    results = []
    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    for n_blocks in (1, 3):
        monkeypatch.setattr(few_shot, "BLOCKS_PER_TASK", n_blocks)
        results.append(
            as_rows(
                few_shot.score_replicates(clips_df, 20, SHOT_COUNTS, 20, EMBEDDING_DIM)
            )
        )

    assert_same_rows(*results)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_rdd_ids


def test_fit_reports_non_convergence_at_max_iterations(monkeypatch):
    monkeypatch.setattr(regression, "MAX_ITERATIONS", 2)
    features = np.random.default_rng(0).normal(size=(3, 2, 5, 4)).astype(np.float32)
    assert not regression.fit_samples(features, np.ones((3, 2), bool))[1].any()


@pytest.mark.parametrize("scale", [0.1, 1, 30])
def test_batched_fits_reach_stationary_point_at_any_feature_scale(scale):
    rng = np.random.default_rng(5)
    features = (
        scale * (rng.normal(size=(40, 4, 10, 21)) + rng.normal(size=(4, 1, 21)) + 3)
    ).astype(np.float32)
    features[..., -1] = 1

    coefficients = (
        regression.contrast_matrix(4).astype(float)
        @ regression.fit_samples(features, np.ones((40, 4), bool))[0]
    )

    examples = features.reshape(40, -1, 21).astype(float)
    logits = examples @ coefficients.mT
    residuals = np.exp(
        logits - np.logaddexp.reduce(logits, axis=2, keepdims=True)
    ) - np.eye(4).repeat(10, axis=0)
    gradient = (
        residuals.mT @ (examples - examples.mean(axis=1, keepdims=True)) + coefficients
    )
    assert np.abs(gradient[..., :-1]).max() < regression.TOLERANCE
    assert np.abs(residuals.sum(axis=1)).max() < regression.TOLERANCE


@pytest.mark.parametrize("size", [1, 2, 37, 64, 65, 1000])
def test_permutations_are_bijective(size):
    permuted = Permutations(size, range(20), stream=0).at(np.arange(size))
    assert (np.sort(permuted, axis=1) == np.arange(size)).all()


def test_holdout_sampling_is_uniform_and_uncorrelated():
    test_mask = Permutations(150, range(5000), stream=0).at(np.arange(150)) < 30
    assert np.abs(test_mask.mean(axis=0) - 0.2).max() < 0.025
    assert np.abs(np.corrcoef(test_mask.T) - np.eye(150)).max() < 0.08


def test_permutations_support_sizes_beyond_32_bits():
    permuted = Permutations(10**10, [1], stream=0).at(np.arange(10**10 - 1000, 10**10))
    assert (
        len(np.unique(permuted)) == 1000
        and permuted.max() < 10**10
        and 0.45 < permuted.mean() / 10**10 < 0.55
    )


def test_f1_increases_with_shot_count_and_outputs_are_written(
    spark, sample_dir, tmp_path
):
    actual = as_rows(
        sli_kshot_experiment(
            spark,
            sample_dir,
            output_dir=str(tmp_path),
            n_replicates=40,
            ks=(1, 5, 25, 999, -1),
        )
    )

    mean_f1s = [
        np.mean([row[4] for row in actual if row[1] == k]) for k in (1, 5, 25, -1)
    ]
    assert mean_f1s == sorted(mean_f1s) and mean_f1s[-1] > 0.88
    assert_same_rows(
        read_parquet_rows(tmp_path / "short_replicates"), [(i, 999) for i in range(40)]
    )
    assert len(read_parquet_rows(tmp_path / "embeddings", "lang")) == len(
        load_valid_clips(sample_dir)
    )
    header, *csv_rows = csv.reader((tmp_path / "f1.csv").read_text().splitlines())
    assert header == ["i", "k", "f1"]
    assert [
        (int(i), int(k), float(f1) if f1 else None) for i, k, f1 in csv_rows
    ] == sorted(row[:2] + row[4:] for row in actual)
