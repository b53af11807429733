"""Tests for the language classifier and clip sampling."""

from __future__ import annotations

import json
import math

import numpy as np
import pytest

from speechtables.plans import languages
from tests.brute_force import NewtonLogisticRegression, load_valid_clips
from tests.support import as_rows, assert_same_rows, read_parquet_rows, write_archive


def test_classifier_handles_single_language_and_raises_on_empty_input(spark, tmp_path):
    clips = [(n, f"clips/eng/{n}.wav", 1, 1, [float(n)] * 256) for n in (1, 2)]
    predictions_df = languages.sli_train_classifier(
        spark, write_archive(tmp_path / "one", clips=clips)
    )
    assert_same_rows(predictions_df, [(1, "eng", "eng", 1.0), (2, "eng", "eng", 1.0)])
    with pytest.raises(ValueError, match="no usable clip"):
        languages.sli_train_classifier(spark, write_archive(tmp_path / "none"))


def test_seeded_shuffle_is_permutation_uncorrelated_with_ids_and_written_in_order(
    spark, sample_dir, tmp_path
):
    actual = sorted(
        as_rows(
            languages.clip_seeded_shuffle(spark, sample_dir, output_dir=str(tmp_path))
        )
    )
    positions = [row[2] for row in actual]

    assert [row[0] for row in actual] == sorted(load_valid_clips(sample_dir))
    assert abs(np.corrcoef(positions, np.arange(len(actual)))[0, 1]) < 4 / math.sqrt(
        len(actual)
    )
    stored_rows = read_parquet_rows(tmp_path / "clips", "clip_id", "lang")
    assert_same_rows(
        actual, [(*clip, position) for position, clip in enumerate(stored_rows)]
    )
