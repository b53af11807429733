"""End-to-end tests from raw input files to annotated sidecar files and error rates."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from speechtables.plans import annotation, archive, evaluation
from tests.builders import (
    PITCHES,
    make_stub_recognizer_loader,
    make_utterance,
    make_wav_bytes,
    write_files,
)
from tests.support import as_rows


@pytest.fixture
def clips_dir(tmp_path: Path) -> str:
    clips = {
        f"{lang}/{n}.wav": make_wav_bytes(make_utterance(lang, 0.2 * n, 8000), 8000)
        for lang in PITCHES
        for n in (1, 2)
    }
    return write_files(tmp_path / "clips", {**clips, "eng/broken.wav": b"no audio"})


def test_evaluates_recognizer_with_and_without_language_model(
    spark, clips_dir, tmp_path
):
    data_dir = f"{tmp_path}/archive"
    tsv_bytes = b"path\tsentence\nclips/eng/1.wav\tHi\nclips/eng/2.wav\thi all\nclips/eng/broken.wav\thi\n"
    archive.import_transcripts(
        spark, write_files(tmp_path / "sets", {"test.tsv": tsv_bytes}), data_dir
    )
    archive.import_texts(
        spark,
        write_files(tmp_path / "texts", {"main.arpa": b"-1\thi\n-1\t</s>\n"}),
        data_dir,
    )

    for run_id, model_file in enumerate([None, "lm/main.arpa"]):
        archive.transcribe_test_set(
            spark,
            clips_dir,
            data_dir,
            run_id,
            "m",
            make_stub_recognizer_loader(),
            "sets/test.tsv",
            model_file=model_file,
        )

    assert sorted(as_rows(evaluation.asr_evaluate_runs(spark, data_dir))) == [
        (0, "m", False, "test.tsv", 3, 1, 0.5, 0.6),
        (1, "m", True, "test.tsv", 3, 1, 0.5, 0.6),
    ]
