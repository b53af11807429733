"""Tests for audio decoding, resampling, segmentation and model inference."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from speechtables.plans import audio
from speechtables.plans.languages import sli_annotate_audio
from speechtables.plans.training import asr_audio_batches
from speechtables.sources.tables import read_table
from tests import brute_force
from tests.builders import at, make_tone_bursts, make_wav_bytes
from tests.support import (
    read_archive_rows,
    as_rows,
    assert_same_rows,
    read_parquet_rows,
    write_archive,
)


def rms(values: np.ndarray) -> float:
    return math.sqrt(np.mean(np.square(values)))


def split_into_frames(recording: brute_force.Audio) -> dict[int, np.ndarray]:
    samples = recording.mono()
    frame_indices = 50 * np.arange(len(samples)) // recording.rate
    return {
        int(index): samples[frame_indices == index]
        for index in np.unique(frame_indices)
    }


def load_intervals(data_dir: str, tier: str, label: str | None = None) -> set[tuple]:
    return {
        (rec_id, start, end)
        for rec_id, row_tier, start, end, text in read_archive_rows(
            data_dir, "annotations"
        )
        if row_tier == tier
        and brute_force.is_valid_interval(start, end)
        and (label is None or label in (text or ""))
    }


def test_annotate_wav_folder_with_speech_model_preserves_existing_sidecars(
    spark, tmp_path
):
    wav_dir = tmp_path / "tapes"
    (wav_dir / "_day 1").mkdir(parents=True)
    for name in ("_day 1/_a.wav", "done.WAV"):
        (wav_dir / name).write_bytes(
            make_wav_bytes(make_tone_bursts(1, 8000, []), 8000)
        )
    (wav_dir / "done.eaf").write_text("edited by hand")
    (wav_dir / "broken.wav").write_bytes(b"no audio")

    def load_stub_vad():
        return lambda samples: np.arange(0, len(samples), 320) >= 8000

    regions_df = audio.annotate_wav_folder(
        spark, str(wav_dir), output_dir=f"{tmp_path}/out", speech_model=load_stub_vad
    )

    assert as_rows(regions_df.drop("rec_id")) == [("_vad", 500, 1000, "")]
    eaf_text = (wav_dir / "_day 1/_a.eaf").read_text()
    assert (
        brute_force.parse_eaf(eaf_text)[1] == {"_vad": [(500, 1000, "")]}
        and f"{wav_dir}/_day 1/_a.wav" in eaf_text
    )
    assert read_parquet_rows(
        tmp_path / "out/scores/screening=quarantined", "problem"
    ) == [("not_wav",)]
    assert audio.annotate_wav_folder(spark, str(wav_dir)).isEmpty()
    assert {path.name: path.read_text() for path in wav_dir.rglob("*.eaf")} == {
        "_a.eaf": eaf_text,
        "done.eaf": "edited by hand",
    }


def test_audio_batches_are_zero_padded_and_masked(spark, tmp_path):
    wav_bytes = make_wav_bytes(np.random.default_rng(1).uniform(0, 0.5, 40))
    transcripts = [
        (1, 0, 1, "b"),
        (1, 0, 1, "b"),
        (1, 0, 1, "A a!"),
        (1, 1, 2**62, "?"),
        (1, 3, 4, "x"),
        (2, 0, 1, "x"),
    ]
    data_dir = write_archive(
        tmp_path,
        recordings=[
            (1, "a.wav", None, at(0), wav_bytes),
            (2, "b.wav", None, at(0), b""),
        ],
        annotations=[
            (rec_id, "hand_text", *row)
            for rec_id, *row in [*transcripts, (3, 0, 1, "x")]
        ],
    )

    def normalize_and_pad(start: int, end: int, length: int) -> tuple:
        segment = brute_force.Audio.read(wav_bytes).mono()[start:end]
        padding = [0] * (length - end + start)
        normalized = (segment - segment.mean()) / math.sqrt(segment.var() + 1e-7)
        return (
            len(segment),
            [*normalized.tolist(), *map(float, padding)],
            [1] * len(segment) + padding,
        )

    expected = [
        (1, 1, 2**62, "?", 0, 0, *normalize_and_pad(16, 40, 24), [-100] * 3),
        (1, 0, 1, "A a!", 0, 1, *normalize_and_pad(0, 16, 24), [3, 4, 5]),
        (1, 0, 1, "b", 1, 0, *normalize_and_pad(0, 16, 16), [6]),
    ]
    assert_same_rows(
        asr_audio_batches(spark, data_dir, output_dir=f"{tmp_path}/out", batch_size=2),
        expected,
        1e-6,
    )
    assert_same_rows(
        read_parquet_rows(
            tmp_path / "out/transcripts/screening=quarantined", "rec_id", "problem"
        ),
        [(1, "past_the_end"), (2, "not_wav"), (3, "no_audio")],
    )


def test_sli_annotate_audio_matches_reference_classifier(spark, sample_dir):
    clip_embeddings, region_embeddings = (
        {
            row[:3]: row[3]
            for row in as_rows(audio.region_audio_embed(spark, sample_dir, **options))
            if row[3]
        }
        for options in ({"tier": "hand_lang", "pad_ms": 0}, {})
    )
    manual_labels = {
        (rec_id, *rest)
        for rec_id, tier, *rest in read_archive_rows(sample_dir, "annotations")
        if tier == "hand_lang"
    }
    reference_model = brute_force.NewtonLogisticRegression.fit(
        [
            (row[3], clip_embeddings[row[:3]])
            for row in manual_labels
            if row[3] and row[:3] in clip_embeddings
        ]
    )
    expected = [
        (key[0], "_sli", *key[1:], reference_model.predict(embedding)[0])
        for key, embedding in region_embeddings.items()
    ]
    assert len(reference_model.languages) > 1
    assert_same_rows(sli_annotate_audio(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("label", "expected"), [("qaa", [(1, "_sli", 300, 400, "qaa")]), ("", [])]
)
def test_sli_annotate_audio_handles_zero_or_one_language(
    spark, tmp_path, label, expected
):
    data_dir = write_archive(
        tmp_path,
        recordings=[
            (
                1,
                "a.wav",
                None,
                at(0),
                make_wav_bytes(make_tone_bursts(1, 16000, [(0, 1)])),
            )
        ],
        annotations=[
            (1, "hand_lang", 0, 200, label),
            (1, "_vad", 300, 400, ""),
            (1, "_vad", 0, 10, ""),
        ],
    )
    assert as_rows(sli_annotate_audio(spark, data_dir)) == expected
