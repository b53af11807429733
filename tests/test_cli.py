"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from speechtables import cli
from tests.builders import at
from tests.support import read_parquet_rows, write_archive


def test_runs_job_with_options_and_saves_result(spark, tmp_path):
    data_dir = write_archive(
        tmp_path, vad_scores=[(1, 0, 0.6, at(0)), (1, 1, 0.1, at(0))]
    )
    cli.main(
        [
            "vad_hysteresis_regions",
            data_dir,
            "--onset",
            "0.55",
            "--min-speech-ms",
            "0",
            "--save",
            f"{tmp_path}/out",
        ]
    )
    assert read_parquet_rows(tmp_path / "out") == [(1, 0, 16, 1)]


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        (
            "sli_kshot_experiment archive --ks 3 -1 --n-replicates 9",
            {"ks": [3, -1], "n_replicates": 9},
        ),
        (
            "sli_annotate_overwrite archive --no-remove-source",
            {"remove_source": False, "overwrite": True},
        ),
        (
            "vad_annotate_new archive --rounding half_even",
            {"rounding": "half_even", "store_dir": None},
        ),
    ],
)
def test_parses_options_using_job_parameter_types(arguments, expected):
    assert (
        vars(cli.build_parser().parse_args(arguments.split())).items()
        >= expected.items()
    )


def test_parses_model_path_into_lazy_loader():
    assert callable(
        cli.build_parser()
        .parse_args(["annotate_wav_folder", "tapes", "--speech-model", "x.onnx"])
        .speech_model
    )


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(job.__name__ in help_text for job in cli.discover_jobs())
