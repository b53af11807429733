"""Tests for transcript files, vocabularies, training example preparation and dataset sampling."""

from __future__ import annotations

import json
import math
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from speechtables.functions.vocabulary import (
    IGNORED_LABEL,
    STOCK_VOCABULARY,
    Vocabulary,
)
from speechtables.plans import training
from speechtables.sources.text_files import read_transcript_files
from tests.support import (
    read_archive_rows,
    assert_same_rows,
    session_settings,
    read_parquet_rows,
    write_archive,
)

CLIPS = [(1, "a.wav", 8000, 3, None), (2, "b.wav", 44100, 442, None)]


def read_tsv_rows(path: Path) -> list[tuple]:
    header, *lines, last_line = path.read_bytes().decode().split("\n")
    assert (header, last_line) == ("path\tsentence", "")
    return [tuple(line.split("\t")) for line in lines]


def load_complete_transcripts(data_dir: str, *tsv_paths: str) -> dict[int, tuple]:
    return {
        line_id: (wav_path, re.sub("[\t\r\n]", " ", sentence))
        for line_id, tsv_path, wav_path, sentence in sorted(
            read_archive_rows(data_dir, "transcripts")
        )
        if tsv_path in tsv_paths and wav_path is not None and sentence is not None
    }


def test_prepare_training_files_builds_examples_and_custom_vocabulary(spark, tmp_path):
    (tmp_path / "train.tsv").write_text(
        "path\tsentence\na.wav\thello!\nb.wav\t\nlost.wav\txyz\n"
    )
    (tmp_path / "eval.tsv").write_text("path\tsentence\r\nb.wav\tgood|bye\r\n")
    data_dir = write_archive(tmp_path / "archive", clips=CLIPS)
    output_dir = tmp_path / "out"

    examples_df = training.prepare_training_files(
        spark,
        data_dir,
        f"{tmp_path}/train.tsv",
        f"{tmp_path}/eval.tsv",
        output_dir=str(output_dir),
    )

    assert_same_rows(
        examples_df.drop("line_id"),
        [
            ("train", "hello", [5, 3, 6, 6, 7], 6),
            ("eval", "good|bye", [4, 7, 7, 2, 0, 1, 8, 3], 161),
        ],
    )
    assert Vocabulary.from_json((output_dir / "vocab.json").read_text()).tokens == (
        *"|bdeghloy",
        "<s>",
        "</s>",
        "<unk>",
        "<pad>",
    )
    assert_same_rows(
        read_parquet_rows(output_dir / "lines/screening=quarantined", "problem"),
        [("no_sentence",), ("unknown_clip",)],
    )
    assert read_parquet_rows(output_dir / "literal_delimiters", "sentence") == [
        ("good|bye",)
    ]
    assert read_parquet_rows(output_dir / "examples/split=train", "sentence") == [
        ("hello",)
    ]


def test_same_dataset_can_be_used_for_both_splits_with_stock_vocabulary(
    spark, tmp_path
):
    data_dir = write_archive(
        tmp_path, clips=CLIPS, transcripts=[(1, "one.tsv", "a.wav", "Ab c")]
    )
    examples_df = training.asr_prepare_training_set(
        spark, data_dir, train_set="one.tsv", eval_set="one.tsv", own_vocabulary=False
    )
    assert_same_rows(
        examples_df.select("split", "labels"),
        [(split, [3, 6, 4, 7]) for split in ("train", "eval")],
    )


def test_ingest_preserves_values_that_csv_parsers_corrupt(spark, tmp_path):
    expected_by_line = {
        "a.wav\tNA": ("a.wav", "NA", "ok"),
        'a.wav\t"open é ': ("a.wav", '"open é ', "ok"),
        "b.wav\t": ("b.wav", None, "no_sentence"),
        "\t": (None, None, "no_path"),
        "\t ": (None, " ", "no_path"),
        "path\tsentence": ("path", "sentence", "unknown_clip"),
        "# a.wav\t\\n": ("# a.wav", "\\n", "unknown_clip"),
    }
    (tmp_path / "tsv/my sets").mkdir(parents=True)
    (tmp_path / "tsv/my sets/one.tsv").write_text(
        "\n".join(["path\tsentence", *expected_by_line]), encoding="utf-8-sig"
    )
    data_dir = write_archive(tmp_path / "archive", clips=CLIPS)

    ingested_df = training.ingest_transcript_files(
        spark, data_dir, f"{tmp_path}/tsv", output_dir=f"{tmp_path}/out"
    )

    assert_same_rows(
        ingested_df, [("my sets/one.tsv", *row) for row in expected_by_line.values()]
    )
    assert len(read_parquet_rows(tmp_path / "out/lines/screening=accepted")) == 2


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    (tmp_path / "one.tsv").write_text("sentence\tpath\nhi\ta.wav\npath\tsentence\n")
    (tmp_path / "two.tsv").write_text(
        "path\tsentence\tspeaker\n" + "b.wav\tbye\tS01\n" * 40
    )
    expected = [
        ("one.tsv", "a.wav", "hi"),
        ("one.tsv", "sentence", "path"),
        *[("two.tsv", "b.wav", "bye")] * 40,
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        assert_same_rows(read_transcript_files(spark, str(tmp_path)), expected)
    (tmp_path / "three.tsv").write_text("path\ttext\na.wav\thi\n")
    with pytest.raises(ValueError, match="three.tsv lacks"):
        read_transcript_files(spark, str(tmp_path))


def test_decoding_keeps_repeats_and_drops_padding(spark):
    token_ids = F.lit([4, 5, 5, 0, 4, 3, 31, 4, IGNORED_LABEL])
    assert (
        spark.range(1).select(STOCK_VOCABULARY.decode(token_ids)).first()[0]
        == "aa <unk>'"
    )


def test_vocabulary_rejects_non_contiguous_token_ids():
    with pytest.raises(ValueError, match="without gaps"):
        Vocabulary.from_json('{"a": 0, "b": 2}')


def test_restarted_sweep_encodes_only_new_datasets(spark, tmp_path):
    runs = [
        (1, "first", True, "one.tsv", "test.tsv", None),
        (2, "second", False, "two.tsv", "test.tsv", None),
    ]
    initial_dir = write_archive(
        tmp_path / "before",
        clips=CLIPS,
        eval_runs=runs[:1],
        transcripts=[(1, "one.tsv", "a.wav", "Ab")],
    )
    transcripts = [
        (1, "one.tsv", "a.wav", "changed since"),
        (2, "two.tsv", "a.wav", "abc"),
    ]
    updated_dir = write_archive(
        tmp_path / "after", clips=CLIPS, eval_runs=runs, transcripts=transcripts
    )

    training.asr_prepare_sweep(spark, initial_dir, output_dir=f"{tmp_path}/out")
    plans_df = training.asr_prepare_sweep(
        spark, updated_dir, output_dir=f"{tmp_path}/out"
    )

    assert_same_rows(plans_df, [(1, 1, 0, 2, 1, 50, 5, 25), (2, 1, 0, 3, 0, 50, 5, 25)])
    settings = json.loads((tmp_path / "out/settings/run-1.json").read_text())
    assert (
        settings.items()
        >= {
            "model_lm": True,
            "train_tsv": "one.tsv",
            "batch_size": 32,
            "warmup_steps": 25,
        }.items()
    )
