"""Tests that text readers never silently skip a data file because of its name."""

from __future__ import annotations

import pytest

from speechtables.sources import text_files


@pytest.mark.parametrize(
    "read, name",
    [
        (text_files.read_lines, "_notes.txt"),
        (text_files.read_numbered_lines, "_old/model.arpa"),
        (text_files.read_transcript_files, "sets/new/deep/_train.tsv"),
        (text_files.read_few_shot_results, "_pilot.csv"),
    ],
)
def test_raises_on_data_file_spark_would_skip(spark, tmp_path, read, name):
    (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
    (tmp_path / name).write_text("one\n")
    with pytest.raises(ValueError, match=f"cannot scan {name}"):
        read(spark, str(tmp_path))


def test_ignores_marker_and_hidden_files(spark, tmp_path):
    for name in [
        "a_b.txt",
        "_day=1/b.txt",
        "_SUCCESS",
        ".hidden",
        "._a_b.txt",
        "_temporary/0/c.txt",
    ]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("one\n")
    lines_df = text_files.read_lines(spark, str(tmp_path))
    assert sorted(lines_df.collect()) == [("_day=1/b.txt", "one"), ("a_b.txt", "one")]
