"""CLI tests for the text jobs."""

from __future__ import annotations

from speechtables import cli
from speechtables.llm import jobs


def test_cli_runs_text_job_and_saves_output(spark, sample_dir, tmp_path):
    cli.main(["page_texts", sample_dir, "--save", f"{tmp_path}/out"], modules=[jobs])
    assert spark.read.parquet(f"{tmp_path}/out").columns == [
        "page_id",
        "url",
        "text",
        "n_chars",
    ]
