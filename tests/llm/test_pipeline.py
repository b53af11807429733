"""End-to-end pipeline tests on the sample corpus, with extra documents that exercise each stage."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from speechtables.llm.corpus import SCHEMAS, read_corpus_table
from speechtables.workspace import materialize
from tests.llm.support import collect_by_id, copy_corpus, make_prose

FIRST_ID = 10**6


def test_each_stage_drops_expected_documents_and_preserves_clean_ones(
    spark, sample_dir
):
    benchmark_text = read_corpus_table(spark, sample_dir, "benchmark").first().text
    original = make_prose(1, 3000)
    passage = make_prose(2, 60)
    cases = {
        "original": original,
        "source": f"{make_prose(3, 200)} {passage}",
        "clean": make_prose(4, 200),
        "junk": "!! ".join(make_prose(5, 30).upper().split() * 6),
        "null": None,
        "copy": original,
        "near copy": original.replace(" ", "  ", 5) + " end",
        "quoter": f"{make_prose(6, 200)}\n{passage}",
        "leak": f"{make_prose(7, 200)} {'  '.join(benchmark_text.split())}",
    }
    case_rows = [
        (FIRST_ID + i, text, "en", name, len(text or ""))
        for i, (name, text) in enumerate(cases.items())
    ]
    docs_df = read_corpus_table(spark, sample_dir, "documents").union(
        spark.createDataFrame(case_rows, SCHEMAS["documents"])
    )
    docs_df = docs_df.withColumn("score", F.lit("mine"))
    remaining = set(cases)
    dropped_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, sample_dir))
        assert (
            name == "tokenization"
            or docs_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
        )
        rows = collect_by_id(docs_df.filter(F.col("doc_id") >= FIRST_ID), "source")
        dropped_by_stage.append(remaining - set(rows))
        remaining = set(rows)
    assert dropped_by_stage == [
        {"junk", "null"},
        {"copy", "near copy"},
        set(),
        {"leak"},
        set(),
    ]
    assert all(
        rows[name].text == cases[name] for name in ("original", "source", "clean")
    )
    assert rows["quoter"].text == make_prose(6, 200) + "\n" and rows[
        "quoter"
    ].n_chars == len(rows["quoter"].text)
    assert all(row.lossless and row.ids for row in rows.values())


def test_handles_empty_corpus(spark, sample_dir, tmp_path):
    empty_df = read_corpus_table(spark, sample_dir, "documents").limit(0)
    assert (
        corpus_pipeline.run_pipeline(
            spark, copy_corpus(sample_dir, tmp_path, documents=empty_df)
        ).count()
        == 0
    )
