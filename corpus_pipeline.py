"""Turn raw documents into tokenized training text: filter, deduplicate, decontaminate, encode.

Each stage takes a SparkSession, the output of the previous stage, and the corpus directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechtables.llm import (
    decontamination,
    quality,
    repeated_passages,
    simhash,
    tokenization,
)
from speechtables.llm.corpus import materialize_and_release, read_corpus_table
from speechtables.llm.jobs import MIN_QUALITY, training_labels

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold, including those with null or blank text."""
    model = quality.fit_quality_model(docs, training_labels(spark, sf_dir))
    scored_df = quality.score_quality(docs.select(DOCUMENT_COLUMNS), model)
    return scored_df.filter(F.col("score") >= MIN_QUALITY).select(DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each group."""
    return simhash.drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, radius=2
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left blank as a result."""
    deduplicated_df = repeated_passages.remove_repeated_passages(
        docs.select(DOCUMENT_COLUMNS), min_bytes=50
    )
    is_unchanged = F.col("n_removed") == 0
    cleaned_df = deduplicated_df.filter(
        is_unchanged | F.col("kept_text").rlike(r"\S")
    ).withColumns(
        {
            "text": F.when(is_unchanged, F.col("text")).otherwise(F.col("kept_text")),
            "n_chars": F.when(is_unchanged, F.col("n_chars")).otherwise(
                F.length("kept_text")
            ),
        }
    )
    return cleaned_df.select(DOCUMENT_COLUMNS)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), benchmark_df, window_words=10
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ids, next-best segmentations, and whether the ids round-trip to its text."""
    return tokenization.encode(
        docs.select(DOCUMENT_COLUMNS), tokenization.load_model(), n_best=4
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", keep_uncontaminated),
    ("tokenization", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_release(stage(spark, docs, sf_dir))
    return docs
