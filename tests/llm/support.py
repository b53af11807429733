"""Helpers and small synthetic corpora for testing the text operators."""

from __future__ import annotations

import random
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from speechtables.llm.corpus import SCHEMAS

# Null, empty, whitespace-only and non-alphabetic text, 1- to 4-byte UTF-8 characters, and control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r",
    "12 + 34 = 46",
    "é",
    "日本語 😀 ß İ",
    "a\x00b\x1fc d",
    "x",
]


def make_documents_df(
    spark: SparkSession, texts: list[str | None] | dict[int, str | None]
) -> DataFrame:
    """Build a ``doc_id, text`` DataFrame. IDs start at 0 unless ``texts`` is a dict keyed by ID."""
    rows = list(texts.items() if isinstance(texts, dict) else enumerate(texts))
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def make_prose(
    seed: int, n_words: int, syllables: str = "ta ri mo ne sul ka vé lo dun pi er an"
) -> str:
    """Generate sentences of random pseudowords."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def labels(spark: SparkSession, label_col: str, values: list[int | None]) -> DataFrame:
    """Build a DataFrame with a single label column and document IDs starting at 0."""
    return spark.createDataFrame(
        list(enumerate(values)), f"doc_id bigint, {label_col} int"
    )


def compute_held_out_f1(
    predictions_df: DataFrame, labels_df: DataFrame, label_col: str, positive: int
) -> float:
    rows = predictions_df.filter("held_out").join(labels_df, "doc_id").collect()
    pairs = [(row.predicted == positive, row[label_col] == positive) for row in rows]
    return 2 * pairs.count((True, True)) / sum(map(sum, pairs))


def copy_corpus(source: str, target: Path, **overrides: DataFrame) -> str:
    """Create a corpus at ``target``, writing the tables in ``overrides`` and symlinking the rest from ``source``."""
    for name in SCHEMAS:
        if name in overrides:
            overrides[name].write.parquet(str(target / f"{name}.parquet"))
        else:
            (target / f"{name}.parquet").symlink_to(f"{source}/{name}.parquet")
    return str(target)
