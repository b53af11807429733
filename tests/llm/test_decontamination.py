"""Test benchmark decontamination against a brute-force sliding-window reference implementation."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from speechtables.llm import jobs
from speechtables.llm.corpus import SCHEMAS, read_corpus_table
from speechtables.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_prose,
)


def split_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def brute_force_contamination(texts: dict, items: list[tuple]) -> dict[int, tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    results = {}
    ngram_lengths = set(map(len, ngram_index))
    for doc_id, text in texts.items():
        words = split_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        results[doc_id] = (
            doc_id,
            len(words),
            len(matched_positions),
            sorted(matched_item_ids - {None}),
        )
    return results


@pytest.mark.parametrize("sieve_bits", [1 << 26, 64])
def test_matches_brute_force_for_varied_item_lengths_and_small_vocabulary(
    spark, sieve_bits
):
    rng = random.Random(0)

    def make_text(n_words):
        return "".join(
            rng.choice(["a", "B", "é"]) + rng.choice([" ", ", ", "\n_"])
            for _ in range(n_words)
        )

    items = [
        (i, make_text(n)) for i, n in enumerate([2, 3, 4, 6, 9, 10, 11, 25, 60, 300])
    ]
    items += [
        (20, "x"),
        (21, None),
        (22, "?!"),
        (None, "12 34"),
        (23, "a " * 40),
        items[7],
        (24, items[7][1]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_text(rng.randint(1, 60)) for _ in range(100)),
        *(item for _, item in items),
    ]
    texts += ["a " * 50_000, f"{make_prose(1, 100_000)} {items[7][1]}"]
    benchmark = spark.createDataFrame(items, SCHEMAS["benchmark"])
    result = find_contamination(
        make_documents_df(spark, texts), benchmark, sieve_bits=sieve_bits
    )
    assert {
        key: tuple(row) for key, row in collect_by_id(result).items()
    } == brute_force_contamination(dict(enumerate(texts)), items)


def test_partial_containment_allows_word_substitutions(spark):
    words = "a b c d e f g h i j".split()
    variants = [
        " ".join("x" if i in indices else w for i, w in enumerate(words))
        for indices in ([], [0], [4], [3, 7])
    ]
    benchmark = spark.createDataFrame([(1, " ".join(words))], SCHEMAS["benchmark"])
    docs = make_documents_df(spark, [*variants, " ".join(words[1:])])
    for containment, expected in (
        (5 / 8, [10, 10, 10, 0, 0]),
        (7 / 8, [10, 10, 0, 0, 0]),
    ):
        result = find_contamination(
            docs, benchmark, min_containment=containment
        ).orderBy("doc_id")
        assert [row.n_hit for row in result.collect()] == expected


def test_handles_duplicates_null_ids_column_name_collisions_and_empty_tables(spark):
    colliding_columns = {name: F.lit("mine") for name in ("token", "words", "n_hit")}
    rows = [
        (1, "the answer"),
        (1, "the answer"),
        (2, "clean"),
        (None, "The Answer!"),
        (3, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns(
        colliding_columns
    )
    benchmark = spark.createDataFrame(
        [(1, "the answer")], SCHEMAS["benchmark"]
    ).withColumns(colliding_columns)
    assert sorted(
        (row.doc_id, row.n_hit) for row in drop_contaminated(docs, benchmark).collect()
    ) == [
        (2, "mine"),
        (3, "mine"),
    ]
    assert [
        row.n_hit for row in find_contamination(docs, benchmark.limit(0)).collect()
    ] == [0] * 4
    assert find_contamination(docs.limit(0), benchmark).count() == 0


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = {
        row.doc_id: row.text
        for row in read_corpus_table(spark, sample_dir, "documents").collect()
    }
    expected = [
        (
            key,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            n_hit > 0,
        )
        for key, n_words, n_hit, ids in brute_force_contamination(
            texts, read_corpus_table(spark, sample_dir, "benchmark").collect()
        ).values()
    ]
    assert any(row[-1] for row in expected)
    assert sorted(
        map(tuple, jobs.contamination_report(spark, sample_dir).collect())
    ) == sorted(expected)
