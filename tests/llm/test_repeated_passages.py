"""Tests for repeated passage removal, checked against a brute-force sliding-window implementation."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from speechtables.llm import jobs, repeated_passages
from speechtables.llm.batches import lengths_to_offsets
from speechtables.llm.corpus import read_corpus_table
from speechtables.llm.loser_tree import merge_runs
from speechtables.llm.repeated_passages import remove_repeated_passages
from speechtables.llm.suffix_runs import SortedRun, SuffixFormat
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_prose,
)


def brute_force_repeated_passages(
    texts: dict[int, str | None], window: int
) -> dict[int, tuple[bytes, list[tuple[int, int]]]]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[offset : offset + window] for offset in range(len(data) - window + 1)
        ]
        removal_mask = bytearray(len(data))
        for offset, content in enumerate(windows):
            if content in seen:
                removal_mask[offset : offset + window] = b"\1" * window
        seen.update(windows)
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results[doc_id] = (kept_bytes, [(run[0], run[-1] + 1) for run in removed_runs])
    return results


def assert_matches_brute_force(spark, texts, window=50, **options):
    rows = collect_by_id(
        remove_repeated_passages(make_documents_df(spark, texts), window, **options)
    )
    actual = {
        doc_id: (bytes(row.kept_bytes), [tuple(span) for span in row.removed_spans])
        for doc_id, row in rows.items()
    }
    assert actual == brute_force_repeated_passages(texts, window)
    return rows


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 2**32),
    st.lists(st.integers(1, 200), min_size=1, max_size=11),
    st.sampled_from([1, 2, 256]),
)
def test_loser_tree_merge_returns_sort_order_and_common_prefix_lengths(
    seed, sizes, n_values
):
    rng = np.random.default_rng(seed)
    runs = [
        SortedRun.sort(rng.integers(0, n_values, (size, 9), np.uint8)) for size in sizes
    ]
    rows = np.concatenate([run.rows for run in runs])
    order, prefix_lengths = merge_runs(
        rows, np.concatenate([run.shared for run in runs]), lengths_to_offsets(sizes)
    )
    assert sorted(order) == list(range(len(rows)))
    assert [bytes(row) for row in rows[order]] == sorted(bytes(row) for row in rows)
    assert prefix_lengths.tolist() == SortedRun.sort(rows).shared.tolist()


def test_front_coding_round_trip():
    suffix_format = SuffixFormat(50)
    chunks = [
        make_prose(1, 400).encode(),
        make_prose(1, 300).encode(),
        b"\0" * 90,
        b"ab" * 70,
    ]
    run = SortedRun.sort(
        suffix_format.draw(np.arange(4), np.zeros(4, np.int64), chunks)
    )
    unpacked = suffix_format.unpack(len(run.rows), *suffix_format.pack(run.rows))
    assert np.array_equal(unpacked.rows, run.rows) and np.array_equal(
        unpacked.shared, run.shared
    )


def test_hot_anchors_are_split_across_routing_keys():
    suffix_format = SuffixFormat(50)
    chunks = [
        f"{make_prose(i, 9)} all rights reserved by the publisher {make_prose(-i, 9)}".encode()
        for i in range(1, 300)
    ]
    run = SortedRun.sort(
        suffix_format.draw(np.arange(299), np.zeros(299, np.int64), chunks)
    )
    anchors, counts = np.unique(
        suffix_format.anchor_hashes(run.rows), return_counts=True
    )
    _, routing_keys = suffix_format.route(run, anchors[counts > 20])
    assert (
        counts.max() > 200
        and np.unique(routing_keys, return_counts=True)[1].max() <= 20
    )


def test_removes_only_repeats_of_at_least_window_length(spark):
    passage = make_prose(5, 30).replace("é", "e")
    rows = assert_matches_brute_force(
        spark,
        {
            7: passage,
            8: f"<{passage[:49]}>",
            9: f"[{passage[10:60]}]",
            -3: passage[70:125],
        },
    )
    assert [rows[doc_id].n_removed for doc_id in (-3, 7, 8, 9)] == [0, 55, 0, 50]
    assert rows[9].kept_text == "[]"


@pytest.mark.parametrize(
    ("window", "options"),
    [(50, {}), (12, {"run_size": 40, "max_fan_out": 6}), (200, {})],
)
def test_random_overlapping_texts_match_brute_force(
    spark, monkeypatch, window, options
):
    monkeypatch.setattr(repeated_passages, "HOT_ANCHOR_SAMPLING", 1)
    rng = random.Random(window)
    source_text = (
        make_prose(0, 300)
        + "a" * 300
        + "ab " * 100
        + "".join(rng.choices("01\0", k=400))
    )
    offsets_by_doc = [
        rng.sample(range(len(source_text)), rng.randint(0, 5)) for _ in range(150)
    ]
    texts = [
        "".join(
            source_text[offset : offset + rng.randint(1, 3 * window)]
            for offset in offsets
        )
        for offsets in offsets_by_doc
    ]
    doc_ids = rng.sample(range(-(2**61), 2**61), 150 + len(EDGE_CASE_TEXTS))
    assert_matches_brute_force(
        spark,
        dict(zip(doc_ids, texts + EDGE_CASE_TEXTS, strict=True)),
        window,
        **options,
    )


def test_handles_long_texts_and_preserves_repeats_within_a_document(spark):
    long_text = make_prose(1, 40_000)
    line = make_prose(2, 20)
    texts = {
        1: line * 3,
        2: long_text,
        3: f"{line}|{long_text[60_000:200_000]}|{line}",
        4: "z" * 200_000,
        5: "z" * 70_000,
    }
    rows = assert_matches_brute_force(spark, texts, run_size=5000)
    assert (
        rows[1].n_removed,
        rows[4].n_removed,
        rows[3].kept_text,
        rows[5].kept_text,
    ) == (0, 0, "||", "")


def test_partial_utf8_characters_are_dropped_from_text_but_kept_in_bytes(spark):
    passage = "-" * 60
    row = assert_matches_brute_force(spark, {1: f"©{passage}è", 2: f"aé{passage}êb"})[2]
    assert (bytes(row.kept_bytes), row.kept_text) == (b"a\xc3\xaab", "ab")


def test_handles_edge_cases_and_column_collisions(spark):
    text = make_prose(3, 40)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (2, text),
        (2, "short"),
        (None, text),
        (3, None),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string")
    docs_df = docs_df.withColumns(
        {
            name: F.lit("mine")
            for name in ("removed_spans", "N_REMOVED", "mark", "input_0")
        }
    )
    actual = remove_repeated_passages(docs_df).orderBy("doc_id").collect()
    assert [row.kept_text for row in actual] == [text, text, text, "", "", "", ""]
    assert {(row.mark, row.input_0) for row in actual} == {("mine", "mine")}
    assert remove_repeated_passages(docs_df.limit(0)).count() == 0


def test_sample_report_matches_brute_force(spark, sample_dir):
    texts = {
        doc_id: row.text
        for doc_id, row in collect_by_id(
            read_corpus_table(spark, sample_dir, "documents")
        ).items()
    }
    expected = {
        doc_id: (
            doc_id,
            n_bytes := len(texts[doc_id].encode()),
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (kept_bytes, spans) in brute_force_repeated_passages(
            texts, 50
        ).items()
    }
    assert {
        doc_id: tuple(row)
        for doc_id, row in collect_by_id(
            jobs.repeated_passage_report(spark, sample_dir)
        ).items()
    } == expected
