"""Tests for SimHash near-duplicate grouping, checked against brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from speechtables.llm import jobs, simhash
from speechtables.llm.components import EDGE_SCHEMA, connected_components
from speechtables.llm.corpus import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_prose,
)
from tests.support import session_settings

ALL_BITS = 2**64 - 1


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return sum(
        (2 * bits.count("1") > len(hashes)) << 63 - i
        for i, bits in enumerate(zip(*hashes, strict=True))
    )


def components(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    component_ids = {}
    for start in sorted(fingerprints):
        frontier = [] if start in component_ids else [start]
        component_ids.setdefault(start, start)
        for node in frontier:
            neighbours = [
                k
                for k in fingerprints
                if k not in component_ids
                and (fingerprints[node] ^ fingerprints[k]).bit_count() <= radius
            ]
            component_ids.update(dict.fromkeys(neighbours, start))
            frontier.extend(neighbours)
    return component_ids


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    for fixed_bits in (0, simhash.covering_masks(0, radius)[-1]):
        masks = simhash.covering_masks(fixed_bits, radius)
        assert len(masks) == 2 ** (radius + 1) - 1 and all(
            mask & fixed_bits == fixed_bits for mask in masks
        )
        for flipped_bits in combinations(
            [1 << bit for bit in range(64) if not fixed_bits >> bit & 1], radius
        ):
            assert any(not mask & sum(flipped_bits) for mask in masks)


@pytest.mark.parametrize(("radius", "bucket_size"), [(2, 512), (2, 2), (3, 30)])
def test_skewed_buckets_preserve_connected_components(spark, radius, bucket_size):
    rng = random.Random(radius)
    centre = rng.getrandbits(64)
    variable_bits = [63, *rng.sample(range(63), 17)]
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 9)))
        for _ in range(400)
    }
    fingerprints = dict(enumerate(cluster))
    signed_rows = [
        (value - (value >> 63 << 64), node) for node, value in fingerprints.items()
    ]
    edges_df = simhash._build_similarity_edges(
        spark.createDataFrame(signed_rows, "fingerprint bigint, node bigint"),
        radius,
        bucket_size,
    )
    expected = {
        node: root
        for node, root in components(fingerprints, radius).items()
        if node != root
    }
    assert 50 < len(expected) < len(fingerprints) - 10
    assert sorted(map(tuple, connected_components(edges_df).collect())) == sorted(
        expected.items()
    )


def test_long_chain_forms_one_component_across_partitions(spark):
    nodes = random.Random(1).sample(range(-100, 200), 300)
    edges_df = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])], EDGE_SCHEMA
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = connected_components(edges_df).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, actual)) == [(node, -100) for node in range(-99, 200)]


@pytest.mark.parametrize(("links_per_step", "batch_size"), [(1, 1), (5, 3)])
def test_components_are_merged_across_batches(
    spark, monkeypatch, links_per_step, batch_size
):
    fingerprints = dict(enumerate(random.Random(2).sample(range(256), 70)))
    edges = [
        (high, low)
        for low, high in combinations(fingerprints, 2)
        if (fingerprints[low] ^ fingerprints[high]).bit_count() == 1
    ]
    monkeypatch.setattr("speechtables.llm.components.LINKS_PER_STEP", links_per_step)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_size)}
    ):
        actual = connected_components(
            spark.createDataFrame(edges, EDGE_SCHEMA)
        ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        edge for edge in components(fingerprints, 1).items() if edge[0] != edge[1]
    )


def test_handles_edge_cases_and_long_texts(spark):
    long_text = make_prose(1, 70_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "One two",
        "one\tTWO",
        "É a b",
        "é a b",
        "a b c d",
        long_text,
        long_text + " more",
    ]
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in enumerate(texts)}
    rows = collect_by_id(
        simhash.find_near_duplicate_groups(make_documents_df(spark, texts))
    )
    assert {
        doc_id: row.fingerprint & ALL_BITS for doc_id, row in rows.items()
    } == fingerprints
    assert {doc_id: row.component_id for doc_id, row in rows.items()} == components(
        fingerprints, 2
    )
    assert (
        rows[3].component_id == 0
        and rows[len(texts) - 1].component_id == len(texts) - 2
    )


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (6, "A b c"),
        (None, "a b c"),
        (7, "other words here"),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string")
    docs_df = docs_df.withColumns(
        {name: F.lit("mine") for name in ("fingerprint", "component_id", "node")}
    )
    groups = simhash.find_near_duplicate_groups(docs_df).orderBy("doc_id").collect()
    assert [row.component_id for row in groups] == [None, 5, 5, 5, 7]
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        (row.doc_id, row.fingerprint) for row in deduplicated_df.collect()
    ) == [(5, "mine"), (7, "mine")]
    assert simhash.find_near_duplicate_groups(docs_df.limit(0)).count() == 0


def test_sample_report_matches_brute_force(spark, sample_dir):
    fingerprints = {
        row.doc_id: fingerprint(row.text)
        for row in read_corpus_table(spark, sample_dir, "documents").collect()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in components(fingerprints, 2).items()
    ]
    assert sorted(
        map(tuple, jobs.near_duplicate_report(spark, sample_dir).collect())
    ) == sorted(expected)
