"""Test exact top-k search against brute-force scoring of all pairs."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from speechtables.llm import jobs, jobs_sql
from speechtables.llm.impact_search import ImpactIndex, search_top_k, quantize_embedding
from tests.llm.support import get_physical_plan

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in sorted(query_ids):
        scores = {
            key: sum(map(int.__mul__, vectors[query_id], vec))
            for key, vec in vectors.items()
            if key != query_id
        }
        top_ids = sorted(scores, key=lambda key: (-scores[key], key))[:k]
        rows += [
            (query_id, rank, key, scores[key]) for rank, key in enumerate(top_ids, 1)
        ]
    return rows


@pytest.mark.parametrize(
    ("largest", "width", "shard_size"), [(1, 3, 4096), (90, 16, 40), (10**9, 8, 4096)]
)
def test_matches_brute_force_on_random_vectors_with_duplicates(
    spark, largest, width, shard_size
):
    matrix = np.random.default_rng(width).integers(-largest, largest + 1, (500, width))
    matrix[::3], matrix[10] = matrix[0], 0
    vectors = dict(enumerate(matrix.tolist(), -100))
    df = spark.createDataFrame(vectors.items(), SCHEMA)
    result = search_top_k(df, df.filter("vec_id % 5 = 0"), 5, shard_size=shard_size)
    assert sorted(map(tuple, result.collect())) == brute_force_top_k(
        vectors, range(-100, 400, 5), 5
    )
    assert "Broadcast" not in get_physical_plan(
        result
    ) and "Cartesian" not in get_physical_plan(result)


def test_search_terminates_early_on_skewed_vectors():
    matrix = np.rint(
        100 * np.random.default_rng(0).uniform(-1, 1, (4000, 32)) ** 5
    ).astype(np.int64)
    index = ImpactIndex(np.arange(4000), matrix, 5)
    _, _, scores = index.search(np.arange(50), matrix[:50])
    assert np.array_equal(
        scores.reshape(50, 5), -np.sort(-matrix[:50] @ matrix.T)[:, :5]
    )
    n_postings = sum(len(rows) for segments, _ in index.tiers for *_, rows in segments)
    assert index.n_postings_read < 0.7 * 50 * n_postings


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    valid_vectors = {1: [3, 4], 2: [5], 3: [], 4: [-1, 2, 9], 7: [2**40]}
    rows = [
        *valid_vectors.items(),
        (1, [3, 4]),
        (2, [6]),
        (None, [9, 9]),
        (5, None),
        (6, [1, None]),
    ]
    df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: F.lit("x") for name in ("shard", "score", "rank")}
    )
    assert sorted(map(tuple, search_top_k(df, df).collect())) == brute_force_top_k(
        valid_vectors, valid_vectors, 5
    )
    assert (
        search_top_k(df.limit(0), df).count()
        == search_top_k(df, df.limit(0)).count()
        == 0
    )


@pytest.mark.parametrize("shard_size", [4, 4096])
def test_supports_large_norm_vectors_as_queries_and_candidates(spark, shard_size):
    vectors = dict(
        enumerate(np.random.default_rng(0).integers(-90, 91, (30, 3)).tolist())
    )
    # In dot products between these vectors, the large terms cancel out or the score is far too low for the top k.
    vectors |= {
        30: [2**40, 2**40, 1],
        31: [2**40, -(2**40), 3],
        32: [-(2**41), 0, 0],
        33: [0, 0, 1, -(2**63)],
    }
    df = spark.createDataFrame(vectors.items(), SCHEMA)
    result = search_top_k(df, df, shard_size=shard_size)
    assert sorted(map(tuple, result.collect())) == brute_force_top_k(
        vectors, vectors, 5
    )


def test_raises_only_when_result_overflows_int64(spark):
    in_range_vectors = {1: [2**62, 2**62, 2**63 - 1], 2: [2**62, -(2**62), 1]}
    df = spark.createDataFrame(in_range_vectors.items(), SCHEMA)
    assert sorted(map(tuple, search_top_k(df, df).collect())) == brute_force_top_k(
        in_range_vectors, in_range_vectors, 5
    )
    df = spark.createDataFrame([(1, [2**32]), (2, [2**31])], SCHEMA)
    with pytest.raises(
        SparkRuntimeException, match="vectors 1 and 2 is beyond 64 bits"
    ):
        search_top_k(df, df.filter("vec_id = 1")).collect()
    embeddings = spark.createDataFrame([([0.5, 1e30],)], "embedding array<float>")
    with pytest.raises(SparkRuntimeException, match="beyond 64 bits when scaled"):
        embeddings.select(quantize_embedding(F.col("embedding"))).collect()


def test_quantize_embedding_floors_components(spark):
    values = [0.5, -0.001, 0.0039, float("nan"), float("inf"), None, 1e30]
    row = (
        spark.createDataFrame([(values,)], "embedding array<float>")
        .select(quantize_embedding(F.col("embedding")))
        .first()
    )
    assert row[0] == [128, -1, 0, None, None, None, None]


def test_nearest_embeddings_matches_reference_sql(spark, sample_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_dir}/embeddings.parquet").create_view("embeddings")
    expected = conn.sql(jobs_sql.NEAREST_EMBEDDINGS_SQL).fetchall()
    assert expected and sorted(
        map(tuple, jobs.nearest_embeddings(spark, sample_dir).collect())
    ) == sorted(expected)
