"""Exact top-k search by inner product, on impact-ordered indexes that are read score-at-a-time.

A posting says that a vector has some quantised impact in some dimension. Postings that agree in both form a
segment, and segments are read by descending impact (Anh and Moffat, "Pruned Query Evaluation Using Pre-computed
Impacts", 2006). What is still unread of a vector can change a score by at most its length times the query's. A
query stops once that proves all but a few vectors to be out of reach, and those few are scored exactly.

Vectors are dealt into shards and queries into blocks. Each shard meets each block in a task of bounded size, so
nothing is broadcast and either side may be as large as it likes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from speechtables.llm.batches import run_start_mask, concat_ranges
from speechtables.operators.partitioning import task_count

MAX_IMPACT = 31
# The impacts after whose segments a proof is tried.
PRUNING_CHECKPOINTS = (8, 4, 2, 1)
# A query stops when at most this share of a shard is left to rescore.
RESCORE_FRACTION = 1 / 32
QUERIES_PER_BATCH = 128
RESCORE_BATCH_SIZE = 1 << 14
# Bounds are widened by this share of a vector's length, which far exceeds any rounding error.
ROUNDING_TOLERANCE = 1e-9
# An inner product is sure to fit into 64 bits if the product of the two lengths is below this.
MAX_SAFE_NORM_PRODUCT = 9.2e18


def quantize_embedding(embedding: Column, scale: int = 256) -> Column:
    """Each component x as floor(scale * x). A component that is null, not finite or beyond 64 bits becomes null.

    If all components are finite, one beyond 64 bits is an error instead, so that no valid vector is lost unnoticed.
    """

    def scaled(x: Column) -> Column:
        value = x.cast("double") * scale
        return F.when(F.abs(value) < 2.0**63, F.floor(value))

    # NaN counts as greater than any number, so it is never below infinity.
    largest = F.array_max(
        F.transform(
            embedding, lambda x: F.coalesce(F.abs(x.cast("double")), F.lit(math.inf))
        )
    )
    too_large = (largest < math.inf) & (largest * scale >= 2.0**63)
    refusal = F.raise_error(
        f"A component of an embedding is beyond 64 bits when scaled by {scale}."
    )
    return F.when(too_large, refusal).otherwise(F.transform(embedding, scaled))


def search_top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 5, *, shard_size: int = 4096
) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest inner products, ties to the smaller id.

    Both tables have ``vec_id`` and an integer array ``vector``; other columns are ignored. A query never finds its
    own id. Missing components count as 0. A row takes no part if its id, its vector or a component is null. Of rows
    with one id, the lexicographically smallest vector counts. Scores are exact for vectors of any length; one that
    is beyond 64 bits is an error only if it is among a query's best ``k``.
    """
    n_shards, n_blocks = (
        max(1, math.ceil(rows.count() / shard_size)) for rows in (vectors, queries)
    )
    n_tasks = min(task_count(vectors.sparkSession), 4 * n_shards * n_blocks)

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int):
        typed = rows.select(
            F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
        )
        usable = typed.filter(
            F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
        )
        placed = usable.withColumn(
            own, F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int")
        )
        copies = placed.withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        )
        return copies.repartition(n_tasks, "shard", "block").groupBy("shard", "block")

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        found = [np.empty((3, 0), np.int64)]
        if len(shard) and len(block):
            index = ImpactIndex(*_to_padded_matrix(shard), k + 1)
            query_ids, matrix = _to_padded_matrix(block)
            for start in range(0, len(matrix), QUERIES_PER_BATCH):
                some = slice(start, start + QUERIES_PER_BATCH)
                found.append(index.search(query_ids[some], matrix[some]))
        query_id, vec_id, exact = np.hstack(found)
        score = exact.clip(-(2**63), 2**63 - 1)
        columns = np.stack([query_id, vec_id, score, np.sign(exact - score)]).astype(
            np.int64
        )
        return pa.table(
            dict(zip(("query_id", "vec_id", "score", "overflow"), columns, strict=True))
        )

    shards = dealt(vectors, "shard", n_shards, "block", n_blocks)
    blocks = dealt(queries, "block", n_blocks, "shard", n_shards)
    found = shards.cogroup(blocks).applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint, overflow bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(
            F.desc("score"), F.desc("overflow"), "vec_id"
        )
    )
    others = found.filter(F.col("query_id") != F.col("vec_id"))
    best = others.withColumn("rank", rank).filter(F.col("rank") <= k)
    refusal = F.raise_error(
        F.format_string(
            "The score of vectors %d and %d is beyond 64 bits.", "query_id", "vec_id"
        )
    )
    score = F.when(F.col("overflow") == 0, F.col("score")).otherwise(refusal)
    return best.select("query_id", "rank", "vec_id", score.alias("score"))


class ImpactIndex:
    """One shard's postings, for finding the best ``k`` vectors of many queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        # Of equal vectors, only the k with the smallest ids can ever be among the best.
        _, kind = np.unique(vectors, axis=0, return_inverse=True)
        contenders = _first_n_per_group(kind, np.lexsort((ids, kind)), k)
        self.ids = ids[contenders]
        self.vectors = vectors[contenders]
        self.k = min(k, len(contenders))

        step = max(
            1.0, np.ceil(np.abs(self.vectors, dtype=np.float64).max() / MAX_IMPACT)
        )
        impacts = np.rint(self.vectors / step).astype(np.int64)
        rows, dimensions = np.nonzero(impacts)
        signed = impacts[rows, dimensions]
        order = np.lexsort((dimensions, signed, -np.abs(signed)))
        rows = rows[order]
        dimensions = dimensions[order]
        signed = signed[order]
        firsts = np.flatnonzero(run_start_mask(signed) | run_start_mask(dimensions))
        segments = list(
            zip(
                signed[firsts].tolist(),
                dimensions[firsts].tolist(),
                np.split(rows, firsts[1:]),
            )
        )

        self.lengths = np.linalg.norm(self.vectors, axis=1)
        allowance = ROUNDING_TOLERANCE * self.lengths
        self.tiers = [
            (
                [
                    (impact * step, dimension, own)
                    for impact, dimension, own in segments
                    if low <= abs(impact) < high
                ],
                np.linalg.norm(
                    self.vectors - impacts * step * (np.abs(impacts) >= low), axis=1
                )
                + allowance,
            )
            for high, low in zip(
                (math.inf, *PRUNING_CHECKPOINTS), PRUNING_CHECKPOINTS, strict=False
            )
        ]
        self.n_postings_read = 0

    def search(self, query_ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Query id, vector id and exact score of each query's best vectors, as three rows."""
        width = self.vectors.shape[1]
        queries = np.pad(
            queries[:, :width], ((0, 0), (0, max(0, width - queries.shape[1])))
        )
        query, row = np.hstack(list(self._possible_members(queries)))
        scores = self._exact_scores(queries, query, row)
        best = _first_n_per_group(
            query, np.lexsort((self.ids[row], -scores, query)), self.k
        )
        return np.stack([query_ids[query[best]], self.ids[row[best]], scores[best]])

    def _possible_members(self, queries: np.ndarray):
        """Pairs of a query and a vector that is not proven to be outside its best."""
        running = np.arange(len(queries))
        totals = np.zeros((len(self.ids), len(queries)))
        for tier, (segments, unread_lengths) in enumerate(self.tiers, 1):
            weights = queries[running].T.astype(np.float64, order="C")
            for value, dimension, rows in segments:
                totals[rows] += value * weights[dimension]
                self.n_postings_read += len(rows) * len(running)

            # Any k vectors prove that the k-th best score is at least the lowest of theirs.
            partial = np.ascontiguousarray(totals.T)
            leaders = np.argpartition(partial, -self.k)[:, -self.k :]
            floor = self._exact_scores(
                queries, np.repeat(running, self.k), leaders.ravel()
            ).reshape(-1, self.k)
            ceiling = partial + np.outer(
                np.linalg.norm(weights, axis=0), unread_lengths
            )
            possible = ceiling >= floor.min(axis=1, keepdims=True).astype(np.float64)
            done = (
                possible.sum(axis=1) <= self.k + RESCORE_FRACTION * len(self.ids)
            ) | (tier == len(self.tiers))
            query, row = np.nonzero(possible[done])
            yield np.stack([running[done][query], row])
            if done.all():
                return
            running = running[~done]
            totals = totals.compress(~done, axis=1)

    def _exact_scores(
        self, queries: np.ndarray, query: np.ndarray, row: np.ndarray
    ) -> np.ndarray:
        """The inner products of some pairs. Those that might overflow are worked out in Python's integers."""
        steps = [
            slice(start, start + RESCORE_BATCH_SIZE)
            for start in range(0, len(row), RESCORE_BATCH_SIZE)
        ]
        scores = np.hstack(
            [
                np.einsum("ij,ij->i", queries[query[some]], self.vectors[row[some]])
                for some in steps
            ]
        )
        wide = np.flatnonzero(
            np.linalg.norm(queries, axis=1)[query] * self.lengths[row]
            >= MAX_SAFE_NORM_PRODUCT
        )
        if len(wide):
            scores = scores.astype(object)
            for pair in wide:
                scores[pair] = math.sumprod(
                    queries[query[pair]].tolist(), self.vectors[row[pair]].tolist()
                )
        return scores


def _first_n_per_group(groups: np.ndarray, order: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` indices of each group, given an order that keeps groups together."""
    firsts = np.flatnonzero(run_start_mask(groups[order]))
    return order[concat_ranges(firsts, np.diff(firsts, append=len(order)).clip(max=n))]


def _to_padded_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids and their vectors, padded with zeros to one width."""
    vectors = rows["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(rows), max(1, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    ordered = np.unique(np.column_stack([rows["vec_id"].to_numpy(), matrix]), axis=0)
    distinct = ordered[run_start_mask(ordered[:, 0])]
    return distinct[:, 0], distinct[:, 1:]
