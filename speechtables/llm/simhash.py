"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (LSH).

For any ``radius`` bits, a covering family of bit masks (Pagh, "Locality-sensitive Hashing without False Negatives",
2016) contains a mask that clears them all, so two fingerprints within that Hamming distance always share a bucket.
Oversized buckets are split recursively, using a covering family over their remaining bits, until all are small.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speechtables.llm.batches import append_columns, bytes_or_empty
from speechtables.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    iter_star_edges,
)
from speechtables.operators.partitioning import lookup_join
from speechtables.workspace import materialize

BITS = 64
MAX_RADIUS = 6
SHINGLES_PER_STEP = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, *, bucket_size: int = 512
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each row of ``docs``, ignoring its other columns.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the smallest id in the
    connected component. Identical fingerprints are deduplicated first. ``bucket_size`` limits the size of the groups
    a task processes and does not affect the result.

    Null and blank texts have fingerprint 0, which is matched like any other. Duplicate input rows produce duplicate
    output rows. A row with a null id adds no edges and gets a null ``component_id``.
    """
    fingerprints = materialize(
        add_fingerprints(docs.select("doc_id", "text"), shingle_words).drop("text")
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint")
        .agg(F.min("doc_id").cast("bigint").alias("node"))
        .dropna()
    )
    components = connected_components(
        _build_similarity_edges(nodes, radius, bucket_size)
    )
    component_id = F.coalesce("root", "node").alias("component_id")
    groups = nodes.join(components, "node", "left").select("fingerprint", component_id)
    joined = lookup_join(fingerprints, groups, ["fingerprint"], "left")
    return joined.withColumn(
        "component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep one row per near-duplicate group, the one with the smallest id. Rows with a null id are dropped."""
    groups = find_near_duplicate_groups(docs, shingle_words, radius)
    canonical_ids = groups.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    return docs.join(canonical_ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def add_fingerprints(
    docs: DataFrame, shingle_words: int = 3, seed: int = 42
) -> DataFrame:
    """Add a SimHash ``fingerprint``: the bits set in more than half of the XXH64 hashes of the text's word shingles.

    Only ASCII letters are lowercased, and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        bit_vectors = [
            _majority_bits(text.lower().split(), shingle_words, seed)
            for text in texts.to_pylist()
        ]
        return [np.packbits(bit_vectors, axis=1).view(np.int64)[:, 0]]

    return append_columns(
        docs, [bytes_or_empty("text")], "fingerprint bigint", compute_fingerprints
    )


def covering_masks(fixed_bits: int, radius: int) -> list[int]:
    """Return masks that include ``fixed_bits``, such that any ``radius`` other bits are all cleared by some mask.

    Each free bit is assigned a non-zero vector of ``radius + 1`` bits, and mask v includes the bits whose vector has
    an odd dot product with v. Any ``radius`` vectors are orthogonal to some non-zero v over GF(2). Masks are signed
    64-bit integers.
    """
    n_masks = 2 ** (radius + 1) - 1
    bit_values = [1 << bit for bit in range(BITS - 1)] + [-1 << BITS - 1]
    free_bits = [value for value in bit_values if not fixed_bits & value]
    return [
        fixed_bits
        | sum(
            value
            for i, value in enumerate(free_bits)
            if ((i % n_masks + 1) & v).bit_count() % 2
        )
        for v in range(1, n_masks + 1)
    ]


def _majority_bits(words: list[bytes], shingle_words: int, seed: int) -> np.ndarray:
    shingles = zip(
        *(words[i:] for i in range(min(shingle_words, len(words)))), strict=False
    )
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    for batch in batched(map(b" ".join, shingles), SHINGLES_PER_STEP):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, batch, repeat(seed)), np.uint64, len(batch)
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return 2 * bit_counts > n_shingles


def _build_similarity_edges(
    nodes: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Build edges between distinct-fingerprint nodes, with the same connectivity as all pairs within ``radius``."""
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"The radius must be between 0 and {MAX_RADIUS} bits.")
    bucket_cols = ["mask", "key"]
    pending, pending_masks, buckets = (
        nodes.withColumn("mask", F.lit(0).cast("bigint")),
        [0],
        None,
    )
    while pending_masks:
        families = {mask: covering_masks(mask, radius) for mask in pending_masks}
        # A mask that appears among its own refinements has too few free bits for its buckets to be split further.
        terminal_masks = [
            mask
            for family in families.values()
            for mask in family
            if mask in covering_masks(mask, radius)
        ]
        needs_split = (F.col("count") > bucket_size) & ~F.array_contains(
            _bigint_array_literal(terminal_masks), F.col("mask")
        )
        entries = pending.withColumn("mask", F.explode(_get_mask_refinements(families)))
        entries = entries.withColumn(
            "key", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        collisions = entries.groupBy(*bucket_cols).count().filter(F.col("count") > 1)
        bucket_flags = materialize(
            collisions.select(*bucket_cols, needs_split.alias("crowded"))
        )

        leaf_entries = lookup_join(
            entries, bucket_flags.filter(~F.col("crowded")), bucket_cols, "left_semi"
        )
        buckets = leaf_entries if buckets is None else buckets.unionByName(leaf_entries)
        pending_masks = [
            row.mask
            for row in bucket_flags.filter("crowded")
            .select("mask")
            .distinct()
            .collect()
        ]
        if pending_masks:
            pending = materialize(
                lookup_join(
                    entries, bucket_flags.filter("crowded"), bucket_cols, "left_semi"
                ).drop("key")
            )

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return iter_star_edges(
            pairs
            for batch in batches
            for pairs in _find_pairs_within_radius(batch.column(0), radius)
        )

    members = buckets.groupBy(*bucket_cols).agg(
        F.collect_list(F.struct("fingerprint", "node")).alias("members")
    )
    # A task's star edges depend on which buckets are in its partition, so materialize them before the next shuffle.
    return materialize(
        members.select("members").mapInArrow(generate_edges, EDGE_SCHEMA)
    )


def _bigint_array_literal(values: list[int]) -> Column:
    return F.from_json(F.lit(str(values)), "array<bigint>")


def _get_mask_refinements(families: dict[int, list[int]]) -> Column:
    """Return an array column with the distinct refinements of each row's ``mask``."""
    refinements = F.from_json(
        F.lit(str(list(families.values()))), "array<array<bigint>>"
    )
    return F.array_distinct(
        F.map_from_arrays(_bigint_array_literal(list(families)), refinements)[
            F.col("mask")
        ]
    )


def _find_pairs_within_radius(
    buckets: pa.ListArray, radius: int
) -> Iterator[np.ndarray]:
    """Yield the node pairs whose fingerprints share a bucket and are within Hamming distance ``radius``."""
    fingerprints, nodes = (field.to_numpy() for field in buckets.flatten().flatten())
    sizes = buckets.value_lengths().to_numpy()
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    idx = np.arange(len(fingerprints))
    for offset in range(1, sizes.max(initial=0)):
        idx = idx[idx + offset < bucket_ends[idx]]
        match_idx = idx[
            np.bitwise_count(
                (fingerprints[idx] ^ fingerprints[idx + offset]).view(np.uint64)
            )
            <= radius
        ]
        yield np.stack([nodes[match_idx], nodes[match_idx + offset]])
