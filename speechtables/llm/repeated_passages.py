"""Remove passages that also occur in an earlier document, using a distributed merge sort of suffixes.

1. Each task sorts the anchored suffixes of its texts into fixed-size runs (see ``suffix_runs``).
2. Each run is hash-partitioned on the leading bytes of its suffixes, and the parts are front-coded and shuffled.
3. Each merge node merges its parts with loser trees (see ``loser_tree``), which also yield the longest common
   prefix (LCP) lengths of adjacent suffixes. Duplicates are detected from those lengths.

A node never merges much more than one run's worth of suffixes from ``max_fan_out`` sources. A larger corpus uses
more nodes and repeats steps 2 and 3, resolving one digit of the node id per level. Suffixes are deduplicated
before every shuffle, so even a passage that occurs in a third of all documents causes no skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechtables.llm.batches import (
    append_columns,
    bytes_or_empty,
    split_ranges_by_size,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    slice_batches,
)
from speechtables.llm.corpus import materialize_and_release
from speechtables.llm.suffix_runs import NO_MARKS, SortedRun, SuffixFormat, unpack_marks
from speechtables.operators.partitioning import task_count

CHUNK_BYTES = 1 << 16
PART_SCHEMA = (
    "node bigint, n_suffixes bigint, numbers binary, tails binary, marks binary"
)
RESULT_SCHEMA = "kept_bytes binary, kept_text string, removed_spans array<struct<start: bigint, end: bigint>>, n_removed bigint"

# Hot anchors are estimated from a sample of the documents. They only affect load balancing, never the result.
HOT_ANCHOR_SAMPLING = 64
MAX_HOT_ANCHORS = 1 << 20


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    run_size: int = 300_000,
    max_fan_out: int = 512,
) -> DataFrame:
    """Remove from ``text`` every substring of ``min_bytes`` bytes that also occurs under a smaller ``doc_id``.

    Substrings are matched on the original input, may overlap, and never span documents. Repeats confined to one
    document are kept. Every row is returned, with these columns added or replaced:

    - ``removed_spans``: the maximal removed byte ranges, end-exclusive; ``n_removed``: their total length.
    - ``kept_bytes``: exactly the remaining bytes; ``kept_text``: the remaining text, without partial characters.

    Null text is treated as empty. Rows with a null id are excluded from matching and keep their full text. Rows
    with the same id count as one document: a byte range found in any of them is removed from all of them.
    """
    suffix_format = SuffixFormat(min_bytes)
    texts = docs.select(
        bytes_or_empty("text").alias("text"), F.col("doc_id").cast("bigint")
    ).dropna()
    network = _plan_merge_network(texts, suffix_format, run_size, max_fan_out)

    # Sort for determinism: a retried task must send each node exactly the same data as its first attempt.
    parts = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        network.sort_runs, PART_SCHEMA
    )
    for level in range(1, network.n_levels):
        parts = parts.groupBy("node").applyInArrow(
            network.merge_and_pass_on(level), PART_SCHEMA
        )
    marks = parts.groupBy("node").applyInArrow(
        network.merge_and_mark(), "doc_id bigint, mark bigint"
    )
    marks_by_doc = (
        materialize_and_release(marks)
        .groupBy("doc_id")
        .agg(F.collect_list("mark").alias("removed_spans"))
    )

    joined = docs.drop("removed_spans").join(marks_by_doc, "doc_id", "left")

    def remove_spans(texts: pa.Array, mark_lists: pa.Array) -> list[tuple]:
        rows = (
            _remove_marked_spans(text, marks.values, min_bytes)
            for text, marks in zip(texts.to_pylist(), mark_lists, strict=True)
        )
        return list(zip(*rows, strict=True))

    return append_columns(
        joined,
        [bytes_or_empty("text"), F.col("removed_spans")],
        RESULT_SCHEMA,
        remove_spans,
    )


@dataclass(frozen=True)
class _MergeNetwork:
    """A multi-level merge network of ``fan_out ** n_levels`` nodes.

    Level i sends a suffix to the node whose id matches its routing key in digit i, in base ``fan_out``.
    """

    suffixes: SuffixFormat
    hot_anchors: np.ndarray
    run_size: int
    fan_out: int
    n_levels: int

    def sort_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _build_sorted_runs(batches, self.suffixes, self.run_size):
            first_suffix = self.suffixes.fields(run.rows[:1])
            node = (
                int(mix64(mix64(first_suffix["doc"]) + first_suffix["position"])[0])
                % self.fan_out**self.n_levels
            )
            yield from self._split(run, NO_MARKS, node, 0).to_batches()

    def merge_and_pass_on(self, level: int):
        def merge_and_partition(parts: pa.Table) -> pa.Table:
            return self._split(*self._merge(parts), parts["node"][0].as_py(), level)

        return merge_and_partition

    def merge_and_mark(self):
        def mark_duplicates(parts: pa.Table) -> pa.Table:
            run, upstream_marks = self._merge(parts)
            run, duplicate_marks = self.suffixes.drop_copies(run)
            marks = np.concatenate(
                [upstream_marks, duplicate_marks, self.suffixes.repeated_windows(run)]
            )
            marks = marks[np.argsort(marks[:, 0])]
            return pa.table({"doc_id": marks[:, 0], "mark": marks[:, 1]})

        return mark_duplicates

    def _merge(self, parts: pa.Table) -> tuple[SortedRun, np.ndarray]:
        run = self.suffixes.merge(
            *(parts[name].to_pylist() for name in ("n_suffixes", "numbers", "tails"))
        )
        return run, np.frombuffer(
            b"".join(parts["marks"].to_pylist()), np.int64
        ).reshape(-1, 2)

    def _split(
        self, run: SortedRun, upstream_marks: np.ndarray, node: int, level: int
    ) -> pa.Table:
        """Partition the run across the downstream nodes. Confirmed marks are forwarded too, evenly distributed."""
        run, duplicate_marks = self.suffixes.drop_copies(run)
        run, routing_keys = self.suffixes.route(run, self.hot_anchors)
        marks = np.concatenate([upstream_marks, duplicate_marks])
        mark_routing_keys = (
            mix64(mix64(marks[:, 0]).view(np.int64) ^ marks[:, 1]) >> 1
        ).view(np.int64)
        stride = self.fan_out**level
        partitions = self._deal(routing_keys // stride)
        metadata, tails = zip(
            *(self.suffixes.pack(run.rows.take(idx, axis=0)) for idx in partitions),
            strict=True,
        )
        return pa.table(
            {
                "node": node
                + (np.arange(self.fan_out) - node // stride % self.fan_out) * stride,
                "n_suffixes": [len(idx) for idx in partitions],
                "numbers": metadata,
                "tails": tails,
                "marks": [
                    marks[idx].tobytes()
                    for idx in self._deal(mark_routing_keys // stride)
                ],
            }
        )

    def _deal(self, routing_keys: np.ndarray) -> list[np.ndarray]:
        """Partition by routing key modulo ``fan_out`` and return each partition's indices in ascending order."""
        digits = (routing_keys % self.fan_out).astype(np.min_scalar_type(self.fan_out))
        order = np.argsort(digits, kind="stable")
        return [
            order[start:end]
            for start, end in pairwise(
                lengths_to_offsets(np.bincount(digits, minlength=self.fan_out))
            )
        ]


def _plan_merge_network(
    texts: DataFrame, suffix_format: SuffixFormat, run_size: int, max_fan_out: int
) -> _MergeNetwork:
    """Size the network for the corpus and detect hot anchors, each estimated to fill over a quarter of a node."""
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_nodes = max(
        2,
        task_count(texts.sparkSession),
        math.ceil(n_bytes / suffix_format.bytes_per_suffix / run_size),
    )
    n_levels = math.ceil(math.log(n_nodes, max_fan_out))

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _build_sorted_runs(batches, suffix_format, run_size):
            deduplicated, _ = suffix_format.drop_copies(run)
            anchors, counts = np.unique(
                suffix_format.anchor_hashes(deduplicated.rows), return_counts=True
            )
            yield pa.record_batch({"anchor": anchors, "n": counts})

    sampled = texts.filter(F.xxhash64("doc_id") % HOT_ANCHOR_SAMPLING == 0)
    counts = (
        sampled.mapInArrow(count_anchors, "anchor bigint, n bigint")
        .groupBy("anchor")
        .agg(F.sum("n").alias("n"))
    )
    hot_counts = counts.filter(F.col("n") > max(1, run_size / 4 / HOT_ANCHOR_SAMPLING))
    hot_anchors = (
        hot_counts.orderBy(F.desc("n"), "anchor")
        .limit(MAX_HOT_ANCHORS)
        .toArrow()["anchor"]
        .to_numpy()
    )
    return _MergeNetwork(
        suffix_format,
        hot_anchors,
        run_size,
        math.ceil(n_nodes ** (1 / n_levels)),
        n_levels,
    )


def _build_sorted_runs(
    batches: Iterator[pa.RecordBatch], suffix_format: SuffixFormat, run_size: int
) -> Iterator[SortedRun]:
    """Yield sorted runs of about ``run_size`` suffixes. Long texts are chunked with ``window - 1`` bytes of overlap."""
    overlap = suffix_format.window - 1
    buffer = []
    n_buffered = 0
    for batch in slice_batches(batches):
        chunks = [
            (doc_id, start, text[start : start + CHUNK_BYTES + overlap])
            for text, doc_id in zip(*batch.to_pydict().values(), strict=True)
            for start in range(0, len(text) - overlap, CHUNK_BYTES)
        ]
        for first, end in split_ranges_by_size(
            np.array([len(chunk) for *_, chunk in chunks]), CHUNK_BYTES
        ):
            doc_ids, starts, contents = zip(*chunks[first:end], strict=True)
            buffer.append(
                suffix_format.draw(np.array(doc_ids), np.array(starts), contents)
            )
            n_buffered += len(buffer[-1])
            if n_buffered >= run_size:
                yield _flush_to_run(buffer)
                n_buffered = 0
    if buffer:
        yield _flush_to_run(buffer)


def _flush_to_run(buffer: list[np.ndarray]) -> SortedRun:
    rows = np.concatenate(buffer)
    buffer.clear()
    return SortedRun.sort(rows)


def _remove_marked_spans(
    text: bytes, marks: pa.Array | None, window: int
) -> tuple[bytes, str, list[tuple[int, int]], int]:
    """Remove the marked spans from one text and return a row matching ``RESULT_SCHEMA``."""
    spans = [] if marks is None else _marks_to_spans(text, marks.to_numpy(), window)
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    segments = [
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2], strict=True)
    ]
    kept_bytes = b"".join(segments)
    return (
        kept_bytes,
        "".join(segment.decode(errors="ignore") for segment in segments),
        spans,
        len(text) - len(kept_bytes),
    )


def _marks_to_spans(
    text: bytes, marks: np.ndarray, window: int
) -> list[tuple[int, int]]:
    starts, n_windows, recurs = unpack_marks(marks)
    ends = starts + n_windows + window - 1
    if recurs.any():
        patterns = {
            text[pos : pos + window]
            for pos in concat_ranges(starts[recurs], n_windows[recurs]).tolist()
        }
        match_starts = np.fromiter(
            (pos for pos in range(len(text)) if text[pos : pos + window] in patterns),
            np.int64,
        )
        starts, ends = np.append(starts, match_starts), np.append(
            ends, match_starts + window
        )
    starts, ends = np.sort(starts), np.sort(ends).clip(max=len(text))
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    spans = zip(
        starts[np.append(0, gaps + 1)].tolist(),
        ends[np.append(gaps, -1)].tolist(),
        strict=True,
    )
    return [(start, end) for start, end in spans if start < end]
