"""Find benchmark passages in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of word shingles with their offsets. A document span that contains t of
those m shingles must contain one of any m - t + 1 of them, so only that many, the rarest in the corpus, are joined
(Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Length and position filters then
prune the candidate spans, and the rest are verified word by word.

Both sides of the join are DataFrames. Only a fixed-size bitmap filter is broadcast, which drops shingles that cannot
match before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from speechtables.llm.batches import (
    append_columns,
    bytes_or_empty,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    slice_batches,
)
from speechtables.operators.partitioning import lookup_join
from speechtables.workspace import materialize

# Lowercases A to Z and maps every non-alphanumeric ASCII character to a space.
BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
OCCURRENCE_SCHEMA = (
    "n_words bigint, token bigint, position bigint, lead bigint, context array<binary>"
)
OCCURRENCES_PER_BATCH = 1 << 15


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    *,
    shingle_words: int = 3,
    min_containment: float = 1.0,
    sieve_bits: int = 1 << 26,
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, item_ids`` per document: word count, matched word count and matched items.

    A window is ``window_words`` consecutive words of an item, or the whole item if shorter. It matches a document
    span of equal length that has at least ``min_containment`` of its shingles at the same offsets; 1 is an exact match.

    Null texts have no words, and empty items have no windows. Items with a null id count as hits but are not listed.
    Rows with the same ``doc_id``, including null, are merged into one with all their hits. Other columns are ignored.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("The containment must be above 0 and at most 1.")
    shingle_words = min(shingle_words, window_words)
    texts = docs.select(bytes_or_empty("text").alias("text"), "doc_id")
    windows = materialize(
        _build_benchmark_windows(benchmark, window_words, shingle_words)
    )
    sizes = sorted(
        row[0] for row in windows.select("shingle_words").distinct().collect()
    )

    shingles = windows.select("*", F.posexplode("tokens").alias("place", "token"))
    frequencies = _count_shingle_frequencies(
        texts, _broadcast_token_bitmap(shingles, sieve_bits), sizes
    )
    prefixes = materialize(
        _select_prefix_shingles(shingles, frequencies, min_containment)
    )
    context_margins = {
        size: window_words - size if size == shingle_words else 0 for size in sizes
    }
    occurrences = materialize(
        _find_candidate_occurrences(
            texts, _broadcast_token_bitmap(prefixes, sieve_bits), context_margins
        )
    )

    start = F.col("position") - F.col("place")
    length = F.size("words")
    in_bounds = (F.col("n_words") >= length) & start.between(
        0, F.col("n_words") - length
    )
    candidates = lookup_join(
        occurrences.filter(F.col("token").isNotNull()), prefixes, ["token"]
    )
    span = F.struct(start.alias("first"), (start + length - 1).alias("last"))
    spans = candidates.filter(F.when(in_bounds, _is_contained())).select(
        "doc_id", "item_id", span.alias("span")
    )

    hit_positions = F.flatten(
        F.transform(
            F.collect_set("span"), lambda span: F.sequence(span["first"], span["last"])
        )
    )
    word_counts = occurrences.filter(F.col("token").isNull()).select(
        "doc_id", "n_words"
    )
    return (
        word_counts.unionByName(spans, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.max("n_words").alias("n_words"),
            F.size(F.array_distinct(hit_positions)).cast("bigint").alias("n_hit"),
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop all rows for each ``doc_id`` that has a text containing a benchmark window."""
    contaminated_ids = (
        find_contamination(docs, benchmark, window_words)
        .filter(F.col("n_hit") > 0)
        .select("doc_id")
    )
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


class _TokenizedTexts:
    """The words of a batch of texts, flattened into one list with per-text offsets in ``bounds``."""

    def __init__(self, texts: pa.Array) -> None:
        self.words, offsets = [], [0]
        for text in texts.to_pylist():
            self.words += text.translate(BYTE_NORMALIZATION_TABLE).split()
            offsets.append(len(self.words))
        self.bounds = np.array(offsets)
        self._hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.words), np.uint64, len(self.words)
        )

    def tokens(self, size: int) -> np.ndarray:
        """Hash the ``size``-word shingle starting at each word, including shingles that cross text boundaries."""
        factors = mix64(np.arange(size) + (size << 32)) | 1
        return sum(
            np.roll(self._hashes, -offset) * factor
            for offset, factor in enumerate(factors)
        ).view(np.int64)

    def sieved(
        self, size: int, bitmap: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, first word index and token of each shingle that passes the bitmap filter."""
        tokens = self.tokens(size)
        starts = np.flatnonzero(
            bitmap.take(tokens >> 6 & len(bitmap) - 1) >> (tokens & 63) & 1
        )
        rows = np.searchsorted(self.bounds, starts, side="right") - 1
        in_bounds = starts + size <= self.bounds[rows + 1]
        return rows[in_bounds], starts[in_bounds], tokens[starts[in_bounds]]


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return each item's distinct windows, with their words, shingle tokens and shingle size."""

    def build_shingles(texts: pa.Array) -> list[list]:
        tokenized = _TokenizedTexts(texts)
        tokens_by_size = {
            size: tokenized.tokens(size) for size in range(1, shingle_words + 1)
        }
        words, tokens = [], []
        for start, end in zip(tokenized.bounds[:-1], tokenized.bounds[1:], strict=True):
            size = max(1, min(shingle_words, end - start))
            words.append(tokenized.words[start:end])
            tokens.append(tokens_by_size[size][start : end - size + 1])
        return [words, tokens]

    items = append_columns(
        benchmark.select("item_id", "text"),
        [bytes_or_empty("text")],
        "words array<binary>, tokens array<bigint>",
        build_shingles,
    )

    def build_window(start: Column) -> Column:
        return F.struct(
            F.slice("words", start, window_words).alias("words"),
            F.slice("tokens", start, window_words - shingle_words + 1).alias("tokens"),
            F.least(F.size("words"), F.lit(shingle_words)).alias("shingle_words"),
        )

    starts = F.sequence(
        F.lit(1), F.greatest(F.lit(1), F.size("words") - window_words + 1)
    )
    return (
        items.filter(F.size("words") > 0)
        .select("item_id", F.inline(F.transform(starts, build_window)))
        .distinct()
    )


def _broadcast_token_bitmap(tokens: DataFrame, n_bits: int) -> Broadcast:
    """Broadcast a bitmap of about ``n_bits`` bits with the bit for every ``token`` set."""
    bitmap = np.zeros(1 << max(0, n_bits.bit_length() - 7), np.int64)
    cell_index = F.shiftright("token", 6).bitwiseAND(len(bitmap) - 1).alias("cell")
    cells = (
        tokens.groupBy(cell_index)
        .agg(F.expr("bit_or(shiftleft(1L, int(token & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return tokens.sparkSession.sparkContext.broadcast(bitmap)


def _count_shingle_frequencies(
    texts: DataFrame, bitmap: Broadcast, sizes: list[int]
) -> DataFrame:
    """Count occurrences of the benchmark's shingles across all documents."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokenized = _TokenizedTexts(batch["text"])
            for size in sizes:
                tokens, counts = np.unique(
                    tokenized.sieved(size, bitmap.value)[2], return_counts=True
                )
                yield pa.record_batch({"token": tokens, "n": counts})

    return (
        texts.mapInArrow(count_shingles, "token bigint, n bigint")
        .groupBy("token")
        .agg(F.sum("n").alias("frequency"))
    )


def _select_prefix_shingles(
    shingles: DataFrame, frequencies: DataFrame, min_containment: float
) -> DataFrame:
    """Select enough of each window's rarest shingles that any match contains one, dropping those not in the corpus."""
    min_overlap = F.ceil(
        F.size("tokens") * F.lit(min_containment).cast("decimal(10,9)")
    )
    rarest_first = Window.partitionBy("item_id", "words").orderBy(
        F.asc_nulls_first("frequency"), "token", "place"
    )
    ranked = lookup_join(shingles, frequencies, ["token"], "left").withColumn(
        "rank", F.row_number().over(rarest_first)
    )
    prefixes = ranked.filter(
        (F.col("rank") <= F.size("tokens") - min_overlap + 1)
        & F.col("frequency").isNotNull()
    )
    return prefixes.select(
        "token",
        "place",
        "item_id",
        "words",
        "shingle_words",
        min_overlap.alias("n_needed"),
    )


def _find_candidate_occurrences(
    texts: DataFrame, bitmap: Broadcast, context_margins: dict[int, int]
) -> DataFrame:
    """Return one null-token row per document, plus one row per shingle that may be in a prefix.

    In shingle rows, ``context`` holds the words a matching window could cover; ``lead`` of them precede the shingle.
    """
    schema = StructType(
        [texts.schema["doc_id"], *StructType.fromDDL(OCCURRENCE_SCHEMA)]
    )
    names = schema.names

    def find_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokenized, doc_ids = _TokenizedTexts(batch["text"]), batch["doc_id"]
            n_words = np.diff(tokenized.bounds)
            nulls = pa.nulls(len(batch), pa.int64())
            null_context = pa.nulls(len(batch), pa.list_(pa.binary()))
            yield pa.record_batch(
                [doc_ids, n_words, nulls, nulls, nulls, null_context], names=names
            )
            for size, margin in context_margins.items():
                candidates = np.stack(tokenized.sieved(size, bitmap.value))
                for offset in range(0, candidates.shape[1], OCCURRENCES_PER_BATCH):
                    rows, starts, tokens = candidates[
                        :, offset : offset + OCCURRENCES_PER_BATCH
                    ]
                    position = starts - tokenized.bounds[rows]
                    n_preceding = np.minimum(position, margin)
                    lengths = n_preceding + np.minimum(
                        size + margin, n_words[rows] - position
                    )
                    words = pa.array(
                        [
                            tokenized.words[i]
                            for i in concat_ranges(
                                starts - n_preceding, lengths
                            ).tolist()
                        ],
                        pa.binary(),
                    )
                    context = pa.ListArray.from_arrays(
                        lengths_to_offsets(lengths), words
                    )
                    columns = [
                        doc_ids.take(rows),
                        n_words[rows],
                        tokens,
                        position,
                        n_preceding,
                        context,
                    ]
                    yield pa.record_batch(columns, names=names)

    return texts.mapInArrow(find_occurrences, schema)


def _is_contained() -> Column:
    """Return whether the context span aligned with the window meets the containment threshold."""
    words = F.col("words")
    size = F.col("shingle_words")
    span = F.slice(
        "context",
        F.greatest(F.lit(1), F.col("lead") - F.col("place") + 1).cast("int"),
        F.size(words),
    )
    starts = F.sequence(F.lit(1), F.size(words) - size + 1)
    matches = F.filter(
        starts, lambda start: F.slice(span, start, size) == F.slice(words, start, size)
    )
    return (span == words) | (
        (F.col("n_needed") < F.size(starts)) & (F.size(matches) >= F.col("n_needed"))
    )
