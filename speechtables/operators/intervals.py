"""Unions and range joins of half-open intervals.

Range joins use the recording and a short time bin (``cell``) as the join key, so a long recording is distributed
across all tasks and each interval is only compared with nearby intervals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speechtables.functions.timing import floor_to
from speechtables.operators.ordering import merge_segments, with_preceding_aggregates
from speechtables.operators.partitioning import lookup_join

REGION_KEYS = ("rec_id", "start_ms", "end_ms")

# A bucket for running aggregates holds a few hundred utterances; a range join cell holds about three.
BUCKET_MS = 1_000_000
CELL_MS = 4_000

_CELLS_PER_CHUNK = 4096


def with_time_bucket(intervals: DataFrame, start_col: str = "start_ms") -> DataFrame:
    """Add the ``bucket`` column required by :mod:`speechtables.operators.ordering`."""
    return intervals.withColumn("bucket", floor_to(F.col(start_col), BUCKET_MS))


def compute_interval_coverage(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the distinct interval count (``n_intervals``) and union length (``covered_ms``) for each key."""
    distinct_intervals = intervals.select(*keys, "start_ms", "end_ms").distinct()
    newly_covered_ms = F.greatest(
        F.lit(0), F.col("end_ms") - F.greatest("start_ms", "reach")
    )
    return (
        _with_preceding_max_end(distinct_intervals, keys, "start_ms", "end_ms")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_intervals"),
            F.sum(newly_covered_ms).alias("covered_ms"),
        )
    )


def merge_intervals(
    intervals: DataFrame,
    min_gap: int,
    aggregates: Mapping[str, Column],
    start_col: str = "start_ms",
    end_col: str = "end_ms",
) -> DataFrame:
    """Transitively merge intervals of the same recording that are less than ``min_gap`` apart.

    ``aggregates`` holds additional aggregate expressions per merged interval, each keyed by its input column.
    """
    is_segment_start = F.col("reach").isNull() | (
        F.col(start_col) - F.col("reach") >= min_gap
    )
    with_max_end = _with_preceding_max_end(intervals, ["rec_id"], start_col, end_col)
    return merge_segments(
        with_max_end,
        ["rec_id"],
        start_col,
        is_segment_start,
        {end_col: F.max(end_col), **aggregates},
    )


def get_key_bounds(
    df: DataFrame, position: Column, keys: Sequence[str] = ("rec_id",)
) -> DataFrame:
    """Return the minimum (``lowest``) and maximum (``highest``) of ``position`` for each key."""
    return df.groupBy(*keys).agg(
        F.min(position).alias("lowest"), F.max(position).alias("highest")
    )


def explode_into_cells(
    intervals: DataFrame,
    bounds: DataFrame,
    start: Column,
    end: Column,
    cell_size: int = CELL_MS,
) -> DataFrame:
    """Explode each interval into one row per overlapping ``cell``, identified by the cell's start position.

    Cells are clamped to ``bounds`` (see :func:`get_key_bounds`), outside which nothing can match, so an outlier
    end time adds no cost. Long intervals are exploded in two steps to keep the arrays small.
    """
    keys = bounds.columns[:-2]
    first_cell = floor_to(F.greatest(start, F.col("lowest")), cell_size)
    last_cell = floor_to(
        F.least(F.greatest(start, end - 1), F.col("highest")), cell_size
    )
    chunk_size = cell_size * _CELLS_PER_CHUNK
    chunk_end = F.least(F.col("_stretch") + (chunk_size - cell_size), F.col("_last"))
    return (
        lookup_join(intervals, bounds, keys)
        .withColumns({"_first": first_cell, "_last": last_cell})
        .filter(F.col("_first") <= F.col("_last"))
        .withColumn(
            "_stretch", F.explode(F.sequence("_first", "_last", F.lit(chunk_size)))
        )
        .select(
            *intervals.columns,
            F.explode(F.sequence("_stretch", chunk_end, F.lit(cell_size))).alias(
                "cell"
            ),
        )
    )


def join_points(
    intervals: DataFrame,
    points: DataFrame,
    time_col: str,
    keys: Sequence[str] = ("rec_id",),
) -> DataFrame:
    """Join each interval to the ``points`` with the same key whose ``time_col`` falls within it."""
    start = F.col("start_ms")
    end = F.col("end_ms")
    point_time = F.col(time_col)
    return (
        explode_into_cells(
            intervals, get_key_bounds(points, point_time, keys), start, end
        )
        .join(points.withColumn("cell", floor_to(point_time, CELL_MS)), [*keys, "cell"])
        .filter((start <= point_time) & (point_time < end))
        .drop("cell")
    )


def join_overlaps(
    left: DataFrame,
    right: DataFrame,
    left_span_cols: Sequence[str],
    right_span_cols: Sequence[str],
    cell_ms: int = CELL_MS,
) -> DataFrame:
    """Join rows of the same recording whose intervals overlap, given each side's start and end column names.

    A pair can match in several cells, so it is kept only in the ``cell`` where its overlap starts. Rows of
    ``right`` are deduplicated while being grouped into cells, which needs no additional shuffle.
    """
    (left_start, left_end), (right_start, right_end) = map(F.col, left_span_cols), map(
        F.col, right_span_cols
    )
    starts = left.select("rec_id", left_start.alias("start")).union(
        right.select("rec_id", right_start)
    )
    bounds = get_key_bounds(starts, F.col("start"))
    is_first_overlap_cell = F.col("cell") == floor_to(
        F.greatest(left_start, right_start), cell_ms
    )
    right_cells = (
        explode_into_cells(right, bounds, right_start, right_end, cell_ms)
        .groupBy("rec_id", "cell")
        .agg(F.collect_set(F.struct(*right.drop("rec_id").columns)).alias("members"))
        .select("rec_id", "cell", F.inline("members"))
    )
    return (
        explode_into_cells(left, bounds, left_start, left_end, cell_ms)
        .join(right_cells.hint("merge"), ["rec_id", "cell"])
        .filter(
            (left_start < right_end) & (right_start < left_end) & is_first_overlap_cell
        )
    )


def _with_preceding_max_end(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Add ``reach``, the maximum end of the preceding intervals with the same key."""
    return with_preceding_aggregates(
        with_time_bucket(intervals, start_col),
        keys,
        [start_col, end_col],
        maxima={"reach": F.col(end_col)},
    )
