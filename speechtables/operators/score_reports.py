"""Reports on speech detector scores: data quality, threshold metrics and score statistics."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speechtables.functions import bits
from speechtables.functions.numbers import coalesce_zero
from speechtables.functions.timing import SCORE_FRAME_MS
from speechtables.operators.intervals import get_key_bounds, explode_into_cells
from speechtables.operators.partitioning import (
    lookup_join,
    narrow_lookup_join,
    drop_null_keys,
)
from speechtables.operators.speech import (
    all_frames,
    by_block,
    frames_where,
    is_usable_score,
    with_block_bucket,
)
from speechtables.operators.tiers import MISSING_LABEL
from speechtables.workspace import materialize

# Scores are pre-aggregated over aligned spans of 2 ** level frames. Each level rolls up into the next, and
# the last level has a single span covering all frames.
SPAN_LEVELS = (0, 4, 10, 18, 26, 34, 62)
GROUP_FRAMES = 2 ** SPAN_LEVELS[1]

# A KLL quantile sketch of this size has a rank error of about 0.1 percentage points.
SKETCH_SIZE = 3000


def audit_series(scores: DataFrame) -> DataFrame:
    """Report row and frame counts, unusable rows, frames with conflicting scores, and gaps per recording."""
    blocks = by_block(scores).agg(
        F.count("*").alias("n_rows"),
        F.count_if(~is_usable_score()).alias("n_unusable"),
        frames_where(is_usable_score()).alias("scored"),
    )
    scored_mask = F.col("scored")
    frame_ranges = with_block_bucket(blocks).withColumns(
        {
            "n_frames": F.bit_count(scored_mask),
            "first_frame": F.col("block") + bits.lowest_bit(scored_mask),
            "last_frame": F.col("block") + bits.highest_bit(scored_mask),
            "longest_gap": bits.longest_hole(scored_mask),
        }
    )
    recording_stats = _merge_frame_ranges(
        _merge_frame_ranges(frame_ranges, ["rec_id", "bucket"]), ["rec_id"]
    )
    conflict_flags = F.filter(
        F.zip_with("lowest", "highest", lambda low, high: low < high), lambda flag: flag
    )
    conflicts = (
        _aggregate_frame_groups(scores, lowest="min", highest="max")
        .filter(F.col("lowest") != F.col("highest"))
        .groupBy("rec_id")
        .agg(F.sum(F.size(conflict_flags)).alias("n_conflicting"))
    )
    return recording_stats.join(conflicts, "rec_id", "left").select(
        "rec_id",
        "n_rows",
        "n_unusable",
        "n_frames",
        coalesce_zero("n_conflicting").alias("n_conflicting"),
        coalesce_zero(
            F.col("last_frame") - F.col("first_frame") + 1 - F.col("n_frames")
        ).alias("n_missing"),
        "longest_gap",
    )


def _aggregate_frame_groups(scores: DataFrame, **aggregates: str) -> DataFrame:
    """Aggregate usable scores per frame, packed into arrays by recording and ``group_no`` of adjacent frames.

    This is equivalent to grouping by frame, but shuffles one row per group instead of one per frame.
    """

    def aggregate_per_frame(agg_func: str) -> Column:
        agg_exprs = (
            f"{agg_func}(IF(place = {offset}, score, NULL))"
            for offset in range(GROUP_FRAMES)
        )
        return F.expr(f"array({', '.join(agg_exprs)})")

    indexed_scores = scores.filter(is_usable_score()).withColumns(
        {
            "group_no": F.shiftright("frame_idx", SPAN_LEVELS[1]),
            "place": F.pmod("frame_idx", F.lit(GROUP_FRAMES)),
        }
    )
    keys = ["rec_id", "group_no"]
    array_cols = (
        aggregate_per_frame(agg_func).alias(name)
        for name, agg_func in aggregates.items()
    )
    return drop_null_keys(indexed_scores, keys).groupBy(*keys).agg(*array_cols)


def _merge_frame_ranges(frame_ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge frame range statistics per key, including the gaps between ranges in ``longest_gap``."""
    previous_end = F.lag("last_frame").over(
        Window.partitionBy(*keys).orderBy("first_frame")
    )
    return (
        frame_ranges.withColumn("gap_before", F.col("first_frame") - previous_end - 1)
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in ("n_rows", "n_unusable", "n_frames")),
            F.min("first_frame").alias("first_frame"),
            F.max("last_frame").alias("last_frame"),
            F.max(F.greatest("longest_gap", "gap_before")).alias("longest_gap"),
        )
    )


def sweep_thresholds(
    scores: DataFrame, true_speech: DataFrame, thresholds_pct: Sequence[int]
) -> DataFrame:
    """Compute frame-level confusion counts and F1 per threshold for recordings with ``true_speech`` intervals."""
    detection_masks = F.array(
        *(frames_where(F.col("score") > pct / 100) for pct in thresholds_pct)
    )
    blocks = by_block(scores.filter(is_usable_score())).agg(
        all_frames().alias("scored"), detection_masks.alias("masks")
    )
    start, end = (
        F.ceil(F.col(name) / SCORE_FRAME_MS) for name in ("start_ms", "end_ms")
    )
    ground_truth = (
        explode_into_cells(
            true_speech,
            get_key_bounds(scores, F.col("frame_idx")),
            start,
            end,
            bits.MASK_WIDTH,
        )
        .groupBy("rec_id", F.col("cell").alias("block"))
        .agg(
            F.bit_or(bits.bit_range(start - F.col("cell"), end - F.col("cell"))).alias(
                "marked"
            )
        )
    )
    thresholds = F.lit(list(thresholds_pct)).alias("threshold_pct")
    predictions = (
        lookup_join(
            blocks, true_speech.select("rec_id").distinct(), ["rec_id"], "left_semi"
        )
        .join(ground_truth, ["rec_id", "block"], "left")
        .select(
            "scored",
            "marked",
            F.inline(F.arrays_zip(thresholds, F.col("masks").alias("detected"))),
        )
    )
    # Emit a row for every threshold, even if there are no frames to evaluate.
    all_thresholds = scores.sparkSession.tvf.explode(thresholds).toDF("threshold_pct")

    actual = coalesce_zero("marked")
    detected = F.col("detected")
    undetected = bits.without(F.col("scored"), detected)
    confusion_masks = {
        "tp": detected.bitwiseAND(actual),
        "fp": bits.without(detected, actual),
        "fn": undetected.bitwiseAND(actual),
        "tn": bits.without(undetected, actual),
    }
    return (
        predictions.unionByName(all_thresholds, allowMissingColumns=True)
        .groupBy("threshold_pct")
        .agg(
            *(
                coalesce_zero(F.sum(F.bit_count(mask))).alias(name)
                for name, mask in confusion_masks.items()
            )
        )
        .withColumn("f1", coalesce_zero(F.expr("try_divide(2 * tp, 2 * tp + fp + fn)")))
    )


def compute_interval_score_stats(
    intervals: DataFrame, scores: DataFrame, threshold: float
) -> DataFrame:
    """Compute frame counts and the mean and maximum score for each distinct interval of a scored recording.

    Individual frames are read only at an interval's edges. The interior uses progressively wider pre-aggregated
    spans, so an interval covering a whole recording costs little more than a short one.
    """
    intervals = materialize(
        lookup_join(
            intervals, scores.select("rec_id").distinct(), ["rec_id"], "left_semi"
        )
    )
    span_ranges = _split_into_span_ranges(intervals).hint("shuffle_hash")
    frames = (
        _aggregate_frame_groups(scores, highest="max")
        .select(
            "rec_id",
            F.col("group_no").alias("parent"),
            F.posexplode("highest").alias("place", "peak"),
        )
        .withColumns(
            {
                "span_no": F.col("parent") * GROUP_FRAMES + F.col("place"),
                "n_frames": F.col("peak").isNotNull().cast("int"),
                "n_speech": (F.col("peak") > threshold).cast("int"),
                "total": F.col("peak"),
            }
        )
        .drop("place")
    )
    edge_frames = span_ranges.filter(F.col("level") == 0).join(
        frames, ["rec_id", "parent"]
    )
    interior_spans = span_ranges.filter(F.col("level") > 0).join(
        _roll_up_spans(frames), ["rec_id", "level", "parent"]
    )
    return (
        edge_frames.unionByName(interior_spans)
        .filter(
            (F.col("first_span") <= F.col("span_no"))
            & (F.col("span_no") < F.col("end_span"))
        )
        .unionByName(intervals, allowMissingColumns=True)
        .groupBy(*intervals.columns)
        .agg(
            coalesce_zero(F.sum("n_frames")).alias("n_frames"),
            coalesce_zero(F.sum("n_speech")).alias("n_speech"),
            F.try_divide(F.sum("total"), F.sum("n_frames")).alias("mean_score"),
            F.max("peak").alias("max_score"),
        )
    )


def _explode_levels(levels: Sequence[int]) -> Column:
    """Generate one row per ``level`` except the last, with the ``step`` to the next level."""
    structs = (
        F.struct(F.lit(level).alias("level"), F.lit(parent - level).alias("step"))
        for level, parent in pairwise(levels)
    )
    return F.inline(F.array(*structs))


def _shift_right(value: Column, n_bits: Column) -> Column:
    return F.call_function("shiftright", value, n_bits)


def _roll_up_spans(frames: DataFrame) -> DataFrame:
    """Aggregate scores by ``span_no`` at each ``level`` above single frames, and add each span's ``parent``."""
    agg_exprs = [
        F.max("peak").alias("peak"),
        *(F.sum(name).alias(name) for name in ("n_frames", "n_speech", "total")),
    ]
    span_no = _shift_right(F.col("parent"), F.col("level") - SPAN_LEVELS[1])
    return (
        frames.groupBy("rec_id", "parent")
        .agg(*agg_exprs)
        .select("*", _explode_levels(SPAN_LEVELS[1:]))
        .groupBy("rec_id", "level", "step", span_no.alias("span_no"))
        .agg(*agg_exprs)
        .withColumn("parent", _shift_right(F.col("span_no"), F.col("step")))
        .drop("step")
    )


def _split_into_span_ranges(intervals: DataFrame) -> DataFrame:
    """Split each interval into span ranges that cover it exactly: at most two per level, each in one ``parent``."""
    level, step, start, end = map(F.col, ("level", "step", "first_span", "end_span"))
    # A parent span fully contained in the interval is read at its own level instead.
    covers_parent = (_shift_right(start - 1, step) < F.col("parent")) & (
        F.col("parent") < _shift_right(end, step)
    )
    return (
        intervals.select("*", _explode_levels(SPAN_LEVELS))
        .withColumn(
            "first_span",
            -_shift_right(-F.floor(F.col("start_ms") / SCORE_FRAME_MS), level),
        )
        .withColumn(
            "end_span", _shift_right(F.ceil(F.col("end_ms") / SCORE_FRAME_MS), level)
        )
        .filter(start < end)
        .withColumn(
            "parent",
            F.explode(
                F.array_distinct(
                    F.array(_shift_right(start, step), _shift_right(end - 1, step))
                )
            ),
        )
        .filter(~covers_parent)
    )


def estimate_score_quantiles(
    scores: DataFrame, recordings: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate quantiles of usable scores with a KLL sketch, returning one row per collection and percentile.

    The collection is joined map-side, so each task shuffles only one sketch per collection.
    """
    usable_scores = scores.filter(is_usable_score()).select("rec_id", "score")
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([pct / 100 for pct in percentiles])
    )
    return (
        narrow_lookup_join(
            usable_scores,
            recordings.select("rec_id", "collection_name"),
            ["rec_id"],
            "left",
        )
        .fillna(MISSING_LABEL, "collection_name")
        .groupBy("collection_name")
        .agg(
            F.count("*").alias("n_scores"),
            F.kll_sketch_agg_double("score", SKETCH_SIZE).alias("sketch"),
        )
        .select(
            "*",
            F.inline(
                F.arrays_zip(
                    F.lit(list(percentiles)).alias("pct"), quantiles.alias("score")
                )
            ),
        )
        .select("collection_name", "pct", "n_scores", "score")
    )
