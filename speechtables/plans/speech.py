"""Jobs that extract speech regions from frame scores, and help tune and validate voice activity detection (VAD)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from speechtables.functions.timing import is_valid_interval
from speechtables.operators import score_reports
from speechtables.operators.speech import SpeechRule, smooth_regions, speech_regions
from speechtables.operators.tiers import (
    HAND_LANGUAGE_TIER,
    SPEECH_TIER,
    get_tier_regions,
)
from speechtables.sources.tables import read_table


def vad_hysteresis_regions(
    spark: SparkSession,
    data_dir: str,
    *,
    onset: float = 0.7,
    offset: float = 0.3,
    min_pause_ms: int = 100,
    min_speech_ms: int = 250,
) -> DataFrame:
    """Detect speech with hysteresis thresholding, merge across short pauses and drop short regions."""
    rule = SpeechRule(onset, offset, min_pause_ms, min_speech_ms)
    return speech_regions(
        read_table(spark, data_dir, "vad_scores"), rule
    ).withColumnRenamed("n_merged", "n_runs")


def vad_smooth_tier(
    spark: SparkSession,
    data_dir: str,
    *,
    tier: str = SPEECH_TIER,
    min_pause_ms: int = 100,
    min_speech_ms: int = 250,
) -> DataFrame:
    """Smooth stored speech regions: merge overlaps, merge across short pauses and drop short regions."""
    return smooth_regions(
        get_tier_regions(read_table(spark, data_dir, "annotations"), tier),
        min_pause_ms,
        min_speech_ms,
    )


def vad_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    true_tier: str = HAND_LANGUAGE_TIER,
    step_pct: int = 5,
) -> DataFrame:
    """Evaluate frame scores against hand-labelled speech over a range of thresholds, to help select one."""
    ground_truth = get_tier_regions(
        read_table(spark, data_dir, "annotations"), true_tier
    )
    scores = read_table(spark, data_dir, "vad_scores")
    return score_reports.sweep_thresholds(
        scores, ground_truth, range(step_pct, 100, step_pct)
    )


def region_score_stats(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5
) -> DataFrame:
    """Compute VAD score statistics for every valid annotated interval, regardless of tier or duration."""
    intervals = (
        read_table(spark, data_dir, "annotations")
        .filter(is_valid_interval())
        .drop("annotation")
        .distinct()
    )
    return score_reports.compute_interval_score_stats(
        intervals, read_table(spark, data_dir, "vad_scores"), threshold
    )


def score_series_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each recording's scores for missing frames, invalid values and conflicting duplicates."""
    return score_reports.audit_series(read_table(spark, data_dir, "vad_scores"))


def approx_score_quantiles(
    spark: SparkSession, data_dir: str, *, percents: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute approximate score quantiles per collection, to show where a global threshold is a poor fit."""
    scores, recordings = (
        read_table(spark, data_dir, name) for name in ("vad_scores", "recordings")
    )
    return score_reports.estimate_score_quantiles(scores, recordings, percents)
