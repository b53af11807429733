"""Jobs that summarize the stored annotation tiers and evaluate them against manual annotations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from speechtables.operators import tier_quality, tier_reports
from speechtables.operators.statistics import classification_report
from speechtables.operators.tiers import (
    ENGLISH,
    HAND_LANGUAGE_TIER,
    LANGUAGE_TIER,
    SPEECH_TIER,
    TEXT_TIER,
    with_collection,
)
from speechtables.sources.tables import read_table


def tier_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each recording's tiers with their row count, invalid row count and covered duration."""
    return tier_reports.summarize_tiers(read_table(spark, data_dir, "annotations"))


def tier_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find annotations that overlap within one tier, which the sidecar format does not allow."""
    return tier_reports.find_overlaps_within_tiers(
        read_table(spark, data_dir, "annotations")
    )


def stale_tier_audit(
    spark: SparkSession, data_dir: str, *, region_pattern: str = ENGLISH
) -> DataFrame:
    """Find derived tiers that no longer match their source tier, e.g. after an overwrite or a manual edit."""
    return tier_reports.audit_stale_tiers(
        read_table(spark, data_dir, "annotations"), region_pattern
    )


def region_transcript_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the machine-generated tiers into one row per region, with language, text and preceding pause."""
    recordings, annotations = (
        read_table(spark, data_dir, name) for name in ("recordings", "annotations")
    )
    return tier_reports.build_transcript_view(recordings, annotations)


def language_time_by_collection(
    spark: SparkSession, data_dir: str, *, tier: str = LANGUAGE_TIER
) -> DataFrame:
    """Aggregate speech duration by collection and language."""
    recordings, annotations = (
        read_table(spark, data_dir, name) for name in ("recordings", "annotations")
    )
    return tier_reports.summarize_language_time(recordings, annotations, tier)


def vad_detection_error(
    spark: SparkSession,
    data_dir: str,
    *,
    tier: str = SPEECH_TIER,
    true_tier: str = HAND_LANGUAGE_TIER,
) -> DataFrame:
    """Measure missed speech and false alarms per recording against manually annotated speech."""
    return tier_quality.compute_detection_error(
        read_table(spark, data_dir, "annotations"), tier, true_tier
    )


def sli_tier_confusion(
    spark: SparkSession,
    data_dir: str,
    *,
    tier: str = LANGUAGE_TIER,
    true_tier: str = HAND_LANGUAGE_TIER,
) -> DataFrame:
    """Compute the confusion matrix of the stored language labels against manual labels."""
    labels = tier_quality.match_true_labels(
        read_table(spark, data_dir, "annotations"), tier, true_tier
    )
    return tier_quality.compute_label_confusion(labels)


def sli_classification_report(
    spark: SparkSession,
    data_dir: str,
    *,
    tier: str = LANGUAGE_TIER,
    true_tier: str = HAND_LANGUAGE_TIER,
) -> DataFrame:
    """Report precision, recall and F1 per language, and weighted F1, for each collection's stored labels."""
    labels = tier_quality.match_true_labels(
        read_table(spark, data_dir, "annotations"), tier, true_tier
    )
    by_collection = with_collection(labels, read_table(spark, data_dir, "recordings"))
    return classification_report(
        by_collection, ["collection_name"], "true_lang", "predicted_lang"
    )


def asr_tier_error_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    tier: str = TEXT_TIER,
    language: str = ENGLISH,
) -> DataFrame:
    """Score each recording's stored ASR output against manual transcripts, whose boundaries may differ."""
    return tier_quality.compute_transcription_error(
        read_table(spark, data_dir, "annotations"), tier, language
    )
