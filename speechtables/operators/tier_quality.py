"""Evaluate machine-generated tiers against manually annotated reference tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechtables.functions.text import scoring_words, word_edit_distance
from speechtables.functions.timing import is_valid_interval
from speechtables.operators.intervals import (
    REGION_KEYS,
    compute_interval_coverage,
    join_overlaps,
    join_points,
)
from speechtables.operators.partitioning import lookup_join
from speechtables.operators.statistics import with_share
from speechtables.operators.tiers import (
    HAND_LANGUAGE_TIER,
    HAND_TEXT_TIER,
    get_labelled_regions,
    on_tier,
    get_tier_texts,
)


def compute_detection_error(
    annotations: DataFrame, tier: str, reference_tier: str
) -> DataFrame:
    """Compute missed speech, false alarm time and detection error rate for each recording with both tiers.

    These are derived from the durations of three interval unions: reference speech, detected speech, and either.
    """
    tier_rows = annotations.filter(on_tier(tier) | on_tier(reference_tier))
    comparable_recordings = (
        tier_rows.groupBy("rec_id")
        .agg(
            (F.bool_or(on_tier(tier)) & F.bool_or(on_tier(reference_tier))).alias(
                "has_both"
            )
        )
        .filter("has_both")
    )
    tier_kind = F.when(on_tier(reference_tier), "true_ms").otherwise("detected_ms")
    tagged = tier_rows.filter(is_valid_interval()).withColumn(
        "kind", F.explode(F.array(tier_kind, F.lit("either_ms")))
    )
    durations = (
        compute_interval_coverage(tagged, ["rec_id", "kind"])
        .groupBy("rec_id")
        .agg(
            *(
                F.sum(F.when(F.col("kind") == kind, F.col("covered_ms"))).alias(kind)
                for kind in ("true_ms", "detected_ms", "either_ms")
            )
        )
    )
    missed = F.col("either_ms") - F.col("detected_ms")
    false_alarm = F.col("either_ms") - F.col("true_ms")
    return (
        comparable_recordings.join(durations, "rec_id", "left")
        .fillna(0)
        .select(
            "rec_id",
            "true_ms",
            missed.alias("missed_ms"),
            false_alarm.alias("false_alarm_ms"),
            F.try_divide(missed + false_alarm, "true_ms").alias("error_rate"),
        )
    )


def match_true_labels(
    annotations: DataFrame, tier: str, reference_tier: str
) -> DataFrame:
    """Match each labelled region's ``predicted_lang`` to the ``true_lang`` with the longest overlap.

    Ties go to the label that sorts first. Regions with no overlapping reference label are dropped.
    """
    predicted = get_tier_texts(annotations, tier).withColumnRenamed(
        "annotation", "predicted_lang"
    )
    reference = get_tier_texts(annotations, reference_tier).withColumnsRenamed(
        {"start_ms": "true_start", "end_ms": "true_end"}
    )
    overlap = F.least("end_ms", "true_end") - F.greatest("start_ms", "true_start")
    return (
        join_overlaps(
            predicted, reference, ("start_ms", "end_ms"), ("true_start", "true_end")
        )
        .groupBy(*REGION_KEYS, "predicted_lang")
        .agg(F.min(F.struct(-overlap, "annotation"))["annotation"].alias("true_lang"))
    )


def compute_label_confusion(labels: DataFrame) -> DataFrame:
    """Build a language confusion matrix of region counts and durations from :func:`match_true_labels` output."""
    confusion_matrix = labels.groupBy("true_lang", "predicted_lang").agg(
        F.count("*").alias("n_regions"),
        F.sum(F.col("end_ms") - F.col("start_ms")).alias("region_ms"),
    )
    return with_share(confusion_matrix, "n_regions", ["true_lang"], "true_share")


def compute_transcription_error(
    annotations: DataFrame, tier: str, language: str
) -> DataFrame:
    """Compute each recording's word error rate against the manual transcripts in ``language``.

    The tiers have different boundaries, so each hypothesis segment is assigned to references containing its midpoint.
    """
    language_regions = get_labelled_regions(annotations, HAND_LANGUAGE_TIER, language)
    # Interval boundaries are whole milliseconds, so rounding the midpoint down cannot move it across a boundary.
    midpoint = F.col("start_ms") + F.shiftright(F.col("end_ms") - F.col("start_ms"), 1)
    segments = get_tier_texts(annotations, tier).select(
        "rec_id",
        midpoint.alias("midpoint"),
        F.struct("start_ms", "end_ms", "annotation").alias("piece"),
    )
    hypotheses = (
        join_points(language_regions, segments, "midpoint")
        .unionByName(language_regions, allowMissingColumns=True)
        .groupBy(*REGION_KEYS)
        .agg(
            F.array_join(
                F.sort_array(F.collect_list("piece"))["annotation"], " "
            ).alias("heard")
        )
    )
    pairs = lookup_join(
        get_tier_texts(annotations, HAND_TEXT_TIER), hypotheses, REGION_KEYS
    ).select(
        "rec_id",
        scoring_words(F.col("annotation")).alias("ref"),
        scoring_words(F.col("heard")).alias("hyp"),
    )
    return (
        pairs.groupBy("rec_id")
        .agg(
            F.count("*").alias("n_references"),
            F.sum(F.size("ref")).alias("ref_words"),
            F.sum(word_edit_distance(F.col("ref"), F.col("hyp"))).alias("word_edits"),
        )
        .join(
            annotations.filter(on_tier(tier)).select("rec_id").distinct(),
            "rec_id",
            "left_semi",
        )
        .withColumn("wer", F.try_divide("word_edits", "ref_words"))
    )
