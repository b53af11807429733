"""Summary reports and consistency checks for the annotation table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speechtables.functions.numbers import coalesce_zero
from speechtables.functions.timing import (
    LANGUAGE_PAD_MS,
    SAMPLES_PER_MS,
    is_valid_interval,
    padded_start,
)
from speechtables.operators.intervals import (
    REGION_KEYS,
    compute_interval_coverage,
    join_points,
    with_time_bucket,
)
from speechtables.operators.ordering import with_preceding_aggregates
from speechtables.operators.partitioning import lookup_join
from speechtables.operators.statistics import with_share
from speechtables.operators.tiers import (
    LANGUAGE_TIER,
    MACHINE_TIERS,
    SPEECH_TIER,
    TEXT_TIER,
    MISSING_LABEL,
    is_marker,
    label_matches,
    on_tier,
    get_tier_rows,
    with_collection,
)

# For each derived tier: its upstream tier, and the audio padding its model receives before each region.
SOURCE_TIERS = {LANGUAGE_TIER: SPEECH_TIER, TEXT_TIER: LANGUAGE_TIER}
PADS_MS = {LANGUAGE_TIER: LANGUAGE_PAD_MS, TEXT_TIER: 0}


def summarize_tiers(annotations: DataFrame) -> DataFrame:
    """Report the number of rows, invalid rows and distinct intervals, and the time covered, per recording and tier."""
    keys = ["rec_id", "tier"]
    counts = annotations.groupBy(*keys).agg(
        F.count_if(~is_marker()).alias("n_rows"),
        F.count_if(~is_marker() & ~is_valid_interval()).alias("n_invalid"),
    )
    return counts.join(
        compute_interval_coverage(annotations.filter(is_valid_interval()), keys),
        keys,
        "left",
    ).fillna(0)


def find_overlaps_within_tiers(annotations: DataFrame) -> DataFrame:
    """Find overlapping interval pairs within each tier by joining intervals to the start times they contain."""
    keys = ["rec_id", "tier"]
    intervals = (
        annotations.filter(is_valid_interval())
        .select(*keys, "start_ms", "end_ms")
        .distinct()
    )
    other_intervals = intervals.toDF(*keys, "other_start_ms", "other_end_ms")
    is_ordered_pair = (F.col("start_ms") < F.col("other_start_ms")) | (
        F.col("end_ms") < F.col("other_end_ms")
    )
    return (
        join_points(intervals, other_intervals, "other_start_ms", keys)
        .filter(is_ordered_pair)
        .withColumn(
            "overlap_ms", F.least("end_ms", "other_end_ms") - F.col("other_start_ms")
        )
    )


def build_work_plan(
    recordings: DataFrame, annotations: DataFrame, pattern: str
) -> DataFrame:
    """Return the planned status (skip, blocked or run) and amount of input audio per recording and stage."""
    has_tier = {tier: F.bool_or(_has_tier(tier)) for tier in MACHINE_TIERS}

    def plan_stage(tier: str, is_ready: Column, n_samples: Column) -> Column:
        status = (
            F.when(has_tier[tier], "skip").when(is_ready, "run").otherwise("blocked")
        )
        return F.struct(
            F.lit(tier).alias("stage"),
            status.alias("verdict"),
            coalesce_zero(F.when(status == "run", F.count(n_samples))).alias(
                "n_regions"
            ),
            coalesce_zero(F.when(status == "run", F.sum(n_samples))).alias("n_samples"),
        )

    def plan_derived_stage(tier: str) -> Column:
        input_ms = F.when(
            _is_input_for(tier), F.col("end_ms") - padded_start(PADS_MS[tier])
        )
        return plan_stage(tier, has_tier[SOURCE_TIERS[tier]], input_ms * SAMPLES_PER_MS)

    first_stage = plan_stage(SPEECH_TIER, F.lit(True), F.lit(None).cast("bigint"))
    return (
        _get_machine_intervals(annotations, pattern)
        .unionByName(
            recordings.select("rec_id", F.lit(True).alias("is_known")),
            allowMissingColumns=True,
        )
        .groupBy("rec_id")
        .agg(
            F.bool_or("is_known").alias("is_known"),
            F.array(first_stage, *map(plan_derived_stage, SOURCE_TIERS)).alias(
                "stages"
            ),
        )
        .filter("is_known")
        .select("rec_id", F.inline("stages"))
    )


def audit_stale_tiers(annotations: DataFrame, pattern: str) -> DataFrame:
    """Reconcile each derived tier's intervals with those expected from its source tier, per recording."""

    def compare_with_source(tier: str) -> Column:
        expected = _is_input_for(tier)
        present = _has_tier(tier) & is_valid_interval()
        return F.struct(
            (
                F.bool_or(_has_tier(tier)) & F.bool_or(_has_tier(SOURCE_TIERS[tier]))
            ).alias("comparable"),
            F.lit(tier).alias("tier"),
            F.count_if(expected & present).alias("n_matched"),
            F.count_if(expected & ~present).alias("n_missing"),
            F.count_if(~expected & present).alias("n_extra"),
        )

    return (
        _get_machine_intervals(annotations, pattern)
        .groupBy("rec_id")
        .agg(F.array(*map(compare_with_source, SOURCE_TIERS)).alias("tiers"))
        .select("rec_id", F.inline("tiers"))
        .filter("comparable")
        .drop("comparable")
        .withColumn("is_stale", F.col("n_missing") + F.col("n_extra") > 0)
    )


def _get_machine_intervals(annotations: DataFrame, pattern: str) -> DataFrame:
    """Flag each distinct interval, valid or not, with the machine tiers containing it and the stages consuming it."""
    input_filters = {
        LANGUAGE_TIER: on_tier(SPEECH_TIER),
        TEXT_TIER: on_tier(LANGUAGE_TIER) & label_matches(pattern),
    }
    return (
        annotations.filter(F.col("tier").isin(*MACHINE_TIERS))
        .groupBy(*REGION_KEYS)
        .agg(
            *(F.bool_or(on_tier(tier)).alias(f"has{tier}") for tier in MACHINE_TIERS),
            *(
                F.bool_or(cond & is_valid_interval()).alias(f"feeds{tier}")
                for tier, cond in input_filters.items()
            ),
        )
    )


def _has_tier(tier: str) -> Column:
    return F.col(f"has{tier}")


def _is_input_for(tier: str) -> Column:
    return F.col(f"feeds{tier}")


def get_machine_regions(annotations: DataFrame) -> DataFrame:
    """Return one row per machine-tier region, taking the maximum ``lang`` and ``transcription`` on conflict."""
    return (
        annotations.filter(F.col("tier").isin(*MACHINE_TIERS) & is_valid_interval())
        .groupBy(*REGION_KEYS)
        .agg(
            F.max(F.when(on_tier(LANGUAGE_TIER), F.col("annotation"))).alias("lang"),
            F.max(F.when(on_tier(TEXT_TIER), F.col("annotation"))).alias(
                "transcription"
            ),
        )
    )


def build_transcript_view(recordings: DataFrame, annotations: DataFrame) -> DataFrame:
    """Return :func:`get_machine_regions` rows for known recordings, with a region number and the preceding pause."""
    regions = get_machine_regions(annotations)
    order_by = ["start_ms", "end_ms"]
    numbered = with_preceding_aggregates(
        with_time_bucket(regions),
        ["rec_id"],
        order_by,
        count="n_before",
        maxima={"previous": F.struct(*order_by)},
    )
    return lookup_join(
        numbered, recordings.select("rec_id", "wav_path"), ["rec_id"]
    ).select(
        "rec_id",
        "wav_path",
        (F.col("n_before") + 1).alias("region_no"),
        *order_by,
        "lang",
        "transcription",
        (F.col("start_ms") - F.col("previous.end_ms")).alias("pause_ms"),
    )


def summarize_language_time(
    recordings: DataFrame, annotations: DataFrame, tier: str
) -> DataFrame:
    """Report recording and region counts, speech time and time share for each language within a collection."""
    labelled = get_tier_rows(annotations, tier).withColumn(
        "lang", F.coalesce("annotation", F.lit(MISSING_LABEL))
    )
    totals = (
        with_collection(
            compute_interval_coverage(labelled, ["rec_id", "lang"]), recordings, "inner"
        )
        .groupBy("collection_name", "lang")
        .agg(
            F.count("*").alias("n_recordings"),
            F.sum("n_intervals").alias("n_regions"),
            F.sum("covered_ms").alias("speech_ms"),
        )
    )
    return with_share(totals, "speech_ms", ["collection_name"], "time_share")
