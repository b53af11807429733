"""Filters and helpers for the annotation table ``(rec_id, tier, start_ms, end_ms, annotation)``.

A recording has a tier if any of its rows references it. An empty tier is a marker row with null times and null text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speechtables.functions.timing import is_valid_interval
from speechtables.operators.intervals import REGION_KEYS
from speechtables.operators.partitioning import lookup_join

# Tiers written by the three pipeline stages, followed by the manually annotated tiers.
SPEECH_TIER = "_vad"
LANGUAGE_TIER = "_sli"
TEXT_TIER = "_asr"
MACHINE_TIERS = (SPEECH_TIER, LANGUAGE_TIER, TEXT_TIER)
HAND_LANGUAGE_TIER = "hand_lang"
HAND_TEXT_TIER = "hand_text"

# Label of the language supported by the ASR model.
ENGLISH = "eng"

# Placeholder for a missing label or collection in reports.
MISSING_LABEL = "(none)"


def on_tier(tier: str) -> Column:
    return F.col("tier") == tier


def is_marker() -> Column:
    """Check whether a row is a marker, which only records that its tier exists."""
    return (
        F.col("start_ms").isNull()
        & F.col("end_ms").isNull()
        & F.col("annotation").isNull()
    )


def label_matches(pattern: str) -> Column:
    """Check whether the Java regular expression matches anywhere in ``annotation``. Null labels never match."""
    return F.coalesce(F.col("annotation").rlike(pattern), F.lit(False))


def get_tier_rows(annotations: DataFrame, tier: str) -> DataFrame:
    """Return the rows of a tier that have a valid interval."""
    return annotations.filter(on_tier(tier) & is_valid_interval()).drop("tier")


def get_tier_regions(annotations: DataFrame, tier: str) -> DataFrame:
    """Return the distinct valid intervals of a tier."""
    return get_tier_rows(annotations, tier).select(*REGION_KEYS).distinct()


def get_labelled_regions(annotations: DataFrame, tier: str, label: str) -> DataFrame:
    """Return a tier's distinct valid intervals whose annotation equals ``label``."""
    return get_tier_regions(annotations.filter(F.col("annotation") == label), tier)


def get_tier_texts(annotations: DataFrame, tier: str) -> DataFrame:
    """Return the distinct rows of a tier that have a valid interval and a non-null annotation."""
    return (
        get_tier_rows(annotations, tier)
        .filter(F.col("annotation").isNotNull())
        .distinct()
    )


def as_tier(regions: DataFrame, tier: str) -> DataFrame:
    """Convert regions with an ``annotation`` column to the annotation table schema."""
    return regions.select(
        "rec_id", F.lit(tier).alias("tier"), "start_ms", "end_ms", "annotation"
    )


def create_tier_markers(recordings: DataFrame, tier: str) -> DataFrame:
    """Create one marker row per recording."""
    null_time = F.lit(None).cast("bigint")
    null_text = F.lit(None).cast("string")
    return as_tier(
        recordings.withColumns(
            {"start_ms": null_time, "end_ms": null_time, "annotation": null_text}
        ),
        tier,
    )


def with_collection(
    df: DataFrame, recordings: DataFrame, how: str = "left"
) -> DataFrame:
    """Add each row's ``collection_name``. An inner join drops rows with no matching recording."""
    joined = lookup_join(
        df, recordings.select("rec_id", "collection_name"), ["rec_id"], how
    )
    return joined.fillna(MISSING_LABEL, "collection_name")
