"""Conversions between samples, frames and milliseconds."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The sample rate that all three models expect, and the frame lengths of their outputs.
MODEL_RATE = 16_000
SAMPLES_PER_MS = MODEL_RATE // 1000
SCORE_FRAME_SAMPLES = 270
SCORE_FRAME_MS = SCORE_FRAME_SAMPLES / SAMPLES_PER_MS
LOGIT_FRAME_MS = 20

# Left context included before each region in the language encoder's input.
LANGUAGE_PAD_MS = 250

Rounding = Literal["truncate", "half_even"]


def floor_to(value: Column, step: int | Column) -> Column:
    """Round ``value`` down to a multiple of ``step`` using exact integer arithmetic."""
    return value - F.pmod(value, F.lit(step))


def is_valid_interval() -> Column:
    """Check that ``0 <= start_ms < end_ms``. Never returns null."""
    return F.coalesce(
        (F.col("start_ms") >= 0) & (F.col("start_ms") < F.col("end_ms")), F.lit(False)
    )


def padded_start(pad_ms: int) -> Column:
    """Return ``start_ms - pad_ms``, clamped to the start of the recording."""
    return F.greatest(F.lit(0), F.col("start_ms") - pad_ms)


def samples_to_ms(samples: Column, rounding: Rounding) -> Column:
    """Convert a sample offset at the model sample rate to whole milliseconds."""
    exact_ms = samples / SAMPLES_PER_MS
    if rounding == "truncate":
        return exact_ms.cast("bigint")
    if rounding == "half_even":
        return F.rint(exact_ms).cast("bigint")
    raise ValueError(f"rounding must be 'truncate' or 'half_even', not {rounding!r}.")


def clip_seconds() -> Column:
    """Return the clip duration in seconds, or null unless ``n_samples`` is set and ``sample_rate`` is positive."""
    return F.when(F.col("sample_rate") > 0, F.col("n_samples") / F.col("sample_rate"))


def model_input_length() -> Column:
    """Return the clip's sample count at the model sample rate, rounded up.

    Returns null unless ``n_samples`` is set and ``sample_rate`` is positive.
    """
    sample_rate = F.col("sample_rate")
    rounded_up = -floor_to(-F.col("n_samples") * MODEL_RATE, sample_rate)
    return F.when(sample_rate > 0, F.call_function("div", rounded_up, sample_rate))
