"""Validation and math helpers for numeric and numeric array columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EMBEDDING_WIDTH = 256

# Spark has no built-in error function, but bundles this Commons Math class.
_ERF = "org.apache.commons.math3.special.Erf"


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < math.inf


def is_valid_vector(values: Column, dimension: int) -> Column:
    """Check that a float array contains exactly ``dimension`` finite, non-null values. Never returns null.

    Avoids lambdas so that Spark can use code generation. Relies on NaN sorting above all other floats, and on
    ``array_contains`` returning null when it finds no match in an array that contains nulls.
    """
    no_null_or_neg_inf = ~F.array_contains(values, F.lit(-math.inf).cast("float"))
    is_valid = (
        (F.size(values) == dimension)
        & no_null_or_neg_inf
        & (F.array_max(values) < math.inf)
    )
    return F.coalesce(is_valid, F.lit(False))


def argmax(values: Column) -> Column:
    """Return the zero-based index of the first occurrence of the maximum."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def round_exactly(value: Column, digits: int) -> Column:
    """Round a double's exact binary value to ``digits`` decimal places (at most 7), with ties to even.

    ``bround`` rounds the decimal string, so it treats 0.0125 as a tie even though the double is slightly larger.
    Dekker splitting (1971) recovers the rounding error from scaling, which resolves these apparent ties.
    """
    scale = 10.0**digits
    split_product = value * (2.0**27 + 1)
    scaled = value * scale
    high_part = split_product - (split_product - value)
    error = (high_part * scale - scaled) + (value - high_part) * scale
    is_apparent_tie = F.abs(scaled - F.rint(scaled)) == 0.5
    return (
        F.rint(scaled + F.when(is_apparent_tie, F.signum(error) / 4).otherwise(0))
        / scale
    )


def normal_cdf(value: Column) -> Column:
    """Evaluate the standard normal cumulative distribution function."""
    return (
        F.try_reflect(F.lit(_ERF), F.lit("erfc"), -value / math.sqrt(2)).cast("double")
        / 2
    )


def normal_quantile(probability: Column) -> Column:
    """Evaluate the inverse of :func:`normal_cdf`."""
    return F.try_reflect(F.lit(_ERF), F.lit("erfInv"), 2.0 * probability - 1).cast(
        "double"
    ) * math.sqrt(2)
