"""Summary statistics for reports: shares, classification metrics, confidence intervals and box plots."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speechtables.functions.numbers import normal_cdf, normal_quantile, coalesce_zero
from speechtables.operators.partitioning import lookup_join
from speechtables.workspace import materialize

# Absolute tolerance for floating-point comparisons.
TOLERANCE = 1e-9

WHISKER_IQR_MULTIPLIER = 1.5


def with_share(
    df: DataFrame, value_col: str, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add each row's share of the ``value_col`` total for its key."""
    df = materialize(df)
    totals = df.groupBy(*keys).agg(F.sum(value_col).alias("_total"))
    return (
        lookup_join(df, totals, keys)
        .withColumn(output_col, F.try_divide(value_col, "_total"))
        .drop("_total")
    )


def classification_report(
    df: DataFrame, keys: Sequence[str], label_col: str, prediction_col: str
) -> DataFrame:
    """Compute support, precision, recall and F1 per key and ``lang``, plus the support-weighted F1 per key.

    Division by zero returns 0.
    """
    label_entries = F.array(
        F.struct(F.col(label_col).alias("lang"), F.lit(True).alias("is_true")),
        F.struct(F.col(prediction_col).alias("lang"), F.lit(False).alias("is_true")),
    )
    support = F.count_if("is_true")
    n_predicted = F.count_if(~F.col("is_true"))
    true_positives = F.count_if(F.col("is_true") & F.col("is_hit"))
    metrics = materialize(
        df.select(
            *keys,
            (F.col(label_col) == F.col(prediction_col)).alias("is_hit"),
            F.inline(label_entries),
        )
        .groupBy(*keys, "lang")
        .agg(
            support.alias("support"),
            n_predicted.alias("n_predicted"),
            coalesce_zero(F.try_divide(true_positives, n_predicted)).alias(
                "precision_rate"
            ),
            coalesce_zero(F.try_divide(true_positives, support)).alias("recall_rate"),
            (2 * true_positives / (support + n_predicted)).alias("f1"),
        )
    )
    weighted_f1 = F.sum(F.col("f1") * F.col("support")) / F.sum("support")
    return lookup_join(
        metrics, metrics.groupBy(*keys).agg(weighted_f1.alias("weighted_f1")), keys
    )


def compute_bca_intervals(
    df: DataFrame, keys: Sequence[str], value_col: str, confidence: float = 0.95
) -> DataFrame:
    """Compute ``n``, ``mean`` and the bias-corrected and accelerated bounds ``conf_l`` and ``conf_u`` per key.

    The values are already replicate scores, so nothing is resampled. The bounds are null if no value is below
    the mean. Values are aggregated into a histogram before the shuffle, and the window functions run over it:
    scores with three decimals yield at most a few thousand rows per key, regardless of the number of replicates.
    """
    x = F.col(value_col)
    frequency = F.col("frequency")
    window = Window.partitionBy(*keys)

    def weighted_sum(term: Column | int) -> Column:
        return F.sum(term * frequency).over(window)

    deviation = F.col("mean") - x
    histogram = (
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("frequency"))
        .withColumn("n_up_to_here", F.sum(frequency).over(window.orderBy(value_col)))
        .withColumns({"n": weighted_sum(1), "mean": weighted_sum(x) / weighted_sum(1)})
        .withColumn(
            "share_below",
            weighted_sum((deviation > TOLERANCE).cast("int")) / F.col("n"),
        )
        .withColumn(
            "acceleration",
            F.try_divide(
                weighted_sum(deviation**3), 6 * weighted_sum(deviation**2) ** 1.5
            ),
        )
    )

    def interpolate_at(rank_col: str) -> Column:
        lower, upper = (
            F.min(F.when(F.col("n_up_to_here") > round_fn(rank_col), x))
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * F.max(F.col(rank_col) - F.floor(rank_col))

    quantile_levels = {"conf_l": (1 - confidence) / 2, "conf_u": (1 + confidence) / 2}
    return (
        histogram.withColumns(
            {bound: _bca_position(level) for bound, level in quantile_levels.items()}
        )
        .withColumns({bound: F.max(bound).over(window) for bound in quantile_levels})
        .groupBy(*keys, "n", "mean")
        .agg(*(interpolate_at(bound).alias(bound) for bound in quantile_levels))
    )


def _bca_position(quantile_level: float) -> Column:
    """Compute a bound's fractional rank on each key's last row only, as the normal CDF and its inverse are slow."""
    bias = normal_quantile(F.col("share_below"))
    corrected_z = bias + NormalDist().inv_cdf(quantile_level)
    adjusted_level = normal_cdf(
        bias + F.try_divide(corrected_z, 1 - F.col("acceleration") * corrected_z)
    )
    return F.when(
        (F.col("n_up_to_here") == F.col("n")) & (F.col("share_below") > 0),
        (F.col("n") - 1) * adjusted_level,
    )


def with_box_plot_stats(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add per-key quartiles and an ``is_outlier`` flag. Intended for input with one row per experiment run."""
    quartiles = F.percentile(value_col, [0.25, 0.5, 0.75]).over(
        Window.partitionBy(*keys)
    )
    stats_df = df.withColumns(
        {name: quartiles[i] for i, name in enumerate(("q1", "median", "q3"))}
    )
    margin = WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1")) + TOLERANCE
    return stats_df.withColumn(
        "is_outlier",
        ~F.col(value_col).between(F.col("q1") - margin, F.col("q3") + margin),
    )


def summarize_box_plots(
    stats_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Aggregate :func:`with_box_plot_stats` output into run count, quartiles, whiskers and outlier count per key."""
    inlier = F.when(~F.col("is_outlier"), F.col(value_col))
    return stats_df.groupBy(*keys).agg(
        F.count("*").alias("n_runs"),
        *(F.max(name).alias(name) for name in ("q1", "median", "q3")),
        F.min(inlier).alias("whisker_low"),
        F.max(inlier).alias("whisker_high"),
        F.count_if("is_outlier").alias("n_outliers"),
    )
