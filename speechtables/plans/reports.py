"""Jobs that build experiment report tables. Each table is also written to ``output_dir/report``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechtables.functions.numbers import is_finite, coalesce_zero
from speechtables.operators import statistics
from speechtables.operators.evaluation import filter_finished_runs
from speechtables.operators.few_shot import ALL_CLIPS
from speechtables.operators.training_sets import validate_lines
from speechtables.plans.evaluation import get_runs_with_error_rates
from speechtables.plans.languages import FEW_SHOT_SIZES
from speechtables.plans.training import TEST_SET
from speechtables.sources.tables import read_table, write_table
from speechtables.sources.text_files import (
    read_error_rates,
    read_few_shot_results,
    write_error_rates,
)
from speechtables.workspace import materialize, new_scratch_path


def report_f1_by_k(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Report the mean F1 with a 95% BCa confidence interval for each few-shot study and training size.

    If ``csv_path`` is set, scores are read from result CSV files instead of the archive.
    """
    sizes = [*FEW_SHOT_SIZES, ALL_CLIPS]
    k = F.col("k")
    scores = _load_few_shot_scores(spark, data_dir, csv_path).filter(k.isin(sizes))
    report = statistics.compute_bca_intervals(scores, ["study", "k"], "f1").select(
        "study",
        F.when(k == ALL_CLIPS, "All").otherwise(k.cast("string")).alias("k_label"),
        F.array_position(F.lit(sizes), k).cast("int").alias("k_order"),
        "n",
        F.col("mean").alias("mean_f1"),
        "conf_l",
        "conf_u",
    )
    return _write_report(report, output_dir)


def report_f1_differences(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Report the drop in F1 from training on k clips instead of all, paired by replicate, with BCa intervals."""
    f1_by_size = (
        _load_few_shot_scores(spark, data_dir, csv_path)
        .groupBy("study", "i")
        .agg(
            *(
                F.max(F.when(F.col("k") == k, F.col("f1"))).alias(str(k))
                for k in (*FEW_SHOT_SIZES, ALL_CLIPS)
            )
        )
    )
    diff_cols = [
        (F.col(str(ALL_CLIPS)) - F.col(str(k))).alias(f"All_v_{k:02d}")
        for k in FEW_SHOT_SIZES
    ]
    differences = f1_by_size.unpivot(
        "study", diff_cols, "comparison", "difference"
    ).dropna(subset="difference")
    report = (
        statistics.compute_bca_intervals(
            differences, ["study", "comparison"], "difference"
        )
        .withColumnRenamed("mean", "mean_diff")
        .withColumn("conf_width", F.col("conf_u") - F.col("conf_l"))
    )
    return _write_report(report, output_dir)


def report_training_size(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    test_set: str = TEST_SET,
) -> DataFrame:
    """Report the finished models' error rates on the fixed test set against their minutes of training audio."""
    runs = filter_finished_runs(read_table(spark, data_dir, "eval_runs")).filter(
        F.col("test_tsv") == test_set
    )
    train_minutes = (
        validate_lines(
            read_table(spark, data_dir, "transcripts"),
            read_table(spark, data_dir, "clips"),
        )
        .groupBy(F.col("tsv_path").alias("train_tsv"))
        .agg((F.sum("seconds") / 60).alias("minutes"))
    )
    report = (
        get_runs_with_error_rates(spark, data_dir, runs)
        .join(train_minutes, "train_tsv", "left")
        .withColumn("train_minutes", coalesce_zero("minutes"))
        .select("run_id", "model", "model_lm", "train_minutes", "wer", "cer")
    )
    return _write_report(report, output_dir)


def report_results_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write finished models' error rates to ``output_dir/error_rates.csv`` and report those on the fixed test set."""
    output_dir = output_dir or new_scratch_path(spark, "report")
    rates = get_runs_with_error_rates(
        spark, data_dir, filter_finished_runs(read_table(spark, data_dir, "eval_runs"))
    )
    write_error_rates(materialize(rates), output_dir, "error_rates.csv")
    return report_test_set_csv(
        spark, f"{output_dir}/error_rates.csv", output_dir=output_dir
    )


def report_test_set_csv(
    spark: SparkSession,
    csv_path: str,
    *,
    output_dir: str | None = None,
    testset: str = "test.tsv",
) -> DataFrame:
    """Report the error rates on one test set from saved CSV files, without rereading the transcripts."""
    return _write_report(
        read_error_rates(spark, csv_path).filter(F.col("testset") == testset),
        output_dir,
    )


def report_cross_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    test_set: str = TEST_SET,
) -> DataFrame:
    """Report box-plot statistics of the word error rate across folds, by fine-tuning status and language model.

    Every test set except the fixed ``test_set`` counts as a fold. Outlier runs are written to ``output_dir/outliers``.
    """
    runs = filter_finished_runs(read_table(spark, data_dir, "eval_runs")).filter(
        F.col("test_tsv") != test_set
    )
    rates = get_runs_with_error_rates(spark, data_dir, runs).select(
        *runs.columns, "wer"
    )
    return _write_box_plot_report(
        rates.withColumn("is_baseline", F.col("train_tsv").isNull()), output_dir
    )


def report_cross_validation_csv(
    spark: SparkSession,
    csv_path: str,
    baseline_model: str,
    *,
    output_dir: str | None = None,
    testset: str = "test.tsv",
) -> DataFrame:
    """Like :func:`report_cross_validation`, but read error rates from CSV files and identify the baseline by name."""
    rates = read_error_rates(spark, csv_path).filter(F.col("testset") != testset)
    return _write_box_plot_report(
        rates.withColumn("is_baseline", F.col("model") == baseline_model), output_dir
    )


def _load_few_shot_scores(
    spark: SparkSession, data_dir: str, csv_path: str | None
) -> DataFrame:
    scores = (
        read_few_shot_results(spark, csv_path)
        if csv_path
        else read_table(spark, data_dir, "kshot_f1s")
    )
    return scores.filter(is_finite(F.col("f1"))).distinct()


def _write_report(report: DataFrame, output_dir: str | None) -> DataFrame:
    return write_table(
        report,
        f"{output_dir or new_scratch_path(report.sparkSession, 'report')}/report",
    )


def _write_box_plot_report(runs: DataFrame, output_dir: str | None) -> DataFrame:
    output_dir = output_dir or new_scratch_path(runs.sparkSession, "report")
    group_cols = ["is_baseline", "language_model"]
    labelled_runs = runs.dropna(subset="wer").withColumns(
        {
            "language_model": F.when(F.col("model_lm"), "2-gram").otherwise("None"),
            "wer_pct": 100 * F.col("wer"),
        }
    )
    runs_with_stats = materialize(
        statistics.with_box_plot_stats(labelled_runs, group_cols, "wer_pct")
    )
    write_table(runs_with_stats.filter("is_outlier"), f"{output_dir}/outliers")
    return _write_report(
        statistics.summarize_box_plots(runs_with_stats, group_cols, "wer_pct"),
        output_dir,
    )
