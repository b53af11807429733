"""Tests for confidence interval and box plot reports."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
from pyspark.sql import functions as F

from speechtables.functions.numbers import round_exactly
from speechtables.plans import reports
from tests.builders import at
from tests.support import (
    read_archive_rows,
    assert_same_rows,
    read_parquet_rows,
    write_archive,
)

SHOT_COUNTS = [1, 5, 10, 25, 50, -1]


def compute_bca_interval(values: list[float]) -> tuple:
    """Return the count, mean, and lower and upper bounds of the 95% BCa confidence interval."""
    normal = NormalDist()
    mean = float(np.mean(values))
    deviations = mean - np.array(values)
    if not (deviations > 1e-9).any():
        return len(values), mean, None, None
    bias = normal.inv_cdf((deviations > 1e-9).mean())
    acceleration = (deviations**3).sum() / (6 * (deviations**2).sum() ** 1.5)
    corrected_z_scores = [bias + normal.inv_cdf(tail) for tail in (0.025, 0.975)]
    return (
        len(values),
        mean,
        *np.quantile(
            values,
            [normal.cdf(bias + z / (1 - acceleration * z)) for z in corrected_z_scores],
        ).tolist(),
    )


def load_finite_scores(data_dir: str) -> dict[tuple, float]:
    rows = read_archive_rows(data_dir, "kshot_f1s")
    return {
        (study, i, k): f1
        for study, i, k, f1 in rows
        if f1 is not None and math.isfinite(f1) and k in SHOT_COUNTS
    }


def test_reports_each_results_csv_as_separate_study(spark, tmp_path):
    (tmp_path / "csv/autumn").mkdir(parents=True)
    (tmp_path / "csv/spring.csv").write_text(
        "i,k,f1\n0,1,0.5\n1,1,0.75\n2,1,0.8\n3,1,\n"
    )
    (tmp_path / "csv/autumn/f1.csv").write_text("i,k,f1\n0,-1,0.9\n")
    (tmp_path / "csv/autumn/notes.txt").write_text("no result file")

    reports.report_f1_by_k(
        spark, "", csv_path=f"{tmp_path}/csv", output_dir=f"{tmp_path}/out"
    )

    expected = [
        ("spring", "1", 1, *compute_bca_interval([0.5, 0.75, 0.8])),
        ("autumn", "All", 6, 1, 0.9, None, None),
    ]
    assert_same_rows(read_parquet_rows(tmp_path / "out/report"), expected)


def test_box_plots_include_whisker_boundary_values_and_report_outliers(spark, tmp_path):
    finetuned_lines = [
        f"m{n},True,fold-{n}.tsv,{wer},0"
        for n, wer in enumerate([0.07, 0.1, 0.11, 0.12, 0.151])
    ]
    lines = [
        "model,model_lm,testset,wer,cer",
        *finetuned_lines,
        "stock,False,fold-1.tsv,0.4,0",
        "stock,False,test.tsv,0.9,0",
    ]
    (tmp_path / "rates.csv").write_text("\n".join(lines))

    box_stats_df = reports.report_cross_validation_csv(
        spark, f"{tmp_path}/rates.csv", "stock", output_dir=f"{tmp_path}/out"
    )

    assert_same_rows(
        box_stats_df,
        [
            (False, "2-gram", 5, 10.0, 11.0, 12.0, 7.0, 12.0, 1),
            (True, "None", 1, *[40.0] * 5, 0),
        ],
    )
    assert read_parquet_rows(tmp_path / "out/outliers", "model") == [("m4",)]


def test_round_exactly_matches_python_round(spark):
    rate = F.col("id") / 16_000
    rows = spark.range(40_000).select(rate, round_exactly(rate, 3)).collect()
    assert all(rounded == round(value, 3) for value, rounded in rows)


def test_results_csv_round_trips_special_characters_duplicates_and_null_rates(
    spark, tmp_path
):
    model_name = ' a,"é"\n\\ '
    test_sets = [
        "sets/test.tsv",
        "sets/test.tsv",
        "empty/test.tsv",
        "sets/fold-1-test.tsv",
    ]
    runs = [
        (n, f"m/{model_name}", n < 2, None, path, None)
        for n, path in enumerate(test_sets)
    ]
    data_dir = write_archive(
        tmp_path,
        eval_runs=[*runs, (9, "unfinished", False, None, "sets/test.tsv", 5)],
        transcripts=[(1, "sets/test.tsv", "x", "a " * 80)],
        hypotheses=[(n, n, "x", "a " * 79, None, at(0)) for n in (0, 1)],
    )
    report_df = reports.report_results_csv(
        spark, data_dir, output_dir=f"{tmp_path}/out"
    )
    assert_same_rows(
        report_df,
        [
            *[(model_name, True, "test.tsv", 0.013, 0.013)] * 2,
            (model_name, False, "test.tsv", None, None),
        ],
    )
    assert ",False,test.tsv,,\n" in (tmp_path / "out/error_rates.csv").read_text()


def test_results_csv_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "cer,wer,note,testset,model_lm,model\n0.5,1.25,x,test.tsv,True,NA\n"
    )
    (tmp_path / "b.csv").write_text(
        "model,model_lm,testset,wer,cer\nm,False,test.tsv,,0\nm,False,Test.tsv,0,0\n"
    )
    expected = [
        ("NA", True, "test.tsv", 1.25, 0.5),
        ("m", False, "test.tsv", None, 0.0),
    ]
    assert_same_rows(reports.report_test_set_csv(spark, str(tmp_path)), expected)
