"""Jobs that score recogniser runs against their test sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechtables.functions.paths import base_name
from speechtables.operators import evaluation, rescoring
from speechtables.operators.rescoring import FusionWeights
from speechtables.operators.training_sets import TrainingSchedule
from speechtables.plans.language_models import DECODER_MODEL, load_bigram_model
from speechtables.sources.tables import read_table, write_table
from speechtables.sources.text_files import write_error_rates
from speechtables.workspace import new_scratch_path


def asr_evaluate_runs(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute the word and character error rates of every model on its test set.

    Writes ``rates``, a rounded copy named ``error_rates.csv``, and ``unmatched`` (test lines with no hypothesis
    and hypotheses with no test line) under ``output_dir``.
    """
    output_dir = output_dir or new_scratch_path(spark, "evaluation")
    runs, transcripts, hypotheses = (
        read_table(spark, data_dir, name)
        for name in ("eval_runs", "transcripts", "hypotheses")
    )
    write_table(
        evaluation.find_unmatched_utterances(runs, transcripts, hypotheses),
        f"{output_dir}/unmatched",
    )
    columns = [
        "run_id",
        "model",
        "model_lm",
        "testset",
        "n_pairs",
        "n_missing",
        "wer",
        "cer",
    ]
    rates = write_table(
        get_runs_with_error_rates(spark, data_dir, runs).select(*columns),
        f"{output_dir}/rates",
    )
    write_error_rates(rates, output_dir, "error_rates.csv")
    return rates


def utterance_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word and character error counts per run and test line, for inspecting the worst utterances."""
    pairs = evaluation.with_edit_distances(
        _load_run_pairs(spark, data_dir, _runs(spark, data_dir))
    )
    return pairs.select(
        "run_id",
        "line_id",
        "ref_text",
        "hyp_text",
        "ref_words",
        "word_edits",
        "ref_chars",
        "char_edits",
    )


def word_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each run's word errors into substitutions, deletions and insertions."""
    runs = _runs(spark, data_dir)
    return evaluation.compute_edit_breakdown(
        runs, _load_run_pairs(spark, data_dir, runs)
    )


def word_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count substitutions, deletions and insertions by word for the fully trained models."""
    return evaluation.count_word_confusions(
        _load_run_pairs(
            spark, data_dir, evaluation.filter_finished_runs(_runs(spark, data_dir))
        )
    )


def lm_effect_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fully trained models with and without a language model, per test line, on the same fold."""
    runs = evaluation.filter_finished_runs(_runs(spark, data_dir))
    transcripts = read_table(spark, data_dir, "transcripts", spread=True)
    return evaluation.compare_language_model_runs(
        runs, transcripts, read_table(spark, data_dir, "hypotheses")
    )


def best_checkpoint(
    spark: SparkSession, data_dir: str, *, patience: int = TrainingSchedule.patience
) -> DataFrame:
    """Select each training run's best checkpoint by word error rate, applying early stopping."""
    checkpoints = _runs(spark, data_dir).dropna(subset="checkpoint_step")
    return evaluation.select_early_stopping_checkpoints(
        get_runs_with_error_rates(spark, data_dir, checkpoints), patience
    )


def wer_bootstrap_interval(
    spark: SparkSession, data_dir: str, *, n_resamples: int = 2000, seed: int = 0
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each run's word error rate by resampling its utterances."""
    return evaluation.bootstrap_intervals(
        _load_run_pairs(spark, data_dir, _runs(spark, data_dir)), n_resamples, seed
    )


def nbest_rescore(
    spark: SparkSession,
    data_dir: str,
    *,
    model_file: str = DECODER_MODEL,
    lm_weight: float = FusionWeights.lm_weight,
    word_bonus: float = FusionWeights.word_bonus,
) -> DataFrame:
    """Select each utterance's transcription from its n-best list by combined acoustic and language-model score."""
    return rescoring.select_best_alternatives(
        _load_scored_alternatives(spark, data_dir, model_file),
        FusionWeights(lm_weight, word_bonus),
    )


def nbest_weight_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    model_file: str = DECODER_MODEL,
    weights_pct: Sequence[int] = (0, 25, 50, 75, 100),
    word_bonus: float = FusionWeights.word_bonus,
) -> DataFrame:
    """Sweep the language-model weight, and return the rescored and oracle word error rates for each value."""
    transcripts = read_table(spark, data_dir, "transcripts")
    alternatives = _load_scored_alternatives(spark, data_dir, model_file)
    return rescoring.sweep_lm_weights(
        _runs(spark, data_dir), transcripts, alternatives, weights_pct, word_bonus
    )


def get_runs_with_error_rates(
    spark: SparkSession, data_dir: str, runs: DataFrame
) -> DataFrame:
    """Return the given runs with their error rates and the base names of their ``model`` and ``testset``."""
    name_columns = {
        "model": base_name(F.col("model_path")),
        "testset": base_name(F.col("test_tsv")),
    }
    return evaluation.compute_run_error_rates(
        runs, _load_run_pairs(spark, data_dir, runs)
    ).withColumns(name_columns)


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "eval_runs")


def _load_run_pairs(spark: SparkSession, data_dir: str, runs: DataFrame) -> DataFrame:
    transcripts = read_table(spark, data_dir, "transcripts", spread=True)
    return evaluation.build_run_pairs(
        runs, transcripts, read_table(spark, data_dir, "hypotheses")
    )


def _load_scored_alternatives(
    spark: SparkSession, data_dir: str, model_file: str
) -> DataFrame:
    hypotheses = read_table(spark, data_dir, "hypotheses")
    return rescoring.score_alternatives(
        hypotheses, load_bigram_model(spark, data_dir, model_file)
    )
