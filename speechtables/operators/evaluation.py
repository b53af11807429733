"""Error rates of speech recognition runs on their test sets.

A run is a model evaluated on a test set. Its reference/hypothesis pairs are the test set's lines, duplicates
included, each joined to the run's latest transcription of that clip. A missing transcription is treated as empty.
Error rates are micro-averaged: total edits divided by total reference length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from speechtables.functions.numbers import coalesce_zero
from speechtables.functions.text import (
    char_edit_distance,
    scoring_words,
    encode_words,
    word_edit_distance,
)
from speechtables.kernels import alignment
from speechtables.operators.partitioning import (
    find_hot_keys,
    lookup_join,
    newest,
    task_count,
)
from speechtables.workspace import materialize

UTTERANCE_KEY = ("run_id", "wav_path")

# Sort columns that order an utterance's hypotheses from oldest to latest.
HYPOTHESIS_ORDER = ("decoded_at", "hyp_id")

_RESAMPLES_PER_BATCH = 100
_INTERVAL_SCHEMA = pa.schema(
    {
        "run_id": pa.int64(),
        "n_pairs": pa.int64(),
        "wer": pa.float64(),
        "conf_l": pa.float64(),
        "conf_u": pa.float64(),
    }
)


def word_error_rate(edits_col: str = "word_edits") -> Column:
    """Return an aggregate expression for the word error rate (WER), null if there are no reference words."""
    return F.try_divide(F.sum(edits_col), F.sum("ref_words"))


def filter_finished_runs(runs: DataFrame) -> DataFrame:
    """Return the runs of fully trained models, excluding checkpoints."""
    return runs.filter(F.col("checkpoint_step").isNull())


def get_latest_hypotheses(hypotheses: DataFrame) -> DataFrame:
    """Return the latest hypothesis for each run and clip."""
    return newest(hypotheses, UTTERANCE_KEY, HYPOTHESIS_ORDER)


def get_evaluation_lines(runs: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Join each run to the lines of its ``test_tsv`` that have a non-null clip path and sentence."""
    lines = transcripts.dropna(subset=["wav_path", "sentence"]).withColumnRenamed(
        "tsv_path", "test_tsv"
    )
    return lookup_join(lines, runs, ["test_tsv"])


def with_words(pairs: DataFrame) -> DataFrame:
    """Tokenise ``sentence`` and ``transcription`` into ``ref`` and ``hyp``, and add the word count ``ref_words``."""
    tokenised = pairs.withColumns(
        {
            "ref": scoring_words(F.col("sentence")),
            "hyp": scoring_words(F.col("transcription")),
        }
    )
    return tokenised.withColumn("ref_words", F.size("ref"))


def build_run_pairs(
    runs: DataFrame, transcripts: DataFrame, hypotheses: DataFrame
) -> DataFrame:
    """Build the reference/hypothesis pairs of all runs, tokenised by :func:`with_words`.

    ``hyp_id`` is null where the run has no hypothesis.
    """
    # Spark pushes semi-joins down to the scans, so unrelated data sets and runs are never shuffled.
    # The runs are safe to broadcast: they scale with the number of models, not with the data.
    run_keys = F.broadcast(runs.select("run_id", F.col("test_tsv").alias("tsv_path")))
    test_transcripts = transcripts.join(run_keys, "tsv_path", "left_semi")
    run_hypotheses = hypotheses.join(run_keys, "run_id", "left_semi")
    lines = get_evaluation_lines(
        runs.select("run_id", "test_tsv"), test_transcripts.select(transcripts.columns)
    )
    latest_hypotheses = get_latest_hypotheses(run_hypotheses).select(
        *UTTERANCE_KEY, "hyp_id", "transcription"
    )

    # The latest hypotheses are already partitioned by utterance, and a regular join reuses that partitioning. Only
    # those of hot keys (clips with very many lines) are reshuffled, so that Spark can split the skewed partitions.
    is_hot_key = F.col("wav_path").isin(find_hot_keys(test_transcripts, "wav_path"))
    regular_pairs = lines.filter(~is_hot_key).join(
        latest_hypotheses, list(UTTERANCE_KEY), "left"
    )
    skewed_pairs = lookup_join(
        lines.filter(is_hot_key),
        latest_hypotheses.filter(is_hot_key),
        UTTERANCE_KEY,
        "left",
    )
    return with_words(skewed_pairs.unionByName(regular_pairs))


def with_edit_distances(pairs: DataFrame) -> DataFrame:
    """Add the reference and hypothesis texts and their word-level and character-level edit distances."""
    texts = pairs.withColumns(
        {"ref_text": F.array_join("ref", " "), "hyp_text": F.array_join("hyp", " ")}
    )
    return texts.withColumns(
        {
            "word_edits": word_edit_distance(F.col("ref"), F.col("hyp")),
            "ref_chars": F.length("ref_text"),
            "char_edits": char_edit_distance(F.col("ref_text"), F.col("hyp_text")),
        }
    )


def compute_error_rates(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the pair count, missing transcription count, ``wer`` and ``cer`` for each key."""
    return (
        with_edit_distances(pairs)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_if(F.col("transcription").isNull()).alias("n_missing"),
            word_error_rate().alias("wer"),
            F.try_divide(F.sum("char_edits"), F.sum("ref_chars")).alias("cer"),
        )
    )


def compute_run_error_rates(runs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add the metrics from :func:`compute_error_rates` to every run, including runs without pairs."""
    return runs.join(compute_error_rates(pairs, ["run_id"]), "run_id", "left").fillna(
        0, ["n_pairs", "n_missing"]
    )


def find_unmatched_utterances(
    runs: DataFrame, transcripts: DataFrame, hypotheses: DataFrame
) -> DataFrame:
    """Return unmatched utterances, with ``problem`` set to 'no_hypothesis' or 'no_test_line'."""
    expected = get_evaluation_lines(runs, transcripts).select(
        *UTTERANCE_KEY, F.lit(True).alias("is_line")
    )
    problem = F.when(F.bool_and("is_line"), "no_hypothesis").when(
        ~F.bool_or("is_line"), "no_test_line"
    )
    return (
        expected.union(hypotheses.select(*UTTERANCE_KEY, F.lit(False)))
        .groupBy(*UTTERANCE_KEY)
        .agg(problem.alias("problem"))
        .filter(F.col("problem").isNotNull())
    )


def compute_edit_breakdown(runs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count hits, substitutions, deletions and insertions for each run.

    Uses minimum edit distance alignments, breaking ties in favour of the most hits.
    """

    @F.arrow_udf("edits bigint, substitutions bigint")
    def align(refs: pa.Array, hyps: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            alignment.count_edits(refs, hyps), ["edits", "substitutions"]
        )

    # deletions + insertions = edits - substitutions, and deletions - insertions = ref_words - hyp_words.
    substitutions = F.sum("aligned.substitutions")
    indels = F.sum("aligned.edits") - substitutions
    length_diff = F.sum(F.col("ref_words") - F.col("hyp_words"))
    deletions = F.shiftright(indels + length_diff, 1)
    totals = (
        _with_word_codes(pairs)
        .select(
            "run_id",
            "ref_words",
            F.size("hyp").alias("hyp_words"),
            align("ref_codes", "hyp_codes").alias("aligned"),
        )
        .groupBy("run_id")
        .agg(
            (F.sum("ref_words") - substitutions - deletions).alias("hits"),
            substitutions.alias("substitutions"),
            deletions.alias("deletions"),
            (indels - deletions).alias("insertions"),
        )
    )
    return runs.select("run_id").join(totals, "run_id", "left").fillna(0)


def count_word_confusions(pairs: DataFrame) -> DataFrame:
    """Count how often, and in how many runs, ``ref_word`` was misrecognised as ``hyp_word``.

    An empty string marks the missing side of an insertion or deletion.
    """

    def get_words_at(
        sentences: pa.ListArray, row_indices: np.ndarray, word_indices: np.ndarray
    ) -> pa.Array:
        positions = pa.array(
            sentences.offsets.to_numpy()[row_indices] + word_indices,
            mask=word_indices == alignment.GAP_INDEX,
        )
        return sentences.values.take(positions).fill_null("")

    def extract_word_errors(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, ref_indices, hyp_indices = alignment.find_errors(
                batch["ref_codes"], batch["hyp_codes"]
            ).T
            yield pa.record_batch(
                {
                    "run_id": batch["run_id"].take(row_indices),
                    "ref_word": get_words_at(batch["ref"], row_indices, ref_indices),
                    "hyp_word": get_words_at(batch["hyp"], row_indices, hyp_indices),
                }
            )

    return (
        _with_word_codes(pairs.select("run_id", "ref", "hyp"))
        .mapInArrow(
            extract_word_errors, "run_id bigint, ref_word string, hyp_word string"
        )
        .groupBy("ref_word", "hyp_word")
        .agg(F.count("*").alias("n_errors"), F.count_distinct("run_id").alias("n_runs"))
    )


def _with_word_codes(pairs: DataFrame) -> DataFrame:
    return pairs.withColumns(
        {
            f"{side}_codes": encode_words(F.col(side), F.col("ref"))
            for side in ("ref", "hyp")
        }
    )


def compare_language_model_runs(
    runs: DataFrame, transcripts: DataFrame, hypotheses: DataFrame
) -> DataFrame:
    """Compare per-line word errors between runs that differ only in whether they decode with a language model."""

    def select_runs(with_lm: bool, id_alias: str) -> DataFrame:
        return runs.filter(F.col("model_lm") == with_lm).select(
            "train_tsv", "test_tsv", F.col("run_id").alias(id_alias)
        )

    run_id_cols = ["plain_run_id", "lm_run_id"]
    matched_runs = materialize(
        select_runs(False, "plain_run_id").join(
            select_runs(True, "lm_run_id"), ["train_tsv", "test_tsv"]
        )
    )
    latest_hypotheses = get_latest_hypotheses(hypotheses).select(
        *UTTERANCE_KEY, "transcription"
    )
    lines = get_evaluation_lines(matched_runs, transcripts)
    for variant in ("plain", "lm"):
        join_keys = [f"{variant}_run_id", "wav_path"]
        lines = with_words(
            lookup_join(
                lines,
                latest_hypotheses.toDF(*join_keys, "transcription"),
                join_keys,
                "left",
            )
        )
        lines = lines.withColumn(
            variant, word_edit_distance(F.col("ref"), F.col("hyp"))
        ).drop("transcription")
    metrics = lines.groupBy(*run_id_cols).agg(
        F.count_if(F.col("lm") < F.col("plain")).alias("n_better"),
        F.count_if(F.col("lm") > F.col("plain")).alias("n_worse"),
        F.count_if(F.col("lm") == F.col("plain")).alias("n_same"),
        word_error_rate("plain").alias("plain_wer"),
        word_error_rate("lm").alias("lm_wer"),
    )
    return (
        matched_runs.select(*run_id_cols)
        .join(metrics, run_id_cols, "left")
        .fillna(0, ["n_better", "n_worse", "n_same"])
    )


def select_early_stopping_checkpoints(
    run_error_rates: DataFrame, patience: int
) -> DataFrame:
    """Select the best checkpoint for each model and test set under early stopping.

    Training is considered stopped once ``patience`` consecutive evaluations fail to improve on the best WER.
    """
    keys = ["model_path", "test_tsv"]
    step_window = Window.partitionBy(*keys).orderBy("checkpoint_step", "run_id")
    preceding_window = step_window.rowsBetween(Window.unboundedPreceding, -1)
    is_improvement = F.coalesce(
        F.col("wer") < F.min("wer").over(preceding_window), F.lit(True)
    )
    return (
        run_error_rates.dropna(subset=["checkpoint_step", "wer"])
        .withColumn("turn", F.row_number().over(step_window))
        .withColumn("improving_turn", F.when(is_improvement, F.col("turn")))
        .withColumn(
            "n_stalled", F.col("turn") - F.max("improving_turn").over(step_window)
        )
        .withColumn(
            "is_reached",
            coalesce_zero(F.max("n_stalled").over(preceding_window)) < patience,
        )
        .filter("is_reached")
        .groupBy(*keys)
        .agg(
            F.max_by("checkpoint_step", "improving_turn").alias("best_step"),
            F.max_by("wer", "improving_turn").alias("best_wer"),
            F.max("checkpoint_step").alias("last_step"),
            (F.max("n_stalled") >= patience).alias("stopped_early"),
        )
    )


def bootstrap_intervals(
    pairs: DataFrame, n_resamples: int, seed: int, confidence: float = 0.95
) -> DataFrame:
    """Compute each run's WER with a percentile bootstrap confidence interval over its pairs.

    Pairs with the same reference length and edit count are interchangeable. Each resample is therefore a single
    multinomial draw over a small histogram of those values, and its cost is independent of the test set size.
    """

    def compute_interval(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by(
            [("ref_words", "ascending"), ("word_edits", "ascending")]
        )
        words, edits, counts = (
            histogram[name].to_numpy() for name in ("ref_words", "word_edits", "count")
        )
        if not words.any():
            return _INTERVAL_SCHEMA.empty_table()
        run_id = histogram["run_id"][0].as_py()
        n_pairs = counts.sum()
        rng = np.random.default_rng([seed, run_id % 2**64])
        rates = []
        while len(rates) < n_resamples:
            resamples = rng.multinomial(n_pairs, counts / n_pairs, _RESAMPLES_PER_BATCH)
            resamples = resamples[resamples @ words > 0]
            rates.extend((resamples @ edits) / (resamples @ words))
        low, high = np.quantile(
            rates, [(1 - confidence) / 2, (1 + confidence) / 2], method="inverted_cdf"
        )
        return pa.table(
            [[run_id], [n_pairs], [(counts @ edits) / (counts @ words)], [low], [high]],
            schema=_INTERVAL_SCHEMA,
        )

    return (
        with_edit_distances(pairs)
        .groupBy("run_id", "ref_words", "word_edits")
        .count()
        .repartition(task_count(pairs.sparkSession), "run_id")
        .groupBy("run_id")
        .applyInArrow(compute_interval, from_arrow_schema(_INTERVAL_SCHEMA))
    )
