"""N-best rescoring with combined acoustic and language model scores."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speechtables.functions.numbers import argmax, is_finite
from speechtables.functions.text import scoring_words, word_edit_distance
from speechtables.operators.evaluation import (
    UTTERANCE_KEY,
    get_evaluation_lines,
    get_latest_hypotheses,
    word_error_rate,
)
from speechtables.operators.language_model import BigramModel
from speechtables.operators.partitioning import lookup_join
from speechtables.operators.statistics import TOLERANCE
from speechtables.workspace import materialize


@dataclass(frozen=True)
class FusionWeights:
    """The language model weight relative to the acoustic score, and the word insertion bonus that offsets it."""

    lm_weight: float | Column = 0.5
    word_bonus: float = 1.5

    def total(self, am_score: Column, log10_prob: Column, n_words: Column) -> Column:
        return (
            am_score
            + self.lm_weight * math.log(10) * log10_prob
            + self.word_bonus * n_words
        )


def score_alternatives(hypotheses: DataFrame, model: BigramModel) -> DataFrame:
    """Score the valid ``alternatives`` of each utterance's latest hypothesis, preserving their n-best order."""
    keys = [*UTTERANCE_KEY, "candidate_no"]
    candidates = materialize(
        get_latest_hypotheses(hypotheses)
        .select(*UTTERANCE_KEY, F.posexplode("nbest").alias("place", "entry"))
        .select(*UTTERANCE_KEY, (F.col("place") + 1).alias("candidate_no"), "entry.*")
        .filter(F.col("candidate").isNotNull() & is_finite(F.col("am_score")))
    )
    scores = model.score_sentences(
        candidates.withColumn("words", scoring_words(F.col("candidate"))), keys
    )
    alternative = F.struct(
        "candidate_no", "candidate", "am_score", "log10_prob", "n_words"
    )
    return (
        candidates.join(scores, keys)
        .groupBy(*UTTERANCE_KEY)
        .agg(F.sort_array(F.collect_list(alternative)).alias("alternatives"))
    )


def select_best_alternatives(
    utterances: DataFrame, weights: FusionWeights
) -> DataFrame:
    """Select each utterance's best alternative from :func:`score_alternatives`. Ties go to the earliest."""
    best_idx = F.col("winner")
    return _with_best_alternative(utterances, weights).select(
        *UTTERANCE_KEY,
        F.col("alternatives.candidate")[best_idx].alias("candidate"),
        F.col("alternatives.candidate_no")[best_idx].alias("candidate_no"),
        F.col("totals")[best_idx].alias("total_score"),
    )


def sweep_lm_weights(
    runs: DataFrame,
    transcripts: DataFrame,
    utterances: DataFrame,
    weights_pct: Sequence[int],
    word_bonus: float,
) -> DataFrame:
    """Compute ``wer`` (top-scoring alternatives) and ``oracle_wer`` (fewest edits) for each run and weight.

    Each alternative is compared with its reference once, regardless of the number of weights.
    """
    references = get_evaluation_lines(runs.select("run_id", "test_tsv"), transcripts)
    trials = (
        lookup_join(references, utterances, UTTERANCE_KEY)
        .withColumn("ref", scoring_words(F.col("sentence")))
        .withColumn("hyps", F.transform("alternatives.candidate", scoring_words))
        .withColumn(
            "edits",
            F.transform("hyps", lambda hyp: word_edit_distance(F.col("ref"), hyp)),
        )
        .withColumns({"ref_words": F.size("ref"), "fewest_edits": F.array_min("edits")})
        .withColumn("weight_pct", F.explode(F.lit(list(weights_pct))))
    )
    return (
        _with_best_alternative(
            trials, FusionWeights(F.col("weight_pct") / 100, word_bonus)
        )
        .withColumn("word_edits", F.col("edits")[F.col("winner")])
        .groupBy("run_id", "weight_pct")
        .agg(
            F.count("*").alias("n_pairs"),
            word_error_rate().alias("wer"),
            word_error_rate("fewest_edits").alias("oracle_wer"),
        )
    )


def _with_best_alternative(utterances: DataFrame, weights: FusionWeights) -> DataFrame:
    """Add the combined scores (``totals``) and the index of the first within tolerance of the best (``winner``)."""
    totals = F.transform(
        "alternatives",
        lambda alt: weights.total(alt["am_score"], alt["log10_prob"], alt["n_words"]),
    )
    is_best = F.transform("totals", lambda total: total >= F.col("best") - TOLERANCE)
    return (
        utterances.withColumn("totals", totals)
        .withColumn("best", F.array_max("totals"))
        .withColumn("winner", argmax(is_best))
    )
