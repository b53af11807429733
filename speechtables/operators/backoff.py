"""Evaluate multiple backoff language models, each at its full order, on one text.

Scoring every token under every model would cost O(tokens * models). But a token's score is a sum with one term per
matching entry: each entry that ends in the token corrects the backed-off score, and each entry that ends just
before it adds its backoff weight. So entries only need to be joined with the text's n-gram counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speechtables.functions.numbers import coalesce_zero
from speechtables.functions.text import SENTENCE_END, SENTENCE_START, UNKNOWN
from speechtables.operators.language_model import ABSENT_LOG10_PROB
from speechtables.operators.partitioning import lookup_join
from speechtables.workspace import materialize

_ENTRY_KEY = ["file_path", "ngram"]


def evaluate_models(entries: DataFrame, sentences: DataFrame) -> DataFrame:
    """Return each model's order and its scores on the sentences' ``words``, one row per ``file_path``.

    The ARPA ``entries`` must be distinct. A word without a unigram is treated as ``<unk>``, including in contexts.
    ``n_full_order`` is the number of tokens scored without backing off.
    """
    entries = materialize(entries.select(*_ENTRY_KEY, "n", "log10_prob", "backoff"))
    ngram_counts = materialize(
        _count_ngrams(
            sentences, [row.n for row in entries.select("n").distinct().collect()]
        )
    )
    n_sentences, n_words = sentences.agg(
        F.count("*"), coalesce_zero(F.sum(F.size("words")))
    ).first()
    n_tokens = n_words + n_sentences

    # Out-of-vocabulary counts are derived by subtracting the in-vocabulary counts from the totals.
    entry_stats = entries.join(
        _count_entry_occurrences(entries, ngram_counts), _ENTRY_KEY, "left"
    ).fillna(0, ["n_scored", "n_followed"])
    entry_stats = materialize(
        entry_stats.join(_compute_backoff_scores(entries), _ENTRY_KEY, "left").fillna(
            ABSENT_LOG10_PROB, "backed_off"
        )
    )
    is_word = (F.col("n") == 1) & (F.col("ngram") != SENTENCE_START)
    model_stats = entry_stats.groupBy("file_path").agg(
        F.max("n").alias("model_order"),
        (n_words - F.sum(is_word.cast("int") * F.col("n_followed"))).alias("n_oov"),
        (n_tokens - F.sum(is_word.cast("int") * F.col("n_scored"))).alias("n_unknown"),
    )
    is_unknown = F.col("ngram") == UNKNOWN
    is_full_order = F.col("n") == F.col("model_order")
    n_scored = F.when(is_unknown, F.col("n_unknown")).otherwise(F.col("n_scored"))
    n_followed = (
        F.when(is_full_order, 0)
        .when(is_unknown, F.col("n_oov"))
        .otherwise(F.col("n_followed"))
    )
    terms = n_scored * (
        F.col("log10_prob") - F.col("backed_off")
    ) + n_followed * coalesce_zero("backoff")
    totals = (
        lookup_join(entry_stats, model_stats, ["file_path"])
        .groupBy("file_path", "model_order", "n_oov")
        .agg(
            F.sum(is_full_order.cast("int") * n_scored).alias("n_full_order"),
            (F.sum(terms) + ABSENT_LOG10_PROB * n_tokens).alias("log10_prob"),
        )
    )
    return totals.select(
        "file_path",
        "model_order",
        F.lit(n_sentences).cast("bigint").alias("n_sentences"),
        F.lit(n_words).cast("bigint").alias("n_words"),
        "n_oov",
        "n_full_order",
        "log10_prob",
        F.pow(10, F.try_divide(-F.col("log10_prob"), F.lit(n_tokens))).alias(
            "perplexity"
        ),
    )


def _split_ngram(col_name: str) -> Column:
    return F.split(col_name, " ")


def _count_ngrams(sentences: DataFrame, orders: list[int]) -> DataFrame:
    """Count how often each ``gram`` of the text ends in a scored token, and how often it is followed by one."""
    tokens = F.array_append(F.array_prepend("words", SENTENCE_START), SENTENCE_END)
    tokens_by_order = sentences.select(
        tokens.alias("tokens"), F.explode(F.lit(orders).cast("array<int>")).alias("n")
    )
    n_ngrams = F.size("tokens") - F.col("n") + 1
    ngram_starts = tokens_by_order.filter(n_ngrams > 0).withColumn(
        "first", F.explode(F.sequence(F.lit(1), n_ngrams))
    )
    return ngram_starts.groupBy(
        F.array_join(F.slice("tokens", "first", "n"), " ").alias("gram")
    ).agg(
        F.count_if(F.col("first") + F.col("n") > 2).alias("n_scored"),
        F.count_if(F.col("first") < n_ngrams).alias("n_followed"),
    )


def _count_entry_occurrences(entries: DataFrame, ngram_counts: DataFrame) -> DataFrame:
    """Sum the n-gram counts matching each entry under its model's vocabulary. The ``<unk>`` unigram is excluded."""
    matchable_entries = entries.filter(F.col("ngram") != UNKNOWN).select(
        *_ENTRY_KEY, "n"
    )
    unk_masks = matchable_entries.select(
        "n",
        F.transform(_split_ngram("ngram"), lambda word: word == UNKNOWN).alias("gaps"),
    ).distinct()
    masked_words = F.zip_with(
        _split_ngram("gram"),
        "gaps",
        lambda word, is_unk: F.when(is_unk, UNKNOWN).otherwise(word),
    )
    patterns = lookup_join(
        ngram_counts.withColumn("n", F.size(_split_ngram("gram"))), unk_masks, ["n"]
    ).drop("n")
    candidates = lookup_join(
        patterns.withColumn("ngram", F.array_join(masked_words, " ")),
        matchable_entries,
        ["ngram"],
    )

    candidate_words = candidates.select(
        "*",
        F.inline(
            F.arrays_zip(
                _split_ngram("gram").alias("word"), F.col("gaps").alias("is_gap")
            )
        ),
    )
    vocabulary = entries.filter(F.col("n") == 1).select(
        "file_path", F.col("ngram").alias("word"), "log10_prob"
    )
    is_known = F.col("log10_prob").isNotNull() | (F.col("word") == SENTENCE_START)
    return (
        lookup_join(candidate_words, vocabulary, ["file_path", "word"], "left")
        .groupBy(*_ENTRY_KEY, "gram", "n_scored", "n_followed")
        .agg(F.bool_and(is_known != F.col("is_gap")).alias("fits"))
        .filter("fits")
        .groupBy(*_ENTRY_KEY)
        .agg(
            F.sum("n_scored").alias("n_scored"), F.sum("n_followed").alias("n_followed")
        )
    )


def _compute_backoff_scores(entries: DataFrame) -> DataFrame:
    """For each entry of order 2 or higher, score its last word given its context as if the entry were missing."""
    n, k = F.col("n"), F.col("k")
    steps = entries.filter(n > 1).select(
        *_ENTRY_KEY, "n", F.explode(F.sequence(F.lit(1), n - 1)).alias("k")
    )
    for start, value_col in ((n - k + 1, "log10_prob"), (n - k, "backoff")):
        steps = steps.withColumn(
            "shorter", F.array_join(F.slice(_split_ngram("ngram"), start, k), " ")
        )
        lookup = entries.select("file_path", F.col("ngram").alias("shorter"), value_col)
        steps = lookup_join(steps, lookup, ["file_path", "shorter"], "left")
    sorted_steps = F.sort_array(F.collect_list(F.struct("k", "log10_prob", "backoff")))

    def apply_backoff_step(score: Column, step: Column) -> Column:
        return F.coalesce(step["log10_prob"], score) + coalesce_zero(step["backoff"])

    return steps.groupBy(*_ENTRY_KEY).agg(
        F.aggregate(sorted_steps, F.lit(ABSENT_LOG10_PROB), apply_backoff_step).alias(
            "backed_off"
        )
    )
