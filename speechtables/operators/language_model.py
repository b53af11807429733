"""N-gram counts, bigram language models and sentence scoring on DataFrames.

Model size grows with the corpus, so models are applied through joins and never assumed to fit on one machine.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speechtables.functions.numbers import coalesce_zero
from speechtables.functions.text import (
    SENTENCE_END,
    SENTENCE_START,
    UNKNOWN,
    split_corpus_words,
)
from speechtables.operators.partitioning import lookup_join, drop_null_keys
from speechtables.workspace import materialize

# Log10 sentinels for zero probability: for the start token, and for OOV words if the model has no unknown token.
START_LOG10_PROB = -99.0
ABSENT_LOG10_PROB = -100.0

FALLBACK_DISCOUNT = 0.5

# HyperLogLog sketches with 2 ** 14 buckets have a standard error below 1%.
SKETCH_BITS = 14

# Broadcast at most this many unigrams and this many bigrams: a few megabytes, regardless of model size.
MAX_COMMON_ENTRIES = 50_000

# Multiples of this step sum without rounding error, so sentence scores do not depend on summation order.
_SCORE_STEP = 2.0**-36

_BIGRAM_KEYS = ("previous", "word")


def with_corpus_words(df: DataFrame, text: str) -> DataFrame:
    """Replace the ``text`` column with its tokenized ``words``, dropping rows that have no words."""
    words = split_corpus_words(F.col(text))
    # Unlike a filter, explode is not pushed down to the scan, which would tokenize the text twice.
    non_empty_words = F.explode(
        F.array_remove(F.array(words), F.array().cast("array<string>"))
    )
    return (
        df.filter(F.col(text).isNotNull())
        .withColumn("words", non_empty_words)
        .drop(text)
    )


def explode_bigrams(sentences: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Explode ``words`` into one (``previous``, ``word``) row per bigram, including the start and end tokens."""
    previous_words = F.array_prepend("words", SENTENCE_START).alias("previous")
    current_words = F.array_append("words", SENTENCE_END).alias("word")
    return sentences.select(
        *keys, F.inline(F.arrays_zip(previous_words, current_words))
    )


def pair_counts(sentences: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count the ``frequency`` of each bigram from :func:`explode_bigrams`, per key."""
    return (
        explode_bigrams(sentences, keys)
        .groupBy(*keys, "previous", "word")
        .agg(F.count("*").alias("frequency"))
    )


def count_ngram_frequencies(sentences: DataFrame) -> DataFrame:
    """Return the frequency and distinct file count of each unigram and bigram, including start and end tokens."""
    start_token = F.when(F.col("previous") == SENTENCE_START, F.col("previous"))
    ngrams = F.array(F.concat_ws(" ", "previous", "word"), "word", start_token)
    return (
        explode_bigrams(sentences, ["file_path"])
        .select("file_path", F.explode(ngrams).alias("ngram"))
        .filter(F.col("ngram").isNotNull())
        .groupBy("ngram")
        .agg(
            F.count("*").alias("frequency"),
            F.count_distinct("file_path").alias("n_files"),
        )
        .select(F.when(F.col("ngram").contains(" "), 2).otherwise(1).alias("n"), "*")
    )


def sketch_ngrams(sentences: DataFrame, max_order: int) -> DataFrame:
    """Return the exact total and approximate distinct n-gram counts per order. Only sketches are shuffled."""
    orders = range(1, max_order + 1)
    tokens, position = F.col("tokens"), F.col("place")
    hashes = (
        F.when(
            position + n <= F.size(tokens),
            F.xxhash64(*(tokens[position + i] for i in range(n))),
        ).alias(f"hash_{n}")
        for n in orders
    )
    summaries = (
        F.struct(
            F.lit(n).alias("n"),
            F.count(f"hash_{n}").alias("n_total"),
            F.hll_sketch_estimate(F.hll_sketch_agg(f"hash_{n}", SKETCH_BITS)).alias(
                "n_distinct"
            ),
        )
        for n in orders
    )
    return (
        sentences.select(
            F.array_append(
                F.array_prepend("words", SENTENCE_START), SENTENCE_END
            ).alias("tokens")
        )
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.size(tokens) - 1)))
        .select(*hashes)
        .agg(F.array(*summaries).alias("orders"))
        .select(F.inline("orders"))
    )


@dataclass(frozen=True)
class Discounts:
    """Modified Kneser-Ney discounts for counts of 1, 2, and 3 or more."""

    amounts: tuple[float, ...]
    is_fallback: bool

    @classmethod
    def estimate(cls, count_of_counts: Sequence[int]) -> Discounts:
        """Estimate discounts from the number of entries with counts 1 to 4 (Chen and Goodman, 1998).

        Falls back to ``FALLBACK_DISCOUNT`` if the counts do not yield valid discounts.
        """
        if all(count_of_counts[:3]):
            scale = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
            amounts = tuple(
                c - (c + 1) * scale * count_of_counts[c] / count_of_counts[c - 1]
                for c in (1, 2, 3)
            )
            if all(
                0 < amount <= count for count, amount in enumerate(amounts, start=1)
            ):
                return cls(amounts, False)
        return cls((FALLBACK_DISCOUNT,) * 3, True)

    def of(self, count: Column) -> Column:
        return F.lit([0.0, *self.amounts])[F.least(count, F.lit(3)).cast("int")]

    def total(
        self,
        n_singletons: Column | int,
        n_doubletons: Column | int,
        n_entries: Column | int,
    ) -> Column | float:
        """Return the total discount across ``n_entries`` entries."""
        d1, d2, d3_plus = self.amounts
        return (
            d1 * n_singletons
            + d2 * n_doubletons
            + d3_plus * (n_entries - n_singletons - n_doubletons)
        )


@dataclass(frozen=True)
class BigramModel:
    """A backoff bigram language model.

    ``unigrams`` has the columns ``word``, ``log10_prob`` and ``backoff``. ``bigrams`` has ``previous``, ``word``
    and ``log10_prob``.
    """

    unigrams: DataFrame
    bigrams: DataFrame

    @classmethod
    def from_entries(cls, entries: DataFrame) -> BigramModel:
        """Build a model from a stored table with columns ``n``, ``ngram``, ``log10_prob`` and ``backoff``."""
        first_word, last_word = (
            F.substring_index("ngram", " ", index) for index in (1, -1)
        )
        return cls(
            entries.filter(F.col("n") == 1).select(
                F.col("ngram").alias("word"), "log10_prob", "backoff"
            ),
            entries.filter(F.col("n") == 2).select(
                first_word.alias("previous"), last_word.alias("word"), "log10_prob"
            ),
        )

    def entries(self) -> DataFrame:
        unigrams = self.unigrams.select(
            F.lit(1).alias("n"), F.col("word").alias("ngram"), "log10_prob", "backoff"
        )
        return unigrams.union(
            self.bigrams.select(
                F.lit(2),
                F.concat_ws(" ", "previous", "word"),
                "log10_prob",
                F.lit(None),
            )
        )

    def score_pairs(self, pairs: DataFrame) -> DataFrame:
        """Add each word's conditional ``log10_prob`` and ``is_oov`` flag to the output of :func:`explode_bigrams`."""
        unknown_rows = (
            self.unigrams.filter(F.col("word") == UNKNOWN)
            .select("log10_prob", "backoff")
            .collect()
        )
        unknown_log10_prob, unknown_backoff = (
            unknown_rows[0] if unknown_rows else (ABSENT_LOG10_PROB, None)
        )

        words = self.unigrams.select(
            "word",
            F.col("word").alias("known_word"),
            F.col("log10_prob").alias("alone"),
        )
        contexts = self.unigrams.select("word", "word", "backoff").toDF(
            "previous", "known_previous", "backoff"
        )
        known_previous = F.coalesce(
            "known_previous",
            F.when(F.col("previous") == SENTENCE_START, SENTENCE_START),
        )
        backoff = F.when(known_previous.isNull(), unknown_backoff).otherwise(
            F.col("backoff")
        )
        resolved = lookup_join(
            lookup_join(pairs, words, ["word"], "left"), contexts, ["previous"], "left"
        ).select(
            *pairs.columns,
            (F.col("known_word").isNull() & (F.col("word") != SENTENCE_END)).alias(
                "is_oov"
            ),
            F.coalesce(known_previous, F.lit(UNKNOWN)).alias("first"),
            F.coalesce("known_word", F.lit(UNKNOWN)).alias("second"),
            (
                coalesce_zero(backoff) + F.coalesce("alone", F.lit(unknown_log10_prob))
            ).alias("backed_off"),
        )
        return lookup_join(
            resolved,
            self.bigrams.toDF("first", "second", "together"),
            ["first", "second"],
            "left",
        ).select(
            *pairs.columns,
            "is_oov",
            F.coalesce("together", "backed_off").alias("log10_prob"),
        )

    def score_sentences(self, sentences: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute ``n_words``, ``n_oov`` and ``log10_prob`` from ``words``. ``keys`` must identify each sentence."""
        pairs = explode_bigrams(materialize(sentences.select(*keys, "words")), keys)
        return (
            self._score_running_text(drop_null_keys(pairs, _BIGRAM_KEYS))
            .groupBy(*keys)
            .agg(
                (F.count("*") - 1).cast("int").alias("n_words"),
                F.count_if("is_oov").cast("int").alias("n_oov"),
                F.sum(F.rint(F.col("log10_prob") / _SCORE_STEP) * _SCORE_STEP).alias(
                    "log10_prob"
                ),
            )
        )

    def perplexity(self, sentences: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return sentence, word and OOV counts and per-token perplexity (including end tokens) for each key."""

        def weighted_sum(value: Column) -> Column:
            return F.sum(value * F.col("frequency"))

        is_sentence_end = (F.col("word") == SENTENCE_END).cast("int")
        return (
            self.score_pairs(pair_counts(sentences, keys))
            .groupBy(*keys)
            .agg(
                weighted_sum(is_sentence_end).alias("n_sentences"),
                weighted_sum(1 - is_sentence_end).alias("n_words"),
                weighted_sum(F.col("is_oov").cast("int")).alias("n_oov"),
                F.pow(
                    10, -weighted_sum(F.col("log10_prob")) / F.sum("frequency")
                ).alias("perplexity"),
            )
        )

    def largest_mass_error(self) -> float:
        """Return the largest deviation of total probability mass from 1, over the unigrams and every context."""
        unigram_probs = self.unigrams.select(
            "word", F.pow(10, "log10_prob").alias("alone")
        )
        seen_mass = (
            lookup_join(self.bigrams, unigram_probs, ["word"])
            .groupBy(F.col("previous").alias("word"))
            .agg(
                F.sum(F.pow(10, "log10_prob")).alias("seen"),
                F.sum("alone").alias("seen_alone"),
            )
        )
        mass = F.col("seen") + F.pow(10, coalesce_zero("backoff")) * (
            1 - F.col("seen_alone")
        )
        masses = (
            seen_mass.join(self.unigrams, "word")
            .select(mass.alias("mass"))
            .union(unigram_probs.select(F.sum("alone")))
        )
        return masses.select(coalesce_zero(F.max(F.abs(F.col("mass") - 1)))).first()[0]

    def _score_running_text(self, pairs: DataFrame) -> DataFrame:
        """Score pairs like :meth:`score_pairs`, with fewer shuffles for frequent words and bigrams.

        Common bigrams are scored with a broadcast join. Other pairs of common words are shuffled only for the
        bigram join. Only pairs containing a rare word are also shuffled for the unigram joins.
        """
        unigrams, bigrams = self._common_entries()
        broadcast_scores = lookup_join(pairs, bigrams, _BIGRAM_KEYS).withColumn(
            "is_oov", F.lit(False)
        )

        common_words = unigrams.select("word")
        both_common = F.col("previous").isin(common_words) & F.col("word").isin(
            common_words
        )
        unmatched = materialize(
            lookup_join(pairs, bigrams, _BIGRAM_KEYS, "left_anti").withColumn(
                "both_common", both_common
            )
        )
        common_scores = BigramModel(unigrams, self.bigrams).score_pairs(
            unmatched.filter("both_common")
        )
        rare_scores = self.score_pairs(unmatched.filter(~F.col("both_common")))
        return (
            common_scores.unionByName(rare_scores)
            .drop("both_common")
            .unionByName(broadcast_scores)
        )

    def _common_entries(self) -> tuple[DataFrame, DataFrame]:
        """Return the most probable unigrams and the most probable bigrams of those words, with broadcast hints."""

        def broadcast_top_entries(entries: DataFrame, log10_prob: Column) -> DataFrame:
            return F.broadcast(
                materialize(
                    entries.orderBy(log10_prob.desc()).limit(MAX_COMMON_ENTRIES)
                )
            )

        # Rank the start token first: it is never predicted, but occurs in every sentence.
        log10_prob = F.when(F.col("word") == SENTENCE_START, 0.0).otherwise(
            F.col("log10_prob")
        )
        unigrams = broadcast_top_entries(self.unigrams, log10_prob)
        contexts = unigrams.select(
            F.col("word").alias("previous"), log10_prob.alias("log10_context")
        )
        bigrams = self.bigrams.join(unigrams, "word", "left_semi").join(
            contexts, "previous"
        )
        return unigrams, broadcast_top_entries(
            bigrams, F.col("log10_context") + F.col("log10_prob")
        ).drop("log10_context")


@dataclass(frozen=True)
class ModelEstimate:
    """An estimated model, with its entry counts and discounts keyed by n-gram order."""

    model: BigramModel
    sizes: dict[int, int]
    discounts: dict[int, Discounts]


def estimate_bigram_model(sentences: DataFrame) -> ModelEstimate:
    """Estimate an interpolated modified Kneser-Ney model from ``words``, reading the corpus once."""
    counts = materialize(pair_counts(sentences))
    word_stats = materialize(_compute_word_statistics(counts))
    continuations = F.col("n_predecessors")
    frequency = F.col("frequency")
    totals = word_stats.agg(
        F.count("*").alias("n_unigrams"),
        F.count_if(continuations > 0).alias("n_continuing"),
        F.sum(continuations).alias("n_bigrams"),
        F.array(*(F.count_if(continuations == count) for count in range(1, 5))).alias(
            "unigrams_by_count"
        ),
        F.array(*(F.sum(f"n_successors_{count}") for count in range(1, 5))).alias(
            "bigrams_by_count"
        ),
    ).first()
    unigram_discounts, bigram_discounts = map(
        Discounts.estimate, (totals.unigrams_by_count, totals.bigrams_by_count)
    )

    # Redistribute the discounted mass uniformly over all unigrams except the start token.
    uniform_mass = unigram_discounts.total(
        *totals.unigrams_by_count[:2], totals.n_continuing
    ) / (totals.n_unigrams - 1)
    smoothed_count = continuations - unigram_discounts.of(continuations) + uniform_mass
    discounted_mass = bigram_discounts.total(
        F.col("n_successors_1"), F.col("n_successors_2"), F.col("n_successors")
    )
    word_stats = word_stats.withColumns(
        {
            "alone": (
                smoothed_count / totals.n_bigrams
                if totals.n_bigrams
                else F.lit(1 / (totals.n_unigrams - 1))
            ),
            "left_over": F.coalesce(
                F.try_divide(discounted_mass, "n_followed"), F.lit(1.0)
            ),
        }
    )
    unigram_log10_prob = F.when(
        F.col("word") == SENTENCE_START, START_LOG10_PROB
    ).otherwise(F.log10("alone"))
    unigrams = word_stats.select(
        "word",
        unigram_log10_prob.alias("log10_prob"),
        F.log10("left_over").alias("backoff"),
    )

    contexts = word_stats.select(
        F.col("word").alias("previous"), "n_followed", "left_over"
    )
    bigram_prob = (frequency - bigram_discounts.of(frequency)) / F.col(
        "n_followed"
    ) + F.col("left_over") * F.col("alone")
    bigrams = lookup_join(
        lookup_join(counts, contexts, ["previous"]),
        word_stats.select("word", "alone"),
        ["word"],
    ).select("previous", "word", F.log10(bigram_prob).alias("log10_prob"))
    sizes = {1: totals.n_unigrams, 2: totals.n_bigrams}
    return ModelEstimate(
        BigramModel(unigrams, bigrams),
        sizes,
        {1: unigram_discounts, 2: bigram_discounts},
    )


def _compute_word_statistics(counts: DataFrame) -> DataFrame:
    """Count each token's distinct predecessors, occurrences as a context, and successors by frequency."""
    special_tokens = counts.sparkSession.tvf.explode(
        F.lit([SENTENCE_START, SENTENCE_END, UNKNOWN])
    ).toDF("word")
    occurrences = (
        counts.select("word", "previous")
        .unionByName(
            counts.select(F.col("previous").alias("word"), "frequency"),
            allowMissingColumns=True,
        )
        .unionByName(special_tokens, allowMissingColumns=True)
    )
    return occurrences.groupBy("word").agg(
        F.count("previous").alias("n_predecessors"),
        coalesce_zero(F.sum("frequency")).alias("n_followed"),
        F.count("frequency").alias("n_successors"),
        *(
            F.count_if(F.col("frequency") == count).alias(f"n_successors_{count}")
            for count in range(1, 5)
        ),
    )
