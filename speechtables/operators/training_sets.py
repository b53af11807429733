"""Build ASR training data from transcripts and clips: vocabularies, examples and batches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speechtables.functions.text import (
    CHARS_TO_REMOVE,
    split_characters,
    clean_transcript,
)
from speechtables.functions.timing import clip_seconds, model_input_length
from speechtables.functions.vocabulary import (
    IGNORED_LABEL,
    SPECIAL_TOKENS,
    WORD_DELIMITER,
    Vocabulary,
    to_vocab_symbols,
)
from speechtables.operators.intervals import REGION_KEYS
from speechtables.operators.ordering import with_row_index
from speechtables.operators.partitioning import lookup_join


@dataclass(frozen=True)
class TrainingSchedule:
    """Hyperparameters of a fine-tuning run, used to derive its step counts."""

    batch_size: int = 32
    n_epochs: int = 50
    epochs_between_evals: int = 5
    max_warmup_steps: int = 100
    learning_rate: float = 1e-4
    patience: int = 3

    def steps(self, n_train: Column) -> dict[str, Column]:
        """Return total steps, steps between evaluations, and warm-up steps (``eval_steps * n_epochs / 10``, capped)."""
        steps_per_epoch = F.ceil(n_train / self.batch_size)
        eval_steps = steps_per_epoch * self.epochs_between_evals
        return {
            "total_steps": steps_per_epoch * self.n_epochs,
            "eval_steps": eval_steps,
            "warmup_steps": F.least(
                F.lit(self.max_warmup_steps), F.floor(eval_steps * self.n_epochs / 10)
            ),
        }


def validate_lines(transcripts: DataFrame, clips: DataFrame) -> DataFrame:
    """Add each line's audio ``input_length`` and ``seconds``, and any validation error as ``problem``.

    The possible errors are 'no_path', 'unknown_clip' and 'no_sentence'.
    """
    clip_lengths = clips.groupBy("wav_path").agg(
        F.max(model_input_length()).alias("input_length"),
        F.max(clip_seconds()).alias("seconds"),
        F.lit(True).alias("has_clip"),
    )
    error = (
        F.when(F.col("wav_path").isNull(), "no_path")
        .when(F.col("has_clip").isNull(), "unknown_clip")
        .when(F.col("sentence").isNull(), "no_sentence")
    )
    return (
        lookup_join(transcripts, clip_lengths, ["wav_path"], "left")
        .withColumn("problem", error)
        .drop("has_clip")
    )


def get_valid_lines(transcripts: DataFrame, clips: DataFrame) -> DataFrame:
    """Return the rows from :func:`validate_lines` that have both a clip and a sentence."""
    return (
        validate_lines(transcripts, clips)
        .filter(F.col("problem").isNull())
        .drop("problem")
    )


def encode_sentences(lines: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Clean each ``sentence`` and add its token ids as ``labels``."""
    cleaned = lines.withColumn("sentence", clean_transcript(F.col("sentence")))
    return cleaned.withColumn("labels", vocabulary.encode(F.col("sentence")))


def get_distinct_symbols(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each distinct ``symbol`` in the cleaned sentences, per key."""
    symbols = F.explode(to_vocab_symbols(clean_transcript(F.col("sentence"))))
    return lines.select(*keys, symbols.alias("symbol")).distinct()


def build_vocabulary(lines: DataFrame) -> Vocabulary:
    """Build a vocabulary from the cleaned sentences. The collected rows are bounded by Unicode, not corpus size."""
    return Vocabulary.of_symbols(
        row.symbol for row in get_distinct_symbols(lines).collect()
    )


def vocabulary_tokens() -> Column:
    """Aggregate :func:`get_distinct_symbols` output into an array of vocabulary tokens, ordered by id."""
    sorted_symbols = F.sort_array(F.array_union(F.collect_set("symbol"), F.lit([" "])))
    tokens = F.transform(
        sorted_symbols, lambda symbol: F.translate(symbol, " ", WORD_DELIMITER)
    )
    return F.concat(tokens, F.lit(list(SPECIAL_TOKENS)))


def get_run_data_sets(runs: DataFrame) -> DataFrame:
    """Return ``run_id`` and ``tsv_path`` for each run's training and evaluation sets."""
    return runs.select(
        "run_id", F.explode(F.array("train_tsv", "test_tsv")).alias("tsv_path")
    )


def build_run_plans(
    runs: DataFrame,
    examples: DataFrame,
    vocabulary: Vocabulary,
    schedule: TrainingSchedule,
) -> DataFrame:
    """Compute each run's example counts, total and unknown training label counts, and step counts."""
    counts = examples.groupBy("tsv_path").agg(
        F.count("*").alias("n_examples"),
        F.sum(F.size("labels")),
        F.sum(vocabulary.count_unknown(F.col("labels"))),
    )
    return (
        runs.join(
            counts.toDF("train_tsv", "n_train", "n_labels", "n_unknown"),
            "train_tsv",
            "left",
        )
        .join(
            counts.select("tsv_path", "n_examples").toDF("test_tsv", "n_eval"),
            "test_tsv",
            "left",
        )
        .select("run_id", "n_train", "n_eval", "n_labels", "n_unknown")
        .fillna(0)
        .withColumns(schedule.steps(F.col("n_train")))
    )


def build_run_vocabularies(runs: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Build each run's vocabulary ``tokens``. Each dataset is scanned once, regardless of how many runs use it."""
    run_symbols = get_run_data_sets(runs).join(
        get_distinct_symbols(transcripts, ["tsv_path"]), "tsv_path", "left"
    )
    return run_symbols.groupBy("run_id").agg(vocabulary_tokens().alias("tokens"))


def build_decoder_labels(lines: DataFrame) -> DataFrame:
    """Return the lower-cased vocabulary tokens with the ids that map to each, numbered in order of lowest id."""
    return (
        get_distinct_symbols(lines)
        .agg(vocabulary_tokens().alias("tokens"))
        .select(F.posexplode("tokens").alias("token_id", "token"))
        .groupBy(F.lower("token").alias("token"))
        .agg(F.sort_array(F.collect_list("token_id")).alias("token_ids"))
        .agg(
            F.sort_array(F.collect_list(F.struct("token_ids", "token"))).alias("labels")
        )
        .select(F.posexplode("labels").alias("label_no", "label"))
        .select(
            "label.token",
            "label_no",
            "label.token_ids",
            (F.size("label.token_ids") > 1).alias("collides"),
        )
    )


def count_characters(transcripts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count occurrences and lines per dataset and raw character. ``fate`` marks it as deleted, known or unknown."""
    symbol = F.col("symbol")
    known_chars = [token for token in vocabulary.spellings if len(token) == 1]
    status = (
        F.when(symbol.isin(*CHARS_TO_REMOVE), "deleted")
        .when(symbol.isin(WORD_DELIMITER, *known_chars), "known")
        .otherwise("unknown")
    )
    # Append each line's distinct characters to its full array, so one pass counts both occurrences and lines.
    exploded_chars = F.posexplode(
        F.concat("characters", F.array_distinct("characters"))
    )
    is_occurrence = F.col("place") < F.col("length")
    return (
        transcripts.select(
            "tsv_path", split_characters(F.col("sentence")).alias("characters")
        )
        .withColumn("length", F.size("characters"))
        .select("tsv_path", "length", exploded_chars.alias("place", "symbol"))
        .groupBy("tsv_path", "symbol")
        .agg(
            F.count_if(is_occurrence).alias("n_occurrences"),
            F.count_if(~is_occurrence).alias("n_lines"),
        )
        .select(
            "tsv_path",
            F.ascii(symbol).alias("code_point"),
            "symbol",
            "n_occurrences",
            "n_lines",
            status.alias("fate"),
        )
    )


def batch_by_length(examples: DataFrame, batch_size: int) -> DataFrame:
    """Batch each dataset's examples longest first, adding ``batch_no`` and ``slot``. Null lengths are dropped."""
    valid_examples = examples.filter(F.col("input_length").isNotNull())
    return _assign_batches(
        valid_examples, ["tsv_path"], [F.desc("input_length"), "line_id"], batch_size
    )


def plan_audio_batches(
    examples: DataFrame, vocabulary: Vocabulary, batch_size: int
) -> DataFrame:
    """Batch transcribed regions by descending ``n_samples`` and add padded ``labels``.

    ``input_padding`` is the number of samples needed to match the longest example in the batch.
    """
    batched = _assign_batches(
        examples, [], [F.desc("n_samples"), *REGION_KEYS, "annotation"], batch_size
    )
    labelled = batched.withColumn(
        "labels", vocabulary.encode(clean_transcript(F.col("annotation")))
    )
    return pad_batches(labelled, ["batch_no"], "n_samples")


def with_padded_audio(examples: DataFrame) -> DataFrame:
    """Right-pad ``input_values`` with ``input_padding`` zeros and add an ``attention_mask`` that is 0 for padding."""
    n_samples = F.size("input_values")
    n_padding = F.col("input_padding").cast("int")
    return examples.withColumns(
        {
            "input_values": F.concat(
                "input_values", F.array_repeat(F.lit(0).cast("float"), n_padding)
            ),
            "attention_mask": F.concat(
                F.array_repeat(F.lit(1), n_samples), F.array_repeat(F.lit(0), n_padding)
            ),
        }
    )


def _assign_batches(
    examples: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    batch_size: int,
) -> DataFrame:
    return (
        with_row_index(examples, keys, order_by, "_rank")
        .withColumns(
            {
                "batch_no": F.call_function("div", F.col("_rank"), F.lit(batch_size)),
                "slot": (F.col("_rank") % batch_size).cast("int"),
            }
        )
        .drop("_rank")
    )


def summarize_batches(batched: DataFrame) -> DataFrame:
    """Report size, minimum and maximum input length, and total padding for each batch from :func:`batch_by_length`."""
    return batched.groupBy("tsv_path", "batch_no").agg(
        F.count("*").cast("int").alias("n_examples"),
        F.min("input_length").alias("min_length"),
        F.max("input_length").alias("max_length"),
        (F.count("*") * F.max("input_length") - F.sum("input_length")).alias(
            "padding_samples"
        ),
    )


def pad_batches(batched: DataFrame, keys: Sequence[str], length_col: str) -> DataFrame:
    """Pad ``labels`` to the longest in the batch with ``IGNORED_LABEL``, and add the audio's ``input_padding``."""
    batch_window = Window.partitionBy(*keys)
    label_padding = F.array_repeat(
        F.lit(IGNORED_LABEL),
        F.max(F.size("labels")).over(batch_window) - F.size("labels"),
    )
    return batched.withColumns(
        {
            "labels": F.concat("labels", label_padding),
            "input_padding": F.max(length_col).over(batch_window) - F.col(length_col),
        }
    )
