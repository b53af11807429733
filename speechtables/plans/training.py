"""Jobs that turn transcribed clips into data sets, vocabularies, examples and batches for ASR training."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speechtables.functions.timing import SAMPLES_PER_MS
from speechtables.functions.vocabulary import STOCK_VOCABULARY, WORD_DELIMITER
from speechtables.operators import audio, sampling, training_sets
from speechtables.operators.evaluation import filter_finished_runs
from speechtables.operators.intervals import REGION_KEYS
from speechtables.operators.partitioning import lookup_join
from speechtables.operators.tiers import HAND_TEXT_TIER, get_tier_texts
from speechtables.operators.training_sets import TrainingSchedule
from speechtables.sources import filesystem
from speechtables.sources.keyed_table import KeyedTable
from speechtables.sources.named_files import write_files
from speechtables.sources.tables import (
    filter_accepted,
    read_table,
    write_with_quarantine,
    write_table,
)
from speechtables.sources.text_files import (
    read_transcript_files,
    write_transcript_files,
)
from speechtables.sources.wav import located
from speechtables.workspace import materialize, new_scratch_path

# The archive's main train/test split.
TRAIN_SET = "sets/train.tsv"
TEST_SET = "sets/test.tsv"

_EXAMPLE_SCHEMA = "tsv_path string, line_id bigint, wav_path string, labels array<int>, input_length bigint"


def ingest_transcript_files(
    spark: SparkSession, data_dir: str, tsv_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Read the TSV files under ``tsv_dir`` with their text intact, and validate each line against the clips.

    Valid and quarantined lines are written to ``output_dir/lines``.
    """
    output_dir = output_dir or new_scratch_path(spark, "transcripts")
    lines = training_sets.validate_lines(
        read_transcript_files(spark, tsv_dir), read_table(spark, data_dir, "clips")
    )
    stored = write_with_quarantine(lines, f"{output_dir}/lines")
    return stored.select(
        "tsv_path",
        "wav_path",
        "sentence",
        F.coalesce("problem", F.lit("ok")).alias("status"),
    )


def asr_prepare_training_set(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    train_set: str = TRAIN_SET,
    eval_set: str = TEST_SET,
    own_vocabulary: bool = True,
) -> DataFrame:
    """Build a vocabulary and cleaned, label-encoded examples from the training and evaluation sets.

    Writes to ``output_dir``: ``examples`` (partitioned by split), ``vocab.json``, ``lines`` (valid and
    quarantined) and ``literal_delimiters`` (sentences whose literal '|' is encoded as a space). If
    ``own_vocabulary`` is false, the stock vocabulary is used.
    """
    train, evaluation = (
        _read_data_sets(spark, data_dir, name) for name in (train_set, eval_set)
    )
    clips = read_table(spark, data_dir, "clips")
    return _prepare_examples(
        _union_splits(train, evaluation), clips, own_vocabulary, output_dir
    )


def prepare_training_files(
    spark: SparkSession,
    data_dir: str,
    train_tsv: str,
    eval_tsv: str,
    *,
    output_dir: str | None = None,
    own_vocabulary: bool = True,
) -> DataFrame:
    """Like :func:`asr_prepare_training_set`, for two TSV files with the columns ``path`` and ``sentence``."""
    lines = _union_splits(
        read_transcript_files(spark, train_tsv), read_transcript_files(spark, eval_tsv)
    )
    lines_with_ids = lines.withColumn("line_id", F.monotonically_increasing_id())
    return _prepare_examples(
        lines_with_ids, read_table(spark, data_dir, "clips"), own_vocabulary, output_dir
    )


def asr_prepare_sweep(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Prepare every fine-tuning run with the stock vocabulary, and return its data set sizes and step schedule.

    Writes ``examples`` (a table keyed by data set) and ``settings/run-ID.json`` to ``output_dir``.
    A rerun with the same ``output_dir`` encodes only the data sets that are not stored yet.
    """
    output_dir = output_dir or new_scratch_path(spark, "sweep")
    runs = _read_training_runs(spark, data_dir)
    schedule = TrainingSchedule()
    examples = KeyedTable(
        spark, f"{output_dir}/examples", _EXAMPLE_SCHEMA, ["tsv_path"]
    )
    required_sets = training_sets.get_run_data_sets(runs).select("tsv_path")
    pending_sets = required_sets.subtract(examples.read().select("tsv_path").distinct())
    lines = lookup_join(
        read_table(spark, data_dir, "transcripts", spread=True),
        pending_sets,
        ["tsv_path"],
        "left_semi",
    )
    valid_lines = training_sets.get_valid_lines(
        lines, read_table(spark, data_dir, "clips")
    )
    examples.replace(training_sets.encode_sentences(valid_lines, STOCK_VOCABULARY))

    plans = materialize(
        training_sets.build_run_plans(runs, examples.read(), STOCK_VOCABULARY, schedule)
    )
    schedule_columns = {name: F.lit(value) for name, value in asdict(schedule).items()}
    settings = runs.join(plans, "run_id").withColumns(schedule_columns)
    files = settings.select(
        F.format_string("run-%s.json", "run_id"), F.to_json(F.struct(*settings.columns))
    )
    write_files(files.toDF("name", "content"), f"{output_dir}/settings")
    return plans


def char_vocabulary(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build each fine-tuning run's vocabulary from its two data sets, and write ``output_dir/run-ID/vocab.json``."""
    output_dir = output_dir or new_scratch_path(spark, "vocabularies")
    transcripts = read_table(spark, data_dir, "transcripts", spread=True)
    vocabularies = materialize(
        training_sets.build_run_vocabularies(
            _read_training_runs(spark, data_dir), transcripts
        )
    )
    token_to_id = F.map_from_arrays(
        "tokens", F.sequence(F.lit(0), F.size("tokens") - 1)
    )
    files = vocabularies.select(
        F.format_string("run-%s/vocab.json", "run_id"), F.to_json(token_to_id)
    )
    write_files(files.toDF("name", "content"), output_dir)
    return vocabularies.select(
        "run_id", F.explode(token_to_id).alias("token", "token_id")
    )


def char_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count characters per data set, flagging those removed by cleaning or missing from the stock vocabulary."""
    return training_sets.count_characters(
        read_table(spark, data_dir, "transcripts", spread=True), STOCK_VOCABULARY
    )


def decoder_vocabulary(
    spark: SparkSession,
    data_dir: str,
    *,
    data_sets: Sequence[str] = (TRAIN_SET, TEST_SET),
) -> DataFrame:
    """Build the lower-cased label list for decoding with a language model, and flag token collisions."""
    return training_sets.build_decoder_labels(
        _read_data_sets(spark, data_dir, *data_sets)
    )


def label_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all transcripts with the stock vocabulary to reveal out-of-vocabulary characters."""
    lines = read_table(spark, data_dir, "transcripts", spread=True).dropna(
        subset="sentence"
    )
    labels = F.col("labels")
    return training_sets.encode_sentences(lines, STOCK_VOCABULARY).select(
        "line_id",
        labels,
        STOCK_VOCABULARY.decode(labels).alias("decoded"),
        STOCK_VOCABULARY.count_unknown(labels).alias("n_unknown"),
    )


def length_batch_plan(
    spark: SparkSession, data_dir: str, *, batch_size: int = TrainingSchedule.batch_size
) -> DataFrame:
    """Group each training set into batches of similar audio length, and compute the padding per batch."""
    train_paths = read_table(spark, data_dir, "eval_runs").select(
        F.col("train_tsv").alias("tsv_path")
    )
    lines = lookup_join(
        read_table(spark, data_dir, "transcripts"),
        train_paths,
        ["tsv_path"],
        "left_semi",
    )
    examples = training_sets.get_valid_lines(
        lines, read_table(spark, data_dir, "clips")
    )
    batched = training_sets.batch_by_length(
        examples.select("tsv_path", "line_id", "input_length"), batch_size
    )
    return training_sets.summarize_batches(batched)


def padded_label_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    train_set: str = TRAIN_SET,
    batch_size: int = TrainingSchedule.batch_size,
) -> DataFrame:
    """Collate a training set into length-grouped batches with padded labels, written to ``output_dir/batches``."""
    output_dir = output_dir or new_scratch_path(spark, "batches")
    examples = training_sets.get_valid_lines(
        _read_data_sets(spark, data_dir, train_set),
        read_table(spark, data_dir, "clips"),
    )
    batched = training_sets.encode_sentences(
        training_sets.batch_by_length(examples, batch_size), STOCK_VOCABULARY
    )
    batches = training_sets.pad_batches(
        batched, ["tsv_path", "batch_no"], "input_length"
    )
    columns = ("line_id", "wav_path", "batch_no", "slot", "labels", "input_padding")
    return write_table(batches.select(*columns), f"{output_dir}/batches").drop(
        "wav_path"
    )


def asr_audio_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tier: str = HAND_TEXT_TIER,
    batch_size: int = TrainingSchedule.batch_size,
) -> DataFrame:
    """Collate manually transcribed regions into batches of normalised, padded audio with masks and padded labels.

    Writes ``output_dir/batches`` and quarantines transcripts without usable audio in ``output_dir/transcripts``.
    Batches are planned from lengths alone, and samples are written by the task that decodes them.
    """
    output_dir = output_dir or new_scratch_path(spark, "batches")
    recordings = located(read_table(spark, data_dir, "recordings"))
    texts = get_tier_texts(read_table(spark, data_dir, "annotations"), tier)
    lengths = audio.model_lengths(
        recordings.join(texts.select("rec_id").distinct(), "rec_id")
    )

    def ms_to_sample(time_col: str) -> Column:
        """Convert ms to a clamped sample index. Clamping the time first avoids overflow without changing the result."""
        return F.least(
            F.least(time_col, "n_file_samples") * SAMPLES_PER_MS, "n_file_samples"
        )

    has_audio = F.col("n_file_samples").isNotNull()
    regions = lookup_join(texts, lengths, ["rec_id"], "left")
    regions = regions.withColumn(
        "n_samples",
        F.when(has_audio, ms_to_sample("end_ms") - ms_to_sample("start_ms")),
    )
    problem = F.coalesce(
        "problem",
        F.when(~has_audio, "no_audio").when(F.col("n_samples") == 0, "past_the_end"),
    )
    valid = filter_accepted(
        write_with_quarantine(
            regions.withColumn("problem", problem), f"{output_dir}/transcripts"
        )
    )

    batch_plan = training_sets.plan_audio_batches(
        valid.drop("n_file_samples"), STOCK_VOCABULARY, batch_size
    )
    batches = training_sets.with_padded_audio(
        audio.model_inputs(recordings, batch_plan)
    )
    columns = (
        *REGION_KEYS,
        "annotation",
        "batch_no",
        "slot",
        "n_samples",
        "input_values",
        "attention_mask",
        "labels",
    )
    return write_table(batches.select(*columns), f"{output_dir}/batches")


def training_size_ladder(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    seed: int = 0,
    percents: Sequence[int] = (1, 5, 10, 20, 40, 60, 80, 100),
) -> DataFrame:
    """Sample nested random subsets of the training set, and write each as ``output_dir/share-PCT.tsv``."""
    output_dir = output_dir or new_scratch_path(spark, "subsets")
    lines = _read_data_sets(spark, data_dir, TRAIN_SET).dropna(
        subset=["wav_path", "sentence"]
    )
    subsets = materialize(
        sampling.assign_nested_subsets(lines, "line_id", seed, percents)
    )
    subset_lines = subsets.withColumn("pct", F.explode(F.lit(list(percents)))).filter(
        F.col("smallest_pct") <= F.col("pct")
    )
    write_transcript_files(
        subset_lines, F.format_string("share-%s.tsv", "pct"), output_dir
    )
    return subsets.select("line_id", "smallest_pct")


def cross_validation_splits(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    n_folds: int = 10,
    test_pct: int = 20,
    train_pct: int = 1,
) -> DataFrame:
    """Split the transcribed clips independently per fold, and write ``output_dir/fold-N-SPLIT.tsv``.

    All lines of a clip go to the same split. ``train_pct`` is the percentage of non-test clips used for training.
    """
    output_dir = output_dir or new_scratch_path(spark, "folds")
    lines = _read_data_sets(spark, data_dir, TRAIN_SET, TEST_SET).dropna(
        subset=["wav_path", "sentence"]
    )
    paths = lines.select("wav_path").distinct()
    folds = materialize(
        sampling.repeated_splits(paths, "wav_path", n_folds, test_pct, train_pct)
    )
    fold_lines = lookup_join(
        lines, folds.filter(F.col("split") != "spare"), ["wav_path"]
    )
    write_transcript_files(
        fold_lines, F.format_string("fold-%s-%s.tsv", "fold", "split"), output_dir
    )
    return folds


def _read_data_sets(spark: SparkSession, data_dir: str, *tsv_paths: str) -> DataFrame:
    return read_table(spark, data_dir, "transcripts").filter(
        F.col("tsv_path").isin(*tsv_paths)
    )


def _read_training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_finished_runs(read_table(spark, data_dir, "eval_runs")).dropna(
        subset="train_tsv"
    )


def _union_splits(train: DataFrame, evaluation: DataFrame) -> DataFrame:
    return train.withColumn("split", F.lit("train")).union(
        evaluation.withColumn("split", F.lit("eval"))
    )


def _prepare_examples(
    lines: DataFrame, clips: DataFrame, own_vocabulary: bool, output_dir: str | None
) -> DataFrame:
    spark = lines.sparkSession
    output_dir = output_dir or new_scratch_path(spark, "examples")
    valid_lines = filter_accepted(
        write_with_quarantine(
            training_sets.validate_lines(lines, clips), f"{output_dir}/lines"
        )
    )
    write_table(
        valid_lines.filter(F.col("sentence").contains(WORD_DELIMITER)),
        f"{output_dir}/literal_delimiters",
    )
    vocabulary = (
        training_sets.build_vocabulary(valid_lines)
        if own_vocabulary
        else STOCK_VOCABULARY
    )
    filesystem.write_text(spark, f"{output_dir}/vocab.json", vocabulary.to_json())
    examples = write_table(
        training_sets.encode_sentences(valid_lines, vocabulary),
        f"{output_dir}/examples",
        ["split"],
    )
    return examples.select("line_id", "split", "sentence", "labels", "input_length")
