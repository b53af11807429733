"""Jobs that count n-grams, build and repair language models, and score text with them."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechtables.functions.paths import escape_path
from speechtables.operators import language_model
from speechtables.operators.backoff import evaluate_models
from speechtables.operators.language_model import BigramModel, with_corpus_words
from speechtables.plans.training import TEST_SET
from speechtables.sources import arpa, filesystem
from speechtables.sources.tables import read_table, write_table
from speechtables.sources.text_files import (
    read_lines,
    read_numbered_lines,
    read_transcript_files,
    write_lines,
)
from speechtables.workspace import materialize, new_scratch_path

DECODER_MODEL = "lm/main.arpa"

MAX_MASS_ERROR = 1e-6

_log = logging.getLogger(__name__)


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigrams and bigrams in the text corpus, including sentence boundary tokens."""
    return language_model.count_ngram_frequencies(_read_corpus(spark, data_dir))


def approx_distinct_ngrams(
    spark: SparkSession, data_dir: str, *, max_order: int = 5
) -> DataFrame:
    """Estimate the distinct n-gram count for each order, to size a language model before building it."""
    return language_model.sketch_ngrams(_read_corpus(spark, data_dir), max_order)


def lm_build_bigram(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate a Kneser-Ney bigram model from the text corpus, validate it, and return its entries.

    Writes the model to ``output_dir`` as both the ``entries`` table and ``bigram.arpa``. ``report.json`` records
    the discounts and the largest deviation of the probability mass from 1.
    """
    return _build_model(_read_corpus(spark, data_dir), output_dir)


def build_bigram_from_files(
    spark: SparkSession, text_path: str, *, output_dir: str | None = None
) -> DataFrame:
    """Like :func:`lm_build_bigram`, but read a text file or directory with one sentence per line."""
    return _build_model(
        with_corpus_words(read_lines(spark, text_path), "line_text"), output_dir
    )


def lm_score_sentences(
    spark: SparkSession, data_dir: str, *, model_file: str = DECODER_MODEL
) -> DataFrame:
    """Score every corpus sentence with a stored back-off bigram model."""
    model = load_bigram_model(spark, data_dir, model_file)
    return model.score_sentences(
        _read_corpus(spark, data_dir), ["file_path", "line_no"]
    )


def lm_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a bigram model from the text corpus and compute its perplexity on each transcript dataset."""
    model = language_model.estimate_bigram_model(_read_corpus(spark, data_dir)).model
    sentences = with_corpus_words(
        read_table(spark, data_dir, "transcripts", spread=True), "sentence"
    )
    return model.perplexity(sentences, ["tsv_path"])


def arpa_import(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse the ARPA files into ``output_dir/ngrams`` and write malformed lines to ``output_dir/quarantine``."""
    output_dir = output_dir or new_scratch_path(spark, "ngrams")
    lines = _read_lm_lines(spark, data_dir, ".arpa", spread=True)
    parsed = arpa.parse_lines(lines)
    write_table(
        parsed.dropna(subset="problem").select(*lines.columns, "problem"),
        f"{output_dir}/quarantine",
    )
    return write_table(
        arpa.deduplicate_entries(parsed).drop("n_lines"), f"{output_dir}/ngrams"
    )


def arpa_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the ARPA files for header count mismatches, duplicate entries and missing contexts before decoding."""
    return arpa.check_orders(_read_lm_lines(spark, data_dir, ".arpa", spread=True))


def arpa_add_end_token(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Add the end-of-sentence unigram required by decoders, and write every model to ``output_dir``."""
    return _repair_arpa_lines(
        _read_lm_lines(spark, data_dir, ".arpa"),
        output_dir or new_scratch_path(spark, "models"),
    )


def repair_arpa_files(
    spark: SparkSession, arpa_path: str, output_dir: str
) -> DataFrame:
    """Like :func:`arpa_add_end_token`, but read an ARPA file or directory. ``output_dir`` must not exist."""
    if filesystem.exists(spark, output_dir):
        raise FileExistsError(
            f"{output_dir} exists; repaired models never replace other files."
        )
    return _repair_arpa_lines(read_numbered_lines(spark, arpa_path), output_dir)


def arpa_evaluate_models(
    spark: SparkSession, data_dir: str, *, test_set: str = TEST_SET
) -> DataFrame:
    """Evaluate every ARPA model at its full order on the transcripts in ``test_set``."""
    transcripts = read_table(spark, data_dir, "transcripts").filter(
        F.col("tsv_path") == test_set
    )
    return _evaluate_arpa_lines(
        _read_lm_lines(spark, data_dir, ".arpa", spread=True), transcripts
    )


def evaluate_arpa_files(
    spark: SparkSession, arpa_path: str, tsv_path: str
) -> DataFrame:
    """Like :func:`arpa_evaluate_models`, but read an ARPA file or directory and a transcript TSV file."""
    return _evaluate_arpa_lines(
        read_numbered_lines(spark, arpa_path), read_transcript_files(spark, tsv_path)
    )


def load_bigram_model(
    spark: SparkSession, data_dir: str, model_file: str
) -> BigramModel:
    """Load an ARPA file from the archive as a bigram model, raising ``ValueError`` for higher-order models.

    The decoder model is a bigram model by definition, so its higher-order entries are ignored with a warning.
    """
    lines = read_table(spark, data_dir, "lm_lines").filter(
        F.col("file_path") == model_file
    )
    entries = arpa.deduplicate_entries(arpa.parse_lines(lines)).select(
        "n", "ngram", "log10_prob", "backoff"
    )
    entries = materialize(entries, ["n"])
    if not entries.filter(F.col("n") > 2).isEmpty():
        if model_file != DECODER_MODEL:
            raise ValueError(
                f"{model_file} is no bigram model. Use arpa_evaluate_models to score with higher orders."
            )
        _log.warning(
            "%s has stray entries of more than two words, which are not used.",
            model_file,
        )
    return BigramModel.from_entries(entries)


def _evaluate_arpa_lines(lines: DataFrame, transcripts: DataFrame) -> DataFrame:
    return evaluate_models(
        arpa.deduplicate_entries(arpa.parse_lines(lines)),
        with_corpus_words(transcripts, "sentence"),
    )


def _read_lm_lines(
    spark: SparkSession, data_dir: str, extension: str, *, spread: bool = False
) -> DataFrame:
    return read_table(spark, data_dir, "lm_lines", spread=spread).filter(
        F.col("file_path").endswith(extension)
    )


def _read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_corpus_words(
        _read_lm_lines(spark, data_dir, ".txt", spread=True), "line_text"
    )


def _build_model(sentences: DataFrame, output_dir: str | None) -> DataFrame:
    spark = sentences.sparkSession
    output_dir = output_dir or new_scratch_path(spark, "bigram")
    estimate = language_model.estimate_bigram_model(sentences)
    for order, discounts in estimate.discounts.items():
        if discounts.is_fallback:
            _log.warning(
                "The %d-gram counts allow no estimate of the discounts; using %s.",
                order,
                discounts.amounts,
            )

    entries = write_table(estimate.model.entries(), f"{output_dir}/entries", ["n"])
    mass_error = BigramModel.from_entries(entries).largest_mass_error()
    if mass_error > MAX_MASS_ERROR:
        raise ArithmeticError(
            f"The model's probabilities miss a sum of 1 by {mass_error}."
        )
    arpa.write_model(entries, estimate.sizes, output_dir, "bigram.arpa")
    discounts = {order: asdict(value) for order, value in estimate.discounts.items()}
    report = {
        "entries": estimate.sizes,
        "discounts": discounts,
        "largest_mass_error": mass_error,
    }
    filesystem.write_text(
        spark, f"{output_dir}/report.json", json.dumps(report, indent=2)
    )
    return entries


def _repair_arpa_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    repaired = materialize(arpa.add_end_token(lines))
    write_lines(
        repaired.withColumn("name", escape_path(F.col("file_path"))), output_dir
    )
    return repaired
