"""Jobs that decode and score the recogniser's stored logits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechtables.functions.text import clean_transcript
from speechtables.functions.vocabulary import STOCK_VOCABULARY
from speechtables.kernels.lattice import BeamConfig
from speechtables.operators import decoding, evaluation
from speechtables.operators.beam_search import BeamDecoder
from speechtables.operators.intervals import REGION_KEYS
from speechtables.operators.partitioning import lookup_join, prefilter_by_keys
from speechtables.operators.rescoring import FusionWeights
from speechtables.operators.stages import Decoder
from speechtables.operators.tiers import (
    ENGLISH,
    HAND_LANGUAGE_TIER,
    HAND_TEXT_TIER,
    LANGUAGE_TIER,
    get_labelled_regions,
    get_tier_texts,
)
from speechtables.plans.language_models import DECODER_MODEL, load_bigram_model
from speechtables.sources.tables import read_table
from speechtables.workspace import materialize


def ctc_word_timings(
    spark: SparkSession, data_dir: str, *, max_gap_frames: int = 10
) -> DataFrame:
    """Decode whole recordings into words with timestamps and confidence scores, for use as an audio search index."""
    return decoding.decode_timed_words(
        read_table(spark, data_dir, "asr_logits"), STOCK_VOCABULARY, max_gap_frames
    )


def ctc_transcript_loss(
    spark: SparkSession, data_dir: str, *, tier: str = HAND_TEXT_TIER
) -> DataFrame:
    """Compute the CTC loss of every manual transcript. A high loss suggests mistyped or misaligned text."""
    transcripts = materialize(
        get_tier_texts(read_table(spark, data_dir, "annotations"), tier)
    )
    logits = _read_transcript_logits(spark, data_dir, transcripts)
    return decoding.compute_ctc_losses(
        _filter_regions_with_logits(transcripts, logits), logits, STOCK_VOCABULARY
    )


def ctc_beam_search_lm(
    spark: SparkSession,
    data_dir: str,
    *,
    region_tier: str = LANGUAGE_TIER,
    model_file: str = DECODER_MODEL,
    beam_width: int = BeamConfig.width,
    lm_weight: float = FusionWeights.lm_weight,
    word_bonus: float = FusionWeights.word_bonus,
) -> DataFrame:
    """Transcribe the English regions of recordings that have logits, using beam search with a bigram language model.

    A region with no frames gets an empty transcription.
    """
    logits = read_table(spark, data_dir, "asr_logits")
    english_regions = get_labelled_regions(
        read_table(spark, data_dir, "annotations"), region_tier, ENGLISH
    )
    regions = materialize(_filter_regions_with_logits(english_regions, logits))
    decoder = BeamDecoder(
        load_bigram_model(spark, data_dir, model_file),
        FusionWeights(lm_weight, word_bonus),
        BeamConfig(beam_width),
    )
    return regions.join(
        decoder(regions, logits, STOCK_VOCABULARY), list(REGION_KEYS), "left"
    ).fillna("", "transcription")


def ctc_decoder_comparison(
    spark: SparkSession, data_dir: str, *, model_file: str = DECODER_MODEL
) -> DataFrame:
    """Compare the error rates of greedy decoding and language-model beam search on the manual English transcripts.

    All transcripts of recordings with logits are scored, after removing punctuation that the recogniser cannot emit.
    Transcripts with no frames are counted in ``n_missing``, and all their words count as errors.
    """
    english_transcripts = _read_english_transcripts(spark, data_dir).withColumn(
        "sentence", clean_transcript(F.col("annotation"))
    )
    logits = _read_transcript_logits(spark, data_dir, english_transcripts)
    transcripts = materialize(_filter_regions_with_logits(english_transcripts, logits))
    regions = transcripts.select(*REGION_KEYS).distinct()

    def build_pairs(decoder_name: str, lm_file: str | None) -> DataFrame:
        hypotheses = build_decoder(spark, data_dir, lm_file)(
            regions, logits, STOCK_VOCABULARY
        ).select(*REGION_KEYS, "transcription")
        return transcripts.join(hypotheses, list(REGION_KEYS), "left").withColumn(
            "decoder", F.lit(decoder_name)
        )

    pairs = build_pairs("greedy", None).union(build_pairs("beam_lm", model_file))
    return evaluation.compute_error_rates(evaluation.with_words(pairs), ["decoder"])


def build_decoder(
    spark: SparkSession, data_dir: str, model_file: str | None
) -> Decoder:
    """Return a beam search decoder using the archive's language model ``model_file``, or a greedy decoder if unset."""
    return (
        BeamDecoder(load_bigram_model(spark, data_dir, model_file))
        if model_file
        else decoding.greedy_transcripts
    )


def _read_english_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    annotations = read_table(spark, data_dir, "annotations")
    english_regions = get_labelled_regions(annotations, HAND_LANGUAGE_TIER, ENGLISH)
    return materialize(
        lookup_join(
            get_tier_texts(annotations, HAND_TEXT_TIER),
            english_regions,
            REGION_KEYS,
            "left_semi",
        )
    )


def _filter_regions_with_logits(regions: DataFrame, logits: DataFrame) -> DataFrame:
    return lookup_join(
        regions, logits.select("rec_id").distinct(), ["rec_id"], "left_semi"
    )


def _read_transcript_logits(
    spark: SparkSession, data_dir: str, transcripts: DataFrame
) -> DataFrame:
    """Read logits prefiltered to transcribed recordings. Few have manual transcripts, so this drops most rows."""
    return prefilter_by_keys(
        read_table(spark, data_dir, "asr_logits"),
        transcripts.select("rec_id").distinct(),
        "rec_id",
    )
