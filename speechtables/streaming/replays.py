"""Replay archived data through a streaming job and return its final table.

The job stores its checkpoint and tables in ``output_dir``. To process files added to ``output_dir/deliveries``
later, start the same job on that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from speechtables.operators.evaluation import get_evaluation_lines
from speechtables.operators.speech import SpeechRule
from speechtables.operators.tiers import ENGLISH, LANGUAGE_TIER, get_labelled_regions
from speechtables.plans.languages import load_or_train_classifier
from speechtables.sources.tables import read_table
from speechtables.streaming.recognition import (
    RegionTranscripts,
    RunErrorRates,
    WindowLanguages,
)
from speechtables.streaming.scores import (
    HysteresisRegions,
    ScoringProgress,
    SpeechRegions,
)
from speechtables.streaming.sidecars import SidecarAnnotations
from speechtables.workspace import new_scratch_path

DEFAULT_DELIVERIES = 2


def stream_speech_regions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    n_deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Incrementally update speech regions and their peak scores from a stream of frame scores."""
    return SpeechRegions(spark, output_dir or new_scratch_path(spark, "stream")).replay(
        data_dir, n_deliveries
    )


def stream_hysteresis_regions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    n_deliveries: int = DEFAULT_DELIVERIES,
    onset: float = 0.7,
    offset: float = 0.3,
) -> DataFrame:
    """Detect speech in a score stream with hysteresis thresholding, updating regions when late frames arrive."""
    job = HysteresisRegions(
        spark,
        output_dir or new_scratch_path(spark, "stream"),
        SpeechRule(onset, offset),
    )
    return job.replay(data_dir, n_deliveries)


def stream_scoring_progress(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    n_deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Track how much audio the VAD model has scored per hour, and how much of it is speech."""
    return ScoringProgress(
        spark, output_dir or new_scratch_path(spark, "stream")
    ).replay(data_dir, n_deliveries)


def stream_window_languages(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    n_deliveries: int = DEFAULT_DELIVERIES,
    classifier_dir: str | None = None,
) -> DataFrame:
    """Predict the language of each encoder window as it arrives, using a saved classifier."""
    classifier = load_or_train_classifier(spark, data_dir, classifier_dir)
    return WindowLanguages(
        spark, output_dir or new_scratch_path(spark, "stream"), classifier
    ).replay(data_dir, n_deliveries)


def stream_region_transcripts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    n_deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Transcribe the stored English regions from a stream of ASR frames."""
    english_regions = get_labelled_regions(
        read_table(spark, data_dir, "annotations"), LANGUAGE_TIER, ENGLISH
    )
    return RegionTranscripts(
        spark, output_dir or new_scratch_path(spark, "stream"), english_regions
    ).replay(data_dir, n_deliveries)


def stream_run_error_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    n_deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Track each run's word error rate as its transcriptions arrive; retries replace earlier attempts."""
    lines = get_evaluation_lines(
        read_table(spark, data_dir, "eval_runs"),
        read_table(spark, data_dir, "transcripts", spread=True),
    )
    return RunErrorRates(
        spark, output_dir or new_scratch_path(spark, "stream"), lines
    ).replay(data_dir, n_deliveries)


def stream_sidecar_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    n_deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Keep an annotations table in sync with the sidecar files as they are saved."""
    return SidecarAnnotations(
        spark, output_dir or new_scratch_path(spark, "stream")
    ).replay(data_dir, n_deliveries)
