"""Jobs that add the speech, language and text tiers to an annotation store.

The store is located at ``store_dir``. If it does not exist, it is initialised from the archive's ``annotations``.
Each stage writes a ``status`` table with the outcome for each recording alongside its output rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from speechtables.functions.timing import Rounding
from speechtables.operators import tier_reports
from speechtables.operators.inference import ModelLoader
from speechtables.operators.speech import SpeechRule
from speechtables.operators.stages import (
    Stage,
    annotation_store,
    audio_language_stage,
    language_stage,
    run_stage,
    speech_stage,
    text_stage,
)
from speechtables.operators.tiers import (
    ENGLISH,
    HAND_LANGUAGE_TIER,
    LANGUAGE_TIER,
    SPEECH_TIER,
    TEXT_TIER,
    on_tier,
)
from speechtables.plans.decoding import build_decoder
from speechtables.plans.languages import load_or_train_classifier
from speechtables.plans.sidecars import write_sidecars
from speechtables.sources.keyed_table import KeyedTable
from speechtables.sources.tables import read_table
from speechtables.sources.text_files import read_vocabulary
from speechtables.workspace import new_scratch_path


def vad_annotate_new(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    tier: str = SPEECH_TIER,
    overwrite: bool = False,
    onset: float = SpeechRule.onset,
    offset: float = SpeechRule.offset,
    min_pause_ms: int = 0,
    min_speech_ms: int = 0,
    pad_ms: int = 0,
    rounding: Rounding = "truncate",
) -> DataFrame:
    """Add a speech tier to every scored recording that lacks one, and return the new regions.

    See :class:`SpeechRule` for the thresholds and durations. A recording without speech gets an empty tier.
    """
    rule = SpeechRule(
        onset, offset, min_pause_ms, min_speech_ms, rounding, pad_ms=pad_ms
    )
    stage = speech_stage(read_table(spark, data_dir, "vad_scores"), rule, tier)
    store = _open_store(spark, data_dir, store_dir)
    return run_stage(
        store, read_table(spark, data_dir, "recordings"), stage, overwrite=overwrite
    ).added


def vad_annotate_overwrite(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Rerun speech detection with times rounded half to even, and return the full updated store."""
    store = _open_store(spark, data_dir, store_dir)
    vad_annotate_new(
        spark, data_dir, store_dir=store.path, overwrite=True, rounding="half_even"
    )
    return store.read()


def sli_annotate_new(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    classifier_dir: str | None = None,
    source_tier: str = SPEECH_TIER,
    tier: str = LANGUAGE_TIER,
    overwrite: bool = False,
    remove_source: bool = False,
    encoder: ModelLoader | None = None,
) -> DataFrame:
    """Add a language tier to every recording that has speech regions but no language tier; return the new labels.

    If ``classifier_dir`` is not set, a classifier is first trained on the archive's clips. Region embeddings are
    pooled from the stored windows, or computed from the audio if ``encoder`` is given. Regions without an embedding
    are left unlabelled and listed in the stage's ``unannotated`` table.
    """
    classifier = load_or_train_classifier(spark, data_dir, classifier_dir)
    store = _open_store(spark, data_dir, store_dir)
    recordings = read_table(spark, data_dir, "recordings")
    if encoder is None:
        stage = language_stage(
            read_table(spark, data_dir, "sli_windows"), classifier, source_tier, tier
        )
    else:
        stage = audio_language_stage(
            recordings.dropna(subset="audio"), encoder, classifier, source_tier, tier
        )
    return run_stage(
        store, recordings, stage, overwrite=overwrite, remove_source=remove_source
    ).added


def sli_annotate_overwrite(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    classifier_dir: str | None = None,
    overwrite: bool = True,
    remove_source: bool = True,
) -> DataFrame:
    """Relabel all speech regions, remove the source speech tiers, and return the full updated store."""
    store = _open_store(spark, data_dir, store_dir)
    options = {"overwrite": overwrite, "remove_source": remove_source}
    sli_annotate_new(
        spark, data_dir, store_dir=store.path, classifier_dir=classifier_dir, **options
    )
    return store.read()


def asr_annotate_new(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    region_tier: str = LANGUAGE_TIER,
    region_pattern: str = ENGLISH,
    tier: str = TEXT_TIER,
    overwrite: bool = False,
    vocabulary_file: str | None = None,
    model_file: str | None = None,
) -> DataFrame:
    """Add a text tier to every recording that has a language tier but no text tier, and return the new rows.

    Each region whose label matches ``region_pattern`` gets a row; only those labelled exactly 'eng' are transcribed.
    Decoding is greedy unless ``model_file`` names one of the archive's language models to use for beam search.
    """
    logits = read_table(spark, data_dir, "asr_logits")
    vocabulary = read_vocabulary(spark, vocabulary_file)
    decoder = build_decoder(spark, data_dir, model_file)
    stage = text_stage(
        logits,
        region_tier,
        tier,
        pattern=region_pattern,
        vocabulary=vocabulary,
        decoder=decoder,
    )
    store = _open_store(spark, data_dir, store_dir)
    return run_stage(
        store, read_table(spark, data_dir, "recordings"), stage, overwrite=overwrite
    ).added


def asr_annotate_overwrite(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    region_tier: str = HAND_LANGUAGE_TIER,
    region_pattern: str = f"^{ENGLISH}",
) -> DataFrame:
    """Rerun transcription using the manual language labels, and return all text tiers in the updated store."""
    store = _open_store(spark, data_dir, store_dir)
    region_options = {"region_tier": region_tier, "region_pattern": region_pattern}
    asr_annotate_new(
        spark, data_dir, store_dir=store.path, overwrite=True, **region_options
    )
    return store.read().filter(on_tier(TEXT_TIER))


def annotate_end_to_end(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    classifier_dir: str | None = None,
) -> DataFrame:
    """Build all three tiers from scratch for every scored recording; return the regions with language and text.

    Writes the ``store`` and ``sidecars`` (one file per annotated recording) under ``output_dir``, along with the
    trained ``classifier`` if ``classifier_dir`` is not set.
    """
    output_dir = output_dir or new_scratch_path(spark, "annotation")
    store = annotation_store(spark, f"{output_dir}/store")
    recordings = read_table(spark, data_dir, "recordings")
    for stage in _iter_stages(
        spark, data_dir, classifier_dir, f"{output_dir}/classifier"
    ):
        run_stage(store, recordings, stage, run_name="end-to-end")
    annotations = store.read()
    write_sidecars(annotations, recordings, f"{output_dir}/sidecars")
    return tier_reports.get_machine_regions(annotations)


def annotate_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    run_name: str,
    *,
    classifier_dir: str | None = None,
    n_stages: int = 3,
) -> DataFrame:
    """Run the first ``n_stages`` stages without overwriting, and return the status of each recording and stage.

    Rerunning with the same ``output_dir`` and ``run_name`` resumes after the last completed stage.
    """
    store = _open_store(spark, data_dir, f"{output_dir}/store")
    recordings = read_table(spark, data_dir, "recordings")
    stages = islice(
        _iter_stages(spark, data_dir, classifier_dir, f"{output_dir}/classifier"),
        n_stages,
    )
    return reduce(
        DataFrame.union,
        (
            run_stage(store, recordings, stage, run_name=run_name).status
            for stage in stages
        ),
    )


def annotate_resume(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Complete a partially annotated archive by stopping after speech detection and then resuming the run."""
    output_dir = output_dir or new_scratch_path(spark, "annotation")
    annotate_archive(spark, data_dir, output_dir, "completion", n_stages=1)
    return annotate_archive(spark, data_dir, output_dir, "completion")


def stage_work_plan(
    spark: SparkSession, data_dir: str, *, region_pattern: str = ENGLISH
) -> DataFrame:
    """Return a dry-run report of whether each stage would run, be skipped or be blocked for each recording."""
    recordings, annotations = (
        read_table(spark, data_dir, name) for name in ("recordings", "annotations")
    )
    return tier_reports.build_work_plan(recordings, annotations, region_pattern)


def _open_store(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> KeyedTable:
    store = annotation_store(spark, store_dir or new_scratch_path(spark, "store"))
    store.initialise(read_table(spark, data_dir, "annotations"))
    return store


def _iter_stages(
    spark: SparkSession, data_dir: str, classifier_dir: str | None, train_into: str
) -> Iterator[Stage]:
    """Lazily build and yield the speech, language and text stages, in that order."""
    yield speech_stage(read_table(spark, data_dir, "vad_scores"))
    classifier = load_or_train_classifier(spark, data_dir, classifier_dir, train_into)
    yield language_stage(read_table(spark, data_dir, "sli_windows"), classifier)
    yield text_stage(read_table(spark, data_dir, "asr_logits"))
