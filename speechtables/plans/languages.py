"""Jobs that prepare training clips, fit the language classifier and run its experiments."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechtables.functions.timing import LANGUAGE_PAD_MS
from speechtables.kernels import stand_ins
from speechtables.operators import inference, sampling
from speechtables.operators.clips import (
    get_labelled_clips,
    compute_language_weights,
    validate_clips,
)
from speechtables.operators.few_shot import ALL_CLIPS, score_replicates
from speechtables.operators.inference import ModelLoader
from speechtables.operators.intervals import REGION_KEYS
from speechtables.operators.languages import (
    MAX_ITERATIONS,
    LanguageClassifier,
    pool_windows,
)
from speechtables.operators.partitioning import lookup_join
from speechtables.operators.statistics import classification_report
from speechtables.operators.tiers import (
    HAND_LANGUAGE_TIER,
    LANGUAGE_TIER,
    SPEECH_TIER,
    as_tier,
    on_tier,
    get_tier_regions,
    get_tier_texts,
)
from speechtables.sources import filesystem
from speechtables.sources.tables import (
    filter_accepted,
    read_table,
    write_with_quarantine,
    write_table,
)
from speechtables.sources.text_files import write_result_csv
from speechtables.sources.wav import read_wav_folder
from speechtables.workspace import materialize, new_scratch_path

# Few-shot study defaults: training clips per language, and the percentage of clips held out for testing.
FEW_SHOT_SIZES = (1, 5, 10, 25, 50)
TEST_PCT = 20


def clip_label_scan(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Label clips by directory name, write them to ``output_dir/clips``, and return their validation status."""
    output_dir = output_dir or new_scratch_path(spark, "clips")
    clips = write_with_quarantine(
        validate_clips(read_table(spark, data_dir, "clips")), f"{output_dir}/clips"
    )
    return clips.select(
        "clip_id", "lang", F.coalesce("problem", F.lit("ok")).alias("status")
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the clip distribution across languages and the balanced class weights."""
    return compute_language_weights(_read_labelled_clips(spark, data_dir))


def clip_holdout_split(
    spark: SparkSession, data_dir: str, *, seed: int = 0, test_pct: int = TEST_PCT
) -> DataFrame:
    """Assign valid clips to 'train' or 'test' using a reproducible random split with exact sizes."""
    clips = materialize(_read_labelled_clips(spark, data_dir).select("clip_id", "lang"))
    return sampling.holdout_split(clips, "clip_id", seed, test_pct)


def clip_kshot_samples(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = 0,
    ks: Sequence[int] = FEW_SHOT_SIZES,
) -> DataFrame:
    """Sample k clips per language for each few-shot size; ``clip_ids`` is null if a language has too few."""
    samples = sampling.sample_per_class(
        _read_labelled_clips(spark, data_dir), "clip_id", "lang", seed, ks
    )
    return samples.withColumnRenamed("ids", "clip_ids")


def clip_seeded_shuffle(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Shuffle valid clips reproducibly and write them to ``output_dir/clips`` in that order."""
    output_dir = output_dir or new_scratch_path(spark, "shuffle")
    clips = _read_labelled_clips(spark, data_dir).select("clip_id", "lang", "embedding")
    shuffled = write_table(
        clips.orderBy(*sampling.shuffle_order("clip_id", seed)), f"{output_dir}/clips"
    )
    return sampling.shuffle_rows(
        shuffled.drop("embedding"), "clip_id", [seed], shuffled.count()
    ).drop("seed")


def region_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tier: str = SPEECH_TIER,
) -> DataFrame:
    """Mean-pool the window embeddings overlapping each speech region and write them to ``output_dir/regions``."""
    output_dir = output_dir or new_scratch_path(spark, "embeddings")
    windows = read_table(spark, data_dir, "sli_windows")
    regions = get_tier_regions(read_table(spark, data_dir, "annotations"), tier)
    matched_regions = materialize(
        lookup_join(
            regions, windows.select("rec_id").distinct(), ["rec_id"], "left_semi"
        )
    )
    return write_table(pool_windows(matched_regions, windows), f"{output_dir}/regions")


def sli_train_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    classifier_dir: str | None = None,
    max_iter: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train the classifier on all valid clips, save it, and return the saved model's predictions for those clips.

    Invalid clips are listed in ``classifier_dir/quarantine``.
    """
    classifier_dir = classifier_dir or new_scratch_path(spark, "classifier")
    validated = validate_clips(read_table(spark, data_dir, "clips")).select(
        "clip_id", "wav_path", "problem"
    )
    write_table(validated.dropna(subset="problem"), f"{classifier_dir}/quarantine")
    clips = _read_labelled_clips(spark, data_dir)
    classifier = LanguageClassifier.fit(clips, max_iter=max_iter).save(
        spark, classifier_dir
    )
    return classifier.predict(clips).select(
        "clip_id", "lang", "predicted_lang", "probability"
    )


def sli_balanced_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    max_iter: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit the class-balanced classifier on all valid clips and return its coefficients.

    Writes the iteration count and convergence status to ``output_dir/fit.json``.
    """
    output_dir = output_dir or new_scratch_path(spark, "fit")
    classifier = LanguageClassifier.fit(
        _read_labelled_clips(spark, data_dir), balanced=True, max_iter=max_iter
    )
    filesystem.write_text(spark, f"{output_dir}/fit.json", json.dumps(classifier.facts))
    return classifier.coefficients(spark)


def sli_holdout_predictions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Train a class-balanced classifier on 80% of the clips and predict the rest.

    Writes per-language precision, recall, F1 and support, plus the weighted F1, to ``output_dir/report``.
    """
    output_dir = output_dir or new_scratch_path(spark, "holdout")
    split = materialize(clip_holdout_split(spark, data_dir, seed=seed))
    clips = (
        read_table(spark, data_dir, "clips")
        .select("clip_id", "embedding")
        .join(split, "clip_id")
    )
    is_test = F.col("split") == "test"
    classifier = LanguageClassifier.fit(clips.filter(~is_test), balanced=True).save(
        spark, f"{output_dir}/classifier"
    )
    predictions = classifier.predict(clips.filter(is_test)).select(
        *split.columns, "predicted_lang"
    )
    saved_predictions = write_table(predictions, f"{output_dir}/predictions")
    report = classification_report(
        saved_predictions, ["split"], "lang", "predicted_lang"
    )
    write_table(
        report.withColumn("weighted_f1", F.bround("weighted_f1", 3)),
        f"{output_dir}/report",
    )
    return saved_predictions.unionByName(
        split.filter(~is_test), allowMissingColumns=True
    )


def sli_kshot_experiment(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    n_replicates: int = 5000,
    ks: Sequence[int] = (*FEW_SHOT_SIZES, ALL_CLIPS),
) -> DataFrame:
    """Measure the held-out weighted F1 for k training clips per language (-1: all), over many random splits.

    Writes the labelled ``embeddings``, the ``scores`` table with convergence status, and ``f1.csv`` to ``output_dir``.
    ``short_replicates`` lists the cases that could not be scored because a language had too few clips.
    """
    output_dir = output_dir or new_scratch_path(spark, "few-shot")
    labelled_clips = _read_labelled_clips(spark, data_dir).select(
        "clip_id", "wav_path", "lang", "embedding"
    )
    clips = write_table(labelled_clips, f"{output_dir}/embeddings")
    scores = write_table(
        score_replicates(clips, n_replicates, ks, TEST_PCT), f"{output_dir}/scores"
    )
    write_result_csv(
        scores.select("i", "k", "f1"), output_dir, "f1.csv", F.struct("i", "k")
    )
    write_table(
        scores.filter(F.col("f1").isNull()).select("i", "k"),
        f"{output_dir}/short_replicates",
    )
    if n_unconverged := scores.filter(
        F.col("f1").isNotNull() & ~F.col("converged")
    ).count():
        logging.getLogger(__name__).warning(
            "%d fits did not converge; see %s/scores.", n_unconverged, output_dir
        )
    return scores.drop("converged")


def sli_annotate_audio(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    encoder: ModelLoader = stand_ins.mean_spectrum,
) -> DataFrame:
    """Train on the audio of the hand-labelled regions, then predict each speech region's language from its audio.

    Writes the ``classifier`` and new ``tiers`` to ``output_dir``, plus embeddings for the training ``clips`` and
    the ``regions``, each with a quarantine table. Recordings without a speech tier are listed in ``missing_tier``.
    If there are no training clips, no regions are labelled.
    """
    output_dir = output_dir or new_scratch_path(spark, "languages")
    recordings, annotations = (
        read_table(spark, data_dir, name) for name in ("recordings", "annotations")
    )
    speech_rec_ids = (
        annotations.filter(on_tier(SPEECH_TIER)).select("rec_id").distinct()
    )
    write_table(
        recordings.select("rec_id").join(speech_rec_ids, "rec_id", "left_anti"),
        f"{output_dir}/missing_tier",
    )

    def embed_regions(regions: DataFrame, pad_ms: int, name: str) -> DataFrame:
        embeddings = inference.excerpt_embeddings(recordings, regions, encoder, pad_ms)
        return filter_accepted(
            write_with_quarantine(
                _with_embedding_problem(embeddings), f"{output_dir}/{name}"
            )
        )

    labels = get_tier_texts(annotations, HAND_LANGUAGE_TIER).filter(
        F.col("annotation") != ""
    )
    clips = embed_regions(labels.select(*REGION_KEYS).distinct(), 0, "clips")
    regions = embed_regions(
        get_tier_regions(annotations, SPEECH_TIER), LANGUAGE_PAD_MS, "regions"
    )
    if clips.isEmpty():
        return write_table(annotations.limit(0), f"{output_dir}/tiers")
    training_clips = clips.join(
        labels.withColumnRenamed("annotation", "lang"), list(REGION_KEYS)
    )
    classifier = LanguageClassifier.fit(training_clips).save(
        spark, f"{output_dir}/classifier"
    )
    predictions = classifier.predict(regions).withColumnRenamed(
        "predicted_lang", "annotation"
    )
    return write_table(as_tier(predictions, LANGUAGE_TIER), f"{output_dir}/tiers")


def train_from_wav_clips(
    spark: SparkSession,
    clips_dir: str,
    classifier_dir: str,
    *,
    encoder: ModelLoader = stand_ins.mean_spectrum,
) -> DataFrame:
    """Train the classifier on WAV clips in one subdirectory per language, save it, and return its predictions.

    Writes the embeddings to ``classifier_dir/clips``, quarantining files that are misplaced, unreadable or too short.
    """
    files = read_wav_folder(spark, clips_dir)
    lang = F.nullif(
        F.regexp_extract("relative_path", r"^([^/]+)/[^./][^/]*\z", 1), F.lit("")
    )
    labels = files.select(
        "rec_id", F.col("relative_path").alias("wav_path"), lang.alias("lang")
    )
    encoded = _with_embedding_problem(
        inference.file_embeddings(files, encoder, resample=True)
    ).join(labels, "rec_id")
    problem = F.when(F.col("lang").isNull(), "misplaced").otherwise(F.col("problem"))
    clips = filter_accepted(
        write_with_quarantine(
            encoded.withColumn("problem", problem), f"{classifier_dir}/clips"
        )
    )
    classifier = LanguageClassifier.fit(clips).save(spark, classifier_dir)
    return classifier.predict(clips).select(
        "wav_path", "lang", "predicted_lang", "probability"
    )


def load_or_train_classifier(
    spark: SparkSession,
    data_dir: str,
    classifier_dir: str | None,
    train_into: str | None = None,
) -> LanguageClassifier:
    """Load an existing classifier from ``classifier_dir``, or train one on the archive's clips if it is None.

    A newly trained classifier is saved to ``train_into`` so that a restarted job can reuse it.
    """
    if classifier_dir is None:
        classifier_dir = train_into or new_scratch_path(spark, "classifier")
        if not LanguageClassifier.is_saved(spark, classifier_dir):
            LanguageClassifier.fit(_read_labelled_clips(spark, data_dir)).save(
                spark, classifier_dir
            )
    return LanguageClassifier.load(spark, classifier_dir)


def _with_embedding_problem(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "problem",
        F.coalesce("problem", F.when(F.col("embedding").isNull(), "no_embedding")),
    )


def _read_labelled_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_labelled_clips(read_table(spark, data_dir, "clips"))
