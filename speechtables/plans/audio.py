"""Jobs that process raw audio. Unreadable files are quarantined with a reason instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speechtables.functions.paths import escape_path
from speechtables.functions.timing import LANGUAGE_PAD_MS, MODEL_RATE, clip_seconds
from speechtables.kernels import stand_ins
from speechtables.operators import audio, inference
from speechtables.operators.inference import ModelLoader
from speechtables.operators.intervals import REGION_KEYS
from speechtables.operators.sidecars import sidecar_names
from speechtables.operators.tiers import (
    ENGLISH,
    LANGUAGE_TIER,
    SPEECH_TIER,
    as_tier,
    create_tier_markers,
    label_matches,
    get_tier_regions,
)
from speechtables.sources import eaf_writer
from speechtables.sources.named_files import file_size
from speechtables.sources.tables import (
    filter_accepted,
    read_table,
    write_with_quarantine,
    write_table,
)
from speechtables.sources.wav import located, read_wav_folder, unpacked
from speechtables.workspace import materialize, new_scratch_path


def wav_format_audit(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Catalogue the format of every audio file, and flag those that are invalid or need resampling.

    Writes ``catalogue`` and ``rates`` (file count and total seconds per sample rate) under ``output_dir``.
    """
    output_dir = output_dir or new_scratch_path(spark, "formats")
    formats = audio.wav_formats(read_table(spark, data_dir, "recordings")).select(
        "rec_id",
        F.coalesce("problem", F.lit("ok")).alias("status"),
        "sample_rate",
        "n_channels",
        "bits",
        "n_samples",
        (F.col("sample_rate") != MODEL_RATE).alias("needs_resampling"),
    )
    catalogue = write_table(formats, f"{output_dir}/catalogue")
    by_rate = catalogue.filter(F.col("status") == "ok").groupBy("sample_rate")
    rate_summary = by_rate.agg(
        F.count("*").alias("n_files"), F.sum(clip_seconds()).alias("seconds")
    )
    write_table(rate_summary, f"{output_dir}/rates")
    return catalogue


def wav_decode_frames(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Decode the corpus into 20 ms frames, so that no row holds a whole recording, and return per-frame energy.

    The table ``output_dir/frames`` also stores each frame's samples, packed as little-endian 32-bit floats.
    """
    output_dir = output_dir or new_scratch_path(spark, "frames")
    frames = audio.audio_frames(
        read_table(spark, data_dir, "recordings", spread=True), with_samples=True
    )
    valid_frames = filter_accepted(
        write_with_quarantine(frames, f"{output_dir}/frames")
    )
    return valid_frames.select(
        "rec_id", "frame_idx", "start_ms", "n_samples", "peak", "energy_db"
    )


def audio_resample_16k(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Resample every recording to the 16 kHz that the models expect, and return one row per second of audio.

    The table ``output_dir/audio`` stores the samples packed as little-endian 32-bit floats.
    """
    output_dir = output_dir or new_scratch_path(spark, "resampled")
    chunks = audio.model_rate_seconds(
        read_table(spark, data_dir, "recordings", spread=True)
    )
    return filter_accepted(
        write_with_quarantine(chunks, f"{output_dir}/audio")
    ).withColumn("samples", unpacked(F.col("samples")))


def region_audio_clips(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tier: str = SPEECH_TIER,
    pad_ms: int = LANGUAGE_PAD_MS,
) -> DataFrame:
    """Extract a left-padded clip for each speech region, and return its position and checksum.

    The table ``output_dir/clips`` also stores each clip as WAV data.
    """
    output_dir = output_dir or new_scratch_path(spark, "clips")
    regions = get_tier_regions(read_table(spark, data_dir, "annotations"), tier)
    clips = audio.cut_clips(read_table(spark, data_dir, "recordings"), regions, pad_ms)
    return filter_accepted(write_with_quarantine(clips, f"{output_dir}/clips")).drop(
        "wav"
    )


def region_model_inputs(
    spark: SparkSession,
    data_dir: str,
    *,
    region_tier: str = LANGUAGE_TIER,
    region_pattern: str = ENGLISH,
) -> DataFrame:
    """Extract the regions matching ``region_pattern`` as 16 kHz excerpts, normalised for the recogniser."""
    labels = read_table(spark, data_dir, "annotations").filter(
        label_matches(region_pattern)
    )
    excerpts = audio.model_inputs(
        read_table(spark, data_dir, "recordings"), get_tier_regions(labels, region_tier)
    )
    n_samples = F.size("input_values").cast("bigint").alias("n_samples")
    return excerpts.filter(F.col("problem").isNull()).select(
        *REGION_KEYS, n_samples, "input_values"
    )


def audio_batch_embed(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    encoder: ModelLoader = stand_ins.mean_spectrum,
    resample: bool = False,
) -> DataFrame:
    """Run an encoder on every file and write ``output_dir/embeddings``. The default encoder is a mean spectrum.

    If ``resample`` is set, audio is first resampled to 16 kHz. ``n_blocks`` counts a file's full 512-sample blocks.
    """
    output_dir = output_dir or new_scratch_path(spark, "embeddings")
    recordings = read_table(spark, data_dir, "recordings", spread=True)
    embeddings = inference.file_embeddings(recordings, encoder, resample=resample)
    valid_embeddings = filter_accepted(
        write_with_quarantine(embeddings, f"{output_dir}/embeddings")
    )
    return valid_embeddings.select(
        "rec_id",
        F.floor(F.col("n_samples") / stand_ins.SPECTRUM_BLOCK).alias("n_blocks"),
        "embedding",
    )


def region_audio_embed(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    encoder: ModelLoader = stand_ins.mean_spectrum,
    tier: str = SPEECH_TIER,
    pad_ms: int = LANGUAGE_PAD_MS,
) -> DataFrame:
    """Run an encoder on each speech region's left-padded 16 kHz audio and write ``output_dir/regions``.

    This requires a pass over the audio but, unlike window pooling, excludes any audio after the region's end.
    """
    output_dir = output_dir or new_scratch_path(spark, "embeddings")
    regions = get_tier_regions(read_table(spark, data_dir, "annotations"), tier)
    embeddings = inference.excerpt_embeddings(
        read_table(spark, data_dir, "recordings"), regions, encoder, pad_ms
    )
    return filter_accepted(write_with_quarantine(embeddings, f"{output_dir}/regions"))


def vad_annotate_audio(
    spark: SparkSession,
    data_dir: str,
    *,
    sidecar_dir: str | None = None,
    output_dir: str | None = None,
    speech_model: ModelLoader | None = None,
    tier: str = SPEECH_TIER,
) -> DataFrame:
    """Detect speech regions in the archive's audio and write them to new sidecars, like :func:`annotate_wav_folder`."""
    output_dir = output_dir or new_scratch_path(spark, "speech")
    recordings = located(read_table(spark, data_dir, "recordings"))
    relative_path = escape_path(F.col("wav_path"))
    sidecar_dir = sidecar_dir or f"{output_dir}/sidecars"
    return _write_speech_sidecars(
        recordings, relative_path, sidecar_dir, output_dir, speech_model, tier
    )


def annotate_wav_folder(
    spark: SparkSession,
    wav_dir: str,
    *,
    sidecar_dir: str | None = None,
    output_dir: str | None = None,
    speech_model: ModelLoader | None = None,
    tier: str = SPEECH_TIER,
) -> DataFrame:
    """Write a sidecar with the detected speech regions for every WAV file that lacks one, and return those regions.

    Sidecars are written next to the audio, or under ``sidecar_dir``; existing ones are never modified. To update
    those as well, use :func:`speechtables.plans.folders.update_speech_sidecars`.
    ``speech_model`` takes 16 kHz audio and returns a probability per 20 ms frame; if it is not set, detection is
    energy-based. The frame scores and quarantined rows are written to ``output_dir/scores``.
    """
    output_dir = output_dir or new_scratch_path(spark, "speech")
    recordings = read_wav_folder(spark, wav_dir)
    relative_path = F.col("relative_path")
    return _write_speech_sidecars(
        recordings,
        relative_path,
        sidecar_dir or wav_dir,
        output_dir,
        speech_model,
        tier,
    )


def _write_speech_sidecars(
    recordings: DataFrame,
    relative_path: Column,
    sidecar_dir: str,
    output_dir: str,
    speech_model: ModelLoader | None,
    tier: str,
) -> DataFrame:
    files = sidecar_names(recordings, relative_path)
    pending = materialize(
        files.filter(
            file_size(recordings.sparkSession, sidecar_dir, F.col("name")).isNull()
        )
    )
    scores = inference.frame_scores(
        recordings.join(pending.select("rec_id"), "rec_id", "left_semi"), speech_model
    )
    scores = filter_accepted(write_with_quarantine(scores, f"{output_dir}/scores"))
    regions = write_table(
        as_tier(inference.scored_speech(scores), tier), f"{output_dir}/regions"
    )
    readable_files = pending.join(scores.select("rec_id").distinct(), "rec_id")
    eaf_writer.write_documents(
        regions.union(create_tier_markers(pending, tier)),
        eaf_writer.with_new_outline(readable_files),
        sidecar_dir,
    )
    return regions
