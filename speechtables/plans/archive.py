"""Jobs that ingest raw files into an archive folder. Existing tables are never overwritten."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speechtables.functions.timing import SCORE_FRAME_SAMPLES
from speechtables.kernels import stand_ins
from speechtables.operators import inference
from speechtables.operators.clips import CLIP_FOLDER
from speechtables.operators.inference import ModelLoader
from speechtables.operators.partitioning import lookup_join
from speechtables.operators.sidecars import sidecar_paths
from speechtables.operators.speech import SpeechRule, speech_regions
from speechtables.plans.decoding import build_decoder
from speechtables.plans.sidecars import eaf_import
from speechtables.sources.eaf import decoded, read_eaf_folder
from speechtables.sources.named_files import with_content
from speechtables.sources.tables import (
    filter_accepted,
    read_table,
    write_archive_table,
    write_with_quarantine,
)
from speechtables.sources.text_files import (
    read_numbered_lines,
    read_transcript_files,
    read_vocabulary,
)
from speechtables.sources.wav import located, read_wav_folder
from speechtables.workspace import materialize

# Merge speech regions across pauses shorter than this so that the recogniser receives whole utterances.
RECOGNISED_PAUSE_MS = 250

# Exceeds the maximum possible duration of a WAV file.
_WHOLE_FILE_MS = 2**42


def import_recordings(spark: SparkSession, wav_dir: str, data_dir: str) -> DataFrame:
    """Create ``recordings``, ``eaf_files`` and ``annotations`` from a folder of WAV files and their sidecars.

    Invalid sidecars are listed under ``data_dir/imports/sidecars``.
    """
    files = with_content(read_wav_folder(spark, wav_dir), "wav_path", "audio")
    with_metadata = files.withColumns(
        {"wav_path": F.col("relative_path"), "added_at": F.current_timestamp()}
    )
    top_folder = F.nullif(F.regexp_extract("wav_path", "^([^/]*)/", 1), F.lit(""))
    recordings = write_archive_table(
        with_metadata.withColumn("collection_name", top_folder), data_dir, "recordings"
    )

    eaf_files = read_eaf_folder(spark, wav_dir).withColumn(
        "xml_text", decoded(F.col("xml_text"))
    )
    write_archive_table(eaf_files, data_dir, "eaf_files")
    annotations = eaf_import(spark, data_dir, output_dir=f"{data_dir}/imports/sidecars")
    write_archive_table(
        lookup_join(annotations, sidecar_paths(recordings), ["eaf_path"]),
        data_dir,
        "annotations",
    )
    return recordings.drop("audio")


def import_clips(
    spark: SparkSession,
    clips_dir: str,
    data_dir: str,
    *,
    encoder: ModelLoader = stand_ins.mean_spectrum,
) -> DataFrame:
    """Create ``clips`` from a folder with one subfolder per language by running the encoder on 16 kHz audio.

    An unreadable file produces a row with no embedding, which is later quarantined during training.
    """
    files = read_wav_folder(spark, clips_dir)
    clips = inference.file_embeddings(files, encoder, resample=True).join(
        _build_clip_paths(files), "rec_id"
    )
    return write_archive_table(
        clips.withColumnRenamed("rec_id", "clip_id"), data_dir, "clips"
    )


def import_model_outputs(
    spark: SparkSession,
    data_dir: str,
    speech_model: ModelLoader,
    encoder: ModelLoader,
    recogniser: ModelLoader,
) -> DataFrame:
    """Run the given models to create ``vad_scores``, ``sli_windows`` and ``asr_logits``; return the unreadable files.

    The recogniser is the most expensive model, so it runs only on detected speech.
    """
    recordings = located(read_table(spark, data_dir, "recordings"))

    def write_valid_rows(df: DataFrame, table_name: str) -> DataFrame:
        return write_archive_table(
            df.filter(F.col("problem").isNull()), data_dir, table_name
        )

    raw_scores = materialize(
        inference.speech_scores(recordings, speech_model, SCORE_FRAME_SAMPLES)
    )
    scores = write_valid_rows(
        raw_scores.dropna(subset="frame_idx").withColumn(
            "scored_at", F.current_timestamp()
        ),
        "vad_scores",
    )
    write_valid_rows(inference.window_embeddings(recordings, encoder), "sli_windows")
    utterances = speech_regions(scores, SpeechRule(min_pause_ms=RECOGNISED_PAUSE_MS))
    write_valid_rows(
        inference.region_logits(recordings, utterances, recogniser), "asr_logits"
    )
    return raw_scores.select("rec_id", "problem").dropna()


def import_transcripts(spark: SparkSession, tsv_dir: str, data_dir: str) -> DataFrame:
    """Create ``transcripts`` from a folder of TSV files. The file ``x.tsv`` becomes the dataset ``sets/x.tsv``."""
    lines = read_transcript_files(spark, tsv_dir).withColumns(
        {
            "line_id": F.monotonically_increasing_id(),
            "tsv_path": _prefix_path("sets", "tsv_path"),
        }
    )
    return write_archive_table(lines, data_dir, "transcripts")


def import_texts(spark: SparkSession, text_dir: str, data_dir: str) -> DataFrame:
    """Create ``lm_lines`` from a folder of .txt and .arpa files. The file ``x.arpa`` becomes ``lm/x.arpa``."""
    lines = read_numbered_lines(spark, text_dir).withColumn(
        "file_path", _prefix_path("lm", "file_path")
    )
    return write_archive_table(lines, data_dir, "lm_lines")


def transcribe_test_set(
    spark: SparkSession,
    clips_dir: str,
    data_dir: str,
    run_id: int,
    model_name: str,
    recogniser: ModelLoader,
    test_set: str,
    *,
    train_set: str | None = None,
    vocabulary_file: str | None = None,
    model_file: str | None = None,
) -> DataFrame:
    """Transcribe a dataset's clips with the given recogniser and append the run to ``eval_runs`` and ``hypotheses``.

    ``model_file`` names one of the archive's language models to use for beam search. The logits and the quarantine
    for unreadable clips are written under ``data_dir/imports/run-ID``, so a run ID cannot be reused.
    """
    vocabulary = read_vocabulary(spark, vocabulary_file)
    decoder = build_decoder(spark, data_dir, model_file)
    files = read_wav_folder(spark, clips_dir)
    lines = read_table(spark, data_dir, "transcripts").filter(
        F.col("tsv_path") == test_set
    )
    test_clips = materialize(
        _build_clip_paths(files).join(lines.select("wav_path").distinct(), "wav_path")
    )

    regions = test_clips.withColumns(
        {"start_ms": F.lit(0).cast("bigint"), "end_ms": F.lit(_WHOLE_FILE_MS)}
    )
    logits = write_with_quarantine(
        inference.region_logits(files, regions, recogniser),
        f"{data_dir}/imports/run-{run_id}",
    )
    hypotheses = decoder(regions, filter_accepted(logits), vocabulary).join(
        test_clips, "rec_id"
    )
    metadata_columns = {
        "run_id": F.lit(run_id),
        "hyp_id": F.xxhash64(F.lit(run_id), "wav_path"),
        "decoded_at": F.current_timestamp(),
    }
    all_hypotheses = write_archive_table(
        hypotheses.withColumns(metadata_columns), data_dir, "hypotheses", append=True
    )

    run_metadata = {
        "model_path": model_name,
        "model_lm": bool(model_file),
        "train_tsv": train_set,
        "test_tsv": test_set,
    }
    run_df = (
        spark.range(run_id, run_id + 1)
        .toDF("run_id")
        .withColumns({name: F.lit(value) for name, value in run_metadata.items()})
    )
    write_archive_table(run_df, data_dir, "eval_runs", append=True)
    return all_hypotheses.filter(F.col("run_id") == run_id)


def _build_clip_paths(files: DataFrame) -> DataFrame:
    return files.select(
        "rec_id", _prefix_path(CLIP_FOLDER, "relative_path").alias("wav_path")
    )


def _prefix_path(folder: str, path: str) -> Column:
    return F.concat(F.lit(f"{folder}/"), path)
