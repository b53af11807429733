"""Validate training clips and label them with the language in their path: ``clips/LANG/NAME.wav``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechtables.functions.numbers import (
    EMBEDDING_WIDTH,
    is_valid_vector,
    coalesce_zero,
)
from speechtables.functions.timing import clip_seconds

CLIP_FOLDER = "clips"


def validate_clips(
    clips: DataFrame, embedding_width: int = EMBEDDING_WIDTH
) -> DataFrame:
    """Add ``lang`` and ``problem``, the reason a clip is invalid (null for a valid clip).

    A clip with an invalid path is flagged 'misplaced', 'hidden' or 'not_wav' and has a null language. Otherwise,
    a clip with an invalid embedding is flagged 'bad_embedding'.
    """
    parts = F.split("wav_path", "/")
    folder, lang, file_name = (F.get(parts, index) for index in range(3))
    path_problem = (
        F.when(
            (F.size(parts) != 3)
            | (folder != CLIP_FOLDER)
            | F.array_contains(parts, ""),
            "misplaced",
        )
        .when(file_name.startswith("."), "hidden")
        .when(~file_name.endswith(".wav"), "not_wav")
    )
    return clips.withColumns(
        {
            "lang": F.when(path_problem.isNull(), lang),
            "problem": path_problem.when(
                ~is_valid_vector(F.col("embedding"), embedding_width), "bad_embedding"
            ),
        }
    )


def get_labelled_clips(
    clips: DataFrame, embedding_width: int = EMBEDDING_WIDTH
) -> DataFrame:
    """Return the valid clips with their ``lang``."""
    return (
        validate_clips(clips, embedding_width)
        .filter(F.col("problem").isNull())
        .drop("problem")
    )


def compute_language_weights(labelled_clips: DataFrame) -> DataFrame:
    """Return each language's clip count, seconds of audio, and the per-clip ``weight`` that balances the languages."""
    lang_stats = labelled_clips.groupBy("lang").agg(
        F.count("*").alias("n_clips"),
        coalesce_zero(F.sum(clip_seconds())).alias("audio_seconds"),
    )
    return lang_stats.withColumn(
        "weight", lang_stats.select(F.avg("n_clips")).scalar() / F.col("n_clips")
    )
