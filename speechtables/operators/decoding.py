"""Decode the recogniser's frame logits into text and timed words, and compute the CTC training loss."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speechtables.functions.numbers import argmax, is_finite, is_valid_vector
from speechtables.functions.text import clean_transcript
from speechtables.functions.timing import LOGIT_FRAME_MS, floor_to
from speechtables.functions.vocabulary import Vocabulary
from speechtables.kernels import ctc
from speechtables.operators.intervals import (
    BUCKET_MS,
    CELL_MS,
    REGION_KEYS,
    get_key_bounds,
    explode_into_cells,
)
from speechtables.operators.ordering import merge_segments, with_preceding_aggregates
from speechtables.operators.partitioning import repartition_and_sort
from speechtables.workspace import materialize

_TRANSCRIPT_KEY = (*REGION_KEYS, "text_id")
_LIKELIHOOD_SCHEMA = "rec_id bigint, start_ms bigint, end_ms bigint, text_id bigint, n_frames bigint, log_likelihood double"


def frame_start_ms() -> Column:
    """Return the start time of frame ``frame_idx`` in milliseconds."""
    return F.col("frame_idx") * LOGIT_FRAME_MS


def get_valid_frames(logits: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Keep the rows with one finite logit per token, and add the argmax ``token``; ties go to the lowest id."""
    valid_frames = logits.filter(is_valid_vector(F.col("logits"), len(vocabulary)))
    return valid_frames.withColumn("token", argmax(F.col("logits")))


def bucket_frames(frames: DataFrame, value_col: str) -> DataFrame:
    """Collect the sorted, distinct ``frames`` per recording and time ``cell``, each with its ``value_col``.

    A cell holds at most 200 frames. Map-side aggregation groups the frames before the shuffle and also
    deduplicates them.
    """
    cell = floor_to(frame_start_ms(), CELL_MS).alias("cell")
    return frames.groupBy("rec_id", cell).agg(
        F.sort_array(F.collect_set(F.struct("frame_idx", value_col))).alias("frames")
    )


def get_region_chunks(
    regions: DataFrame, cells: DataFrame, bounds: DataFrame
) -> DataFrame:
    """Return the ``frames`` that start inside each region, per cell. ``bounds`` gives the time range of the cells."""
    start, end = F.col("start_ms"), F.col("end_ms")
    frames_in_region = F.filter(
        "frames",
        lambda frame: (frame["frame_idx"] * LOGIT_FRAME_MS).between(start, end - 1),
    )
    return (
        explode_into_cells(regions, bounds, start, end)
        .join(cells.hint("merge"), ["rec_id", "cell"])
        .withColumn("frames", frames_in_region)
    )


def get_logit_chunks(
    regions: DataFrame, logits: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return the ``logits`` per region and cell, flattened into one array in frame order."""
    cells = bucket_frames(get_valid_frames(logits, vocabulary), "logits")
    chunks = get_region_chunks(regions, cells, get_key_bounds(logits, frame_start_ms()))
    return chunks.select(
        *regions.columns, "cell", F.flatten("frames.logits").alias("logits")
    )


def to_token_chunks(chunks: DataFrame) -> DataFrame:
    """Reduce each chunk from :func:`get_region_chunks` to its frame count and its ``tokens`` with repeats collapsed."""
    tokens = chunks.select(*REGION_KEYS, "cell", F.col("frames.token").alias("tokens"))
    return tokens.withColumns(
        {"n_frames": F.size("tokens"), "tokens": _collapse_repeats(F.col("tokens"))}
    )


def decode_token_chunks(chunks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Aggregate each region's chunks from :func:`to_token_chunks` into ``n_frames`` and a ``transcription``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("cell", "tokens")))
    return (
        chunks.groupBy(*REGION_KEYS)
        .agg(
            F.sum("n_frames").alias("n_frames"),
            F.flatten(sorted_chunks["tokens"]).alias("tokens"),
        )
        .filter(F.col("n_frames") > 0)
        .select(
            *REGION_KEYS,
            "n_frames",
            decode_ctc_path(F.col("tokens"), vocabulary).alias("transcription"),
        )
    )


def greedy_transcripts(
    regions: DataFrame, logits: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return the best-path ``transcription`` of each distinct region that has frames."""
    cells = bucket_frames(get_valid_frames(logits, vocabulary), "token")
    chunks = get_region_chunks(
        regions.select(*REGION_KEYS), cells, get_key_bounds(logits, frame_start_ms())
    )
    return decode_token_chunks(to_token_chunks(chunks), vocabulary)


def decode_ctc_path(tokens: Column, vocabulary: Vocabulary) -> Column:
    """Decode per-frame tokens to text: collapse repeats, drop blanks, and trim leading and trailing spaces."""
    return vocabulary.decode(_collapse_repeats(tokens))


def _collapse_repeats(tokens: Column) -> Column:
    return F.filter(
        tokens, lambda token, index: ~token.eqNullSafe(F.get(tokens, index - 1))
    )


def decode_timed_words(
    logits: DataFrame, vocabulary: Vocabulary, max_gap_frames: int
) -> DataFrame:
    """Decode whole recordings into words with timestamps and the mean probability of their frames.

    A word ends at a space, or when the next token starts more than ``max_gap_frames`` after the previous one.
    """
    frame_idx = F.col("frame_idx")
    token = F.col("token")
    is_non_blank = token != vocabulary.blank_id
    is_letter = ~token.isin(vocabulary.blank_id, vocabulary.space_id)
    softmax_denominator = F.aggregate(
        "logits", F.lit(0.0), lambda acc, logit: acc + F.exp(logit - F.col("top"))
    )
    predictions = get_valid_frames(logits, vocabulary).withColumn(
        "top", F.array_max("logits").cast("double")
    )
    # Materialize the predictions: the ordered pass reads them twice, and they are much smaller than the logits.
    predictions = materialize(
        predictions.select(
            "rec_id",
            frame_idx,
            token,
            F.when(is_letter, 1 / softmax_denominator).alias("probability"),
        )
    )
    frames = predictions.distinct().withColumn(
        "bucket", floor_to(frame_start_ms(), BUCKET_MS)
    )
    # Pack the frame index and token into one integer, so the maximum over preceding rows identifies the latest frame.
    vocab_size = len(vocabulary)
    packed = frame_idx * vocab_size + token
    frames = with_preceding_aggregates(
        frames,
        ["rec_id"],
        ["frame_idx"],
        maxima={"previous": packed, "last_spoken": F.when(is_non_blank, packed)},
    )
    starts_token = ~token.eqNullSafe(F.pmod("previous", F.lit(vocab_size)))
    follows_space = F.col("last_spoken").isNull() | (
        F.pmod("last_spoken", F.lit(vocab_size)) == vocabulary.space_id
    )
    follows_pause = F.col("last_spoken") < (frame_idx - max_gap_frames) * vocab_size
    letters = frames.filter(is_letter).withColumns(
        {
            "last_frame": frame_idx,
            "n_frames": F.lit(1),
            "word": F.when(starts_token, vocabulary.spell(token)),
        }
    )
    aggregations = {
        "last_frame": F.max("last_frame"),
        "n_frames": F.sum("n_frames"),
        "probability": F.sum("probability"),
        "word": F.array_join(
            F.sort_array(F.collect_list(F.struct("frame_idx", "word")))["word"], ""
        ),
    }
    words = merge_segments(
        letters,
        ["rec_id"],
        "frame_idx",
        follows_space | (starts_token & follows_pause),
        aggregations,
    )
    return words.select(
        "rec_id",
        frame_start_ms().alias("start_ms"),
        ((F.col("last_frame") + 1) * LOGIT_FRAME_MS).alias("end_ms"),
        "word",
        (F.col("probability") / F.col("n_frames")).alias("confidence"),
    )


def compute_ctc_losses(
    transcripts: DataFrame, logits: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Compute the per-label CTC loss of each distinct timed ``annotation``; null if it has no frames or no alignment.

    A transcript's frames are streamed through its task in chunks, so they need not fit in memory.
    """
    labelled = transcripts.withColumn(
        "labels", vocabulary.encode(clean_transcript(F.col("annotation")))
    )
    labelled = labelled.withColumn("text_id", F.xxhash64("annotation"))
    # Shuffle the labels only once, in a header row whose null cell sorts before the transcript's chunks.
    header_rows = labelled.select(
        *_TRANSCRIPT_KEY, "labels", F.array().cast("array<float>").alias("logits")
    )
    chunks = get_logit_chunks(labelled.select(*_TRANSCRIPT_KEY), logits, vocabulary)
    likelihoods = repartition_and_sort(
        chunks.unionByName(header_rows, allowMissingColumns=True),
        _TRANSCRIPT_KEY,
        "cell",
    ).mapInArrow(
        partial(_compute_log_likelihoods, vocabulary.blank_id, len(vocabulary)),
        _LIKELIHOOD_SCHEMA,
    )
    is_alignable = (F.col("n_frames") > 0) & is_finite(F.col("log_likelihood"))
    return labelled.join(likelihoods, list(_TRANSCRIPT_KEY)).select(
        *REGION_KEYS,
        "annotation",
        F.size("labels").alias("n_labels"),
        F.col("n_frames").cast("int"),
        F.when(
            is_alignable,
            -F.col("log_likelihood") / F.greatest(F.size("labels"), F.lit(1)),
        ).alias("ctc_loss"),
    )


def _compute_log_likelihoods(
    blank_id: int, n_tokens: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Advance each transcript's trellis over its chunks. A batch's last transcript may continue in the next batch."""

    def emit_results(trellises: dict[tuple, ctc.Trellis]) -> Iterator[pa.RecordBatch]:
        rows = [
            (*key, trellis.n_frames, trellis.log_likelihood)
            for key, trellis in trellises.items()
        ]
        if rows:
            yield pa.record_batch(
                list(map(list, zip(*rows))),
                [*_TRANSCRIPT_KEY, "n_frames", "log_likelihood"],
            )

    pending: dict[tuple, ctc.Trellis] = {}
    for batch in filter(len, batches):
        keys = list(zip(*(batch[name].to_pylist() for name in _TRANSCRIPT_KEY)))
        first_rows = [
            next(rows) for _, rows in groupby(range(len(keys)), keys.__getitem__)
        ]
        trellises = pending
        for row in first_rows:
            if keys[row] not in trellises:
                trellises[keys[row]] = ctc.Trellis(
                    batch["labels"][row].values.to_numpy(), blank_id
                )
        frame_offsets = np.cumsum(
            [0, *batch["logits"].value_lengths().to_numpy() // n_tokens]
        )
        log_probs = ctc.log_softmax(
            batch["logits"].flatten().to_numpy().reshape(-1, n_tokens)
        )
        ctc.advance(
            [trellises[keys[row]] for row in first_rows],
            log_probs,
            frame_offsets[[*first_rows, -1]],
        )
        pending = {keys[-1]: trellises.pop(keys[-1])}
        yield from emit_results(trellises)
    yield from emit_results(pending)
