"""Beam search decoding with a language model that may be far too large to broadcast.

Decoding runs in two passes with a join between them. A beam search over each region's frames builds a word
lattice. The lattice's bigrams are scored against the model's tables, as for any sentence. A second pass then
finds the path with the best combined acoustic and language-model score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from speechtables.functions.vocabulary import Vocabulary
from speechtables.kernels import ctc, lattice
from speechtables.kernels.lattice import BeamConfig
from speechtables.operators.decoding import get_logit_chunks
from speechtables.operators.intervals import REGION_KEYS
from speechtables.operators.language_model import BigramModel
from speechtables.operators.partitioning import repartition_and_sort
from speechtables.operators.rescoring import FusionWeights

_REGION_FIELDS = dict.fromkeys(REGION_KEYS, pa.int64())
_ARC_SCHEMA = pa.schema(
    _REGION_FIELDS
    | dict.fromkeys(("arc_no", "origin", "target"), pa.int64())
    | {
        "previous": pa.string(),
        "word": pa.string(),
        "am_score": pa.float64(),
        "n_lost": pa.int32(),
    }
)
_TRANSCRIPTION_SCHEMA = pa.schema(_REGION_FIELDS | {"transcription": pa.string()})

_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class BeamDecoder:
    """Decodes a ``transcription`` for each distinct region that has frames."""

    model: BigramModel
    fusion: FusionWeights = FusionWeights()
    beam: BeamConfig = BeamConfig()

    def __call__(
        self, regions: DataFrame, logits: DataFrame, vocabulary: Vocabulary
    ) -> DataFrame:
        chunks = get_logit_chunks(regions.select(*REGION_KEYS), logits, vocabulary)
        arcs = repartition_and_sort(chunks, REGION_KEYS, "cell").mapInArrow(
            partial(_build_lattices, vocabulary, self.beam),
            from_arrow_schema(_ARC_SCHEMA),
        )
        # All out-of-vocabulary (OOV) words share one probability, which would reward merging two words into one. So an
        # OOV word counts once more for every word its hypothesis has lost relative to the most likely hypothesis.
        n_words = (
            F.when(F.col("word").isNull(), 0)
            .when(F.col("is_oov"), 1 + F.col("n_lost"))
            .otherwise(1)
        )
        score = self.fusion.total(
            F.col("am_score"), n_words * F.col("log10_prob"), n_words
        )
        scored_arcs = self.model.score_pairs(arcs).withColumn("score", score)
        scored_arcs = scored_arcs.select(
            *REGION_KEYS, "arc_no", "origin", "target", "word", "score"
        )
        return repartition_and_sort(scored_arcs, REGION_KEYS, "arc_no").mapInArrow(
            _decode_best_paths, from_arrow_schema(_TRANSCRIPTION_SCHEMA)
        )


def _build_lattices(
    vocabulary: Vocabulary, beam: BeamConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        (
            region,
            np.exp(
                ctc.log_softmax(logits.values.to_numpy().reshape(-1, len(vocabulary)))
            ),
        )
        for batch in batches
        for region, logits in zip(_iter_rows(batch, REGION_KEYS), batch["logits"])
        if len(logits)
    )
    arcs = (
        (*region, arc_no, *arc)
        for region, region_chunks in groupby(chunks, key=lambda chunk: chunk[0])
        for arc_no, arc in enumerate(
            lattice.build_arcs(
                lattice.search_segment_hypotheses(
                    (probs for _, probs in region_chunks), vocabulary, beam
                )
            )
        )
    )
    return _to_record_batches(arcs, _ARC_SCHEMA)


def _decode_best_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    columns = (*REGION_KEYS, "origin", "target", "word", "score")
    arcs_by_region = groupby(
        (row for batch in batches for row in _iter_rows(batch, columns)),
        key=lambda row: row[:3],
    )
    transcriptions = (
        (*region, lattice.best_path(row[3:] for row in arcs))
        for region, arcs in arcs_by_region
    )
    return _to_record_batches(transcriptions, _TRANSCRIPTION_SCHEMA)


def _iter_rows(batch: pa.RecordBatch, columns: Iterable[str]) -> Iterator[tuple]:
    return zip(
        *(batch[name].to_numpy(zero_copy_only=False).tolist() for name in columns)
    )


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch_rows in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*batch_rows)), schema=schema)
