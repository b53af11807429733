"""Streaming jobs over the outputs of the language encoder and the ASR model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from speechtables.functions.numbers import is_valid_vector
from speechtables.functions.vocabulary import STOCK_VOCABULARY, Vocabulary
from speechtables.operators import decoding, evaluation
from speechtables.operators.evaluation import HYPOTHESIS_ORDER, UTTERANCE_KEY
from speechtables.operators.intervals import REGION_KEYS, get_key_bounds
from speechtables.operators.languages import LanguageClassifier
from speechtables.sources.keyed_table import KeyedTable, range_partition_expr
from speechtables.sources.tables import filter_accepted, validation_status
from speechtables.streaming.base import MicroBatch, StreamingJob, UpsertingJob

_REGION_SCHEMA = "rec_id bigint, start_ms bigint, end_ms bigint"
_REGION_CELL_KEYS = (*REGION_KEYS, "cell")
_PARTITION_BY_RUN = range_partition_expr("run_id", 8)
_ERROR_COUNTS = ("n_pairs", "ref_words", "word_edits")


@dataclass(frozen=True)
class WindowLanguages(StreamingJob):
    """Appends each encoder window's predicted language to a Parquet sink once, quarantining invalid embeddings."""

    source_table = "sli_windows"

    classifier: LanguageClassifier

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        valid_embedding = F.when(
            is_valid_vector(F.col("embedding"), self.classifier.width),
            F.col("embedding"),
        )
        # Predict before deduplicating to keep the embeddings out of the shuffle.
        predictions = (
            self.classifier.predict(stream.withColumn("embedding", valid_embedding))
            .select(*REGION_KEYS, F.col("predicted_lang").alias("lang"), "probability")
            .dropDuplicates(["rec_id", "start_ms"])
            .withColumn("problem", F.when(F.col("lang").isNull(), "bad_embedding"))
            .withColumn("screening", validation_status())
        )
        return (
            predictions.writeStream.format("parquet")
            .partitionBy("screening")
            .option("path", f"{self.folder}/windows")
        )

    def read(self) -> DataFrame:
        schema = f"{_REGION_SCHEMA}, lang string, probability double, problem string, screening string"
        return filter_accepted(
            self.spark.read.schema(schema).parquet(f"{self.folder}/windows")
        )


@dataclass(frozen=True)
class RegionTranscripts(UpsertingJob):
    """Maintains greedy (best-path) transcripts for a fixed set of distinct ``regions`` as their frames arrive.

    The regions are persisted when the job first starts. Frames outside them are dropped immediately, and only
    regions with new frames are decoded again.
    """

    source_table = "asr_logits"

    regions: DataFrame
    vocabulary: Vocabulary = STOCK_VOCABULARY

    @property
    def _regions(self) -> KeyedTable:
        return self.table("regions", _REGION_SCHEMA, REGION_KEYS)

    @property
    def pieces(self) -> KeyedTable:
        """State table with the top-scoring token of each frame received so far, keyed by region and time bucket."""
        frames_ddl = "frames array<struct<frame_idx: bigint, token: int>>"
        return self.table(
            "pieces", f"{_REGION_SCHEMA}, cell bigint, {frames_ddl}", _REGION_CELL_KEYS
        )

    @property
    def _texts(self) -> KeyedTable:
        return self.table(
            "transcripts",
            f"{_REGION_SCHEMA}, n_frames bigint, transcription string",
            REGION_KEYS,
        )

    def updates(self, stream: DataFrame) -> DataFrame:
        self._regions.initialise(self.regions)
        return decoding.get_valid_frames(stream, self.vocabulary).drop("logits")

    def apply(self, updates: DataFrame, batch: MicroBatch) -> None:
        frame_buckets = batch.keep(decoding.bucket_frames(updates, "token"))
        bucket_bounds = get_key_bounds(frame_buckets, F.col("cell"))
        regions = self._regions.read(bucket_bounds.select("rec_id"))
        new_chunks = batch.keep(
            decoding.get_region_chunks(regions, frame_buckets, bucket_bounds).filter(
                F.size("frames") > 0
            )
        )
        existing_chunks = self.pieces.read(
            new_chunks.select(*REGION_KEYS).distinct()
        ).withColumn("is_new", F.lit(False))
        merged_frames = F.sort_array(
            F.array_distinct(F.flatten(F.collect_list("frames")))
        )
        merged_chunks = batch.keep(
            existing_chunks.unionByName(new_chunks.withColumn("is_new", F.lit(True)))
            .groupBy(*_REGION_CELL_KEYS)
            .agg(merged_frames.alias("frames"), F.bool_or("is_new").alias("is_new"))
        )
        self.pieces.replace(merged_chunks.filter("is_new"), label=batch.label)
        self._texts.replace(
            decoding.decode_token_chunks(
                decoding.to_token_chunks(merged_chunks), self.vocabulary
            ),
            label=batch.label,
        )

    def read(self) -> DataFrame:
        return self._texts.read()


@dataclass(frozen=True)
class RunErrorRates(UpsertingJob):
    """Maintains each run's word error rate over the test ``lines`` that have a hypothesis so far.

    The state store holds the latest hypothesis per utterance, so a retry replaces the previous error counts.
    The lines are persisted when the job first starts.
    """

    source_table = "hypotheses"

    lines: DataFrame

    @property
    def _lines(self) -> KeyedTable:
        return self.table(
            "lines",
            "run_id bigint, wav_path string, sentence string",
            UTTERANCE_KEY,
            _PARTITION_BY_RUN,
        )

    @property
    def _utterances(self) -> KeyedTable:
        schema = "run_id bigint, wav_path string, n_pairs bigint, ref_words bigint, word_edits bigint"
        return self.table("utterances", schema, UTTERANCE_KEY, _PARTITION_BY_RUN)

    @property
    def _rates(self) -> KeyedTable:
        schema = "run_id bigint, n_pairs bigint, ref_words bigint, word_edits bigint, wer double"
        return self.table("rates", schema, ["run_id"], _PARTITION_BY_RUN)

    def updates(self, stream: DataFrame) -> DataFrame:
        self._lines.initialise(self.lines)
        latest_hypothesis = F.max(F.struct(*HYPOTHESIS_ORDER, "transcription"))
        return stream.groupBy(*UTTERANCE_KEY).agg(
            latest_hypothesis["transcription"].alias("transcription")
        )

    def apply(self, updates: DataFrame, batch: MicroBatch) -> None:
        sum_exprs = [F.sum(name).alias(name) for name in _ERROR_COUNTS]
        pairs = evaluation.with_edit_distances(
            evaluation.with_words(self._lines.read(batch.keep(updates)))
        )
        new_counts = batch.keep(
            pairs.withColumn("n_pairs", F.lit(1))
            .groupBy(*UTTERANCE_KEY)
            .agg(*sum_exprs)
        )
        old_counts = self._utterances.read(new_counts.select(*UTTERANCE_KEY))
        deltas = new_counts.unionByName(
            old_counts.withColumns({name: -F.col(name) for name in _ERROR_COUNTS})
        )
        rates = (
            deltas.unionByName(
                self._rates.read(new_counts.select("run_id").distinct()),
                allowMissingColumns=True,
            )
            .groupBy("run_id")
            .agg(*sum_exprs, evaluation.word_error_rate().alias("wer"))
        )
        # Write the rates first: a retried batch needs the old utterance counts to compute the deltas.
        self._rates.replace(rates, label=batch.label)
        self._utterances.replace(new_counts, label=batch.label)

    def read(self) -> DataFrame:
        return self._rates.read()
