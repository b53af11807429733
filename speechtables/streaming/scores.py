"""Streaming jobs over frame-level voice activity detection (VAD) scores."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechtables.functions import bits
from speechtables.functions.timing import floor_to
from speechtables.operators.intervals import merge_intervals
from speechtables.operators.partitioning import narrow_lookup_join
from speechtables.operators.speech import (
    SpeechRule,
    decision_blocks,
    is_usable_score,
    run_times,
    speech_runs,
)
from speechtables.sources.keyed_table import KeyedTable
from speechtables.sources.tables import SCHEMAS
from speechtables.streaming.base import MicroBatch, UpsertingJob

_RUN_SCHEMA = "rec_id bigint, first_frame bigint, last_frame bigint"
_RUN_KEY = ("rec_id", "first_frame")

_HOUR_SECONDS = 3600
_DAY_SECONDS = 24 * _HOUR_SECONDS

# Size tasks by row count: a score takes a few bytes in Parquet but over a hundred in a hash table.
SCORES_PER_TASK = 1_000_000
# Aggregate adjacent frames in the same task to reduce the number of partial counts shuffled.
_FRAMES_PER_BUCKET = 256


@dataclass(frozen=True)
class SpeechRegions(UpsertingJob):
    """Merge frames that score above ``threshold`` and are at most ``max_step`` frames apart into regions.

    New frames can only extend or merge regions, so the stored regions are the only state required.
    """

    source_table = "vad_scores"

    threshold: float = 0.5
    max_step: int = 6

    @property
    def _regions(self) -> KeyedTable:
        return self.table("regions", f"{_RUN_SCHEMA}, peak_score double", _RUN_KEY)

    def apply(self, updates: DataFrame, batch: MicroBatch) -> None:
        # Speech frames in the same bucket always share a region, so pre-aggregate them before the shuffle.
        frame_bucket = floor_to(F.col("frame_idx"), self.max_step + 1).alias("cell")
        new_regions = batch.keep(
            updates.filter(is_usable_score() & (F.col("score") > self.threshold))
            .groupBy("rec_id", frame_bucket)
            .agg(F.min("frame_idx"), F.max("frame_idx"), F.max("score"))
            .drop("cell")
            .toDF("rec_id", "first_frame", "last_frame", "peak_score")
        )
        merge_bounds = new_regions.groupBy("rec_id").agg(
            (F.min("first_frame") - self.max_step).alias("lowest"),
            (F.max("last_frame") + self.max_step).alias("highest"),
        )
        overlaps_bounds = (F.col("last_frame") >= F.col("lowest")) & (
            F.col("first_frame") <= F.col("highest")
        )
        affected = (
            self._regions.read(merge_bounds)
            .filter(overlaps_bounds)
            .select(*new_regions.columns)
        )
        aggs = {"peak_score": F.max("peak_score")}
        merged = merge_intervals(
            new_regions.union(affected),
            self.max_step + 1,
            aggs,
            "first_frame",
            "last_frame",
        )
        self._regions.replace(merged, removed=affected, label=batch.label)

    def read(self) -> DataFrame:
        return self._regions.read().select(
            "rec_id", *run_times(SpeechRule(rounding="half_even")), "peak_score"
        )


@dataclass(frozen=True)
class HysteresisRegions(UpsertingJob):
    """Detect speech runs using separate onset and offset thresholds, updating them when late frames arrive.

    The state store holds three bitmasks per block of frames. Each batch recomputes a recording only from the last
    run that began before its earliest change, where the state is known to be silence.
    """

    source_table = "vad_scores"

    rule: SpeechRule = SpeechRule(onset=0.7, offset=0.3)

    @property
    def _blocks(self) -> KeyedTable:
        schema = (
            "rec_id bigint, block bigint, scored bigint, start bigint, sustain bigint"
        )
        return self.table("blocks", schema, ("rec_id", "block"))

    @property
    def _runs(self) -> KeyedTable:
        return self.table("regions", f"{_RUN_SCHEMA}, n_frames bigint", _RUN_KEY)

    def updates(self, stream: DataFrame) -> DataFrame:
        return decision_blocks(stream, self.rule)

    def apply(self, updates: DataFrame, batch: MicroBatch) -> None:
        changed_blocks = batch.keep(updates)
        self._blocks.replace(changed_blocks, label=batch.label)

        earliest_changes = changed_blocks.groupBy("rec_id").agg(
            F.min("block").alias("changed_from")
        )
        earlier_runs = self._runs.read(earliest_changes).filter(
            F.col("first_frame") < F.col("changed_from")
        )
        restart_frames = batch.keep(
            earliest_changes.unionByName(earlier_runs, allowMissingColumns=True)
            .groupBy("rec_id")
            .agg(
                F.coalesce(F.max("first_frame"), F.max("changed_from")).alias("restart")
            )
        )

        mask = bits.bit_range(F.col("restart") - F.col("block"), F.lit(bits.MASK_WIDTH))
        blocks = (
            self._blocks.read(restart_frames)
            .filter(mask != 0)
            .withColumn("start", F.col("start").bitwiseAND(mask))
        )
        stale_runs = self._runs.read(restart_frames).filter(
            F.col("first_frame") >= F.col("restart")
        )
        self._runs.replace(
            speech_runs(batch.keep(blocks)), removed=stale_runs, label=batch.label
        )

    def read(self) -> DataFrame:
        return self._runs.read().select("rec_id", *run_times(self.rule), "n_frames")


class ScoringProgress(UpsertingJob):
    """Count distinct scored, speech and unusable rows per recording and UTC hour.

    Duplicates can arrive arbitrarily late, so deduplication needs the full history, which is too large for a state
    store. Rows are instead appended to a Parquet log partitioned by day, and each batch recomputes only the affected
    hours. Replaying a batch is safe because it only appends duplicates. The number of tasks scales with batch size
    to keep task size bounded.
    """

    source_table = "vad_scores"

    @property
    def _counts(self) -> KeyedTable:
        metric_fields = (
            "n_scored bigint, n_speech bigint, n_unusable bigint, last_frame bigint"
        )
        return self.table(
            "counts",
            f"rec_id bigint, hour_start timestamp, {metric_fields}",
            ("rec_id", "hour_start"),
        )

    def apply(self, updates: DataFrame, batch: MicroBatch) -> None:
        epoch_secs = F.unix_seconds("scored_at")
        hour_start = F.timestamp_seconds(floor_to(epoch_secs, _HOUR_SECONDS))
        day = F.floor(epoch_secs / _DAY_SECONDS)
        log_dir = f"{self.folder}/seen"
        affected = batch.keep(
            updates.groupBy(
                "rec_id", hour_start.alias("hour_start"), day.alias("day")
            ).count()
        )
        row_counts_by_day = dict(affected.groupBy("day").sum("count").collect())
        if not row_counts_by_day:
            return
        n_write_partitions = math.ceil(
            sum(row_counts_by_day.values()) / SCORES_PER_TASK
        )
        new_scores = updates.withColumn("day", day).repartitionByRange(
            n_write_partitions, "day", "rec_id", "frame_idx"
        )
        new_scores.write.parquet(log_dir, mode="append", partitionBy="day")

        partition_dirs = [
            f"{log_dir}/day={epoch_day}" for epoch_day in row_counts_by_day
        ]
        log_df = self.spark.read.schema(SCHEMAS[self.source_table]).parquet(
            *partition_dirs
        )
        n_agg_partitions = math.ceil(log_df.count() / SCORES_PER_TASK)
        keys = ["rec_id", "hour_start"]
        counts = (
            narrow_lookup_join(
                log_df.withColumn("hour_start", hour_start),
                affected.select(*keys),
                keys,
                "left_semi",
            )
            .withColumn("cell", floor_to(F.col("frame_idx"), _FRAMES_PER_BUCKET))
            .repartition(n_agg_partitions, *keys, "cell")
            .distinct()
            .groupBy(*keys)
            .agg(
                F.count_if(is_usable_score()).alias("n_scored"),
                F.count_if(
                    is_usable_score() & (F.col("score") > SpeechRule.onset)
                ).alias("n_speech"),
                F.count_if(~is_usable_score()).alias("n_unusable"),
                F.max("frame_idx").alias("last_frame"),
            )
        )
        self._counts.replace(counts, label=batch.label)

    def read(self) -> DataFrame:
        return self._counts.read()
