"""Scalability tests: data skewed toward one recording is balanced across tasks, and scans are pruned."""

import re

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechtables.operators import partitioning
from speechtables.operators.evaluation import build_run_pairs
from speechtables.operators.intervals import (
    join_overlaps,
    merge_intervals,
    with_time_bucket,
)
from speechtables.operators.ordering import with_row_index, with_preceding_aggregates
from speechtables.operators.partitioning import (
    find_hot_keys,
    lookup_join,
    prefilter_by_keys,
)
from speechtables.plans.evaluation import utterance_error_counts
from speechtables.plans.tiers import region_transcript_view
from speechtables.plans.training import asr_audio_batches
from speechtables.sources.tables import read_table
from tests.support import get_plan_text, session_settings

N_ROWS = 60_000

CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def rows(spark: SparkSession):
    """Yield a skewed DataFrame in which 90% of the rows belong to recording 0."""
    with session_settings(spark, CLUSTER_SETTINGS):
        yield spark.range(N_ROWS, numPartitions=8).selectExpr(
            "if(id % 10 = 0, id, 0) AS rec_id",
            "id * 2000 AS start_ms",
            "id * 2000 + 1500 AS end_ms",
            "id * 100 AS frame_idx",
            "double(id % 2) AS score",
        )


def get_largest_task_share(df: DataFrame) -> float:
    partition_sizes = df.rdd.mapPartitions(
        lambda partition: [sum(1 for _ in partition)]
    ).collect()
    return max(partition_sizes) / sum(partition_sizes)


def test_lookup_join_on_aggregate_splits_hot_key_unlike_plain_join(rows):
    counts_df = rows.groupBy("rec_id").count()
    assert get_largest_task_share(rows.join(counts_df, "rec_id")) > 0.9
    assert get_largest_task_share(lookup_join(rows, counts_df, ["rec_id"])) < 0.25


def test_find_hot_keys_returns_only_most_frequent_keys(rows, monkeypatch):
    assert find_hot_keys(rows, "rec_id") == [0]
    monkeypatch.setattr(partitioning, "HOT_KEY_ROWS", 1)
    keys = find_hot_keys(rows, "rec_id")
    assert (keys[0], len(keys)) == (0, partitioning.MAX_HOT_KEYS)


def test_build_run_pairs_handles_test_set_skewed_to_one_clip(rows):
    clips_df = rows.selectExpr("string(rec_id) AS wav_path", "frame_idx AS id")
    pairs_df = build_run_pairs(
        rows.sparkSession.range(1).selectExpr("id AS run_id", "'test' AS test_tsv"),
        clips_df.selectExpr(
            "if(id > 0, 'test', 'train') AS tsv_path",
            "wav_path",
            "string(id) AS sentence",
        ),
        clips_df.selectExpr(
            "id % 3 AS run_id",
            "wav_path",
            "id AS hyp_id",
            "id AS decoded_at",
            "'a' AS transcription",
        ),
    )
    assert get_largest_task_share(pairs_df) < 0.25


def test_preceding_row_count_handles_skew(rows):
    indexed_df = with_preceding_aggregates(
        with_time_bucket(rows), ["rec_id"], ["start_ms"], count="place"
    )
    assert get_largest_task_share(indexed_df) < 0.25
    assert indexed_df.filter(
        "rec_id = 0 AND place != start_ms div 2000 - start_ms div 20000"
    ).isEmpty()


def test_row_index_splits_ties_across_range_partitions(rows):
    indexed_df = with_row_index(
        rows, ["rec_id"], [F.desc("score"), "start_ms"], "place"
    )
    assert get_largest_task_share(indexed_df) < 0.5
    assert indexed_df.filter("score = 1 AND place != start_ms div 4000").isEmpty()


def test_merge_intervals_handles_skew(rows):
    assert get_largest_task_share(merge_intervals(rows, 600, {})) < 0.25


def test_overlap_join_handles_skew(rows):
    right_df = rows.selectExpr(
        "rec_id", "start_ms + 1000 AS opens", "end_ms + 1000 AS closes"
    )
    assert (
        get_largest_task_share(
            join_overlaps(rows, right_df, ("start_ms", "end_ms"), ("opens", "closes"))
        )
        < 0.25
    )


def test_scans_push_down_filters_and_prune_large_columns(spark, sample_dir):
    plan = get_plan_text(region_transcript_view(spark, sample_dir))
    assert (
        "In(tier, [_asr,_sli,_vad])" in plan
        and "ReadSchema: struct<rec_id:bigint,wav_path:string>" in plan
    )
    assert "nbest" not in get_plan_text(utterance_error_counts(spark, sample_dir))


def test_prefilter_always_filters_but_broadcasts_only_within_key_limit(
    rows, monkeypatch
):
    keys_df = rows.sparkSession.range(10, 31).toDF("rec_id")
    assert prefilter_by_keys(rows, keys_df, "rec_id").count() == 3
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_KEYS", 20)
    filtered_df = prefilter_by_keys(rows, keys_df, "rec_id")
    assert filtered_df.count() == 3 and "Broadcast" not in get_plan_text(filtered_df)
