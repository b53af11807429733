"""Tests that streaming jobs produce the same table for any arrival order and recover from mid-batch failures."""

import re
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from speechtables.sources.tables import read_table
from speechtables.streaming import replays
from speechtables.streaming.base import StreamingJob, UpsertingJob
from speechtables.streaming.recognition import RegionTranscripts
from speechtables.streaming.scores import (
    HysteresisRegions,
    ScoringProgress,
    SpeechRegions,
)
from tests import brute_force
from tests.builders import at, make_logit_rows
from tests.support import (
    read_archive_rows,
    make_arrow_table,
    as_rows,
    assert_same_rows,
    make_df,
    fail_before_commit,
    read_parquet_rows,
    written_plans,
)


def write_input_batch(job: StreamingJob, rows: list[tuple]) -> str:
    input_dir = Path(job.folder) / "inbox"
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, job.source_table),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )
    return str(input_dir)


def run_with_restart(
    job: UpsertingJob, data_dir: str, n_commits_before_failure: int
) -> list[tuple]:
    """Stream the source rows in random order as three batches, fail the job during the second, and restart it."""
    rows = read_archive_rows(data_dir, job.source_table)
    Random(1).shuffle(rows)
    for batch_idx in range(3):
        input_dir = write_input_batch(job, rows[batch_idx::3])
    with fail_before_commit(after=n_commits_before_failure), pytest.raises(
        StreamingQueryException
    ):
        job.start(input_dir, max_files=1).awaitTermination()
    job.start(input_dir, max_files=1).awaitTermination()
    return as_rows(job.read())


def test_scoring_progress_partitions_skewed_hour_by_row_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("speechtables.streaming.scores.SCORES_PER_TASK", 1000)
    job = ScoringProgress(spark, str(tmp_path))
    rows = [(1, n, (0.9, 0.1, None, float("nan"))[n % 4], at(0)) for n in range(6000)]
    job.start(write_input_batch(job, rows[:4000])).awaitTermination()
    with written_plans() as plans:
        job.start(write_input_batch(job, rows[2000:])).awaitTermination()

    assert_same_rows(job.read().drop("hour_start"), [(1, 3000, 1500, 3000, 5999)])
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / "seen").rglob("*.parquet")
        )
        < 1500
    )
    pre_aggregation_plan = re.split(r"\(\d+\) HashAggregate", plans[-1])[0]
    assert re.search(
        r"hashpartitioning\(rec_id\S+ hour_start\S+ cell\S+ 8\)", pre_aggregation_plan
    )


def test_scoring_progress_accepts_empty_batch(spark, tmp_path):
    job = ScoringProgress(spark, str(tmp_path))
    job.start(write_input_batch(job, [])).awaitTermination()
    assert job.read().isEmpty()


def test_region_transcripts_stores_only_in_region_frames_and_prunes_partitions(
    spark, tmp_path
):
    regions_df = make_df(
        spark,
        [(n << 10, 40, 100) for n in range(8)],
        "rec_id bigint, start_ms bigint, end_ms bigint",
    )
    job = RegionTranscripts(spark, str(tmp_path), regions_df)
    job.start(
        write_input_batch(
            job, [row for n in range(9) for row in make_logit_rows(n << 10, 0, "xxab")]
        )
    ).awaitTermination()
    with written_plans() as plans:
        job.start(
            write_input_batch(job, make_logit_rows(3 << 10, 4, "cx"))
        ).awaitTermination()

    assert set(re.findall(r"/part=(\d+)", "".join(plans))) == {"3"}
    assert sorted(row.transcription for row in job.read().collect()) == ["ab"] * 7 + [
        "abc"
    ]
    assert sum(len(row.frames) for row in job.pieces.read().collect()) == 8 * 2 + 1


def test_multi_file_table_is_replayed_in_file_order(spark, tmp_path):
    table_dir = tmp_path / "vad_scores.parquet"
    table_dir.mkdir()
    for rec_id in (0, 1):
        rows = [(rec_id, frame_idx, 1.0, at(0)) for frame_idx in range(4 - rec_id)]
        pq.write_table(
            make_arrow_table(rows, "vad_scores"), table_dir / f"{rec_id}.parquet"
        )
    SpeechRegions(spark, f"{tmp_path}/job").replay(str(tmp_path), 2)
    rec_ids_per_batch = [
        set(read_parquet_rows(file, "rec_id"))
        for file in (tmp_path / "job/deliveries").glob("*.parquet")
    ]
    assert sorted(map(sorted, filter(None, rec_ids_per_batch))) == [[(0,)], [(1,)]]


def test_late_frames_split_merge_and_extend_regions(spark, tmp_path):
    job = HysteresisRegions(spark, str(tmp_path))
    steps = [
        ({0: 0.9, 800: 0.5, 1599: 0.5}, [(0, 27000, 3)]),
        ({400: 0.1, 1200: 0.8}, [(0, 16, 1), (20250, 27000, 2)]),
        ({400: 0.4, 1607: 0.3}, [(0, 27135, 6)]),
    ]
    for scores, expected_regions in steps:
        job.start(
            write_input_batch(
                job,
                [(1, frame_idx, score, at(0)) for frame_idx, score in scores.items()],
            )
        ).awaitTermination()
        assert_same_rows(job.read().drop("rec_id"), expected_regions)


def load_latest_annotations(data_dir: str) -> list[tuple]:
    return [
        (path, save_id, *row)
        for path, (save_id, tiers) in brute_force.load_latest_documents(
            data_dir
        ).items()
        for row in brute_force.flatten_tiers(tiers)
        if row[1] is not None
    ]


def test_sidecar_upsert_keeps_latest_valid_saves(spark, sample_dir):
    assert_same_rows(
        replays.stream_sidecar_upsert(spark, sample_dir),
        load_latest_annotations(sample_dir),
    )
