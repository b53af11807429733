"""Schemas and I/O helpers for the archive's Parquet tables and for job output tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from speechtables.sources import filesystem

SCHEMAS = {
    "recordings": "rec_id bigint, wav_path string, collection_name string, added_at timestamp, audio binary",
    "vad_scores": "rec_id bigint, frame_idx bigint, score double, scored_at timestamp",
    "sli_windows": "rec_id bigint, start_ms bigint, end_ms bigint, embedding array<float>",
    "asr_logits": "rec_id bigint, frame_idx bigint, logits array<float>",
    "annotations": "rec_id bigint, tier string, start_ms bigint, end_ms bigint, annotation string",
    "eaf_files": "save_id bigint, eaf_path string, saved_at timestamp, xml_text string",
    "clips": "clip_id bigint, wav_path string, sample_rate int, n_samples bigint, embedding array<float>",
    "transcripts": "line_id bigint, tsv_path string, wav_path string, sentence string",
    "eval_runs": (
        "run_id bigint, model_path string, model_lm boolean, train_tsv string, test_tsv string, "
        "checkpoint_step int"
    ),
    "hypotheses": (
        "hyp_id bigint, run_id bigint, wav_path string, transcription string, "
        "nbest array<struct<candidate: string, am_score: double>>, decoded_at timestamp"
    ),
    "lm_lines": "file_path string, line_no bigint, line_text string",
    "kshot_f1s": "study string, i int, k int, f1 double",
}

# Typical row group size. Parquet files can only be split at row group boundaries.
ROW_GROUP_BYTES = 128 * 1024 * 1024
# Tables with at least this many row groups are never repartitioned for parallelism, regardless of core count.
MAX_SPREAD_ROW_GROUPS = 16


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read ``data_dir/name.parquet``, a file or a folder, with its declared schema.

    Pass ``spread`` for jobs with expensive per-row work. A table with too few row groups to use all cores
    is then repartitioned across them; larger tables are not shuffled.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    n_cores = spark.sparkContext.defaultParallelism
    if (
        spread
        and filesystem.get_total_bytes(spark, path)
        < min(n_cores, MAX_SPREAD_ROW_GROUPS) * ROW_GROUP_BYTES
    ):
        return df.repartition(n_cores)
    return df


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if ``path`` exists."""
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_archive_table(
    df: DataFrame, data_dir: str, name: str, *, append: bool = False
) -> DataFrame:
    """Create or append to an archive table using its declared schema, and return the full table."""
    conformed = df.to(StructType.fromDDL(SCHEMAS[name]))
    conformed.write.parquet(
        f"{data_dir}/{name}.parquet", mode="append" if append else "errorifexists"
    )
    return read_table(df.sparkSession, data_dir, name)


def validation_status() -> Column:
    """Return 'accepted' for rows whose ``problem`` column is null, otherwise 'quarantined'."""
    return F.when(F.col("problem").isNull(), "accepted").otherwise("quarantined")


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the valid rows of a table written by :func:`write_with_quarantine`."""
    return df.filter(F.col("screening") == "accepted").drop("screening", "problem")


def write_with_quarantine(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write valid and invalid rows in one pass and read them all back.

    Rows with a null ``problem`` go to ``path/screening=accepted``. The rest go to
    ``path/screening=quarantined`` with their rejection reason.
    """
    return write_table(
        df.withColumn("screening", validation_status()),
        path,
        ["screening", *partition_by],
    )
