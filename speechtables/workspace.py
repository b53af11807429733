"""Checkpoint and scratch directories on storage shared by all executors."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from speechtables.sources import filesystem
from speechtables.sources.tables import write_table

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. If unset, create a temporary one in local mode and raise otherwise."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="speechtables-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``df`` as a table under the checkpoint directory.

    The table survives executor loss and gives Spark accurate size statistics for planning downstream joins. It is
    deleted when the application exits.
    """
    table_dir = new_scratch_path(df.sparkSession, "step")
    materialized_df = write_table(df, table_dir, partition_by)
    fs, path = filesystem.resolve_hadoop_path(df.sparkSession, table_dir)
    fs.deleteOnExit(path)
    return materialized_df


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory for intermediate tables and delete it when the context exits."""
    scratch_dir = new_scratch_path(spark, "scratch")
    fs, path = filesystem.resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(path)
    try:
        yield scratch_dir
    finally:
        fs.delete(path, True)
