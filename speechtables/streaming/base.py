"""Base classes for streaming jobs with a file source, a checkpoint, and a sink updated exactly once per batch.

No job uses a watermark. Rescored frames and re-saved files can arrive arbitrarily late, and the final result
must not depend on arrival time.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from speechtables.operators.partitioning import narrow_lookup_join
from speechtables.sources.keyed_table import KeyedTable, range_partition_expr
from speechtables.sources.tables import SCHEMAS, read_table
from speechtables.workspace import materialize, scratch_folder

MAX_FILES_PER_BATCH = 1000

PARTITION_BY_RECORDING = range_partition_expr("rec_id", 1024)


@dataclass(frozen=True)
class StreamingJob(ABC):
    """Incrementally maintains a result in ``folder`` as new files arrive for one archive table."""

    source_table: ClassVar[str]

    spark: SparkSession
    folder: str

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the job's transformations and sink for any stream with the source table's schema."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result of all batches completed so far."""

    def start(
        self,
        source_dir: str,
        *,
        interval: str | None = None,
        max_files: int = MAX_FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Start streaming the Parquet files in ``source_dir``, resuming from the job's checkpoint.

        With a trigger ``interval`` such as '1 minute' the query keeps running; otherwise it stops once caught up.
        """
        reader = self.spark.readStream.schema(SCHEMAS[self.source_table]).option(
            "maxFilesPerTrigger", max_files
        )
        writer = self.writer(reader.parquet(source_dir)).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def replay(self, data_dir: str, n_deliveries: int) -> DataFrame:
        """Replay the archived table in arrival order, in ``n_deliveries`` increments, and return the result.

        The job starts and stops for each increment, as it would under a scheduler. For a multi-file table,
        arrival order is the order of the file names.
        """
        source = read_table(self.spark, data_dir, self.source_table)
        df = source.select(
            "*",
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index"),
        )
        row_offset = F.sum("count").over(Window.orderBy("file")) - F.col("count")
        file_offsets = materialize(
            df.groupBy("file").count().select("file", row_offset.alias("n_earlier"))
        )
        df = narrow_lookup_join(df, file_offsets, ["file"])
        rows_per_delivery = source.count() // n_deliveries + 1
        global_row_idx = F.col("n_earlier") + F.col("row_index")
        for delivery_idx in range(n_deliveries):
            delivery_rows = df.filter(
                F.floor(global_row_idx / rows_per_delivery) == delivery_idx
            ).select(source.columns)
            delivery_rows.write.parquet(f"{self.folder}/deliveries", mode="append")
            self.start(f"{self.folder}/deliveries").awaitTermination()
        return self.read()


@dataclass(frozen=True)
class MicroBatch:
    """Micro-batch context: a ``label`` that is stable across retries and a scratch folder for intermediate tables."""

    spark: SparkSession
    label: str
    scratch: str

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and read it back in the job's own session, where adaptive query execution is enabled."""
        path = f"{self.scratch}/{uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


class UpsertingJob(StreamingJob):
    """A streaming job that upserts each micro-batch into keyed tables.

    Every write is tagged with its batch label, so retrying a batch after a restart is idempotent.
    """

    def updates(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. An aggregation here emits only the groups changed by each batch."""
        return stream

    @abstractmethod
    def apply(self, updates: DataFrame, batch: MicroBatch) -> None:
        """Apply one micro-batch of :meth:`updates` to the job's tables."""

    def table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str],
        partition_expr: str = PARTITION_BY_RECORDING,
    ) -> KeyedTable:
        """Return one of the job's keyed tables. A batch reads and compacts only the partitions it touches."""
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", schema, keys, partition_expr
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.updates(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._run_batch)
        )

    def _run_batch(self, updates: DataFrame, batch_id: int) -> None:
        with scratch_folder(self.spark) as scratch_dir:
            self.apply(
                updates, MicroBatch(self.spark, f"batch-{batch_id}", scratch_dir)
            )
