"""Streaming job that ingests annotations from saved sidecar files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechtables.functions.timing import is_valid_interval
from speechtables.operators.sidecars import SAVE_ORDER, newest_saves
from speechtables.sources import eaf
from speechtables.sources.keyed_table import (
    KeyedTable,
    hash_partition_expr,
    range_partition_expr,
)
from speechtables.streaming.base import MicroBatch, UpsertingJob

_SAVE_COLUMNS = ("eaf_path", *SAVE_ORDER)
_SAVE_SCHEMA = "eaf_path string, saved_at timestamp, save_id bigint"


@dataclass(frozen=True)
class SidecarAnnotations(UpsertingJob):
    """Upsert the annotations from each path's latest valid save. Older or invalid saves never overwrite them.

    Each path also stores a marker row with a null tier that identifies its current save, even if that save is empty.
    Paths are hashed into ``n_parts`` partitions. ``n_parts`` should be much larger than the number of saves per
    batch and must never change.
    """

    source_table = "eaf_files"

    n_parts: int = 16

    @property
    def _annotations(self) -> KeyedTable:
        schema = f"{_SAVE_SCHEMA}, tier string, start_ms bigint, end_ms bigint, annotation string"
        return self.table(
            "annotations",
            schema,
            ["eaf_path"],
            hash_partition_expr("eaf_path", self.n_parts),
        )

    @property
    def quarantine(self) -> KeyedTable:
        """Table of invalid saves, with the failure reason in ``problem``."""
        return self.table(
            "quarantine",
            f"{_SAVE_SCHEMA}, problem string",
            ["save_id"],
            range_partition_expr("save_id", 1 << 16),
        )

    def updates(self, stream: DataFrame) -> DataFrame:
        return eaf.parse_documents(stream)

    def apply(self, updates: DataFrame, batch: MicroBatch) -> None:
        documents = batch.keep(updates)
        is_invalid = F.col("problem").isNotNull()
        self.quarantine.replace(
            documents.filter(is_invalid).select(*_SAVE_COLUMNS, "problem").distinct(),
            label=batch.label,
        )

        version = F.struct(*SAVE_ORDER)
        candidates = newest_saves(documents.filter(~is_invalid))
        current = self._annotations.read(
            documents.select("eaf_path").distinct()
        ).filter(F.col("tier").isNull())
        is_newer = F.col("on_show").isNull() | (version > F.col("on_show"))
        newer_saves = candidates.join(
            current.select("eaf_path", version.alias("on_show")), "eaf_path", "left"
        ).filter(is_newer)
        valid_rows = eaf.document_rows(newer_saves, _SAVE_COLUMNS).filter(
            is_valid_interval()
        )
        self._annotations.replace(
            valid_rows.unionByName(
                newer_saves.select(*_SAVE_COLUMNS), allowMissingColumns=True
            ),
            label=batch.label,
        )

    def read(self) -> DataFrame:
        return (
            self._annotations.read().filter(F.col("tier").isNotNull()).drop("saved_at")
        )
