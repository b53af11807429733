"""A partitioned Parquet table with atomic upserts that replace all rows of a key."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from speechtables.operators.partitioning import lookup_join
from speechtables.sources import filesystem

FINISHED_MARKER = ".finished"

# Maps each partition to its active commits, oldest first, as (commit folder, whether it supersedes earlier rows).
_Parts = dict[str, list[tuple[str, bool]]]


def range_partition_expr(column: str, width: int, n_partitions: int = 4096) -> str:
    """Return a range partition expression for a sequential integer key, so that new rows touch few partitions."""
    return f"pmod({column} div {width}, {n_partitions})"


def hash_partition_expr(column: str, n_partitions: int) -> str:
    return f"pmod(xxhash64({column}), {n_partitions})"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table backed by a commit log, where each key's rows come from the latest commit containing it.

    ``part`` is the partition expression, an integer SQL expression over the keys. Each commit is plain Parquet with
    one folder per affected partition and becomes visible once its log entry exists, so an interrupted job leaves the
    table unchanged. Reads scan only the requested partitions, and only partitions that reach ``max_changes`` commits
    are compacted. Files are never deleted. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    part: str = "0"
    max_changes: int = 32

    def initialise(self, rows: DataFrame) -> None:
        """Populate the table with ``rows`` if it has no commits yet."""
        if not self._is_logged(1):
            self.replace(rows)

    def read(self, lookup: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later commits.

        If given, ``lookup`` is inner-joined on the key columns it has, which must include the partitioning keys.
        """
        _, partitions = self._latest()
        if lookup is not None and len(partitions) > 1:
            requested = lookup.selectExpr(f"string({self.part})").distinct().collect()
            partitions = {
                part: partitions[part] for (part,) in requested if part in partitions
            }
        return self._current(partitions, lookup)

    def read_change(self, folder: str) -> DataFrame:
        """Return the rows written by the commit in ``folder``."""
        return (
            self._scan([f"{folder}/rows"])
            .filter(~F.col("_removed"))
            .drop("_change", "_removed")
        )

    def replace(
        self,
        rows: DataFrame,
        *,
        removed: DataFrame | None = None,
        only_new_keys: bool = False,
        label: str | None = None,
        reports: Mapping[str, DataFrame] | None = None,
    ) -> str:
        """Upsert ``rows``, replacing all existing rows for their keys, and delete any other keys in ``removed``.

        With ``only_new_keys`` the caller guarantees that no existing rows are replaced, so readers can skip a join.
        ``reports`` are stored by name in the commit folder and committed atomically with the rows. ``label`` is an
        idempotency key: a labelled commit is applied only once, even across job restarts. Returns the commit folder.
        """
        if label and (folder := self.find(label)):
            return folder
        version, partitions = self._latest()
        if to_compact := {
            part: commits
            for part, commits in partitions.items()
            if len(commits) >= self.max_changes
        }:
            unchanged = {
                part: commits
                for part, commits in partitions.items()
                if part not in to_compact
            }
            self._commit(
                version + 1,
                unchanged,
                self._current(to_compact).withColumn("_removed", F.lit(False)),
            )
            version, partitions = self._latest()
        rows = rows.withColumn("_removed", F.lit(False))
        if removed is not None:
            rows = rows.unionByName(
                removed.select(*self.keys, F.lit(True).alias("_removed")),
                allowMissingColumns=True,
            )
        return self._commit(
            version + 1, partitions, rows, not only_new_keys, label, reports
        )

    def find(self, label: str) -> str | None:
        """Return the folder of the completed commit with this label, if any."""
        attempts_dir = _attempts_folder(label)
        for attempt in filesystem.list_child_names(
            self.spark, f"{self.path}/{attempts_dir}"
        ):
            version = int(attempt.partition("-")[0])
            if (
                self._is_logged(version)
                and self._entry(version)["folder"] == f"{attempts_dir}/{attempt}"
            ):
                return f"{self.path}/{attempts_dir}/{attempt}"
        return None

    def last_change(self) -> str | None:
        """Return the folder of the latest completed commit, if any, which also contains its reports."""
        version, _ = self._latest()
        return f"{self.path}/{self._entry(version)['folder']}" if version else None

    def _commit(
        self,
        version: int,
        partitions: _Parts,
        rows: DataFrame,
        supersedes: bool = False,
        label: str | None = None,
        reports: Mapping[str, DataFrame] | None = None,
    ) -> str:
        name = f"{_attempts_folder(label)}/{version}-{uuid4().hex}"
        folder = f"{self.path}/{name}"
        versioned = rows.withColumn("_change", F.lit(version)).to(self._stored_schema())
        versioned.withColumn("part", F.expr(self.part)).write.parquet(
            f"{folder}/rows", partitionBy="part"
        )
        for report_name, report in (reports or {}).items():
            report.write.parquet(f"{folder}/{report_name}")
        written = filesystem.list_child_names(self.spark, f"{folder}/rows")
        affected = [
            child.removeprefix("part=")
            for child in written
            if child.startswith("part=")
        ]
        partitions = partitions | {
            part: [*partitions.get(part, ()), (name, supersedes and part in partitions)]
            for part in affected
        }
        filesystem.write_text(
            self.spark,
            self._entry_path(version),
            json.dumps({"folder": name, "parts": partitions}),
        )
        return folder

    def _current(
        self, partitions: _Parts, lookup: DataFrame | None = None
    ) -> DataFrame:
        commits = {
            f"{self.path}/{name}/rows/part={part}": flag
            for part in partitions
            for name, flag in partitions[part]
        }
        rows = self._scan(commits).filter(~F.col("_removed"))
        if lookup is not None:
            rows = lookup_join(
                rows, lookup, [key for key in self.keys if key in lookup.columns]
            )
        if superseding := [
            folder for folder, supersedes in commits.items() if supersedes
        ]:
            latest = (
                self._scan(superseding)
                .groupBy(*self.keys)
                .agg(F.max("_change").alias("_latest"))
            )
            rows = lookup_join(rows, latest, self.keys, "left").filter(
                "_latest IS NULL OR _change >= _latest"
            )
        return rows.drop("_change", "_removed", "_latest")

    def _latest(self) -> tuple[int, _Parts]:
        """Return the latest version and its partitions, using exponential search to avoid listing the log."""
        upper_bound = 1
        while self._is_logged(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(
                range(upper_bound),
                True,
                upper_bound // 2 + 1,
                key=lambda v: not self._is_logged(v),
            )
            - 1
        )
        return version, self._entry(version)["parts"] if version else {}

    def _entry_path(self, version: int) -> str:
        return f"{self.path}/log/{version:010d}{FINISHED_MARKER}"

    def _is_logged(self, version: int) -> bool:
        return filesystem.exists(self.spark, self._entry_path(version))

    def _entry(self, version: int) -> dict:
        return json.loads(filesystem.read_text(self.spark, self._entry_path(version)))

    def _stored_schema(self) -> StructType:
        return StructType.fromDDL(f"{self.schema}, _change bigint, _removed boolean")

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        if not folders:
            return self.spark.range(0).select().to(self._stored_schema()).limit(0)
        return self.spark.read.schema(self._stored_schema()).parquet(
            *folders, recursiveFileLookup=True
        )


def _attempts_folder(label: str | None) -> str:
    """Return the folder name for all commit attempts with this label, hex-escaping characters unsafe in paths."""
    if not label:
        return "changes"
    return "changes-" + "".join(
        c if c.isascii() and c.isalnum() or c in "._-" else f"~{ord(c):x}~"
        for c in label
    )
