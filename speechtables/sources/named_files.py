"""Read and write files whose names are derived from the data, such as one sidecar per recording.

Spark's built-in writers generate their own file names, so tasks write these through Arrow file systems.
"""

from __future__ import annotations

import hashlib
import os
import posixpath
import re
import shutil
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from speechtables.functions.paths import unescape_path
from speechtables.operators.partitioning import task_count
from speechtables.sources import filesystem
from speechtables.workspace import materialize

COPY_BUFFER_BYTES = 8 * 1024 * 1024

_STAGING_FOLDER_PATTERN = re.compile("/_staging-[0-9a-f]{32}(/|$)")
_UNSCANNED_NAME_PATTERN = r"(^|/)_[^/=]*(/|\z)"
_NON_DATA_NAME_PATTERN = r"(^|/)(\.|_SUCCESS\z|_temporary/|_spark_metadata/|__MACOSX/)"


def write_files(
    chunks: DataFrame,
    folder: str,
    order: Sequence[str] = (),
    *,
    replace: bool = False,
    large: bool = False,
) -> None:
    """Write one file per ``name`` (a path relative to ``folder``), concatenating ``content`` sorted by ``order``.

    Chunks are range-partitioned, so multiple tasks write the parts of a large file. With ``large`` on a mounted
    file system, the parts are also concatenated in parallel, at the cost of extra stages. Otherwise a single
    task concatenates each file's parts sequentially. A file is moved to its final path only once it is
    complete. Without ``replace``, an existing file raises an error unless its content is identical, as it is when
    a task or job is retried.
    """
    spark = chunks.sparkSession
    uri = filesystem.qualify_path(spark, folder)
    fs, root = open_filesystem(uri)
    staging = f"{root}/_staging-{uuid4().hex}"
    parts = (
        chunks.repartitionByRange(task_count(spark), "name", *order)
        .sortWithinPartitions("name", *order)
        .select("name", F.col("content").cast("binary"))
        .mapInArrow(
            partial(_write_parts, uri, staging),
            "name string, part_no bigint, part string, size bigint",
        )
    )

    def commit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            commit_files(uri, staging, zip(*batch.to_pydict().values()), replace)
            yield batch

    fs.create_dir(staging)
    try:
        if large and isinstance(fs, LocalFileSystem):
            parts = _concat_parts_in_place(materialize(parts))
        files = (
            parts.repartition(task_count(spark), "name")
            .groupBy("name")
            .agg(
                F.sort_array(F.collect_list(F.struct("part_no", "part")))["part"].alias(
                    "parts"
                )
            )
        )
        files.mapInArrow(commit_partition, files.schema).write.save(
            format="noop", mode="append"
        )
    finally:
        fs.delete_dir(staging)


def with_content(files: DataFrame, uri: str, name: str) -> DataFrame:
    """Add a binary column ``name`` with the content of the file at each row's ``uri``, or null if the URI is null.

    Files are read on the executors and emitted in batches of a few megabytes.
    """

    def read_contents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, n_bytes = [], 0
            for end, file_uri in enumerate(batch[uri].to_pylist(), 1):
                contents.append(file_uri and read_bytes(*open_filesystem(file_uri)))
                n_bytes += len(contents[-1] or b"")
                if n_bytes >= COPY_BUFFER_BYTES or end == len(batch):
                    yield batch[end - len(contents) : end].append_column(
                        name, pa.array(contents, pa.binary())
                    )
                    contents, n_bytes = [], 0

    repartitioned = files.repartition(task_count(files.sparkSession))
    return repartitioned.mapInArrow(
        read_contents,
        StructType([*files.schema, *StructType.fromDDL(f"{name} binary")]),
    )


def file_size(spark: SparkSession, folder: str, name: Column) -> Column:
    """Return the size in bytes of file ``name`` in ``folder`` at evaluation time, or null if it does not exist."""
    uri = filesystem.qualify_path(spark, folder)

    @F.arrow_udf("bigint")
    def get_sizes(names: pa.Array) -> pa.Array:
        fs, root = open_filesystem(uri)
        entries = fs.get_file_info(
            [_resolve_child_path(root, name) for name in names.to_pylist()]
        )
        return pa.array([entry.size for entry in entries], pa.int64())

    return get_sizes(name)


def relative_file_name(spark: SparkSession, path: str) -> Column:
    """Return each scanned file's path relative to ``path``, or its base name if ``path`` is the file itself."""
    prefix = filesystem.qualify_path(spark, path).rstrip("/") + "/"
    full_path = unescape_path(F.col("_metadata.file_path"))
    return F.when(
        full_path.startswith(prefix), F.substr(full_path, F.lit(len(prefix) + 1))
    ).otherwise(F.substring_index(full_path, "/", -1))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the relative ``name``, ``uri`` and ``modified_at`` of the file at ``path``, or of all files under it.

    Subfolders are listed in parallel. Unlike Spark's file scans, this includes empty files and names that start
    with a dot or an underscore. The listing is materialized, so files added later do not change it.
    """
    uri = filesystem.qualify_path(spark, path).rstrip("/")
    if not filesystem.exists(spark, uri):
        raise FileNotFoundError(f"{path} does not exist.")
    schema = "name string, uri string, modified_at timestamp, is_folder boolean"

    def expand_folders(
        recursive: bool, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        fs, root = open_filesystem(uri)
        for batch in batches:
            yield batch.filter(pc.invert(batch["is_folder"]))
            for folder in batch.filter(batch["is_folder"])["name"].to_pylist():
                info = fs.get_file_info(f"{root}/{folder}".rstrip("/"))
                entries = (
                    [info]
                    if info.is_file
                    else fs.get_file_info(FileSelector(info.path, recursive=recursive))
                )
                subpaths = (entry.path.removeprefix(root) for entry in entries)
                rows = [
                    (
                        subpath[1:] or entry.base_name,
                        uri + subpath,
                        entry.mtime,
                        not entry.is_file,
                    )
                    for entry, subpath in zip(entries, subpaths)
                    if entry.type in (FileType.File, FileType.Directory)
                    and not _STAGING_FOLDER_PATTERN.search(subpath)
                ]
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, pa.struct(batch.schema))
                )

    listing = spark.range(1, numPartitions=1).select(
        F.lit("").alias("name"), F.lit(True).alias("is_folder")
    )
    listing = listing.to(StructType.fromDDL(schema))
    for is_last_level in (False, False, True):
        listing = listing.mapInArrow(
            partial(expand_folders, is_last_level), schema
        ).repartition(task_count(spark), "name")
    return materialize(listing.filter(~F.col("is_folder")).drop("is_folder"))


def require_scannable(spark: SparkSession, path: str, suffix: str = "") -> None:
    """Raise if a Spark scan of ``path`` would skip a file ending in ``suffix`` because of a leading underscore.

    Hidden files (names starting with a dot) and Spark's own output metadata are not data and are ignored.
    """
    name = F.col("name")
    is_skipped = (
        name.endswith(suffix)
        & name.rlike(_UNSCANNED_NAME_PATTERN)
        & ~name.rlike(_NON_DATA_NAME_PATTERN)
    )
    if (
        skipped_file := list_files(spark, path)
        .filter(is_skipped)
        .orderBy("name")
        .first()
    ):
        raise ValueError(
            f"Spark cannot scan {skipped_file.name} in {path}. Give it a name without a leading underscore."
        )


def open_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a local path or Hadoop-style URI to an Arrow file system and a path within it."""
    scheme, authority, path = re.fullmatch(
        r"(?:(\w+):(//[^/]*)?)?(.*)", uri, re.DOTALL
    ).groups()
    if scheme in (None, "file"):
        return LocalFileSystem(), path
    fs, root = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{authority or '//'}/"
    )
    return fs, root.rstrip("/") + path


def read_bytes(fs: FileSystem, path: str) -> bytes:
    with fs.open_input_file(path) as stream:
        return stream.read()


def _resolve_child_path(root: str, name: str) -> str:
    if {"", ".", ".."} & set(name.split("/")):
        raise ValueError(f"File name {name!r} does not stay inside its folder.")
    return f"{root}/{name}"


def _write_parts(
    uri: str, staging: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write this partition's part of each file to a staging path unique to the task attempt."""
    fs, _ = open_filesystem(uri)
    if fs.get_file_info(staging).type != FileType.Directory:
        raise FileNotFoundError(f"{uri} is not on storage that all executors share.")
    part_no = TaskContext.get().partitionId()
    attempt_dir = f"{staging}/{uuid4().hex}"
    fs.create_dir(attempt_dir)
    parts = []
    for name, chunks in groupby(
        chain.from_iterable(map(_concat_content_by_name, batches)), key=itemgetter(0)
    ):
        part_path = f"{attempt_dir}/{len(parts)}"
        with fs.open_output_stream(part_path) as stream:
            stream.writelines(content.as_buffer() for _, content in chunks)
            parts.append(
                {
                    "name": name,
                    "part_no": part_no,
                    "part": part_path,
                    "size": stream.tell(),
                }
            )
    if parts:
        yield pa.RecordBatch.from_pylist(parts)


def _concat_content_by_name(
    batch: pa.RecordBatch,
) -> Iterator[tuple[str, pa.BinaryScalar]]:
    names = pc.run_end_encode(batch["name"])
    contents = pa.ListArray.from_arrays(
        [0, *names.run_ends.to_pylist()], batch["content"]
    )
    return zip(
        names.values.to_pylist(),
        pc.binary_join(contents, pa.scalar(b"", batch["content"].type)),
    )


def _concat_parts_in_place(parts: DataFrame) -> DataFrame:
    """Copy each file's later parts to their offsets in its first part, in parallel, and return the first parts."""
    cumulative_window = Window.partitionBy("name").orderBy("part_no")
    with_offsets = parts.withColumns(
        {
            "whole": F.first("part").over(cumulative_window),
            "end": F.sum("size").over(cumulative_window),
        }
    )
    is_first = F.col("part") == F.col("whole")
    with_offsets.filter(~is_first & (F.col("size") > 0)).repartition(
        task_count(parts.sparkSession)
    ).foreach(_copy_part_at_offset)
    return with_offsets.filter(is_first)


def _copy_part_at_offset(placed: Row) -> None:
    with open(placed.part, "rb") as stream, open(placed.whole, "r+b") as output:
        output.seek(placed.end - placed.size)
        # Network file systems need a byte-range lock to isolate adjacent writes from different hosts.
        os.lockf(output.fileno(), os.F_LOCK, placed.size)
        shutil.copyfileobj(stream, output, COPY_BUFFER_BYTES)


def commit_files(
    uri: str,
    staging: str,
    files: Iterable[tuple[str, Sequence[str]]],
    replace: bool = False,
) -> None:
    """Commit each file, given as a name and its ordered parts, to its final path under ``uri``. Idempotent."""
    fs, root = open_filesystem(uri)
    for name, parts in files:
        target_path = _resolve_child_path(root, name)
        staged_path = (
            parts[0]
            if len(parts) == 1
            else _concatenate(fs, parts, f"{staging}/{uuid4().hex}")
        )
        staged_exists, target_exists = (
            entry.is_file for entry in fs.get_file_info([staged_path, target_path])
        )
        if not target_exists or (replace and staged_exists):
            fs.create_dir(posixpath.dirname(target_path))
            fs.move(staged_path, target_path)
        elif staged_exists and _checksum(fs, staged_path) != _checksum(fs, target_path):
            raise FileExistsError(f"{target_path} already exists with other content.")


def _checksum(fs: FileSystem, path: str) -> bytes:
    with fs.open_input_file(path) as stream:
        return hashlib.file_digest(stream, "sha256").digest()


def _concatenate(fs: FileSystem, parts: Sequence[str], whole: str) -> str:
    with fs.open_output_stream(whole) as output:
        for part in parts:
            with fs.open_input_stream(part) as stream:
                shutil.copyfileobj(stream, output, COPY_BUFFER_BYTES)
    return whole
