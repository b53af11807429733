"""Directory listing and small metadata file I/O on any file system available to the Spark session."""

from __future__ import annotations

import posixpath
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with a scheme, so that it resolves identically on every node."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_total_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(child.getPath().getName() for child in fs.listStatus(hadoop_path))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file by renaming a temporary file. Fails if ``path`` already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} already exists.")
    _, temp_path = resolve_hadoop_path(
        spark, posixpath.join(posixpath.dirname(path), f"_draft-{uuid4().hex}")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"{path} could not be written.")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
