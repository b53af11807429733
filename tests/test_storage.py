"""Tests for keyed tables, named output files and the shared scratch directory."""

from __future__ import annotations

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from speechtables import workspace
from speechtables.functions.paths import escape_path, unescape_path, without_extension
from speechtables.sources import named_files
from speechtables.sources.keyed_table import KeyedTable, range_partition_expr
from speechtables.sources.tables import write_table
from speechtables.sources.text_files import write_lines
from tests.support import (
    as_rows,
    assert_same_rows,
    make_df,
    fail_before_commit,
    read_parquet_rows,
)

KEY_VALUE_SCHEMA = "key string, value int"
EDGE_CASE_PATHS = [
    "a/b.c.wav",
    "a.d/b",
    ".wav",
    "a/..b",
    "a/..b.c",
    "b.",
    "../x",
    "/top",
    "a//b/",
    "_a/c:d",
    "5%41+é.wav\n",
]


def test_upserts_and_deletes_apply_to_all_rows_of_a_key_across_snapshots(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_changes=2)
    assert table.read().isEmpty()
    table.initialise(
        make_df(spark, [("a", 1), ("a", 1), ("b", 2), ("c", 3)], KEY_VALUE_SCHEMA)
    )
    table.initialise(make_df(spark, [("ignored", 0)], KEY_VALUE_SCHEMA))
    initial_df = table.read()

    table.replace(
        make_df(spark, [("b", 4), ("b", 5)], KEY_VALUE_SCHEMA),
        removed=make_df(spark, [("b", 0), ("c", 0)], KEY_VALUE_SCHEMA),
    )
    assert_same_rows(table.read(), [("a", 1), ("a", 1), ("b", 4), ("b", 5)])
    table.replace(make_df(spark, [("c", 6)], KEY_VALUE_SCHEMA))

    assert_same_rows(table.read(), [("a", 1), ("a", 1), ("b", 4), ("b", 5), ("c", 6)])
    assert len({Path(file).parents[1] for file in table.read().inputFiles()}) == 2
    assert_same_rows(initial_df, [("a", 1), ("a", 1), ("b", 2), ("c", 3)])


def test_small_upserts_read_and_compact_only_affected_partitions(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "id bigint, value int",
        ["id"],
        range_partition_expr("id", 1000),
        max_changes=2,
    )
    table.initialise(spark.range(20_000).withColumn("value", F.lit(0)))
    for value in (1, 2, 3):
        table.replace(spark.range(5007, 5008).withColumn("value", F.lit(value)))

    matched_df = table.read(spark.range(5006, 5008))
    assert_same_rows(matched_df, [(5006, 0), (5007, 3)])
    assert spark.read.parquet(*matched_df.inputFiles()).count() == 1001
    assert (
        sum(len(read_parquet_rows(file)) for file in tmp_path.rglob("*.parquet"))
        == 20_000 + 2 * 1000 + 3
    )
    assert as_rows(table.read().agg(F.count("*"), F.sum("value"))) == [(20_000, 3)]


def test_labelled_upsert_is_idempotent_and_atomic(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    with fail_before_commit(), pytest.raises(InterruptedError):
        table.replace(make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA), label="night/1")
    assert table.find("night/1") is None and table.read().isEmpty()
    for value in (2, 3):
        table.replace(make_df(spark, [("a", value)], KEY_VALUE_SCHEMA), label="night/1")
    assert as_rows(table.read()) == [("a", 2)]


def test_existing_tables_are_never_overwritten(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(1), str(tmp_path))


def test_write_files_merges_parts_from_multiple_tasks(spark, tmp_path):
    file_name = F.when(F.col("id") % 100 == 0, "small/a.txt.gz").otherwise("large.txt")
    chunks_df = (
        spark.range(5000)
        .repartition(5)
        .select(
            "id",
            file_name.alias("name"),
            F.format_string("%s\n", "id").alias("content"),
        )
    )

    named_files.write_files(chunks_df, str(tmp_path), ["id"])

    assert sorted(os.listdir(tmp_path)) == ["large.txt", "small"]
    assert (tmp_path / "large.txt").read_text().split() == [
        str(n) for n in range(5000) if n % 100
    ]
    assert (tmp_path / "small/a.txt.gz").read_text().split() == [
        str(n) for n in range(0, 5000, 100)
    ]


def test_write_lines_avoids_single_task_concatenation(spark, tmp_path, monkeypatch):
    def fail_on_concatenate(storage, part_paths, output_path):
        raise AssertionError("One task was given every part.")

    monkeypatch.setattr(named_files, "_concatenate", fail_on_concatenate)
    monkeypatch.setattr(named_files, "task_count", lambda spark: 7)
    lines_df = spark.range(5000).selectExpr(
        "id AS line_no", "string(id % 2) AS name", "concat('é', id) AS line_text"
    )

    for df in (lines_df.limit(0), lines_df, lines_df):
        write_lines(df, str(tmp_path), "head")

    expected = {
        str(parity): "head\n" + "".join(f"é{n}\n" for n in range(parity, 5000, 2))
        for parity in (0, 1)
    }
    assert {
        path.name: path.read_text("utf-8") for path in tmp_path.iterdir()
    } == expected


def test_commit_files_is_idempotent_and_rejects_overwrites_and_path_traversal(tmp_path):
    for part in "abc":
        (tmp_path / part).write_text(part)
    files = [("one", [f"{tmp_path}/a"]), ("two", [f"{tmp_path}/b", f"{tmp_path}/c"])]
    for _ in range(2):
        named_files.commit_files(f"{tmp_path}/out", str(tmp_path), files)
    assert {path.name: path.read_text() for path in (tmp_path / "out").iterdir()} == {
        "one": "a",
        "two": "bc",
    }
    with pytest.raises(FileExistsError, match="other content"):
        named_files.commit_files(
            f"{tmp_path}/out", str(tmp_path), [("one", [f"{tmp_path}/b"])]
        )
    with pytest.raises(ValueError, match="inside its folder"):
        named_files.commit_files(
            f"{tmp_path}/out", str(tmp_path), [("../b2", [f"{tmp_path}/b"])]
        )


def test_extension_removal_matches_splitext_and_path_escaping_round_trips(spark):
    path = F.col("path")
    paths_df = make_df(
        spark, [(raw_path,) for raw_path in EDGE_CASE_PATHS], "path string"
    )
    for raw_path, stem, escaped, unescaped in paths_df.select(
        path,
        without_extension(path),
        escape_path(path),
        unescape_path(escape_path(path)),
    ).collect():
        assert (stem, unescaped) == (os.path.splitext(raw_path)[0], raw_path)
        assert all(
            part and part[0] not in "._" and ":" not in part
            for part in escaped.split("/")
        )


def make_stub_cluster_session(settings: dict[str, str]) -> SimpleNamespace:
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    assert workspace.new_scratch_path(
        make_stub_cluster_session({"spark.checkpoint.dir": "hdfs:///work/"}), "x"
    ).startswith("hdfs:///work/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_scratch_path(make_stub_cluster_session({}), "x")
