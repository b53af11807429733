"""Helpers for building small test archives and comparing tables."""

from __future__ import annotations

import io
import math
import re
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from speechtables.sources import filesystem, keyed_table
from speechtables.sources.tables import SCHEMAS

Table = DataFrame | pa.Table | Iterable[tuple]


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table. ``schema`` is a DDL string or an archive table name. Requires an active SparkSession."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_archive(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write an archive with the given rows and return its path. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(tables.pop(name, []), name), folder / f"{name}.parquet"
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def read_parquet_rows(path: Path | str, *columns: str) -> list[tuple]:
    """Read the rows of a Parquet file or directory without Spark."""
    return as_rows(pq.read_table(path, columns=list(columns) or None))


def read_archive_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return read_parquet_rows(f"{data_dir}/{table_name}.parquet", *columns)


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if name in query:
                connection.execute(
                    f"CREATE TABLE {name} AS FROM read_parquet(?)",
                    [f"{data_dir}/{name}.parquet"],
                )
        return pa.table(connection.sql(query))


def get_plan_text(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_exchange_row_counts(
    df: DataFrame, exchange_type: str = "Shuffle"
) -> list[float]:
    """Execute ``df`` and return the row count of each 'Shuffle' or 'Broadcast' stage, to three significant digits."""
    df.collect()
    return [
        float(count)
        for count in re.findall(
            rf"{exchange_type}QueryStage .*rowCount=([\d.E+]+)", get_plan_text(df)
        )
    ]


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the query plan of every Parquet write, since that lineage is lost when the table is read back."""
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_plan_text(writer._df))
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def as_rows(table: Table) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    rows = zip(*table.to_pydict().values()) if isinstance(table, pa.Table) else table
    return [tuple(map(_normalize_value, row)) for row in rows]


def assert_same_rows(actual: Table, expected: Table, tolerance: float = 1e-9) -> None:
    """Assert that the rows match, including duplicates and ignoring order. Floats may differ by ``tolerance``."""
    if hasattr(actual, "schema") and hasattr(expected, "schema"):
        assert actual.schema.names == expected.schema.names
    actual_rows, expected_rows = (
        sorted(as_rows(table), key=_sort_key) for table in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert _is_close(left, right, tolerance), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"surplus {actual_rows[len(expected_rows) :][:3]}, missing {expected_rows[len(actual_rows) :][:3]}"


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Reduce the Arrow batch size so that rows with the same key span multiple batches."""
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    )


def fail_before_commit(after: int = 0) -> AbstractContextManager:
    """Allow ``after`` keyed table commits, then fail the next one between writing its data and its commit marker."""
    original_write_text = filesystem.write_text
    commit_markers = []

    def write_or_fail(spark: SparkSession, path: str, text: str) -> None:
        if path.endswith(keyed_table.FINISHED_MARKER):
            if len(commit_markers) == after:
                raise InterruptedError
            commit_markers.append(path)
        original_write_text(spark, path, text)

    return mock.patch.object(filesystem, "write_text", write_or_fail)


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    def contains_float(value: object) -> bool:
        return isinstance(value, float) or (
            isinstance(value, list) and any(map(contains_float, value))
        )

    return repr([value for value in row if not contains_float(value)]), repr(row)


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right
