"""Readers and writers for text files: transcript TSVs, corpora, vocabularies and result CSVs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from speechtables.functions.numbers import round_exactly
from speechtables.functions.vocabulary import STOCK_VOCABULARY, Vocabulary
from speechtables.operators.ordering import with_preceding_aggregates
from speechtables.operators.partitioning import lookup_join
from speechtables.sources import filesystem
from speechtables.sources.named_files import (
    list_files,
    open_filesystem,
    require_scannable,
    relative_file_name,
    write_files,
)
from speechtables.workspace import materialize

# Maps transcript table columns (all strings) to their TSV header names.
TSV_COLUMNS = {"wav_path": "path", "sentence": "sentence"}

FEW_SHOT_CSV_SCHEMA = "i int, k int, f1 double"
ERROR_RATE_CSV_SCHEMA = (
    "model string, model_lm boolean, testset string, wer double, cer double"
)

# Fail the job if a result file has a mismatched header or a malformed line.
_STRICT_CSV_OPTIONS = {
    "pathGlobFilter": "*.csv",
    "recursiveFileLookup": True,
    "header": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "escape": '"',
}
_VERBATIM_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder as one row per line, with ``file_path`` (relative to ``path``) and ``line_text``.

    Hidden files are ignored. A name with a leading underscore, which Spark would silently skip, raises an error.
    """
    return _read_lines_with_sort_keys(spark, path).select("file_path", "line_text")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_lines`, with a 1-based ``line_no``. Large files are still read in multiple splits."""
    numbered = with_preceding_aggregates(
        materialize(_read_lines_with_sort_keys(spark, path)),
        ["file_path"],
        ["arrival"],
        count="n_before",
    )
    return numbered.select(
        "file_path", (F.col("n_before") + 1).alias("line_no"), "line_text"
    )


def write_lines(
    lines: DataFrame, folder: str, header: str | None = None, *, large: bool = True
) -> None:
    """Write one UTF-8 file per ``name`` with its ``line_text`` ordered by ``line_no``. Nulls become blank lines."""
    content = F.concat(F.coalesce("line_text", F.lit("")), F.lit("\n"))
    chunks = lines.select("name", "line_no", content.alias("content"))
    if header is not None:
        headers = (
            lines.select("name").distinct().withColumn("content", F.lit(f"{header}\n"))
        )
        chunks = chunks.unionByName(headers, allowMissingColumns=True)
    write_files(chunks, folder, ["line_no"], large=large)


def write_transcript_files(transcripts: DataFrame, name: Column, folder: str) -> None:
    """Write transcript lines, ordered by ``line_id``, to the TSV files given by ``name``.

    Fields are not quoted. Tabs and line breaks inside a field become spaces, and nulls become empty fields.
    """
    fields = (
        F.translate(F.coalesce(field, F.lit("")), "\t\r\n", "   ")
        for field in TSV_COLUMNS
    )
    lines = transcripts.select(name, "line_id", F.concat_ws("\t", *fields)).toDF(
        "name", "line_no", "line_text"
    )
    write_lines(lines, folder, "\t".join(TSV_COLUMNS.values()))


def read_transcript_files(spark: SparkSession, path: str) -> DataFrame:
    """Read TSV rows as ``tsv_path``, ``wav_path`` and ``sentence``. Empty fields become null; others are unchanged.

    The ``path`` and ``sentence`` columns are resolved from each file's header; a missing column raises an error.
    Lines are split manually because Spark's CSV reader drops whitespace-only lines unless it reads each file in
    a single task. A data line may be identical to the header, so only one occurrence per file is dropped.
    """
    lines = _read_lines_with_sort_keys(spark, path).filter(F.col("line_text") != "")
    column_names = F.split("header", "\t")
    headers = materialize(
        lines.groupBy("file_path")
        .agg(
            F.min(F.struct("bucket", "arrival", "line_text"))["line_text"].alias(
                "header"
            )
        )
        .withColumns(
            {
                field: F.array_position(column_names, name).cast("int") - 1
                for field, name in TSV_COLUMNS.items()
            }
        )
    )
    if invalid_header := headers.filter(F.least(*TSV_COLUMNS) < 0).first():
        raise ValueError(
            f"The header of {invalid_header.file_path} lacks one of the columns {list(TSV_COLUMNS.values())}."
        )

    lines = lookup_join(lines.select("file_path", "line_text"), headers, ["file_path"])
    matches_header = F.col("line_text") == F.col("header")
    header_lines = headers.withColumn("line_text", F.col("header")).select(
        lines.columns
    )
    data_matching_header = lines.filter(matches_header).exceptAll(header_lines)
    data_lines = (
        lines.filter(~matches_header)
        .union(data_matching_header)
        .withColumn("parts", F.split("line_text", "\t"))
    )
    fields = (
        F.nullif(F.get("parts", field), F.lit("")).alias(field) for field in TSV_COLUMNS
    )
    return data_lines.select(F.col("file_path").alias("tsv_path"), *fields)


def read_vocabulary(spark: SparkSession, path: str | None) -> Vocabulary:
    """Load a token-to-id vocabulary from a JSON file, or return the stock vocabulary if no path is given."""
    return (
        Vocabulary.from_json(filesystem.read_text(spark, path))
        if path
        else STOCK_VOCABULARY
    )


def read_few_shot_results(spark: SparkSession, path: str) -> DataFrame:
    """Read few-shot experiment results from CSV. Each file or folder directly under ``path`` is one ``study``."""
    require_scannable(spark, path, ".csv")
    df = spark.read.csv(path, FEW_SHOT_CSV_SCHEMA, **_STRICT_CSV_OPTIONS)
    study = F.regexp_replace(
        F.substring_index(relative_file_name(spark, path), "/", 1), r"\.csv\z", ""
    )
    return df.select(study.alias("study"), *df.columns)


def read_error_rates(spark: SparkSession, path: str) -> DataFrame:
    """Read ASR evaluation CSVs, resolving columns from each file's header. A missing column raises an error.

    Spark's CSV reader resolves columns by position and would apply the first file's column order to every file.
    """
    schema = to_arrow_schema(StructType.fromDDL(ERROR_RATE_CSV_SCHEMA))

    def parse_csv_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parse_options = csv.ParseOptions(newlines_in_values=True)
        convert_options = csv.ConvertOptions(
            column_types=schema, include_columns=schema.names
        )
        for fs, file_path in (
            open_filesystem(uri)
            for batch in batches
            for uri in batch["uri"].to_pylist()
        ):
            with fs.open_input_file(file_path) as stream:
                yield from csv.open_csv(
                    stream, parse_options=parse_options, convert_options=convert_options
                )

    return (
        list_files(spark, path)
        .filter(F.col("name").endswith(".csv"))
        .mapInArrow(parse_csv_files, ERROR_RATE_CSV_SCHEMA)
    )


def write_error_rates(rates: DataFrame, folder: str, name: str) -> None:
    """Write ``model``, ``model_lm``, ``testset``, and WER and CER rounded to three decimals, as a CSV file."""
    lm_flag = F.initcap(F.col("model_lm").cast("string")).alias("model_lm")
    rounded_rates = (
        round_exactly(F.col(rate), 3).alias(rate) for rate in ("wer", "cer")
    )
    sort_key = F.struct("testset", "model", "model_lm", "wer", "cer")
    write_result_csv(
        rates.select("model", lm_flag, "testset", *rounded_rates),
        folder,
        name,
        sort_key,
    )


def write_result_csv(df: DataFrame, folder: str, name: str, sort_key: Column) -> None:
    """Write a result table, sorted by ``sort_key``, as one CSV file with a header, even if it has no rows."""
    csv_line = F.to_csv(F.struct(*df.columns), _VERBATIM_CSV_OPTIONS)
    lines = df.select(sort_key.alias("line_no"), csv_line.alias("line_text"))
    header = df.sparkSession.range(1).select(
        F.lit(",".join(df.columns)).alias("line_text")
    )
    write_lines(
        lines.unionByName(header, allowMissingColumns=True).withColumn(
            "name", F.lit(name)
        ),
        folder,
        large=False,
    )


def _read_lines_with_sort_keys(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_lines`, with ``bucket`` and ``arrival`` sort keys that give the line order within a file."""
    require_scannable(spark, path)
    return spark.read.text(path, recursiveFileLookup=True).select(
        relative_file_name(spark, path).alias("file_path"),
        F.col("_metadata.file_block_start").alias("bucket"),
        F.monotonically_increasing_id().alias("arrival"),
        F.col("value").alias("line_text"),
    )
