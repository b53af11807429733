"""Vectorized processing of Arrow batches, sliced so that task memory does not grow with input size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 19
# Per-row overhead added to the text size, so that slices of empty strings are also bounded.
ROW_BYTES = 256


def text_or_empty(col_name: str) -> Column:
    """Return a column as text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def bytes_or_empty(col_name: str) -> Column:
    """Cast a text column to binary, treating null as an empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit("")).cast("binary")


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split items into consecutive index ranges, each totaling at most ``limit`` plus the size of its last item."""
    range_ids = (np.cumsum(sizes) - sizes) // limit
    return list(
        pairwise([*np.flatnonzero(run_start_mask(range_ids)).tolist(), len(sizes)])
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``limit`` bytes or list elements.

    Size is measured on the first column, which must contain text or lists.
    """
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch.column(0).type)
            else pc.binary_length
        )
        sizes = length_fn(batch.column(0)).to_numpy().astype(np.int64) + ROW_BYTES
        for start, end in split_ranges_by_size(sizes, limit):
            yield batch.slice(start, end - start)
    # Python workers are reused, so release Arrow's unused memory for later tasks that need it for NumPy.
    pa.default_memory_pool().release_unused()


def append_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    schema: str,
    compute: Callable[..., Sequence],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Append the columns in ``schema`` without a shuffle, replacing existing columns of the same name.

    ``compute`` receives a slice of each input and returns one sequence per new column. The first input must not
    contain nulls.
    """
    new_schema = StructType.fromDDL(schema)
    arrow_types = [to_arrow_type(field.dataType) for field in new_schema]
    n_inputs = len(inputs)
    input_aliases = [f"input_{i}" for i in range(n_inputs)]
    alias_to_name = {f"column_{i}": name for i, name in enumerate(df.columns)}
    passthrough_cols = [
        alias
        for alias, name in alias_to_name.items()
        if name.lower() not in new_schema.names
    ]
    source_df = (
        df.select(*inputs, "*")
        .toDF(*input_aliases, *alias_to_name)
        .select(*input_aliases, *passthrough_cols)
    )
    output_cols = [*passthrough_cols, *new_schema.names]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_bytes):
            values = compute(*batch.columns[:n_inputs])
            arrays = [
                pa.array(column, arrow_type)
                for column, arrow_type in zip(values, arrow_types, strict=True)
            ]
            yield pa.record_batch(
                [*batch.columns[n_inputs:], *arrays], names=output_cols
            )

    result_df = source_df.mapInArrow(
        process_batches,
        StructType([*source_df.schema.fields[n_inputs:], *new_schema.fields]),
    )
    return result_df.toDF(
        *(alias_to_name[alias] for alias in passthrough_cols), *new_schema.names
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers uniformly over 64 bits using the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31
