"""Order-dependent calculations that avoid sending all rows of a key to one task.

A window partitioned by recording, file or dataset would sort all its rows in a single task. Instead, the caller
adds a ``bucket`` column that is non-decreasing in the sort order. Windows run within each bucket, and only one or
two summary rows per bucket are combined to handle bucket boundaries. Keys and buckets must not be null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speechtables.functions.numbers import coalesce_zero
from speechtables.operators.partitioning import drop_null_keys
from speechtables.workspace import materialize


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    *,
    count: str | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows with the same key, excluding the current row.

    ``count`` names the output column for the number of preceding rows, i.e. the zero-based row index. ``maxima``
    maps output column names to expressions whose running maximum is computed; it is null if no value precedes.
    """
    maxima = maxima or {}
    aggregates = {name: (F.max, expr) for name, expr in maxima.items()}
    if count:
        aggregates[count] = (F.sum, F.lit(1))
    bucket_keys = [*keys, "bucket"]
    df = drop_null_keys(df, bucket_keys)

    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = df.groupBy(*bucket_keys).agg(
        *(
            agg_fn(agg_fn(expr)).over(preceding_buckets).alias(f"_{name}")
            for name, (agg_fn, expr) in aggregates.items()
        )
    )
    preceding_rows = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_aggs = df.withColumns(
        {
            name: agg_fn(expr).over(preceding_rows)
            for name, (agg_fn, expr) in aggregates.items()
        }
    )

    combined = {name: F.greatest(name, f"_{name}") for name in maxima}
    if count:
        combined[count] = coalesce_zero(count) + coalesce_zero(f"_{count}")
    return (
        local_aggs.join(prefix_aggs, bucket_keys)
        .withColumns(combined)
        .select(*local_aggs.columns)
    )


def with_row_index(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], index_col: str
) -> DataFrame:
    """Add a zero-based row index per key, using range partitioning for a sort order without natural buckets."""
    bucketed = df.repartitionByRange(*keys, *order).withColumn(
        "bucket", F.spark_partition_id()
    )
    return with_preceding_aggregates(
        materialize(bucketed), keys, order, count=index_col
    ).drop("bucket")


def merge_segments(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    is_start: Column,
    merge_exprs: Mapping[str, Column],
) -> DataFrame:
    """Split each key's rows into segments that begin where ``is_start`` is true, and aggregate each into one row.

    The result has the keys, the segment's minimum ``position_col`` and the aggregates in ``merge_exprs``. These
    are applied within buckets and again across buckets, so each must read the column it is named after.
    """
    bucket_window = Window.partitionBy(*keys, "bucket")
    aggregates = [
        F.min(position_col).alias(position_col),
        *(expr.alias(name) for name, expr in merge_exprs.items()),
    ]
    partial_segments = (
        df.withColumn(
            "_head",
            F.max(F.when(is_start, F.col(position_col))).over(
                bucket_window.orderBy(position_col)
            ),
        )
        .groupBy(*keys, "bucket", "_head")
        .agg(*aggregates)
    )
    # A partial segment with a null _head continues an earlier one, and a bucket's last segment may continue in the
    # next. Only these share their key's null _lane partition; the rest are complete and stay partitioned by bucket.
    is_complete = F.col("_head") < F.max("_head").over(bucket_window)
    merge_window = Window.partitionBy(*keys, "_lane").orderBy(position_col)
    return (
        partial_segments.withColumn("_lane", F.when(is_complete, F.col("bucket")))
        .withColumn("_head", F.max("_head").over(merge_window))
        .groupBy(*keys, "_lane", "_head")
        .agg(*aggregates)
        .drop("_lane", "_head")
    )
