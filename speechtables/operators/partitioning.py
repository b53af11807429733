"""Join and shuffle helpers for data with skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Broadcasting two million 64-bit keys takes a few dozen megabytes.
MAX_BROADCAST_KEYS = 2_000_000

# Keys with fewer rows than this do not cause straggler tasks.
HOT_KEY_ROWS = 10_000
# Any key ranked below this many by frequency accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000


def lookup_join(
    df: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, with a lookup ``table`` that has few rows per key.

    Spark broadcasts a side if it is small enough, and otherwise splits skewed partitions at runtime. It cannot
    split them if a side is already partitioned by the join keys, e.g. after an aggregation, and downstream steps
    would inherit the skewed partitioning. Also joining on a hash of the keys avoids both problems.
    """
    dtypes = dict(df.dtypes)
    key_hash = F.xxhash64(*(F.col(key).cast(dtypes[key]) for key in join_keys))
    joined = df.withColumn("_route", key_hash).join(
        table.withColumn("_route", key_hash), ["_route", *join_keys], how
    )
    lookup_cols = [name for name in joined.columns[1:] if name not in dtypes]
    return joined.select(*dtypes, *lookup_cols)


def narrow_lookup_join(
    df: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run :func:`lookup_join` for a ``df`` that is expensive to shuffle and a table with a few small columns.

    The table is counted first and broadcast if it is small enough. Otherwise Spark would learn its size only
    after shuffling ``df``. The result is the same either way.
    """
    return lookup_join(
        df,
        F.broadcast(table) if table.count() <= MAX_BROADCAST_KEYS else table,
        join_keys,
        how,
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys_df``, using a semi join that is broadcast unless there are too many keys."""
    return narrow_lookup_join(df, keys_df.select(key), [key], "left_semi")


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the most frequent non-null values of ``key`` that have at least ``HOT_KEY_ROWS`` rows."""
    counts = (
        drop_null_keys(df, [key])
        .groupBy(key)
        .count()
        .filter(F.col("count") >= HOT_KEY_ROWS)
    )
    return [row[key] for row in counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS)]


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``keys`` is null.

    A join adds this filter to its own branch of the query plan. Applying it before the plan branches keeps the
    shared subplan identical, so Spark computes it only once.
    """
    return df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))


def newest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row for each key by ``order``. Each task deduplicates locally before the shuffle."""
    latest_first = Window.partitionBy(*keys).orderBy(*map(F.desc, order))
    return (
        df.withColumn("_age", F.row_number().over(latest_first))
        .filter(F.col("_age") == 1)
        .drop("_age")
    )


def task_count(spark: SparkSession) -> int:
    """Return the task count for a CPU-bound step: on a cluster, at least the number of shuffle partitions.

    Passing an explicit count to ``repartition`` stops Spark from coalescing small partitions into a few slow tasks.
    """
    cores = spark.sparkContext.defaultParallelism
    if spark.sparkContext.master.startswith("local["):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def repartition_and_sort(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Repartition by ``keys`` and sort within partitions, so one task can stream each key's rows in ``order``."""
    return df.repartition(task_count(df.sparkSession), *keys).sortWithinPartitions(
        *keys, order
    )
