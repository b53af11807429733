"""Seeded splits and samples of exact size.

Rows are ordered by a hash of the seed and row ID, so results are deterministic regardless of storage layout,
partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speechtables.operators.ordering import with_preceding_aggregates

# Target bucket size. Rows are bucketed by the leading bits of their hash, using enough bits to approximate it.
ROWS_PER_BUCKET = 65_536
MIN_BUCKET_BITS = 5


def percent_of(n_rows: int, pct: int) -> int:
    """Return ``pct`` percent of ``n_rows``, rounded up."""
    return -(-n_rows * pct // 100)


def shuffle_order(id_col: str, seed: int) -> list[Column]:
    """Return the sort keys for the pseudorandom row order defined by ``seed``."""
    return [_seeded_hash(F.lit(seed), id_col), F.col(id_col)]


def shuffle_rows(
    df: DataFrame, id_col: str, seeds: Sequence[int], n_rows: int
) -> DataFrame:
    """Replicate the ``n_rows`` rows per ``seed`` and add ``shuffle_no``, a zero-based rank in :func:`shuffle_order`."""
    bucket_bits = max(MIN_BUCKET_BITS, (n_rows // ROWS_PER_BUCKET).bit_length())
    hashed = df.withColumn("seed", F.explode(F.lit(list(seeds)))).withColumn(
        "_draw", _seeded_hash(F.col("seed"), id_col)
    )
    bucketed = hashed.withColumn("bucket", F.shiftright("_draw", 64 - bucket_bits))
    return with_preceding_aggregates(
        bucketed, ["seed"], ["_draw", id_col], count="shuffle_no"
    ).drop("_draw", "bucket")


def assign_label_by_rank(upper_bounds: Mapping[str | int, int]) -> Column:
    """Return the first label whose upper bound is greater than ``shuffle_no``."""
    return F.coalesce(
        *(
            F.when(F.col("shuffle_no") < bound, label)
            for label, bound in upper_bounds.items()
        )
    )


def holdout_split(df: DataFrame, id_col: str, seed: int, test_pct: int) -> DataFrame:
    """Add ``split``: 'test' for ``test_pct`` percent of the rows, rounded up, else 'train'. Not stratified."""
    n_rows = df.count()
    split = assign_label_by_rank(
        {"test": percent_of(n_rows, test_pct), "train": n_rows}
    )
    return shuffle_rows(df, id_col, [seed], n_rows).select(
        *df.columns, split.alias("split")
    )


def repeated_splits(
    df: DataFrame, id_col: str, n_folds: int, test_pct: int, train_pct: int
) -> DataFrame:
    """Assign an independent ``split`` per ``fold``: 'test', 'train' (``train_pct`` percent of the rest) or 'spare'."""
    n_rows = df.count()
    n_test = percent_of(n_rows, test_pct)
    split = assign_label_by_rank(
        {
            "test": n_test,
            "train": n_test + percent_of(n_rows - n_test, train_pct),
            "spare": n_rows,
        }
    )
    folds = shuffle_rows(df, id_col, range(1, n_folds + 1), n_rows)
    return folds.select(F.col("seed").alias("fold"), *df.columns, split.alias("split"))


def assign_nested_subsets(
    df: DataFrame, id_col: str, seed: int, percentages: Sequence[int]
) -> DataFrame:
    """Add ``smallest_pct``, the smallest nested subset that contains the row, or null if none does."""
    n_rows = df.count()
    smallest_pct = assign_label_by_rank(
        {pct: percent_of(n_rows, pct) for pct in sorted(percentages)}
    )
    return shuffle_rows(df, id_col, [seed], n_rows).select(
        *df.columns, smallest_pct.alias("smallest_pct")
    )


def sample_per_class(
    df: DataFrame, id_col: str, label_col: str, seed: int, sample_sizes: Sequence[int]
) -> DataFrame:
    """Return ``n_available`` and the sorted sample ``ids`` for each class and sample size ``k``.

    ``ids`` is null if the class has fewer than ``k`` rows. Each task keeps only its top ``max(sample_sizes)``
    rows per class before the shuffle.
    """
    class_window = Window.partitionBy(label_col).orderBy(*shuffle_order(id_col, seed))
    sampled_ids = (
        df.withColumn("turn", F.row_number().over(class_window))
        .filter(F.col("turn") <= max(sample_sizes))
        .groupBy(label_col)
        .agg(
            F.sort_array(F.collect_list(F.struct("turn", id_col)))[id_col].alias("ids")
        )
    )
    sample = F.when(
        F.col("k") <= F.col("n_available"), F.sort_array(F.slice("ids", 1, F.col("k")))
    )
    return (
        sampled_ids.join(
            df.groupBy(label_col).agg(F.count("*").alias("n_available")), label_col
        )
        .withColumn("k", F.explode(F.lit(list(sample_sizes))))
        .select(label_col, "k", "n_available", sample.alias("ids"))
    )


def _seeded_hash(seed: Column, id_col: str) -> Column:
    return F.xxhash64(seed.cast("bigint"), id_col)
