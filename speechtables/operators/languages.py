"""Language identification: pooling embeddings by region and classifying them."""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from speechtables.functions.numbers import (
    EMBEDDING_WIDTH,
    argmax,
    is_valid_vector,
    coalesce_zero,
)
from speechtables.functions.timing import LANGUAGE_PAD_MS, padded_start
from speechtables.operators.intervals import (
    REGION_KEYS,
    get_key_bounds,
    explode_into_cells,
)
from speechtables.operators.partitioning import task_count
from speechtables.sources import filesystem

MAX_ITERATIONS = 1000

# At this size a cell holds about a megabyte of embeddings, and few regions span multiple cells.
POOLING_CELL_MS = 1_000_000

# The model has one row of coefficients per language. More folder names than this indicate invalid input.
MAX_LANGUAGES = 10_000

# Features with a smaller sum of squared deviations are excluded: under regularization they cannot affect a score.
MIN_SQUARED_DEVIATIONS = 1e-4

# Each training iteration is a Spark job; with fewer clips per task, scheduling overhead outweighs the parallelism.
CLIPS_PER_TASK = 20_000

_PARTIAL_SUMS_SCHEMA = pa.schema(
    dict.fromkeys((*REGION_KEYS, "n_windows"), pa.int64())
    | {"total": pa.list_(pa.float64())}
)


def pool_windows(
    regions: DataFrame,
    windows: DataFrame,
    pad_ms: int = LANGUAGE_PAD_MS,
    embedding_width: int = EMBEDDING_WIDTH,
) -> DataFrame:
    """Compute the mean ``embedding`` and count (``n_windows``) of the valid windows overlapping each distinct region.

    Regions are left-padded for the overlap check but keep their original times. The embedding is null if no
    window overlaps. Partial sums are computed per join cell, so one task never needs all of a long region's windows.
    """

    def sum_vectors(vectors: Column) -> Column:
        first = F.get(vectors, 0).cast("array<double>")
        rest = F.slice(vectors, 2, F.size(vectors))
        return F.aggregate(
            rest, first, lambda acc, vector: F.zip_with(acc, vector, lambda a, b: a + b)
        )

    valid_embedding = F.when(
        is_valid_vector(F.col("embedding"), embedding_width), F.col("embedding")
    )
    windows = windows.select("rec_id", "start_ms", "end_ms", valid_embedding).toDF(
        "rec_id", "opens", "closes", "embedding"
    )
    padded_regions = regions.select(
        *REGION_KEYS, padded_start(pad_ms).alias("heard_from")
    )
    starts = padded_regions.select("rec_id", "heard_from").union(
        windows.select("rec_id", "opens")
    )
    bounds = get_key_bounds(starts, F.col("heard_from"))
    region_cells, window_cells = (
        explode_into_cells(
            df, bounds, F.col(start), F.col(end), POOLING_CELL_MS
        ).groupBy("rec_id", "cell")
        for df, start, end in (
            (padded_regions, "heard_from", "end_ms"),
            (windows, "opens", "closes"),
        )
    )
    partial_sums = region_cells.cogroup(window_cells).applyInArrow(
        _sum_windows, from_arrow_schema(_PARTIAL_SUMS_SCHEMA)
    )
    mean = F.transform("total", lambda value: value / F.col("n_windows"))
    return (
        partial_sums.unionByName(regions.select(*REGION_KEYS), allowMissingColumns=True)
        .groupBy(*REGION_KEYS)
        .agg(
            coalesce_zero(F.sum("n_windows")).alias("n_windows"),
            sum_vectors(F.collect_list("total")).alias("total"),
        )
        .select(
            *REGION_KEYS,
            "n_windows",
            F.when(F.col("n_windows") > 0, mean).alias("embedding"),
        )
    )


def _sum_windows(regions: pa.Table, windows: pa.Table) -> pa.Table:
    """Return, per region, the count and embedding sum of the distinct windows whose overlap starts in this cell."""
    windows = windows.drop_null()
    if not len(regions) or not len(windows):
        return _PARTIAL_SUMS_SCHEMA.empty_table()
    spans, unique_idx = np.unique(
        np.column_stack([windows["opens"], windows["closes"]]),
        axis=0,
        return_index=True,
    )
    vectors = (
        windows["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(windows), -1)[unique_idx]
    )
    (window_starts, window_ends), cell = spans.T, regions["cell"][0].as_py()
    starts = regions["heard_from"].to_numpy()
    ends = regions["end_ms"].to_numpy()

    # Two binary searches narrow each region down to a small range of candidate windows.
    first_candidate = np.searchsorted(
        np.maximum.accumulate(window_ends), starts, side="right"
    )
    n_candidates = (np.searchsorted(window_starts, ends) - first_candidate).clip(min=0)
    region_idx = np.repeat(np.arange(len(regions)), n_candidates)
    window_idx = (
        np.arange(len(region_idx))
        + (first_candidate + n_candidates - np.cumsum(n_candidates))[region_idx]
    )
    mask = (window_ends[window_idx] > starts[region_idx]) & (
        np.maximum(window_starts[window_idx], starts[region_idx]) >= cell
    )
    matched_idx, offsets, counts = np.unique(
        region_idx[mask], return_index=True, return_counts=True
    )
    sums = np.add.reduceat(vectors[window_idx[mask]], offsets, dtype=np.float64)
    arrow_sums = pa.FixedSizeListArray.from_arrays(sums.ravel(), vectors.shape[1])
    return pa.table(
        [*regions.select(REGION_KEYS).take(matched_idx).columns, counts, arrow_sums],
        schema=_PARTIAL_SUMS_SCHEMA,
    )


def count_clips_by_language(labelled_clips: DataFrame) -> dict[str, int]:
    """Return the clip count for each ``lang``, sorted by language name."""
    clip_counts = (
        labelled_clips.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if not clip_counts:
        raise ValueError("There is no usable clip to train the language classifier on.")
    if len(clip_counts) > MAX_LANGUAGES:
        raise ValueError(f"The clips name more than {MAX_LANGUAGES} languages.")
    return dict(clip_counts)


@dataclass(frozen=True)
class LanguageClassifier:
    """Multinomial logistic regression from embeddings to language names."""

    model: LogisticRegressionModel
    languages: list[str]
    iterations: int
    converged: bool

    @classmethod
    def fit(
        cls,
        labelled_clips: DataFrame,
        *,
        balanced: bool = False,
        max_iter: int = MAX_ITERATIONS,
    ) -> LanguageClassifier:
        """Fit on unscaled features, minimising the summed log loss plus half the squared L2 norm of the coefficients.

        If ``balanced`` is set, class weights make every language contribute equally to the loss.
        """
        clips = (
            labelled_clips.select("lang", "embedding")
            .repartition(task_count(labelled_clips.sparkSession))
            .persist()
        )
        try:
            return cls._fit(clips, count_clips_by_language(clips), balanced, max_iter)
        finally:
            clips.unpersist()

    @classmethod
    def _fit(
        cls,
        clips: DataFrame,
        clip_counts: dict[str, int],
        balanced: bool,
        max_iter: int,
    ) -> LanguageClassifier:
        n_clips = sum(clip_counts.values())
        class_weights = [
            n_clips / (len(clip_counts) * count) if balanced else 1.0
            for count in clip_counts.values()
        ]
        label = (
            F.array_position(F.lit(list(clip_counts)), F.col("lang")).cast("int") - 1
        )
        examples = clips.select(
            label.cast("double").alias("label"),
            F.lit(class_weights)[label].alias("weight"),
            array_to_vector("embedding").alias("vector"),
        )
        # Zero out near-constant features: Spark's optimizer scales by standard deviation and stalls on them.
        variances = (
            examples.select(Summarizer.variance(F.col("vector"))).first()[0].toArray()
        )
        feature_mask = Vectors.dense(variances * n_clips > MIN_SQUARED_DEVIATIONS)
        examples = ElementwiseProduct(
            scalingVec=feature_mask, inputCol="vector", outputCol="features"
        ).transform(examples)
        # Spark averages the loss over weights that sum to n_clips, so scale the penalty by the same factor.
        estimator = LogisticRegression(
            family="multinomial",
            regParam=1 / n_clips,
            standardization=False,
            weightCol="weight",
            maxIter=max_iter,
        )
        model = estimator.fit(examples.coalesce(math.ceil(n_clips / CLIPS_PER_TASK)))
        iterations = model.summary.totalIterations
        return cls(model, list(clip_counts), iterations, iterations < max_iter)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageClassifier:
        if not cls.is_saved(spark, path):
            raise FileNotFoundError(
                f"No language classifier is saved at {path}. Train one first."
            )
        metadata = json.loads(filesystem.read_text(spark, f"{path}/classifier.json"))
        return cls(
            LogisticRegressionModel.load(f"{path}/{metadata.pop('model_folder')}"),
            **metadata,
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return filesystem.exists(spark, f"{path}/classifier.json")

    def save(self, spark: SparkSession, path: str) -> LanguageClassifier:
        """Save the classifier and return a reloaded copy.

        Use the copy for prediction: a freshly fitted model serializes its training summary, and with it the
        Spark session, into every task.
        """
        # Write the metadata file that points to the model last, so an interrupted save can be retried.
        model_folder = f"model-{uuid4().hex}"
        self.model.save(f"{path}/{model_folder}")
        filesystem.write_text(
            spark,
            f"{path}/classifier.json",
            json.dumps(self.facts | {"model_folder": model_folder}),
        )
        return self.load(spark, path)

    @property
    def facts(self) -> dict:
        return {
            "languages": self.languages,
            "iterations": self.iterations,
            "converged": self.converged,
        }

    @property
    def width(self) -> int:
        return self.model.numFeatures

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_lang`` and its ``probability``. Both are null if ``embedding`` is null."""
        features = array_to_vector(
            F.coalesce("embedding", F.array_repeat(F.lit(0.0), self.width))
        )
        predictions = self.model.transform(df.withColumn("features", features))
        probabilities = F.col("_chances")
        return predictions.withColumn(
            "_chances",
            F.when(F.col("embedding").isNotNull(), vector_to_array("probability")),
        ).select(
            *df.columns,
            F.get(F.lit(self.languages), argmax(probabilities)).alias("predicted_lang"),
            F.array_max(probabilities).alias("probability"),
        )

    def coefficient_matrix(self) -> np.ndarray:
        """Return one row of coefficients per language, with the intercept last. Intercepts sum to 0."""
        intercepts = self.model.interceptVector.toArray()
        intercepts = (
            intercepts - intercepts.mean() if len(self.languages) > 1 else np.zeros(1)
        )
        return np.column_stack([self.model.coefficientMatrix.toArray(), intercepts])

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return the coefficients as one row per language and feature. Feature -1 is the intercept."""
        columns = {
            "lang": np.repeat(self.languages, self.width + 1),
            "feature_no": np.tile(
                np.arange(-1, self.width, dtype=np.int32), len(self.languages)
            ),
            "coefficient": np.roll(self.coefficient_matrix(), 1, axis=1).ravel(),
        }
        return spark.createDataFrame(pa.table(columns))
