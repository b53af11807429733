"""Few-shot evaluation: measure how many clips per language the classifier needs, over many random splits.

Fitting each replicate separately would take thousands of Spark ML fits. Instead, replicates are grouped into
fixed-size batches (waves) and clips into fixed-size blocks, and state is held in DataFrames with one row per wave:

- Small samples: sampled clip indices are joined to the embeddings, and each wave's models are fitted in one task.
- Full training set: each optimiser step is one job that evaluates every wave on every block, sums the gradients
  per wave and updates each wave's optimiser state. The number of jobs depends only on the number of steps.
- Scoring: every wave's models are evaluated on every block, and F1 is aggregated from the prediction counts.

Splits are derived from the clip indices, so they are never stored or shuffled. Blocks are partitioned once into
groups (stacks) and persisted: a step sends only the trial points to each stack, which returns one partial sum per wave.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from speechtables.functions.numbers import EMBEDDING_WIDTH
from speechtables.kernels import regression
from speechtables.kernels.regression import BatchedLBFGS
from speechtables.kernels.replicates import Splits
from speechtables.operators.languages import LanguageClassifier, count_clips_by_language
from speechtables.operators.ordering import with_row_index
from speechtables.operators.partitioning import task_count
from speechtables.operators.sampling import percent_of
from speechtables.workspace import materialize

# Sentinel sample size that selects all training clips.
ALL_CLIPS = -1

CLIPS_PER_BLOCK = 16_384
# Limits on the (replicate, language) pairs and sampled clips per wave, which determine its number of replicates.
CLASSES_PER_WAVE = 512
DRAWS_PER_WAVE = 32_768
# Per-task limits on the blocks in a stack, the waves evaluated on it, and the partial sums to merge.
BLOCKS_PER_TASK = 8
WAVES_PER_TASK = 64
SUMS_PER_TASK = 128

# In whitened coordinates, the gradient norm approximates the distance from the optimum in standard errors.
FULL_FIT_TOLERANCE = 0.01

# Waves and blocks store their arrays pickled in a single binary column.
_WAVE_SCHEMA = "wave int, arrays binary"


def score_replicates(
    labelled_clips: DataFrame,
    n_replicates: int,
    ks: Sequence[int],
    test_pct: int,
    embedding_width: int = EMBEDDING_WIDTH,
) -> DataFrame:
    """Return ``n_train``, ``n_test``, held-out weighted ``f1`` and ``converged`` per replicate ``i`` and size ``k``.

    Replicate ``i`` holds out ``test_pct`` percent of the clips and fits the class-balanced classifier on ``k``
    training clips per language. If any language in the training split has fewer, ``n_train`` and ``f1`` are null.
    """
    if n_replicates < 1 or not ks or any(k < 1 and k != ALL_CLIPS for k in ks):
        raise ValueError(
            f"Give at least one replicate, and sizes that are positive or {ALL_CLIPS}."
        )
    clip_counts = count_clips_by_language(labelled_clips)
    n_test = percent_of(sum(clip_counts.values()), test_pct)
    design = ExperimentDesign(
        np.array(list(clip_counts.values())),
        embedding_width,
        n_test,
        n_replicates,
        sorted(set(ks) - {ALL_CLIPS}),
    )
    # Fitting the pilot model on all clips is a sequence of small jobs, so run it concurrently with data preparation.
    with ThreadPoolExecutor(1) as pool:
        pilot_future = (
            pool.submit(LanguageClassifier.fit, labelled_clips, balanced=True)
            if ALL_CLIPS in ks
            else None
        )
        clips = materialize(_index_clips(labelled_clips, clip_counts))
        blocks = materialize(_blocks(clips, design))
        with _persist_tiles(blocks, design.n_blocks, design.n_waves) as tiles:
            waves = materialize(_count_training_clips(tiles, design))
            models = (
                [materialize(_fit_sample_models(clips, waves, design))]
                if design.sample_sizes
                else []
            )
            if pilot_future:
                models.append(
                    _fit_full_models(
                        blocks, tiles, waves, design, pilot_future.result()
                    )
                )
            return materialize(
                _weighted_f1(
                    _count_predictions(tiles, reduce(DataFrame.union, models), design),
                    n_test,
                )
            )


@dataclass(frozen=True)
class ExperimentDesign:
    """Experiment parameters: clips per language, embedding width, test set size, replicate count and sample sizes."""

    sizes: np.ndarray
    width: int
    n_test: int
    n_replicates: int
    sample_sizes: Sequence[int]

    @property
    def n_drawn(self) -> int:
        """The number of clips to sample per language: the largest sample size, capped at the largest class size."""
        return min(max(self.sample_sizes, default=1), int(self.sizes.max()))

    @property
    def wave_size(self) -> int:
        return max(
            1, min(CLASSES_PER_WAVE, DRAWS_PER_WAVE // self.n_drawn) // len(self.sizes)
        )

    @property
    def n_waves(self) -> int:
        return math.ceil(self.n_replicates / self.wave_size)

    @property
    def n_blocks(self) -> int:
        return math.ceil(self.sizes.sum() / CLIPS_PER_BLOCK)

    def splits(self, wave: int) -> Splits:
        start = wave * self.wave_size
        return Splits(
            self.sizes,
            self.n_test,
            np.arange(start, min(start + self.wave_size, self.n_replicates)),
        )

    def block(self, clips: pa.Table) -> dict[str, np.ndarray]:
        """Convert clips to ``numbers``, ``languages`` and ``features`` arrays, sorted by clip index.

        The last feature is a constant 1 for the intercept.
        """
        clips = clips.sort_by("number")
        clip_indices = clips["number"].to_numpy()
        features = np.ones((len(clips), self.width + 1), np.float32)
        features[:, :-1] = (
            clips["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, self.width)
        )
        languages = np.searchsorted(self.sizes.cumsum(), clip_indices, side="right")
        return {"numbers": clip_indices, "languages": languages, "features": features}


def _index_clips(labelled_clips: DataFrame, clip_counts: dict[str, int]) -> DataFrame:
    offsets = F.map_from_arrays(
        F.lit(list(clip_counts)),
        F.lit(np.cumsum([0, *clip_counts.values()])[:-1].tolist()),
    )
    indexed = with_row_index(
        labelled_clips.select("lang", "clip_id", "embedding"),
        ["lang"],
        ["clip_id"],
        "place",
    )
    return indexed.select(
        (offsets[F.col("lang")] + F.col("place")).alias("number"), "embedding"
    )


def _blocks(clips: DataFrame, design: ExperimentDesign) -> DataFrame:
    def serialize_block(rows: pa.Table) -> pa.Table:
        return pa.table(
            {"block": rows["block"][:1], "arrays": [pickle.dumps(design.block(rows))]}
        )

    clips_with_block = clips.withColumn(
        "block", (F.col("number") % design.n_blocks).cast("int")
    )
    return clips_with_block.groupBy("block").applyInArrow(
        serialize_block, "block int, arrays binary"
    )


def _serialize_wave(wave: int, **arrays: object) -> pa.Table:
    return pa.table(
        {"wave": pa.array([wave], pa.int32()), "arrays": [pickle.dumps(arrays)]}
    )


def _deserialize_rows(rows: pa.Table) -> Iterator[tuple[int, dict]]:
    """Iterate over the ID and unpickled arrays of each wave or block."""
    return zip(
        rows.column(0).to_pylist(),
        (pickle.loads(value.as_buffer()) for value in rows["arrays"]),
    )


@dataclass(frozen=True)
class _TileGrid:
    """Partition grid for the cross join of blocks and waves.

    Blocks are split into ``n_stacks`` groups (stacks) and waves into ``n_lanes`` groups (lanes). Each stack is
    replicated once per lane, and a tile is one such replica.
    """

    blocks: DataFrame
    n_stacks: int
    n_lanes: int

    def meet(
        self,
        waves: DataFrame,
        func: Callable[[int, dict, list[dict]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func(wave, wave_arrays, stack_blocks)`` to every (wave, stack) pair and concatenate the results."""
        n_lanes = self.n_lanes
        schema = f"{schema}, stack int"
        empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

        def process_tile(block_rows: pa.Table, wave_rows: pa.Table) -> pa.Table:
            if not len(wave_rows):
                return empty_result
            stack_blocks = [
                clips
                for _, clips in sorted(_deserialize_rows(block_rows), key=itemgetter(0))
            ]
            result = pa.concat_tables(
                func(wave, arrays, stack_blocks)
                for wave, arrays in _deserialize_rows(wave_rows)
            )
            stack_id = pa.scalar(block_rows["tile"][0].as_py() // n_lanes, pa.int32())
            return result.append_column("stack", pa.repeat(stack_id, len(result)))

        replicas = _replicate_to_tiles(
            waves,
            F.col("wave") % n_lanes,
            self.n_stacks,
            n_lanes,
            self.n_stacks * n_lanes,
        )
        return (
            self.blocks.groupBy("tile")
            .cogroup(replicas.groupBy("tile"))
            .applyInArrow(process_tile, schema)
        )


def _replicate_to_tiles(
    df: DataFrame, first_tile: Column, n_copies: int, stride: int, n_tiles: int
) -> DataFrame:
    tile_ids = F.explode(
        F.sequence(first_tile, first_tile + (n_copies - 1) * stride, F.lit(stride))
    )
    return df.withColumn("tile", tile_ids).repartitionById(n_tiles, "tile")


@contextmanager
def _persist_tiles(
    blocks: DataFrame, n_blocks: int, n_waves: int
) -> Iterator[_TileGrid]:
    """Partition the first ``n_blocks`` blocks by tile and persist them on executor disks to avoid reshuffling.

    Each stack needs a copy of the waves and each lane a copy of the blocks, so the grid is only just large enough
    to use all cores.
    """
    n_cores = blocks.sparkSession.sparkContext.defaultParallelism
    n_stacks = min(
        n_blocks, n_cores * math.ceil(n_blocks / (BLOCKS_PER_TASK * n_cores))
    )
    n_lanes = min(n_waves, math.ceil(max(n_waves / WAVES_PER_TASK, n_cores / n_stacks)))
    first_tile = F.col("block") % n_stacks * n_lanes
    replicas = _replicate_to_tiles(
        blocks.filter(F.col("block") < n_blocks),
        first_tile,
        n_lanes,
        1,
        n_stacks * n_lanes,
    )
    persisted_blocks = replicas.sortWithinPartitions("tile").persist(
        StorageLevel.DISK_ONLY
    )
    try:
        yield _TileGrid(persisted_blocks, n_stacks, n_lanes)
    finally:
        persisted_blocks.unpersist()


def _sums(
    tiles: _TileGrid, waves: DataFrame, term: Callable[[int, dict, dict], np.ndarray]
) -> DataFrame:
    """Tree-aggregate ``term`` over all blocks into partial sums per wave.

    Each wave is left with few enough rows for a single task to combine with :func:`_total`.
    """

    def sum_blocks(wave: int, arrays: dict, stack_blocks: list[dict]) -> pa.Table:
        return _serialize_wave(
            wave,
            term=sum(
                term(wave, arrays, clips).astype(np.float64) for clips in stack_blocks
            ),
        )

    def merge_partial_sums(rows: pa.Table) -> pa.Table:
        return _serialize_wave(
            rows["wave"][0].as_py(), term=_total(rows)
        ).append_column("stack", rows["stack"][:1])

    partial_sums = tiles.meet(waves, sum_blocks, _WAVE_SCHEMA)
    for _ in range(1, math.ceil(math.log(tiles.n_stacks, SUMS_PER_TASK))):
        regrouped = partial_sums.withColumn(
            "stack", F.floor(F.col("stack") / SUMS_PER_TASK).cast("int")
        )
        partial_sums = regrouped.groupBy("wave", "stack").applyInArrow(
            merge_partial_sums, partial_sums.schema
        )
    return partial_sums


def _total(partial_sums: pa.Table) -> np.ndarray:
    return sum(
        arrays["term"] for _, arrays in _deserialize_rows(partial_sums.sort_by("stack"))
    )


def _group_by_wave(df: DataFrame) -> GroupedData:
    return df.repartitionById(task_count(df.sparkSession), "wave").groupBy("wave")


def _count_training_clips(tiles: _TileGrid, design: ExperimentDesign) -> DataFrame:
    """Count each wave's training clips (``n_training``) by replicate and language.

    A count can be zero, as a rare language may be held out entirely.
    """

    def count_in_block(wave: int, _: dict, clips: dict) -> np.ndarray:
        return (
            ~design.splits(wave).held_out(clips["numbers"])
            @ np.eye(len(design.sizes))[clips["languages"]]
        )

    def merge_counts(partial_sums: pa.Table) -> pa.Table:
        return _serialize_wave(
            partial_sums["wave"][0].as_py(), n_training=_total(partial_sums)
        )

    wave_ids = tiles.blocks.sparkSession.range(design.n_waves).select(
        F.col("id").cast("int").alias("wave")
    )
    waves = wave_ids.withColumn("arrays", F.lit(pickle.dumps({})))
    return _group_by_wave(_sums(tiles, waves, count_in_block)).applyInArrow(
        merge_counts, _WAVE_SCHEMA
    )


def _fit_sample_models(
    clips: DataFrame, waves: DataFrame, design: ExperimentDesign
) -> DataFrame:
    """Fit each wave's models for every sample size.

    Sampled clips are deduplicated, so a clip is sent to a wave once, however many replicates sample it.
    """

    def sample_clip_indices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for wave in (wave for batch in batches for wave in batch["wave"]):
            clip_indices = np.unique(
                design.splits(wave.as_py()).drawn(design.n_drawn).clip(min=0)
            )
            yield pa.record_batch(
                {"wave": pa.repeat(wave, len(clip_indices)), "number": clip_indices}
            )

    def fit_wave(rows: pa.Table) -> pa.Table:
        wave = rows["wave"][0].as_py()
        wave_clips = design.block(rows)
        clip_indices = design.splits(wave).drawn(design.n_drawn)
        features = wave_clips["features"][
            np.searchsorted(wave_clips["numbers"], clip_indices)
        ]
        class_mask = clip_indices[..., 0] >= 0
        models, converged = zip(
            *(
                regression.fit_samples(features[:, :, :k], class_mask)
                for k in design.sample_sizes
            )
        )
        return _serialize_wave(
            wave,
            ks=design.sample_sizes,
            known=class_mask,
            models=np.stack(models, 1),
            converged=converged,
        )

    wave_ids = waves.select("wave").repartition(task_count(clips.sparkSession))
    samples = wave_ids.mapInArrow(sample_clip_indices, "wave int, number bigint")
    return _group_by_wave(
        samples.join(clips, "number").select("wave", *clips.columns)
    ).applyInArrow(fit_wave, _WAVE_SCHEMA)


def _fit_full_models(
    blocks: DataFrame,
    tiles: _TileGrid,
    waves: DataFrame,
    design: ExperimentDesign,
    pilot_model: LanguageClassifier,
) -> DataFrame:
    """Fit each wave's models on their full training sets.

    Each step sums the exact gradients over all blocks, then moves towards the optimum of a surrogate loss with the
    same gradients: the first block's local loss plus a quadratic approximation for the remaining blocks (after
    Shamir, Srebro and Zhang, 2014). The warm start and the quadratic come from ``pilot_model``, fitted on all clips.
    It has seen the test clips, but only speeds up convergence: the optimum is unique and does not depend on it.
    """
    spark = blocks.sparkSession
    pilot_coefs = (
        regression.contrast_matrix(len(design.sizes)).T
        @ pilot_model.coefficient_matrix()
    ).astype(np.float32)
    whitening, remaining_hessians = map(
        spark.sparkContext.broadcast,
        _compute_preconditioners(blocks, design, pilot_coefs),
    )

    def to_coefficients(points: np.ndarray) -> np.ndarray:
        return pilot_coefs + regression.apply_block_matrices(points, whitening.value)

    def compute_objective(
        points: np.ndarray, sums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        gradient = sums[:, 1:].astype(np.float32).reshape(points.shape)
        loss, gradient = regression.add_l2_penalty(
            to_coefficients(points), sums[:, 0], gradient
        )
        return loss, regression.apply_block_matrices(
            gradient, [matrix.T for matrix in whitening.value]
        )

    def make_block_loss(
        wave: int, n_training: np.ndarray, clips: dict
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        class_mask = n_training > 0
        weights = n_training.sum(1, keepdims=True) / (
            class_mask.sum(1, keepdims=True) * n_training
        ).clip(min=1)
        weights = weights.astype(np.float32).take(clips["languages"], axis=1)
        weights *= ~design.splits(wave).held_out(clips["numbers"])
        return lambda active, points: regression.total_loss_and_gradient(
            to_coefficients(points),
            class_mask[active],
            clips["features"],
            clips["languages"],
            weights[active],
        )

    def init_state(rows: pa.Table) -> pa.Table:
        wave, arrays = next(_deserialize_rows(rows))
        return _serialize_wave(
            wave,
            **arrays,
            search=vars(
                BatchedLBFGS.from_origin(
                    (len(arrays["n_training"]), *pilot_coefs.shape)
                )
            ),
        )

    def extract_trial_points(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for wave, state in (
            row for batch in batches for row in _deserialize_rows(batch)
        ):
            solver = BatchedLBFGS(**state["search"])
            n_training = state["n_training"]
            yield from _serialize_wave(
                wave, n_training=n_training, active=solver.active, points=solver.points
            ).to_batches()

    def evaluate_trial_points(wave: int, trial: dict, clips: dict) -> np.ndarray:
        return make_block_loss(wave, trial["n_training"], clips)(
            trial["active"], trial["points"]
        )

    def update_state(states: pa.Table, partial_sums: pa.Table) -> pa.Table:
        wave, state = next(_deserialize_rows(states))
        solver = BatchedLBFGS(**state["search"])
        solver.advance(
            *compute_objective(solver.points, _total(partial_sums)), FULL_FIT_TOLERANCE
        )
        return _serialize_wave(
            wave, n_training=state["n_training"], search=vars(solver)
        )

    def prepare_next_step(wave: int, state: dict, stack_blocks: list[dict]) -> pa.Table:
        solver = BatchedLBFGS(**state["search"])
        n_training = state["n_training"]
        if solver.has_ended:
            models = {
                "ks": [ALL_CLIPS],
                "models": to_coefficients(solver.solutions)[:, None],
                "known": n_training > 0,
            }
            return _serialize_wave(
                wave, **models, converged=[solver.converged]
            ).append_column("has_ended", [[True]])
        local_loss = make_block_loss(wave, n_training, stack_blocks[0])
        start_points = solver.solutions[solver.active]
        local_gradient = compute_objective(
            start_points, local_loss(solver.active, start_points)
        )[1]

        def solve_surrogate(descent: np.ndarray) -> np.ndarray:
            local_solver = BatchedLBFGS.from_origin(start_points.shape)
            gradient_corrections = -descent - local_gradient
            while not local_solver.has_ended:
                deltas = local_solver.points
                points = start_points[local_solver.active] + local_solver.points
                loss, gradient = compute_objective(
                    points, local_loss(solver.active[local_solver.active], points)
                )
                correction = gradient_corrections[local_solver.active]
                hessian_product = regression.apply_block_matrices(
                    deltas, remaining_hessians.value
                )
                loss += (deltas * (correction + hessian_product / 2)).sum(axis=(1, 2))
                local_solver.advance(
                    loss,
                    gradient + correction + hessian_product,
                    FULL_FIT_TOLERANCE / 2,
                )
            return local_solver.solutions

        solver.aim(solve_surrogate)
        return _serialize_wave(
            wave, n_training=n_training, search=vars(solver)
        ).append_column("has_ended", [[False]])

    active_waves = _group_by_wave(waves).applyInArrow(init_state, _WAVE_SCHEMA)
    step_results = []
    with _persist_tiles(blocks, 1, design.n_waves) as first_block:
        while True:
            partial_sums = _sums(
                tiles,
                active_waves.mapInArrow(extract_trial_points, _WAVE_SCHEMA),
                evaluate_trial_points,
            )
            states = (
                _group_by_wave(active_waves)
                .cogroup(_group_by_wave(partial_sums))
                .applyInArrow(update_state, _WAVE_SCHEMA)
            )
            step_results.append(
                materialize(
                    first_block.meet(
                        states, prepare_next_step, f"{_WAVE_SCHEMA}, has_ended boolean"
                    )
                )
            )
            active_waves = (
                step_results[-1].filter(~F.col("has_ended")).select("wave", "arrays")
            )
            if active_waves.isEmpty():
                return (
                    reduce(DataFrame.union, step_results)
                    .filter("has_ended")
                    .select("wave", "arrays")
                )


def _compute_preconditioners(
    blocks: DataFrame, design: ExperimentDesign, pilot_coefs: np.ndarray
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Compute two matrices per group of coefficient rows from the average replicate's Hessian at ``pilot_coefs``.

    The first is the whitening matrix, which transforms the regularised Hessian into the identity. The second is
    the whitened Hessian of the loss over all blocks except the first.
    """
    weights = (design.sizes.sum() - design.n_test) / (len(design.sizes) * design.sizes)
    index_cols = ("group", "row", "column")

    def compute_hessian_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, clips in (
            row for batch in batches for row in _deserialize_rows(batch)
        ):
            hessians = regression.compute_hessian_blocks(
                pilot_coefs, clips["features"], weights[clips["languages"]]
            )
            for group, matrix in enumerate(hessians):
                rows, columns = np.tril_indices(len(matrix))
                entries = matrix[rows, columns]
                values = [
                    np.full(len(entries), group),
                    rows,
                    columns,
                    entries,
                    entries * (block_id > 0),
                ]
                yield pa.record_batch(values, [*index_cols, "term", "later_term"])

    terms = blocks.mapInArrow(
        compute_hessian_terms,
        "group bigint, row bigint, column bigint, term double, later_term double",
    )
    sums = terms.groupBy(*index_cols).sum("term", "later_term").toArrow()
    groups, rows, columns, *totals = (column.to_numpy() for column in sums.columns)
    whitening, remaining_hessians = [], []
    for mask in (groups == group for group in np.unique(groups)):
        full_hessian, remaining_hessian = matrices = np.zeros(
            (2, rows[mask].max() + 1, rows[mask].max() + 1)
        )
        matrices[:, rows[mask], columns[mask]] = matrices[
            :, columns[mask], rows[mask]
        ] = [total[mask] for total in totals]
        inv_cholesky = np.linalg.inv(
            np.linalg.cholesky(full_hessian + np.eye(len(full_hessian)))
        )
        whitening.append(inv_cholesky.astype(np.float32))
        remaining_hessians.append(
            (inv_cholesky @ remaining_hessian @ inv_cholesky.T).astype(np.float32)
        )
    return whitening, remaining_hessians


def _count_predictions(
    tiles: _TileGrid, models: DataFrame, design: ExperimentDesign
) -> DataFrame:
    """Count test clips (support), predictions and true positives per stack, replicate, sample size and language."""

    def count_in_stack(wave: int, fitted: dict, stack_blocks: list[dict]) -> pa.Table:
        splits = design.splits(wave)
        n_languages = len(design.sizes)
        shape = (len(splits.replicates), len(fitted["ks"]), n_languages)
        support, n_predicted, n_true_positives = np.zeros((3, *shape), np.int64)
        for clips in stack_blocks:
            for replicate, test_mask in enumerate(splits.held_out(clips["numbers"])):
                actual = clips["languages"][test_mask, None, None] == np.arange(
                    n_languages
                )
                model_args = fitted["models"][replicate], fitted["known"][replicate]
                predicted = regression.predict(
                    *model_args, clips["features"][test_mask]
                )[..., None] == np.arange(n_languages)
                support[replicate] += actual.sum(axis=0)
                n_predicted[replicate] += predicted.sum(axis=0)
                n_true_positives[replicate] += (predicted & actual).sum(axis=0)
        replicate, k_index, language = np.indices(shape).reshape(3, -1)
        return pa.table(
            {
                "i": splits.replicates[replicate].astype(np.int32),
                "k": np.array(fitted["ks"], np.int32)[k_index],
                "converged": np.array(fitted["converged"])[k_index, replicate],
                "language": language,
                "n_clips": design.sizes[language],
                "support": support.ravel(),
                "n_predicted": n_predicted.ravel(),
                "n_hits": n_true_positives.ravel(),
            }
        )

    counts_schema = "language bigint, n_clips bigint, support bigint, n_predicted bigint, n_hits bigint"
    return tiles.meet(
        models, count_in_stack, f"i int, k int, converged boolean, {counts_schema}"
    )


def _weighted_f1(counts: DataFrame, n_test: int) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in ("support", "n_predicted", "n_hits")
    )
    by_language = counts.groupBy("i", "k", "converged", "language", "n_clips").agg(
        *sum_exprs
    )
    k, support = F.col("k"), F.col("support")
    n_training = F.nullif(F.col("n_clips") - support, F.lit(0))
    has_enough_clips = F.min(n_training) >= k
    f1 = (
        F.sum(
            F.try_divide(support * 2 * F.col("n_hits"), support + F.col("n_predicted"))
        )
        / n_test
    )
    scores = by_language.groupBy("i", "k", "converged").agg(
        F.when(
            has_enough_clips,
            F.when(k == ALL_CLIPS, F.sum(n_training)).otherwise(
                k * F.count(n_training)
            ),
        ).alias("n_train"),
        F.when(has_enough_clips, F.bround(f1, 3)).alias("f1"),
    )
    return scores.select(
        "i",
        "k",
        "n_train",
        F.lit(n_test).cast("bigint").alias("n_test"),
        "f1",
        "converged",
    )
