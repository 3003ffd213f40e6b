"""Blocked alternating least squares (ALS) for any number of subjects and products.

With one side fixed (the partners), each entity on the other side is an independent ridge
regression. Ratings are partitioned once into bounded blocks by the entity being solved; after that
only the weights are shuffled, once to each block that needs them. An entity with too many ratings
for one block is split across several, and its partial sums are merged before it is solved. Blocks
affect only where the work runs, so the model is the same on any cluster.

Fixed blocks leave nothing for adaptive query execution to optimise, so it is disabled. An iteration
is then two Spark jobs: one solves both sides and checkpoints the products, and one aggregates their
totals. Shuffle files are cleaned up before the next iteration begins.

With many subjects and a catalogue small enough to broadcast, the same iterations run through
`tiled`, which avoids shuffling subject weights.

MLlib's ALS is not used because it has no biases, cannot warm-start from given factors, works in
single precision on 32-bit ids, and keeps all ratings of a hot product in one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import chain, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr
from pyspark.sql.types import StructType

from aislerank.execution import (
    get_block_bytes,
    checkpoint,
    run_in_parallel,
    bind_to_session,
    materialize,
    release_cache,
    clone_session,
)
from aislerank.functions import balance, ridge
from aislerank.functions.arrays import (
    from_binary,
    from_weights,
    find_indices,
    to_binary,
    to_list_array,
    to_weights,
)
from aislerank.functions.text import to_double_literal
from aislerank.model import tiled
from aislerank.model.factor_model import (
    CompactSubjects,
    FactorModel,
    FitResult,
    IterationMetrics,
)
from aislerank.model.passes import IterationResult, FactorState, apply_momentum
from aislerank.model.training_set import TrainingSet
from aislerank.settings import ModelSettings

# No entity may fill more than this fraction of a block, which keeps blocks evenly sized.
_SHARD_FRACTION = 1 / 8
# Below this many ratings a block costs more to schedule than to solve.
_SMALLEST_BLOCK = 8000
# Number of matrices summed per task during tree aggregation.
_FAN_IN = 128
# Penalty multipliers for the first iterations of a fit from scratch. They quickly shrink the random
# initialisation, which would take dozens of iterations with the configured penalty.
_WARM_UP = (25, 10)

_STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_SOLVED_SCHEMA = (
    "rating_count bigint, bias double, weights binary, needed_in array<int>, ahead binary,"
    " block int, totals binary, sums binary"
)


class RatingBlocks:
    """Ratings with a block assignment for each side of the factorisation."""

    def __init__(self, training: TrainingSet, factor_count: int) -> None:
        self.training = training
        self._width = factor_count + 1
        ratings_per_block = math.ceil(
            get_block_bytes(training.spark) / (8 * self._width)
        )
        ratings_per_shard = math.ceil(ratings_per_block * _SHARD_FRACTION)
        cores = training.spark.sparkContext.defaultParallelism
        parallelism = min(cores, 1 + training.rows // _SMALLEST_BLOCK)
        self.count = parallelism * max(
            1, math.ceil(training.rows / ratings_per_block / parallelism)
        )
        self.has_splits = {
            entity_col: side.metrics["most_ratings"] > ratings_per_shard
            for entity_col, side in training.sides.items()
        }
        assigned_df = training.residuals
        for entity_col in training.sides:
            assigned_df = self._deal(assigned_df, entity_col, ratings_per_shard)
        assigned_df = (
            checkpoint(assigned_df) if any(self.has_splits.values()) else assigned_df
        )
        self.ratings = bind_to_session(
            clone_session(training.spark, _STATIC_PLAN_CONF), assigned_df
        )

    def partner_of(self, entity_col: str) -> str:
        return self.training.subject if entity_col == "product_id" else "product_id"

    def _deal(
        self, ratings: DataFrame, entity_col: str, ratings_per_shard: int
    ) -> DataFrame:
        """Add columns for the entity's block and whether it is split across blocks.

        A split entity is salted by partner. The hottest entities, whose partial sums are far
        smaller than their ratings' vectors even when spread over every block, are partitioned by
        partner alone so that they all share one copy of each partner's vector.
        """
        partition_key = f"hash({entity_col})"
        is_split = "false"
        columns = ratings.columns
        if self.has_splits[entity_col]:
            stats_df = self.training.sides[entity_col].frame
            partner_col = self.partner_of(entity_col)
            hot_keys_df = stats_df.where(
                col("rating_count") > ratings_per_shard
            ).select(entity_col, "rating_count")
            ratings = ratings.join(materialize(hot_keys_df).lookup, entity_col, "left")
            salt = (
                f"pmod(hash({partner_col}), ceil(rating_count / {ratings_per_shard}))"
            )
            is_hottest = f"rating_count > {4 * self._width * self.count}"
            partition_key = (
                f"if({is_hottest}, hash({partner_col}), hash({entity_col}, {salt}))"
            )
            is_split = "rating_count IS NOT NULL"
        block_expr = f"pmod({partition_key}, {self.count}) AS {entity_col}_block"
        return ratings.selectExpr(
            *columns, block_expr, f"{is_split} AS {entity_col}_is_split"
        )


class SolvedFactors(NamedTuple):
    """The solution for the `entity` side: each `id`, its `weights` and its `needed_in` blocks."""

    spark: SparkSession
    entity: str
    rows: DataFrame
    block_count: int

    @property
    def weights(self) -> DataFrame:
        return self.rows.where("weights IS NOT NULL")

    @property
    def weights_ahead(self) -> DataFrame:
        """The weights extrapolated with momentum, if the solve was given previous weights."""
        return self.weights.selectExpr("id", "ahead AS weights", "needed_in")

    def factors(self) -> DataFrame:
        """Return each entity's `rating_count`, `bias` and `features` in the caller's session."""
        weights_df = self.weights.selectExpr(
            f"id AS {self.entity}", "rating_count", "weights"
        )
        schema = f"{weights_df.drop('weights').schema.toDDL()}, bias double, features array<double>"
        return bind_to_session(
            self.spark, weights_df.mapInArrow(_deserialize_weights, schema)
        )

    def kept(self) -> tuple[SolvedFactors, float, np.ndarray]:
        """Return a checkpointed copy, its squared error, and the entity and partner Gram matrices."""
        checkpointed_df = checkpoint(self.rows)
        block_totals_df = checkpointed_df.where("totals IS NOT NULL").selectExpr(
            "0 AS id",
            "block",
            "totals AS sums",
            "cast(array() AS array<int>) AS needed_in",
        )
        partial_sums = _tree_aggregate(
            block_totals_df, self.block_count, down_to=_FAN_IN
        ).collect()
        totals = sum(np.frombuffer(row.sums) for row in sorted(partial_sums))
        dim = math.isqrt(len(totals) // 2)
        return (
            self._replace(rows=checkpointed_df),
            float(totals[0]),
            totals[1:].reshape(2, dim, dim),
        )


class HalfStep:
    """Solver for one side, `entity`. Ratings stay cached by block until the context exits."""

    def __init__(self, blocks: RatingBlocks, entity_col: str) -> None:
        self.spark = blocks.training.spark
        self.entity = entity_col
        self.partner = blocks.partner_of(entity_col)
        self.block_count = blocks.count
        self.has_splits = blocks.has_splits[entity_col]
        ratings_df = blocks.ratings.selectExpr(
            f"{entity_col} AS id",
            f"{self.partner} AS partner",
            "residual",
            f"{entity_col}_block AS block",
            f"{self.partner}_block AS partner_block",
            f"{entity_col}_is_split AS is_split",
        )
        self._columns = StructType.fromDDL(
            f"id {dict(ratings_df.dtypes)['id']}, {_SOLVED_SCHEMA}"
        )
        self._cached: list[DataFrame] = []
        self.cells = ratings_df.repartitionById(
            blocks.count, "block"
        ).sortWithinPartitions("block")
        self.cells.persist().count()

    def __enter__(self) -> HalfStep:
        return self

    def __exit__(self, *_: object) -> None:
        self._release()
        self.cells.unpersist()

    def _release(self) -> None:
        """Release the cached result of the last solve."""
        while self._cached:
            release_cache(self._cached.pop())

    def addressed(self, partners_df: DataFrame) -> DataFrame:
        """Serialize all partner factors with their target blocks, as the other half-step would."""
        routes_df = self.cells.groupBy("partner").agg(
            collect_set("block").alias("needed_in")
        )
        factors_df = partners_df.selectExpr(
            f"{self.partner} AS partner", "bias", "features"
        )
        routed_df = factors_df.join(routes_df, "partner").withColumnRenamed(
            "partner", "id"
        )
        schema = (
            f"id {dict(routed_df.dtypes)['id']}, needed_in array<int>, weights binary"
        )
        return routed_df.mapInArrow(_serialize_weights, schema)

    def solve(
        self,
        partner_state: FactorState,
        penalty: float,
        previous_state: FactorState | None = None,
    ) -> SolvedFactors:
        """Solve for the entities' optimal weights with their partners' weights held fixed.

        Each entity's weights in `previous_state` are sent to one block, where momentum is applied.
        """
        messages_df = partner_state.weights.selectExpr(
            "id AS sender", "weights", "explode(needed_in) AS address"
        )
        if previous_state:
            previous_df = previous_state.weights.selectExpr(
                "id AS own", "weights AS earlier", "block AS address"
            )
            messages_df = messages_df.unionByName(previous_df, allowMissingColumns=True)
        context = _HalfStepContext(
            penalty, partner_state.move, previous_state and previous_state.move
        )
        solved_df = (
            self.cells.groupBy("block")
            .cogroup(
                messages_df.repartitionById(self.block_count, "address").groupBy(
                    "address"
                )
            )
            .applyInArrow(partial(_solve_block, context), self._columns)
        )
        if self.has_splits:
            self._release()
            self._cached.append(solved_df.persist())
            partial_sums_df = solved_df.where("sums IS NOT NULL").select(
                "id", "block", "sums", "needed_in"
            )
            merged_df = _tree_aggregate(partial_sums_df, self.block_count, down_to=1)
            if previous_state:
                merged_df = merged_df.join(previous_df, col("id") == col("own"))
            solved_df = solved_df.union(
                merged_df.mapInArrow(
                    partial(_solve_split_entities, context), self._columns
                )
            )
        return SolvedFactors(self.spark, self.entity, solved_df, self.block_count)


class BlockedPasses:
    """Runs ALS iterations over ratings that stay cached by block until the context exits."""

    def __init__(self, training: TrainingSet, factor_count: int) -> None:
        blocks = RatingBlocks(training, factor_count)
        step_factories = (
            partial(HalfStep, blocks, entity_col)
            for entity_col in (training.subject, "product_id")
        )
        self.subject_step, self.product_step = run_in_parallel(
            training.spark, *step_factories
        )

    def __enter__(self) -> BlockedPasses:
        return self

    def __exit__(self, *_: object) -> None:
        self.product_step.__exit__()
        self.subject_step.__exit__()

    def start_from(self, products: DataFrame) -> DataFrame:
        """Convert the factors of all rated products to the format an iteration produces."""
        return self.subject_step.addressed(products)

    def run(
        self,
        product_state: FactorState,
        penalty: float,
        previous_state: FactorState | None,
    ) -> IterationResult:
        """Run one iteration: solve subjects, then products."""
        subjects = self.subject_step.solve(product_state, penalty)
        solved = self.product_step.solve(
            FactorState(subjects.weights), penalty, previous_state
        )
        products, error, gram_matrices = solved.kept()
        get_biases = partial(products.weights.selectExpr, "id AS product_id", "bias")
        weights = products.weights, products.weights_ahead
        factor_getters = lambda: CompactSubjects(subjects.factors()), products.factors
        return IterationResult(
            *weights, error, gram_matrices, get_biases, *factor_getters
        )


class _HalfStepContext(NamedTuple):
    """Half-step task parameters: the penalty and the transforms for partner and previous weights."""

    penalty: float
    partner_move: balance.AffineTransform | None
    earlier_move: balance.AffineTransform | None

    def ahead(
        self, weights: np.ndarray, previous_weights: pa.Array | pa.ChunkedArray
    ) -> np.ndarray:
        return apply_momentum(weights, from_binary(previous_weights), self.earlier_move)


def _tree_aggregate(df: DataFrame, block_count: int, down_to: int) -> DataFrame:
    """Aggregate each `id`'s `sums` across blocks, using as many levels as the fan-in requires."""
    while block_count > down_to:
        df = df.withColumn("block", expr(f"int(block div {_FAN_IN})"))
        df = df.groupBy("id", "block").applyInArrow(_merge_partial_sums, df.schema)
        block_count = math.ceil(block_count / _FAN_IN)
    return df


def _merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
    needed_in = pc.unique(pc.list_flatten(partial_sums["needed_in"]))
    return pa.table(
        {
            "id": partial_sums["id"][:1],
            "block": partial_sums["block"][:1],
            "sums": to_binary(
                from_binary(partial_sums["sums"]).sum(axis=0, keepdims=True)
            ),
            "needed_in": to_list_array(needed_in, [len(needed_in)]),
        }
    )


def _serialize_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        weights = to_binary(to_weights(batch))
        yield batch.select(["id", "needed_in"]).append_column("weights", weights)


def _deserialize_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passthrough_cols = {name: batch[name] for name in batch.column_names[:-1]}
        yield pa.record_batch(
            {**passthrough_cols, **from_weights(from_binary(batch["weights"]))}
        )


def _load_fixed_factors(
    messages: pa.Table, transform: balance.AffineTransform | None
) -> tuple[pa.Array, np.ndarray]:
    """Return the partner ids and their weights, with `transform` applied if given."""
    partners = messages.filter(messages["sender"].is_valid()).sort_by("sender")
    weights = from_binary(partners["weights"])
    return partners["sender"].combine_chunks(), (
        weights if transform is None else transform.apply(weights)
    )


def _solve_block(
    context: _HalfStepContext, ratings: pa.Table, messages: pa.Table
) -> pa.Table:
    """Solve a block's unsplit entities. For split entities, return partial moments as `sums`."""
    if not len(ratings):
        return pa.table({})
    ratings = ratings.sort_by([("id", "ascending"), ("partner", "ascending")])
    id_runs = pc.run_end_encode(ratings["id"].combine_chunks())
    sizes = np.diff(id_runs.run_ends, prepend=0).astype(np.int64)
    partner_ids, fixed_weights = _load_fixed_factors(messages, context.partner_move)
    partner_indices = find_indices(ratings["partner"], partner_ids)
    regressions = ridge.build_regressions(
        fixed_weights, partner_indices, ratings["residual"].to_numpy(), sizes
    )
    is_unsplit = ~ratings["is_split"].to_numpy()[regressions.starts]
    weights = np.zeros((len(sizes), fixed_weights.shape[1]))
    weights[is_unsplit], errors = ridge.solve(
        regressions.only(is_unsplit), context.penalty * sizes[is_unsplit]
    )
    extrapolated = pa.nulls(len(sizes), pa.binary())
    if context.earlier_move and is_unsplit.any():
        previous_indices = find_indices(
            id_runs.values.filter(is_unsplit), messages["own"].combine_chunks()
        )
        extrapolated = to_binary(
            context.ahead(
                weights[is_unsplit], messages["earlier"].take(previous_indices)
            ),
            is_unsplit,
        )

    routes = np.unique(
        np.repeat(np.arange(len(sizes)) << 32, sizes) | ratings["partner_block"]
    )
    needed_in = to_list_array(routes.astype(np.int32), np.bincount(routes >> 32))
    gram_matrices = balance.compute_gram_matrix(
        weights, sizes * is_unsplit
    ), balance.compute_gram_matrix(fixed_weights, np.bincount(partner_indices))
    return pa.table(
        {
            **_weight_columns(id_runs.values, sizes, weights, needed_in),
            "weights": to_binary(weights[is_unsplit], is_unsplit),
            "ahead": extrapolated,
            "block": ratings["block"][: len(sizes)],
            "totals": _totals_on_first_row(len(sizes), errors.sum(), gram_matrices),
            "sums": to_binary(
                ridge.compute_moments(regressions.only(~is_unsplit)), ~is_unsplit
            ),
        }
    )


def _solve_split_entities(
    context: _HalfStepContext, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Solve split entities from summed moments. Partner Gram matrices were computed per block."""
    for batch in batches:
        flat_moments = from_binary(batch["sums"])
        dim = math.isqrt(flat_moments.shape[1])
        sizes = flat_moments[:, 0].astype(np.int64)
        weights, errors = ridge.solve_moments(
            flat_moments.reshape(-1, dim, dim), context.penalty * sizes
        )
        nulls = pa.nulls(len(sizes), pa.binary())
        extrapolated = (
            to_binary(context.ahead(weights, batch["earlier"]))
            if context.earlier_move
            else nulls
        )
        gram_matrices = balance.compute_gram_matrix(weights, sizes), np.zeros(
            (dim, dim)
        )
        yield pa.record_batch(
            {
                **_weight_columns(batch["id"], sizes, weights, batch["needed_in"]),
                "ahead": extrapolated,
                "block": batch["block"],
                "totals": _totals_on_first_row(len(sizes), errors.sum(), gram_matrices),
                "sums": nulls,
            }
        )


def _weight_columns(
    ids: pa.Array, sizes: np.ndarray, weights: np.ndarray, needed_in: pa.Array
) -> dict:
    return {
        "id": ids,
        "rating_count": sizes,
        "bias": weights[:, 0],
        "weights": to_binary(weights),
        "needed_in": needed_in,
    }


def _totals_on_first_row(rows: int, error: float, gram_matrices: tuple) -> pa.Array:
    """Build a column that holds a task's error and Gram matrices in its first row only."""
    return to_binary(
        np.concatenate([[error], np.ravel(gram_matrices)])[None], np.arange(rows) == 0
    )


def initialize_product_factors(
    training: TrainingSet, settings: ModelSettings
) -> DataFrame:
    """Initialize product factors near the optimum, since a small penalty slows convergence.

    Each product starts with its mean residual as bias. When those are large, moving part of them
    into the first factor lowers the penalty term. The factors also get noise derived from a hash
    of the id, scaled to explain the remaining spread.
    """
    product_stats = training.sides["product_id"]
    bias_share = 1 / max(product_stats.metrics["typical_level"], 1.0)
    factor_share = math.sqrt(bias_share * (1 - bias_share))
    spread_expr = f"greatest(spread, {to_double_literal(product_stats.metrics['typical_spread'])})"
    uniform_expr = f"xxhash64(product_id, j, {settings.seed}) / pow(2, 63)"
    noise_expr = f"sqrt(3 * {spread_expr} / {settings.factor_count}) * {uniform_expr}"
    factor_expr = (
        f"{noise_expr} + if(j = 1, level * {to_double_literal(factor_share)}, 0)"
    )
    return product_stats.frame.selectExpr(
        "product_id",
        f"level * {to_double_literal(bias_share)} AS bias",
        f"transform(sequence(1, {settings.factor_count}), j -> {factor_expr}) AS features",
    )


def fit_in_blocks(
    training: TrainingSet, settings: ModelSettings, start: DataFrame | None = None
) -> FitResult:
    """Fit the model with ALS, solving subjects and then products in each iteration.

    A fit from scratch uses warm-up, rebalancing and momentum. A warm start from `start`, which must
    cover all rated products, runs plain iterations so its factors stay in the same latent space.
    """
    is_tiled = tiled.should_use_tiling(training, settings.factor_count)
    solver_cls = tiled.TiledPasses if is_tiled else BlockedPasses
    warm_up = _WARM_UP if start is None else ()
    history, bias_getters = [], []
    with solver_cls(training, settings.factor_count) as solver:
        initial_df = (
            initialize_product_factors(training, settings) if start is None else start
        )
        product_state, previous_state, use_momentum = (
            FactorState(solver.start_from(initial_df)),
            None,
            False,
        )
        for multiplier in islice(chain(warm_up, repeat(1)), settings.max_passes):
            result = solver.run(
                product_state, multiplier * settings.penalty, previous_state
            )
            bias_getters.append(result.product_biases)
            objective = result.error + settings.penalty * balance.sum_squared_weights(
                *result.grams
            )
            overshot = use_momentum and objective > history[-1].objective
            history.append(
                IterationMetrics(objective, math.sqrt(result.error / training.rows))
            )
            objectives = [metrics.objective for metrics in history[len(warm_up) :]]
            if settings.is_finished(objectives) and not overshot:
                break
            transform = (
                balance.find_optimal_transform(*result.grams) if start is None else None
            )
            use_momentum = previous_state is not None and not overshot
            product_state = FactorState(
                result.weights_ahead if use_momentum else result.weights, transform
            )
            previous_state = (
                FactorState(result.weights, transform)
                if transform and len(objectives) > 1
                else None
            )

        # Subjects are by far the larger side, so recomputing them once is cheaper than
        # checkpointing them in every iteration.
        subjects = result.subjects()
        checkpoint_tasks = (
            partial(checkpoint, df) for df in (subjects.rows, result.products())
        )
        subjects_df, products_df = run_in_parallel(training.spark, *checkpoint_tasks)
    model = FactorModel.from_compact(
        training.mean, subjects._replace(rows=subjects_df), products_df
    )
    return FitResult(model, history, partial(_biases_by_epoch, bias_getters))


def _biases_by_epoch(bias_getters: list[Callable[[], DataFrame]]) -> DataFrame:
    epoch_dfs = (
        get_biases().selectExpr(f"{epoch} AS epoch", "product_id", "bias")
        for epoch, get_biases in enumerate(bias_getters, start=1)
    )
    return reduce(DataFrame.unionByName, epoch_dfs)
