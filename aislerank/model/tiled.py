"""Alternating least squares for many subjects and a catalogue whose weights can be broadcast.

A subject's ratings are far smaller than its weights, which can be recomputed from those ratings
and the product weights, so subject weights never need to be shuffled. Products are hash-partitioned
into groups and subjects into shards. A tile caches the ratings of the subjects in one shard who
rated any product in one group. In each iteration, the tile's task solves those subjects in batches
and accumulates them into the normal equations of the group's products. Only these partial sums
are shuffled, and a single shard needs no shuffle at all.

The fitted model also stores each subject's ratings and solves for its weights on read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, size, spark_partition_id

from aislerank.execution import (
    SHUFFLE_CLEANUP_CONF,
    get_block_bytes,
    get_broadcast_bytes,
    bind_to_session,
    release_cache,
    clone_session,
)
from aislerank.functions import balance, ridge
from aislerank.functions.arrays import (
    WORKING_CELLS,
    from_binary,
    from_weights,
    find_indices,
    batch_slices,
    to_binary,
    to_weights,
)
from aislerank.model.factor_model import CompactSubjects
from aislerank.model.passes import IterationResult, FactorState, apply_momentum
from aislerank.model.training_set import TrainingSet

# Each shard shuffles sums for all products, so require one rating per this many bytes of sums.
_SUM_BYTES_PER_RATING = 32
# Maximum ratings per shard, regardless of the core count.
_MAX_SHARD_SIZE = 50_000_000
# Each group re-solves its subjects, so cap the number of groups created to use idle cores.
_MAX_CONCURRENT_GROUPS = 16
# Memory per rating in a task that sorts and collects ratings.
_RATING_BYTES = 128

_SMALL_BATCH_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.execution.arrow.maxBytesPerBatch": 8 * WORKING_CELLS,
}


def can_broadcast(training: TrainingSet, factor_count: int) -> bool:
    """Return whether the weights of the rated products fit within the broadcast limit."""
    size_bytes = training.sides["product_id"].rows * 8 * (factor_count + 1)
    return 0 < size_bytes <= get_broadcast_bytes(training.spark)


def should_use_tiling(training: TrainingSet, factor_count: int) -> bool:
    """Return whether tiling is possible and avoids shuffling more than one block of subject
    weights per iteration."""
    vectors_per_block = get_block_bytes(training.spark) / (8 * (factor_count + 1))
    block_count = math.ceil(training.rows / vectors_per_block)
    shuffled_vectors = min(
        training.rows, training.sides[training.subject].rows * block_count
    )
    return shuffled_vectors > vectors_per_block and can_broadcast(
        training, factor_count
    )


class _BroadcastState(NamedTuple):
    """State broadcast in each iteration: product `ids`, `weights`, `groups` and the `penalty`."""

    ids: pa.Array
    weights: np.ndarray
    penalty: float
    groups: np.ndarray | None = None

    def solve(
        self, histories: pa.RecordBatch
    ) -> tuple[ridge.RegressionBatch, np.ndarray]:
        """Return the ridge regressions for a batch of subjects and their solved weights."""
        sizes = histories["products"].value_lengths().to_numpy().astype(np.int64)
        product_indices = find_indices(histories["products"].flatten(), self.ids)
        residuals = histories["residuals"].flatten().to_numpy()
        regressions = ridge.build_regressions(
            self.weights, product_indices, residuals, sizes
        )
        return regressions, ridge.solve(regressions, self.penalty * sizes)[0]


class TiledPasses:
    """Run ALS iterations over ratings that are cached by tile until the `with` block exits."""

    def __init__(self, training: TrainingSet, factor_count: int) -> None:
        self.training = training
        self.spark = training.spark
        self.group_count, self.shard_count = _layout(training, factor_count)
        subject = training.subject
        tile_count = self.group_count * self.shard_count
        groups_expr = f"array_distinct(transform(products, id -> {self._group_of('id')})) AS groups"
        shard_expr = f"pmod(xxhash64({subject}), {self.shard_count})"
        self.tiles = (
            _build_rating_histories(training, factor_count)
            .selectExpr("*", groups_expr)
            .selectExpr("*", f"groups[pmod(hash({subject}), size(groups))] AS home")
            .selectExpr(
                subject, "products", "residuals", "home", "explode(groups) AS group"
            )
            .repartitionById(
                tile_count, expr(f"int({shard_expr} * {self.group_count} + group)")
            )
            .sortWithinPartitions(size("products"), subject)
            .persist()
        )
        self._shared: Broadcast | None = None

    def __enter__(self) -> TiledPasses:
        return self

    def __exit__(self, *_: object) -> None:
        release_cache(self.tiles)

    def _group_of(self, product: str) -> str:
        return f"pmod(hash({product}), {self.group_count})"

    def start_from(self, products: DataFrame) -> np.ndarray:
        """Return initial weights for all rated products, in the format an iteration produces."""
        group = expr(self._group_of("product_id"))
        table = _collect_rated_products(
            self.training.sides["product_id"].frame.withColumn("group", group), products
        )
        self._products = table.select(["product_id", "rating_count"])
        self._groups = table["group"].to_numpy()
        return to_weights(table)

    def run(
        self, state: FactorState, penalty: float, previous: FactorState | None
    ) -> IterationResult:
        """Solve for subject weights, then product weights.

        Destroys the previous broadcast, so subjects of earlier iterations can no longer be built.
        """
        fixed_weights = (
            state.weights if state.move is None else state.move.apply(state.weights)
        )
        if self._shared:
            self._shared.destroy()
        ids = self._products["product_id"].combine_chunks()
        state_bc = self.spark.sparkContext.broadcast(
            (ids, fixed_weights, penalty, self._groups)
        )
        self._shared = state_bc

        solved = self._solved_products(state_bc).toArrow().sort_by("place")
        weights = from_binary(solved["weights"])
        product_gram = balance.compute_gram_matrix(
            weights, self._products["rating_count"].to_numpy()
        )
        subject_gram = from_binary(solved["gram"].drop_null()).sum(axis=0)
        return IterationResult(
            weights,
            previous and apply_momentum(weights, *previous),
            float(solved["error"].to_numpy().sum()),
            np.stack([product_gram, subject_gram.reshape(product_gram.shape)]),
            partial(self._product_table, weights[:, :1].copy()),
            lambda: _build_compact_subjects(
                self.training, self.tiles.where("group = home"), state_bc
            ),
            partial(self._product_table, weights),
        )

    def _solved_products(self, state_bc: Broadcast) -> DataFrame:
        tiles = self.tiles.select("group", "products", "residuals")
        schema = "place bigint, weights binary, error double, gram binary"
        if self.shard_count == 1:
            return tiles.mapInArrow(partial(_solve_tile, state_bc), schema)
        partition_count = max(
            self.group_count, min(self.shard_count, _MAX_CONCURRENT_GROUPS)
        )
        return (
            tiles.mapInArrow(partial(_sum_tile, state_bc), "place bigint, sums binary")
            .withColumn("tile", spark_partition_id())
            .repartition(partition_count, "place")
            .sortWithinPartitions("place", "tile")
            .mapInArrow(partial(_solve_from_partial_sums, state_bc), schema)
        )

    def _product_table(self, weights: np.ndarray) -> DataFrame:
        columns = dict(zip(self._products.column_names, self._products.columns))
        return self.spark.createDataFrame(
            pa.table({**columns, **from_weights(weights)})
        )


def solve_subjects(
    training: TrainingSet, products: DataFrame, factor_count: int, penalty: float
) -> DataFrame:
    """Compute each subject's `rating_count`, `bias` and `features` from fixed product weights.

    `products` must include every rated product.
    """
    table = _collect_rated_products(training.sides["product_id"].frame, products)
    state = table["product_id"].combine_chunks(), to_weights(table), penalty
    state_bc = training.spark.sparkContext.broadcast(state)
    subjects = _build_compact_subjects(
        training, _build_rating_histories(training, factor_count), state_bc
    )
    return subjects.expand(subjects.rows)


def restore_subjects(histories: DataFrame, basis: DataFrame) -> CompactSubjects:
    """Restore a fitted model's subjects from their saved compact rows and basis."""
    table = basis.toArrow().sort_by("product_id")
    state = (
        table["product_id"].combine_chunks(),
        to_weights(table),
        table["penalty"][0].as_py(),
    )
    return _compact(histories, histories.sparkSession.sparkContext.broadcast(state))


def _layout(training: TrainingSet, factor_count: int) -> tuple[int, int]:
    """Choose enough groups for each group's sums to fit a block, and shards for remaining cores."""
    dim = factor_count + 3
    sum_bytes = training.sides["product_id"].rows * 4 * dim * (dim + 1)
    cores = training.spark.sparkContext.defaultParallelism
    shard_budget = max(1, training.rows * _SUM_BYTES_PER_RATING // sum_bytes)
    concurrency = min(max(1, cores // shard_budget), _MAX_CONCURRENT_GROUPS)
    group_count = concurrency * math.ceil(
        sum_bytes / get_block_bytes(training.spark) / concurrency
    )
    shard_count = min(cores // group_count, 2 * shard_budget - 1)
    return group_count, max(shard_count, math.ceil(training.rows / _MAX_SHARD_SIZE))


def _build_rating_histories(training: TrainingSet, factor_count: int) -> DataFrame:
    """Collect each subject's `products` and `residuals` into arrays bounded by the catalogue size.

    Arrow batches are limited so that both their ratings and their solved weights stay small.
    """
    spark = training.spark
    batch_rows = math.ceil(3 * WORKING_CELLS / (factor_count + 1))
    conf = {
        **_SMALL_BATCH_CONF,
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
    }
    partition_count = math.ceil(training.rows * _RATING_BYTES / get_block_bytes(spark))
    return (
        bind_to_session(
            clone_session(spark, conf | SHUFFLE_CLEANUP_CONF), training.residuals
        )
        .repartition(
            max(partition_count, spark.sparkContext.defaultParallelism),
            training.subject,
        )
        .groupBy(training.subject)
        .agg(expr("sort_array(collect_list(struct(product_id, residual))) AS cells"))
        .selectExpr(
            training.subject,
            "cells.product_id AS products",
            "cells.residual AS residuals",
        )
    )


def _collect_rated_products(rated: DataFrame, products: DataFrame) -> pa.Table:
    """Collect the rated products with `bias` and `features`, deduplicated and sorted by id."""
    table = rated.join(
        products.select("product_id", "bias", "features"), "product_id"
    ).toArrow()
    ids = table["product_id"].combine_chunks()
    return table.take(find_indices(ids.unique().sort(), ids))


def _build_compact_subjects(
    training: TrainingSet, histories: DataFrame, state_bc: Broadcast
) -> CompactSubjects:
    rows = bind_to_session(
        training.spark, histories.select(training.subject, "products", "residuals")
    )
    return _compact(rows, state_bc)


def _compact(histories: DataFrame, state_bc: Broadcast) -> CompactSubjects:
    def build_basis() -> DataFrame:
        state = _BroadcastState(*state_bc.value)
        table = pa.table({"product_id": state.ids, **from_weights(state.weights)})
        products = histories.sparkSession.createDataFrame(table)
        return products.withColumn("penalty", lit(float(state.penalty)))

    return CompactSubjects(histories, partial(_with_weights, state_bc), build_basis)


def _with_weights(state_bc: Broadcast, histories: DataFrame) -> DataFrame:
    passthrough = histories.drop("products", "residuals")
    return histories.mapInArrow(
        partial(_solve_subjects, state_bc, passthrough.columns),
        f"{passthrough.schema.toDDL()}, rating_count bigint, bias double, features array<double>",
    )


def _solve_subjects(
    state_bc: Broadcast, passthrough_cols: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        regressions, weights = _BroadcastState(*state_bc.value).solve(batch)
        columns = {name: batch[name] for name in passthrough_cols}
        yield pa.record_batch(
            {**columns, "rating_count": regressions.sizes, **from_weights(weights)}
        )


# Batches of product indices and their sums from `ridge.accumulate_packed_moments`.
_ProductSums = Iterator[tuple[np.ndarray, np.ndarray]]


def _solve_tile(
    state_bc: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    state = _BroadcastState(*state_bc.value)
    return _solve_products(state.penalty, _tile_sums(state, batches))


def _sum_tile(
    state_bc: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for indices, sums in _tile_sums(_BroadcastState(*state_bc.value), batches):
        yield pa.record_batch({"place": indices, "sums": to_binary(sums)})


def _solve_from_partial_sums(
    state_bc: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _solve_products(
        _BroadcastState(*state_bc.value).penalty, _merge_shard_sums(batches)
    )


def _tile_sums(
    state: _BroadcastState, batches: Iterator[pa.RecordBatch]
) -> _ProductSums:
    """Yield partial sums for the products in a tile's group that its subjects rated."""
    sums = None
    for batch in batches:
        if sums is None:
            in_group = state.groups == batch["group"][0].as_py()
            indices = np.flatnonzero(in_group)
            offsets = np.cumsum(in_group) - 1
            dim = state.weights.shape[1] + 2
            sums = np.zeros((len(indices), dim * (dim + 1) // 2))
        regressions, weights = state.solve(batch)
        mask = in_group[regressions.partners]
        subjects = np.repeat(np.arange(len(batch)), regressions.sizes)[mask]
        residuals = batch["residuals"].flatten().to_numpy()[mask]
        ridge.accumulate_packed_moments(
            sums, offsets[regressions.partners[mask]], weights, subjects, residuals
        )
    if sums is not None:
        rated = np.flatnonzero(sums[:, 0])
        for chunk in batch_slices(len(rated), dim * dim):
            yield indices[rated[chunk]], sums[rated[chunk]]


def _merge_shard_sums(batches: Iterator[pa.RecordBatch]) -> _ProductSums:
    """Merge partial sums that are sorted by product. A product's rows may span batches."""
    pending = None
    for batch in batches:
        indices, sums = batch["place"].to_numpy(), from_binary(batch["sums"])
        if pending:
            indices, sums = np.concatenate([pending[0], indices]), np.concatenate(
                [pending[1], sums]
            )
        indices, starts = np.unique(indices, return_index=True)
        sums = np.stack([rows.sum(axis=0) for rows in np.split(sums, starts[1:])])
        pending = indices[-1:], sums[-1:]
        if len(indices) > 1:
            yield indices[:-1], sums[:-1]
    if pending:
        yield pending


def _solve_products(
    penalty: float, product_sums: _ProductSums
) -> Iterator[pa.RecordBatch]:
    """Solve a task's product weights. Only the first row stores the subjects' `gram` matrix."""
    results, gram = [], 0.0
    for indices, sums in product_sums:
        moments, subject_gram = ridge.unpack_moments(sums)
        results.append((indices, *ridge.solve_moments(moments, penalty * sums[:, 0])))
        gram = gram + subject_gram
    if results:
        indices, weights, errors = map(np.concatenate, zip(*results))
        grams = to_binary(gram[None], np.arange(len(indices)) == 0)
        columns = {
            "place": indices,
            "weights": to_binary(weights),
            "error": errors,
            "gram": grams,
        }
        yield pa.record_batch(columns)
