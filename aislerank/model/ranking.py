"""Rank products for each subject without materialising the subject-product cross join.

Each task scores batches of subjects by matrix multiplication and emits only per-subject results.
A catalogue within the broadcast limit is sent to every task as a single product shard (`shelf`).
A larger one is split into shards of bounded size, and their results are merged per subject.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from aislerank.execution import get_block_bytes, measure
from aislerank.functions.arrays import to_list_array, to_matrix
from aislerank.functions.inner_products import ProductIndex, best_unseen
from aislerank.model.factor_model import FactorModel
from aislerank.settings import LIST_LENGTH

# A scorer takes a product shard and a batch of subjects. For each output chunk, it yields the
# corresponding row indices in the batch and the output columns.
ScoredChunks = Iterator[tuple[np.ndarray, dict]]
Scorer = Callable[[ProductIndex, pa.RecordBatch], ScoredChunks]


class Ranker:
    """Score subjects against a model's products, sharded by size. Reusable across requests."""

    def __init__(self, model: FactorModel, with_biases: bool = False) -> None:
        self.model = model
        self.with_biases = with_biases
        self.keys = model.keys
        _, products = model.vectors(with_biases)
        self.spark = products.sparkSession
        self.products = measure(products)
        self.id_type = dict(products.dtypes)["product_id"]
        self.shelf_bytes = get_block_bytes(self.spark) / 2
        self.shelf_count = (
            1 if self.products.is_small else self.products.pieces(self.shelf_bytes)
        )
        self.shelf_of_product = expr(
            f"pmod(hash(product_id), {self.shelf_count}) AS shelf"
        )

    @cached_property
    def _shared_shelf(self) -> Broadcast:
        return self.spark.sparkContext.broadcast(
            tuple(ProductIndex.of(self.products.frame.toArrow()))
        )

    def top_k_unseen(
        self,
        subjects: DataFrame,
        seen: DataFrame | None = None,
        length: int = LIST_LENGTH,
        decimals: int | None = None,
    ) -> DataFrame:
        """Like the module-level `top_k_unseen`, for given subjects and with optional rounding."""
        types = {"recommendation": f"array<{self.id_type}>", "scores": "array<double>"}
        if not self.products.rows:
            empty_exprs = (
                f"cast(array() AS {dtype}) AS {name}" for name, dtype in types.items()
            )
            return subjects.selectExpr(*self.keys, *empty_exprs)
        columns_ddl = ", ".join(f"{name} {dtype}" for name, dtype in types.items())
        recs = self.run(
            subjects, partial(_score_top_k, length, decimals), columns_ddl, seen
        )
        return recs if self.shelf_count == 1 else _merge_lists(recs, self.keys, length)

    def run(
        self,
        subjects: DataFrame,
        scorer: Scorer,
        columns_ddl: str,
        seen: DataFrame | None = None,
    ) -> DataFrame:
        """Run `scorer` on each non-empty shard, returning subject keys and its output columns."""
        is_all_subjects = subjects is self.model.subjects
        model = (
            self.model if is_all_subjects else replace(self.model, subjects=subjects)
        )
        vectors, _ = model.vectors(self.with_biases)
        types = dict(vectors.dtypes)
        schema = ", ".join([*(f"{key} {types[key]}" for key in self.keys), columns_ddl])
        if not self.products.rows:
            return self.spark.createDataFrame([], schema)
        rows, expand, _ = model.compact
        vector = model.subject_vector(self.with_biases)
        inputs = expand(self._visits(rows, seen)).selectExpr(
            *self.keys, "shelf", "seen", vector
        )
        if self.products.is_small:
            score_fn = partial(_score_batches, self._shared_shelf, self.keys, scorer)
            return inputs.mapInArrow(score_fn, schema)

        group_count = measure(vectors).pieces(self.shelf_bytes)
        group_expr = (
            f"pmod(hash({', '.join(self.keys)}), {group_count}) AS subject_group"
        )
        all_groups = expr(f"explode(sequence(0, {group_count - 1})) AS subject_group")
        replicated_products = self.products.frame.select(
            "*", self.shelf_of_product, all_groups
        )
        return (
            inputs.selectExpr("*", group_expr)
            .groupBy("shelf", "subject_group")
            .cogroup(replicated_products.groupBy("shelf", "subject_group"))
            .applyInArrow(partial(_score_tile, self.keys, scorer), schema)
        )

    def _visits(self, subjects: DataFrame, seen: DataFrame | None) -> DataFrame:
        """Replicate each subject per product shard and attach its `seen` products in that shard."""
        exploded = subjects.selectExpr(
            "*", f"explode(sequence(0, {self.shelf_count - 1})) AS shelf"
        )
        if seen is None:
            return exploded.selectExpr(
                "*", f"cast(NULL AS array<{self.id_type}>) AS seen"
            )
        # Filtering to the model's products caps each set at one shard, even for skewed subjects.
        seen_sets = (
            seen.join(self.products.lookup, "product_id", "left_semi")
            .join(subjects, self.keys, "left_semi")
            .groupBy(*self.keys, self.shelf_of_product)
            .agg(expr("collect_set(product_id) AS seen"))
        )
        return exploded.join(seen_sets, [*self.keys, "shelf"], "left")


def _score_batches(
    index_bc: Broadcast,
    keys: list[str],
    scorer: Scorer,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    product_index = ProductIndex(*index_bc.value)
    for subjects in batches:
        yield from _score_batch(keys, scorer, product_index, subjects)


def _score_tile(
    keys: list[str], scorer: Scorer, subjects: pa.Table, products: pa.Table
) -> pa.Table:
    if not len(subjects) or not len(products):
        return pa.table({})
    (batch,) = subjects.combine_chunks().to_batches()
    return pa.Table.from_batches(
        _score_batch(keys, scorer, ProductIndex.of(products), batch)
    )


def _score_batch(
    keys: list[str], scorer: Scorer, shelf: ProductIndex, subjects: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for indices, columns in scorer(shelf, subjects):
        yield pa.record_batch(
            {**{key: subjects[key].take(indices) for key in keys}, **columns}
        )


def top_k_unseen(
    model: FactorModel,
    seen: DataFrame | None = None,
    length: int = LIST_LENGTH,
    with_biases: bool = False,
) -> DataFrame:
    """Return each subject's top products as `recommendation`, with their `scores`.

    Products are ranked by the dot product of the factors, or by the full prediction if
    `with_biases` is set; ties go to the lower id. Pairs in `seen` are excluded, so a list may be
    short or empty.
    """
    return Ranker(model, with_biases).top_k_unseen(model.subjects, seen, length)


def _score_top_k(
    length: int, decimals: int | None, shelf: ProductIndex, subjects: pa.RecordBatch
) -> ScoredChunks:
    vectors = to_matrix(subjects["features"])
    top_indices, scores = best_unseen(
        shelf, vectors, subjects["seen"], length, decimals
    )
    valid_mask = scores > -np.inf
    sizes = valid_mask.sum(axis=1)
    columns = {
        "recommendation": to_list_array(shelf.ids.take(top_indices[valid_mask]), sizes),
        "scores": to_list_array(scores[valid_mask], sizes),
    }
    yield np.arange(len(subjects)), columns


def _merge_lists(recs: DataFrame, keys: list[str], length: int) -> DataFrame:
    entries = "zip_with(scores, recommendation, (score, id) -> struct(-score AS cost, id, score))"
    top_k_expr = (
        f"slice(sort_array(flatten(collect_list({entries}))), 1, {length}) AS best"
    )
    merged = recs.groupBy(keys).agg(expr(top_k_expr))
    return merged.selectExpr(*keys, "best.id AS recommendation", "best.score AS scores")


def explode_recommendations(
    recs: DataFrame, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Explode the output of `top_k_unseen` into one row per `list_rank`, with `pred_score`."""
    exploded = recs.selectExpr("*", "posexplode(recommendation) AS (place, product_id)")
    return exploded.selectExpr(
        *keys, "place + 1 AS list_rank", "product_id", "scores[place] AS pred_score"
    )


def collect_recommendations(
    ranked: DataFrame, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Collect each subject's ranked rows into an ordered `recommendation` array.

    Reverses `explode_recommendations`. Assumes few rows per subject.
    """
    sorted_ids = "sort_array(collect_list(struct(list_rank, product_id))).product_id"
    return ranked.groupBy(*keys).agg(expr(f"{sorted_ids} AS recommendation"))


def predict_all(model: FactorModel) -> DataFrame:
    """Return every prediction as a row, for export. `summarize_predictions` is far smaller."""
    ranker = Ranker(model, with_biases=True)
    columns_ddl = f"product_id {ranker.id_type}, prediction double"
    return ranker.run(model.subjects, _score_all_pairs, columns_ddl)


def _score_all_pairs(shelf: ProductIndex, subjects: pa.RecordBatch) -> ScoredChunks:
    for row_slice, scores in shelf.scores(to_matrix(subjects["features"])):
        subject_indices, product_indices = np.indices(scores.shape).reshape(2, -1)
        columns = {
            "product_id": shelf.ids.take(product_indices),
            "prediction": scores.ravel(),
        }
        yield row_slice.start + subject_indices, columns


def summarize_predictions(model: FactorModel) -> DataFrame:
    """Return each subject's min, mean and max prediction over all products, and its top product."""
    ranker = Ranker(model, with_biases=True)
    columns_ddl = f"least double, total double, greatest double, best {ranker.id_type}"
    summary = ranker.run(model.subjects, _summarize_scores, columns_ddl)
    if ranker.shelf_count > 1:
        summary = summary.groupBy(model.keys).agg(
            expr("min(least) AS least"),
            expr("sum(total) AS total"),
            expr("max(greatest) AS greatest"),
            expr("min(struct(-greatest, best)).best AS best"),
        )
    return summary.selectExpr(
        *model.keys,
        f"{ranker.products.rows}L AS cell_count",
        "least AS min_prediction",
        f"try_divide(total, {ranker.products.rows}) AS mean_prediction",
        "greatest AS max_prediction",
        "best AS best_product_id",
    )


def _summarize_scores(shelf: ProductIndex, subjects: pa.RecordBatch) -> ScoredChunks:
    vectors = to_matrix(subjects["features"])
    for row_slice, scores in shelf.scores(vectors):
        top_indices = scores.argmax(axis=1)
        max_scores = shelf.score_each(vectors[row_slice], top_indices)
        columns = {
            "least": np.minimum(scores.min(axis=1), max_scores),
            "total": scores.sum(axis=1),
            "greatest": max_scores,
            "best": shelf.ids.take(top_indices),
        }
        yield np.arange(row_slice.start, row_slice.stop), columns
