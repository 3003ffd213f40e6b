"""Mine hard negatives for retriever training: rows with other labels that score near a positive.

Rows are hash-partitioned into shards and anchors into groups, both of bounded size, so frequent
labels or vectors cannot cause skew. Each task sorts one shard by each dimension and runs the
threshold algorithm for one anchor group. Only each shard's top-k rows are shuffled and merged. The
search runs twice: first for the positives, then for negatives in the score windows they define.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    expr,
    floor,
    isnotnull,
    lit,
    row_number,
    struct,
    transform,
)

from aislerank.execution import MeasuredFrame, get_block_bytes, materialize, measure
from aislerank.llm.threshold_search import ScoreWindow, SortedLists

# If both squared norms are below this, the vectors' inner product fits in a 64-bit integer.
_MAX_SCORE = 2**62

# Below this many rows a shard costs more to schedule than to search.
_MIN_SHARD_ROWS = 1000

_CANDIDATE_SCHEMA = "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"


@dataclass(frozen=True)
class MiningSettings:
    """Settings for mining up to `positives` per anchor and `negatives` per positive.

    Negatives must score between `min_percent` and `max_percent` of the positive's score. Rows above
    this window are likely mislabelled, and rows below it are too easy. Vector components are
    multiplied by `scale` and rounded down, so that scores and ties are exact.
    """

    positives: int = 5
    negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.scale) < 1:
            raise ValueError(f"counts and scale must be positive: {self}")
        if not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError(f"the window must lie between 0 and 100 percent: {self}")


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    settings: MiningSettings = MiningSettings(),
) -> DataFrame:
    """Mine (`anchor_id`, `positive_id`, `negative_id`) triplets from labelled embeddings.

    The input needs `vec_id`, `embedding` and `label` columns. Rows are ranked by descending integer
    inner product with the anchor, with ties broken by the lower id. Positives are the top rows with
    the anchor's label, excluding the anchor itself. Negatives are the top rows with other labels in
    each positive's score window, with a 1-based `rank`. Both scores are returned. The result is
    exact, and a positive with an empty window produces no rows.

    Rows with a null id, label, vector or component are dropped, as are vectors that are non-finite
    or whose squared norm reaches 2^62 after scaling. Shorter vectors, including empty ones, are
    zero-padded. Rows are deduplicated by id, keeping the smallest (label, vector). An empty input
    gives an empty result, and other columns are ignored.
    """
    corpus = materialize(_quantise_embeddings(embeddings, is_anchor, settings.scale))
    unbounded_sql = _score_window_sql(
        "bigint(NULL)", "bigint(NULL)", f"{1 - 2**63}L", f"{2**63 - 1}L"
    )
    anchors = corpus.frame.where("is_anchor").selectExpr(
        "id AS anchor_id", "label AS anchor_label", "vector AS anchor_vector"
    )
    positive_queries = measure(
        anchors.selectExpr("*", f"array({unbounded_sql}) AS windows")
    )
    positives = _find_top_k(
        positive_queries, corpus, settings.positives, same_label=True
    )

    low = f"bigint(ceil(cast(score AS decimal(19)) * {settings.min_percent} / 100))"
    high = f"bigint(floor(cast(score AS decimal(19)) * {settings.max_percent} / 100))"
    windows = (
        positives.where(f"{low} <= {high}")
        .groupBy("anchor_id")
        .agg(
            expr(
                f"collect_list({_score_window_sql('id', 'score', low, high)}) AS windows"
            )
        )
    )
    negative_queries = materialize(anchors.join(windows, "anchor_id"))
    return _find_top_k(
        negative_queries, corpus, settings.negatives, same_label=False
    ).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _score_window_sql(
    positive_id: str, positive_score: str, low: str, high: str
) -> str:
    positive_fields = (
        f"{positive_id} AS positive_id, {positive_score} AS positive_score"
    )
    return f"struct({positive_fields}, {low} AS low, {high} AS high)"


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Drop invalid rows, quantise each embedding to an integer `vector` and deduplicate by `id`."""
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate("scaled", lit(0.0), lambda acc, x: acc + x * x)
    vector = transform("scaled", lambda x: floor(x).cast("int")).alias("vector")
    return (
        embeddings.select(
            col("vec_id").cast("bigint").alias("id"),
            "label",
            scaled.alias("scaled"),
            is_anchor.alias("is_anchor"),
        )
        .where(isnotnull("id") & isnotnull("label") & (squared_norm < _MAX_SCORE))
        .groupBy("id")
        .agg(F.min(struct("label", vector, "is_anchor")).alias("row"))
        .select("id", "row.*")
    )


def _find_top_k(
    anchors: MeasuredFrame, corpus: MeasuredFrame, size: int, same_label: bool
) -> DataFrame:
    """Return `id`, `score` and `rank` of the top `size` rows in each of the anchors' `windows`."""
    spark = corpus.frame.sparkSession
    bytes_per_side = get_block_bytes(spark) / 4
    parallelism = min(
        spark.sparkContext.defaultParallelism, corpus.rows // _MIN_SHARD_ROWS
    )
    n_shards = max(corpus.pieces(bytes_per_side), parallelism)
    n_groups = anchors.pieces(bytes_per_side)

    def group_by_tile(df: DataFrame, shard_expr: str, group_expr: str):
        sharded = df.selectExpr(
            "*", f"{shard_expr} AS shard", f"{group_expr} AS anchor_group"
        )
        tiled = sharded.selectExpr(
            *df.columns, f"anchor_group * {n_shards}L + shard AS tile"
        )
        return tiled.repartition(min(4 * n_shards * n_groups, 1 << 17), "tile").groupBy(
            "tile"
        )

    all_shards, all_groups = (
        f"explode(sequence(0, {n - 1}))" for n in (n_shards, n_groups)
    )
    candidates = (
        group_by_tile(
            anchors.frame, all_shards, f"pmod(xxhash64(anchor_id), {n_groups})"
        )
        .cogroup(
            group_by_tile(corpus.frame, f"pmod(xxhash64(id), {n_shards})", all_groups)
        )
        .applyInArrow(partial(_search_tile, size, same_label), _CANDIDATE_SCHEMA)
    )
    rank_window = Window.partitionBy("anchor_id", "positive_id").orderBy(
        desc("score"), "id"
    )
    return candidates.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= size
    )


def _search_tile(
    size: int, same_label: bool, anchors: pa.Table, shard: pa.Table
) -> pa.Table:
    if not len(anchors) or not len(shard):
        return pa.table({})
    shard = shard.sort_by("id")
    n_dims = max(1, pc.max(pc.list_value_length(shard["vector"])).as_py())
    ids = shard["id"].to_numpy()
    vectors = _to_padded_matrix(shard["vector"], n_dims)
    anchor_ids = anchors["anchor_id"].to_numpy()
    anchor_vectors = _to_padded_matrix(anchors["anchor_vector"], n_dims)
    unique_labels = pc.unique(shard["label"])
    labels, anchor_labels = (
        pc.index_in(column, value_set=unique_labels).fill_null(-1).to_numpy()
        for column in (shard["label"], anchors["anchor_label"])
    )

    windows = [
        [ScoreWindow(window["low"], window["high"], size) for window in anchor_windows]
        for anchor_windows in anchors["windows"].to_pylist()
    ]
    for row_indices, anchor_indices in _iter_search_groups(
        labels, anchor_labels, same_label
    ):
        sorted_lists = SortedLists(vectors[row_indices])
        row_ids = ids[row_indices]
        for i in anchor_indices:
            eligible = (
                row_ids != anchor_ids[i] if same_label else labels != anchor_labels[i]
            )
            sorted_lists.search(anchor_vectors[i], eligible, windows[i])
            for window in windows[i]:
                window.rows = row_indices[window.rows]

    flat_windows = [window for anchor_windows in windows for window in anchor_windows]
    window_indices = np.repeat(
        np.arange(len(flat_windows)), [len(window.rows) for window in flat_windows]
    )
    window_lists = anchors["windows"].combine_chunks()
    positives = window_lists.flatten().take(window_indices)
    return pa.table(
        {
            "anchor_id": anchor_ids[
                window_lists.value_parent_indices().to_numpy()[window_indices]
            ],
            "positive_id": positives.field("positive_id"),
            "positive_score": positives.field("positive_score"),
            "id": ids[np.concatenate([window.rows for window in flat_windows])],
            "score": np.concatenate([window.scores for window in flat_windows]),
        }
    )


def _iter_search_groups(
    labels: np.ndarray, anchor_labels: np.ndarray, same_label: bool
) -> Iterator[tuple[np.ndarray, list[int]]]:
    """Yield (row indices, anchor indices) per label if `same_label`, otherwise as one group."""
    if not same_label:
        yield np.arange(len(labels)), list(range(len(anchor_labels)))
        return
    anchors_by_label = defaultdict(list)
    for i, label in enumerate(anchor_labels.tolist()):
        anchors_by_label[label].append(i)
    for label, anchor_indices in anchors_by_label.items():
        yield np.flatnonzero(labels == label), anchor_indices


def _to_padded_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Convert vectors to a matrix, truncating or zero-padding each to `n_dims` columns."""
    vectors = pc.list_slice(vectors, 0, n_dims)
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    has_value = np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix
