"""Product co-occurrence counts, computed without generating a row per pair of purchases.

The counts are the product-user matrix times its transpose. The catalogue is split into blocks
(`shelf`), and a task sums one tile, a pair of blocks, for one hash bucket of users (`share`).
This limits skew: a user who bought everything produces one row per tile, and a product that
every user bought is spread across all buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number

from aislerank.execution import get_block_bytes, checkpoint, materialize
from aislerank.functions.arrays import from_binary, batch_slices, to_binary
from aislerank.operators.events import distinct_pairs
from aislerank.operators.ordering import with_running_total
from aislerank.operators.skew import salted_join
from aislerank.settings import LIST_LENGTH

_TILE_KEYS = ["shelf", "partner_shelf"]

# This type hint makes Spark stream each group in batches instead of loading it all into memory.
Batches = Iterator[pa.RecordBatch]


def bought_together(
    purchases: DataFrame, length: int = LIST_LENGTH, tile_size: int = 1024
) -> DataFrame:
    """Return each product's top co-purchased products, ranked by `shared_buyers` in `list_rank`.

    Ties go to the lower id. `lift` is the ratio of observed shared buyers to the number expected by
    chance. User-product pairs are deduplicated, and those with a null id are dropped. Users are
    not sampled or capped. Each task holds `tile_size` squared counts in memory.
    """
    pairs = checkpoint(distinct_pairs(purchases))
    buyer_counts = pairs.groupBy("product_id").agg(expr("count(1) AS buyers"))
    numbered = with_running_total(buyer_counts, ["product_id"])
    products = materialize(
        numbered.selectExpr(*buyer_counts.columns, "running_total - 1 AS place")
    )
    indexed_pairs = salted_join(pairs, products, ["product_id"], "inner")

    rank_window = Window.partitionBy("place").orderBy(
        desc("shared_buyers"), "partner_place"
    )
    ranked = (
        _top_k_per_tile(indexed_pairs, length, tile_size)
        .withColumn("list_rank", row_number().over(rank_window))
        .where(col("list_rank") <= length)
    )
    partners = products.lookup.toDF("partner_id", "partner_buyers", "partner_place")
    user_count = pairs.selectExpr("count(DISTINCT user_id)").scalar()
    lift = col("shared_buyers") / col("buyers") * user_count / col("partner_buyers")
    count_cols = "shared_buyers", "buyers", "partner_buyers"
    enriched = ranked.join(products.lookup, "place").join(partners, "partner_place")
    return enriched.select(
        "product_id", "list_rank", "partner_id", *count_cols, lift.alias("lift")
    )


def _top_k_per_tile(indexed_pairs: DataFrame, k: int, tile_size: int) -> DataFrame:
    """Return the top `k` partners (`partner_place`, `shared_buyers`) per `place` in each tile."""
    baskets = materialize(
        indexed_pairs.groupBy("user_id", expr(f"place div {tile_size} AS shelf")).agg(
            expr(f"collect_list(int(place % {tile_size})) AS slots")
        )
    )
    num_buckets = baskets.pieces(get_block_bytes(indexed_pairs.sparkSession))
    partners = baskets.frame.toDF("user_id", "partner_shelf", "partner_slots")
    counts_schema = "shelf bigint, partner_shelf bigint, slot bigint, counts binary"
    top_k_schema = "place bigint, partner_place bigint, shared_buyers bigint"
    # Baskets are small but expensive to process, so Spark must not coalesce partitions by size.
    num_partitions = int(
        indexed_pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        baskets.frame.join(partners, "user_id")
        .selectExpr(
            "* EXCEPT (user_id)", f"pmod(xxhash64(user_id), {num_buckets}) AS share"
        )
        .repartition(max(num_partitions, num_buckets), *_TILE_KEYS, "share")
        .groupBy(*_TILE_KEYS, "share")
        .applyInArrow(_counter(tile_size), counts_schema)
        .groupBy(_TILE_KEYS)
        .applyInArrow(_make_top_k_selector(tile_size, k), top_k_schema)
    )


def _counter(tile_size: int):
    def count_cooccurrences(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        """Compute a tile's partial counts for one user bucket, emitting only non-zero rows."""
        counts = np.zeros((tile_size, tile_size))
        for batch in batches:
            _accumulate_cooccurrences(counts, batch["slots"], batch["partner_slots"])
        row_indices = np.flatnonzero(counts.any(axis=1))
        key_cols = {
            name: pa.repeat(value, len(row_indices))
            for name, value in zip(_TILE_KEYS, key)
        }
        yield pa.record_batch(
            {**key_cols, "slot": row_indices, "counts": to_binary(counts[row_indices])}
        )

    return count_cooccurrences


def _accumulate_cooccurrences(
    counts: np.ndarray, left: pa.ListArray, right: pa.ListArray
) -> None:
    """Add each basket's outer product to `counts` in place, batching baskets by partner count."""
    row_indices = left.flatten().to_numpy()
    basket_indices = left.value_parent_indices().to_numpy()
    col_indices = right.flatten().to_numpy()
    sizes = right.value_lengths().to_numpy()
    offsets = (np.cumsum(sizes) - sizes)[basket_indices]
    widths = sizes[basket_indices]
    for width in np.unique(sizes).tolist():
        matches = np.flatnonzero(widths == width)
        for batch in (
            matches[batch_slice, None]
            for batch_slice in batch_slices(len(matches), width)
        ):
            np.add.at(
                counts,
                (row_indices[batch], col_indices[offsets[batch] + np.arange(width)]),
                1.0,
            )


def _make_top_k_selector(tile_size: int, k: int):
    def select_top_k(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        """Sum a tile's partial counts and keep each product's top `k` partners."""
        counts = np.zeros((tile_size, tile_size))
        for batch in batches:
            np.add.at(counts, batch["slot"].to_numpy(), from_binary(batch["counts"]))
        row_offset, col_offset = (
            tile_size * block_index.as_py() for block_index in key
        )
        if row_offset == col_offset:
            np.fill_diagonal(counts, 0)
        top_indices = np.argsort(-counts, axis=1, kind="stable")[:, :k]
        row_indices, ranks = np.nonzero(np.take_along_axis(counts, top_indices, axis=1))
        col_indices = top_indices[row_indices, ranks]
        global_indices = {
            "place": row_offset + row_indices,
            "partner_place": col_offset + col_indices,
        }
        yield pa.record_batch(
            {
                **global_indices,
                "shared_buyers": counts[row_indices, col_indices].astype(np.int64),
            }
        )

    return select_top_k
