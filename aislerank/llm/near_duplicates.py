"""Near-duplicate detection with SimHash (Charikar, 2002) and exact vantage-point tree search.

Fingerprints are deduplicated first. The top levels of each tree partition them into shards, and a
fingerprint near a boundary is replicated to the neighbouring shards. A task builds and searches the
rest of the tree for one shard, and emits only enough edges to preserve the connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, count, expr, pmod, xxhash64
from xxhash import xxh64_intdigest

from aislerank.execution import MeasuredFrame, checkpoint_columnar, materialize
from aislerank.functions.arrays import batch_slices
from aislerank.llm.batches import iter_sorted_groups
from aislerank.llm.components import connected_components
from aislerank.llm.frames import skew_aware_join, exclude_doc_ids
from aislerank.llm.vantage_tree import NeighbourSearch, VantagePointTree, bit_masks
from aislerank.llm.words import HASH_SEED, as_bytes

_FINGERPRINT_BITS = 64


@dataclass(frozen=True)
class SimHashSettings:
    """Fingerprinting and search parameters for near-duplicate detection.

    Texts are linked when the Hamming distance between their fingerprints is at most `max_distance`.
    The tree, shard and sample settings affect only performance. The bits are divided among `trees`
    trees, each with at least `min_shards` shards of at most about `shard_rows` fingerprints. Shard
    boundaries are fitted on `sample_per_shard` fingerprints per shard, capped at `max_sample`.
    """

    shingle_words: int = 3
    max_distance: int = 3
    trees: int = 2
    shard_rows: int = 500_000
    min_shards: int = 16
    sample_per_shard: int = 64
    max_sample: int = 2_000_000

    def __post_init__(self) -> None:
        sizes = self.shingle_words, self.trees, self.shard_rows, self.min_shards
        if min(sizes) < 1 or not 0 <= self.max_distance <= _FINGERPRINT_BITS:
            raise ValueError(
                f"sizes must be positive and the distance at most 64: {self}"
            )


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's fingerprint: the bits set in more than half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. Repeated shingles count each time.
    A text with fewer words than a shingle is treated as one shingle, and one with no words gives 0.
    """

    def compute_fingerprint(data: bytes) -> bytes:
        words = data.lower().split()
        shingles = map(
            b" ".join, zip(*(words[n:] for n in range(min(shingle_words, len(words)))))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
        for batch in batch_slices(len(hashes), _FINGERPRINT_BITS):
            bit_counts += (
                np.unpackbits(hashes[batch].view(np.uint8))
                .reshape(-1, _FINGERPRINT_BITS)
                .sum(0, np.int32)
            )
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    @arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(map(compute_fingerprint, as_bytes(texts))), np.int64)
        )

    return fingerprints(text)


def find_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its component's minimum id).

    Null and empty texts have fingerprint 0 and so share a component. Texts are never truncated.
    Duplicate rows are preserved. A row with a null id is grouped like any other, but does not
    determine the component id. Empty input produces an empty result, and other columns are ignored.
    """
    fingerprint = simhash("text", settings.shingle_words).alias("fingerprint")
    doc_fingerprints = checkpoint_columnar(documents.select("doc_id", fingerprint))
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("n")
        )
    )
    components = connected_components(
        _find_duplicate_edges(distinct_fingerprints, settings)
    )
    roots = materialize(components.toDF("fingerprint", "root"))
    with_roots = checkpoint_columnar(
        skew_aware_join(distinct_fingerprints.frame, roots, "fingerprint").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    groups = with_roots.groupBy("root").agg(
        F.min("first_id").alias("least_id"), F.sum("n").alias("n")
    )
    labelled = skew_aware_join(
        with_roots, materialize(groups.where("n > 1").drop("n")), "root"
    )
    component_ids = materialize(
        labelled.where("least_id IS NOT NULL").select("fingerprint", "least_id")
    )
    return skew_aware_join(doc_fingerprints, component_ids, "fingerprint").select(
        "doc_id", "fingerprint", coalesce("least_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the document with the minimum id in each component, preserving all columns.

    Rows are deduplicated on id and text. An id with several texts is kept if it is the minimum id
    of any component. Rows with a null id cannot be excluded by id, so only their exact duplicates
    are dropped.
    """
    doc_stats = materialize(
        find_near_duplicates(documents, settings)
        .groupBy("doc_id")
        .agg(expr("any(doc_id = component_id) AS leads"), count("*").alias("n")),
        repeats="any(n > 1)",
    )
    canonical_docs = exclude_doc_ids(documents, doc_stats.frame.where("NOT leads"))
    return (
        canonical_docs.dropDuplicates(["doc_id", "text"])
        if doc_stats.metrics["repeats"]
        else canonical_docs
    )


def _find_duplicate_edges(
    distinct_fingerprints: MeasuredFrame, settings: SimHashSettings
) -> DataFrame:
    """Return edges with the same connected components as the graph of all near-duplicate pairs."""
    fingerprints = distinct_fingerprints.frame.select("fingerprint")
    radius = settings.max_distance
    depth = max(
        settings.min_shards - 1, distinct_fingerprints.rows // settings.shard_rows
    ).bit_length()
    sample_size = min(settings.sample_per_shard << depth, settings.max_sample)
    sample = fingerprints.where(
        pmod(xxhash64("fingerprint"), distinct_fingerprints.rows + 1) < sample_size
    )
    sample_points = np.sort(_to_fingerprint_array(sample.toArrow()))
    num_trees = settings.trees
    partitioners = [
        VantagePointTree.fit(sample_points, depth, mask)
        for mask in bit_masks(num_trees)
    ]

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for points in map(_to_fingerprint_array, filter(len, batches)):
            for tree_index, partitioner in enumerate(partitioners):
                leaves, is_replica, routed = _route_to_shards(
                    points, partitioner, radius // num_trees
                )
                columns = [
                    (leaves * num_trees + tree_index).astype(np.int32),
                    is_replica,
                    routed.view(np.int64),
                ]
                yield pa.record_batch(columns, ["shard", "visiting", "fingerprint"])

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_sorted_groups(batches, "shard"):
            for a, b in _find_spanning_edges(
                iter_sorted_groups(shard, "visiting"), num_trees, radius
            ):
                yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (
        fingerprints.mapInArrow(
            route_batches, "shard int, visiting boolean, fingerprint bigint"
        )
        .repartitionById(num_trees << depth, "shard")
        .sortWithinPartitions("shard", "visiting")
        .mapInArrow(search_shards, "a bigint, b bigint")
    )


def _to_fingerprint_array(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _route_to_shards(
    points: np.ndarray, partitioner: VantagePointTree, radius: int
) -> tuple[np.ndarray, ...]:
    """Route each point to its primary shard and replicate it to others that may hold a neighbour.

    The neighbour relation is symmetric, so each pair of shards needs replication in only one
    direction. The direction alternates to balance the number of replicas across shards.
    """
    primary_shards = np.empty(len(points), np.int64)
    for shard, rows in partitioner.visits(points):
        primary_shards[rows] = shard
    leaves, rows_by_leaf = zip(*partitioner.visits(points, radius))
    shards = np.repeat(leaves, list(map(len, rows_by_leaf)))
    rows = np.concatenate(rows_by_leaf)
    primary = primary_shards[rows]
    should_route = (primary == shards) | (
        (primary < shards) == ((primary + shards) % 2 == 0)
    )
    return (
        shards[should_route],
        (primary != shards)[should_route],
        points[rows[should_route]],
    )


def _find_spanning_edges(
    batch_groups: Iterator[Iterator[pa.RecordBatch]], num_trees: int, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield at most one edge per point of a shard, given its local points followed by its replicas."""
    first_batch = next(local_batches := next(batch_groups))
    if first_batch["visiting"][0].as_py():
        return
    points = np.concatenate(
        [_to_fingerprint_array(batch) for batch in (first_batch, *local_batches)]
    )
    index = NeighbourSearch(
        points, first_batch["shard"][0].as_py() % num_trees, num_trees
    )
    union_find = _UnionFind(len(index.points))

    def union_neighbours(queries: np.ndarray) -> np.ndarray:
        """Union each query's local neighbours and return one per query, or -1 if it has none."""
        anchors = np.full(len(queries), -1)
        for query_idx, neighbour_idx in index.pairs(queries, radius):
            anchors[query_idx] = np.where(
                anchors[query_idx] < 0, neighbour_idx, anchors[query_idx]
            )
            union_find.join(anchors[query_idx], neighbour_idx)
        return anchors

    union_neighbours(index.points)
    for replicas in map(_to_fingerprint_array, next(batch_groups, ())):
        anchors = union_neighbours(replicas)
        yield replicas[anchors >= 0], index.points[anchors[anchors >= 0]]
    roots = index.points[union_find.roots(np.arange(len(index.points)))]
    yield index.points[roots != index.points], roots[roots != index.points]


class _UnionFind:
    """A disjoint-set structure with vectorised find and union operations."""

    def __init__(self, size: int) -> None:
        self._parents = np.arange(size)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        while not np.array_equal(self._parents[nodes], nodes):
            self._parents[nodes] = self._parents[self._parents[nodes]]
            nodes = self._parents[nodes]
        return nodes

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.roots(a), self.roots(b)
            a, b = a[a != b], b[a != b]
            self._parents[np.maximum(a, b)] = np.minimum(a, b)
