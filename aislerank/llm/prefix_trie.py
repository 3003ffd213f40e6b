"""Build a trie of shared conversation prefixes to measure the savings from prefix caching.

Each turn is hashed to a 128-bit big-endian ID and each conversation is keyed by its concatenated
turn IDs, so no text is shuffled. Identical conversations are aggregated into one key. The keys are
sorted and split into bounded chunks, and each chunk is loaded into an adaptive radix tree. Trie
nodes exist only at turn boundaries. A common prefix can span many chunks; each chunk emits a
partial aggregate for it, and the partial aggregates are then merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    length,
    lit,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    unhex,
)

from aislerank.execution import checkpoint, checkpoint_columnar, materialize
from aislerank.llm.frames import skew_aware_join
from aislerank.llm.radix_tree import RadixTree, common_prefix_length

ID_BYTES = 16

# Sentinel overlap for a missing adjacent chunk. Real neighbours always share at least the root.
_NO_NEIGHBOUR = -1

_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NUMERIC_COLUMNS = ("depth", "n_tokens", "conv_id", "parent_conv_id", *_SUM_COLUMNS)
_ROW_TYPE = pa.struct(
    {
        "node_id": pa.binary(),
        "parent_id": pa.binary(),
        **dict.fromkeys(_NUMERIC_COLUMNS, pa.int64()),
        "is_share": pa.bool_(),
    }
)
_ROW_SCHEMA = (
    f"node_id binary, parent_id binary, {', '.join(f'{name} bigint' for name in _NUMERIC_COLUMNS)},"
    " is_share boolean"
)


class PrefixTrie(NamedTuple):
    """The trie's `nodes`, plus `ends`, which maps each `conv_id` to its terminal `node_id`."""

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    run_turns: int = 100_000,
) -> PrefixTrie:
    """Build a trie with one node per distinct conversation prefix.

    `turns` must have `conv_id`, `turn`, `role` and `text` columns. The root, at `depth` 0, is the
    empty prefix. For each node, `n_convs` counts the conversations with that prefix and `conv_id`
    is their minimum ID. A node also has `node_id`, `parent_id`, `parent_conv_id`, `n_children` and
    the `n_tokens` of its last turn. `n_leaves` and `saved_tokens` (tokens saved by computing each
    node only once) cover the node and its descendants. `tokens` is the token count expression for
    a turn and defaults to the text length in code points. `conversations` supplies additional IDs,
    which count towards the root even if they have no turns.

    Each radix tree holds about `run_turns` turns, which affects performance but not the result. A
    longer conversation is still a single key, taking 24 bytes per turn regardless of text length.

    Null roles and texts are treated as empty. Null turn numbers sort first, ties are broken by
    turn ID, and duplicate rows count as repeated turns. Rows with a null `conv_id` form one
    conversation; a node's `conv_id` is null only if no other conversation has that prefix. Empty
    input produces no nodes, not even a root. Other columns are ignored.
    """
    if run_turns < 1:
        raise ValueError(f"run_turns must be positive: {run_turns}")
    keyed = checkpoint_columnar(_build_conversation_keys(turns, conversations, tokens))
    paths = checkpoint(
        keyed.groupBy("key", "tokens")
        .agg(count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
        .repartitionByRange("key")
        .sortWithinPartitions("key")
        .withColumn("part", spark_partition_id())
    )
    build_batches = partial(
        _build_trie_batches, _compute_partition_overlaps(paths), run_turns
    )
    nodes = _merge_partial_nodes(
        checkpoint_columnar(paths.mapInArrow(build_batches, _ROW_SCHEMA))
    )
    return PrefixTrie(
        nodes, keyed.select("conv_id", _hash_to_id(col("key")).alias("node_id"))
    )


def _hash_to_id(content: Column) -> Column:
    return unhex(substring(sha2(content, 256), 1, 2 * ID_BYTES))


def _compute_prefix_ids(key: bytes) -> list[bytes]:
    """Return the ID of each turn prefix, starting with the empty one. Must match `_hash_to_id`."""
    hasher = hashlib.sha256()
    ids = [hasher.digest()[:ID_BYTES]]
    for start in range(0, len(key), ID_BYTES):
        hasher.update(key[start : start + ID_BYTES])
        ids.append(hasher.digest()[:ID_BYTES])
    return ids


def _build_conversation_keys(
    turns: DataFrame, conversations: DataFrame | None, tokens: Column | None
) -> DataFrame:
    """Return each conversation's `key` and its per-turn token counts as `tokens`."""
    conv_id = col("conv_id").cast("bigint")
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    n_tokens = coalesce(length(text) if tokens is None else tokens, lit(0)).cast(
        "bigint"
    )
    turn_id = _hash_to_id(concat_ws(":", length(role), role, text))
    turn_struct = struct("turn", turn_id.alias("id"), n_tokens.alias("tokens"))
    turn_rows = turns.select(conv_id, turn_struct.alias("step"))
    if conversations is not None:
        turn_rows = turn_rows.unionByName(
            conversations.select(conv_id), allowMissingColumns=True
        )
    key = unhex(array_join(transform("steps.id", lambda x: F.hex(x)), ""))
    return (
        turn_rows.groupBy("conv_id")
        .agg(sort_array(collect_list("step")).alias("steps"))
        .select("conv_id", key.alias("key"), "steps.tokens")
    )


def _count_shared_turns(a: bytes, b: bytes) -> int:
    return common_prefix_length(a, b) // ID_BYTES


def _compute_partition_overlaps(paths: DataFrame) -> dict[int, tuple[int, int]]:
    """Count the leading turns each partition shares with the previous and next partitions.

    Only two keys per partition are collected to the driver.
    """
    bounds = sorted(paths.groupBy("part").agg(F.min("key"), F.max("key")).collect())
    overlaps = [
        _count_shared_turns(last, first)
        for (_, _, last), (_, first, _) in pairwise(bounds)
    ]
    overlap_pairs = pairwise([_NO_NEIGHBOUR, *overlaps, _NO_NEIGHBOUR])
    return dict(zip((partition_id for partition_id, _, _ in bounds), overlap_pairs))


class _ConversationPath(NamedTuple):
    """A distinct conversation with its occurrence count and minimum conversation ID."""

    key: bytes
    tokens: list[int]
    n_convs: int
    conv_id: int | None
    part: int


def _build_trie_batches(
    overlaps: dict[int, tuple[int, int]],
    run_turns: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    paths = (
        _ConversationPath(**row.as_py())
        for batch in batches
        for row in batch.to_struct_array()
    )
    for partition_id, sorted_paths in groupby(paths, key=attrgetter("part")):
        for chunk in _chunk_paths(sorted_paths, run_turns, *overlaps[partition_id]):
            yield pa.RecordBatch.from_struct_array(
                pa.array(_build_trie_rows(*chunk), _ROW_TYPE)
            )


def _chunk_paths(
    paths: Iterable[_ConversationPath],
    run_turns: int,
    prev_overlap: int,
    next_overlap: int,
) -> Iterator[tuple[list[_ConversationPath], int, int]]:
    """Yield bounded chunks of consecutive paths and their overlap, in turns, with each neighbour."""
    chunk, n_turns = [], 0
    for path in paths:
        if n_turns >= run_turns:
            overlap = _count_shared_turns(chunk[-1].key, path.key)
            yield chunk, prev_overlap, overlap
            chunk, n_turns, prev_overlap = [], 0, overlap
        chunk.append(path)
        n_turns += len(path.tokens)
    yield chunk, prev_overlap, next_overlap


@dataclass(slots=True)
class _SubtreeStats:
    """Aggregates for a subtree of the radix tree. `tops` counts its topmost trie nodes."""

    conv_id: int | None = None
    n_convs: int = 0
    tops: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0

    def absorb(self, other: _SubtreeStats) -> None:
        ids = [
            conv_id for conv_id in (self.conv_id, other.conv_id) if conv_id is not None
        ]
        self.conv_id = min(ids, default=None)
        self.n_convs += other.n_convs
        self.tops += other.tops
        self.n_leaves += other.n_leaves
        self.saved_tokens += other.saved_tokens


def _build_trie_rows(
    chunk: list[_ConversationPath], prev_overlap: int, next_overlap: int
) -> list[dict]:
    """Build the trie node rows for one chunk, bottom-up.

    Nodes shared with adjacent chunks are partial aggregates. To avoid double counting, only the
    first chunk containing a node counts it as a child and treats its tokens as computed.
    """
    tree = RadixTree()
    for path in chunk:
        tree.insert(path.key, path)
    prefix_ids = {
        key: _compute_prefix_ids(key) for key in (b"", *(path.key for path in chunk))
    }
    token_counts = {b"": [0], **{path.key: [0, *path.tokens] for path in chunk}}
    shared_with_prev = set(prefix_ids[chunk[0].key][: prev_overlap + 1])
    shared_with_next = set(prefix_ids[chunk[-1].key][: next_overlap + 1])

    edges = list(tree.walk())
    stats_by_node = {node: _SubtreeStats() for node, _ in edges}
    rows = {}
    for node, parent in reversed(edges):
        subtree = stats_by_node[node]
        if node.value is not None:
            subtree.absorb(_SubtreeStats(node.value.conv_id, node.value.n_convs))
        parent_depth = parent.length // ID_BYTES if parent else -1
        for depth in range(node.length // ID_BYTES, parent_depth, -1):
            node_id = prefix_ids[node.key][depth]
            n_tokens = token_counts[node.key][depth]
            is_first = node_id not in shared_with_prev
            subtree.n_leaves += (
                is_first and not subtree.tops and node_id not in shared_with_next
            )
            subtree.saved_tokens += (subtree.n_convs - is_first) * n_tokens
            rows[node_id] = {
                "node_id": node_id,
                "parent_id": prefix_ids[node.key][depth - 1] if depth else None,
                "depth": depth,
                "n_tokens": n_tokens,
                "conv_id": subtree.conv_id,
                "n_convs": subtree.n_convs,
                "n_children": subtree.tops,
                "n_leaves": subtree.n_leaves,
                "saved_tokens": subtree.saved_tokens,
                "is_share": not is_first or node_id in shared_with_next,
            }
            subtree.tops = int(is_first)
        if parent:
            stats_by_node[parent].absorb(subtree)
    for row in rows.values():
        row["parent_conv_id"] = (
            rows[row["parent_id"]]["conv_id"] if row["depth"] else None
        )
    return list(rows.values())


def _merge_partial_nodes(rows: DataFrame) -> DataFrame:
    """Merge nodes that span chunks and update their children's `parent_conv_id`."""
    merged = materialize(
        rows.where("is_share")
        .groupBy("node_id", "parent_id", "depth", "n_tokens")
        .agg(
            F.min("conv_id").alias("conv_id"),
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        )
    )
    parents = merged.narrowed(
        merged.frame.selectExpr("node_id AS parent_id", "conv_id AS least")
    )
    nodes = rows.where("NOT is_share").unionByName(
        merged.frame, allowMissingColumns=True
    )
    return (
        skew_aware_join(nodes, parents, "parent_id")
        .withColumn("parent_conv_id", coalesce("least", "parent_conv_id"))
        .select("node_id", "parent_id", *_NUMERIC_COLUMNS)
    )
