import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from aislerank.llm import queries
from aislerank.llm.components import connected_components
from aislerank.llm.near_duplicates import (
    SimHashSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from aislerank.llm.vantage_tree import NeighbourSearch, VantagePointTree, bit_masks
from tests.llm import corpora
from tests.llm.corpora import TEXT_SCHEMA, prose
from tests.support import frame, rows, get_sample_folder


def reference_simhash(text: str | None) -> int:
    words = corpora.split_lowercase_words(text)
    shingles = (
        [words[n : n + 3] for n in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(0)
    return sum(1 << bit for bit in range(64) if bit_counts[bit] > len(hashes) / 2)


def brute_force_duplicate_groups(
    documents: list[tuple], max_distance: int = 3
) -> list[tuple]:
    simhashes = {doc_id: reference_simhash(text) for doc_id, text in sorted(documents)}
    groups = {}
    for root in simhashes:
        stack = [root]
        while stack:
            if (node := stack.pop()) not in groups:
                groups[node] = root
                stack += [
                    n
                    for n in simhashes
                    if (simhashes[n] ^ simhashes[node]).bit_count() <= max_distance
                ]
    return [
        (doc_id, f"{simhash:016x}", groups[doc_id])
        for doc_id, simhash in simhashes.items()
    ]


def make_near_duplicate_chains() -> list[tuple]:
    """Generate documents by successive one-word edits so that groups are connected transitively."""
    rng = random.Random(0)
    texts = [prose(0, 150)] * 100
    for chain_id in range(4):
        words = prose(chain_id, 150 * (chain_id + 1)).split()
        for step in range(50):
            words[rng.randrange(len(words))] = f"edit{step}"
            texts.append(" ".join(words))
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


@settings(deadline=None, max_examples=40)
@given(st.integers(1, 300), st.integers(0, 6), st.integers(1, 3), st.integers(0, 1000))
def test_neighbour_search_matches_brute_force(num_points, max_distance, parts, seed):
    rng = np.random.default_rng(seed)
    bit_flips = np.uint64(1) << rng.integers(0, 20, (num_points, 3), np.uint64)
    points = rng.choice(rng.integers(0, 2**64, 9, np.uint64), num_points)
    points ^= np.bitwise_xor.reduce(bit_flips, axis=1)
    searches = [
        NeighbourSearch(points, part, parts, leaf_points=4) for part in range(parts)
    ]
    blocks = (
        block for search in searches for block in search.pairs(points, max_distance)
    )
    actual = {pair for block in blocks for pair in zip(*block)}
    expected = zip(
        *np.nonzero(np.bitwise_count(points[:, None] ^ points) <= max_distance)
    )
    assert sorted(actual) == list(expected)


@pytest.mark.parametrize("parts, most_visited", [(1, 0.1), (2, 0.02)])
def test_triangle_inequality_prunes_most_leaves(parts, most_visited):
    points = np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64)
    visits = VantagePointTree.fit(points, 10, bit_masks(parts)[0]).visits(
        points[:500], 3 // parts
    )
    assert sum(len(query_rows) for _, query_rows in visits) / 500 < most_visited * 2**10


@pytest.mark.parametrize("reach", [3, 5])
def test_groups_match_brute_force_across_many_shards(spark, any_size, reach):
    settings = SimHashSettings(max_distance=reach, shard_rows=6)
    groups_df = find_near_duplicates(
        frame(spark, make_near_duplicate_chains(), TEXT_SCHEMA), settings
    )
    expected = [
        (doc_id, group)
        for doc_id, _, group in brute_force_duplicate_groups(
            make_near_duplicate_chains(), reach
        )
    ]
    assert rows(groups_df, "doc_id", "component_id") == expected


def test_long_chain_and_star_graphs_form_two_components(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(300, 400)), (500, 500)]
    components_df = connected_components(frame(spark, edges, "a bigint, b bigint"))
    expected = [
        *((n, 0) for n in range(1, 200)),
        *((n, 300) for n in [*range(301, 400), 999]),
    ]
    assert rows(components_df) == expected


def test_handles_edge_case_rows(spark):
    actual = rows(find_near_duplicates(corpora.make_edge_case_df(spark)))
    simhashes = {
        doc_id: reference_simhash(text)
        for doc_id, text, _, _ in corpora.make_edge_case_documents()
    }
    assert len(actual) == len(corpora.make_edge_case_documents())
    assert all(simhash % 2**64 == simhashes[doc_id] for doc_id, simhash, _ in actual)
    assert [(n, group) for n, _, group in actual if n != group] == [
        (2, 1),
        (3, 1),
        (6, -7),
        (6, -7),
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    edge_case_df = corpora.make_edge_case_df(spark)
    deduplicated_df = drop_near_duplicates(
        edge_case_df.where("doc_id IS DISTINCT FROM -7")
    )
    assert deduplicated_df.columns == edge_case_df.columns
    assert rows(deduplicated_df, "doc_id") == [
        (None,),
        (1,),
        (4,),
        (5,),
        (6,),
        (9,),
        (2**62,),
    ]


def test_handles_empty_input(spark):
    assert rows(drop_near_duplicates(frame(spark, [], TEXT_SCHEMA))) == []


def test_matches_brute_force_on_sample_data(spark):
    expected = brute_force_duplicate_groups(
        corpora.read_sample_rows("sf0.01", "documents", "doc_id", "text")
    )
    assert (
        rows(queries.group_near_duplicates(spark, get_sample_folder("sf0.01")))
        == expected
    )
