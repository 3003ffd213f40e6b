"""Tests for the prefix trie and radix tree. All conversations defined here are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import size, split

from aislerank.execution import configured
from aislerank.llm import queries
from aislerank.llm.prefix_trie import build_prefix_trie
from aislerank.llm.radix_tree import RadixTree
from tests.llm import corpora
from tests.support import assert_rows, frame, rows, get_sample_folder

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_trie_rows(conversations: dict[int, list[tuple]]) -> list[tuple]:
    """Compute the expected `find_shared_prefixes` rows from a dictionary of all prefixes."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    n_children = defaultdict(int)
    n_leaves = defaultdict(int)
    saved_tokens = defaultdict(int)
    result = []
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        ids, depth = ids_by_prefix[prefix], len(prefix)
        n_leaves[prefix] += not n_children[prefix]
        saved_tokens[prefix] += (len(ids) - 1) * len(prefix[-1][1]) if prefix else 0
        terminal_ids = ",".join(
            str(cid) for cid in ids if len(conversations[cid]) == depth
        )
        metrics = len(ids), n_children[prefix], n_leaves[prefix], saved_tokens[prefix]
        parent_conv_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        result.append(
            (
                ids[0],
                depth,
                parent_conv_id,
                *metrics,
                sha256(terminal_ids.encode()).hexdigest(),
            )
        )
        if prefix:
            n_children[prefix[:-1]] += 1
            n_leaves[prefix[:-1]] += n_leaves[prefix]
            saved_tokens[prefix[:-1]] += saved_tokens[prefix]
    return result


def to_turn_rows(conversations: dict[int, list[tuple]]) -> list[tuple]:
    return [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]


def make_branching_conversations(count: int) -> dict[int, list[tuple]]:
    rng = random.Random(count)
    choices = [
        (role, text)
        for role in ("user", "assistant")
        for text in ("hi", "é\U0001f600!")
    ]
    return {
        n * 37 % count: rng.choices(choices, [6, 1, 1, 2], k=n % 7 + 1)
        for n in range(count)
    }


@given(
    st.lists(
        st.binary(max_size=5) | st.lists(st.sampled_from(b"ab")).map(bytes), unique=True
    )
)
def test_radix_tree_is_sorted_and_path_compressed(keys):
    tree = RadixTree()
    for key in keys:
        tree.insert(key, key)
    nodes = [node for node, _ in tree.walk()]
    assert [node.value for node in nodes if node.value is not None] == sorted(keys)
    assert all(
        node.value == node.key[: node.length]
        for node in nodes
        if node.value is not None
    )
    assert all(node.value is not None or len(node.children) > 1 for node in nodes[1:])


def test_radix_node_grows_through_all_four_capacities():
    tree = RadixTree()
    capacities = []
    insert_order = random.Random(0).sample(range(256), 256)
    for count, byte in enumerate(insert_order, start=1):
        tree.insert(bytes([byte, 7]), byte)
        children = tree.root.children
        capacities.append(children.capacity)
        assert [node.value for _, node in children.items()] == sorted(
            insert_order[:count]
        )
        assert [key for key in range(256) if children.get(key)] == sorted(
            insert_order[:count]
        )
    assert capacities == [4] * 4 + [16] * 12 + [48] * 32 + [256] * 208


def test_trie_matches_hand_computed_example(spark):
    first_turn = ("user", "one two three")
    conversations = {
        5: [first_turn, ("assistant", "a b")],
        6: [first_turn, ("assistant", "a b")],
        4: [first_turn],
    }
    turns = frame(
        spark,
        to_turn_rows({**conversations, 9: [("assistant", "one two three")]}),
        TURNS_SCHEMA,
    )
    trie = build_prefix_trie(turns, tokens=size(split("text", " ")))
    assert rows(trie.nodes.drop("node_id", "parent_id")) == [
        (0, 0, 4, None, 4, 2, 2, 8),
        (1, 3, 4, 4, 3, 1, 1, 8),
        (1, 3, 9, 4, 1, 0, 1, 0),
        (2, 2, 5, 4, 2, 0, 1, 2),
    ]
    terminal_nodes = trie.ends.join(trie.nodes.select("node_id", "depth"), "node_id")
    assert rows(terminal_nodes, "conv_id", "depth") == [(4, 1), (5, 2), (6, 2), (9, 1)]


def test_nodes_and_digests_match_reference(spark, any_size):
    conversations = {**make_branching_conversations(300), -3: [], 1000: []}
    ids_df = frame(spark, [(conv_id,) for conv_id in conversations], "conv_id bigint")
    with configured(spark, NO_COALESCE_CONF):
        actual = rows(
            queries.find_shared_prefixes(
                frame(spark, to_turn_rows(conversations), TURNS_SCHEMA), ids_df
            )
        )
    assert_rows(actual, reference_trie_rows(conversations))


@pytest.mark.parametrize("run_turns", [1, 25])
def test_nodes_are_independent_of_run_boundaries(spark, run_turns):
    conversations = make_branching_conversations(200)
    with configured(spark, NO_COALESCE_CONF):
        trie = build_prefix_trie(
            frame(spark, to_turn_rows(conversations), TURNS_SCHEMA), run_turns=run_turns
        )
    metric_columns = "n_convs", "n_children", "n_leaves", "saved_tokens"
    actual = rows(trie.nodes, "conv_id", "depth", "parent_conv_id", *metric_columns)
    assert_rows(actual, [row[:-1] for row in reference_trie_rows(conversations)])


def test_handles_skewed_prefix_and_very_long_conversation(spark):
    text_expr = "if(id % 3 = 0, 'hi', string(id))"
    skewed_df = spark.range(30_000).selectExpr("id", "0L", "'user'", text_expr)
    long_df = spark.range(20_000).selectExpr("-1L", "id", "'user'", "'hi'")
    nodes = queries.find_shared_prefixes(
        frame(spark, [], TURNS_SCHEMA).union(skewed_df).union(long_df)
    ).toArrow()
    expected_digest = sha256(
        ",".join(map(str, range(0, 30_000, 3))).encode()
    ).hexdigest()
    assert len(nodes) == 1 + 20_000 + 20_000
    assert rows(nodes)[1] == (-1, 1, -1, 10_001, 1, 1, 20_000, expected_digest)


def test_handles_edge_case_rows(spark):
    long_text = corpora.prose(0, 50_000, "cc")
    turns = [(1, 4, "a", long_text), (1, None, None, None), (1, 4, "a", long_text)]
    turns += [
        (2, 0, "", ""),
        (2, 1, "a", long_text),
        (3, 0, "1:a", "b"),
        (4, 0, "1", "a:b"),
    ]
    conversations = {
        1: [("", ""), ("a", long_text), ("a", long_text)],
        2: [("", ""), ("a", long_text)],
    }
    result = queries.find_shared_prefixes(
        corpora.with_conflicting_columns(frame(spark, turns, TURNS_SCHEMA))
    )
    assert_rows(
        rows(result),
        reference_trie_rows({**conversations, 3: [("1:a", "b")], 4: [("1", "a:b")]}),
    )


def test_tied_turns_sort_deterministically_and_null_ids_form_one_conversation(spark):
    turns = [
        (1, 0, "a", "x"),
        (1, 0, "b", "y"),
        (None, 0, "b", "y"),
        (None, 0, "a", "x"),
    ]
    nodes = build_prefix_trie(
        frame(spark, [*turns, (None, 1, "c", "z")], TURNS_SCHEMA)
    ).nodes
    expected = [(0, 1, None, 2), (1, 1, 1, 2), (2, 1, 1, 2), (3, None, 1, 1)]
    assert rows(nodes, "depth", "conv_id", "parent_conv_id", "n_convs") == expected


def test_empty_input_has_no_root_node(spark):
    assert rows(queries.find_shared_prefixes(frame(spark, [], TURNS_SCHEMA))) == []


def test_sample_matches_reference(spark):
    turns = queries.read_table(spark, get_sample_folder("sf0.01"), "conversations")
    conversations = defaultdict(list)
    for conv_id, _, role, text in rows(turns):
        conversations[conv_id].append((role or "", text or ""))
    assert_rows(
        rows(queries.find_shared_prefixes(turns)), reference_trie_rows(conversations)
    )
