import math
import random
import re
from collections import Counter
from operator import itemgetter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislerank.execution import configured
from aislerank.llm import queries, recipe
from aislerank.llm.decontamination import LeakSettings, drop_contaminated, find_leaks
from aislerank.llm.hamming_index import HammingIndex, WindowFingerprints
from tests.llm import corpora
from tests.llm.corpora import TEXT_SCHEMA, prose
from tests.support import NO_BROADCAST_CONF, assert_rows, frame, rows, get_sample_folder

ITEMS_SCHEMA = "item_id bigint, text string"
PARAMETRIZE_SEARCH = pytest.mark.parametrize(
    "search", [LeakSettings(), recipe.LEAK_SETTINGS], ids=["exact", "simhash"]
)


def normalize_text(text: str) -> str:
    return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "


def brute_force_leaks(
    documents: list, items: list, shingle_size: int = 5, min_similarity: float = 0.8
) -> list[tuple]:
    def to_shingles(words):
        return {
            tuple(words[n : n + shingle_size])
            for n in range(len(words) - shingle_size + 1)
        }

    benchmark = [
        (item_id, len(text.split()), to_shingles(text.split()))
        for item_id, text in items
    ]
    shingle_counts = Counter(
        shingle for *_, item_shingles in benchmark for shingle in item_shingles
    )
    leaks = []

    def sum_weights(shingles):
        return math.fsum(
            1 / (1 + math.log(shingle_counts[shingle])) for shingle in shingles
        )

    for doc_id, text in documents:
        words = text.split()
        doc_shingles = to_shingles(words)
        for item_id, length, item_shingles in (
            item for item in benchmark if item[2] & doc_shingles
        ):
            window_scores = []
            for start in range(1 - length, len(words)):
                window = to_shingles(words[max(start, 0) : start + length])
                similarity = sum_weights(window & item_shingles) / (
                    sum_weights(item_shingles) + len(window - item_shingles)
                )
                window_scores.append((round(similarity, 12), max(start, 0)))
            leaks.append((doc_id, item_id, *max(window_scores, key=itemgetter(0))))
    return [leak for leak in leaks if leak[2] >= min_similarity]


@settings(deadline=None, max_examples=30)
@given(st.integers(0, 15), st.integers(0, 1000))
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius, seed):
    rng = np.random.default_rng(seed)
    indexed = np.append(rng.integers(0, 2**64, 30, np.uint64), np.uint64(2**64 - 1))
    flip_masks = (
        np.packbits(rng.random((400, 64)) < 0.15, axis=1).view(np.uint64).ravel()
    )
    probes = rng.choice(indexed, 400) ^ flip_masks
    actual = {
        pair
        for block in HammingIndex(indexed, radius).search(probes)
        for pair in zip(*block)
    }
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(probes[:, None] ^ indexed) <= radius))
    )


@settings(deadline=None, max_examples=20)
@given(st.sampled_from([2, 3, 14, 255, 256, 600]), st.integers(1, 50))
def test_window_fingerprints_match_bitwise_majority_vote(size, vocab_size):
    words = np.random.default_rng(size).integers(1, vocab_size + 1, 1200)
    features = WindowFingerprints(words, 2).of_size(2)
    bits = np.unpackbits(features.view(np.uint8)).reshape(-1, 64).astype(int)
    votes = np.array(
        [bits[n : n + size - 1].sum(0) for n in range(len(words) - size + 1)]
    )
    expected = np.packbits(2 * votes > size - 1).view(np.uint64)
    assert WindowFingerprints(words, size).of_size(size).tolist() == expected.tolist()
    assert len(WindowFingerprints(words[: size - 1], size).of_size(size)) == 0


def test_matches_brute_force_on_truncated_and_edited_copies(spark):
    # The benchmark items and their perturbed copies are synthetic.
    items = [(n, prose(n, n, "bb")) for n in range(5, 66)]
    texts = []
    for n, text in items:
        words = text.split()
        copies = [
            copy
            for trim in (1, n // 10 + 1, n // 6)
            for copy in (words[trim:], words[:-trim])
        ]
        for position in (1, n // 2, n - 2):
            edits = ["changed"], ["added", words[position]], []
            copies += [
                [*words[:position], *edit, *words[position + 1 :]] for edit in edits
            ]
        for copy in map(" ".join, copies):
            texts += [copy, f"{prose(n, 12)} {copy} {prose(n + 1, 12)}"]
    documents = list(enumerate(texts))
    expected = brute_force_leaks(documents, items)
    assert 0 < len(expected) < len(documents)
    input_dfs = frame(spark, documents, TEXT_SCHEMA), frame(spark, items, ITEMS_SCHEMA)
    actual = rows(find_leaks(*input_dfs))
    assert len(actual) == len(expected)
    assert_rows(actual, expected)
    clean_ids = set(range(len(texts))) - {doc_id for doc_id, *_ in expected}
    assert rows(drop_contaminated(*input_dfs), "doc_id") == [
        (n,) for n in sorted(clean_ids)
    ]
    simhash_leaks = set(rows(find_leaks(*input_dfs, recipe.LEAK_SETTINGS)))
    assert simhash_leaks <= set(actual) and len(simhash_leaks) >= 0.99 * len(actual)


@pytest.mark.parametrize("size, least", [(2, 0.77), (3, 0.43), (5, 0.21)])
def test_matches_brute_force_on_repeated_and_shared_shingles(spark, size, least):
    rng = random.Random(size)
    texts = [" ".join(rng.choices("xyz", k=n)) for n in (*range(2, 22), *range(60))]
    items = list(enumerate(texts[:20]))
    documents = list(enumerate(texts[20:]))
    input_dfs = frame(spark, documents, TEXT_SCHEMA), frame(spark, items, ITEMS_SCHEMA)
    expected = brute_force_leaks(documents, items, size, least)
    assert expected
    assert_rows(rows(find_leaks(*input_dfs, LeakSettings(size, least))), expected)


@PARAMETRIZE_SEARCH
def test_multi_pass_search_finds_all_copies(spark, search):
    items = [(n, prose(n, 5 + n, "bb")) for n in range(130)]
    documents = [
        (n, f"{prose(n, 9 * n)} “{text.upper()}”\n{prose(0, n % 2)}")
        for n, text in items
    ]
    documents += [(200 + n, prose(500 + n, 300, "bb")) for n in range(20)]
    with configured(spark, NO_BROADCAST_CONF):
        input_dfs = frame(spark, documents, TEXT_SCHEMA), frame(
            spark, items, ITEMS_SCHEMA
        )
        assert rows(find_leaks(*input_dfs, search)) == [
            (n, n, 1.0, 9 * n) for n in range(130)
        ]
        assert rows(drop_contaminated(*input_dfs, search)) == documents[130:]


def test_flags_lightly_edited_but_not_heavily_edited_copies(spark):
    items = [(n, prose(n, 60, "bb")) for n in range(100)]
    documents = []
    for n, text in items:
        words = text.split()
        words[10 + n % 40] = "changed"
        documents.append((n, " ".join([prose(n, 20), *words, prose(n, 20)])))
        words[5] = words[55] = "changed"
        documents.append((1000 + n, " ".join(words)))
    actual = rows(
        find_leaks(
            frame(spark, documents, TEXT_SCHEMA), frame(spark, items, ITEMS_SCHEMA)
        )
    )
    assert len(actual) == 100
    assert_rows(actual, [(doc_id, doc_id, 51 / 61, 20) for doc_id, *_ in actual])


def test_downweights_shingles_shared_across_items(spark):
    prefix = prose(0, 8, "cc")
    items = [(n, f"{prefix} {prose(n, 60, 'bb')}") for n in range(3)]
    documents = [
        (1, f"changed {items[1][1].split(' ', 1)[1]}"),
        (2, f"{prefix} {prose(9, 60)}"),
    ]
    shared_weight = 1 / (1 + math.log(3))
    leaks_df = find_leaks(
        frame(spark, documents, TEXT_SCHEMA), frame(spark, items, ITEMS_SCHEMA)
    )
    assert_rows(
        rows(leaks_df), [(1, 1, (60 + 3 * shared_weight) / (60 + 4 * shared_weight), 1)]
    )


def test_does_not_match_across_document_boundaries(spark):
    words = prose(1, 40).split()
    halves_df = frame(
        spark, [(1, " ".join(words[:20])), (2, " ".join(words[20:]))], TEXT_SCHEMA
    )
    assert (
        rows(
            find_leaks(
                halves_df.coalesce(1), frame(spark, [(1, prose(1, 40))], ITEMS_SCHEMA)
            )
        )
        == []
    )


@PARAMETRIZE_SEARCH
def test_handles_edge_case_rows(spark, search):
    suffix = " ".join(prose(2, 30_000, "bb").split()[-300:])
    items = [
        (5, prose(1, 9)),
        (4, prose(1, 9).upper()),
        (None, suffix),
        (6, prose(3, 5, "cc")),
    ]
    benchmark_df = corpora.with_conflicting_columns(
        frame(spark, [*items, (7, None), (8, "Ka")], ITEMS_SCHEMA)
    )
    edge_case_df = corpora.make_edge_case_df(spark)
    expected = [(None, 6, 0), (-7, 4, 0), (6, 4, 0), (2**62, None, 29_700)]
    assert (
        rows(
            find_leaks(edge_case_df, benchmark_df, search),
            "doc_id",
            "item_id",
            "first_word",
        )
        == expected
    )
    clean_df = drop_contaminated(edge_case_df, benchmark_df, search)
    assert clean_df.columns == edge_case_df.columns
    assert rows(clean_df, "doc_id") == [(1,), (2,), (3,), (4,), (5,), (9,)]


@PARAMETRIZE_SEARCH
def test_handles_empty_inputs(spark, search):
    benchmark_df = frame(spark, [(1, prose(1, 9))], ITEMS_SCHEMA)
    assert rows(find_leaks(frame(spark, [], TEXT_SCHEMA), benchmark_df, search)) == []
    assert (
        rows(
            find_leaks(
                corpora.make_edge_case_df(spark), frame(spark, [], ITEMS_SCHEMA), search
            )
        )
        == []
    )


def test_matches_substring_search_on_sample_data(spark):
    items = [
        normalize_text(text)
        for (text,) in corpora.read_sample_rows("sf0.01", "benchmark", "text")
    ]
    expected = [
        (doc_id, any(map(normalize_text(text).count, items)))
        for doc_id, text in corpora.read_sample_rows(
            "sf0.01", "documents", "doc_id", "text"
        )
    ]
    flagged_df = queries.flag_contaminated_documents(spark, get_sample_folder("sf0.01"))
    assert rows(flagged_df, "doc_id", "contaminated") == sorted(expected)
    assert any(is_contaminated for _, is_contaminated in expected)
