import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from aislerank.execution import BLOCK_BYTES_KEY, configured
from aislerank.llm import queries
from aislerank.llm.mixing import Mixture, mix_sources, plan_budgets
from tests.llm import corpora
from tests.support import frame, rows, get_sample_folder

DOCUMENT_LENGTHS_SCHEMA = "doc_id bigint, lang string, source string, length bigint"
DOMAINS = {"forum": "web", "news": "web", "novels": "books", "plays": "books"}
WEIGHTS = {
    ("web",): 2.0,
    ("web", "en"): 3.0,
    ("books", "de", "plays"): 5.0,
    ("books", "fr"): 0.0,
}


def make_skewed_corpus() -> list[tuple]:
    rng = random.Random(1)
    sources = rng.choices([*DOMAINS, "stray"], [30, 2, 10, 1, 3], k=400)
    langs = rng.choices(["en", "de", "fr"], [6, 3, 1], k=400)
    return [(n, langs[n], sources[n], rng.randint(1, 90)) for n in range(400)]


def reference_budget_allocation(
    capacities: dict, budget: float, prefix: tuple = ()
) -> dict:
    """Allocate the budget by weight, repeatedly redistributing any excess over capacity to siblings."""
    if len(prefix) == 3:
        return {prefix: budget}
    child_caps = Counter()
    for path, capacity in capacities.items():
        if path[: len(prefix)] == prefix:
            child_caps[path[: len(prefix) + 1]] += capacity
    allocated = dict.fromkeys(child_caps, 0.0)
    for _ in child_caps:
        weights = {
            child: WEIGHTS.get(child, 1.0)
            for child in child_caps
            if allocated[child] < child_caps[child]
        }
        remaining = budget - sum(allocated.values())
        for child, weight in weights.items():
            allocated[child] = min(
                child_caps[child],
                allocated[child] + remaining * weight / sum(weights.values()),
            )
    subtrees = (
        reference_budget_allocation(capacities, share, child)
        for child, share in allocated.items()
    )
    return {path: share for subtree in subtrees for path, share in subtree.items()}


def test_shortfall_is_redistributed_to_siblings_before_higher_levels(spark):
    documents = [
        (1, "en", "forum", 900),
        (2, "en", "news", 10),
        (3, "de", "forum", 900),
    ]
    df = frame(spark, [*documents, (4, "en", "novels", 150)], DOCUMENT_LENGTHS_SCHEMA)

    def get_budgets(total):
        mixture = Mixture(DOMAINS, total_tokens=total, max_epochs=1)
        plan = rows(
            plan_budgets(df, mixture, col("length")), "lang", "source", "budget"
        )
        return [budget for _, _, budget in plan]

    assert get_budgets(200) == [50, 40, 10, 100]
    assert get_budgets(550) == [200, 190, 10, 150]
    assert get_budgets(9999) == [900, 900, 10, 150]


@pytest.mark.parametrize("total", [7, 9000, 30_001])
def test_budgets_match_reference_allocation(spark, total):
    capacities = Counter()
    for _, lang, source, length in make_skewed_corpus():
        path = DOMAINS.get(source, "unknown"), lang, source
        capacities[path] += 2 * length * (path[:2] != ("books", "fr"))
    mixture = Mixture(DOMAINS, WEIGHTS, total, max_epochs=2)
    plan = rows(
        plan_budgets(
            frame(spark, make_skewed_corpus(), DOCUMENT_LENGTHS_SCHEMA),
            mixture,
            col("length"),
        )
    )
    actual = {row[:3]: row[4] for row in plan}
    assert sum(actual.values()) == total
    assert actual == pytest.approx(
        reference_budget_allocation(capacities, total), abs=2
    )


def test_leaf_budgets_are_filled_in_epoch_and_seeded_hash_order(spark, any_size):
    df = frame(spark, make_skewed_corpus(), DOCUMENT_LENGTHS_SCHEMA)
    token_count = col("length")
    mixture = Mixture(DOMAINS, WEIGHTS, max_epochs=3, seed=5)
    candidates_df = df.selectExpr("*", "explode(array(0, 1, 2)) AS epoch").selectExpr(
        "lang", "source", "epoch", "xxhash64(5, epoch, doc_id)", "doc_id", "length"
    )
    remaining = {
        row[1:3]: row[4] for row in rows(plan_budgets(df, mixture, token_count))
    }
    expected = []
    for *leaf, epoch, _, doc_id, length in rows(candidates_df):
        if tokens_used := min(length, remaining[tuple(leaf)]):
            remaining[tuple(leaf)] -= tokens_used
            expected.append((doc_id, epoch, tokens_used))
    mixed_df = mix_sources(df.repartition(3), mixture, token_count)
    assert rows(mixed_df, "doc_id", "epoch", "tokens_used") == sorted(expected)
    assert {epoch for _, epoch, _ in expected} == {0, 1, 2}


@pytest.mark.parametrize("doc_id", [7, None])
def test_budget_is_not_exceeded_with_duplicate_doc_ids(spark, doc_id):
    df = frame(spark, [(doc_id, "en", "forum", 10)] * 1000, DOCUMENT_LENGTHS_SCHEMA)
    with configured(spark, {BLOCK_BYTES_KEY: 1 << 20}):
        mixed_df = mix_sources(df, Mixture(total_tokens=105), col("length"))
    assert rows(mixed_df, "tokens_used") == [(5,)] + [(10,)] * 10


def test_different_seeds_sample_different_documents(spark):
    df = frame(spark, make_skewed_corpus(), DOCUMENT_LENGTHS_SCHEMA)
    mixture = Mixture(corpus_share=0.5)
    samples = [
        rows(mix_sources(df, replace(mixture, seed=n), col("length"))) for n in (1, 2)
    ]
    assert {row[0] for row in samples[0]} != {row[0] for row in samples[1]}


def test_handles_edge_case_rows(spark, capsys):
    mixed_df = mix_sources(corpora.make_edge_case_df(spark), Mixture(max_epochs=1))
    assert rows(mixed_df, "doc_id", "tokens_used") == [
        (None, 70),
        (-7, 60),
        (1, 0),
        (4, 1),
        (5, 3),
        (6, 60),
        (6, 60),
        (9, 5),
        (2**62, 30_000),
    ]
    corpora.assert_passed_through(mixed_df, {"epoch", "draw"})
    corpora.assert_no_python_udfs_or_cross_joins(mixed_df, capsys)


def test_null_labels_map_to_unknown_leaf(spark):
    df = frame(
        spark, [(1, None, None, 5), (2, None, None, None)], DOCUMENT_LENGTHS_SCHEMA
    )
    plan = plan_budgets(df, Mixture(), col("length"))
    assert rows(plan) == [("unknown", "unknown", "unknown", 5, 5)]


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert (
        rows(
            mix_sources(
                frame(spark, [], corpora.DOCUMENT_SCHEMA), Mixture(total_tokens=9)
            )
        )
        == []
    )
    with pytest.raises(ValueError):
        Mixture(weights={("web",): -1.0})


def test_mixture_matches_domain_weights_on_sample_data(spark):
    tokens_by_domain = defaultdict(int)
    for row in queries.build_training_mixture(
        spark, get_sample_folder("sf0.01")
    ).collect():
        tokens_by_domain[row.domain] += row.tokens_used
    texts = corpora.read_sample_rows("sf0.01", "documents", "text")
    total = sum(len(corpora.split_words(text)) for (text,) in texts)
    expected = {"web": total / 2, "books": total / 4, "wiki": total / 4}
    assert tokens_by_domain == pytest.approx(expected, abs=1)
