import math
import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import islice, pairwise

import numpy as np
import pytest

from aislerank.execution import checkpoint_columnar, configured
from aislerank.llm import language_model, queries
from aislerank.llm.bigrams import (
    BIGRAM_COLUMNS,
    WordCodebook,
    pack_common_pairs,
    count_bigrams,
    sort_for_data_skipping,
    unpack_pairs,
)
from aislerank.llm.language_model import (
    PitmanYorSettings,
    fit_language_model,
    score_documents,
)
from aislerank.llm.seating import RowRandom, sample_table_counts, log_stirling
from tests.llm import corpora
from tests.llm.corpora import TEXT_SCHEMA, split_lowercase_words
from tests.support import (
    assert_rows,
    frame,
    rows,
    count_rows_read,
    get_sample_folder,
    measure_shuffle_bytes,
    count_completed_tasks,
)

END_TOKEN = ""
VOCABULARY = [f"w{n}" for n in range(12)]
SHORT_CHAIN_SETTINGS = PitmanYorSettings(burn_in=0, samples=1)
BASE_SCORE_COLUMNS = "doc_id", "n_tokens", "n_known", "base_score"


def make_patterned_texts() -> list[str]:
    """Generate texts where each word is followed by the next vocabulary word about half the time."""
    rng, texts = random.Random(0), []
    for _ in range(30):
        steps = [rng.choice([1, rng.randrange(12)]) for _ in range(12)]
        texts.append(" ".join(VOCABULARY[n % 12] for n in np.cumsum(steps)))
    return texts


def bigrams(text: str | None) -> list[tuple]:
    return list(pairwise([END_TOKEN, *split_lowercase_words(text), END_TOKEN]))


def expected_base_scores(train_texts: list, documents: list[tuple]) -> list[tuple]:
    counts = Counter(word for text in train_texts for _, word in bigrams(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    freqs_by_doc = defaultdict(list)
    for doc_id, text in documents:
        freqs_by_doc[doc_id] += [counts[word] for _, word in bigrams(text)]
    return [
        (
            doc_id,
            len(freqs),
            np.count_nonzero(freqs),
            np.log10((np.array(freqs) + 0.5) / smoothed_total).sum(),
        )
        for doc_id, freqs in freqs_by_doc.items()
    ]


class ReferenceRestaurant:
    """Reference Chinese restaurant process Gibbs sampler that reseats one customer at a time."""

    def __init__(self, discount, parent, rng):
        self.discount = discount
        self.parent = parent
        self.pick = rng
        self.tables = defaultdict(list)

    def new_table_weight(self, word):
        base_prob = (
            self.parent.probability(word) if self.parent else 1 / (len(VOCABULARY) + 2)
        )
        return (10 + self.discount * sum(map(len, self.tables.values()))) * base_prob

    def probability(self, word):
        discounted_count = sum(size - self.discount for size in self.tables[word])
        return (discounted_count + self.new_table_weight(word)) / (
            10 + sum(map(sum, self.tables.values()))
        )

    def enter(self, word):
        sizes = self.tables[word]
        weights = [
            *(size - self.discount for size in sizes),
            self.new_table_weight(word),
        ]
        [table] = self.pick.choices(range(len(weights)), weights)
        if table == len(sizes):
            sizes.append(0)
            if self.parent:
                self.parent.enter(word)
        sizes[table] += 1

    def leave(self, word):
        sizes = self.tables[word]
        [table] = self.pick.choices(range(len(sizes)), sizes)
        sizes[table] -= 1
        if not sizes[table]:
            del sizes[table]
            if self.parent:
                self.parent.leave(word)


def reference_bigram_probabilities(
    texts: list[str], sweeps: int = 60
) -> dict[tuple, float]:
    rng, prob_sums = random.Random(0), Counter()
    parent = ReferenceRestaurant(0.5, None, rng)
    contexts = {
        word: ReferenceRestaurant(0.8, parent, rng) for word in [END_TOKEN, *VOCABULARY]
    }
    for sweep in range(20 + sweeps):
        for context, word in (bigram for text in texts for bigram in bigrams(text)):
            if sweep:
                contexts[context].leave(word)
            contexts[context].enter(word)
        if sweep >= 20:
            prob_sums.update(
                {(u, w): contexts[u].probability(w) for u in contexts for w in contexts}
            )
    return {bigram: total / sweeps for bigram, total in prob_sums.items()}


@pytest.fixture(scope="module")
def model(spark):
    train_df = frame(spark, enumerate(make_patterned_texts()), TEXT_SCHEMA)
    return fit_language_model(train_df, PitmanYorSettings(burn_in=3, samples=8))


def log_seating_weights(customers: int, discount: float) -> np.ndarray:
    return next(islice(log_stirling(discount), customers, None))


def test_seating_weights_match_hand_computed_values():
    np.testing.assert_allclose(
        np.exp(log_seating_weights(3, 0.25)), [0, 0.75 * 1.75, 3 * 0.75, 1]
    )


@pytest.mark.parametrize("size", [0.01, 0.5, 12.5, 1e6])
def test_keyed_rng_matches_numpy_distributions(size):
    num_draws = 40_000
    numpy_rng = np.random.default_rng(0)
    keyed_rng = RowRandom(3, np.arange(num_draws))
    quantiles = np.linspace(0.05, 0.95, 10)
    for actual, expected in [
        (
            keyed_rng.gamma(np.full(num_draws, size)),
            numpy_rng.gamma(size, size=num_draws),
        ),
        (
            keyed_rng.inverse_gaussian(size, 2 * size**2),
            numpy_rng.wald(size, 2 * size**2, num_draws),
        ),
    ]:
        below_quantile = actual[:, None] <= np.quantile(expected, quantiles)
        np.testing.assert_allclose(below_quantile.mean(axis=0), quantiles, atol=0.015)


@pytest.mark.parametrize("customers", [0, 1, 2, 40, 256, 257, 1500])
@pytest.mark.parametrize("rate", [1e-9, 0.5, 30.0, 3000.0])
@pytest.mark.parametrize("exact_customers", [256, None])
def test_sampled_table_counts_match_exact_distribution(
    customers, rate, exact_customers
):
    support = np.arange(customers + 1)
    logits = log_seating_weights(customers, 0.8) + support * math.log(rate)
    probs = np.exp(logits - np.logaddexp.reduce(logits))
    mean = probs @ support
    variance = probs @ (support - mean) ** 2
    num_draws = 10_000
    sampling_noise = 4 * math.sqrt(probs @ (support - mean) ** 4 / num_draws)
    counts_and_rates = np.full(num_draws, customers), np.full(num_draws, rate)
    samples = sample_table_counts(
        *counts_and_rates, 0.8, RowRandom(np.arange(num_draws)), exact_customers
    )
    assert samples.mean() == pytest.approx(mean, abs=0.2 * math.sqrt(variance) + 1e-6)
    assert samples.var() == pytest.approx(variance, abs=0.1 * variance + sampling_noise)


def test_scores_match_reference_sampler(spark, model):
    texts = [
        *make_patterned_texts()[:10],
        " ".join(VOCABULARY),
        " ".join(VOCABULARY[::-1]),
    ]
    probs = reference_bigram_probabilities(make_patterned_texts())
    expected = [
        sum(math.log10(probs[bigram]) for bigram in bigrams(text)) for text in texts
    ]
    actual = rows(
        score_documents(frame(spark, enumerate(texts), TEXT_SCHEMA), model),
        "doc_id",
        "score",
    )
    assert [score for _, score in actual] == pytest.approx(expected, rel=0.03)


def test_both_samplers_match_reference_on_frequent_bigrams(spark):
    train_texts = [*make_patterned_texts(), *["w3 w7 " * 20] * 16]
    texts = [*train_texts[:5], train_texts[-1], "w3 w8 w7 w1 w7 w7"]
    assert (
        Counter(bigram for text in train_texts for bigram in bigrams(text))["w3", "w7"]
        > 300
    )
    probs = reference_bigram_probabilities(train_texts, sweeps=400)
    expected = [
        sum(math.log10(probs[bigram]) for bigram in bigrams(text)) for text in texts
    ]
    for exact_customers in (256, None):
        settings = PitmanYorSettings(
            burn_in=6, samples=6, exact_customers=exact_customers
        )
        fitted_model = fit_language_model(
            frame(spark, enumerate(train_texts), TEXT_SCHEMA), settings
        )
        scored_df = score_documents(
            frame(spark, enumerate(texts), TEXT_SCHEMA), fitted_model
        )
        scores = [score for _, score in rows(scored_df, "doc_id", "score")]
        assert scores == pytest.approx(expected, rel=0.03)


def test_probabilities_of_all_possible_texts_sum_to_one(spark, model):
    """Appending w to a text that ends in u multiplies its probability by P("u w") / P("u")."""
    words = [*VOCABULARY, "unseen"]
    texts = ["", *words, *(f"{first} {second}" for first in words for second in words)]
    scored = rows(
        score_documents(frame(spark, enumerate(texts), TEXT_SCHEMA), model),
        "doc_id",
        "score",
    )
    empty_prob, word_probs, pair_probs = np.split(
        10 ** np.array(scored)[:, 1], [1, 1 + len(words)]
    )
    append_ratios = pair_probs.reshape(len(words), -1) / word_probs[:, None]
    nonempty_probs = word_probs @ np.linalg.inv(np.eye(len(words)) - append_ratios)
    assert empty_prob[0] + nonempty_probs.sum() == pytest.approx(1)


def test_scores_are_independent_of_partitioning_and_broadcast_vocabulary(spark):
    train_df = frame(
        spark, enumerate([*make_patterned_texts(), "w1 once"]), TEXT_SCHEMA
    )
    texts_df = frame(
        spark,
        enumerate([*make_patterned_texts(), "once w1 once never w2 w2"]),
        TEXT_SCHEMA,
    )
    shuffle_settings = replace(
        SHORT_CHAIN_SETTINGS, common_words=5, sample_documents=9, task_bytes=100
    )
    broadcast_df = score_documents(
        texts_df, fit_language_model(train_df, SHORT_CHAIN_SETTINGS)
    )
    shuffled_df = score_documents(
        texts_df, fit_language_model(train_df.repartition(3), shuffle_settings)
    )
    assert_rows(rows(shuffled_df), rows(broadcast_df))


def test_scores_are_independent_of_hot_bigram_limit(spark, model, monkeypatch):
    texts_df = frame(spark, enumerate(make_patterned_texts()), TEXT_SCHEMA)
    expected = rows(score_documents(texts_df, model))
    monkeypatch.setattr(language_model, "_HOT_BIGRAMS", 1)
    assert_rows(rows(score_documents(texts_df, model)), expected)


def test_hot_bigram_count_approaches_limit_without_exceeding_it(spark, monkeypatch):
    bigrams_df = spark.range(1, 1001).selectExpr("1e6 / id AS direct")
    monkeypatch.setattr(language_model, "_HOT_BIGRAMS", 200)
    assert (
        180
        <= bigrams_df.where(
            bigrams_df.direct > language_model._estimate_hot_threshold(bigrams_df)
        ).count()
        <= 200
    )


def test_sweep_shuffles_only_words_in_repeated_bigrams(spark):
    words = [f"w{n}" for n in range(5000)]
    train_df = frame(
        spark,
        enumerate([" ".join(words), " ".join(words[::-1]), "a b a b"]),
        TEXT_SCHEMA,
    )

    def measure_fit_shuffle_bytes(burn_in):
        settings = replace(SHORT_CHAIN_SETTINGS, burn_in=burn_in, common_words=5)
        return measure_shuffle_bytes(
            spark, lambda: fit_language_model(train_df, settings)
        )

    assert measure_fit_shuffle_bytes(1) - measure_fit_shuffle_bytes(0) < len(words)


def test_sweep_task_count_depends_on_row_count_not_shuffle_partitions(spark):
    train_df = frame(spark, enumerate(make_patterned_texts()), TEXT_SCHEMA)
    num_partitions = 18 * spark.sparkContext.defaultParallelism

    def count_fit_tasks(burn_in):
        settings = replace(SHORT_CHAIN_SETTINGS, burn_in=burn_in)
        return count_completed_tasks(
            spark, lambda: fit_language_model(train_df, settings)
        )

    with configured(spark, {"spark.sql.shuffle.partitions": num_partitions}):
        assert 0 < count_fit_tasks(1) - count_fit_tasks(0) < num_partitions


def test_rare_word_bigrams_are_colocated_and_common_word_bigrams_span_partitions(spark):
    words = [f"w{n}" for n in range(60)]
    sample_df = frame(spark, enumerate([*words, *words, "the " * 3]), TEXT_SCHEMA)
    codebook = WordCodebook.from_sample(sample_df, common_words=100, sample_rows=1000)
    texts_df = frame(
        spark, enumerate(f"the {word} rare {word}" for word in words * 2), TEXT_SCHEMA
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        bigram_counts = rows(
            count_bigrams(texts_df, codebook).selectExpr("*", "spark_partition_id()")
        )
    rare_counts = [
        (count, partition_id)
        for *pair, count, partition_id in bigram_counts
        if min(pair) < 0
    ]
    assert rare_counts == [(2, rare_counts[0][1])] * 120
    assert (
        len(
            {
                partition_id
                for context, _, _, partition_id in bigram_counts
                if context == 1
            }
        )
        > 1
    )


def test_filter_on_bigram_type_skips_most_other_rows(spark):
    bigrams_df = spark.range(400_000, numPartitions=1).selectExpr(
        "if(id % 10 = 0, ~id, id) AS context", "id % 7 AS word", "1 + id % 3 AS count"
    )
    rare_df = checkpoint_columnar(sort_for_data_skipping(bigrams_df)).where(
        "context < 0"
    )
    assert rare_df.count() == 40_000
    assert count_rows_read(spark, rare_df.count) <= 120_000


def test_pair_packing_round_trips_ranks_and_drops_hashed_words(spark):
    common_pairs = [(0, 0), (0, 1), (1, 0), (2**31 - 1, 2**31 - 1)]
    pairs_df = frame(
        spark, [*common_pairs, (-5, 1), (1, -(2**63))], "context bigint, word bigint"
    )
    assert_rows(
        rows(unpack_pairs(pack_common_pairs(pairs_df)), *BIGRAM_COLUMNS), common_pairs
    )


def test_preserves_null_and_extreme_doc_ids(spark, model):
    ids = [None, -(2**63), -1, 0, 2**63 - 1]
    scored = rows(
        score_documents(
            frame(spark, [(n, "w1 " * 20) for n in ids], TEXT_SCHEMA), model
        )
    )
    assert_rows(scored, [(doc_id, *scored[0][1:]) for doc_id in ids])


def test_handles_edge_case_rows(spark):
    edge_case_df = corpora.make_edge_case_df(spark)
    documents = [row[:2] for row in corpora.make_edge_case_documents()]
    model = fit_language_model(
        edge_case_df.where("doc_id IS NOT NULL"), SHORT_CHAIN_SETTINGS
    )
    scored = score_documents(edge_case_df, model).toArrow()
    train_texts = [text for doc_id, text in documents if doc_id is not None]
    assert_rows(
        rows(scored, *BASE_SCORE_COLUMNS), expected_base_scores(train_texts, documents)
    )
    assert all(
        1 < perplexity < math.inf for (perplexity,) in rows(scored, "perplexity")
    )


def test_handles_empty_inputs(spark, model):
    empty_df = frame(spark, [], TEXT_SCHEMA)
    assert rows(score_documents(empty_df, model)) == []
    empty_model = fit_language_model(empty_df, SHORT_CHAIN_SETTINGS)
    scored_df = score_documents(frame(spark, [(1, "a b")], TEXT_SCHEMA), empty_model)
    assert rows(scored_df) == [(1, 3, 0, 0, 0, 1)]


def test_sample_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_texts(
    spark,
):
    scored = queries.compute_document_perplexities(
        spark, get_sample_folder("sf0.01")
    ).toArrow()
    documents = corpora.read_sample_rows("sf0.01", "documents", "doc_id", "text")
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 1 for doc_id, _ in documents}
    train_texts = [text for doc_id, text in documents if not held_out[doc_id]]
    assert dict(rows(scored, "doc_id", "held_out")) == held_out
    assert_rows(
        rows(scored, *BASE_SCORE_COLUMNS), expected_base_scores(train_texts, documents)
    )
    assert set(rows(scored, "train_tokens")) == {
        (sum(len(bigrams(text)) for text in train_texts),)
    }
    base_score, score = np.sum(
        rows(scored.filter(scored["held_out"]), "base_score", "score"), axis=0
    )
    assert base_score < score < 0
