import itertools
import random
import re
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislerank.llm import queries
from aislerank.llm.crf import FEATURE_BITS, WordFeatures, forward_backward
from aislerank.llm.language_id import TrainingSettings, fit_tagger, tag_languages
from tests.llm import corpora
from tests.llm.corpora import DOCUMENT_SCHEMA, SYLLABLES, TEXT_SCHEMA, prose
from tests.support import assert_rows, frame, rows, get_sample_folder

LABELLED_DOCUMENTS = [
    (n, prose(n, 80, lang), lang, "s") for n, lang in enumerate(list(SYLLABLES) * 30)
]
SMALL_SAMPLE_SETTINGS = TrainingSettings(sample_documents=45)


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(
        frame(spark, LABELLED_DOCUMENTS, DOCUMENT_SCHEMA), SMALL_SAMPLE_SETTINGS
    )


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.integers(0, 4), min_size=1, max_size=5).filter(any),
    st.integers(0, 1000),
)
def test_forward_backward_matches_brute_force(lengths, seed):
    rng = np.random.default_rng(seed)
    potentials = rng.lognormal(size=(6, 3))
    transitions = rng.normal(size=(3, 3))
    codes = rng.integers(0, 6, sum(lengths))
    marginals = np.zeros((len(codes), 3))
    transition_counts = np.zeros((3, 3))
    for chain in np.split(np.arange(len(codes)), np.cumsum(lengths)):
        paths = [
            np.array(path, int)
            for path in itertools.product(range(3), repeat=len(chain))
        ]
        weights = [
            potentials[codes[chain], path].prod()
            * np.exp(transitions[path[:-1], path[1:]].sum())
            for path in paths
        ]
        for path, weight in zip(paths, weights / np.sum(weights)):
            marginals[chain, path] += weight
            np.add.at(transition_counts, (path[:-1], path[1:]), weight)
    actual = forward_backward(potentials, codes, np.array(lengths), transitions)
    np.testing.assert_allclose(actual[0], marginals)
    np.testing.assert_allclose(actual[1], transition_counts)


def test_word_features_are_batch_independent_with_correct_gradient():
    rng = np.random.default_rng(0)
    words = ["a", "kakitu", "жалу", "\U00010400b"]
    weights = rng.normal(size=(1 << FEATURE_BITS, 2))
    errors = rng.normal(size=(4, 2))
    features = WordFeatures(pa.array(words), np.arange(4))
    per_word_features = (
        WordFeatures(pa.array([word]), np.array([n])) for n, word in enumerate(words)
    )
    per_word_scores = [
        word_features.scores(weights) for word_features in per_word_features
    ]
    np.testing.assert_allclose(features.scores(weights), np.vstack(per_word_scores))
    indices, gradient = features.gradient(errors)
    assert (weights[indices] * gradient).sum() == pytest.approx(
        (np.vstack(per_word_scores) * errors).sum()
    )


def test_detects_language_spans_in_mixed_text(spark, tagger):
    text = " ".join(
        [prose(501, 30, "bb"), prose(502, 4, "aa").upper(), prose(503, 6, "cc")]
    )
    [row] = tag_languages(frame(spark, [(1, text)], TEXT_SCHEMA), tagger).collect()
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(0.75, abs=0.02))
    assert row.spans == [("bb", 0, 30), ("aa", 30, 4), ("cc", 34, 6)]


def test_learned_transitions_assign_surrounding_language_to_unknown_word(spark, tagger):
    assert (tagger.transitions.argmax(axis=1) == np.arange(3)).all()
    texts = [f"{prose(7, 5, lang)} ξψ {prose(8, 5, lang)}" for lang in SYLLABLES]
    tagged_df = tag_languages(
        frame(spark, enumerate(texts), TEXT_SCHEMA), tagger
    ).orderBy("doc_id")
    assert [row.spans for row in tagged_df.collect()] == [
        [(lang, 0, 11)] for lang in SYLLABLES
    ]


def test_training_ignores_ids_partitioning_duplicates_and_unlabelled_rows(
    spark, tagger
):
    documents = [
        (None, text, lang, None) for _, text, lang, _ in LABELLED_DOCUMENTS[::-1]
    ] * 2
    documents += [
        (1, prose(900, 50), None, "s"),
        (2, None, "dd", "s"),
        (3, "1 2", "ee", "s"),
    ]
    refitted = fit_tagger(
        frame(spark, documents, DOCUMENT_SCHEMA).repartition(5), SMALL_SAMPLE_SETTINGS
    )
    assert refitted.languages == tagger.languages
    np.testing.assert_array_equal(refitted.weights, tagger.weights)


def test_handles_edge_case_rows(spark, tagger):
    tagged_df = tag_languages(corpora.make_edge_case_df(spark), tagger)
    predictions = rows(tagged_df, "doc_id", "lang_pred", "score")
    undetermined = [
        (doc_id, score) for doc_id, lang, score in predictions if lang == "und"
    ]
    assert undetermined == [(1, 0.0), (2, 0.0), (3, 0.0), (9, 0.0)]
    high_confidence = [
        row[:2] for row in predictions if row[0] not in (4, 5) and 0.99 < row[2] <= 1
    ]
    assert high_confidence == [
        (None, "cc"),
        (-7, "aa"),
        (6, "aa"),
        (6, "aa"),
        (2**62, "bb"),
    ]
    corpora.assert_passed_through(tagged_df, {"lang_pred", "score", "spans"})
    assert fit_tagger(corpora.make_edge_case_df(spark)).languages == ["aa", "bb", "cc"]


def test_handles_empty_inputs(spark, tagger):
    empty_df = frame(spark, [], DOCUMENT_SCHEMA)
    assert rows(tag_languages(empty_df, tagger)) == []
    tagged_df = tag_languages(
        frame(spark, [(1, "ka")], TEXT_SCHEMA), fit_tagger(empty_df)
    )
    assert rows(tagged_df) == [(1, "ka", "und", 0.0, [])]


def test_learns_200_languages_within_weight_size_limit(spark):
    def make_text(label, seed):
        rng = random.Random(seed)
        letters = [chr(0x4E00 + 3 * label + n) for n in range(3)]
        return " ".join("".join(rng.choices(letters, k=3)) for _ in range(12))

    labelled = [(n, make_text(n % 200, n), f"l{n % 200}", "s") for n in range(400)]
    training_settings = TrainingSettings(longest_run=3, weight_bytes=8 << 20)
    model = fit_tagger(frame(spark, labelled, DOCUMENT_SCHEMA), training_settings)
    tagged_df = tag_languages(
        frame(spark, [(n, make_text(n, -n - 999)) for n in range(200)], TEXT_SCHEMA),
        model,
    )
    assert rows(tagged_df, "doc_id", "lang_pred") == [(n, f"l{n}") for n in range(200)]
    assert model.weights.nbytes <= training_settings.weight_bytes


def test_training_preserves_long_words_and_respects_sample_byte_limit(spark):
    def make_text(seed, suffix):
        return " ".join(prose(seed + n, 20).replace(" ", "") + suffix for n in range(4))

    suffixes = {"x": "ж", "y": "ö"}
    labelled = [
        (0, make_text(n, suffix), lang, "s")
        for n in range(9)
        for lang, suffix in suffixes.items()
    ]
    labelled.append((0, "z" * 11_000, "too long", "s"))
    model = fit_tagger(
        frame(spark, labelled, DOCUMENT_SCHEMA), TrainingSettings(sample_bytes=30_000)
    )
    unseen_df = frame(
        spark,
        enumerate(make_text(50, suffix) for suffix in suffixes.values()),
        TEXT_SCHEMA,
    )
    assert model.languages == ["x", "y"]
    assert rows(tag_languages(unseen_df, model), "doc_id", "lang_pred") == [
        (0, "x"),
        (1, "y"),
    ]


def reference_language_prediction(tagger, text: str) -> tuple[str, float]:
    """Return the language and score by computing per-word features and enumerating all label sequences."""
    word_classes = dict(zip(*tagger.lexicon.to_pydict().values()))

    def get_feature_weights(feature_type, codes):
        state = feature_type << 24
        for code in codes:
            state = (state ^ code) * 0x9E3779B1 % 2**32
            state ^= state >> 15
        return tagger.weights[state * 0x9E3779B1 % 2**32 >> 32 - FEATURE_BITS].astype(
            float
        )

    def score_word(word):
        forward, backward = (
            [*map(ord, f"{letters}    ")] for letters in (word, word[::-1])
        )
        padded = [ord(" "), *forward]
        ngrams = sum(
            get_feature_weights(1, padded[i : i + n])
            for i in range(len(word) + 1)
            for n in (1, 2, 3)
        )
        affixes = sum(
            get_feature_weights(2, forward[:n]) + get_feature_weights(3, backward[:n])
            for n in (1, 2, 3, 4)
        )
        return (
            ngrams / (len(word) + 1) ** 0.5
            + affixes
            + get_feature_weights(4, [word_classes.get(word, 0)])
        )

    word_scores = np.array(
        [score_word(word) for word in re.findall(r"[^\W\d_]+", text.lower())]
    )
    paths = np.array(list(itertools.product(range(3), repeat=len(word_scores))))
    transition_scores = tagger.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    path_weights = np.exp(
        word_scores[np.arange(len(word_scores)), paths].sum(axis=1) + transition_scores
    )
    mean_marginals = [
        path_weights @ (paths == label).mean(axis=1) / path_weights.sum()
        for label in range(3)
    ]
    return tagger.languages[np.argmax(mean_marginals)], float(max(mean_marginals))


def test_predictions_match_reference_tagger(spark, tagger):
    rng = random.Random(0)
    lang_sequences = [rng.choices(list(SYLLABLES), k=1 + n % 6) for n in range(40)]
    texts = [
        ", 7".join(prose(rng.random(), 1, lang).title() for lang in langs)
        for langs in lang_sequences
    ]
    tagged_df = tag_languages(frame(spark, enumerate(texts), TEXT_SCHEMA), tagger)
    expected = [
        (n, *reference_language_prediction(tagger, text))
        for n, text in enumerate(texts)
    ]
    assert_rows(
        rows(tagged_df, "doc_id", "lang_pred", "score"), expected, tolerance=1e-4
    )


def test_breaks_ties_alphabetically_by_language(spark, tagger):
    uniform_tagger = replace(
        tagger, weights=0 * tagger.weights, transitions=0 * tagger.transitions
    )
    tagged_df = tag_languages(
        frame(spark, [(1, prose(1, 9, "cc"))], TEXT_SCHEMA), uniform_tagger
    )
    assert rows(tagged_df, "lang_pred", "score") == [("aa", pytest.approx(1 / 3))]


def test_held_out_accuracy_on_sample_data(spark):
    predictions = queries.detect_document_languages(
        spark, get_sample_folder("sf0.01")
    ).collect()
    labels = dict(corpora.read_sample_rows("sf0.01", "documents", "doc_id", "lang"))
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )
