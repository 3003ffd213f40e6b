import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from aislerank.llm import queries
from aislerank.llm.quality import (
    PROSE_RULES,
    QualityRule,
    TextStats,
    apply_cascade,
    estimate_rules,
)
from tests.llm import corpora
from tests.llm.corpora import TEXT_SCHEMA, prose, split_words
from tests.support import assert_rows, frame, rows, get_sample_folder

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def expected_quality_counts(text: str | None) -> tuple:
    words, trigram_starts = split_words(text), {}
    for n in range(len(words) - 2):
        trigram_starts.setdefault(tuple(words[n : n + 3]), []).append(n)
    repeated_positions = {
        n + k
        for starts in trigram_starts.values()
        if starts[1:]
        for n in starts
        for k in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_dup_lines = sum(line in lines[:n] for n, line in enumerate(lines))
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


@given(st.lists(st.sampled_from(["a ", "b ", *"A\n\r\x0b\x1c\xa0é|\U0001f600"])))
def test_text_stats_match_reference(fragments):
    stats = TextStats("".join(fragments).encode())
    assert tuple(
        getattr(stats, name) for name in COUNT_COLUMNS
    ) == expected_quality_counts("".join(fragments))


# After the valid baseline, each text deliberately violates exactly one rule.
@pytest.mark.parametrize(
    "broken, text",
    [
        ([], prose(0, 50)),
        (["too_short"], prose(0, 49)),
        (["repeated_phrases"], f"{prose(0, 30)} {prose(0, 30)}"),
        (["repeated_lines"], f"\n{'ka' * 16}\n".join(map(prose, range(20), [4] * 20))),
        (["symbols"], prose(0, 60).replace(" ", "## ")),
        (["word_length"], " ".join(word * 3 for word in prose(0, 60).split())),
        (["capitals"], prose(0, 60).upper()),
        (["digits"], " ".join(map(str, range(1000, 1060)))),
    ],
    ids=lambda value: "".join(value)[:16],
)
def test_only_violated_rule_rejects_text(broken, text):
    assert [
        rule.name for rule in PROSE_RULES if rule.rejects(TextStats(text.encode()))
    ] == broken


def test_cascade_runs_cheap_selective_rules_first_and_short_circuits(spark):
    def slow_predicate(stats):
        return sum(range(100_000)) and stats.n_words < 9

    rules = [
        QualityRule("lenient", lambda stats: False),
        QualityRule("slow", slow_predicate),
        QualityRule("fast", lambda stats: stats.n_words < 5),
    ]
    documents = frame(spark, [(n, prose(n, n % 10)) for n in range(100)], TEXT_SCHEMA)
    estimates = [
        (estimate.rule.name, estimate.rejection)
        for estimate in estimate_rules(documents, rules)
    ]
    assert estimates == [("fast", 0.5), ("slow", 0.9), ("lenient", 0.0)]
    by_outcome = apply_cascade(documents, rules, sample_rows=40).groupBy(
        "rejected_by", "kept"
    )
    assert rows(by_outcome.count()) == [
        (None, True, 10),
        ("fast", False, 50),
        ("slow", False, 40),
    ]


def test_handles_edge_case_rows(spark):
    result = apply_cascade(corpora.make_edge_case_df(spark), report=COUNT_COLUMNS)
    expected = [
        (doc_id, *expected_quality_counts(text), len(split_words(text)) >= 50)
        for doc_id, text, _, _ in corpora.make_edge_case_documents()
    ]
    assert_rows(rows(result, "doc_id", *COUNT_COLUMNS, "kept"), expected)
    corpora.assert_passed_through(result, {"kept", "rejected_by"})


def test_handles_empty_input(spark):
    empty_df = frame(spark, [], TEXT_SCHEMA)
    assert tuple(estimate.rule for estimate in estimate_rules(empty_df)) == PROSE_RULES
    assert rows(apply_cascade(empty_df)) == []


def test_sample_counts_match_reference_and_results_agree_with_labels(spark):
    actual = rows(queries.evaluate_document_quality(spark, get_sample_folder("sf0.01")))
    texts = dict(corpora.read_sample_rows("sf0.01", "documents", "doc_id", "text"))
    labels = dict(corpora.read_sample_rows("sf0.01", "labels", "doc_id", "quality"))
    assert [row[:6] for row in actual] == [
        (n, *expected_quality_counts(texts[n])) for n in sorted(texts)
    ]
    label_matches = []
    for doc_id, n_words, *_, n_repeat_words, base_failed, kept in actual:
        assert base_failed == (n_words < 50 or 2 * n_repeat_words > n_words) and not (
            base_failed and kept
        )
        if doc_id in labels and not base_failed:
            label_matches.append(kept == labels[doc_id])
    assert sum(label_matches) > 0.98 * len(label_matches)


def test_cascade_keeps_only_documents_passing_all_rules(spark):
    expected = [
        (
            doc_id,
            not any([rule.rejects(TextStats(text.encode())) for rule in PROSE_RULES]),
        )
        for doc_id, text in sorted(
            corpora.read_sample_rows("sf0.01", "documents", "doc_id", "text")
        )
    ]
    result = queries.evaluate_document_quality(spark, get_sample_folder("sf0.01"))
    assert rows(result, "doc_id", "kept") == expected
    assert {kept for _, kept in expected} == {True, False}
