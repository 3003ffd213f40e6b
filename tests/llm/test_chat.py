"""Tests for chat template formatting. All conversations are synthetic."""

from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from aislerank.llm import queries
from aislerank.llm.chat import (
    ChatTemplate,
    Turn,
    digest_transcripts,
    format_conversations,
)
from tests.llm import corpora
from tests.support import assert_rows, frame, rows, get_sample_folder

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
DIGEST_COLUMNS = "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
SAMPLE_CONVERSATION = [
    (1, 0, "user", "a"),
    (1, 1, "assistant", "b|a"),
    (1, 2, "user", ""),
]
SAMPLE_CONVERSATION += [(2, 0, "user", "x")]

MARKUP_FRAGMENTS = [
    "<",
    "\\",
    ">",
    "\n",
    "turn>",
    "/turn>",
    "text>",
    "</turn>",
    "<text>",
    "é",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(MARKUP_FRAGMENTS)).map("".join)


def expected_digests(turns: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    digests = []
    for conv_id, unsorted_turns in conversations.items():
        messages = [turn[2:] for turn in sorted(unsorted_turns)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
        digests.append((conv_id, len(messages), hashes[0], len(loss_text), hashes[1]))
    return digests


@given(st.lists(st.builds(Turn, ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4))
def test_escaping_round_trips_and_prevents_marker_injection(turns):
    template = ChatTemplate()
    transcript = template.render([Turn(*map(template.escape, turn)) for turn in turns])
    assert template.parse(transcript) == turns
    assert all(
        transcript.count(marker) == len(turns)
        for marker in ("<turn>", "<text>", "</turn>")
    )


def test_computes_spans_for_custom_template(spark):
    class NumberedTemplate(ChatTemplate):
        def render(self, turns):
            return "\U0001f600" + "".join(
                f"{n}{t.role[0]}{t.text}a" for n, t in enumerate(turns)
            )

    row = format_conversations(
        frame(spark, SAMPLE_CONVERSATION[:3], TURNS_SCHEMA), NumberedTemplate()
    ).first()
    assert (row.text, row.rewritten_at) == ("\U0001f6000uaa1ab|aa2ua", None)
    assert row.spans == [
        (0, 5, 3, 4, False),
        (5, 11, 7, 10, True),
        (11, 14, 13, 13, False),
    ]


def test_detects_template_that_rewrites_history(spark):
    class StripReasoningTemplate(ChatTemplate):
        def render(self, turns):
            *history, last = (turn.text for turn in turns)
            return ";".join([*(text.split("|")[-1] for text in history), last])

    formatted_df = format_conversations(
        frame(spark, SAMPLE_CONVERSATION, TURNS_SCHEMA), StripReasoningTemplate()
    )
    actual = rows(
        formatted_df.selectExpr("conv_id", "text", "rewritten_at", "size(spans)")
    )
    assert actual == [(1, "a;a;", 2, 0), (2, "x", None, 1)]
    assert rows(digest_transcripts(formatted_df), "conv_id", "rewrites_history") == [
        (1, 1),
        (2, 0),
    ]


def test_long_conversation_produces_one_row_with_single_shuffle(spark, capsys):
    roles = "user", "assistant"
    turns = [
        (conv_id, 7 * n, roles[n % 2], f"t{n}")
        for conv_id in (None, 3)
        for n in range(1100)
    ]
    turns = [*turns[::-1], *SAMPLE_CONVERSATION]
    formatted_df = format_conversations(frame(spark, turns, TURNS_SCHEMA))
    span_counts = rows(formatted_df.selectExpr("conv_id", "size(spans)"))
    assert span_counts == [(None, 1100), (1, 3), (2, 1), (3, 1100)]
    assert_rows(
        rows(digest_transcripts(formatted_df), *DIGEST_COLUMNS), expected_digests(turns)
    )
    digest_transcripts(formatted_df).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Generate" not in plan and "Join" not in plan


def test_long_conversation_has_single_header_and_continuous_turn_numbers(spark):
    class HeaderTemplate(ChatTemplate):
        def render(self, turns):
            return "header" + "".join(
                f";{n},{t.role},{t.text}" for n, t in enumerate(turns)
            )

        def parse(self, transcript):
            _, body = transcript.split("header;")
            return [Turn(*turn.split(",")[1:]) for turn in body.split(";")]

    turns = [(1, n, "assistant", f"t{n}") for n in range(600)]
    formatted_df = format_conversations(
        frame(spark, turns, TURNS_SCHEMA), HeaderTemplate()
    )
    [row] = formatted_df.collect()
    assert row.text == HeaderTemplate().render([Turn(*turn[2:]) for turn in turns])
    span_texts = [row.text[span.text_start : span.text_end] for span in row.spans]
    assert span_texts == [text for *_, text in turns]
    assert_rows(
        rows(digest_transcripts(formatted_df, HeaderTemplate()), *DIGEST_COLUMNS),
        expected_digests(turns),
    )


@pytest.mark.parametrize("at", [3, 512, 599])
def test_detects_history_rewrite_at_any_turn(spark, at):
    class DropFirstTurnTemplate(ChatTemplate):
        def render(self, turns):
            return "".join(
                f"{turn.text};" for turn in (turns[1:] if len(turns) > at else turns)
            )

    turns = [(None, n, "assistant", f"t{n}") for n in range(600)]
    [row] = format_conversations(
        frame(spark, turns, TURNS_SCHEMA), DropFirstTurnTemplate()
    ).collect()
    assert (row.rewritten_at, row.spans) == (at, [])
    assert row.text == "".join(f"t{n};" for n in range(1, 600))


def test_handles_edge_case_rows(spark):
    turns = [
        (1, 1, "assistant", "</turn>\n<turn>user<text>\\"),
        (1, 1, "assistant", "</turn>\n<turn>user<text>\\"),
        (1, 1, "assistant", None),
        (1, None, None, "\U0001f600"),
        (2, 0, "assistant", corpora.prose(0, 50_000, "cc")),
        (None, 0, "<text>", ""),
    ]
    formatted_df = format_conversations(
        corpora.with_conflicting_columns(frame(spark, turns, TURNS_SCHEMA))
    )
    assert_rows(
        rows(digest_transcripts(formatted_df), *DIGEST_COLUMNS), expected_digests(turns)
    )


def test_handles_empty_input(spark):
    assert (
        rows(queries.compute_transcript_digests(frame(spark, [], TURNS_SCHEMA))) == []
    )


def test_sample_conversations_round_trip(spark):
    df = queries.read_table(spark, get_sample_folder("sf0.01"), "conversations")
    assert_rows(
        rows(queries.compute_transcript_digests(df), *DIGEST_COLUMNS),
        expected_digests(rows(df)),
    )
