"""Chat transcript rendering with turn spans and a loss mask, for black-box templates.

A template is only assumed to render a list of turns as text. Successively longer prefixes of a
conversation are rendered, and the text each output appends to the previous one is the new turn.
If an output does not start with the previous one, the template rewrites history.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, isnotnull, lit
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from aislerank.llm.batches import CHUNK_BYTES

_TRANSCRIPT_SCHEMA = (
    "text string, spans array<struct<start: int, end: int, text_start: int, text_end: int,"
    " loss: boolean>>, rewritten_at int"
)
_DIGEST_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
    " formatted_chars bigint"
)


class Turn(NamedTuple):
    role: str
    text: str


class ChatTemplate:
    """Renders `<turn>role<text>text</turn>` and a newline per turn. Subclass for other formats.

    Markers inside a role or text are escaped with a backslash after the "<", as is anything that
    already looks like an escaped marker. No unescaped marker remains, and other text is unchanged.
    """

    _MARKER_START = re.compile(r"<(?=\\*(?:turn|text|/turn)>)")
    _ESCAPED_START = re.compile(r"<\\(?=\\*(?:turn|text|/turn)>)")
    _TURN = re.compile(r"<turn>(.*?)<text>(.*?)</turn>\n", re.DOTALL)

    def escape(self, text: str) -> str:
        return self._MARKER_START.sub(r"<\\", text)

    def unescape(self, text: str) -> str:
        return self._ESCAPED_START.sub("<", text)

    def render(self, turns: Sequence[Turn]) -> str:
        """Render one or more already escaped turns as a transcript."""
        return "".join([f"<turn>{role}<text>{text}</turn>\n" for role, text in turns])

    def parse(self, transcript: str) -> list[Turn]:
        """Parse a transcript into its original turns. Only `digest_transcripts` needs this."""
        return [
            Turn(*map(self.unescape, groups))
            for groups in self._TURN.findall(transcript)
        ]


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as one transcript per conversation.

    Each output row has the transcript `text` and one entry in `spans` per turn, in code points:
    `start` and `end` bound the turn, `text_start` and `text_end` bound its content, and `loss` says
    whether that content is in the loss mask. If the template changes earlier output, `rewritten_at`
    is the index of the first turn that causes this, and spans are omitted as unreliable.

    Turns are shuffled once, sorted, and rendered in one pass. Every prefix must be rendered, so a
    task holds one conversation at a time and the cost is quadratic in its number of turns.

    A null role or text is treated as empty, and text is never truncated. Null turn numbers sort
    first, ties are broken by role and text, and duplicate rows are kept as separate turns. Rows
    with a null id form one conversation. Empty input gives empty output. Other columns are ignored.
    """
    schema = StructType(
        [turns_df.schema["conv_id"], *StructType.fromDDL(_TRANSCRIPT_SCHEMA)]
    )
    row_type = pa.struct(to_arrow_schema(schema))

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        buffer, buffered_chars = [], 0
        for conv_id, conv_rows in groupby(rows, key=itemgetter(0)):
            text, *metadata = _render_conversation(
                [Turn(*row[1:]) for row in conv_rows], template, loss_roles
            )
            buffer.append((conv_id, text, *metadata))
            buffered_chars += len(text)
            if buffered_chars >= CHUNK_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, buffered_chars = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    non_null_cols = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    return (
        turns_df.select("conv_id", "turn", *non_null_cols)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .drop("turn")
        .mapInArrow(render_partition, schema)
    )


def _render_conversation(
    turns: list[Turn], template: ChatTemplate, loss_roles: Sequence[str]
) -> tuple:
    """Return the transcript, its spans, and the index of the turn that rewrote history, if any.

    Each turn's content is located by rendering it with two different placeholders: the content
    lies between the common prefix and the common suffix of the two outputs.
    """
    escaped = [Turn(*map(template.escape, turn)) for turn in turns]
    spans, previous = [], ""
    for idx, (role, text) in enumerate(escaped):
        current, *probes = (
            template.render([*escaped[:idx], Turn(role, content)])
            for content in (text, "a", "b")
        )
        if not current.startswith(previous):
            return template.render(escaped), [], idx
        start, end = len(previous), len(current)
        prefix = commonprefix([probe[start:] for probe in probes])
        reversed_suffix = commonprefix(
            [probe[start + len(prefix) :][::-1] for probe in probes]
        )
        text_start = min(start + len(prefix), end)
        text_end = max(end - len(reversed_suffix), text_start)
        spans.append((start, end, text_start, text_end, turns[idx].role in loss_roles))
        previous = current
    return previous, spans, None


def digest_transcripts(
    transcripts_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and checksums to validate `format_conversations` output against its source.

    Per `conv_id`: `n_turns` and `turns_sha256` (of role, newline, text, newline for each turn)
    as parsed from the transcript; `loss_chars` and `loss_sha256` of the unescaped text in the
    loss mask; `formatted_chars`; and `rewrites_history`.
    """
    digest_type = to_arrow_type(StructType.fromDDL(_DIGEST_SCHEMA))

    @arrow_udf(_DIGEST_SCHEMA)
    def compute_digests(texts: pa.Array, spans: pa.Array) -> pa.Array:
        digests = (
            _digest_transcript(t.as_py(), s.as_py(), template)
            for t, s in zip(texts, spans)
        )
        return pa.array(digests, digest_type)

    return transcripts_df.withColumn("digest", compute_digests("text", "spans")).select(
        "conv_id", "digest.*", isnotnull("rewritten_at").alias("rewrites_history")
    )


def _digest_transcript(
    transcript: str, spans: list[dict], template: ChatTemplate
) -> tuple:
    turns = template.parse(transcript)
    turns_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_segments = (
        transcript[span["text_start"] : span["text_end"]]
        for span in spans
        if span["loss"]
    )
    loss_text = "".join(map(template.unescape, loss_segments))
    turns_hash, loss_hash = (
        hashlib.sha256(text.encode()).hexdigest() for text in (turns_text, loss_text)
    )
    return len(turns), turns_hash, len(loss_text), loss_hash, len(transcript)
