"""Text quality filtering with a short-circuiting rule cascade.

A text is kept if no rule rejects it, so rule order affects cost but not which texts are kept. Each
rule is profiled on a sample, and the rules with the most rejections per second run first.
"""

from __future__ import annotations

import string
import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from aislerank.llm.frames import expand_struct
from aislerank.llm.words import as_bytes

# Markup and decorative characters.
_SYMBOLS = b"#*$%&|<>"
_WHITESPACE = string.whitespace.encode()
_UPPERCASE = string.ascii_uppercase.encode()
_DIGITS = string.digits.encode()
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))

_REPEAT_WINDOW = 3


class TextStats:
    """A UTF-8 encoded text with lazily computed statistics."""

    def __init__(self, data: bytes) -> None:
        self.data = data

    def count_of(self, characters: bytes) -> int:
        return len(self.data) - len(self.data.translate(None, characters))

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """Non-blank lines."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Number of code points, excluding ASCII whitespace."""
        return len(self.data) - self.count_of(_WHITESPACE + _UTF8_CONTINUATIONS)

    @cached_property
    def n_symbols(self) -> int:
        return self.count_of(_SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def dup_line_bytes(self) -> int:
        return sum(map(len, self.lines)) - sum(map(len, set(self.lines)))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by a word trigram that occurs more than once."""
        ngrams = list(zip(*(self.words[n:] for n in range(_REPEAT_WINDOW))))
        counts = Counter(ngrams)
        if len(counts) == len(ngrams):
            return 0
        is_repeated = np.fromiter(map(counts.get, ngrams), np.int64, len(ngrams)) > 1
        return int(np.count_nonzero(np.convolve(is_repeated, np.ones(_REPEAT_WINDOW))))


@dataclass(frozen=True)
class QualityRule:
    name: str
    rejects: Callable[[TextStats], bool]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and CPU seconds per text, measured on a sample."""

    rule: QualityRule
    rejection: float
    seconds: float

    @property
    def rejection_per_cost(self) -> float:
        return self.rejection / max(self.seconds, 1e-9)


MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Heuristic thresholds for prose, similar to those in Rae et al. (2021).
PROSE_RULES = (
    QualityRule("too_short", lambda t: t.n_words < MIN_WORDS),
    QualityRule(
        "repeated_phrases",
        lambda t: 100 * t.n_repeat_words > MAX_REPEAT_PERCENT * t.n_words,
    ),
    QualityRule("repeated_lines", lambda t: t.dup_line_bytes > 0.2 * len(t.data)),
    QualityRule("symbols", lambda t: t.n_symbols > 0.1 * t.n_words),
    QualityRule(
        "word_length", lambda t: not 3 * t.n_words <= t.word_chars <= 12 * t.n_words
    ),
    QualityRule("capitals", lambda t: t.count_of(_UPPERCASE) > 0.5 * t.word_chars),
    QualityRule("digits", lambda t: t.count_of(_DIGITS) > 0.3 * t.word_chars),
)


def estimate_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    sample_rows: int = 2000,
) -> list[RuleEstimate]:
    """Profile each rule independently on a random sample of about `sample_rows` texts.

    Estimates are sorted by descending rejection rate per unit cost. Ties keep their input order,
    and all rules tie on an empty table.
    """

    def profile_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_bytes(batch["text"])
            for index, rule in enumerate(rules):
                start_time = time.thread_time()
                n_rejected = sum(bool(rule.rejects(TextStats(data))) for data in texts)
                seconds = time.thread_time() - start_time
                row = {
                    "rule": index,
                    "n": len(texts),
                    "rejected": n_rejected,
                    "seconds": seconds,
                }
                yield pa.RecordBatch.from_pylist([row])

    fraction = min(1.0, sample_rows / max(1, documents.count()))
    rule_metrics = (
        documents.select("text")
        .sample(fraction, seed=0)
        .mapInArrow(
            profile_rules, "rule bigint, n bigint, rejected bigint, seconds double"
        )
        .groupBy("rule")
        .agg(F.sum("rejected") / F.sum("n"), F.sum("seconds") / F.sum("n"))
    )
    metrics_by_rule = {index: metrics for index, *metrics in rule_metrics.collect()}
    estimates = [
        RuleEstimate(rule, *metrics_by_rule.get(i, (0, 0)))
        for i, rule in enumerate(rules)
    ]
    return sorted(estimates, key=lambda estimate: -estimate.rejection_per_cost)


def apply_cascade(
    documents: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Add a `kept` flag and a `rejected_by` column naming the first rule that rejected the text.

    `report` lists `TextStats` counts to add for every row, whether or not a rule used them. Only
    `rejected_by` depends on the profiled rule order, and only for texts that fail multiple rules.

    Each row is evaluated independently on its full text, so duplicates get the same result. Null
    text is treated as empty, which the default rules reject. Empty input gives an empty result.
    Input columns with the same name as an added column are replaced; all others pass through.
    """
    cascade = [
        estimate.rule for estimate in estimate_rules(documents, rules, sample_rows)
    ]
    count_fields = [(name, pa.int64()) for name in report]
    result_type = pa.struct(
        [*count_fields, ("kept", pa.bool_()), ("rejected_by", pa.string())]
    )
    ddl_fields = [
        *(f"{name} bigint" for name in report),
        "kept boolean",
        "rejected_by string",
    ]

    def evaluate_text(stats: TextStats) -> tuple:
        rejected_by = next((rule.name for rule in cascade if rule.rejects(stats)), None)
        return (
            *(getattr(stats, name) for name in report),
            rejected_by is None,
            rejected_by,
        )

    @arrow_udf(", ".join(ddl_fields))
    def evaluate_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [evaluate_text(TextStats(data)) for data in as_bytes(texts)], result_type
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on `kept`.
    return expand_struct(documents, evaluate_batch.asNondeterministic()("text"))
