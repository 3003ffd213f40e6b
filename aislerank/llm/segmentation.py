"""Segment concatenated names, such as "bestonlinecasino", into their most probable words.

The lexicon stays in a DataFrame, so it can be any size. The substrings of each name are joined
against it, and the Viterbi algorithm finds the lowest-cost path through the resulting word lattice.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    isnotnull,
    least,
    left,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    sequence,
    struct,
    substring,
    xxhash64,
)

from aislerank.execution import materialize
from aislerank.llm.frames import skew_aware_join

# Unknown words are modelled as rarer than any known word, with each letter drawn from this alphabet.
_ALPHABET_SIZE = 26


@dataclass(frozen=True)
class Lexicon:
    """A unigram model: (`word`, `count`) rows, the `total` count and the `longest` word length."""

    counts: DataFrame
    total: int
    longest: int


def extract_letter_runs(text: Column | str) -> Column:
    """Lowercase the text and extract all contiguous letter sequences."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def build_lexicon(texts: DataFrame, max_word_length: int = 63) -> Lexicon:
    """Count the letter sequences in the `text` column, skipping nulls and including duplicates.

    Sequences longer than `max_word_length` are dropped. The default is the maximum length of a
    hostname label.
    """
    words = texts.select(explode(extract_letter_runs("text")).alias("word"))
    counts = materialize(
        words.groupBy("word").count().where(length("word") <= max_word_length),
        total="coalesce(sum(count), 0)",
        longest="coalesce(max(length(word)), 1)",
    )
    return Lexicon(counts.frame, counts.metrics["total"], counts.metrics["longest"])


def segment_names(names: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Split each `name` into `words` that concatenate back to the original name.

    Names must be distinct and non-empty, and `names` must be cheap to recompute. A known word's
    cost is its negative log probability in the lexicon. Spans with no lower-cost segmentation are
    kept as a single unknown word.
    """
    max_length = least(length("name") - col("start"), lit(lexicon.longest))
    substrings = (
        names.select(
            "name", explode(sequence(lit(0), length("name") - 1)).alias("start")
        )
        .select(
            xxhash64("name").alias("name_hash"),
            "start",
            substring("name", col("start") + 1, max_length).alias("ahead"),
        )
        .withColumn("size", explode(sequence(lit(1), length("ahead"))))
        .select("name_hash", "start", "size", left("ahead", col("size")).alias("word"))
    )
    matched_counts = lexicon.counts.join(
        substrings.select("word").distinct(), "word", "left_semi"
    )
    log_total = math.log(lexicon.total + 2)
    arc = struct(
        (col("start") + col("size")).alias("end"),
        "start",
        (log_total - log("count")).alias("cost"),
    )
    lattices = (
        skew_aware_join(substrings, materialize(matched_counts), "word")
        .where(isnotnull("count"))
        .groupBy("name_hash")
        .agg(collect_list(arc).alias("arcs"))
    )

    @arrow_udf("array<string>")
    def segment_batch(texts: pa.Array, arcs: pa.Array) -> pa.Array:
        arc_tuples = (
            (tuple(arc.values()) for arc in lattice.as_py() or ()) for lattice in arcs
        )
        words = [
            viterbi(text.as_py(), lattice, log_total)
            for text, lattice in zip(texts, arc_tuples)
        ]
        return pa.array(words, pa.list_(pa.string()))

    joined = names.join(lattices, xxhash64("name") == col("name_hash"), "left")
    return joined.select("name", segment_batch("name", "arcs").alias("words"))


def viterbi(
    name: str, arcs: Iterable[tuple[int, int, float]], unknown_cost: float
) -> list[str]:
    """Return the lowest-cost segmentation of `name`, given (end, start, cost) arcs for known words.

    Any other substring costs `unknown_cost` plus a per-letter penalty. Ties are broken in favour
    of the longest final word.
    """
    letter_cost = math.log(_ALPHABET_SIZE)
    pending_arcs = sorted(arcs, reverse=True)
    best, best_unknown_start = [(0.0, 0)], (0.0, 0)
    for end in range(1, len(name) + 1):
        candidate = (
            best_unknown_start[0] + unknown_cost + end * letter_cost,
            best_unknown_start[1],
        )
        while pending_arcs and pending_arcs[-1][0] == end:
            _, start, cost = pending_arcs.pop()
            candidate = min(candidate, (best[start][0] + cost, start))
        best.append(candidate)
        # Track the lowest-cost start for an unknown word, which is independent of where it ends.
        best_unknown_start = min(
            best_unknown_start, (candidate[0] - end * letter_cost, end)
        )
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]
