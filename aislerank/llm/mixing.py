"""Mixing sources to target weights by hierarchical budgeting, in built-in expressions only.

A token budget flows down a tree of domains, languages and sources. What a node cannot supply goes
to its siblings, and moves further up only when they are all used up. Each leaf then reads its
documents in epochs, each in a seeded order of its own, until its budget is met.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from aislerank.execution import MeasuredFrame, checkpoint_columnar, materialize
from aislerank.llm.frames import (
    multipass_broadcast_join,
    skew_aware_join,
    unwrap_struct,
    wrap_in_struct,
)
from aislerank.llm.words import WORD_PATTERN
from aislerank.operators.ordering import with_running_total

# The label of a null language or source, and the domain of a source that is not listed.
UNKNOWN = "unknown"

_TREE_DEPTH = 3

# A leaf's last epoch is summed in ranges of about this many documents, of which one is sorted.
_RANGE_ROWS = 100_000
_MIN_RANGE_BITS = 6


@dataclass(frozen=True)
class Mixture:
    """The wanted make-up of a corpus.

    `domains` gives each source its domain. `weights` gives a node its weight among its siblings,
    by its path: ("web",), ("web", "en") or ("web", "en", "forums"). Other nodes weigh 1, and a
    weight of 0 leaves a subtree out. The budget is `total_tokens`, or else `corpus_share` of the
    tokens at hand. No document is used more than `max_epochs` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        amounts = [*self.weights.values(), self.corpus_share, self.total_tokens or 0]
        if self.max_epochs < 1 or not all(0 <= amount < math.inf for amount in amounts):
            raise ValueError(
                "weights and budget must be finite and not negative, epochs positive"
            )


def mix_sources(
    documents: DataFrame, mixture: Mixture, tokens: Column | None = None
) -> DataFrame:
    """One row per use of a document, chosen by its `doc_id`, `lang` and `source`.

    Adds `domain`, `epoch`, `draw` (the order inside a leaf's epoch), `n_tokens` and `tokens_used`.
    The last is smaller than `n_tokens` only for the document in which a leaf's budget ends; its
    text stays whole. `tokens` counts a document's tokens, by default the words of `text`. Texts
    are filtered against one cut-off per leaf and are not sorted.

    A null language or source counts as "unknown". A null or empty text has no tokens and goes
    along for free where its leaf is read; a text longer than its leaf's budget uses just that.
    Rows of a leaf with the same or a null id tie. Where a budget ends among them they share what is
    left, shortest first, so it is never exceeded. An empty table gives an empty result. Input
    columns with the names of added ones are replaced, and all others pass through.
    """
    rows = _assign_leaves(documents, mixture, tokens)
    sizes = checkpoint_columnar(rows.drop("row"))
    plan = _build_sampling_plan(
        sizes, _compute_leaf_budgets(sizes, mixture), mixture.seed
    )

    reaches = _epoch_shuffle_key(mixture.seed, col("full_epochs")) <= col("last_draw")
    uses = col("full_epochs") + when(reaches, 1).otherwise(0)
    is_last = (col("epoch") == col("full_epochs")) & (col("draw") == col("last_draw"))
    mixed = (
        multipass_broadcast_join(rows, plan, "path", "left")
        .withColumn("epoch", explode(when(uses > 0, sequence(lit(0), uses - 1))))
        .withColumn("draw", _epoch_shuffle_key(mixture.seed, col("epoch")))
        .withColumn("left", when(is_last, col("last_tokens")))
    )
    if plan.metrics["ends_in_a_tie"]:
        mixed = mixed.where("left IS NULL").union(
            _allocate_tied_tokens(mixed.where("left IS NOT NULL"))
        )
    used = least("n_tokens", "left")
    mixed = mixed.withColumns({"domain": col("path")[0], "tokens_used": used})
    return unwrap_struct(mixed, "domain", "epoch", "draw", "n_tokens", "tokens_used")


def _allocate_tied_tokens(tied: DataFrame) -> DataFrame:
    """Let the rows at which a leaf's budget ends take its `left` tokens one after the other."""
    places = tied.selectExpr("*", "monotonically_increasing_id() AS place")
    summed = with_running_total(
        places, ["n_tokens", "place"], "n_tokens", within=["path"]
    )
    left = col("left") - (col("running_total") - col("n_tokens"))
    return summed.withColumn("left", left).where("left > 0").select(tied.columns)


def count_words(text: Column | str = "text") -> Column:
    return regexp_count(text, lit(WORD_PATTERN))


def plan_budgets(
    documents: DataFrame, mixture: Mixture, tokens: Column | None = None
) -> DataFrame:
    """Per leaf, the `tokens` at hand and the `budget` that `mix_sources` would give it."""
    budgets = _compute_leaf_budgets(
        _assign_leaves(documents, mixture, tokens), mixture
    ).frame
    levels = ("path[0] AS domain", "path[1] AS lang", "path[2] AS source")
    return budgets.selectExpr(*levels, "tokens", "budget")


def _assign_leaves(
    documents: DataFrame, mixture: Mixture, tokens: Column | None
) -> DataFrame:
    """Each document with the `path` of its leaf and its token count."""
    tokens = count_words() if tokens is None else tokens
    lang, source = (
        coalesce(col(c).cast("string"), lit(UNKNOWN)) for c in ("lang", "source")
    )
    return wrap_in_struct(
        documents,
        doc_id=col("doc_id"),
        path=array(_lookup_or_default(mixture.domains, source, UNKNOWN), lang, source),
        n_tokens=greatest(tokens.cast("bigint"), lit(0)),
    )


def _lookup_or_default(values: Mapping, key: Column, default: object) -> Column:
    if not values:
        return lit(default)
    entries = (
        (list(k) if isinstance(k, tuple) else k, value) for k, value in values.items()
    )
    listed = create_map(*map(lit, chain.from_iterable(entries)))
    return coalesce(try_element_at(listed, key), lit(default))


def _epoch_shuffle_key(seed: int, epoch: Column) -> Column:
    return xxhash64(lit(seed), epoch, "doc_id")


def _compute_leaf_budgets(sizes: DataFrame, mixture: Mixture) -> MeasuredFrame:
    """Capacities are summed up the tree, and the budget is then divided level by level."""

    def weight(path: Column) -> Column:
        return _lookup_or_default(mixture.weights, path, 1.0)

    depths = range(1, _TREE_DEPTH + 1)
    wanted = least(*(weight(F.slice("path", 1, depth)) for depth in depths)) > 0
    leaves = materialize(
        sizes.groupBy("path")
        .agg(F.sum("n_tokens").alias("tokens"), count("*").alias("documents"))
        .withColumn(
            "capacity", when(wanted, col("tokens") * mixture.max_epochs).otherwise(0)
        ),
        all_tokens="coalesce(sum(tokens), 0)",
    )
    total = mixture.total_tokens
    if total is None:
        total = round(mixture.corpus_share * leaves.metrics["all_tokens"])

    above = None
    for depth in depths:
        nodes = (
            leaves.frame.groupBy(F.slice("path", 1, depth).alias("path"))
            .agg(F.sum("capacity").alias("capacity"))
            .withColumns(
                {"parent": F.slice("path", 1, depth - 1), "weight": weight(col("path"))}
            )
        )
        if above is None:
            nodes = nodes.withColumn("to_divide", lit(total))
        else:
            nodes = nodes.join(
                leaves.narrowed(above.toDF("parent", "to_divide")).lookup, "parent"
            )
        above = _allocate_sibling_budgets(nodes)
    budgets = leaves.frame.join(leaves.narrowed(above).lookup, "path")
    return materialize(budgets, largest="coalesce(max(documents), 0)")


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Water-filling: siblings get tokens in proportion to their weights, up to their capacities.

    With siblings in the order in which they run out, each implies a rate of tokens per weight on
    the assumption that those before it are used up. The true rate is the highest of these. Tokens
    lost to rounding go to the largest remainders.
    """
    siblings = Window.partitionBy("parent")
    by_supply = siblings.orderBy(try_divide("capacity", "weight"), "path")
    reverse = siblings.orderBy(try_divide("capacity", "weight").desc(), desc("path"))
    left = col("to_divide") - (F.sum("capacity").over(by_supply) - col("capacity"))
    has_room = col("whole") < col("capacity")
    by_remainder = siblings.orderBy(
        has_room.desc(), col("whole") - col("share"), "path"
    )
    lost = col("to_divide") - F.sum("whole").over(siblings)
    extra = has_room & (row_number().over(by_remainder) <= lost)
    return (
        nodes.withColumn("rate", try_divide(left, F.sum("weight").over(reverse)))
        .withColumn(
            "share", least("capacity", F.max("rate").over(siblings) * col("weight"))
        )
        .withColumn("whole", floor("share"))
        .select("path", (col("whole") + extra.cast("bigint")).alias("budget"))
    )


def _build_sampling_plan(
    sizes: DataFrame, budgets: MeasuredFrame, seed: int
) -> MeasuredFrame:
    """Per leaf: its `full_epochs`, and the `last_draw` and `last_tokens` of the one after them."""
    epochs = budgets.frame.where("budget > 0").selectExpr(
        "path",
        "int(budget div tokens) AS full_epochs",
        "try_mod(budget, tokens) AS wanted",
    )
    bits = max(
        _MIN_RANGE_BITS, (budgets.metrics["largest"] // _RANGE_ROWS).bit_length()
    )
    drawn = (
        skew_aware_join(sizes, budgets.narrowed(epochs), "path")
        .where("wanted > 0")
        .withColumn("draw", _epoch_shuffle_key(seed, col("full_epochs")))
        .withColumn("range", shiftright("draw", 64 - bits))
    )
    last_range = budgets.narrowed(
        _find_budget_cutoff(drawn, "range").drop("tied")
    ).lookup
    last = _find_budget_cutoff(
        drawn.drop("wanted").join(last_range, ["path", "range"]), "draw"
    )
    plan = epochs.join(
        last.toDF("path", "last_draw", "tied", "last_tokens"), "path", "left"
    )
    return materialize(plan, ends_in_a_tie="any(tied)")


def _find_budget_cutoff(drawn: DataFrame, step: str) -> DataFrame:
    """Per leaf: the `step` that reaches the wanted tokens, if it is `tied`, and what it adds."""
    sums = drawn.groupBy("path", "wanted", step).agg(
        F.sum("n_tokens").alias("tokens"), (count("*") > 1).alias("tied")
    )
    before = F.sum("tokens").over(Window.partitionBy("path").orderBy(step)) - col(
        "tokens"
    )
    left = sums.select(
        "path", step, "tokens", "tied", (col("wanted") - before).alias("wanted")
    )
    return left.where("wanted BETWEEN 1 AND tokens").drop("tokens")
