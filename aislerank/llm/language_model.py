"""Perplexity under a hierarchical Pitman-Yor bigram model (Teh, 2006), fitted on a full corpus.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the
words that follow it. Each of its tables adds one customer to the shared parent (unigram)
restaurant, whose base distribution is uniform over the vocabulary plus one unknown word.

The model is stored as a bigram DataFrame and a word DataFrame. A Gibbs sweep joins each repeated
bigram to its two words, samples its table count, aggregates those counts by word and resamples the
parent. Every bigram always has at least one table, so these first tables are aggregated only once
and singletons need no sampling. Predictions are averaged over the sweeps after burn-in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched
from operator import add, and_
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    inline,
    isnotnull,
    lit,
    log,
    log10,
    octet_length,
    when,
    zeroifnull,
)

from aislerank.execution import (
    ScratchTable,
    checkpoint_columnar,
    bind_to_session,
    clone_session,
)
from aislerank.functions.arrays import to_list_array
from aislerank.llm.batches import CHUNK_BYTES, iter_text_chunks
from aislerank.llm.bigrams import (
    BIGRAM_COLUMNS,
    WordCodebook,
    pack_common_pairs,
    count_bigrams,
    is_common,
    join_word_stats,
    lookup_word_stats,
    sort_for_data_skipping,
    unpack_pairs,
)
from aislerank.llm.seating import (
    RowRandom,
    sample_table_counts,
    sample_new_table_weights,
)

# With this discount, the weight of a restaurant's empty tables is inverse Gaussian distributed,
# so the parent distribution can be sampled directly and shared by all bigrams.
_PARENT_DISCOUNT = 0.5

# Additive smoothing constant for the unigram baseline.
_BASE_SMOOTHING = 0.5

# Maximum number of hot (most frequent) bigrams, whose scores are broadcast.
_HOT_BIGRAMS = 1_000_000

# Base of the log-scale count buckets. Bigrams in the same bucket are all hot or all cold.
_TEMPERATURE_STEP = 1.1

# An odd multiplier keeps packed pairs distinct while spreading their small ranks over hash buckets.
_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)

# Sweeps need fewer tasks, as there are several times fewer distinct words than tokens.
_TASKS_PER_SWEEP_TASK = 3

# Maximum rows per task once row counts are known: words, or repeated bigrams with a rare word.
_ROWS_PER_SWEEP_TASK = 500_000

# Arrow batches sampled together, to amortize the cost of computing the seating weights.
_BATCHES_PER_DRAW = 20

# Only words that start or end a repeated bigram can have more than one table per bigram.
_IN_REPEATED_BIGRAM_EXPR = "starts + ends > 0"

# For each kind of token involving a rare word, the bigram columns that hold rare words.
_RARE_COLUMNS_BY_KIND = {
    "rare_context": ["context"],
    "rare_word": ["word"],
    "both_rare": BIGRAM_COLUMNS,
}

_BASE_SUM_COLUMNS = "n_known", "base_score"


@dataclass(frozen=True)
class PitmanYorSettings:
    """Prior for the context restaurants, and the length and accuracy of the Gibbs chain.

    `strength` also applies to the parent. After `burn_in` sweeps, the next `samples` are retained.
    Table counts use the exact Gibbs distribution for up to `exact_customers` customers, and an
    approximation with the same mean and variance above that. With None, sampling is always exact
    and takes time quadratic in the largest count.

    The remaining settings only affect performance: the top `common_words` from `sample_documents`
    texts are broadcast, and each task processes the bigrams of up to about `task_bytes` of text.
    """

    discount: float = 0.8
    strength: float = 10.0
    burn_in: int = 4
    samples: int = 3
    exact_customers: int | None = 256
    seed: int = 0
    common_words: int = 1 << 17
    sample_documents: int = 10_000
    task_bytes: int = 32 << 20

    def __post_init__(self) -> None:
        sizes = self.strength, self.samples, self.task_bytes, self.exact_customers
        if not 0 < self.discount < 1 or any(
            size is not None and size <= 0 for size in sizes
        ):
            raise ValueError(f"discount must be a fraction, and sizes positive: {self}")


class ParentRestaurant(NamedTuple):
    """Total customers, tables and sampled weight of the unigram restaurant in one Gibbs sample."""

    customers: int
    tables: int
    weight: float


@dataclass(frozen=True)
class PitmanYorModel:
    """A model fitted on a corpus of `tokens` tokens and `types` distinct words.

    `bigrams` has one row per `context` and `word`, with its mean discounted count in `direct`.
    `words` has one row per `code`, with its `count` and, for the n-th sample in `parents`,
    `tables_n` (tables in its own restaurant) and `seated_n` (discounted customers in the parent).
    """

    settings: PitmanYorSettings
    codes: WordCodebook
    tasks: int
    tokens: int
    types: int
    bigrams: DataFrame
    words: DataFrame
    parents: list[ParentRestaurant]


def fit_language_model(
    documents: DataFrame, settings: PitmanYorSettings = PitmanYorSettings()
) -> PitmanYorModel:
    """Fit the model on every token in `text`, without pruning words or bigrams.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Sampling is
    seeded per word and bigram, so the model does not depend on row order or partitioning.

    Null texts are treated as empty, texts are never truncated, and rows are not deduplicated. Empty
    input gives a model with an empty vocabulary. Other columns are ignored.
    """
    (text_bytes,) = documents.agg(F.sum(octet_length("text"))).first()
    num_tasks = 1 + (text_bytes or 0) // settings.task_bytes
    spark = _create_join_session(documents.sparkSession, num_tasks)
    texts = bind_to_session(spark, documents.select("text"))
    codebook = WordCodebook.from_sample(
        texts, settings.common_words, settings.sample_documents
    )
    counts_df = count_bigrams(
        bind_to_session(_create_count_session(spark), texts), codebook
    )
    bigrams = bind_to_session(
        spark, checkpoint_columnar(sort_for_data_skipping(counts_df))
    )

    sampler = _GibbsSampler(bigrams, codebook, settings)
    for sweep in range(1, 1 + settings.burn_in + settings.samples):
        sampler.sweep(sweep, keep=sweep > settings.burn_in)
    singletons = bigrams.where("count = 1").select(
        *BIGRAM_COLUMNS, lit(1 - settings.discount).alias("direct")
    )
    discounted_count = (
        col("count") - settings.discount * col("kept_tables") / settings.samples
    )
    return PitmanYorModel(
        settings,
        codebook,
        num_tasks,
        sampler.tokens,
        sampler.types,
        singletons.union(
            sampler.repeats.frame.select(*BIGRAM_COLUMNS, discounted_count)
        ),
        sampler.finish(),
        [state.parent for state in sampler.kept],
    )


def _create_join_session(spark: SparkSession, num_tasks: int) -> SparkSession:
    """Create a session tuned for a long series of large jobs that each materialize their result.

    Hash joins hold a model partition in memory, so partition coalescing is disabled. Rows already
    partitioned by one word are not reshuffled for a join on the bigram. The first-level aggregation
    hash map fits all common words, and text is sent to Python in small batches. Parquet dictionary
    encoding is disabled because the high-cardinality codes would force a fallback anyway.
    """
    num_partitions = max(num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    settings = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "18",
        "spark.sql.execution.arrow.maxBytesPerBatch": CHUNK_BYTES,
        "spark.sql.parquet.compression.codec": "zstd",
        "parquet.compression.codec.zstd.level": "1",
        "parquet.enable.dictionary": "false",
        "spark.sql.requireAllClusterKeysForCoPartition": "false",
    }
    return clone_session(spark, settings)


def _create_count_session(spark: SparkSession) -> SparkSession:
    """Disable two-level hash maps: a task's bigrams would overflow level one and probe both."""
    return clone_session(
        spark, {"spark.sql.codegen.aggregate.map.twolevel.enabled": "false"}
    )


def _create_sweep_session(spark: SparkSession) -> SparkSession:
    """Create a session with fewer, larger tasks for more map-side aggregation by word.

    The Arrow batch byte limit is lifted: narrow numeric rows do not need it, and enforcing it makes
    Spark recompute the batch size after every row.
    """
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        num_tasks // _TASKS_PER_SWEEP_TASK, spark.sparkContext.defaultParallelism
    )
    settings = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.execution.arrow.maxBytesPerBatch": 2**31 - 1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 10_000,
        "spark.sql.files.maxPartitionBytes": "64m",
        "spark.sql.files.openCostInBytes": "256k",
    }
    return clone_session(spark, settings)


def _write_with_totals(
    df: DataFrame,
    *totals: str,
    part: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> tuple[ScratchTable, list]:
    """Write `part(df)` to a scratch table, summing `totals` over all of `df` in the same pass."""
    sums = (
        F.expr(f"coalesce(sum({total}), 0) AS sum_{n}")
        for n, total in enumerate(totals)
    )
    observation = Observation()
    table = ScratchTable(part(df.observe(observation, *sums)))
    return table, [observation.get[f"sum_{n}"] for n in range(len(totals))]


def _explode_by_word(
    bigrams: DataFrame, context: dict[str, str], word: dict[str, str]
) -> DataFrame:
    """Unpivot each bigram into two rows holding its contributions to its `context` and `word`.

    A bigram's tables count as tables in the context's restaurant and as the word's customers in the
    parent.
    """
    value_exprs = (
        f"if(place = '{position}', {expr}, 0L) AS {name}"
        for position, exprs in zip(BIGRAM_COLUMNS, (context, word))
        for name, expr in exprs.items()
    )
    rows = bigrams.unpivot(
        bigrams.drop(*BIGRAM_COLUMNS).columns, BIGRAM_COLUMNS, "place", "code"
    )
    return rows.selectExpr("code", *value_exprs)


def _sum_by_key(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in rows.drop(key).columns)
    )


class _SeatingState(NamedTuple):
    """Sampler state: the per-word `opening` and `weight` that repeated bigrams need next sweep.

    Retained states also store `tables`, `customers` and `parent_tables` for every repeated word.
    """

    words: ScratchTable
    parent: ParentRestaurant


class _GibbsSampler:
    """Gibbs sampler with table counts initialized from their growth rate under the prior."""

    def __init__(
        self, bigrams: DataFrame, codebook: WordCodebook, settings: PitmanYorSettings
    ) -> None:
        self.codes, self.settings = codebook, settings
        spark = _create_sweep_session(bigrams.sparkSession)
        bigrams = bind_to_session(spark, bigrams)
        # Round half up without `round`, which would convert every value to a decimal.
        initial_tables = floor(F.pow("count", settings.discount) + 0.5)
        word_rows = _explode_by_word(
            bigrams.withColumn(
                "grown", when(col("count") > 1, initial_tables).otherwise(1)
            ),
            context={"tables": "1L", "grown_tables": "grown"},
            word={"count": "count", "customers": "1L", "grown_customers": "grown"},
        )
        self.vocabulary, totals = _write_with_totals(
            _sum_by_key(word_rows, "code"), "count", "1", "int(count = 1)"
        )
        self.tokens, self.types, self.lone_words = totals
        repeated_bigrams = sort_for_data_skipping(bigrams.where("count > 1"))
        self.repeats = ScratchTable(
            repeated_bigrams.selectExpr("*", "0L AS kept_tables")
        )
        num_shuffle_rows = max(
            self.types, self.repeats.frame.where("least(context, word) < 0").count()
        )
        num_tasks = max(
            1 + num_shuffle_rows // _ROWS_PER_SWEEP_TASK,
            spark.sparkContext.defaultParallelism,
        )
        spark.conf.set("spark.sql.shuffle.partitions", num_tasks)
        self.current = self._seat_words(
            self._repeated("grown_tables", "grown_customers"), 0
        )
        self.kept: list[_SeatingState] = []

    def sweep(self, iteration: int, keep: bool) -> None:
        """Resample repeated bigrams' table counts given the current weights, then the parent."""
        words, parent = previous = self.current
        context_weights = words.frame.selectExpr("code AS context", "opening").where(
            "opening IS NOT NULL"
        )
        word_weights = words.frame.selectExpr("code AS word", "weight").where(
            "weight IS NOT NULL"
        )
        weighted_df = lookup_word_stats(
            lookup_word_stats(self.repeats.frame, context_weights), word_weights
        )
        sampled_df = _apply_sampler(
            weighted_df.selectExpr(
                *BIGRAM_COLUMNS, "count", "kept_tables", "opening * weight AS weight"
            ),
            partial(
                _sample_bigram_tables,
                self.settings,
                self.codes,
                iteration,
                parent.weight,
            ),
            "context bigint, word bigint, count bigint, kept_tables bigint, tables bigint",
        )
        if keep:
            updated = ScratchTable(
                sampled_df.withColumn("kept_tables", F.expr("kept_tables + tables"))
            )
            self.repeats.free()
            self.repeats, sampled_df = updated, updated.frame
        self.current = self._seat_words(self._word_sums(sampled_df), iteration, keep)
        if previous not in self.kept:
            words.free()
        if keep:
            self.kept.append(self.current)

    def _repeated(
        self, tables: str = "tables", customers: str = "customers"
    ) -> DataFrame:
        """Return the words seen more than once, by default counting one table per bigram."""
        return self.vocabulary.frame.where("count > 1").selectExpr(
            "code",
            f"{tables} AS tables",
            f"{customers} AS customers",
            "count - tables AS starts",
            "count - customers AS ends",
        )

    def _word_sums(self, sampled_df: DataFrame) -> DataFrame:
        """Return table and customer counts per repeated word, given the sampled bigrams."""
        extra_tables_df = _explode_by_word(
            sampled_df.where("tables > 1"),
            context={"tables": "tables - 1"},
            word={"customers": "tables - 1"},
        )
        repeated_words = self._repeated()
        in_repeated_bigram = F.expr(_IN_REPEATED_BIGRAM_EXPR)
        rows = repeated_words.where(in_repeated_bigram).unionByName(
            extra_tables_df, allowMissingColumns=True
        )
        return _sum_by_key(rows, "code").union(
            repeated_words.where(~in_repeated_bigram)
        )

    def _seat_words(
        self, repeated_words: DataFrame, iteration: int, keep: bool = False
    ) -> _SeatingState:
        settings = self.settings
        num_singletons = self.lone_words
        rng = RowRandom(settings.seed, iteration)
        tables = np.array([self.current.parent.tables if iteration else self.types])
        (new_table_weight,) = sample_new_table_weights(
            tables, _PARENT_DISCOUNT, settings.strength, rng
        )
        rate = new_table_weight / (self.types + 1)
        sampled_df = _apply_sampler(
            repeated_words,
            partial(_sample_parent_tables, settings, self.codes, iteration, rate),
            "code bigint, tables bigint, customers bigint, starts bigint, ends bigint,"
            " parent_tables bigint, opening double, weight double",
        )

        def select_state(words: DataFrame) -> DataFrame:
            state_exprs = (
                "if(starts > 0, opening, NULL) opening",
                "if(ends > 0, weight, NULL) weight",
            )
            if keep:
                return words.selectExpr(
                    "code", *state_exprs, "tables", "customers", "parent_tables"
                )
            return words.where(_IN_REPEATED_BIGRAM_EXPR).selectExpr(
                "code", *state_exprs
            )

        # Sum weights as fixed-point integers so the total does not depend on summation order.
        weight_exprs = "floor(weight)", "bigint(rint((weight - floor(weight)) * 1e9))"
        words, totals = _write_with_totals(
            sampled_df, "customers", "parent_tables", *weight_exprs, part=select_state
        )
        customers, tables, units, billionths = totals
        weight = (units * 10**9 + billionths) / 10**9
        # Only the combined weight of the singletons and the unknown word is needed.
        singleton_mass = np.array([num_singletons * (1 - _PARENT_DISCOUNT)])
        (tail_weight,) = _sample_parent_weights(
            singleton_mass, rate * (num_singletons + 1), rng
        )
        return _SeatingState(
            words,
            ParentRestaurant(
                customers + num_singletons,
                tables + num_singletons,
                weight + float(tail_weight),
            ),
        )

    def finish(self) -> DataFrame:
        """Build the model's `words` DataFrame and free the scratch tables it was derived from."""
        words = self.vocabulary.frame.select("code", "count")
        singleton_defaults = {}
        discounted_count = col("customers") - _PARENT_DISCOUNT * col("parent_tables")
        for n, state in enumerate(self.kept):
            stats_df = state.words.frame.select(
                "code", "tables", discounted_count
            ).hint("shuffle_hash")
            words = words.join(
                stats_df.toDF("code", f"tables_{n}", f"seated_{n}"), "code", "left"
            )
            singleton_defaults |= {
                f"tables_{n}": 1,
                f"seated_{n}": 1 - _PARENT_DISCOUNT,
            }
        words = checkpoint_columnar(words.fillna(singleton_defaults))
        for table in (self.vocabulary, *(state.words for state in self.kept)):
            table.free()
        return words


def _apply_sampler(
    rows: DataFrame, draw: Callable[[pa.Table], pa.Table], columns: str
) -> DataFrame:
    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(batches, _BATCHES_PER_DRAW):
            yield from draw(pa.Table.from_batches(batch_group)).to_batches()

    return rows.mapInArrow(sample_partition, columns)


def _sample_bigram_tables(
    settings: PitmanYorSettings,
    codebook: WordCodebook,
    sweep: int,
    total: float,
    bigrams: pa.Table,
) -> pa.Table:
    """Sample bigram table counts at rate `weight / total`, where `total` sums all word weights."""
    rng = RowRandom(
        settings.seed,
        sweep,
        *(codebook.hashes(bigrams[name]) for name in BIGRAM_COLUMNS),
    )
    customers = bigrams["count"].to_numpy()
    rates = bigrams["weight"].to_numpy() / total
    tables = sample_table_counts(
        customers, rates, settings.discount, rng, settings.exact_customers
    )
    return bigrams.drop_columns("weight").append_column("tables", pa.array(tables))


def _sample_parent_tables(
    settings: PitmanYorSettings,
    codebook: WordCodebook,
    sweep: int,
    rate: float,
    words: pa.Table,
) -> pa.Table:
    """Sample each word's parent table count and the weights that bigrams condition on next."""
    rng = RowRandom(settings.seed, sweep, codebook.hashes(words["code"]))
    customers = words["customers"].to_numpy()
    rates = np.full(len(words), rate)
    tables = sample_table_counts(
        customers, rates, _PARENT_DISCOUNT, rng, settings.exact_customers
    )
    prior = settings.discount, settings.strength
    sampled_columns = {
        "parent_tables": tables,
        "opening": sample_new_table_weights(words["tables"].to_numpy(), *prior, rng),
        "weight": _sample_parent_weights(
            customers - _PARENT_DISCOUNT * tables, rate, rng
        ),
    }
    return pa.table({**dict(zip(words.column_names, words.columns)), **sampled_columns})


def _sample_parent_weights(
    discounted_counts: np.ndarray, rate: float, rng: RowRandom
) -> np.ndarray:
    """Sample each word's parent weight, summed over its occupied (if any) and empty tables."""
    return rng.gamma(np.maximum(discounted_counts, 1e-100)) + rng.inverse_gaussian(
        rate, 2 * rate**2
    )


def score_documents(documents: DataFrame, model: PitmanYorModel) -> DataFrame:
    """Return `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` for each `doc_id`.

    `score` is the log10 probability of the full text, and `base_score` is the same under a unigram
    model with add-0.5 smoothing. Known tokens were seen in training; out-of-vocabulary tokens map
    to a single unknown word, which is the only word in a model fitted on an empty corpus.

    A null or empty text consists of just its end token, and texts are never truncated. Rows sharing
    an id, including null, are scored as one document. Empty input gives an empty result, and other
    columns are ignored.
    """
    spark = documents.sparkSession
    texts = bind_to_session(
        _create_join_session(spark, model.tasks), documents.select("doc_id", "text")
    )
    common_bigrams = pack_common_pairs(model.bigrams)
    is_hot = col("direct") > _estimate_hot_threshold(common_bigrams)
    broadcast_lookup = spark.sparkContext.broadcast(
        _HotScoreLookup.of(common_bigrams.where(is_hot), model)
    )
    partial_scores = ScratchTable(
        _compute_partial_scores(texts, model.codes, broadcast_lookup)
    )
    broadcast_lookup.destroy()
    sums = _materialize_document_sums(
        _iter_score_parts(partial_scores.frame, common_bigrams.where(~is_hot), model)
    )
    partial_scores.free()
    parts = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sums)
    scores = _sum_by_key(bind_to_session(spark, parts), "doc_id")
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _estimate_hot_threshold(bigrams: DataFrame) -> float:
    """Estimate a low threshold on `direct` that at most `_HOT_BIGRAMS` bigrams exceed."""
    histogram = (
        bigrams.where("direct > 1")
        .groupBy(ceil(log(_TEMPERATURE_STEP, "direct")))
        .count()
    )
    remaining_capacity = _HOT_BIGRAMS
    for bucket, count in sorted(histogram.collect(), reverse=True):
        remaining_capacity -= count
        if remaining_capacity < 0:
            return _TEMPERATURE_STEP**bucket
    return 1.0


class _HotScoreLookup(NamedTuple):
    """Lookup of `scores` for `hot` bigrams, and of `base` sum contributions by common word rank.

    Each array ends with a zero sentinel, so a lookup miss (index -1) contributes nothing.
    """

    hot: pd.Index
    scores: np.ndarray
    base: dict[str, np.ndarray]

    @classmethod
    def of(cls, hot_bigrams: DataFrame, model: PitmanYorModel) -> _HotScoreLookup:
        ranks = hot_bigrams.sparkSession.range(len(model.codes.common))
        unigrams = ranks.selectExpr("id AS context", "id AS word", "0D AS direct")
        words = (
            _score_bigrams(unigrams, model)
            .select("word", *_BASE_SUM_COLUMNS)
            .toArrow()
            .sort_by("word")
        )
        bigrams = (
            _score_bigrams(unpack_pairs(hot_bigrams), model)
            .select("pair", "score")
            .toArrow()
        )
        return cls(
            pd.Index(bigrams["pair"].to_numpy() * _HASH_MULTIPLIER),
            np.append(bigrams["score"].to_numpy(), 0),
            {name: np.append(words[name].to_numpy(), 0) for name in _BASE_SUM_COLUMNS},
        )


def _compute_partial_scores(
    texts: DataFrame, codebook: WordCodebook, broadcast_lookup: Broadcast
) -> DataFrame:
    """Compute the per-text sums that need no shuffle, and collect unscored tokens by kind."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_index, scores, base = broadcast_lookup.value
        for chunk in iter_text_chunks(batches):
            tokens = codebook.tokens(chunk["text"])
            common_tokens, ranks = tokens.where(tokens.have_rare([])), np.maximum(
                tokens.word, -1
            )
            score_indices = hot_index.get_indexer(
                common_tokens.pairs * _HASH_MULTIPLIER
            )
            cold_tokens = common_tokens.where(score_indices < 0)
            columns = {
                "doc_id": chunk["doc_id"],
                "n_tokens": tokens.sizes,
                **{name: tokens.sums(values[ranks]) for name, values in base.items()},
                "score": common_tokens.sums(scores[score_indices]),
                "cold": to_list_array(cold_tokens.pairs, cold_tokens.sizes),
            }
            for kind, rare_columns in _RARE_COLUMNS_BY_KIND.items():
                columns[kind] = tokens.where(tokens.have_rare(rare_columns)).by_text()
            yield pa.record_batch(columns)

    schema_fields = (
        f"doc_id {dict(texts.dtypes)['doc_id']}",
        "n_tokens bigint, n_known bigint, base_score double, score double, cold array<bigint>",
        *(
            f"{kind} array<struct<context: bigint, word: bigint>>"
            for kind in _RARE_COLUMNS_BY_KIND
        ),
    )
    return texts.mapInArrow(score_partition, ", ".join(schema_fields))


def _materialize_document_sums(parts: Iterator[DataFrame]) -> list[DataFrame]:
    """Sum each part by document sequentially, so only one part has shuffle files at a time."""
    return [checkpoint_columnar(_sum_by_key(part, "doc_id")) for part in parts]


def _iter_score_parts(
    partial_scores: DataFrame, cold: DataFrame, model: PitmanYorModel
) -> Iterator[DataFrame]:
    """Yield the parts of each document's totals: partial scores, then each remaining token kind.

    Tokens with two common words are shuffle-joined to the model's `cold` bigrams. For the rest, a
    single shuffle on the rare word serves both the word join and the bigram join.
    """
    yield partial_scores.select("doc_id", "n_tokens", *_BASE_SUM_COLUMNS, "score")
    pairs = partial_scores.select("doc_id", explode("cold").alias("pair"))
    joined_df = pairs.join(cold.hint("shuffle_hash"), "pair", "left")
    yield _score_bigrams(unpack_pairs(joined_df), model).select("doc_id", "score")
    for kind, rare_columns in _RARE_COLUMNS_BY_KIND.items():
        matches_kind = reduce(
            and_, (is_common(name, name not in rare_columns) for name in BIGRAM_COLUMNS)
        )
        join_sides = partial_scores.select("doc_id", inline(kind)), model.bigrams.where(
            matches_kind
        )
        tokens, bigrams = (side.repartition(rare_columns[0]) for side in join_sides)
        scored_df = _score_bigrams(
            tokens.join(bigrams.hint("shuffle_hash"), BIGRAM_COLUMNS, "left"),
            model,
            rare_columns,
        )
        yield scored_df.select(
            "doc_id", "score", *(_BASE_SUM_COLUMNS if "word" in rare_columns else ())
        )


def _score_bigrams(
    bigrams: DataFrame, model: PitmanYorModel, rare_columns: Sequence[str] = ()
) -> DataFrame:
    """Score rows of `context`, `word` and `direct`. Only `rare_columns` may hold rare words."""
    sample_indices = range(len(model.parents))
    stat_exprs = {
        "context": ["count AS context_count", *(f"tables_{n}" for n in sample_indices)],
        "word": ["count", *(f"seated_{n}" for n in sample_indices)],
    }
    for name in sorted(BIGRAM_COLUMNS, key=lambda name: name not in rare_columns):
        words = model.words.selectExpr(f"code AS {name}", *stat_exprs[name])
        bigrams = join_word_stats(bigrams, words, common=name not in rare_columns)
    return bigrams.select("*", *_token_score_columns(model))


def _token_score_columns(model: PitmanYorModel) -> list[Column]:
    """Build the columns for one token's contribution to its document's totals.

    In each Gibbs sample, P(word | context) is (customers - discount * tables + opening * P(word))
    divided by (strength + context customers), where opening = strength + discount * context tables.
    """
    discount = model.settings.discount
    strength = model.settings.strength
    vocab_size = model.types + 1

    def compute_backoff(n: int, parent: ParentRestaurant) -> Column:
        uniform_mass = (strength + _PARENT_DISCOUNT * parent.tables) / vocab_size
        parent_prob = (zeroifnull(f"seated_{n}") + uniform_mass) / (
            strength + parent.customers
        )
        return (strength + discount * zeroifnull(f"tables_{n}")) * parent_prob

    backoffs = [compute_backoff(n, parent) for n, parent in enumerate(model.parents)]
    mass = zeroifnull("direct") + reduce(add, backoffs) / len(backoffs)
    base_prob = (zeroifnull("count") + _BASE_SMOOTHING) / (
        model.tokens + _BASE_SMOOTHING * vocab_size
    )
    values = (
        isnotnull("count").cast("bigint"),
        log10(base_prob),
        log10(mass / (strength + zeroifnull("context_count"))),
    )
    return [
        value.alias(name) for name, value in zip([*_BASE_SUM_COLUMNS, "score"], values)
    ]
