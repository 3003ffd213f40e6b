"""Word-level language identification with a linear-chain conditional random field (CRF).

Each document has a single label, so code-switched training data is synthesized by concatenating
short runs of words. From these the model learns per-language word features and transition weights
between languages. It is fitted on a bounded sample and then labels every word of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from aislerank.execution import checkpoint, materialize
from aislerank.functions.arrays import to_list_array
from aislerank.llm.batches import CHUNK_BYTES, chunk_slices, concat_ranges, run_offsets
from aislerank.llm.crf import FEATURE_BITS, WordFeatures, forward_backward
from aislerank.llm.frames import expand_struct
from aislerank.llm.words import TokenizedTexts

UNDETERMINED = "und"

_SEPARATOR_PATTERN = r"[^\p{L}\p{M}]+"
_RUNS_PER_CHAIN = 4
_RUNS_PER_STEP = 512
_MIN_STEPS = 60

_SPAN_TYPE = pa.struct(
    {"lang": pa.string(), "first_word": pa.int64(), "n_words": pa.int64()}
)
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "spans": pa.list_(_SPAN_TYPE)}
)
_PREDICTION_SCHEMA = (
    "lang_pred string, score double,"
    " spans array<struct<lang: string, first_word: bigint, n_words: bigint>>"
)


@dataclass(frozen=True)
class TrainingSettings:
    """Sampling limits and training hyperparameters.

    At most `sample_documents` are sampled, with an equal quota per language. Each contributes
    `runs_per_document` runs of up to `longest_run` words at random offsets. A language's lexicon
    holds the `lexicon_words` most frequent words in its sample. Runs and lexicons are each capped
    at `sample_bytes`, split evenly across languages; words are never truncated to fit.

    The number of feature hash buckets shrinks as the number of languages grows, so that the weights
    sent to each executor stay within `weight_bytes`.
    """

    sample_documents: int = 4000
    runs_per_document: int = 6
    longest_run: int = 24
    lexicon_words: int = 1000
    sample_bytes: int = 4 << 20
    weight_bytes: int = 64 << 20
    epochs: int = 2
    learning_rate: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class LanguageTagger:
    """A fitted CRF. A word's `lexicon_class` identifies the set of lexicons that contain it."""

    languages: list[str]
    lexicon: pa.Table
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, vocabulary: pa.Array) -> WordFeatures:
        lexicon_indices = pc.index_in(vocabulary, value_set=self.lexicon["word"])
        classes = self.lexicon["lexicon_class"].take(lexicon_indices).fill_null(0)
        return WordFeatures(
            vocabulary, classes.to_numpy(), len(self.weights).bit_length() - 1
        )

    def marginals(
        self, words: TokenizedTexts, features: WordFeatures
    ) -> tuple[np.ndarray, np.ndarray]:
        scores = features.scores(self.weights)
        potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
        return forward_backward(potentials, words.codes, words.counts, self.transitions)


def fit_tagger(
    labelled_df: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageTagger:
    """Fit a language tagger using only the `text` and `lang` columns.

    Rows with a null label or no letters are ignored, and duplicate texts count once. If no rows
    remain, the tagger has no languages. Every label in the sample is learned. If there are more
    labels than `sample_documents`, one text is sampled for each of the most frequent labels.
    """
    sample_df, label_count = _sample_training_texts(labelled_df, settings)
    byte_budget = settings.sample_bytes // max(1, label_count)
    runs = _sample_word_runs(sample_df, byte_budget, settings).toArrow()
    runs = runs.sort_by([("draw", "ascending"), ("lang", "ascending")])
    languages = sorted(runs["lang"].unique().to_pylist())
    max_buckets = settings.weight_bytes // (4 * max(1, len(languages)))
    hash_bits = min(FEATURE_BITS, max(1, max_buckets.bit_length() - 1))
    tagger = LanguageTagger(
        languages,
        _build_lexicon(sample_df, byte_budget, settings).toArrow().combine_chunks(),
        np.zeros((1 << hash_bits, len(languages)), np.float32),
        np.zeros((len(languages), len(languages))),
    )
    if languages:
        labels = pc.index_in(runs["lang"], value_set=pa.array(languages)).to_numpy()
        _train(
            tagger,
            TokenizedTexts.from_lists(runs["words"].combine_chunks()),
            labels,
            settings,
        )
    return tagger


def tag_languages(documents: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Add `lang_pred`, its `score` and single-language word `spans`, using only `text`.

    The predicted language has the largest expected fraction of the words, and the score is that
    fraction. Ties are broken by language name. Words are runs of letters, indexed from 0.

    Null texts and texts without letters get "und" with score 0 and no spans, as do all texts if the
    tagger has no languages. Texts are never truncated and rows are labelled independently, so
    duplicate rows get the same result. Empty input gives an empty result. Existing columns with the
    output names are overwritten, and all others pass through.
    """
    chunk_bytes = 4 * CHUNK_BYTES // max(4, len(tagger.languages))

    @arrow_udf(_PREDICTION_SCHEMA)
    def tag(texts: pa.Array) -> pa.Array:
        predictions = [
            _predict_languages(tagger, texts[rows])
            for rows in chunk_slices(texts, chunk_bytes)
        ]
        return pa.chunked_array(predictions, _PREDICTION_TYPE).combine_chunks()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its output.
    return expand_struct(
        documents, tag.asNondeterministic()(when(_has_letter(), col("text")))
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _predict_languages(tagger: LanguageTagger, texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.normalized(texts, _SEPARATOR_PATTERN)
    if not tagger.languages or not len(words.codes):
        return pa.array([(UNDETERMINED, 0.0, [])] * len(texts), _PREDICTION_TYPE)
    probabilities, _ = tagger.marginals(words, tagger.features(words.vocabulary))
    text_ids = np.repeat(np.arange(len(texts)), words.counts)
    expected_counts = np.column_stack(
        [np.bincount(text_ids, p, len(texts)) for p in probabilities.T]
    )
    names = pa.array([*tagger.languages, UNDETERMINED])
    text_labels = np.where(
        words.counts > 0, expected_counts.argmax(axis=1), len(tagger.languages)
    )
    scores = np.minimum(expected_counts.max(axis=1) / np.maximum(words.counts, 1), 1.0)

    word_labels = probabilities.argmax(axis=1)
    bounds = run_offsets(text_ids, word_labels)
    starts = bounds[:-1]
    span_text_ids = text_ids[bounds[:-1]]
    spans = pa.StructArray.from_arrays(
        [
            names.take(word_labels[starts]),
            starts - words.offsets[span_text_ids],
            np.diff(bounds),
        ],
        type=_SPAN_TYPE,
    )
    span_lists = to_list_array(spans, np.bincount(span_text_ids, minlength=len(texts)))
    return pa.StructArray.from_arrays(
        [names.take(text_labels), scores, span_lists], type=_PREDICTION_TYPE
    )


def _sample_training_texts(
    labelled_df: DataFrame, settings: TrainingSettings
) -> tuple[DataFrame, int]:
    """Return a tokenized sample of each language's lowest-hash texts, and the label count."""
    text_hash = xxhash64(lit(settings.seed), "text").alias("draw")
    valid_df = labelled_df.where(col("lang").isNotNull() & _has_letter()).select(
        "lang", "text", text_hash
    )
    hashes_df = checkpoint(valid_df.select("lang", "draw").distinct())
    lang_counts_df = hashes_df.groupBy("lang").count().orderBy(desc("count"), "lang")
    top_languages = materialize(lang_counts_df.limit(settings.sample_documents))

    # Hashes are uniform, so prefiltering with a loose threshold keeps each ranking window small.
    quota = max(1, settings.sample_documents // max(1, top_languages.rows))
    is_candidate = (col("draw") / 2.0**64 + 0.5) * col("count") <= 2 * quota + 100
    sample_keys_df = (
        hashes_df.join(top_languages.lookup, "lang")
        .where(is_candidate)
        .withColumn(
            "rank", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .where(col("rank") <= quota)
    )

    @arrow_udf("array<string>")
    def tokenize(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.normalized(texts, _SEPARATOR_PATTERN)
        return to_list_array(words.vocabulary.take(words.codes), words.counts)

    texts_df = valid_df.join(
        broadcast(sample_keys_df), ["lang", "draw"], "left_semi"
    ).distinct()
    return (
        checkpoint(texts_df.select("lang", "draw", tokenize("text").alias("words"))),
        top_languages.rows,
    )


def _limit_to_byte_budget(
    df: DataFrame, text: Column, window: WindowSpec, byte_budget: int
) -> DataFrame:
    """Keep each language's first rows that fit the budget, skipping any that exceed it alone."""
    size = octet_length(text)
    cumulative_df = df.where(size <= byte_budget).withColumn(
        "used", F.sum(size).over(window)
    )
    return cumulative_df.where(col("used") <= byte_budget).drop("used")


def _sample_word_runs(
    sample_df: DataFrame, byte_budget: int, settings: TrainingSettings
) -> DataFrame:
    run_number = explode(sequence(lit(1), lit(settings.runs_per_document)))
    start = pmod("draw", F.size("words")) + 1
    length = pmod(xxhash64("draw"), settings.longest_run) + 1
    runs_df = (
        sample_df.where(F.size("words") > 0)
        .withColumn("number", run_number)
        .withColumn("draw", xxhash64("draw", "number"))
        .select("lang", "draw", F.slice("words", start, length).alias("words"))
    )
    hash_window = Window.partitionBy("lang").orderBy("draw")
    return _limit_to_byte_budget(
        runs_df, array_join("words", ""), hash_window, byte_budget
    )


def _build_lexicon(
    sample_df: DataFrame, byte_budget: int, settings: TrainingSettings
) -> DataFrame:
    """Build the frequent-word lexicon, excluding words seen only once to avoid label leakage."""
    frequency_window = Window.partitionBy("lang").orderBy(desc("count"), "word")
    top_words_df = (
        sample_df.select("lang", explode("words").alias("word"))
        .groupBy("lang", "word")
        .count()
        .where("count > 1")
        .withColumn("rank", row_number().over(frequency_window))
        .where(col("rank") <= settings.lexicon_words)
    )
    return (
        _limit_to_byte_budget(top_words_df, col("word"), frequency_window, byte_budget)
        .groupBy("word")
        .agg(F.hash(sort_array(collect_list("lang"))).alias("lexicon_class"))
    )


def _train(
    tagger: LanguageTagger,
    runs: TokenizedTexts,
    labels: np.ndarray,
    settings: TrainingSettings,
) -> None:
    """Train in place with AdaGrad, maximizing the conditional likelihood of concatenated runs."""
    weight_sq_grads = np.ones_like(tagger.weights)
    transition_sq_grads = np.ones_like(tagger.transitions)

    def apply_adagrad(
        params: np.ndarray, sq_grads: np.ndarray, rows, gradient: np.ndarray
    ) -> None:
        sq_grads[rows] += gradient**2
        params[rows] -= settings.learning_rate * gradient / np.sqrt(sq_grads[rows])

    for sequences, targets in _iter_training_batches(runs, labels, settings):
        features = tagger.features(sequences.vocabulary)
        emission_grad, transition_grad = tagger.marginals(sequences, features)
        emission_grad[np.arange(len(targets)), targets] -= 1
        next_indices = np.delete(np.arange(len(targets)), sequences.offsets[:-1])
        np.subtract.at(
            transition_grad, (targets[next_indices - 1], targets[next_indices]), 1
        )
        word_grad = np.column_stack(
            [np.bincount(sequences.codes, column) for column in emission_grad.T]
        )
        apply_adagrad(tagger.weights, weight_sq_grads, *features.gradient(word_grad))
        apply_adagrad(
            tagger.transitions, transition_sq_grads, slice(None), transition_grad
        )


def _iter_training_batches(
    runs: TokenizedTexts, labels: np.ndarray, settings: TrainingSettings
) -> Iterator[tuple[TokenizedTexts, np.ndarray]]:
    """Yield one mini-batch per step: sequences of randomly sampled runs and their word labels."""
    rng = np.random.default_rng(settings.seed)
    offsets = runs.offsets
    for _ in range(max(_MIN_STEPS, settings.epochs * len(labels) // _RUNS_PER_STEP)):
        run_ids = rng.integers(len(labels), size=_RUNS_PER_STEP)
        lengths = runs.counts[run_ids]
        vocab_ids, codes = np.unique(
            runs.codes[concat_ranges(offsets[run_ids], lengths)], return_inverse=True
        )
        sequence_lengths = lengths.reshape(-1, _RUNS_PER_CHAIN).sum(axis=1)
        sequences = TokenizedTexts(
            runs.vocabulary.take(vocab_ids), codes, sequence_lengths
        )
        yield sequences, labels[run_ids].repeat(lengths)
