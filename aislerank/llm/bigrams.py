"""Bigram extraction and counting, and joins that attach per-word statistics.

Common words are encoded by frequency rank and rare words by a negative hash. The sign of a code
therefore selects the join strategy: a broadcast join for the few common words, and a shuffle join
for the many rare ones, none of which is frequent enough to cause skew.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr

from aislerank.functions.arrays import batch_slices, to_list_array
from aislerank.llm.batches import sizes_to_offsets, iter_text_chunks
from aislerank.llm.words import TokenizedTexts, hash_texts

# Code of the end-of-text token, also used as the context of a text's first word.
END_TOKEN = 0

BIGRAM_COLUMNS = ["context", "word"]

_PAIR_KEY_EXPR = "shiftleft(context, 32) | word"

_SIGN_BIT = np.int64(-(2**63))

# Number of text chunks whose common bigrams are pre-aggregated together before the shuffle.
_CHUNKS_PER_AGGREGATION = 8


def _tokenize_and_hash(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the tokenised texts and a negative hash for each distinct word."""
    words = TokenizedTexts.split(pc.ascii_lower(texts))
    return words, hash_texts(words.vocabulary) | _SIGN_BIT


@dataclass(frozen=True)
class Tokens:
    """The `context` and `word` codes of each token, in order. `offsets` marks text boundaries."""

    context: np.ndarray
    word: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def pairs(self) -> np.ndarray:
        """Packed bigram keys, matching `pack_common_pairs` where both words are common."""
        return self.context << 32 | self.word

    def have_rare(self, cols: Sequence[str]) -> np.ndarray:
        """Return a mask of the tokens that have rare words in exactly the given columns."""
        return ((self.context < 0) == ("context" in cols)) & (
            (self.word < 0) == ("word" in cols)
        )

    def where(self, mask: np.ndarray) -> Tokens:
        rows = np.flatnonzero(mask)
        return Tokens(
            self.context[rows], self.word[rows], np.searchsorted(rows, self.offsets)
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        text_idx = np.arange(len(self.sizes))
        return np.bincount(text_idx.repeat(self.sizes), values, len(text_idx)).astype(
            values.dtype
        )

    def by_text(self) -> pa.ListArray:
        return to_list_array(
            pa.StructArray.from_arrays([self.context, self.word], BIGRAM_COLUMNS),
            self.sizes,
        )


@dataclass(frozen=True)
class WordCodebook:
    """Maps words to codes. `common` holds the end token, then the common word hashes by rank."""

    common: np.ndarray

    @classmethod
    def from_sample(
        cls, documents_df: DataFrame, common_words: int, sample_rows: int
    ) -> WordCodebook:
        """Rank the words in about `sample_rows` texts. Sampling affects only performance."""

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for words, hashes in (
                _tokenize_and_hash(chunk["text"]) for chunk in iter_text_chunks(batches)
            ):
                yield pa.record_batch(
                    {"hash": hashes, "count": np.bincount(words.codes)}
                )

        fraction = min(1.0, sample_rows / max(1, documents_df.count()))
        top_words_df = (
            documents_df.select("text")
            .sample(fraction, seed=0)
            .mapInArrow(count_words, "hash bigint, count bigint")
            .groupBy("hash")
            .agg(F.sum("count").alias("count"))
            .where("count > 1")
            .orderBy(desc("count"), "hash")
            .limit(common_words)
        )
        return cls(np.append(END_TOKEN, top_words_df.toArrow()["hash"].to_numpy()))

    def hashes(self, codes: pa.ChunkedArray) -> np.ndarray:
        """Map codes back to word hashes, which do not depend on which words are common."""
        codes = codes.to_numpy()
        return np.where(codes < 0, codes, self.common.take(codes, mode="clip"))

    def tokens(self, texts: pa.Array) -> Tokens:
        """Encode each text as word codes followed by the end token. A null text has no words."""
        words, hashes = _tokenize_and_hash(texts)
        ranks = (
            pc.index_in(hashes, value_set=pa.array(self.common))
            .fill_null(-1)
            .to_numpy()
        )
        codes = np.where(ranks < 0, hashes, ranks)[words.codes]
        offsets = words.offsets
        context, word = (
            np.insert(codes, idx, END_TOKEN) for idx in (offsets[:-1], offsets[1:])
        )
        return Tokens(context, word, sizes_to_offsets(words.counts + 1))


def count_bigrams(texts_df: DataFrame, codebook: WordCodebook) -> DataFrame:
    """Return the `count` of each (`context`, `word`) bigram in the `text` column.

    Most bigrams in a task are distinct, so map-side aggregation would need a large hash table and
    save little. Only bigrams of two common words, which do repeat, are pre-aggregated; the rest are
    counted after the shuffle. Those are partitioned by their first rare word, so a later sum by
    word sees few rare words per task. Bigrams of two common words are spread over all partitions.
    """

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [*BIGRAM_COLUMNS, "count"]
        for chunks in batched(iter_text_chunks(batches), _CHUNKS_PER_AGGREGATION):
            pairs = []
            for tokens in (codebook.tokens(chunk["text"]) for chunk in chunks):
                common_mask = tokens.have_rare([])
                pairs.append(tokens.pairs[common_mask])
                rare = tokens.where(~common_mask)
                yield pa.record_batch(
                    [rare.context, rare.word, np.ones_like(rare.word)], columns
                )
            pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
            for rows in batch_slices(len(pairs), len(columns)):
                ranks = pairs[rows] >> 32, pairs[rows] & (2**32 - 1)
                yield pa.record_batch([*ranks, counts[rows]], columns)

    partial_df = texts_df.mapInArrow(
        pre_aggregate, "context bigint, word bigint, count bigint"
    )
    partition_key = expr(
        f"CASE WHEN context < 0 THEN context WHEN word < 0 THEN word ELSE {_PAIR_KEY_EXPR} END"
    )
    counts_df = (
        partial_df.repartition(partition_key)
        .groupBy(partition_key, *BIGRAM_COLUMNS)
        .agg(F.sum("count").alias("count"))
    )
    return counts_df.select(*BIGRAM_COLUMNS, "count")


def sort_for_data_skipping(bigrams_df: DataFrame) -> DataFrame:
    """Sort bigram counts within partitions to enable data skipping once they are written.

    Scans for single or repeated bigrams, or for common or rare words, can skip non-matching pages,
    and rows are clustered by word for later aggregation. A single numeric key sorts fastest.
    """
    category_sql = (
        "if(count > 1, 4L, 0L) + if(word < 0, 2L, 0L) + if(context < 0, 1L, 0L)"
    )
    word_sql = f"if(word < 0 AND context >= 0, word, context) & {2**21 - 1}"
    return bigrams_df.sortWithinPartitions(
        expr(f"shiftleft({category_sql}, 21) | ({word_sql})")
    )


def is_common(code_col: str, common: bool = True) -> Column:
    return col(code_col) >= 0 if common else col(code_col) < 0


def pack_common_pairs(bigrams_df: DataFrame) -> DataFrame:
    """Keep bigrams of two common words and pack their ranks into `pair`, the cheapest join key."""
    common_df = bigrams_df.where(is_common("context") & is_common("word"))
    return common_df.withColumn("pair", expr(_PAIR_KEY_EXPR)).drop(*BIGRAM_COLUMNS)


def unpack_pairs(df: DataFrame) -> DataFrame:
    """Add `context` and `word` columns unpacked from `pair`."""
    return df.selectExpr(
        "*", "shiftright(pair, 32) AS context", f"pair & {2**32 - 1} AS word"
    )


def join_word_stats(df: DataFrame, stats_df: DataFrame, common: bool) -> DataFrame:
    """Left-join on the first column of `stats_df`. Keys in `df` must be all common or all rare."""
    key = stats_df.columns[0]
    lookup_df = stats_df.where(is_common(key, common))
    return df.join(
        broadcast(lookup_df) if common else lookup_df.hint("shuffle_hash"), key, "left"
    )


def lookup_word_stats(df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Apply `join_word_stats` to both common and rare words. `df` must be cheap to scan twice."""
    common_df, rare_df = (
        join_word_stats(
            df.where(is_common(stats_df.columns[0], common)), stats_df, common
        )
        for common in (True, False)
    )
    return common_df.unionByName(rare_df)
