"""Tokenize batches of texts with dictionary encoding, so each distinct word is processed once."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from aislerank.llm.batches import sizes_to_offsets, concat_ranges

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The seed of Spark's `xxhash64`, so that Python tasks and SQL expressions produce the same hashes.
HASH_SEED = 42


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch's words in order, as `codes` into `vocabulary`, with per-text word `counts`."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def from_lists(cls, word_lists: pa.Array) -> TokenizedTexts:
        encoded = word_lists.flatten().dictionary_encode()
        counts = pc.list_value_length(word_lists).fill_null(0)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts.to_numpy())

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Split on ASCII whitespace. A null or blank text has no words."""
        trimmed = pc.ascii_trim_whitespace(texts)
        blanks_as_null = pc.if_else(
            pc.equal(pc.binary_length(trimmed), 0), None, trimmed
        )
        return cls.from_lists(pc.ascii_split_whitespace(blanks_as_null))

    @classmethod
    def normalized(cls, texts: pa.Array, separator_pattern: str) -> TokenizedTexts:
        """Lowercase the texts and split on whitespace and matches of `separator_pattern`."""
        tokens = cls.split(texts)
        normalized_vocab = pc.replace_substring_regex(
            pc.utf8_lower(tokens.vocabulary), separator_pattern, " "
        )
        subtokens = cls.split(normalized_vocab)
        sizes = subtokens.counts[tokens.codes]
        codes = subtokens.codes[concat_ranges(subtokens.offsets[tokens.codes], sizes)]
        return cls(
            subtokens.vocabulary,
            codes,
            np.diff(sizes_to_offsets(sizes)[tokens.offsets]),
        )

    @property
    def offsets(self) -> np.ndarray:
        """The start offset of each text in `codes`, followed by the final end offset."""
        return sizes_to_offsets(self.counts)

    def hashes(self) -> np.ndarray:
        """Return the signed 64-bit hash of every word, in order."""
        return hash_texts(self.vocabulary)[self.codes]


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 bytes of each text, with empty bytes for nulls."""
    return texts.fill_null("").cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Hash each text, matching Spark's `xxhash64`."""
    digests = map(xxh64_intdigest, as_bytes(texts), repeat(HASH_SEED))
    return np.fromiter(digests, np.uint64, len(texts)).view(np.int64)
