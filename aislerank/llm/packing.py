"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

A document is split only if it is longer than a sequence, and no token is dropped. Its segments are
hash-partitioned into pools, which also shuffles the corpus. Each pool is packed by one task into
a matrix of token ids, stored as one Parquet row per sequence.
"""

from __future__ import annotations

import base64
import math
import os
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
)
from xxhash import xxh64_intdigest

from aislerank.functions.arrays import to_list_array
from aislerank.llm.batches import sizes_to_offsets, concat_ranges, iter_text_chunks
from aislerank.llm.words import as_bytes

# Pre-tokenisation pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# SPLIT_PATTERN always splits before a space followed by a visible character, so the resulting parts
# can be encoded independently. In UTF-8, whitespace starts with one of the bytes excluded here.
_IS_VISIBLE_LEAD_BYTE = ~np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

# The tokeniser overflows its stack when one match of the pattern nears a million characters.
_MAX_MATCH_LENGTH = 500_000

# Larger encoding batches have a lower proportion of distinct words.
_ENCODED_BYTES = 8 << 20
_POOLS_PER_TASK = 4

_SEGMENT_SCHEMA = "doc_id bigint, text_hash bigint, copy int, piece int, ids binary"
_SEGMENT_TYPES = {
    "doc_id": pa.int64(),
    "text_hash": pa.int64(),
    "copy": pa.int32(),
    "piece": pa.int32(),
    "ids": pa.binary(),
}
_SEQUENCE_SCHEMA = (
    "pool int, sequence int, n_tokens int, input_ids binary, position_ids binary,"
    " cu_seqlens array<int>, segments array<struct<doc_id: bigint, text_hash: bigint, piece: int>>"
)


def _select_uint_dtype(max_value: int) -> np.dtype:
    return np.dtype("<u2" if max_value < 1 << 16 else "<u4")


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. The id after the highest rank is the EOS and padding token."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, file_name: str, directory: str | None = None) -> Vocabulary:
        """Load ranks from `directory` (default: TOKENIZER_DIR). They ship to executors with the job."""
        directory = directory or os.environ.get("TOKENIZER_DIR")
        if not directory:
            raise ValueError(
                f"name the folder that holds {file_name}, or set TOKENIZER_DIR"
            )
        lines = Path(directory, file_name).read_bytes().splitlines()
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        )

    @property
    def end_id(self) -> int:
        return max(self.ranks.values()) + 1

    @property
    def id_type(self) -> np.dtype:
        return _select_uint_dtype(self.end_id)

    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )


class WordEncoder:
    """Batch encoder that runs the tokeniser once per distinct word."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._encode = vocabulary.encoding().encode_ordinary
        self._id_code = vocabulary.id_type.char
        self._end = array(self._id_code, [vocabulary.end_id]).tobytes()

    def documents(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode each UTF-8 text as token ids and append the EOS token."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = sizes_to_offsets(np.fromiter(map(len, texts), np.int64))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & _IS_VISIBLE_LEAD_BYTE[data[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(word_offsets), pa.py_buffer(data)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, *buffers
        ).dictionary_encode()
        has_long_run = np.diff(word_offsets).max(initial=0) > _MAX_MATCH_LENGTH
        encode = self._encode_in_parts if has_long_run else self._encode
        encoded = map(encode, words.dictionary.to_numpy(zero_copy_only=False))
        ids = pa.array(
            [array(self._id_code, tokens).tobytes() for tokens in encoded], pa.binary()
        )
        ids_by_text = to_list_array(
            ids.take(words.indices),
            np.diff(np.searchsorted(word_offsets, text_offsets)),
        )
        return [
            joined + self._end
            for joined in pc.binary_join(ids_by_text, b"").to_pylist()
        ]

    def _encode_in_parts(self, word: str) -> list[int]:
        """Encode a word, splitting only inside pattern matches that are too long for the tokeniser."""
        matches = (
            regex.finditer(SPLIT_PATTERN, word) if len(word) > _MAX_MATCH_LENGTH else ()
        )
        split_offsets = [
            offset
            for match in matches
            for offset in range(*match.span(), _MAX_MATCH_LENGTH)[1:]
        ]
        parts = (
            word[start:end] for start, end in pairwise([0, *split_offsets, len(word)])
        )
        return [token for part in parts for token in self._encode(part)]


class CapacityTree:
    """A segment tree that indexes open sequences by remaining capacity.

    Each node stores the largest remaining capacity of any sequence in its range, or 0 if empty.
    """

    def __init__(self, capacity: int) -> None:
        self._first_leaf = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._first_leaf)
        self._sequences: dict[int, list[int]] = defaultdict(list)

    def add(self, sequence_id: int, remaining: int) -> None:
        self._sequences[remaining].append(sequence_id)
        self._refresh(remaining)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence and return its id and remaining capacity, or None if none fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._largest[2 * node] < size)
        remaining = node - self._first_leaf
        sequence_id = self._sequences[remaining].pop()
        self._refresh(remaining)
        return sequence_id, remaining

    def _refresh(self, remaining: int) -> None:
        node = self._first_leaf + remaining
        self._largest[node] = remaining if self._sequences[remaining] else 0
        while node := node // 2:
            self._largest[node] = self._largest[2 * node + 1] or self._largest[2 * node]


def pack_best_fit(sizes: Sequence[int], capacity: int) -> list[int]:
    """Return each segment's sequence id, using best-fit bin packing in the given order."""
    tree = CapacityTree(capacity)
    assignments = []
    num_sequences = 0
    for size in sizes:
        sequence_id, remaining = tree.take_tightest(size) or (num_sequences, capacity)
        num_sequences = max(num_sequences, sequence_id + 1)
        tree.add(sequence_id, remaining - size)
        assignments.append(sequence_id)
    return assignments


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    length: int = 2048,
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Pack documents into one row per sequence of `length` tokens, keyed by `pool` and `sequence`.

    - `input_ids`: token ids, padded after `n_tokens`. Every document ends with the EOS token.
    - `position_ids`: positions that restart at 0 for each segment; 0 for padding.
    - `cu_seqlens`: cumulative segment lengths starting at 0, as attention kernels expect.
    - `segments`: each segment's `doc_id`, `text_hash` and `piece` index.

    The first two are little-endian binary and can be decoded with `as_matrix`. Each pool holds about
    `pool_bytes` of text, regardless of source skew or duplicates.

    A null or empty text is encoded as just the EOS token. Duplicate rows are each packed, and null
    ids are kept. Segments of equal size are placed in id order. Empty input produces an empty
    result, and other columns are ignored. Token ids match the tokeniser's output for texts of any
    length, except where an unbroken run of letters, digits, symbols or whitespace exceeds 500,000
    characters. Such a run is tokenised in parts, which is lossless.
    """
    if length < 1 or pool_bytes < 1:
        raise ValueError("length and pool_bytes must be positive")
    id_type = vocabulary.id_type
    end_id = vocabulary.end_id
    texts = documents.select(
        col("doc_id").cast("bigint"), coalesce("text", lit("")).alias("text")
    )
    (total_bytes,) = texts.agg(F.sum(octet_length("text") + 1)).first()
    num_pools = max(1, math.ceil((total_bytes or 0) / pool_bytes))

    def pack(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, length, id_type, end_id)

    return (
        texts.mapInArrow(
            lambda batches: _tokenize_to_segments(batches, vocabulary, length),
            _SEGMENT_SCHEMA,
        )
        .withColumn(
            "pool", pmod(F.hash("doc_id", "text_hash", "copy", "piece"), num_pools)
        )
        .repartitionById(math.ceil(num_pools / _POOLS_PER_TASK), "pool")
        .groupBy("pool")
        .applyInArrow(pack, _SEQUENCE_SCHEMA)
    )


def _tokenize_to_segments(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, length: int
) -> Iterator[pa.RecordBatch]:
    """Tokenise texts into segments. `copy` salts duplicate rows to spread them across pools."""
    encoder = WordEncoder(vocabulary)
    segment_bytes = length * vocabulary.id_type.itemsize
    copy_counts = Counter()
    for chunk in iter_text_chunks(batches, _ENCODED_BYTES):
        segments = []
        encoded = encoder.documents(as_bytes(chunk["text"]))
        for doc_id, ids in zip(chunk["doc_id"].to_pylist(), encoded):
            doc_key = doc_id, xxh64_intdigest(ids) >> 1
            copy_counts[doc_key] += 1
            for segment_index, start in enumerate(range(0, len(ids), segment_bytes)):
                segments.append(
                    (
                        *doc_key,
                        copy_counts[doc_key],
                        segment_index,
                        ids[start : start + segment_bytes],
                    )
                )
        yield pa.RecordBatch.from_struct_array(
            pa.array(segments, pa.struct(_SEGMENT_TYPES))
        )


def _pack_pool(pool: pa.Table, length: int, id_type: np.dtype, end_id: int) -> pa.Table:
    key_cols = ["doc_id", "text_hash", "piece"]
    pool = pool.append_column(
        "size", pc.divide(pc.binary_length(pool["ids"]), id_type.itemsize)
    )
    pool = pool.sort_by(
        [("size", "descending"), *((name, "ascending") for name in key_cols)]
    )
    sequence_ids = np.array(pack_best_fit(pool["size"].to_pylist(), length))
    pool = pool.take(np.argsort(sequence_ids, kind="stable"))

    sizes = pool["size"].to_numpy()
    counts = np.bincount(sequence_ids)
    token_offsets = sizes_to_offsets(sizes)
    seq_offsets = sizes_to_offsets(counts)
    n_tokens = np.diff(token_offsets[seq_offsets])
    token_mask = np.arange(length) < n_tokens[:, None]
    input_ids = np.full(token_mask.shape, end_id, id_type)
    input_ids[token_mask] = np.frombuffer(b"".join(pool["ids"].to_pylist()), id_type)
    position_ids = np.zeros(token_mask.shape, _select_uint_dtype(length - 1))
    position_ids[token_mask] = concat_ranges(np.zeros_like(sizes), sizes)
    cu_seqlens = token_offsets[concat_ranges(seq_offsets[:-1], counts + 1)] - np.repeat(
        token_offsets[seq_offsets[:-1]], counts + 1
    )
    return pa.table(
        {
            "pool": pa.repeat(pool["pool"][0], len(counts)),
            "sequence": np.arange(len(counts), dtype=np.int32),
            "n_tokens": n_tokens.astype(np.int32),
            "input_ids": [row.tobytes() for row in input_ids],
            "position_ids": [row.tobytes() for row in position_ids],
            "cu_seqlens": to_list_array(cu_seqlens.astype(np.int32), counts + 1),
            "segments": to_list_array(
                pool.select(key_cols).to_struct_array().combine_chunks(), counts
            ),
        }
    )


def write_packed(sequences: DataFrame, path: str) -> DataFrame:
    """Write packed sequences as Parquet to a new directory and read them back."""
    sequences.write.parquet(path, compression="zstd")
    return sequences.sparkSession.read.schema(sequences.schema).parquet(path)


def as_matrix(rows: Sequence[bytes], length: int) -> np.ndarray:
    """Decode one or more `input_ids` or `position_ids` values into a matrix with `length` columns."""
    return np.frombuffer(b"".join(rows), f"<u{len(rows[0]) // length}").reshape(
        -1, length
    )


def unpack_documents(sequences: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Reconstruct the `doc_id` and `text` of every packed row. Null texts become empty strings."""
    id_type = vocabulary.id_type

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocabulary.encoding()
        for batch in batches:
            ids = (
                np.frombuffer(b"".join(segments), id_type)
                for segments in batch["pieces"].to_pylist()
            )
            texts = pa.array(
                [encoding.decode(row[:-1].tolist()) for row in ids], pa.string()
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    start, end = (col("cu_seqlens")[col("pos") + n] * id_type.itemsize for n in (0, 1))
    sorted_segments = sort_array(collect_list(struct("piece", "ids")))["ids"]
    return (
        sequences.select("input_ids", "cu_seqlens", posexplode("segments"))
        .select("col.*", substring("input_ids", start + 1, end - start).alias("ids"))
        .groupBy("doc_id", "text_hash", "piece", "ids")
        .count()
        .groupBy("doc_id", "text_hash", "count")
        .agg(sorted_segments.alias("pieces"))
        .select("doc_id", "pieces", explode(sequence(lit(1), "count")))
        .mapInArrow(decode, "doc_id bigint, text string")
    )
