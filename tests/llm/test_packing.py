import random
from collections import Counter
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislerank.llm import packing, queries, recipe
from aislerank.llm.packing import (
    Vocabulary,
    as_matrix,
    pack_documents,
    unpack_documents,
)
from tests.llm import corpora
from tests.llm.corpora import TEXT_SCHEMA, prose
from tests.support import assert_rows, frame, rows, get_sample_folder


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(recipe.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def encoders(vocabulary):
    return packing.WordEncoder(vocabulary), vocabulary.encoding()


@settings(deadline=None, max_examples=100)
@given(
    st.integers(1, 17).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_best_fit_assigns_each_segment_to_fullest_sequence_that_fits(case):
    capacity, sizes = case
    free_space = []
    for size, sequence_id in zip(sizes, packing.pack_best_fit(sizes, capacity)):
        candidates = [space for space in free_space if space >= size]
        if not candidates:
            free_space.append(capacity)
        assert free_space[sequence_id] == min(candidates, default=capacity)
        free_space[sequence_id] -= size


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("  \n\t\xa0\u2003\x1c\x85'sa1é.\U0001f600"), min_size=1, max_size=4
    )
)
def test_word_encoder_matches_full_text_encoding(encoders, texts):
    word_encoder, encoding = encoders
    for text, ids in zip(
        texts, word_encoder.documents([text.encode() for text in texts]), strict=True
    ):
        expected = [*encoding.encode_ordinary(text), 50256]
        assert as_matrix([ids], len(expected)).tolist() == [expected]


@pytest.mark.parametrize(
    "script", ["comma-separated", "unspaced prose", "letters only"]
)
def test_word_encoder_matches_tokeniser_on_long_texts_without_spaces(encoders, script):
    word_encoder, encoding = encoders
    text = {
        "comma-separated": prose(0, 90_000).replace(" ", ",").replace("ni,", "\n\n"),
        "unspaced prose": "".join(
            random.Random(0).choices("天地人山川日月，。", k=600_000)
        ),
        "letters only": prose(0, 30_000).replace(" ", ""),
    }[script]
    [ids] = word_encoder.documents([text.encode()])
    assert len(text) > 200_000
    assert as_matrix([ids], len(ids) // 2)[0, :-1].tolist() == encoding.encode_ordinary(
        text
    )


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        Vocabulary.load(recipe.VOCABULARY_FILE)


def test_pool_packing_matches_reference_best_fit_decreasing(spark, vocabulary):
    texts = [prose(n, n * 7 % 53) for n in range(150)]
    encoding, expected = vocabulary.encoding(), []
    lengths = [len(encoding.encode_ordinary(text)) + 1 for text in texts]
    sizes = [
        min(64, length - start) for length in lengths for start in range(0, length, 64)
    ]
    for size in sorted(sizes, reverse=True):
        # Break ties on free space by choosing the most recently updated sequence.
        candidates = [
            n for n, sequence in enumerate(expected) if sum(sequence) + size <= 64
        ]
        best_fit = (
            expected.pop(max(candidates, key=lambda n: (sum(expected[n]), n)))
            if candidates
            else []
        )
        expected.append([*best_fit, size])
    packed = pack_documents(
        frame(spark, enumerate(texts), TEXT_SCHEMA), vocabulary, length=64
    ).collect()
    actual = [
        [end - start for start, end in pairwise(row.cu_seqlens)] for row in packed
    ]
    assert sorted(actual) == sorted(expected)


def test_whitespace_run_exceeding_tokeniser_limit_is_encoded_losslessly(encoders):
    word_encoder, encoding = encoders
    text = f"a{' ' * 1_200_000}\u6f22 b"
    [ids] = word_encoder.documents([text.encode()])
    assert encoding.decode(as_matrix([ids], len(ids) // 2)[0, :-1].tolist()) == text


def test_input_ids_segment_boundaries_and_position_ids_are_consistent(
    spark, vocabulary
):
    documents_df = frame(spark, [(n, prose(n, n)) for n in range(60)], TEXT_SCHEMA)
    sequences = pack_documents(
        documents_df, vocabulary, length=64, pool_bytes=5000
    ).collect()
    ids = as_matrix([row.input_ids for row in sequences], 64)
    positions = as_matrix([row.position_ids for row in sequences], 64)
    encoding = vocabulary.encoding()
    token_coverage = Counter()
    for row, row_ids, row_positions in zip(sequences, ids.tolist(), positions.tolist()):
        assert (row.cu_seqlens[0], row.cu_seqlens[-1]) == (0, row.n_tokens)
        assert set(row_ids[row.n_tokens :]) <= {vocabulary.end_id}
        for (doc_id, _, segment_index), (start, end) in zip(
            row.segments, pairwise(row.cu_seqlens)
        ):
            tokens = [
                *encoding.encode_ordinary(prose(doc_id, doc_id)),
                vocabulary.end_id,
            ]
            assert (
                row_ids[start:end]
                == tokens[64 * segment_index : 64 * segment_index + 64]
            )
            assert row_positions[start:end] == list(range(end - start))
            token_coverage[doc_id] += (end - start) / len(tokens)
    assert token_coverage == pytest.approx(dict.fromkeys(range(60), 1))
    assert len({row[:2] for row in sequences}) == len(sequences)
    assert sum(row.n_tokens for row in sequences) > 0.95 * ids.size


def test_packing_is_independent_of_partitioning(spark, vocabulary):
    documents_df = frame(spark, [(n, prose(n % 7, 9)) for n in range(80)], TEXT_SCHEMA)
    original, repartitioned = (
        sorted(pack_documents(df, vocabulary, 100, 2000).collect())
        for df in (documents_df, documents_df.repartition(5))
    )
    assert original == repartitioned


def test_duplicate_rows_do_not_skew_pools(spark, vocabulary):
    documents_df = spark.range(2000, numPartitions=2).selectExpr(
        "7L AS doc_id", "'ka ki' AS text"
    )
    pool_totals_df = (
        pack_documents(documents_df, vocabulary, 32, 1200)
        .groupBy("pool")
        .sum("n_tokens")
    )
    token_counts = [total for _, total in pool_totals_df.collect()]
    assert max(token_counts) < 0.2 * sum(token_counts)


def test_edge_case_rows_round_trip(spark, vocabulary, tmp_path):
    packed_df = pack_documents(
        corpora.make_edge_case_df(spark), vocabulary, length=128, pool_bytes=50_000
    )
    stored_df = packing.write_packed(packed_df, str(tmp_path / "sequences"))
    expected = [
        (doc_id, text or "")
        for doc_id, text, _, _ in corpora.make_edge_case_documents()
    ]
    assert_rows(rows(unpack_documents(stored_df, vocabulary)), expected)


def test_handles_empty_input(spark, vocabulary):
    assert rows(pack_documents(frame(spark, [], TEXT_SCHEMA), vocabulary)) == []


def test_packs_sample_data_losslessly_with_minimal_padding(spark, vocabulary):
    sequences_df = queries.build_packed_sequences(spark, get_sample_folder("sf0.01"))
    expected = corpora.read_sample_rows("sf0.01", "documents", "doc_id", "text")
    assert rows(unpack_documents(sequences_df, vocabulary)) == sorted(expected)
    assert sequences_df.selectExpr("avg(n_tokens)").first()[0] > 0.99 * 2048
