import re

import pytest

import corpus_pipeline
from aislerank.execution import checkpoint, checkpoint_columnar, configured
from aislerank.llm.frames import exclude_doc_ids
from tests.llm import corpora
from tests.llm.corpora import DOCUMENT_SCHEMA, prose
from tests.support import (
    NO_BROADCAST_CONF,
    frame,
    rows,
    count_rows_read,
    get_sample_folder,
    measure_shuffle_bytes,
)

BENCHMARK_TEXT = prose(999, 25, "bb")


@pytest.fixture
def tables(spark, tmp_path):
    benchmark = frame(spark, [(1, BENCHMARK_TEXT)], "item_id bigint, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def ids(documents) -> set:
    return {doc_id for (doc_id,) in rows(documents, "doc_id")}


def test_each_stage_removes_only_expected_documents(spark, tables):
    langs = list(corpora.SYLLABLES) * 20
    clean_rows = [
        (n, prose(n, 900, lang), lang, f"src{n % 4}")
        for n, lang in enumerate(langs, 100)
    ]
    bad_rows = [
        (
            201,
            " ".join(prose(201, 30, lang) for lang in corpora.SYLLABLES),
            None,
            "src0",
        ),
        (202, clean_rows[0][1].upper(), "aa", "src1"),
        (203, f"{clean_rows[1][1]} wel", "bb", "src2"),
        (
            204,
            f"{prose(204, 200, 'bb')} {BENCHMARK_TEXT} {prose(205, 200, 'bb')}",
            "bb",
            "src3",
        ),
    ]
    all_rows = [*clean_rows, *bad_rows, *corpora.make_edge_case_documents()]
    documents = corpora.with_conflicting_columns(
        frame(spark, all_rows, DOCUMENT_SCHEMA)
    )
    results = []
    input_dtypes = documents.dtypes
    for _, stage in corpus_pipeline.STAGES:
        output_df = checkpoint(stage(spark, documents, tables))
        results.append(
            (ids(documents) - ids(output_df), output_df.dtypes == input_dtypes)
        )
        documents = output_df

    removed_ids, schema_unchanged = zip(*results)
    assert removed_ids[:3] == ({1, 2, 3, 9, 201}, {6, 202, 203}, {204})
    assert removed_ids[3] and not removed_ids[4]
    assert schema_unchanged == (True, True, True, True, False)
    assert (
        len(set(rows(documents, "shard", "slot")))
        == len(ids(documents))
        == documents.count()
    )


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [None, -7, 4, 5, 6, 6, 2**62]),
        ("near_duplicates", [None, -7, 1, 4, 5, 9, 2**62]),
        ("decontamination", [None, -7, 1, 2, 3, 4, 5, 6, 6, 9, 2**62]),
        ("sharding", [None, -7, 1, 2, 3, 4, 5, 6, 6, 9, 2**62]),
    ],
)
def test_single_stage_handles_edge_case_rows(spark, tables, name, kept):
    result = dict(corpus_pipeline.STAGES)[name](
        spark, corpora.make_edge_case_df(spark), tables
    )
    assert rows(result, "doc_id") == [(doc_id,) for doc_id in kept]
    corpora.assert_passed_through(
        result, {"shard", "slot"} if name == "sharding" else set()
    )


def test_mixing_stage_handles_edge_case_rows(spark, tables):
    edge_case_df = corpora.make_edge_case_df(spark)
    mixed_df = corpus_pipeline.mix_sources(spark, edge_case_df, tables)
    assert (
        ids(mixed_df) - {5} == {None, -7, 1, 4, 6, 9, 2**62}
        and mixed_df.dtypes == edge_case_df.dtypes
    )


def test_unlabelled_documents_are_budgeted_by_predicted_language(spark, tables):
    labels = {"aa": "en", "bb": "de", "cc": "fr"}
    expected = [
        (n, prose(n, 30, lang), labels[lang], "src0")
        for n, lang in enumerate([*labels] * 70)
    ]
    input_rows = [
        (n, text, lang if n % 7 else None, source) for n, text, lang, source in expected
    ]
    labelled_df = corpus_pipeline.identify_languages(
        spark, frame(spark, input_rows, DOCUMENT_SCHEMA), tables
    )
    assert rows(labelled_df) == expected
    mixed_ids = ids(corpus_pipeline.mix_sources(spark, checkpoint(labelled_df), tables))
    assert len(mixed_ids & set(range(0, 210, 7))) / 30 == pytest.approx(
        len(mixed_ids) / 210, abs=0.15
    )


def test_only_last_stage_shuffles_text_with_broadcast_disabled(spark, tables, capsys):
    input_rows = [(n, prose(n % 50, 30), "aa", f"src{n % 4}") for n in range(60)]
    documents = checkpoint_columnar(frame(spark, input_rows, DOCUMENT_SCHEMA))
    text_shuffle_counts = []
    with configured(spark, NO_BROADCAST_CONF):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, documents, tables).explain("formatted")
            exchange_inputs = re.findall(
                r"\) Exchange\nInput (.*)", capsys.readouterr().out
            )
            text_shuffle_counts.append(
                sum(bool(re.search(r"\b(text|row)#", line)) for line in exchange_inputs)
            )
    assert text_shuffle_counts == [0, 0, 0, 0, 1]


def test_exclude_doc_ids_avoids_text_shuffle_above_broadcast_threshold(spark):
    text_expr = "concat_ws('', transform(sequence(1, 8), n -> sha2(concat(id, '-', n), 512))) AS text"
    documents = checkpoint_columnar(
        spark.range(0, 30_000, 1, 40).selectExpr("id AS doc_id", text_expr)
    )
    excluded_ids_df = spark.range(0, 30_000, 2).toDF("doc_id")
    results = []

    def run_exclusion():
        results.append(exclude_doc_ids(documents, excluded_ids_df))

    with configured(spark, NO_BROADCAST_CONF):
        assert measure_shuffle_bytes(spark, run_exclusion) < 0.05 * 30_000 * 1024
        assert count_rows_read(spark, run_exclusion) < 4 * 30_000
    assert (
        ids(results[0]) == set(range(1, 30_000, 2))
        and results[0].columns == documents.columns
    )


def test_pipeline_handles_empty_input(spark, tables):
    frame(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{tables}/documents.parquet")
    result = corpus_pipeline.run(spark, tables)
    assert rows(result) == [] and result.columns[-2:] == ["shard", "slot"]


def test_language_stage_keeps_all_documents_when_none_are_labelled(spark, tables):
    unlabelled_df = frame(spark, [(1, "ka", None, None)], DOCUMENT_SCHEMA)
    assert ids(corpus_pipeline.identify_languages(spark, unlabelled_df, tables)) == {1}


def test_pipeline_deduplicates_and_decontaminates_sample(spark):
    result = rows(
        corpus_pipeline.run(spark, get_sample_folder("sf0.001")), "doc_id", "text"
    )
    input_rows = corpora.read_sample_rows("sf0.001", "documents", "doc_id", "text")
    benchmark_items = corpora.read_sample_rows("sf0.001", "benchmark", "text")
    assert set(result) <= set(input_rows) and len(result) > len(input_rows) / 2
    assert len({text for _, text in result}) == len(result)
    assert not any(item in text for (item,) in benchmark_items for _, text in result)
