"""Small test corpora. All words, languages and conversations are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame, get_sample_folder

TEXT_SCHEMA = "doc_id bigint, text string"
DOCUMENT_SCHEMA = f"{TEXT_SCHEMA}, lang string, source string"

SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni".split(),
    "bb": "bör wel zen dro sch ler mö".split(),
    "cc": "жа лу до ми ре со ви".split(),
}

# Column names that the operators use internally, plus some that are tricky to quote.
CONFLICTING_COLUMNS = (
    "row record count draw range salt path words shingles fingerprint item pool part size n a.b"
    " Score Shard slot epoch kept spans"
).split()


def prose(seed: int, words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5))) for _ in range(words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return rows with nulls in each column, empty and very long texts, and duplicate texts and rows."""
    return [
        (1, None, "aa", "s1"),
        (2, "", None, "s1"),
        (3, " \t\r\n\x0b\x0c", "aa", None),
        (4, "Ka", "aa", "s1"),
        (5, "ÖL\xa0Wel \U0001f600\x00 İ\x1c", "bb", "s2"),
        (6, prose(1, 60), "aa", "s1"),
        (6, prose(1, 60), "aa", "s1"),
        (-7, prose(1, 60), "aa", "s2"),
        (2**62, prose(2, 30_000, "bb"), "bb", "s2"),
        (9, "12 + 30 = 42", "aa", "s1"),
        (None, prose(3, 70, "cc"), "cc", "s1"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_edge_case_df(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(
        frame(spark, make_edge_case_documents(), DOCUMENT_SCHEMA)
    )


def assert_passed_through(result_df: DataFrame, added_cols: set[str]) -> None:
    """Assert that each conflicting column appears once, unchanged unless it is in `added_cols`."""
    columns = [name.lower() for name in result_df.columns]
    assert len(columns) == len(set(columns)) and added_cols <= set(columns)
    row = result_df.first()
    assert all(
        row[name] == "extra"
        for name in CONFLICTING_COLUMNS
        if name.lower() not in added_cols
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def read_sample_rows(scale: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        f"{get_sample_folder(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def assert_no_python_udfs_or_cross_joins(df: DataFrame, capsys) -> None:
    df.explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
