import csv
import gzip
import math
import random

import pytest
from py4j.protocol import Py4JJavaError

from aislerank.sources import csv_files
from tests import shops
from tests.support import assert_rows, frame, rows

RESULT_SCHEMA = "user_id bigint, tier string, recommendation array<bigint>"


def make_special_character_targets():
    """Build target user rows with synthetic notes that cover every CSV special character."""
    rng = random.Random(4)
    fragments = [*",\"'\\\n\r \t#a\uac12\U0001f381", '""', "\r\n"]
    notes = ["".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(600)]
    notes += [
        *fragments,
        "x" * 50_000,
        "null",
        "NaN",
        "\ufeff",
        "\x00",
        "a\x00b",
        "\u2028",
    ]
    targets = [
        (shops.BIG_ID + i, note[::-1], "F", note) for i, note in enumerate(notes)
    ]
    return [*targets, (None, None, None, None), (None, "age_range", "gender", "note")]


def test_round_trip_preserves_special_characters(spark, tmp_path):
    path = str(tmp_path / "targets")
    csv_files.write_csv(
        frame(spark, make_special_character_targets(), "target_users"), path
    )
    assert_rows(
        rows(csv_files.read_input(spark, "target_users", path)),
        make_special_character_targets(),
    )


def test_reads_python_csv_writer_output_unchanged(spark, tmp_path):
    paths = shops.write_csv_inputs(
        tmp_path,
        shops.make_clean_shop() | {"target_users": make_special_character_targets()},
    )
    inputs = csv_files.read_inputs(spark, paths)
    assert_rows(rows(inputs["target_users"]), make_special_character_targets())
    assert rows(inputs["click_log"]) == shops.make_clean_shop()["click_log"]


def read(spark, tmp_path, table_name, text):
    (tmp_path / "input.csv").write_text(text, encoding="utf-8", newline="")
    return csv_files.read_input(spark, table_name, str(tmp_path / "input.csv"))


def test_matches_columns_by_name_and_keeps_extra_columns_only_for_targets(
    spark, tmp_path
):
    text = "\ufeffgender,e.mail,user_id,age_range\r\nF,none,7,\r\n"
    assert rows(read(spark, tmp_path, "user_profiles", text)) == [(7, None, "F")]
    targets = read(spark, tmp_path, "target_users", text)
    assert rows(targets, "user_id", "gender", "e.mail") == [(7, "F", "none")]


def test_preserves_quoted_newlines_in_crlf_file(spark, tmp_path):
    lines = [
        "user_id,gender,age_range,note",
        '1,"a\r\nb",,"c\r\n"',
        "",
        '2,"d\n",,e ',
        "3,,,",
    ]
    targets = read(
        spark, tmp_path, "target_users", "\r\n".join([*lines, '4,,,"f,\r"', ""])
    )
    assert rows(targets, "user_id", "gender", "note") == [
        (1, "a\r\nb", "c\r\n"),
        (2, "d\n", "e "),
        (3, None, None),
        (4, None, "f,\r"),
    ]


def test_column_order_may_differ_between_files(spark, tmp_path):
    (tmp_path / "a [1].csv").write_bytes(
        b"product_id,category,price\r\n1,x,2.5\r\n3,z,nan\r\n"
    )
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(b"price,product_id,category\n4,2,y\n")
    )
    (tmp_path / "empty.csv").touch()
    products = csv_files.read_input(spark, "products", str(tmp_path))
    assert rows(products) == [(1, "x", 2.5), (2, "y", 4.0), (3, "z", None)]
    (tmp_path / "c.csv").write_bytes(b"product_id,category\n5,w\n")
    with pytest.raises(ValueError, match="same columns"):
        csv_files.read_input(spark, "products", str(tmp_path))


def test_reads_nan_and_empty_strings_as_null(spark, tmp_path):
    text = 'product_id,category,price\n1,"",NaN\n2,a,0.1\n3,a,nan\n4,a,inf\n5,a,-Infinity\n'
    assert rows(read(spark, tmp_path, "products", text)) == [
        (1, None, None),
        (2, "a", 0.1),
        (3, "a", None),
        (4, "a", math.inf),
        (5, "a", -math.inf),
    ]


def test_missing_file_or_column_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        csv_files.read_input(spark, "products", str(tmp_path / "absent.csv"))
    with pytest.raises(ValueError, match="lacks the columns price"):
        read(spark, tmp_path, "products", "product_id,category\n1,a\n")


def test_type_mismatch_raises_instead_of_returning_null(spark, tmp_path):
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read(
            spark, tmp_path, "products", "product_id,category,price\n1x,a,2\n"
        ).collect()


def read_output_rows(folder):
    parts = [
        list(csv.reader(part.read_text().splitlines()))
        for part in folder.glob("part-*")
    ]
    assert all(part[0] == ["user_id", "tier", "recommendation"] for part in parts)
    return sorted(row for part in parts for row in part[1:])


def test_overwrite_backs_up_previous_output(spark, tmp_path):
    output = tmp_path / "result"
    for result in ([(1, "user", [3])], [(1, "user", [12, 7, 30]), (2, "none", [])]):
        csv_files.write_recommendations(
            frame(spark, result, RESULT_SCHEMA), str(output)
        )
    assert read_output_rows(output) == [
        ["1", "user", "[12, 7, 30]"],
        ["2", "none", "[]"],
    ]
    [backup] = tmp_path.glob("result.replaced-*")
    assert read_output_rows(backup) == [["1", "user", "[3]"]]


def test_failed_write_preserves_previous_output(spark, tmp_path):
    output = tmp_path / "result"
    result = frame(spark, [(1, "user", [3])], RESULT_SCHEMA)
    csv_files.write_recommendations(result, str(output))
    failing_df = result.repartition(2).selectExpr(
        "*", "string(raise_error('lost ' || tier)) AS x"
    )
    with pytest.raises(Exception, match="lost user"):
        csv_files.write_recommendations(failing_df, str(output))
    assert read_output_rows(output) == [["1", "user", "[3]"]]


def test_refuses_to_overwrite_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        csv_files.write_recommendations(frame(spark, [], RESULT_SCHEMA), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_string_ids_are_quoted_in_recommendation_list(spark, tmp_path):
    result = frame(
        spark,
        [(1, "user", ["a", "b'c"])],
        RESULT_SCHEMA.replace("<bigint>", "<string>"),
    )
    csv_files.write_recommendations(result, str(tmp_path / "result"))
    assert read_output_rows(tmp_path / "result") == [["1", "user", r"['a', 'b\'c']"]]
