import pytest

from aislerank.operators.cohorts import CohortEncoder, repeat_rows, with_labels
from tests.support import frame, rows


def test_age_band_is_independent_of_other_age_ranges(spark):
    age_ranges = ["15-19", "45-49", "60-64", "25~29"]
    profiles = frame(
        spark, [(i, age, "F") for i, age in enumerate(age_ranges)], "user_profiles"
    )
    bands = [band for _, band in rows(with_labels(profiles), "user_id", "age_band")]
    assert bands == ["-19", "40-49", "609", "109"]


@pytest.mark.parametrize("most_inline", [64, 0])
def test_cohort_keys_are_unambiguous_and_null_for_unseen_labels(spark, most_inline):
    users = [(i, "20-24", f"g{i:02d}") for i in range(12)] + [(12, "-14", "g00")]
    encoder = CohortEncoder(frame(spark, users, "user_profiles"), most_inline)
    targets = [
        (1, "25-29", "g11"),
        (2, "15-19", "g01"),
        (3, "20-24", "X"),
        (4, "70-", "g00"),
    ]
    assigned_df = encoder.assign(frame(spark, targets, "user_profiles"))
    assert rows(assigned_df, "user_id", "cohort") == [
        (1, "1_11"),
        (2, "0_1"),
        (3, None),
        (4, None),
    ]


def test_rows_are_repeated_in_steps(spark):
    counts_df = frame(spark, [(1,), (3,), (4,), (10,)], "times bigint")
    result = repeat_rows(counts_df, "times", step=3).groupBy("times").count()
    assert rows(result) == [(1, 1), (3, 3), (4, 4), (10, 10)]
