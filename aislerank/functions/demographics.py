"""Coarse labels for age and gender, chosen so that each combination has enough members."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

# Maps each age band to the source age ranges it covers. '609' stands for 60 and over.
AGE_BANDS = {
    "-19": ("-14", "15-19"),
    "20-29": ("20-24", "25-29"),
    "30-39": ("30-34", "35-39"),
    "40-49": ("40-44", "45-49"),
    "50-59": ("50-54", "55-59"),
    "609": ("60-64", "65-69", "70-"),
}
# Default labels for unknown age or gender, and the non-null values treated as missing.
UNKNOWN_AGE_BAND = "109"
UNKNOWN_GENDER = "3"
MISSING_VALUES = ("", "unknown")


def age_band(age_range_col: str = "age_range") -> Column:
    """Map an age range to its band. Values with no exact match get `UNKNOWN_AGE_BAND`."""
    when_clauses = " ".join(
        f"WHEN {age_range_col} IN {ranges} THEN '{band}'"
        for band, ranges in AGE_BANDS.items()
    )
    return expr(f"CASE {when_clauses} ELSE '{UNKNOWN_AGE_BAND}' END")


def is_stated(column: str) -> Column:
    """Return whether the column has a non-missing value, valid or not."""
    return expr(f"coalesce({column}, '') NOT IN {MISSING_VALUES}")


def normalize_gender(gender_col: str = "gender") -> Column:
    """Replace missing gender values with `UNKNOWN_GENDER`, leaving other values unchanged."""
    return when(is_stated(gender_col), col(gender_col)).otherwise(UNKNOWN_GENDER)
