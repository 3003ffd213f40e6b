"""Shared helpers for the query modules."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from aislerank.model.factor_model import FactorModel


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a `label_col` column with each one's key in `dfs`."""
    labelled_dfs = (
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def model_to_rows(model: FactorModel) -> DataFrame:
    """Return the user and product factors of a fitted user model as a single DataFrame."""
    factors_by_side = {
        "user": model.subjects.withColumnRenamed("user_id", "entity_id"),
        "product": model.products.withColumnRenamed("product_id", "entity_id"),
    }
    global_mean = lit(model.global_mean).alias("global_mean")
    factors = union_with_label("side", factors_by_side)
    return factors.select(
        "side", "entity_id", "rating_count", global_mean, "bias", "features"
    )
