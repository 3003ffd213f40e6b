"""Data quality checks that count input rows the jobs would drop, duplicate or misinterpret."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, expr, lit

from aislerank.functions.demographics import UNKNOWN_AGE_BAND, age_band, is_stated
from aislerank.functions.scoring import finite_or_null
from aislerank.settings import LIMITS, OutlierLimits
from aislerank.sources.schemas import (
    CLICK_LOG,
    PRODUCTS,
    PURCHASE_LOG,
    TARGET_USERS,
    USER_PROFILES,
)


def validate_inputs(
    inputs: Mapping[str, DataFrame], limits: OutlierLimits = LIMITS
) -> DataFrame:
    """Return `failed_rows` and `total_rows` for each applicable check on the five input tables."""
    users = inputs[USER_PROFILES]
    products = inputs[PRODUCTS]
    reports = {
        USER_PROFILES: _check_people(users),
        TARGET_USERS: _check_people(inputs[TARGET_USERS]),
        PRODUCTS: _check_products(products),
        CLICK_LOG: _check_log(inputs[CLICK_LOG], limits.click, users, products),
        PURCHASE_LOG: _check_log(
            inputs[PURCHASE_LOG], limits.purchase, users, products
        ),
    }
    tagged = (
        report.selectExpr(f"'{name}' AS input_name", "*")
        for name, report in reports.items()
    )
    return reduce(DataFrame.unionByName, tagged)


def _check_people(users: DataFrame) -> DataFrame:
    has_invalid_age = is_stated("age_range") & (age_band() == UNKNOWN_AGE_BAND)
    return _check_dimension(users, "user_id", {"bad_age": has_invalid_age})


def _check_products(products: DataFrame) -> DataFrame:
    checks = {
        "missing_category": expr("coalesce(category, '') = ''"),
        "bad_price": coalesce(finite_or_null(col("price")), lit(0.0)) <= 0,
    }
    return _check_dimension(products, "product_id", checks)


def _check_dimension(
    dimension: DataFrame, key: str, row_checks: Mapping[str, Column]
) -> DataFrame:
    checks = {"missing_id": col(key).isNull(), **row_checks}
    duplicate_count_expr = (
        f"if({key} IS NOT NULL AND row_count > 1, row_count, 0) AS repeated_id"
    )
    counts_by_id = _count_failures_per_id(dimension, key, checks).selectExpr(
        "*", duplicate_count_expr
    )
    return _summarize_checks(counts_by_id, [*checks, "repeated_id"])


def _check_log(
    log: DataFrame, limit: int, users: DataFrame, products: DataFrame
) -> DataFrame:
    checks = {
        "missing_id": expr("user_id IS NULL OR product_id IS NULL"),
        "missing_date": expr("dt IS NULL"),
        "bad_measure": expr(f"measure IS NULL OR measure < 1 OR measure >= {limit}"),
    }
    user_counts = _with_unknown_id_count(
        _count_failures_per_id(log, "user_id", checks), users, "user"
    )
    product_counts = _with_unknown_id_count(
        _count_failures_per_id(log, "product_id", {}), products, "product"
    )
    return _summarize_checks(user_counts, [*checks, "unknown_user"]).unionByName(
        _summarize_checks(product_counts, ["unknown_product"])
    )


def _count_failures_per_id(
    df: DataFrame, key: str, checks: Mapping[str, Column]
) -> DataFrame:
    """Count rows and check failures per id, reducing hot keys to one row before any join."""
    failure_counts = (
        count_if(condition).alias(name) for name, condition in checks.items()
    )
    return df.groupBy(key).agg(expr("count(1) AS row_count"), *failure_counts)


def _with_unknown_id_count(
    counts_by_id: DataFrame, dimension: DataFrame, entity: str
) -> DataFrame:
    key = f"{entity}_id"
    known_ids = dimension.selectExpr(key, "true AS is_known").distinct()
    unknown_count_expr = (
        f"if({key} IS NULL OR is_known, 0, row_count) AS unknown_{entity}"
    )
    return counts_by_id.join(known_ids, key, "left").selectExpr("*", unknown_count_expr)


def _summarize_checks(counts_by_id: DataFrame, check_names: list[str]) -> DataFrame:
    sum_exprs = (
        f"coalesce(sum({name}), 0) AS {name}" for name in (*check_names, "row_count")
    )
    return (
        counts_by_id.selectExpr(*sum_exprs)
        .unpivot("row_count", check_names, "check_name", "failed_rows")
        .selectExpr("check_name", "failed_rows", "row_count AS total_rows")
    )
