"""Save and load fitted models and the four model tables used for serving."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from aislerank.execution import run_in_parallel
from aislerank.model.factor_model import CompactSubjects, FactorModel
from aislerank.model.tiled import restore_subjects
from aislerank.settings import COHORT_TIERS, TIERS, USER_TIER
from aislerank.sources import filesystem
from aislerank.sources.schemas import SCHEMAS
from aislerank.sources.stored import VersionedFolder
from aislerank.sources.tables import TableFolder


def save_model(model: FactorModel, path: str, compact: bool = False) -> None:
    """Save the global mean, biases and factors, keyed by original id, as a new version at `path`.

    With `compact`, a model whose subject weights are solved from their ratings is saved in that
    much smaller representation. `load_model` returns the same weights for both formats.
    """
    spark = model.products.sparkSession
    mean_df = spark.range(1, numPartitions=1).select(
        lit(model.global_mean).alias("global_mean")
    )
    tables = {"mean": mean_df, "products": model.products}
    if compact and model.compact.basis:
        tables |= {"histories": model.compact.rows, "basis": model.compact.basis()}
    else:
        tables["subjects"] = model.subjects

    def write_tables(folder: str) -> None:
        tasks = (
            partial(df.write.parquet, f"{folder}/{name}") for name, df in tables.items()
        )
        run_in_parallel(spark, *tasks)

    VersionedFolder(spark, path).add(write_tables)


def load_model(spark: SparkSession, path: str) -> FactorModel:
    """Load the latest model version from `path`."""
    folder = VersionedFolder(spark, path).latest()

    def read_table(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/{name}")

    def read_subjects() -> CompactSubjects:
        if filesystem.exists(spark, f"{folder}/histories"):
            return restore_subjects(read_table("histories"), read_table("basis"))
        return CompactSubjects(read_table("subjects"))

    mean_row, subjects, products_df = run_in_parallel(
        spark,
        lambda: spark.read.schema("global_mean double")
        .parquet(f"{folder}/mean")
        .first(),
        read_subjects,
        lambda: read_table("products"),
    )
    return FactorModel.from_compact(mean_row.global_mean, subjects, products_df)


def write_model_tables(models: Mapping[str, FactorModel], path: str) -> TableFolder:
    """Write one model per tier as a new version of the model tables at `path`, and open it.

    These tables require numeric ids; `save_model` supports any id type.
    """
    spark = models[USER_TIER].products.sparkSession

    def union_tiers(
        tiers: Sequence[str], get_df: Callable[[FactorModel], DataFrame]
    ) -> DataFrame:
        tier_dfs = (
            get_df(models[tier]).withColumn("tier", lit(tier)) for tier in tiers
        )
        return reduce(DataFrame.unionByName, tier_dfs)

    def summarize_model(model: FactorModel) -> DataFrame:
        count_df = model.products.selectExpr(
            "coalesce(max(size(features)), 0) AS factor_count"
        )
        return count_df.withColumn("global_mean", lit(model.global_mean))

    tables = {
        "model_tiers": union_tiers(TIERS, summarize_model),
        "user_factors": models[USER_TIER].subjects,
        "cohort_factors": union_tiers(COHORT_TIERS, lambda model: model.subjects),
        "product_factors": union_tiers(TIERS, lambda model: model.products),
    }

    def write_tables(folder: str) -> None:
        for name, df in tables.items():
            df.select(*SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")

    VersionedFolder(spark, path).add(write_tables)
    return open_model_tables(spark, path)


def open_model_tables(spark: SparkSession, path: str) -> TableFolder:
    """Open the latest version of the model tables at `path`."""
    return TableFolder(spark, VersionedFolder(spark, path).latest())


def load_tier_products(tables: TableFolder, tier: str) -> DataFrame:
    """Load a tier's products with their `bias` and `features`."""
    return _filter_by_tier(tables["product_factors"], tier)


def load_tier_ranking_model(tables: TableFolder, tier: str) -> FactorModel:
    """Load a tier's model without its global mean, which does not affect rankings."""
    is_user_tier = tier == USER_TIER
    subjects_df = (
        tables["user_factors"]
        if is_user_tier
        else _filter_by_tier(tables["cohort_factors"], tier)
    )
    return FactorModel(0.0, subjects_df, load_tier_products(tables, tier))


def load_tier_model(tables: TableFolder, tier: str) -> FactorModel:
    """Load a tier's model, including its global mean."""
    summary_row = _filter_by_tier(tables["model_tiers"], tier).first()
    if summary_row is None:
        raise LookupError(f"the model tables at {tables.path} have no tier {tier!r}")
    ranking_model = load_tier_ranking_model(tables, tier)
    return FactorModel(
        summary_row.global_mean, ranking_model.subjects, ranking_model.products
    )


def _filter_by_tier(df: DataFrame, tier: str) -> DataFrame:
    return df.where(col("tier") == tier).drop("tier")
