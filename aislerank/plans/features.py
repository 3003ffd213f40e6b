"""Build conversions, product scores and ratings for users and cohorts from the input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from aislerank.execution import (
    MeasuredFrame,
    checkpoint,
    checkpoint_and_tidy,
    run_in_parallel,
    materialize,
)
from aislerank.operators import attribution, cohorts, ratings, routing
from aislerank.operators.events import (
    log_to_events,
    union_logs,
    aggregate_daily_events,
    drop_outliers,
)
from aislerank.operators.popularity import Popularity, product_activity
from aislerank.operators.prices import price_scores
from aislerank.settings import CLICK, COHORT_TIERS, LIMITS, PURCHASE, OutlierLimits
from aislerank.sources.schemas import (
    CLICK_LOG,
    PRODUCTS,
    PURCHASE_LOG,
    TARGET_USERS,
    USER_PROFILES,
)
from aislerank.sources.stored import SnapshotTable
from aislerank.sources.tables import TableFolder


class StoredFeatures(NamedTuple):
    conversions: DataFrame
    scores: DataFrame


@dataclass(frozen=True)
class Features:
    """Features derived from outlier-filtered events, keyed by the `subject` column."""

    events: DataFrame
    products: DataFrame
    subject: str = "user_id"

    def conversions(self) -> DataFrame:
        return attribution.conversions(self.events, self.subject)

    def scores(self) -> MeasuredFrame:
        """Return `relative_price`, `pop_rate` and `product_score` per clicked catalogue product."""
        popularity, prices = run_in_parallel(
            self.events.sparkSession,
            lambda: Popularity(product_activity(self.events, self.subject)),
            lambda: price_scores(self.products),
        )
        return materialize(
            popularity.product_scores(prices).drop("click_total", "purchase_cnt")
        )

    def purchase_ratings(self) -> DataFrame:
        """Return checkpointed ratings for each subject and scored product it converted on."""
        return self._rate(self._conversion_interactions())[0]

    def click_ratings(self) -> DataFrame:
        """Return checkpointed ratings for each subject and scored product it clicked."""
        return self._rate(self._click_interactions())[0]

    def purchase_and_click_ratings(self) -> list[DataFrame]:
        """Return both rating tables, computing the product scores only once."""
        return self._rate(self._conversion_interactions(), self._click_interactions())

    def store(self, path: str) -> StoredFeatures:
        """Write `conversions` and `product_scores` under `path`, and read them back."""
        spark = self.events.sparkSession

        def write_and_reload(name: str, df: DataFrame) -> DataFrame:
            table = SnapshotTable(spark, f"{path}/{name}")
            table.write(df)
            return table.read()

        return StoredFeatures(
            *run_in_parallel(
                spark,
                lambda: write_and_reload("conversions", self.conversions()),
                lambda: write_and_reload("product_scores", self.scores().frame),
            )
        )

    def _conversion_interactions(self) -> DataFrame:
        purchases = attribution.converted_purchases(self.events, self.subject)
        return ratings.conversion_interactions(purchases, self.subject)

    def _click_interactions(self) -> DataFrame:
        return ratings.click_interactions(self.events, self.subject)

    def _rate(self, *interactions: DataFrame) -> list[DataFrame]:
        spark = self.events.sparkSession
        aggregated = (
            ratings.interaction_totals(df, self.subject) for df in interactions
        )
        tasks = (partial(checkpoint_and_tidy, df) for df in aggregated)
        scores, *totals = run_in_parallel(spark, self.scores, *tasks)

        def build_ratings(totals_df: DataFrame) -> DataFrame:
            return checkpoint(ratings.compute_ratings(totals_df, scores, self.subject))

        return run_in_parallel(spark, *(partial(build_ratings, df) for df in totals))


class ShopDataset:
    """The five input tables, keyed by name, and the preprocessing shared by all jobs.

    Tables are loaded lazily. If `cutoff` is set, only events dated before it are used.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame] | TableFolder,
        limits: OutlierLimits = LIMITS,
        cutoff: date | None = None,
    ) -> None:
        self.tables = tables
        self.limits = limits
        self.cutoff = cutoff

    @classmethod
    def from_folder(
        cls, spark: SparkSession, path: str, limits: OutlierLimits = LIMITS
    ) -> ShopDataset:
        return cls(TableFolder(spark, path), limits)

    @cached_property
    def users(self) -> DataFrame:
        return self.tables[USER_PROFILES]

    @cached_property
    def targets(self) -> DataFrame:
        return self.tables[TARGET_USERS]

    @cached_property
    def products(self) -> DataFrame:
        return self.tables[PRODUCTS]

    @cached_property
    def raw_events(self) -> DataFrame:
        """The union of the click and purchase logs, including outliers."""
        return union_logs(self.tables[CLICK_LOG], self.tables[PURCHASE_LOG])

    @cached_property
    def events(self) -> DataFrame:
        """Click and purchase events with outliers removed; the input to all downstream steps."""
        return self._usable(self.raw_events)

    @cached_property
    def clicks(self) -> DataFrame:
        return self._usable(log_to_events(self.tables[CLICK_LOG], CLICK))

    @cached_property
    def purchases(self) -> DataFrame:
        return self._usable(log_to_events(self.tables[PURCHASE_LOG], PURCHASE))

    @cached_property
    def encoder(self) -> cohorts.CohortEncoder:
        return cohorts.CohortEncoder(self.users)

    @cached_property
    def members(self) -> MeasuredFrame:
        """Cohort memberships: one row per `user_id` and `cohort`, with its `copies` count."""
        encoder, memberships = run_in_parallel(
            self.users.sparkSession,
            lambda: self.encoder,
            lambda: materialize(cohorts.build_memberships(self.users)),
        )
        return memberships.narrowed(
            encoder.encode(memberships.frame).drop(*cohorts.LABELS)
        )

    @cached_property
    def user_features(self) -> Features:
        return Features(self.events, self.products)

    @cached_property
    def cohort_features(self) -> Features:
        """Cohort-level features.

        Scores differ from the user-level scores, which also include users without a profile.
        For a single feature table, recomputing a broadcast join is cheaper than checkpointing it.
        """
        if not self.members.is_small:
            return self._condensed_cohort_features
        return Features(
            cohorts.cohort_events(self.events, self.members), self.products, "cohort"
        )

    @cached_property
    def _condensed_cohort_features(self) -> Features:
        """Cohort features from one log scan, checkpointed at cohort, product and day grain."""
        cohort_events = cohorts.cohort_events(self.events, self.members)
        return Features(
            checkpoint_and_tidy(aggregate_daily_events(cohort_events, "cohort")),
            self.products,
            "cohort",
        )

    @cached_property
    def warm_users(self) -> MeasuredFrame:
        return routing.warm_users(self.events, self.products)

    def cold_targets(self) -> DataFrame:
        return routing.cold_targets(self.targets, self.warm_users)

    def cohort_scores(self) -> MeasuredFrame:
        """Return the scores of `cohort_features`, for jobs that need no other cohort features.

        Scores do not depend on event date or order, so the shuffle join path drops both and
        aggregates to one row per log, cohort and product, regardless of log size.
        """
        if self.members.is_small:
            return self.cohort_features.scores()
        undated_events = cohorts.cohort_events(self.events, self.members).withColumn(
            "dt", lit(None)
        )
        totals = aggregate_daily_events(undated_events, "cohort").drop(
            "dt", "seq", "measure"
        )
        return Features(checkpoint_and_tidy(totals), self.products, "cohort").scores()

    def cohort_ratings(self) -> dict[str, DataFrame]:
        """Return the rating table for each cohort tier."""
        tables = self._condensed_cohort_features.purchase_and_click_ratings()
        return dict(zip(COHORT_TIERS, tables))

    def _usable(self, events: DataFrame) -> DataFrame:
        filtered = drop_outliers(events, self.limits)
        return (
            filtered if self.cutoff is None else filtered.where(col("dt") < self.cutoff)
        )


def product_report(features: StoredFeatures) -> DataFrame:
    """Return the score and conversion totals for each product with a score or a conversion."""
    totals = features.conversions.groupBy("product_id").agg(
        expr("count(1) AS conversions"),
        expr("count(DISTINCT user_id) AS buyers"),
        expr("sum(measure_click) AS measure_click"),
        expr("sum(measure_purchase) AS measure_purchase"),
    )
    scores = features.scores.select("product_id", "product_score")
    return scores.join(totals, "product_id", "full").fillna(0, totals.columns[1:])
