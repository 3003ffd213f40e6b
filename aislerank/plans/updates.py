"""Incrementally updated tables that recompute only the rows affected by new data.

`bucket_count` is the number of buckets in each of a store's tables; see `BucketedTable`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from aislerank.execution import (
    MeasuredFrame,
    checkpoint,
    run_in_parallel,
    materialize,
    materialize_partitioned,
    estimate_num_partitions,
)
from aislerank.model.factor_model import FactorModel
from aislerank.model.ranking import Ranker
from aislerank.operators import attribution
from aislerank.operators.events import IS_CLICK, IS_PURCHASE
from aislerank.settings import LIST_LENGTH
from aislerank.sources.bucketed import BucketedTable, KeyedTable

_USER_KEYS = ["user_id"]
_PAIR_KEYS = ["user_id", "product_id"]
_DAILY_KEYS = [*_PAIR_KEYS, "dt", "log_kind"]


class ProfileStore:
    """Maintains one profile per user in `table`."""

    def __init__(
        self, spark: SparkSession, path: str, bucket_count: int | None = None
    ) -> None:
        self.table = KeyedTable(spark, path, _USER_KEYS, bucket_count=bucket_count)

    def merge(self, users: DataFrame) -> None:
        """Upsert profiles by `user_id`, deduplicating the input by max `(age_range, gender)`."""
        profiles = (
            users.where("user_id IS NOT NULL")
            .groupBy("user_id")
            .agg(expr("max(struct(age_range, gender)) AS profile"))
        )
        self.table.merge(profiles.select("user_id", "profile.*"))


class ConversionStore:
    """Maintains conversions in `table` for all merged events, including late-arriving ones.

    A late purchase can reattribute clicks from a stored conversion, so `days` retains each day's
    first click and purchase, and attribution is rerun for user-product pairs with new events.
    Both tables are bucketed by user and product to spread a hot user across all buckets, and
    partitioned by month so that a merge rewrites only the affected months. New daily rows are
    appended; existing ones are replaced only if an earlier event arrives for the same day.
    """

    def __init__(
        self, spark: SparkSession, path: str, bucket_count: int | None = None
    ) -> None:
        self.spark, self.path = spark, path
        keys = [*_PAIR_KEYS, "dt_purchase"]
        self.table = KeyedTable(
            spark,
            f"{path}/conversions",
            keys,
            _PAIR_KEYS,
            bucket_count,
            by_month="dt_purchase",
        )
        self.days = BucketedTable(
            spark, f"{path}/days", _PAIR_KEYS, bucket_count, by_month="dt"
        )

    def merge(self, events: DataFrame, batch_id: int | None = None) -> None:
        """Merge outlier-filtered events. Idempotent; a retry completes a partial merge.

        Same-day duplicates are ordered by `file_name` (nulls first), then `seq`.
        """
        first_events = _first_daily_events_per_file(events)
        if self.days.newest():
            self._update(first_events, batch_id)
        else:
            self._start(
                (
                    _earliest_per_day(first_events)
                    if "file_name" in events.columns
                    else first_events
                ),
                batch_id,
            )

    def _start(self, first_events: DataFrame, batch_id: int | None) -> None:
        daily = materialize_partitioned(self.days.dealt(first_events))
        new_rows = daily.frame.drop("bucket")
        purchase_keys = new_rows.where(IS_PURCHASE).select(_PAIR_KEYS)
        run_in_parallel(
            self.spark,
            lambda: self.days.replace(
                new_rows.select(_DAILY_KEYS).limit(0), new_rows, batch_id, is_dealt=True
            ),
            lambda: self.table.merge(
                _compute_conversions(daily, ["bucket"]),
                batch_id,
                replacing=purchase_keys,
            ),
        )

    def _update(self, first_events: DataFrame, batch_id: int | None) -> None:
        """Update conversions from the earliest new event date on; older ones cannot change."""
        new_events = materialize(first_events, since="string(date(min(dt)))")
        since = new_events.metrics["since"]
        daily = materialize_partitioned(self._with_stored_days(new_events))
        new_rows = daily.frame.where("is_new").drop("is_new", "was_stored")
        updated_rows = daily.frame.where("is_new AND was_stored")
        purchase_keys = (
            daily.frame.where(IS_PURCHASE).where(col("dt") >= since).select(_PAIR_KEYS)
        )
        date_filter = col("dt_purchase") >= since
        run_in_parallel(
            self.spark,
            lambda: self.days.replace(
                updated_rows.select(_DAILY_KEYS), new_rows, batch_id
            ),
            lambda: self.table.merge(
                _compute_conversions(daily), batch_id, purchase_keys, date_filter
            ),
        )

    def _with_stored_days(self, new_events: MeasuredFrame) -> DataFrame:
        """Return all daily rows for the new events' user-product pairs, partitioned by pair.

        `is_new` flags rows where a new event is now the day's first, and `was_stored` flags keys
        already in `days`. For a replayed event, the stored copy takes precedence.
        """
        stored = self.days.lookup(new_events.frame.select(_PAIR_KEYS)).withColumn(
            "is_new", lit(False)
        )
        combined = new_events.frame.withColumn("is_new", lit(True)).unionByName(stored)
        by_pair = combined.repartition(
            estimate_num_partitions(self.spark, new_events.size), *_PAIR_KEYS
        )
        return _earliest_per_day(by_pair, expr("any(NOT is_new) AS was_stored"))


def _compute_conversions(
    daily: MeasuredFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute conversions, repartitioning only if the input size requires more partitions.

    The input must be partitioned by user and product, or by `partition_cols`. Each pair has one
    event per log kind and day, so no tie-break ordering is needed.
    """
    num_partitions = estimate_num_partitions(daily.frame.sparkSession, daily.size)
    if num_partitions <= daily.frame.rdd.getNumPartitions():
        return attribution.conversions(
            daily.frame, order=None, within=partition_cols
        ).drop(*partition_cols)
    return attribution.conversions(
        daily.frame.repartition(num_partitions, *_PAIR_KEYS), order=None
    )


def _first_daily_events_per_file(events: DataFrame) -> DataFrame:
    """Return the first event per daily key and file. A numeric ordering key avoids a sort."""
    if "file_name" not in events.columns:
        events = events.selectExpr("*", "string(NULL) AS file_name")
    by_file = attribution.filter_attributable(events).groupBy(*_DAILY_KEYS, "file_name")
    return by_file.agg(expr("min(seq) AS seq"), expr("min_by(measure, seq) AS measure"))


def _earliest_per_day(first_events: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the first row per daily key, along with any `aggregates`.

    Rows are ordered by `file_name`, `seq`, then the remaining columns.
    """
    first_row = F.min(struct(*first_events.drop(*_DAILY_KEYS).columns)).alias("first")
    return (
        first_events.groupBy(_DAILY_KEYS)
        .agg(first_row, *aggregates)
        .select("*", "first.*")
        .drop("first")
    )


class RecommendationStore:
    """Maintains a recommendation list per user in `table`, using a fixed model.

    A user's first click and last purchase determine whether they converted on a product. These
    events are stored in `decisive` and the ranked users' vectors in `factors`, so a refresh reads
    only the new events and their users' buckets.
    """

    def __init__(
        self,
        model: FactorModel,
        path: str,
        list_length: int = LIST_LENGTH,
        bucket_count: int | None = None,
    ) -> None:
        self.spark = model.subjects.sparkSession
        self.ranker = Ranker(model)
        self.list_length = list_length
        self.table = KeyedTable(
            self.spark, f"{path}/lists", _USER_KEYS, bucket_count=bucket_count
        )
        self.decisive = BucketedTable(
            self.spark, f"{path}/decisive", _USER_KEYS, bucket_count
        )
        self.factors = BucketedTable(
            self.spark, f"{path}/factors", _USER_KEYS, bucket_count
        )

    def rank(self, users: DataFrame, events: DataFrame) -> None:
        """Store recommendations for the `users` in the model, excluding their conversions."""
        user_factors = checkpoint(self.ranker.model.for_subjects(users).subjects)
        run_in_parallel(
            self.spark,
            lambda: self.factors.replace(user_factors.select(_USER_KEYS), user_factors),
            lambda: self._take_in(events),
        )
        self._store_lists(user_factors)

    def refresh(self, new_events: DataFrame) -> None:
        """Update the recommendations with new events. Idempotent.

        A list changes only if its user converts on a recommended product, so only users with a
        new event on such a product are re-ranked.
        """
        updated_pairs = self._take_in(new_events)
        recommendations = self.table.lookup(updated_pairs.select(_USER_KEYS))
        recommended_pairs = recommendations.selectExpr(
            "user_id", "explode(recommendation) AS product_id"
        )
        affected_users = recommended_pairs.join(
            updated_pairs, _PAIR_KEYS, "left_semi"
        ).select(_USER_KEYS)
        self._store_lists(checkpoint(self.factors.lookup(affected_users)))

    def _take_in(self, events: DataFrame) -> DataFrame:
        """Upsert first clicks and last purchases, and return the affected user-product pairs."""
        boundary_events = checkpoint(_first_click_and_last_purchase(events))
        updated_pairs = boundary_events.select(_PAIR_KEYS)
        if self.decisive.newest():
            boundary_events = _first_click_and_last_purchase(
                boundary_events.unionByName(self.decisive.lookup(updated_pairs))
            )
        self.decisive.replace(updated_pairs, boundary_events)
        return updated_pairs

    def _store_lists(self, user_factors: DataFrame) -> None:
        seen = attribution.converted_pairs(
            self.decisive.lookup(user_factors.select(_USER_KEYS))
        )
        self.table.merge(
            self.ranker.top_k_unseen(user_factors, seen, self.list_length).drop(
                "scores"
            )
        )


def _first_click_and_last_purchase(events: DataFrame) -> DataFrame:
    """Return the first click date and last purchase date for each user-product pair."""
    by_log_kind = attribution.filter_attributable(events).groupBy(
        *_PAIR_KEYS, "log_kind"
    )
    return by_log_kind.agg(expr(f"if({IS_CLICK}, min(dt), max(dt)) AS dt"))


class DailyActivityStore:
    """Holds daily totals per cohort in `table`, updated by a streaming query."""

    def __init__(self, spark: SparkSession, path: str, bucket_count: int = 8) -> None:
        self.path = path
        self.table = KeyedTable(
            spark, f"{path}/totals", ["cohort", "dt"], ["dt"], bucket_count
        )
