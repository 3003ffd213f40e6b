"""Serve recommendations from pretrained models, using the logs to exclude seen products."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame

from aislerank.execution import (
    MeasuredFrame,
    checkpoint,
    run_in_parallel,
    materialize,
    new_scratch_path,
)
from aislerank.model.factor_model import FactorModel
from aislerank.model.ranking import Ranker, top_k_unseen
from aislerank.operators.attribution import converted_pairs
from aislerank.operators.cohorts import LABELS, with_labels
from aislerank.operators.routing import attach_recommendations, cold_targets
from aislerank.plans.features import ShopDataset
from aislerank.settings import LIST_LENGTH, NO_TIER, TIERS, USER_TIER
from aislerank.sources.bucketed import BucketedTable
from aislerank.sources.models import load_tier_ranking_model
from aislerank.sources.tables import TableFolder


class ModelServer:
    """Serves recommendations from one saved model per tier.

    The cohort models are keyed by `age_band` and `gender_label`, because cohort ids change with
    the user table. Results that do not depend on the targets are computed once and cached, so
    subsequent batches never rescan the logs.
    """

    def __init__(
        self,
        shop: ShopDataset,
        models: Mapping[str, FactorModel],
        list_length: int = LIST_LENGTH,
    ) -> None:
        self.shop = shop
        self.spark = shop.events.sparkSession
        self.models = models
        self.list_length = list_length
        self._by_user: list[BucketedTable] = []

    @classmethod
    def from_tables(
        cls, tables: TableFolder, model_tables: TableFolder | None = None
    ) -> ModelServer:
        """Create a server from saved model tables, read from the input folder by default."""
        models_by_tier = {
            tier: load_tier_ranking_model(model_tables or tables, tier)
            for tier in TIERS
        }
        return cls(ShopDataset(tables), models_by_tier)

    @cached_property
    def seen(self) -> DataFrame:
        """The products that each user has converted on."""
        return checkpoint(converted_pairs(self.shop.events))

    @cached_property
    def cohort_lists(self) -> dict[str, MeasuredFrame]:
        """The `recommendation` for every cohort in each cohort model, keyed by tier."""
        ratings = self.shop.cohort_ratings()
        tasks = (partial(self._rank_cohorts, tier, df) for tier, df in ratings.items())
        return dict(zip(ratings, run_in_parallel(self.spark, *tasks)))

    @cached_property
    def _user_ranker(self) -> Ranker:
        return Ranker(self.models[USER_TIER])

    def prepare_lookups(self, bucket_count: int | None = None) -> None:
        """Bucket factors and seen products by user, so a batch reads only the buckets it needs."""

        def write_bucketed(df: DataFrame) -> BucketedTable:
            path = new_scratch_path(self.spark, "by-user")
            table = BucketedTable(self.spark, path, ["user_id"], bucket_count)
            table.replace(df.select("user_id"), df)
            return table

        self._by_user = self._by_user or run_in_parallel(
            self.spark,
            lambda: write_bucketed(self.models[USER_TIER].subjects),
            lambda: write_bucketed(converted_pairs(self.shop.events)),
        )

    def serve(self, targets: DataFrame) -> DataFrame:
        """Add `tier` and `recommendation` to every target row, leaving other columns unchanged."""
        return self._serve_labelled(with_labels(targets)).drop(*LABELS)

    def serving_table(self, targets: DataFrame) -> DataFrame:
        """Return one row per distinct user id and cohort label pair that matches a tier."""
        labelled_targets = with_labels(targets).select("user_id", *LABELS).distinct()
        return self._serve_labelled(labelled_targets).where(f"tier != '{NO_TIER}'")

    def fan_out(self, targets: DataFrame) -> DataFrame:
        """Return cohort recommendations, where available, for target rows not in the user model."""
        labelled_targets = with_labels(targets).select("user_id", *LABELS)
        warm_user_ids = materialize(self.models[USER_TIER].subjects.select("user_id"))
        cold_users = cold_targets(labelled_targets, warm_user_ids)
        return attach_recommendations(cold_users, self.cohort_lists).where(
            f"tier != '{NO_TIER}'"
        )

    def _serve_labelled(self, targets: DataFrame) -> DataFrame:
        user_recs, cohort_recs = run_in_parallel(
            self.spark, lambda: self._personal_lists(targets), lambda: self.cohort_lists
        )
        return attach_recommendations(targets, {USER_TIER: user_recs, **cohort_recs})

    def _personal_lists(self, targets: DataFrame) -> MeasuredFrame:
        if self._by_user:
            user_factors, seen = (
                table.lookup(targets.select("user_id")) for table in self._by_user
            )
        else:
            user_factors = self.models[USER_TIER].for_subjects(targets).subjects
            seen = self.seen
        user_recs = self._user_ranker.top_k_unseen(user_factors, seen, self.list_length)
        return materialize(user_recs.drop("scores"))

    def _rank_cohorts(self, tier: str, ratings: DataFrame) -> MeasuredFrame:
        model = self.models[tier]
        cohort_labels = self.shop.encoder.encode(model.subjects.select(*LABELS))
        seen = ratings.join(cohort_labels, "cohort")
        return materialize(top_k_unseen(model, seen, self.list_length).drop("scores"))
