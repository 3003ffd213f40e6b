"""End-to-end job: build ratings, train three model tiers and rank products for every target.

Targets with their own purchase ratings are served by the user model. All others fall back to their
age and gender cohort, using the cohort purchase model if the cohort has conversions, or the cohort
click model if it only has clicks.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aislerank.execution import (
    MeasuredFrame,
    ScratchTable,
    checkpoint,
    run_in_parallel,
    map_in_parallel,
    materialize,
)
from aislerank.model.factor_model import FactorModel, IterationMetrics
from aislerank.model.fitting import fit_factors
from aislerank.model.ranking import top_k_unseen
from aislerank.model.training_set import TrainingSet
from aislerank.operators import routing
from aislerank.operators.cohorts import LABELS
from aislerank.plans.features import ShopDataset
from aislerank.plans.stages import SavedStages, UnsavedStages
from aislerank.settings import COHORT_TIERS, JOB, LIST_LENGTH, USER_TIER, JobSettings
from aislerank.sources.csv_files import (
    InputPaths,
    check_replaceable,
    read_inputs,
    write_recommendations,
)

Stages = SavedStages | UnsavedStages

# Reserved column names: the job adds these, so the input targets must not contain them.
_ADDED_COLUMNS = (*LABELS, "cohort", "tier", "list_size", "recommendation")


class TrainedTier(NamedTuple):
    """A fitted model and its training ratings, which identify each subject's seen products."""

    ratings: DataFrame
    model: FactorModel


class JobResult(NamedTuple):
    """The output rows and the training history per tier. Reused models have no history."""

    rows: DataFrame
    histories: dict[str, list[IterationMetrics]]


class Recommender:
    """Trains each tier on a shop's full history and generates recommendations for its targets.

    `histories` holds the per-iteration objective and error of each tier fitted so far.
    """

    def __init__(
        self,
        shop: ShopDataset,
        settings: JobSettings = JOB,
        stages: Stages | None = None,
    ):
        self.shop = shop
        self.spark = shop.events.sparkSession
        self.settings = settings
        self.histories: dict[str, list[IterationMetrics]] = {}
        self.stages = (stages or UnsavedStages()).made_from(shop.events, shop.products)
        self._parsed: list[ScratchTable] = []

    def __enter__(self) -> Recommender:
        return self

    def __exit__(self, *_: object) -> None:
        while self._parsed:
            self._parsed.pop().free()

    @classmethod
    def from_csv(
        cls,
        spark: SparkSession,
        paths: InputPaths,
        settings: JobSettings = JOB,
        work_path: str | None = None,
        types: Mapping[str, str] | None = None,
    ) -> Recommender:
        """Parse the five CSV exports once, so that invalid values fail the job before training.

        When used as a context manager, the recommender frees the parsed tables on exit.
        """
        inputs = read_inputs(spark, paths, types)
        conflicts = [
            name
            for name in inputs["target_users"].columns
            if name.lower() in _ADDED_COLUMNS
        ]
        if conflicts:
            raise ValueError(
                f"the targets may not have the columns {', '.join(conflicts)}"
            )
        parsed = map_in_parallel(spark, ScratchTable, inputs)
        shop = ShopDataset(
            {name: table.frame for name, table in parsed.items()}, settings.limits
        )
        recommender = cls(
            shop, settings, SavedStages(spark, work_path) if work_path else None
        )
        recommender._parsed += parsed.values()
        return recommender

    def train_user_tier(self) -> TrainedTier:
        """Build purchase ratings for all users, including non-targets, and fit the user model."""

        def build_ratings() -> dict[str, DataFrame]:
            return {USER_TIER: self.shop.user_features.purchase_ratings()}

        ratings = self.stages.tables("user_ratings", [USER_TIER], build_ratings)
        return self._train(self.stages, USER_TIER, ratings[USER_TIER], "user_id")

    def train_cohort_tiers(self) -> dict[str, TrainedTier]:
        """Train both cohort tiers. A tier with no ratings is empty and serves no targets."""
        stages = self.stages.made_from(self.shop.users)
        ratings = stages.tables(
            "cohort_ratings", COHORT_TIERS, self.shop.cohort_ratings
        )
        tasks = (
            partial(self._train, stages, tier, ratings[tier], "cohort")
            for tier in ratings
        )
        return dict(zip(ratings, run_in_parallel(self.spark, *tasks)))

    def train_for_serving(self) -> dict[str, FactorModel]:
        """Train all tiers, keying cohort models by their labels since cohort ids are not stable."""
        user_tier, cohort_tiers = run_in_parallel(
            self.spark, self.train_user_tier, self.train_cohort_tiers
        )
        labels = (
            self.shop.encoder.assign(self.shop.users)
            .select("cohort", *LABELS)
            .distinct()
        )

        def key_by_labels(model: FactorModel) -> FactorModel:
            return replace(
                model, subjects=labels.join(model.subjects, "cohort").drop("cohort")
            )

        cohort_models = {
            name: key_by_labels(tier.model) for name, tier in cohort_tiers.items()
        }
        return {USER_TIER: user_tier.model, **cohort_models}

    def recommend(self) -> DataFrame:
        """Return every target row with its `tier`, `list_size` and `recommendation`."""
        user_recs, cohort_recs = run_in_parallel(
            self.spark, self._personal_lists, self._cohort_lists
        )
        targets = self.shop.encoder.assign(self.shop.targets)
        target_recs = routing.attach_recommendations(
            targets, {USER_TIER: user_recs, **cohort_recs}
        )
        return routing.with_list_size(target_recs.drop(*LABELS, "cohort"))

    def recommend_warm(self) -> DataFrame:
        """Return personalized recommendations for each distinct target with purchase ratings."""
        return routing.with_list_size(self._personal_lists().frame)

    def recommend_cold(self) -> DataFrame:
        """Return cold-start target rows with their `cohort` and its recommendations.

        The user model is not trained.
        """
        cold_targets, cohort_recs = run_in_parallel(
            self.spark, self.shop.cold_targets, self._cohort_lists
        )
        target_recs = routing.attach_recommendations(
            self.shop.encoder.assign(cold_targets), cohort_recs
        )
        return routing.with_list_size(target_recs.drop(*LABELS))

    def recommend_from_own_clicks(self) -> DataFrame:
        """Return personalized recommendations for cold-start targets with clicks.

        The model is trained on all users' clicks.
        """

        def train_click_model() -> TrainedTier:
            training_set = TrainingSet(self.shop.user_features.click_ratings())
            fit_result = fit_factors(training_set, self.settings.cohort_model)
            return TrainedTier(training_set.ratings, fit_result.model)

        cold_targets, tier = run_in_parallel(
            self.spark, self.shop.cold_targets, train_click_model
        )
        return routing.with_list_size(self._lists(tier, cold_targets).frame)

    def _train(
        self, stages: Stages, tier: str, ratings: DataFrame, subject: str
    ) -> TrainedTier:
        settings = self.settings.model_for(tier)

        def fit_model() -> FactorModel:
            model, self.histories[tier], _ = fit_factors(
                TrainingSet(ratings, subject), settings
            )
            return model

        return TrainedTier(
            ratings, stages.made_from(settings).model(f"{tier}_model", fit_model)
        )

    def _personal_lists(self) -> MeasuredFrame:
        return self._lists(self.train_user_tier(), self.shop.targets)

    def _cohort_lists(self) -> dict[str, MeasuredFrame]:
        return map_in_parallel(self.spark, self._lists, self.train_cohort_tiers())

    def _lists(
        self, tier: TrainedTier, targets: DataFrame | None = None
    ) -> MeasuredFrame:
        model = tier.model if targets is None else tier.model.for_subjects(targets)
        k = self.settings.list_length
        with_biases = self.settings.rank_with_biases
        return materialize(
            top_k_unseen(model, tier.ratings, k, with_biases).drop("scores")
        )


def recommend_all(
    spark: SparkSession,
    paths: InputPaths,
    output_path: str,
    settings: JobSettings = JOB,
    work_path: str | None = None,
    types: Mapping[str, str] | None = None,
) -> JobResult:
    """Read the five CSV exports and write recommendations as CSV to `output_path`.

    If `work_path` is set, each completed rating table and model is saved there and reused by later
    runs with the same data and settings.
    """
    check_replaceable(spark, output_path)
    with Recommender.from_csv(spark, paths, settings, work_path, types) as recommender:
        recommendations = checkpoint(recommender.recommend())
    write_recommendations(recommendations, output_path)
    return JobResult(recommendations, recommender.histories)


def route_targets(
    shop: ShopDataset, targets: DataFrame, list_length: int = LIST_LENGTH
) -> DataFrame:
    """Add `cohort`, `tier`, `candidate_count` and `list_size` to the targets without training."""
    spark = shop.events.sparkSession

    def count_candidates(ratings: DataFrame, subject: str) -> MeasuredFrame:
        return materialize(routing.candidate_counts(ratings, subject))

    user_counts, cohort_counts = run_in_parallel(
        spark,
        lambda: count_candidates(shop.user_features.purchase_ratings(), "user_id"),
        lambda: map_in_parallel(
            spark, partial(count_candidates, subject="cohort"), shop.cohort_ratings()
        ),
    )
    targets = shop.encoder.assign(targets).drop(*LABELS)
    counts_by_tier = {USER_TIER: user_counts, **cohort_counts}
    routed = routing.join_first_matching_tier(
        targets, counts_by_tier, "candidate_count", otherwise=lit(0)
    )
    return routed.selectExpr(
        "*", f"int(least(candidate_count, {list_length})) AS list_size"
    )
