"""Business constants and configurable settings."""

from __future__ import annotations

from dataclasses import dataclass

# Values of the `log_kind` column.
CLICK = "click"
PURCHASE = "purchase"

# Values of the `tier` column, in fallback order.
USER_TIER = "user"
COHORT_PURCHASE_TIER = "cohort_purchase"
COHORT_CLICK_TIER = "cohort_click"
NO_TIER = "none"
COHORT_TIERS = (COHORT_PURCHASE_TIER, COHORT_CLICK_TIER)
TIERS = (USER_TIER, *COHORT_TIERS)

# Products per recommendation list, fraction of subjects in the training split, and shuffle seed.
LIST_LENGTH = 5
TRAIN_FRACTION = 0.8
SEED = 2021


@dataclass(frozen=True)
class OutlierLimits:
    """Exclusive upper bounds on `measure` per log kind. Rows at or above them are outliers."""

    click: int = 100
    purchase: int = 10


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters and stopping criteria for a matrix factorisation model.

    Training stops after `max_passes` epochs, or earlier once the relative improvement in the
    objective is at most `tolerance`. Set `tolerance` to None to disable early stopping.
    """

    factor_count: int
    max_passes: int
    penalty: float = 0.002
    tolerance: float | None = 0.0003
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.factor_count < 1 or self.max_passes < 1 or self.penalty <= 0:
            raise ValueError(
                f"factor_count, max_passes and penalty must be positive: {self}"
            )

    def is_finished(self, objectives: list[float]) -> bool:
        """Return whether training should stop, given the objective value after each epoch."""
        if len(objectives) >= self.max_passes:
            return True
        if self.tolerance is None or len(objectives) < 2:
            return False
        return objectives[-2] - objectives[-1] <= self.tolerance * objectives[-2]


LIMITS = OutlierLimits()
USER_MODEL = ModelSettings(factor_count=150, max_passes=300)
COHORT_MODEL = ModelSettings(factor_count=30, max_passes=100)


@dataclass(frozen=True)
class JobSettings:
    """Settings that, together with the inputs, determine the recommendation job's output."""

    limits: OutlierLimits = LIMITS
    user_model: ModelSettings = USER_MODEL
    cohort_model: ModelSettings = COHORT_MODEL
    list_length: int = LIST_LENGTH
    rank_with_biases: bool = False

    def model_for(self, tier: str) -> ModelSettings:
        return self.user_model if tier == USER_TIER else self.cohort_model


JOB = JobSettings()
