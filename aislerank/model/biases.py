"""The baseline model: a global mean and regularised biases, without latent factors."""

from __future__ import annotations

from pyspark.sql.functions import expr

from aislerank.execution import MeasuredFrame, materialize
from aislerank.functions.text import to_double_literal
from aislerank.model.factor_model import FactorModel
from aislerank.model.training_set import TrainingSet
from aislerank.settings import USER_MODEL


def fit_biases(
    training: TrainingSet, penalty: float = USER_MODEL.penalty, iterations: int = 2
) -> tuple[FactorModel, float | None]:
    """Fit the bias-only model and return it with its training RMSE (None without ratings).

    Biases start at 0. Each iteration updates product biases, then subject biases. A bias is its
    `level`, the mean residual after subtracting the other side's biases, shrunk by the penalty.
    """
    bias_expr = f"level / {to_double_literal(1 + penalty)}"
    squared_error_expr = f"rating_count * (variance + pow(level - {bias_expr}, 2))"

    def compute_residual_stats(
        entity_col: str, partner_col: str, partner_stats: MeasuredFrame
    ) -> MeasuredFrame:
        return materialize(
            training.residuals.join(partner_stats.lookup, partner_col)
            .groupBy(entity_col)
            .agg(
                expr("count(1) AS rating_count"),
                expr(f"avg(residual - {bias_expr}) AS level"),
                expr(f"var_pop(residual - {bias_expr}) AS variance"),
            ),
            rmse=f"sqrt(sum({squared_error_expr}) / sum(rating_count))",
        )

    product_stats = training.sides["product_id"]
    subject_stats = compute_residual_stats(
        training.subject, "product_id", product_stats
    )
    for _ in range(iterations - 1):
        product_stats = compute_residual_stats(
            "product_id", training.subject, subject_stats
        )
        subject_stats = compute_residual_stats(
            training.subject, "product_id", product_stats
        )
    weight_exprs = (
        "rating_count",
        f"{bias_expr} AS bias",
        "cast(array() AS array<double>) AS features",
    )
    model = FactorModel(
        training.mean,
        subject_stats.frame.selectExpr(training.subject, *weight_exprs),
        product_stats.frame.selectExpr("product_id", *weight_exprs),
    )
    return model, subject_stats.metrics["rmse"]
