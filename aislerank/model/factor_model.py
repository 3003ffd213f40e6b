"""Factor model: a global mean, plus a bias and a factor vector per subject and product."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame

from aislerank.execution import measure
from aislerank.functions.text import to_double_literal

_NON_KEY_COLUMNS = ("rating_count", "bias", "features")


class CompactSubjects(NamedTuple):
    """Subject representation that minimises storage and shuffle size.

    `rows` holds each subject's keys and the data that determines its weights. `expand` replaces
    that data with the weights and preserves any columns joined on in the meantime. If `expand` has
    to solve for the weights, `basis()` returns a DataFrame of the other inputs it needs.
    """

    rows: DataFrame
    expand: Callable[[DataFrame], DataFrame] = lambda df: df
    basis: Callable[[], DataFrame] | None = None


@dataclass(frozen=True)
class FactorModel:
    """Biased matrix factorisation model.

    A prediction is `global_mean` plus both biases plus the dot product of both `features` vectors.
    `subjects` and `products` have one row per key, with the key columns, `bias` and `features`.
    Fitted models also include each key's `rating_count`.
    """

    global_mean: float
    subjects: DataFrame
    products: DataFrame
    # Excluded from __init__ so that a copy with different subjects does not inherit it.
    _compact: CompactSubjects | None = field(
        default=None, init=False, repr=False, compare=False
    )

    @classmethod
    def from_compact(
        cls, global_mean: float, subjects: CompactSubjects, products: DataFrame
    ) -> FactorModel:
        """Create a model whose compact subjects are expanded lazily on each read."""
        model = cls(global_mean, subjects.expand(subjects.rows), products)
        object.__setattr__(model, "_compact", subjects)
        return model

    @property
    def compact(self) -> CompactSubjects:
        return self._compact or CompactSubjects(self.subjects)

    @property
    def keys(self) -> list[str]:
        """The columns that identify a subject."""
        return [name for name in self.subjects.columns if name not in _NON_KEY_COLUMNS]

    def for_subjects(self, keys_df: DataFrame) -> FactorModel:
        """Return a copy of the model filtered to the subjects in `keys_df`."""
        rows = self.compact.rows.join(
            keys_df.select(self.keys).distinct(), self.keys, "left_semi"
        )
        subjects = self.compact._replace(rows=rows)
        return FactorModel.from_compact(self.global_mean, subjects, self.products)

    def with_subjects(self, new_subjects: DataFrame) -> FactorModel:
        """Return a copy of the model with `new_subjects` appended. They must not already exist."""
        subjects = self.subjects.unionByName(new_subjects.select(self.subjects.columns))
        return FactorModel(self.global_mean, subjects, self.products)

    def vectors(self, with_biases: bool) -> tuple[DataFrame, DataFrame]:
        """Return the keys and `features` of subjects and products. If `with_biases` is set, the
        vectors are augmented so that their dot product equals the full prediction."""
        product_expr = (
            "array(1D, bias) || features AS features" if with_biases else "features"
        )
        return (
            self.subjects.selectExpr(*self.keys, self.subject_vector(with_biases)),
            self.products.selectExpr("product_id", product_expr),
        )

    def subject_vector(self, with_biases: bool) -> str:
        """Return the SQL expression for a subject's `features` in `vectors`."""
        augmented = f"array({to_double_literal(self.global_mean)} + bias, 1D) || features AS features"
        return augmented if with_biases else "features"

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `prediction`, `known_subject` and `known_product` to subject-product pairs.

        Terms involving an unknown subject or product default to 0.
        """
        subjects = self.subjects.selectExpr(*self.keys, "bias AS _b", "features AS _p")
        products = measure(
            self.products.selectExpr("product_id", "bias AS _c", "features AS _q")
        )
        dot = "aggregate(zip_with(_p, _q, (p, q) -> p * q), 0D, (total, term) -> total + term)"
        terms = " + ".join(f"coalesce({term}, 0)" for term in ("_b", "_c", dot))
        return (
            pairs.join(subjects, self.keys, "left")
            .join(products.lookup, "product_id", "left")
            .selectExpr(
                *pairs.columns,
                "_b IS NOT NULL AS known_subject",
                "_c IS NOT NULL AS known_product",
                f"{to_double_literal(self.global_mean)} + {terms} AS prediction",
            )
        )


class IterationMetrics(NamedTuple):
    """Training metrics after one iteration."""

    objective: float
    train_rmse: float


class FitResult(NamedTuple):
    """A fitted model and its training history.

    `product_biases()` returns `epoch`, `product_id` and `bias` after each iteration.
    """

    model: FactorModel
    history: list[IterationMetrics]
    product_biases: Callable[[], DataFrame]
