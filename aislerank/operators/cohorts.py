"""Age and gender cohorts, used to serve recommendations to cold-start users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, bool_or, col, lit, nullifzero

from aislerank.execution import MeasuredFrame, materialize
from aislerank.functions.demographics import age_band, normalize_gender
from aislerank.functions.text import quoted
from aislerank.operators.events import IS_CLICK, IS_PURCHASE
from aislerank.operators.ordering import dense_index
from aislerank.operators.skew import salted_join, sum_within_partitions

LABELS = ("age_band", "gender_label")


def with_labels(profiles: DataFrame) -> DataFrame:
    """Add `age_band` and `gender_label`, derived from each row's raw values."""
    return profiles.withColumns(
        {"age_band": age_band(), "gender_label": normalize_gender()}
    )


def unpivot_labels(profiles: DataFrame) -> DataFrame:
    """Unpivot the labels into `label_kind` and `label`, producing two rows per profile."""
    return with_labels(profiles).unpivot([], list(LABELS), "label_kind", "label")


def label_codes(users: DataFrame) -> DataFrame:
    """Index the users' labels from 0 in code point order within each `label_kind`."""
    indexed = dense_index(unpivot_labels(users), "label", within=["label_kind"])
    return indexed.selectExpr("label_kind", "label", "int(dense_index) AS label_code")


class CohortEncoder:
    """Builds cohort keys from the `label_codes` of the registered users.

    There are normally about a dozen labels, which are inlined in the query as literals. Gender is
    free text, though, so above `max_inline_labels` the codes are joined from a lookup table.
    """

    def __init__(self, users: DataFrame, max_inline_labels: int = 64) -> None:
        labels = unpivot_labels(users).distinct().limit(max_inline_labels + 1).collect()
        is_inline = len(labels) <= max_inline_labels
        self._labels = sorted(labels) if is_inline else None
        self._codes = None if is_inline else materialize(label_codes(users))

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add both label columns and the `cohort` key derived from them."""
        return self.encode(with_labels(profiles))

    def encode(self, labelled: DataFrame) -> DataFrame:
        """Add the `cohort` key, such as '2_1'. It is null for a label no registered user has."""
        encoded = self._with_code(self._with_code(labelled, "age_band"), "gender_label")
        cohort_expr = "concat(_age_band, '_', _gender_label) AS cohort"
        return encoded.selectExpr(*map(quoted, labelled.columns), cohort_expr)

    def _with_code(self, labelled: DataFrame, label_kind: str) -> DataFrame:
        if self._labels is None:
            codes = self._codes.lookup.where(f"label_kind = '{label_kind}'")
            codes = codes.selectExpr(
                f"label AS {label_kind}", f"label_code AS _{label_kind}"
            )
            return labelled.join(codes, label_kind, "left")
        known_labels = array(
            *(lit(row.label) for row in self._labels if row.label_kind == label_kind)
        )
        position = array_position(known_labels, col(label_kind))
        return labelled.withColumn(f"_{label_kind}", nullifzero(position) - 1)


def label_usage(users: DataFrame, targets: DataFrame) -> DataFrame:
    """Return every label in either table with its code, if any, and its row count in each."""
    return (
        unpivot_labels(users)
        .withColumn("is_user", lit(True))
        .unionByName(unpivot_labels(targets).withColumn("is_user", lit(False)))
        .groupBy("label_kind", "label")
        .agg(
            F.expr("count_if(is_user) AS user_rows"),
            F.expr("count_if(NOT is_user) AS target_rows"),
        )
        .join(label_codes(users), ["label_kind", "label"], "left")
        .select("label_kind", "label", "label_code", "user_rows", "target_rows")
    )


def build_memberships(users: DataFrame) -> DataFrame:
    """Return each user's label pairs, counting duplicates in `copies` to avoid join fan-out."""
    valid_users = with_labels(users).where("user_id IS NOT NULL")
    return valid_users.groupBy("user_id", *LABELS).agg(F.expr("count(1) AS copies"))


def cohort_events(events: DataFrame, members: MeasuredFrame) -> DataFrame:
    """Key events by the user's cohort, weighting each by the number of matching profile rows."""
    return salted_join(events, members, ["user_id"], "inner").selectExpr(
        "log_kind",
        "seq",
        "cohort",
        "product_id",
        "measure",
        "dt",
        "copies AS row_count",
        "copies * measure AS total_measure",
    )


def repeat_rows(df: DataFrame, count_col: str, step: int = 4096) -> DataFrame:
    """Repeat each row by its positive `count_col`, exploding in chunks to avoid large arrays."""
    return (
        df.selectExpr("*", f"explode(sequence(0, {count_col} - 1, {step})) AS _done")
        .selectExpr(
            "*",
            f"explode(array_repeat(0, int(least({count_col} - _done, {step})))) AS _copy",
        )
        .drop("_done", "_copy")
    )


def daily_activity(events: DataFrame, members: MeasuredFrame) -> DataFrame:
    """Sum both logs' row counts and measures per cohort and day, weighted as in `cohort_events`.

    The events may be a stream, which cannot be sampled for hot keys. If `members` is too large to
    broadcast, each partition is therefore pre-aggregated by user and day before the join, which
    leaves few rows even for the most active user.
    """
    metric_exprs = {
        "click_rows": f"if({IS_CLICK}, 1, 0)",
        "click_total": f"if({IS_CLICK}, measure, 0)",
        "purchase_rows": f"if({IS_PURCHASE}, 1, 0)",
        "purchase_total": f"if({IS_PURCHASE}, measure, 0)",
    }
    event_metrics = events.where("user_id IS NOT NULL AND dt IS NOT NULL").selectExpr(
        "user_id",
        "dt",
        *(f"bigint({expr}) AS {name}" for name, expr in metric_exprs.items()),
    )
    return (
        (
            event_metrics
            if members.is_small
            else sum_within_partitions(event_metrics, ["user_id", "dt"])
        )
        .join(members.lookup, "user_id")
        .groupBy("cohort", "dt")
        .agg(*(F.expr(f"sum(copies * {name}) AS {name}") for name in metric_exprs))
    )


def cohort_summary(
    assigned_users: DataFrame, assigned_targets: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Count distinct members and targets per cohort, and members who clicked, bought or converted.

    `outcomes` is the result of `attribution.pair_outcomes`.
    """
    user_keys = ["cohort", *LABELS, "user_id"]
    cohort_users = (
        assigned_users.selectExpr(*user_keys, "true AS is_member")
        .unionByName(assigned_targets.selectExpr(*user_keys, "false AS is_member"))
        .where("cohort IS NOT NULL")
        .groupBy(user_keys)
        .agg(
            F.expr("any(is_member) AS is_member"),
            F.expr("any(NOT is_member) AS is_target"),
        )
    )
    user_outcomes = outcomes.groupBy("user_id").agg(
        *(bool_or(step).alias(step) for step in ("clicked", "bought", "converted"))
    )
    conditions = {
        "members": "is_member",
        "targets": "is_target",
        "clickers": "is_member AND clicked",
        "buyers": "is_member AND bought",
        "converters": "is_member AND converted",
    }
    count_exprs = (
        f"count(user_id) FILTER (WHERE {condition}) AS {name}"
        for name, condition in conditions.items()
    )
    return (
        cohort_users.join(user_outcomes, "user_id", "left")
        .groupBy("cohort", *LABELS)
        .agg(*map(F.expr, count_exprs))
    )
