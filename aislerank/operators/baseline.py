"""Model-free baseline recommendations: the top-scored products that a user has not seen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from aislerank.execution import materialize
from aislerank.operators.ordering import with_running_total
from aislerank.settings import LIST_LENGTH

# Scores are compared at this precision so that floating-point error cannot reorder a list.
_SCORE_DECIMALS = 9


def top_scored_unseen(
    users: DataFrame,
    scores: DataFrame,
    seen_pairs: DataFrame,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Return each distinct user's top unseen products from a single global ranking.

    A seen product with g unseen products above it shifts every list rank greater than g down the
    global ranking by one. Counting these shifts gives each rank's offset directly, so the cost is
    one row per distinct seen pair plus `length` rows per user, regardless of catalogue size.
    """
    keyed_scores = scores.selectExpr(
        "product_id",
        "product_score",
        f"-round(product_score, {_SCORE_DECIMALS}) AS key",
    )
    global_ranking = materialize(
        with_running_total(keyed_scores, ["key", "product_id"]).selectExpr(
            "product_id", "product_score", "running_total AS place"
        )
    )
    unseen_above = "place - row_number() OVER (PARTITION BY user_id ORDER BY place)"
    offset_exprs = ", ".join(
        f"count_if(unseen_above < {rank})" for rank in range(1, length + 1)
    )
    rank_offsets = (
        seen_pairs.join(global_ranking.lookup, "product_id")
        .selectExpr("user_id", f"{unseen_above} AS unseen_above")
        .where(f"unseen_above < {length}")
        .groupBy("user_id")
        .agg(expr(f"array({offset_exprs}) AS pushes"))
    )
    return (
        users.where("user_id IS NOT NULL")
        .select("user_id")
        .distinct()
        .join(rank_offsets, "user_id", "left")
        .selectExpr("*", f"explode(sequence(1, {length})) AS list_rank")
        .selectExpr("*", "list_rank + coalesce(pushes[list_rank - 1], 0) AS place")
        .join(global_ranking.lookup, "place")
        .select("user_id", "list_rank", "product_id", "product_score")
    )
