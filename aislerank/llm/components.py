"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislerank.execution import MeasuredFrame, checkpoint_columnar, materialize
from aislerank.llm.frames import skew_aware_join


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), map each `node` to `root`, the smallest node in its component.

    Roots get no row of their own. The edge count never grows, a chain of n nodes converges in about
    log n iterations, and each iteration is checkpointed to shared storage.
    """
    edges = input_edges.selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    ).where("high != low")
    while True:
        edges = checkpoint_columnar(edges.distinct())
        min_neighbours = _find_min_neighbours(edges)
        parents = min_neighbours.narrowed(
            min_neighbours.frame.selectExpr("high AS low", "lowest")
        )
        joined = materialize(
            skew_aware_join(edges, parents, "low"), moved="count(lowest)"
        )
        if not joined.metrics["moved"] and joined.rows == min_neighbours.rows:
            return edges.selectExpr("high AS node", "low AS root")
        star_edges = joined.frame.selectExpr("high", "coalesce(lowest, low) AS low")
        edges = skew_aware_join(
            star_edges, _find_min_neighbours(star_edges), "high"
        ).selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")


def _find_min_neighbours(edges: DataFrame) -> MeasuredFrame:
    return materialize(edges.groupBy("high").agg(F.min("low").alias("lowest")))
