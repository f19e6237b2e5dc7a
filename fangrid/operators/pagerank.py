"""Weighted PageRank on the co-occurrence graph, in which items are linked if they share a basket."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from fangrid.operators.baskets import Baskets
from fangrid.operators.hubs import HotKeys
from fangrid.sources.scratch import materialize_with_metrics


def pagerank(
    baskets: Baskets, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """Compute the `score` of each `item`, guaranteed to be within the relative `tolerance` of the exact solution.

    Scores propagate through the baskets, so the cost is linear in their members and item pairs are never enumerated.
    The graph is undirected, which permits Chebyshev acceleration: about a third of the steps of plain power iteration.
    """
    members = baskets.members
    strengths = members.groupBy("item").agg(
        F.sum(col("weight") * (col("size") - 1.0)).alias("strength")
    )
    nodes, totals = materialize_with_metrics(
        strengths, count=count("*"), strength=F.sum("strength")
    )
    if not totals["count"]:
        return nodes.select("item", lit(0.0).alias("score"))

    hot_keys = HotKeys(members, ["item"])
    members = hot_keys.scatter(members.select("basket", "item", "weight"), "item")
    teleport = (1 - damping) / totals["count"]
    initial_score = teleport + damping * col("strength") / totals["strength"]
    state = nodes.select(
        "item",
        "strength",
        initial_score.alias("current"),
        initial_score.alias("earlier"),
    )
    score_per_strength = col("score") / col("strength")
    chebyshev_weight = 1.0
    while True:
        updated, metrics = materialize_with_metrics(
            _power_iteration(members, hot_keys, state, damping, teleport),
            residual=F.max(
                F.abs(col("score") - col("current")) / greatest("score", lit(teleport))
            ),
            lowest=F.min(score_per_strength),
            highest=F.max(score_per_strength),
        )
        if _error_bound(damping, **metrics) <= tolerance:
            return updated.select("item", "score")
        accelerated = col("earlier") + chebyshev_weight * (
            col("score") - col("earlier")
        )
        state = updated.select(
            "item",
            "strength",
            accelerated.alias("current"),
            col("current").alias("earlier"),
        )
        chebyshev_weight = 1 / (
            1 - damping**2 * (2 if chebyshev_weight == 1.0 else chebyshev_weight) / 4
        )


def _power_iteration(
    members: DataFrame,
    hot_keys: HotKeys,
    state: DataFrame,
    damping: float,
    teleport: float,
) -> DataFrame:
    """Run one power iteration from `current` and add the result as `score`."""
    contributions = state.select(
        "item", (col("current") / col("strength")).alias("share")
    )
    neighbor_sum = F.sum("share").over(Window.partitionBy("basket")) - col("share")
    inflows = hot_keys.join(members, contributions, "item").select(
        "item", (col("weight") * neighbor_sum).alias("inflow")
    )
    return (
        inflows.unionByName(state, allowMissingColumns=True)
        .groupBy("item")
        .agg(
            *(F.max(name).alias(name) for name in ("strength", "current", "earlier")),
            (teleport + damping * F.sum("inflow")).alias("score"),
        )
    )


def _error_bound(
    damping: float, residual: float, lowest: float, highest: float
) -> float:
    """Return an upper bound on the relative error for a given relative residual.

    After k more iterations the residual is at most min(1, damping^k * highest / lowest) times its current value,
    relative to each score, and the error is the sum of all those residuals.
    """
    if lowest <= 0:
        return math.inf
    return residual * (1 + math.log(highest / lowest)) / (1 - damping)
