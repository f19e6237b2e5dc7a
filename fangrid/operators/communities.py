"""Community detection on a weighted graph by parallel greedy modularity maximization.

Each community proposes a merge with the neighbor that gives the largest modularity gain. The merges in one iteration
form stars, and each is accepted only if its gain is still positive after the preceding ones, so modularity increases
with every iteration. The graph is then contracted, and the process repeats until no merge has a positive gain.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from fangrid.operators.graph import symmetrize_edges
from fangrid.operators.hubs import HotKeys
from fangrid.operators.ordered import OrderedGroups
from fangrid.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)


def detect_communities(edges: DataFrame) -> DataFrame:
    """Return each `node` of the edge list (`a`, `b`, `weight`) with its weighted degree `strength` and `community` label.

    Weights are integers and ties are broken by id, so the result is deterministic.
    """
    edges, metrics = materialize_with_metrics(
        edges.select("a", "b", "weight"), total=F.sum("weight"), rows=F.count("*")
    )
    # Each undirected edge is materialized and merged once, and read as two directed arcs.
    arcs = symmetrize_edges(edges)
    # The initial arc count is an upper bound on the size of every later table, which avoids counting each one.
    total_weight = 2 * (metrics["total"] or 0)
    max_rows = 2 * metrics["rows"]
    strengths = _node_strengths(arcs)
    labels = strengths.withColumn("community", col("node"))
    for step in count():
        hot_keys = HotKeys(arcs, ["node"], max_rows)
        proposals, num_proposals = materialize_with_count(
            _best_neighbors(arcs, hot_keys, strengths, total_weight)
        )
        if not num_proposals:
            return labels
        merges = materialize(
            _accept_merges(
                _select_star_merges(
                    proposals, HotKeys(proposals, ["neighbor"], num_proposals), step
                ),
                total_weight,
            )
        )
        labels = materialize(
            _relabel(
                labels, HotKeys(labels, ["community"], max_rows), "community", merges
            )
        )
        relabelled_edges = _relabel(
            _relabel(edges, hot_keys, "a", merges), hot_keys, "b", merges
        )
        endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
        edges = materialize(
            relabelled_edges.groupBy(*endpoints).agg(F.sum("weight").alias("weight"))
        )
        arcs = symmetrize_edges(edges)
        strengths = _node_strengths(arcs)


def _node_strengths(arcs: DataFrame) -> DataFrame:
    return materialize(arcs.groupBy("node").agg(F.sum("weight").alias("strength")))


def _modularity_gain(neighbor_strength: Column, total_weight: int) -> Column:
    """Return the edge weight between two communities minus the weight expected by chance."""
    return col("weight") - col("strength") / total_weight * neighbor_strength


def _best_neighbors(
    arcs: DataFrame, hot_keys: HotKeys, strengths: DataFrame, total_weight: int
) -> DataFrame:
    """Return each node's highest-gain neighbor if it ranks higher by (strength, id), so proposals never form a cycle."""
    candidates = arcs.filter(col("node") != col("neighbor"))
    candidates = hot_keys.join(
        candidates, strengths.toDF("neighbor", "their_strength"), "neighbor"
    )
    # Join on `node` last, so that a node's candidates are co-located and only the best one is shuffled again.
    candidates = hot_keys.join(candidates, strengths, "node")
    candidates = candidates.withColumn(
        "gain", _modularity_gain(col("their_strength"), total_weight)
    ).filter(col("gain") > 0)
    best = F.max(struct("gain", "their_strength", "neighbor", "weight")).alias("best")
    proposals = (
        candidates.groupBy("node", "strength")
        .agg(best)
        .select("node", "strength", "best.*")
    )
    return proposals.filter(
        "their_strength > strength OR (their_strength = strength AND neighbor > node)"
    )


def _select_star_merges(
    proposals: DataFrame, hot_keys: HotKeys, step: int
) -> DataFrame:
    """Select proposals whose target is not itself merged away. Chains of proposals are broken by a seeded coin flip."""

    def is_center(column: str) -> Column:
        return xxhash64(lit(step), column) < 0

    def as_targets(df: DataFrame) -> DataFrame:
        return df.select(col("node").alias("neighbor"))

    to_roots = hot_keys.join(proposals, as_targets(proposals), "neighbor", "anti")
    chained = hot_keys.join(proposals, as_targets(proposals), "neighbor", "semi")
    to_centers = hot_keys.join(
        proposals.filter(is_center("neighbor") & ~is_center("node")),
        as_targets(chained),
        "neighbor",
        "semi",
    )
    return to_roots.unionByName(to_centers)


def _accept_merges(star_merges: DataFrame, total_weight: int) -> DataFrame:
    """Accept each target's merges, most tightly connected first, if the gain stays positive as the target grows."""
    candidates = star_merges.withColumn("detachment", -col("weight") / col("strength"))
    ranked = (
        OrderedGroups.of(candidates, ["neighbor"], ["detachment", "node"])
        .running_sum("joined", "strength")
        .rows
    )
    gain = _modularity_gain(
        col("their_strength") + col("joined") - col("strength"), total_weight
    )
    return ranked.select("node", "neighbor", gain.alias("gain")).filter(col("gain") > 0)


def _relabel(
    df: DataFrame, hot_keys: HotKeys, column: str, merges: DataFrame
) -> DataFrame:
    joined = hot_keys.join(
        df, merges.select("node", "neighbor").toDF(column, "_into"), column, "left"
    )
    return joined.withColumn(column, coalesce("_into", column)).select(df.columns)
