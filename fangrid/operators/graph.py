"""Traversals for graphs of any size and depth. Each iteration is materialized to keep query plans short.

All joins are between materialized tables, so Spark can broadcast a side based on its actual size. The edges of
high-degree nodes are salted across several tasks.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from fangrid.operators.hubs import HotKeys
from fangrid.settings import SLICE_ROWS
from fangrid.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

JUMPS_PER_STEP = 3


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each undirected edge `a`, `b` into two directed `node`, `neighbor` rows, keeping other columns."""
    directions = [
        struct(col(src).alias("node"), col(dst).alias("neighbor"))
        for src, dst in ("ab", "ba")
    ]
    return edges.select(
        inline(array(*directions)),
        *(name for name in edges.columns if name not in ("a", "b"))
    )


def resolve_roots(links: DataFrame) -> DataFrame:
    """Follow `node` -> `next` links to the terminal `root`, counting `hops`. Both are null if the path hits a cycle.

    Each node must have at most one outgoing link. Pointer jumping at least doubles the distance covered per
    iteration. Chains are contiguous, so once an iteration resolves no nodes, all remaining nodes lead into a cycle.
    """
    initial = links.select(
        "node", col("next").alias("root"), lit(1).cast("bigint").alias("hops")
    )
    pending, num_pending = materialize_with_count(
        initial.withColumn("arrived", lit(False))
    )
    resolved = pending.limit(0)
    while True:
        pointers = resolved.unionByName(pending).toDF(
            "root", "further", "more_hops", "ends"
        )
        hot_keys = HotKeys(pending, ["root"], num_pending)
        # Each jump can create new hot keys, so recompute them after every jump while many nodes are pending.
        for _ in range(
            JUMPS_PER_STEP if num_pending <= SLICE_ROWS.get(links.sparkSession) else 1
        ):
            pending = hot_keys.join(pending, pointers, "root", "left").select(
                "node",
                coalesce("further", "root").alias("root"),
                (col("hops") + coalesce("more_hops", lit(0))).alias("hops"),
                coalesce("ends", lit(True)).alias("arrived"),
            )
        updated, counts = materialize_with_metrics(
            pending, rows=count("*"), arrived=count_if("arrived")
        )
        resolved = resolved.unionByName(updated.filter("arrived"))
        pending = updated.filter(~col("arrived"))
        num_pending = counts["rows"] - counts["arrived"]
        if not (num_pending and counts["arrived"]):
            return resolved.drop("arrived").unionByName(
                pending.select("node"), allowMissingColumns=True
            )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges `a`, `b` with a representative node of its `component`, ignoring self-loops.

    Each iteration contracts every node into whichever of itself and its neighbors has the lowest hash. The graph
    shrinks by a constant factor per iteration regardless of topology (Bögeholz, Brand and Todor, 2020).
    """
    edges, num_edges = materialize_with_count(
        edges.select("a", "b").filter(col("a") != col("b"))
    )
    contractions = []
    while num_edges or not contractions:
        seed = lit(len(contractions))
        hashed_a, hashed_b = (
            struct(xxhash64(seed, endpoint).alias("hash"), col(endpoint).alias("id"))
            for endpoint in "ab"
        )
        candidates = edges.select(
            explode(array("a", "b")).alias("node"),
            least(hashed_a, hashed_b).alias("offer"),
        )
        labels = materialize(
            candidates.groupBy("node").agg(F.min("offer")["id"].alias("component"))
        )
        contractions.append(labels)
        hot_keys = HotKeys(edges, ["a", "b"], num_edges)
        contracted = hot_keys.join(
            hot_keys.join(edges, labels.toDF("a", "x"), "a"), labels.toDF("b", "y"), "b"
        ).filter("x != y")
        edges, num_edges = materialize_with_count(
            contracted.select(
                least("x", "y").alias("a"), greatest("x", "y").alias("b")
            ).distinct()
        )
    components = contractions.pop()
    for labels in reversed(contractions):
        relabeled = HotKeys(labels, ["component"]).join(
            labels, components.toDF("component", "final"), "component", "left"
        )
        components = relabeled.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest `source` and its distance in `hops` for each reachable `node`. Ties go to the lowest source.

    Uses breadth-first search. Edges are undirected, so only the last two levels need checking for visited nodes.
    """
    adjacency = materialize(symmetrize_edges(edges.select("a", "b")))
    hot_keys = HotKeys(adjacency, ["node"])
    adjacency = hot_keys.scatter(adjacency, "node")
    frontier, frontier_size = materialize_with_count(
        sources.select("node", lit(0).alias("hops"), col("node").alias("source"))
    )
    levels = [frontier]
    while frontier_size:
        neighbors = hot_keys.join(adjacency, frontier, "node").groupBy(
            col("neighbor").alias("node")
        )
        candidates = neighbors.agg(
            lit(len(levels)).alias("hops"), F.min("source").alias("source")
        )
        visited = reduce(DataFrame.unionByName, levels[-2:])
        frontier, frontier_size = materialize_with_count(
            candidates.join(visited, "node", "anti")
        )
        levels.append(frontier)
    return reduce(DataFrame.unionByName, levels)
