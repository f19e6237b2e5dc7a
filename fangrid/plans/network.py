"""Build and analyze the crossover graph, where an edge connects two fandoms that share works."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fangrid.operators.baskets import Baskets
from fangrid.operators.communities import detect_communities
from fangrid.operators.graph import nearest_sources
from fangrid.operators.hubs import HotKeys
from fangrid.operators.lookup import lookup
from fangrid.operators.pagerank import pagerank
from fangrid.parallel import run_concurrently
from fangrid.plans.fandoms import fandom_lookup, fandom_stats, lookup_work_tags
from fangrid.plans.linking import link_titles
from fangrid.sources.scratch import materialize

# Minimum shared works for two fandoms to count as connected; a single shared work may be noise.
MIN_SHARED_WORKS = 2


def fandom_baskets(works: DataFrame, fandom_tags: DataFrame) -> Baskets:
    """Collect each work's set of fandom tags into a basket."""
    work_fandoms = lookup_work_tags(works, fandom_lookup(fandom_tags))
    return Baskets(
        work_fandoms.select(col("matches.fandom_id").alias("items"), "weight")
    )


def crossovers(baskets: Baskets) -> DataFrame:
    """Return connected fandom pairs with their work counts and Jaccard similarity."""
    work_counts = materialize(baskets.item_weights())
    pairs = materialize(baskets.pairs(MIN_SHARED_WORKS)).toDF(
        "fandom_a", "fandom_b", "shared_works"
    )
    counts_a = work_counts.toDF("fandom_a", "works_a")
    counts_b = work_counts.toDF("fandom_b", "works_b")
    hot_keys = HotKeys(pairs, ["fandom_a", "fandom_b"])
    pairs_with_counts = hot_keys.join(
        hot_keys.join(pairs, counts_a, "fandom_a"), counts_b, "fandom_b"
    )
    jaccard = col("shared_works") / (
        col("works_a") + col("works_b") - col("shared_works")
    )
    return pairs_with_counts.select(
        *pairs.columns, "works_a", "works_b", jaccard.alias("jaccard")
    )


def influence(baskets: Baskets) -> DataFrame:
    """Compute the degree and PageRank of each fandom that shares at least one work with another."""
    degrees, scores = run_concurrently(
        baskets.members.sparkSession,
        lambda: materialize(baskets.partner_counts()),
        lambda: pagerank(baskets),
    )
    return degrees.join(scores, "item").toDF("fandom_id", "neighbor_count", "score")


def crossover_reach(
    games: DataFrame, works: DataFrame, fandom_tags: DataFrame
) -> DataFrame:
    """For each fandom, find the nearest fandom linked to a catalog game, by shortest path in the crossover graph."""

    def get_game_fandoms() -> DataFrame:
        linked = link_titles(
            games, fandom_stats(works, fandom_tags), drop_empty_keys=True
        )
        names = linked.select(col("fandom_name").alias("name")).distinct()
        return lookup(
            fandom_tags.select(col("id").alias("node"), "name"), names, "name", "semi"
        )

    baskets, sources = run_concurrently(
        works.sparkSession, lambda: fandom_baskets(works, fandom_tags), get_game_fandoms
    )
    return nearest_sources(baskets.pairs(MIN_SHARED_WORKS), sources).toDF(
        "fandom_id", "hops", "nearest_fandom_id"
    )


def fandom_communities(baskets: Baskets) -> DataFrame:
    """Assign each connected fandom to a community, identified by its lowest fandom ID."""
    members = materialize(detect_communities(baskets.pairs(MIN_SHARED_WORKS)))
    communities = members.groupBy("community").agg(
        F.min("node").alias("community_id"), count("*").alias("community_size")
    )
    return lookup(members, communities, "community").select(
        col("node").alias("fandom_id"),
        col("strength").alias("total_weight"),
        "community_id",
        "community_size",
    )
