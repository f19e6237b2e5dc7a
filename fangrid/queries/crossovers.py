"""Queries on the fandom crossover (co-occurrence) graph."""

from pyspark.sql import DataFrame, SparkSession

from fangrid.plans import network
from fangrid.queries.dataset import Dataset


def fandom_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fandom pairs that co-occur in at least two works, with their overlap."""
    return network.crossovers(Dataset(spark, data_dir).fandom_baskets)


def fandom_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each fandom's centrality in the crossover graph using PageRank."""
    return network.influence(Dataset(spark, data_dir).fandom_baskets)


def crossover_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fandom's shortest crossover distance to a game fandom, to identify potential audiences."""
    data = Dataset(spark, data_dir)
    return network.crossover_reach(data.games, data.spread_works, data.fandom_tags)


def fandom_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the crossover graph by maximizing modularity."""
    return network.fandom_communities(Dataset(spark, data_dir).fandom_baskets)
