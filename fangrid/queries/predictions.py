"""Queries that return model predictions."""

from pyspark.sql import DataFrame, SparkSession

from fangrid.models import (
    long_works,
    segments,
    suggestions,
    themes,
    title_matching,
    top_rated,
)
from fangrid.parallel import repartition_small_scan
from fangrid.plans.cleaning import clean_games
from fangrid.plans.link_quality import judged_pairs
from fangrid.queries.dataset import Dataset


def top_rated_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each game's probability of being top rated, as a rating proxy for games without reviews."""
    return top_rated.top_rated_probabilities(
        clean_games(Dataset(spark, data_dir).raw_games, keep=["genre"])
    )


def long_work_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each work's probability of being long, to show how well tags predict length."""
    return long_works.long_work_probabilities(Dataset(spark, data_dir).spread_works)


def game_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster commercially similar games into six segments for peer comparison."""
    return segments.game_segments(Dataset(spark, data_dir).games)


def suggest_fandom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a fandom for works that have none, and for held-out works as validation."""
    data = Dataset(spark, data_dir)
    return suggestions.suggest_fandoms(data.spread_works, data.raw_tags)


def tag_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fandom's distribution over themes learned from freeform tags."""
    data = Dataset(spark, data_dir)
    return themes.fandom_themes(data.spread_works, data.raw_tags)


def title_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each game's best fandom match and its probability, for cases where exact keys miss or mismatch."""
    data = Dataset(spark, data_dir)
    return title_matching.find_best_title_matches(
        repartition_small_scan(data.games), data.works, data.raw_tags
    )


def judged_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each game's best fandom match using a model trained on manually labeled pairs."""
    data = Dataset(spark, data_dir)
    labels = judged_pairs(data.games, data.table("title_judgments"))
    return title_matching.find_best_title_matches(
        repartition_small_scan(data.games), data.works, data.raw_tags, labels
    )
