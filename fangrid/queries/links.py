"""Queries that match games to fandoms and evaluate match quality."""

from pyspark.sql import DataFrame, SparkSession

from fangrid.plans import link_quality, linking, synonyms
from fangrid.queries.dataset import Dataset


def title_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized join keys for each game title and fandom name, for debugging matches."""
    data = Dataset(spark, data_dir)
    return synonyms.title_keys(data.raw_games, data.raw_tags)


def link_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fandom that the analysis assigns to each game, with the number of candidate fandoms."""
    data = Dataset(spark, data_dir)
    linked = linking.link_titles(data.games, data.fandoms)
    return linked.select(
        "appid", "name", "tag_norm", "fandom_name", "fic_count", "candidate_count"
    )


def link_main_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend matching to main titles, so that "Series: Subtitle" also matches the fandoms of its series."""
    data = Dataset(spark, data_dir)
    linked = linking.link_main_titles(data.games, data.fandoms)
    return linked.select("appid", "tag_norm", "fandom_name", "fic_count", "match_kind")


def fuzzy_title_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closest fandom for games left unmatched by a typo, an accent or a whitespace difference."""
    data = Dataset(spark, data_dir)
    return linking.fuzzy_title_match(data.games, data.fandoms)


def match_strategy_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches gained by each progressively looser strategy, from exact names to main titles."""
    data = Dataset(spark, data_dir)
    return link_quality.match_counts_by_strategy(data.games, data.fandoms)


def match_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for each matching strategy against manually labeled pairs."""
    data = Dataset(spark, data_dir)
    return link_quality.precision_and_recall(
        link_quality.judged_pairs(data.games, data.table("title_judgments"))
    )


def title_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fandoms dropped when deduplicating by title key, with their work counts."""
    data = Dataset(spark, data_dir)
    return link_quality.key_collisions(data.games, data.fandoms)


def match_coverage_by_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare matched and unmatched games by owners and revenue to check for selection bias."""
    data = Dataset(spark, data_dir)
    return link_quality.coverage_by_owners(data.games, data.fandoms)


def unmatched_game_fandoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmatched game fandoms, largest first, to prioritize matching improvements."""
    data = Dataset(spark, data_dir)
    return link_quality.unmatched_game_fandoms(data.games, data.fandoms)


def match_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 20 matches per bucket for manual review."""
    return link_quality.sample_matches(Dataset(spark, data_dir).analysis)


def franchise_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group related games and fandom tags for franchise-level analysis."""
    data = Dataset(spark, data_dir)
    return synonyms.franchise_groups(data.raw_games, data.raw_tags)
