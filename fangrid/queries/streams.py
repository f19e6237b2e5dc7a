"""Queries that run each streaming job over all currently available input and return its result."""

from pyspark.sql import DataFrame, SparkSession

from fangrid.queries.dataset import Dataset
from fangrid.sources.scratch import new_scratch_path
from fangrid.streaming.catalog import (
    CatalogStream,
    RatingFlipsStream,
    WeeklyPlayersStream,
)
from fangrid.streaming.engagement import GameEngagementStream
from fangrid.streaming.works import (
    CleanWorksStream,
    DailyWorksStream,
    FandomSpellsStream,
    FandomStatsStream,
)


def stream_ingest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest catalog pages incrementally, without waiting for the scrape to finish."""
    data = Dataset(spark, data_dir)
    return CatalogStream(spark, new_scratch_path(spark, "catalog")).catch_up(
        data.stream("catalog_pages")
    )


def stream_clean_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean works as their raw lines arrive, and quarantine invalid records with a rejection reason."""
    data = Dataset(spark, data_dir)
    return CleanWorksStream(spark, new_scratch_path(spark, "works")).catch_up(
        data.stream("work_lines")
    )


def stream_fandom_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update fandom sizes incrementally. The result always matches a full recomputation."""
    data = Dataset(spark, data_dir)
    job = FandomStatsStream(
        spark, new_scratch_path(spark, "fandom_stats"), data.fandom_tags
    )
    return job.catch_up(data.stream("works_raw"))


def stream_daily_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate works by day and language. Backdated works count toward their event date."""
    data = Dataset(spark, data_dir)
    return DailyWorksStream(spark, new_scratch_path(spark, "daily_works")).catch_up(
        data.stream("works_raw")
    )


def stream_fandom_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each fandom's works, starting a new session after a gap of more than 30 days."""
    data = Dataset(spark, data_dir)
    job = FandomSpellsStream(spark, new_scratch_path(spark, "spells"), data.fandom_tags)
    return job.catch_up(data.stream("works_raw"))


def stream_weekly_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly player counts and the lowest price per game. Duplicate snapshots do not affect the result."""
    data = Dataset(spark, data_dir)
    return WeeklyPlayersStream(spark, new_scratch_path(spark, "weeks")).catch_up(
        data.stream("game_snapshots")
    )


def stream_rating_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when a game crosses the top-rated threshold, which would change its grid cell."""
    data = Dataset(spark, data_dir)
    return RatingFlipsStream(spark, new_scratch_path(spark, "flips")).catch_up(
        data.stream("game_snapshots")
    )


def stream_game_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each game's engagement ratios as new snapshots or new works in its fandom arrive."""
    data = Dataset(spark, data_dir)
    job = GameEngagementStream(
        spark, new_scratch_path(spark, "engagement"), data.fandom_tags
    )
    return job.catch_up(data.stream("game_snapshots"), data.stream("works_raw"))
