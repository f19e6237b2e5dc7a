"""Queries that incrementally update stored tables from new scrapes, dumps and files."""

from pyspark.sql import DataFrame, SparkSession

from fangrid.jobs.appends import FandomStatsTable, WorksByYearTable
from fangrid.jobs.upserts import FandomTagsTable, GamesTable
from fangrid.plans import breakdowns, grid, snapshots
from fangrid.queries.dataset import Dataset
from fangrid.sources.files import write_parquet
from fangrid.sources.scratch import materialize, new_scratch_path


def upsert_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each game's latest complete snapshot, and report whether its row was kept, updated or inserted."""
    data = Dataset(spark, data_dir)
    table = GamesTable(spark, new_scratch_path(spark, "games"))
    table.load_catalog(data.raw_games)
    table.merge("snapshots", data.table("game_snapshots"))
    return table.read()


def upsert_fandom_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert fandom tags up to the latest dump, including tags that have become or ceased to be fandom tags."""
    data = Dataset(spark, data_dir)
    table = FandomTagsTable(spark, new_scratch_path(spark, "fandom_tags"))
    table.load_dump(data.raw_tags)
    table.merge("later dumps", data.table("tag_updates"))
    return table.read()


def game_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each price's effective period and the player counts during it, for analyzing the effect of discounts."""
    history = snapshots.price_history(Dataset(spark, data_dir).table("game_snapshots"))
    return write_parquet(history, new_scratch_path(spark, "price_history"))


def bucket_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure grid stability by tracking how games move between buckets after upserting newer snapshots."""
    data = Dataset(spark, data_dir)
    fandoms = materialize(data.fandoms)
    old, new = (
        grid.joined_analysis(games, fandoms)
        for games in (data.games, upsert_games(spark, data_dir))
    )
    return breakdowns.bucket_migration(old, new)


def incremental_fandom_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load fandom statistics from the dump, then update them incrementally by processing only the new files."""
    data = Dataset(spark, data_dir)
    table = FandomStatsTable(
        spark, new_scratch_path(spark, "fandom_stats"), data.fandom_tags
    )
    table.load_dump(data.raw_works)
    table.add_files(data.table("work_lines"))
    return table.read()


def works_by_year_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load existing and new works into a typed table, partitioned by year to enable partition pruning."""
    data = Dataset(spark, data_dir)
    table = WorksByYearTable(spark, new_scratch_path(spark, "works_by_year"))
    table.load_dump(data.raw_works)
    table.add_files(data.table("work_lines"))
    return table.read()
