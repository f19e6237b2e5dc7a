"""Queries that clean the three raw inputs and run data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from fangrid import report
from fangrid.jobs import cleaning as jobs
from fangrid.plans import cleaning, profiling, quality
from fangrid.queries.dataset import Dataset
from fangrid.sources.scratch import new_scratch_path
from fangrid.sources.sql_tables import ensure_database

SCRATCH_DATABASE = "fangrid_scratch"


def clean_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned games with the monetary and rating metrics that downstream jobs depend on."""
    return jobs.publish_games(
        Dataset(spark, data_dir).raw_games, new_scratch_path(spark, "games_cleaned")
    )


def clean_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned works. Fields keep their raw string values so that each job can parse them as needed."""
    return jobs.publish_works(
        Dataset(spark, data_dir).raw_works, new_scratch_path(spark, "works_cleaned")
    )


def clean_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the named fandom tags, which are the only tags that can be matched to a game."""
    return jobs.publish_tags(
        Dataset(spark, data_dir).raw_tags, new_scratch_path(spark, "tags_cleaned")
    )


def register_cleaned_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the cleaned CSVs as SQL tables; report each column's type, completeness and total length as a check."""
    data = Dataset(spark, data_dir)
    works_path = new_scratch_path(spark, "works_cleaned")
    tags_path = new_scratch_path(spark, "tags_cleaned")
    jobs.publish_works(data.raw_works, works_path)
    jobs.publish_tags(data.raw_tags, tags_path)
    ensure_database(spark, SCRATCH_DATABASE, new_scratch_path(spark, "database"))
    return jobs.register_cleaned_tables(spark, SCRATCH_DATABASE, works_path, tags_path)


def flag_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag top-rated games and lowercase the name columns for grouping."""
    flagged = cleaning.flag_games(Dataset(spark, data_dir).games)
    report.log_preview(
        "games per flag", profiling.value_counts(flagged, ["is_top_rated"])
    )
    return flagged


def flag_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag long works, parse the word count and lowercase the language for grouping."""
    flagged = cleaning.flag_works(Dataset(spark, data_dir).works)
    report.log_preview(
        "works per flag", profiling.value_counts(flagged, ["is_long_fic"])
    )
    return flagged


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of each data quality rule in the raw inputs, and write the invalid rows for correction."""
    data = Dataset(spark, data_dir)
    return jobs.validate_inputs(
        data.raw_games,
        data.raw_works,
        data.raw_tags,
        new_scratch_path(spark, "offending_rows"),
    )


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows at each stage from raw inputs to matched paid games, to show where rows are dropped."""
    data = Dataset(spark, data_dir)
    return quality.stage_row_counts(data.raw_games, data.raw_works, data.raw_tags)


def unknown_tag_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tag IDs on works that are missing from the tags table, and check whether a later dump resolves them."""
    data = Dataset(spark, data_dir)
    return quality.unknown_tag_references(
        data.works, data.raw_tags, data.table("tag_updates")
    )


def cached_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between the archive's cached usage count and the actual count for each fandom."""
    data = Dataset(spark, data_dir)
    return quality.cached_count_drift(data.works, data.fandom_tags)
