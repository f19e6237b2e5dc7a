"""Data profiling queries, both exact and approximate (sketch-based)."""

from pyspark.sql import DataFrame, SparkSession

from fangrid import report
from fangrid.plans import profiling, sketches
from fangrid.queries.dataset import Dataset
from fangrid.sources.files import write_parquet
from fangrid.sources.scratch import new_scratch_path


def profile_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in the raw dump's categorical columns, most frequent first, to identify what needs cleaning."""
    data = Dataset(spark, data_dir)
    return profiling.profile_raw_categories(data.raw_works, data.raw_tags)


def profile_cleaned_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category distributions before and after cleaning to check whether cleaning introduced bias."""
    data = Dataset(spark, data_dir)
    return profiling.profile_cleaned_categories(
        data.works, data.fandom_tags, data.raw_works, data.raw_tags
    )


def profile_raw_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct values per analytic column of the raw catalog to detect constant columns and duplicate ids."""
    raw_games = Dataset(spark, data_dir).raw_games
    report.schema("raw games", raw_games)
    return profiling.distinct_counts(raw_games, profiling.COUNTED_GAME_COLUMNS)


def profile_game_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each numeric game column."""
    return profiling.describe_numbers(
        Dataset(spark, data_dir).games, profiling.NUMERIC_GAME_COLUMNS
    )


def profile_game_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent values of each numeric game column, such as zero playtime or common price points."""
    return profiling.top_modes(
        Dataset(spark, data_dir).games, profiling.NUMERIC_GAME_COLUMNS
    )


def profile_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the word counts of fan works, including how many pass the long-work threshold."""
    return profiling.word_count_summary(Dataset(spark, data_dir).works)


def profile_word_count_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent word counts, which indicate fixed-length formats and placeholders."""
    return profiling.word_count_modes(Dataset(spark, data_dir).works)


def profile_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distributions of the top-rated game flag and the long-work flag, to evaluate both thresholds."""
    data = Dataset(spark, data_dir)
    return profiling.flag_frequencies(data.games, data.works)


def approx_game_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median of each numeric game column in a single pass, without sorting."""
    return sketches.approximate_medians(
        Dataset(spark, data_dir).games, profiling.NUMERIC_GAME_COLUMNS
    )


def approx_word_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate word count quantiles for the whole archive and per language in a single pass."""
    return sketches.word_count_quantiles(Dataset(spark, data_dir).works)


def approx_distinct_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the growth in distinct tags by year. The stored yearly sketches can be merged for any range of years."""
    summaries = sketches.yearly_tag_summaries(Dataset(spark, data_dir).works)
    return sketches.distinct_tags_by_year(
        write_parquet(summaries, new_scratch_path(spark, "tag_summaries"))
    )


def frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tags that appear on at least 1% of works (heavy hitters) without counting every tag."""
    return sketches.frequent_tags(Dataset(spark, data_dir).works)
