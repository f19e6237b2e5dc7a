"""Queries for the rating-by-engagement grid, its reports and supporting statistics."""

from pyspark.sql import DataFrame, SparkSession

from fangrid import report
from fangrid.jobs import landed, refresh
from fangrid.jobs.analysis import publish_analysis
from fangrid.parallel import repartition_small_scan
from fangrid.plans import breakdowns, causes, cleaning, grid, lines, linking, statistics
from fangrid.queries.dataset import Dataset
from fangrid.sources.schemas import WORKS_RAW
from fangrid.sources.scratch import materialize, new_scratch_path


def joined_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the base table for all grid reports: each matched game with its fandom, ratios, votes and bucket."""
    data = Dataset(spark, data_dir)
    return publish_analysis(
        data.games,
        data.works,
        data.fandom_tags,
        new_scratch_path(spark, "joined_analysis"),
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the grid report from the landed data alone, as a scheduled run would."""
    paths = map(
        Dataset(spark, data_dir).path, ("catalog_pages", "works_raw", "tags_raw")
    )
    return refresh.full_refresh(spark, *paths, new_scratch_path(spark, "refresh"))


def landed_files_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's genre and bucket, using the scraped lines, the dump and the files landed since the dump."""
    data = Dataset(spark, data_dir)
    line_tables = (
        repartition_small_scan(data.table(name))
        for name in ("game_lines", "work_lines", "tag_lines")
    )
    return landed.analyze_landed_files(
        *line_tables, new_scratch_path(spark, "landed"), data.raw_works, data.raw_tags
    )


def bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matched games in each of the four buckets."""
    return grid.bucket_counts(Dataset(spark, data_dir).narrow_analysis)


def revenue_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the estimated revenue of paid games by bucket. This answers the project's main question."""
    return grid.revenue_by_bucket(Dataset(spark, data_dir).narrow_analysis)


def word_count_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the word counts of fan works across buckets."""
    return grid.word_count_by_bucket(Dataset(spark, data_dir).narrow_analysis)


def main_title_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the grid report, also matching sequels to their series and ignoring empty keys. Each game counts once."""
    data = Dataset(spark, data_dir)
    games = data.games.select(grid.REPORT_INPUTS)
    return grid.grid_report(
        grid.joined_analysis(games, data.fandoms, by_main_title=True)
    )


def engagement_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median used as each ratio's vote threshold. Many ties at the median skew the vote."""
    data = Dataset(spark, data_dir)
    return grid.engagement_medians(grid.matched_games(data.games, data.fandoms))


def approx_engagement_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's bucket along with the three vote thresholds, which are approximated in a single pass."""
    data = Dataset(spark, data_dir)
    return grid.approximate_vote(grid.matched_games(data.games, data.fandoms))


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how sensitive the results are to the rating threshold and the required number of votes."""
    return breakdowns.threshold_sensitivity(Dataset(spark, data_dir).narrow_analysis)


def genre_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the grid by genre to check whether the genre mix explains the overall result."""
    data = Dataset(spark, data_dir)
    return breakdowns.genre_grid(data.narrow_analysis, data.raw_games)


def publisher_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize game revenue and fan work volume, with one row per publisher."""
    data = Dataset(spark, data_dir)
    return breakdowns.publisher_portfolio(data.games, data.fandoms)


def work_lengths_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize work length by bucket, weighting works equally so that small fandoms do not dominate."""
    data = Dataset(spark, data_dir)
    return breakdowns.work_lengths_by_bucket(
        data.narrow_analysis, data.spread_works, data.fandom_tags
    )


def fan_volume_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue and ratings across deciles of fan work count."""
    return breakdowns.fan_volume_deciles(Dataset(spark, data_dir).narrow_analysis)


def engagement_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute linear and rank correlations of fan work count with revenue, owners, rating and player activity."""
    return statistics.engagement_correlations(Dataset(spark, data_dir).analysis)


def grid_independence_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence on the four bucket counts, and report phi and the odds ratio."""
    return statistics.independence_test(Dataset(spark, data_dir).analysis)


def revenue_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence intervals for each bucket's median revenue, to distinguish real differences from noise."""
    return statistics.revenue_intervals(Dataset(spark, data_dir).analysis)


def revenue_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-linear regression of revenue on fan works, controlling for rating and playtime."""
    return statistics.revenue_regression(Dataset(spark, data_dir).analysis)


def matched_control_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue and ratings of games with and without a fandom, matched on price, genre and playtime."""
    data = Dataset(spark, data_dir)
    matched = materialize(
        causes.matched_controls(
            cleaning.clean_games(data.raw_games, keep=["genre"]), data.fandoms
        )
    )
    report.log_preview(
        "games against their controls", causes.control_differences(matched)
    )
    return matched


def play_writing_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the weekly lead-lag relationship between player activity and new fan works."""
    data = Dataset(spark, data_dir)
    new_works = lines.parse_csv_lines(data.table("work_lines"), WORKS_RAW).select(
        WORKS_RAW.names
    )
    works = data.raw_works.select(WORKS_RAW.names).union(new_works)
    linked = linking.link_titles(data.games, data.fandoms, drop_empty_keys=True)
    return causes.play_writing_lags(
        linked, data.table("game_snapshots"), works, data.fandom_tags
    )
