"""Jobs that publish the main analysis."""

from pyspark.sql import DataFrame

from fangrid import report
from fangrid.plans import grid
from fangrid.plans.fandoms import fandom_stats, top_fandoms
from fangrid.plans.quality import match_counts
from fangrid.sources.files import write_parquet
from fangrid.sources.scratch import materialize
from fangrid.sources.tally import RowCounter, observe_row_count


def publish_analysis(
    games: DataFrame,
    works: DataFrame,
    fandom_tags: DataFrame,
    path: str,
    exact: bool = True,
    by_main_title: bool = False,
    drop_empty_keys: bool = False,
    tally: RowCounter | None = None,
) -> DataFrame:
    """Compute each matched game's grid cell from the three cleaned tables, write the result, and read it back."""
    stats_df = materialize(fandom_stats(works, fandom_tags))
    report.log_preview("fandoms with the most works", top_fandoms(stats_df))
    matched_df = grid.matched_games(games, stats_df, by_main_title, drop_empty_keys)
    report.log_preview("match counts", match_counts(matched_df))
    report.log_preview(
        "matches",
        matched_df.select(
            "appid", "name", "name_norm", "fandom_name", "tag_norm", "fic_count"
        ),
    )
    cutoffs = grid.median_cutoffs(matched_df, exact)
    report.figures("medians", **cutoffs)
    grid_df = write_parquet(
        observe_row_count(grid.vote(matched_df, cutoffs), tally), path
    )
    report.log_preview(
        "engagement vote",
        grid_df.select(
            "appid", "name", *grid.RATIOS, *grid.VOTES, grid.SCORE, grid.CELL
        ),
    )
    return grid_df


def report_cells(grid_df: DataFrame, exact: bool = True) -> None:
    """Log game counts, revenue and fan-work word counts per grid cell of a published analysis."""
    if report.is_enabled():
        report.log_preview("games per cell", grid.bucket_counts(grid_df))
        report.log_preview(
            "revenue of paid games", grid.revenue_by_bucket(grid_df, exact)
        )
        report.log_preview("fan-work length", grid.word_count_by_bucket(grid_df, exact))
