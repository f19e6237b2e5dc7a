"""The main analysis: assign each matched game to a cell of the rating-by-engagement grid and report on each cell.

Engagement is player activity per fan work, so more fan works *lower* it. The score is named after the archive's
mostly female audience, but it is a proxy: no gender data is involved.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, expr, lit, when

from fangrid.functions.games import (
    TOP_RATED_THRESHOLD,
    grid_cell,
    is_paid,
    is_top_rated,
    paid_revenue,
)
from fangrid.functions.values import to_flag, safe_ratio
from fangrid.operators import quantiles
from fangrid.parallel import coalesce_to_task_slots
from fangrid.plans.cleaning import GAME_COLUMNS
from fangrid.plans.fandoms import FANDOM_COLUMNS
from fangrid.plans.linking import link_best_titles, link_titles
from fangrid.sources.literals import unpivot_expressions, add_label_placeholders
from fangrid.sources.scratch import materialize

CELL = "rating_engagement_combo"
SCORE = "female_engagement_score"
IS_ENGAGED = "is_high_female_engagement"
MIN_VOTES = 2


class Metric(NamedTuple):
    """Column names for a player activity measure, its ratio to fan works, and that ratio's vote flag."""

    measure: str
    name: str
    vote: str


METRICS = (
    Metric("average_forever", "avg_per_tag", "avg_above_med"),
    Metric("median_forever", "med_per_tag", "med_above_med"),
    Metric("ccu", "ccu_per_tag", "ccu_above_med"),
)
RATIOS = [metric.name for metric in METRICS]
VOTES = [metric.vote for metric in METRICS]

# Game columns required for voting and per-cell reports. Others are materialized and passed through only if present.
REPORT_INPUTS = [
    "appid",
    "name",
    "rating",
    "price_usd",
    "estimated_revenue",
    *(metric.measure for metric in METRICS),
]
ANALYSIS_COLUMNS = [
    *GAME_COLUMNS,
    *("is_top_rated", "name_norm", "name_main"),
    *FANDOM_COLUMNS,
    *("tag_norm", "tag_main"),
    *RATIOS,
    *VOTES,
    *(SCORE, IS_ENGAGED, CELL),
]


def with_ratios(linked: DataFrame) -> DataFrame:
    return linked.withColumns(
        {metric.name: safe_ratio(metric.measure, "fic_count") for metric in METRICS}
    )


def matched_games(
    games: DataFrame,
    fandoms: DataFrame,
    by_main_title: bool = False,
    drop_empty_keys: bool = False,
) -> DataFrame:
    """Join games to fandoms and add the three engagement ratios.

    The result is materialized so that works are scanned only once for both the medians and the vote.
    With `by_main_title`, a game with no full-title match falls back to the fandom of its series.
    """
    if by_main_title:
        linked = link_best_titles(games, fandoms)
    else:
        linked = link_titles(games, fandoms, drop_empty_keys)
        linked = linked.withColumns(
            {"name_main": col("name_norm"), "tag_main": col("tag_norm")}
        )
    return materialize(with_ratios(linked).dropna(subset=RATIOS))


def _unpivot_ratios(matched: DataFrame) -> DataFrame:
    return matched.select(
        unpivot_expressions({name: col(name) for name in RATIOS}, "metric", "value")
    )


def engagement_medians(matched: DataFrame) -> DataFrame:
    """Compute each ratio's exact lower median and count the games above and equal to it."""
    histogram = quantiles.histogram(
        add_label_placeholders(_unpivot_ratios(matched), "metric", RATIOS),
        ["metric"],
        "value",
    )
    total = col("total")
    running_count = col("running")
    tied_count = when(col("value").isNotNull(), col("rows")).otherwise(0)
    is_median_row = (running_count * 2 >= total) & (
        (running_count - tied_count) * 2 < total
    )
    return histogram.filter(is_median_row | (total == 0)).select(
        "metric",
        total.alias("game_count"),
        col("value").alias("median_value"),
        (total - running_count).alias("above_count"),
        tied_count.alias("tied_count"),
    )


def median_cutoffs(matched: DataFrame, exact: bool = True) -> dict[str, float | None]:
    """Return the three medians by ratio name. Approximate medians take a single pass and do not shuffle the games."""
    if median_fn := quantiles.single_pass_median(matched, exact):
        return (
            coalesce_to_task_slots(matched)
            .select([median_fn(name).alias(name) for name in RATIOS])
            .first()
            .asDict()
        )
    return dict(engagement_medians(matched).select("metric", "median_value").collect())


def vote(
    matched: DataFrame,
    cutoffs: Mapping[str, float | None],
    min_votes: int = MIN_VOTES,
    rating_threshold: float = TOP_RATED_THRESHOLD,
) -> DataFrame:
    """Assign each game to a grid cell. Each ratio strictly above its cutoff counts as one vote for high engagement."""
    votes = {
        metric.vote: to_flag(col(metric.name) > lit(cutoffs[metric.name]))
        for metric in METRICS
    }
    missing_cols = set(GAME_COLUMNS) - set(matched.columns)
    return (
        matched.withColumns({**votes, "is_top_rated": is_top_rated(rating_threshold)})
        .withColumn(SCORE, expr(" + ".join(VOTES)))
        .withColumn(IS_ENGAGED, to_flag(col(SCORE) >= min_votes))
        .withColumn(CELL, grid_cell("is_top_rated", IS_ENGAGED))
        .select([name for name in ANALYSIS_COLUMNS if name not in missing_cols])
    )


def joined_analysis(
    games: DataFrame,
    fandoms: DataFrame,
    exact: bool = True,
    by_main_title: bool = False,
    drop_empty_keys: bool = False,
) -> DataFrame:
    """Join cleaned games to fandom statistics and return one row per matched game with its grid cell."""
    matched = matched_games(games, fandoms, by_main_title, drop_empty_keys)
    return vote(matched, median_cutoffs(matched, exact))


def approximate_vote(matched: DataFrame) -> DataFrame:
    """Assign grid cells using approximate medians, which are included on every row so that votes can be verified."""
    cutoffs = median_cutoffs(matched, exact=False)
    median_cols = (
        lit(cutoffs[name]).cast("double").alias(name.replace("per_tag", "median"))
        for name in RATIOS
    )
    return vote(matched, cutoffs).select(
        "appid", "is_top_rated", *RATIOS, *median_cols, SCORE, CELL
    )


def _sort_by_cell(report: DataFrame) -> DataFrame:
    """Sort a report by cell. It has at most four rows, and the limit lets Spark skip a sampling pass and a shuffle."""
    return report.orderBy(CELL).limit(4)


def bucket_counts(analysis: DataFrame) -> DataFrame:
    return _sort_by_cell(analysis.groupBy(CELL).agg(F.count("*").alias("game_count")))


def _cell_statistics(
    games: DataFrame, value_col: str, suffix: str, exact: bool
) -> DataFrame:
    if median_fn := quantiles.single_pass_median(games, exact):
        agg_input = coalesce_to_task_slots(games)
        mean = avg(value_col)
        median = median_fn(value_col)
        count = F.count("*")
    else:
        agg_input = quantiles.histogram(games, [CELL], value_col)
        mean = quantiles.mean(value_col)
        median = quantiles.lower_median(value_col)
        count = F.sum("rows")
    statistics = {
        "min": F.min(value_col),
        "max": F.max(value_col),
        "avg": mean,
        "median": median,
    }
    agg_exprs = (
        statistic.alias(f"{name}_{suffix}") for name, statistic in statistics.items()
    )
    return _sort_by_cell(
        agg_input.groupBy(CELL).agg(*agg_exprs, count.alias("group_count"))
    )


def revenue_by_bucket(analysis: DataFrame, exact: bool = True) -> DataFrame:
    """Summarize estimated revenue of paid games per cell. Free games are included in the vote but excluded here."""
    return _cell_statistics(
        analysis.filter(is_paid()), "estimated_revenue", "estimated_revenue", exact
    )


def word_count_by_bucket(analysis: DataFrame, exact: bool = True) -> DataFrame:
    """Summarize the games' mean fan-work word counts per cell, weighting each game equally."""
    return _cell_statistics(analysis, "avg_word_count", "word_count_per_game", exact)


def grid_report(analysis: DataFrame) -> DataFrame:
    """Report game counts, revenue and fan-work word counts per cell in a single table."""
    measures = {
        "estimated_revenue": paid_revenue(),
        "word_count_per_game": col("avg_word_count"),
    }
    unpivoted = analysis.select(
        CELL, "price_usd", unpivot_expressions(measures, "measure", "value")
    )
    histogram = quantiles.histogram(
        unpivoted, [CELL, "measure"], "value", count_if(is_paid()).alias("paid")
    )
    statistics = histogram.groupBy(CELL, "measure").agg(
        F.sum("rows").alias("game_count"),
        F.sum("paid").alias("paid_count"),
        quantiles.mean("value").alias("avg"),
        quantiles.lower_median("value").alias("median"),
    )

    def pivot_statistic(measure: str, statistic: str) -> Column:
        return F.max(when(col("measure") == measure, col(statistic))).alias(
            f"{statistic}_{measure}"
        )

    agg_exprs = (
        pivot_statistic(measure, statistic)
        for measure in measures
        for statistic in ("avg", "median")
    )
    return _sort_by_cell(
        statistics.groupBy(CELL, "game_count", "paid_count").agg(*agg_exprs)
    )
