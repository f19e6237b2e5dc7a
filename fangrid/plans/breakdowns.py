"""Grid and catalog breakdowns by genre, publisher, fan-work volume and other dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    flatten,
    lit,
    lower,
    sort_array,
    struct,
)

from fangrid.functions.games import (
    parse_genres,
    grid_cell,
    is_paid,
    is_top_rated,
    paid_revenue,
)
from fangrid.functions.values import to_flag, safe_ratio
from fangrid.functions.works import is_long
from fangrid.operators import quantiles
from fangrid.operators.lookup import lookup
from fangrid.plans.cleaning import typed_works
from fangrid.plans.fandoms import fandom_lookup, lookup_work_tags
from fangrid.plans.grid import CELL, SCORE
from fangrid.plans.linking import link_titles

ABSENT_LABEL = "none"


def threshold_sensitivity(
    analysis: DataFrame,
    rating_percents: Sequence[int] = (70, 75, 80, 85, 90),
    min_votes: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Compute game counts and median revenue per cell for each combination of rating and vote thresholds."""
    scenarios = analysis.withColumn(
        "rating_percent", explode(lit(list(rating_percents)))
    ).withColumn("min_votes", explode(lit(list(min_votes))))
    cell = grid_cell(
        is_top_rated(col("rating_percent") / 100),
        to_flag(col(SCORE) >= col("min_votes")),
    )
    reclassified = scenarios.withColumns({CELL: cell, "revenue": paid_revenue()})
    group_cols = ["rating_percent", "min_votes", CELL]
    histogram = quantiles.histogram(
        reclassified, group_cols, "revenue", count_if(is_paid()).alias("paid")
    )
    return histogram.groupBy(group_cols).agg(
        F.sum("rows").alias("game_count"),
        F.sum("paid").alias("paid_count"),
        quantiles.lower_median("revenue").alias("median_estimated_revenue"),
    )


def genre_grid(analysis: DataFrame, raw_games: DataFrame) -> DataFrame:
    """Aggregate the grid by genre. A game counts toward each of its genres, or a null genre if it has none."""
    games = analysis.join(raw_games.select("appid", "genre"), "appid").withColumn(
        "genre", explode_outer(parse_genres())
    )
    cell_stats = games.groupBy("genre", CELL).agg(
        count("*").alias("game_count"),
        avg(paid_revenue()).alias("avg_estimated_revenue"),
    )
    genre_share = col("game_count") / F.sum("game_count").over(
        Window.partitionBy("genre")
    )
    return cell_stats.select(
        "genre",
        CELL,
        "game_count",
        genre_share.alias("genre_share"),
        "avg_estimated_revenue",
    )


def publisher_portfolio(games: DataFrame, fandoms: DataFrame) -> DataFrame:
    """Compute each publisher's revenue, rating, top-grossing game and fan works, counting each of its fandoms once."""
    linked = link_titles(games, fandoms, drop_empty_keys=True, how="left")
    revenue = col("estimated_revenue")
    revenue_sort_key = struct(
        revenue.isNull().alias("unknown"), (-revenue).alias("rank"), "appid"
    )
    per_fandom = linked.groupBy(
        lower("publisher").alias("publisher_clean"), "fandom_name", "fic_count"
    ).agg(
        count("*").alias("games"),
        count("fandom_name").alias("matched"),
        F.sum(revenue).alias("revenue"),
        F.sum(col("positive").cast("double")).alias("positive"),
        F.sum(col("total_reviews").cast("double")).alias("reviews"),
        F.min(revenue_sort_key).alias("best"),
    )
    return per_fandom.groupBy("publisher_clean").agg(
        F.sum("games").alias("game_count"),
        F.sum("revenue").alias("total_revenue"),
        safe_ratio(F.sum("positive"), F.sum("reviews")).alias("pooled_rating"),
        F.min("best")["appid"].alias("top_appid"),
        F.sum("matched").alias("matched_count"),
        coalesce(F.sum("fic_count"), lit(0)).alias("fic_count"),
    )


def work_lengths_by_bucket(
    analysis: DataFrame, works: DataFrame, fandom_tags: DataFrame
) -> DataFrame:
    """Compute word-count statistics for the works in each cell's fandoms, counting each work once per cell."""
    cells = analysis.groupBy(col("fandom_name").alias("name")).agg(
        sort_array(collect_set(CELL)).alias("cells")
    )
    cells_by_tag = fandom_lookup(
        lookup(fandom_tags.select("id", "name"), cells, "name"), "cells"
    )
    work_matches = lookup_work_tags(typed_works(works), cells_by_tag, ["word_count"])
    work_cells = work_matches.withColumn(
        CELL, explode(array_distinct(flatten("matches.cells")))
    )
    histogram = quantiles.histogram(work_cells, [CELL], "word_count", weight="weight")
    return histogram.groupBy(CELL).agg(
        F.sum("rows").alias("work_count"),
        quantiles.count_where(is_long()).alias("long_count"),
        quantiles.mean("word_count").alias("avg_word_count"),
        quantiles.lower_median("word_count").alias("median_word_count"),
    )


def fan_volume_deciles(analysis: DataFrame) -> DataFrame:
    """Summarize revenue and ratings of paid games by fan-work count decile. Tied games share a decile."""
    games = analysis.filter((col("name_norm") != "") & is_paid())
    volume_histogram = quantiles.histogram(games, [], "fic_count").withColumn(
        "below", quantiles.count_below()
    )
    deciles = volume_histogram.select(
        "fic_count", expr("int(1 + 10 * below div total)").alias("decile")
    )
    revenue_histogram = quantiles.histogram(
        lookup(
            games.select("fic_count", "is_top_rated", "estimated_revenue"),
            deciles,
            "fic_count",
        ),
        ["decile"],
        "estimated_revenue",
        F.min("fic_count").alias("fewest"),
        F.max("fic_count").alias("most"),
        F.sum("is_top_rated").alias("top_rated"),
    )
    return revenue_histogram.groupBy("decile").agg(
        F.sum("rows").alias("game_count"),
        F.min("fewest").alias("min_fic_count"),
        F.max("most").alias("max_fic_count"),
        (F.sum("top_rated") / F.sum("rows")).alias("top_rated_share"),
        quantiles.lower_median("estimated_revenue").alias("median_estimated_revenue"),
        F.sum(col("estimated_revenue") * col("rows")).alias("total_revenue"),
    )


def bucket_migration(old_analysis: DataFrame, new_analysis: DataFrame) -> DataFrame:
    """Count the games in each cell-to-cell transition between two analysis runs."""
    old_cells = old_analysis.select("appid", col(CELL).alias("old_combo"))
    new_cells = new_analysis.select("appid", col(CELL).alias("new_combo"))
    transitions = old_cells.join(new_cells, "appid", "full").fillna(
        ABSENT_LABEL, ["old_combo", "new_combo"]
    )
    return transitions.groupBy("old_combo", "new_combo").agg(
        count("*").alias("game_count")
    )
