"""Causality checks for the grid: matched controls and lagged correlation between player counts and new fan works."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    covar_pop,
    explode,
    expr,
    floor,
    least,
    lit,
    nullif,
    sqrt,
    struct,
    substring_index,
    trim,
    unix_date,
    when,
)

from fangrid.functions.games import is_paid
from fangrid.functions.values import safe_ratio, to_date
from fangrid.functions.works import tag_tokens
from fangrid.operators.lookup import LookupTable, lookup
from fangrid.operators.ordered import OrderedGroups
from fangrid.plans.cleaning import is_complete_work
from fangrid.plans.fandoms import fandom_lookup
from fangrid.plans.linking import link_best_titles
from fangrid.sources.literals import constant_rows
from fangrid.sources.scratch import materialize


def matched_controls(games: DataFrame, fandoms: DataFrame) -> DataFrame:
    """Match each paid game with a fandom to the most similar paid game without one. `games` must include `genre`.

    Controls match exactly on list price and first genre, then on nearest mean playtime; ties go to the lowest appid.
    To avoid a pairwise join, playtimes are sorted and compared only with the nearest controls on either side.
    """
    eligible = games.filter(is_paid()).dropna(subset=["initialprice_usd"])
    eligible = eligible.filter("rating IS NOT NULL AND estimated_revenue IS NOT NULL")
    main_genre = nullif(trim(substring_index("genre", ",", 1)), lit(""))
    linked = link_best_titles(eligible, fandoms, "left").filter(col("name_norm") != "")
    features = materialize(
        linked.select(
            *("appid", "estimated_revenue", "rating"),
            main_genre.alias("main_genre"),
            concat_ws(" ", "initialprice_usd", main_genre).alias("peers"),
            col("average_forever").alias("playtime"),
            col("fandom_name").isNull().alias("is_control"),
        )
    )

    control = when(
        col("is_control"), struct("appid", "playtime", "estimated_revenue", "rating")
    )
    per_playtime = features.groupBy("peers", "playtime")
    per_playtime = per_playtime.agg(
        F.min(control).alias("here"), count(control).alias("controls")
    )
    ordered_groups = OrderedGroups.of(per_playtime, ["peers"], ["playtime"]).total(
        "candidate_count", "controls"
    )
    neighbors = ordered_groups.previous("below", "here").following("above", "here").rows

    def build_candidate(name: str) -> Column:
        distance = F.abs(col(name)["playtime"].cast("decimal(20,0)") - col("playtime"))
        return when(
            distance.isNotNull(), struct(distance.alias("gap"), col(name).alias("game"))
        )

    join_key = concat_ws(" ", "playtime", "peers").alias("point")
    best_candidate = least(*map(build_candidate, ("below", "here", "above")))
    nearest_controls = neighbors.select(
        join_key, "candidate_count", best_candidate.alias("best")
    )
    return lookup(
        features.filter(~col("is_control")).select("*", join_key),
        nearest_controls,
        "point",
    ).select(
        *("appid", "main_genre", "candidate_count"),
        col("best.game.appid").alias("control_appid"),
        col("best.gap").try_cast("bigint").alias("playtime_gap"),
        "estimated_revenue",
        col("best.game.estimated_revenue").alias("control_revenue"),
        "rating",
        col("best.game.rating").alias("control_rating"),
    )


def control_differences(matched: DataFrame) -> DataFrame:
    """Compute the mean revenue and rating differences (game minus control) from `matched_controls` output."""
    return matched.agg(
        count("control_appid").alias("pairs"),
        avg(col("estimated_revenue") - col("control_revenue")).alias(
            "mean_revenue_difference"
        ),
        avg(col("rating") - col("control_rating")).alias("mean_rating_difference"),
    )


def _week_index(date_col: Column) -> Column:
    """Return the Monday-to-Sunday week index, where week 0 contains the Unix epoch (Thursday, 1 January 1970)."""
    return floor((unix_date(date_col) + 3) / 7)


def play_writing_lags(
    linked: DataFrame,
    snapshots: DataFrame,
    raw_works: DataFrame,
    fandom_tags: DataFrame,
    max_lag: int = 4,
) -> DataFrame:
    """For each lag, correlate games' mean weekly player counts with their fandoms' new works that many weeks later.

    `linked` maps `appid` to `fandom_name`. Both series are mean-centered per game so that differences in popularity
    do not create a spurious correlation. Weeks with no works in the entire archive are treated as missing, not 0.
    """
    lags = list(range(-max_lag, max_lag + 1))
    player_counts = (
        snapshots.select("appid", "fetched_at", "ccu")
        .filter(col("ccu").isNotNull())
        .distinct()
    )
    weekly_groups = player_counts.groupBy(
        "appid", _week_index(col("fetched_at").cast("date")).alias("week")
    )
    game_lookup = LookupTable(linked.select("appid", "fandom_name"), "appid")
    weekly_ccu = materialize(
        game_lookup.join(weekly_groups.agg(avg("ccu").alias("play")))
    )
    lagged = weekly_ccu.withColumn("lag_weeks", explode(lit(lags))).withColumn(
        "week", expr("week + lag_weeks")
    )

    works_with_week = raw_works.withColumn(
        "week", _week_index(to_date("creation_date"))
    )
    works = lookup(works_with_week, lagged.select("week").distinct(), "week")
    tokens = works.filter(is_complete_work()).select(
        "week", explode(tag_tokens()).alias("fandom_id")
    )
    name_lookup = fandom_lookup(fandom_tags, col("name").alias("fandom_name"))
    join_key = concat_ws(" ", "week", "fandom_name").alias("fandom_week")
    work_counts = name_lookup.sums(
        tokens, ["fandom_name", "week"], writing=lit(1)
    ).select(join_key, "writing")
    covered_weeks = lookup(lagged, works.select("week").distinct(), "week").select(
        "*", join_key
    )
    pairs = lookup(covered_weeks, work_counts, "fandom_week", "left").fillna(
        0, ["writing"]
    )

    def sum_deviation_products(x: str, y: str) -> Column:
        """Sum the products of deviations from the mean, returning exactly 0 if either column is constant."""
        both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        return when(both_vary, covar_pop(x, y) * count("*")).otherwise(0.0)

    per_game = pairs.groupBy("lag_weeks", "appid").agg(
        count("*").alias("pairs"),
        sum_deviation_products("play", "writing").alias("xy"),
        sum_deviation_products("play", "play").alias("xx"),
        sum_deviation_products("writing", "writing").alias("yy"),
    )
    all_lags = constant_rows(
        linked.sparkSession, [(lag,) for lag in lags], "lag_weeks int"
    )
    per_lag = per_game.unionByName(all_lags, allowMissingColumns=True).groupBy(
        "lag_weeks"
    )
    return per_lag.agg(
        count("appid").alias("game_count"),
        coalesce(F.sum("pairs"), lit(0)).alias("pair_count"),
        safe_ratio(F.sum("xy"), sqrt(F.sum("xx") * F.sum("yy"))).alias("correlation"),
    )
