"""Quality metrics for title matching: coverage, missed matches and selection bias."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    lower,
    nullif,
    when,
    xxhash64,
)

from fangrid.functions.games import paid_revenue
from fangrid.functions.titles import is_video_game, main_key, title_key
from fangrid.functions.values import safe_ratio
from fangrid.operators import quantiles
from fangrid.operators.lookup import lookup
from fangrid.operators.picking import top_k_per_group
from fangrid.plans.grid import CELL
from fangrid.plans.linking import fandoms_by_key, link_titles
from fangrid.sources.literals import unpivot_expressions, add_label_placeholders
from fangrid.sources.scratch import materialize, materialize_with_metrics

STRATEGIES = (
    "exact",
    "lower_case",
    "normalized",
    "normalized_non_empty",
    "full_or_main",
)


def match_counts_by_strategy(games: DataFrame, fandoms: DataFrame) -> DataFrame:
    """Count the pairs, games and fandoms matched by each strategy.

    Pairs are never materialized: a join key shared by g games and f fandoms contributes g * f pairs.
    """
    all_names = games.select(
        "name", lit(1).alias("games"), lit(0).alias("fandoms")
    ).union(fandoms.select("fandom_name", lit(0), lit(1)))
    sum_exprs = [F.sum("games").alias("games"), F.sum("fandoms").alias("fandoms")]
    keyed = (
        all_names.groupBy("name")
        .agg(*sum_exprs)
        .withColumns({"full": title_key("name"), "main": main_key("name")})
    )
    titles, metrics = materialize_with_metrics(keyed, games=F.sum("games"))

    full_title_key, main_title_key = (
        nullif(col(name), lit("")) for name in ("full", "main")
    )
    join_keys = {
        "exact": col("name"),
        "lower_case": lower("name"),
        "normalized": col("full"),
        "normalized_non_empty": full_title_key,
        "main": main_title_key,
        "full_and_main": concat(full_title_key, lit(":"), main_title_key),
    }
    shared_keys = materialize(
        titles.select(
            unpivot_expressions(join_keys, "strategy", "key"), "games", "fandoms"
        )
        .filter(col("key").isNotNull())
        .groupBy("strategy", "key")
        .agg(*sum_exprs)
        .withColumn("pairs", col("games") * col("fandoms"))
        .filter(col("pairs") > 0)
    )
    partial_counts = shared_keys.filter(col("strategy").isin(*STRATEGIES)).unionByName(
        _full_or_main_counts(titles, shared_keys), allowMissingColumns=True
    )
    aliases = {
        "pairs": "pair_count",
        "games": "matched_games",
        "fandoms": "matched_fandoms",
    }
    total_exprs = (
        coalesce(F.sum(column), lit(0)).alias(name) for column, name in aliases.items()
    )
    match_counts = (
        add_label_placeholders(partial_counts, "strategy", STRATEGIES)
        .groupBy("strategy")
        .agg(*total_exprs)
    )
    return match_counts.withColumn(
        "match_rate", safe_ratio("matched_games", lit(metrics["games"] or 0))
    )


def _full_or_main_counts(titles: DataFrame, shared_keys: DataFrame) -> DataFrame:
    """Return partial counts for matching on either key, subtracting pairs that match on both (inclusion-exclusion)."""
    strategy = col("strategy")
    is_single_key = strategy.isin("normalized_non_empty", "main")
    signed_pairs = when(is_single_key, col("pairs")).when(
        strategy == "full_and_main", -col("pairs")
    )
    join_key = concat_ws(":", "strategy", "key").alias("link")
    title_keys = unpivot_expressions(
        {"normalized_non_empty": col("full"), "main": col("main")}, "strategy", "key"
    )
    keyed = titles.select("name", "games", "fandoms", title_keys).select(
        "name", "games", "fandoms", join_key
    )
    matched = (
        lookup(
            keyed, shared_keys.filter(is_single_key).select(join_key), "link", "semi"
        )
        .drop("link")
        .distinct()
        .drop("name")
    )
    partial_counts = matched.unionByName(
        shared_keys.select(signed_pairs.alias("pairs")), allowMissingColumns=True
    )
    return partial_counts.withColumn("strategy", lit("full_or_main"))


def _games_per_key(games: DataFrame) -> DataFrame:
    return games.groupBy(title_key("name").alias("tag_norm")).agg(
        count("*").alias("game_count")
    )


def key_collisions(games: DataFrame, fandoms: DataFrame) -> DataFrame:
    """Report join keys shared by multiple fandoms and the number of works lost by keeping one fandom per key."""
    collisions = fandoms_by_key(fandoms).filter(col("candidate_count") > 1)
    return collisions.join(_games_per_key(games), "tag_norm", "left").select(
        "tag_norm",
        col("candidate_count").alias("fandom_count"),
        col("fandom_name").alias("kept_fandom"),
        col("fic_count").alias("kept_fic_count"),
        (col("candidate_fic_count") - col("fic_count")).alias("lost_fic_count"),
        coalesce("game_count", lit(0)).alias("game_count"),
    )


def coverage_by_owners(games: DataFrame, fandoms: DataFrame) -> DataFrame:
    """Compute the match rate and the mean revenue of matched and unmatched games for each owners range."""
    is_matched = col("fandom_name").isNotNull()
    linked = link_titles(games, fandoms, drop_empty_keys=True, how="left")
    return linked.groupBy("owners_low", "owners_high").agg(
        count("*").alias("game_count"),
        count_if(is_matched).alias("matched_count"),
        (count_if(is_matched) / count("*")).alias("match_rate"),
        avg(when(is_matched, paid_revenue())).alias("avg_revenue_matched"),
        avg(when(~is_matched, paid_revenue())).alias("avg_revenue_unmatched"),
    )


def unmatched_game_fandoms(games: DataFrame, fandoms: DataFrame) -> DataFrame:
    """Return video game fandoms with no matching catalog title, ranked by work count. Ties share a rank."""
    game_fandoms = fandoms.filter(is_video_game("fandom_name"))
    keyed = game_fandoms.select(
        "fandom_name", title_key("fandom_name").alias("tag_norm"), "fic_count"
    )
    unmatched = materialize(
        lookup(
            keyed,
            _games_per_key(games).filter(col("tag_norm") != ""),
            "tag_norm",
            "anti",
        )
    )
    histogram = quantiles.histogram(unmatched, [], "fic_count")
    ranks = histogram.select(
        "fic_count", (col("total") - col("running") + 1).alias("place")
    )
    return lookup(unmatched, ranks, "fic_count").select(
        "fandom_name", "tag_norm", "fic_count", "place"
    )


def sample_matches(
    analysis: DataFrame, samples_per_cell: int = 20, seed: int = 0
) -> DataFrame:
    """Sample matches uniformly within each grid cell. A seeded hash makes the sample independent of row order."""
    matches = analysis.select("appid", "name", "fandom_name", "fic_count", CELL)
    sample_hash = xxhash64(xxhash64(lit(seed)), "appid")
    return top_k_per_group(
        matches, [CELL], [sample_hash, "appid"], samples_per_cell
    ).drop("place")


def judged_pairs(games: DataFrame, judgments: DataFrame) -> DataFrame:
    """Label each judged pair of game `name` and `fandom_name` with `is_same` by majority vote.

    Redelivered judgments are deduplicated, only `same` and `different` verdicts count, and tied pairs are dropped.
    """
    vote = when(col("verdict") == "same", 1).when(col("verdict") == "different", -1)
    votes = (
        judgments.select("judgment_id", "appid", "fandom_name", vote.alias("vote"))
        .dropna()
        .distinct()
    )
    margins = (
        votes.groupBy("appid", "fandom_name")
        .agg(F.sum("vote").alias("margin"))
        .filter("margin != 0")
    )
    pairs = lookup(margins, games.select("appid", "name"), "appid")
    return pairs.select(
        "appid", "name", "fandom_name", (col("margin") > 0).alias("is_same")
    )


def precision_and_recall(labeled_pairs: DataFrame) -> DataFrame:
    """Compute each matching strategy's confusion matrix, precision and recall against the `judged_pairs` labels."""
    game, fandom = col("name"), col("fandom_name")

    def keys_match(key_fn: Callable[[Column], Column]) -> Column:
        return (key_fn(game) == key_fn(fandom)) & (key_fn(game) != "")

    match_conditions = {
        "exact": game == fandom,
        "lower_case": lower(game) == lower(fandom),
        "normalized": title_key(game) == title_key(fandom),
        "normalized_non_empty": keys_match(title_key),
        "full_or_main": keys_match(title_key) | keys_match(main_key),
    }
    predictions = labeled_pairs.select(
        "is_same", unpivot_expressions(match_conditions, "strategy", "accepted")
    )
    is_accepted = col("accepted")
    is_same = col("is_same")
    true_positives = count_if(is_accepted & is_same)
    per_strategy = add_label_placeholders(predictions, "strategy", STRATEGIES).groupBy(
        "strategy"
    )
    return per_strategy.agg(
        true_positives.alias("true_positives"),
        count_if(is_accepted & ~is_same).alias("false_positives"),
        count_if(~is_accepted & is_same).alias("false_negatives"),
        count_if(~is_accepted & ~is_same).alias("true_negatives"),
        safe_ratio(true_positives, count_if(is_accepted)).alias("match_precision"),
        safe_ratio(true_positives, count_if(is_same)).alias("match_recall"),
    )
