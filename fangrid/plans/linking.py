"""Link games to fandoms by title, since the two sources share no join key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    length,
    lit,
    struct,
    when,
)

from fangrid.functions.titles import main_key, title_key
from fangrid.operators.edit_join import edit_distance_join
from fangrid.operators.lookup import LookupTable, lookup
from fangrid.operators.picking import first_per_key
from fangrid.plans.fandoms import FANDOM_COLUMNS
from fangrid.sources.scratch import materialize

MIN_FUZZY_LENGTH = 8


def _top_fandom(*columns: str) -> Column:
    """Build an aggregate that selects `columns` from the fandom with the most works, breaking ties by lowest name."""
    ranked = struct(
        (-col("fic_count")).alias("rank"),
        "fandom_name",
        struct(*columns).alias("fandom"),
    )
    return F.min(ranked)["fandom"]


def fandoms_by_key(fandoms: DataFrame) -> DataFrame:
    """Return the top fandom per title key `tag_norm`, with the number of candidates and their total works.

    Deduplicating before any join avoids row explosion on keys shared by thousands of titles.
    """
    aggregated = fandoms.groupBy(title_key("fandom_name").alias("tag_norm")).agg(
        _top_fandom(*fandoms.columns).alias("winner"),
        count("*").alias("candidate_count"),
        F.sum("fic_count").alias("candidate_fic_count"),
    )
    return aggregated.select(
        "tag_norm", "winner.*", "candidate_count", "candidate_fic_count"
    )


def link_titles(
    games: DataFrame,
    fandoms: DataFrame,
    drop_empty_keys: bool = False,
    how: str = "inner",
) -> DataFrame:
    """Join each game to the top fandom for its title key; `how="left"` keeps unmatched games.

    Titles with no Latin letter or digit normalize to an empty key and match each other unless `drop_empty_keys` is set.
    """
    top_fandoms = fandoms_by_key(fandoms)
    if drop_empty_keys:
        top_fandoms = top_fandoms.filter(col("tag_norm") != "")
    keyed_games = games.withColumn("name_norm", title_key("name"))
    linked = lookup(
        keyed_games,
        top_fandoms.withColumnRenamed("tag_norm", "name_norm"),
        "name_norm",
        how,
    )
    return linked.withColumn(
        "tag_norm", when(col("fandom_name").isNotNull(), col("name_norm"))
    )


def _prefixed_keys(full_col: str, main_col: str) -> list[Column]:
    """Prefix a title's full and main keys so that only keys of the same type match. Empty keys become null."""
    return [
        when(col(name) != "", concat(lit(prefix), name))
        for prefix, name in (("=", full_col), (":", main_col))
    ]


def _explode_link_keys(full_col: str, main_col: str) -> Column:
    return explode(array_compact(array(*_prefixed_keys(full_col, main_col))))


def _fandoms_with_link_keys(fandoms: DataFrame) -> DataFrame:
    keyed_fandoms = fandoms.withColumns(
        {"tag_norm": title_key("fandom_name"), "tag_main": main_key("fandom_name")}
    )
    return keyed_fandoms.withColumn(
        "link_key", _explode_link_keys("tag_norm", "tag_main")
    )


def link_best_titles(
    games: DataFrame, fandoms: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each game to the top fandom for its full key, falling back to its main key.

    Returns one row per game matched by `link_main_titles`; `how="left"` also keeps unmatched games.
    """
    top_fandom = _top_fandom(*FANDOM_COLUMNS, "tag_norm", "tag_main").withField(
        "candidate_count", count("*")
    )
    top_fandoms = LookupTable(
        _fandoms_with_link_keys(fandoms)
        .groupBy("link_key")
        .agg(top_fandom.alias("found")),
        "link_key",
    )
    linked = keyed_games = games.withColumns(
        {"name_norm": title_key("name"), "name_main": main_key("name")}
    )
    for match_col, key in zip(
        ("by_full_key", "by_main_key"), _prefixed_keys("name_norm", "name_main")
    ):
        linked = top_fandoms.join(
            linked.withColumn("link_key", key), "left"
        ).withColumnRenamed("found", match_col)
    best_matches = linked.withColumn(
        "found", coalesce("by_full_key", "by_main_key")
    ).select(*keyed_games.columns, "found.*")
    return (
        best_matches
        if how == "left"
        else best_matches.filter(col("fandom_name").isNotNull())
    )


def link_main_titles(games: DataFrame, fandoms: DataFrame) -> DataFrame:
    """Join games to fandoms on the full title or the main title (before the colon); empty keys never match.

    Returns one row per game and fandom full key. `match_kind` is `full` if the full keys match, otherwise `main`.
    """
    top_fandoms = (
        _fandoms_with_link_keys(fandoms)
        .groupBy("link_key", "tag_norm")
        .agg(
            _top_fandom(*FANDOM_COLUMNS, "tag_main").alias("winner"),
            count("*").alias("candidate_count"),
        )
        .select("link_key", "tag_norm", "winner.*", "candidate_count")
    )
    keyed_games = games.withColumns(
        {"name_norm": title_key("name"), "name_main": main_key("name")}
    )
    matches = lookup(
        keyed_games.withColumn(
            "link_key", _explode_link_keys("name_norm", "name_main")
        ),
        top_fandoms,
        "link_key",
    )
    same_title = col("name_norm") == col("tag_norm")
    is_duplicate_match = (
        col("link_key").startswith(":") & same_title & (col("name_norm") != "")
    )
    match_kind = when(same_title, "full").otherwise("main")
    return (
        matches.filter(~is_duplicate_match)
        .withColumn("match_kind", match_kind)
        .drop("link_key")
    )


def fuzzy_title_match(
    games: DataFrame, fandoms: DataFrame, min_length: int = MIN_FUZZY_LENGTH
) -> DataFrame:
    """Find the closest fandom within two edits for each game with no exact match. Skips short titles as ambiguous."""
    top_fandoms = LookupTable(
        fandoms_by_key(fandoms).select("tag_norm", "fandom_name", "fic_count"),
        "tag_norm",
    )
    keyed_games = games.select("appid", title_key("name").alias("tag_norm")).filter(
        length("tag_norm") >= min_length
    )
    unmatched = materialize(
        top_fandoms.join(keyed_games, "anti").withColumnRenamed("tag_norm", "name_norm")
    )
    similar_titles = edit_distance_join(
        unmatched.select(col("name_norm").alias("text")).distinct(),
        top_fandoms.rows.select(col("tag_norm").alias("target")),
    )
    candidates = similar_titles.withColumnsRenamed(
        {"text": "name_norm", "target": "tag_norm"}
    ).join(top_fandoms.rows, "tag_norm")
    best_matches = first_per_key(
        candidates, ["name_norm"], ["distance", desc("fic_count"), "fandom_name"]
    )
    matches = lookup(unmatched, best_matches, "name_norm")
    return matches.select(
        "appid", "name_norm", "fandom_name", "tag_norm", "distance", "fic_count"
    )
