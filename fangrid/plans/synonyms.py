"""Resolve tag synonyms and group related titles into franchises."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    posexplode,
    struct,
    when,
)

from fangrid.functions.titles import PLACEHOLDER_KEYS, main_key, title_key
from fangrid.functions.values import safe_ratio
from fangrid.operators.graph import connected_components, resolve_roots
from fangrid.operators.hubs import HotKeys
from fangrid.operators.lookup import LookupTable, lookup
from fangrid.plans.cleaning import clean_tags, typed_works
from fangrid.plans.fandoms import fandom_lookup, lookup_work_tags
from fangrid.sources.scratch import materialize


def _merger_links(raw_tags: DataFrame) -> DataFrame:
    """Return edges from merged tags (`node`) to their targets (`next`), flagging whether each target `exists`."""
    edges = raw_tags.select(
        col("id").alias("node"), col("merger_id").alias("next")
    ).filter("next IS NOT NULL")
    tag_ids = raw_tags.select(col("id").alias("next"), lit(True).alias("exists"))
    return materialize(
        HotKeys(edges, ["next"])
        .join(edges, tag_ids, "next", "left")
        .fillna(False, ["exists"])
    )


def resolve_mergers(raw_tags: DataFrame) -> DataFrame:
    """Return each tag's root tag and hop count; `status` is `resolved`, `dangling` or `cycle`."""
    edges = _merger_links(raw_tags)
    path = struct("root", "hops").alias("walk")
    paths = resolve_roots(edges.filter("exists")).select(col("node").alias("id"), path)
    is_root = col("walk").isNull()
    tag_roots = raw_tags.join(paths, "id", "left").select(
        "id",
        when(is_root, col("id")).otherwise(col("walk.root")).alias("root_id"),
        when(is_root, 0).otherwise(col("walk.hops")).cast("int").alias("hops"),
    )
    dangling = edges.filter(~col("exists")).select(
        col("node").alias("root_id"), lit("dangling").alias("status")
    )
    status = when(col("root_id").isNull(), "cycle").otherwise(
        coalesce("status", lit("resolved"))
    )
    return lookup(tag_roots, dangling, "root_id", "left").select(
        "id", status.alias("status"), "root_id", "hops"
    )


def fandom_roots(raw_tags: DataFrame) -> DataFrame:
    """Return each fandom tag's `id`, `name` and `root_id`. A tag whose merge chain has a cycle is its own root."""
    roots = resolve_roots(_merger_links(raw_tags).filter("exists")).withColumnRenamed(
        "node", "id"
    )
    root_id = coalesce("root", "id").alias("root_id")
    return clean_tags(raw_tags).join(roots, "id", "left").select("id", "name", root_id)


def canonical_fandom_stats(works: DataFrame, raw_tags: DataFrame) -> DataFrame:
    """Aggregate works by root tag, counting a work once even if it is tagged with several synonyms."""
    tagged = lookup_work_tags(
        typed_works(works),
        fandom_lookup(fandom_roots(raw_tags), "root_id"),
        ["word_count"],
    )
    exploded = tagged.select("*", posexplode("matches").alias("at", "tag"))
    is_first_for_root = (
        array_position("matches.root_id", col("tag.root_id")) == col("at") + 1
    )
    weight = when(is_first_for_root, col("weight"))
    tag_stats = exploded.groupBy("tag.root_id", "tag.fandom_id").agg(
        F.sum(weight).alias("works"),
        F.sum(weight * col("word_count")).alias("words"),
        F.sum(when(col("word_count").isNotNull(), weight)).alias("measured"),
    )
    root_stats = tag_stats.groupBy("root_id").agg(
        count("*").alias("tag_count"),
        F.sum("works").alias("work_count"),
        safe_ratio(F.sum("words"), F.sum("measured")).alias("avg_word_count"),
    )
    return raw_tags.select(
        col("id").alias("root_id"), col("name").alias("root_name")
    ).join(root_stats, "root_id")


def _titles_with_keys(raw_games: DataFrame, raw_tags: DataFrame) -> DataFrame:
    games = raw_games.filter(col("name").isNotNull()).select(
        lit("game").alias("source"),
        col("appid").cast("string").alias("source_id"),
        col("name").alias("title"),
    )
    fandoms = clean_tags(raw_tags).select(
        lit("fandom").alias("source"),
        col("id").alias("source_id"),
        col("name").alias("title"),
        "merger_id",
    )
    titles = games.unionByName(fandoms, allowMissingColumns=True)
    return titles.withColumns(
        {"title_key": title_key("title"), "main_key": main_key("title")}
    )


def title_keys(raw_games: DataFrame, raw_tags: DataFrame) -> DataFrame:
    """Return the full-title and main-title join keys for every named game and fandom tag."""
    return _titles_with_keys(raw_games, raw_tags).drop("merger_id")


def _key_node(key_col: str) -> Column:
    return when(
        ~col(key_col).isin(*PLACEHOLDER_KEYS), concat(lit(f"{key_col}:"), key_col)
    )


def franchise_groups(raw_games: DataFrame, raw_tags: DataFrame) -> DataFrame:
    """Assign each game and fandom tag to a franchise: its connected component over shared keys and tag mergers.

    Graph nodes are keys rather than titles, so titles that share a key collapse into one node without adding edges.
    """
    member_id = concat_ws(":", "source", "source_id")
    members = materialize(
        _titles_with_keys(raw_games, raw_tags).select(
            "source",
            "source_id",
            "merger_id",
            coalesce(_key_node("title_key"), _key_node("main_key"), member_id).alias(
                "node"
            ),
            _key_node("main_key").alias("series"),
        )
    )
    fandoms = members.filter(col("source") == "fandom")
    targets = fandoms.select(
        col("source_id").alias("merger_id"), col("node").alias("target")
    )
    merged_tags = fandoms.filter(col("merger_id").isNotNull())
    mergers = HotKeys(merged_tags, ["merger_id"]).join(
        merged_tags, targets, "merger_id"
    )
    edges = members.select("node", "series").union(mergers.select("node", "target"))
    components = LookupTable(
        connected_components(edges.toDF("a", "b").distinct()), "node"
    )
    labeled = components.join(members.select("source", "source_id", "node"), "left")
    labeled = materialize(
        labeled.select(
            "source", "source_id", coalesce("component", "node").alias("component")
        )
    )
    franchises = labeled.groupBy("component").agg(
        F.min(member_id).alias("franchise_id"),
        count_if(col("source") == "game").alias("game_count"),
        count_if(col("source") == "fandom").alias("fandom_count"),
    )
    return lookup(labeled, franchises, "component").drop("component")
