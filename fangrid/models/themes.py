"""Story themes: groups of freeform tags that co-occur more often than expected by chance.

A work has too few freeform tags for a per-document topic model, and the number of themes is unknown. Themes are
therefore learned from the whole archive, by community detection on the tag co-occurrence graph. A tag too rare to
be in the graph is assigned to the theme it co-occurs with most, so every use of a tag is counted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    desc,
    sort_array,
    struct,
    when,
)

from fangrid.operators.baskets import Baskets, count_cross_pairs, explode_cross_pairs
from fangrid.operators.communities import detect_communities
from fangrid.operators.lookup import LookupTable, lookup
from fangrid.operators.picking import first_per_key, top_k_per_group
from fangrid.plans.cleaning import clean_tags
from fangrid.plans.tagging import fandoms_and_tags
from fangrid.sources.scratch import materialize, stored_compactly

# Minimum number of shared works for an edge between two tags; a single co-occurrence may be noise.
MIN_SHARED_WORKS = 2

TAGS_PER_LABEL = 3


@stored_compactly()
def fandom_themes(works: DataFrame, raw_tags: DataFrame) -> DataFrame:
    """Return each fandom's theme distribution, weighted by freeform tag usage on its works.

    A theme is identified by its most used tag and labelled with the names of its top tags.
    """
    tagged = materialize(
        fandoms_and_tags(works, raw_tags, ["Freeform"]).withColumn("tag", col("tag.id"))
    )
    themes = _learn_themes(
        Baskets(tagged.select(col("tag").alias("items"), "weight"), merge_narrow=False)
    )
    tag_uses = explode_cross_pairs(tagged, "fandom_id", "tag").withColumnRenamed(
        "tag", "id"
    )
    by_fandom_theme = lookup(tag_uses, themes.select("id", "community"), "id").groupBy(
        "fandom_id", "community"
    )
    theme_counts = materialize(by_fandom_theme.agg(F.sum("weight").alias("tag_uses")))
    names = clean_tags(raw_tags).select(
        col("id").alias("fandom_id"), col("name").alias("fandom_name")
    )
    totals = names.join(
        theme_counts.groupBy("fandom_id").agg(F.sum("tag_uses").alias("all_uses")),
        "fandom_id",
    )
    share = (col("tag_uses") / col("all_uses")).alias("theme_share")
    labelled = lookup(theme_counts, _build_theme_labels(themes, raw_tags), "community")
    return lookup(labelled, totals, "fandom_id").select(
        *names.columns, "theme_id", "theme_label", "tag_uses", share
    )


def _learn_themes(baskets: Baskets) -> DataFrame:
    """Return `community` and `uses` per tag `id`. A tag that never co-occurs with a graph tag forms its own theme."""
    graph_tags = detect_communities(baskets.pairs(MIN_SHARED_WORKS)).select(
        col("node").alias("item"), "community"
    )
    graph_tags = LookupTable(graph_tags, "item")
    tags = materialize(baskets.item_weights().join(graph_tags.rows, "item", "left"))
    rare_tags = tags.filter(col("community").isNull()).drop("community")
    rare_tag_baskets = (
        lookup(baskets.members, rare_tags.select("item"), "item", "semi")
        .select("basket")
        .distinct()
    )
    members = materialize(
        lookup(
            baskets.members.select("basket", "weight", "item"),
            rare_tag_baskets,
            "basket",
            "semi",
        )
    )
    by_basket = (
        graph_tags.join(members, "left")
        .repartition("basket")
        .groupBy("basket", "weight")
    )
    basket_arrays = by_basket.agg(
        sort_array(collect_list(when(col("community").isNull(), col("item")))).alias(
            "item"
        ),
        sort_array(collect_list("community")).alias("community"),
    )
    cooccurrences = count_cross_pairs(
        materialize(basket_arrays.drop("basket")), "item", "community"
    )
    assignments = first_per_key(
        cooccurrences, ["item"], [desc("weight"), "community"]
    ).drop("weight")
    tags = tags.filter(col("community").isNotNull()).unionByName(
        rare_tags.join(assignments, "item", "left")
    )
    return materialize(
        tags.select("item", coalesce("community", "item"), "weight").toDF(
            "id", "community", "uses"
        )
    )


def _build_theme_labels(theme_tags: DataFrame, raw_tags: DataFrame) -> DataFrame:
    top_tags = top_k_per_group(
        theme_tags, ["community"], [desc("uses"), "id"], TAGS_PER_LABEL
    )
    named_tags = lookup(
        raw_tags.select("id", coalesce("name", "id").alias("name")), top_tags, "id"
    )
    ranked_tags = sort_array(collect_list(struct("place", "id", "name")))
    return named_tags.groupBy("community").agg(
        ranked_tags[0]["id"].alias("theme_id"),
        array_join(ranked_tags["name"], " / ").alias("theme_label"),
    )
