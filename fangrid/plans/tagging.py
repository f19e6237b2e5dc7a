"""Tag co-occurrence analysis."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_position,
    array_remove,
    col,
    desc,
    element_at,
    explode,
    lit,
    size,
    sort_array,
)

from fangrid.operators.baskets import count_cross_pairs, frequent_itemsets
from fangrid.operators.lookup import LookupTable, lookup
from fangrid.operators.picking import top_k_per_group
from fangrid.operators.set_join import jaccard_self_join
from fangrid.plans.cleaning import is_named_tag
from fangrid.plans.fandoms import lookup_work_tags, explode_distinct_tags
from fangrid.sources.scratch import materialize, stored_compactly

STORY_TAG_TYPES = ("Character", "Relationship", "Freeform")


def fandoms_and_tags(
    works: DataFrame,
    raw_tags: DataFrame,
    tag_types: Sequence[str],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Collect each work's fandom tags into the array `fandom_id` and its tags of the given types into the array `tag`.

    Each tag is a struct of `id` and `type_no`, a 1-based index into `tag_types` that is more compact than the type
    name. Each row represents `weight` identical works.
    """
    selected_tags = raw_tags.filter(is_named_tag() | col("type").isin(*tag_types))
    type_no = (
        (array_position(lit(["Fandom", *tag_types]), col("type")) - 1)
        .cast("int")
        .alias("type_no")
    )
    return lookup_work_tags(
        works, LookupTable(selected_tags.select("id", type_no), "id"), passthrough_cols
    ).select(
        *passthrough_cols,
        F.filter("matches", lambda tag: tag["type_no"] == 0)["id"].alias("fandom_id"),
        F.filter("matches", lambda tag: tag["type_no"] > 0).alias("tag"),
        "weight",
    )


@stored_compactly()
def fandom_tag_counts(
    works: DataFrame, raw_tags: DataFrame, tag_types: Sequence[str]
) -> DataFrame:
    """Return `work_count` per fandom and tag of the given types; `type_no` is a 1-based index into `tag_types`.

    Each fandom also has one row with a null `tag_id`, which holds its total work count.
    """
    work_tags = materialize(fandoms_and_tags(works, raw_tags, tag_types))
    with_null_tag = work_tags.withColumn("tag", array_append("tag", lit(None)))
    counts = count_cross_pairs(
        with_null_tag, "fandom_id", "tag", fields=["type_no", "id"], deal_by_left=True
    )
    return counts.withColumnsRenamed({"id": "tag_id", "weight": "work_count"})


def fandom_top_tags(works: DataFrame, raw_tags: DataFrame, k: int = 5) -> DataFrame:
    """Return each fandom's top `k` tags per story tag type, with the share of its works that use each tag."""
    counts = fandom_tag_counts(works, raw_tags, STORY_TAG_TYPES)
    # A fandom's total row has a null type, so it ranks first in its own group. Only the top k rows are materialized.
    top_tags = materialize(
        top_k_per_group(
            counts, ["fandom_id", "type_no"], [desc("work_count"), "tag_id"], k
        )
    )
    is_total = col("tag_id").isNull()
    totals = top_tags.filter(is_total).select(
        "fandom_id", col("work_count").alias("fandom_works")
    )
    tag_names = raw_tags.select(
        col("id").alias("tag_id"), col("name").alias("tag_name")
    )
    work_share = (col("work_count") / col("fandom_works")).alias("work_share")
    enriched = lookup(top_tags.filter(~is_total), tag_names, "tag_id").join(
        totals, "fandom_id"
    )
    tag_type = element_at(lit(list(STORY_TAG_TYPES)), col("type_no")).alias("tag_type")
    return enriched.select(
        "fandom_id", tag_type, "place", "tag_id", "tag_name", "work_count", work_share
    )


def similar_fandoms(
    works: DataFrame,
    raw_tags: DataFrame,
    threshold: Fraction = Fraction(1, 2),
    min_size: int = 3,
) -> DataFrame:
    """Find fandom pairs by Jaccard similarity, using the characters tagged in at least two of each fandom's works."""
    counts = fandom_tag_counts(works, raw_tags, ["Character"])
    recurring_characters = counts.filter(
        col("tag_id").isNotNull() & (col("work_count") >= 2)
    )
    members = recurring_characters.select(
        col("fandom_id").alias("owner"), col("tag_id").alias("item")
    )
    return jaccard_self_join(members, threshold, min_size).toDF(
        "fandom_a", "fandom_b", "shared_characters", "jaccard"
    )


def association_rules(
    works: DataFrame,
    raw_tags: DataFrame,
    min_support: Fraction = Fraction(1, 200),
    min_works: int = 10,
    min_confidence: float = 0.25,
) -> DataFrame:
    """Mine single-consequent association rules over fandom and story tags."""
    work_count = works.count()
    min_support_count = max(min_works, math.ceil(min_support * work_count))
    eligible_tags = LookupTable(
        raw_tags.filter(col("type").isin("Fandom", *STORY_TAG_TYPES)).select("id"), "id"
    )
    tag_counts = eligible_tags.sums(
        explode_distinct_tags(works, name="id"), ["id"], uses=lit(1)
    )
    frequent_tags = LookupTable(
        tag_counts.filter(col("uses") >= min_support_count).select("id"), "id"
    )
    baskets = lookup_work_tags(works, frequent_tags).select(
        sort_array("matches.id").alias("items"), "weight"
    )
    itemsets = frequent_itemsets(baskets, min_support_count)

    exploded = itemsets.filter(size("itemset") > 1).withColumn(
        "consequent", explode("itemset")
    )
    rules = exploded.select(
        array_remove("itemset", col("consequent")).alias("given"),
        "consequent",
        "weight",
    )
    singletons = itemsets.filter(size("itemset") == 1).select(
        col("itemset")[0], "weight"
    )
    rules_with_support = rules.join(
        itemsets.toDF("given", "given_works"), "given"
    ).join(singletons.toDF("consequent", "consequent_works"), "consequent")
    confidence = col("weight") / col("given_works")
    return rules_with_support.filter(confidence >= min_confidence).select(
        array_join("given", "+").alias("antecedent"),
        "consequent",
        col("weight").alias("work_count"),
        confidence.alias("confidence"),
        (confidence * work_count / col("consequent_works")).alias("lift"),
    )
