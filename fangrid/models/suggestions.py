"""Suggest a fandom for a work from its feature tags: characters and relationships (the `clue` column)."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    ceil,
    coalesce,
    col,
    concat_ws,
    desc_nulls_last,
    explode,
    lit,
    min_by,
    size,
    struct,
    when,
)

from fangrid import report
from fangrid.functions.values import content_hash, to_flag, to_date
from fangrid.functions.works import tag_tokens
from fangrid.models.classifier import TEST
from fangrid.models.long_works import HOLDOUT_START_DATE
from fangrid.operators.baskets import count_cross_pairs
from fangrid.operators.lookup import LookupTable, lookup
from fangrid.operators.picking import first_per_key
from fangrid.plans.tagging import fandoms_and_tags
from fangrid.sources.scratch import materialize, stored_compactly

FEATURE_TAG_TYPES = ("Character", "Relationship")

# Votes are scaled to integers so that totals, and any ties between them, do not depend on summation order.
VOTE_SCALE = 1_000_000


@stored_compactly()
def suggest_fandoms(
    works: DataFrame, raw_tags: DataFrame, held_out_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return a `suggested_id` for each work that has a feature tag and is not in the training set.

    Trains on works created before `held_out_from` that have a fandom. Each feature tag votes for its most frequent
    fandom, weighted by how often they co-occur. The suggestion is null when none of a work's feature tags was seen
    in training.
    """
    is_early = coalesce(to_date("creation_date") < held_out_from, lit(False))
    keyed = works.withColumn("is_early", is_early).withColumn(
        "kind", content_hash(concat_ws(" ", "is_early", "tags"))
    )
    tagged = fandoms_and_tags(
        keyed, raw_tags, FEATURE_TAG_TYPES, ["kind", "is_early"]
    ).filter(size("tag") > 0)
    has_fandom = size("fandom_id") > 0
    is_training = col("is_early") & has_fandom
    # Training works get no suggestion, so they do not need the `kind` join key.
    projections = {"clue": col("tag.id"), "kind": when(~is_training, col("kind"))}
    tagged = materialize(tagged.withColumns(projections).drop("tag"))

    split = when(has_fandom, TEST).otherwise("unlabelled").alias("split")
    feature_tags = tagged.filter(~is_training).select(
        "kind", split, explode("clue").alias("clue")
    )
    votes = _learn_votes(tagged.filter(is_training)).join(feature_tags, "left")
    vote_totals = votes.groupBy("kind", "split", "suggested_id").agg(
        F.sum("strength").alias("votes")
    )
    top_fandoms = first_per_key(
        vote_totals, ["kind"], [desc_nulls_last("votes"), "suggested_id"]
    ).drop("votes")
    suggestions = materialize(
        lookup(keyed.select("kind", "creation_date", "tags"), top_fandoms, "kind").drop(
            "kind"
        )
    )
    if report.is_enabled():
        report.figures("fandom suggestions", held_out_hit_rate=hit_rate(suggestions))
    return suggestions


def _learn_votes(training: DataFrame) -> LookupTable:
    """Return each feature tag's top fandom and its share of the tag's works, smoothed to discount rare tags."""
    share = F.max("weight") / (F.sum("weight") + 1)
    votes = (
        count_cross_pairs(training, "clue", "fandom_id")
        .groupBy("clue")
        .agg(
            min_by("fandom_id", struct(-col("weight"), "fandom_id")).alias(
                "suggested_id"
            ),
            ceil(share * VOTE_SCALE).alias("strength"),
        )
    )
    return LookupTable(votes, "clue")


def hit_rate(suggestions: DataFrame) -> float | None:
    """Return the fraction of test works whose tags include the suggested fandom."""
    hit = to_flag(array_contains(tag_tokens(), col("suggested_id")))
    return suggestions.filter(col("split") == TEST).agg(avg(hit)).first()[0]
