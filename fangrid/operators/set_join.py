"""Jaccard set similarity join using prefix filtering (Xiao et al., PPJoin, 2008).

With each set's items sorted by ascending frequency, two similar sets must share an item in their prefixes. Frequent
items sort last, so they generate no candidates. Sets are kept as one row per member throughout, regardless of size.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from fangrid.operators.hubs import balanced_join
from fangrid.operators.lookup import lookup
from fangrid.operators.ordered import OrderedGroups
from fangrid.sources.scratch import materialize


def jaccard_self_join(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return owner pairs `a` < `b` whose sets have a `jaccard` of at least `threshold`, with their `shared` item count.

    `members` must have distinct `owner`, `item` rows. Sets with fewer than `min_size` items are excluded.
    """
    members = materialize(members.select("owner", "item"))
    ordered = OrderedGroups.of(
        lookup(members, _merge_equivalent_items(members), "item"),
        ["owner"],
        ["uses", "item"],
    )
    suffix_size = col("size") - col("position") + col("weight")
    ranked = materialize(
        ordered.running_sum("position", "weight")
        .total("size", "weight")
        .rows.filter((col("size") >= min_size) & (col("uses") > 1))
        .select("item", "owner", "size", suffix_size.alias("left"), "weight")
    )
    candidates = materialize(
        _prefix_filter_candidates(ranked.drop("weight"), threshold)
    )
    candidate_items = balanced_join(
        candidates,
        ranked.select(col("owner").alias("small"), "item", "weight"),
        "small",
    )
    shared_items = candidate_items.join(
        ranked.select(col("owner").alias("large"), "item"), ["large", "item"]
    )
    overlaps = shared_items.groupBy("small", "large", "sizes").agg(
        F.sum("weight").alias("shared")
    )
    union_size = col("sizes") - col("shared")
    return overlaps.filter(
        col("shared") * threshold.denominator >= union_size * threshold.numerator
    ).select(
        least("small", "large").alias("a"),
        greatest("small", "large").alias("b"),
        "shared",
        (col("shared") / union_size).alias("jaccard"),
    )


def _merge_equivalent_items(members: DataFrame) -> DataFrame:
    """Collapse items with identical owners, which always co-occur, into one `item` with their count as `weight`."""
    owners_fingerprint = struct(
        *(bit_xor(xxhash64(lit(seed), "owner")) for seed in (0, 1))
    ).alias("owners")
    items = members.groupBy("item").agg(count("*").alias("uses"), owners_fingerprint)
    return (
        items.groupBy("uses", "owners")
        .agg(F.min("item").alias("item"), count("*").alias("weight"))
        .drop("owners")
    )


def _prefix_filter_candidates(ranked: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs that share an item whose inclusive suffix size (`left`) is large enough to reach the threshold."""
    p, q = threshold.numerator, threshold.denominator
    suffix_size, size = col("left"), col("size")
    small_prefixes = ranked.filter(suffix_size * (p + q) >= size * (2 * p)).toDF(
        "item", "small", "small_size", "small_left"
    )
    large_prefixes = ranked.filter(suffix_size * q >= size * p).toDF(
        "item", "large", "large_size", "large_left"
    )
    combined_size = col("small_size") + col("large_size")
    is_ordered = (col("small_size") < col("large_size")) | (
        (col("small_size") == col("large_size")) & (col("small") < col("large"))
    )
    can_meet_threshold = (
        least("small_left", "large_left") * (p + q) >= combined_size * p
    )
    pairs = balanced_join(small_prefixes, large_prefixes, "item").filter(
        is_ordered & can_meet_threshold
    )
    return pairs.select("small", "large", combined_size.alias("sizes")).distinct()
