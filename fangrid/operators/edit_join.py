"""Similarity join for strings within edit distance 2, with a per-string cost independent of table size.

Candidate pairs come from two filters, neither of which has false negatives.

Segment filter (based on Li et al., Pass-Join, 2011): split a target into five segments, and two edits leave at least
three intact. Each combination of three forms a blocking key, `part`. The key covers most of the string, so a common
phrase alone rarely causes a match. This is cheap unless the key itself is frequent, in which case the number of
matching targets grows with the table.

Deletion filter (Bocek et al., FastSS, 2007): two strings within two edits are equal after deleting up to two
characters from each. The cost is quadratic in the string's length and independent of the other strings.

The cheaper filter is chosen for each string by counting the targets that share its blocking keys.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bitwise_not,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    overlay,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from fangrid.operators.lookup import lookup
from fangrid.sources.scratch import materialize, materialize_with_metrics

MAX_EDITS = 2
NUM_SEGMENTS = 5

# Each segment combination is identified by the two segments it omits.
GAPS = list(combinations(range(NUM_SEGMENTS), MAX_EDITS))

# Deletion variants are shuffled and sorted, so each costs about as much as this many direct comparisons.
COMPARISONS_PER_VARIANT = 30
COMPARISONS_PER_SALT = 1_000_000
COMPARISONS_PER_TASK = 100_000_000


def edit_distance_join(
    texts: DataFrame,
    targets: DataFrame,
    comparisons_per_variant: float = COMPARISONS_PER_VARIANT,
) -> DataFrame:
    """Return all `text`, `target` pairs with a Levenshtein `distance` of at most 2. Inputs must be deduplicated."""
    target_signatures = targets.select(
        "target", _bigram_signature("target").alias("target_bigrams")
    )
    segment_index = materialize(
        _segment_hashes(target_signatures, "target", [(*gaps, 0, 0) for gaps in GAPS])
    )
    key_counts = segment_index.groupBy("part").agg(count("*").alias("candidates"))
    probes = materialize(
        lookup(
            _probe_keys(
                texts.select("text", _bigram_signature("text").alias("text_bigrams"))
            ),
            key_counts,
            "part",
        )
    )
    # Most keys match so few targets that comparing them directly is cheaper than choosing a strategy.
    is_rare = col("candidates") <= comparisons_per_variant

    deletion_cost = comparisons_per_variant * F.pow(F.length("text"), 2) / 2
    segment_cost = F.sum("candidates").over(Window.partitionBy("text"))
    frequent_probes = probes.filter(~is_rare)
    costed_probes, metrics = materialize_with_metrics(
        frequent_probes.withColumns(
            {
                "crowded": segment_cost > deletion_cost,
                "effort": least(deletion_cost / segment_cost, lit(1.0)),
            }
        ),
        crowded=count_if("crowded"),
        work=F.sum(col("candidates") * col("effort")),
    )
    # There are few rows but each is expensive, so derive the partition count from the estimated cost.
    num_partitions = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        int(metrics["work"] or 0) // COMPARISONS_PER_TASK,
    )

    pairs = _join_with_bigram_filter(probes.filter(is_rare), segment_index, ["part"])
    if metrics["work"]:
        pairs = pairs.unionByName(
            _candidates_by_segments(
                costed_probes.filter(~col("crowded")), segment_index, num_partitions
            )
        )
    if metrics["crowded"]:
        pairs = pairs.unionByName(
            _candidates_by_deletions(
                costed_probes.filter("crowded"), segment_index, num_partitions
            )
        )
    distances = pairs.withColumn("distance", levenshtein("text", "target", MAX_EDITS))
    return distances.filter(col("distance") >= 0).distinct()


def _candidates_by_segments(
    probes: DataFrame, segment_index: DataFrame, num_partitions: int
) -> DataFrame:
    """Return pairs that share a blocking key, salting each key in proportion to its comparison count."""
    salt_counts = materialize(
        probes.groupBy("part").agg(
            ceil(F.sum("candidates") / COMPARISONS_PER_SALT).alias("salts")
        )
    )
    salted_probes = probes.join(salt_counts, "part").withColumn(
        "salt", pmod(xxhash64("text"), "salts") + 1
    )
    salted_index = segment_index.join(salt_counts, "part").withColumn(
        "salt", explode(sequence(lit(1), "salts"))
    )
    salted_probes, salted_index = (
        side.repartition(num_partitions, "part", "salt")
        for side in (salted_probes, salted_index)
    )
    return _join_with_bigram_filter(salted_probes, salted_index, ["part", "salt"])


def _join_with_bigram_filter(
    probes: DataFrame, segment_index: DataFrame, join_keys: list[str]
) -> DataFrame:
    # An edit removes at most two bigrams. This bound prunes most pairs much faster than computing their distance.
    a = col("text_bigrams")
    b = col("target_bigrams")
    missing_bigrams = greatest(
        bit_count(a.bitwiseAND(bitwise_not(b))), bit_count(b.bitwiseAND(bitwise_not(a)))
    )
    return (
        probes.join(segment_index.hint("merge"), join_keys)
        .filter(missing_bigrams <= 2 * MAX_EDITS)
        .select("text", "target")
    )


def _candidates_by_deletions(
    probes: DataFrame, segment_index: DataFrame, num_partitions: int
) -> DataFrame:
    """Return pairs that share a deletion variant. Only targets sharing a blocking key with some text can match."""
    candidate_targets = segment_index.join(
        materialize(probes.select("part").distinct()), "part", "semi"
    )
    text_variants, target_variants = (
        _deletion_variants(
            side.select(col_name).repartition(num_partitions, col_name).distinct(),
            col_name,
        )
        for side, col_name in ((probes, "text"), (candidate_targets, "target"))
    )
    # Size estimates ignore the explode into variants, so force a sort-merge join to prevent a broadcast.
    return text_variants.join(target_variants.hint("merge"), "variant").select(
        "text", "target"
    )


def _bigram_signature(col_name: str) -> Column:
    """Return a 64-bit signature in which each of the string's bigrams is hashed to one bit."""
    chars = f"split({col_name}, '')"
    next_chars = f"split(substring({col_name}, 2), '')"
    bits = f"zip_with({chars}, {next_chars}, (a, b) -> shiftleft(1L, hash(a, b) & 63))"
    return expr(f"aggregate({bits}, 0L, (seen, bit) -> seen | bit)")


def _segment_hashes(
    df: DataFrame, col_name: str, alignments: list[tuple[int, int, int, int]]
) -> DataFrame:
    """For each alignment, hash the segments that a matching target would share with the string into `part`.

    An alignment holds the two gap indexes, then how much longer the string is than the target in the first gap and
    in both gaps combined.
    """
    field_names = ("first", "second", "shift", "longer_by")
    structs = (
        struct(*(lit(value).alias(name) for name, value in zip(field_names, alignment)))
        for alignment in alignments
    )
    first_gap, second_gap, shift, length_diff = map(col, field_names)
    target_length = col("length") - length_diff

    def segment_start(segment: Column) -> Column:
        return (target_length * segment / NUM_SEGMENTS).cast("int")

    prefix = substring(col_name, 1, segment_start(first_gap))
    middle = substring(
        col_name,
        segment_start(first_gap + 1) + shift + 1,
        segment_start(second_gap) - segment_start(first_gap + 1),
    )
    suffix = substring(
        col_name, segment_start(second_gap + 1) + length_diff + 1, target_length
    )
    aligned = df.withColumn("length", F.length(col_name)).select(
        "*", inline(array(*structs))
    )
    return aligned.select(
        *df.columns,
        xxhash64(target_length, first_gap, second_gap, prefix, middle, suffix).alias(
            "part"
        ),
    )


def _probe_keys(texts: DataFrame) -> DataFrame:
    """Generate the blocking keys under which each text's matching targets may be indexed.

    Each gap absorbs one edit. Adjacent gaps have no middle segment to shift, and also cover two edits in one segment.
    """
    alignments = {
        (
            first_gap,
            second_gap,
            first_shift if second_gap > first_gap + 1 else 0,
            first_shift + second_shift,
        )
        for first_gap, second_gap in GAPS
        for first_shift in (-1, 0, 1)
        for second_shift in (-1, 0, 1)
    }
    return _segment_hashes(texts, "text", sorted(alignments))


def _deletion_variants(df: DataFrame, col_name: str) -> DataFrame:
    """Hash every variant of each string with up to two characters deleted. Deleting past the end is a no-op."""
    length = F.length(col_name)
    first_positions = df.select(
        col_name, explode(sequence(lit(1), length + 1)).alias("first")
    )
    position_pairs = first_positions.withColumn(
        "second", explode(sequence("first", greatest("first", length)))
    )
    variant = overlay(overlay(col_name, lit(""), "first", 1), lit(""), "second", 1)
    return position_pairs.select(col_name, xxhash64(variant).alias("variant"))
