"""Approximate aggregations in bounded memory, for when an exact result does not justify a full shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    posexplode_outer,
    replace,
    struct,
    when,
    xxhash64,
    year,
)

from fangrid.functions.works import distinct_tags
from fangrid.operators.quantiles import SKETCH_ACCURACY, sketched_median
from fangrid.parallel import coalesce_to_task_slots
from fangrid.plans.cleaning import filter_dated_works, typed_works

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14

# The count error of a frequent-items sketch is at most this factor times n / m, for n items and m counters.
FREQUENT_ITEMS_ERROR = 3.5
MAX_COUNTERS = 1_000_000


def approximate_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact non-null count and approximate median of each numeric column."""
    summaries = (
        struct(
            lit(name).alias("column_name"),
            count(name).alias("value_count"),
            sketched_median(col(name).cast("double")).alias("median_value"),
        )
        for name in columns
    )
    return (
        coalesce_to_task_slots(df)
        .agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
    )


def word_count_quantiles(
    works: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate word count quantiles, overall and per language, in a single scan."""
    word_counts = typed_works(coalesce_to_task_slots(works)).filter(
        col("word_count").isNotNull()
    )
    aggregated = word_counts.rollup("language_clean").agg(
        when(grouping("language_clean") == 1, "all")
        .otherwise("language")
        .alias("scope"),
        count("*").alias("value_count"),
        percentile_approx(
            "word_count",
            [percentile / 100 for percentile in percentiles],
            SKETCH_ACCURACY,
        ).alias("values"),
    )
    exploded = aggregated.select("*", posexplode("values").alias("at", "word_count"))
    percentile = lit(list(percentiles))[col("at")]
    return exploded.select(
        "scope", "language_clean", percentile.alias("pct"), "value_count", "word_count"
    )


def yearly_tag_summaries(works: DataFrame) -> DataFrame:
    """Compute each year's work count and a mergeable HyperLogLog `sketch` of its tags."""
    dated_works = filter_dated_works(coalesce_to_task_slots(works)).select(
        year("created_on").alias("creation_year"), "tags"
    )
    tokens = dated_works.select(
        "creation_year", posexplode_outer(distinct_tags()).alias("at", "token")
    )
    return tokens.groupBy("creation_year").agg(
        count_if(coalesce("at", lit(0)) == 0).alias("work_count"),
        hll_sketch_agg("token", HLL_LOG_REGISTERS).alias("sketch"),
    )


def distinct_tags_by_year(summaries: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct tag counts from summaries alone. A year may have several summaries."""
    yearly_sketches = summaries.groupBy("creation_year").agg(
        F.sum("work_count").alias("work_count"), hll_union_agg("sketch").alias("sketch")
    )
    # One row per calendar year, so the unpartitioned window is small.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("creation_year"))
    return yearly_sketches.select(
        "creation_year",
        "work_count",
        hll_sketch_estimate("sketch").alias("distinct_tags"),
        hll_sketch_estimate(cumulative_sketch).alias("distinct_tags_so_far"),
    )


def frequent_tags(
    works: DataFrame, min_support: float = 0.01, max_error: float = 0.001
) -> DataFrame:
    """Find all tags on at least a `min_support` fraction of works, with count error at most `max_error` * total works.

    Tags up to 2 * `max_error` below `min_support` may also be returned. Memory depends on the mean tags per work, not
    on the number of works or tags. Tags are hash-partitioned across enough sketches to keep each at most half full.
    """
    separator_count = length("tags") - length(replace("tags", lit("+")))
    work_count, tokens_per_work = works.agg(
        count("*"), coalesce(avg(separator_count + 1), lit(1.0))
    ).first()
    support_cutoff = min_support - max_error
    required_counters = math.ceil(FREQUENT_ITEMS_ERROR * tokens_per_work / max_error)
    sketch_size = min(required_counters, MAX_COUNTERS)
    sketch_count = math.ceil(2 * required_counters / MAX_COUNTERS)
    k = min(sketch_size, math.ceil(tokens_per_work / (support_cutoff - max_error)))
    top_k = call_function("approx_top_k", col("tag_id"), lit(k), lit(sketch_size))
    tokens = coalesce_to_task_slots(
        works.select(explode(distinct_tags()).alias("tag_id"))
    )
    sketches = tokens.groupBy(pmod(xxhash64("tag_id"), lit(sketch_count))).agg(
        top_k.alias("top")
    )
    counts = sketches.select(inline("top")).toDF("tag_id", "estimated_works")
    return counts.filter(col("estimated_works") >= support_cutoff * work_count)
