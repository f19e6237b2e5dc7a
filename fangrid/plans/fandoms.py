"""Work-to-fandom joins and the per-fandom statistics used by downstream analyses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
)

from fangrid.functions.values import to_flag, safe_ratio, to_number
from fangrid.functions.works import is_long, tag_tokens
from fangrid.operators import quantiles
from fangrid.operators.baskets import lookup_array_keys
from fangrid.operators.lookup import LookupTable
from fangrid.operators.picking import top_k
from fangrid.plans.cleaning import typed_works

FANDOM_COLUMNS = ["fandom_name", "fic_count", "avg_word_count", "cached_count"]
TOTALS_SCHEMA = (
    "fandom_name string, fic_count bigint, total_words double, measured_count bigint"
)


def fandom_lookup(fandom_tags: DataFrame, *extra_cols: Column | str) -> LookupTable:
    """Build a lookup table of fandom tags keyed by `fandom_id`, with optional extra columns."""
    return LookupTable(
        fandom_tags.select(col("id").alias("fandom_id"), *extra_cols), "fandom_id"
    )


def explode_distinct_tags(
    works: DataFrame, columns: Sequence[str] = (), name: str = "fandom_id"
) -> DataFrame:
    """Explode each work into one row per distinct tag token."""
    return works.select(*columns, explode(array_distinct(tag_tokens())).alias(name))


def lookup_work_tags(
    works: DataFrame, tag_lookup: LookupTable, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Look up each work's distinct tags and return them as `matches`. Each row represents `weight` identical works."""
    return lookup_array_keys(
        works, array_distinct(tag_tokens()), "tags", tag_lookup, passthrough_cols
    )


def fandom_name_lookup(fandom_tags: DataFrame) -> LookupTable:
    return fandom_lookup(
        fandom_tags,
        col("name").alias("fandom_name"),
        to_number("cached_count").alias("cached"),
    )


def work_fandom_pairs(works: DataFrame, fandom_tags: DataFrame) -> DataFrame:
    """Build the work-to-fandom bridge table: one row per tag token matching a fandom ID, including duplicates."""
    passthrough_cols = ["creation_date", "language", "complete", "word_count"]
    name_lookup = fandom_lookup(fandom_tags, col("name").alias("fandom_name"))
    pairs = name_lookup.join_each(typed_works(works), tag_tokens(), passthrough_cols)
    return pairs.select(
        *passthrough_cols, col("fandom_id").alias("tag_id"), "fandom_name"
    )


def fandom_totals(works: DataFrame, fandoms: LookupTable) -> DataFrame:
    """Compute counts and sums per fandom name using `fandom_name_lookup`. Totals are additive across batches."""
    word_counts = works.select(to_number("word_count").alias("words"), "tags")
    tokens = word_counts.select("words", explode(tag_tokens()).alias("fandom_id"))
    words = col("words")
    partial_sums = fandoms.partial_sums(
        tokens, [], uses=lit(1), words=words, measured=to_flag(words.isNotNull())
    )
    return partial_sums.groupBy("fandom_name").agg(
        F.sum("uses").alias("fic_count"),
        F.sum("words").alias("total_words"),
        F.sum("measured").alias("measured_count"),
        F.sum(col("cached") * col("uses")).alias("cached_count"),
    )


def avg_word_count() -> Column:
    """Compute the mean word count from the `fandom_totals` columns."""
    return safe_ratio("total_words", "measured_count").alias("avg_word_count")


def fandom_stats(works: DataFrame, fandom_tags: DataFrame) -> DataFrame:
    """Compute the work count and mean word count per fandom name, merging tags with identical names.

    Every tag occurrence counts, including duplicates within a work. `cached_count` is the tag's cached count
    multiplied by its number of occurrences.
    """
    totals = fandom_totals(works, fandom_name_lookup(fandom_tags))
    return totals.select("fandom_name", "fic_count", avg_word_count(), "cached_count")


def top_fandoms(fandoms: DataFrame, k: int = 20) -> DataFrame:
    return top_k(fandoms, [desc("fic_count"), "fandom_name"], k)


def works_per_tag(works: DataFrame, fandoms: LookupTable) -> DataFrame:
    """Compute `work_count` for each fandom tag in use, counting each work once per tag."""
    return fandoms.sums(explode_distinct_tags(works), ["fandom_id"], work_count=lit(1))


def fandom_profile(works: DataFrame, fandom_tags: DataFrame) -> DataFrame:
    """Compute each fandom tag's date range, language count, completion rate and exact word-count quantiles."""
    passthrough_cols = ["word_count", "language_clean", "created_on", "is_complete"]
    histogram = quantiles.histogram(
        fandom_lookup(fandom_tags).join_each(
            typed_works(works), array_distinct(tag_tokens()), passthrough_cols
        ),
        ["fandom_id"],
        "word_count",
        F.min("created_on").alias("first_date"),
        F.max("created_on").alias("last_date"),
        count_if("is_complete").alias("completed"),
        detail=["language_clean"],
    )
    work_count = F.sum("rows")
    return histogram.groupBy("fandom_id").agg(
        work_count.alias("work_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        count_distinct("language_clean").alias("language_count"),
        (F.sum("completed") / work_count).alias("complete_share"),
        (quantiles.count_where(is_long()) / work_count).alias("long_share"),
        quantiles.lower_median("word_count").alias("median_words"),
        quantiles.percentile("word_count", 90).alias("p90_words"),
    )
