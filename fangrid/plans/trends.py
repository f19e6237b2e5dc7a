"""Time series analysis of the archive and the catalog.

Works are pre-aggregated by fandom and calendar period before any window function runs, so even the largest
fandom contributes only one row per month or day to its partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    count_if,
    datediff,
    greatest,
    grouping_id,
    lag,
    lit,
    month,
    trunc,
    when,
    year,
)

from fangrid.functions.values import safe_ratio
from fangrid.functions.works import is_long
from fangrid.operators.ordered import OrderedGroups
from fangrid.plans.cleaning import filter_dated_works, typed_works
from fangrid.plans.fandoms import fandom_lookup, explode_distinct_tags

FORECAST_MONTHS = 12
MAX_STREAK_GAP_DAYS = 30


def monthly_activity(works: DataFrame, fandom_tags: DataFrame) -> DataFrame:
    """Return each fandom's monthly work and word totals, with the prior calendar month's and running work counts."""
    dated_works = filter_dated_works(works).withColumn(
        "month_start", trunc("created_on", "month")
    )
    counts = fandom_lookup(fandom_tags).sums(
        explode_distinct_tags(dated_works, ["month_start", "word_count"]),
        ["fandom_id", "month_start"],
        work_count=lit(1),
        total_words=col("word_count"),
    )
    window = Window.partitionBy("fandom_id").orderBy("month_start")
    is_consecutive_month = add_months(lag("month_start").over(window), 1) == col(
        "month_start"
    )
    return counts.select(
        "*",
        when(is_consecutive_month, lag("work_count").over(window))
        .otherwise(0)
        .alias("previous_count"),
        F.sum("work_count").over(window).alias("running_count"),
    )


def top_fandoms_per_year(
    works: DataFrame, fandom_tags: DataFrame, k: int = 20
) -> DataFrame:
    """Return the top `k` fandoms per year, with their share of that year's works and their previous year's rank."""
    dated_works = filter_dated_works(works).withColumn(
        "creation_year", year("created_on")
    )
    work_tags = explode_distinct_tags(dated_works, ["creation_year"])
    counts = fandom_lookup(fandom_tags).sums(
        work_tags, ["fandom_id", "creation_year"], work_count=lit(1)
    )
    with_sort_key = counts.withColumn("rank", -col("work_count"))
    ordered = OrderedGroups.of(with_sort_key, ["creation_year"], ["rank", "fandom_id"])
    ranked = ordered.running_sum("place", lit(1)).rows.withColumn(
        "place", col("place").cast("int")
    )
    prev_year_window = (
        Window.partitionBy("fandom_id").orderBy("creation_year").rangeBetween(-1, -1)
    )
    top_k = ranked.withColumn(
        "previous_place", F.max("place").over(prev_year_window)
    ).filter(col("place") <= k)
    yearly_totals = dated_works.groupBy("creation_year").agg(
        count("*").alias("year_works")
    )
    top_k_with_totals = top_k.join(broadcast(yearly_totals), "creation_year")
    fandom_names = fandom_tags.select(
        col("id").alias("fandom_id"), col("name").alias("fandom_name")
    )
    return fandom_names.join(broadcast(top_k_with_totals), "fandom_id").select(
        "creation_year",
        "place",
        "fandom_id",
        "fandom_name",
        "work_count",
        safe_ratio("work_count", "year_works").alias("year_share"),
        "previous_place",
    )


def works_cube(works: DataFrame) -> DataFrame:
    """Build a cube of works by year, language and completion; `rolled_up` is the bitmask of rolled-up dimensions.

    Works are pre-aggregated at the finest grain to avoid replicating each one across all eight grouping sets.
    """
    dimensions = ["creation_year", "language_clean", "is_complete"]
    base_totals = (
        typed_works(works)
        .withColumn("creation_year", year("created_on"))
        .groupBy(dimensions)
        .agg(
            count("*").alias("works"),
            count_if(is_long()).alias("long"),
            F.sum("word_count").alias("words"),
            count("word_count").alias("measured"),
        )
    )
    cube = base_totals.cube(dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("works").alias("work_count"),
        F.sum("long").alias("long_count"),
        F.sum("words").alias("total_words"),
        safe_ratio(F.sum("words"), F.sum("measured")).alias("avg_word_count"),
    )
    return cube.select(
        "rolled_up",
        *dimensions,
        "work_count",
        "long_count",
        "total_words",
        "avg_word_count"
    )


def activity_forecast(
    works: DataFrame, fandom_tags: DataFrame, months: int = FORECAST_MONTHS
) -> DataFrame:
    """Fit a least-squares line to each active fandom's recent monthly counts and forecast the next month.

    Empty months contribute nothing to either sum, so they need no rows. Integer numerators keep zero results exact.
    """
    dated_works = filter_dated_works(works).withColumn(
        "month", year("created_on") * 12 + month("created_on")
    )
    latest_month = dated_works.agg(F.max("month")).first()[0] or 0
    recent_works = dated_works.withColumn(
        "month", col("month") - (latest_month - months)
    ).filter(col("month") >= 1)
    sums = fandom_lookup(fandom_tags).sums(
        explode_distinct_tags(recent_works, ["month"]),
        ["fandom_id"],
        recent_works=lit(1),
        month_sum=col("month"),
    )
    work_count = col("recent_works")
    trend_numerator = 2 * col("month_sum") - (months + 1) * work_count
    slope = 6 * trend_numerator / (months * (months * months - 1))
    forecast = greatest((months - 1) * work_count + 3 * trend_numerator, lit(0)) / (
        months * (months - 1)
    )
    return sums.select(
        "fandom_id", "recent_works", slope.alias("slope"), forecast.alias("forecast")
    )


def merge_spells(
    periods: DataFrame, max_gap_days: int = MAX_STREAK_GAP_DAYS
) -> DataFrame:
    """Merge each fandom's intervals (`first_date` to `last_date`) that are at most `max_gap_days` apart."""
    window = Window.partitionBy("fandom_id").orderBy("first_date", "last_date")
    max_prev_end = F.max("last_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = periods.withColumn(
        "after_gap", datediff("first_date", max_prev_end) > max_gap_days
    )
    streaks = flagged.withColumn("spell", count_if("after_gap").over(window)).groupBy(
        "fandom_id", "spell"
    )
    return streaks.agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("work_count").alias("work_count"),
    ).drop("spell")
