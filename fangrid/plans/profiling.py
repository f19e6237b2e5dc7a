"""Column profiling for any table. Each profile takes a single scan, regardless of the number of columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, desc, lit, sqrt

from fangrid.functions.values import safe_ratio, to_number
from fangrid.functions.works import LONG_WORK_THRESHOLD
from fangrid.operators import quantiles
from fangrid.operators.picking import top_k_per_group
from fangrid.plans.cleaning import GAME_COLUMNS, flag_games, flag_works
from fangrid.sources.literals import add_label_placeholders
from fangrid.sources.schemas import GAME_ANALYTICS
from fangrid.sources.scratch import materialize_with_metrics

NUMERIC_GAME_COLUMNS = [
    name
    for name in GAME_COLUMNS
    if name not in ("appid", "name", "developer", "publisher", "owners")
]
COUNTED_GAME_COLUMNS = [
    name
    for name in GAME_ANALYTICS.names
    if name not in ("developer", "publisher", "median_forever", "median_2weeks")
]


def _unpivot(df: DataFrame, columns: Sequence[str], data_type: str) -> DataFrame:
    """Cast `columns` to `data_type` and unpivot them into (`column_name`, `value`) rows."""
    return df.select([col(name).cast(data_type) for name in columns]).unpivot(
        [], None, "column_name", "value"
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], data_type: str = "string"
) -> DataFrame:
    """Return the `row_count` of each value in each column, including null."""
    return (
        _unpivot(df, columns, data_type)
        .groupBy("column_name", "value")
        .agg(count("*").alias("row_count"))
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact distinct count, including null, along with the table's row count."""
    counts = add_label_placeholders(value_counts(df, columns), "column_name", columns)
    return counts.groupBy("column_name").agg(
        count("row_count").alias("distinct_count"),
        coalesce(F.sum("row_count"), lit(0)).alias("record_count"),
    )


def top_modes(df: DataFrame, columns: Sequence[str], k: int = 5) -> DataFrame:
    """Return the `k` most frequent values of each numeric column, breaking ties by ascending value, nulls first."""
    modes = top_k_per_group(
        value_counts(df, columns, "double"),
        ["column_name"],
        [desc("row_count"), "value"],
        k,
    )
    return modes.select("column_name", "place", "value", "row_count")


def describe_numbers(
    df: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute each column's count, mean, exact lower median, sample standard deviation, min and max, ignoring nulls.

    `extra_aggs` are additional aggregates over the histogram of `value`.
    """
    unpivoted = add_label_placeholders(
        _unpivot(df, columns, "double").withColumn("weight", lit(1)),
        "column_name",
        columns,
    )
    histogram = quantiles.histogram(
        unpivoted.fillna(0, ["weight"]), ["column_name"], "value", weight="weight"
    )
    # Compute deviations from the mean in a second pass over the histogram; raw sums of squares would lose precision.
    means = histogram.groupBy("column_name").agg(quantiles.mean("value").alias("mean"))
    sum_squared_deviations = F.sum(col("rows") * F.pow(col("value") - col("mean"), 2))
    return (
        histogram.join(broadcast(means), "column_name")
        .groupBy("column_name")
        .agg(
            F.max("total").alias("value_count"),
            F.max("mean").alias("mean_value"),
            quantiles.lower_median("value").alias("median_value"),
            sqrt(safe_ratio(sum_squared_deviations, F.max("total") - 1)).alias(
                "stddev_value"
            ),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *extra_aggs,
        )
    )


def _frequencies(table_name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    counts, metrics = materialize_with_metrics(
        value_counts(df, columns), cells=F.sum("row_count")
    )
    table_rows = lit((metrics["cells"] or 0) // len(columns)).cast("bigint")
    return counts.select(
        lit(table_name).alias("table_name"), "*", table_rows.alias("table_rows")
    )


def _sort_by_frequency(frequencies: DataFrame) -> DataFrame:
    return frequencies.orderBy(
        desc("table_name"), "column_name", desc("row_count"), "value"
    )


def profile_raw_categories(raw_works: DataFrame, raw_tags: DataFrame) -> DataFrame:
    """Return value frequencies for the raw dump's categorical columns, most frequent first."""
    work_frequencies = _frequencies(
        "works_raw", raw_works, ["language", "complete", "restricted"]
    )
    return _sort_by_frequency(
        work_frequencies.unionByName(
            _frequencies("tags_raw", raw_tags, ["type", "canonical"])
        )
    )


def profile_cleaned_categories(
    works: DataFrame, tags: DataFrame, raw_works: DataFrame, raw_tags: DataFrame
) -> DataFrame:
    """Return the frequency of each categorical value after cleaning, along with its raw frequency."""

    def compare_frequencies(
        table_name: str, cleaned: DataFrame, raw: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        raw_counts = value_counts(raw, columns).toDF(
            "raw_column", "raw_value", "raw_count"
        )
        join_condition = (col("column_name") == col("raw_column")) & col(
            "value"
        ).eqNullSafe(col("raw_value"))
        joined = (
            _frequencies(table_name, cleaned, columns)
            .join(raw_counts, join_condition, "left")
            .fillna(0, ["raw_count"])
        )
        return joined.select(
            "table_name", "column_name", "value", "row_count", "raw_count", "table_rows"
        )

    work_frequencies = compare_frequencies(
        "works_cleaned", works, raw_works, ["language", "complete"]
    )
    return _sort_by_frequency(
        work_frequencies.unionByName(
            compare_frequencies("tags_cleaned", tags, raw_tags, ["canonical"])
        )
    )


def flag_frequencies(games: DataFrame, works: DataFrame) -> DataFrame:
    """Count cleaned games by `is_top_rated` and cleaned works by `is_long_fic`."""
    game_frequencies = _frequencies(
        "games_cleaned", flag_games(games), ["is_top_rated"]
    )
    return _sort_by_frequency(
        game_frequencies.unionByName(
            _frequencies("works_cleaned", flag_works(works), ["is_long_fic"])
        )
    )


def _numeric_word_counts(works: DataFrame) -> DataFrame:
    return works.select(to_number("word_count").alias("word_count"))


def word_count_summary(works: DataFrame) -> DataFrame:
    """Return a single row with word count statistics for cleaned works and the share of long works."""
    long_count = quantiles.count_where(col("value") > LONG_WORK_THRESHOLD).alias(
        "long_count"
    )
    summary = describe_numbers(
        _numeric_word_counts(works),
        ["word_count"],
        F.sum("rows").alias("work_count"),
        long_count,
    )
    statistics = ("mean", "median", "stddev", "min", "max")
    return summary.select(
        "work_count",
        "value_count",
        *(col(f"{name}_value").alias(f"{name}_word_count") for name in statistics),
        "long_count",
        safe_ratio("long_count", "work_count").alias("long_share"),
    )


def word_count_modes(works: DataFrame, k: int = 5) -> DataFrame:
    return (
        top_modes(_numeric_word_counts(works), ["word_count"], k)
        .drop("column_name")
        .toDF("place", "word_count", "work_count")
    )
