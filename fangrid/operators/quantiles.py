"""Exact order statistics that avoid collecting a group's values in one task, and their approximate counterparts.

`histogram` computes the frequency and cumulative count of each distinct value in a group. The exact statistics are
expressions over its rows:

    histogram(games, ["genre"], "price").groupBy("genre").agg(lower_median("price"), mean("price"))
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    least,
    percentile_approx,
    try_divide,
    when,
)

from fangrid.operators.ordered import OrderedGroups
from fangrid.settings import SLICE_ROWS

# Merging many partial sketches adds error, so this is four times the accuracy needed for a rank error of n / 10,000.
SKETCH_ACCURACY = 40_000


def histogram(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    *aggregates: Column,
    detail: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group and value (including null), broken down further by any `detail` columns.

    `rows` is the input row count, weighted by `weight` if given. `running` is the inclusive cumulative count of the
    group's non-null values, and `total` is their overall count. `aggregates` are computed per histogram row, to be
    combined per group later.
    """
    row_count = F.sum(weight) if weight else count("*")
    counts = df.groupBy(*group_cols, value, *detail).agg(
        row_count.alias("rows"), *aggregates
    )
    non_null_count = when(col(value).isNotNull(), col("rows")).otherwise(0)
    return (
        OrderedGroups.of(counts, group_cols, [value, *detail])
        .running_sum("running", non_null_count)
        .total("total", non_null_count)
        .rows
    )


def value_at(value: str, position: Column) -> Column:
    """Aggregate: return the value at a 1-based position in ascending order, given as an expression of `total`."""
    return F.min(when(col("running") >= position, col(value)))


def percentile(value: str, percent: int) -> Column:
    """Aggregate: return the value at position ceil(n * percent / 100), using integer arithmetic."""
    return F.min(when(col("running") * 100 >= col("total") * percent, col(value)))


def lower_median(value: str) -> Column:
    """Aggregate: return the median, taking the lower of the two middle values for an even count."""
    return percentile(value, 50)


def mean(value: str) -> Column:
    """Aggregate: return the mean, clamped to the min and max so that identical values yield exactly that value."""
    raw_mean = try_divide(F.sum(col(value) * col("rows")), F.max("total"))
    return least(greatest(raw_mean, F.min(value)), F.max(value))


def count_where(condition: Column) -> Column:
    """Aggregate: count the input rows whose value satisfies `condition`."""
    return F.sum(when(condition, col("rows")).otherwise(0))


def count_below() -> Column:
    """For a non-null value, return the number of strictly lower values in its group."""
    return col("running") - col("rows")


def mean_rank() -> Column:
    """For a non-null value, return its rank, averaged over ties."""
    return count_below() + (col("rows") + 1) / 2


def sketched_median(value: Column | str) -> Column:
    """Aggregate over raw rows in bounded memory: return an input value within n / 10,000 ranks of the median."""
    return percentile_approx(value, 0.5, SKETCH_ACCURACY)


def single_pass_median(
    materialized_df: DataFrame, exact: bool
) -> Callable[[str], Column] | None:
    """Return an approximate or exact median aggregate over raw rows.

    Returns None if `exact` is set and the rows do not fit in a single task.
    """
    if not exact:
        return sketched_median
    if materialized_df.count() <= SLICE_ROWS.get(materialized_df.sparkSession):
        return lambda value: expr(
            f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{value}`)"
        )
    return None
