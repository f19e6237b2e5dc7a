"""Top-k selection and deduplication. Limits are applied map-side first, so skewed groups shrink before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based rank in `place`.

    Spark plans a filter on `row_number` as a group limit on both sides of the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row. Unlike `dropDuplicates`, this does not depend on partitioning."""
    return top_k_per_group(df, keys, order, 1).drop("place")


def top_k(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first `k` rows overall, with a 1-based rank in a leading `place` column."""
    top_rows = df.orderBy(*order).limit(k)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("place"), "*"
    )
