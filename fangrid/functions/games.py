"""Column expressions for a game's commercial metrics and grid cell."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    concat,
    lit,
    regexp_extract,
    replace,
    split,
    trim,
    try_add,
    when,
)

from fangrid.functions.values import to_column, to_flag, safe_ratio, to_number

TOP_RATED_THRESHOLD = 0.8

# Match the bounds of an owners range such as "20000 .. 50000", after commas are removed.
RANGE_LOW_PATTERN = r"\A(\d+)\s*\.\."
RANGE_HIGH_PATTERN = r"\.\.\s*(\d+)\z"


def cents_to_usd(cents: Column | str) -> Column:
    return to_number(cents) / 100.0


def parse_range_bounds(text: Column | str) -> tuple[Column, Column]:
    """Parse the lower and upper bounds of an owners range. Each is independently null if missing or padded."""
    without_commas = replace(text, lit(","))
    low, high = (
        regexp_extract(without_commas, pattern, 1).try_cast("double")
        for pattern in (RANGE_LOW_PATTERN, RANGE_HIGH_PATTERN)
    )
    return low, high


def parse_genres() -> Column:
    """Split the comma-separated `genre` column into distinct, non-empty values."""
    return array_distinct(array_remove(split(trim("genre"), " *, *"), ""))


def total_reviews() -> Column:
    return try_add("positive", "negative")


def rating() -> Column:
    """Return the fraction of positive reviews, or null for a game without reviews."""
    return safe_ratio("positive", total_reviews())


def is_top_rated(threshold: Column | float = TOP_RATED_THRESHOLD) -> Column:
    return to_flag(col("rating") > threshold)


def is_paid() -> Column:
    return col("price_usd") > 0


def paid_revenue() -> Column:
    """Return estimated revenue, or null for free games, where price times owners is not a meaningful estimate."""
    return when(is_paid(), col("estimated_revenue"))


def grid_cell(top_rated: Column | str, engaged: Column | str) -> Column:
    """Concatenate the rating and engagement flags, in that order, into the label `00`, `01`, `10` or `11`."""
    return concat(
        to_column(top_rated).cast("string"), to_column(engaged).cast("string")
    )
