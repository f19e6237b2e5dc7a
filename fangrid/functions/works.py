"""Column expressions for fan works."""

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, array_remove, col, split

LONG_WORK_THRESHOLD = 10_000


def tag_tokens(tags: Column | str = "tags") -> Column:
    """Split a `+`-delimited id list, keeping empty and duplicate tokens."""
    return split(tags, r"\+")


def distinct_tags(tags: Column | str = "tags") -> Column:
    """Return the distinct, non-empty tokens in order of first appearance."""
    return array_distinct(array_remove(tag_tokens(tags), ""))


def is_long() -> Column:
    """Check whether the numeric `word_count` column exceeds `LONG_WORK_THRESHOLD`."""
    return col("word_count") > LONG_WORK_THRESHOLD
