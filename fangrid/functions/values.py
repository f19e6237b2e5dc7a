"""Strict parsers for dirty text fields, and small arithmetic helpers.

Invalid input returns null, whether or not ANSI mode is enabled.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    least,
    lit,
    log1p,
    lower,
    md5,
    signum,
    unhex,
    when,
)

NUMBER_PATTERN = r"\A\s*[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
DIGITS_PATTERN = r"\A\d+\z"


def to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_number(text: Column | str) -> Column:
    """Parse a finite decimal number as a double. A plain cast would also accept `12d`, `NaN` and hexadecimal."""
    text = to_column(text).cast("string")
    number = text.try_cast("double")
    # Adding zero normalizes -0.0 to 0.0.
    return when(
        text.rlike(NUMBER_PATTERN) & (F.abs(number) < float("inf")), number + 0.0
    )


def to_date(text: Column | str) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    text = to_column(text)
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def to_boolean(text: Column | str) -> Column:
    """Parse `true` or `false`, case-insensitively."""
    lowered = lower(text)
    return when(lowered == "true", True).when(lowered == "false", False)


def to_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` if the denominator is positive, otherwise null."""
    return when(
        to_column(denominator) > 0, to_column(numerator) / to_column(denominator)
    )


def signed_log1p(value: Column | str) -> Column:
    """Compute sign(x) * ln(1 + |x|), clamped to stay finite even if a derived metric has overflowed."""
    number = to_column(value).cast("double")
    return signum(number) * log1p(least(F.abs(number), lit(sys.float_info.max)))


def content_hash(value: Column | str) -> Column:
    """Return a deterministic 128-bit content hash, so row ids are stable across task retries."""
    return unhex(md5(value))
