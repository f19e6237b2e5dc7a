"""Strict parsing of single CSV lines. Spark's CSV reader repairs malformed quoting instead of reporting it."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

from fangrid.functions.values import to_column

# Matches one field: either fully quoted with inner quotes doubled, or containing no quotes or commas.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_csv_line(line: Column | str, num_fields: int) -> Column:
    """Split a line into fields, preserving quotes. Return null unless it has exactly `num_fields` valid fields."""
    line = to_column(line)
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({FIELD_PATTERN}),"), 1
    )
    fields = when(line.contains('"'), quoted_fields).otherwise(split(line, ","))
    return when(
        line.rlike(rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{num_fields - 1}}}\z"),
        fields,
    )


def unquote_csv_field(field: Column) -> Column:
    """Unquote and unescape a CSV field, returning null if it is empty."""
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def csv_field(text: Column) -> Column:
    """Format text as a CSV field, quoting only when needed. Null becomes an empty string."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[",\r\n]'), quoted).otherwise(coalesce(text, lit("")))
