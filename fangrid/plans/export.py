"""Flat, spreadsheet-friendly views of the catalog."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    from_json,
    lit,
    map_keys,
    map_values,
    map_zip_with,
    nullif,
    to_json,
    transform,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from fangrid.functions import json_text
from fangrid.functions.csv_text import csv_field

# The leading columns of an export, in order; any others follow alphabetically.
PREFERRED_COLUMNS = (
    "appid",
    "name",
    "developer",
    "publisher",
    "score_rank",
    "owners",
    "average_forever",
    "average_2weeks",
    "median_forever",
    "median_2weeks",
    "ccu",
    "price",
    "initialprice",
    "discount",
    "tags",
    "languages",
    "genre",
)


def order_export_columns(
    names: Iterable[str], preferred: Sequence[str] = PREFERRED_COLUMNS
) -> list[str]:
    positions = {name: index for index, name in enumerate(preferred)}
    return sorted(names, key=lambda name: (positions.get(name, len(positions)), name))


def _quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def _empty_to_null(text: Column, name: str) -> Column:
    return nullif(text, lit("")).alias(name)


def flatten_tables(
    tables: Sequence[DataFrame], preferred: Sequence[str] = PREFERRED_COLUMNS
) -> DataFrame:
    """Union tables by name with all columns as strings. Nested values become compact JSON, and empty strings null."""

    def cast_to_strings(table: DataFrame) -> DataFrame:
        string_cols = []
        for field in table.schema.fields:
            value = _quoted_col(field.name)
            if isinstance(field.dataType, (ArrayType, MapType, StructType)):
                value = to_json(value, {"ignoreNullFields": "false"})
            string_cols.append(_empty_to_null(value.cast("string"), field.name))
        return table.select(string_cols)

    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(cast_to_strings, tables),
    )
    return combined.select(
        [
            _quoted_col(name)
            for name in order_export_columns(combined.columns, preferred)
        ]
    )


def flatten_records(records: DataFrame) -> tuple[list[str], DataFrame]:
    """Convert the parsed JSON objects in `fields` to a header and CSV lines, with one column per distinct field.

    Values are formatted as in `flatten_tables`. They are held as array elements rather than DataFrame columns, so
    any number of fields is supported, including names that differ only by case.
    """
    keys = records.select(explode(map_keys("fields")).alias("key")).distinct()
    header = order_export_columns(
        {
            "appid",
            *(
                name
                for (name,) in keys.select(
                    json_text.decode_string(col("key"))
                ).collect()
            ),
        }
    )
    header_map = from_json(
        lit(json.dumps({json_text.STRING_MARKER + name: 0 for name in header})),
        "map<string,int>",
    )
    values = map_values(
        map_zip_with(
            header_map, "fields", lambda _key, _, value: json_text.as_text(value)
        )
    )
    return header, records.select(
        array_join(transform(values, csv_field), ",").alias("line")
    )
