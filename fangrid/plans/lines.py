"""Line-by-line parsing of landed text files, so that a malformed line never affects other records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    nullif,
    sort_array,
    struct,
    trim,
    when,
)
from pyspark.sql.types import LongType, StructType

from fangrid.functions import json_text
from fangrid.functions.csv_text import split_csv_line, unquote_csv_field
from fangrid.operators.ordered import OrderedGroups
from fangrid.operators.picking import first_per_key
from fangrid.plans.export import PREFERRED_COLUMNS
from fangrid.sources.schemas import GAME_ANALYTICS, csv_header

OK = "ok"
MALFORMED = "malformed"


def is_ok() -> Column:
    return col("status") == OK


def _parse_once(lines: DataFrame, parse_expr: Column) -> DataFrame:
    """Add `fields` and `status`. The single-element explode stops downstream filters from re-evaluating the parse."""
    parsed = lines.withColumn("fields", explode(array(parse_expr)))
    return parsed.withColumn(
        "status", when(col("fields").isNull(), MALFORMED).otherwise(OK)
    )


def parse_csv_lines(
    lines: DataFrame, schema: StructType, header: str | None = None
) -> DataFrame:
    """Parse each CSV `line`, adding `status` and the schema's columns as strings. Skip empty lines and headers."""
    data_lines = lines.filter(~col("line").isin("", header or csv_header(schema)))
    parsed_cols = (
        unquote_csv_field(col("fields")[index]).alias(name)
        for index, name in enumerate(schema.names)
    )
    return _parse_once(data_lines, split_csv_line("line", len(schema))).select(
        *lines.columns, "status", *parsed_cols
    )


def json_objects(lines: DataFrame) -> DataFrame:
    """Parse each `line` as a JSON object, adding `status` and `fields`. Skip lines that are empty or only spaces."""
    return _parse_once(lines.filter(trim("line") != ""), json_text.parse_object("line"))


def parse_json_lines(
    lines: DataFrame, schema: StructType = GAME_ANALYTICS, texts: Sequence[str] = ()
) -> DataFrame:
    """Add `status`, the schema's string and bigint columns, and the fields named in `texts` if they are strings.

    For schema fields, quoted integers are coerced to bigint and unquoted digits to string as needed. Any other type
    mismatch sets only that value to null.
    """
    parsed_cols = []
    for field in schema.fields:
        convert = (
            json_text.as_bigint if field.dataType == LongType() else json_text.as_string
        )
        parsed_cols.append(
            convert(json_text.get_member(col("fields"), field.name)).alias(field.name)
        )
    for name in texts:
        value = json_text.get_member(col("fields"), name)
        parsed_cols.append(
            when(json_text.is_string(value), json_text.decode_string(value)).alias(name)
        )
    return json_objects(lines).select(*lines.columns, "status", *parsed_cols)


def deduplicate_by_id(parsed: DataFrame, id_column: str, order: Column) -> DataFrame:
    """Keep the first row per ID according to `order`, dropping rows with a null ID."""
    return first_per_key(
        parsed.filter(col(id_column).isNotNull()), [id_column], [order]
    )


def json_fields(lines: DataFrame) -> DataFrame:
    """Return the `field_name` and JSON type (`kind`) of each top-level field in lines that are JSON objects."""
    members = lines.select(
        explode(json_text.parse_object("line")).alias("key", "value")
    )
    return members.select(
        json_text.decode_string(col("key")).alias("field_name"),
        json_text.kind(col("value")).alias("kind"),
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """Infer a JSON Lines schema, reporting each field's occurrence count, value types and export position."""
    type_counts = json_fields(lines).groupBy("field_name", "kind").count()
    preferred_position = nullif(
        array_position(lit(list(PREFERRED_COLUMNS)), col("field_name")), lit(0)
    )
    field_stats = type_counts.groupBy("field_name").agg(
        F.sum("count").alias("present_count"),
        F.sum(when(col("kind").isNull(), col("count")).otherwise(0)).alias(
            "null_count"
        ),
        array_join(sort_array(collect_set("kind")), ",").alias("kinds"),
        coalesce(preferred_position, lit(len(PREFERRED_COLUMNS) + 1)).alias(
            "preference"
        ),
    )
    types = col("kinds")
    widened_type = when(types == "float,integer", "float").when(
        (types == "") | types.contains(","), "string"
    )
    numbered = (
        OrderedGroups.of(field_stats, [], ["preference", "field_name"])
        .running_sum("ordinal", lit(1))
        .rows
    )
    return numbered.select(
        "field_name",
        col("ordinal").cast("int"),
        "present_count",
        "null_count",
        "kinds",
        widened_type.otherwise(types).alias("inferred_kind"),
    )


def games_from_records(records: DataFrame) -> DataFrame:
    """Parse ingested records into a typed raw games table, keeping the first record when IDs parse to the same value."""
    parsed = parse_json_lines(
        records.select("page", "entry_no", col("record").alias("line"))
    )
    fallback_key = when(col("appid").isNull(), struct("page", "entry_no"))
    games = first_per_key(
        parsed.withColumn("unreadable", fallback_key),
        ["appid", "unreadable"],
        ["page", "entry_no"],
    )
    return games.select(*GAME_ANALYTICS.names)
