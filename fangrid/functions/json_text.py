"""Parse JSON objects whose schema is not known in advance.

`from_json` into a map of strings preserves member order and accepts any value, but cannot distinguish the number 0
from the string "0", or an object from a string that contains one. Every string literal is therefore prefixed with a
type marker before parsing. Numbers with a fraction or exponent would be rounded to a double, so they are encoded as
strings with a separate marker. Functions in this module take and return this *marked* text unless noted otherwise.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    concat,
    concat_ws,
    format_string,
    from_json,
    get,
    length,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_extract,
    regexp_replace,
    size,
    substr,
    to_json,
    transform,
    try_parse_json,
    when,
)

STRING_MARKER = "'"
NUMBER_MARKER = "#"
INTEGER = r"\A-?\d+\z"
ZERO_PATTERN = rf"\A{NUMBER_MARKER}?-?0(\.0+)?([eE][+-]?\d+)?\z"

# Enough decimal places for the smallest double.
MAX_DECIMALS = 325

# Matches a string literal after its opening quote, through the closing quote or the end of truncated input.
STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\.)*+"?)'

# Match a valid number with a fraction or exponent, and the text between two such numbers, respectively.
FLOAT_PATTERN = r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,\]}])"
UP_TO_FLOAT_PATTERN = (
    rf'\G(?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!{FLOAT_PATTERN})[\d-][\d.eE+-]*+)*+'
)

# Disable the non-standard JSON extensions that Spark accepts by default.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def add_type_markers(json: Column | str) -> Column:
    """Add type markers to the string and float literals in plain JSON text."""
    strings_marked = regexp_replace(
        json, f'"{STRING_TAIL_PATTERN}', f'"{STRING_MARKER}$1'
    )
    return regexp_replace(
        strings_marked,
        f"({UP_TO_FLOAT_PATTERN})({FLOAT_PATTERN})",
        f'$1"{NUMBER_MARKER}$2"',
    )


def strip_type_markers(marked: Column) -> Column:
    """Convert a marked object or array to plain JSON text, with all non-ASCII characters unescaped."""
    # `from_json` escapes emoji in nested values; a round trip through the variant type unescapes them.
    unescaped = coalesce(
        when(marked.contains("\\uD"), to_json(try_parse_json(marked))), marked
    )
    return regexp_replace(
        unescaped,
        f'"{NUMBER_MARKER}([^"]*+)"|("){STRING_MARKER}?{STRING_TAIL_PATTERN}',
        "$1$2$3",
    )


def members(marked_object: Column) -> Column:
    """Parse an object known to be well-formed into a map, preserving member order."""
    return from_json(marked_object, "map<string,string>")


def _deduplicate_keys(fields: Column) -> Column:
    keys = map_keys(fields)
    first_entries = F.filter(
        map_entries(fields),
        lambda entry, index: array_position(keys, entry["key"]) == index + 1,
    )
    return when(
        size(array_distinct(keys)) < size(keys), map_from_entries(first_entries)
    ).otherwise(fields)


def parse_object(json: Column | str) -> Column:
    """Parse plain JSON text into a map of members. Return null unless it is exactly one well-formed object.

    For duplicate keys, the first occurrence is kept.

    `from_json` ignores anything after the first value. To detect trailing text, the input is wrapped in an array and
    followed by a sentinel. Trailing text either makes the array malformed or displaces the sentinel, whose unmarked
    key cannot occur in the marked input.
    """
    wrapped = concat(lit('{"values":['), add_type_markers(json), lit(',{"end":0}]}'))
    parsed = from_json(
        wrapped, "values array<map<string,string>>, broken string", STRICT_JSON_OPTIONS
    )

    def extract_single_object(result: Column) -> Column:
        values = result["values"]
        is_valid = result["broken"].isNull() & get(values, 1)["end"].isNotNull()
        return when(is_valid, _deduplicate_keys(get(values, 0)))

    return transform(array(parsed), extract_single_object)[0]


def get_member(fields: Column, name: str) -> Column:
    """Return a member's value, or null if it is missing or JSON null."""
    return fields[STRING_MARKER + name]


def is_string(value: Column) -> Column:
    return value.startswith(STRING_MARKER)


def is_object(value: Column) -> Column:
    return value.startswith("{")


def kind(value: Column) -> Column:
    """Return the value's type: `string`, `object`, `array`, `boolean`, `integer` or `float`; null for JSON null."""
    return (
        when(is_string(value), "string")
        .when(is_object(value), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(INTEGER), "integer")
        .when(value.isNotNull(), "float")
    )


def decode_string(value: Column) -> Column:
    """Strip the type marker from a string value or member key."""
    return substr(value, lit(len(STRING_MARKER) + 1))


def as_text(value: Column) -> Column:
    """Convert any value to plain text: strings unescaped, nested values as compact JSON, and numbers verbatim.

    Scientific notation is expanded to decimal notation, unless the number is outside the range of a double.
    """
    number = decode_string(value).try_cast("double")
    in_range = (F.abs(number) < float("inf")) & (
        (number != 0) | value.rlike(ZERO_PATTERN)
    )
    fixed_point = format_string(f"%.{MAX_DECIMALS}f", number)
    return (
        when(is_string(value), decode_string(value))
        .when(is_object(value) | value.startswith("["), strip_type_markers(value))
        .when(~value.startswith(NUMBER_MARKER), value)
        .when(
            value.rlike("[eE]") & in_range,
            regexp_replace(fixed_point, r"(?<=\d)0+\z", ""),
        )
        .otherwise(decode_string(value))
    )


def as_string(value: Column) -> Column:
    """Convert a string or integer to plain text. Return null for any other value."""
    return when(is_string(value), decode_string(value)).when(
        value.rlike(INTEGER), value
    )


def as_bigint(value: Column) -> Column:
    """Cast a quoted or unquoted integer to bigint. Return null on overflow or for any other value."""
    return regexp_extract(value, rf"\A{STRING_MARKER}?(-?\d+)\z", 1).try_cast("bigint")


def quote_json_string(text: Column) -> Column:
    """Encode text as a JSON string literal."""
    json_array = to_json(array(text))
    return substr(json_array, lit(2), length(json_array) - 2)


def with_member(fields: Column, name: str, value: Column) -> Column:
    """Serialize `fields` as a JSON object, with `name` set to `value` as the first member."""

    def serialize_member(key: Column, item: Column) -> Column:
        is_marked = is_string(item) | item.startswith(NUMBER_MARKER)
        literal = when(is_marked, quote_json_string(item)).otherwise(
            coalesce(item, lit("null"))
        )
        return concat(quote_json_string(key), lit(":"), literal)

    key = lit(STRING_MARKER + name)
    other_entries = F.filter(map_entries(fields), lambda entry: entry["key"] != key)
    serialized_entries = transform(
        other_entries, lambda entry: serialize_member(entry["key"], entry["value"])
    )
    return concat(
        lit("{"),
        concat_ws(",", serialize_member(key, value), serialized_entries),
        lit("}"),
    )
