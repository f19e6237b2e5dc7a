"""Schemas for all input tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


# The 15 game columns required for analysis.
GAME_ANALYTICS = StructType(
    _fields(LongType(), "appid")
    + _fields(StringType(), "name", "developer", "publisher", "price", "initialprice")
    + _fields(LongType(), "discount")
    + _fields(StringType(), "owners")
    + _fields(
        LongType(),
        "average_forever",
        "average_2weeks",
        "median_forever",
        "median_2weeks",
    )
    + _fields(LongType(), "ccu", "positive", "negative")
)
GAME_TEXT_COLUMNS = ("score_rank", "languages", "genre")
GAMES_RAW = StructType(
    GAME_ANALYTICS.fields
    + _fields(StringType(), *GAME_TEXT_COLUMNS)
    + _fields(
        ArrayType(
            StructType(_fields(StringType(), "name") + _fields(LongType(), "votes"))
        ),
        "tags",
    )
)
GAME_SNAPSHOTS = StructType(
    GAME_ANALYTICS.fields[:1]
    + _fields(TimestampNTZType(), "fetched_at")
    + GAME_ANALYTICS.fields[1:]
)
CATALOG_PAGES = StructType(
    _fields(LongType(), "page")
    + _fields(IntegerType(), "attempt")
    + _fields(TimestampNTZType(), "fetched_at")
    + _fields(StringType(), "payload")
)
WORKS_RAW = StructType(
    _fields(
        StringType(),
        "creation_date",
        "language",
        "restricted",
        "complete",
        "word_count",
        "tags",
    )
)
TAGS_RAW = StructType(
    _fields(
        StringType(), "id", "type", "name", "canonical", "cached_count", "merger_id"
    )
)
TAG_UPDATES = StructType(TAGS_RAW.fields + _fields(DateType(), "dump_date"))
LANDED_LINES = StructType(
    _fields(LongType(), "line_id") + _fields(StringType(), "file_name", "line")
)
TITLE_JUDGMENTS = StructType(
    _fields(LongType(), "judgment_id", "appid")
    + _fields(StringType(), "fandom_name", "verdict", "judge")
    + _fields(DateType(), "judged_on")
)

TABLES = {
    "games_raw": GAMES_RAW,
    "game_snapshots": GAME_SNAPSHOTS,
    "catalog_pages": CATALOG_PAGES,
    "works_raw": WORKS_RAW,
    "tags_raw": TAGS_RAW,
    "tag_updates": TAG_UPDATES,
    "game_lines": LANDED_LINES,
    "work_lines": LANDED_LINES,
    "tag_lines": LANDED_LINES,
    "title_judgments": TITLE_JUDGMENTS,
}

# Maps column names to the header names in the archive's CSV files, where they differ.
CSV_HEADER_ALIASES = {"creation_date": "creation date"}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    available = set(available)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks the required column(s): {', '.join(missing)}"
        )


def csv_header(schema: StructType) -> str:
    """Return the CSV header line that the archive dump uses for `schema`."""
    return ",".join(CSV_HEADER_ALIASES.get(name, name) for name in schema.names)
