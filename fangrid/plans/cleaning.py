"""Cleaning and derived columns for the raw game catalog and the archive dump."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lower

from fangrid.functions.games import (
    cents_to_usd,
    is_top_rated,
    parse_range_bounds,
    rating,
    total_reviews,
)
from fangrid.functions.values import to_flag, to_boolean, to_date, to_number
from fangrid.functions.works import is_long
from fangrid.sources.schemas import GAME_ANALYTICS, require_columns

GAME_SCHEMA = (
    "appid bigint, name string, developer string, publisher string, discount bigint, owners string,"
    " average_forever bigint, average_2weeks bigint, median_forever bigint, median_2weeks bigint, ccu bigint,"
    " positive bigint, negative bigint, price_usd double, initialprice_usd double, owners_low double,"
    " owners_high double, owners_mid double, total_reviews bigint, rating double, estimated_revenue double"
)
GAME_COLUMNS = [field.split()[0] for field in GAME_SCHEMA.split(",")]
WORK_COLUMNS = ["creation_date", "language", "complete", "word_count", "tags"]
TAG_COLUMNS = ["id", "name", "canonical", "cached_count", "merger_id"]


def _all_not_null(columns: Sequence[str]) -> Column:
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def is_complete_game() -> Column:
    return _all_not_null(GAME_ANALYTICS.names)


def is_complete_work() -> Column:
    return _all_not_null(["creation_date", "word_count", "tags"])


def is_named_tag(tag_type: str = "Fandom") -> Column:
    return (col("type") == tag_type) & col("name").isNotNull()


def clean_games(raw_games: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop incomplete games and derive USD prices, owner estimates, rating and revenue. `keep` columns come last.

    Rows are dropped only for nulls in the raw columns. An unparseable price or range yields null derived values.
    """
    require_columns(
        raw_games.columns, [*GAME_ANALYTICS.names, *keep], "the raw games table"
    )
    owners_low, owners_high = parse_range_bounds("owners")
    return (
        raw_games.filter(is_complete_game())
        .withColumns(
            {
                "price_usd": cents_to_usd("price"),
                "initialprice_usd": cents_to_usd("initialprice"),
                "owners_low": owners_low,
                "owners_high": owners_high,
                "total_reviews": total_reviews(),
                "rating": rating(),
            }
        )
        .withColumn("owners_mid", (col("owners_low") + col("owners_high")) / 2.0)
        .withColumn("estimated_revenue", col("price_usd") * col("owners_mid"))
        .select(*GAME_COLUMNS, *keep)
    )


def clean_works(raw_works: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop works with a null date, word count or tags. Values remain raw strings, and `keep` columns come first."""
    require_columns(raw_works.columns, WORK_COLUMNS, "the raw works table")
    return raw_works.filter(is_complete_work()).select(*keep, *WORK_COLUMNS)


def clean_tags(raw_tags: DataFrame, tag_type: str = "Fandom") -> DataFrame:
    """Return tags that match `tag_type` exactly and have a non-null name. Values remain raw strings."""
    require_columns(raw_tags.columns, ["type", *TAG_COLUMNS], "the raw tags table")
    return raw_tags.filter(is_named_tag(tag_type)).select(*TAG_COLUMNS)


def typed_works(works: DataFrame) -> DataFrame:
    """Cast `word_count` to a number and add `created_on`, `language_clean` and `is_complete`.

    Unparseable values become null.
    """
    return works.withColumns(
        {
            "word_count": to_number("word_count"),
            "created_on": to_date("creation_date"),
            "language_clean": lower("language"),
            "is_complete": to_boolean("complete"),
        }
    )


def filter_dated_works(works: DataFrame) -> DataFrame:
    """Parse work fields and keep the rows with a valid creation date."""
    return typed_works(works).filter(col("created_on").isNotNull())


def flag_games(games: DataFrame) -> DataFrame:
    """Return cleaned games with lowercase names and the top-rated flag."""
    lowercase_cols = (
        lower(name).alias(f"{name}_clean")
        for name in ("name", "developer", "publisher")
    )
    return games.select(
        "appid", *lowercase_cols, "rating", is_top_rated().alias("is_top_rated")
    )


def flag_works(works: DataFrame) -> DataFrame:
    """Return cleaned works with a lowercase language, a numeric word count and the long-work flag."""
    long_flag = to_flag(is_long()).alias("is_long_fic")
    return typed_works(works).select(
        "creation_date", "language", "language_clean", "word_count", long_flag
    )
