"""Parse raw responses from the paginated catalog API into one record per game."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    map_values,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    when,
)

from fangrid.functions import json_text
from fangrid.functions.values import DIGITS_PATTERN
from fangrid.operators.lookup import lookup
from fangrid.operators.ordered import OrderedGroups
from fangrid.operators.picking import first_per_key
from fangrid.sources.schemas import CATALOG_PAGES, require_columns
from fangrid.sources.scratch import materialize

HEADLINE_FIELDS = ("name", "owners", "price")


def parse_responses(pages: DataFrame) -> DataFrame:
    """Parse and materialize responses, keeping `members` for a single JSON object and the raw `payload` otherwise.

    Redelivered responses are not deduplicated here, to avoid shuffling payloads. Downstream results count them once.
    """
    require_columns(pages.columns, CATALOG_PAGES.names, "the catalog pages table")
    parsed = pages.select(*CATALOG_PAGES.names).withColumn(
        "members", json_text.parse_object("payload")
    )
    validated = parsed.withColumn("is_valid", col("members").isNotNull())
    return materialize(
        validated.withColumn("payload", when(~col("is_valid"), col("payload")))
    )


def failed_responses(responses: DataFrame) -> DataFrame:
    return responses.filter(~col("is_valid")).select(*CATALOG_PAGES.names).distinct()


def page_attempts(responses: DataFrame) -> DataFrame:
    """Count each page's distinct `attempts` and return the first valid one as `used_attempt`."""
    first_valid_attempt = F.min(when(col("is_valid"), col("attempt")))
    attempt_count = size(collect_set("attempt")).cast("bigint")
    return responses.groupBy("page").agg(
        attempt_count.alias("attempts"), first_valid_attempt.alias("used_attempt")
    )


def failed_pages(responses: DataFrame) -> DataFrame:
    """Return pages that have no valid attempt and must be fetched again."""
    return (
        page_attempts(responses)
        .filter(col("used_attempt").isNull())
        .select("page", "attempts")
    )


def failure_report(responses: DataFrame) -> DataFrame:
    """Return each failed response with its `reason` and whether another attempt `recovered` the page."""
    first_character = regexp_extract("payload", r"\S", 0)
    reason = (
        when(coalesce(first_character, lit("")) == "", "empty")
        .when(first_character == "<", "markup")
        .when(first_character == "{", "broken_object")
        .otherwise("not_an_object")
    )
    failures = failed_responses(responses).select(
        "page", "attempt", "fetched_at", reason.alias("reason")
    )
    recovery_status = page_attempts(responses).select(
        "page", col("used_attempt").isNotNull().alias("recovered")
    )
    return lookup(failures, recovery_status, "page")


def first_valid_responses(responses: DataFrame) -> DataFrame:
    """Return the first valid response for each page."""
    first_valid_attempts = page_attempts(responses).select(
        "page", col("used_attempt").alias("attempt")
    )
    return responses.join(first_valid_attempts, ["page", "attempt"], "semi")


def _id_from_key(key: Column) -> Column:
    """Convert a member key to a JSON value: an integer without leading zeros if all digits, otherwise a string."""
    decoded_key = json_text.decode_string(key)
    return when(
        decoded_key.rlike(DIGITS_PATTERN),
        regexp_replace(decoded_key, r"\A0+(?=\d)", ""),
    ).otherwise(key)


def page_records(responses: DataFrame) -> DataFrame:
    """Explode object-valued members into rows with their payload position, JSON text (`record`) and parsed `fields`.

    The appid falls back to the member key when it is missing, null, empty or the number 0.
    """
    entries = responses.select(
        "page", "attempt", posexplode("members").alias("entry_no", "key", "value")
    )
    value, fields = col("value"), col("fields")
    objects = entries.filter(json_text.is_object(value)).withColumn(
        "fields", json_text.members(value)
    )
    record_id = json_text.get_member(fields, "appid")
    is_id_missing = (
        record_id.isNull()
        | (record_id == json_text.STRING_MARKER)
        | record_id.rlike(json_text.ZERO_PATTERN)
    )
    fallback_id = _id_from_key(col("key"))
    record = when(
        is_id_missing, json_text.with_member(fields, "appid", fallback_id)
    ).otherwise(value)
    records_with_ids = objects.withColumns(
        {
            "id": when(is_id_missing, fallback_id).otherwise(record_id),
            "value": record,
            "was_filled": is_id_missing,
        }
    )
    return records_with_ids.select(
        json_text.as_text(col("id")).alias("appid"),
        "page",
        "attempt",
        "entry_no",
        *(
            json_text.as_text(json_text.get_member(fields, name)).alias(name)
            for name in HEADLINE_FIELDS
        ),
        json_text.strip_type_markers(value).alias("record"),
        when(col("was_filled"), json_text.members(value))
        .otherwise(fields)
        .alias("fields"),
    )


def first_records(records: DataFrame) -> DataFrame:
    """Deduplicate by appid, keeping the first record in scrape order."""
    return first_per_key(records, ["appid"], ["page", "attempt", "entry_no"])


def catalog_records(responses: DataFrame) -> DataFrame:
    """Return one record per game, using the first valid response for each page."""
    return first_records(page_records(first_valid_responses(responses))).drop("attempt")


def page_counts(responses: DataFrame) -> DataFrame:
    """Count each page's attempts, records and games not seen on an earlier page, with a running total of games."""
    valid_responses = first_valid_responses(responses)
    first_pages = (
        page_records(valid_responses).groupBy("appid").agg(F.min("page").alias("page"))
    )
    new_games = first_pages.groupBy("page").agg(count("*").alias("new_games"))
    record_count = size(F.filter(map_values("members"), json_text.is_object)).cast(
        "bigint"
    )
    counts = (
        page_attempts(responses)
        .join(
            valid_responses.select("page", record_count.alias("records")).distinct(),
            "page",
            "left",
        )
        .join(new_games, "page", "left")
        .fillna(0, ["records", "new_games"])
    )
    return (
        OrderedGroups.of(counts, [], ["page"])
        .running_sum("total_games", "new_games")
        .rows
    )


def catalog_diff(stored_games: DataFrame, records: DataFrame) -> DataFrame:
    """Return games that were added or removed in a new scrape, or whose name, price or owners range changed."""
    compared_cols = ("name", "price", "owners")
    old = stored_games.select(
        col("appid").cast("string"), struct(*compared_cols).alias("old")
    )
    new = records.select("appid", struct(*compared_cols).alias("new"))
    change_kind = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    diff_cols = (
        col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in compared_cols
        for side in ("old", "new")
    )
    changes = old.join(new, "appid", "full").filter(~col("old").eqNullSafe(col("new")))
    return changes.select("appid", change_kind.alias("change_kind"), *diff_cols)
