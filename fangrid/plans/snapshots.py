"""Track each game's history across snapshots from repeated scrapes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, when

from fangrid.functions.games import TOP_RATED_THRESHOLD, rating
from fangrid.functions.values import to_number
from fangrid.operators.ordered import OrderedGroups
from fangrid.operators.picking import first_per_key

SNAPSHOT_KEY = ["appid", "fetched_at"]


def _ordered_snapshots(snapshots: DataFrame) -> OrderedGroups:
    """Deduplicate redelivered snapshots and order them by fetch time within each game."""
    return OrderedGroups.of(snapshots.distinct(), ["appid"], ["fetched_at"])


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    return first_per_key(snapshots, ["appid"], [desc("fetched_at")])


def price_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history: one row per game and constant-price period, valid until the next change."""
    prices = snapshots.select(
        *SNAPSHOT_KEY, to_number("price").alias("cents"), "ccu"
    ).filter("cents IS NOT NULL")
    changed_at = when(col("cents") != col("previous_cents"), col("fetched_at"))
    with_valid_to = (
        _ordered_snapshots(prices)
        .previous("previous_cents", "cents")
        .following("valid_to", changed_at)
        .rows
    )
    periods = with_valid_to.groupBy("appid", "valid_to", "cents").agg(
        F.min("fetched_at").alias("valid_from"),
        count("*").alias("snapshot_count"),
        avg("ccu").alias("avg_ccu"),
    )
    price_usd = (col("cents") / 100.0).alias("price_usd")
    return periods.select(
        "appid", "valid_from", "valid_to", price_usd, "snapshot_count", "avg_ccu"
    )


def snapshot_ratings(snapshots: DataFrame) -> DataFrame:
    """Compute the `rating` for each snapshot that has reviews."""
    return snapshots.select(*SNAPSHOT_KEY, rating().alias("rating")).filter(
        col("rating").isNotNull()
    )


def with_previous_rating(ratings: DataFrame) -> DataFrame:
    """Add each game's `previous_rating` to the output of `snapshot_ratings`."""
    return _ordered_snapshots(ratings).previous("previous_rating", "rating").rows


def top_rated_changed() -> Column:
    """Check whether a game gained or lost top-rated status in a row from `with_previous_rating`."""
    return (col("rating") > TOP_RATED_THRESHOLD) != (
        col("previous_rating") > TOP_RATED_THRESHOLD
    )
