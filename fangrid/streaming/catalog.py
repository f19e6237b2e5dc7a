"""Streaming jobs for catalog pages and game snapshots."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, trunc, unix_date

from fangrid.functions.games import cents_to_usd, is_top_rated
from fangrid.functions.values import safe_ratio
from fangrid.operators.lookup import LookupTable, lookup
from fangrid.operators.picking import first_per_key
from fangrid.plans import pages
from fangrid.plans.snapshots import (
    SNAPSHOT_KEY,
    top_rated_changed,
    latest_snapshots,
    with_previous_rating,
    snapshot_ratings,
)
from fangrid.sources.scratch import materialize, materialize_with_metrics
from fangrid.sources.store import Table
from fangrid.streaming.base import StoredStreamJob, keep_latest_by


class CatalogStream(StoredStreamJob):
    """Keeps each game's first record across all valid attempts. A late-arriving, lower-numbered page replaces it."""

    SOURCES = ("catalog_pages",)
    GAMES = Table(
        "games",
        "appid string, page bigint, attempt int, entry_no int, name string, owners string, price string",
        pages.first_records,
    )
    QUARANTINE = Table(
        "quarantine",
        "page bigint, attempt int, fetched_at timestamp_ntz, payload string",
        lambda responses: responses.distinct(),
    )
    TABLES = (GAMES, QUARANTINE)

    def _prepare(self, raw_pages: DataFrame) -> DataFrame:
        return raw_pages

    def _changes(self, batch: DataFrame, batch_id: int) -> Mapping[Table, DataFrame]:
        responses = pages.parse_responses(batch)
        return {
            self.GAMES: pages.page_records(responses),
            self.QUARANTINE: pages.failed_responses(responses),
        }

    def read(self) -> DataFrame:
        return self.store.read(self.GAMES).drop("entry_no")

    def quarantine(self) -> DataFrame:
        return self.store.read(self.QUARANTINE)


def _week_start() -> Column:
    return trunc(col("fetched_at").cast("date"), "week")


def _merge_weekly_aggregates(parts: DataFrame) -> DataFrame:
    return parts.groupBy("appid", "week_start").agg(
        *(
            F.sum(name).alias(name)
            for name in ("snapshot_count", "ccu_sum", "ccu_count")
        ),
        F.max("peak_ccu").alias("peak_ccu"),
        F.min("min_price_usd").alias("min_price_usd"),
    )


class WeeklyPlayersStream(StoredStreamJob):
    """Aggregates player counts and minimum price per game and week, deduplicating redelivered snapshots.

    A watermark would evict the deduplication state of old snapshots. Snapshot keys are stored in a table partitioned
    by week instead, and each batch is checked only against the partitions for its own weeks.
    """

    SOURCES = ("game_snapshots",)
    SEEN = Table(
        "seen",
        "appid bigint, fetched_at timestamp_ntz, week_start date",
        partition_by=("week_start",),
    )
    WEEKS = Table(
        "weeks",
        "appid bigint, week_start date, snapshot_count bigint, ccu_sum double, ccu_count bigint, peak_ccu bigint,"
        " min_price_usd double",
        _merge_weekly_aggregates,
    )
    TABLES = (SEEN, WEEKS)

    def _prepare(self, snapshots: DataFrame) -> DataFrame:
        price = cents_to_usd("price").alias("price")
        return snapshots.select(
            *SNAPSHOT_KEY, _week_start().alias("week_start"), "ccu", price
        )

    def _changes(self, batch: DataFrame, batch_id: int) -> Mapping[Table, DataFrame]:
        week = unix_date("week_start")
        incoming, metrics = materialize_with_metrics(
            batch.distinct(), weeks=collect_set(week)
        )
        seen_keys = self.store.read(self.SEEN).filter(week.isin(list(metrics["weeks"])))
        new_snapshots = incoming.join(seen_keys, SNAPSHOT_KEY, "anti")
        initial_aggregates = {
            "snapshot_count": lit(1),
            "ccu_sum": col("ccu").cast("double"),
            "ccu_count": col("ccu").isNotNull().cast("int"),
            "peak_ccu": col("ccu"),
            "min_price_usd": col("price"),
        }
        return {
            self.SEEN: new_snapshots,
            self.WEEKS: new_snapshots.withColumns(initial_aggregates),
        }

    def read(self) -> DataFrame:
        avg_ccu = safe_ratio("ccu_sum", "ccu_count").alias("avg_ccu")
        weekly_stats = self.store.read(self.WEEKS)
        return weekly_stats.select(
            "appid",
            "week_start",
            "snapshot_count",
            avg_ccu,
            "peak_ccu",
            "min_price_usd",
        )


class RatingFlipsStream(StoredStreamJob):
    """Tracks each game's transitions into and out of top-rated status.

    Each batch recomputes a game's rating history from its earliest incoming snapshot onward. History rows include the
    previous rating, and each game's latest rating is stored separately, so the replay skips weeks before the batch's
    earliest, and an on-time batch reads only the current week. Transitions invalidated by the replay are overwritten.
    """

    SOURCES = ("game_snapshots",)
    RATING = "appid bigint, fetched_at timestamp_ntz, rating double"
    STEP = f"{RATING}, previous_rating double, batch bigint"
    LATEST = Table("latest", RATING, latest_snapshots, looked_up_by="appid")
    STEPS = Table(
        "steps",
        f"{STEP}, week_start date",
        keep_latest_by(*SNAPSHOT_KEY),
        partition_by=("week_start",),
        looked_up_by="appid",
    )
    FLIPS = Table("flips", STEP, keep_latest_by(*SNAPSHOT_KEY))
    TABLES = (LATEST, STEPS, FLIPS)

    def _prepare(self, snapshots: DataFrame) -> DataFrame:
        return snapshot_ratings(snapshots)

    def _changes(self, batch: DataFrame, batch_id: int) -> Mapping[Table, DataFrame]:
        incoming, metrics = materialize_with_metrics(
            batch.distinct(), week=F.min(unix_date(_week_start()))
        )
        if self.store.commit_count():
            history = self._replayed(incoming, metrics["week"])
        else:
            history = with_previous_rating(incoming).withColumn("was_flip", lit(False))
        history = materialize(
            history.withColumns({"batch": lit(batch_id), "week_start": _week_start()})
        )
        return {
            self.LATEST: incoming,
            self.STEPS: history,
            self.FLIPS: history.filter(top_rated_changed() | col("was_flip")),
        }

    def _replayed(self, incoming: DataFrame, first_week: int | None) -> DataFrame:
        """Recompute each game's history from its earliest incoming snapshot. `was_flip` marks existing transitions."""
        games = LookupTable(
            incoming.groupBy("appid").agg(F.min("fetched_at").alias("since")), "appid"
        )
        recent = self.store.read_unfolded(self.STEPS, games.rows).filter(
            unix_date("week_start") >= lit(first_week)
        )
        stored_history = materialize(
            self.STEPS.fold(games.join(recent).filter("fetched_at >= since"))
        )

        latest_ratings = games.join(self.store.read_unfolded(self.LATEST, games.rows))
        on_time_baseline = (
            self.LATEST.fold(latest_ratings)
            .filter("fetched_at < since")
            .select("appid", "rating")
        )
        late_baseline = first_per_key(stored_history, ["appid"], ["fetched_at"]).select(
            "appid", "previous_rating"
        )
        history = with_previous_rating(
            stored_history.select(incoming.columns).union(incoming)
        )
        history = lookup(
            history,
            on_time_baseline.union(late_baseline).toDF("appid", "rating_before"),
            "appid",
            "left",
        )
        history = history.withColumn(
            "previous_rating", coalesce("previous_rating", "rating_before")
        )
        old_transitions = stored_history.filter(top_rated_changed()).select(
            *SNAPSHOT_KEY, lit(True).alias("was_flip")
        )
        return history.join(old_transitions, SNAPSHOT_KEY, "left")

    def read(self) -> DataFrame:
        transitions = self.store.read(self.FLIPS).filter(top_rated_changed())
        return transitions.select(
            *SNAPSHOT_KEY,
            "previous_rating",
            "rating",
            is_top_rated().alias("is_top_rated"),
        )
