"""Engagement ratios updated incrementally from two input streams."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fangrid.functions.titles import title_key
from fangrid.operators.lookup import lookup
from fangrid.plans import fandoms
from fangrid.plans.cleaning import clean_works, is_complete_game
from fangrid.plans.grid import with_ratios
from fangrid.plans.linking import fandoms_by_key
from fangrid.plans.snapshots import latest_snapshots
from fangrid.sources.scratch import materialize
from fangrid.sources.store import Table, sum_by
from fangrid.streaming.base import StoredStreamJob, keep_latest_by


class GameEngagementStream(StoredStreamJob):
    """Computes each game's playtime and concurrent players per fan work from the snapshot and work streams.

    The streams are unioned in one query, so they share a checkpoint and need no join state. Each batch upserts ratios
    only for games that have a snapshot in the batch or new works under their title. Their state is looked up by hash
    bucket, using `TITLES` as an index of every title key a game has had.
    """

    SOURCES = ("game_snapshots", "works_raw")
    GAMES = Table(
        "games",
        "appid bigint, fetched_at timestamp_ntz, tag_norm string, average_forever bigint, median_forever bigint,"
        " ccu bigint",
        latest_snapshots,
        looked_up_by="appid",
    )
    TITLES = Table(
        "titles",
        "tag_norm string, appid bigint",
        lambda df: df.distinct(),
        looked_up_by="tag_norm",
    )
    FANDOMS = Table(
        "fandoms",
        "fandom_name string, tag_norm string, fic_count bigint",
        sum_by("fandom_name", "tag_norm"),
        looked_up_by="tag_norm",
    )
    RATIOS = Table(
        "ratios",
        "appid bigint, fetched_at timestamp_ntz, fandom_name string, fic_count bigint, avg_per_tag double,"
        " med_per_tag double, ccu_per_tag double, batch bigint",
        keep_latest_by("appid"),
    )
    TABLES = (GAMES, TITLES, FANDOMS, RATIOS)

    def __init__(self, spark: SparkSession, path: str, fandom_tags: DataFrame):
        super().__init__(spark, path)
        self._fandoms = fandoms.fandom_name_lookup(fandom_tags)

    def _prepare(self, snapshots: DataFrame, raw_works: DataFrame) -> DataFrame:
        games = snapshots.filter(is_complete_game()).withColumn(
            "tag_norm", title_key("name")
        )
        works = clean_works(raw_works).select("word_count", "tags")
        return games.select(self.GAMES.columns).unionByName(
            works, allowMissingColumns=True
        )

    def _changes(self, batch: DataFrame, batch_id: int) -> Mapping[Table, DataFrame]:
        is_game = col("appid").isNotNull()
        snapshots = materialize(
            latest_snapshots(batch.filter(is_game).select(self.GAMES.columns))
        )
        totals = fandoms.fandom_totals(batch.filter(~is_game), self._fandoms)
        deltas = materialize(
            totals.withColumn("tag_norm", title_key("fandom_name")).select(
                self.FANDOMS.columns
            )
        )
        games, counts = (
            self._with_stored(snapshots, deltas)
            if self.store.commit_count()
            else (snapshots, deltas)
        )
        # A game with no matching fandom gets null ratios, which overwrite any stored under its previous title.
        joined = lookup(
            games, fandoms_by_key(counts.drop("tag_norm")), "tag_norm", "left"
        )
        ratios = with_ratios(joined).withColumn("batch", lit(batch_id))
        return {
            self.GAMES: snapshots,
            self.TITLES: snapshots,
            self.FANDOMS: deltas,
            self.RATIOS: ratios,
        }

    def _with_stored(
        self, snapshots: DataFrame, deltas: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Merge the batch with stored state and return the affected games' latest snapshots and fandom work counts."""
        titles = self.store.read_unfolded(self.TITLES, deltas)
        matched_titles = lookup(
            titles, deltas.select("tag_norm").distinct(), "tag_norm", "semi"
        )
        affected_ids = materialize(
            matched_titles.select("appid").union(snapshots.select("appid")).distinct()
        )
        stored_games = self.store.read_unfolded(self.GAMES, affected_ids).join(
            affected_ids, "appid", "semi"
        )
        games = materialize(self.GAMES.fold(stored_games.unionByName(snapshots)))
        all_counts = self.store.read_unfolded(self.FANDOMS, games).unionByName(deltas)
        return games, self.FANDOMS.fold(
            lookup(all_counts, games.select("tag_norm").distinct(), "tag_norm", "semi")
        )

    def read(self) -> DataFrame:
        return (
            self.store.read(self.RATIOS)
            .filter(col("fandom_name").isNotNull())
            .drop("batch")
        )
