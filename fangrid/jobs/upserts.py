"""Upsert new scrapes and dumps into the cleaned games and fandom tags tables.

Each row carries its event time, and the latest version per key is kept. The result is therefore the same even if
batches arrive late, are replayed or are split differently.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    desc_nulls_last,
    lit,
    max_by,
    struct,
    when,
)

from fangrid.operators.picking import first_per_key
from fangrid.plans.cleaning import (
    GAME_COLUMNS,
    GAME_SCHEMA,
    TAG_COLUMNS,
    clean_games,
    clean_tags,
    is_named_tag,
)
from fangrid.sources.store import Table, TableStore

INITIAL_LOAD = "initial load"


def _get_latest_games(versions: DataFrame) -> DataFrame:
    # Wrap the timestamp in a struct so max_by does not ignore the catalog's null, which sorts before every snapshot.
    latest = max_by(struct(*GAME_COLUMNS, "fetched_at"), struct("fetched_at"))
    games = versions.groupBy("appid").agg(
        latest.alias("latest"), bool_or("in_catalog").alias("in_catalog")
    )
    return games.select("latest.*", "in_catalog")


class GamesTable:
    """Table of cleaned games. Incomplete rows are ignored: they neither update nor delete a game."""

    GAMES = Table(
        "games",
        f"{GAME_SCHEMA}, fetched_at timestamp_ntz, in_catalog boolean",
        _get_latest_games,
    )

    def __init__(self, spark: SparkSession, path: str):
        self._store = TableStore(spark, path, [self.GAMES])

    def load_catalog(self, raw_games: DataFrame) -> bool:
        metadata_columns = {
            "fetched_at": lit(None).cast("timestamp_ntz"),
            "in_catalog": lit(True),
        }
        return self._store.commit(
            INITIAL_LOAD,
            {self.GAMES: clean_games(raw_games).withColumns(metadata_columns)},
        )

    def merge(self, batch_id: str, snapshots: DataFrame) -> bool:
        """Upsert snapshots by appid. Return False without writing if `batch_id` was already merged."""
        versions = clean_games(snapshots, keep=["fetched_at"]).withColumn(
            "in_catalog", lit(False)
        )
        return self._store.commit(batch_id, {self.GAMES: versions})

    def read(self) -> DataFrame:
        action = (
            when(col("fetched_at").isNull(), "kept")
            .when(col("in_catalog"), "updated")
            .otherwise("inserted")
        )
        return (
            self._store.read(self.GAMES)
            .withColumn("merge_action", action)
            .drop("in_catalog")
        )


def _get_latest_tags(versions: DataFrame) -> DataFrame:
    return first_per_key(versions, ["id"], [desc_nulls_last("dump_date")])


class FandomTagsTable:
    """Table of cleaned fandom tags. Deletes are stored as dated tombstones so late, older rows cannot undo them."""

    TAGS = Table(
        "tags",
        ", ".join(f"{name} string" for name in TAG_COLUMNS)
        + ", dump_date date, deleted boolean",
        _get_latest_tags,
    )

    def __init__(self, spark: SparkSession, path: str):
        self._store = TableStore(spark, path, [self.TAGS])

    def load_dump(self, raw_tags: DataFrame) -> bool:
        metadata_columns = {"dump_date": lit(None).cast("date"), "deleted": lit(False)}
        return self._store.commit(
            INITIAL_LOAD,
            {self.TAGS: clean_tags(raw_tags).withColumns(metadata_columns)},
        )

    def merge(self, batch_id: str, updates: DataFrame) -> bool:
        """Apply upserts and deletes by id from one or more dumps. Return False if `batch_id` was already merged."""
        return self._store.commit(
            batch_id,
            {
                self.TAGS: updates.withColumn(
                    "deleted", ~is_named_tag().eqNullSafe(True)
                )
            },
        )

    def read(self) -> DataFrame:
        return self._store.read(self.TAGS).filter(~col("deleted")).drop("deleted")
