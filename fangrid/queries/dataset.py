"""Access to a directory of source tables and the derived tables shared across queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fangrid.jobs import inputs
from fangrid.operators.baskets import Baskets
from fangrid.parallel import repartition_small_scan
from fangrid.plans import cleaning, fandoms, grid, network
from fangrid.sources.location import Location
from fangrid.sources.schemas import TABLES
from fangrid.streaming.base import read_stream

# Fallback formats for the three raw inputs when no Parquet version exists.
TEXT_FORMATS = {"games_raw": "jsonl", "works_raw": "csv", "tags_raw": "csv"}


class Dataset:
    """Reads each table from the file or directory `<data_dir>/<table>.<format>`. Nothing is cached across queries."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        parquet_path = f"{self._data_dir}/{name}.parquet"
        is_text = (
            name in TEXT_FORMATS and not Location(self._spark, parquet_path).exists()
        )
        return (
            f"{self._data_dir}/{name}.{TEXT_FORMATS[name]}" if is_text else parquet_path
        )

    def table(self, name: str) -> DataFrame:
        return inputs.read_table(self._spark, self.path(name), TABLES[name].names)

    def stream(self, name: str) -> DataFrame:
        return read_stream(
            self._spark, f"{self._data_dir}/{name}.parquet", TABLES[name]
        )

    @cached_property
    def raw_games(self) -> DataFrame:
        return inputs.read_raw_games(self._spark, self.path("games_raw")).counted()

    @cached_property
    def raw_works(self) -> DataFrame:
        return inputs.read_raw_works(self._spark, self.path("works_raw")).counted()

    @cached_property
    def raw_tags(self) -> DataFrame:
        return inputs.read_raw_tags(self._spark, self.path("tags_raw")).counted()

    @cached_property
    def games(self) -> DataFrame:
        return cleaning.clean_games(self.raw_games)

    @cached_property
    def works(self) -> DataFrame:
        return cleaning.clean_works(self.raw_works)

    @cached_property
    def spread_works(self) -> DataFrame:
        """The cleaned works, with small scans repartitioned to parallelize expensive per-row processing."""
        return repartition_small_scan(self.works)

    @cached_property
    def fandom_tags(self) -> DataFrame:
        return cleaning.clean_tags(self.raw_tags)

    @cached_property
    def fandoms(self) -> DataFrame:
        return fandoms.fandom_stats(self.works, self.fandom_tags)

    @cached_property
    def analysis(self) -> DataFrame:
        return grid.joined_analysis(self.games, self.fandoms)

    @cached_property
    def narrow_analysis(self) -> DataFrame:
        """The analysis table with game columns pruned to those used by the per-bucket reports."""
        return grid.joined_analysis(self.games.select(grid.REPORT_INPUTS), self.fandoms)

    @cached_property
    def fandom_baskets(self) -> Baskets:
        return network.fandom_baskets(self.spread_works, self.fandom_tags)
