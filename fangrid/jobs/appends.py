"""Incremental tables that are bootstrapped from the archive dump and then ingest each new works file exactly once."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, year

from fangrid.functions.values import to_date
from fangrid.functions.works import distinct_tags
from fangrid.operators.lookup import LookupTable
from fangrid.plans import fandoms, lines
from fangrid.plans.cleaning import WORK_COLUMNS, clean_works, filter_dated_works
from fangrid.sources.schemas import WORKS_RAW
from fangrid.sources.store import Table, TableStore, sum_by


class WorksConsumer(ABC):
    """Base loader that commits applied file names atomically with their rows, so they stay consistent after a crash."""

    APPLIED_FILES = Table("applied_files", "file_name string")
    BROKEN_LINES = Table("broken_lines", "file_name string, line string", compact=False)
    TABLES: tuple[Table, ...]

    def __init__(self, spark: SparkSession, path: str):
        self._store = TableStore(
            spark, path, [*self.TABLES, self.APPLIED_FILES, self.BROKEN_LINES]
        )

    @abstractmethod
    def _changes(self, works: DataFrame, from_dump: bool) -> Mapping[Table, DataFrame]:
        """Return the rows to add to each table for a batch of cleaned works."""

    def load_dump(self, raw_works: DataFrame) -> bool:
        """Load the initial dump. Return False without reading it if it was already loaded."""
        return self._store.commit(
            "dump", self._changes(clean_works(raw_works), from_dump=True)
        )

    def add_files(self, lines_df: DataFrame) -> bool:
        """Load the valid lines of all files not yet applied. Return False if there are no new files."""
        new_names_df = (
            lines_df.select("file_name")
            .distinct()
            .join(self.applied_files(), "file_name", "anti")
        )
        new_files = LookupTable(new_names_df, "file_name")
        if not new_files.count:
            return False
        parsed_df = lines.parse_csv_lines(new_files.join(lines_df, "semi"), WORKS_RAW)
        changes = {
            **self._changes(clean_works(parsed_df), from_dump=False),
            self.APPLIED_FILES: new_files.rows,
            self.BROKEN_LINES: parsed_df.filter(~lines.is_ok()),
        }
        return self._store.commit(f"files {uuid.uuid4().hex}", changes)

    def applied_files(self) -> DataFrame:
        return self._store.read(self.APPLIED_FILES)

    def broken_lines(self) -> DataFrame:
        return self._store.read(self.BROKEN_LINES)


class FandomStatsTable(WorksConsumer):
    """Work count and mean word count per fandom, stored as running totals to avoid reprocessing earlier works."""

    TOTALS = Table(
        "totals", f"{fandoms.TOTALS_SCHEMA}, added_count bigint", sum_by("fandom_name")
    )
    TABLES = (TOTALS,)

    def __init__(self, spark: SparkSession, path: str, fandom_tags: DataFrame):
        super().__init__(spark, path)
        self._fandoms = fandoms.fandom_name_lookup(fandom_tags)

    def _changes(self, works: DataFrame, from_dump: bool) -> Mapping[Table, DataFrame]:
        added_count = lit(0) if from_dump else col("fic_count")
        return {
            self.TOTALS: fandoms.fandom_totals(works, self._fandoms).withColumn(
                "added_count", added_count
            )
        }

    def read(self) -> DataFrame:
        return self._store.read(self.TOTALS).select(
            "fandom_name", "fic_count", "added_count", fandoms.avg_word_count()
        )


class WorksByYearTable(WorksConsumer):
    """Typed works, partitioned by year. Loads are append-only and write only to partitions with new works."""

    WORKS = Table(
        "works",
        "creation_year int, creation_date date, language_clean string, is_complete boolean, word_count double,"
        " tag_ids array<string>",
        partition_by=("creation_year",),
        compact=False,
    )
    INVALID_DATES = Table(
        "invalid_dates", ", ".join(f"{name} string" for name in WORK_COLUMNS)
    )
    TABLES = (WORKS, INVALID_DATES)

    def _changes(self, works: DataFrame, from_dump: bool) -> Mapping[Table, DataFrame]:
        typed_df = filter_dated_works(works).withColumns(
            {
                "creation_year": year("created_on"),
                "creation_date": col("created_on"),
                "tag_ids": distinct_tags(),
            }
        )
        return {
            self.WORKS: typed_df,
            self.INVALID_DATES: works.filter(to_date("creation_date").isNull()),
        }

    def read(self) -> DataFrame:
        return self._store.read(self.WORKS)

    def quarantine(self) -> DataFrame:
        """Return the cleaned works quarantined for an invalid creation date."""
        return self._store.read(self.INVALID_DATES)
