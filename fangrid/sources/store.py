"""Parquet tables with atomic, exactly-once batch commits.

Each batch is written to new directories and becomes visible in all tables at once when its commit marker is created.
An interrupted write therefore leaves the previous state readable, and replayed batches are detected by label.

Tables are merge-on-read: the table's `fold` merges rows across batches, so write cost scales with batch size rather
than table size. Every 8th commit also compacts the previous 7 into its directory, every 64th the previous 63, and so
on, which limits the number of directories to scan. Markers are looked up by number or label, never listed in full,
so commits stay fast as history grows. Nothing is ever deleted. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from fangrid.parallel import run_concurrently
from fangrid.sources.literals import constant_rows
from fangrid.sources.location import Location

COMPACTION_INTERVAL = 8

BUCKET_COLUMN = "_bucket"
NUM_BUCKETS = 256


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def sum_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that groups by `keys` and sums all other columns."""

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in rows.columns if name not in keys)
        )

    return merge


@dataclass(frozen=True)
class Table:
    """Definition of a table in a `TableStore`.

    The merge function `fold` must give the same result regardless of how rows are batched or partially merged.
    Files are sorted by a hash bucket of the `looked_up_by` column, so selective key lookups skip most Parquet pages.
    """

    name: str
    schema: str
    fold: Callable[[DataFrame], DataFrame] = _identity
    partition_by: tuple[str, ...] = ()
    compact: bool = True
    looked_up_by: str | None = None

    @cached_property
    def struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        return self.struct.fieldNames()

    @property
    def bucket(self) -> Column:
        key_field = self.struct[self.looked_up_by]
        return pmod(
            xxhash64(col(key_field.name).cast(key_field.dataType)), lit(NUM_BUCKETS)
        )


class Commit(NamedTuple):
    number: int
    attempt: str
    label: str

    @property
    def folder(self) -> str:
        return f"commit={self.number:08d}-{self.attempt}"

    @property
    def span(self) -> int:
        """Number of batches, ending with this one, that this commit's directory covers in a compacted table."""
        span = 1
        while self.number % (span * COMPACTION_INTERVAL) == 0:
            span *= COMPACTION_INTERVAL
        return span


class TableStore:
    def __init__(self, spark: SparkSession, path: str, tables: Sequence[Table]):
        self.spark = spark
        self.root = Location(spark, path)
        self.tables = tables

    def commit_count(self) -> int:
        """Return the number of commits using exponential search, which relies on contiguous commit numbers."""
        count, step = 0, 1
        while step:
            count, step = (
                (count + step, 2 * step)
                if self._commit(count + step)
                else (count, step // 2)
            )
        return count

    def has(self, label: str) -> bool:
        candidates = (
            self._commit(int(commit_number))
            for commit_number in self._attempts(label).names()
        )
        return any(commit and commit.label == label for commit in candidates)

    def read(self, table: Table) -> DataFrame:
        """Read the table as of the latest completed commit."""
        paths = self._folders(table, self.commit_count())
        df = self._scan(table, paths)
        return table.fold(df).select(table.columns) if len(paths) > 1 else df

    def read_unfolded(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Read all unmerged rows in the buckets of the materialized `keys_df`, so callers can merge selected keys."""
        paths = self._folders(table, self.commit_count())
        buckets = keys_df.select(table.bucket).distinct().collect() if paths else []
        # Use OR rather than IN: Parquet prunes pages per equality, but for an IN list only outside its min/max range.
        bucket_filter = " OR ".join(
            ["false", *(f"{BUCKET_COLUMN} = {bucket}" for (bucket,) in buckets)]
        )
        return self._scan(
            table, paths, bucket_filter if len(buckets) <= NUM_BUCKETS // 2 else "true"
        )

    def commit(self, label: str, changes: Mapping[Table, DataFrame]) -> bool:
        """Atomically commit one batch to all its tables. Return False if `label` was already committed."""
        if self.has(label):
            return False
        prev_number = self.commit_count()
        commit = Commit(prev_number + 1, uuid.uuid4().hex, label)
        writes = []
        for table in self.tables:
            to_compact = (
                self._folders(table, prev_number, after=commit.number - commit.span)
                if table.compact
                else []
            )
            if table in changes or to_compact:
                writes.append(
                    partial(self._write, table, commit, changes.get(table), to_compact)
                )
        run_concurrently(self.spark, *writes)
        (self._attempts(label) / str(commit.number)).write_text("")
        (
            self._markers(commit.number) / f"{commit.attempt}-{quote(label, safe='')}"
        ).write_text("")
        return True

    def _markers(self, commit_number: int) -> Location:
        return self.root / f"_commits/{commit_number:08d}"

    def _attempts(self, label: str) -> Location:
        """Return the directory that records the commit numbers attempted for `label`."""
        return self.root / f"_labels/of-{quote(label, safe='')}"

    def _commit(self, commit_number: int) -> Commit | None:
        markers = [name.split("-", 1) for name in self._markers(commit_number).names()]
        if len(markers) > 1:
            raise RuntimeError(f"{self.root.path} has had two writers at once")
        return next(
            (
                Commit(commit_number, attempt, unquote(label))
                for attempt, label in markers
            ),
            None,
        )

    def _write(
        self,
        table: Table,
        commit: Commit,
        changes_df: DataFrame | None,
        to_compact: list[str],
    ) -> None:
        df = (
            self._scan(table, to_compact)
            if changes_df is None
            else changes_df.select(table.columns)
        )
        if changes_df is not None and to_compact:
            df = df.unionByName(self._scan(table, to_compact))
        df = table.fold(df).select(
            [col(field.name).cast(field.dataType) for field in table.struct]
        )
        if table.looked_up_by:
            df = df.withColumn(BUCKET_COLUMN, table.bucket).sortWithinPartitions(
                *table.partition_by, BUCKET_COLUMN
            )
        df.write.partitionBy(*table.partition_by).parquet(
            f"{self.root.path}/{table.name}/{commit.folder}"
        )

    def _folders(self, table: Table, commit_number: int, after: int = 0) -> list[str]:
        """Return the directories that cover each commit in the range (`after`, `commit_number`] exactly once."""
        commit_dirs = []
        while commit_number > after:
            commit = self._commit(commit_number)
            if commit is None:
                raise RuntimeError(
                    f"{self.root.path} has lost the marker of commit {commit_number}"
                )
            commit_dirs.append(self.root / f"{table.name}/{commit.folder}")
            commit_number -= commit.span if table.compact else 1
        return [commit_dir.path for commit_dir in commit_dirs if commit_dir.exists()]

    def _scan(
        self, table: Table, paths: list[str], condition: str = "true"
    ) -> DataFrame:
        if not paths:
            return constant_rows(self.spark, [], table.schema)
        reader = self.spark.read.schema(f"{table.schema}, {BUCKET_COLUMN} bigint")
        df = reader.option("basePath", f"{self.root.path}/{table.name}").parquet(*paths)
        return df.filter(condition).select(table.columns)
