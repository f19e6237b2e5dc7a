"""Shared streaming infrastructure: file sources, triggers, and exactly-once writes to a `TableStore`."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from fangrid.jobs.inputs import is_parquet
from fangrid.operators.picking import first_per_key
from fangrid.sources.location import Location
from fangrid.sources.schemas import LANDED_LINES
from fangrid.sources.scratch import freed_afterwards
from fangrid.sources.store import Table, TableStore

CHECKPOINT_DIR = "_checkpoint"


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory or a single file as a streaming DataFrame.

    Input is read as Parquet, except that `LANDED_LINES` input is read as text unless the path ends in `.parquet` or
    already contains Parquet files. A stream cannot number the lines of a text file, so their `line_id` is null.
    """
    location = Location(spark, path).existing()
    reader = spark.readStream.options(
        **({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {})
    )
    # The file source requires a directory or glob, so pass a single file as a glob that matches only that file.
    parent_dir, _, file_name = location.absolute().rpartition("/")
    source_path = path if location.is_folder() else f"{parent_dir}/{{{file_name}}}"
    if schema != LANDED_LINES or is_parquet(spark, path):
        return reader.schema(schema).parquet(source_path)
    lines = reader.text(source_path, recursiveFileLookup=True)
    return lines.select(lit(None).cast("bigint"), "_metadata.file_path", "value").toDF(
        *schema.names
    )


def keep_latest_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that upserts by `keys`, keeping the row with the latest `batch`."""
    return lambda df: first_per_key(df, keys, [desc("batch")])


class StreamJob(ABC):
    """Base streaming job. Its output and checkpoint are both stored under `path`, so it can resume after a restart."""

    # Source table names, in the order that `start` expects their streams.
    SOURCES: tuple[str, ...]

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the streaming query and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result as of the latest completed micro-batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every`, e.g. "5 minutes". If None, process available data and stop."""
        writer = self._writer(*streams).option(
            "checkpointLocation", f"{self.path}/{CHECKPOINT_DIR}"
        )
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all currently available input and return the stored result."""
        self.start(*streams).awaitTermination()
        return self.read()


class StoredStreamJob(StreamJob):
    """Streaming job that commits each micro-batch to a `TableStore` by batch id, making replays idempotent."""

    TABLES: tuple[Table, ...]
    OUTPUT_MODE = "append"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.store = TableStore(spark, path, self.TABLES)

    @abstractmethod
    def _prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""

    @abstractmethod
    def _changes(self, batch_df: DataFrame, batch_id: int) -> Mapping[Table, DataFrame]:
        """Return the rows to commit to each table for one micro-batch."""

    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        if (
            self.store.commit_count()
            and not (self.store.root / CHECKPOINT_DIR).exists()
        ):
            # Batch ids would restart at 0, so new batches would be skipped as replays.
            raise RuntimeError(
                f"{self.path} has stored batches but no checkpoint; start the stream in a new folder"
            )
        return (
            self._prepare(*streams)
            .writeStream.outputMode(self.OUTPUT_MODE)
            .foreachBatch(self._commit)
        )

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch {batch_id}"
        if self.store.has(label):
            # A replayed batch must still be consumed for Spark to update its state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            with freed_afterwards(self.spark):
                self.store.commit(label, self._changes(batch_df, batch_id))
