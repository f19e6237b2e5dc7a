"""Streaming jobs for newly posted fan works."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.streaming import DataStreamWriter

from fangrid.functions.works import is_long
from fangrid.plans import fandoms, lines
from fangrid.plans.cleaning import (
    WORK_COLUMNS,
    clean_works,
    filter_dated_works,
    is_complete_work,
)
from fangrid.plans.trends import merge_spells
from fangrid.sources.schemas import WORKS_RAW
from fangrid.sources.store import Table, sum_by
from fangrid.streaming.base import StoredStreamJob, StreamJob, keep_latest_by


class CleanWorksStream(StreamJob):
    """Parses raw CSV lines and appends them, relying on Spark's file sink log for exactly-once writes.

    The output is partitioned by `outcome`: `clean` holds valid rows; `malformed` and `incomplete` are quarantined.
    """

    SOURCES = ("work_lines",)
    CLEAN = "clean"
    TEXT_COLUMNS = [*WORK_COLUMNS, "file_name", "line", "outcome"]

    def _writer(self, raw_lines: DataFrame) -> DataStreamWriter:
        outcome = (
            when(~lines.is_ok(), lines.MALFORMED)
            .when(is_complete_work(), self.CLEAN)
            .otherwise("incomplete")
        )
        validated = lines.parse_csv_lines(raw_lines, WORKS_RAW).withColumn(
            "outcome", outcome
        )
        output = validated.withColumn(
            "line", when(col("outcome") != self.CLEAN, col("line"))
        )
        writer = output.select("line_id", *self.TEXT_COLUMNS).writeStream.format(
            "parquet"
        )
        return writer.partitionBy("outcome").option("path", f"{self.path}/lines")

    def _stored(self) -> DataFrame:
        schema = ", ".join(
            ["line_id bigint", *(f"{name} string" for name in self.TEXT_COLUMNS)]
        )
        return self.spark.read.schema(schema).parquet(f"{self.path}/lines")

    def read(self) -> DataFrame:
        return (
            self._stored()
            .filter(col("outcome") == self.CLEAN)
            .select("line_id", *WORK_COLUMNS)
        )

    def quarantine(self) -> DataFrame:
        rejected = self._stored().filter(col("outcome") != self.CLEAN)
        return rejected.select(
            "line_id", "file_name", "line", col("outcome").alias("reason")
        )


class FandomStatsStream(StoredStreamJob):
    """Computes work count and average word count per fandom. Storing partial sums makes batch order irrelevant."""

    SOURCES = ("works_raw",)
    TOTALS = Table("totals", fandoms.TOTALS_SCHEMA, sum_by("fandom_name"))
    TABLES = (TOTALS,)

    def __init__(self, spark: SparkSession, path: str, fandom_tags: DataFrame):
        super().__init__(spark, path)
        self._fandoms = fandoms.fandom_name_lookup(fandom_tags)

    def _prepare(self, raw_works: DataFrame) -> DataFrame:
        return clean_works(raw_works).select("word_count", "tags")

    def _changes(self, batch: DataFrame, batch_id: int) -> Mapping[Table, DataFrame]:
        return {self.TOTALS: fandoms.fandom_totals(batch, self._fandoms)}

    def read(self) -> DataFrame:
        return self.store.read(self.TOTALS).select(
            "fandom_name", "fic_count", fandoms.avg_word_count()
        )


class DailyWorksStream(StoredStreamJob):
    """Counts works, words and long works per day and language.

    Spark's state store holds one row per day and language regardless of input volume, so no watermark is needed and
    a work that arrives years late still updates the totals for its creation date.
    """

    SOURCES = ("works_raw",)
    KEYS = ("creation_date", "language_clean")
    DAYS = Table(
        "days",
        "creation_date date, language_clean string, work_count bigint, total_words double, long_count bigint,"
        " batch bigint",
        keep_latest_by(*KEYS),
    )
    TABLES = (DAYS,)
    OUTPUT_MODE = "update"

    def _prepare(self, raw_works: DataFrame) -> DataFrame:
        works = filter_dated_works(clean_works(raw_works)).withColumn(
            "creation_date", col("created_on")
        )
        return works.groupBy(*self.KEYS).agg(
            count("*").alias("work_count"),
            F.sum("word_count").alias("total_words"),
            count_if(is_long()).alias("long_count"),
        )

    def _changes(self, batch: DataFrame, batch_id: int) -> Mapping[Table, DataFrame]:
        return {self.DAYS: batch.withColumn("batch", lit(batch_id))}

    def read(self) -> DataFrame:
        return self.store.read(self.DAYS).drop("batch")


class FandomSpellsStream(StoredStreamJob):
    """Sessionizes each fandom's activity.

    A session window would finalize a session once the watermark passed it. Stored sessions are merged with those
    from later batches instead, so a late-arriving work can still connect two sessions.
    """

    SOURCES = ("works_raw",)
    SPELLS = Table(
        "spells",
        "fandom_id string, first_date date, last_date date, work_count bigint",
        merge_spells,
    )
    TABLES = (SPELLS,)

    def __init__(self, spark: SparkSession, path: str, fandom_tags: DataFrame):
        super().__init__(spark, path)
        self._fandoms = fandoms.fandom_lookup(fandom_tags)

    def _prepare(self, raw_works: DataFrame) -> DataFrame:
        return filter_dated_works(clean_works(raw_works)).select(
            col("created_on").alias("first_date"), "tags"
        )

    def _changes(self, batch: DataFrame, batch_id: int) -> Mapping[Table, DataFrame]:
        work_tags = fandoms.explode_distinct_tags(batch, ["first_date"])
        daily_counts = self._fandoms.sums(
            work_tags, ["fandom_id", "first_date"], work_count=lit(1)
        )
        return {self.SPELLS: daily_counts.withColumn("last_date", col("first_date"))}

    def read(self) -> DataFrame:
        return self.store.read(self.SPELLS)
