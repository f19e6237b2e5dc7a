"""Read inputs in their source formats and validate their columns before any output is written."""

import csv
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, monotonically_increasing_id

from fangrid import report
from fangrid.operators.lookup import lookup
from fangrid.operators.ordered import OrderedGroups
from fangrid.plans.cleaning import GAME_COLUMNS, TAG_COLUMNS, WORK_COLUMNS
from fangrid.plans.lines import is_ok, json_fields, parse_csv_lines, parse_json_lines
from fangrid.sources.files import (
    QUARANTINE,
    read_written_csv,
    text_schema,
    write_parquet,
)
from fangrid.sources.location import Location
from fangrid.sources.schemas import (
    CATALOG_PAGES,
    CSV_HEADER_ALIASES,
    GAME_ANALYTICS,
    GAME_TEXT_COLUMNS,
    LANDED_LINES,
    TAGS_RAW,
    WORKS_RAW,
    require_columns,
)

# Number of records sampled to check for required fields. A full scan runs only if some are missing from the sample.
SCHEMA_SAMPLE_RECORDS = 1000


@dataclass(frozen=True)
class RawInput:
    """An input split into valid `rows` and, for text formats, the malformed lines in `broken`."""

    name: str
    rows: DataFrame
    broken: DataFrame | None = None

    @classmethod
    def of_lines(cls, name: str, parsed: DataFrame, columns: list[str]) -> "RawInput":
        return cls(
            name,
            parsed.filter(is_ok()).select(columns),
            parsed.filter(~is_ok()).select("file_name", "line"),
        )

    def quarantine(self, output_path: str) -> None:
        """Write malformed lines under the job's output folder and log their count. Call after writing the output."""
        if self.broken is not None:
            path = f"{output_path}/{QUARANTINE}/{self.name}"
            if count := write_parquet(self.broken, path).count():
                report.log.warning(
                    "%s: quarantined=%d broken lines in %s", self.name, count, path
                )

    def counted(self) -> DataFrame:
        """Log the malformed line count and return the valid rows, for jobs without an output folder."""
        if self.broken is not None and (count := self.broken.count()):
            report.log.warning(
                "%s: skipped=%d broken lines; load-%s sets them aside",
                self.name,
                count,
                self.name,
            )
        return self.rows


def is_parquet(spark: SparkSession, path: str) -> bool:
    location = Location(spark, path).existing()
    return location.path.rstrip("/").endswith(".parquet") or location.holds("*.parquet")


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files recursively, one row per `line`. `file_name` is the full path, as base names are not unique."""
    df = spark.read.text(path, recursiveFileLookup=True)
    return df.select(
        col("_metadata.file_path").alias("file_name"), col("value").alias("line")
    )


def _validate_columns(df: DataFrame, columns: list[str], path: str) -> DataFrame:
    renamed = df.withColumnsRenamed(
        {alias: name for name, alias in CSV_HEADER_ALIASES.items()}
    )
    require_columns(renamed.columns, columns, path)
    return renamed


def read_table(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a Parquet table and validate that it has the required `columns`."""
    return _validate_columns(spark.read.parquet(path), columns, path)


def _read_dump(
    spark: SparkSession, path: str, name: str, columns: list[str]
) -> RawInput:
    if is_parquet(spark, path):
        return RawInput(name, read_table(spark, path, columns))
    # Dumps have no multiline records, so even a single large file can be split across tasks.
    lines = text_lines(spark, path)
    header = "".join(row.line for row in lines.filter(col("line") != "").take(1))
    alias_to_column = {alias: column for column, alias in CSV_HEADER_ALIASES.items()}
    header_columns = [
        alias_to_column.get(field, field) for field in next(csv.reader([header]))
    ]
    require_columns(header_columns, columns, path)
    schema = text_schema(
        [
            field if field in columns else f"unused_{i}"
            for i, field in enumerate(header_columns)
        ]
    )
    return RawInput.of_lines(name, parse_csv_lines(lines, schema, header), columns)


def read_raw_works(spark: SparkSession, path: str) -> RawInput:
    """Read the works dump from CSV with a header or from Parquet. All columns are strings."""
    return _read_dump(spark, path, "works", WORKS_RAW.names)


def read_raw_tags(spark: SparkSession, path: str) -> RawInput:
    """Read the tags dump from CSV with a header or from Parquet. All columns are strings."""
    return _read_dump(spark, path, "tags", TAGS_RAW.names)


def read_raw_games(spark: SparkSession, path: str) -> RawInput:
    """Read the raw catalog from Parquet, or from JSON Lines using the 15 analytic columns and the plain text columns.

    Raises an error if an analytic field is missing from every record. An explicit schema would otherwise fill it
    with nulls, and cleaning would silently drop every game.
    """
    if is_parquet(spark, path):
        return RawInput("games", read_table(spark, path, GAME_ANALYTICS.names))
    lines = text_lines(spark, path)

    def find_required_fields(records: DataFrame) -> list[str]:
        names = (
            json_fields(records)
            .select("field_name")
            .filter(col("field_name").isin(GAME_ANALYTICS.names))
        )
        return [name for (name,) in names.distinct().collect()]

    if len(find_required_fields(lines.limit(SCHEMA_SAMPLE_RECORDS))) < len(
        GAME_ANALYTICS
    ):
        require_columns(find_required_fields(lines), GAME_ANALYTICS.names, path)
    return RawInput.of_lines(
        "games",
        parse_json_lines(lines, texts=GAME_TEXT_COLUMNS),
        [*GAME_ANALYTICS.names, *GAME_TEXT_COLUMNS],
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, CATALOG_PAGES.names)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per line from landed text files or a Parquet table. `line_id` is sequential across files."""
    if is_parquet(spark, path):
        return read_table(spark, path, LANDED_LINES.names)
    # Generated ids follow line order within an input split, but the splits themselves are unordered.
    lines = text_lines(spark, path).select("*", "_metadata.file_block_start")
    lines = lines.withColumn("split", concat_ws(" ", "file_block_start", "file_name"))
    lines = lines.withColumn("number", monotonically_increasing_id())
    splits = lines.groupBy("split", "file_name", "file_block_start")
    splits = splits.agg(F.count("*").alias("lines"), F.max("number").alias("last"))
    split_totals = (
        OrderedGroups.of(splits, [], ["file_name", "file_block_start"])
        .running_sum("so_far", "lines")
        .rows
    )
    joined = lookup(
        lines,
        split_totals.select("split", (col("so_far") - col("last")).alias("shift")),
        "split",
    )
    return joined.select(
        (col("number") + col("shift")).alias("line_id"), "file_name", "line"
    )


def read_cleaned_games(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, GAME_COLUMNS)


def read_cleaned_works(spark: SparkSession, path: str) -> DataFrame:
    return _validate_columns(read_written_csv(spark, path), WORK_COLUMNS, path)


def read_cleaned_tags(spark: SparkSession, path: str) -> DataFrame:
    return _validate_columns(read_written_csv(spark, path), TAG_COLUMNS, path)
