"""Lossless Parquet, CSV and JSON Lines writers, and a matching CSV reader."""

import csv
import io
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    monotonically_increasing_id,
    nullif,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from fangrid.sources.location import Location

# RFC 4180 quoting: embedded quotes are doubled; backslashes and leading or trailing whitespace are preserved.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# For reading `write_csv` output: quoted newlines are preserved, `""` is an empty string and an empty field is null.
# Spark only distinguishes the two if `nullValue` is non-empty, so use a sentinel containing Unicode noncharacters.
CSV_ROUND_TRIP_OPTIONS = {
    **CSV_DIALECT,
    "multiLine": "true",
    "lineSep": "\n",
    "nullValue": "\ufdd0null\ufdd0",
}

# Output subdirectory for malformed input lines. Spark's readers skip names with a leading underscore.
QUARANTINE = "_quarantine"

# File and directory name prefixes expected in a job's output directory.
SPARK_FILE_PREFIXES = (
    "part-",
    ".part-",
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    QUARANTINE,
)


def _require_safe_to_overwrite(target: Location, partition_by: Sequence[str]) -> None:
    """Raise if `target` contains anything but previous job output, so a mistyped path cannot delete unrelated files."""
    if not target.exists():
        return
    allowed_prefixes = (*SPARK_FILE_PREFIXES, *(f"{name}=" for name in partition_by))
    if not target.is_folder() or not all(
        name.startswith(allowed_prefixes) for name in target.names()
    ):
        raise FileExistsError(
            f"{target.path} holds something other than an earlier output and was left alone"
        )


def _writer(
    df: DataFrame, path: str, replace: bool, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    target = Location(df.sparkSession, path)
    if replace:
        _require_safe_to_overwrite(target, partition_by)
    elif target.exists():
        raise FileExistsError(f"{path} already exists and was left alone")
    return df.write.mode("overwrite" if replace else "error").partitionBy(*partition_by)


def write_parquet(
    df: DataFrame, path: str, replace: bool = True, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as Parquet and return a DataFrame backed by the written files."""
    _writer(df, path, replace, partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def write_csv(df: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write `df` as CSV with a header in each file, and read it back with all columns as strings."""
    _writer(df, path, replace).options(**CSV_DIALECT, lineSep="\n").csv(path)
    return read_written_csv(df.sparkSession, path, df.columns)


def write_jsonl(df: DataFrame, path: str, replace: bool = True) -> None:
    """Write one JSON object per row, preserving nulls, nested fields and non-ASCII text."""
    _writer(df, path, replace).json(path, ignoreNullFields=False)


def write_lines(lines: DataFrame, path: str, replace: bool = True) -> None:
    """Write a single string column as text, one value per line."""
    _writer(lines, path, replace).text(path)


def write_csv_lines(header: Sequence[str], lines: DataFrame, path: str) -> None:
    """Write a materialized table of preformatted CSV `line`s with a header per file, overwriting previous output."""
    header_buffer = io.StringIO()
    csv.writer(header_buffer).writerow(header)
    header_line = lit(header_buffer.getvalue().removesuffix("\r\n"))
    if lines.isEmpty():
        output_df = lines.sparkSession.range(1, numPartitions=1).select(header_line)
    else:
        # Each task writes one file, and the low 33 bits of this id are its row index. Readers skip blank lines.
        is_first_row = monotonically_increasing_id() % (1 << 33) == 0
        line = coalesce(nullif("line", lit("")), lit('""'))
        output_df = lines.select(concat_ws("\n", when(is_first_row, header_line), line))
    _writer(output_df, path, replace=True).option("maxRecordsPerFile", 0).text(path)


def text_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])


def read_written_csv(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read `write_csv` output as strings. `columns` are matched by position and default to the header names."""
    return spark.read.options(**CSV_ROUND_TRIP_OPTIONS).csv(
        path, schema=text_schema(columns) if columns else None
    )
