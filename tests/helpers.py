"""Test helpers for comparing results and writing small tables to disk."""

import csv
import math
import random
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fangrid.queries.sql import load_statement
from fangrid.settings import BROADCAST_BYTES, SLICE_ROWS, TILE_ITEMS
from fangrid.sources.schemas import TABLES

# Thresholds low enough to force the large-data query plans even on tiny inputs.
LARGE_DATA_CONF = {
    BROADCAST_BYTES.key: "0",
    SLICE_ROWS.key: "40",
    TILE_ITEMS.key: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


@contextmanager
def spark_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_table(path: Path, rows: Iterable[Sequence], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_dataset(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every source table as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in TABLES.items():
        write_table(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query against a dataset and return its schema (with Spark type names) and rows."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    duckdb_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
    columns = [
        (name, SPARK_TYPES.get(data_type, data_type.lower()))
        for name, data_type, *_ in duckdb_schema
    ]
    return columns, connection.execute(sql).fetchall()


def query_reference_rows(
    data_dir: str, query_name: str, columns: str = "*"
) -> list[tuple]:
    return run_sql(data_dir, f"SELECT {columns} FROM ({load_statement(query_name)})")[1]


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (i, float(f"{value:.7g}"))
        for i, value in enumerate(row)
        if isinstance(value, float)
    ]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, ignoring order and comparing floats with a 1e-9 tolerance."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for a, b in zip(actual_rows, expected_rows):
        assert len(a) == len(b) and all(
            map(_values_match, a, b)
        ), f"got {a}, expected {b}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result: DataFrame, data_dir: str, query_name: str) -> None:
    columns, rows = run_sql(data_dir, load_statement(query_name))
    assert result.dtypes == columns
    assert_same_rows(result, rows)


def get_file_stats(directory: Path) -> dict[Path, tuple[int, int]]:
    """Return the size and modification time of every file under a directory."""
    return {
        file: (file.stat().st_size, file.stat().st_mtime_ns)
        for file in directory.rglob("*")
        if file.is_file()
    }


def read_csv_records(directory: Path) -> list[dict[str, str]]:
    """Read a directory of CSV part files with Python's `csv` module."""
    records = []
    for file in directory.glob("part-*"):
        with file.open(newline="", encoding="utf-8") as handle:
            records += csv.DictReader(handle)
    return records


def split_at_random(rows: Sequence, num_splits: int, seed: int = 0) -> list[list]:
    shuffled = random.Random(seed).sample(rows, len(rows))
    return [shuffled[i::num_splits] for i in range(num_splits)]
