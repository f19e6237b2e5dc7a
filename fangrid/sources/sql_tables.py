"""External SQL tables over CSV directories."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from fangrid.sources.files import CSV_ROUND_TRIP_OPTIONS, text_schema
from fangrid.sources.location import Location


def register_csv_table(
    spark: SparkSession, name: str, path: str, columns: Sequence[str]
) -> None:
    """Register `write_csv` output as an external table, matching `columns` by position.

    Dropping or re-registering an external table leaves its files intact. Raises ValueError if a non-external
    table with the same name exists, because dropping it could delete its data.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})
    location = Location(spark, path).absolute()
    spark.catalog.createTable(
        name,
        path=location,
        source="csv",
        schema=text_schema(columns),
        **CSV_ROUND_TRIP_OPTIONS,
    )


def ensure_database(spark: SparkSession, name: str, path: str) -> None:
    """Create the database `name` at `path` if it does not already exist."""
    location = (
        Location(spark, path).absolute().replace("\\", "\\\\").replace("'", "\\'")
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION '{location}'",
        args={"name": name},
    )
