"""Named queries. Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

Queries that write files use a scratch directory that exists for the lifetime of the Spark application.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fangrid.queries import (
    analysis,
    archive,
    cleaning,
    crossovers,
    ingest,
    links,
    maintenance,
    predictions,
    profiles,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    ingest,
    cleaning,
    profiles,
    links,
    analysis,
    archive,
    crossovers,
    maintenance,
    streams,
    predictions,
)


def all_queries() -> dict[str, Query]:
    """Return all query functions keyed by name, in topic order."""
    return {
        name: value
        for module in TOPICS
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }
