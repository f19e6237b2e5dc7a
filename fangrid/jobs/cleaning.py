"""Jobs that validate the raw tables, publish the cleaned tables, and register them in the SQL catalog."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
)

from fangrid import report
from fangrid.plans import quality
from fangrid.plans.cleaning import (
    TAG_COLUMNS,
    WORK_COLUMNS,
    clean_games,
    clean_tags,
    clean_works,
)
from fangrid.sources.files import write_csv, write_parquet
from fangrid.sources.sql_tables import register_csv_table
from fangrid.sources.tally import RowCounter, observe_row_count


def validate_inputs(
    raw_games: DataFrame, raw_works: DataFrame, raw_tags: DataFrame, path: str
) -> DataFrame:
    """Write each invalid row with the rule it violates, and return violation counts per rule."""
    violations_df = write_parquet(
        quality.find_rule_violations(raw_games, raw_works, raw_tags), path
    )
    return quality.rule_counts(violations_df, raw_games, raw_works, raw_tags)


def publish_games(
    raw: DataFrame, path: str, tally: RowCounter | None = None
) -> DataFrame:
    """Write the cleaned games as Parquet, overwriting existing output, and read them back.

    If `tally` is passed to count the cleaned rows, the raw rows are also counted during the write.
    """
    raw_counter = RowCounter() if tally else None
    games = write_parquet(
        observe_row_count(clean_games(observe_row_count(raw, raw_counter)), tally), path
    )
    report.log_row_counts(
        "dropped incomplete games", before=raw_counter or raw, after=tally or games
    )
    report.schema("cleaned games", games)
    report.log_preview("cleaned games", games, 10)
    return games


def publish_works(
    raw: DataFrame, path: str, replace: bool = False, tally: RowCounter | None = None
) -> DataFrame:
    """Write the cleaned works as CSV and read them back. Fail if `path` exists, unless `replace` is set."""
    works = write_csv(observe_row_count(clean_works(raw), tally), path, replace)
    report.log_row_counts("cleaned works", rows=tally or works)
    return works


def publish_tags(
    raw: DataFrame, path: str, replace: bool = False, tally: RowCounter | None = None
) -> DataFrame:
    """Write the fandom tags as CSV and read them back. Fail if `path` exists, unless `replace` is set."""
    tags = write_csv(observe_row_count(clean_tags(raw), tally), path, replace)
    report.log_row_counts("cleaned tags", rows=tally or tags)
    return tags


def register_cleaned_tables(
    spark: SparkSession, database: str, works_path: str, tags_path: str
) -> DataFrame:
    """Register both CSV directories as external tables in an existing database, and profile them through SQL."""
    tables = {
        "works_cleaned": (works_path, WORK_COLUMNS),
        "tags_cleaned": (tags_path, TAG_COLUMNS),
    }
    for name, (path, columns) in tables.items():
        register_csv_table(spark, f"{database}.{name}", path, columns)
        report.log_preview(
            name,
            spark.sql(
                "DESCRIBE TABLE IDENTIFIER(:name)", args={"name": f"{database}.{name}"}
            ),
        )
    report.log_preview(
        "registered tables",
        spark.sql("SHOW TABLES IN IDENTIFIER(:name)", args={"name": database}),
    )
    return reduce(
        DataFrame.unionByName,
        (_profile_columns(spark.table(f"{database}.{name}"), name) for name in tables),
    )


def _profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Compute per-column statistics that reveal values shifted or corrupted by CSV quoting or delimiter errors."""
    column_stats = (
        struct(
            lit(table_name).alias("table_name"),
            lit(name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count_if(col(name) != "").alias("filled_count"),
            coalesce(F.sum(length(name)), lit(0)).alias("total_chars"),
        )
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
