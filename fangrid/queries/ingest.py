"""Queries that ingest landed API pages and files into tables."""

from pyspark.sql import DataFrame, SparkSession

from fangrid.jobs import ingest
from fangrid.parallel import repartition_small_scan
from fangrid.plans import lines, pages
from fangrid.queries.dataset import Dataset
from fangrid.sources.scratch import new_scratch_path


def ingest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate the catalog, keeping each game's earliest record, since pages can repeat or overlap."""
    raw_pages = repartition_small_scan(Dataset(spark, data_dir).table("catalog_pages"))
    return ingest.ingest_catalog(raw_pages, new_scratch_path(spark, "catalog"))


def ingest_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalog records from each page, to show where a scrape stalled or started returning duplicates."""
    return pages.page_counts(
        pages.parse_responses(Dataset(spark, data_dir).table("catalog_pages"))
    )


def ingest_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the reason for each failed API response and whether its page still needs a retry."""
    return pages.failure_report(
        pages.parse_responses(Dataset(spark, data_dir).table("catalog_pages"))
    )


def catalog_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-game differences between the stored catalog and the latest scrape."""
    data = Dataset(spark, data_dir)
    return pages.catalog_diff(
        data.raw_games,
        pages.catalog_records(pages.parse_responses(data.table("catalog_pages"))),
    )


def export_catalog_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw catalog to flat CSV for spreadsheet users, and read it back."""
    return ingest.export_csv(
        spark,
        Dataset(spark, data_dir).path("games_raw"),
        new_scratch_path(spark, "games_csv"),
    )


def load_game_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a JSON Lines scrape into typed game records, flagging malformed lines to avoid silent data loss."""
    raw_lines = repartition_small_scan(Dataset(spark, data_dir).table("game_lines"))
    return ingest.load_game_lines(raw_lines, new_scratch_path(spark, "games")).drop(
        "file_name"
    )


def infer_game_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields the API returns, with their frequencies and types, to detect schema drift."""
    return lines.infer_schema(
        repartition_small_scan(Dataset(spark, data_dir).table("game_lines"))
    )


def load_work_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed works files into six string columns, flagging malformed lines."""
    return ingest.load_work_lines(
        Dataset(spark, data_dir).table("work_lines"), new_scratch_path(spark, "works")
    )


def load_tag_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed tags files into six string columns, flagging malformed lines. Names keep any punctuation."""
    return ingest.load_tag_lines(
        Dataset(spark, data_dir).table("tag_lines"), new_scratch_path(spark, "tags")
    )
