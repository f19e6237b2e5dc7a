"""Ingest landed API pages and text files into tables and exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fangrid import report
from fangrid.jobs import inputs
from fangrid.parallel import run_concurrently
from fangrid.plans import export, lines, pages
from fangrid.sources.files import (
    read_written_csv,
    write_csv,
    write_csv_lines,
    write_lines,
    write_parquet,
)
from fangrid.sources.schemas import TAGS_RAW, WORKS_RAW
from fangrid.sources.scratch import materialize
from fangrid.sources.tally import RowCounter, observe_row_count


def ingest_catalog(
    landed_pages: DataFrame, folder: str, tally: RowCounter | None = None
) -> DataFrame:
    """Write one record per game under `folder`, overwriting existing output, and return the records.

    `records` is Parquet, `games_jsonl` has the full JSON and `games_csv` a flattened copy. `quarantine` holds the
    responses that are not a JSON object, and `failed_pages` lists the pages with no valid response.
    """
    responses = pages.parse_responses(landed_pages)
    records, _ = run_concurrently(
        responses.sparkSession,
        lambda: _publish_records(responses, folder, tally),
        lambda: _publish_failures(responses, folder),
    )
    return records


def _publish_failures(responses: DataFrame, folder: str) -> None:
    write_parquet(pages.failed_responses(responses), f"{folder}/quarantine")
    failed_pages = write_parquet(
        pages.failed_pages(responses), f"{folder}/failed_pages"
    )
    report.log_preview("pages without a valid response", failed_pages.orderBy("page"))


def _publish_records(
    responses: DataFrame, folder: str, tally: RowCounter | None
) -> DataFrame:
    parsed = materialize(pages.catalog_records(responses))
    records, *_ = run_concurrently(
        parsed.sparkSession,
        lambda: write_parquet(
            observe_row_count(parsed.drop("fields"), tally), f"{folder}/records"
        ),
        lambda: write_lines(parsed.select("record"), f"{folder}/games_jsonl"),
        lambda: write_csv_lines(*export.flatten_records(parsed), f"{folder}/games_csv"),
    )
    return records


def export_csv(spark: SparkSession, source: str, path: str) -> DataFrame:
    """Flatten Parquet or JSON Lines to CSV, overwriting existing output, and return the data read back from it."""
    if inputs.is_parquet(spark, source):
        return write_csv(
            export.flatten_tables([spark.read.parquet(source)]), path, replace=True
        )
    parsed = materialize(
        _keep_raw_line_if_malformed(
            lines.json_objects(inputs.text_lines(spark, source))
        )
    )
    records = inputs.RawInput.of_lines("games", parsed, ["fields"])
    header, csv_lines = export.flatten_records(records.rows)
    write_csv_lines(header, csv_lines, path)
    records.quarantine(path)
    # Spark cannot read a file whose column names differ only in case, so read with placeholder names and rename.
    return read_written_csv(
        spark, path, [f"column_{i}" for i in range(len(header))]
    ).toDF(*header)


def _keep_raw_line_if_malformed(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("line", when(~lines.is_ok(), col("line")))


def _load_with_quarantine(name: str, parsed: DataFrame, path: str) -> DataFrame:
    """One pass writes the table, `status=ok`, and the quarantine, `status=malformed`, which keeps the raw lines."""
    written = write_parquet(
        _keep_raw_line_if_malformed(parsed), path, partition_by=["status"]
    )
    report.log_row_counts(
        f"{name} lines",
        ok=written.filter(lines.is_ok()),
        quarantined=written.filter(~lines.is_ok()),
    )
    return written.drop("line")


def load_game_lines(
    raw_lines: DataFrame, path: str, texts: Sequence[str] = ()
) -> DataFrame:
    return _load_with_quarantine(
        "game", lines.parse_json_lines(raw_lines, texts=texts), path
    )


def load_work_lines(raw_lines: DataFrame, path: str) -> DataFrame:
    return _load_with_quarantine(
        "work", lines.parse_csv_lines(raw_lines, WORKS_RAW), path
    )


def load_tag_lines(raw_lines: DataFrame, path: str) -> DataFrame:
    return _load_with_quarantine(
        "tag", lines.parse_csv_lines(raw_lines, TAGS_RAW), path
    )
