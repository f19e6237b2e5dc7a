"""Resumable end-to-end pipeline from landed pages and archive dumps to the grid report."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fangrid import report
from fangrid.jobs import inputs
from fangrid.jobs.analysis import publish_analysis
from fangrid.jobs.cleaning import publish_games, publish_tags, publish_works
from fangrid.jobs.ingest import ingest_catalog
from fangrid.parallel import run_concurrently
from fangrid.plans.grid import CELL, grid_report
from fangrid.plans.lines import games_from_records
from fangrid.sources.files import write_parquet
from fangrid.sources.location import Location
from fangrid.sources.tally import (
    RowCounter,
    observe_row_count,
    create_observation_session,
)


class StageRunner:
    """Runs pipeline stages, writing each to its own subfolder and skipping those that are up to date.

    A manifest (see `receipt`) is written only after a stage completes. It records the row count and the input and
    output signatures, so partially written, corrupt or stale output is rebuilt.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Location(spark, folder)

    def run(
        self,
        name: str,
        sources: list[str],
        write: Callable[[str], DataFrame | RowCounter],
    ) -> str:
        """Run a stage unless it is up to date, and return its output path.

        `write` writes to that path and returns the written DataFrame or a `RowCounter`.
        """
        output = self._folder / name
        input_signatures = [
            [source, Location(self._spark, source).signature()] for source in sources
        ]
        manifest = self.receipt(name)
        if (
            manifest
            and manifest["read"] == input_signatures
            and manifest["wrote"] == output.signature()
        ):
            report.figures(f"{name} is up to date", rows=manifest["rows"])
        else:
            row_count = write(output.path).count()
            manifest = {
                "read": input_signatures,
                "wrote": output.signature(),
                "rows": row_count,
            }
            self._receipt_file(name).write_text(json.dumps(manifest, indent=2))
        return output.path

    def receipt(self, name: str) -> dict | None:
        file = self._receipt_file(name)
        try:
            return json.loads(file.read_text()) if file.exists() else None
        except json.JSONDecodeError:
            return None

    def _receipt_file(self, name: str) -> Location:
        return self._folder / "_receipts" / f"{name}.json"


def _with_tally(
    publish: Callable[..., DataFrame], *args: object
) -> Callable[[str], RowCounter]:
    """Wrap `publish` as a stage writer that counts rows once, during the write, for the job report and manifest."""

    def write(path: str) -> RowCounter:
        row_counter = RowCounter()
        publish(*args, path, tally=row_counter)
        return row_counter

    return write


def full_refresh(
    spark: SparkSession, pages_path: str, works_path: str, tags_path: str, folder: str
) -> DataFrame:
    """Run the ingestion, cleaning, join and report stages under `folder`, and return the report."""
    report_path = _run_stages(
        create_observation_session(spark), pages_path, works_path, tags_path, folder
    )
    return spark.read.parquet(report_path).orderBy(CELL)


def _run_stages(
    spark: SparkSession, pages_path: str, works_path: str, tags_path: str, folder: str
) -> str:
    pages = inputs.read_pages(spark, pages_path)
    raw_works = inputs.read_raw_works(spark, works_path)
    raw_tags = inputs.read_raw_tags(spark, tags_path)
    runner = StageRunner(spark, folder)

    def prepare_games() -> str:
        records_dir = (
            runner.run("catalog", [pages_path], _with_tally(ingest_catalog, pages))
            + "/records"
        )
        raw_games = games_from_records(spark.read.parquet(records_dir))
        return runner.run(
            "games_cleaned", [records_dir], _with_tally(publish_games, raw_games)
        )

    def clean(
        publish: Callable[..., DataFrame],
        raw: inputs.RawInput,
        path: str,
        tally: RowCounter,
    ) -> DataFrame:
        cleaned = publish(raw.rows, path, replace=True, tally=tally)
        raw.quarantine(path)
        return cleaned

    games_dir, works_dir, tags_dir = run_concurrently(
        spark,
        prepare_games,
        lambda: runner.run(
            "works_cleaned", [works_path], _with_tally(clean, publish_works, raw_works)
        ),
        lambda: runner.run(
            "tags_cleaned", [tags_path], _with_tally(clean, publish_tags, raw_tags)
        ),
    )

    def analyze(path: str, tally: RowCounter) -> DataFrame:
        return publish_analysis(
            inputs.read_cleaned_games(spark, games_dir),
            inputs.read_cleaned_works(spark, works_dir),
            inputs.read_cleaned_tags(spark, tags_dir),
            path,
            tally=tally,
        )

    def summarize(path: str, tally: RowCounter) -> DataFrame:
        return write_parquet(
            observe_row_count(grid_report(spark.read.parquet(analysis_dir)), tally),
            path,
        )

    analysis_dir = runner.run(
        "joined_analysis", [games_dir, works_dir, tags_dir], _with_tally(analyze)
    )
    return runner.run("grid_report", [analysis_dir], _with_tally(summarize))
