"""Command-line interface. Run `python -m fangrid COMMAND --help` for each job's arguments.

Each command is a function below. Positional parameters are paths, and keyword-only parameters are options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from fangrid import report
from fangrid.jobs import (
    analysis,
    appends,
    cleaning,
    ingest,
    inputs,
    landed,
    refresh,
    upserts,
)
from fangrid.plans import profiling
from fangrid.plans.lines import infer_schema
from fangrid.queries import all_queries
from fangrid.session import build_session
from fangrid.sources.files import write_jsonl, write_parquet
from fangrid.sources.schemas import GAME_SNAPSHOTS, TABLES, TAG_UPDATES
from fangrid.streaming.base import StreamJob, read_stream
from fangrid.streaming.catalog import (
    CatalogStream,
    RatingFlipsStream,
    WeeklyPlayersStream,
)
from fangrid.streaming.engagement import GameEngagementStream
from fangrid.streaming.works import (
    CleanWorksStream,
    DailyWorksStream,
    FandomSpellsStream,
    FandomStatsStream,
)

MAX_REPORT_ROWS = 200


def full_refresh(
    spark: SparkSession, pages: str, raw_works: str, raw_tags: str, output: str
) -> None:
    """Run every stage from landed pages and dumps to the grid report. Rerun to resume."""
    report.log_preview(
        "grid report", refresh.full_refresh(spark, pages, raw_works, raw_tags, output)
    )


def ingest_catalog(spark: SparkSession, pages: str, output: str) -> None:
    """Ingest landed API pages and write one record per game as Parquet, JSON Lines and flat CSV."""
    report.log_row_counts(
        "ingested", games=ingest.ingest_catalog(inputs.read_pages(spark, pages), output)
    )


def export_csv(spark: SparkSession, raw_games: str, output: str) -> None:
    """Export the raw catalog as flat CSV."""
    report.log_row_counts("exported", games=ingest.export_csv(spark, raw_games, output))


def load_games(spark: SparkSession, lines: str, output: str) -> None:
    """Load JSON Lines files into a typed games table, quarantining malformed lines."""
    ingest.load_game_lines(inputs.read_lines(spark, lines), output)


def load_works(spark: SparkSession, lines: str, output: str) -> None:
    """Load works CSV files into a table, quarantining malformed lines."""
    ingest.load_work_lines(inputs.read_lines(spark, lines), output)


def load_tags(spark: SparkSession, lines: str, output: str) -> None:
    """Load tags CSV files into a table, quarantining malformed lines."""
    ingest.load_tag_lines(inputs.read_lines(spark, lines), output)


def _read_raw_inputs(
    spark: SparkSession, games: str, works: str, tags: str
) -> list[inputs.RawInput]:
    return [
        inputs.read_raw_games(spark, games),
        inputs.read_raw_works(spark, works),
        inputs.read_raw_tags(spark, tags),
    ]


def validate(
    spark: SparkSession, raw_games: str, raw_works: str, raw_tags: str, output: str
) -> None:
    """Validate the three raw inputs, write the invalid rows, and count violations per rule."""
    raw_inputs = _read_raw_inputs(spark, raw_games, raw_works, raw_tags)
    report.log_preview(
        "rules",
        cleaning.validate_inputs(*(raw.rows for raw in raw_inputs), output).orderBy(
            "rule"
        ),
    )
    for raw in raw_inputs:
        raw.quarantine(output)


def clean_games(spark: SparkSession, raw_games: str, output: str) -> None:
    """Clean the raw catalog and write it as Parquet, overwriting existing output."""
    raw = inputs.read_raw_games(spark, raw_games)
    cleaning.publish_games(raw.rows, output)
    raw.quarantine(output)


def clean_works(spark: SparkSession, raw_works: str, output: str) -> None:
    """Clean the raw works and write them to a new CSV directory."""
    raw = inputs.read_raw_works(spark, raw_works)
    cleaning.publish_works(raw.rows, output)
    raw.quarantine(output)


def clean_tags(spark: SparkSession, raw_tags: str, output: str) -> None:
    """Filter the raw tags to named fandoms and write them to a new CSV directory."""
    raw = inputs.read_raw_tags(spark, raw_tags)
    cleaning.publish_tags(raw.rows, output)
    raw.quarantine(output)


def register_tables(
    spark: SparkSession, works: str, tags: str, *, database: str = "default"
) -> None:
    """Register the cleaned CSV directories as external SQL tables in the session catalog."""
    report.log_preview(
        "columns", cleaning.register_cleaned_tables(spark, database, works, tags)
    )


def profile_raw(
    spark: SparkSession, raw_games: str, raw_works: str, raw_tags: str
) -> None:
    """Show the schema, distinct counts and value frequencies of the raw inputs."""
    games, works, tags = (
        raw.counted() for raw in _read_raw_inputs(spark, raw_games, raw_works, raw_tags)
    )
    if inputs.is_parquet(spark, raw_games):
        report.schema("raw games", games)
    else:
        report.log_preview(
            "raw games",
            infer_schema(inputs.text_lines(spark, raw_games)).orderBy("ordinal"),
            MAX_REPORT_ROWS,
        )
    report.log_preview(
        "distinct values",
        profiling.distinct_counts(games, profiling.COUNTED_GAME_COLUMNS),
    )
    report.log_preview(
        "frequencies", profiling.profile_raw_categories(works, tags), MAX_REPORT_ROWS
    )


def profile_cleaned(
    spark: SparkSession, works: str, tags: str, raw_works: str, raw_tags: str
) -> None:
    """Compare value frequencies between the cleaned and raw works and tags."""
    cleaned_dfs = inputs.read_cleaned_works(spark, works), inputs.read_cleaned_tags(
        spark, tags
    )
    raw_dfs = (
        inputs.read_raw_works(spark, raw_works).counted(),
        inputs.read_raw_tags(spark, raw_tags).counted(),
    )
    report.log_preview(
        "frequencies",
        profiling.profile_cleaned_categories(*cleaned_dfs, *raw_dfs),
        MAX_REPORT_ROWS,
    )


def profile_numbers(spark: SparkSession, games: str, works: str) -> None:
    """Show summary statistics, modes and flag counts for the cleaned games' metrics and works' word counts."""
    cleaned_games = inputs.read_cleaned_games(spark, games)
    cleaned_works = inputs.read_cleaned_works(spark, works)
    report.log_preview(
        "games",
        profiling.describe_numbers(cleaned_games, profiling.NUMERIC_GAME_COLUMNS),
    )
    report.log_preview(
        "game modes",
        profiling.top_modes(cleaned_games, profiling.NUMERIC_GAME_COLUMNS),
        MAX_REPORT_ROWS,
    )
    report.log_preview("word counts", profiling.word_count_summary(cleaned_works))
    report.log_preview("word count modes", profiling.word_count_modes(cleaned_works))
    report.log_preview(
        "flags", profiling.flag_frequencies(cleaned_games, cleaned_works)
    )


def analyze(
    spark: SparkSession,
    games: str,
    works: str,
    tags: str,
    output: str,
    *,
    approximate: bool = False,
    by_main_title: bool = False,
    drop_empty_keys: bool = False,
) -> None:
    """Join the cleaned games to fandoms, write each with its grid cell, and show the three reports."""
    cleaned_games = inputs.read_cleaned_games(spark, games)
    archive_dfs = inputs.read_cleaned_works(spark, works), inputs.read_cleaned_tags(
        spark, tags
    )
    exact = not approximate
    grid_df = analysis.publish_analysis(
        cleaned_games, *archive_dfs, output, exact, by_main_title, drop_empty_keys
    )
    analysis.report_cells(grid_df, exact)


def analyze_files(
    spark: SparkSession, games: str, works: str, tags: str, output: str
) -> None:
    """Compute each game's grid cell from JSON Lines and CSV files in one run, logging all counts and previews."""
    landed.analyze_landed_files(
        *(inputs.read_lines(spark, path) for path in (games, works, tags)), output
    )


def upsert_games(
    spark: SparkSession, raw_games: str, snapshots: str, table: str, *, batch: str
) -> None:
    """Upsert a named batch of snapshots into the games table, bootstrapping it from the raw catalog."""
    games_table = upserts.GamesTable(spark, table)
    raw = inputs.read_raw_games(spark, raw_games)
    if games_table.load_catalog(raw.rows):
        raw.quarantine(table)
    report.figures(
        batch,
        merged=games_table.merge(
            batch, inputs.read_table(spark, snapshots, GAME_SNAPSHOTS.names)
        ),
    )


def upsert_tags(
    spark: SparkSession, raw_tags: str, updates: str, table: str, *, batch: str
) -> None:
    """Upsert a named batch of tag updates into the fandom tags table, bootstrapping it from the raw dump."""
    tags_table = upserts.FandomTagsTable(spark, table)
    raw = inputs.read_raw_tags(spark, raw_tags)
    if tags_table.load_dump(raw.rows):
        raw.quarantine(table)
    report.figures(
        batch,
        merged=tags_table.merge(
            batch, inputs.read_table(spark, updates, TAG_UPDATES.names)
        ),
    )


def add_works(
    spark: SparkSession, raw_works: str, tags: str, lines: str, output: str
) -> None:
    """Incrementally load new works files into the fandom statistics and works-by-year tables."""
    fandom_tags = inputs.read_cleaned_tags(spark, tags)
    tables = {
        "fandom_stats": appends.FandomStatsTable(
            spark, f"{output}/fandom_stats", fandom_tags
        ),
        "works_by_year": appends.WorksByYearTable(spark, f"{output}/works_by_year"),
    }
    raw = inputs.read_raw_works(spark, raw_works)
    lines_df = (
        inputs.read_lines if inputs.is_parquet(spark, lines) else inputs.text_lines
    )(spark, lines)
    for name, table in tables.items():
        if table.load_dump(raw.rows):
            raw.quarantine(output)
        report.figures(name, had_new_files=table.add_files(lines_df))
        report.log_row_counts(name, broken_lines_so_far=table.broken_lines())


def _run_streams(
    jobs: Sequence[StreamJob], every: str | None, **source_dirs: str
) -> None:
    spark = jobs[0].spark
    spark.streams.resetTerminated()
    active_streams = [
        job.start(
            *(
                read_stream(spark, source_dirs[name], TABLES[name])
                for name in job.SOURCES
            ),
            every=every,
        )
        for job in jobs
    ]
    # Fail fast if any stream fails, since the others may run indefinitely.
    spark.streams.awaitAnyTermination()
    for job, stream in zip(jobs, active_streams):
        stream.awaitTermination()
        report.log_row_counts(job.path, rows=job.read())


def stream_pages(
    spark: SparkSession, pages: str, output: str, *, every: str | None = None
) -> None:
    """Stream catalog pages, keeping the first record per game. Without --every, streams stop once caught up."""
    _run_streams([CatalogStream(spark, output)], every, catalog_pages=pages)


def stream_lines(
    spark: SparkSession, lines: str, output: str, *, every: str | None = None
) -> None:
    """Parse and clean the lines of works files as they arrive."""
    _run_streams([CleanWorksStream(spark, output)], every, work_lines=lines)


def stream_works(
    spark: SparkSession,
    raw_works: str,
    tags: str,
    output: str,
    *,
    every: str | None = None,
) -> None:
    """Update daily counts, fandom statistics and activity sessions as works arrive."""
    fandom_tags = inputs.read_cleaned_tags(spark, tags)
    jobs = [
        DailyWorksStream(spark, f"{output}/daily_works"),
        FandomStatsStream(spark, f"{output}/fandom_stats", fandom_tags),
        FandomSpellsStream(spark, f"{output}/fandom_spells", fandom_tags),
    ]
    _run_streams(jobs, every, works_raw=raw_works)


def stream_snapshots(
    spark: SparkSession, snapshots: str, output: str, *, every: str | None = None
) -> None:
    """Update weekly player counts and rating transitions as snapshots arrive."""
    jobs = [
        WeeklyPlayersStream(spark, f"{output}/weekly_players"),
        RatingFlipsStream(spark, f"{output}/rating_flips"),
    ]
    _run_streams(jobs, every, game_snapshots=snapshots)


def stream_engagement(
    spark: SparkSession,
    snapshots: str,
    raw_works: str,
    tags: str,
    output: str,
    *,
    every: str | None = None,
) -> None:
    """Update each game's engagement ratios as snapshots and works arrive."""
    job = GameEngagementStream(spark, output, inputs.read_cleaned_tags(spark, tags))
    _run_streams([job], every, game_snapshots=snapshots, works_raw=raw_works)


def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    *,
    output: str | None = None,
    as_jsonl: bool = False,
    rows: int = 20,
) -> None:
    """Run a named query on a directory of tables and preview the result, or write it in full to --output."""
    result = all_queries()[name](spark, data_dir)
    if output is None:
        report.log_preview(name, result, rows)
    elif as_jsonl:
        write_jsonl(result, output)
    else:
        write_parquet(result, output)


COMMANDS = (
    full_refresh,
    ingest_catalog,
    export_csv,
    load_games,
    load_works,
    load_tags,
    validate,
    clean_games,
    clean_works,
    clean_tags,
    register_tables,
    profile_raw,
    profile_cleaned,
    profile_numbers,
    analyze,
    analyze_files,
    upsert_games,
    upsert_tags,
    add_works,
    stream_pages,
    stream_lines,
    stream_works,
    stream_snapshots,
    stream_engagement,
    query,
)


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    for parameter in list(inspect.signature(command).parameters.values())[1:]:
        option = "--" + parameter.name.replace("_", "-")
        if command is query and parameter.name == "name":
            parser.add_argument(
                "name",
                choices=all_queries(),
                metavar="name",
                help="see the `list` command",
            )
        elif parameter.kind is not parameter.KEYWORD_ONLY:
            parser.add_argument(parameter.name)
        elif parameter.annotation is bool:
            parser.add_argument(option, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(option, required=True)
        else:
            parser.add_argument(
                option,
                default=parameter.default,
                type=int if parameter.annotation is int else str,
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fangrid", description="Relate games to the fan works written about them."
    )
    parser.add_argument(
        "--master",
        help="the Spark master; by default the one given to spark-submit, or local[*]",
    )
    parser.add_argument(
        "--quiet",
        action="store_true",
        help="skip counts and previews, and the work they take",
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        _add_arguments(subparser, command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(_build_parser().parse_args(argv))
    command, master, quiet = map(arguments.pop, ("command", "master", "quiet"))
    if command is None:
        print(
            "\n".join(
                f"{name:30} {query_fn.__doc__}"
                for name, query_fn in all_queries().items()
            )
        )
        return
    if quiet:
        report.log.setLevel(logging.WARNING)
    command(build_session(master), **arguments)
