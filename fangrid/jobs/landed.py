"""Run the end-to-end analysis directly on landed JSON Lines and CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc_nulls_last

from fangrid import report
from fangrid.jobs import ingest
from fangrid.jobs.analysis import publish_analysis, report_cells
from fangrid.parallel import run_concurrently
from fangrid.plans import cleaning, grid, lines, profiling
from fangrid.sources.files import write_parquet
from fangrid.sources.schemas import TAGS_RAW, WORKS_RAW
from fangrid.sources.scratch import materialize

RESULT_COLUMNS = (
    *("appid", "name", "genre", "price_usd", "rating", "estimated_revenue"),
    *("fandom_name", "fic_count", "avg_word_count", grid.SCORE, grid.CELL),
)
MAX_REPORT_FIELDS = 1000


def analyze_landed_files(
    game_lines: DataFrame,
    work_lines: DataFrame,
    tag_lines: DataFrame,
    folder: str,
    dump_works: DataFrame | None = None,
    dump_tags: DataFrame | None = None,
) -> DataFrame:
    """Return the scraped games with their genre and grid cell, using landed works and tags plus any earlier dump.

    Deduplication keeps the first record per game and the last line per tag, and landed lines take precedence over the
    dump. It runs before cleaning, so a game is dropped if its first record is incomplete.

    Output under `folder` is overwritten. `games`, `works` and `tags` hold the parsed lines, with malformed ones in
    `status=malformed`. `grid` holds the result, and `joined_analysis` the detailed analysis.
    """
    loaded = run_concurrently(
        game_lines.sparkSession,
        lambda: ingest.load_game_lines(game_lines, f"{folder}/games", texts=["genre"]),
        lambda: ingest.load_work_lines(work_lines, f"{folder}/works"),
        lambda: ingest.load_tag_lines(tag_lines, f"{folder}/tags"),
    )
    records, works, tags = (df.filter(lines.is_ok()) for df in loaded)
    if report.is_enabled():
        report.log_preview(
            "fields of the scrape",
            lines.infer_schema(game_lines).orderBy("ordinal"),
            MAX_REPORT_FIELDS,
        )

    games = materialize(
        cleaning.clean_games(
            lines.deduplicate_by_id(records, "appid", asc("line_id")), keep=["genre"]
        )
    )
    works = cleaning.clean_works(_union_with_dump(works, dump_works, WORKS_RAW.names))
    tags = lines.deduplicate_by_id(
        _union_with_dump(tags, dump_tags, TAGS_RAW.names),
        "id",
        desc_nulls_last("line_id"),
    )
    if report.is_enabled():
        report.log_preview("flags", profiling.flag_frequencies(games, works))

    analysis = publish_analysis(
        games, works, cleaning.clean_tags(tags), f"{folder}/joined_analysis"
    )
    report_cells(analysis)
    return write_parquet(
        analysis.join(games.select("appid", "genre"), "appid").select(*RESULT_COLUMNS),
        f"{folder}/grid",
    )


def _union_with_dump(
    landed: DataFrame, dump: DataFrame | None, columns: list[str]
) -> DataFrame:
    return (
        landed
        if dump is None
        else landed.unionByName(dump.select(columns), allowMissingColumns=True)
    )
