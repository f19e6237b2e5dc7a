"""Test that streaming results match batch results with out-of-order input, micro-batching, restarts and replays."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fangrid.queries.dataset import Dataset
from fangrid.sources import schemas, scratch
from fangrid.streaming.base import read_stream
from fangrid.streaming.catalog import (
    CatalogStream,
    RatingFlipsStream,
    WeeklyPlayersStream,
)
from fangrid.streaming.engagement import GameEngagementStream
from fangrid.streaming.works import (
    DailyWorksStream,
    FandomSpellsStream,
    FandomStatsStream,
)
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    create_dataframe,
    split_at_random,
    write_table,
)

TABLES = generate_edge_case_tables()

# Query name -> (job class, streaming source tables, whether the job requires fandom tags).
JOBS = {
    "stream_ingest_catalog": (CatalogStream, ["catalog_pages"], False),
    "stream_fandom_stats": (FandomStatsStream, ["works_raw"], True),
    "stream_daily_works": (DailyWorksStream, ["works_raw"], False),
    "stream_fandom_spells": (FandomSpellsStream, ["works_raw"], True),
    "stream_weekly_players": (WeeklyPlayersStream, ["game_snapshots"], False),
    "stream_rating_flips": (RatingFlipsStream, ["game_snapshots"], False),
    "stream_game_engagement": (
        GameEngagementStream,
        ["game_snapshots", "works_raw"],
        True,
    ),
}


class LandingDirectory:
    """Streaming source directory for a single table's Parquet files."""

    def __init__(self, spark, base_dir, table_name):
        self.spark = spark
        self.folder = base_dir / f"{table_name}.parquet"
        self.schema = schemas.TABLES[table_name]
        self.folder.mkdir()

    def land(self, *batches):
        for rows in batches:
            staging_path = self.folder / "_landing"
            write_table(staging_path, rows, self.schema)
            staging_path.rename(
                self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
            )
        return read_stream(self.spark, str(self.folder), self.schema, files_per_batch=1)


@pytest.mark.parametrize("name", JOBS)
def test_stream_handles_out_of_order_data_and_crash_after_commit(
    spark, datasets, tmp_path, name
):
    job_class, tables, requires_tags = JOBS[name]
    tag_args = (
        [Dataset(spark, datasets["awkward"]).fandom_tags] if requires_tags else []
    )
    batches_by_source = {
        LandingDirectory(spark, tmp_path, table): split_at_random(TABLES[table], 9)
        for table in tables
    }

    failing_job = job_class(spark, str(tmp_path / "job"), *tag_args)
    original_commit = failing_job.store.commit

    def commit_then_crash(label, changes):
        original_commit(label, changes)
        if label == "batch 2":
            raise InterruptedError

    failing_job.store.commit = commit_then_crash
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        failing_job.catch_up(
            *(
                source.land(*batches[:4])
                for source, batches in batches_by_source.items()
            )
        )

    restarted_job = job_class(spark, str(tmp_path / "job"), *tag_args)
    for source, batches in batches_by_source.items():
        source.land(*batches[4:])
        result_df = restarted_job.catch_up(
            *(source.land() for source in batches_by_source)
        )
    assert restarted_job.store.commit_count() >= 9
    assert_matches_sql(result_df, datasets["awkward"], name)


def test_late_lower_page_overwrites_record_and_malformed_pages_are_quarantined(
    spark, tmp_path
):
    source = LandingDirectory(spark, tmp_path, "catalog_pages")
    job = CatalogStream(spark, str(tmp_path / "job"))
    now = datetime(2024, 4, 1)
    job.catch_up(
        source.land([(5, 1, now, '{"7": {"name": "later"}}'), (2, 1, now, "<html>")])
    )
    games_df = job.catch_up(
        source.land([(2, 2, now, '{"007": {"name": "first"}}'), (2, 1, now, "<html>")])
    )
    assert_same_rows(games_df, [("7", 2, 2, "first", None, None)])
    assert_same_rows(job.quarantine(), [(2, 1, now, "<html>")])


def make_snapshot(day_offset, positive_reviews):
    return (
        1,
        datetime(2023, 12, 31) + timedelta(day_offset),
        *[None] * 12,
        positive_reviews,
        10 - positive_reviews,
    )


def test_scratch_space_does_not_grow_across_batches(spark, tmp_path):
    source = LandingDirectory(spark, tmp_path, "game_snapshots")
    job = WeeklyPlayersStream(spark, str(tmp_path / "job"))
    scratch_dir = Path(
        scratch.new_scratch_path(spark, "probe").removeprefix("file:")
    ).parent
    initial_paths = set(scratch_dir.iterdir())
    weekly_df = job.catch_up(
        source.land(*([make_snapshot(day, 5)] for day in range(1, 21)))
    )
    assert (
        job.store.commit_count()
        == sum(week.snapshot_count for week in weekly_df.collect())
        == 20
    )
    assert set(scratch_dir.iterdir()) == initial_paths


def test_batch_prunes_rating_partitions_before_its_earliest_week(spark, tmp_path):
    source = LandingDirectory(spark, tmp_path, "game_snapshots")
    job = RatingFlipsStream(spark, str(tmp_path / "job"))
    job.catch_up(source.land([make_snapshot(1, 9), make_snapshot(60, 10)]))
    (old_partition_file,) = (tmp_path / "job" / "steps").glob(
        "*/week_start=2024-01-01/part-*"
    )
    old_partition_file.write_text(
        "deliberately corrupted, so that reading it would fail"
    )
    transitions_df = job.catch_up(source.land([make_snapshot(40, 2)]))
    assert_same_rows(
        transitions_df.select("previous_rating", "rating"), [(0.9, 0.2), (0.2, 1.0)]
    )


def test_late_snapshot_updates_rating_transition(spark, tmp_path):
    source = LandingDirectory(spark, tmp_path, "game_snapshots")
    job = RatingFlipsStream(spark, str(tmp_path / "job"))
    transitions_df = job.catch_up(
        source.land([make_snapshot(1, 8), make_snapshot(9, 9)])
    )
    assert_same_rows(transitions_df, [(1, datetime(2024, 1, 9), 0.8, 0.9, 1)])
    assert_same_rows(
        job.catch_up(source.land([make_snapshot(5, 10)])),
        [(1, datetime(2024, 1, 5), 0.8, 1.0, 1)],
    )


def test_late_work_merges_two_sessions(spark, tmp_path):
    def make_work(creation_date):
        return creation_date, "en", "false", "true", "1", "7+7"

    source = LandingDirectory(spark, tmp_path, "works_raw")
    job = FandomSpellsStream(
        spark, str(tmp_path / "job"), create_dataframe(spark, [("7",)], "id string")
    )
    assert (
        job.catch_up(
            source.land([make_work("2023-01-01"), make_work("2023-03-02")])
        ).count()
        == 2
    )
    assert_same_rows(
        job.catch_up(source.land([make_work("2023-01-31")])),
        [("7", date(2023, 1, 1), date(2023, 3, 2), 3)],
    )


def test_running_stream_processes_new_files(spark, datasets, tmp_path):
    source = LandingDirectory(spark, tmp_path, "works_raw")
    job = DailyWorksStream(spark, str(tmp_path / "job"))
    query = job.start(source.land(), every="100 milliseconds")
    try:
        for rows in split_at_random(TABLES["works_raw"], 2):
            source.land(rows)
            query.processAllAvailable()
        # Wait again: the previous call may have returned based on a directory listing taken before the file arrived.
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.read(), datasets["awkward"], "stream_daily_works")


def test_rejects_committed_batches_without_checkpoint(spark, tmp_path):
    job = DailyWorksStream(spark, str(tmp_path / "job"))
    job.store.commit("batch 0", {})
    with pytest.raises(RuntimeError, match="no checkpoint"):
        job.catch_up(LandingDirectory(spark, tmp_path, "works_raw").land())
