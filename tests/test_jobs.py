"""Tests for batch job outputs and the handling of replays, late-arriving batches and interruptions."""

import csv
import json
from datetime import datetime

import pytest

from fangrid import cli
from fangrid.jobs import ingest, inputs, refresh
from fangrid.jobs.appends import FandomStatsTable, WorksByYearTable
from fangrid.jobs.cleaning import validate_inputs
from fangrid.jobs.upserts import FandomTagsTable, GamesTable
from fangrid.plans.export import order_export_columns
from fangrid.queries.dataset import Dataset
from fangrid.sources import schemas
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    read_csv_records,
    get_file_stats,
    create_dataframe,
    run_sql,
    split_at_random,
    query_reference_rows,
    write_table,
)

TABLES = generate_edge_case_tables()


@pytest.fixture
def awkward(datasets):
    return datasets["awkward"]


@pytest.fixture
def data(spark, awkward):
    return Dataset(spark, awkward)


@pytest.mark.parametrize("dataset", ["sf0.01", "awkward", "empty"])
def test_ingest_publishes_first_record_per_game(spark, datasets, dataset, tmp_path):
    dataset_dir = datasets[dataset]
    for _ in range(2):
        records = ingest.ingest_catalog(
            Dataset(spark, dataset_dir).table("catalog_pages"), str(tmp_path)
        )
    assert_same_rows(
        records.drop("record"),
        query_reference_rows(dataset_dir, "catalog_records", "* EXCLUDE (value)"),
    )

    def parse_with_appid(appid, text):
        return {**json.loads(text), "appid": str(appid)}

    expected = {
        appid: parse_with_appid(appid, text)
        for appid, text in query_reference_rows(
            dataset_dir, "catalog_records", "appid, value"
        )
    }
    lines = [
        line
        for file in (tmp_path / "games_jsonl").glob("part-*")
        for line in file.read_text().split("\n")[:-1]
    ]
    assert sorted(lines) == sorted(row.record for row in records.collect())
    assert {
        str(json.loads(line)["appid"]): parse_with_appid(
            json.loads(line)["appid"], line
        )
        for line in lines
    } == expected
    assert not any("\\u" in line for line in lines)

    csv_records = read_csv_records(tmp_path / "games_csv")
    assert len(csv_records) == len(expected)
    for row in csv_records:
        assert list(row) == order_export_columns(
            {field for record in expected.values() for field in record}
        )
        for field, value in expected[row["appid"]].items():
            assert (
                row[field]
                if isinstance(value, str)
                else json.loads(row[field] or "null")
            ) == value


def test_ingest_preserves_wide_records_and_numeric_precision(spark, tmp_path):
    json_fields = (
        '"fine":0.12345678901234567890123,"huge":[1e400,-0.0],"name":"😀","price":19.90'
    )
    wide_record = {
        "appid": 2,
        **{f"field {number}": number for number in range(17_000)},
    }
    page = (
        0,
        1,
        datetime(2024, 4, 1),
        f'{{"1": {{"appid": 0.00, {json_fields}}}, "2": {json.dumps(wide_record)}}}',
    )
    narrow_row, _ = sorted(
        ingest.ingest_catalog(
            create_dataframe(spark, [page], schemas.CATALOG_PAGES), str(tmp_path)
        ).collect()
    )
    assert (narrow_row.record, narrow_row.price) == (
        f'{{"appid":1,{json_fields}}}',
        "19.90",
    )
    csv_by_appid = {
        row["appid"]: row for row in read_csv_records(tmp_path / "games_csv")
    }
    assert {
        name: int(value) for name, value in csv_by_appid["2"].items() if value
    } == wide_record
    assert (csv_by_appid["1"]["fine"], csv_by_appid["1"]["huge"]) == (
        "0.12345678901234567890123",
        "[1e400,-0.0]",
    )


def test_ingest_quarantines_failed_responses_and_lists_failed_pages(
    spark, data, awkward, tmp_path
):
    ingest.ingest_catalog(data.table("catalog_pages"), str(tmp_path))
    valid_keys = set(query_reference_rows(awkward, "valid_responses", "page, attempt"))
    failed_responses = {
        row for row in TABLES["catalog_pages"] if row[:2] not in valid_keys
    }
    assert_same_rows(spark.read.parquet(str(tmp_path / "quarantine")), failed_responses)
    failed_pages = {
        row.page for row in spark.read.parquet(str(tmp_path / "failed_pages")).collect()
    }
    assert failed_pages and failed_pages == {row[0] for row in failed_responses} - {
        page for page, _ in valid_keys
    }


def test_load_quarantines_malformed_lines_with_file_name_and_text(
    spark, data, awkward, tmp_path
):
    ingest.load_tag_lines(data.table("tag_lines"), str(tmp_path))
    status_by_line_id = dict(
        query_reference_rows(awkward, "load_tag_lines", "line_id, status")
    )
    quarantine = spark.read.parquet(str(tmp_path / "status=malformed")).select(
        "line_id", "file_name", "line"
    )
    assert_same_rows(
        quarantine,
        [
            row
            for row in TABLES["tag_lines"]
            if status_by_line_id.get(row[0]) == "malformed"
        ],
    )
    assert spark.read.parquet(str(tmp_path / "status=ok")).count() == list(
        status_by_line_id.values()
    ).count("ok")


def test_validation_writes_invalid_rows(spark, data, tmp_path):
    validate_inputs(data.raw_games, data.raw_works, data.raw_tags, str(tmp_path))
    violations = (
        spark.read.parquet(str(tmp_path))
        .filter("rule = 'tag_unnamed_fandom'")
        .collect()
    )
    unnamed_fandoms = [
        tag for tag in TABLES["tags_raw"] if tag[1:3] == ("Fandom", None)
    ]
    assert unnamed_fandoms
    assert_same_rows(
        [json.loads(row.row).values() for row in violations], unnamed_fandoms
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_games_upsert_is_independent_of_batching_arrival_order_and_replays(
    spark, data, awkward, tmp_path, seed
):
    table = GamesTable(spark, str(tmp_path))
    table.load_catalog(data.raw_games)
    splits = split_at_random(TABLES["game_snapshots"], 8, seed)
    batches = [create_dataframe(spark, rows, schemas.GAME_SNAPSHOTS) for rows in splits]
    assert all(
        table.merge(f"scrape {index}", batch) for index, batch in enumerate(batches)
    )
    assert not table.merge("scrape 0", batches[0])
    assert table.merge("scrape 0, sent again under another name", batches[0])
    assert_matches_sql(GamesTable(spark, str(tmp_path)).read(), awkward, "upsert_games")


def test_out_of_order_dumps_do_not_restore_deleted_tags(spark, data, awkward, tmp_path):
    table = FandomTagsTable(spark, str(tmp_path))
    for dump_date in (
        sorted({row[-1] for row in TABLES["tag_updates"]}, reverse=True) * 2
    ):
        dump = [row for row in TABLES["tag_updates"] if row[-1] == dump_date]
        table.merge(str(dump_date), create_dataframe(spark, dump, schemas.TAG_UPDATES))
    table.load_dump(data.raw_tags)
    assert_matches_sql(table.read(), awkward, "upsert_fandom_tags")


def test_works_files_and_dump_are_loaded_exactly_once(spark, data, awkward, tmp_path):
    dump_path = tmp_path / "dump.parquet"
    write_table(dump_path, TABLES["works_raw"], schemas.WORKS_RAW)
    raw_works = spark.read.parquet(str(dump_path))
    FandomStatsTable(spark, str(tmp_path / "stats"), data.fandom_tags).load_dump(
        raw_works
    )
    dump_path.write_text("deliberately corrupted, so that reading it again would fail")

    table = FandomStatsTable(spark, str(tmp_path / "stats"), data.fandom_tags)
    landed = data.table("work_lines")
    assert not table.load_dump(raw_works)
    assert table.add_files(landed.filter("file_name = 'part-2.csv'"))
    assert table.add_files(landed)
    assert not table.add_files(landed)
    assert table.applied_files().count() == 3
    assert_matches_sql(table.read(), awkward, "incremental_fandom_stats")


def test_backdated_work_is_appended_only_to_its_year_partition(spark, data, tmp_path):
    table = WorksByYearTable(spark, str(tmp_path))
    table.load_dump(data.raw_works)
    before = get_file_stats(tmp_path)
    work_count = table.read().count()
    quarantine_count = table.quarantine().count()
    lines = [
        (1, "late.csv", "2022-03-04,en,false,true,10,1+2"),
        (2, "late.csv", "2022-02-30,en,false,true,10,1"),
    ]
    for _ in range(2):
        table.add_files(create_dataframe(spark, lines, schemas.LANDED_LINES))
    after = get_file_stats(tmp_path)
    assert before.items() <= after.items()
    assert {
        file.parent.name
        for file in after.keys() - before.keys()
        if "year=" in str(file)
    } == {"creation_year=2022"}
    assert (table.read().count(), table.quarantine().count()) == (
        work_count + 1,
        quarantine_count + 1,
    )


def run_refresh(spark, data, output_dir):
    return refresh.full_refresh(
        spark,
        *map(data.path, ("catalog_pages", "works_raw", "tags_raw")),
        str(output_dir),
    )


@pytest.mark.parametrize("step", ["publish_games", "publish_tags", "publish_analysis"])
def test_refresh_resumes_after_interruption(
    spark, data, awkward, tmp_path, monkeypatch, step
):
    original_step = getattr(refresh, step)

    def fail_after_partial_write(input_df, *args, **kwargs):
        original_step(input_df.limit(3), *args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, step, fail_after_partial_write)
        run_refresh(spark, data, tmp_path)
    catalog_file_stats = get_file_stats(tmp_path / "catalog")
    assert_matches_sql(run_refresh(spark, data, tmp_path), awkward, "full_refresh")
    assert get_file_stats(tmp_path / "catalog") == catalog_file_stats
    assert (
        refresh.StageRunner(spark, str(tmp_path)).receipt("tags_cleaned")["rows"]
        == data.fandom_tags.count()
    )


def test_refresh_reruns_only_corrupted_and_downstream_stages(
    spark, data, awkward, tmp_path
):
    run_refresh(spark, data, tmp_path)
    before = get_file_stats(tmp_path)
    run_refresh(spark, data, tmp_path)
    assert get_file_stats(tmp_path) == before
    next((tmp_path / "tags_cleaned").glob("part-*")).write_text("deliberately cut off")
    assert_matches_sql(run_refresh(spark, data, tmp_path), awkward, "full_refresh")
    rewritten_dirs = {
        file.relative_to(tmp_path).parts[0]
        for file, _ in get_file_stats(tmp_path).items() - before.items()
    }
    assert rewritten_dirs == {
        "_receipts",
        "tags_cleaned",
        "joined_analysis",
        "grid_report",
    }


def test_refresh_validates_all_inputs_before_writing(spark, data, tmp_path):
    (tmp_path / "tags.csv").write_text("id,name\n1,x\n")
    paths = (
        data.path("catalog_pages"),
        data.path("works_raw"),
        str(tmp_path / "tags.csv"),
        str(tmp_path / "out"),
    )
    with pytest.raises(schemas.MissingColumnsError, match="type, canonical"):
        refresh.full_refresh(spark, *paths)
    assert not (tmp_path / "out").exists()


def test_raises_when_field_is_missing_from_all_json_records(spark, tmp_path):
    record = {name: 1 for name in schemas.GAME_ANALYTICS.names if name != "owners"}
    path = tmp_path / "games.jsonl"
    path.write_text((json.dumps(record) + "\n") * (inputs.SCHEMA_SAMPLE_RECORDS + 1))
    with pytest.raises(schemas.MissingColumnsError, match="owners"):
        inputs.read_raw_games(spark, str(path))
    path.write_text(path.read_text() + json.dumps({"owners": None}))
    assert (
        inputs.read_raw_games(spark, str(path)).rows.count()
        == inputs.SCHEMA_SAMPLE_RECORDS + 2
    )


@pytest.fixture
def landed(datasets, tmp_path):
    """Write the smallest dataset in its source formats (JSON Lines and CSV) and return the landing directory."""

    def read_rows(table):
        return run_sql(datasets["sf0.001"], f"FROM {table}")[1]

    game_lines = (
        json.dumps(dict(zip(schemas.GAMES_RAW.names, row))) + "\n"
        for row in read_rows("games_raw")
    )
    (tmp_path / "games.jsonl").write_text("".join(game_lines))
    (tmp_path / "new.csv").write_text(
        "".join(line + "\n" for *_, line in read_rows("work_lines"))
    )
    for name in ("works", "tags"):
        with (tmp_path / f"{name}.csv").open("w", newline="") as file:
            file.write(schemas.csv_header(schemas.TABLES[f"{name}_raw"]) + "\r\n")
            csv.writer(file).writerows(read_rows(f"{name}_raw"))
    return tmp_path


@pytest.fixture
def run(spark, landed, caplog):
    """Run a CLI command, with paths relative to the landing directory, and return its log output."""

    def run_command(command, *paths, options=()):
        caplog.clear()
        cli.main([*command.split(), *(str(landed / path) for path in paths), *options])
        return caplog.text

    return run_command


def test_cli_end_to_end_from_raw_files_to_grid(spark, datasets, landed, run):
    assert "before=100, after=" in run("clean-games", "games.jsonl", "games")
    assert "cleaned works: rows=" in run("clean-works", "works.csv", "works")
    assert "cleaned tags: rows=" in run("clean-tags", "tags.csv", "tags")
    assert "works_cleaned" in run("register-tables", "works", "tags")
    profile_log = run("profile-raw", "games.jsonl", "works.csv", "tags.csv")
    assert all(
        part in profile_log for part in ("distinct_count", "inferred_kind", "languages")
    )
    assert "raw_count" in run(
        "profile-cleaned", "works", "tags", "works.csv", "tags.csv"
    )
    profile_log = run("profile-numbers", "games", "works")
    assert all(
        part in profile_log for part in ("stddev_value", "is_top_rated", "is_long_fic")
    )
    analysis_log = run("analyze", "games", "works", "tags", "grid")
    assert all(
        part in analysis_log
        for part in ("title_matches", "medians: ", "median_estimated_revenue")
    )
    assert_matches_sql(
        spark.read.parquet(str(landed / "grid")), datasets["sf0.001"], "joined_analysis"
    )
    options = ["--approximate", "--by-main-title"]
    assert "linked_games" in run(
        "analyze", "games", "works", "tags", "grid", options=options
    )
    assert "had_new_files=True" in run(
        "add-works", "works.csv", "tags", "new.csv", "tables"
    )
    assert "had_new_files=True" not in run(
        "add-works", "works.csv", "tags", "new.csv", "tables"
    )


def test_other_cli_commands(spark, datasets, landed, run, capsys):
    data = Dataset(spark, datasets["sf0.001"])
    assert "paid_count" in run(
        "full-refresh", data.path("catalog_pages"), "works.csv", "tags.csv", "refresh"
    )
    assert "ingested: games=" in run(
        "ingest-catalog", data.path("catalog_pages"), "catalog"
    )
    assert "games=100" in run("export-csv", "games.jsonl", "export")
    assert "ok=100, quarantined=0" in run("load-games", "games.jsonl", "loaded_games")
    assert "quarantined=" in run("load-works", "new.csv", "loaded_works")
    assert "ok=600" in run("load-tags", "tags.csv", "loaded_tags")
    assert "work_bad_date" in run(
        "validate", "games.jsonl", "works.csv", "tags.csv", "faults"
    )
    batch_options = ["--batch", "spring"]
    assert "merged=True" in run(
        "upsert-games",
        "games.jsonl",
        data.path("game_snapshots"),
        "g",
        options=batch_options,
    )
    assert "merged=True" in run(
        "upsert-tags", "tags.csv", data.path("tag_updates"), "t", options=batch_options
    )
    assert "fic_count" in run(
        "query top_fandoms", datasets["sf0.001"], options=["--rows", "3"]
    )
    run(
        "query top_fandoms",
        datasets["sf0.001"],
        options=["--output", str(landed / "top"), "--as-jsonl"],
    )
    assert spark.read.json(str(landed / "top")).count() == 20
    run("list")
    assert "revenue_by_bucket" in capsys.readouterr().out
