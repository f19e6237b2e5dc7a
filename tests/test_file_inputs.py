"""CSV and JSON Lines inputs are read without silent data loss. The malformed lines here are synthetic test data."""

import csv
import json
import os

import pyarrow.parquet as pq

from fangrid import cli
from fangrid.jobs import ingest, inputs
from fangrid.jobs.appends import WorksByYearTable
from fangrid.jobs.refresh import StageRunner
from fangrid.queries.analysis import genre_grid
from fangrid.sources import schemas
from fangrid.sources.files import write_parquet
from fangrid.streaming.works import CleanWorksStream
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    read_csv_records,
    spark_conf,
)

HEADER = schemas.csv_header(schemas.WORKS_RAW)
WORK_LINE_TEMPLATE = "2024-01-05,en,false,true,{},7+8"
EXTRA_FIELD_LINE = WORK_LINE_TEMPLATE.format("1,204")


def land(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(line + "\n" for line in lines))
    return str(path)


def read_quarantined_lines(output_dir, table_name):
    return pq.read_table(output_dir / "_quarantine" / table_name)["line"].to_pylist()


def test_loads_files_with_same_name_from_different_directories(spark, tmp_path):
    table = WorksByYearTable(spark, str(tmp_path / "table"))
    for month in (1, 2):
        land(
            tmp_path / "inbox" / f"2024-0{month}" / "works.csv",
            HEADER,
            WORK_LINE_TEMPLATE.format(month),
            EXTRA_FIELD_LINE,
        )
        assert table.add_files(inputs.read_lines(spark, str(tmp_path / "inbox")))
    assert_same_rows(table.read().select("word_count"), [(1.0,), (2.0,)])
    assert_same_rows(table.broken_lines().select("line"), [(EXTRA_FIELD_LINE,)] * 2)


def test_lines_are_numbered_in_order_across_splits_and_files(spark, tmp_path):
    land(tmp_path / "a.txt", *map(str, range(1, 40)))
    land(tmp_path / "b.txt", *map(str, range(40, 300)))
    with spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        numbered_lines = inputs.read_lines(spark, str(tmp_path)).select(
            "line_id", "line"
        )
        assert_same_rows(
            numbered_lines, [(number, str(number)) for number in range(1, 300)]
        )


def test_cleaning_quarantines_and_counts_malformed_csv_lines(spark, tmp_path, caplog):
    cli.clean_works(
        spark,
        land(
            tmp_path / "works.csv",
            HEADER,
            WORK_LINE_TEMPLATE.format(5),
            EXTRA_FIELD_LINE,
        ),
        str(tmp_path / "out"),
    )
    cleaned = inputs.read_cleaned_works(spark, str(tmp_path / "out"))
    assert_same_rows(cleaned, [("2024-01-05", "en", "true", "5", "7+8")])
    assert (
        read_quarantined_lines(tmp_path / "out", "works") == [EXTRA_FIELD_LINE]
        and "quarantined=1" in caplog.text
    )


def test_csv_columns_are_resolved_by_header_name(spark, tmp_path):
    path = land(
        tmp_path / "tags.csv",
        'line,"name",id,type,canonical,cached_count,merger_id',
        'x,"A, ""B""",7,T,,1,',
    )
    assert_same_rows(
        inputs.read_raw_tags(spark, path).rows, [("7", "T", 'A, "B"', None, "1", None)]
    )


def test_export_preserves_nested_json_and_quarantines_malformed_lines(
    spark, tmp_path, caplog
):
    lines = (
        '{"appid":1,"tags":{"Retro":3},"Tags":"a,\\n"}',
        '{"appid":2,"tags":{"RPG":1}}',
        '{"appid":',
        "{}",
    )
    source = land(tmp_path / "games.jsonl", *lines)
    for _ in range(2):
        exported = ingest.export_csv(spark, source, str(tmp_path / "out"))
    expected = [("1", '{"Retro":3}', "a,\n"), ("2", '{"RPG":1}', ""), ("", "", "")]
    assert_same_rows(
        [record.values() for record in read_csv_records(tmp_path / "out")], expected
    )
    assert exported.columns == ["appid", "tags", "Tags"] and exported.count() == 3
    assert (
        read_quarantined_lines(tmp_path / "out", "games") == [lines[2]]
        and "quarantined=1" in caplog.text
    )


def test_stage_reruns_when_modified_input_has_same_size(spark, tmp_path):
    runner = StageRunner(spark, str(tmp_path / "out"))
    input_dir = str(tmp_path / "inbox")
    for word_count in (100, 200):
        os.utime(
            land(
                tmp_path / "inbox" / "works.csv",
                HEADER,
                WORK_LINE_TEMPLATE.format(word_count),
            ),
            (word_count, word_count),
        )
        output = runner.run(
            "copy",
            [input_dir],
            lambda path: write_parquet(
                inputs.read_raw_works(spark, input_dir).rows, path
            ),
        )
        assert spark.read.parquet(output).first().word_count == str(word_count)


def test_landed_csv_files_are_streamed(spark, tmp_path):
    for month in (1, 2):
        land(
            tmp_path / "inbox" / f"2024-0{month}" / "works.csv",
            HEADER,
            WORK_LINE_TEMPLATE.format(month),
            EXTRA_FIELD_LINE,
        )
        cli.stream_lines(spark, str(tmp_path / "inbox"), str(tmp_path / "out"))
    job = CleanWorksStream(spark, str(tmp_path / "out"))
    assert_same_rows(job.read().select("word_count"), [("1",), ("2",)])
    assert (
        len(
            {
                row.file_name
                for row in job.quarantine().collect()
                if row.line == EXTRA_FIELD_LINE
            }
        )
        == 2
    )


def test_named_query_returns_same_rows_for_text_and_parquet_inputs(
    spark, datasets, tmp_path
):
    def read_rows(table):
        return pq.read_table(f"{datasets['sf0.001']}/{table}.parquet").to_pylist()

    land(tmp_path / "games_raw.jsonl", *map(json.dumps, read_rows("games_raw")))
    for table in ("works_raw", "tags_raw"):
        with (tmp_path / f"{table}.csv").open("w", newline="") as file:
            file.write(schemas.csv_header(schemas.TABLES[table]) + "\r\n")
            csv.writer(file).writerows(row.values() for row in read_rows(table))
    assert_matches_sql(
        genre_grid(spark, str(tmp_path)), datasets["sf0.001"], "genre_grid"
    )
