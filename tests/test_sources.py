"""Tests for file I/O, SQL tables, scratch storage and the table store."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from fangrid.plans.export import flatten_tables
from fangrid.sources import scratch
from fangrid.sources.files import (
    read_written_csv,
    write_csv,
    write_jsonl,
    write_parquet,
)
from fangrid.sources.sql_tables import ensure_database, register_csv_table
from fangrid.sources.store import COMPACTION_INTERVAL, Table, TableStore, sum_by
from tests.helpers import (
    assert_same_rows,
    read_csv_records,
    get_file_stats,
    create_dataframe,
)

# Synthetic values that CSV dialects are known to mishandle.
EDGE_CASE_TEXTS = [
    "a,b",
    'say "hi"',
    '"',
    "\\",
    '\\"',
    " padded ",
    "a\nb",
    "a\r\nb",
    "x\r",
    "#x",
    "星😀",
    "null",
    "",
    None,
]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rows = [(text, "middle", text) for text in EDGE_CASE_TEXTS]
    written_df = write_csv(
        create_dataframe(spark, rows, "a string, b string, c string").repartition(3),
        str(tmp_path / "out"),
    )
    assert_same_rows(written_df, rows)
    assert_same_rows(read_written_csv(spark, str(tmp_path / "out")), rows)
    external_reader_rows = [
        tuple(record.values()) for record in read_csv_records(tmp_path / "out")
    ]
    assert_same_rows(external_reader_rows, [(a or "", b, c or "") for a, b, c in rows])


def test_jsonl_preserves_nulls_nested_values_and_unicode(spark, tmp_path):
    write_jsonl(
        create_dataframe(
            spark, [("星", None, [1, None])], "a string, b int, c array<int>"
        ),
        str(tmp_path),
    )
    (line,) = [
        line
        for file in tmp_path.glob("part-*")
        for line in file.read_text().splitlines()
    ]
    assert "星" in line and json.loads(line) == {"a": "星", "b": None, "c": [1, None]}


def test_flatten_tables_aligns_different_schemas(spark):
    first_df = create_dataframe(
        spark, [(1, "z", [1, 2])], "appid int, `z.z` string, tags array<int>"
    )
    flattened_df = flatten_tables(
        [
            first_df,
            create_dataframe(
                spark, [("n", "", 2)], "name string, extra string, appid int"
            ),
        ]
    )
    assert flattened_df.columns == ["appid", "name", "tags", "extra", "z.z"]
    assert_same_rows(
        flattened_df, [("1", None, "[1,2]", None, "z"), ("2", "n", None, None, None)]
    )


def test_existing_output_is_overwritten_only_with_replace(spark, tmp_path):
    path = str(tmp_path / "out")
    write_csv(spark.range(3), path)
    stats_before = get_file_stats(tmp_path)
    with pytest.raises(FileExistsError):
        write_csv(spark.range(5), path)
    assert get_file_stats(tmp_path) == stats_before
    assert write_csv(spark.range(5), path, replace=True).count() == 5


def test_write_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_parquet(spark.range(3), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_reregistering_or_dropping_external_table_preserves_files(spark, tmp_path):
    rows = [(text, "end") for text in EDGE_CASE_TEXTS]
    table_dir = tmp_path / "it's a folder"
    write_csv(create_dataframe(spark, rows, "a string, b string"), str(table_dir))
    stats_before = get_file_stats(table_dir)
    ensure_database(spark, "registered", str(tmp_path / "it's a database"))
    for _ in range(2):
        register_csv_table(
            spark, "registered.texts", str(table_dir), ["first", "second"]
        )
    assert_same_rows(spark.sql("SELECT first, second FROM registered.texts"), rows)
    spark.sql("DROP TABLE registered.texts")
    assert get_file_stats(table_dir) == stats_before


def test_registration_does_not_drop_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("someone_elses")
    with pytest.raises(ValueError, match="not an external table"):
        register_csv_table(spark, "someone_elses", str(tmp_path), ["a"])
    assert spark.table("someone_elses").count() == 3


def test_materialize_writes_to_shared_dir(spark):
    shared_dir_uri = Path(scratch.get_shared_dir(spark).removeprefix("file:")).as_uri()
    files = scratch.materialize(spark.range(10)).inputFiles()
    assert files and all(file.startswith(shared_dir_uri) for file in files)


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


SUMS_TABLE = Table("sums", "key int, amount bigint", sum_by("key"))
LOG_TABLE = Table("log", "key int, amount bigint", partition_by=("key",), compact=False)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path), [SUMS_TABLE, LOG_TABLE])


def test_store_counts_each_batch_once_across_compactions(spark, store):
    assert store.read(SUMS_TABLE).count() == 0
    expected_totals = {}
    for batch_number in range(1, COMPACTION_INTERVAL**2 + 4):
        is_empty_batch = batch_number in (5, 2 * COMPACTION_INTERVAL)
        changes = (
            {}
            if is_empty_batch
            else {
                SUMS_TABLE: create_dataframe(
                    spark, [(batch_number % 3, batch_number)], SUMS_TABLE.schema
                )
            }
        )
        assert store.commit(f"batch/{batch_number}", changes)
        expected_totals[batch_number % 3] = expected_totals.get(batch_number % 3, 0) + (
            0 if is_empty_batch else batch_number
        )
        if batch_number % COMPACTION_INTERVAL in (0, 1, COMPACTION_INTERVAL - 1):
            assert dict(store.read(SUMS_TABLE).collect()) == expected_totals
    assert len({Path(file).parent for file in store.read(SUMS_TABLE).inputFiles()}) == 4


def test_store_ignores_a_replayed_batch(spark, store, tmp_path):
    batch_df = create_dataframe(spark, [(1, 5)], SUMS_TABLE.schema)
    store.commit("only once", {SUMS_TABLE: batch_df, LOG_TABLE: batch_df})
    stats_before = get_file_stats(tmp_path)
    assert not store.commit("only once", {SUMS_TABLE: batch_df, LOG_TABLE: batch_df})
    assert get_file_stats(tmp_path) == stats_before


def test_commit_is_atomic_and_can_be_retried_after_failure(spark, store):
    batch_df = create_dataframe(spark, [(1, 5)], SUMS_TABLE.schema)
    store.commit("first", {SUMS_TABLE: batch_df, LOG_TABLE: batch_df})
    with pytest.raises(PySparkException):
        store.commit(
            "second",
            {
                SUMS_TABLE: batch_df,
                LOG_TABLE: batch_df.filter(raise_error("stopped").isNull()),
            },
        )
    assert_same_rows(store.read(SUMS_TABLE), [(1, 5)])
    store.commit("second", {SUMS_TABLE: batch_df, LOG_TABLE: batch_df})
    assert_same_rows(store.read(SUMS_TABLE), [(1, 10)])
    assert_same_rows(store.read(LOG_TABLE), [(1, 5), (1, 5)])


def test_key_lookup_uses_data_skipping(spark, tmp_path):
    table = Table("keyed", "key bigint", looked_up_by="key")
    store = TableStore(spark, str(tmp_path), [table])
    store.commit("all", {table: spark.range(1_000_000, numPartitions=1).toDF("key")})
    result = store.read_unfolded(table, spark.range(3).toDF("key")).filter(
        "key % 999999 < 3"
    )
    assert {0, 1, 2} <= {row.key for row in result.collect()}
    scan = result._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 120_000
