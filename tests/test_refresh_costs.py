"""Check that the refresh collects accurate row counts for each stage during the write."""

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col

from fangrid.jobs import refresh
from fangrid.plans.lines import games_from_records
from fangrid.queries.dataset import Dataset
from fangrid.session import build_session
from fangrid.sources.files import read_written_csv
from fangrid.sources.tally import create_observation_session
from tests.awkward import generate_edge_case_tables
from tests.helpers import LARGE_DATA_CONF, assert_matches_sql, spark_conf, write_dataset

INPUTS = ("catalog_pages", "works_raw", "tags_raw")
PARQUET_STAGES = {"catalog": "catalog/records"} | {
    n: n for n in ("games_cleaned", "joined_analysis", "grid_report")
}


def run_refresh(spark, data_dir, output_dir):
    return refresh.full_refresh(
        spark, *map(Dataset(spark, data_dir).path, INPUTS), str(output_dir)
    )


def make_duplicated_edge_case_tables():
    """Return the synthetic edge-case tables plus rows with null, empty or multi-line fields, with every row duplicated."""
    tables = generate_edge_case_tables()
    works = [
        (None,) * 6,
        ("",) * 6,
        ("2024-01-05", 'two\n"lines"', None, None, "5", "1+1"),
    ]
    tags = [
        (None, "Fandom", "", None, None, None),
        ("x", "Fandom", "two\nlines", None, None, None),
    ]
    return {
        name: [*tables[name], *extra_rows] * 2
        for name, extra_rows in zip(INPUTS, ([], works, tags))
    }


def test_outputs_are_not_rescanned_for_row_counts(
    spark, datasets, tmp_path, monkeypatch
):
    dataframe_class = type(spark.range(0))
    counted_files = []
    original_count = dataframe_class.count

    def count_spy(df):
        counted_files.extend(df.inputFiles())
        return original_count(df)

    monkeypatch.setattr(dataframe_class, "count", count_spy)
    assert_matches_sql(
        run_refresh(spark, datasets["awkward"], tmp_path),
        datasets["awkward"],
        "full_refresh",
    )
    assert not [file for file in counted_files if str(tmp_path) in file]


@pytest.mark.parametrize(
    "tables", [make_duplicated_edge_case_tables(), {}], ids=["odd", "empty"]
)
def test_stage_metadata_and_logs_match_written_row_counts(
    spark, either_plan, tmp_path, caplog, tables
):
    output_dir = tmp_path / "out"
    run_refresh(spark, write_dataset(tmp_path / "in", tables), output_dir)
    stage_outputs = {
        name: spark.read.parquet(str(output_dir / subdir))
        for name, subdir in PARQUET_STAGES.items()
    }
    stage_outputs |= {
        name: read_written_csv(spark, str(output_dir / name))
        for name in ("works_cleaned", "tags_cleaned")
    }
    row_counts = {name: df.count() for name, df in stage_outputs.items()}
    assert {
        name: refresh.StageRunner(spark, str(output_dir)).receipt(name)["rows"]
        for name in stage_outputs
    } == row_counts
    raw_game_count = games_from_records(stage_outputs["catalog"]).count()
    assert (
        f"dropped incomplete games: before={raw_game_count}, after={row_counts['games_cleaned']}"
        in caplog.messages
    )
    assert f"cleaned works: rows={row_counts['works_cleaned']}" in caplog.messages
    assert f"cleaned tags: rows={row_counts['tags_cleaned']}" in caplog.messages


def test_refresh_returns_report_in_caller_session_without_breaking_ml_models(
    spark, datasets, tmp_path
):
    assert run_refresh(spark, datasets["empty"], tmp_path).sparkSession is spark
    train_df = spark.range(2).select(
        col("id").alias("label"), array_to_vector(array("id")).alias("features")
    )
    assert (
        len(LogisticRegression(maxIter=1).fit(train_df).transform(train_df).collect())
        == 2
    )


def test_observation_session_inherits_caller_conf(spark):
    # Reusing an active session can leave an application-level config on it, which cannot be set at session level.
    build_session(conf={"spark.logConf": "false"})
    conf = {
        **LARGE_DATA_CONF,
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "parquet.block.size": "1048576",
    }
    with spark_conf(spark, conf):
        assert conf.items() <= create_observation_session(spark).conf.getAll.items()
