"""Tests for physical query plans, including the plans of materialized intermediate tables."""

import re

import pytest

from fangrid.queries import all_queries
from fangrid.sources import scratch

FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InMemoryTableScan",
)


@pytest.fixture
def plans_of(spark, datasets, monkeypatch, capsys):
    original_store = scratch._store

    def explain_and_store(df, path):
        df.explain("formatted")
        return original_store(df, path)

    def capture_plans(name):
        monkeypatch.setattr(scratch, "_store", explain_and_store)
        all_queries()[name](spark, datasets["awkward"]).explain("formatted")
        return capsys.readouterr().out

    return capture_plans


def find_table_scans(plans, table):
    return re.findall(
        rf"Location: [^\n]*/{table}\.parquet\]\n(.*?ReadSchema: [^\n]*)",
        plans,
        re.DOTALL,
    )


def test_main_report_scans_each_table_once_with_column_pruning_and_pushdown(plans_of):
    plans = plans_of("revenue_by_bucket")
    (works_scan,), (tags_scan,), (games_scan,) = (
        find_table_scans(plans, table)
        for table in ("works_raw", "tags_raw", "games_raw")
    )
    assert (
        "struct<creation_date:string,word_count:string,tags:string>" in works_scan
        and "IsNotNull(tags)" in works_scan
    )
    assert "EqualTo(type,Fandom)" in tags_scan and "merger_id" not in tags_scan
    assert "genre" not in games_scan


@pytest.mark.parametrize(
    "name, table",
    [
        ("profile_raw_games", "games_raw"),
        ("profile_game_numbers", "games_raw"),
        ("profile_game_modes", "games_raw"),
        ("profile_word_counts", "works_raw"),
        ("profile_raw_archive", "works_raw"),
        ("fandom_profile", "works_raw"),
        ("fandom_top_tags", "works_raw"),
        ("fandom_crossovers", "works_raw"),
    ],
)
def test_statistics_are_computed_in_a_single_scan(plans_of, name, table):
    assert len(find_table_scans(plans_of(name), table)) == 1


def test_top_n_limit_is_applied_before_shuffle(plans_of):
    assert re.search(r"row_number\(\), 5, Partial", plans_of("profile_game_modes"))


def test_large_data_plans_avoid_broadcast_and_percentile_aggregate(
    plans_of, large_data_plans
):
    assert "BroadcastExchange" not in plans_of("fandom_stats")
    assert "percentile" not in plans_of("revenue_by_bucket")


@pytest.mark.parametrize(
    "name",
    ["revenue_by_bucket", "fuzzy_title_match", "similar_fandoms", "ingest_page_counts"],
)
def test_no_cross_joins_python_udfs_or_caching(plans_of, either_plan, name):
    plans = plans_of(name)
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plans]


def test_large_lookup_samples_works_before_exploding_tags(plans_of, large_data_plans):
    plans = plans_of("fandom_profile")
    assert len(find_table_scans(plans, "works_raw")) == 2
    (sample_plan,) = (
        plan for plan in plans.split("== Physical Plan ==") if "Sample" in plan
    )
    assert sample_plan.index("Generate") < sample_plan.index("Sample")
