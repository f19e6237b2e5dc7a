"""Tests for the reports that named queries log under the default logging configuration."""

import logging
import re
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest

from fangrid import report
from fangrid.models.classifier import held_out_auc
from fangrid.models.suggestions import hit_rate
from fangrid.queries import all_queries
from tests.helpers import query_reference_rows


@pytest.fixture
def folder(datasets):
    return datasets["sf0.001"]


@pytest.fixture
def run(spark, folder, caplog):
    """Provide a function that runs a query and returns its result and log output, with repeated spaces collapsed."""
    return lambda name: (
        all_queries()[name](spark, folder),
        re.sub(" +", " ", "\n".join(caplog.messages)),
    )


@pytest.mark.parametrize(
    "name, wording",
    [
        ("clean_games", "before=100, after="),
        ("clean_works", "rows="),
        ("clean_tags", "rows="),
    ],
)
def test_cleaning_logs_row_counts(run, folder, name, wording):
    assert f"{wording}{len(query_reference_rows(folder, name))}" in run(name)[1]


@pytest.mark.parametrize(
    "name, flag", [("flag_games", "is_top_rated"), ("flag_works", "is_long_fic")]
)
def test_flag_counts_are_logged(run, folder, name, flag):
    _, log_output = run(name)
    assert all(
        f"{flag} {value} {count}" in log_output
        for (value,), count in Counter(query_reference_rows(folder, name, flag)).items()
    )


def test_analysis_logs_fandoms_matches_medians_and_votes(run, folder):
    result, log_output = run("joined_analysis")
    _, name, work_count = min(
        query_reference_rows(folder, "top_fandoms", "place, fandom_name, fic_count")
    )
    assert (
        f"1 {' '.join(name.split())} {work_count}" in log_output
        and f"linked_games {result.count()}" in log_output
    )
    assert all(
        f"{metric}={median}" in log_output
        for metric, _, median, *_ in query_reference_rows(folder, "engagement_medians")
    )
    assert "female_engagement_score" in log_output.partition("engagement vote:")[2]


def test_schemas_and_tables_are_logged(run):
    assert "genre: string" in run("profile_raw_games")[1]
    assert (
        "tags_cleaned"
        in run("register_cleaned_tables")[1].partition("registered tables:")[2]
    )


@pytest.mark.parametrize(
    "name, measure",
    [
        ("top_rated_classifier", held_out_auc),
        ("long_work_classifier", held_out_auc),
        ("suggest_fandom", hit_rate),
    ],
)
def test_models_log_held_out_metrics(run, name, measure):
    result, log_output = run(name)
    assert float(re.search(r"held_out_\w+=(\S+)", log_output)[1]) == pytest.approx(
        measure(result)
    )


def test_reports_are_logged_to_stderr_by_default():
    script = "from fangrid import report; report.figures('cleaned', rows=3)"
    process = subprocess.run(
        [sys.executable, "-c", script],
        capture_output=True,
        cwd=Path(__file__).parents[1],
    )
    assert process.stderr == b"cleaned: rows=3\n"


def test_reports_can_be_disabled(run, caplog):
    caplog.set_level(logging.WARNING, report.log.name)
    assert not report.is_enabled() and run("clean_tags")[1] == ""
