"""Approximate and randomized queries stay within their stated error bounds of the exact result."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from fangrid.plans import link_quality, sketches
from fangrid.queries import analysis, crossovers, links, profiles
from tests.brute_force import (
    connected_components,
    exact_pagerank,
    modularity,
    partition,
)
from tests.helpers import (
    assert_same_rows,
    create_dataframe,
    spark_conf,
    query_reference_rows,
)


@pytest.fixture(params=["sf0.1", "awkward", "empty"])
def folder(request, datasets):
    return datasets[request.param]


def group_values_by_key(pairs):
    """Return the sorted non-null values for each key."""
    groups = defaultdict(list)
    for key, value in pairs:
        if value is not None:
            groups[key].append(value)
    return defaultdict(list, {key: sorted(values) for key, values in groups.items()})


def is_within_rank_tolerance(values, value, rank, tolerance):
    return (
        value
        in values[
            max(math.ceil(rank - tolerance), 1) - 1 : math.floor(rank + tolerance)
        ]
    )


def is_approx_quantile(values, value, percentile):
    n = len(values)
    return (
        is_within_rank_tolerance(
            values, value, math.ceil(n * percentile / 100), math.ceil(n / 10_000)
        )
        if n
        else value is None
    )


def test_approx_game_medians(spark, folder):
    values_by_column = group_values_by_key(query_reference_rows(folder, "game_numbers"))
    rows = profiles.approx_game_medians(spark, folder).collect()
    assert len(rows) == 16
    for name, count, median in rows:
        assert count == len(values_by_column[name]) and is_approx_quantile(
            values_by_column[name], median, 50
        )


def test_approx_word_count_quantiles(spark, folder):
    works = query_reference_rows(folder, "typed_works", "language_clean, words")
    groups = group_values_by_key(
        [
            (key, words)
            for language, words in works
            for key in (("all", None), ("language", language))
        ]
    )
    rows = profiles.approx_word_count_quantiles(spark, folder).collect()
    assert len({row[:3] for row in rows}) == len(rows) == 5 * len(groups)
    for scope, language, percentile, count, value in rows:
        assert count == len(groups[scope, language]) and is_approx_quantile(
            groups[scope, language], value, percentile
        )


def test_approx_engagement_vote_is_consistent_with_reported_medians(spark, folder):
    result = analysis.approx_engagement_vote(spark, folder)
    common_columns = result.columns[:5]
    assert_same_rows(
        result.select(common_columns),
        query_reference_rows(folder, "joined_analysis", ", ".join(common_columns)),
    )
    rows = result.collect()
    metrics = ("avg", "med", "ccu")
    for metric in metrics:
        medians = {row[f"{metric}_median"] for row in rows}
        assert len(medians) <= 1
        assert all(
            is_approx_quantile(sorted(row[f"{metric}_per_tag"] for row in rows), m, 50)
            for m in medians
        )
    for row in rows:
        score = sum(
            row[f"{metric}_per_tag"] > row[f"{metric}_median"] for metric in metrics
        )
        assert row[-2:] == (score, f"{row.is_top_rated}{int(score >= 2)}")


def test_approx_distinct_tags(spark, folder):
    tags_by_year = group_values_by_key(
        query_reference_rows(
            folder,
            "typed_works",
            "year(created_on), if(created_on IS NULL, NULL, tags)",
        )
    )
    rows = sorted(profiles.approx_distinct_tags(spark, folder).collect())
    cumulative_tags = set()
    assert [row[:2] for row in rows] == [
        (year, len(tags_by_year[year])) for year in sorted(tags_by_year)
    ]
    for year, _, estimate, cumulative_estimate in rows:
        tags = set("+".join(tags_by_year[year]).split("+")) - {""}
        cumulative_tags |= tags
        assert (estimate, cumulative_estimate) == pytest.approx(
            (len(tags), len(cumulative_tags)), rel=0.05, abs=2
        )


def test_frequent_tags(spark, folder):
    works = query_reference_rows(folder, "clean_works", "tags")
    exact_counts = Counter(
        tag for (tags,) in works for tag in set(tags.split("+")) - {""}
    )
    approx_counts = dict(profiles.frequent_tags(spark, folder).collect())
    assert {
        tag for tag, count in exact_counts.items() if count >= len(works) / 100
    } <= approx_counts.keys()
    assert all(exact_counts[tag] >= len(works) / 200 for tag in approx_counts)
    assert all(
        abs(exact_counts[tag] - n) <= len(works) / 1000
        for tag, n in approx_counts.items()
    )


def test_frequent_tags_with_many_tags_per_work(spark):
    works = create_dataframe(
        spark,
        [("+".join(map(str, range(start, start + 400))),) for start in (0, 200)],
        "tags string",
    )
    assert Counter(dict(sketches.frequent_tags(works).collect()).values()) == {
        1: 400,
        2: 200,
    }


def test_revenue_confidence_intervals(spark, folder):
    paid_revenue = "if(price_usd > 0, estimated_revenue, NULL)"
    revenues_by_cell = group_values_by_key(
        query_reference_rows(
            folder, "joined_analysis", f"rating_engagement_combo, {paid_revenue}"
        )
    )
    rows = analysis.revenue_confidence_intervals(spark, folder).collect()
    assert len(rows) == len(revenues_by_cell)
    for cell, n, median, low, high in rows:
        values = revenues_by_cell[cell]
        half_width = 0.98 * math.sqrt(n)
        tolerance = 2 + 0.3 * math.sqrt(n)
        assert n == len(values) and low <= median == values[(n - 1) // 2] <= high
        assert is_within_rank_tolerance(
            values, low, n / 2 - half_width, tolerance
        ) and is_within_rank_tolerance(values, high, n / 2 + half_width, tolerance)


def test_revenue_regression(spark, folder):
    valid_condition = "name_norm <> '' AND price_usd > 0 AND estimated_revenue > 0 AND rating NOTNULL AND average_forever >= 0"
    games = query_reference_rows(
        folder,
        "joined_analysis",
        f"{valid_condition}, fic_count, rating, average_forever, estimated_revenue",
    )
    points = np.array(
        [
            (1, math.log(n), r, math.log1p(t), math.log(y))
            for is_valid, n, r, t, y in games
            if is_valid
        ]
    )
    coefficients, r_squared = [None] * 4, None
    if len(points):
        solution, (residual,), *_ = np.linalg.lstsq(points[:, :4], points[:, 4])
        coefficients, r_squared = solution.tolist(), float(
            1 - residual / len(points) / points[:, 4].var()
        )
    terms = ["intercept", "log_fic_count", "rating", "log_playtime"]
    expected = [
        (term, value, len(points), r_squared)
        for term, value in zip(terms, coefficients)
    ]
    assert_same_rows(analysis.revenue_regression(spark, folder), expected)


def test_sample_returns_up_to_twenty_distinct_matches_per_cell(spark, folder):
    sample = links.match_review_sample(spark, folder)
    sampled_rows = list(map(tuple, sample.collect()))
    matches = query_reference_rows(folder, "joined_analysis", ", ".join(sample.columns))
    assert len(set(sampled_rows)) == len(sampled_rows) and set(sampled_rows) <= set(
        matches
    )
    cell_sizes = Counter(row[-1] for row in matches)
    assert Counter(row[-1] for row in sampled_rows) == {
        cell: min(size, 20) for cell, size in cell_sizes.items()
    }


def test_sample_is_deterministic_and_uniform_across_seeds(spark):
    schema = "appid bigint, name string, fandom_name string, fic_count bigint, rating_engagement_combo string"
    games = create_dataframe(
        spark, [(appid, "n", "f", 1, "00") for appid in range(40)], schema
    )
    assert_same_rows(
        link_quality.sample_matches(games),
        link_quality.sample_matches(games.repartition(7)),
    )
    sample_counts = Counter(
        row.appid
        for seed in range(40)
        for row in link_quality.sample_matches(games, seed=seed).collect()
    )
    assert len(sample_counts) == 40 and all(
        8 <= count <= 32 for count in sample_counts.values()
    )


def test_fandom_influence_approximates_exact_pagerank(spark, folder):
    weights = {
        (a, b): weight for a, b, weight in query_reference_rows(folder, "shared_works")
    }
    rows = crossovers.fandom_influence(spark, folder).collect()
    assert_same_rows([row[:2] for row in rows], Counter(a for a, _ in weights).items())
    assert {row.fandom_id: row.score for row in rows} == pytest.approx(
        exact_pagerank(weights), rel=0.01
    )
    assert sum(row.score for row in rows) == pytest.approx(1 if rows else 0)


def test_fandom_communities(spark, folder):
    edges = query_reference_rows(
        folder, "fandom_crossovers", "fandom_a, fandom_b, shared_works"
    )
    rows = crossovers.fandom_communities(spark, folder).collect()
    labels = {row.fandom_id: row.community_id for row in rows}
    weights = group_values_by_key(
        [(node, weight) for *endpoints, weight in edges for node in endpoints]
    )
    expected = [
        (tag, sum(weights[tag]), min(community), len(community))
        for community in partition(labels)
        for tag in community
    ]
    assert labels.keys() == weights.keys()
    assert_same_rows(rows, expected)
    components = connected_components(edges)
    assert all(
        any(community <= component for component in components)
        for community in partition(labels)
    )
    if folder.endswith("sf0.1"):
        assert modularity(edges, labels) >= 0.75
    with spark_conf(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "3"},
    ):
        assert_same_rows(crossovers.fandom_communities(spark, folder), rows)
