import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from fangrid.llm import graph_search, pruned_graph, queries, threshold_search
from fangrid.llm.vectors import QUERIES_PER_BLOCK
from tests.helpers import assert_same_rows, spark_conf
from tests.llm.corpora import table

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_VECTORS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan, 1.0]),
    (903, [-math.inf]),
    (None, [1.0, 1.0]),
]


def inner_product(a: list[float], b: list[float]) -> int:
    raw_score = sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(a, b))
    return max(-threshold_search.MAX_SCORE, min(raw_score, threshold_search.MAX_SCORE))


def cosine(a: list[float], b: list[float]) -> float:
    norm_a, norm_b = math.hypot(*a), math.hypot(*b)
    return sum(x / norm_a * (y / norm_b) for x, y in zip(a, b))


def brute_force_search(rows: list[tuple], query_step: int, score_fn) -> list[tuple]:
    result = []
    for query_id, query in (row for row in rows if row[0] % query_step == 0):
        ranked = sorted(
            (-score_fn(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        result += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:5], 1)
        ]
    return result


def load_supplied_vectors(datasets, name: str) -> list[tuple]:
    rows = pq.read_table(f"{datasets[name]}/embeddings.parquet").to_pylist()
    return [(row["vec_id"], row["embedding"]) for row in rows]


def test_threshold_search_matches_brute_force_across_shards_and_blocks(spark):
    quantized_vectors = np.random.default_rng(0).integers(-2, 3, (200, 3)) / 3
    rows = [*enumerate(quantized_vectors.tolist(), -30), (300, []), (303, [0.5])]
    rows += [(306, [1e30, -1e9, 3.0]), (309, [2e6, 1.0, 0.0, 9.0])]
    vectors_df = table(
        spark, [*rows, *INVALID_VECTORS, rows[0], (303, [0.75])], VECTORS_SCHEMA
    )
    with spark_conf(spark, {QUERIES_PER_BLOCK.key: "30"}):
        result_df = threshold_search.top_inner_products(
            vectors_df, vectors_df.filter("vec_id % 3 = 0"), shard_rows=50
        )
    assert_same_rows(result_df, brute_force_search(rows, 3, inner_product))


def test_threshold_algorithm_terminates_early_with_exact_top_k():
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(0, 256, (5000, 3)))
    query_vectors = np.floor(rng.normal(0, 256, (20, 3)))
    result = threshold_search.run_threshold_algorithm(
        vectors, np.argsort(vectors, axis=0), query_vectors, np.full(20, -1), k=5
    )
    assert (
        result.rows
        == np.argsort(-query_vectors @ vectors.T, axis=1, kind="stable")[:, :5]
    ).all()
    assert result.depths.max() < 500


def test_graph_search_handles_ties_duplicates_and_edge_case_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [
        *enumerate(rng.normal(size=(90, 4)).tolist()),
        *((vec_id, [1.0, 2.0, 0.0, 1.0]) for vec_id in range(100, 160)),
    ]
    rows += [(300, [0.5]), (303, [1e300, -1e299, 0.0]), (306, [0.0, 1e-300, 3e-300])]
    vectors_df = table(
        spark,
        [*rows, *INVALID_VECTORS, (309, []), (312, [0.0, -0.0]), rows[0]],
        VECTORS_SCHEMA,
    )
    index_df = graph_search.build_index(vectors_df, shard_rows=60)
    assert sorted(row.vec_id for row in index_df.collect()) == [
        vec_id for vec_id, _ in rows
    ]
    neighbors_df = graph_search.nearest_neighbors(
        index_df, vectors_df.filter("vec_id % 3 = 0")
    )
    assert_same_rows(neighbors_df, brute_force_search(rows, 3, cosine))


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [-1.0, 0.5])]],
    ids=["empty", "few"],
)
def test_search_handles_fewer_than_k_vectors(spark, rows):
    vectors_df = table(spark, rows, VECTORS_SCHEMA)
    assert_same_rows(
        threshold_search.top_inner_products(vectors_df, vectors_df),
        brute_force_search(rows, 1, inner_product),
    )
    index_df = graph_search.build_index(vectors_df)
    assert_same_rows(
        graph_search.nearest_neighbors(index_df, vectors_df),
        brute_force_search(rows, 1, cosine),
    )


def test_robust_prune_prefers_diverse_neighbor_over_closer_redundant_one():
    angles = np.radians([0, 10, 12, -40])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbors = pruned_graph.robust_prune(
        points,
        np.array([0]),
        np.array([[2, 3, 1, 0]]),
        pruned_graph.GraphConfig(degree=3),
    )
    assert neighbors.tolist() == [[1, 3, 0]]


def test_exact_query_matches_brute_force_on_sample_dataset(spark, datasets):
    expected = brute_force_search(
        load_supplied_vectors(datasets, "sf0.001"), queries.QUERY_STEP, inner_product
    )
    assert_same_rows(queries.top_inner_products(spark, datasets["sf0.001"]), expected)


def test_nearest_neighbor_recall_on_sample_dataset(spark, datasets):
    exact_neighbors = brute_force_search(
        load_supplied_vectors(datasets, "sf0.1"), queries.QUERY_STEP, cosine
    )
    expected = {(query_id, vec_id) for query_id, _, vec_id, _ in exact_neighbors}
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_neighbors(spark, datasets["sf0.1"]).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )
