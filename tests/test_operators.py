"""Compare each operator with a brute-force reference, using both small-data and large-data plans."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, permutations, product
from string import ascii_lowercase

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from fangrid.operators import graph, quantiles, set_join
from fangrid.operators.baskets import Baskets, count_cross_pairs, frequent_itemsets
from fangrid.operators.bloom import BloomFilter
from fangrid.operators.communities import detect_communities
from fangrid.operators.edit_join import edit_distance_join
from fangrid.operators.hubs import HotKeys
from fangrid.operators.lookup import LookupTable, lookup
from fangrid.operators.ordered import SLICE, OrderedGroups
from fangrid.operators.pagerank import pagerank
from fangrid.settings import BROADCAST_BYTES
from tests.brute_force import (
    connected_components,
    exact_pagerank,
    modularity,
    partition,
)
from tests.helpers import assert_same_rows, create_dataframe, spark_conf


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize(
    "limit", ["1000000", "400", "0"], ids=["broadcast", "filtered and salted", "salted"]
)
def test_lookup_matches_standard_join(spark, large_data_plans, rng, how, limit):
    keys = [
        rng.choice(["hot", "hot", "hot but absent", None, str(rng.randrange(60))])
        for _ in range(3000)
    ]
    fact_df = create_dataframe(
        spark, [(key, i % 5) for i, key in enumerate(keys)], "key string, value int"
    ).repartition(3)
    dim_rows = [
        ("hot", 1),
        ("hot", 2),
        (None, 3),
        *((str(key), key) for key in range(0, 90, 2)),
    ]
    dim_df = create_dataframe(spark, dim_rows, "key string, detail int")
    with spark_conf(spark, {BROADCAST_BYTES.key: limit}):
        lookup_table = LookupTable(dim_df, "key")
        assert_same_rows(
            lookup_table.join(fact_df, how), fact_df.join(dim_df, "key", how)
        )
        sums = lookup_table.sums(fact_df, ["detail", "value"], rows=lit(1))
        assert_same_rows(
            sums, fact_df.join(dim_df, "key").groupBy("detail", "value").count()
        )


def test_bloom_filter_respects_size_limit_with_no_false_negatives_and_few_false_positives(
    spark,
):
    keys = spark.range(5000)
    key_hash = xxhash64("id")
    bloom = BloomFilter.build(keys, key_hash, 5000, max_bytes=48_000)
    assert bloom.table.count() <= 1000
    assert bloom.apply(keys, key_hash).count() == 5000
    assert bloom.apply(spark.range(5000, 105_000), key_hash).count() < 3000
    assert BloomFilter.build(keys, key_hash, 5000, max_bytes=4800) is None


def test_lookup_joins_int_and_bigint_keys(spark, either_plan):
    fact_df = spark.range(3000).select((col("id") % 3).cast("int").alias("key"))
    assert (
        lookup(
            fact_df, create_dataframe(spark, [(1,), (2,)], "key bigint"), "key"
        ).count()
        == 2000
    )


def test_large_lookup_avoids_broadcast_and_balances_duplicate_rows(
    spark, large_data_plans
):
    skewed_key = when(col("id") % 3 > 0, 0).otherwise(col("id") % 1000)
    fact_df = spark.range(90_000, numPartitions=64).select(skewed_key.alias("key"))
    lookup_table = LookupTable(spark.range(1000).toDF("key"), "key")
    with spark_conf(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        partition_sizes = dict(
            lookup_table.join(fact_df).groupBy(spark_partition_id()).count().collect()
        ).values()
    assert not lookup_table.is_small
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 90_000 / 6


def test_ordered_groups(spark, either_plan, rng):
    rows = [
        (
            rng.choice(["hot", "hot", None, f"k{i % 20}"]),
            i,
            rng.choice([None] * 20 + [i]),
        )
        for i in range(400)
    ]
    groups = OrderedGroups.of(
        create_dataframe(spark, rng.sample(rows, 400), "key string, at int, mark int"),
        ["key"],
        ["at"],
    )
    result = (
        groups.running_sum("run", "at")
        .total("all", "at")
        .previous("before", "mark")
        .following("after", "mark")
    )

    def build_expected_row(key, position, mark):
        group = [row for row in rows if row[0] == key]
        marks = [row[2] for row in group if row[2] is not None]
        sums = sum(row[1] for row in group if row[1] <= position), sum(
            row[1] for row in group
        )
        nearest = max((m for m in marks if m < position), default=None), min(
            (m for m in marks if m > position), default=None
        )
        return key, position, mark, *sums, *nearest

    assert_same_rows(result.rows, [build_expected_row(*row) for row in rows])


def test_large_group_is_sorted_in_slices(spark, large_data_plans):
    groups = OrderedGroups.of(spark.range(800), [], ["id"])
    assert groups.sliced.groupBy(SLICE).count().agg(F.max("count")).first()[0] <= 80


def test_percentiles_use_nearest_rank(spark, either_plan, rng):
    groups = {
        size: [float(rng.randrange(-5, size)) for _ in range(size)]
        for size in (1, 2, 3, 4, 10, 70, 201)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ] + [(0, None)]
    counts = quantiles.histogram(
        create_dataframe(spark, rows, "size int, x double"), ["size"], "x"
    )
    result = counts.groupBy("size").agg(
        quantiles.lower_median("x"), quantiles.percentile("x", 90), quantiles.mean("x")
    )
    expected = [
        (n, sorted(v)[(n - 1) // 2], sorted(v)[(9 * n - 1) // 10], sum(v) / n)
        for n, v in groups.items()
    ]
    assert_same_rows(result, [*expected, (0, None, None, None)])


@pytest.fixture
def baskets(rng):
    """Return small baskets skewed toward one hot item, some duplicated, plus two large overlapping baskets."""
    small_baskets = [
        (sorted({0, *rng.sample(range(40), rng.randrange(4))})[rng.randrange(2) :], 1)
        for _ in range(120)
    ]
    return small_baskets + [
        ([50, 51, 52], 3),
        (list(range(10, 45)), 1),
        (list(range(41, 70)), 1),
    ]


def compute_pair_weights(baskets):
    weights = Counter()
    for items, weight in baskets:
        weights.update(dict.fromkeys(permutations(items, 2), weight))
    return weights


def test_pair_weights_and_partner_counts(spark, either_plan, baskets):
    basket_table = Baskets(
        create_dataframe(spark, baskets, "items array<int>, weight bigint")
    )
    weights = compute_pair_weights(baskets)
    for min_weight in (1, 2, 4):
        assert_same_rows(
            basket_table.pairs(min_weight),
            [(a, b, n) for (a, b), n in weights.items() if a < b and n >= min_weight],
        )
    assert_same_rows(
        basket_table.partner_counts(), Counter(a for a, _ in weights).items()
    )


def test_large_basket_is_not_exploded_into_pairs(spark):
    """Exploding this basket would produce five billion pairs, so the test would not finish."""
    rows = [(list(range(100_000)), 1), ([1, 2], 1), ([2, -1], 1)]
    basket_table = Baskets(
        create_dataframe(spark, rows, "items array<int>, weight bigint")
    )
    assert_same_rows(basket_table.pairs(2), [(1, 2, 2)])
    assert_same_rows(
        basket_table.partner_counts().filter("item < 3"),
        [(-1, 1), (0, 99_999), (1, 99_999), (2, 100_000)],
    )


def test_count_cross_pairs(spark, either_plan, rng):
    rows = [
        (
            rng.sample(range(9), rng.randrange(6)),
            rng.sample(range(9), rng.randrange(8)),
            2,
        )
        for _ in range(50)
    ]
    expected = Counter(pair for left, right, _ in rows for pair in product(left, right))
    counts = count_cross_pairs(
        create_dataframe(spark, rows, "x array<int>, y array<int>, weight bigint"),
        "x",
        "y",
    )
    assert_same_rows(counts, [(*pair, 2 * count) for pair, count in expected.items()])


def test_frequent_itemsets_of_every_size(spark, rng):
    rows = [(sorted(rng.sample(range(9), rng.randrange(7))), 1) for _ in range(60)] + [
        ([20, 21, 22, 23, 24, 25], 4)
    ]
    counts = Counter()
    for items, weight in rows:
        counts.update(
            {
                subset: weight
                for size in range(1, 7)
                for subset in combinations(items, size)
            }
        )
    itemsets = frequent_itemsets(
        create_dataframe(spark, rows, "items array<int>, weight bigint"), 4
    )
    assert_same_rows(
        itemsets,
        [(list(subset), count) for subset, count in counts.items() if count >= 4],
    )


def test_pagerank_is_within_one_percent(spark, either_plan, baskets):
    star_and_path = [([100, leaf], leaf) for leaf in range(101, 140)] + [
        ([n, n + 1], 1) for n in range(139, 170)
    ]
    rows = baskets + star_and_path
    scores = dict(
        pagerank(
            Baskets(create_dataframe(spark, rows, "items array<int>, weight bigint"))
        ).collect()
    )
    assert scores == pytest.approx(exact_pagerank(compute_pair_weights(rows)), rel=0.01)
    assert sum(scores.values()) == pytest.approx(1)


def test_resolve_roots_handles_long_chains_and_cycles(spark, either_plan):
    chain = [(node, node + 1) for node in range(700)]
    cycles = [
        (-1, -1),
        (-2, -1),
        *((1000 + step, 1000 + (step + 1) % 64) for step in range(64)),
        (2000, 1005),
    ]
    roots = graph.resolve_roots(
        create_dataframe(spark, chain + cycles, "node int, next int")
    )
    assert_same_rows(
        roots,
        [(n, 700, 700 - n) for n, _ in chain] + [(n, None, None) for n, _ in cycles],
    )


def test_connected_components(spark, either_plan, rng):
    edges = [(n, n + 1) for n in range(300)] + [(-1, leaf) for leaf in range(400, 450)]
    edges += [tuple(rng.sample(range(500, 700), 2)) for _ in range(110)]
    labels = graph.connected_components(
        create_dataframe(spark, edges + edges[:9], "a int, b int")
    ).collect()
    assert len(labels) == len(dict(labels))
    assert partition(dict(labels)) == connected_components(edges)


def test_nearest_sources_breaks_ties_by_lowest_id(spark, either_plan):
    edges = create_dataframe(
        spark, [(n, n + 1) for n in range(16)] + [(50, 51)], "a int, b int"
    )
    result = graph.nearest_sources(
        edges, create_dataframe(spark, [(4,), (0,), (99,)], "node int")
    )
    assert_same_rows(
        result,
        [(n, *min((abs(n - s), s) for s in (0, 4))) for n in range(17)] + [(99, 0, 99)],
    )


def test_community_detection_on_ring_of_cliques(spark, either_plan):
    cliques = [range(start, start + 6) for start in range(0, 48, 6)]
    edges = [(a, b, 3) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(clique[0], (clique[0] + 7) % 48, 1) for clique in cliques]
    communities = detect_communities(
        create_dataframe(spark, edges, "a int, b int, weight bigint")
    ).select("node", "community")
    assert partition(dict(communities.collect())) == set(map(frozenset, cliques))


def compute_detected_modularity(spark, edges):
    communities = detect_communities(
        create_dataframe(spark, edges, "a int, b int, weight bigint")
    ).select("node", "community")
    return modularity(edges, dict(communities.collect()))


def test_community_detection_on_path_with_increasing_weights(spark):
    assert (
        compute_detected_modularity(spark, [(n, n + 1, 100 + n) for n in range(200)])
        >= 0.8
    )


def test_community_detection_maximizes_modularity_for_pairs_linked_to_a_hub(spark):
    edges = [(-1, n, 3) for n in range(100)] + [(n, n + 1, 2) for n in range(0, 100, 2)]
    assignments = [
        {n: -1 if n < 2 * merged_pairs else n // 2 for n in range(-1, 100)}
        for merged_pairs in range(51)
    ]
    assert compute_detected_modularity(spark, edges) == pytest.approx(
        max(modularity(edges, labels) for labels in assignments)
    )


@pytest.mark.parametrize(
    "comparisons_per_variant", [0, 1, 1e9], ids=["deletions", "both", "segments"]
)
def test_edit_distance_join_matches_brute_force(spark, rng, comparisons_per_variant):
    texts, targets = (
        {"".join(rng.choices("ab ", k=rng.randrange(11))) for _ in range(300)}
        for _ in range(2)
    )
    for _ in range(200):
        title = (
            "the "
            + "".join(rng.choices(ascii_lowercase, k=rng.randrange(30)))
            + " saga"
        )
        targets.add(title)
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(title) + 1)
            title = (
                title[:position]
                + rng.choice(["", "x", "7"])
                + title[position + rng.randrange(2) :]
            )
        texts.add(title)
    expected = duckdb.connect().execute(
        "SELECT a, b, levenshtein(a, b) AS d FROM unnest($1) x(a), unnest($2) y(b) WHERE d <= 2",
        [list(texts), list(targets)],
    )
    result = edit_distance_join(
        create_dataframe(spark, zip(texts), "text string"),
        create_dataframe(spark, zip(targets), "target string"),
        comparisons_per_variant,
    )
    assert_same_rows(result, expected.fetchall())


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_jaccard_self_join_matches_brute_force(spark, either_plan, rng, threshold):
    sets = {
        owner: {0, *rng.sample(range(14), rng.randrange(9))} for owner in range(70)
    } | {70: set(range(60))}
    members = create_dataframe(
        spark,
        [(owner, item) for owner in sets for item in sets[owner]],
        "owner int, item int",
    )
    overlaps = [
        (
            a,
            b,
            len(sets[a] & sets[b]),
            Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])),
        )
        for a, b in combinations([owner for owner in sets if len(sets[owner]) >= 3], 2)
    ]
    expected = [
        (a, b, intersection_size, float(jaccard))
        for a, b, intersection_size, jaccard in overlaps
        if jaccard >= threshold
    ]
    assert_same_rows(
        set_join.jaccard_self_join(members, threshold, min_size=3), expected
    )


@pytest.fixture
def busiest_shares(spark, large_data_plans, monkeypatch):
    """Yield a helper that patches a join function to record the largest partition's share of each result.

    Runs with 16 shuffle partitions and adaptive query execution disabled.
    """

    def spy_on_join(target, name):
        original_join = getattr(target, name)
        max_partition_shares = []

        def join_spy(*args):
            joined = original_join(*args)
            partition_sizes = dict(
                joined.groupBy(spark_partition_id()).count().collect()
            ).values()
            max_partition_shares.append(max(partition_sizes) / sum(partition_sizes))
            return joined

        monkeypatch.setattr(target, name, join_spy)
        return max_partition_shares

    with spark_conf(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        yield spy_on_join


def test_jaccard_self_join_avoids_skew_from_items_in_every_set(spark, busiest_shares):
    max_partition_shares = busiest_shares(set_join, "balanced_join")
    members = create_dataframe(
        spark, product(range(300), range(3)), "owner int, item int"
    )
    assert set_join.jaccard_self_join(members, Fraction(1, 2)).count() == 300 * 299 // 2
    assert len(max_partition_shares) == 2 and max(max_partition_shares) < 0.16


def test_pagerank_on_star_graph_avoids_skew_in_every_iteration(spark, busiest_shares):
    max_partition_shares = busiest_shares(HotKeys, "join")
    star = Baskets(
        create_dataframe(
            spark,
            [([0, leaf], 1) for leaf in range(1, 4000)],
            "items array<int>, weight bigint",
        )
    )
    assert pagerank(star, damping=0.2, tolerance=0.5).count() == 4000
    assert len(max_partition_shares) > 1 and max(max_partition_shares) < 0.12
