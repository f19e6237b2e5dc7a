"""Check that basket item lookups and pair generation limit data movement while producing complete results."""

import random
from collections import Counter
from itertools import combinations

import pytest

from fangrid.operators.baskets import MAX_NARROW_ITEMS, Baskets
from fangrid.operators.lookup import LookupTable
from fangrid.plans.fandoms import lookup_work_tags
from tests.helpers import assert_same_rows, create_dataframe

BASKETS_SCHEMA = "items array<int>, weight bigint"


def test_narrow_baskets_are_paired_without_a_join(spark, capsys):
    pairs_df = Baskets(
        create_dataframe(
            spark, [([1, 2, 3], 1), ([2, 3, 4], 1), ([5, 6], 2)], BASKETS_SCHEMA
        )
    ).pairs(2)
    pairs_df.explain()
    assert "Join" not in capsys.readouterr().out
    assert_same_rows(pairs_df, [(2, 3, 2), (5, 6, 2)])


@pytest.mark.parametrize("merge_narrow", [True, False])
def test_sums_pair_weights_across_narrow_and_wide_baskets(spark, merge_narrow):
    rng = random.Random(5)
    sizes = [0, 1, 2, 3, 5, MAX_NARROW_ITEMS, MAX_NARROW_ITEMS + 1, 70] * 4
    rows = [
        (rng.sample(range(200), size), rng.choice([1, 1, 1, 2, 3])) for size in sizes
    ]
    rows += rows[:8]
    pair_weights = Counter()
    for items, weight in rows:
        pair_weights.update(dict.fromkeys(combinations(sorted(items), 2), weight))
    baskets = Baskets(create_dataframe(spark, rows, BASKETS_SCHEMA), merge_narrow)
    for min_support in (2, 3):
        assert_same_rows(
            baskets.pairs(min_support),
            [(*pair, n) for pair, n in pair_weights.items() if n >= min_support],
        )
    assert_same_rows(
        baskets.partner_counts(),
        Counter(item for pair in pair_weights for item in pair).items(),
    )


def test_tag_lookup_on_large_table_avoids_md5_fingerprint(
    spark, large_data_plans, capsys
):
    tag_lookup = LookupTable(create_dataframe(spark, zip("ab"), "id string"), "id")
    work_tags_df = lookup_work_tags(
        create_dataframe(
            spark, zip(["b+a+b", "b+a+b", "a+x", "x", None]), "tags string"
        ),
        tag_lookup,
    )
    work_tags_df.explain()
    assert "md5" not in capsys.readouterr().out
    assert_same_rows(
        work_tags_df.groupBy("matches.id").sum("weight"), [(["a", "b"], 2), (["a"], 1)]
    )
