"""Test that fandom tags are counted in small partitions and the top k are selected before counts are materialized."""

import pytest
from pyspark.sql.functions import spark_partition_id

from fangrid.operators.baskets import count_cross_pairs
from fangrid.plans.tagging import fandom_tag_counts, fandom_top_tags
from fangrid.settings import SLICE_ROWS
from fangrid.sources.schemas import TAGS_RAW
from tests.helpers import assert_same_rows, create_dataframe, spark_conf


def test_materializes_only_top_k_counts(spark, either_plan, stored_tables):
    fandoms = [f"f{n}" for n in range(20)]
    freeform_tags = [f"t{n:02}" for n in range(100)]
    tags = [(tag, "Fandom", tag) for tag in fandoms] + [
        (tag, "Freeform", tag) for tag in freeform_tags
    ]
    works_df = create_dataframe(
        spark,
        zip(["+".join(fandoms + freeform_tags), "+".join([*fandoms, "t99"])]),
        "tags string",
    )
    top_tags_df = fandom_top_tags(
        works_df, create_dataframe(spark, tags, TAGS_RAW), k=2
    )
    expected_top_tags = [(1, "t99", "t99", 2, 1.0), (2, "t00", "t00", 1, 0.5)]
    assert_same_rows(
        top_tags_df,
        [(fandom, "Freeform", *row) for fandom in fandoms for row in expected_top_tags],
    )
    assert max(table.count() for table in stored_tables) <= len(tags)


def counts_by_task(spark, work_fandoms, slice_rows):
    """Return tag counts for works with one fandom and nine unique freeform tags, with the partition ID as `task`."""
    works = [
        [fandom, *(f"t{i}-{n}" for n in range(9))]
        for i, fandom in enumerate(work_fandoms)
    ]
    tags = {
        (tag, "Freeform" if tag.startswith("t") else "Fandom", tag)
        for work in works
        for tag in work
    }
    input_dfs = create_dataframe(
        spark, zip(map("+".join, works)), "tags string"
    ), create_dataframe(spark, tags, TAGS_RAW)
    with spark_conf(
        spark,
        {
            SLICE_ROWS.key: str(slice_rows),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        return (
            fandom_tag_counts(*input_dfs, ["Freeform"])
            .withColumn("task", spark_partition_id())
            .toPandas()
        )


@pytest.mark.parametrize("fandoms", [200, 800])
def test_partition_size_stays_bounded_as_fandom_count_grows(spark, fandoms):
    counts = counts_by_task(spark, [f"f{n}" for n in range(fandoms)], slice_rows=200)
    assert len(counts) == fandoms * 10
    assert counts.groupby("task").size().max() <= 2 * 200


def test_only_skewed_fandom_is_split_across_partitions(spark):
    counts = counts_by_task(
        spark, ["hot"] * 200 + [f"f{n}" for n in range(800)], SLICE_ROWS.default
    )
    partitions_per_fandom = counts.groupby("fandom_id")["task"].nunique()
    assert list(partitions_per_fandom[partitions_per_fandom > 1].index) == ["hot"]


def test_partitioning_by_left_item_preserves_counts_with_null_empty_and_duplicate_input(
    spark, either_plan
):
    rows = [
        ([1, 2, 2], [7, 7, None], 2),
        ([None], [7], 1),
        ([3], [], 1),
        ([4], None, 1),
        ([], [7], 1),
        (None, [7], 1),
    ]
    rows += [([1, n], [7, n], 1) for n in range(10, 200)] + [([5], [8], None)]
    for input_rows in (rows, []):
        baskets_df = create_dataframe(
            spark, input_rows, "x array<int>, y array<int>, weight bigint"
        )
        assert_same_rows(
            count_cross_pairs(baskets_df, "x", "y", deal_by_left=True),
            count_cross_pairs(baskets_df, "x", "y"),
        )


def test_top_tags_handles_null_empty_and_duplicate_works_and_tags(spark, either_plan):
    tags = [
        ("f", "Fandom", "F"),
        ("g", "Fandom", None),
        ("c", "Character", None),
        (None, "Freeform", "no id"),
    ]
    tags += [("d", "Fandom", "D"), ("t", "Freeform", "T")] * 2
    works_df = create_dataframe(
        spark,
        zip(["f+c+c", "f+c+c", "f", "f++x", "g+c", "d+t", "", None]),
        "tags string",
    )
    expected = [("f", "Character", 1, "c", None, 2, 0.5)] + [
        ("d", "Freeform", 1, "t", "T", 2, 1.0)
    ] * 2
    assert_same_rows(
        fandom_top_tags(works_df, create_dataframe(spark, tags, TAGS_RAW)), expected
    )
