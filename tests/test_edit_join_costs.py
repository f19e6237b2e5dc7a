"""Check that the edit distance join generates few candidates per string, even when all strings share a prefix."""

import random
from string import ascii_lowercase

from pyspark.sql import functions as F

from fangrid.operators.edit_join import edit_distance_join
from tests.helpers import assert_same_rows, create_dataframe


def test_shared_prefix_does_not_inflate_candidate_count(spark, stored_tables):
    rng = random.Random(11)
    # Synthetic titles with a shared prefix, plus one misspelling of each.
    titles = [
        "legendof" + "".join(rng.choices(ascii_lowercase, k=12)) for _ in range(500)
    ]
    typos = [title[:15] + "7" + title[15:] for title in titles]
    matches_df = edit_distance_join(
        create_dataframe(spark, zip(typos), "text string"),
        create_dataframe(spark, zip(titles), "target string"),
    )
    assert_same_rows(
        matches_df, [(typo, title, 1) for typo, title in zip(typos, titles)]
    )
    probes_df = next(
        df for df in stored_tables if {"text", "candidates"} <= set(df.columns)
    )
    assert probes_df.agg(F.sum("candidates")).first()[0] <= 20 * len(typos)
