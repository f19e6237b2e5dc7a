"""Test that a work's identifying columns are shuffled once per work rather than once per tag."""

from fangrid.models.suggestions import suggest_fandoms
from fangrid.operators.lookup import LookupTable
from fangrid.sources.schemas import TAGS_RAW
from tests.helpers import assert_same_rows, create_dataframe


def test_large_tag_lookup_carries_only_row_id(spark, large_data_plans, monkeypatch):
    payload_types = []
    original_join_each = LookupTable.join_each

    def spy_join_each(table, df, keys, columns):
        payload_types.extend(dtype for _, dtype in df.select(*columns).dtypes)
        return original_join_each(table, df, keys, columns)

    monkeypatch.setattr(LookupTable, "join_each", spy_join_each)
    tags_df = create_dataframe(
        spark,
        [("f", "Fandom", "f"), ("c", "Character", "c"), ("new", "Character", "new")],
        TAGS_RAW,
    )
    expected = [("2024-01-01", "f+c", "test", "f")] * 2
    expected += [
        ("2020-01-01", "c", "unlabelled", "f"),
        ("someday", "f+new", "test", None),
    ]
    works = [
        ("2020-01-01", "f+c"),
        ("2024-01-01", "unknown"),
        *(row[:2] for row in expected),
    ]
    assert_same_rows(
        suggest_fandoms(
            create_dataframe(spark, works, "creation_date string, tags string"), tags_df
        ),
        expected,
    )
    assert payload_types == ["bigint"]
