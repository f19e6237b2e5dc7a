"""Judgments are joined to pairs on the normalized full title, without computing other spelling variants."""

from fangrid.models.title_matching import _label_from_judgments
from tests.helpers import assert_same_rows, create_dataframe


def test_labels_pairs_without_materializing_spelling_variants(spark, stored_tables):
    # Synthetic judgments, including three for the same pair with different spellings of the title.
    judgments = [
        ("Émber Forge II (2016)", "a", True),
        ("ember-forge 2", "a", True),
        ("EMBER FORGE 2", "a", False),
        ("Ember Forge 2", "b", False),
        ("Withheld", "a", True),
        (None, "a", True),
    ]
    expected = [
        ("emberforge2", "a", 1),
        ("emberforge2", "b", 0),
        ("emberforge2", "c", None),
        ("withheld", "a", None),
    ]
    pairs = create_dataframe(spark, expected, "title string, fandom_name string")
    labeled_pairs = _label_from_judgments(
        pairs,
        create_dataframe(
            spark, judgments, "name string, fandom_name string, is_same boolean"
        ),
    )
    assert_same_rows(labeled_pairs.select("title", "fandom_name", "label"), expected)
    assert not [table for table in stored_tables if "spelling" in table.columns]
