"""Normalized spelling variants of a title. Unlike the title keys, these preserve non-Latin scripts and fold accents."""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    create_map,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    try_element_at,
    when,
)

from fangrid.functions.titles import strip_parentheticals

GAME = "game"
OTHER_MEDIUM = "other"

# Maps accented letters in the Latin-1 and Latin Extended-A blocks to their ASCII base letters.
ACCENT_FOLDING_MAP = {
    letter: plain
    for letter in map(chr, range(0xE0, 0x180))
    if (plain := unicodedata.normalize("NFD", letter)[0]).isascii()
}

# Sequel numbers in order, starting at 2.
ROMAN_NUMERALS = ["ii", "iii", "iv", "v", "vi", "vii", "viii", "ix", "x"]

# Matches a suffix after a dash, such as an edition or author, or a trailing "series".
TITLE_SUFFIX_PATTERN = r"(?s) - .*|\s+series\s*$"


def medium(title: Column | str) -> Column:
    """Infer the medium from a title's parentheticals: `game`, `other`, or null if they contain no words."""
    lowered = lower(title)
    return when(lowered.rlike(r"\([^()]*\bgames?\b"), GAME).when(
        lowered.rlike(r"\([^()]*\p{L}"), OTHER_MEDIUM
    )


def _tokenize(text: Column) -> Column:
    roman_to_arabic = create_map(
        *(
            lit(item)
            for index, roman in enumerate(ROMAN_NUMERALS)
            for item in (roman, str(index + 2))
        )
    )
    words = array_remove(split(regexp_replace(text, r"[^\p{L}\p{Nd}]+", " "), " "), "")
    return transform(
        words, lambda word: coalesce(try_element_at(roman_to_arabic, word), word)
    )


def _concat_words(words: Column | str) -> Column:
    return array_join(words, "")


def _normalize_title(title_col: str) -> Column:
    return strip_parentheticals(
        translate(
            lower(title_col),
            "".join(ACCENT_FOLDING_MAP),
            "".join(ACCENT_FOLDING_MAP.values()),
        )
    )


def normalize_full_title(title_col: str) -> Column:
    """Return the `whole` variant from `with_spelling` without computing the other variants."""
    return _concat_words(_tokenize(_normalize_title(title_col)))


def with_spelling(df: DataFrame, title_col: str) -> DataFrame:
    """Add a `spelling` struct of title variants. Spaces are removed because they are often inconsistent.

    `whole` is the full title without parentheticals. For bilingual titles, `original` is the text before the `|`, and
    `core` is the text after it with suffixes removed. `series` is `core` without `subtitle` and `number`.
    """
    text, core, words, main_words = map(col, ("_text", "_core", "_words", "_lead"))
    tokenized_df = (
        df.withColumn("_text", _normalize_title(title_col))
        .withColumn(
            "_core",
            regexp_replace(substring_index(text, "|", -1), TITLE_SUFFIX_PATTERN, ""),
        )
        .withColumns(
            {
                "_words": _tokenize(core),
                "_lead": _tokenize(substring_index(core, ":", 1)),
            }
        )
    )
    longest_word = array_max(
        transform(main_words, lambda word: struct(length(word), word.alias("word")))
    )["word"]
    variants = {
        "whole": _concat_words(_tokenize(text)),
        "original": _concat_words(_tokenize(substring_index(text, "|", 1))),
        "core": _concat_words(words),
        "series": regexp_replace(_concat_words(main_words), r"\d+$", ""),
        "number": regexp_extract(_concat_words(main_words), r"\d+$", 0),
        "subtitle": _concat_words(F.slice(words, size(main_words) + 1, size(words))),
        "initials": _concat_words(transform(words, lambda word: left(word, lit(1)))),
        "keyword": longest_word,
        "words": array_distinct(words),
        "medium": medium(title_col),
    }
    return tokenized_df.select(
        *df.columns,
        struct(*(variant.alias(name) for name, variant in variants.items())).alias(
            "spelling"
        ),
    )


def aliases(spelling: Column) -> Column:
    """Return the variants used as search aliases. Each matches the title or its series with few false positives."""
    return array(
        *(spelling[variant] for variant in ("whole", "original", "core", "series"))
    )
