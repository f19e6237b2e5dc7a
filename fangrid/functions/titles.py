"""Join keys for matching game titles to fandom names."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, substring_index, trim

# Matches a parenthetical such as "(Video Game)". An unclosed one is captured with the rest of its line, which
# preserves it and avoids rescanning the line from every subsequent opening parenthesis.
PARENTHETICAL_PATTERN = r"\(.*?\)|(\(.*)"

# Matches one or more characters other than lowercase ASCII letters and digits.
SEPARATOR_PATTERN = r"[^a-z0-9]+"

# Keys that identify no title: the empty key of a non-Latin name, and the archive's placeholder for redacted names.
PLACEHOLDER_KEYS = ("", "withheld")


def strip_parentheticals(text: Column) -> Column:
    return regexp_replace(text, PARENTHETICAL_PATTERN, "$1")


def title_key(title: Column | str) -> Column:
    """Normalize a title to lowercase ASCII words separated by single spaces, with parentheticals removed."""
    return trim(
        regexp_replace(strip_parentheticals(lower(title)), SEPARATOR_PATTERN, " ")
    )


def main_key(title: Column | str) -> Column:
    """Return the join key for the text before the first colon, which a series shares with its subtitled sequels."""
    return title_key(substring_index(title, ":", 1))


def is_video_game(name: Column | str) -> Column:
    """Check whether a fandom name is labelled as a video game."""
    return lower(name).contains("(video game")
