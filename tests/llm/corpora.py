"""Small, fully synthetic text corpora for tests."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import create_dataframe

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

SYLLABLES = {
    "north": "sk vor hel dag rin ulf bj tor sv ein".split(),
    "south": "la mi ció ña pe ro do zu gua tí".split(),
    "east": "ка ро ми да то же ну ли ст вы".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "É é İ\x00😀",
    "a b c",
    "\x1c x  y\n",
]

# Column names that the operators use internally.
CLASHING_NAMES = (
    "node row count size score rank first component tile shard cell name draw unit verdict found ids kept target taken "
    "place bucket parts passages license folder parent_id turn level hash query_id neighbors new_text document"
).split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split(" ")
    for i in rng.sample(range(len(tokens)), num_edits):
        tokens[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with the operators' internal columns."""
    df = create_dataframe(spark, rows, schema)
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CLASHING_NAMES
            if name not in df.columns
        ),
    )


def create_texts_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def with_edge_case_ids(texts: Sequence[str | None]) -> list[tuple]:
    """Assign sequential IDs, then append a duplicate row, a duplicate ID with different text, and a null ID."""
    rows = list(enumerate(texts))
    return [
        *rows,
        rows[-1],
        (0, "a second text under the first id"),
        (None, "a text without an id"),
    ]
