import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fangrid.llm import odd_sketches, queries
from fangrid.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_groups,
)
from fangrid.settings import TILE_ITEMS
from tests.helpers import LARGE_DATA_CONF, assert_same_rows, spark_conf
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    create_texts_df,
    with_edge_case_ids,
    words,
)


def shingles(text: str | None) -> set[tuple]:
    tokens = words(text)
    return set(zip(tokens, tokens[1:], tokens[2:], tokens[3:])) or (
        {tuple(tokens)} if tokens else set()
    )


def brute_force_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    sets = [shingles(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (
            sets[a]
            and b not in groups[a]
            and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
        ):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    min_ids = [
        min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for group in groups
    ]
    return [
        (doc_id, len(shingle_set), min_id, doc_id == min_id)
        for (doc_id, _), shingle_set, min_id in zip(rows, sets, min_ids)
    ]


def make_numbered_words(count: int, prefix: str) -> str:
    return " ".join(f"{prefix}{number}" for number in range(count))


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_CONF | {TILE_ITEMS.key: "4"}], ids=["small", "large"]
)
def test_duplicate_groups_match_brute_force(spark, settings):
    rng = random.Random(0)
    short_text = generate_text(rng, 150)
    long_text = generate_text(rng, 3000)
    shared_prefix = generate_text(rng, 80)
    edit_chain = [generate_text(rng, 200)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 4))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *edit_chain,
        *(apply_random_edits(rng, short_text, rng.randint(1, 6)) for _ in range(70)),
        # Near the threshold and too long for an accurate sketch estimate, so some candidate pairs fail verification.
        *(apply_random_edits(rng, long_text, rng.randint(38, 52)) for _ in range(16)),
        *(
            f"{shared_prefix} {generate_text(rng, rng.randint(5, 40))}"
            for _ in range(20)
        ),
        *(make_numbered_words(count, "at") for count in (103, 83)),
        *(make_numbered_words(count, "below") for count in (103, 82)),
        *[short_text.upper()] * 30,
    ]
    rng.shuffle(texts)
    rows = [*with_edge_case_ids(texts), (None, short_text)]
    with spark_conf(spark, settings):
        assert_same_rows(
            find_duplicate_groups(create_texts_df(spark, rows), SimilarityConfig(4)),
            brute_force_duplicate_groups(rows),
        )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = random.Random(1)
    text = generate_text(rng, 100)
    long_text = make_numbered_words(200_000, "w")
    expected = [
        (1, text),
        (3, long_text),
        (5, None),
        (6, ""),
        (None, "alone"),
        (8, long_text[: len(long_text) // 2]),
    ]
    docs_df = create_texts_df(
        spark,
        [
            *expected,
            (1, text),
            (2, apply_random_edits(rng, text, 1)),
            (4, long_text + " more"),
            (None, text),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_texts_df(spark, [])).collect() == []


@pytest.mark.parametrize("size", [9, 180, 990, 1080, 9000])
def test_sketch_filter_accepts_pairs_at_threshold_and_rejects_dissimilar_pairs(size):
    def is_candidate(trial: int, shared: int, only_a: int, only_b: int) -> bool:
        shared_text = make_numbered_words(shared, f"{trial}c")
        pair = [
            f"{shared_text} {make_numbered_words(only_a, f'{trial}a')}",
            f"{shared_text} {make_numbered_words(only_b, f'{trial}b')}",
        ]
        hashes, offsets = odd_sketches.compute_shingle_sets(pa.array(pair), 1)
        sketches = odd_sketches.odd_sketches(hashes, offsets)
        sizes = np.diff(offsets)
        distances = odd_sketches.hamming_distance(sketches[:1], sketches[1:])
        return odd_sketches.may_be_similar(distances, sizes[:1], sizes[1:], 80)[0]

    ninth = size // 9
    assert all(
        is_candidate(trial, 8 * ninth, ninth, ninth)
        and is_candidate(trial, 8 * ninth, 0, 2 * ninth)
        for trial in range(20)
    )
    assert not any(
        is_candidate(trial, 6 * ninth, 3 * ninth, 3 * ninth) for trial in range(20)
    )


def test_query_matches_brute_force_on_sample_dataset(spark, datasets):
    docs = pq.read_table(f"{datasets['sf0.001']}/documents.parquet").to_pylist()
    expected = brute_force_duplicate_groups(
        [(row["doc_id"], row["text"]) for row in docs]
    )
    assert not all(is_canonical for *_, is_canonical in expected)
    assert_same_rows(queries.near_duplicates(spark, datasets["sf0.001"]), expected)
