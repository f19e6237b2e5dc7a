import random
from collections import defaultdict

import pytest

from fangrid.llm import mixing
from fangrid.llm.apportionment import apportion_sainte_lague
from fangrid.llm.mixing import Recipe
from tests.helpers import assert_same_rows, create_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, table, words

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def reference_apportionment(votes: list[int], total_seats: int) -> list[int]:
    seats = [0] * len(votes)
    for _ in range(total_seats):
        seats[
            max(
                range(len(votes)),
                key=lambda party: votes[party] / (2 * seats[party] + 1),
            )
        ] += 1
    return seats


def reference_capped_targets(sizes: dict, weights: dict, volume: float) -> dict:
    capped = {}
    while True:
        remaining_budget = volume * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(weights[source] for source in sizes.keys() - capped)
        targets = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes.keys() - capped
        }
        newly_capped = {
            source: 2.0 * sizes[source]
            for source, target in targets.items()
            if target > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def test_apportionment_matches_sequential_reference(spark):
    rng = random.Random(0)
    houses = [
        ([53, 24, 23], 7),
        ([5, 5, 5, 15], 5),
        ([9], 4),
        ([3, 1], 0),
        ([1000, *[1] * 30], 400),
    ]
    houses += [
        ([rng.randint(1, 500) for _ in range(rng.randint(2, 12))], rng.randint(1, 300))
        for _ in range(30)
    ]
    rows = [
        (house, party, votes[party], sum(votes), len(votes), total_seats, seats)
        for house, (votes, total_seats) in enumerate(houses)
        for party, seats in enumerate(reference_apportionment(votes, total_seats))
    ]
    parties_df = create_dataframe(
        spark,
        rows,
        "house int, party int, votes int, house_votes int, house_parties int, house_seats int",
    )
    assert_same_rows(apportion_sainte_lague(parties_df, ["house"], "party"), rows)


def test_sources_meet_targets_in_full_blocks_regardless_of_row_order(spark):
    rng = random.Random(1)
    sources = ["", "B", "a", "hot", "silent", "é", "😀", None]
    rows = [
        (
            doc_id,
            "w " * rng.randint(1, 120),
            rng.choice(sources[:3] + sources[5:] + ["hot"] * 12),
        )
        for doc_id in range(900)
    ]
    rows += [(1000, text, "a") for text in EDGE_CASE_TEXTS] + [
        (1001, None, "silent"),
        (None, "long " * 20_000, "B"),
        rows[0],
    ]
    recipe = Recipe(weights=(3, 1, 2), volume=1.5, block_words=8, shard_words=20_000)
    mixed_df = mixing.mix(table(spark, rows, DOCS_SCHEMA), recipe)
    result = mixed_df.collect()
    assert_same_rows(
        [row[:2] for row in result],
        [(doc_id, len(words(text))) for doc_id, text, _ in rows],
    )

    sizes = {
        name: sum(len(words(text)) for _, text, source in rows if source == name)
        for name in sources
    }
    targets = reference_capped_targets(sizes, dict(zip(sources, (3, 1, 2) * 3)), 1.5)
    for row in result:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
    for name in sources:
        assert (
            abs(sum(row.taken for row in result if row.source == name) - targets[name])
            <= recipe.block_words
        )
    assert len({row.shard for row in result if row.source == "hot"}) == 4

    blocks = defaultdict(list)
    for span in mixing.get_block_spans(mixed_df, recipe).collect():
        blocks[span.source, span.shard, span.block] += range(
            span.place, span.place + span.end - span.start
        )
    assert sum(map(len, blocks.values())) == sum(row.taken for row in result)
    for (name, *_), offsets in blocks.items():
        assert sorted(offsets) == list(range(8)) or targets[name] == 2 * sizes[name]
    assert_same_rows(
        mixing.mix(table(spark, rows[::-1], DOCS_SCHEMA).repartition(3), recipe), result
    )


def test_mix_repeats_and_truncates_documents(spark):
    rows = [(1, " a b\tc ", "twice")] * 2 + [
        (2, "one  two\nthree four", None),
        (3, "x " * 4, "unlisted"),
    ]
    recipe = Recipe(weights={"twice": 100, None: 1}, block_words=1)
    sampled_df = mixing.take(
        table(spark, [*rows, (4, None, "twice")], DOCS_SCHEMA), recipe
    )
    sampled_df = sampled_df.select("document.doc_id", "epoch", "text")
    assert_same_rows(
        sampled_df, [*[(1, 0, " a b\tc "), (1, 1, " a b\tc ")] * 2, (2, 0, "one  two")]
    )


def test_empty_input_returns_empty_mix(spark):
    assert (
        mixing.take(table(spark, [], DOCS_SCHEMA), Recipe(weights=(1,))).collect() == []
    )


def test_recipe_rejects_negative_weights():
    with pytest.raises(ValueError, match="weights"):
        Recipe(weights=(1, -1))
