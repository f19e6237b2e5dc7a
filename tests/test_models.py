"""Tests for the models: scored rows, held-out performance and data leakage."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from fangrid.models.classifier import held_out_auc
from fangrid.models.segments import game_segments
from fangrid.models.suggestions import hit_rate
from fangrid.models.themes import fandom_themes
from fangrid.models.title_matching import score_title_pairs
from fangrid.models.top_rated import top_rated_probabilities
from fangrid.plans.cleaning import clean_games
from fangrid.plans.link_quality import judged_pairs
from fangrid.queries import predictions
from fangrid.queries.dataset import Dataset
from fangrid.sources.schemas import TAGS_RAW
from tests.helpers import assert_same_rows, create_dataframe, query_reference_rows


@pytest.fixture(params=["sf0.01", "awkward", "empty"])
def dataset(request):
    return request.param


def assert_probabilities(scored):
    assert (
        scored.filter("probability IS NULL OR probability NOT BETWEEN 0 AND 1").count()
        == 0
    )


def test_top_rated_classifier(spark, datasets, dataset):
    scored = predictions.top_rated_classifier(spark, datasets[dataset])
    split = "CASE WHEN rating IS NULL THEN 'unrated' WHEN appid % 3 = 0 THEN 'test' ELSE 'train' END"
    expected = query_reference_rows(
        datasets[dataset], "clean_games", f"appid, {split}, (rating > 0.8::DOUBLE)::INT"
    )
    assert_same_rows(scored.drop("probability"), expected)
    assert_probabilities(scored)
    assert dataset != "sf0.01" or held_out_auc(scored) >= 0.8


def test_held_out_reviews_do_not_leak_into_predictions(spark, datasets):
    raw = Dataset(spark, datasets["sf0.01"]).raw_games
    modified = raw.withColumn(
        "positive", col("positive") * when(col("appid") % 3 == 0, 0).otherwise(1)
    )
    before, after = (
        top_rated_probabilities(clean_games(games, keep=["genre"]))
        for games in (raw, modified)
    )
    assert_same_rows(
        before.select("appid", "probability"), after.select("appid", "probability")
    )


def test_models_handle_overflowing_owners_range(spark, datasets):
    owners = when(col("appid") % 10 == 1, "0 .. " + "9" * 400).otherwise(col("owners"))
    games = clean_games(
        Dataset(spark, datasets["awkward"]).raw_games.withColumn("owners", owners),
        keep=["genre"],
    )
    assert_probabilities(top_rated_probabilities(games))
    assert np.isfinite([row.distance for row in game_segments(games).collect()]).all()


def test_long_work_classifier(spark, datasets, dataset):
    scored = predictions.long_work_classifier(spark, datasets[dataset])
    split = "CASE WHEN year(created_on) < 2023 THEN 'train' WHEN created_on NOTNULL THEN 'test' END"
    columns = f"creation_date, language, complete, tags, {split}, (words > 10000)::INT"
    works = query_reference_rows(datasets[dataset], "typed_works", columns)
    assert_same_rows(
        scored.drop("probability"), [work for work in works if None not in work[-2:]]
    )
    assert_probabilities(scored)
    features = ["language", "complete", "tags"]
    assert (
        scored.select(*features, "probability").distinct().count()
        == scored.select(features).distinct().count()
    )
    assert dataset != "sf0.01" or held_out_auc(scored) >= 0.8


def test_game_segments(spark, datasets, dataset):
    games = query_reference_rows(
        datasets[dataset],
        "clean_games",
        "appid, price_usd, owners_mid, average_forever, ccu, rating",
    )
    games = sorted(
        game
        for game in games
        if all(value is not None and value >= 0 for value in game[1:])
    )
    rows = sorted(predictions.game_segments(spark, datasets[dataset]).collect())
    assert [row.appid for row in rows] == [game[0] for game in games]
    if not games:
        return
    points = np.array([[*np.log1p(game[1:5]), game[5]] for game in games])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([row.segment for row in rows])
    assert list(dict.fromkeys(segments)) == list(range(6))
    distances = np.linalg.norm(
        points[:, None] - [points[segments == k].mean(axis=0) for k in range(6)], axis=2
    )
    assigned_distances = distances[np.arange(len(rows)), segments]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances.tolist())
    assert (
        np.mean(assigned_distances**2) <= 2.4
        and np.mean(distances.argmin(axis=1) == segments) >= 0.95
    )


def test_identical_games_form_a_single_segment(spark):
    schema = "appid bigint, price_usd double, owners_mid double, average_forever bigint, ccu bigint, rating double"
    games = create_dataframe(
        spark, [(appid, 0.1, 0.7, 3, 3, 0.3) for appid in range(3)], schema
    )
    assert_same_rows(game_segments(games), [(appid, 0, 0.0) for appid in range(3)])


def test_suggest_fandom(spark, datasets, dataset, either_plan):
    work_rows = query_reference_rows(
        datasets[dataset],
        "typed_works",
        "work, creation_date, tags, year(created_on) < 2023",
    )
    works = {row[0]: row[1:] for row in work_rows}
    feature_tags = defaultdict(set)
    fandoms = defaultdict(set)
    for work, token, tag_type, name in query_reference_rows(
        datasets[dataset], "work_tags", "work, token, type, name"
    ):
        if tag_type in ("Character", "Relationship"):
            feature_tags[work].add(token)
        elif tag_type == "Fandom" and name is not None:
            fandoms[work].add(token)
    train_works = {work for work in feature_tags if works[work][2] and fandoms[work]}
    train_tags = {tag for work in train_works for tag in feature_tags[work]}
    expected = [
        (
            *works[work][:2],
            "test" if fandoms[work] else "unlabelled",
            bool(feature_tags[work] & train_tags),
        )
        for work in feature_tags.keys() - train_works
    ]
    suggestions = predictions.suggest_fandom(spark, datasets[dataset])
    rows = suggestions.collect()
    assert suggestions.columns == ["creation_date", "tags", "split", "suggested_id"]
    assert_same_rows(
        [(*row[:3], row.suggested_id is not None) for row in rows], expected
    )
    assert {row.suggested_id for row in rows} <= {
        None,
        *(tag for work in train_works for tag in fandoms[work]),
    }
    assert dataset != "sf0.01" or hit_rate(suggestions) >= 0.85


def test_recovers_ground_truth_themes_from_synthetic_works(spark):
    rng = random.Random(3)
    themes = {
        theme: [f"{theme}{i}" for i in range(4)] for theme in ("cozy", "grim", "epic")
    }
    theme_mixtures = {"bakery": ["cozy"] * 4 + ["epic"], "dungeon": ["grim", "epic"]}
    tags = [(tag, "Freeform", tag) for group in themes.values() for tag in group] + [
        (f, "Fandom", f) for f in theme_mixtures
    ]
    works = []
    for fandom in list(theme_mixtures) * 300:
        noise_tags = [rng.choice(tags[:12])[0]] * (rng.random() < 0.1)
        works.append(
            (
                "+".join(
                    [
                        fandom,
                        *rng.sample(themes[rng.choice(theme_mixtures[fandom])], 3),
                        *noise_tags,
                    ]
                ),
            )
        )
    rows = fandom_themes(
        create_dataframe(spark, works, "tags string"),
        create_dataframe(spark, tags, TAGS_RAW),
    ).collect()
    assert all(
        {tag[:4] for tag in row.theme_label.split(" / ")} == {row.theme_id[:4]}
        for row in rows
    )
    assert len({row.theme_id for row in rows}) == 3
    for row in rows:
        mixture = theme_mixtures[row.fandom_id]
        assert row.theme_share == pytest.approx(
            mixture.count(row.theme_id[:4]) / len(mixture), abs=0.08
        )


def test_rare_theme_is_detected_and_includes_single_use_tag(spark):
    works = ["big+a1+a2", "big+a2+a3", "big+b1+b2"] * 1000 + [
        "niche+r1+r2",
        "niche+r1+r2+once",
        "niche+r1+r2",
    ]
    tags = [(tag, "Freeform", tag) for tag in "a1 a2 a3 b1 b2 r1 r2 once".split()]
    tags += [(fandom, "Fandom", fandom) for fandom in ("big", "niche")]
    theme_mixtures = fandom_themes(
        create_dataframe(spark, zip(works), "tags string"),
        create_dataframe(spark, tags, TAGS_RAW),
    )
    assert_same_rows(
        theme_mixtures.filter("fandom_id = 'niche'"),
        [("niche", "niche", "r1", "r1 / r2 / once", 7, 1.0)],
    )


def test_themes_cover_all_freeform_tag_uses(spark, datasets, dataset):
    freeform_tags = defaultdict(set)
    work_fandoms = set()
    for work, token, tag_type, name in query_reference_rows(
        datasets[dataset], "work_tags", "work, token, type, name"
    ):
        if tag_type == "Freeform":
            freeform_tags[work].add(token)
        elif tag_type == "Fandom" and name is not None:
            work_fandoms.add((work, token))
    tag_uses = Counter(
        fandom for work, fandom in work_fandoms for _ in freeform_tags[work]
    )
    sums = (
        predictions.tag_themes(spark, datasets[dataset])
        .groupBy("fandom_id")
        .sum("tag_uses", "theme_share")
    )
    assert_same_rows(sums, [(fandom, count, 1.0) for fandom, count in tag_uses.items()])
    assert bool(tag_uses) == (dataset != "empty")


def test_title_match_model(spark, datasets, dataset):
    data = Dataset(spark, datasets[dataset])
    best_matches = predictions.title_match_model(spark, datasets[dataset])
    assert_probabilities(best_matches)
    assert best_matches.count() == best_matches.select("appid").distinct().count()
    if dataset == "sf0.01":
        pairs = score_title_pairs(data.games, data.works, data.raw_tags)
        assert held_out_auc(pairs.replace("equal titles", "test", "split")) >= 0.9


@pytest.mark.parametrize("labels", ["mergers", "judges"])
def test_title_model_auc_on_held_out_pairs_with_different_titles(
    spark, datasets, labels
):
    data = Dataset(spark, datasets["sf0.1"])
    labeled_pairs = (
        judged_pairs(data.games, data.table("title_judgments"))
        if labels == "judges"
        else None
    )
    assert (
        held_out_auc(
            score_title_pairs(data.games, data.works, data.raw_tags, labeled_pairs)
        )
        >= 0.9
    )


def test_judged_title_matches_returns_one_fandom_per_game(spark, datasets):
    best_matches = predictions.judged_title_matches(spark, datasets["awkward"])
    assert_probabilities(best_matches)
    assert 0 < best_matches.count() == best_matches.select("appid").distinct().count()


def test_title_match_model_generalizes_to_unlabeled_titles(spark, datasets):
    data = Dataset(spark, datasets["sf0.01"])
    # Synthetic titles: a translation, a spelling variant, a film of the same name, sequels, an abbreviation and two typos.
    names = {
        "translated": "星の炉 | Quorvantine Forge II (Video Game)",
        "respelt": "Quorvantíne Forge 2 - Gold Edition (Video Games)",
        "film": "Quorvantine Forge II (Movies)",
        "sequel": "Quorvantine Forge 5",
        "famous sequel": "Quorvantine Forge 3 (Video Game)",
        "short": "QF2 (Video Game)",
    }
    typos = {
        "the drifting kaliluvin": "The Drefting Kaliluvin",
        "arena of maladarok": "Arena of Maladarook (Video Game)",
    }
    new_tags = [(tag, "Fandom", name) for tag, name in (names | typos).items()]
    tags = data.raw_tags.union(create_dataframe(spark, new_tags, TAGS_RAW))
    new_games = create_dataframe(
        spark,
        enumerate(["Quorvantine Forge II", *typos], -3),
        "appid bigint, name string",
    )
    works = data.works.select("tags").union(
        create_dataframe(spark, [("sequel+famous sequel",)] * 300, "tags string")
    )
    pairs = score_title_pairs(
        data.games.select("appid", "name").union(new_games), works, tags
    ).collect()
    assert {(title.replace(" ", ""), title) for title in typos} <= {
        (pair.title, pair.fandom_id) for pair in pairs
    }
    scores = {
        pair.fandom_id: pair.probability
        for pair in pairs
        if pair.title == "quorvantineforge2"
    }
    assert scores.keys() == names.keys()
    match_scores = [scores.pop(tag) for tag in ("translated", "respelt", "short")]
    assert min(match_scores) > 0.5 > max(scores.values())
