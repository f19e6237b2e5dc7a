"""Test matched controls, lagged correlations and link quality on synthetic data small enough to verify by hand."""

from datetime import datetime

from fangrid.plans import causes, link_quality
from fangrid.sources.schemas import TITLE_JUDGMENTS, WORKS_RAW
from tests.helpers import assert_same_rows, create_dataframe


def test_matches_nearest_control_and_breaks_ties_by_lowest_appid(spark):
    game_rows = [
        (1, "Vale: Dawn", "RPG, Indie", 50),
        (2, "Vale", None, 2**63 - 1),
        (3, "Vale: Dusk", "rpg", 50),
        (4, "Above", " RPG", 60),
        (5, "Below", "RPG", 40),
        (6, "Far", "RPG", 5),
        (7, "Too far to measure", "", -5),
        (8, "星", "RPG", 50),
    ]
    games_schema = (
        "appid bigint, name string, genre string, average_forever bigint, price_usd double, initialprice_usd double,"
        " rating double, estimated_revenue double"
    )
    games_df = create_dataframe(
        spark,
        [(*game, 5.0, 5.0, game[0] / 10, game[0] * 100.0) for game in game_rows],
        games_schema,
    )
    fandoms_schema = "fandom_name string, fic_count bigint, avg_word_count double, cached_count double"
    fandoms_df = create_dataframe(spark, [("Vale", 1)], fandoms_schema)
    matched_df = causes.matched_controls(games_df, fandoms_df)
    assert_same_rows(
        matched_df,
        [
            (1, "RPG", 3, 4, 10, 100.0, 400.0, 0.1, 0.4),
            (2, None, 1, 7, None, 200.0, 700.0, 0.2, 0.7),
            (3, "rpg", 0, None, None, 300.0, None, 0.3, None),
        ],
    )
    assert_same_rows(causes.control_differences(matched_df), [(2, -400.0, -0.4)])


def test_detects_one_week_lag_between_play_and_writing(spark):
    ccu_samples = (1, 5), (1, 5), (7, 15), (8, 30), (15, 20), (22, None)
    player_counts = [(1, datetime(2024, 1, day), ccu) for day, ccu in ccu_samples]
    tags_by_day = {
        "2024-01-08": "7",
        "2024-01-21": "7+7+8",
        "2024-01-22": "7+8",
        "2024-02-30": "7",
    }
    lags_df = causes.play_writing_lags(
        create_dataframe(spark, [(1, "Vale")], "appid bigint, fandom_name string"),
        create_dataframe(
            spark, player_counts, "appid bigint, fetched_at timestamp_ntz, ccu bigint"
        ),
        create_dataframe(
            spark,
            [
                (day, "en", "false", "true", "1", tags)
                for day, tags in tags_by_day.items()
            ],
            WORKS_RAW,
        ),
        create_dataframe(
            spark, [("7", "Vale"), ("8", "Vale")], "id string, name string"
        ),
        max_lag=1,
    )
    assert_same_rows(lags_df, [(-1, 1, 1, None), (0, 1, 2, -1.0), (1, 1, 3, 1.0)])


def test_evaluates_match_strategies_against_majority_vote_labels(spark):
    labels = [
        (1, "Vale", "same"),
        (2, "VALE (Movies)", "different"),
        (3, "Vale: Dawn", "same"),
        (4, "V", "same"),
    ]
    labels += [
        (5, "vale", "same"),
        (5, "vale", "same"),
        (6, "vale", "different"),
        (7, "Vale", "unsure"),
    ]
    judgments_df = create_dataframe(
        spark,
        [(judgment_id, 1, name, label) for judgment_id, name, label in labels],
        TITLE_JUDGMENTS,
    )
    labeled_pairs_df = link_quality.judged_pairs(
        create_dataframe(spark, [(1, "Vale")], "appid bigint, name string"),
        judgments_df,
    )
    assert_same_rows(
        link_quality.precision_and_recall(labeled_pairs_df),
        [
            ("exact", 1, 0, 2, 1, 1.0, 1 / 3),
            ("lower_case", 1, 0, 2, 1, 1.0, 1 / 3),
            ("normalized", 1, 1, 2, 0, 0.5, 1 / 3),
            ("normalized_non_empty", 1, 1, 2, 0, 0.5, 1 / 3),
            ("full_or_main", 2, 1, 1, 0, 2 / 3, 2 / 3),
        ],
    )
