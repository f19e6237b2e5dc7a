"""Tests for the main analysis, using a synthetic catalog small enough to verify by hand."""

import pytest

from fangrid.plans import breakdowns, grid, linking, statistics
from fangrid.plans.cleaning import clean_games, clean_tags, clean_works
from fangrid.plans.fandoms import fandom_stats
from fangrid.sources.schemas import GAME_ANALYTICS, TAGS_RAW, WORKS_RAW
from tests.helpers import assert_same_rows, create_dataframe

# appid, name, developer, price, owners, average and median playtime, concurrent users, positive and negative reviews
GAMES = [
    (1, "Star Forge", "A", "2000", "20,000 .. 50,000", 900, 600, 30, 90, 10),
    (2, "Moon-Keep™ (2016)", "B", "1000", "0 .. 20,000", 100, 50, 10, 80, 20),
    (3, "Iron Vale: Origins", "C", "3000", "0 .. 20,000", 900, 600, 90, 50, 50),
    (4, "Free Skies", "D", "0", "1,000,000 .. 2,000,000", 30, 20, 500, 95, 5),
    (5, "Quiet Hours", "E", "500", "unknown", 600, 300, 1, 0, 0),
    (6, "星の旅", "F", "1500", "0 .. 20,000", 70, 40, 7, 10, 90),
    (7, "Moon Keep", None, "100", "0 .. 20,000", 1, 1, 1, 1, 1),
]
TAGS = [
    ("10", "Fandom", "Star Forge (Video Game)", "3"),
    ("11", "Fandom", "Moon Keep", "2"),
    ("12", "Fandom", "Iron Vale", "1"),
    ("13", "Fandom", "Free Skies", "1"),
    ("14", "Fandom", "Quiet Hours", "1"),
    ("15", "Fandom", "魔法学院", "1"),
    ("16", "Character", "Star Forge", "1"),
    ("17", "Fandom", None, "1"),
    ("18", "Fandom", "Star Forge (Movies)", "1"),
]
WORKS = [
    ("1000", "10+11+16"),
    ("3000", "10+13"),
    ("20000", "10+12+99"),
    ("10000", "11+14"),
    ("500", "15+17+18"),
    (None, "10"),
    ("700", None),
]


@pytest.fixture
def games(spark):
    rows = [
        (
            appid,
            name,
            developer,
            "P",
            price,
            price,
            0,
            owners,
            average,
            0,
            median,
            0,
            *rest,
        )
        for appid, name, developer, price, owners, average, median, *rest in GAMES
    ]
    return clean_games(create_dataframe(spark, rows, GAME_ANALYTICS))


@pytest.fixture
def fandoms(spark):
    works = create_dataframe(
        spark,
        [("2020-01-01", "en", "false", "true", *work) for work in WORKS],
        WORKS_RAW,
    )
    tags = create_dataframe(
        spark, [(*tag[:3], "true", tag[3], None) for tag in TAGS], TAGS_RAW
    )
    return fandom_stats(clean_works(works), clean_tags(tags))


def test_cached_count_is_multiplied_by_tag_usage_count(fandoms):
    assert_same_rows(
        fandoms.filter("fic_count = 3"), [("Star Forge (Video Game)", 3, 8000.0, 9.0)]
    )


@pytest.mark.parametrize("exact", [True, False])
def test_engagement_scores_grid_cells_and_revenue(games, fandoms, exact):
    analysis = grid.joined_analysis(games, fandoms, exact)
    assert len(analysis.columns) == 39
    assert_same_rows(
        analysis.select("appid", *grid.RATIOS, grid.SCORE, grid.CELL),
        [
            (1, 300, 200, 10, 3, "11"),
            (2, 50, 25, 5, 0, "00"),
            (4, 30, 20, 500, 1, "10"),
            (5, 600, 300, 1, 2, "01"),
            (6, 70, 40, 7, 0, "00"),
        ],
    )
    assert list(map(tuple, grid.revenue_by_bucket(analysis, exact).collect())) == [
        ("00", 100_000, 150_000, 125_000, 100_000, 2),
        ("01", None, None, None, None, 1),
        ("11", 700_000, 700_000, 700_000, 700_000, 1),
    ]


def test_matching_options(games, fandoms):
    def get_matched_appids(**options):
        return {
            row.appid
            for row in grid.joined_analysis(games, fandoms, **options).collect()
        }

    assert get_matched_appids(drop_empty_keys=True) == {1, 2, 4, 5}
    assert get_matched_appids(by_main_title=True) == {1, 2, 3, 4, 5}


def test_game_in_series_with_multiple_fandoms_is_counted_once(spark):
    names = ["Vale", "Vale: Dawn", "Vale: Dusk", "Vale: Noon", "Other"]
    schema = "appid bigint, name string, " + ", ".join(
        f"{name} double" for name in grid.REPORT_INPUTS[2:]
    )
    games = create_dataframe(
        spark,
        [(appid, name, *[float(appid)] * 6) for appid, name in enumerate(names)],
        schema,
    )
    fic_counts = [
        ("Vale: Dawn", 1),
        ("Vale: Rain", 9),
        ("Vale: Mist", 9),
        ("Vale (Video Game)", 4),
    ]
    fandoms = create_dataframe(
        spark,
        fic_counts,
        "fandom_name string, fic_count bigint, avg_word_count double, cached_count double",
    )
    analysis = grid.joined_analysis(games, fandoms, by_main_title=True)
    assert_same_rows(
        analysis.select("name", "fandom_name"),
        zip(names, ["Vale (Video Game)", "Vale: Dawn", *["Vale: Mist"] * 2]),
    )
    links = linking.link_main_titles(games, fandoms).collect()
    total_games = sum(cell.game_count for cell in grid.grid_report(analysis).collect())
    assert total_games == len({link.appid for link in links}) == 4 and len(links) == 16


def test_breakdowns_by_genre_publisher_and_volume(spark, games, fandoms):
    analysis = grid.joined_analysis(games, fandoms)
    genres = create_dataframe(
        spark,
        zip((1, 2, 4, 5, 6), ("RPG, Indie", "RPG", None, "", "RPG")),
        "appid bigint, genre string",
    )
    assert_same_rows(
        breakdowns.genre_grid(analysis, genres),
        [
            ("RPG", "00", 2, 2 / 3, 125_000.0),
            ("RPG", "11", 1, 1 / 3, 700_000.0),
            ("Indie", "11", 1, 1.0, 700_000.0),
            (None, "10", 1, 0.5, None),
            (None, "01", 1, 0.5, None),
        ],
    )
    assert_same_rows(
        breakdowns.publisher_portfolio(games, fandoms),
        [("p", 6, 1_250_000.0, 325 / 500, 1, 4, 7)],
    )
    assert_same_rows(
        breakdowns.fan_volume_deciles(analysis),
        [
            (1, 1, 1, 1, 0.0, None, None),
            (4, 1, 2, 2, 0.0, 1e5, 1e5),
            (7, 1, 3, 3, 1.0, 7e5, 7e5),
        ],
    )


@pytest.mark.parametrize(
    "points, has_coefficients",
    [
        ([(n, n / 9, n * n, 5.0 * n) for n in range(1, 4)], False),
        ([(n, 0.5, n * n, 5.0 * n) for n in range(1, 9)], False),
        ([(n, n / 9, n * n - 1, 5.0 * n) for n in range(1, 9)], False),
        ([(n, n / 9, n % 3, 5.0) for n in range(1, 9)], True),
    ],
    ids=["too few games", "constant term", "collinear terms", "constant revenue"],
)
def test_regression_with_rank_deficient_inputs_or_constant_target(
    spark, points, has_coefficients
):
    schema = (
        "fic_count bigint, rating double, average_forever bigint, estimated_revenue double, price_usd double,"
        " name_norm string"
    )
    fit = statistics.revenue_regression(
        create_dataframe(spark, [(*point, 1.0, "x") for point in points], schema)
    ).collect()
    assert [(row.coefficient is not None, row.r_squared) for row in fit] == [
        (has_coefficients, None)
    ] * 4
