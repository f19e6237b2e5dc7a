"""A small, fully synthetic test dataset with dirty values, ties, duplicates and hot keys."""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta

from fangrid.sources.schemas import GAME_ANALYTICS, TAGS_RAW, WORKS_RAW, csv_header

SERIES = [
    "Star Forge",
    "Moon Keep",
    "Iron Vale",
    "Free Skies",
    "Quiet Hours",
    "Salt Harbor",
    "Ash",
    "Paper Lanterns",
]
TITLE_TEMPLATES = [
    "{}",
    "{} (Video Game)",
    "{} (Movies)",
    "{}: Origins",
    "{} Origins",
    "{}: Endgame™",
    " {} ",
    "{} II",
    "{}s",
    'The "{}", Again',
    "{} (a (b) c)",
    "{} (\nlive)",
    "({}: hidden)",
    "{} \\",
]
EDGE_CASE_TITLES = [
    "星の旅",
    "魔法学院 (Video Game)",
    "",
    "Withheld",
    "Café's 😀",
    "line\r\nbreak",
    "#1",
    ": subtitle only",
]
VALID_NUMBERS = [
    "100",
    " 100 ",
    "100.0",
    "1e2",
    "+.5",
    "7.",
    "-1",
    "-0",
    "0",
    "10000",
    "10001",
    "250000",
    "\t42\n",
]
INVALID_NUMBERS = [
    "1,204",
    "n/a",
    "12d",
    "NaN",
    "Infinity",
    "1e999",
    "0x10",
    "١٢",
    "",
    None,
]
VALID_OWNER_RANGES = [
    "0 .. 20,000",
    "20,000 .. 50,000",
    "5..9",
    "1,000,000 .. 2,000,000",
]
INVALID_OWNER_RANGES = ["unknown", "5 ..", " 5 .. 9", "5 .. 9\n", "5\t..\t9", ""]
INVALID_DATES = [
    "2019-02-30",
    "31/12/2018",
    "0000-01-01",
    "2020-1-5",
    "2020-01-05 ",
    "2020-01-05\n",
    "",
    None,
]
TAG_TYPES = (
    ["Fandom"] * 8
    + ["Character"] * 3
    + ["Relationship", "Freeform", "Freeform", "Rating", "fandom", None]
)
TAG_COUNT = 160


def _choose_with_edge_cases(
    rng: random.Random,
    typical_values: list,
    edge_cases: list,
    edge_case_rate: float = 0.15,
):
    return rng.choice(edge_cases if rng.random() < edge_case_rate else typical_values)


def _random_title(rng: random.Random) -> str:
    title = rng.choice(TITLE_TEMPLATES).format(rng.choice(SERIES))
    return _choose_with_edge_cases(rng, [title, title.upper()], EDGE_CASE_TITLES)


def _random_game_fields(rng: random.Random) -> list:
    """Generate values for the 14 analytics columns that follow appid."""
    price = _choose_with_edge_cases(
        rng, ["0", "499", "999", "1999"], ["free", "", " 999 ", "-5"]
    )
    publisher = rng.choice(
        ["Big House", "BIG HOUSE", "Big House ", "", "Éditions, Inc."]
    )
    play_stats = [rng.choice([0, 0, 5, 60, rng.randrange(2000)]) for _ in range(5)]
    reviews = rng.choice(
        [(0, 0), (80, 20), (4, 1), (9, 1), (rng.randrange(500), rng.randrange(100))]
    )
    owners = _choose_with_edge_cases(rng, VALID_OWNER_RANGES, INVALID_OWNER_RANGES)
    values = [
        _random_title(rng),
        "Studio",
        publisher,
        price,
        "1999",
        rng.choice([0, 25]),
        owners,
        *play_stats,
        *reviews,
    ]
    return [None if rng.random() < 0.01 else value for value in values]


def _random_tag(rng: random.Random, tag_id: int) -> tuple:
    if 100 <= tag_id < 140:
        merger_id = str(tag_id + 1)
    else:
        merger_overrides = {10: "10", 11: "12", 12: "13", 13: "11", 14: "12", 140: None}
        merger_id = merger_overrides.get(
            tag_id,
            _choose_with_edge_cases(
                rng, [None], [str(rng.randrange(TAG_COUNT)), "999", "07", ""], 0.25
            ),
        )
    tag_type = "Fandom" if tag_id < 4 else rng.choice(TAG_TYPES)
    name = (
        _random_title(rng)
        if tag_id < 4
        else _choose_with_edge_cases(rng, [_random_title(rng)], [None], 0.05)
    )
    return (
        str(tag_id),
        tag_type,
        name,
        rng.choice(["true", "false", None]),
        _choose_with_edge_cases(rng, VALID_NUMBERS, INVALID_NUMBERS),
        merger_id,
    )


def _random_work(rng: random.Random) -> tuple:
    creation_date = date(2021, 6, 1) + timedelta(
        rng.choice([0, 30, 61, rng.randrange(800)])
    )
    cluster_start = rng.randrange(0, TAG_COUNT, 16)
    tag_ids = [
        str(cluster_start + rng.randrange(16)) for _ in range(rng.choice([1, 2, 4, 7]))
    ]
    tag_ids += ["1"] * (rng.random() < 0.34) + _choose_with_edge_cases(
        rng, [[]], [[""], [" 7"], ["07"], ["500", "500"], ["x"]]
    )
    return (
        _choose_with_edge_cases(
            rng,
            [creation_date.isoformat()],
            [*INVALID_DATES, "0001-01-01", "1582-10-10"],
        ),
        rng.choice(["en", "en", "en", "EN", "en ", "ptBR", "", None]),
        rng.choice(["true", "false", None]),
        rng.choice(["true", "false", "TRUE", "yes", None]),
        _choose_with_edge_cases(
            rng, [*VALID_NUMBERS, str(rng.randrange(30_000))], INVALID_NUMBERS
        ),
        _choose_with_edge_cases(rng, ["+".join(tag_ids)], ["", "+", None], 0.03),
    )


def _random_catalog_record(rng: random.Random, appid: int) -> dict:
    record = dict(zip(GAME_ANALYTICS.names, [appid, *_random_game_fields(rng)]))
    record["appid"] = _choose_with_edge_cases(
        rng, [appid], [None, "", 0, "0", str(appid), f"00{appid}", "pack-7"], 0.3
    )
    record["tags"] = rng.choice([[], {"Café 😀": 3, 'say "hi"': None}])
    schema_mismatches = [
        {"price": 999},
        {"discount": "25"},
        {"ccu": 1.5},
        {"name": True},
        {"Name": "x", "a.b": [1, {}]},
    ]
    record.update(_choose_with_edge_cases(rng, [{}], schema_mismatches, 0.3))
    return {name: value for name, value in record.items() if rng.random() > 0.01}


def _random_payload(rng: random.Random) -> str | None:
    entries = {}
    for appid in rng.sample(range(1, 200), 14):
        key = _choose_with_edge_cases(
            rng, [str(appid)], [f"00{appid}", f"pack-{appid}"]
        )
        entries[key] = _choose_with_edge_cases(
            rng,
            [_random_catalog_record(rng, appid)],
            [None, [], "hidden", json.dumps({"appid": appid})],
            0.1,
        )
    text = json.dumps(
        entries, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    return _choose_with_edge_cases(
        rng,
        [text],
        [None, "", "[]", "{}", "null", "<html>", text[:-9], text + "x", text + text],
        0.35,
    )


def _random_judgment(rng: random.Random, judgment_id: int) -> tuple:
    label = _choose_with_edge_cases(
        rng, ["same", "different"], ["unsure", "SAME", "same ", None]
    )
    appid = rng.choice([1, 2, rng.randrange(170)])
    return (
        judgment_id,
        appid,
        _choose_with_edge_cases(rng, [_random_title(rng)], [None], 0.05),
        label,
        "judge",
        date(2024, 2, 1),
    )


def _to_csv_lines(rng: random.Random, rows: list[tuple], header: str) -> list[tuple]:
    lines = []
    for row in rows:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerow(
            value and " ".join(value.splitlines()) for value in row
        )
        line = buffer.getvalue().removesuffix("\r\n")
        lines.append(
            _choose_with_edge_cases(
                rng,
                [line],
                ["", " ", header, line + ",extra", line[:-4], '"' + line, line + '"'],
            )
        )
    return _to_line_records([header, *lines, *lines[:5]], "csv")


def _to_line_records(lines: list[str], extension: str) -> list[tuple]:
    return [
        (line_id, f"part-{3 * line_id // len(lines)}.{extension}", line)
        for line_id, line in enumerate(lines)
    ]


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    genres = ["Action", "Action, Casual", "Casual,Casual , action", " , ", "", None]
    game_tags = [
        [],
        None,
        [{"name": 'Café, "Life" 😀', "votes": 3}, {"name": None, "votes": None}],
    ]
    timestamps = [
        datetime(2024, 1, 1) + timedelta(hours=12 * step) for step in range(120)
    ]
    snapshot_keys = {
        (
            rng.choice([1, rng.randrange(1, 30), rng.randrange(140, 160)]),
            rng.choice(timestamps),
        )
        for _ in range(400)
    }
    tag_update_keys = {
        (rng.randrange(TAG_COUNT + 20), date(2024, rng.randrange(1, 4), 28))
        for _ in range(120)
    }
    attempts = [
        (page, attempt)
        for page in range(16)
        for attempt in (1, 2, 3)
        if rng.random() < 0.6
    ]
    records = [
        json.dumps(_random_catalog_record(rng, appid), ensure_ascii=appid % 2 == 0)
        for appid in range(1, 80)
    ]
    game_lines = [
        _choose_with_edge_cases(
            rng, [line], ["", "  ", "\t", "[]", "null", line[:-7], line + ","], 0.25
        )
        for line in records
    ]
    work_with_all_tags = (
        "2022-02-02",
        "en",
        "false",
        "true",
        "5",
        "+".join(map(str, range(TAG_COUNT))),
    )
    return {
        "games_raw": [
            (
                appid,
                *_random_game_fields(rng),
                "",
                "English",
                rng.choice(genres),
                rng.choice(game_tags),
            )
            for appid in range(1, 150)
        ],
        "tags_raw": [_random_tag(rng, tag_id) for tag_id in range(TAG_COUNT)],
        "works_raw": _with_duplicates(rng, [_random_work(rng) for _ in range(700)])
        + [work_with_all_tags],
        "tag_updates": _with_duplicates(
            rng,
            [
                (*_random_tag(rng, tag_id), day)
                for tag_id, day in sorted(tag_update_keys)
            ],
        ),
        "game_snapshots": _with_duplicates(
            rng,
            [
                (appid, fetched_at, *_random_game_fields(rng))
                for appid, fetched_at in sorted(snapshot_keys)
            ],
        ),
        "catalog_pages": _with_duplicates(
            rng,
            [
                (page, attempt, timestamps[page], _random_payload(rng))
                for page, attempt in attempts
            ],
        ),
        "game_lines": _to_line_records(game_lines + game_lines[:3], "jsonl"),
        "work_lines": _to_csv_lines(
            rng, [_random_work(rng) for _ in range(150)], csv_header(WORKS_RAW)
        ),
        "tag_lines": _to_csv_lines(
            rng,
            [_random_tag(rng, tag_id) for tag_id in range(80)],
            csv_header(TAGS_RAW),
        ),
        "title_judgments": _with_duplicates(
            rng, [_random_judgment(rng, judgment_id) for judgment_id in range(900)]
        ),
    }
