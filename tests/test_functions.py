"""Edge-case tests for column expressions. The malformed and adversarial strings here are synthetic test data."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import array, lit, map_values

from fangrid.functions import json_text, spellings
from fangrid.functions.games import parse_range_bounds, rating
from fangrid.functions.titles import main_key, title_key
from fangrid.functions.values import to_date, to_number
from fangrid.functions.works import distinct_tags, tag_tokens
from fangrid.plans.lines import parse_csv_lines, parse_json_lines
from fangrid.sources.files import text_schema
from tests.helpers import create_dataframe, spark_conf


def evaluate(spark, expression, texts):
    """Evaluate the expression on each input string (as column `x`) and return a dict of input to result."""
    return dict(
        create_dataframe(spark, [(text,) for text in texts], "x string")
        .select("x", expression)
        .collect()
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_parsing(spark, ansi):
    valid = {
        "1200.0": 1200,
        " 350 ": 350,
        "-1": -1,
        "1e3": 1000,
        "+.5": 0.5,
        "7.": 7,
        "\t4\n": 4,
        "1E-2": 0.01,
    }
    invalid = dict.fromkeys(
        [
            "1,204",
            "n/a",
            "12d",
            "1f",
            "NaN",
            "inf",
            "1e999",
            "0x1p3",
            "",
            ".",
            "1 2",
            "١",
            None,
        ]
    )
    with spark_conf(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, to_number("x"), valid | invalid) == valid | invalid


def test_date_parsing(spark):
    valid = {
        "2020-02-29": date(2020, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    invalid = dict.fromkeys(
        [
            "2019-02-29",
            "0000-01-01",
            "2020-1-5",
            "2020-01-05\n",
            "2020-01-05T00",
            "2020",
            "",
            None,
        ]
    )
    assert evaluate(spark, to_date("x"), valid | invalid) == valid | invalid


def test_title_keys(spark):
    expected = {
        "A (x) B (y)": "a b",
        "a (b (c) d)": "a d",
        "a(x)b": "ab",
        "a (b": "a b",
        "a (b\nc) d": "a b c d",
        "a (b $1\n(c) d": "a b 1 d",
        "(" * 200_000 + "slow": "slow",
        "Café's": "caf s",
        " Moon-Keep™\t2 ": "moon keep 2",
        "İzmir": "i zmir",
        "(All)": "",
        "星の旅": "",
        None: None,
    }
    assert evaluate(spark, title_key("x"), expected) == expected
    assert evaluate(spark, title_key(title_key("x")), expected) == expected


def test_main_keys(spark):
    expected = {
        "Iron Vale: Origins: Act 1": "iron vale",
        "Iron Vale": "iron vale",
        "(a: b)": "a",
        ": only": "",
    }
    assert evaluate(spark, main_key("x"), expected) == expected


def test_spellings_normalize_accents_numerals_translations_and_editions(spark):
    titles = [
        "Véla Forge II: Dusk",
        "星 | VelaForge 2: Dusk (Video Game)",
        "vela forge 2: dusk - Gold Edition (TV)",
    ]
    normalized = [
        row.spelling
        for row in spellings.with_spelling(
            create_dataframe(spark, zip(titles), "x string"), "x"
        ).collect()
    ]
    assert {(s.core, s.series, s.number, s.subtitle) for s in normalized} == {
        ("velaforge2dusk", "velaforge", "2", "dusk")
    }
    assert [s.medium for s in normalized] == [None, "game", "other"]


def test_owner_range_parsing(spark):
    expected = {
        "0 .. 20,000": [0, 20000],
        "5..9": [5, 9],
        "5 ..": [5, None],
        " 5 .. 9": [None, 9],
        "5 .. 9\n": [5, None],
        "unknown": [None, None],
    }
    assert evaluate(spark, array(*parse_range_bounds("x")), expected) == expected


def test_rating_is_null_without_valid_reviews_or_on_overflow(spark):
    reviews = create_dataframe(
        spark,
        [(4, 1), (0, 0), (1, -2), (None, 1), (2**63 - 1, 1)],
        "positive bigint, negative bigint",
    )
    assert [value for (value,) in reviews.select(rating()).collect()] == [
        0.8,
        None,
        None,
        None,
        None,
    ]


def test_tag_list_parsing(spark):
    assert evaluate(spark, tag_tokens("x"), ["1++2+", ""]) == {
        "1++2+": ["1", "", "2", ""],
        "": [""],
    }
    assert evaluate(spark, distinct_tags("x"), ["2+ 1++2+1", ""]) == {
        "2+ 1++2+1": ["2", " 1", "1"],
        "": [],
    }


def test_parse_object_requires_exactly_one_well_formed_object(spark):
    valid = [
        "{}",
        ' {"a": 1}\n',
        '{"a": 1, "a": 2}',
        '{"end": 0}',
        '{"a": "' + '\\"' * 50_000 + '"}',
    ]
    trailing_content = [
        '{"a":1} x',
        "{}{}",
        "{},{}",
        '{},{"end":0}]} x',
        '{}],"values":[{}',
        '{"a":1}}',
    ]
    nonstandard = [
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        '{"a":"x\ty"}',
        '{"a":"\\x"}',
        '{"a":1 /* */}',
    ]
    nonstandard += [
        "{1.5:2}",
        '{"a":01.5}',
        '{"a":1.5.5}',
        '{"a":1.}',
        '{"a":-.5}',
        '{"a":1e}',
    ]
    other_invalid = [
        '[{"a":1}]',
        "null",
        '"{}"',
        "",
        None,
        '{"a":{"b":}}',
        '{"a": "' + '\\"' * 50_000,
    ]
    parsed = evaluate(
        spark,
        json_text.parse_object("x").isNotNull(),
        valid + trailing_content + nonstandard + other_invalid,
    )
    assert [text for text, is_object in parsed.items() if is_object] == valid


def test_parse_object_keeps_first_value_of_duplicate_key(spark):
    text = '{"a": 1, "b": 2, "a": 3}'
    assert evaluate(spark, map_values(json_text.parse_object("x")), [text]) == {
        text: ["1", "2"]
    }


def test_json_values_as_text(spark):
    values = {
        "999": "999",
        "9.99": "9.99",
        "12345678.9": "12345678.9",
        "1e9": "1000000000.0",
        "-2e-5": "-0.00002",
    }
    values |= {
        '" E\\u00e9"': " Eé",
        "true": "true",
        "null": None,
        '[ "E", {} ]': '["E",{}]',
    }
    values |= {
        "19.90": "19.90",
        "1e400": "1e400",
        '[1.50,"#1.50,"]': '[1.50,"#1.50,"]',
        '"#1"': "#1",
    }
    expected = {f'{{"v": {value}}}': text for value, text in values.items()}
    assert (
        evaluate(
            spark,
            json_text.as_text(json_text.get_member(json_text.parse_object("x"), "v")),
            expected,
        )
        == expected
    )


def test_with_member_preserves_other_members(spark):
    record = {
        "appid": None,
        'k"\\': "'q\"\n😀",
        "nested": {"appid": 0, "'": [None, "{}", 1.5]},
        "big": 10**30,
        "": True,
    }
    text = json.dumps(record)
    update_expr = json_text.strip_type_markers(
        json_text.with_member(json_text.parse_object("x"), "appid", lit("7"))
    )
    updated_json = evaluate(spark, update_expr, [text])[text]
    assert json.loads(updated_json) == {**record, "appid": 7}
    assert "😀" in updated_json


def test_json_type_mismatch_nulls_only_the_affected_field(spark):
    values = [
        "25",
        '"25"',
        '"-007"',
        '" 25"',
        '"+5"',
        "2.0",
        "1e2",
        "true",
        "null",
        "[1]",
        str(2**63),
        '"pack-7"',
    ]
    lines = create_dataframe(
        spark,
        [(f'{{"ccu": {value}, "price": {value}, "name": "n"}}',) for value in values],
        "line string",
    )
    rows = parse_json_lines(lines).collect()
    assert {(row.status, row.name) for row in rows} == {("ok", "n")}
    assert [row.ccu for row in rows] == [25, 25, -7] + [None] * 9
    assert [row.price for row in rows] == ["25", "25", "-007", " 25", "+5"] + [
        None
    ] * 5 + [str(2**63), "pack-7"]


def test_csv_line_parsing(spark):
    valid = {
        "x, y ,z": ("x", " y ", "z"),
        '"x,1","say ""hi""",\\': ("x,1", 'say "hi"', "\\"),
        ',"",""""': (None, None, '"'),
        '"\\",",",","': ("\\", ",", ","),
    }
    malformed = dict.fromkeys(["x,y", "w,x,y,z", '"x,y,z', 'x"y,1,2', '"x" ,1,2', " "])
    expected = valid | malformed
    lines = create_dataframe(spark, zip([*expected, "", "a,b,c"]), "line string")
    rows = parse_csv_lines(lines, text_schema("abc")).collect()
    assert {
        row.line: (row.a, row.b, row.c) if row.status == "ok" else None for row in rows
    } == expected
