"""All messages in these tests are synthetic."""

import random

import pytest

from fangrid.llm.quotations import format_chat_turn, link_conversations
from fangrid.llm.quote_levels import parse
from fangrid.settings import SLICE_ROWS
from tests.helpers import assert_same_rows, create_dataframe, spark_conf
from tests.llm.corpora import table

MESSAGES_SCHEMA = "message_id bigint, sent int, role string, text string"


def test_parse_preserves_rewrapped_quote_levels_and_drops_attributions():
    lines = [
        "On Monday, Kim wrote:",
        "> Ana wrote:",
        ">> WHERE is the",
        "> > key?",
        "> No idea.",
        "",
        "Here, a > b.",
    ]
    unquoted_text, passages = parse("\r\n".join(lines))
    assert unquoted_text == "Here, a > b."
    assert [passage.level for passage in passages] == [2, 1, 0]
    assert passages[0].hash == parse("Where is the key?")[1][0].hash
    assert parse("She wrote:\nnothing")[0] == "She wrote:\nnothing"


def test_reconstructs_conversations_from_quotations(spark):
    long_text = " ".join(f"Sentence {number}." for number in range(20_000))
    messages = [
        (9, 1, "user", "Where is the key? I looked everywhere. Thanks."),
        (
            8,
            2,
            "assistant",
            "> Where is the\n> key?\nUnder the mat.\n> I looked everywhere.\nNot there. Thanks.",
        ),
        (
            8,
            2,
            "assistant",
            "> Where is the\n> key?\nUnder the mat.\n> I looked everywhere.\nNot there. Thanks.",
        ),
        (
            7,
            3,
            "user",
            "Found it!\n\nSam wrote:\n> Under the mat.\n> > Where is the key?",
        ),
        (6, 3, None, "> I looked everywhere. Thanks.\nMe too."),
        (6, 4, "user", "A later row under a used id."),
        (5, 5, "user", "> A message that was lost.\n> > Found it!\nGood."),
        (20, 0, "user", "> Under the mat.\nToo early to be a reply."),
        (
            21,
            9,
            "user",
            "> Thanks. The rest is from some book that nobody here wrote.\nNice.",
        ),
        (22, None, None, None),
        (30, 6, "user", long_text),
        (31, 7, "user", "> Sentence 19999."),
        (None, 8, "user", "> Found it!\nNameless."),
    ]
    expected = [
        (9, 0, 9, None, 0, "user", messages[0][3]),
        (9, 1, 8, 9, 1, "assistant", "Under the mat.\n\nNot there. Thanks."),
        (9, 2, 6, 9, 1, None, "Me too."),
        (9, 3, 7, 8, 2, "user", "Found it!"),
        (9, 4, 5, 7, 3, "user", "Good."),
        (20, 0, 20, None, 0, "user", "Too early to be a reply."),
        (21, 0, 21, None, 0, "user", "Nice."),
        (22, 0, 22, None, 0, None, ""),
        (30, 0, 30, None, 0, "user", long_text),
        (30, 1, 31, 30, 1, "user", ""),
        (None, None, None, None, None, "user", "Nameless."),
    ]
    assert_same_rows(
        link_conversations(table(spark, messages, MESSAGES_SCHEMA)), expected
    )


def test_common_sentence_links_to_latest_source_message_across_slices(spark):
    messages = [
        (i, i, "user", "> Hello.\nHello." if i % 50 else "Hello.") for i in range(100)
    ]
    with spark_conf(spark, {SLICE_ROWS.key: "30"}):
        result_df = link_conversations(table(spark, messages, MESSAGES_SCHEMA))
    expected = [
        (i - i % 50, i % 50, i - 1 if i % 50 else None, i % 50) for i in range(100)
    ]
    assert_same_rows(
        result_df.select("conversation_id", "turn", "parent_id", "depth"), expected
    )


def test_interleaved_threads_sharing_long_footer_are_not_merged(spark):
    footer = (
        "This list is run by volunteers " + "and their friends " * 10 + "for everyone."
    )
    cases = [
        (f"Where is the key to the shed? {footer}", None),
        (f"Who feeds the cat? {footer}", None),
        (f"> Where is the key to the shed? {footer}\nUnder the mat. {footer}", 0),
        (f"> Who feeds the cat? {footer}\nI do. {footer}", 1),
        # From here on, message 0 is no longer the latest source of any of its sentences.
        ("Where is the key to the shed?", None),
        (f"> Where is the key to the shed? {footer}\nIn the lock.", 0),
    ]
    messages = [(i, i, "user", text) for i, (text, _) in enumerate(cases)]
    result_df = link_conversations(table(spark, messages, MESSAGES_SCHEMA)).select(
        "message_id", "parent_id"
    )
    assert_same_rows(
        result_df, [(i, parent_id) for i, (_, parent_id) in enumerate(cases)]
    )


@pytest.mark.parametrize(("min_share", "slice_rows"), [(0.5, 20), (0.8, 100_000)])
def test_parent_ids_match_brute_force(spark, min_share, slice_rows):
    rng = random.Random(0)
    sentences = [f"{letter * rng.randint(1, 4)}." for letter in "abcdefghijkl"]

    def generate_body() -> str:
        return "\n".join(
            prefix + " ".join(rng.sample(sentences, rng.randint(0, 5)))
            for prefix in ("", "> ", ">> ")
        )

    messages = [
        (message_id, rng.choice([None, *range(1, 20)]), "user", generate_body())
        for message_id in range(120)
    ]
    expected, earlier_messages = [], []
    for message_id, _, _, body in sorted(
        messages, key=lambda message: (message[1] or 0, message[0])
    ):
        passages, candidates = parse(body)[1], []
        for level in {passage.level for passage in passages} - {0}:
            quoted_lengths = {
                passage.hash: passage.length
                for passage in passages
                if passage.level == level
            }
            for position, (source_id, unquoted_hashes) in enumerate(earlier_messages):
                share = sum(
                    quoted_lengths.get(passage_hash, 0)
                    for passage_hash in unquoted_hashes
                ) / sum(quoted_lengths.values())
                candidates += [(-level, share, position, source_id)] * (
                    share >= min_share
                )
        expected.append((message_id, max(candidates)[-1] if candidates else None))
        earlier_messages.append(
            (message_id, [passage.hash for passage in passages if passage.level == 0])
        )
    with spark_conf(spark, {SLICE_ROWS.key: str(slice_rows)}):
        result_df = link_conversations(
            table(spark, messages, MESSAGES_SCHEMA), min_share
        )
    assert_same_rows(result_df.select("message_id", "parent_id"), expected)


def test_chat_turn_formatting_and_empty_input(spark):
    turns_df = create_dataframe(
        spark, [("assistant", "100%s"), (None, None)], "role string, text string"
    )
    turns_df = turns_df.select(format_chat_turn("role", "text"))
    assert_same_rows(
        turns_df,
        [
            ("<|im_start|>assistant\n100%s<|im_end|>\n",),
            ("<|im_start|>user\n<|im_end|>\n",),
        ],
    )
    assert link_conversations(table(spark, [], MESSAGES_SCHEMA)).collect() == []
