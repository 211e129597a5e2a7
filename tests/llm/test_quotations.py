"""All messages here are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from millrace.llm.quotations import build_dialogues, link_quotations, render_chat
from tests.compare import assert_rows
from tests.llm.corpus import generate_text, table, with_conflicting_columns

CONVERSATION_SCHEMA = "conv_id long, turn long, role string, text string"
THREAD = [
    "How long do I boil an egg? I like it soft.\nThanks.",
    "And does rice need salt?\nThanks.",
    "On Monday, Kim wrote:\r\n> HOW LONG do I\r\n> boil an egg?\r\n> Thanks.\r\n\r\nSix minutes.",
    "> And does rice need salt?\nA pinch, as 2 > 1.\n> Thanks.\nWelcome.",
    "Lee wrote:\n\n> Kim wrote:\n> > How long do I boil an egg?\n>\n> Six minutes.\n\nFive.",
    "> This message was deleted.\n>> I like it soft.\nMe too.",
    "> Something from another thread.\nWho said that?",
]


@pytest.fixture(scope="module")
def linked(spark):
    rows = [(1, turn, "user", text) for turn, text in enumerate(THREAD)]
    rows += [rows[2], (2, 0, None, "Something from another thread.")]
    long_text = generate_text(1, 100_000).replace("ly ", ".\n")
    rows += [(None, None, "user", long_text), (None, 1, "bot", None)]
    rows += [(None, 2, "user", "> " + long_text[:500])]
    return link_quotations(
        with_conflicting_columns(table(spark, rows, CONVERSATION_SCHEMA))
    )


def test_quotes_are_linked_to_parent_and_stripped_from_text(linked):
    assert_rows(
        linked.filter("conv_id = 1").select(
            "turn", "parent.turn", "quote_level", "text"
        ),
        [
            (0, None, None, THREAD[0]),
            (1, 0, None, THREAD[1]),
            (2, 0, 1, "Six minutes."),
            (3, 1, 1, "A pinch, as 2 > 1.\n\nWelcome."),
            (4, 2, 1, "Five."),
            (5, 0, 2, "Me too."),
            (6, 5, None, "Who said that?"),
        ],
    )
    null_conv_df = linked.filter("conv_id IS NULL").selectExpr(
        "turn", "isnull(parent)", "quote_level"
    )
    assert_rows(null_conv_df, [(None, True, None), (1, False, None), (2, False, 1)])


def test_each_branch_becomes_a_dialogue(linked):
    dialogues = build_dialogues(linked).cache()
    expected = [(1, [0, 1, 3]), (1, [0, 2, 4]), (1, [0, 5, 6]), (2, [0])]
    expected += [(None, [None, 1]), (None, [None, 2])]
    assert_rows(dialogues.select("conv_id", "messages.turn"), expected)
    chat = dialogues.filter("conv_id = 2").select(render_chat(F.col("messages")))
    assert_rows(chat, [("<|user|>\nSomething from another thread.<|end|>\n",)])


def test_single_sentence_quote_matches_at_sentence_boundaries(spark):
    endings = [". ", "?\n", "!\t ", "。", "！", "\n \n", "\n", ".5 "]
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, ending in enumerate(endings)
        for turn, text in enumerate([f"One{ending}two", "Other", "> one\nYes"])
    ]
    replies = link_quotations(table(spark, rows, CONVERSATION_SCHEMA)).filter(
        "turn = 2"
    )
    assert_rows(
        replies.select("conv_id", "parent.turn"), enumerate([0, 0, 0, 0, 0, 0, 1, 1])
    )


def test_links_long_thread_with_repeated_boilerplate(no_broadcast):
    def make_message(turn):
        return f"Point number {turn} is this. Regards."

    rows = [
        (7, turn, "user", f"> {make_message(turn - 2)}\n{make_message(turn)}")
        for turn in range(300)
    ]
    linked_df = link_quotations(table(no_broadcast, rows, CONVERSATION_SCHEMA))
    parents = linked_df.filter("turn > 1").select("turn", "parent.turn")
    assert_rows(parents, [(turn, turn - 2) for turn in range(2, 300)])


def test_splits_long_dialogues_and_keeps_tied_turns(spark):
    rows = [(1, turn // 2, "user", f"Message {turn}") for turn in range(5)]
    dialogues = build_dialogues(
        link_quotations(table(spark, rows, CONVERSATION_SCHEMA)), max_turns=2
    )
    assert_rows(
        dialogues.select("part", "messages.turn"), [(0, [0, 0]), (1, [1, 1]), (2, [2])]
    )


def test_empty_input(spark):
    assert_rows(
        build_dialogues(link_quotations(table(spark, [], CONVERSATION_SCHEMA))), []
    )
