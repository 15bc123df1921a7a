"""Reply trees are reconstructed from quoted text alone. All messages are synthetic."""

import random
import textwrap
from unittest import mock

import pytest
from pyspark.sql import functions as F

from itemrank.llm.frames import numbered
from itemrank.llm.quotations import format_conversations, link_replies, parse_message
from itemrank.runtime import create_literal_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import prose


def messages(spark, rows):
    df = create_literal_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return df.withColumns(
        {
            name: F.lit("clash")
            for name in ("thread", "number", "page", "parsed", "branch")
        }
    )


def format_quoted_reply(text: str) -> str:
    return "Someone wrote:\n" + "".join(f"> {line}\n" for line in text.split("\n"))


def test_quote_levels_and_attributions_are_removed():
    message = "Hi!\nAl wrote:\n\n> Bo wrote:\n >> Deep.\n> Near.\n\nYes, a > b.\n> More\nShe wrote:"

    unquoted_text, depth, passages = parse_message(message)

    assert (unquoted_text, depth) == ("Hi!\nYes, a > b.\nShe wrote:", 2)
    assert sorted((level, length) for _, level, length in passages if level) == [
        (1, 4),
        (1, 4),
        (2, 4),
    ]
    assert parse_message("\n plain\n\ntext \n")[:2] == ("\n plain\n\ntext \n", 0)


def test_many_blank_lines_split_passages_like_one_blank_line():
    assert (
        parse_message("Één" + "\n " * 200_000 + "«two»")[2]
        == parse_message("één\n\nTWO")[2]
    )


@pytest.mark.parametrize("page_messages", [4, 256])
def test_reconstructs_random_reply_tree(spark, page_messages):
    rng = random.Random(0)
    bodies = [f"{prose(i, 33)}\nThanks." for i in range(90)]
    parents = [
        None if i % 30 == 0 else rng.choice([i - 1, i - 1, rng.randrange(i)])
        for i in range(90)
    ]
    rows = []
    branch_positions = []
    seen_parents = set()
    for i, parent in enumerate(parents):
        nested_quote = (
            ""
            if parent is None or parents[parent] is None
            else format_quoted_reply(bodies[parents[parent]] * 3)
        )
        quote = (
            ""
            if parent is None
            else format_quoted_reply(
                nested_quote + textwrap.fill(bodies[parent].upper(), 30)
            )
        )
        rows.append((1, 3 * i - 50, "user", quote + bodies[i]))
        continues_branch = parent is not None and parent not in seen_parents
        branch_positions.append(
            (branch_positions[parent][0], branch_positions[parent][1] + 1)
            if continues_branch
            else (i, 0)
        )
        seen_parents.add(parent)
    rng.shuffle(rows)

    linked = link_replies(
        messages(spark, rows + rows[:5]),
        unquoted_follow=False,
        page_messages=page_messages,
    )

    expected = [(i, bodies[i], parents[i], *branch_positions[i]) for i in range(90)]
    assert (
        collect_sorted_rows(
            linked.select("number", "text", "reply_to", "branch", "position")
        )
        == expected
    )


def test_edge_case_messages_are_formatted_in_reply_order(spark):
    long_text = prose(0, 50_000)
    rows = [
        (1, 0, "user", "Is it safe?"),
        (1, 1, "assistant", "> Is it safe?\nYes."),
        (1, 2, "assistant", "> is it SAFE\nNo."),
        (1, 3, "user", "> > Is it safe?\n> Yes.\nGood."),
        (1, 4, "assistant", "> Never said.\nFine."),
        (2, 0, "user", f"> Is it safe?\n{long_text}"),
        (None, None, None, None),
        (None, 7, "b", ""),
        (None, 7, "a", "tie"),
    ]

    formatted = format_conversations(
        link_replies(messages(spark, rows)), "%s: %s|", part_messages=3
    )

    assert collect_sorted_rows(formatted) == [
        (None, 0, 0, None, 3, 0, [7, 7, None], "a: tie|b: |unknown: |"),
        (
            1,
            0,
            0,
            None,
            3,
            2,
            [0, 1, 3],
            "user: Is it safe?|assistant: Yes.|user: Good.|",
        ),
        (1, 0, 1, 3, 1, 0, [4], "assistant: Fine.|"),
        (1, 2, 0, 0, 1, 1, [2], "assistant: No.|"),
        (2, 0, 0, None, 1, 0, [0], f"user: {long_text}|"),
    ]


@pytest.mark.parametrize("turn", [None, 7], ids=["null turns", "equal turns"])
def test_thread_with_tied_turns_is_numbered_across_tasks(spark, turn):
    rows = [
        (1, 0, "user", "Who is in?"),
        *((1, turn, "user", f"> Who is in?\nMember {i}.") for i in range(400)),
    ]
    max_page_sizes = []

    def numbered_spy(df, group_col, page_col, *args):
        max_page_sizes.append(
            df.groupBy(group_col, page_col).count().agg(F.max("count")).first()[0]
        )
        return numbered(df, group_col, page_col, *args)

    with mock.patch("itemrank.llm.quotations.numbered", numbered_spy):
        linked = link_replies(messages(spark, rows + 200 * rows[-1:]), page_messages=16)

    assert collect_sorted_rows(linked.select("number", "reply_to")) == [
        (0, None),
        *((i, 0) for i in range(1, 401)),
    ]
    assert max(max_page_sizes) < 100


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(link_replies(messages(spark, []))).isEmpty()
