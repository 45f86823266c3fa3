"""Tests for linking quotations to their source messages. All messages are synthetic."""

import random
from textwrap import fill, indent

from shelfcast.llm import quotations
from tests.helpers import index_by_key, to_records
from tests.llm.corpus import make_df, generate_text

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


def test_thread_is_linked_ordered_and_cleaned(spark):
    texts = [
        "Shall we meet on Friday? I can bring the plans.",
        "Who has the key",
        "On Monday, Kim wrote:\n> shall we MEET\n> on friday?\n\nFriday suits me.",
        "> > Shall we meet on Friday?\n> Friday suits me.\nMe too.",
        "I do.\r\n> Who has the key\r\n",
        "> Words that nobody here wrote.\nA > B, as she wrote:",
    ]
    other_thread = [(2, 0, "user", "> Friday suits me.\nAnother thread.")]
    thread = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    ordered_df = quotations.order_replies(
        make_df(spark, MESSAGES_SCHEMA, thread + other_thread)
    )
    rows = sorted(ordered_df.collect())
    assert [(row.turn, row.reply_to, row.text, row.quotes) for row in rows] == [
        (0, None, texts[0], []),
        (1, 0, texts[1], []),
        (4, 1, "I do.", [(1, 1)]),
        (5, 2, "A > B, as she wrote:", []),
        (2, 0, "Friday suits me.", [(1, 0)]),
        (3, 4, "Me too.", [(1, 2), (2, 0)]),
        (0, None, "Another thread.", []),
    ]
    parts = index_by_key(
        quotations.format_transcripts(ordered_df, "%s: %s\n", messages_per_part=4),
        "conv_id",
        "part",
    )
    assert parts[1, 0]["turns"] == [0, 1, 4, 5]
    assert parts[1, 1]["transcript"] == "user: Friday suits me.\nuser: Me too.\n"


def test_random_reply_trees_are_recovered_from_rewrapped_nested_quotations(
    cramped_spark,
):
    rng, messages, expected = random.Random(9), [], []
    for conv_id, n_messages in enumerate([1, 2, 5, 9, 120]):
        parents = [
            None,
            *[
                rng.choice([0, turn - 1, rng.randrange(turn)])
                for turn in range(1, n_messages)
            ],
        ]
        bodies = [
            generate_text(1000 * conv_id + turn, 25) for turn in range(n_messages)
        ]
        for turn, parent in enumerate(parents):
            quoted_turns = {
                "> > ": None if parent is None else parents[parent],
                "> ": parent,
            }
            quote_blocks = [
                indent(fill(bodies[i], 40), prefix)
                for prefix, i in quoted_turns.items()
                if i is not None
            ]
            messages.append(
                (conv_id, turn, "user", "\n".join([*quote_blocks, bodies[turn]]))
            )
        stack = [0]
        while stack:
            turn = stack.pop()
            expected.append((conv_id, turn, bodies[turn]))
            stack += [
                child for child in reversed(range(n_messages)) if parents[child] == turn
            ]
    rng.shuffle(messages)
    rows = sorted(
        quotations.order_replies(
            make_df(cramped_spark, MESSAGES_SCHEMA, messages)
        ).collect()
    )
    assert [(row.conv_id, row.turn, row.text) for row in rows] == expected
    assert [row.position for row in rows if row.conv_id == 4] == list(range(120))


def test_handles_nulls_ties_and_duplicate_rows(spark):
    long_text = generate_text(1, 30_000)
    rows = [
        (None, None, None, None),
        *[(None, 0, "a", long_text)] * 2,
        (1, 0, "a", "x"),
        (1, 0, "b", ""),
    ]
    messages_df = make_df(spark, MESSAGES_SCHEMA, rows).selectExpr(
        "*", "1 AS node", "2 AS position"
    )
    parts = index_by_key(
        quotations.format_transcripts(quotations.order_replies(messages_df), "%s:%s;"),
        "conv_id",
    )
    assert (parts[None]["turns"], parts[None]["transcript"]) == (
        [0, None],
        f"a:{long_text};unknown:;",
    )
    assert (parts[1]["turns"], parts[1]["reply_to"]) == ([0, 0], [None, 0])


def test_empty_input_returns_no_transcripts(spark):
    assert (
        to_records(
            quotations.format_transcripts(
                quotations.order_replies(make_df(spark, MESSAGES_SCHEMA, []))
            )
        )
        == []
    )
