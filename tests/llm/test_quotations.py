"""Test thread reconstruction from quoted text. All messages are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from boursework.llm.quotations import build_conversations, link_quotations
from boursework.llm.quoted_text import split_quotes
from tests.helpers import make_df, collect_sorted_rows, setting
from tests.llm.samples import generate_prose, collect_records

MESSAGE_SCHEMA = "message_id bigint, sent bigint, role string, text string"


def quote_text(text):
    return "\n".join(f"> {line}" for line in text.split("\n"))


@pytest.mark.parametrize(
    ("text", "own", "levels"),
    [
        ("Kim wrote:\n> Lee wrote:\n>> One.\n> Two.\n\nThree.", "Three.", [0, 1, 2]),
        ("> One?\r\nYes.\r\n > > Two?\r\n  No.", "Yes.\n\n  No.", [0, 0, 1, 2]),
        (
            "Fine.\n-----Original Message-----\nFrom: Kim\n\nOne.\n> Two.",
            "Fine.",
            [0, 1, 2],
        ),
        ("Kim wrote:\na book, and 3 > 2", "Kim wrote:\na book, and 3 > 2", [0]),
        (">" * 100_000, "", []),
    ],
    ids=["nested", "interleaved", "divider", "no quote", "only marks"],
)
def test_parses_quote_levels(text, own, levels):
    unquoted_text, passages = split_quotes(text)
    assert (unquoted_text, sorted(level for _, level, _ in passages)) == (own, levels)


def test_passage_hash_ignores_wrapping_case_and_trimming():
    _, original_passages = split_quotes(
        "Hello there. The ﬁrst plan is off, sadly. Bye."
    )
    _, [(quote_hash, _, _)] = split_quotes("> the first plan\n> is OFF sadly")
    assert quote_hash in {passage[0] for passage in original_passages}


def test_links_edge_case_messages(spark):
    long_text = generate_prose(1, 100_000)
    rows = [
        (1, 10, "user", "Thanks. Shall we meet?"),
        (1, 10, "user", "Thanks. Shall we meet?"),
        (2, 20, None, "Thanks."),
        (3, 30, "assistant", "> Thanks. Shall we meet?\nYes."),
        (4, 30, "user", "> Thanks.\nWelcome."),
        (5, 40, "user", "> A message that was lost.\n> > Yes.\nGood."),
        (6, 50, "user", "> From the future.\nOdd."),
        (7, 60, "user", "From the future."),
        (8, 70, "user", None),
        (8, 71, "user", ""),
        (None, None, "user", long_text),
        (9, 80, "user", quote_text(long_text)),
    ]
    messages_df = make_df(spark, MESSAGE_SCHEMA, rows).withColumns(
        {"thread": F.lit(1), "raw": F.lit(2)}
    )
    linked_df = link_quotations(messages_df)
    columns = (
        "message_id",
        "thread_id",
        "turn",
        "depth",
        "parent_id",
        "quote_level",
        "text",
    )
    assert collect_sorted_rows(linked_df.select(*columns)) == collect_sorted_rows(
        [
            (1, 1, 0, 0, None, None, "Thanks. Shall we meet?"),
            (3, 1, 1, 1, 1, 1, "Yes."),
            (5, 1, 2, 2, 3, 2, "Good."),
            (2, 2, 0, 0, None, None, "Thanks."),
            (4, 2, 1, 1, 2, 1, "Welcome."),
            (6, 6, 0, 0, None, None, "Odd."),
            (7, 7, 0, 0, None, None, "From the future."),
            (8, 8, 0, 0, None, None, ""),
            (8, 8, 0, 0, None, None, ""),
            (None, None, 0, 0, None, None, long_text.strip("\n")),
            (9, None, 1, 1, None, 1, ""),
        ]
    )


def test_reconstructs_random_reply_trees_across_periods(spark):
    rng = random.Random(0)
    texts = []
    roots_and_depths = []
    expected_threads = {}
    for message_id in range(400):
        parent_id = (
            None
            if message_id < 5
            else rng.choice([0, message_id - 1, rng.randrange(message_id)])
        )
        root_id, depth = (
            (message_id, -1) if parent_id is None else roots_and_depths[parent_id]
        )
        depth += 1
        unquoted_text = f"Hello all. This is point {message_id}."
        quoted_text = (
            ""
            if parent_id is None
            else quote_text("\n".join(texts[parent_id].split("\n")[:3]))
        )
        texts.append(f"{unquoted_text}\n{quoted_text}")
        roots_and_depths.append((root_id, depth))
        thread = expected_threads.setdefault(root_id, [])
        thread.append(
            (len(thread), message_id, parent_id, depth, "user", unquoted_text)
        )
    messages_df = make_df(
        spark, MESSAGE_SCHEMA, [(n, n, "user", text) for n, text in enumerate(texts)]
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        parts = collect_records(
            build_conversations(link_quotations(messages_df), 50).orderBy("part")
        )
    actual_threads = {}
    for part in parts:
        assert part["n_messages"] == len(part["messages"]) <= 50
        turns = [tuple(message.values()) for message in part["messages"]]
        actual_threads.setdefault(part["thread_id"], []).extend(turns)
    assert actual_threads == expected_threads


def test_handles_empty_input(spark):
    assert (
        build_conversations(link_quotations(make_df(spark, MESSAGE_SCHEMA, []))).count()
        == 0
    )
