"""Tests for quotation linking and reply ordering. All messages are synthetic."""

import random
import textwrap
from collections import defaultdict

import pytest

from quayside.llm import chat, queries
from quayside.llm.chat import format_conversations, thread_messages
from tests.llm.corpus import documents, random_prose, read_corpus_rows

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


def test_query_renders_conversations_without_quotations_in_turn_order(
    spark, small_tables
):
    expected = defaultdict(str)
    for row in sorted(
        read_corpus_rows(small_tables, "conversations"), key=lambda row: row["turn"]
    ):
        expected[
            row["conv_id"]
        ] += f"<|im_start|>{row['role']}\n{row['text'] or ''}<|im_end|>\n"
    assert (
        dict(
            queries.formatted_chats(spark, small_tables)
            .select("conv_id", "text")
            .collect()
        )
        == expected
    )


@pytest.mark.parametrize(("broadcast_limit", "part_size"), [(3, 25), (0, 10)])
def test_recovers_reply_trees_from_nested_and_rewrapped_quotations(
    spark, monkeypatch, broadcast_limit, part_size
):
    monkeypatch.setattr(chat, "BROADCAST_CONVERSATIONS", broadcast_limit)
    rng, rows, expected = random.Random(1), [], []
    for conv_id in (1, 2, None):
        bodies = [random_prose(rng, 2) for _ in range(25)]
        parents = [
            None,
            *(rng.choice([turn - 1, rng.randrange(turn)]) for turn in range(1, 25)),
        ]
        quotations, paths = [""], [[0]]
        for turn, parent in list(enumerate(parents))[1:]:
            quoted = textwrap.indent(
                quotations[parent] + textwrap.fill(bodies[parent], 30),
                "> ",
                lambda _: True,
            )
            quotations.append(f"On Monday, somebody wrote:\n{quoted}\n\n")
            paths.append([*paths[parent], turn])
        rows += [
            (conv_id, turn, "user", quotations[turn] + bodies[turn])
            for turn in range(25)
        ]
        for position, (*_, turn) in enumerate(sorted(paths), 1):
            part = (position - 1) // part_size
            expected.append(
                (
                    conv_id,
                    part,
                    position,
                    turn,
                    "user",
                    bodies[turn],
                    parents[turn],
                    turn > 0,
                )
            )
    actual = thread_messages(
        documents(spark, rows + rows[:5], MESSAGES_SCHEMA), part_size=part_size
    ).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_handles_edge_case_rows_code_blocks_and_long_conversations(spark):
    code = "Try this:\n```\n>>> print(one, two, three)\n```"
    long_text = random_prose(random.Random(2), 3000)
    rows = [
        (1, None, None, None),
        (1, 1, "user", code),
        (1, 2, "assistant", "Before\n\n> said in another conversation\n\nafter"),
        (1, 3, "user", long_text),
        (2, 0, "user", "said in another conversation"),
        (2, 0, "user", "the same turn again"),
    ]
    messages = documents(
        spark,
        [(*row, 7, 7, 7) for row in rows],
        f"{MESSAGES_SCHEMA}, message int, place int, part int",
    )
    parts = (
        format_conversations(thread_messages(messages, part_size=3), "[%s]%s")
        .orderBy("conv_id", "part")
        .collect()
    )
    assert [(row.turns, row.n_quotation_links) for row in parts] == [
        ([None, 1, 2], 0),
        ([3], 0),
        ([0, 0], 0),
    ]
    assert parts[0].text == f"[unknown][user]{code}[assistant]Before\n\nafter"
    assert parts[1].text == f"[user]{long_text}"


def test_rendering_adds_no_shuffle(spark, small_tables, capsys):
    threaded_df = thread_messages(
        spark.read.parquet(f"{small_tables}/conversations.parquet")
    )
    exchange_counts = []
    for df in (threaded_df, format_conversations(threaded_df)):
        df.explain()
        exchange_counts.append(
            capsys.readouterr().out.count("Exchange hashpartitioning")
        )
    assert exchange_counts[0] == exchange_counts[1]


def test_fast_path_matches_full_threading(spark, monkeypatch):
    rng = random.Random(3)
    turns = [None, 0, 1, 1, 2, 5]
    rows = [
        (conv_id or None, turn, rng.choice(["user", None]), random_prose(rng, 1))
        for conv_id in range(9)
        for turn in turns
    ]
    rows += [*rows[:8], (3, 6, "user", f"> {rows[19][3]}\nAgreed.")]
    messages = documents(spark, rows, MESSAGES_SCHEMA)
    fast_path_rows = thread_messages(messages).collect()
    monkeypatch.setattr(chat, "BROADCAST_CONVERSATIONS", 0)
    assert sorted(fast_path_rows, key=str) == sorted(
        thread_messages(messages).collect(), key=str
    )
    assert [
        (row.conv_id, row.turn, row.reply_to)
        for row in fast_path_rows
        if row.by_quotation
    ] == [(3, 6, 0)]
