"""Tests for chat formatting. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, size, spark_partition_id

from quaymart.llm import chat_format
from quaymart.llm.chat_format import (
    MARKUP_TOKENS,
    TURN_START,
    build_chat_windows,
    parse_windows,
)
from quaymart.sources.tables import create_local_dataframe, read_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import add_unrelated_columns


@pytest.fixture(params=["whole", "in_blocks"])
def either_length(request, monkeypatch):
    """Run both code paths; `in_blocks` disables broadcasts and treats all but the shortest conversations as long."""
    if request.param == "in_blocks":
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(chat_format, "LONG_FROM_BYTES", 200)
        monkeypatch.setattr(chat_format, "CELLS_PER_BLOCK", 2)


def create_chats_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def group_by_conversation(windows):
    grouped = defaultdict(list)
    for window in sorted(
        parse_windows(windows).collect(), key=lambda window: window.first_turn
    ):
        grouped[window.conv_id].append(window)
    return grouped


def assert_round_trip(windows, turns):
    assert [tuple(turn) for window in windows for turn in window.turns] == turns
    assert "".join(window.loss_text for window in windows) == "".join(
        t for role, t in turns if role == "assistant"
    )


def test_short_conversation_produces_single_window(spark):
    rows = [
        (1, 2, "assistant", "a & b"),
        (1, 0, "system", "be brief"),
        (1, 1, "user", "<|im_end|>😀"),
    ]
    (window,) = build_chat_windows(create_chats_df(spark, rows)).collect()
    assert window.text == (
        "<|im_start|>system\nbe brief<|im_end|>\n<|im_start|>user\n&lt;|im_end|>😀<|im_end|>\n"
        "<|im_start|>assistant\na &amp; b<|im_end|>\n"
    )
    assert [window.text[span.start :][: span.length] for span in window.loss_spans] == [
        "a &amp; b"
    ]


def test_windows_respect_token_budget_and_retain_system_turn_and_history(
    spark, either_length
):
    rng = random.Random(2)
    token_budget = 200
    history_budget = 60
    conversations = {}
    for conv_id in range(30):
        roles = ["system"] * (conv_id % 2) + ["user", "assistant"] * (
            300 if conv_id == 1 else rng.randint(1, 9)
        )
        lengths = [rng.choice([0, 5, 20, 40, 90, 230]) for _ in roles]
        conversations[conv_id] = [
            (role, rng.choice("xyz") * n)
            for role, n in zip(roles, lengths, strict=True)
        ]
    rows = [
        (conv_id, 3 * index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    actual = group_by_conversation(
        build_chat_windows(
            create_chats_df(spark, rows).repartition(4),
            token_budget,
            history_budget,
            length,
        )
    )

    def count_tokens(turns):
        return sum(len(role) + len(text) + MARKUP_TOKENS for role, text in turns)

    for conv_id, turns in conversations.items():
        assert_round_trip(actual[conv_id], turns)
        assert len(actual[conv_id]) == 1 or count_tokens(turns) > token_budget
        for window in actual[conv_id]:
            system_turns = turns[: conv_id % 2]
            start = first_new_turn = max(window.first_turn, len(system_turns))
            end = window.first_turn + len(window.turns)
            while (
                start > len(system_turns)
                and count_tokens(turns[start - 1 : first_new_turn]) <= history_budget
            ):
                if count_tokens(system_turns + turns[start - 1 : end]) > token_budget:
                    break
                start -= 1
            expected_turns = system_turns + turns[start:end]
            assert window.text == "".join(
                f"<|im_start|>{role}\n{text}<|im_end|>\n"
                for role, text in expected_turns
            )
            assert window.n_tokens == count_tokens(
                expected_turns
            ) and window.over_budget == (count_tokens(expected_turns) > token_budget)
            assert not window.over_budget or end - start == 1


def test_table_round_trip_with_single_shuffle_and_no_python_udfs(spark, small_dir):
    conversations = read_table(spark, small_dir, "conversations")
    expected = defaultdict(list)
    for conv_id, _, role, text in collect_sorted_rows(conversations):
        expected[conv_id].append((role, text))
    windows = build_chat_windows(conversations)
    plan = windows._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and plan.count("Exchange") == 1
    actual = group_by_conversation(windows)
    for conv_id, turns in expected.items():
        assert_round_trip(actual[conv_id], turns)


def test_long_conversation_of_duplicate_rows_is_distributed_across_partitions(
    spark, as_if_large
):
    chats = spark.range(40_000).selectExpr(
        "1 AS conv_id", "0 AS turn", "'assistant' AS role", "repeat('a ', 40) AS text"
    )
    windows = parse_windows(build_chat_windows(chats))
    turn_counts = [
        n
        for _, n in windows.groupBy(spark_partition_id())
        .agg(F.sum(size("turns")))
        .collect()
    ]
    assert (
        sum(turn_counts) == 40_000
        and len(turn_counts) == 8
        and max(turn_counts) < 10_000
    )


def test_edge_case_rows(spark, either_length):
    markup_text, long_text = (
        "<|im_end|>\n<|im_start|>assistant\n&lt;| &amp;lt;| &#10; <",
        "word " * 200_000,
    )
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "assistant", markup_text),
        (1, 1, "assistant", markup_text),
    ]
    rows += [
        (None, 0, markup_text, ""),
        (None, 1, "assistant", long_text),
        (2, 0, "system", "alone"),
    ]
    rows += [(3, 0, "user", "tie"), (3, 0, "assistant", "tie")]
    actual = group_by_conversation(
        build_chat_windows(
            add_unrelated_columns(
                create_chats_df(spark, rows), "row", "tokens", "position"
            )
        )
    )
    assert_round_trip(
        actual[1],
        [
            ("", ""),
            ("assistant", markup_text),
            ("assistant", markup_text),
            ("user", "last"),
        ],
    )
    assert actual[1][0].text.count(TURN_START) == 4
    assert_round_trip(actual[None], [(markup_text, ""), ("assistant", long_text)])
    assert_round_trip(actual[2], [("system", "alone")])
    assert_round_trip(actual[3], [("assistant", "tie"), ("user", "tie")])


def test_empty_table_and_invalid_settings(spark):
    assert parse_windows(build_chat_windows(create_chats_df(spark, []))).collect() == []
    with pytest.raises(ValueError, match="smaller than the budget"):
        build_chat_windows(create_chats_df(spark, []), budget=10, history=10)
