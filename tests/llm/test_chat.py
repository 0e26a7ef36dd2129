import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from ratewatch.llm import chat
from ratewatch.llm.chat import (
    ChatTemplate,
    chat_segments,
    format_conversations,
    parse_turns,
    extract_loss_text,
)
from ratewatch.llm.jobs import formatted_conversations
from tests.llm.corpus import (
    LONG_TEXT,
    to_multiset,
    read_sample_rows,
    make_input_df,
    with_conflicting_columns,
)

# All chat turns in this file are synthetic.

TEMPLATE = ChatTemplate()


def make_turns_df(spark, rows):
    return make_input_df(spark, "conversations", rows)


def round_trip_turns(turns_df, template=TEMPLATE):
    formatted_df = format_conversations(turns_df, template)
    columns = parse_turns(col("text"), template), extract_loss_text(
        col("segments"), template
    )
    rows = formatted_df.select("conv_id", *columns).collect()
    return {
        conv_id: (list(map(tuple, turns)), loss_text)
        for conv_id, turns, loss_text in rows
    }


def test_formats_segments_with_loss_flags(spark):
    turns_df = make_turns_df(
        spark, [(1, 1, "assistant", "Hello</s>"), (1, 0, "user", "Hi")]
    )
    row = format_conversations(
        turns_df, replace(TEMPLATE, trains_turn_end=True)
    ).first()
    assert list(map(tuple, row.segments)) == [
        ("<|im_start|>user<|im_sep|>", False),
        ("Hi", False),
        ("<|im_end|>", False),
        ("<|im_start|>assistant<|im_sep|>", False),
        ("Hello⟦6⟧", True),
        ("<|im_end|>", True),
    ]
    assert row.text == "".join(segment.text for segment in row.segments)


def test_role_validation_reports_first_error(spark):
    cases = {
        "system user assistant user assistant": None,
        "user assistant tool tool assistant": None,
        "assistant": "starts with 'assistant'",
        "user user assistant system": "'user' follows 'user'",
        "user assistant system user assistant": "'system' follows 'assistant'",
        "user narrator assistant": "'narrator' follows 'user'",
        "user assistant user": "ends with 'user'",
    }
    rows = [
        (i, *turn, "x")
        for i, case in enumerate(cases)
        for turn in enumerate(case.split())
    ]
    formatted = (
        format_conversations(make_turns_df(spark, rows), TEMPLATE)
        .orderBy("conv_id")
        .collect()
    )
    assert [row.problem for row in formatted] == list(cases.values())
    assert all(row.is_valid == (row.problem is None) for row in formatted)


@pytest.mark.parametrize(
    "template", [TEMPLATE, ChatTemplate("[TURN]", ":\n", "</s>", ("[INST]",))]
)
def test_control_strings_are_escaped_reversibly(spark, template):
    rng = random.Random(0)
    controls = template.control_strings
    parts = [
        *controls,
        *(c[:2] for c in controls),
        *(c[2:] for c in controls),
        *"⟦⟧01\n",
        "⟦1⟧",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(400)]
    rows = [
        (i, *turn, x)
        for i, x in enumerate(texts)
        for turn in enumerate([x, "assistant"])
    ]
    assert round_trip_turns(make_turns_df(spark, rows), template) == {
        i: ([(text, text), ("assistant", text)], text) for i, text in enumerate(texts)
    }
    loss_segments = (
        chat_segments(make_turns_df(spark, rows), template).filter("loss").collect()
    )
    assert not any(control in row.text for row in loss_segments for control in controls)


def test_chunking_does_not_change_segments(spark):
    rng = random.Random(1)
    turn_numbers = [None, *range(-30, 200)]
    roles = ["user", "assistant", "tool", None]
    rows = [
        (i % 2, rng.choice(turn_numbers), rng.choice(roles), str(i)) for i in range(500)
    ]
    chunked_df, unchunked_df = (
        chat_segments(make_turns_df(spark, rows), TEMPLATE, size) for size in (7, None)
    )
    assert to_multiset(chunked_df) == to_multiset(unchunked_df)


def test_long_conversations_are_formatted_in_chunks(spark, monkeypatch):
    roles = ["user", "assistant"]
    rows = [(1, i, roles[i % 2], f"</s>{i}") for i in range(5000)]
    rows += [(None, [0, 1, None][i % 3], roles[i % 2], str(i)) for i in range(5000)]
    turns_df = make_turns_df(spark, [*rows, (2, 0, "user", "short")])
    original_walk, group_sizes = chat._walk, []

    def walk_spy(df, group_key):
        group_sizes.extend(size for _, size in df.groupBy(group_key).count().collect())
        return original_walk(df, group_key)

    with monkeypatch.context() as patch:
        patch.setattr(chat, "_walk", walk_spy)
        actual = format_conversations(turns_df, TEMPLATE).orderBy("conv_id").collect()
    assert sum(group_sizes) == 10_001
    assert max(group_sizes) < 2500
    assert [row.is_valid for row in actual] == [False, True, False]
    unchunked_df = format_conversations(turns_df, TEMPLATE, split_above=5000)
    assert actual == unchunked_df.orderBy("conv_id").collect()


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 2**62, "assistant", "twice"),
        (1, 2**62, "assistant", "twice"),
        (2, 0, None, None),
        (None, 0, "assistant", LONG_TEXT),
    ]
    duplicate_turns = [("assistant", "twice")] * 2
    assert round_trip_turns(with_conflicting_columns(make_turns_df(spark, rows))) == {
        1: (
            [("user", "a"), ("user", "b"), *duplicate_turns, ("user", "last")],
            "twicetwice",
        ),
        2: ([("", "")], ""),
        None: ([("assistant", LONG_TEXT)], LONG_TEXT),
    }
    assert round_trip_turns(make_turns_df(spark, [])) == {}


def test_formats_all_sample_conversations(spark, sample_dir):
    expected = {}
    for row in sorted(
        read_sample_rows(sample_dir, "conversations"), key=lambda row: row["turn"]
    ):
        rendered_turn = f"<|im_start|>{row['role']}<|im_sep|>{row['text']}<|im_end|>"
        expected[row["conv_id"]] = expected.get(row["conv_id"], "") + rendered_turn
    formatted_df = formatted_conversations(spark, sample_dir)
    assert dict(formatted_df.select("conv_id", "text").collect()) == expected


@pytest.mark.parametrize("markers", [("", "b", "c"), "1bc", ("a", "b", "##"), "aac"])
def test_rejects_templates_that_cannot_round_trip(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)
