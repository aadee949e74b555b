"""Tests for chat formatting, which locates turns using only the template output. All conversations are synthetic."""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wardlake.llm.chat import format_conversations, locate_turns
from wardlake.llm.chat_digests import digest_conversations, digest_whole_conversations
from wardlake.llm.chat_templates import (
    CONTROL_STRINGS,
    INSTRUCTION_TEMPLATE,
    TAGGED_TEMPLATE,
    Turn,
    parse_tagged,
    unescape,
)
from wardlake.llm.queries import chat_round_trip

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
adversarial_text = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"<|>/s\\\n é", chr(0xE000), chr(0xE001)])
).map("".join)


def get_span_texts(rendering):
    return [rendering.text[span.text_start : span.text_end] for span in rendering.spans]


@settings(database=None, deadline=None, derandomize=True)
@given(
    st.lists(
        st.builds(
            Turn,
            st.sampled_from(["user", "assistant", "system"]) | adversarial_text,
            adversarial_text,
        ),
        max_size=5,
    )
)
@pytest.mark.parametrize("template", [TAGGED_TEMPLATE, INSTRUCTION_TEMPLATE])
def test_adversarial_turns_are_located_and_round_trip(template, turns):
    rendering = locate_turns(
        template.render, [Turn(*map(template.escape, turn)) for turn in turns]
    )
    assert rendering.first_rewrite is None
    assert (
        "".join(rendering.text[span.start : span.end] for span in rendering.spans)
        == rendering.text
    )
    assert list(map(unescape, get_span_texts(rendering))) == [
        turn.text for turn in turns
    ]
    assert not any(
        control in text
        for text in get_span_texts(rendering)
        for control in CONTROL_STRINGS
    )
    assert template is not TAGGED_TEMPLATE or parse_tagged(rendering.text) == turns


def test_detects_template_that_strips_earlier_reasoning():
    def render_without_earlier_reasoning(turns):
        history = [
            Turn(role, re.sub("<think>.*</think>", "", text))
            for role, text in turns[:-1]
        ]
        return TAGGED_TEMPLATE.render([*history, turns[-1]])

    texts = ["hi", "<think>hm</think>hello", "more", "<think>so</think>yes"]
    rendering = locate_turns(
        render_without_earlier_reasoning,
        [Turn(role, text) for role, text in zip(["user", "assistant"] * 2, texts)],
    )
    assert rendering.first_rewrite == 2
    assert get_span_texts(rendering) == ["hi", "hello", "more", "<think>so</think>yes"]


def test_locates_turns_when_template_transforms_text():
    rendering = locate_turns(
        lambda turns: "".join(f"[{text.strip().upper()}]" for _, text in turns),
        [Turn("", " a ")],
    )
    assert rendering == ("[A]", [(0, 3, 1, 2)], None)


def test_edge_case_rows_sort_deterministically_and_loss_covers_only_assistant_turns(
    spark,
):
    rows = [
        (1, None, "user", "z"),
        (1, 1, "assistant", "\U0001f600"),
        (1, 1, None, None),
        (1, 0, "user", "a"),
    ]
    turns_df = spark.createDataFrame(
        [*rows, rows[1], (None, 0, "user", "")], TURNS_SCHEMA
    ).selectExpr("*", "1 AS part")
    examples = {row.conv_id: row for row in format_conversations(turns_df).collect()}
    assistant_turn = "<|assistant|>\n\U0001f600</s>\n"
    assert (
        examples[1].text
        == f"<|user|>\na</s>\n<||>\n</s>\n{assistant_turn}{assistant_turn}<|user|>\nz</s>\n"
    )
    assert examples[1].loss_spans == [(39, 40), (59, 60)]
    assert examples[None].turns == [("user", 0, 14, 9, 9)]
    assert format_conversations(turns_df.limit(0)).collect() == []


def test_long_conversation_is_split_into_parts_and_round_trips(spark):
    turns = [
        Turn("assistant" if i % 2 else "user", f"{i} </s> \\") for i in range(1500)
    ]
    turns[3] = Turn("assistant", "long " * 200_000)
    turns_df = spark.createDataFrame(
        [(5, i, *turn) for i, turn in enumerate(turns)][::-1], TURNS_SCHEMA
    )
    assert sorted(row.part for row in format_conversations(turns_df).collect()) == [
        0,
        1,
        2,
    ]
    [report] = chat_round_trip(turns_df).collect()
    assistant_text = "".join(turn.text for turn in turns[1::2])
    assert (
        report.turns_sha256
        == sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        ).hexdigest()
    )
    assert (report.n_turns, report.loss_chars) == (1500, len(assistant_text))
    assert report.loss_sha256 == sha256(assistant_text.encode()).hexdigest()


def test_part_with_duplicate_turn_numbers_is_split_into_pieces(spark):
    turns_df = spark.createDataFrame(
        [(1, None, "assistant", f"{i:05}") for i in range(1100)], TURNS_SCHEMA
    )
    sizes = (
        format_conversations(turns_df)
        .selectExpr("part", "piece", "size(turns)")
        .collect()
    )
    assert sizes == [(0, 0, 512), (0, 1, 512), (0, 2, 76)]
    assistant_text = "".join(f"{i:05}" for i in range(1100))
    assert (
        chat_round_trip(turns_df).first().loss_sha256
        == sha256(assistant_text.encode()).hexdigest()
    )


def test_turn_number_gaps_do_not_split_conversation(spark):
    turn_ids = {
        1: [-(2**63), -1, 0, 700, 2**63 - 1, None],
        None: [1000, 2000],
        2: [10**9 + 60 * n for n in range(20)],
    }
    rows = [
        (conv_id, turn_id, "user", str(turn_id))
        for conv_id, ids in turn_ids.items()
        for turn_id in ids
    ]
    examples_df = format_conversations(
        spark.createDataFrame([*rows, (2, None, "user", "None")], TURNS_SCHEMA),
        turns_per_part=8,
    )
    actual = {
        (row.conv_id, row.part): [turn.text for turn in parse_tagged(row.text)]
        for row in examples_df.collect()
    }
    parts = {
        (1, 0): turn_ids[1],
        (None, 0): turn_ids[None],
        (2, 0): turn_ids[2][:8],
        (2, 1): turn_ids[2][8:16],
    }
    assert actual == {
        key: list(map(str, ids))
        for key, ids in (parts | {(2, 2): [*turn_ids[2][16:], None]}).items()
    }


def test_only_split_conversations_retain_text_for_deferred_hashing(spark, scratch):
    unsplit = {1: [0, 1, 2, 3], 2: [10, 500, None], 3: [None]}
    split = {
        4: [0, 1, 2, 3, 4],
        5: [0, 1, 2, 3, None],
        6: [7] * 9,
        None: [0, 900, 901, 902, 903],
    }
    texts = {
        conv_id: [f"{i} </s>" for i in range(len(turn_ids))]
        for conv_id, turn_ids in (unsplit | split).items()
    }
    rows = [
        (key, turn, "assistant", text)
        for key, turn_ids in (unsplit | split).items()
        for turn, text in zip(turn_ids, texts[key])
    ]
    examples_df = scratch.hold(
        format_conversations(
            spark.createDataFrame(rows, TURNS_SCHEMA), turns_per_part=4
        )
    )
    digest_states = {
        (row.conv_id, bool(row.digests), bool(row.pending))
        for row in digest_whole_conversations(examples_df).collect()
    }
    assert digest_states == {
        (conv_id, conv_id in unsplit, conv_id in split) for conv_id in texts
    }
    digests = digest_conversations(examples_df).collect()
    assert len(digests) == len(texts)
    assert {row.conv_id: (row.n_turns, row.loss_sha256) for row in digests} == {
        conv_id: (len(messages), sha256("".join(messages).encode()).hexdigest())
        for conv_id, messages in texts.items()
    }
