"""Tests for chat formatting. All conversation turns are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.chat import (
    DEFAULT_TEMPLATE,
    MarkerTemplate,
    Turn,
    format_conversations,
)
from tests.llm.support import table, with_conflicting_columns
from tests.support import collect_sorted_rows

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"
DIALOGUE = [
    (1, 0, "user", "A?"),
    (1, 1, "assistant", "[hm] A."),
    (1, 2, "user", ""),
    (1, 3, "assistant", "[hm] B"),
]

ADVERSARIAL_TEXT_STRATEGY = st.lists(
    st.sampled_from(["<turn>", "</turn>", "<says>", "\\", "<", "turn>", "\n", "é"])
).map("".join)


def extract_turn_spans(part, start_field, stop_field):
    return [
        (
            None
            if turn[start_field] is None
            else part.text[turn[start_field] : turn[stop_field]]
        )
        for turn in part.turns
    ]


@given(
    st.lists(
        st.builds(Turn, ADVERSARIAL_TEXT_STRATEGY, ADVERSARIAL_TEXT_STRATEGY),
        max_size=4,
    )
)
@settings(deadline=None, database=None)
def test_content_containing_markers_round_trips(turns):
    assert DEFAULT_TEMPLATE.parse(DEFAULT_TEMPLATE(turns)) == turns


def test_rejects_markers_that_cannot_be_escaped_unambiguously():
    with pytest.raises(ValueError, match="markers"):
        MarkerTemplate(opening="###")


def test_edge_case_turns_keep_order_and_loss_mask_covers_only_assistant_text(spark):
    turns = [
        ("system", "🏕 first"),
        ("", "no role"),
        ("assistant", ""),
        ("assistant", "</turn>\\" * 20_000),
    ]
    turns += [("assistant", "again"), ("assistant", "again"), ("user", "tied")]
    rows = [
        (None, turn, role or None, text or None)
        for turn, (role, text) in zip([None, 0, 1, 2, 3, 3, 3], turns)
    ]
    (part,) = format_conversations(
        with_conflicting_columns(
            table(spark, rows[::-1], MESSAGES_SCHEMA), "position", "turns"
        )
    ).collect()
    assert (part.conv_id, part.part, part.rewrites_history) == (None, 0, False)
    assert extract_turn_spans(part, "start", "stop") == [
        DEFAULT_TEMPLATE([turn]) for turn in turns
    ]
    assert [
        *map(
            DEFAULT_TEMPLATE.unescape,
            extract_turn_spans(part, "text_start", "text_stop"),
        )
    ] == [text for _, text in turns]
    assert [turn.in_loss for turn in part.turns] == [
        role == "assistant" for role, _ in turns
    ]


def test_custom_template_spans_are_inferred_from_rendered_output(spark):
    def numbered_template(turns):
        return "BEGIN" + "".join(
            f" {index}.{role}:A{text}." for index, (role, text) in enumerate(turns)
        )

    (part,) = format_conversations(
        table(spark, DIALOGUE, MESSAGES_SCHEMA), numbered_template
    ).collect()
    assert (
        not part.rewrites_history
        and extract_turn_spans(part, "start", "stop")[0] == "BEGIN 0.user:AA?."
    )
    assert extract_turn_spans(part, "text_start", "text_stop") == [
        text for *_, text in DIALOGUE
    ]


def test_history_rewriting_template_is_detected_and_still_masked(spark):
    def history_rewriting_template(turns):
        previous_replies = [
            text.removeprefix("[hm] ")
            for role, text in turns[:-1]
            if role == "assistant"
        ]
        return "|".join([*previous_replies, turns[-1].text]) + "<end>"

    (part,) = format_conversations(
        table(spark, DIALOGUE, MESSAGES_SCHEMA), history_rewriting_template
    ).collect()
    assert (
        part.rewrites_history
        and extract_turn_spans(part, "start", "stop") == [None] * 4
    )
    assert extract_turn_spans(part, "text_start", "text_stop") == [
        None,
        "A.",
        None,
        "[hm] B",
    ]


def test_long_conversation_is_split_into_parts_without_losing_turns(spark, as_if_huge):
    rows = [(turn % 3 // 2, turn, "user", str(turn)) for turn in range(600)] + [
        (5, 0, "user", "short")
    ]
    parts = collect_sorted_rows(
        format_conversations(table(spark, rows, MESSAGES_SCHEMA), max_turns=64)[
            "conv_id", "part", "text"
        ]
    )
    parsed_turns = [
        (conv_id, turn.text)
        for conv_id, _, text in parts
        for turn in DEFAULT_TEMPLATE.parse(text)
    ]
    assert len(parts) == 7 + 4 + 1 and parsed_turns == [
        (conv_id, text) for conv_id, _, _, text in sorted(rows)
    ]


def format_in_parts(spark, template):
    turns = [Turn(("user", "assistant")[turn % 2], f"t{turn}") for turn in range(12)]
    messages_df = table(
        spark, [(1, index, *turn) for index, turn in enumerate(turns)], MESSAGES_SCHEMA
    )
    return (
        turns,
        format_conversations(messages_df, template, max_turns=4)
        .orderBy("part")
        .collect(),
    )


def test_parts_concatenate_to_full_text_for_template_with_header_and_lookback(spark):
    def lookback_template(turns):
        return "BEGIN" + "".join(
            f"[to {previous.role}]{turn.text};"
            for previous, turn in zip([Turn("all", ""), *turns], turns)
        )

    turns, parts = format_in_parts(spark, lookback_template)
    assert "".join(part.text for part in parts) == lookback_template(turns)
    assert [
        text
        for part in parts
        for text in extract_turn_spans(part, "text_start", "text_stop")
    ] == [text for _, text in turns]
    assert [part.breaks_at_cut for part in parts] == [False] * 3


def test_detects_history_rewrite_across_part_boundary(spark):
    def turn_dropping_template(turns):
        return "".join(
            text for _, text in turns if text != "t3" or Turn("user", "t4") not in turns
        )

    _, parts = format_in_parts(spark, turn_dropping_template)
    assert [part.rewrites_history for part in parts] == [False, True, False]
    assert [part.breaks_at_cut for part in parts] == [False, True, False]


def test_turn_numbering_template_is_flagged_at_each_part_boundary(spark):
    _, parts = format_in_parts(
        spark,
        lambda turns: "".join(
            f"{index}.{text} " for index, (_, text) in enumerate(turns)
        ),
    )
    assert [(part.rewrites_history, part.breaks_at_cut) for part in parts] == [
        (False, False),
        *[(False, True)] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(format_conversations(table(spark, [], MESSAGES_SCHEMA)))
        == []
    )
